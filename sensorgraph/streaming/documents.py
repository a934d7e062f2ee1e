"""Files of concatenated messages read as a stream, one row per piece, each emitted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorgraph.sources.framing import split_pieces, with_file_position
from sensorgraph.vocab import CLOSING_TAG


def split_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Split each new file of ``folder`` into pieces (see ``read_documents``) and write them to
    ``sink/batch=<id>``; a replayed batch rewrites its own folder, so pieces are never repeated.

    Runs until the files present are processed (available-now trigger).
    """
    raw = (
        spark.readStream.option("lineSep", CLOSING_TAG)
        .option("maxFilesPerTrigger", files_per_batch)
        .text(folder)
    )
    positioned = with_file_position(raw)

    def write(batch: DataFrame, batch_id: int) -> None:
        split_pieces(batch).write.mode("overwrite").parquet("%s/batch=%d" % (sink, batch_id))

    return (
        positioned.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
