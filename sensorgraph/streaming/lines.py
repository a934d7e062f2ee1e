"""Readings from live socket connections, whose messages arrive line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorgraph.operators import ingest
from sensorgraph.operators.upsert import VersionedState
from sensorgraph.sources.framing import frame_lines, number_lines
from sensorgraph.streaming.jobs import _start

IDS = ("conn_id", "msg_seq")
UNFINISHED = "conn_id long, framed long, line_no long, arrived_at timestamp, line string"


def ingest_lines(lines: DataFrame, connections: DataFrame, sink: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Frame messages from lines as they arrive, and write their readings and what cannot be read.

    Lines (conn_id, line_no, arrived_at, line) of a connection come in order, however they are cut into batches. Those after
    its last closing tag wait for the rest of their message, so a batch reads only its own lines and the waiting ones.
    ``sink/readings`` and ``sink/rejects`` have one folder per batch, which a replayed batch writes again.
    """
    state = VersionedState(lines.sparkSession, sink + "/state", UNFINISHED)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = state.read(batch_id).persist()
        framed = before.groupBy("conn_id").agg(F.max("framed").alias("framed"))
        columns = ["conn_id", "line_no", "arrived_at", "line"]
        here = before.where("line_no is not null").select(*columns).unionByName(batch.select(*columns)).persist()
        messages = frame_lines(here).join(framed, "conn_id", "left").join(connections.select("conn_id", "home_id").distinct(), "conn_id", "left")
        messages = messages.select(
            "conn_id", (F.col("msg_seq") + F.coalesce("framed", F.lit(0))).alias("msg_seq"), "home_id", F.col("arrived_at").alias("received_at"), "doc"
        ).withColumn("key", F.concat_ws(":", *IDS))
        parsed = ingest.persist_parsed(ingest.parse_documents(messages, key="key"))
        ingest.to_readings(parsed, ids=IDS).write.mode("overwrite").parquet("%s/readings/batch=%d" % (sink, batch_id))
        ingest.quarantine(parsed, ids=IDS).write.mode("overwrite").parquet("%s/rejects/batch=%d" % (sink, batch_id))

        numbered = number_lines(here)
        totals = numbered.groupBy("conn_id").agg(F.max("total").alias("new"))
        totals = totals.join(framed, "conn_id", "full").select("conn_id", (F.coalesce("framed", F.lit(0)) + F.coalesce("new", F.lit(0))).alias("framed"))
        waiting = numbered.where("msg_seq > total").select(*columns)
        state.write(totals.join(waiting, "conn_id", "left").select(*[c.split()[0] for c in UNFINISHED.split(", ")]), batch_id)
        for frame in (before, here, parsed):
            frame.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)
