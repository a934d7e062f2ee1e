"""Messages from raw text: socket lines framed at the closing tag, and files of concatenated
documents split at it.

Both need a position in a long ordered sequence (a connection's lines, a file's pieces). They
compute it in two passes, never gathering a whole connection or file in one task: a small table
of counts per chunk (per block of lines, per file split) gives each chunk's offset, and rows are
numbered within their bounded chunk only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgraph.vocab import CLOSING_TAG

# Lines per chunk when numbering a connection's lines: bounds the rows one window task holds.
CHUNK_LINES = 1 << 16
WHITE = " \t\r\n"


def number_lines(lines: DataFrame, by: str = "conn_id", order: str = "line_no", chunk: int = CHUNK_LINES) -> DataFrame:
    """Add ``term`` (the line is exactly the closing tag), ``msg_seq`` (1 + terminators before
    it) and ``total`` (terminators of the connection) to each line, after dropping one trailing
    carriage return."""
    clean = lines.withColumn("line", F.regexp_replace("line", r"\r\z", "")).withColumn(
        "term", (F.col("line") == CLOSING_TAG).cast("int")
    )
    clean = clean.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    chunks = clean.groupBy(by, "_chunk").agg(F.sum("term").alias("_terms"))
    per_conn = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        by,
        "_chunk",
        F.coalesce(F.sum("_terms").over(per_conn), F.lit(0)).alias("_before"),
        F.sum("_terms").over(Window.partitionBy(by)).alias("total"),
    )
    within = Window.partitionBy(by, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = clean.withColumn("_in", F.coalesce(F.sum("term").over(within), F.lit(0)))
    out = numbered.join(chunks, [by, "_chunk"])
    return out.withColumn("msg_seq", (F.col("_before") + F.col("_in") + 1).cast("long")).drop("_chunk", "_before", "_in")


def frame_lines(lines: DataFrame, by: str = "conn_id", order: str = "line_no", time: str = "arrived_at", sep: str = "") -> DataFrame:
    """Reassemble messages: the lines up to and including a line equal to the closing tag.

    Lines are joined with ``sep`` (none by default, as the receiver did, which heals a tag split
    over two lines but breaks a start tag whose attributes continue on the next line). An
    indented closing line does not end a message; lines after a connection's last terminator
    form no message. Returns ``by, msg_seq, first_line_no, last_line_no, arrived_at, doc``.
    """
    n = number_lines(lines, by, order)
    done = n.where(F.col("msg_seq") <= F.col("total"))
    parts = F.sort_array(F.collect_list(F.struct(F.col(order), F.col("line"))))
    return done.groupBy(by, "msg_seq").agg(
        F.min(order).alias("first_line_no"),
        F.max(order).alias("last_line_no"),
        F.max_by(time, order).alias("arrived_at"),
        F.array_join(F.transform(parts, lambda x: x["line"]), sep).alias("doc"),
    )


def connection_health(lines: DataFrame, connections: DataFrame) -> DataFrame:
    """Per connection: messages framed, lines, lines left after the last terminator, whether it
    dropped, and its last arrival; connections without lines give zeros."""
    n = number_lines(lines)
    per = n.groupBy("conn_id").agg(
        F.max("total").alias("messages"),
        F.count("*").alias("lines"),
        F.count_if(F.col("msg_seq") > F.col("total")).alias("tail_lines"),
        F.max("arrived_at").alias("last_arrival"),
    )
    c = connections.select("conn_id", "home_id", F.col("closed_at").isNull().alias("dropped"))
    out = c.join(per, "conn_id", "left")
    return out.select(
        "conn_id",
        "home_id",
        *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in ("messages", "lines", "tail_lines")],
        "dropped",
        "last_arrival",
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Split files of concatenated RDF/XML documents into one row per piece.

    A piece runs up to and including each closing tag, wherever it stands in a line; text after
    the last tag is a final piece. Pieces are trimmed and the empty final piece dropped; line
    breaks inside are kept. Returns ``file, seq, doc`` plus the folder's partition columns;
    ``seq`` numbers the pieces of a file from 1.
    """
    raw = spark.read.option("lineSep", CLOSING_TAG).text(path)
    return split_pieces(with_file_position(raw))


def with_file_position(raw: DataFrame) -> DataFrame:
    """Add ``file``, ``_block`` (the start of the file split a record was read from) and
    ``_size`` (the file's length in bytes). Reading a compressed file fails, as its length tells nothing about
    its text."""
    path = F.col("_metadata.file_path")
    refused = F.raise_error(F.concat(F.lit("Unpack this file first; message files are read uncompressed: "), path))
    return (
        raw.withColumn("file", F.when(path.rlike(r"(?i)\.(gz|gzip|bz2|zst|lz4|snappy|deflate|xz)$"), refused).otherwise(path))
        .withColumn("_block", F.col("_metadata.file_block_start"))
        .withColumn("_size", F.col("_metadata.file_size"))
    )


def split_pieces(raw: DataFrame) -> DataFrame:
    """Number and finish the records of a ``lineSep``-split text read (see ``read_documents``).

    ``raw`` holds ``value, file, _block, _size``. A record's number is the count of records in
    earlier splits of its file (from a small table with one row per split) plus its position in
    its own split; records of a split are contiguous in one task, so no task ever holds a whole
    file. Whether the file's last record was closed by a tag follows from the byte counts: the
    file's length minus the bytes of its records is the bytes of the tags it holds.
    """
    extra = [c for c in raw.columns if c not in ("value", "file", "_block", "_size")]
    raw = raw.withColumn("_pos", F.monotonically_increasing_id())
    blocks = raw.groupBy("file", "_block").agg(
        F.count("*").alias("_n"),
        F.min("_pos").alias("_p0"),
        F.max("_pos").alias("_p1"),
        F.sum(F.octet_length("value")).alias("_bytes"),
        F.max("_size").alias("_size"),
    )
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    tag_bytes = len(CLOSING_TAG.encode("utf-8"))
    tags = (F.max("_size").over(whole) - F.sum("_bytes").over(whole)) / F.lit(tag_bytes)
    blocks = blocks.select(
        "file",
        "_block",
        "_p0",
        "_p1",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
        (F.col("_block") == F.max("_block").over(whole)).alias("_last_block"),
        (tags < F.sum("_n").over(whole)).alias("_open_tail"),
    )
    # One row for each split, so the texts stay where they were read.
    rows = raw.join(F.broadcast(blocks), ["file", "_block"])
    last = F.col("_last_block") & (F.col("_pos") == F.col("_p1")) & F.col("_open_tail")
    body = F.btrim(F.col("value"), F.lit(WHITE))
    doc = F.when(last, body).otherwise(F.btrim(F.concat(F.col("value"), F.lit(CLOSING_TAG)), F.lit(WHITE)))
    return rows.where(~last | (body != "")).select(
        "file", *extra, (F.col("_off") + F.col("_pos") - F.col("_p0") + 1).cast("long").alias("seq"), doc.alias("doc")
    )
