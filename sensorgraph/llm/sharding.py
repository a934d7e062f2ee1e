"""Uniformly shuffled training shards by a two-pass external shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20  # text in one bucket; a bucket is shuffled in one task's memory
SHARDS = 24


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All documents in one random order, cut into ``shards`` runs of equal length.

    Pass one scatters rows into buckets by a seeded hash of doc_id, as many as keep a bucket near
    ``bucket_bytes`` of text. Pass two shuffles each bucket in memory (Fisher-Yates with a seed of
    the bucket's own). The buckets' orders laid end to end are the order of the whole corpus. A rerun,
    or a task repeated after a lost executor, gives the same order.

    Returns doc_id, text, shard and slot (place in the shard, from 0). Shard sizes differ by one row
    at most. A null text stays null and counts no bytes; rows that repeat a doc_id are all kept; an
    empty table gives no rows; other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("b")).first()["b"]
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).alias("bucket")
    # One row per bucket: its place in the whole order. One bucket holds bucket_bytes of text, so
    # even 100 TB give a few million rows here, which also bounds the broadcast below.
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = (
        docs.select(bucket).groupBy("bucket").count()
        .select("bucket", (F.sum("count").over(order) - F.col("count")).alias("first"), F.sum("count").over(Window.partitionBy()).alias("n"))
    )

    def shuffle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        turn = np.random.default_rng([seed, table["bucket"][0].as_py()]).permutation(len(table))
        return table.take(pa.array(turn)).append_column("place", pa.array(np.arange(len(table), dtype=np.int64)))

    mixed = docs.select("doc_id", "text", bucket).groupBy("bucket").applyInArrow(shuffle, "doc_id long, text string, bucket long, place long")
    placed = mixed.join(F.broadcast(places), "bucket").withColumn("at", F.col("first") + F.col("place"))
    # Shard s holds the places from s * n div shards up to the next shard's first.
    return placed.withColumn("shard", F.expr(f"cast(((at + 1) * {shards} - 1) div n as int)")).select(
        "doc_id", "text", "shard", F.expr(f"at - (shard * n) div {shards}").alias("slot")
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """One folder per shard below ``path``; a row's slot gives its order inside the shard."""
    shuffled.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and slot in the shuffled corpus, with its size and checksum.

    The size is the text's UTF-8 bytes plus 8 for its length; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
