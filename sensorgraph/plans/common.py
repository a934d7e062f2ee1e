"""Shared first steps of the jobs: stored messages parsed into triples, readings and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from sensorgraph.operators import ingest
from sensorgraph.session import use_utc
from sensorgraph.sources.tables import Ingested, read_table, sensor_messages

MESSAGE_COLUMNS = ("msg_id", "home_id", "received_at", "doc")
# Session setting: into how many partitions stored messages are dealt before they are parsed. Unset on a
# cluster, where the table has many splits; the number of cores suits a single small file.
PARSE_PARTITIONS = "spark.sensorgraph.parse.partitions"


def parsed_messages(spark: SparkSession, base: str, keep_doc: bool = False) -> DataFrame:
    """Stored messages with their parsed triples; only the columns the jobs use are read."""
    use_utc(spark)
    partitions = int(spark.conf.get(PARSE_PARTITIONS, "0"))
    return ingest.parse_documents(sensor_messages(spark, base).select(*MESSAGE_COLUMNS), keep_doc=keep_doc, partitions=partitions)


READING_COLUMNS = ("msg_id", "home_id", "ts", "room", "sensor", "value_type", "value")
TRIPLE_COLUMNS = ("msg_id", "ts", "s", "p", "o", "o_kind", "o_dt", "o_lang")


def readings(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """``msg_id, home_id, ts, room, sensor, value_type, value``: one row per sensor description,
    optionally only those matching ``where``.

    With an ``Ingested`` base the table of the ingest job is read (``where`` then reaches the Parquet
    scan); otherwise the stored messages are parsed.
    """
    use_utc(spark)
    if isinstance(base, Ingested):
        table = read_table(spark, base, "readings").select(*READING_COLUMNS)
        return table.where(where) if where is not None else table
    return ingest.to_readings(parsed_messages(spark, base), where=where)


def triples(spark: SparkSession, base: str, collapse: bool = True) -> DataFrame:
    """``msg_id, ts, s, p, o, o_kind, o_dt, o_lang``: the distinct triples of each message, from
    the ingest job's table with an ``Ingested`` base, else parsed from stored messages.
    ``collapse=False`` leaves copies of a delivery in, for callers that take a distinct anyway."""
    use_utc(spark)
    if isinstance(base, Ingested):
        return read_table(spark, base, "triples").select(*TRIPLE_COLUMNS)
    return ingest.to_triples(parsed_messages(spark, base), collapse=collapse)


def rejects(spark: SparkSession, base: str) -> DataFrame:
    """``msg_id, home_id, received_at, doc, reason`` of messages that yield no readings."""
    return ingest.quarantine(parsed_messages(spark, base, keep_doc=True))
