"""Stored tables: one Parquet dataset per table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet("%s/%s.parquet" % (base.rstrip("/"), name))


def sensor_messages(spark: SparkSession, base: str) -> DataFrame:
    """Stored messages: ``msg_id, home_id, received_at, doc``, one row per delivery."""
    return read_table(spark, base, "sensor_messages")


def home_graph(spark: SparkSession, base: str) -> DataFrame:
    """Home descriptions, one row per triple, with the ``home_id`` graph each belongs to."""
    return read_table(spark, base, "home_graph")


def stream_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw socket capture: ``conn_id, line_no, arrived_at, line``."""
    return read_table(spark, base, "stream_lines")


def connections(spark: SparkSession, base: str) -> DataFrame:
    """Socket sessions: ``conn_id, home_id, opened_at, closed_at, peer``."""
    return read_table(spark, base, "connections")


def score_bands(spark: SparkSession, base: str) -> DataFrame:
    """Caller-supplied scoring bands per scheme and kind of measurement."""
    return read_table(spark, base, "score_bands")


class Ingested(str):
    """A base folder whose ``readings`` and ``triples`` tables, written by the ingest jobs, jobs are to
    read instead of parsing ``sensor_messages``: ``aqi_ranking(spark, Ingested(folder))``.

    Only the caller knows whether the ingest is complete, so jobs never look for such tables themselves.
    """
