"""Comfort jobs: temperature and humidity paired per room and window, then indexed and banded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgraph.functions.comfort import comfort_index as index_of
from sensorgraph.functions.comfort import comfort_level as level_of
from sensorgraph.functions.comfort import temp_humidity_index as thi_of
from sensorgraph.operators import ingest
from sensorgraph.operators.ranking import pair_climate
from sensorgraph.operators.windows import windowed
from sensorgraph.plans.common import parsed_messages, readings
from sensorgraph.session import use_utc, work_dir

BATCH = "5 seconds"
HOUR = "1 hour"
SCOPE = ["window_start", "window_end", "room"]


def climate_readings():
    """Condition for temperature and humidity readings of a known room."""
    return F.col("room").isNotNull() & F.col("value_type").isin("temp", "humidity")


def pairs(r: DataFrame, size: str = BATCH) -> DataFrame:
    """Latest temperature and humidity of each room per tumbling window (rooms must be known)."""
    return pair_climate(windowed(r.where(climate_readings()), size), SCOPE)


def climate_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each room's latest temperature and humidity per 5-second window, where both exist."""
    return pairs(readings(spark, base, climate_readings())).select(*SCOPE, "t", "h")


def comfort_index(spark: SparkSession, base: str) -> DataFrame:
    """Comfort index of hourly pairs, with humidity as a fraction in the humidity term and, as
    ``documented_index``, with humidity in percent."""
    p = pairs(readings(spark, base, climate_readings()), HOUR)
    return p.select(
        "window_start",
        "room",
        "t",
        "h",
        index_of("t", "h").alias("comfort_index"),
        index_of("t", "h", humidity="percent").alias("documented_index"),
    )


def comfort_level(spark: SparkSession, base: str) -> DataFrame:
    """Comfort level of hourly pairs."""
    p = pairs(readings(spark, base, climate_readings()), HOUR).withColumn("comfort_index", index_of("t", "h"))
    return p.select("window_start", "room", "comfort_index", level_of("comfort_index").alias("level"))


def temp_humidity_index(spark: SparkSession, base: str) -> DataFrame:
    """Unrounded temperature-humidity index of hourly pairs."""
    p = pairs(readings(spark, base, climate_readings()), HOUR)
    return p.select("window_start", "room", "t", "h", thi_of("t", "h").alias("thi"))


def comfort(r: DataFrame, size: str = BATCH) -> DataFrame:
    """The comfort table: pairs with their index and level, inputs kept beside the results."""
    p = pairs(r, size).withColumn("comfort_index", index_of("t", "h"))
    return p.select(*SCOPE, "t", "h", "comfort_index", level_of("comfort_index").alias("level"))


def comfort_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the comfort job over stored messages, writing the comfort table and the rejects."""
    use_utc(spark)
    out = work_dir(spark, "comfort")
    parsed = ingest.persist_parsed(parsed_messages(spark, base, keep_doc=True))
    ingest.quarantine(parsed).write.mode("overwrite").parquet(out + "/rejects")
    comfort(ingest.to_readings(parsed, where=climate_readings())).write.mode("overwrite").parquet(out + "/comfort")
    parsed.unpersist()
    return spark.read.parquet(out + "/comfort")
