"""Air-quality jobs: sub-indices, band scores, per-window rankings and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgraph.functions.aqi import aqi, score_by_bands
from sensorgraph.operators import filters, ingest
from sensorgraph.operators.ranking import pollutant_readings, rank_aqi, scored_pollutants
from sensorgraph.operators.windows import utc_day, windowed
from sensorgraph.plans.common import MESSAGE_COLUMNS, readings
from sensorgraph.session import broadcast_if_small, use_utc, work_dir
from sensorgraph.sources.tables import score_bands, sensor_messages
from sensorgraph.vocab import POLLUTANT_MARKS

BATCH = "5 seconds"
SHOWN = 10
BEDROOM = "http://hem.org/room#bedroom_1"

RANKED = ["window_start", "window_end", "room", "rank", "value_type", "value", "aqi", "msg_id", "sensor"]


def aqi_subindex(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with its integer sub-index (-1 for kinds that are not one of the six pollutants)."""
    r = readings(spark, base)
    return r.select("msg_id", "sensor", "value_type", "value", aqi("value_type", "value").alias("aqi"))


def breakpoint_score(spark: SparkSession, base: str, scheme: str = "indoor_basic") -> DataFrame:
    """Readings scored against the caller's band table of one scheme instead of the fixed one."""
    bands = score_bands(spark, base).where(F.col("scheme") == scheme).drop("scheme")
    r = readings(spark, base).select("msg_id", "sensor", "value_type", "value")
    scored = score_by_bands(r, broadcast_if_small(bands))
    return scored.select("msg_id", "sensor", "value_type", "value", "band", "score")


def ranked_windows(r: DataFrame, size: str = BATCH, k: int | None = None) -> DataFrame:
    """Pollutant readings ranked worst first per room and tumbling window."""
    scored = windowed(scored_pollutants(r), size)
    return rank_aqi(scored, ["window_start", "window_end", "room"], k=k)


def aqi_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every pollutant reading of each room and 5-second window, ranked by sub-index, worst first."""
    return ranked_windows(readings(spark, base, pollutant_readings())).select(*RANKED)


def aqi_top_k(spark: SparkSession, base: str, k: int = SHOWN) -> DataFrame:
    """The k worst pollutant readings of each room and 5-second window."""
    return ranked_windows(readings(spark, base, pollutant_readings()), k=k).select(*[c for c in RANKED if c != "value"])


def daily_worst_readings(spark: SparkSession, base: str, k: int = SHOWN) -> DataFrame:
    """The ten worst pollutant readings of each room on each UTC day."""
    scored = scored_pollutants(readings(spark, base, pollutant_readings())).withColumn("day", utc_day("ts"))
    top = rank_aqi(scored, ["day", "room"], k=k)
    return top.select("day", "room", "rank", "value_type", "value", "aqi", "msg_id", "sensor")


def daily_subindex_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, room and pollutant: readings, worst and mean sub-index."""
    scored = scored_pollutants(readings(spark, base, pollutant_readings())).withColumn("day", utc_day("ts"))
    return scored.groupBy("day", "room", "value_type").agg(
        F.count("*").alias("n"), F.max("aqi").alias("worst"), F.avg("aqi").alias("mean_aqi")
    )


def air_quality_candidates(messages: DataFrame, room: str) -> DataFrame:
    """Messages that can hold the room's pollutant readings, cut down by text before parsing:
    the room IRI in quotes and a pollutant mark. Copies of a delivery count once."""
    text_match = filters.names_room(room) & filters.mentions_any("doc", POLLUTANT_MARKS)
    return messages.select(*MESSAGE_COLUMNS).where(text_match).dropDuplicates(["msg_id"])


def air_quality(parsed: DataFrame, room: str, size: str = BATCH, k: int = SHOWN) -> DataFrame:
    """The one-room ranking: parsed readings must name the room and a pollutant exactly."""
    r = ingest.to_readings(parsed, where=pollutant_readings() & (F.col("room") == room))
    ranked = rank_aqi(windowed(scored_pollutants(r), size), ["window_start", "window_end"], k=k)
    return ranked.select("window_start", "window_end", "rank", "value_type", "aqi", "msg_id", "sensor")


def air_quality_job(spark: SparkSession, base: str, room: str = BEDROOM) -> DataFrame:
    """Run the one-room air-quality job, writing ranked rows and rejects; returns the ranked table."""
    use_utc(spark)
    out = work_dir(spark, "air_quality")
    candidates = air_quality_candidates(sensor_messages(spark, base), room)
    parsed = ingest.persist_parsed(ingest.parse_documents(candidates, keep_doc=True))
    ingest.quarantine(parsed).write.mode("overwrite").parquet(out + "/rejects")
    air_quality(parsed, room).write.mode("overwrite").parquet(out + "/ranked")
    parsed.unpersist()
    return spark.read.parquet(out + "/ranked")
