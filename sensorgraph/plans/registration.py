"""Readings held against what the home descriptions say about their sensors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sensorgraph.functions.aqi import aqi
from sensorgraph.functions.xsd import xsd_double
from sensorgraph.operators.ranking import pollutant_readings
from sensorgraph.operators.windows import windowed
from sensorgraph.plans.common import readings
from sensorgraph.plans.home_queries import graph
from sensorgraph.session import work_dir
from sensorgraph.vocab import CALIBRATION_OFFSET, HAS_SENSOR, RDF_TYPE, REPLACED_BY, SENSOR_CLASS, VALUE_TYPE

log = logging.getLogger(__name__)


def registration_audit(spark: SparkSession, base: str) -> DataFrame:
    """Sensors whose messages contradict the home descriptions: unregistered, retired, elsewhere or of another kind.

    Readings are counted per sensor, room and kind first, so only those few combinations meet the descriptions.
    """
    named = readings(spark, base, ~F.col("sensor").startswith("_:"))
    seen = named.groupBy("sensor", "room", "value_type").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    G = graph(spark, base)
    is_sensor = (F.col("p") == RDF_TYPE) & (F.col("o") == SENSOR_CLASS) & (F.col("o_kind") == "iri")
    status = G.where(is_sensor | (F.col("p") == REPLACED_BY)).groupBy(F.col("s").alias("sensor")).agg(
        F.bool_or(is_sensor).alias("registered"), F.bool_or(F.col("p") == REPLACED_BY).alias("retired")
    )
    rooms = G.where((F.col("p") == HAS_SENSOR) & (F.col("o_kind") == "iri")).select(F.col("o").alias("sensor"), F.col("s").alias("room"))
    kinds = G.where((F.col("p") == VALUE_TYPE) & (F.col("o_kind") == "literal")).select(F.col("s").alias("sensor"), F.col("o").alias("value_type"))
    found = (
        seen.join(status, "sensor", "left")
        .join(rooms.distinct().withColumn("room_agrees", F.lit(True)), ["sensor", "room"], "left")
        .join(kinds.distinct().withColumn("kind_agrees", F.lit(True)), ["sensor", "value_type"], "left")
    )
    flags = ["registered", "retired", "room_agrees", "kind_agrees"]
    found = found.withColumns({c: F.coalesce(c, F.lit(False)) for c in flags})
    return found.where("not registered or retired or not room_agrees or not kind_agrees").select(
        "sensor", "room", "value_type", *flags, "readings", "first_ts", "last_ts"
    )


def calibrated_readings(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Every reading with its sensor's calibration offset applied, and its rank in its window and room before and after.

    Writes the table, and logs how many rankings there are and how many of them the offsets change.
    """
    literal = (F.col("p") == CALIBRATION_OFFSET) & (F.col("o_kind") == "literal") & ~F.col("s").startswith("_:")
    offsets = graph(spark, base).where(literal).groupBy(F.col("s").alias("sensor")).agg(F.min(xsd_double("o")).alias("cal_offset"))
    r = readings(spark, base).join(offsets, "sensor", "left")
    r = r.withColumn("calibrated", F.col("value") + F.coalesce("cal_offset", F.lit(0.0)))
    r = r.withColumns({"aqi": aqi("value_type", "value"), "calibrated_aqi": aqi("value_type", "calibrated")})
    r = windowed(r.withColumn("ranked", F.coalesce(pollutant_readings(), F.lit(False))), size)

    scope, ties = Window.partitionBy("window_start", "room", "ranked"), ["value_type", "msg_id", "sensor"]
    for rank, score in (("rank", "aqi"), ("calibrated_rank", "calibrated_aqi")):
        place = F.row_number().over(scope.orderBy(F.col(score).desc(), *ties))
        r = r.withColumn(rank, F.when(F.col("ranked"), place))
    r = r.withColumn("ranking_changed", F.bool_or(F.col("rank") != F.col("calibrated_rank")).over(scope))
    out = r.select(
        "msg_id", "sensor", "value_type", "value", "cal_offset", "calibrated", "aqi", "calibrated_aqi", "rank", "calibrated_rank", "ranking_changed"
    )
    counts, path = Observation(), work_dir(spark, "calibrated")
    first = F.col("rank") == 1  # every ranking has one
    out.observe(counts, F.count_if(first).alias("rankings"), F.count_if(first & F.col("ranking_changed")).alias("changed")).write.parquet(path)
    log.info("%(rankings)d rankings, %(changed)d of them changed by calibration", counts.get)
    return spark.read.schema(out.schema).parquet(path)
