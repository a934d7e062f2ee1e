"""Ranking and top-k of scored readings per scope (a window and a room), worst first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgraph.functions.aqi import aqi
from sensorgraph.vocab import POLLUTANTS


def pollutant_readings(need_room: bool = True) -> Column:
    """Condition for readings of the six pollutants (exact type match), with a room if needed."""
    cond = F.col("value_type").isin(*POLLUTANTS)
    return cond & F.col("room").isNotNull() if need_room else cond


def scored_pollutants(readings: DataFrame, need_room: bool = True) -> DataFrame:
    """Readings of the six pollutants (exact type match) with their ``aqi`` sub-index."""
    return readings.where(pollutant_readings(need_room)).withColumn("aqi", aqi("value_type", "value"))


def rank_aqi(scored: DataFrame, scope, ties=("value_type", "msg_id", "sensor"), k: int | None = None) -> DataFrame:
    """Number the readings of each scope by ``aqi`` descending, ties by ``ties`` ascending.

    Every reading keeps its own row: there is no merging per type. With ``k`` only ranks 1 to k
    stay; Spark then limits each scope before the shuffle (a partial window group limit), so a
    hot room sends only its k best rows per task across the network.
    """
    order = [F.col("aqi").desc()] + [F.col(c).asc() for c in ties]
    w = Window.partitionBy(*scope).orderBy(*order)
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def pair_climate(readings: DataFrame, scope, ids=("msg_id",)) -> DataFrame:
    """Latest temperature ``t`` and humidity ``h`` per scope; scopes lacking either give no row.

    Latest is by ``ts``, then the message ids, then ``sensor``, the largest winning. The max of a
    struct is a plain aggregate, so each task pre-aggregates before the shuffle.
    """
    order = ["ts", *ids, "sensor"]

    def latest(kind: str):
        return F.max(F.when(F.col("value_type") == kind, F.struct(*order, "value")))

    agg = readings.where(F.col("value_type").isin("temp", "humidity")).groupBy(*scope).agg(
        latest("temp").alias("_t"), latest("humidity").alias("_h")
    )
    return (
        agg.where(F.col("_t").isNotNull() & F.col("_h").isNotNull())
        .withColumn("t", F.col("_t.value"))
        .withColumn("h", F.col("_h.value"))
        .drop("_t", "_h")
    )
