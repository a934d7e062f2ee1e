"""How polluted rooms were over whole days: indices from averages, and time above a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgraph.functions.aqi import aqi
from sensorgraph.operators.graph import closure, match, normalise_home_graph
from sensorgraph.operators.ranking import pollutant_readings, scored_pollutants
from sensorgraph.operators.windows import utc_day, utc_hour
from sensorgraph.plans.common import readings
from sensorgraph.plans.home_queries import place_hierarchy
from sensorgraph.session import ensure_checkpoint_dir, materialize
from sensorgraph.sources.tables import home_graph
from sensorgraph.vocab import ADJACENT_TO, POLLUTANTS

PEAK_HOUR = ("O3", "CO")  # judged by their worst hour of the day, the other pollutants by the day's mean
LIMIT = 100


def daily_air_quality(spark: SparkSession, base: str) -> DataFrame:
    """Air quality index of every room and UTC day, scored from averages, with the pollutant that causes it."""
    r = readings(spark, base, pollutant_readings()).withColumns({"day": utc_day("ts"), "hour": utc_hour("ts")})
    hours = r.groupBy("day", "room", "value_type", "hour").agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    days = hours.groupBy("day", "room", "value_type").agg(
        (F.sum("total") / F.sum("n")).alias("mean"), F.max(F.col("total") / F.col("n")).alias("peak"), F.sum("n").alias("n")
    )
    level = F.round(F.when(F.col("value_type").isin(*PEAK_HOUR), F.col("peak")).otherwise(F.col("mean")), 6)
    scored = days.withColumn("aqi", aqi("value_type", level))
    each = [F.max(F.when(F.col("value_type") == p, F.col("aqi"))).alias(p.lower()) for p in POLLUTANTS]
    rooms = scored.groupBy("day", "room").agg(F.max("aqi").alias("aqi"), F.sum("n").alias("readings"), *each)
    main = F.coalesce(*[F.when(F.col(p.lower()) == F.col("aqi"), F.lit(p)) for p in sorted(POLLUTANTS)])
    return rooms.select("day", "room", "aqi", main.alias("main"), "pm10", "pm2p5", "o3", "co", "so2", "no2", "readings")


def room_exceedances(spark: SparkSession, base: str, limit: int = LIMIT) -> DataFrame:
    """Seconds of each UTC day in which at least one pollutant of a room had a sub-index above ``limit``.

    A sub-index holds until the pollutant's next reading in the room. Readings are compared within their day; only
    each day's last one looks at later days, so no room's whole history is sorted in one task.
    """
    series, own_day = ["room", "value_type"], Window.partitionBy("room", "value_type", "day")
    scored = scored_pollutants(readings(spark, base, pollutant_readings()))
    steps = scored.groupBy(*series, "ts").agg(F.max("aqi").alias("aqi")).withColumn("day", utc_day("ts"))
    steps = steps.withColumns({"until": F.lead("ts").over(own_day.orderBy("ts")), "first": F.min("ts").over(own_day)})
    last = steps.where("until is null").withColumn("until", F.lead("first").over(Window.partitionBy(*series).orderBy("day")))
    above = F.col("aqi") > limit
    within = steps.where(above & F.col("until").isNotNull()).select("room", "day", "ts", "until")
    across = last.where(above & F.col("until").isNotNull()).select(
        "room", F.explode(F.sequence("day", F.to_date("until"))).alias("day"), "ts", "until"
    )
    begin = F.greatest(F.unix_micros("ts"), F.unix_micros(F.col("day").cast("timestamp")))
    end = F.least(F.unix_micros("until"), F.unix_micros(F.date_add("day", 1).cast("timestamp")))
    spans = within.union(across).select("room", "day", begin.alias("begin"), end.alias("end"))
    # Of each stretch only what reaches beyond all earlier ones counts, so pollutants that exceed together count once.
    earlier = Window.partitionBy("room", "day").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.col("begin"))))
    total = spans.withColumn("new", new).groupBy("room", "day").agg(F.sum("new").alias("micros")).where("micros > 0")
    return total.select("room", "day", (F.col("micros") / 1e6).alias("exceeded_s"))


def place_air_quality(spark: SparkSession, base: str) -> DataFrame:
    """Daily air quality of every floor, home, city, province and country, each of its rooms with equal weight."""
    rooms = daily_air_quality(spark, base).where("aqi is not null").select("day", "room", "aqi")
    places = place_hierarchy(spark, base).select("room", F.col("ancestor").alias("place"))
    worst = F.min(F.struct((-F.col("aqi")).alias("less"), "room"))
    found = rooms.join(places, "room").groupBy("day", "place").agg(
        F.count(F.lit(1)).alias("rooms"), F.avg("aqi").alias("mean_aqi"), F.count_if(F.col("aqi") > LIMIT).alias("exceeding"), worst.alias("worst")
    )
    return found.select("day", "place", "rooms", "mean_aqi", "exceeding", F.col("worst.room").alias("worst_room"), (-F.col("worst.less")).alias("worst_aqi"))


def areas_of(polluted: DataFrame, neighbours: DataFrame) -> DataFrame:
    """The area of each room of ``polluted`` (day, room, aqi): its size, its worst room and the steps from there.

    An area is what ``neighbours`` (a, b), read both ways, connect over rooms that are polluted on the same day. All days are
    searched at once, and only pairs within an area are ever made.
    """
    pairs = neighbours.unionByName(neighbours.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    day_rooms = polluted.select("day", "room")
    edges = pairs.join(day_rooms.withColumnRenamed("room", "a"), "a").join(day_rooms.withColumnRenamed("room", "b"), ["day", "b"])
    near = closure(edges.select("day", "a", "b"), with_depth=True, scope=["day"]).where("a != b")
    own = day_rooms.select("day", F.col("room").alias("a"), F.col("room").alias("b"), F.lit(0).alias("depth"))
    reached = near.unionByName(own).join(polluted.select("day", F.col("room").alias("b"), F.col("aqi").alias("b_aqi")), ["day", "b"])
    worst = F.min(F.struct((-F.col("b_aqi")).alias("less"), F.col("b").alias("room"), F.col("depth").alias("steps")))
    areas = reached.groupBy("day", F.col("a").alias("room")).agg(F.count(F.lit(1)).alias("rooms"), worst.alias("worst"))
    return polluted.join(areas, ["day", "room"]).select(
        "day", "room", "aqi", "rooms", F.col("worst.room").alias("worst_room"), F.col("worst.steps").alias("steps")
    )


def polluted_areas(spark: SparkSession, base: str) -> DataFrame:
    """Neighbouring rooms that formed one polluted area on a day, and how far each lies from the area's worst room."""
    ensure_checkpoint_dir(spark)
    polluted = materialize(daily_air_quality(spark, base).where(F.col("aqi") > LIMIT).select("day", "room", "aqi"))
    adjacent = match(normalise_home_graph(home_graph(spark, base)), "?a", ADJACENT_TO, "?b", node_object=True)
    return areas_of(polluted, adjacent.select("a", "b"))
