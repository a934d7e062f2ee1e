"""Graph queries over the merged graphs of messages, per time window, and joins with the home
descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgraph.functions import terms as fn
from sensorgraph.functions.xsd import xsd_double
from sensorgraph.operators import graph as g
from sensorgraph.operators.graph import Lit
from sensorgraph.operators.windows import utc_day, utc_hour, windowed
from sensorgraph.operators import ingest
from sensorgraph.plans.common import parsed_messages, readings, triples
from sensorgraph.plans.home_queries import sensor_registry
from sensorgraph.session import materialize, use_utc
from sensorgraph.sources.tables import home_graph, read_table, sensor_messages
from sensorgraph.vocab import HAS_SENSOR, HAS_VALUE, RDF_TYPE, REPLACED_BY, ROOM_NS, SAMPLING_TIME, SENSOR_CLASS, VALUE_TYPE

WINDOW = ["window_start", "window_end"]
BEDROOM = ROOM_NS + "bedroom_1"


def merge(triples_df: DataFrame, scope) -> DataFrame:
    """Window graphs: the distinct triples of all messages of each scope. Idempotent."""
    return triples_df.select(*scope, *g.TERM_COLUMNS).distinct()


def window_graphs(
    spark: SparkSession, base: str, size: str = "5 seconds", slide: str | None = None, predicates=None
) -> DataFrame:
    """Merged graphs of tumbling (or sliding) windows on the message time, optionally holding
    only the triples of the given predicates (the ones a query's patterns use)."""
    t = triples(spark, base, collapse=False)
    if predicates is not None:
        t = t.where(F.col("p").isin(*predicates))
    # Few triples of a short window are equal, so they are dealt out first: no task then holds all those of its input.
    return merge(windowed(t, size, slide).repartition("window_start", "s", "o"), WINDOW)


def merge_graph(spark: SparkSession, base: str) -> DataFrame:
    """One set of triples per 5-second window."""
    return window_graphs(spark, base).select(*WINDOW, *g.TERM_COLUMNS)


def global_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """PM10 count, sum and maximum per non-empty 5-second window, zero when nothing matches.

    The windows come from the graphs themselves, so a window with messages but no match still
    gets its row: a left join of all windows with the grouped matches.
    """
    wanted = F.filter("triples", lambda t: t["p"].isin(VALUE_TYPE, HAS_VALUE))
    msgs = parsed_messages(spark, base).where("parsed").select(ingest.message_time().alias("ts"), wanted.alias("triples"))
    msgs = materialize(windowed(msgs, "5 seconds").drop("ts"))
    windows = msgs.select(*WINDOW).distinct()
    exploded = msgs.select(*WINDOW, F.explode("triples").alias("t"))
    G = merge(exploded.select(*WINDOW, *[F.col("t")[f].alias(f) for f in g.TERM_COLUMNS]), WINDOW)
    sol = g.join(g.match(G, "?s", VALUE_TYPE, Lit("PM10"), WINDOW), g.match(G, "?s", HAS_VALUE, "?v", WINDOW), WINDOW)
    agg = g.numeric_aggregates(sol, WINDOW, xsd_double("v"))
    out = windows.join(agg, WINDOW, "left")
    return out.select(
        *WINDOW,
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("n").isNull(), F.lit(0.0)).otherwise(F.col("total")).alias("total"),
        "hi",
    )


def group_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per room and UTC hour: count, sum, mean, min and max of fine-particle values."""
    t = triples(spark, base, collapse=False).where(F.col("p").isin(HAS_SENSOR, VALUE_TYPE, HAS_VALUE))
    G = materialize(merge(t.withColumn("window_start", utc_hour("ts")), ["window_start"]))
    scope = ["window_start"]
    sol = g.join(g.match(G, "?room", HAS_SENSOR, "?s", scope, node_object=True), g.match(G, "?s", VALUE_TYPE, Lit("PM2p5"), scope), scope)
    sol = g.join(sol, g.match(G, "?s", HAS_VALUE, "?v", scope), scope)
    return g.numeric_aggregates(sol, ["window_start", "room"], xsd_double("v"))


def _daily_graph(spark: SparkSession, base: str, predicates) -> DataFrame:
    t = triples(spark, base, collapse=False).where(F.col("p").isin(*predicates))
    return merge(t.withColumn("day", utc_day("ts")), ["day"])


def distinct_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per room and UTC day: distinct sensors and distinct kinds of measurement."""
    G = materialize(_daily_graph(spark, base, [HAS_SENSOR, VALUE_TYPE]))
    scope = ["day"]
    sol = g.join(g.match(G, "?room", HAS_SENSOR, "?s", scope, node_object=True), g.match(G, "?s", VALUE_TYPE, "?t", scope), scope)
    return sol.groupBy("day", "room").agg(
        F.count_distinct("s").alias("sensors"),
        F.count_distinct(F.struct("t", "t_kind", "t_dt", "t_lang")).alias("kinds"),
    )


def room_sensors(spark: SparkSession, base: str, room: str = BEDROOM) -> DataFrame:
    """``SELECT ?sensor WHERE { <room> p:hasSensor ?sensor }`` over each day's merged graph."""
    G = _daily_graph(spark, base, [HAS_SENSOR])
    return g.match(G, room, HAS_SENSOR, "?sensor", ["day"]).select("day", "sensor").distinct()


def sensor_values(G: DataFrame, kind: str = "PM10", scope=WINDOW) -> DataFrame:
    """Room, sensor and value of every sensor whose kind is a literal with exactly that text."""
    kinds = g.match(G, "?sensor", VALUE_TYPE, "?t", scope).where((F.col("t") == kind) & (F.col("t_kind") == "literal"))
    sol = g.join(g.match(G, "?room", HAS_SENSOR, "?sensor", scope, node_object=True), g.match(G, "?sensor", HAS_VALUE, "?value", scope), scope)
    sol = g.join(sol, kinds.select(*scope, "sensor"), scope)
    return sol.select(*scope, "room", "sensor", "value").distinct()


def warmest_sensors(G: DataFrame, k: int = 3, scope=WINDOW) -> DataFrame:
    """The ``k`` warmest temperature values of each window graph, with room and sensor; invalid numbers come last."""
    order = [xsd_double("value").desc_nulls_last(), "room", "sensor", "value"]
    rank = F.row_number().over(Window.partitionBy(*scope).orderBy(*order))
    return sensor_values(G, "temp", scope).withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def room_values(spark: SparkSession, base: str) -> DataFrame:
    """Room, sensor and value of every PM10 sensor per 10-second window sliding by 5 seconds."""
    G = window_graphs(spark, base, "10 seconds", "5 seconds", [HAS_SENSOR, HAS_VALUE, VALUE_TYPE])
    return sensor_values(materialize(G))


def graph_union(spark: SparkSession, base: str) -> DataFrame:
    """Set union of the home descriptions and the graph of all messages."""
    homes = g.normalise_home_graph(home_graph(spark, base))
    msgs = triples(spark, base, collapse=False).select(*g.TERM_COLUMNS)
    return homes.unionByName(msgs).distinct()


def graph_profile(spark: SparkSession, base: str) -> DataFrame:
    """Triples, distinct subjects and objects, and the first and last object of every predicate of ``graph_union``."""
    order = fn.term_order("o")
    return graph_union(spark, base).groupBy("p").agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_distinct("s").alias("subjects"),
        F.count_distinct(F.struct("o", "o_kind", "o_dt", "o_lang")).alias("objects"),
        F.min(order)["term"].alias("smallest"),
        F.max(order)["term"].alias("largest"),
    )


def climate_pairs_of(G: DataFrame, scope=WINDOW) -> DataFrame:
    """Each temperature with each humidity of its window that agrees in room and sampling time, where either may be unknown."""

    def measured(kind: str, sensor: str, value: str) -> DataFrame:
        kinds = g.match(G, "?" + sensor, VALUE_TYPE, "?kind", scope).where((F.col("kind") == kind) & (F.col("kind_kind") == "literal"))
        sol = g.join(kinds.select(*scope, sensor).distinct(), g.match(G, "?" + sensor, HAS_VALUE, "?" + value, scope), scope)
        sol = g.optional(sol, g.match(G, "?room", HAS_SENSOR, "?" + sensor, scope, node_object=True).select(*scope, "room", sensor), scope)
        return g.optional(sol, g.match(G, "?" + sensor, SAMPLING_TIME, "?time", scope), scope)

    both = g.compatible_join(measured("temp", "a", "t"), measured("humidity", "b", "h"), [], ["room", "time"], scope)
    return both.select(*scope, "room", "time", "a", "t", "b", "h").distinct()


def identify_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose message leaves the sensor unnamed, with the registered sensor that must have sent them if only one can.

    Candidates are the room's sensors of the same kind that are still in use.
    """
    unnamed = readings(spark, base, F.col("sensor").startswith("_:")).select("msg_id", "sensor", "room", "value_type")
    G = g.normalise_home_graph(home_graph(spark, base))
    typed = g.match(G, "?candidate", RDF_TYPE, SENSOR_CLASS).where(~F.col("candidate").startswith("_:"))
    kinds = g.match(G, "?candidate", VALUE_TYPE, "?value_type").where("value_type_kind = 'literal'").select("candidate", "value_type")
    placed = g.join(g.join(typed, g.match(G, "?room", HAS_SENSOR, "?candidate", node_object=True).select("room", "candidate")), kinds)
    in_use = g.not_exists(placed, g.match(G, "?candidate", REPLACED_BY, "?successor").select("candidate"))
    known = in_use.groupBy("room", "value_type").agg(F.count_distinct("candidate").alias("n"), F.min("candidate").alias("only"))
    return unnamed.join(known, ["room", "value_type"], "left").select(
        "msg_id", "sensor", "room", "value_type", F.coalesce("n", F.lit(0).cast("long")).alias("candidates"), F.when(F.col("n") == 1, F.col("only")).alias("identified")
    )


def datetime_functions(spark: SparkSession, base: str) -> DataFrame:
    """Date and time parts of every sampling-time literal, in the literal's own offset."""
    lex = triples(spark, base, collapse=False).where(F.col("p") == SAMPLING_TIME).select("o").distinct()
    return lex.select("o", *fn.datetime_parts("o"))


def reading_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with its sensor's registered code, room, home and installation time."""
    r = readings(spark, base).select("msg_id", "sensor", "ts", "room")
    return r.join(sensor_registry(spark, base), "sensor", "left").select(
        "msg_id", "sensor", "ts", "room", "sensor_code", "registered_room", "registered_home", "installed_at"
    )


def _registered_sensors(homes: DataFrame) -> DataFrame:
    """Every sensor of the home descriptions with its home."""
    typed = homes.where((F.col("p") == RDF_TYPE) & (F.col("o") == SENSOR_CLASS) & (F.col("o_kind") == "iri"))
    return typed.groupBy(F.col("s").alias("sensor")).agg(F.min("home_id").alias("home_id"))


def silent_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Registered sensors that sent no usable reading over the whole period."""
    use_utc(spark)
    hg = g.normalise_home_graph(home_graph(spark, base), keep_home=True)
    kinds = hg.where(F.col("p") == VALUE_TYPE).groupBy(F.col("s").alias("sensor")).agg(F.min("o").alias("registered_type"))
    heard = readings(spark, base).select("sensor").distinct()
    quiet = _registered_sensors(hg).join(heard, "sensor", "left_anti")
    return quiet.join(kinds, "sensor", "left").select("sensor", "home_id", "registered_type")


def sensor_uptime(spark: SparkSession, base: str) -> DataFrame:
    """Share of each sensor's reporting slots of a day in which it delivered a usable reading.

    Days are cut into slots of the sensor's reporting interval from midnight UTC. Slots that begin after the last
    message of the whole table are not expected yet. Days without any reading have a row too.
    """
    use_utc(spark)
    every = read_table(spark, base, "reporting_intervals").where("interval_s >= 1").select("sensor", "interval_s").distinct()
    sensors = _registered_sensors(g.normalise_home_graph(home_graph(spark, base), keep_home=True)).join(every, "sensor")
    period = sensor_messages(spark, base).agg(F.min("received_at").alias("begin"), F.max("received_at").alias("end"))
    days = period.select("end", F.explode(F.sequence(F.to_date("begin"), F.to_date("end"))).alias("day"))
    slot = F.expr("interval_s * 1000000L")
    in_day = F.ceil(F.lit(86_400_000_000) / slot)
    begun = F.floor((F.unix_micros("end") - F.unix_micros(F.col("day").cast("timestamp"))) / slot) + 1
    expected = sensors.crossJoin(F.broadcast(days)).withColumn("expected", F.least(in_day, begun))  # one row a day

    r = readings(spark, base).select("sensor", "ts").join(every, "sensor")
    since = F.unix_micros("ts") - F.unix_micros(F.date_trunc("day", "ts"))
    heard = r.select("sensor", F.to_date("ts").alias("day"), F.floor(since / slot).alias("slot")).distinct()
    delivered = (
        heard.join(expected.select("sensor", "day", "expected"), ["sensor", "day"]).where("slot < expected")
        .groupBy("sensor", "day").agg(F.count(F.lit(1)).alias("delivered"))
    )
    n = F.coalesce("delivered", F.lit(0).cast("long"))
    return expected.join(delivered, ["sensor", "day"], "left").select(
        "sensor", "day", "home_id", "expected", n.alias("delivered"), (n / F.col("expected")).alias("uptime")
    )
