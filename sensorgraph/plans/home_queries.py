"""Graph queries over the home descriptions: patterns, optional parts, negation, aggregates,
ordering, paths and the SPARQL function library, each as a Spark plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgraph.functions import terms as fn
from sensorgraph.functions.xsd import xsd_datetime, xsd_double
from sensorgraph.operators import graph as g
from sensorgraph.operators.graph import Lit
from sensorgraph.session import ensure_checkpoint_dir, use_utc
from sensorgraph.sources.tables import home_graph
from sensorgraph.vocab import (
    ADJACENT_TO,
    AREA,
    CALIBRATION_OFFSET,
    HAS_SENSOR,
    INSTALLED_AT,
    LOCATED_IN,
    MAINTENANCE,
    PART_OF,
    PERFORMED_AT,
    RDF_TYPE,
    RDFS_LABEL,
    REPLACED_BY,
    ROOM_CLASS,
    SENSOR_ID,
    VALUE_TYPE,
)


def graph(spark: SparkSession, base: str) -> DataFrame:
    """The home descriptions as one set of comparable terms (see ``normalise_home_graph``)."""
    use_utc(spark)
    return g.normalise_home_graph(home_graph(spark, base))


def triple_pattern(spark: SparkSession, base: str) -> DataFrame:
    """``?sensor p:valueType ?type``."""
    return g.match(graph(spark, base), "?sensor", VALUE_TYPE, "?type").select("sensor", "type")


def project_variables(spark: SparkSession, base: str) -> DataFrame:
    """``SELECT ?room ?type`` of a two-pattern match as a bag, counted per distinct row."""
    G = graph(spark, base)
    sol = g.join(g.match(G, "?room", HAS_SENSOR, "?sensor", node_object=True), g.match(G, "?sensor", VALUE_TYPE, "?type"))
    return sol.groupBy("room", "type").agg(F.count("*").alias("n"))


def filter_solutions(spark: SparkSession, base: str) -> DataFrame:
    """``?sensor p:calibrationOffset ?off FILTER(?off < 0)``; a comparison error drops the row."""
    sol = g.match(graph(spark, base), "?sensor", CALIBRATION_OFFSET, "?off")
    x = fn.numeric_value("off")
    return sol.where(x < 0).select("sensor", "off")


def bind_expression(spark: SparkSession, base: str) -> DataFrame:
    """``?room p:area ?area BIND(?area * 2 AS ?area2)``; an error leaves ``area2`` unbound."""
    sol = g.match(graph(spark, base), "?room", AREA, "?area")
    doubled = F.try_multiply(fn.decimal_value("area"), F.lit(2)).try_cast("decimal(38,18)")
    return sol.select("room", "area", doubled.alias("area2"))


def graph_pattern(spark: SparkSession, base: str) -> DataFrame:
    """A chain from places through homes, floors and rooms to formaldehyde sensors.

    Patterns are joined starting from the most selective one (sensors of one kind), so every
    intermediate result is no larger than the answer's fan-out.
    """
    G = graph(spark, base)
    sol = g.match(G, "?sensor", VALUE_TYPE, Lit("HCHO"))
    sol = g.join(sol, g.match(G, "?room", HAS_SENSOR, "?sensor", node_object=True))
    sol = g.join(sol, g.match(G, "?room", PART_OF, "?floor", node_object=True))
    sol = g.join(sol, g.match(G, "?floor", PART_OF, "?home", node_object=True))
    sol = g.join(sol, g.match(G, "?home", LOCATED_IN, "?city"))
    return sol.select("city", "home", "floor", "room", "sensor")


def optional_match(spark: SparkSession, base: str) -> DataFrame:
    """Every sensor with its calibration offsets, or an unbound offset when it has none."""
    G = graph(spark, base)
    sol = g.optional(g.match(G, "?sensor", VALUE_TYPE, "?type"), g.match(G, "?sensor", CALIBRATION_OFFSET, "?off"))
    return sol.select("sensor", "type", "off")


def _rooms(G: DataFrame) -> DataFrame:
    return g.match(G, "?room", RDF_TYPE, ROOM_CLASS)


def _rooms_with(G: DataFrame, kind: str) -> DataFrame:
    return g.join(g.match(G, "?room", HAS_SENSOR, "?s", node_object=True), g.match(G, "?s", VALUE_TYPE, Lit(kind)))


def exists_match(spark: SparkSession, base: str) -> DataFrame:
    """Rooms with at least one formaldehyde sensor."""
    G = graph(spark, base)
    return g.exists(_rooms(G), _rooms_with(G, "HCHO")).select("room").distinct()


def not_exists_match(spark: SparkSession, base: str) -> DataFrame:
    """Rooms with no fine-particle sensor, rooms without sensors included."""
    G = graph(spark, base)
    return g.not_exists(_rooms(G), _rooms_with(G, "PM2p5")).select("room").distinct()


def compatible_join(spark: SparkSession, base: str) -> DataFrame:
    """Two optional-bearing solution sets joined where an unbound offset matches anything."""
    G = graph(spark, base)
    left = g.optional(g.match(G, "?s", VALUE_TYPE, "?t"), g.match(G, "?s", CALIBRATION_OFFSET, "?off"))
    calibrated = g.join(g.match(G, "?s", CALIBRATION_OFFSET, "?off"), g.match(G, "?s", MAINTENANCE, "?m"))
    right = g.optional(g.match(G, "?s", INSTALLED_AT, "?when"), calibrated)
    sol = g.compatible_join(left, right, always=["s"], maybe=["off"])
    return sol.select("s", "t", "when", "off").distinct()


def theta_join(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs of distinct rooms of one home whose areas differ by less than 1.

    A band join: each room meets only rooms of its home in the same or a neighbouring unit bin
    of area, never every room of the home, so a very large home does not square its size.
    """
    G = graph(spark, base)
    rooms = g.join(g.match(G, "?r", PART_OF, "?f", node_object=True), g.match(G, "?f", PART_OF, "?h", node_object=True))
    areas = g.join(g.match(G, "?r", AREA, "?x"), rooms).select("r", "h", "x", fn.decimal_value("x").alias("xv"))
    areas = areas.where(F.col("xv").isNotNull()).withColumn("bin", F.floor("xv"))
    left = areas.select(F.col("r").alias("a"), "h", "x", F.col("xv").alias("av"), F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)).alias("bin"))
    right = areas.select(F.col("r").alias("b"), "h", F.col("x").alias("y"), F.col("xv").alias("bv"), "bin")
    pairs = left.join(right, ["h", "bin"]).where((F.col("a") != F.col("b")) & (F.abs(F.col("av") - F.col("bv")) < 1))
    return pairs.select("a", "b", "x", "y").distinct()


def inline_values(spark: SparkSession, base: str) -> DataFrame:
    """Sensors joined with an inline table of wanted kinds that includes an ``UNDEF`` row."""
    sol = g.match(graph(spark, base), "?sensor", VALUE_TYPE, "?type")
    rows = [(Lit("HCHO"), Lit("formaldehyde")), (Lit("CO"), Lit("carbon monoxide")), (None, Lit("any"))]
    return g.values(sol, rows, ["type", "label"]).select("sensor", "type", "label")


def subquery_join(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rooms joined with a sub-select counting their sensors."""
    G = graph(spark, base)
    labelled = g.join(_rooms(G), g.match(G, "?room", RDFS_LABEL, "?label"))
    counts = g.match(G, "?room", HAS_SENSOR, "?s").groupBy("room").agg(F.count("s").alias("n"))
    sol = labelled.join(counts, "room")
    return sol.select("room", "label", F.col("label_lang").alias("lang"), "n").distinct()


def property_path(spark: SparkSession, base: str) -> DataFrame:
    """``?sensor ^p:hasSensor/p:partOf/p:partOf ?home . ?home (p:locatedIn|p:partOf) ?place``."""
    G = graph(spark, base)
    homes = g.path(G, "sensor", [g.Inverse(HAS_SENSOR), PART_OF, PART_OF], "home")
    places = g.path(G, "home", [g.Alternative((LOCATED_IN, PART_OF))], "place")
    return homes.join(places, "home").select("sensor", "home", "place").distinct()


def path_closure(spark: SparkSession, base: str) -> DataFrame:
    """``p:adjacentTo+``: every room reachable from each room, cycles included once."""
    ensure_checkpoint_dir(spark)
    edges = g.match(graph(spark, base), "?a", ADJACENT_TO, "?b", node_object=True)
    return g.closure(edges, "a", "b")


def place_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Every ancestor of every room through ``p:partOf`` and ``p:locatedIn``, with shortest depth."""
    ensure_checkpoint_dir(spark)
    G = graph(spark, base)
    up = G.where(F.col("p").isin(PART_OF, LOCATED_IN) & (F.col("o_kind") == "iri")).select(
        F.col("s").alias("a"), F.col("o").alias("b")
    )
    reach = g.closure(up, "a", "b", with_depth=True)
    rooms = _rooms(G).select(F.col("room").alias("a")).distinct()
    return reach.join(rooms, "a").select(F.col("a").alias("room"), F.col("b").alias("ancestor"), F.col("depth").cast("int"))


def sensor_successor(spark: SparkSession, base: str) -> DataFrame:
    """Each retired sensor's current replacement through chains of ``p:replacedBy``.

    Chains are followed one step per round from every start at once; a start whose walk meets a
    node with several successors, or comes back to a node already on its path, gets NULL.
    """
    ensure_checkpoint_dir(spark)
    G = graph(spark, base)
    edges = G.where((F.col("p") == REPLACED_BY) & (F.col("o_kind") != "literal")).select("s", "o").distinct()
    out_deg = edges.groupBy("s").agg(F.count("*").alias("deg"), F.min("o").alias("next"))
    walk = out_deg.select(
        F.col("s").alias("start"), F.col("s").alias("node"), F.lit(0).alias("hops"), F.array("s").alias("path")
    ).checkpoint(eager=True)
    done = None
    while True:
        step = walk.join(out_deg.withColumnRenamed("s", "node"), "node", "left")
        cycle = F.array_contains("path", F.col("next"))
        stops = F.col("deg").isNull() | (F.col("deg") > 1) | cycle
        final = F.col("deg").isNull()
        ended = step.where(stops).select(
            "start",
            F.when(final, F.col("node")).alias("current"),
            F.when(final, F.col("hops")).cast("int").alias("hops"),
        ).checkpoint(eager=True)
        done = ended if done is None else done.unionByName(ended).checkpoint(eager=True)
        walk = (
            step.where(~stops)
            .select("start", F.col("next").alias("node"), (F.col("hops") + 1).alias("hops"), F.concat("path", F.array("next")).alias("path"))
            .checkpoint(eager=True)
        )
        if walk.isEmpty():
            break
    return done.select(F.col("start").alias("s"), "current", "hops")


def union_solutions(spark: SparkSession, base: str) -> DataFrame:
    """``{?x p:calibrationOffset ?off} UNION {?x p:installedAt ?when}``, counted per distinct row."""
    G = graph(spark, base)
    sol = g.union(g.match(G, "?x", CALIBRATION_OFFSET, "?off"), g.match(G, "?x", INSTALLED_AT, "?when"))
    return sol.groupBy("x", "off", "when").agg(F.count("*").alias("n"))


def minus_solutions(spark: SparkSession, base: str) -> DataFrame:
    """Sensors never calibrated: ``{?s p:valueType ?type} MINUS {?s p:calibrationOffset ?o}``."""
    G = graph(spark, base)
    return g.minus(g.match(G, "?s", VALUE_TYPE, "?type"), g.match(G, "?s", CALIBRATION_OFFSET, "?o")).select("s", "type")


def distinct_solutions(spark: SparkSession, base: str) -> DataFrame:
    """``SELECT DISTINCT ?type`` over registered sensors."""
    sol = g.match(graph(spark, base), "?sensor", VALUE_TYPE, "?type")
    return sol.select("type", "type_kind", "type_dt", "type_lang").distinct().select("type")


def group_concat(spark: SparkSession, base: str) -> DataFrame:
    """The kinds of each room's sensors joined with spaces, sorted by code point, repeats kept."""
    G = graph(spark, base)
    sol = g.join(g.match(G, "?room", HAS_SENSOR, "?s", node_object=True), g.match(G, "?s", VALUE_TYPE, "?t"))
    return sol.groupBy("room").agg(F.array_join(F.sort_array(F.collect_list("t")), " ").alias("kinds"))


def group_sample(spark: SparkSession, base: str) -> DataFrame:
    """One label per room, repeatably the smallest."""
    G = graph(spark, base)
    sol = g.join(_rooms(G), g.match(G, "?room", RDFS_LABEL, "?l"))
    return sol.groupBy("room").agg(F.min("l").alias("label"))


def having_filter(spark: SparkSession, base: str, more_than: int = 20) -> DataFrame:
    """Homes with more than twenty distinct registered sensors."""
    G = graph(spark, base)
    sol = g.join(g.match(G, "?room", PART_OF, "?f", node_object=True), g.match(G, "?f", PART_OF, "?home", node_object=True))
    sol = g.join(sol, g.match(G, "?room", HAS_SENSOR, "?s"))
    return sol.groupBy("home").agg(F.count_distinct("s").alias("n")).where(F.col("n") > more_than)


def _offset_order():
    x = fn.numeric_value("off")
    invalid_text = F.when(x.isNull(), F.col("off"))
    return [x.isNull().asc(), x.asc(), invalid_text.asc(), F.col("s").asc(), F.col("off").asc(), F.col("off_dt").asc_nulls_first()]


def order_solutions(spark: SparkSession, base: str) -> DataFrame:
    """Sensors by calibration offset, numbers by value and invalid forms last, with a rank."""
    ensure_checkpoint_dir(spark)
    sol = g.match(graph(spark, base), "?s", CALIBRATION_OFFSET, "?off")
    return g.number_rows(sol, _offset_order()).select("rank", "s", "off")


def slice_solutions(spark: SparkSession, base: str, offset: int = 10, limit: int = 20) -> DataFrame:
    """The 11th to 30th earliest-installed sensors, ties by sensor."""
    sol = g.match(graph(spark, base), "?s", INSTALLED_AT, "?when").withColumn("_t", xsd_datetime("when"))
    order = [F.col("_t").asc_nulls_last(), F.col("s").asc(), F.col("when").asc()]
    return g.slice_rows(sol, order, offset, limit).select("rank", "s", "when")


def newest_sensors(spark: SparkSession, base: str) -> DataFrame:
    """The latest installed sensors of each room that also has older ones, with their services since then.

    A sensor without such a service stays, with ``serviced`` unbound. The room's first and last installation times
    tell whether older and newer sensors exist, so a room's sensors are never compared pair by pair.
    """
    G = graph(spark, base)
    sol = g.join(g.match(G, "?room", HAS_SENSOR, "?sensor", node_object=True), g.match(G, "?sensor", INSTALLED_AT, "?installed"))
    sol = sol.withColumn("_at", xsd_datetime("installed"))
    span = sol.groupBy("room").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")).where("_first < _last")
    newest = sol.join(span, "room").where("_at = _last")
    services = g.join(g.match(G, "?sensor", MAINTENANCE, "?m", node_object=True), g.match(G, "?m", PERFORMED_AT, "?serviced"))
    found = g.optional(newest, services, condition=xsd_datetime("serviced") > F.col("_at"))
    return found.select("room", "sensor", "installed", "serviced").distinct()


def _object_terms(G: DataFrame) -> DataFrame:
    return G.select("o", "o_kind", "o_dt", "o_lang").distinct()


def term_functions(spark: SparkSession, base: str) -> DataFrame:
    """STR, LANG, DATATYPE, isIRI, isBlank, isLiteral and isNumeric of every object term."""
    t = _object_terms(graph(spark, base))
    return t.select("o", "o_kind", "o_dt", "o_lang", *fn.describe_term("o", "o_kind", "o_dt", "o_lang"))


def logic_functions(spark: SparkSession, base: str) -> DataFrame:
    """IN, BOUND, COALESCE and IF with three-valued logic over sensors and optional offsets."""
    G = graph(spark, base)
    sol = g.optional(g.match(G, "?s", VALUE_TYPE, "?t"), g.match(G, "?s", CALIBRATION_OFFSET, "?off"))
    x = xsd_double("off")
    return sol.select(
        "s",
        "t",
        "off",
        F.coalesce(F.col("t").isin("PM10", "PM2p5"), F.lit(False)).alias("is_particle"),
        F.col("off").isNotNull().alias("has_off"),
        F.coalesce(x, F.lit(0.0)).alias("off_or_zero"),
        F.when(x.isNotNull(), x > 0).alias("positive"),
    )


def boolean_values(spark: SparkSession, base: str) -> DataFrame:
    """Effective boolean value of every object term, and what FILTER, NOT and IF make of it."""
    t = _object_terms(graph(spark, base)).withColumn("ebv", fn.boolean_value("o"))
    described = t.select("o", "o_kind", "ebv", *fn.describe_term()).distinct()
    kept, choice = F.coalesce("ebv", F.lit(False)), F.when(F.col("ebv"), "yes").when(~F.col("ebv"), "no")
    return described.select("o", "o_kind", "datatype", "lang", "ebv", kept.alias("kept"), (~F.col("ebv")).alias("negated"), choice.alias("choice"))


def cast_functions(spark: SparkSession, base: str) -> DataFrame:
    """xsd:double, xsd:integer and xsd:dateTime casts of every literal; invalid forms give NULL."""
    t = _object_terms(graph(spark, base)).where(F.col("o_kind") == "literal")
    plain = F.col("o_lang").isNull()
    return t.select(
        "o",
        "o_dt",
        "o_lang",
        F.when(plain, xsd_double("o")).alias("as_double"),
        F.when(plain, fn.integer_cast("o", "o_dt")).alias("as_integer"),
        F.when(plain, fn.datetime_with_zone("o")).alias("as_datetime"),
    )


def string_functions(spark: SparkSession, base: str) -> DataFrame:
    """STRLEN, UCASE, LCASE, SUBSTR, STRSTARTS, STRBEFORE and ENCODE_FOR_URI of every label."""
    labels = graph(spark, base).where(F.col("p") == RDFS_LABEL).select(F.col("o").alias("l"), F.col("o_lang").alias("lang")).distinct()
    l = F.col("l")
    return labels.select(
        "l",
        "lang",
        F.char_length(l).cast("int").alias("len"),
        F.upper(l).alias("upper"),
        F.lower(l).alias("lower"),
        F.substring(l, 1, 3).alias("first3"),
        l.startswith("Bed").alias("starts"),
        fn.str_before(l, " ").alias("before"),
        fn.encode_for_uri(l).alias("encoded"),
    )


def regex_functions(spark: SparkSession, base: str) -> DataFrame:
    """REGEX and REPLACE over sensor codes."""
    codes = graph(spark, base).where(F.col("p") == SENSOR_ID).select(F.col("o").alias("code")).distinct()
    return codes.select(
        "code",
        fn.regex("code", "^h[0-9]+-s[0-9]+$", "i").alias("matches"),
        fn.replace("code", "-S([0-9]+)$", "/sensor-$1").alias("rewritten"),
    )


def math_functions(spark: SparkSession, base: str) -> DataFrame:
    """ABS, ROUND, CEIL, FLOOR, multiplication and division by zero of calibration offsets."""
    rows = graph(spark, base).where(F.col("p") == CALIBRATION_OFFSET).select("s", "o").distinct()
    x = xsd_double("o")
    return rows.select(
        "s",
        "o",
        F.abs(x).alias("ab"),
        fn.sparql_round(x).alias("rnd"),
        fn.whole(x, F.ceil(x)).alias("up"),
        fn.whole(x, F.floor(x)).alias("down"),
        (x * F.lit(1.5)).alias("scaled"),
        F.try_divide(x, F.lit(0.0)).alias("ratio"),
    )


def hash_functions(spark: SparkSession, base: str) -> DataFrame:
    """MD5, SHA-1 and SHA-256 of every sensor IRI."""
    G = graph(spark, base)
    s = G.where((F.col("p") == VALUE_TYPE) & ~F.col("s").startswith("_:")).select("s").distinct()
    return s.select("s", F.md5("s").alias("md5"), F.sha1("s").alias("sha1"), F.sha2("s", 256).alias("sha256"))


def sensor_registry(spark: SparkSession, base: str) -> DataFrame:
    """Per registered sensor IRI: code, registering room and home, and installation time."""
    G = g.normalise_home_graph(home_graph(spark, base), keep_home=True)
    iri = ~F.col("s").startswith("_:")
    code = G.where((F.col("p") == SENSOR_ID) & iri).groupBy(F.col("s").alias("sensor")).agg(F.min("o").alias("sensor_code"))
    placed = (
        G.where((F.col("p") == HAS_SENSOR) & (F.col("o_kind") == "iri"))
        .groupBy(F.col("o").alias("sensor"))
        .agg(F.min("s").alias("registered_room"), F.min("home_id").alias("registered_home"))
    )
    installed = (
        G.where((F.col("p") == INSTALLED_AT) & iri)
        .groupBy(F.col("s").alias("sensor"))
        .agg(F.min(xsd_datetime("o")).alias("installed_at"))
    )
    return code.join(placed, "sensor", "full").join(installed, "sensor", "full")


# Expected results stated in DuckDB SQL over the ``home_graph`` table, each stating what one query
# above returns. They share the normalised graph ``g`` (blank nodes scoped by home, tags
# lower-cased, plain literals typed xsd:string).
_XS = "http://www.w3.org/2001/XMLSchema#"
_P = "http://hem.org/predicate#"
_RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
HOME_GRAPH_CTE = f"""
WITH RECURSIVE g AS (
  SELECT DISTINCT
    CASE WHEN starts_with(s, '_:') THEN '_:' || home_id || ':' || substr(s, 3) ELSE s END AS s,
    p,
    CASE WHEN o_kind = 'bnode' THEN '_:' || home_id || ':' || substr(o, 3) ELSE o END AS o,
    o_kind,
    CASE WHEN o_kind = 'literal' AND o_dt IS NULL AND o_lang IS NULL THEN '{_XS}string' ELSE o_dt END AS o_dt,
    lower(o_lang) AS o_lang
  FROM home_graph),
num AS (
  SELECT *, CASE WHEN o_kind = 'literal' AND (
      (o_dt = '{_XS}integer' AND regexp_full_match(trim(o, ' \t\r\n'), '[+-]?[0-9]+'))
   OR (o_dt = '{_XS}decimal' AND regexp_full_match(trim(o, ' \t\r\n'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
   OR (o_dt IN ('{_XS}double', '{_XS}float') AND regexp_full_match(trim(o, ' \t\r\n'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')))
    THEN try_cast(trim(o, ' \t\r\n') AS DOUBLE) END AS x
  FROM g)
"""

SENSOR_KINDS_SQL = HOME_GRAPH_CTE + f"SELECT s AS sensor, o AS type FROM g WHERE p = '{_P}valueType'"

ROOM_KIND_COUNTS_SQL = HOME_GRAPH_CTE + f"""
SELECT a.s AS room, b.o AS type, count(*) AS n
FROM g a JOIN g b ON b.s = a.o AND a.o_kind <> 'literal'
WHERE a.p = '{_P}hasSensor' AND b.p = '{_P}valueType'
GROUP BY 1, 2"""

NEGATIVE_OFFSETS_SQL = HOME_GRAPH_CTE + f"SELECT s AS sensor, o AS off FROM num WHERE p = '{_P}calibrationOffset' AND x < 0"

SENSORS_WITH_OFFSETS_SQL = HOME_GRAPH_CTE + f"""
SELECT a.s AS sensor, a.o AS type, b.o AS off
FROM g a LEFT JOIN g b ON b.s = a.s AND b.p = '{_P}calibrationOffset'
WHERE a.p = '{_P}valueType'"""

_ROOMS_WITH = f"""
SELECT DISTINCT r.s AS room FROM g r
WHERE r.p = '{_RDF}type' AND r.o = '{_P}Room' AND r.o_kind <> 'literal' AND {{neg}} EXISTS (
  SELECT 1 FROM g h JOIN g v ON v.s = h.o
  WHERE h.s = r.s AND h.p = '{_P}hasSensor' AND h.o_kind <> 'literal' AND v.p = '{_P}valueType'
    AND v.o = '{{kind}}' AND v.o_kind = 'literal' AND v.o_dt = '{_XS}string' AND v.o_lang IS NULL)"""
ROOMS_WITH_FORMALDEHYDE_SQL = HOME_GRAPH_CTE + _ROOMS_WITH.format(neg="", kind="HCHO")
ROOMS_WITHOUT_FINE_PARTICLES_SQL = HOME_GRAPH_CTE + _ROOMS_WITH.format(neg="NOT", kind="PM2p5")

UNCALIBRATED_SENSORS_SQL = HOME_GRAPH_CTE + f"""
SELECT a.s, a.o AS type FROM g a
WHERE a.p = '{_P}valueType' AND NOT EXISTS (SELECT 1 FROM g b WHERE b.s = a.s AND b.p = '{_P}calibrationOffset')"""

REGISTERED_KINDS_SQL = HOME_GRAPH_CTE + f"SELECT o AS type FROM (SELECT DISTINCT o, o_kind, o_dt, o_lang FROM g WHERE p = '{_P}valueType')"

ROOM_KINDS_JOINED_SQL = HOME_GRAPH_CTE + f"""
SELECT h.s AS room, string_agg(v.o, ' ' ORDER BY v.o) AS kinds
FROM g h JOIN g v ON v.s = h.o AND h.o_kind <> 'literal'
WHERE h.p = '{_P}hasSensor' AND v.p = '{_P}valueType'
GROUP BY h.s"""

ROOM_FIRST_LABEL_SQL = HOME_GRAPH_CTE + f"""
SELECT t.s AS room, min(l.o) AS label FROM g t JOIN g l ON l.s = t.s
WHERE t.p = '{_RDF}type' AND t.o = '{_P}Room' AND t.o_kind <> 'literal' AND l.p = 'http://www.w3.org/2000/01/rdf-schema#label'
GROUP BY t.s"""

HOMES_OVER_TWENTY_SENSORS_SQL = HOME_GRAPH_CTE + f"""
SELECT f.o AS home, count(DISTINCT h.o) AS n
FROM g r JOIN g f ON f.s = r.o JOIN g h ON h.s = r.s
WHERE r.p = '{_P}partOf' AND r.o_kind <> 'literal' AND f.p = '{_P}partOf' AND f.o_kind <> 'literal'
  AND h.p = '{_P}hasSensor'
GROUP BY f.o HAVING count(DISTINCT h.o) > 20"""

OFFSETS_OR_INSTALLS_SQL = HOME_GRAPH_CTE + f"""
SELECT x, off, "when", count(*) AS n FROM (
  SELECT s AS x, o AS off, NULL AS "when" FROM g WHERE p = '{_P}calibrationOffset'
  UNION ALL
  SELECT s, NULL, o FROM g WHERE p = '{_P}installedAt')
GROUP BY ALL"""

SENSOR_HASHES_SQL = HOME_GRAPH_CTE + f"""
SELECT s, md5(s) AS md5, sha1(s) AS sha1, sha256(s) AS sha256
FROM (SELECT DISTINCT s FROM g WHERE p = '{_P}valueType' AND NOT starts_with(s, '_:'))"""

SENSOR_CODE_PATTERNS_SQL = HOME_GRAPH_CTE + f"""
SELECT code, regexp_full_match(code, 'h[0-9]+-s[0-9]+', 'i') AS matches,
       regexp_replace(code, '-S([0-9]+)$', '/sensor-\\1', 'g') AS rewritten
FROM (SELECT DISTINCT o AS code FROM g WHERE p = '{_P}sensorID')"""

FORMALDEHYDE_CHAINS_SQL = HOME_GRAPH_CTE + f"""
SELECT c.o AS city, c.s AS home, h.o AS floor, r.s AS room, v.s AS sensor
FROM g v
JOIN g r ON r.o = v.s AND r.p = '{_P}hasSensor' AND r.o_kind <> 'literal'
JOIN g h ON h.s = r.s AND h.p = '{_P}partOf' AND h.o_kind <> 'literal'
JOIN g f ON f.s = h.o AND f.p = '{_P}partOf' AND f.o_kind <> 'literal'
JOIN g c ON c.s = f.o AND c.p = '{_P}locatedIn'
WHERE v.p = '{_P}valueType' AND v.o = 'HCHO' AND v.o_kind = 'literal' AND v.o_dt = '{_XS}string' AND v.o_lang IS NULL
  AND c.s = f.o"""

SENSOR_HOMES_AND_PLACES_SQL = HOME_GRAPH_CTE + f"""
SELECT DISTINCT r.o AS sensor, f.o AS home, x.o AS place
FROM g r
JOIN g h ON h.s = r.s AND h.p = '{_P}partOf' AND h.o_kind <> 'literal'
JOIN g f ON f.s = h.o AND f.p = '{_P}partOf' AND f.o_kind <> 'literal'
JOIN g x ON x.s = f.o AND x.p IN ('{_P}locatedIn', '{_P}partOf')
WHERE r.p = '{_P}hasSensor' AND r.o_kind <> 'literal'"""

LABELLED_ROOM_SENSOR_COUNTS_SQL = HOME_GRAPH_CTE + f"""
SELECT DISTINCT r.s AS room, l.o AS label, l.o_lang AS lang, c.n
FROM g r
JOIN g l ON l.s = r.s AND l.p = 'http://www.w3.org/2000/01/rdf-schema#label'
JOIN (SELECT s, count(o) AS n FROM g WHERE p = '{_P}hasSensor' GROUP BY s) c ON c.s = r.s
WHERE r.p = '{_RDF}type' AND r.o = '{_P}Room' AND r.o_kind <> 'literal'"""

ADJACENCY_CLOSURE_SQL = HOME_GRAPH_CTE + f""",
e AS (SELECT DISTINCT s AS a, o AS b FROM g WHERE p = '{_P}adjacentTo' AND o_kind <> 'literal'),
r(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a)
SELECT a, b FROM r"""

ROOM_ANCESTORS_SQL = HOME_GRAPH_CTE + f""",
e AS (SELECT DISTINCT s AS a, o AS b FROM g WHERE p IN ('{_P}partOf', '{_P}locatedIn') AND o_kind = 'iri'),
r(room, ancestor, depth) AS (
  SELECT a, b, 1 FROM e WHERE a IN (SELECT s FROM g WHERE p = '{_RDF}type' AND o = '{_P}Room' AND o_kind <> 'literal')
  UNION SELECT r.room, e.b, r.depth + 1 FROM r JOIN e ON r.ancestor = e.a WHERE r.depth < 64)
SELECT room, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY room, ancestor"""

OFFSET_ARITHMETIC_SQL = HOME_GRAPH_CTE + f""",
v AS (SELECT DISTINCT s, o,
        CASE WHEN regexp_full_match(trim(o, ' \t\r\n'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(trim(o, ' \t\r\n') AS DOUBLE) END AS x
      FROM g WHERE p = '{_P}calibrationOffset')
SELECT s, o, abs(x) AS ab, floor(x + 0.5) AS rnd, CAST(ceil(x) AS DOUBLE) AS up, CAST(floor(x) AS DOUBLE) AS down,
       x * 1.5 AS scaled, CAST(NULL AS DOUBLE) AS ratio
FROM v"""

DOUBLED_AREAS_SQL = HOME_GRAPH_CTE + f"""
SELECT s AS room, o AS area,
       CAST(CASE WHEN x IS NOT NULL THEN try_cast(trim(o, ' \t\r\n') AS DECIMAL(38, 18)) + try_cast(trim(o, ' \t\r\n') AS DECIMAL(38, 18)) END AS DECIMAL(38, 18)) AS area2
FROM num WHERE p = '{_P}area'"""

SIMILAR_ROOM_AREAS_SQL = HOME_GRAPH_CTE + f""",
a AS (SELECT n.s AS r, n.o AS x, CAST(trim(n.o, ' \t\r\n') AS DECIMAL(38, 18)) AS v, f.o AS h
      FROM num n
      JOIN g p ON p.s = n.s AND p.p = '{_P}partOf' AND p.o_kind <> 'literal'
      JOIN g f ON f.s = p.o AND f.p = '{_P}partOf' AND f.o_kind <> 'literal'
      WHERE n.p = '{_P}area' AND n.x IS NOT NULL)
SELECT DISTINCT l.r AS a, r.r AS b, l.x AS x, r.x AS y FROM a l JOIN a r ON l.h = r.h
WHERE l.r <> r.r AND abs(l.v - r.v) < 1"""

WANTED_KINDS_SQL = HOME_GRAPH_CTE + f"""
SELECT a.s AS sensor, coalesce(v.type, a.o) AS type, v.label
FROM g a JOIN (VALUES ('HCHO', 'formaldehyde'), ('CO', 'carbon monoxide'), (NULL, 'any')) v(type, label)
  ON v.type IS NULL OR (a.o = v.type AND a.o_kind = 'literal' AND a.o_dt = '{_XS}string' AND a.o_lang IS NULL)
WHERE a.p = '{_P}valueType'"""

COMPATIBLE_OFFSETS_SQL = HOME_GRAPH_CTE + f""",
l AS (SELECT a.s, a.o AS t, b.o AS off, b.o_dt AS off_dt, b.o_lang AS off_lang
      FROM g a LEFT JOIN g b ON b.s = a.s AND b.p = '{_P}calibrationOffset' WHERE a.p = '{_P}valueType'),
c AS (SELECT c.s, c.o AS off, c.o_dt AS off_dt, c.o_lang AS off_lang
      FROM g c JOIN g m ON m.s = c.s AND m.p = '{_P}maintenance' WHERE c.p = '{_P}calibrationOffset'),
r AS (SELECT w.s, w.o AS "when", c.off, c.off_dt, c.off_lang FROM g w LEFT JOIN c ON c.s = w.s WHERE w.p = '{_P}installedAt')
SELECT DISTINCT l.s, l.t, r."when", coalesce(l.off, r.off) AS off
FROM l JOIN r ON l.s = r.s AND (l.off IS NULL OR r.off IS NULL OR
  (l.off = r.off AND l.off_dt IS NOT DISTINCT FROM r.off_dt AND l.off_lang IS NOT DISTINCT FROM r.off_lang))"""

OFFSETS_IN_ORDER_SQL = HOME_GRAPH_CTE + f"""
SELECT row_number() OVER (ORDER BY x IS NULL, x, CASE WHEN x IS NULL THEN o END, s, o, o_dt) AS rank, s, o AS off
FROM num WHERE p = '{_P}calibrationOffset'"""

INSTALLS_PAGE_SQL = HOME_GRAPH_CTE + f"""
SELECT rank, s, "when" FROM (
  SELECT row_number() OVER (ORDER BY try_cast(o AS TIMESTAMPTZ) NULLS LAST, s, o) AS rank, s, o AS "when"
  FROM g WHERE p = '{_P}installedAt')
WHERE rank > 10 AND rank <= 30"""

OBJECT_TERMS_SQL = HOME_GRAPH_CTE + f"""
SELECT o, o_kind, o_dt, o_lang,
  CASE WHEN o_kind <> 'bnode' THEN o END AS str,
  CASE WHEN o_kind = 'literal' THEN coalesce(o_lang, '') END AS lang,
  CASE WHEN o_kind = 'literal' THEN CASE WHEN o_lang IS NOT NULL THEN '{_RDF}langString' ELSE coalesce(o_dt, '{_XS}string') END END AS datatype,
  o_kind = 'iri' AS is_iri, o_kind = 'bnode' AS is_blank, o_kind = 'literal' AS is_literal,
  coalesce(x IS NOT NULL, false) AS is_numeric
FROM (SELECT DISTINCT o, o_kind, o_dt, o_lang, x FROM num)"""

_DOUBLE_FORM = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIMMED = "trim(o, ' \t\r\n')"

LITERAL_CASTS_SQL = HOME_GRAPH_CTE + f"""
SELECT o, o_dt, o_lang,
  CASE WHEN o_lang IS NULL AND regexp_full_match({_TRIMMED}, '{_DOUBLE_FORM}') THEN try_cast({_TRIMMED} AS DOUBLE) END AS as_double,
  CASE WHEN o_lang IS NULL THEN coalesce(
    CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?[0-9]+') THEN try_cast({_TRIMMED} AS BIGINT) END,
    CASE WHEN o_dt = '{_XS}decimal' AND regexp_full_match({_TRIMMED}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN CAST(trunc(try_cast({_TRIMMED} AS DECIMAL(38, 18))) AS BIGINT) END,
    CASE WHEN o_dt IN ('{_XS}double', '{_XS}float') AND regexp_full_match({_TRIMMED}, '{_DOUBLE_FORM}')
         THEN CAST(trunc(try_cast({_TRIMMED} AS DOUBLE)) AS BIGINT) END) END AS as_integer,
  CASE WHEN o_lang IS NULL AND regexp_full_match({_TRIMMED},
         '-?[0-9]{{4,}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
       THEN timezone('UTC', try_cast({_TRIMMED} AS TIMESTAMPTZ)) END AS as_datetime
FROM (SELECT DISTINCT o, o_dt, o_lang FROM g WHERE o_kind = 'literal')"""

OFFSET_LOGIC_SQL = HOME_GRAPH_CTE + f""",
v AS (SELECT a.s, a.o AS t, b.o AS off,
        CASE WHEN regexp_full_match(trim(b.o, ' \t\r\n'), '{_DOUBLE_FORM}') THEN try_cast(trim(b.o, ' \t\r\n') AS DOUBLE) END AS x
      FROM g a LEFT JOIN g b ON b.s = a.s AND b.p = '{_P}calibrationOffset' WHERE a.p = '{_P}valueType')
SELECT s, t, off, coalesce(t IN ('PM10', 'PM2p5'), false) AS is_particle, off IS NOT NULL AS has_off,
       coalesce(x, 0.0) AS off_or_zero, CASE WHEN x IS NOT NULL THEN x > 0 END AS positive
FROM v"""

LABEL_STRINGS_SQL = HOME_GRAPH_CTE + f"""
SELECT l, lang, CAST(length(l) AS INTEGER) AS len, upper(l) AS upper, lower(l) AS lower, substring(l, 1, 3) AS first3,
       starts_with(l, 'Bed') AS starts, CASE WHEN contains(l, ' ') THEN split_part(l, ' ', 1) ELSE '' END AS before,
       url_encode(l) AS encoded
FROM (SELECT DISTINCT o AS l, o_lang AS lang FROM g WHERE p = 'http://www.w3.org/2000/01/rdf-schema#label')"""
