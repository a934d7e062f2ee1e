"""Graph operators: windowed merging, the PM10 query per window, and SPARQL join semantics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tables import rows
from sensorgraph.operators import graph as g
from sensorgraph.operators import ingest
from sensorgraph.operators.graph import Lit
from sensorgraph.operators.windows import windowed
from sensorgraph.plans.message_graph import merge, sensor_values

HEAD = '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:p="http://hem.org/predicate#">'
T0 = dt.datetime(2024, 1, 1)


def reading(second, room, sensor, kind, value):
    """A made-up one-sensor message sampled ``second`` seconds after midnight."""
    when = (T0 + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return (
        HEAD + '<rdf:Description rdf:about="http://hem.org/room#%s"><p:hasSensor rdf:resource="http://hem.org/sensor#%s"/>'
        '</rdf:Description><rdf:Description rdf:about="http://hem.org/sensor#%s"><p:valueType>%s</p:valueType>'
        "<p:hasValue>%s</p:hasValue><p:samplingTime>%s</p:samplingTime></rdf:Description></rdf:RDF>"
    ) % (room, sensor, sensor, kind, value, when)


WINDOWED = [
    (1, 1, "bedroom_1", "s1", "PM10", 78),
    (2, 3, "bedroom_1", "s1", "PM10", 78),
    (3, 6, "bedroom_1", "s1", "PM10", 150),
    (4, 7, "bedroom_10", "s2", "PM10", 78),
    (5, 10, "kitchen", "s3", "temp", 20),
]


def window_triples(spark):
    data = [(i, 0, T0, reading(sec, room, s, k, v)) for i, sec, room, s, k, v in WINDOWED]
    parsed = ingest.parse_documents(spark.createDataFrame(data, "msg_id long, home_id long, received_at timestamp, doc string"))
    return ingest.to_triples(parsed)


def _answers(G):
    sol = sensor_values(G).collect()
    out = {}
    for r in sol:
        out.setdefault(int(r["window_start"].timestamp() - T0.replace(tzinfo=dt.timezone.utc).timestamp()), set()).add(
            (r["room"].split("#")[1], r["value"])
        )
    return out


def test_tumbling_window_graphs(spark):
    G = merge(windowed(window_triples(spark), "5 seconds"), ["window_start", "window_end"])
    sizes = {int(r["window_start"].timestamp() - T0.replace(tzinfo=dt.timezone.utc).timestamp()): r["n"] for r in G.groupBy("window_start").count().withColumnRenamed("count", "n").collect()}
    assert sizes == {0: 5, 5: 8, 10: 4}
    assert _answers(G) == {0: {("bedroom_1", "78")}, 5: {("bedroom_1", "150"), ("bedroom_10", "78")}}


def test_sliding_window_graphs(spark):
    G = merge(windowed(window_triples(spark), "10 seconds", "5 seconds"), ["window_start", "window_end"])
    sizes = {int(r["window_start"].timestamp() - T0.replace(tzinfo=dt.timezone.utc).timestamp()): r["count"] for r in G.groupBy("window_start").count().collect()}
    assert sizes == {-5: 5, 0: 11, 5: 12, 10: 4}
    assert _answers(G) == {
        -5: {("bedroom_1", "78")},
        0: {("bedroom_1", "78"), ("bedroom_1", "150"), ("bedroom_10", "78")},
        5: {("bedroom_1", "150"), ("bedroom_10", "78")},
    }


def test_merging_is_idempotent(spark):
    G = merge(windowed(window_triples(spark), "5 seconds"), ["window_start", "window_end"])
    again = merge(G.unionByName(G), ["window_start", "window_end"])
    assert rows(again) == rows(G)


def graph_of(spark, triples_):
    return spark.createDataFrame(
        [(s, p, o, k, dt_, lang) for s, p, o, k, dt_, lang in triples_], "s string, p string, o string, o_kind string, o_dt string, o_lang string"
    )


XS = "http://www.w3.org/2001/XMLSchema#string"


def test_compatible_join_minus_and_values(spark):
    G = graph_of(
        spark,
        [
            ("a", "type", "PM10", "literal", XS, None),
            ("b", "type", "CO", "literal", XS, None),
            ("a", "off", "1", "literal", XS, None),
            ("a", "when", "t1", "literal", XS, None),
            ("b", "when", "t2", "literal", XS, None),
            ("b", "off", "2", "literal", XS, None),
            ("b", "maint", "m", "iri", None, None),
        ],
    )
    left = g.optional(g.match(G, "?s", "type", "?t"), g.match(G, "?s", "off", "?off"))
    right = g.optional(g.match(G, "?s", "when", "?w"), g.join(g.match(G, "?s", "off", "?off"), g.match(G, "?s", "maint", "?m")))
    got = rows(g.compatible_join(left, right, always=["s"], maybe=["off"]).select("s", "t", "w", "off"))
    assert got == [("a", "PM10", "t1", "1"), ("b", "CO", "t2", "2")]
    assert rows(g.minus(g.match(G, "?s", "type", "?t"), g.match(G, "?s", "maint", "?m")).select("s")) == [("a",)]
    assert g.minus(g.match(G, "?s", "type", "?t"), g.match(G, "?x", "maint", "?m")).count() == 2
    vals = g.values(g.match(G, "?s", "type", "?t"), [(Lit("CO"), Lit("carbon")), (None, Lit("any"))], ["t", "label"])
    assert rows(vals.select("s", "label")) == [("a", "any"), ("b", "any"), ("b", "carbon")]


def test_closure_stops_on_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "b")], "a string, b string")
    got = g.closure(edges, "a", "b", with_depth=True)
    pairs = {(r["a"], r["b"]): r["depth"] for r in got.collect()}
    assert set(pairs) == {(x, y) for x in "abc" for y in "abcd"}
    assert pairs[("a", "d")] == 3 and pairs[("a", "a")] == 3 and pairs[("c", "d")] == 1


def test_number_rows_is_a_total_order_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("x"))
    ranked = g.number_rows(df, [F.col("x").asc()]).collect()
    assert sorted((r["rank"], r["x"]) for r in ranked) == [(i + 1, i) for i in range(5000)]
    page = g.slice_rows(df, [F.col("x").asc()], 10, 20).collect()
    assert sorted((r["rank"], r["x"]) for r in page) == [(i + 1, i) for i in range(10, 30)]


def test_paths_and_reachability(spark):
    G = graph_of(
        spark,
        [
            ("r", "hasSensor", "s", "iri", None, None),
            ("r", "partOf", "f", "iri", None, None),
            ("f", "partOf", "h", "iri", None, None),
            ("h", "locatedIn", "c", "iri", None, None),
            ("h", "label", "Home", "literal", XS, None),
            ("c", "next", "c", "iri", None, None),
        ],
    )
    seq = g.path(G, "sensor", [g.Inverse("hasSensor"), "partOf", "partOf"], "home")
    assert rows(seq) == [("s", "h")]
    alt = g.path(G, "x", [g.Alternative(("partOf", "locatedIn"))], "y")
    assert rows(alt.select("x", "y")) == [("f", "h"), ("h", "c"), ("r", "f")]
    other = g.path(G, "x", [g.NotIn(("partOf", "hasSensor", "next"))], "y")
    assert rows(other.select("x", "y")) == [("h", "c")]  # literals are not path nodes
    plus = rows(g.reachable(G, "partOf", "+"))
    assert plus == [("f", "h"), ("r", "f"), ("r", "h")]
    star = dict.fromkeys(rows(g.reachable(G, "partOf", "*")))
    assert ("s", "s") in star and ("r", "h") in star and ("c", "c") in star
    opt = rows(g.reachable(G, "partOf", "?"))
    assert ("r", "h") not in opt and ("r", "f") in opt and ("h", "h") in opt


def solutions(spark, kind, *found):
    """Made-up solutions (?x, ?v) whose ?v are terms (text, kind, language)."""
    data = [(x, v and v[0], v and v[1], None, v and v[2]) for x, v in found]
    return spark.createDataFrame(data, f"{kind} string, v string, v_kind string, v_dt string, v_lang string")


def test_joins_compare_whole_terms(spark):
    left = solutions(spark, "x", ("a", ("Bad", "literal", "de")), ("b", ("Bad", "literal", "en")), ("c", ("Bad", "iri", None)))
    right = solutions(spark, "y", ("r", ("Bad", "literal", "en")))
    assert rows(g.join(left, right).select("x", "y")) == [("b", "r")]
    assert rows(g.optional(left, right).select("x", "y")) == [("a", None), ("b", "r"), ("c", None)]
    assert rows(g.exists(left, right).select("x")) == [("b",)]
    assert rows(g.not_exists(left, right).select("x")) == rows(g.minus(left, right).select("x")) == [("a",), ("c",)]
    nodes = spark.createDataFrame([("Bad", 1)], "v string, n int")  # subjects, so no literals
    assert rows(g.join(left, nodes).select("x", "n")) == [("c", 1)]


def test_conditions_see_both_sides(spark):
    left = spark.createDataFrame([("a", 1), ("b", 5)], "room string, low int")
    right = spark.createDataFrame([("a", 2), ("a", 0), ("b", 4)], "room string, high int")
    above = F.col("high") > F.col("low")
    assert rows(g.optional(left, right, condition=above)) == [("a", 1, 2), ("b", 5, None)]
    assert rows(g.exists(left, right, condition=above)) == [("a", 1)]
    assert rows(g.not_exists(left, right, condition=above)) == [("b", 5)]


def test_minus_with_unbound_variables(spark):
    left = spark.createDataFrame([("a", "1"), ("b", None), (None, None), ("c", "3")], "x string, y string")
    right = spark.createDataFrame([("a", None), ("b", "2"), ("c", "4")], "x string, y string")
    assert rows(g.minus(left, right)) == [(None, None), ("c", "3")] or rows(g.minus(left, right)) == [("c", "3"), (None, None)]


def test_repeated_variable_matches_no_literal(spark):
    columns = "s string, p string, o string, o_kind string, o_dt string, o_lang string"
    G = spark.createDataFrame([("n", "p", "n", "literal", None, None), ("m", "p", "m", "iri", None, None)], columns)
    assert rows(g.match(G, "?x", "p", "?x")) == [("m",)]
