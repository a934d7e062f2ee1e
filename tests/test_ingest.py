"""Messages to readings and rejects: hand-built edge cases, and a brute-force check on odd data."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from tables import rows
from sensorgraph.operators import filters, ingest
from sensorgraph.operators.rdfxml import NotRdfXml, triples
from sensorgraph.operators.ranking import pair_climate, rank_aqi, scored_pollutants
from sensorgraph.operators.windows import windowed
from sensorgraph.vocab import HAS_SENSOR, HAS_VALUE, SAMPLING_TIME, VALUE_TYPE

HEAD = '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:p="http://hem.org/predicate#">'
SCHEMA = "msg_id long, home_id long, received_at timestamp, doc string"
T0 = dt.datetime(2025, 3, 1, 0, 0, 0)


def message(room, sensors, when="2025-03-01T00:00:01Z"):
    """A made-up sensor message; ``sensors`` is a list of (name, type, value)."""
    links = "".join('<p:hasSensor rdf:resource="http://hem.org/sensor#%s"/>' % s for s, _, _ in sensors)
    body = "".join(
        '<rdf:Description rdf:about="http://hem.org/sensor#%s"><p:valueType>%s</p:valueType>%s'
        "<p:samplingTime>%s</p:samplingTime></rdf:Description>" % (s, t, "" if v is None else "<p:hasValue>%s</p:hasValue>" % v, when)
        for s, t, v in sensors
    )
    return HEAD + '<rdf:Description rdf:about="http://hem.org/room#%s">%s</rdf:Description>%s</rdf:RDF>' % (room, links, body)


# Made-up deliveries covering the edge cases: copies, two sensors, bad values, broken XML.
MESSAGES = [
    (1, 0, T0, message("bedroom_1", [("s1", "PM10", "78")])),
    (1, 0, T0, message("bedroom_1", [("s1", "PM10", "78")])),  # redelivered copy
    (2, 0, T0, message("bedroom_1", [("s2", "temp", "20"), ("s3", "humidity", "50")])),
    (3, 0, T0, message("bedroom_10", [("s4", "PM10", "300")])),
    (4, None, T0, message("kitchen", [("NO2_a", "temp", "21")])),
    (5, 1, T0, message("kitchen", [("s5", "CO2", "900")])),
    (6, 1, T0, message("kitchen", [("s6", "PM10", None)])),
    (7, 1, T0, message("kitchen", [("s7", "PM10", "abc")])),
    (8, 1, T0, message("kitchen", [("s8", "PM10", "78")])[:120]),
    (9, 1, T0, message("kitchen", [("s9", "PM10", " 12 ")], when="not a time")),
]


def parsed(spark):
    return ingest.parse_documents(spark.createDataFrame(MESSAGES, SCHEMA), keep_doc=True)


def test_readings_and_rejects(spark):
    p = parsed(spark)
    got = {(r["msg_id"], r["sensor"].split("#")[1]): (r["value_type"], r["value"], r["room"].split("#")[1] if r["room"] else None) for r in ingest.to_readings(p).collect()}
    assert got == {
        (1, "s1"): ("PM10", 78.0, "bedroom_1"),
        (2, "s2"): ("temp", 20.0, "bedroom_1"),
        (2, "s3"): ("humidity", 50.0, "bedroom_1"),
        (3, "s4"): ("PM10", 300.0, "bedroom_10"),
        (4, "NO2_a"): ("temp", 21.0, "kitchen"),
        (5, "s5"): ("CO2", 900.0, "kitchen"),
        (9, "s9"): ("PM10", 12.0, "kitchen"),
    }
    reasons = {r["msg_id"]: r["reason"] for r in ingest.quarantine(p).collect()}
    assert reasons == {6: "missing_value", 7: "not_numeric", 8: "malformed"}
    ts = {r["msg_id"]: r["ts"] for r in ingest.to_readings(p).collect()}
    assert ts[9] == T0 and ts[1] == dt.datetime(2025, 3, 1, 0, 0, 1)


def test_text_filters(spark):
    m = spark.createDataFrame(MESSAGES, SCHEMA)
    room = {r["msg_id"] for r in filters.in_room(m, "http://hem.org/room#bedroom_1").collect()}
    assert room == {1, 2}
    pollutant = {r["msg_id"] for r in filters.pollutants(m).collect()}
    assert 5 not in pollutant and 4 in pollutant  # CO2 alone fails; a sensor named NO2_a passes


def test_ranking_drops_non_pollutants_and_pairs_need_both_kinds(spark):
    r = ingest.to_readings(parsed(spark))
    ranked = rank_aqi(windowed(scored_pollutants(r), "1 day"), ["window_start", "room"], k=10)
    assert {x["sensor"].split("#")[1] for x in ranked.collect()} == {"s1", "s4", "s9"}
    pairs = pair_climate(windowed(r.where(F.col("room").isNotNull()), "1 day"), ["window_start", "room"]).collect()
    assert [(p["room"].split("#")[1], p["t"], p["h"]) for p in pairs] == [("bedroom_1", 20.0, 50.0)]


def test_latest_temperature_wins(spark):
    later = dt.datetime(2025, 3, 1, 0, 0, 3)
    data = [
        (1, 0, T0, message("a", [("t1", "temp", "10")], "2025-03-01T00:00:01Z")),
        (2, 0, T0, message("a", [("t2", "temp", "30")], "2025-03-01T00:00:03Z")),
        (3, 0, later, message("a", [("h1", "humidity", "40")], "2025-03-01T00:00:02Z")),
        (4, 0, T0, message("b", [("t3", "temp", "10")])),
    ]
    r = ingest.to_readings(ingest.parse_documents(spark.createDataFrame(data, SCHEMA)))
    got = rows(pair_climate(windowed(r, "5 seconds"), ["window_start", "room"]).select("room", "t", "h"))
    assert got == [("http://hem.org/room#a", 30.0, 40.0)]


DOUBLE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATETIME = re.compile(r"^-?[0-9]{4,}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def _double(o):
    t = o.strip(" \t\r\n")
    if not DOUBLE.match(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def _time(o):
    t = o.strip(" \t\r\n")
    if not DATETIME.match(t):
        return None
    try:
        v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v.replace(microsecond=v.microsecond)


def brute_force_readings(records):
    """Readings by the stated rules, one message at a time, in plain Python."""
    out = {}
    for msg_id, home_id, received_at, doc in records:
        try:
            g = triples(doc, str(msg_id))
        except NotRdfXml:
            continue
        sensors = {s for s, p, *_ in g if p == VALUE_TYPE}
        values = [(s, o) for s, p, o, *_ in g if p == HAS_VALUE]
        if any(not any(v[0] == s for v in values) for s in sensors):
            continue
        if any(_double(o) is None for _, o in values):
            continue
        for s in sensors:
            kinds = [o for s2, p, o, *_ in g if s2 == s and p == VALUE_TYPE]
            vals = [_double(o) for s2, o in values if s2 == s]
            rooms = [s2 for s2, p, o, k, *_ in g if p == HAS_SENSOR and o == s and k != "literal"]
            times = [t for s2, p, o, *_ in g if s2 == s and p == SAMPLING_TIME and (t := _time(o)) is not None]
            ts = min(times) if times else received_at
            out[(msg_id, s)] = (home_id, ts, min(rooms) if rooms else None, min(kinds), min(vals))
    return out


def test_readings_match_brute_force_on_odd_rows(spark, data_dir):
    m = spark.read.parquet(data_dir + "/odd/sensor_messages.parquet").select("msg_id", "home_id", "received_at", "doc")
    got = {
        (r["msg_id"], r["sensor"]): (r["home_id"], r["ts"], r["room"], r["value_type"], r["value"])
        for r in ingest.to_readings(ingest.parse_documents(m)).collect()
    }
    expected = brute_force_readings([tuple(r) for r in m.collect()])
    assert len(got) == len(expected)
    assert got == expected


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from sensorgraph.plans.comfort import comfort

    m = spark.read.parquet(data_dir + "/odd/sensor_messages.parquet").select("msg_id", "home_id", "received_at", "doc")
    outputs = []
    for layout in (m.repartition(1), m.repartition(7, "home_id"), m.orderBy(F.col("msg_id").desc()).repartition(3)):
        r = ingest.to_readings(ingest.parse_documents(layout))
        top = rank_aqi(windowed(scored_pollutants(r), "1 hour"), ["window_start", "room"], k=3)
        outputs.append((rows(r), rows(top), rows(comfort(r, "1 hour"))))
    assert outputs[0] == outputs[1] == outputs[2]


def test_the_message_time_is_worked_out_once_for_all_triples(spark):
    messages = spark.createDataFrame([], "msg_id long, received_at timestamp, doc string")
    plan = ingest.to_triples(ingest.parse_documents(messages, keep_doc=False), collapse=False)._jdf.queryExecution().analyzed().toString()
    above, below = plan.split("Generate explode")
    assert "array_min" in below and "array_min" not in above
