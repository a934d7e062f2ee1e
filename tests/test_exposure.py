"""Daily indices, time above a limit, calibration, registration, export and boolean values on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tables import rows
from sensorgraph.plans.export import ntriples
from sensorgraph.plans.exposure import daily_air_quality, room_exceedances
from sensorgraph.plans.message_graph import warmest_sensors
from sensorgraph.plans.registration import calibrated_readings, registration_audit
from sensorgraph.vocab import CALIBRATION_OFFSET, HAS_SENSOR, HAS_VALUE, RDF_TYPE, REPLACED_BY, SENSOR_CLASS, VALUE_TYPE
from test_graph import T0, reading

SENSOR, ROOM, XSD = "http://hem.org/sensor#", "http://hem.org/room#", "http://www.w3.org/2001/XMLSchema#"
TERMS = "s string, p string, o string, o_kind string, o_dt string, o_lang string"


@pytest.fixture()
def base(spark, scratch):
    day = 86_400
    sampled = [  # seconds after T0, sensor, kind, value
        (0, "s1", "PM10", 100), (10, "s1", "PM10", 200), (20, "s2", "CO", 20), (25, "s2", "CO", 1), (30, "s1", "PM10", 300),
        (day + 5, "s1", "PM10", 0), (1, "s3", "PM10", 104),
    ]
    messages = [(i, 7, T0 + dt.timedelta(seconds=at), reading(at, "hall", s, kind, v)) for i, (at, s, kind, v) in enumerate(sampled)]
    messages.append(messages[0])  # delivered twice
    spark.createDataFrame(messages, "msg_id long, home_id long, received_at timestamp, doc string").write.parquet(f"{scratch}/sensor_messages.parquet")
    homes = [(SENSOR + s, RDF_TYPE, SENSOR_CLASS, "iri") for s in ("s1", "s2")]
    homes += [(SENSOR + "s1", VALUE_TYPE, "PM10", "literal"), (SENSOR + "s2", VALUE_TYPE, "CO", "literal")]
    homes += [(ROOM + "hall", HAS_SENSOR, SENSOR + "s1", "iri"), (ROOM + "attic", HAS_SENSOR, SENSOR + "s2", "iri")]
    homes += [(SENSOR + "s2", REPLACED_BY, SENSOR + "s1", "iri"), (SENSOR + "s1", CALIBRATION_OFFSET, " 10 ", "literal")]
    table = spark.createDataFrame([(7, *h, None, None) for h in homes], "home_id long, " + TERMS)
    table.write.parquet(f"{scratch}/home_graph.parquet")
    return scratch


def test_daily_air_quality(spark, base):
    first = T0.date()
    # PM10: mean of 100, 200, 300 and 104 is 176; CO: the one hour's mean is 10.5.
    assert rows(daily_air_quality(spark, base)) == [
        (first, ROOM + "hall", 113, "PM10", 113, None, None, 101, None, None, 6),
        (first + dt.timedelta(days=1), ROOM + "hall", 0, "PM10", 0, None, None, None, None, None, 1),
    ]


def test_room_exceedances(spark, base):
    # From 10 s on PM10 exceeds until the next day's reading; CO meanwhile adds nothing.
    midnight = dt.datetime.combine(T0.date() + dt.timedelta(days=1), dt.time())
    first = (midnight - T0.replace(tzinfo=None)).total_seconds() - 10
    assert rows(room_exceedances(spark, base)) == [
        (ROOM + "hall", T0.date(), first),
        (ROOM + "hall", T0.date() + dt.timedelta(days=1), 86_400 + 5 - 10 - first),
    ]


def test_registration_audit(spark, base):
    found = [tuple(r)[:8] for r in registration_audit(spark, base).orderBy("sensor").collect()]
    assert found == [
        (SENSOR + "s2", ROOM + "hall", "CO", True, True, False, True, 2),
        (SENSOR + "s3", ROOM + "hall", "PM10", False, False, False, False, 1),
    ]


def test_calibrated_readings(spark, base):
    found = {r.msg_id: r for r in calibrated_readings(spark, base).collect()}
    assert len(found) == 7
    # In the first window s3 is worse (104 to 100) until s1 gets its offset.
    assert (found[0].calibrated, found[0]["rank"], found[0].calibrated_rank, found[0].ranking_changed) == (110.0, 2, 1, True)
    assert (found[6].cal_offset, found[6]["rank"], found[6].calibrated_rank, found[6].ranking_changed) == (None, 1, 2, True)
    assert found[1].ranking_changed is False


def test_ntriples(spark):
    graph = [
        ("http://a/x y", "http://p", 'say "hi"\\\r\n房', "literal", None, "EN"),
        ("_:7:b", "http://p", "1", "literal", XSD + "integer", None),
        ("_:7:b", "http://p", "_:7:c", "bnode", None, None),
    ]
    assert {r.line for r in ntriples(spark.createDataFrame(graph, TERMS)).collect()} == {
        '<http://a/x\\u0020y> <http://p> "say \\"hi\\"\\\\\\r\\n房"@en .',
        f'_:7:b <http://p> "1"^^<{XSD}integer> .',
        "_:7:b <http://p> _:7:c .",
    }


def test_warmest_sensors(spark):
    graph = []
    for name, value in (("a", "21.5"), ("b", "9"), ("c", "hot"), ("d", "30"), ("e", "9")):
        s = SENSOR + name
        graph += [(s, VALUE_TYPE, "temp", "literal"), (s, HAS_VALUE, value, "literal"), (ROOM + "hall", HAS_SENSOR, s, "iri")]
    table = spark.createDataFrame([(1, 2, *g, None, None) for g in graph], "window_start int, window_end int, " + TERMS)
    found = warmest_sensors(table).select("rank", "sensor", "value")
    assert rows(found) == [(1, SENSOR + "d", "30"), (2, SENSOR + "a", "21.5"), (3, SENSOR + "b", "9")]
