"""Silent, newest and unreliable sensors on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tables import rows
from sensorgraph.plans.home_queries import newest_sensors
from sensorgraph.plans.message_graph import sensor_uptime, silent_sensors
from sensorgraph.vocab import HAS_SENSOR, INSTALLED_AT, MAINTENANCE, PERFORMED_AT, RDF_TYPE, SENSOR_CLASS, VALUE_TYPE
from test_graph import T0, reading

SENSOR, ROOM = "http://hem.org/sensor#", "http://hem.org/room#"


def made_up_homes():
    installed = {"s1": "2023-01-01T00:00:00Z", "s2": "2023-06-01T01:00:00+02:00", "s3": "2023-05-31T23:00:00Z", "s4": "last spring"}
    out = []
    for name, when in installed.items():
        s = SENSOR + name
        out += [(s, RDF_TYPE, SENSOR_CLASS, "iri"), (s, VALUE_TYPE, "PM10", "literal"), (s, INSTALLED_AT, when, "literal")]
        out += [(ROOM + "hall", HAS_SENSOR, s, "iri")]
    for visit, when in (("v1", "2023-05-01T00:00:00Z"), ("v2", "2023-09-01T00:00:00Z")):  # before and after s2 came
        out += [(SENSOR + "s2", MAINTENANCE, ROOM + visit, "iri"), (ROOM + visit, PERFORMED_AT, when, "literal")]
    return [(7, s, p, o, kind, None, None) for s, p, o, kind in out]


@pytest.fixture()
def base(spark, scratch):
    def write(name, data, columns):
        spark.createDataFrame(data, columns).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")

    write("home_graph", made_up_homes(), "home_id long, s string, p string, o string, o_kind string, o_dt string, o_lang string")
    hour = 3600
    sampled = [("s1", 5), ("s1", 6), ("s1", 7 * hour), ("s2", 25 * hour), ("s9", 30)]
    messages = [(i, 7, T0 + dt.timedelta(seconds=at), reading(at, "hall", s, "PM10", 20)) for i, (s, at) in enumerate(sampled)]
    write("sensor_messages", messages, "msg_id long, home_id long, received_at timestamp, doc string")
    write("reporting_intervals", [(7, SENSOR + "s1", 6 * hour), (7, SENSOR + "s2", 7 * hour), (7, SENSOR + "s3", None)], "home_id long, sensor string, interval_s int")
    return scratch


def test_silent_sensors(spark, base):
    assert rows(silent_sensors(spark, base)) == [(SENSOR + "s3", 7, "PM10"), (SENSOR + "s4", 7, "PM10")]


def test_newest_sensors(spark, base):
    # s2 and s3 were installed at the same instant; only the service after that counts.
    assert rows(newest_sensors(spark, base)) == [
        (ROOM + "hall", SENSOR + "s2", "2023-06-01T01:00:00+02:00", "2023-09-01T00:00:00Z"),
        (ROOM + "hall", SENSOR + "s3", "2023-05-31T23:00:00Z", None),
    ]


def test_sensor_uptime(spark, base):
    first, second = T0.date(), T0.date() + dt.timedelta(days=1)
    # The last message came at 01:00 of the second day, when one slot of each sensor had begun.
    assert rows(sensor_uptime(spark, base)) == [
        (SENSOR + "s1", first, 7, 4, 2, 0.5),
        (SENSOR + "s1", second, 7, 1, 0, 0.0),
        (SENSOR + "s2", first, 7, 4, 0, 0.0),
        (SENSOR + "s2", second, 7, 1, 1, 1.0),
    ]
