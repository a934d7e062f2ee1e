"""Rankings against plain-Python versions: stored messages and socket captures."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from sensorgraph.functions.aqi import CONCENTRATION_BREAKPOINTS, INDEX_BREAKPOINTS
from sensorgraph.plans import air_quality, sockets
from test_ingest import brute_force_readings

POLLUTANTS = set(CONCENTRATION_BREAKPOINTS)


def sub_index(kind: str, c: float) -> int:
    conc = CONCENTRATION_BREAKPOINTS[kind]
    for i in range(1, len(conc)):
        if c <= conc[i]:
            x = (INDEX_BREAKPOINTS[i] - INDEX_BREAKPOINTS[i - 1]) / (conc[i] - conc[i - 1]) * (c - conc[i - 1]) + INDEX_BREAKPOINTS[i - 1]
            return int(math.floor(x + 0.5)) if x >= 0 else -int(math.floor(-x + 0.5))
    return 500


def window_start(ts: dt.datetime) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=micros - micros % 5_000_000)


def top_k(readings, k=10):
    """readings: iterable of (ids tuple, ts, room, sensor, kind, value) -> set of ranked rows."""
    groups = {}
    for ids, ts, room, sensor, kind, value in readings:
        if room is None or kind not in POLLUTANTS:
            continue
        groups.setdefault((window_start(ts), room), []).append((-sub_index(kind, value), kind, ids, sensor))
    out = set()
    for (start, room), rows_ in groups.items():
        for rank, (neg, kind, ids, sensor) in enumerate(sorted(rows_)[:k], 1):
            out.add((start, room, rank, kind, -neg, *ids, sensor))
    return out


def test_aqi_top_k_matches_plain_python(spark, data_dir):
    base = data_dir + "/odd"
    records = duckdb.sql(
        "SELECT msg_id, home_id, timezone('UTC', received_at), doc FROM '%s/sensor_messages.parquet'" % base
    ).fetchall()
    expected = top_k(((m,), ts, room, s, kind, v) for (m, s), (_, ts, room, kind, v) in brute_force_readings(records).items())
    got = {
        (r["window_start"], r["room"], r["rank"], r["value_type"], r["aqi"], r["msg_id"], r["sensor"])
        for r in air_quality.aqi_top_k(spark, base).collect()
    }
    assert got == expected


def test_socket_air_quality_matches_plain_python(spark, data_dir):
    base = data_dir + "/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("stream_lines", "connections"):
        con.execute("CREATE VIEW %s AS SELECT * FROM '%s/%s.parquet'" % (t, base, t))
    framed = con.sql(
        "SELECT f.conn_id, f.msg_seq, c.home_id, f.arrived_at, f.doc FROM (%s) f "
        "LEFT JOIN connections c USING (conn_id)" % sockets.FRAMED_MESSAGES_SQL
    ).fetchall()
    keyed = [("%d-%d" % (c, s), h, ts, doc) for c, s, h, ts, doc in framed]
    ids = {"%d-%d" % (c, s): (c, s) for c, s, *_ in framed}
    readings = brute_force_readings(keyed)
    expected = top_k((ids[k], ts, room, s, kind, v) for (k, s), (_, ts, room, kind, v) in readings.items())
    got = {
        (r["window_start"], r["room"], r["rank"], r["value_type"], r["aqi"], r["conn_id"], r["msg_seq"], r["sensor"])
        for r in sockets.socket_air_quality(spark, base).collect()
    }
    assert len(got) == len(expected)
    assert got == expected
