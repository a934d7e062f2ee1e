"""More queries against plain-Python versions over the odd tables."""

from __future__ import annotations

import datetime as dt
import math
import re

import duckdb
import pytest

from sensorgraph.operators.rdfxml import NotRdfXml, triples
from sensorgraph.plans import air_quality, comfort, message_graph
from sensorgraph.vocab import HAS_SENSOR, HAS_VALUE, SAMPLING_TIME, VALUE_TYPE
from test_ingest import _double, _time, brute_force_readings

EPOCH = dt.datetime(1970, 1, 1)


def floor_to(ts, seconds):
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    return EPOCH + dt.timedelta(microseconds=micros - micros % (seconds * 1_000_000))


def round_half_away(x):
    return int(math.floor(x + 0.5)) if x >= 0 else -int(math.floor(-x + 0.5))


@pytest.fixture(scope="module")
def odd(data_dir):
    base = data_dir + "/odd"
    records = duckdb.sql(
        "SELECT DISTINCT msg_id, home_id, timezone('UTC', received_at), doc FROM '%s/sensor_messages.parquet'" % base
    ).fetchall()
    return base, records, brute_force_readings(records)


def message_graphs(records):
    """msg_id -> (ts, received_at, home_id, triples) for well-formed messages."""
    out = {}
    for msg_id, home_id, received_at, doc in records:
        try:
            g = triples(doc, str(msg_id))
        except NotRdfXml:
            continue
        times = [t for _, p, o, *_ in g if p == SAMPLING_TIME and (t := _time(o)) is not None]
        out[msg_id] = (min(times) if times else received_at, received_at, home_id, g)
    return out


def test_comfort_job(spark, odd):
    base, _, readings = odd
    latest = {}
    for (msg_id, sensor), (_, ts, room, kind, value) in readings.items():
        if room is None or kind not in ("temp", "humidity"):
            continue
        key = (floor_to(ts, 5), room, kind)
        latest[key] = max(latest.get(key, (ts, msg_id, sensor, value)), (ts, msg_id, sensor, value))
    expected = set()
    for (start, room, kind), (_, _, _, t) in latest.items():
        if kind != "temp" or (start, room, "humidity") not in latest:
            continue
        h = latest[(start, room, "humidity")][3]
        idx = None
        if t != 45:
            raw = (1.818 * t + 18.18) * (0.88 + 0.002 * (h / 100)) + (t - 32) / (45 - t) - 3.2 * 0.0 + 18.2
            idx = round_half_away(raw) if math.isfinite(raw) else None
        bounds = [(25, -4), (38, -3), (50, -2), (58, -1), (70, 0), (75, 1), (79, 2), (85, 3), (88, 4)]
        level = None if idx is None else next((lv for ub, lv in bounds if idx <= ub), 5)
        expected.add((start, start + dt.timedelta(seconds=5), room, t, h, idx, level))
    got = {tuple(r) for r in comfort.comfort_job(spark, base).collect()}
    assert got == expected


def test_window_graph_aggregates(spark, odd):
    base, records, _ = odd
    graphs = message_graphs(records)
    windows_ = {}
    for ts, _, _, g in graphs.values():
        windows_.setdefault(floor_to(ts, 5), set()).update(g)
    expected = {}
    for start, g in windows_.items():
        pm10 = {s for s, p, o, k, d, lang in g if p == VALUE_TYPE and o == "PM10" and k == "literal" and d == "http://www.w3.org/2001/XMLSchema#string" and lang is None}
        values = [o for s, p, o, *_ in g if p == HAS_VALUE and s in pm10]
        nums = [_double(v) for v in values]
        ok = all(x is not None for x in nums)
        total = (sum(nums) if ok else None) if values else 0.0
        hi = max(nums) if values and ok else None
        expected[start] = (len(values), total, hi)
    got = {r["window_start"]: (r["n"], r["total"], r["hi"]) for r in message_graph.global_aggregate(spark, base).collect()}
    assert set(got) == set(expected)
    for k, (n, total, hi) in expected.items():
        gn, gt, gh = got[k]
        assert (gn, gh) == (n, hi) and (gt == total or abs(gt - total) < 1e-9), k
    merged = {}
    for r in message_graph.merge_graph(spark, base).groupBy("window_start").count().collect():
        merged[r["window_start"]] = r["count"]
    assert merged == {k: len(v) for k, v in windows_.items()}


def test_datetime_parts(spark, odd):
    base, records, _ = odd
    forms = {o for _, _, _, g in message_graphs(records).values() for _, p, o, *_ in g if p == SAMPLING_TIME}
    got = {r["o"]: r for r in message_graph.datetime_functions(spark, base).collect()}
    assert set(got) == forms
    for o in forms:
        valid = _time(o) is not None
        r = got[o]
        if not valid:
            assert r["year"] is None and r["tz"] is None, o
            continue
        t = o.strip(" \t\r\n")
        assert (r["year"], r["month"], r["day"], r["hours"], r["minutes"]) == tuple(int(x) for x in (t[0:4], t[5:7], t[8:10], t[11:13], t[14:16])), o
        assert r["tz"] == ("Z" if t.endswith("Z") else (t[-6:] if re.search(r"[+-][0-9]{2}:[0-9]{2}$", t) else "")), o
