"""Standing reports against plain computations, with late, repeated and wrongly dated messages. All messages are made up."""

from __future__ import annotations

import datetime as dt
import random

from test_streaming import HEAD, SCHEMA, T0, batches, doc, write_batch

from sensorgraph.operators import ingest
from sensorgraph.operators.ranking import rank_aqi, scored_pollutants
from sensorgraph.operators.windows import windowed
from sensorgraph.plans.message_graph import merge, sensor_values
from sensorgraph.sources.framing import frame_lines
from sensorgraph.streaming import jobs, lines, rooms
from tables import rows

TOP = ["window_start", "window_end", "room", "rank", "value_type", "aqi", "msg_id", "sensor"]
ROOM = "http://hem.org/room#r0"


def stream_of(spark, folder):
    return jobs.stream_documents(spark, folder, spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)


def test_rankings_are_right_after_every_batch(spark, scratch):
    parts = batches()[:2]
    parts.append([(40 + i, 0, T0 + dt.timedelta(hours=9), doc(2, "r0", [("x%d" % i, "O3", 20 * i)])) for i in range(4)] + parts[0][:3])
    seen = []
    for part in parts:
        write_batch(spark, scratch + "/incoming", part)
        seen += part
        rooms.publish_rankings(stream_of(spark, scratch + "/incoming"), scratch + "/top", scratch + "/ck", k=2, trigger="available_now").awaitTermination()
        r = ingest.to_readings(ingest.parse_documents(spark.createDataFrame(seen, SCHEMA)))
        expected = rank_aqi(windowed(scored_pollutants(r), "5 seconds"), ["window_start", "window_end", "room"], k=2)
        assert rows(spark.read.parquet(scratch + "/top").select(*TOP)) == rows(expected.select(*TOP))


def test_room_monitor(spark, scratch):
    made = [
        (1, 0, T0, doc(1, "r0", [("a", "PM10", 30), ("t", "temp", 20)])),
        (2, 0, T0, doc(2, "r0", [("b", "PM10", 200), ("h", "humidity", 50)])),
        (2, 0, T0, doc(2, "r0", [("b", "PM10", 200), ("h", "humidity", 50)])),
        (3, 0, T0, doc(3, "r0", [("t", "temp", 25)])),
        (4, 0, T0, doc(11, "r0", [("t", "temp", 21), ("h", "humidity", 40)])),
        (5, 0, T0, doc(21, "r0", [("t", "temp", 21)])),
        (6, 0, T0, doc(31, "r0", [("c", "CO2", 500)])),
        (7, 0, T0, doc(32, "r1", [("d", "PM10", 500)])),
        (8, 0, T0, '<rdf:RDF about="%s"> PM10 cut off' % ROOM),
        (9, 0, T0, '<rdf:RDF about="http://hem.org/room#r1"> PM10 of another room, cut off'),
        (10, 0, T0 + dt.timedelta(days=1), doc(86_400, "r0", [("f", "PM10", 1)])),
    ]
    write_batch(spark, scratch + "/incoming", made)
    for query in rooms.monitor_room(stream_of(spark, scratch + "/incoming"), ROOM, scratch + "/out", scratch + "/ck", "60 seconds", trigger="available_now"):
        query.awaitTermination()
    found = spark.read.parquet(scratch + "/out/windows").drop("batch", "window_end").orderBy("window_start").collect()
    assert [tuple(r)[1:6] for r in found] == [("PM10", found[0]["worst_aqi"], 2, 25.0, 50.0), (None, None, 0, 21.0, 40.0)]
    assert found[0]["worst_aqi"] > 100 and all(r["comfort_index"] is not None and r["level"] is not None for r in found)
    assert [r["msg_id"] for r in spark.read.parquet(scratch + "/out/rejects").collect()] == [8]


def test_changes_of_answers_lead_from_window_to_window(spark, scratch):
    rng = random.Random(20)
    seconds = sorted(rng.sample(range(0, 60), 24)) + [90, 93, 200]
    made = [(i, 0, T0 + dt.timedelta(seconds=s), doc(s, "r0", [("s%d" % rng.randrange(2), rng.choice(["PM10", "PM10", "O3"]), rng.randrange(3))])) for i, s in enumerate(seconds)]
    made.append((99, 0, T0 + dt.timedelta(days=1), doc(86_400, "r0", [("end", "PM10", 1)])))

    def query(graph, scope):
        return sensor_values(graph, scope=scope)

    for start, stop in ((0, 9), (9, 17), (17, len(made))):
        write_batch(spark, scratch + "/incoming", made[start:stop])
        if start:
            stream = stream_of(spark, scratch + "/incoming")
            jobs.answer_changes(stream, query, scratch + "/out", scratch + "/ck", "20 seconds", trigger="available_now").awaitTermination()
    triples = ingest.to_triples(ingest.parse_documents(spark.createDataFrame(made[:-1], SCHEMA)))
    answers = {}
    for r in sensor_values(merge(windowed(triples, "10 seconds", "5 seconds"), TOP[:2])).collect():
        answers.setdefault(r["window_start"], set()).add(tuple(r)[2:])
    expected = []
    for at in (T0 + dt.timedelta(seconds=5 * i) for i in range(-2, 50)):
        now, before = answers.get(at, set()), answers.get(at - dt.timedelta(seconds=5), set())
        changed = [("added", s) for s in now - before] + [("removed", s) for s in before - now]
        expected += [(at, at + dt.timedelta(seconds=10), change, *solution) for change, solution in changed]
    found = spark.read.parquet(scratch + "/out").drop("batch")
    assert len(expected) > 20 and rows(found) == sorted(expected, key=repr)


def plain_hours(messages):
    """(home, hour) -> (readings, worst is known), late and wrongly dated readings, by the rule as written."""
    clocks, hours, late, wrong = {}, {}, [], []
    for msg_id, home, received, seconds in sorted({m[0]: m for m in messages}.values(), key=lambda m: (m[2], m[0])):
        clock, newest = clocks.get(home), None
        for name, ts in enumerate(seconds):
            ts = T0 + dt.timedelta(seconds=ts)
            hour = ts.replace(minute=0, second=0)
            if ts > received + dt.timedelta(minutes=10):
                wrong.append((msg_id, ts))
                continue
            newest = max(newest or ts, ts)
            if clock and hour + dt.timedelta(hours=2) <= clock:
                late.append((msg_id, ts))
            else:
                hours[home, hour] = hours.get((home, hour), 0) + 1
        clocks[home] = max(filter(None, (clock, newest)), default=None)
    return hours, sorted(late), sorted(wrong)


def sensors_at(seconds):
    """One message whose sensors were read at different times."""
    body = "".join(
        '<rdf:Description rdf:about="http://hem.org/sensor#s%d"><p:valueType>PM10</p:valueType><p:hasValue>9</p:hasValue><p:samplingTime>%s</p:samplingTime></rdf:Description>'
        % (i, (T0 + dt.timedelta(seconds=s)).isoformat() + "Z")
        for i, s in enumerate(seconds)
    )
    return HEAD + body + "</rdf:RDF>"


def test_hours_close_by_each_homes_own_clock(spark, scratch):
    rng = random.Random(21)
    messages = []
    for i in range(160):
        received = rng.randrange(60_000)
        delays = [rng.choice([0, 5, 3000, 9000, 20_000, -500, -700, -2_300_000_000]) for _ in range(rng.randrange(1, 4))]
        messages.append((i, rng.choice([None, 1, 2, 3]), T0 + dt.timedelta(seconds=received), [received - d for d in delays]))
    messages.sort(key=lambda m: (m[2], m[0]))
    messages.insert(90, messages[89])
    for start, stop in ((0, 50), (50, 90), (90, 161)):
        write_batch(spark, scratch + "/incoming", [(*m[:3], sensors_at(m[3])) for m in messages[start:stop]])
        if start:
            stream = stream_of(spark, scratch + "/incoming")
            rooms.report_hours(stream, scratch + "/out", scratch + "/ck", trigger="available_now").awaitTermination()
    hours, late, wrong = plain_hours(messages)
    closed = spark.read.parquet(scratch + "/out/hours").drop("batch")
    found = closed.unionByName(rooms.open_hours(stream, scratch + "/out")).collect()
    assert len(found) == len(hours) and {(r["home_id"], r["window_start"]): r["readings"] for r in found} == hours
    assert closed.count() > 20 and late and wrong and len({r["worst_aqi"] for r in found} - {None}) == 1
    for name, expected in (("late", late), ("wrong_clock", wrong)):
        assert rows(spark.read.parquet(f"{scratch}/out/{name}").select("msg_id", "ts")) == sorted(expected, key=repr)


LINES = "conn_id long, line_no long, arrived_at timestamp, line string"


def test_messages_are_framed_however_their_lines_are_cut(spark, scratch):
    rng = random.Random(22)
    made = []
    for conn in (1, 2, 3):
        text = []
        for i in range(12):
            body = doc(i, "r%d" % conn, [("s", "PM10", i), ("t", "temp", rng.choice(["20", "x"]))]).replace("</rdf:RDF>", "")
            text += [body[:150], body[150:] + "\r", "  ", "</rdf:RDF>" + rng.choice(["", "\r"])]
        made += [(conn, n, T0 + dt.timedelta(seconds=n), line) for n, line in enumerate(text[: rng.randrange(30, 48)], 1)]
    conns = spark.createDataFrame([(1, 7), (2, 8)], "conn_id long, home_id long")
    cuts = {conn: sorted(rng.sample(range(30), 3)) for conn in (1, 2, 3)}
    for part in range(4):
        own = [m for m in made if sum(m[1] > cut for cut in cuts[m[0]]) == part]
        spark.createDataFrame(own, LINES).coalesce(1).write.mode("append").parquet(scratch + "/incoming")
        if part in (1, 3):
            stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(scratch + "/incoming")
            lines.ingest_lines(stream, conns, scratch + "/out", scratch + "/ck", trigger="available_now").awaitTermination()
    ids = ("conn_id", "msg_seq")
    whole = frame_lines(spark.createDataFrame(made, LINES)).join(conns, "conn_id", "left").withColumnRenamed("arrived_at", "received_at")
    parsed = ingest.parse_documents(whole.selectExpr("*", "concat(conn_id, ':', msg_seq) as key"), key="key")
    expected = ingest.to_readings(parsed, ids=ids)
    assert expected.count() > 10 and ingest.quarantine(parsed, ids=ids).count() > 5
    assert rows(spark.read.parquet(scratch + "/out/readings").select(*expected.columns)) == rows(expected)
    rejects = spark.read.parquet(scratch + "/out/rejects")
    assert rows(rejects.select(*ids, "doc", "reason")) == rows(ingest.quarantine(parsed, ids=ids).select(*ids, "doc", "reason"))


def test_a_message_waits_in_one_row_for_all_its_windows(spark, scratch):
    made = [(i, 0, T0, doc(20 + i, "r0", [("s%d" % i, "temp", i)])) for i in range(10)]
    write_batch(spark, scratch + "/incoming", made)
    used = ["http://hem.org/predicate#" + name for name in ("hasSensor", "hasValue", "valueType")]
    for name, start in (
        ("query", lambda *a: jobs.graph_query(stream_of(spark, scratch + "/incoming"), sensor_values, *a, "1 hour", "10 seconds", "5 seconds", "available_now", used)),
        ("changes", lambda *a: jobs.answer_changes(stream_of(spark, scratch + "/incoming"), lambda G, scope: sensor_values(G, scope=scope), *a, "1 hour", trigger="available_now", predicates=used)),
    ):
        query = start("%s/%s" % (scratch, name), "%s/ck-%s" % (scratch, name))
        query.awaitTermination()
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == len(made)


def test_large_window_graphs_are_not_taken_for_small_ones(spark):
    triple = "struct<s:string,p:string,o:string,o_kind:string,o_dt:string,o_lang:string>"
    released = spark.createDataFrame([(T0, T0 + dt.timedelta(seconds=65), 0, [("s", "p", "o", "iri", None, None)])], "group_start timestamp, group_end timestamp, at long, triples array<%s>" % triple).persist()
    released.count()
    plan = sensor_values(jobs.window_triples(released, "10 seconds", "5 seconds"))._jdf.queryExecution().executedPlan().toString()
    released.unpersist()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
