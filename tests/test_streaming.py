"""Streams equal batch: the standing jobs over message files, with a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tables import rows
from sensorgraph.operators import ingest
from sensorgraph.operators.ranking import rank_aqi, scored_pollutants
from sensorgraph.operators.windows import windowed
from sensorgraph.plans.comfort import comfort
from sensorgraph.streaming import jobs

HEAD = '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:p="http://hem.org/predicate#">'
SCHEMA = "msg_id long, home_id long, received_at timestamp, doc string"
T0 = dt.datetime(2025, 3, 1)


def doc(second, room, sensors):
    """A made-up message sampled ``second`` seconds after T0; ``sensors`` are (name, kind, value)."""
    when = (T0 + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%SZ")
    links = "".join('<p:hasSensor rdf:resource="http://hem.org/sensor#%s"/>' % s for s, _, _ in sensors)
    body = "".join(
        '<rdf:Description rdf:about="http://hem.org/sensor#%s"><p:valueType>%s</p:valueType><p:hasValue>%s</p:hasValue>'
        "<p:samplingTime>%s</p:samplingTime></rdf:Description>" % (s, k, v, when)
        for s, k, v in sensors
    )
    return HEAD + '<rdf:Description rdf:about="http://hem.org/room#%s">%s</rdf:Description>%s</rdf:RDF>' % (room, links, body)


def batches():
    """Three made-up batches in arrival order; the second holds a late reading and a copy."""
    first = [(i, 0, T0 + dt.timedelta(seconds=i), doc(i, "r%d" % (i % 2), [("p%d" % i, "PM10", 10 * i), ("t%d" % i, "temp", 20 + i), ("h%d" % i, "humidity", 40 + i)])) for i in range(1, 12)]
    second = [(20, 0, T0 + dt.timedelta(seconds=30), doc(4, "r0", [("late", "PM2p5", 300)])), first[3]]
    second += [(i, 0, T0 + dt.timedelta(seconds=i), doc(i, "r1", [("p%d" % i, "SO2", 5 * i)])) for i in range(21, 30)]
    third = [(99, None, T0 + dt.timedelta(days=2), doc(86_400 * 2, "flush", [("fp", "PM10", 1), ("ft", "temp", 1), ("fh", "humidity", 1)]))]
    return [first, second, third]


def write_batch(spark, folder, data):
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_air_quality_stream_equals_batch_across_a_restart(spark, scratch):
    incoming = scratch + "/incoming"
    parts = batches()
    write_batch(spark, incoming, parts[0])

    def run():
        stream = jobs.stream_documents(spark, incoming, spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)
        jobs.air_quality(stream, scratch + "/top", scratch + "/ck", "60 seconds", k=3, trigger="available_now").awaitTermination()

    run()
    for part in parts[1:]:
        write_batch(spark, incoming, part)
    run()
    streamed = spark.read.parquet(scratch + "/top").drop("batch")
    every = spark.createDataFrame([r for p in parts for r in p], SCHEMA)
    r = ingest.to_readings(ingest.parse_documents(every)).where(F.col("room") != "http://hem.org/room#flush")
    expected = rank_aqi(windowed(scored_pollutants(r), "5 seconds"), ["window_start", "window_end", "room"], k=3)
    cols = ["window_start", "window_end", "room", "rank", "value_type", "aqi", "msg_id", "sensor"]
    assert rows(streamed.select(*cols)) == rows(expected.select(*cols))
    assert streamed.count() > 0


def test_comfort_stream_equals_batch(spark, scratch):
    incoming = scratch + "/incoming"
    for part in batches():
        write_batch(spark, incoming, part)
    stream = jobs.stream_documents(spark, incoming, spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)
    jobs.comfort(stream, scratch + "/comfort", scratch + "/ck", "60 seconds", trigger="available_now").awaitTermination()
    every = spark.createDataFrame([r for p in batches() for r in p], SCHEMA)
    r = ingest.to_readings(ingest.parse_documents(every)).where(F.col("room") != "http://hem.org/room#flush")
    assert rows(spark.read.parquet(scratch + "/comfort")) == rows(comfort(r))
