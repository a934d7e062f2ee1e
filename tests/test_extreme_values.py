"""No single value stops a job, and no late file loses a message. All values and messages are made up."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sensorgraph.functions.aqi import aqi, score_by_bands
from sensorgraph.functions.comfort import comfort_index, comfort_level
from sensorgraph.plans import home_queries
from sensorgraph.plans.common import parsed_messages
from sensorgraph.sources.framing import number_lines
from sensorgraph.streaming.jobs import formaldehyde_feed, quarantine_stream
from sensorgraph.vocab import XSD_DECIMAL

MESSAGE = (
    '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:p="http://hem.org/predicate#">'
    '<rdf:Description rdf:about="http://hem.org/room#r"><p:hasSensor rdf:resource="http://hem.org/sensor#s%d"/></rdf:Description>'
    '<rdf:Description rdf:about="http://hem.org/sensor#s%d"><p:valueType>HCHO</p:valueType><p:hasValue>%s</p:hasValue>'
    "<p:samplingTime>2025-03-01T00:00:00Z</p:samplingTime></rdf:Description></rdf:RDF>"
)


def test_scores_beyond_int_are_null(spark):
    df = spark.createDataFrame([("PM10", -1e12), ("PM10", 1e12), ("PM10", 75.0)], "value_type string, value double")
    assert [r[0] for r in df.select(aqi("value_type", "value")).collect()] == [None, 500, 75 - 12]
    bands = spark.createDataFrame([("PM10", 1, 0.0, 50.0, 0, 50)], "value_type string, band int, conc_lo double, conc_hi double, index_lo int, index_hi int")
    assert score_by_bands(df, bands).where("value < 0").first()["score"] is None
    hot = spark.createDataFrame([(1e10, 50.0), (-1e10, 50.0)], "t double, h double").withColumn("i", comfort_index("t", "h"))
    assert [tuple(r) for r in hot.select("i", comfort_level("i")).collect()] == [(None, None)] * 2


def test_overflowing_area_stays_unbound(spark, scratch):
    rows = [(0, "r%d" % i, "http://hem.org/predicate#area", o, "literal", XSD_DECIMAL, None) for i, o in enumerate(["60000000000000000000", "2.5", "x"])]
    graph = spark.createDataFrame(rows, "home_id long, s string, p string, o string, o_kind string, o_dt string, o_lang string")
    graph.write.parquet(scratch + "/home_graph.parquet")
    found = {r["room"]: r["area2"] for r in home_queries.bind_expression(spark, scratch).collect()}
    assert found == {"r0": None, "r1": Decimal(5), "r2": None}


def test_one_carriage_return_goes(spark):
    df = spark.createDataFrame([(1, 1, "</rdf:RDF>\r"), (1, 2, "</rdf:RDF>\r\r"), (1, 3, "a\r")], "conn_id long, line_no long, line string")
    found = {r["line_no"]: (r["line"], r["term"]) for r in number_lines(df).collect()}
    assert found == {1: ("</rdf:RDF>", 1), 2: ("</rdf:RDF>\r", 0), 3: ("a", 0)}


def test_late_files_lose_no_message(spark, scratch):
    def add(*rows):
        df = spark.createDataFrame([(i, 1, t, d) for i, t, d in rows], "msg_id long, home_id long, received_at string, doc string")
        df.withColumn("received_at", F.col("received_at").cast("timestamp")).coalesce(1).write.mode("append").parquet(scratch + "/in")

    def run():
        stream = spark.readStream.schema("msg_id long, home_id long, received_at timestamp, doc string").parquet(scratch + "/in")
        for job, name in ((formaldehyde_feed, "feed"), (quarantine_stream, "rejects")):
            job(stream, f"{scratch}/{name}", f"{scratch}/ck-{name}", trigger="available_now").awaitTermination()

    good, bad = MESSAGE % (1, 1, "0.1"), "<rdf:RDF HCHO"
    add((1, "2025-03-01 12:00:00", good), (2, "2025-03-01 12:00:01", bad), (1, "2025-03-01 12:00:00", good))
    run()
    add((3, "2025-03-01 11:00:00", good), (4, "2025-03-01 11:00:00", bad), (1, "2025-03-01 12:00:00", good), (2, "2025-03-01 12:00:01", bad))
    run()
    assert sorted(r["msg_id"] for r in spark.read.parquet(scratch + "/feed").collect()) == [1, 2, 3, 4]
    assert sorted(r["msg_id"] for r in spark.read.parquet(scratch + "/rejects").collect()) == [2, 4]


def test_planning_a_parse_starts_no_job(spark, data_dir):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    spark.conf.set("spark.sensorgraph.parse.partitions", "3")
    try:
        parsed = parsed_messages(spark, data_dir + "/odd")
    finally:
        spark.conf.unset("spark.sensorgraph.parse.partitions")
    assert len(tracker.getJobIdsForGroup(None)) - before <= 1  # the table's schema
    assert "RoundRobinPartitioning(3)" in parsed._jdf.queryExecution().toString()
