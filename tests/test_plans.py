"""Plan shapes that matter at scale: partial top-k, no Python in scoring, no Cartesian joins,
filters and column pruning at the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorgraph.operators.ranking import rank_aqi, scored_pollutants
from sensorgraph.operators.windows import windowed
from sensorgraph.plans import air_quality, home_queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_top_k_limits_before_the_shuffle(spark, data_dir):
    text = plan(air_quality.daily_worst_readings(spark, data_dir + "/sf0.001"))
    assert "WindowGroupLimit" in text


def test_scoring_and_ranking_stay_in_the_jvm(spark):
    readings = spark.createDataFrame(
        [(1, "http://hem.org/room#a", "s", "PM10", 10.0)], "msg_id long, room string, sensor string, value_type string, value double"
    ).withColumn("ts", F.current_timestamp())
    text = plan(rank_aqi(windowed(scored_pollutants(readings), "5 seconds"), ["window_start", "room"], k=10))
    assert "Python" not in text and "ArrowEval" not in text


def test_graph_patterns_and_band_join_have_no_cartesian_product(spark, data_dir):
    for q in (home_queries.graph_pattern, home_queries.theta_join, home_queries.property_path, home_queries.compatible_join):
        text = plan(q(spark, data_dir + "/sf0.001"))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, q.__name__


def test_command_line_runs_a_job(spark, data_dir, scratch):
    from sensorgraph.__main__ import jobs, main

    assert {"daily_worst_readings", "path_closure", "frame_lines"} <= set(jobs())
    main(["daily_worst_readings", data_dir + "/sf0.001", scratch + "/out"])
    assert spark.read.parquet(scratch + "/out").count() == air_quality.daily_worst_readings(spark, data_dir + "/sf0.001").count()


def test_window_graph_patterns_do_not_reparse(spark, data_dir):
    from sensorgraph.plans import message_graph

    for q in (message_graph.room_values, message_graph.group_aggregate, message_graph.distinct_aggregate):
        text = plan(q(spark, data_dir + "/sf0.001"))
        assert text.count("MapInArrow") == 0, q.__name__  # patterns read the materialized graph


def test_triples_of_short_windows_are_dealt_out_before_they_are_compared(spark, data_dir):
    from sensorgraph.plans import message_graph

    text = plan(message_graph.merge_graph(spark, data_dir + "/sf0.001"))
    assert "Aggregate" in text and "Aggregate" not in text[text.index("Exchange"):]
