"""Jobs over raw socket captures: framing, connection health and the air-quality ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgraph.operators import ingest
from sensorgraph.operators.ranking import pollutant_readings, rank_aqi, scored_pollutants
from sensorgraph.operators.windows import windowed
from sensorgraph.session import use_utc, work_dir
from sensorgraph.sources import framing
from sensorgraph.sources.tables import connections, stream_lines

IDS = ("conn_id", "msg_seq")


def frame_lines(spark: SparkSession, base: str) -> DataFrame:
    """Messages reassembled from socket lines, ended only by a line equal to the closing tag."""
    use_utc(spark)
    return framing.frame_lines(stream_lines(spark, base)).select(
        "conn_id", "msg_seq", "first_line_no", "last_line_no", "arrived_at", "doc"
    )


def connection_health(spark: SparkSession, base: str) -> DataFrame:
    """Per connection: messages framed, lines, unfinished lines, dropped or not, last arrival."""
    use_utc(spark)
    return framing.connection_health(stream_lines(spark, base), connections(spark, base))


def connection_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per connection: the longest silence between two framed messages, and the home's next new connection after it."""
    use_utc(spark)
    return longest_silences(framing.frame_lines(stream_lines(spark, base)), connections(spark, base))


def longest_silences(messages: DataFrame, conns: DataFrame) -> DataFrame:
    """``connection_gaps`` of framed ``messages`` (conn_id, msg_seq, arrived_at); the first of equally long ones counts."""
    before = F.lag("arrived_at").over(Window.partitionBy("conn_id").orderBy("msg_seq"))
    gaps = messages.select("conn_id", "msg_seq", before.alias("a"), F.col("arrived_at").alias("b")).where("a is not null")
    length = F.unix_micros("b") - F.unix_micros("a")
    longest = gaps.groupBy("conn_id").agg(F.max(F.struct(length.alias("us"), (-F.col("msg_seq")).alias("n"), "a", "b")).alias("gap"))
    rows = conns.select("conn_id", "home_id", "opened_at").join(longest, "conn_id", "left")

    # Read backwards in time, the last opening seen is the next one; where that is the connection's own, the one after.
    by_opening = Window.partitionBy("home_id").orderBy("opened_at", "conn_id")
    opening = F.struct("conn_id", "opened_at", F.lead("opened_at").over(by_opening).alias("later"))
    opened = rows.where("opened_at is not null").select("home_id", F.col("opened_at").alias("at"), F.col("conn_id").alias("tie"), opening.alias("opening"))
    ends = rows.select("home_id", F.col("gap.b").alias("at"), "conn_id", "gap")
    backwards = Window.partitionBy("home_id").orderBy(F.desc("at"), F.desc_nulls_last("tie")).rowsBetween(Window.unboundedPreceding, 0)
    both = opened.unionByName(ends, allowMissingColumns=True).withColumn("next", F.last("opening", True).over(backwards))
    again = F.when(F.col("next.conn_id") == F.col("conn_id"), F.col("next.later")).otherwise(F.col("next.opened_at"))
    silent = F.col("gap").isNotNull()
    return both.where("conn_id is not null").select(
        "conn_id", "home_id", (F.col("gap.us") / 1e6).alias("silence_s"), F.col("gap.a").alias("silence_start"), F.col("gap.b").alias("silence_end"),
        F.when(silent, again.isNotNull()).alias("reconnected"), F.when(silent, again).alias("reconnected_at"),
    )


def socket_messages(lines: DataFrame, conns: DataFrame) -> DataFrame:
    """Framed messages keyed by ``(conn_id, msg_seq)`` with the connection's home and arrival time."""
    msgs = framing.frame_lines(lines).select(*IDS, F.col("arrived_at").alias("received_at"), "doc")
    msgs = msgs.join(conns.select("conn_id", "home_id"), "conn_id", "left")
    return msgs.withColumn("frame_key", F.concat_ws("-", *IDS))


def socket_air_quality(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten worst pollutant readings per room and 5-second window, from framed socket messages.

    Framed messages that do not parse are written to a rejects table beside the ranking.
    """
    use_utc(spark)
    out = work_dir(spark, "socket_air_quality")
    parsed = ingest.parse_documents(socket_messages(stream_lines(spark, base), connections(spark, base)), key="frame_key")
    parsed = ingest.persist_parsed(parsed)
    ingest.quarantine(parsed, ids=IDS, keep=("home_id", "received_at", "doc")).write.mode("overwrite").parquet(out + "/rejects")
    r = ingest.to_readings(parsed, ids=IDS, where=pollutant_readings())
    ranked = rank_aqi(windowed(scored_pollutants(r), "5 seconds"), ["window_start", "window_end", "room"], ties=("value_type", *IDS, "sensor"), k=k)
    cols = ["window_start", "window_end", "room", "rank", "value_type", "aqi", *IDS, "sensor"]
    ranked.select(*cols).write.mode("overwrite").parquet(out + "/ranked")
    parsed.unpersist()
    return spark.read.parquet(out + "/ranked")


# Expected results stated in DuckDB SQL over ``stream_lines`` and ``connections``.
NUMBERED_LINES_CTE = """
WITH l AS (
  SELECT conn_id, line_no, arrived_at, regexp_replace(line, '\\r$', '') AS line FROM stream_lines),
t AS (
  SELECT *, coalesce(sum(CAST(line = '</rdf:RDF>' AS INTEGER)) OVER (
              PARTITION BY conn_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS msg_seq,
            sum(CAST(line = '</rdf:RDF>' AS INTEGER)) OVER (PARTITION BY conn_id) AS total
  FROM l)
"""

FRAMED_MESSAGES_SQL = NUMBERED_LINES_CTE + """
SELECT conn_id, msg_seq, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       timezone('UTC', arg_max(arrived_at, line_no)) AS arrived_at, string_agg(line, '' ORDER BY line_no) AS doc
FROM t WHERE msg_seq <= total GROUP BY conn_id, msg_seq"""

CONNECTION_HEALTH_SQL = NUMBERED_LINES_CTE + """,
per AS (SELECT conn_id, max(total) AS messages, count(*) AS lines, count(*) FILTER (WHERE msg_seq > total) AS tail_lines,
               max(arrived_at) AS last_arrival FROM t GROUP BY conn_id)
SELECT c.conn_id, c.home_id, coalesce(p.messages, 0) AS messages, coalesce(p.lines, 0) AS lines,
       coalesce(p.tail_lines, 0) AS tail_lines, c.closed_at IS NULL AS dropped, timezone('UTC', p.last_arrival) AS last_arrival
FROM connections c LEFT JOIN per p USING (conn_id)"""
