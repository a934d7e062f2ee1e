"""Standing reports on rooms and homes: the best rankings downstream, one room's monitor, and hours closed home by home."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorgraph.functions.aqi import aqi
from sensorgraph.functions.comfort import comfort_index, comfort_level
from sensorgraph.operators import filters, ingest
from sensorgraph.operators.ranking import pollutant_readings, rank_aqi, scored_pollutants
from sensorgraph.operators.upsert import VersionedState, merge_rankings
from sensorgraph.operators.windows import utc_hour, windowed
from sensorgraph.streaming.jobs import MESSAGE_COLUMNS, WINDOW, _start, batch_folder_writer, final_rows, quarantine_stream, readings_of
from sensorgraph.vocab import CLIMATE_TYPES, POLLUTANT_MARKS, POLLUTANTS

WRONG_CLOCK = "INTERVAL 10 MINUTES"  # a reading dated further ahead of its message's arrival tells no time
PATIENCE = "INTERVAL 1 HOUR"  # how long after its end an hour still takes readings, by the home's own clock


def publish_rankings(
    messages: DataFrame, sink: str, checkpoint: str, k: int = 6, size: str = "5 seconds", trigger: str | None = None
) -> StreamingQuery:
    """Keep a downstream table with the ``k`` worst pollutant readings of each room and window, right after every batch.

    No message is too late: one that changes the ranking of a room and window replaces all its rows, and a redelivered one
    changes nothing. A batch reads and writes only the dates that it touches. Rows without a room are left out.
    """
    scope = [*WINDOW, "room"]
    rows = windowed(scored_pollutants(readings_of(messages)), size).select(*scope, "value_type", "aqi", "msg_id", "sensor")

    def write(batch: DataFrame, batch_id: int) -> None:
        best = rank_aqi(batch.distinct(), scope, k=k).drop("rank").persist()
        merge_rankings(best, sink, "%s-staged/batch=%d" % (sink, batch_id), lambda r: rank_aqi(r, scope, k=k), scope)
        best.unpersist()

    return _start(rows.writeStream.foreachBatch(write), checkpoint, trigger)


def monitor_room(
    messages: DataFrame, room: str, sink: str, checkpoint: str, lateness: str, size: str = "5 seconds", trigger: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Per window of one room, once final: its worst pollutant beside its latest temperature and humidity.

    Messages are chosen by their text, so those of other rooms are never parsed; what cannot be parsed among the chosen ones
    goes to ``sink/rejects``. A window has a row in ``sink/windows`` if it has a pollutant or both climate readings, and nulls for
    what it lacks. Returns the queries of both tables.
    """
    climate, pollutants = filters.mentions_any("doc", CLIMATE_TYPES), filters.mentions_any("doc", POLLUTANT_MARKS)
    own = messages.where(filters.names_room(room) & (climate | pollutants))
    marked = own.withColumns({"_climate": climate, "_pollutants": pollutants})
    r = readings_of(marked, keep=("_climate", "_pollutants")).where(F.col("room") == room)
    r = r.where((F.col("_pollutants") & pollutant_readings()) | (F.col("_climate") & F.col("value_type").isin(*CLIMATE_TYPES)))
    at = F.unix_micros("ts").alias("at")  # a plain number, as one event time is enough
    rows = final_rows(r.select("*", at), lateness, size, None, ["at", "msg_id", "sensor", "value_type", "value"])

    def latest(kind: str) -> Column:
        return F.max(F.when(F.col("value_type") == kind, F.struct("at", "msg_id", "sensor", "value")))["value"]

    def report(batch: DataFrame) -> DataFrame:
        ranked = F.col("value_type").isin(*POLLUTANTS)
        index = aqi("value_type", "value")
        worst = F.min(F.when(ranked, F.struct(index.isNull(), -index, "value_type", "msg_id", "sensor", index.alias("aqi"))))
        found = batch.groupBy(*WINDOW).agg(worst.alias("worst"), F.count_if(ranked).alias("pollutants"), latest("temp").alias("t"), latest("humidity").alias("h"))
        pair = F.col("t").isNotNull() & F.col("h").isNotNull()
        found = found.withColumns({c: F.when(pair, F.col(c)) for c in ("t", "h")}).where("pollutants > 0 or t is not null")
        found = found.withColumn("comfort_index", comfort_index("t", "h"))
        return found.select(
            *WINDOW, F.col("worst.value_type").alias("worst_type"), F.col("worst.aqi").alias("worst_aqi"), "pollutants", "t", "h", "comfort_index",
            F.when(F.col("comfort_index").isNotNull(), comfort_level("comfort_index")).alias("level"),
        )

    windows = _start(rows.writeStream.foreachBatch(batch_folder_writer(sink + "/windows", report)), checkpoint + "/windows", trigger)
    return windows, quarantine_stream(own, sink + "/rejects", checkpoint + "/rejects", trigger)


HOURS = "home_id long, clock timestamp, received_at timestamp, msg_id long, window_start timestamp, readings long, worst_aqi int"
HOME_HOUR = ["home_id", "window_start"]


def _hour_rows(hours: DataFrame) -> DataFrame:
    return hours.select(*HOME_HOUR, (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "readings", "worst_aqi")


def report_hours(messages: DataFrame, sink: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Number of readings and worst sub-index of every home and UTC hour, each hour closed by its home's own clock.

    A home's clock is the latest sampling time in its earlier messages, in order of arrival. Batches have to come in that
    order too; a message that is not later than its home's last one is a redelivery. ``sink/wrong_clock`` gets the readings
    dated more than ten minutes after their message arrived, which move no clock. ``sink/late`` gets those whose hour ended an
    hour or more before the clock. An hour goes to ``sink/hours`` when it can take no more readings; ``open_hours`` has the rest.
    """
    spark = messages.sparkSession
    state = VersionedState(spark, sink + "/state", HOURS)
    parsed = ingest.parse_documents(messages.select(*MESSAGE_COLUMNS), keep_doc=False).where("parsed")
    ok = ingest.with_reading_parts(parsed).where(ingest.reject_reason().isNull())
    heard = ok.select("msg_id", "home_id", "received_at", ingest.reading_structs().alias("readings"))
    ends = F.expr(f"window_start + INTERVAL 1 HOUR + {PATIENCE}")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = state.read(batch_id).persist()
        homes = before.groupBy("home_id").agg(F.max("clock").alias("known"), F.max(F.struct("received_at", "msg_id")).alias("last"))
        same = F.col("m.home_id").eqNullSafe(F.col("s.home_id"))
        new = batch.dropDuplicates(["msg_id"]).alias("m").join(homes.alias("s"), same, "left").select("m.*", "known", "last")
        new = new.where("last is null or struct(received_at, msg_id) > last")
        new = new.withColumn("readings", F.transform("readings", lambda r: r.withField("ts", F.coalesce(r["ts"], F.col("received_at")))))
        right = F.filter("readings", lambda r: r["ts"] <= F.col("received_at") + F.expr(WRONG_CLOCK))
        new = new.withColumn("newest", F.array_max(F.transform(right, lambda r: r["ts"])))
        earlier = Window.partitionBy("home_id").orderBy("received_at", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
        new = new.withColumn("clock", F.greatest("known", F.max("newest").over(earlier))).persist()
        r = new.select("home_id", "msg_id", "received_at", "clock", F.explode("readings").alias("r")).select("*", "r.*").drop("r")
        r = r.withColumn("window_start", utc_hour("ts"))
        wrong, late = F.col("ts") > F.col("received_at") + F.expr(WRONG_CLOCK), F.coalesce(ends <= F.col("clock"), F.lit(False))
        columns = ["msg_id", "home_id", "ts", "room", "sensor", "value_type", "value"]
        r.where(wrong).select(*columns).write.mode("overwrite").parquet("%s/wrong_clock/batch=%d" % (sink, batch_id))
        r.where(~wrong & late).select(*columns).write.mode("overwrite").parquet("%s/late/batch=%d" % (sink, batch_id))

        score = F.when(F.col("value_type").isin(*POLLUTANTS), aqi("value_type", "value"))
        counted = r.where(~wrong & ~late).groupBy(*HOME_HOUR).agg(F.count(F.lit(1)).alias("readings"), F.max(score).alias("worst_aqi"))
        hours = counted.unionByName(before.where("window_start is not null").select(*counted.columns))
        hours = hours.groupBy(*HOME_HOUR).agg(F.sum("readings").alias("readings"), F.max("worst_aqi").alias("worst_aqi"))
        seen = new.select("home_id", F.col("newest").alias("clock"), "received_at", "msg_id")
        seen = seen.unionByName(before.select(*seen.columns)).groupBy("home_id").agg(
            F.max("clock").alias("clock"), F.max(F.struct("received_at", "msg_id")).alias("last")
        ).select("home_id", "clock", "last.*")
        all_hours = hours.alias("h").join(seen.alias("s"), F.col("h.home_id").eqNullSafe(F.col("s.home_id"))).select("s.*", "h.window_start", "readings", "worst_aqi").persist()
        closed = F.coalesce(ends <= F.col("clock"), F.lit(False))
        _hour_rows(all_hours.where(closed)).write.mode("overwrite").parquet("%s/hours/batch=%d" % (sink, batch_id))
        # Homes are remembered with their clock even when no hour of theirs is open.
        state.write(all_hours.where(~closed).unionByName(seen, allowMissingColumns=True), batch_id)
        for frame in (before, new, all_hours):
            frame.unpersist()

    return _start(heard.writeStream.foreachBatch(write), checkpoint, trigger)


def open_hours(messages: DataFrame, sink: str) -> DataFrame:
    """The hours that ``report_hours`` still holds open, as rows of the report: the rest of it when a stream has ended."""
    return _hour_rows(VersionedState(messages.sparkSession, sink + "/state", HOURS).read().where("window_start is not null"))
