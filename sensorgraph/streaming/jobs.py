"""The sensor jobs as standing Structured Streaming queries.

Messages arrive as files (Parquet rows of ``msg_id, home_id, received_at, doc``) in a watched
folder. Each job parses them with the batch operators, keeps event-time state under a watermark,
and writes to a sink that a restart from the checkpoint continues without loss or repeats:

* Windowed results that need a ranking or a graph query run in two stages. A watermarked,
  append-mode ``groupBy(window, row)`` releases the distinct rows of each window exactly once,
  when the window is final; ``foreachBatch`` then applies the batch operators to those rows and
  overwrites the batch's own folder of the sink, so a replayed batch rewrites the same files.
  State is one small row per distinct reading, or per message for graph queries, never one list per key.
* Plain aggregates (comfort pairs) and stateless feeds use Spark's file sink directly.
* Upserting tables (ingest, latest room state) use ``foreachBatch`` with key-based merges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorgraph.functions.comfort import comfort_index, comfort_level
from sensorgraph.operators import ingest
from sensorgraph.operators.ranking import rank_aqi, scored_pollutants
from sensorgraph.operators.windows import windowed
from sensorgraph.vocab import FORMALDEHYDE

MESSAGE_COLUMNS = ("msg_id", "home_id", "received_at", "doc")
WINDOW = ["window_start", "window_end"]


def stream_documents(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of stored-message rows from Parquet files appearing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def readings_of(messages: DataFrame, keep=()) -> DataFrame:
    """Readings of a message stream, with the message's columns ``keep`` (no de-duplication; the windowed stages group copies)."""
    parsed = ingest.parse_documents(messages.select(*MESSAGE_COLUMNS, *keep), keep_doc=False)
    parts = ingest.with_reading_parts(parsed)
    rows = parts.select("msg_id", "home_id", "received_at", *keep, F.explode(ingest.accepted_readings()).alias("r"))
    return rows.select(
        "msg_id",
        "home_id",
        *keep,
        F.coalesce(F.col("r.ts"), F.col("received_at")).alias("ts"),
        F.col("r.room").alias("room"),
        F.col("r.sensor").alias("sensor"),
        F.col("r.value_type").alias("value_type"),
        F.col("r.value").alias("value"),
    )


def final_rows(stream: DataFrame, lateness: str, size: str, slide: str | None, keys) -> DataFrame:
    """Distinct ``keys`` per event-time window, each window released once when it is final."""
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    agg = stream.withWatermark("ts", lateness).groupBy(w.alias("w"), *keys).count()
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys)


TOGETHER = 12  # overlapping windows that are released at once


def _micros(spark: SparkSession, length: str) -> int:
    """Microseconds of an interval such as ``5 seconds``."""
    return spark.sql("SELECT unix_micros(timestamp_seconds(0) + INTERVAL %s)" % length).first()[0]


def final_messages(messages: DataFrame, lateness: str, size: str, slide: str | None, predicates=None, earlier: int = 0) -> DataFrame:
    """Triples of messages by groups of event-time windows, each group released once when its last window is final.

    A group has ``TOGETHER`` sliding windows in a row and the ``earlier`` ones before them, or a single window without a ``slide``.
    A message waits there as one row with the triples of ``predicates`` (or all) as an array, where
    each window would keep every triple of its own. ``window_triples`` makes the graphs.
    """
    size_us = _micros(messages.sparkSession, size)
    slide_us = _micros(messages.sparkSession, slide) if slide else size_us
    windows = TOGETHER if slide_us < size_us or earlier else 1
    step, span = windows * slide_us, (windows - 1 + earlier) * slide_us + size_us
    parsed = ingest.parse_documents(messages.select(*MESSAGE_COLUMNS), keep_doc=False)
    timed = ingest.timed_messages(parsed, (), predicates=predicates).where(F.size("triples") > 0)
    group = F.window("ts", *("%d microseconds" % us for us in (span, step, -earlier * slide_us % step))).alias("w")
    rows = timed.withColumn("at", F.unix_micros("ts")).withWatermark("ts", lateness).groupBy(group, "at", "triples").count()
    return rows.select(F.col("w.start").alias("group_start"), F.col("w.end").alias("group_end"), "at", "triples")


def window_triples(released: DataFrame, size: str, slide: str | None, keep=()) -> DataFrame:
    """The graph of every window in the groups that ``final_messages`` released: its distinct triples, with the columns ``keep``."""
    rows = windowed(released.withColumn("ts", F.timestamp_micros("at")), size, slide)
    rows = rows.where("window_start >= group_start AND window_end <= group_end")
    graphs = rows.select(*WINDOW, *keep, F.explode("triples").alias("t")).select(*WINDOW, *keep, "t.*").distinct()
    # A saved batch is many times smaller than its triples, so Spark would take large graphs for small enough to broadcast.
    return graphs.hint("merge")


def batch_folder_writer(sink: str, transform: Callable[[DataFrame], DataFrame]):
    """``foreachBatch`` body writing ``transform(batch)`` to ``sink/batch=<id>``, overwriting it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        transform(batch).write.mode("overwrite").parquet("%s/batch=%d" % (sink, batch_id))
        batch.unpersist()

    return write


def air_quality(
    messages: DataFrame, sink: str, checkpoint: str, lateness: str, size: str = "5 seconds", k: int = 10, trigger=None
) -> StreamingQuery:
    """Standing air-quality job: per room and window, the k worst sub-indices, emitted once final.

    Unparseable messages give no readings; run ``quarantine_stream`` beside it to keep them.
    """
    scored = scored_pollutants(readings_of(messages))
    rows = final_rows(scored, lateness, size, None, ["room", "value_type", "aqi", "msg_id", "sensor"])

    def top(batch: DataFrame) -> DataFrame:
        ranked = rank_aqi(batch, ["window_start", "window_end", "room"], k=k)
        return ranked.select(*WINDOW, "room", "rank", "value_type", "aqi", "msg_id", "sensor")

    return _start(rows.writeStream.foreachBatch(batch_folder_writer(sink, top)), checkpoint, trigger)


def comfort(messages: DataFrame, sink: str, checkpoint: str, lateness: str, size: str = "5 seconds", trigger=None) -> StreamingQuery:
    """Standing comfort job: one row per room and window once final, appended to a file sink."""
    r = readings_of(messages).where(F.col("room").isNotNull() & F.col("value_type").isin("temp", "humidity"))
    order = ["ts", "msg_id", "sensor"]

    def latest(kind: str):
        return F.max(F.when(F.col("value_type") == kind, F.struct(*order, "value")))

    agg = (
        r.withWatermark("ts", lateness)
        .groupBy(F.window("ts", size).alias("w"), "room")
        .agg(latest("temp").alias("_t"), latest("humidity").alias("_h"))
        .where(F.col("_t").isNotNull() & F.col("_h").isNotNull())
    )
    out = agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "room",
        F.col("_t.value").alias("t"),
        F.col("_h.value").alias("h"),
    )
    out = out.withColumn("comfort_index", comfort_index("t", "h")).withColumn("level", comfort_level("comfort_index"))
    writer = out.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, trigger)


def graph_query(
    messages: DataFrame,
    query: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    lateness: str,
    size: str = "5 seconds",
    slide: str | None = None,
    trigger=None,
    predicates=None,
) -> StreamingQuery:
    """Standing graph query: ``query`` runs on each final window graph and its answer is written.

    Name in ``predicates`` those that its patterns use, so that no other triples wait for their window's end.

    ``query`` takes a graph with ``window_start, window_end`` scope columns and returns
    solutions keeping them; several windows may close in one batch.
    """
    released = final_messages(messages, lateness, size, slide, predicates)

    def answer(batch: DataFrame) -> DataFrame:
        return query(window_triples(batch, size, slide))

    return _start(released.writeStream.foreachBatch(batch_folder_writer(sink, answer)), checkpoint, trigger)


def answer_changes(
    messages: DataFrame,
    query: Callable[[DataFrame, list[str]], DataFrame],
    sink: str,
    checkpoint: str,
    lateness: str,
    size_s: int = 10,
    slide_s: int = 5,
    trigger=None,
    predicates=None,
) -> StreamingQuery:
    """Standing graph query that writes only what changed since the window before: solutions ``added`` and ``removed``.

    ``query`` takes graphs and the names of their scope columns, and returns solutions with them. ``size_s`` is a
    multiple of ``slide_s``. Windows are released together with the one before them, so no answer has to be remembered
    from batch to batch, each window is asked once, and one without any message still removes what was there.
    """
    if size_s % slide_s:
        raise ValueError("a window must last a whole number of slides")
    size, slide = "%d seconds" % size_s, "%d seconds" % slide_s
    released = final_messages(messages, lateness, size, slide, predicates, earlier=1)
    later, group = F.make_dt_interval(secs=F.lit(slide_s)), ["group_start", "group_end"]

    def changes(batch: DataFrame) -> DataFrame:
        found = query(window_triples(batch, size, slide, keep=group), [*WINDOW, *group]).distinct()
        # An answer is added in its own window and removed in the next one, unless that has it too.
        own = F.when(F.col("window_start") > F.col("group_start"), F.struct(F.lit("added").alias("change"), *WINDOW))
        following = F.when(
            F.col("window_end") < F.col("group_end"),
            F.struct(F.lit("removed").alias("change"), *[(F.col(c) + later).alias(c) for c in WINDOW]),
        )
        solution = [c for c in found.columns if c not in (*WINDOW, *group)]
        sides = found.select(*solution, F.explode(F.array_compact(F.array(own, following))).alias("side")).select(*solution, "side.*")
        sides = sides.groupBy(*WINDOW, *solution).agg(F.count(F.lit(1)).alias("sides"), F.min("change").alias("change"))
        return sides.where("sides = 1").select(*WINDOW, "change", *solution)

    return _start(released.writeStream.foreachBatch(batch_folder_writer(sink, changes)), checkpoint, trigger)


def _append_once(messages: DataFrame, rows: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str, trigger) -> StreamingQuery:
    """Append ``rows`` of each message to ``sink`` (partitioned by arrival day) unless they are there.

    Copies of a delivery share ``msg_id`` and arrival time. They are found in the sink itself, however late
    their file comes, so no watermark can drop a message.
    """
    from sensorgraph.operators.upsert import append_new
    from sensorgraph.operators.windows import utc_day

    def write(batch: DataFrame, batch_id: int) -> None:
        found = rows(batch.dropDuplicates(["msg_id"])).withColumn("day", utc_day("received_at"))
        append_new(found, sink, ["msg_id"])

    return _start(messages.select(*MESSAGE_COLUMNS).writeStream.foreachBatch(write), checkpoint, trigger)


def formaldehyde_feed(messages: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Every message mentioning formaldehyde, once, with its parsed HCHO readings."""

    def rows(batch: DataFrame) -> DataFrame:
        parsed = ingest.with_reading_parts(ingest.parse_documents(batch, keep_doc=True))
        ok = F.col("parsed") & ingest.reject_reason().isNull()
        hcho = F.filter(ingest.reading_structs(), lambda r: r["value_type"] == F.lit(FORMALDEHYDE))
        found = parsed.select("msg_id", "received_at", "doc", F.explode_outer(F.when(ok, hcho)).alias("r"))
        return found.select(
            "msg_id",
            "received_at",
            "doc",
            F.col("r.sensor").alias("sensor"),
            F.coalesce(F.col("r.ts"), F.when(F.col("r.sensor").isNotNull(), F.col("received_at"))).alias("ts"),
            F.col("r.value").alias("value"),
        )

    return _append_once(messages.where(F.col("doc").contains(FORMALDEHYDE)), rows, sink, checkpoint, trigger)


def quarantine_stream(messages: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Messages that yield no readings, once each, with their reason; good messages keep flowing
    through the other jobs."""

    def rows(batch: DataFrame) -> DataFrame:
        parsed = ingest.with_reading_parts(ingest.parse_documents(batch, keep_doc=True))
        return parsed.select(*MESSAGE_COLUMNS, ingest.reject_reason().alias("reason")).where("reason is not null")

    return _append_once(messages, rows, sink, checkpoint, trigger)


def ingest_tables(messages: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Continuously append ``triples.parquet``, ``readings.parquet`` and ``rejects.parquet``
    tables below ``root``; analytics jobs read them with ``Ingested(root)`` as their base.

    Each batch appends only rows whose keys are new (readings by ``(msg_id, sensor)``, triples
    and rejects by ``msg_id``), so a replayed batch or a redelivery in a later batch adds nothing.
    Tables are partitioned by UTC day (of the reading, message or arrival time).
    """
    from sensorgraph.operators.upsert import append_new
    from sensorgraph.operators.windows import utc_day

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.persist_parsed(ingest.parse_documents(batch.select(*MESSAGE_COLUMNS), keep_doc=True))
        readings = ingest.to_readings(parsed).withColumn("day", utc_day("ts"))
        append_new(readings, root + "/readings.parquet", ["msg_id", "sensor"], sort_by=("value_type", "room"))
        triples = ingest.to_triples(parsed).withColumn("day", utc_day("ts"))
        append_new(triples, root + "/triples.parquet", ["msg_id"], sort_by=("p",))
        rejects = ingest.quarantine(parsed).withColumn("day", utc_day("received_at"))
        append_new(rejects, root + "/rejects.parquet", ["msg_id"])
        parsed.unpersist()

    return _start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


def room_state(messages: DataFrame, state_root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the latest reading of every measurement kind in every room, one version per batch.

    Latest is by ``ts``, then ``msg_id``, then ``sensor``; a late reading older than the stored
    one never replaces it, and replaying a batch rewrites the same version with the same rows.
    """
    from sensorgraph.operators.upsert import merge_latest

    cols = ["room", "value_type", "ts", "value", "msg_id", "sensor"]
    r = readings_of(messages).where(F.col("room").isNotNull()).select(*cols)

    def write(batch: DataFrame, batch_id: int) -> None:
        best = F.max(F.struct("ts", "msg_id", "sensor", "value")).alias("_b")
        compact = batch.groupBy("room", "value_type").agg(best).select("room", "value_type", "_b.*").select(*cols)
        merge_latest(compact, state_root, batch_id, ["room", "value_type"], ["ts", "msg_id", "sensor"])

    return _start(r.writeStream.foreachBatch(write), checkpoint, trigger)


def final_window_counts(messages: DataFrame, sink: str, checkpoint: str, lateness: str, size: str = "5 seconds", trigger=None) -> StreamingQuery:
    """Readings per event-time window, emitted once the watermark (latest time seen minus
    ``lateness``) passes the window's end; readings arriving after that are dropped."""
    r = readings_of(messages)
    counts = r.withWatermark("ts", lateness).groupBy(F.window("ts", size).alias("w")).agg(F.count("*").alias("n"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    writer = out.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, trigger)


def preview(results: DataFrame, order, n: int = 10, keep: str | None = None, checkpoint: str | None = None, trigger=None) -> StreamingQuery:
    """Print the first ``n`` records of each batch's result on the console, in ``order``.

    With ``keep`` the shown rows are also written to ``keep/batch=<id>``.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy(*order).limit(n)
        first.show(n, truncate=False)
        if keep:
            first.write.mode("overwrite").parquet("%s/batch=%d" % (keep, batch_id))

    writer = results.writeStream.foreachBatch(show)
    return _start(writer, checkpoint, trigger) if checkpoint else writer.start()


def _start(writer, checkpoint: str, trigger) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
