"""From stored RDF/XML messages to triples, readings and rejects.

One narrow pass parses each document once (``parse_documents``) and keeps its triples, and what it says of each sensor, as
arrays on the message row. Everything after that is Spark: the message time, the per-sensor readings and
the reject reason are higher-order expressions over that array, so no step needs a shuffle until
copies of a delivery are dropped, and that happens on the small output rows, not on documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgraph.functions.xsd import xsd_datetime, xsd_double
from sensorgraph.operators import rdfxml
from sensorgraph.operators.plain_messages import plain_sensors, plain_triples, with_plain_fields
from sensorgraph.vocab import SAMPLING_TIME

# Ship the parser with the task rather than requiring the package on every executor.
cloudpickle.register_pickle_by_value(rdfxml)

TRIPLE_FIELDS = ("s", "p", "o", "o_kind", "o_dt", "o_lang")
PARSED = (
    "parsed boolean, triples array<struct<%s>>, " % ",".join(f + ":string" for f in TRIPLE_FIELDS)
    + "sensors array<struct<sensor:string,value_type:string,room:string,values:array<string>,times:array<string>>>"
)
_ARROW_PARSED = pa.struct([
    ("parsed", pa.bool_()),
    ("triples", pa.list_(pa.struct([(f, pa.string()) for f in TRIPLE_FIELDS]))),
    ("sensors", pa.list_(pa.struct([(f, pa.string()) for f in ("sensor", "value_type", "room")] + [(f, pa.list_(pa.string())) for f in ("values", "times")]))),
])

MALFORMED, MISSING_VALUE, NOT_NUMERIC = "malformed", "missing_value", "not_numeric"


def parse_documents(
    df: DataFrame, key: str = "msg_id", doc: str = "doc", keep_doc: bool = True, partitions: int | None = None
) -> DataFrame:
    """Add ``parsed`` (boolean), ``triples`` (array of term structs) and ``sensors`` (array of what the document says of each
    sensor, not yet typed) to each document row.

    ``key`` scopes blank-node labels: a node ``A0`` of message 7 becomes ``_:7:A0``. Documents
    that are not well-formed RDF/XML get ``parsed = false`` and empty arrays. Messages in the plain layout are read
    without Python; only other texts are sent there, and no other column is. With
    ``keep_doc=False`` the document text is not carried further. ``partitions`` deals the documents
    anew before the parse, which pays when a few large input splits would leave cores idle.
    """
    kept = [name for name in df.columns if keep_doc or name != doc]
    if partitions:
        df = df.repartition(partitions)
    fields = F.col("_fields")
    # Not deterministic as far as Spark knows: else a later filter on its result would parse every text once more.
    shred = F.arrow_udf(_shred, PARSED).asNondeterministic()
    other = with_plain_fields(df, doc).withColumn("_other", shred(F.col(key).cast("string"), F.when(fields.isNull(), F.col(doc))))

    def either(plain: Column, name: str) -> Column:
        return F.when(fields.isNotNull(), plain).otherwise(F.col("_other")[name]).alias(name)

    return other.select(
        *kept, either(F.lit(True), "parsed"), either(plain_triples(fields), "triples"), either(plain_sensors(fields), "sensors")
    )


def _shred(keys: pa.Array, docs: pa.Array) -> pa.Array:
    """Whether each document can be read, its triples and its sensors; a null document cannot."""
    ok, columns = [], {"triples": [], "sensors": []}
    offsets = {name: [0] for name in columns}
    for key, doc in zip(keys.to_pylist(), docs.to_pylist()):
        try:
            found = rdfxml.triples(doc, str(key)) if doc is not None else None
        except rdfxml.NotRdfXml:
            found = None
        ok.append(found is not None)
        for name, rows in (("triples", found or []), ("sensors", rdfxml.sensors(found or []))):
            columns[name] += rows
            offsets[name].append(len(columns[name]))
    lists = []
    for name, rows in columns.items():
        kind = _ARROW_PARSED.field(name).type
        parts = [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(kind.value_type), kind.value_type)]
        structs = pa.StructArray.from_arrays(parts, fields=list(kind.value_type))
        lists.append(pa.ListArray.from_arrays(pa.array(offsets[name], pa.int32()), structs))
    return pa.StructArray.from_arrays([pa.array(ok, pa.bool_()), *lists], fields=list(_ARROW_PARSED))


def _with(trip: Column, pred: str) -> Column:
    return F.filter(trip, lambda t: t["p"] == F.lit(pred))


def message_time(trip="triples", fallback="received_at") -> Column:
    """Smallest ``p:samplingTime`` of the document that is a valid xsd:dateTime, else ``fallback``."""
    trip = F.col(trip) if isinstance(trip, str) else trip
    times = F.transform(_with(trip, SAMPLING_TIME), lambda t: xsd_datetime(t["o"]))
    return F.coalesce(F.array_min(times), F.col(fallback) if isinstance(fallback, str) else fallback)


PARTS = ("_sensors",)


def with_reading_parts(parsed: DataFrame) -> DataFrame:
    """Add ``_sensors``: what each message says of its sensors, with values as finite doubles and times as UTC timestamps,
    or NULL where they are invalid. ``reject_reason`` and ``reading_structs`` read this column, so
    each value and time is converted once."""
    typed = F.transform(
        "sensors",
        lambda s: F.struct(
            s["sensor"].alias("sensor"),
            s["value_type"].alias("value_type"),
            s["room"].alias("room"),
            F.transform(s["values"], xsd_double).alias("values"),
            F.transform(s["times"], xsd_datetime).alias("times"),
        ),
    )
    return parsed.select("*", typed.alias("_sensors"))


def reject_reason(parsed: str = "parsed") -> Column:
    """Why a message yields no readings: malformed, missing_value, not_numeric; NULL when it is
    fine. Needs the column of ``with_reading_parts``."""
    missing = F.exists("_sensors", lambda s: s["value_type"].isNotNull() & (F.size(s["values"]) == 0))
    not_numeric = F.exists("_sensors", lambda s: F.exists(s["values"], lambda v: v.isNull()))
    return (
        F.when(~F.col(parsed), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_VALUE))
        .when(not_numeric, F.lit(NOT_NUMERIC))
    )


def reading_structs() -> Column:
    """One struct per subject with ``p:valueType``: sensor, value_type, value, room, ts.

    Repeated properties take their smallest value; the room is the smallest subject linking to
    the sensor through ``p:hasSensor``; ``ts`` is the sensor's own sampling time, if valid.
    Needs the column of ``with_reading_parts``.
    """
    return F.transform(
        F.filter("_sensors", lambda s: s["value_type"].isNotNull()),
        lambda s: F.struct(
            s["sensor"].alias("sensor"),
            s["value_type"].alias("value_type"),
            F.array_min(s["values"]).alias("value"),
            s["room"].alias("room"),
            F.array_min(s["times"]).alias("ts"),
        ),
    )


def accepted_readings() -> Column:
    """``reading_structs`` of a message without a ``reject_reason``, else NULL. Exploding it needs no filter, which Spark would
    move before the typing and so have everything typed twice."""
    return F.when(reject_reason().isNull(), reading_structs())


def to_triples(parsed: DataFrame, ids=("msg_id",), time_fallback: str = "received_at", collapse: bool = True) -> DataFrame:
    """Distinct triples of every parsed message: ``*ids, ts, s, p, o, o_kind, o_dt, o_lang``.

    ``ts`` is the message time (``message_time``). The parser already gives each document's
    triples once; copies of a delivery collapse here. With ``collapse=False`` that shuffle is
    skipped, for callers that take a distinct of their own afterwards (window graphs do).
    """
    out = timed_triples(parsed, ids, time_fallback)
    return out.distinct() if collapse else out


def timed_messages(parsed: DataFrame, ids=("msg_id",), time_fallback: str = "received_at", predicates=None) -> DataFrame:
    """The message time and the triples of every parsed message, all or those of some ``predicates``."""
    wanted = F.col("triples") if predicates is None else F.filter("triples", lambda t: t["p"].isin(*predicates))
    return parsed.where(F.col("parsed")).select(*ids, message_time("triples", time_fallback).alias("ts"), wanted.alias("triples"))


def timed_triples(parsed: DataFrame, ids=("msg_id",), time_fallback: str = "received_at", predicates=None) -> DataFrame:
    """Each triple of every parsed message, all or those of some ``predicates``, beside the message time."""
    # The time has a step of its own: in one select with the explode, Spark would work it out anew for every triple.
    timed = timed_messages(parsed, ids, time_fallback, predicates)
    return timed.select(*ids, "ts", F.explode("triples").alias("t")).select(*ids, "ts", *[F.col("t")[f].alias(f) for f in TRIPLE_FIELDS])


def to_readings(
    parsed: DataFrame, ids=("msg_id",), keep=("home_id",), time_fallback: str = "received_at", where: Column | None = None
) -> DataFrame:
    """One typed reading per sensor description of every accepted message.

    Columns: ``*ids, *keep, ts, room, sensor, value_type, value``. A message yields readings only
    when ``reject_reason`` is NULL; ``ts`` falls back to ``time_fallback`` when the sensor's
    sampling time is missing or invalid. ``where`` filters readings before copies of a delivery
    are collapsed, so only the readings a job needs reach that shuffle. Copies are whole-row
    equal, so a hash ``distinct`` collapses them.
    """
    rows = with_reading_parts(parsed).select(*ids, *keep, time_fallback, F.explode(accepted_readings()).alias("r"))
    out = rows.select(
        *ids,
        *keep,
        F.coalesce(F.col("r.ts"), F.col(time_fallback)).alias("ts"),
        F.col("r.room").alias("room"),
        F.col("r.sensor").alias("sensor"),
        F.col("r.value_type").alias("value_type"),
        F.col("r.value").alias("value"),
    )
    if where is not None:
        out = out.where(where)
    return out.distinct()


def quarantine(parsed: DataFrame, ids=("msg_id",), keep=("home_id", "received_at", "doc")) -> DataFrame:
    """Messages that yield no readings, with the first reason that applies; one row per id."""
    bad = with_reading_parts(parsed).select(*ids, *keep, reject_reason().alias("reason")).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(list(ids))


def persist_parsed(parsed: DataFrame, doc: str = "doc") -> DataFrame:
    """Keep parsed messages for a job that writes several outputs from them (readings or triples,
    and rejects), so each document is parsed once. Only rejected messages keep their text.

    Call ``unpersist()`` when the outputs are written; a lost executor's share is recomputed.
    """
    if doc in parsed.columns:
        keep_text = F.when(reject_reason().isNotNull(), F.col(doc))
        parsed = with_reading_parts(parsed).withColumn(doc, keep_text).drop(*PARTS)
    return parsed.persist(StorageLevel.MEMORY_AND_DISK)
