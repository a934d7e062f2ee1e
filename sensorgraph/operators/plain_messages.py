"""Messages in the layout that most gateways write, read by Spark expressions alone.

Such a message names one room, its one sensor, and that sensor's kind, value and sampling time, in this order. The layout admits
no character whose reading depends on XML rules (``&``, ``<``, quotes, letters beyond ASCII), so a text that fits it as a
whole means exactly what the general parser would make of it. Any other text is left to that parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgraph.vocab import HAS_SENSOR, HAS_VALUE, P, RDF, SAMPLING_TIME, VALUE_TYPE, XSD_STRING

_MARK = "\x01"  # no XML document holds this character
_SPACE = r"[ \t\r\n]"
_IRI = r"([!#-%'-;=?-~]++)"
_DATATYPE = rf"(?:{_SPACE}++rdf:datatype=\"{_IRI}\")?"


def _literal(name: str) -> str:
    return rf"<\1:{name}{_DATATYPE}{_SPACE}*+>([ -%'-;=?-~]*+)</\1:{name}>"


# The first group is the prefix of the vocabulary, which may have any name.
LAYOUT = rf"{_SPACE}*+".join([
    r"\A",
    r"(?:<\?xml version=\"1\.0\"(?: encoding=\"UTF-8\")?\?>)?",
    rf"<rdf:RDF{_SPACE}++xmlns:rdf=\"\Q{RDF}\E\"{_SPACE}++xmlns:(?!rdf=|xml)([a-z][a-z0-9.]*+)=\"\Q{P}\E\"",
    ">",
    rf"<rdf:Description{_SPACE}++rdf:about=\"{_IRI}\"",
    ">",
    rf"<\1:hasSensor{_SPACE}++rdf:resource=\"{_IRI}\"",
    "/>",
    "</rdf:Description>",
    rf"<rdf:Description{_SPACE}++rdf:about=\"\3\"",
    ">",
    _literal("valueType"),
    _literal("hasValue"),
    _literal("samplingTime"),
    "</rdf:Description>",
    "</rdf:RDF>",
    r"\z",
])
FIELDS = ("room", "sensor", "type_datatype", "value_type", "value_datatype", "value", "time_datatype", "time")


def with_plain_fields(messages: DataFrame, doc: str = "doc") -> DataFrame:
    """Add ``_fields``: the ``FIELDS`` of a message in the plain layout as an array of strings, NULL for any other text."""
    groups = "".join(_MARK + "$%d" % (i + 2) for i in range(len(FIELDS)))
    read = messages.withColumn("_read", F.regexp_replace(doc, LAYOUT, groups))  # on its own, so that each text is searched once
    fits = F.col("_read").startswith(_MARK) & ~F.col(doc).startswith(_MARK)
    return read.withColumn("_fields", F.when(fits, F.split("_read", _MARK))).drop("_read")


def _field(fields: Column, name: str) -> Column:
    return fields[FIELDS.index(name) + 1]


def plain_triples(fields: Column) -> Column:
    """The four triples of a plain message."""

    def triple(subject: str, predicate: str, obj: str, datatype: str | None = None) -> Column:
        stated = F.lit(None).cast("string")
        if datatype:
            stated = F.when(_field(fields, datatype) == "", F.lit(XSD_STRING)).otherwise(_field(fields, datatype))
        return F.struct(
            _field(fields, subject).alias("s"),
            F.lit(predicate).alias("p"),
            _field(fields, obj).alias("o"),
            F.lit("literal" if datatype else "iri").alias("o_kind"),
            stated.alias("o_dt"),
            F.lit(None).cast("string").alias("o_lang"),
        )

    return F.array(
        triple("room", HAS_SENSOR, "sensor"),
        triple("sensor", VALUE_TYPE, "value_type", "type_datatype"),
        triple("sensor", HAS_VALUE, "value", "value_datatype"),
        triple("sensor", SAMPLING_TIME, "time", "time_datatype"),
    )


def plain_sensors(fields: Column) -> Column:
    """The one sensor description of a plain message, as ``rdfxml.sensors`` gives it."""
    return F.array(
        F.struct(
            _field(fields, "sensor").alias("sensor"),
            _field(fields, "value_type").alias("value_type"),
            _field(fields, "room").alias("room"),
            F.array(_field(fields, "value")).alias("values"),
            F.array(_field(fields, "time")).alias("times"),
        )
    )
