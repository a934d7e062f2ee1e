"""The home descriptions and all message graphs as N-Triples text, which any triple store can load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgraph.functions.xsd import col_of
from sensorgraph.plans.message_graph import graph_union
from sensorgraph.session import work_dir
from sensorgraph.vocab import XSD_STRING

NOT_IN_IRI = r'[\x00-\x20<>"{}|^`\\]'


def iri_text(iri) -> Column:
    """An IRI in angle brackets; characters that may not stand there are written as ``\\uXXXX``."""
    c = col_of(iri)
    pieces = F.split(c, f"(?<={NOT_IN_IRI})|(?={NOT_IN_IRI})")  # each such character becomes a piece of its own
    code = lambda x: F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(x)), 4, "0"))
    escaped = F.array_join(F.transform(pieces, lambda x: F.when(x.rlike(f"^{NOT_IN_IRI}\\z"), code(x)).otherwise(x)), "")
    return F.concat(F.lit("<"), F.when(c.rlike(NOT_IN_IRI), escaped).otherwise(c), F.lit(">"))


def literal_text(text, datatype, lang) -> Column:
    """A quoted literal with its language tag or datatype; that of plain strings is left out."""
    c, dt, lang = col_of(text), col_of(datatype), col_of(lang)
    for char, written in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(char), F.lit(written))
    typed = F.when(dt.isNotNull() & (dt != XSD_STRING), F.concat(F.lit("^^"), iri_text(dt))).otherwise(F.lit(""))
    return F.concat(F.lit('"'), c, F.lit('"'), F.when(lang.isNotNull(), F.concat(F.lit("@"), F.lower(lang))).otherwise(typed))


def ntriples(graph: DataFrame) -> DataFrame:
    """One N-Triples ``line`` for each row of ``graph`` (s, p, o, o_kind, o_dt, o_lang)."""
    subject = F.when(F.col("s").startswith("_:"), F.col("s")).otherwise(iri_text("s"))
    node = F.when(F.col("o_kind") == "bnode", F.col("o")).otherwise(iri_text("o"))
    value = F.when(F.col("o_kind") == "literal", literal_text("o", "o_dt", "o_lang")).otherwise(node)
    return graph.select(F.concat_ws(" ", subject, iri_text("p"), value, F.lit(".")).alias("line"))


def export_graph(spark: SparkSession, base: str) -> DataFrame:
    """Write every triple of the homes and messages once, as UTF-8 text files, and return their lines."""
    path = work_dir(spark, "ntriples")
    ntriples(graph_union(spark, base)).write.text(path, lineSep="\n")
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
