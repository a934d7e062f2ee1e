"""Text filters on raw messages, applied before any parsing, as the sensor jobs do.

Each keeps whole message rows whose document text contains a fragment. Copies of a delivery
(same ``msg_id``) count once; the filter runs first so that only kept rows are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgraph.vocab import CLIMATE_TYPES, FORMALDEHYDE, POLLUTANT_MARKS


def mentions_any(doc, fragments) -> Column:
    """True when the text contains any of the fragments, case-sensitive."""
    c = F.col(doc) if isinstance(doc, str) else doc
    return reduce(lambda a, b: a | b, [c.contains(f) for f in fragments])


def _keep(messages: DataFrame, cond: Column, id_col: str) -> DataFrame:
    return messages.where(cond).dropDuplicates([id_col])


def names_room(iri: str, doc: str = "doc") -> Column:
    """True when the text holds the IRI in double quotes, so ``bedroom_1`` never matches ``bedroom_10``."""
    return F.col(doc).contains('"%s"' % iri)


def in_room(messages: DataFrame, iri: str, doc: str = "doc", id_col: str = "msg_id") -> DataFrame:
    """Messages naming the room IRI in double quotes."""
    return _keep(messages, names_room(iri, doc), id_col)


def pollutants(messages: DataFrame, doc: str = "doc", id_col: str = "msg_id") -> DataFrame:
    """Messages mentioning one of the six pollutants (``>CO<`` for carbon monoxide)."""
    return _keep(messages, mentions_any(doc, POLLUTANT_MARKS), id_col)


def climate(messages: DataFrame, doc: str = "doc", id_col: str = "msg_id") -> DataFrame:
    """Messages mentioning ``temp`` or ``humidity``."""
    return _keep(messages, mentions_any(doc, CLIMATE_TYPES), id_col)


def formaldehyde(messages: DataFrame, doc: str = "doc", id_col: str = "msg_id") -> DataFrame:
    """Messages mentioning ``HCHO``, from any room."""
    return _keep(messages, F.col(doc).contains(FORMALDEHYDE), id_col)


def mentioning(triples: DataFrame, iri: str, ids=("msg_id",)) -> DataFrame:
    """Messages whose graph has the resource as subject, predicate or IRI object."""
    hit = (F.col("s") == iri) | (F.col("p") == iri) | ((F.col("o") == iri) & (F.col("o_kind") == "iri"))
    return triples.where(hit).select(*ids, "ts").distinct()
