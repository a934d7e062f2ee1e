"""Language of a text by rank-order profiles of letter n-grams.

A profile lists a language's most frequent n-grams in order. A text gets the language whose order is
closest to its own: the sum, over the text's most frequent n-grams, of how far each is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgraph.llm.words import text_bytes, text_slices

PROFILE_NGRAMS = 1000
TEXT_NGRAMS = 300
UNKNOWN = "und"

# Letters are numbered: a-z, then the bytes of all other letters; everything else parts words.
_SYMBOLS = 155
_SYMBOL = np.zeros(256, np.uint32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, _SYMBOLS)


def ngrams(raw: np.ndarray) -> np.ndarray:
    """Numbers of all 1- to 3-grams of lower-case UTF-8 text, with one blank around each word."""
    letters = _SYMBOL[raw]
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    letters = np.concatenate([[np.uint32(0)], letters[keep], [np.uint32(0)]]).astype(np.uint32)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    two, three = a * np.uint32(_SYMBOLS) + b, (a * np.uint32(_SYMBOLS) + b) * np.uint32(_SYMBOLS) + c
    inner = b > 0
    return np.concatenate([b[inner], two[(a > 0) | inner] + np.uint32(_SYMBOLS), three[inner] + np.uint32(_SYMBOLS * (_SYMBOLS + 1))])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_NGRAMS) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams over all whole texts of ``labelled``.

    Reads text and lang; rows where either is null teach nothing. Ties go to the lower n-gram number.
    The result has ``size`` numbers per language, whatever the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = pc.utf8_lower(batch.column(0)), batch.column(1)
            for lang in langs.unique().to_pylist():
                own, total = texts.filter(pc.equal(langs, lang)), np.zeros(0, np.int64)
                for lo, hi in text_slices(own):
                    part = np.bincount(ngrams(text_bytes(own[lo:hi])[0]), minlength=len(total))
                    part[: len(total)] += total
                    total = part
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["lang", "ngram", "n"])

    counts = labelled.where("text is not null and lang is not null").select("text", "lang").mapInArrow(count, "lang string, ngram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return profiles


def language_of(text: Column, profiles: dict[str, list[int]], size: int = TEXT_NGRAMS) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    The score is 1 where the text's n-grams lie exactly in the language's order and 0 where it has none
    of them. Ties go to the first language in alphabetical order. A text that is null or has no letter, and
    any text when there are no profiles, is ``und`` with a score of 0.
    """
    names = sorted(profiles)
    tables = []
    for name in names:
        grams = np.array(profiles[name], np.uint32)
        order = np.argsort(grams)
        tables.append((grams[order], order))
    worst = max([len(p) for p in profiles.values()], default=0)

    def nearest(raw: np.ndarray) -> tuple[str, float]:
        grams, counts = np.unique(ngrams(raw), return_counts=True)
        if not len(grams) or not tables:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-counts, kind="stable")[:size]]
        place = np.arange(len(own))
        far = []
        for known, ranks in tables:
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            far.append(int(np.where(known[at] == own, np.abs(ranks[at] - place), worst).sum()))
        best = int(np.argmin(far))
        return names[best], max(0.0, 1 - far[best] / (worst * len(own)))

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        texts = pc.utf8_lower(texts)
        found = []
        for lo, hi in text_slices(texts):
            raw, at = text_bytes(texts[lo:hi])
            found += [nearest(raw[at[i] : at[i + 1]]) if letters[lo + i] else (UNKNOWN, 0.0) for i in range(hi - lo)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document.

    Profiles are learned from three quarters of the labelled documents, dealt by a checksum of doc_id;
    ``held_out`` marks the rest, which shows how good the predictions are.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language_of(F.col("text"), learn_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
