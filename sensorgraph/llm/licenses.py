"""Licence notices in texts: how they say that they may be used.

One automaton finds all notice phrases and identifier tags in a text's words, whatever stands between the words.
What follows a tag is a licence expression, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``.
It is evaluated with two stacks: ``or`` leaves the freer choice, ``and`` the less free one.
"""

from __future__ import annotations

import functools
import re
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that always count, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further phrases; where one holds another, both count.
PHRASES = BASE_PHRASES | {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
}
TAGS = ("spdx license identifier", "license expression")  # a licence expression follows on the same line
# How freely a text under each kind of licence may be used, from 0 (not at all) to 1 (without any condition).
FREEDOM = {
    "public-domain": 1.0,
    "cc0": 1.0,
    "unlicense": 1.0,
    "mit": 0.9,
    "isc": 0.9,
    "bsd": 0.9,
    "apache": 0.9,
    "cc-by": 0.8,
    "mpl": 0.6,
    "lgpl": 0.6,
    "cc-by-sa": 0.5,
    "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.2,
    "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.5  # of an identifier that is not listed
EXCEPTION_FREEDOM = 0.6  # a licence with an exception is at least this free
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

NOTICES = "array<struct<phrase:string,label:string,word:bigint>>"
EXPRESSIONS = "array<struct<expression:string,labels:array<string>,word:bigint,freedom:double>>"
_FOUND = pa.struct(
    [
        ("words", pa.int64()),
        ("notices", pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))),
        ("expressions", pa.list_(pa.struct([("expression", pa.string()), ("labels", pa.list_(pa.string())), ("word", pa.int64()), ("freedom", pa.float64())]))),
        ("freedom", pa.float64()),
    ]
)
# Words are runs of digits, letters and everything beyond ASCII; A-Z count as a-z.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SYMBOL = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.:+-]*)")


def label_of(identifier: str) -> str:
    """The listed kind of a licence identifier, or the identifier itself in lower case."""
    name = identifier.lower()
    return max((k for k in FREEDOM if name == k or name.startswith(k + "-")), key=len, default=name)


def evaluate(text: str) -> tuple[str, list[str], float] | None:
    """The licence expression that ``text`` begins with, the labels in it, and its freedom; None if there is none.

    ``with`` binds closest, then ``and``, then ``or``. The expression ends where the text no longer follows its grammar;
    an open bracket is closed there, and an operator without a right side is dropped.
    """
    values: list[float] = []
    operators: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        operator = operators.pop()
        right, left = values.pop(), values.pop()
        values.append({"or": max, "and": min, "with": max}[operator](left, right))

    at, end, operand_next = 0, 0, True
    while symbol := _SYMBOL.match(text, at):
        word, at = symbol[1], symbol.end()
        operator = word.lower()
        if operand_next:
            if word == "(":
                operators.append(word)
                continue
            if word == ")" or operator in PRECEDENCE:
                break
            if operators and operators[-1] == "with":  # the name of an exception
                values.append(EXCEPTION_FREEDOM)
            else:
                labels.add(label_of(word))
                values.append(FREEDOM.get(label_of(word), UNKNOWN_FREEDOM))
            operand_next, end = False, at
        elif word == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
            end = at
        elif operator in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[operator]:
                apply()
            operators.append(operator)
            operand_next = True
        else:
            break
    if not values:
        return None
    while operand_next and operators:  # nothing followed these
        if operators.pop() != "(":
            break
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return text[:end].strip(), sorted(labels), values[0]


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *TAGS):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> dict:
    """Number of words, notices, licence expressions and freedom of one text."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    joined = " %s " % b" ".join(words).decode("utf-8", "surrogatepass")
    notices, expressions, word, seen = [], [], 0, 0
    for last, phrase in _automaton().iter(joined):
        first = last - len(phrase) - 1
        # Ends come in order, starts nearly so.
        word += joined.count(" ", seen, first) if first >= seen else -joined.count(" ", first, seen)
        seen = first
        if phrase in PHRASES:
            notices.append({"phrase": phrase, "label": PHRASES[phrase], "word": word})
            continue
        at = next(islice(_WORD.finditer(text), word + phrase.count(" "), None)).end()
        found = evaluate(text[at:].split("\n", 1)[0].lstrip(": \t"))
        if found:
            expressions.append({"expression": found[0], "labels": found[1], "word": word, "freedom": found[2]})
    freedom = min([FREEDOM[n["label"]] for n in notices] + [e["freedom"] for e in expressions], default=1.0)
    return {"words": len(words), "notices": notices, "expressions": expressions, "freedom": freedom}


def licences_of(text: Column) -> Column:
    """What each whole text says about its licence: a struct of ``words``, ``notices``, ``expressions`` and ``freedom``.

    A notice has its phrase, label and first word, counted from 0. Freedom is that of the least free notice or
    expression, and 1 where a text has neither. A null or empty text has no words.
    """

    @F.arrow_udf(f"struct<words:bigint,notices:{NOTICES},expressions:{EXPRESSIONS},freedom:double>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text or "") for text in texts.to_pylist()], _FOUND)

    return find(text)


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices of every document: number, place, labels and how freely it may be used."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", licences_of(F.col("text")).alias("found"))
    own = F.filter("found.notices", lambda n: n["phrase"].isin(*BASE_PHRASES))
    places, labels = F.transform(own, lambda n: n["word"]), F.transform(own, lambda n: n["label"])
    every = F.concat(F.transform("found.notices", lambda n: n["label"]), F.flatten(F.transform("found.expressions", lambda e: e["labels"])))

    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return docs.select(
        "doc_id",
        F.col("found.words").alias("n_words"),
        F.size(own).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(every).alias("labels"),
        F.col("found.freedom").alias("score"),
    )
