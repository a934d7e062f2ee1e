"""Licence notices against a plain search, and licence expressions. All texts here are made up."""

from __future__ import annotations

import random
import re

import pytest

from sensorgraph.llm.licenses import BASE_PHRASES, PHRASES, document_licences, evaluate, scan


@pytest.mark.parametrize(
    "text, expression, labels, freedom",
    [
        ("MIT", "MIT", ["mit"], 0.9),
        ("GPL-2.0-only OR MIT AND LGPL-2.1", "GPL-2.0-only OR MIT AND LGPL-2.1", ["gpl", "lgpl", "mit"], 0.6),
        ("(GPL-2.0-only OR MIT) AND AGPL-3.0+ */", "(GPL-2.0-only OR MIT) AND AGPL-3.0+", ["agpl", "gpl", "mit"], 0.3),
        ("GPL-2.0-only with Classpath-exception-2.0 and MIT", "GPL-2.0-only with Classpath-exception-2.0 and MIT", ["gpl", "mit"], 0.6),
        ("MIT This file does something", "MIT", ["mit"], 0.9),
        ("(MIT or (Odd-1.0", "(MIT or (Odd-1.0", ["mit", "odd-1.0"], 0.9),
        ("GPL-3.0 or", "GPL-3.0", ["gpl"], 0.4),
        ("MIT) and more", "MIT", ["mit"], 0.9),
        ("CC-BY-NC-4.0 AND (", "CC-BY-NC-4.0", ["cc-by-nc"], 0.2),
    ],
)
def test_expressions(text, expression, labels, freedom):
    assert evaluate(text) == (expression, labels, freedom)


def test_no_expression():
    assert evaluate("") is None and evaluate("or MIT") is None and evaluate("(((") is None and evaluate("*/") is None


def test_tag_takes_the_rest_of_its_line():
    found = scan("été -- Code\n// SPDX-License-Identifier: Apache-2.0 OR MIT\nand all\trights (Reserved)")
    assert found["words"] == 14 and found["freedom"] == 0
    assert found["expressions"] == [{"expression": "Apache-2.0 OR MIT", "labels": ["apache", "mit"], "word": 2, "freedom": 0.9}]
    assert found["notices"] == [{"phrase": "all rights reserved", "label": "reserved", "word": 11}]


def plain(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = {p: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for p in PHRASES}
    places = sorted(i for p in BASE_PHRASES for i in found[p])
    labels = [",".join(sorted({PHRASES[p] for p in phrases if found[p]})) for phrases in (BASE_PHRASES, PHRASES)]
    return (len(words), len(places), places[0] if places else None, places[-1] if places else None, *labels)


def test_equals_plain_search(spark, documents, scratch):
    rng = random.Random(3)
    parts = ["cc", "by", "nc", "CC-BY", "by CC by", "All Rights\nReserved.", "general public", "GENERAL public license", "license", "MIT License", "é", "ß1", "İ", "K", "\U0001f600", "all"]
    texts = [None, "", " \n", "cc", "by", "cc by", "cc by " * 30000, "lesser general public license", "accc by", "cc byé"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", "-", ", ", "\n", "_", ""]) for _ in range(rng.randrange(40))) for _ in range(400)]
    documents(list(enumerate(texts)) + [(1, "cc by")]).write.parquet(scratch + "/documents.parquet")
    rows = document_licences(spark, scratch).collect()
    assert sorted((r[0], repr(tuple(r)[1:-1])) for r in rows) == sorted((i, repr(plain(t))) for i, t in [*enumerate(texts), (1, "cc by")])
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_empty_table(spark, documents, scratch):
    documents([]).write.parquet(scratch + "/documents.parquet")
    assert document_licences(spark, scratch).count() == 0
