"""Removed passages against a plain search for every 50-byte string. All texts here are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorgraph.llm import repeated_text
from sensorgraph.llm.repeated_text import drop_repeated_text


def plain(rows):
    least, out = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        for a in range(len(raw) - 49):
            least.setdefault(raw[a : a + 50], i)
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for a in range(len(raw) - 49):
            if least[raw[a : a + 50]] < i:
                gone[a : a + 50] = b"\1" * 50
        out[i] = bytes(b for b, g in zip(raw, gone) if not g)
    return out


@pytest.mark.parametrize("shard", [1 << 20, 3000, 100])
def test_equals_a_search_for_every_string(documents, monkeypatch, shard):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard)
    rng = random.Random(shard)
    words = ["the", "of", "tion", "é", "ñandú", "Ä", "x", "\n", "😀", "inger", "haus"]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 51, "a" * 400, "ab" * 100, "ba" * 100]
    for i in range(250):
        text = " ".join(rng.choices(words, k=rng.randrange(60)))
        for _ in range(rng.randrange(3)):  # a passage of another text, often just about 50 bytes
            other = rng.choice(texts) or ""
            at = rng.randrange(len(other) + 1)
            text += other[at : at + rng.choice([44, 48, 49, 50, 51, 60, 300])]
        texts.append(rng.choice(texts) if i % 9 == 0 else text)
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = drop_repeated_text(documents(rows)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == plain(rows)
    for r in found:
        assert r["n_bytes"] - sum(s["end"] - s["start"] for s in r["spans"]) == len(r["kept"])


def test_a_common_line_stays_within_a_shard(documents, monkeypatch):
    most, search = 3000, repeated_text._repeats

    def watched(batches):
        def checked():
            held = Counter()
            for batch in batches:
                for key, part in zip(batch.column(0).to_pylist(), batch.column(4).to_pylist()):
                    held[key] += len(part or b"")
                    assert held[key] <= most, "one task holds more than a shard"
                yield batch

        return search(checked())

    monkeypatch.setattr(repeated_text, "SHARD_BYTES", most)
    monkeypatch.setattr(repeated_text, "_repeats", watched)
    rng = random.Random(5)
    line = "".join(rng.choices("abcdefgh ", k=58))
    rows = [(i, "".join(rng.choices("ijklmnop", k=70)) + line[i % 5 :] + "".join(rng.choices("qrstuvwx", k=70))) for i in range(300)]
    found = drop_repeated_text(documents(rows)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == plain(rows)


def test_clashing_columns_and_empty_table(spark, documents):
    odd = spark.createDataFrame([(2, "b" * 60, 1), (1, "b" * 55, 2), (2, "b" * 60, 3)], "doc_id long, text string, key int")
    assert sorted((r["doc_id"], len(r["kept"])) for r in drop_repeated_text(odd).collect()) == [(1, 55), (2, 0), (2, 0)]
    assert drop_repeated_text(documents([])).count() == 0


def test_ranks_of_small_and_large_numbers():
    rng = np.random.default_rng(3)
    for most in (1, 50, 1 << 40, (1 << 62) + 5):  # the last ones leave no bits for their places
        values = rng.integers(0, most, 1000)
        assert (repeated_text._ranked(values) == np.unique(values, return_inverse=True)[1]).all()


def test_places_of_repeats_with_a_shared_part():
    first, second = b"x" * 10 + b"m" * 50, b"m" * 50 + b"y" * 10
    rows = [(1, 1, 0, 11, first), (1, 2, 100, 11, second), (1, 2, 300, 11, second), (1, 3, 7, 11, first)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "doc_id", "start", "strings", "part"])
    found = [tuple(r.values()) for b in repeated_text._repeats(iter([batch])) for r in b.to_pylist()]
    assert sorted(found) == [(2, 100, 1), (2, 300, 1), (3, 7, 11)]
