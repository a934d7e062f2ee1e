"""Nearest binary codes against distances to all codes."""

from __future__ import annotations

import numpy as np
import pytest

from sensorgraph.llm import hamming_search
from sensorgraph.llm.hamming_search import binary_codes, nearest_codes


def plain(queries, rows, k):
    out = set()
    for q, code in queries:
        near = sorted((bin((code ^ c) & (2**64 - 1)).count("1"), i) for i, c in rows)[:k]
        out |= {(q, r + 1, i, d) for r, (d, i) in enumerate(near)}
    return out


@pytest.mark.parametrize("block", [10**6, 700])
def test_equals_all_distances(spark, monkeypatch, block):
    monkeypatch.setattr(hamming_search, "BLOCK_CODES", block)
    rng = np.random.default_rng(2)
    centres = rng.integers(-(2**63), 2**63, 40)
    codes = [int(centres[i % 40]) for i in range(700)]  # groups of copies
    codes += [int(centres[rng.integers(40)] ^ (1 << int(rng.integers(63)))) for _ in range(900)]
    codes += [int(c) for c in rng.integers(-(2**63), 2**63, 900)] + [0, -1]
    rows = list(enumerate(codes))
    queries = rows[::20] + [(9001, 7), (9002, -(2**62))]
    found = nearest_codes(spark.createDataFrame(queries, "vec_id long, code long"), spark.createDataFrame(rows, "vec_id long, code long"), 10)
    assert {tuple(r) for r in found.collect()} == plain(queries, rows, 10)


def test_codes_of_odd_vectors(spark):
    rows = [(1, [1.0, -1.0, 0.5], 0), (2, None, 0), (None, [1.0], 0), (4, [], 0), (5, [1.0] * 70, 0), (6, [None, 2.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code int")
    assert sorted(map(tuple, binary_codes(df).collect())) == [(1, 5), (4, 0), (5, -1), (6, 2)]
    few = binary_codes(df)
    assert nearest_codes(few, few, 3).count() == 12
    assert nearest_codes(few.limit(0), few, 3).count() == 0 and nearest_codes(few, few.limit(0), 3).count() == 0
