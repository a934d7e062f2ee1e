"""Shuffled shards hold every row once, evenly, in an order that only the seed decides."""

from __future__ import annotations

import pytest

from sensorgraph.llm.sharding import shuffled_shards, write_shards


def test_even_gapless_and_repeatable(documents):
    docs = documents([(i, None if i % 50 == 7 else "text %d" % i * (i % 9)) for i in range(1000)] + [(3, "again"), (3, "again")])
    first = shuffled_shards(docs, shards=7, bucket_bytes=2000).collect()
    again = shuffled_shards(docs.repartition(5), shards=7, bucket_bytes=2000).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert sorted((r["doc_id"], r["text"] or "") for r in first) == sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    slots = [sorted(r["slot"] for r in first if r["shard"] == s) for s in range(7)]
    assert all(x == list(range(len(x))) for x in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    order = [r["doc_id"] for r in sorted(first, key=lambda r: (r["shard"], r["slot"]))]
    neighbours = sum(abs(a - b) == 1 for a, b in zip(order, order[1:]))
    assert neighbours < 20  # about 2 of 1,000 in a random order


def test_other_seed_other_order(documents):
    docs = documents([(i, "t") for i in range(100)])
    a, b = ({r["doc_id"]: (r["shard"], r["slot"]) for r in shuffled_shards(docs, 4, seed).collect()} for seed in (1, 2))
    assert sum(a[i] == b[i] for i in a) < 15


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_rows_than_shards(documents, n):
    assert shuffled_shards(documents([(i, "t") for i in range(n)]), 24).count() == n


def test_written_shards(spark, documents, scratch):
    docs = spark.createDataFrame([(i, "t%d" % i, 1, 2) for i in range(50)], "doc_id long, text string, bucket int, shard int")
    write_shards(shuffled_shards(docs, 5), scratch + "/shards")
    back = spark.read.parquet(scratch + "/shards")
    assert back.groupBy("shard").count().orderBy("shard").collect() == [(i, 10) for i in range(5)]
