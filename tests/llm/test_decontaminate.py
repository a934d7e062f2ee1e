"""Leaked benchmark items against the similarity of every window. All texts here are made up."""

from __future__ import annotations

import random
from collections import Counter

from sensorgraph.llm import decontaminate
from sensorgraph.llm.decontaminate import document_leaks, drop_contaminated, leaked_items

WORDS = ["w%d" % i for i in range(400)] + ["the", "of", "and"] * 40


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def plain(text, items):
    """Items that some window, of whatever length, resembles."""
    words, out = (text or "").lower().split(), set()
    own_shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    for item_id, item in items:
        own = item.lower().split()
        a = shingles(own)
        size = sum(a.values())
        if len(own) < 5 or sum((a & Counter(own_shingles)).values()) < 0.8 * size:
            continue  # no window can hold enough of it
        for i in range(len(own_shingles)):
            left, shared = a.copy(), 0
            for n, shingle in enumerate(own_shingles[i : i + size * 5 // 4 + 1], 1):
                if left[shingle] > 0:
                    left[shingle] -= 1
                    shared += 1
                if shared >= 0.8 * (size + n - shared):
                    out.add(item_id)
    return out


def test_equals_every_window(spark, documents, monkeypatch):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.choice([3, 5, 9, 17, 30, 60, 150])))) for i in range(40)]
    texts = [None, "", "word", "the of and " * 3000]
    for i in range(160):
        words = rng.choices(WORDS, k=rng.randrange(200))
        if i % 2:
            leak = rng.choice(items)[1].split()
            if i % 4 == 1 and len(leak) > 8:
                edit = rng.choice([0, 1, len(leak) - 1, len(leak) // 2])
                leak[edit : edit + 1] = rng.choice([[], ["new"], ["new", "words"]])
            at = rng.randrange(len(words) + 1)
            words = words[:at] + [w.upper() for w in leak] + words[at:]
        texts.append("\n".join(words))
    docs = documents(list(enumerate(texts)))
    for at_once in (20_000, 15):
        monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", at_once)
        benchmark = spark.createDataFrame(items + [(99, None), (98, "")], "item_id long, text string")
        found = {i: set() for i in range(len(texts))}
        for r in leaked_items(docs, benchmark, "doc_id").collect():
            found[r["doc_id"]].add(r["leak"]["item_id"])
        expected = {i: plain(t, items) for i, t in enumerate(texts) if i != 3}
        assert sum(map(bool, expected.values())) > 50
        assert {i: found[i] for i in expected} == expected
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, f in found.items() if not f}


def test_finds_copies_that_are_cut_short(spark, documents):
    rng = random.Random(9)
    fresh = iter("n%d" % i for i in range(10**6))
    items = [(i, " ".join(next(fresh) for _ in range(n))) for i, n in enumerate([30, 60, 150] * 10)]
    texts = []
    for i, item in items:
        own = item.split()
        for _ in range(8):
            gone = rng.randrange(len(own) // 6 + 1)
            cut = own[gone:] if rng.random() < 0.5 else own[: len(own) - gone]
            texts.append((i, [next(fresh) for _ in range(20)] + cut + [next(fresh) for _ in range(20)]))
    similar = {j for j, (i, words) in enumerate(texts) if plain(" ".join(words), [items[i]])}
    docs = documents([(j, " ".join(words)) for j, (_, words) in enumerate(texts)])
    found = {(r["doc_id"], r["leak"]["item_id"]) for r in leaked_items(docs, spark.createDataFrame(items, "item_id long, text string"), "doc_id").collect()}
    assert len(similar) > 200 and found == {(j, texts[j][0]) for j in similar}


def test_parts_do_not_change_similarities(spark, documents, monkeypatch, tmp_path):
    rng = random.Random(8)
    common = " ".join(rng.choices(WORDS[:400], k=12))
    items = [(i, common + " " + " ".join(rng.choices(WORDS[:400], k=20))) for i in range(12)]
    texts = [(i, item.rsplit(" ", i % 3)[0] + " and more words follow here") for i, item in items]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = []
    for at_once in (20_000, 3):
        monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", at_once)
        found.append(sorted((r[0], r[1], r[2], round(r[3], 9)) for r in document_leaks(spark, str(tmp_path)).collect()))
    assert len(found[0]) >= 12 and found[0] == found[1]


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(documents([(1, "some text"), (2, None)]), benchmark).count() == 2
    assert drop_contaminated(documents([]), benchmark).count() == 0
