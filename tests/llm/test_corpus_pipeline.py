"""The stages from raw documents to training sequences, on made-up documents and on the stored odd ones."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

TEXT = "a text of its own about number %s and what came of it after all these many years"


def test_each_stage_takes_effect(spark, documents, scratch):
    item = "this question was written for a benchmark and nobody should learn its answer by heart"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    words = ["word%d" % i for i in range(5000)]
    rows = [(i, " ".join(words[40 * i : 40 * i + 40]) + ("\naccept all cookies" if i % 2 else "")) for i in range(100)]
    rows += [(200, rows[2][1] + " more"), (201, None), (202, "12 34"), (203, item + " " + rows[9][1][:50]), (204, rows[8][1])]
    documents(rows).write.parquet(scratch + "/documents.parquet")
    docs, kept = spark.read.parquet(scratch + "/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch)
        assert docs.columns == columns
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    everyone = {i for i, _ in rows}
    assert set(kept[0]) == set(kept[1]) == everyone - {201, 202}
    assert not any("cookies" in t for t in kept[1].values())
    assert set(kept[2]) == set(kept[1]) - {200, 204} and set(kept[3]) == set(kept[2]) - {203}
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} == set(kept[3])
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in pieces)


def test_odd_and_empty_documents(spark, data_dir, scratch):
    assert corpus_pipeline.run(spark, data_dir + "/odd").count() > 500
    odd = spark.read.parquet(data_dir + "/odd/documents.parquet")
    odd.limit(0).write.parquet(scratch + "/documents.parquet")
    spark.read.parquet(data_dir + "/odd/benchmark.parquet").write.parquet(scratch + "/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_unlabelled_documents_stay(spark, documents):
    rows = [(1, "no label at all", None, "site", 15), (2, "12 34", None, "site", 5), (3, None, None, "site", 0), (4, "noch ein Text", None, None, 13)]
    assert {r["doc_id"] for r in corpus_pipeline.in_known_language(spark, documents(rows), "").collect()} == {1, 4}
