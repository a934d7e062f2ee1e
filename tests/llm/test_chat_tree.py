"""Conversations survive the way into token trees and back. All turns here are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sensorgraph.llm.chat_tree import BYTE_TOKENIZER, chat_trees, escaped, formatted_conversations, read_conversations, unescaped
from sensorgraph.llm.tokens import tokenizer_path

SCHEMA = "conv_id long, turn long, role string, text string"
ODD = ["<|turn|>user<|text|>x<|end|>", "<\\|end|>", "<\\\\|", "<", "", None, "</s>[INST] ok [/INST]", "<|endoftext|>", "é😀́ \n\n", " lead", "x" * 20_000]


def made_up_rows():
    rng = random.Random(8)
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 6)):
            text = "same start" if turn == 0 and conv % 3 == 0 else rng.choice(ODD + ["yes", "no", "why?"])
            rows.append((conv, turn, ["user", "assistant"][turn % 2], text))
    return rows + [(1000, i, "assistant", "turn %d" % i) for i in range(400)] + [(1001, 0, None, "a"), (1001, 0, None, "a"), (None, 1, "<|end|>", "b")]


def test_escaping_is_reversible():
    for text in ODD:
        assert unescaped(escaped(text or "")) == (text or "") and "<|" not in escaped(text or "")


@pytest.mark.parametrize("most", [65_536, 50])
def test_round_trip(spark, most):
    rows, path = made_up_rows(), tokenizer_path(BYTE_TOKENIZER)
    trees = chat_trees(spark.createDataFrame(rows, SCHEMA), path, most)
    expected = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    back = read_conversations(trees, path).collect()
    assert len(back) == len(expected)
    for r in back:
        assert [tuple(t) for t in r["turns"]] == expected[r["conv_id"]]
        assert r["learned"] == "".join(text for role, text in expected[r["conv_id"]] if role == "assistant")
    for tree in trees.collect():
        assert tree["nodes"][-1]["end"] * 4 == len(tree["ids"])
        for node in tree["nodes"]:  # a node sees its ancestors, all of them, and nothing else
            seen, above = np.zeros(len(tree["ids"]) // 4, int), node["parent"]
            for part in node["attend"]:
                seen[part["start"] : part["end"]] += 1
            assert seen.sum() == node["position"]
            while above >= 0:
                parent = tree["nodes"][above]
                assert (seen[parent["start"] : parent["end"]] == 1).all()
                above = parent["parent"]


def test_shared_turns_are_written_once(spark):
    rows = [(i, t, "user", x) for i in range(50) for t, x in enumerate(["long first turn " * 50, "own %d" % i])]
    trees = chat_trees(spark.createDataFrame(rows, SCHEMA).coalesce(1), tokenizer_path(BYTE_TOKENIZER)).collect()
    assert sum(len(t["nodes"]) for t in trees) <= 50 + 8  # once in each of the tasks at most


def test_equal_conversations_are_listed_in_parts(spark):
    rows = [(i, t, role, "same") for i in range(1000) for t, role in enumerate(["user", "assistant"])]
    trees = chat_trees(spark.createDataFrame(rows, SCHEMA), tokenizer_path(BYTE_TOKENIZER), most_listed=90).collect()
    listed = [[c["conv_id"] for c in t["conversations"]] for t in trees]
    assert sorted(sum(listed, [])) == list(range(1000)) and max(map(len, listed)) == 90
    assert all(len(t["nodes"]) == 2 for t in trees)


def test_empty_table(spark):
    assert formatted_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
