"""Token alignment against whole texts encoded by both tokenizers and compared pair by pair. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sensorgraph.llm import token_alignment
from sensorgraph.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, document_alignment, overlaps
from sensorgraph.llm.tokens import tokenizer_path


def plain_pairs(a, b):
    return [(i, j) for i in range(len(a)) for j in range(len(b)) if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(a[i], b[j])]


def test_overlaps_equal_all_pairs():
    rng = random.Random(12)
    for _ in range(300):
        size = rng.randrange(1, 60)
        a, b = (np.array(sorted({size, *rng.sample(range(1, size + 1), rng.randrange(size))})) for _ in range(2))
        last_a, last_b, link_a, link_b = overlaps(a, b)
        assert a[last_a].tolist() == b[last_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        assert sorted(zip(link_a.tolist(), link_b.tolist())) == plain_pairs(a.tolist(), b.tolist())


class Plain:
    """Groups and links of a whole text, from the tokenizers' own files."""

    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.environ["TOKENIZER_DIR"] + "/" + PIECE_TOKENIZER)

    def ends(self, tokens):
        return np.cumsum([len(t) for t in tokens]).tolist()

    def __call__(self, text):
        if not text:
            return [], [], [], []
        encoded = self.a.encode(" " + text, add_special_tokens=False)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        a = [bytes(of[c] for c in t) for t in encoded.tokens]
        ids = self.b.encode(text)
        b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i in ids for p in [self.b.id_to_piece(i)]]
        if not b"".join(a) == b"".join(b) == (" " + text).encode():
            return [], [], [], []
        ends_a, ends_b = self.ends(a), self.ends(b)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            m, n = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, encoded.ids[i:m])) + "|" + ",".join(map(str, ids[j:n])))
            i, j = m, n
        return encoded.ids, ids, groups, [(encoded.ids[i], ids[j]) for i, j in plain_pairs(ends_a, ends_b)]


@pytest.mark.parametrize("cached", [400_000, 3])
def test_equals_whole_texts(spark, documents, scratch, monkeypatch, cached):
    monkeypatch.setattr(token_alignment, "CACHED_CHUNKS", cached)
    rng = random.Random(5)
    parts = ["the", "The", "alignment", "ünïcödé", "don't", "42", "3.14", "<|endoftext|>", "</s>", "<s>", "▁", "<0x41>", "\U0001f600", "ﬁ", "日本語", "é", "\x00", "\x1c", "of", "x" * 40, "#$%"]
    spaces = [" "] * 12 + ["", "  ", "\n", "\n\n", "\t", " \n", "\r\n", "\xa0", "　 ", "\x85", "    ", "\x1c "]
    texts = [None, "", " ", "\n", "  ", "a", " a ", "<unk>", "﻿a"]
    texts += ["".join(rng.choice(parts) + rng.choice(spaces) for _ in range(rng.randrange(25))) for _ in range(250)]
    rows = [*enumerate(texts), (9, texts[9])]
    documents(rows).write.parquet(scratch + "/documents.parquet")
    align = Plain()
    plain = [(i, *align(text)) for i, text in rows]
    held = Counter(pair for *_, links in plain for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    expected = [
        (
            i, len(a), len(b), len(groups), len(links),
            sum(held[pair] == most[pair[0]] for pair in links), sum(held[pair] for pair in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
        )
        for i, a, b, groups, links in plain
    ]
    found = document_alignment(spark, scratch).collect()
    assert sum(bool(a) for _, a, *_ in plain) > 100
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_table(spark, documents, scratch):
    documents([]).write.parquet(scratch + "/documents.parquet")
    assert document_alignment(spark, scratch).count() == 0
