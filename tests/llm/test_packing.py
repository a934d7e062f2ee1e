"""Packed pieces give back every document's token ids exactly, with little padding."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorgraph.llm.packing import SEQUENCE_TOKENS, pack_pieces, plan_patterns, token_pieces
from sensorgraph.llm.tokens import TextEncoder, text_encoder, tokenizer_path

# Made-up texts that hold control strings, odd white space and letters whose case changes oddly.
ODD = [
    "", " ", None, "It's 12 o'clock, don't!", "<|endoftext|> a<|startoftext|>b", "ΟΔΟΣ ΣΑΣ. İstanbul ǅ ŉ", "été ̈x a b c\x1cd\x85e",
    "tab\tnew\r\nline  two", "日本語 한국어 ﬁ 😀.", "..,, a., b.. ,", "THE End.", "x" * 3000, "été Été, ÉTÉ.",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizer(name):
    path, rng = tokenizer_path(name), random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choice(["a", "B", "é", "Σ", ".", ",", "'", " ", "\n", "7", "ß", "ing", "The"]) for _ in range(60)) for _ in range(500)]
    plain = Tokenizer.from_file(path)
    for text, ids in zip(texts, text_encoder(path).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_and_offsets(documents):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices(["one", "two", "drei", "quatre."], k=int(rng.expovariate(1 / 900)))) for _ in range(400)] + ["long " * 20_000]
    rows = list(enumerate(texts)) + [(5, texts[5]), (5, texts[5])]
    pieces = token_pieces(documents(rows), tokenizer_path())
    packed = pack_pieces(pieces).collect()
    plain, whole, sequences = Tokenizer.from_file(tokenizer_path()), defaultdict(list), defaultdict(list)
    for r in packed:
        whole[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for i, text in enumerate(texts):
        parts = [ids for _, ids in sorted(set(whole[i]))]
        assert np.frombuffer(b"".join(parts), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [2]
    assert len(whole[5]) == 3
    for parts in sequences.values():
        parts.sort()
        ends = [o + n for o, n in parts]
        assert [o for o, _ in parts] == [0, *ends[:-1]] and ends[-1] <= SEQUENCE_TOKENS
    padding = 1 - sum(r["length"] for r in packed) / len(sequences) / SEQUENCE_TOKENS
    assert padding < 0.03


def test_patterns_hold_exactly_the_pieces():
    rng = np.random.default_rng(1)
    for counts in (np.zeros(64), np.eye(64)[5], rng.poisson(30, 64), rng.poisson(2, 64) * rng.integers(0, 2, 64), np.r_[np.zeros(40), rng.poisson(900, 24)]):
        counts, held = counts.astype(np.int64), Counter()
        plan = plan_patterns(counts)
        for times, pattern in plan:
            assert sum(size * n for size, n in pattern.items()) <= 64
            held.update({size: times * n for size, n in pattern.items()})
        assert [held[i + 1] for i in range(64)] == counts.tolist()
    counts = rng.poisson(900, 64)
    used, need = sum(t for t, _ in plan_patterns(counts)), (counts * np.arange(1, 65)).sum() / 64
    assert used < 1.01 * need + 2


def test_words_are_encoded_once_for_all_batches(monkeypatch):
    encoder, texts = TextEncoder(tokenizer_path()), ["At 12:30 o'clock the été, again.", "", "again. 12:30"]
    first = encoder.encode(texts)
    assert first == [encoder._ids(text) for text in texts]
    monkeypatch.setattr(encoder, "_ids", None)  # from here on, encoding any word fails
    monkeypatch.setattr(encoder, "_letters", None)
    assert encoder.encode(texts) == first


def test_empty_table(documents):
    assert pack_pieces(token_pieces(documents([]), tokenizer_path())).count() == 0
