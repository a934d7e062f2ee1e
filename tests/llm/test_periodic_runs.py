"""Runs of repeated words against a search of all periods. All texts here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from sensorgraph.llm.periodic_runs import run_report, runs


def plain(words, least=12):
    """(start, length, period) of all runs: for each period, the longest stretches that keep it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def with_repeats(rng, n, kinds):
    words = ["W%d" % rng.randrange(kinds) for _ in range(n)]
    for _ in range(rng.randrange(4)):
        if n > 10:
            first, period = rng.randrange(n), rng.randrange(1, 1 + n // 3)
            for i in range(first + period, rng.randrange(first, n)):
                words[i] = words[i - period]
    return words


def test_equals_search_of_all_periods():
    rng = random.Random(13)
    for least in (12, 20):
        for _ in range(800):
            words = with_repeats(rng, rng.randrange(120), rng.choice([1, 2, 3, 5, 40]))
            assert sorted((s, p, n) for s, n, p in runs(iter(words), least)) == plain(words, least)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(spark, documents):
    rng = random.Random(14)
    texts = [None, "", " \n\t", "one", "na " * 30000, "a b " * 6, "a b " * 5 + "a", "İ \x1c \xa0 " * 9]
    texts += ["\n".join(with_repeats(rng, rng.randrange(90), 30)) + " \r" for _ in range(200)]
    expected = []
    for i, text in [*enumerate(texts), (5, texts[5])]:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        found = plain(words) if i != 4 else [(0, 1, 30000)]
        gone = {j for s, p, n in found for j in range(s + p, s + n)}
        best = min(((-n, s, p) for s, p, n in found), default=None)
        longest = (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4
        lines = "".join("%d,%d,%d\n" % (s, n, p) for s, p, n in found)
        expected.append((i, len(found), *longest, digest(lines), digest(" ".join(w for j, w in enumerate(words) if j not in gone))))
    docs = documents([*enumerate(texts), (5, texts[5])]).selectExpr("*", "lang as found", "n_chars as runs")
    assert sorted(map(repr, (tuple(r) for r in run_report(docs).collect()))) == sorted(map(repr, expected))
    assert run_report(docs.limit(0)).count() == 0
