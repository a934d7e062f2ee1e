"""Benchmark items that leaked into training texts.

Windows of every text get SimHash fingerprints, in the sizes that suit the items. A multi-index over the
fingerprints of the items' own windows meets every window within the Hamming radius. The exact weighted
similarity of word shingles then decides, over the stretch around the window where it is highest: a copy may
lack the item's first or last words, or have words of its own.

An item has windows of up to half its length, each half a window after the last. A copy as similar as
asked has few edits, so some window of it is untouched and has the very same fingerprint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sensorgraph.llm.tables import saved, unused
from sensorgraph.llm.words import SHINGLE_WORDS, mix, shingle_hashes, text_slices, word_hashes

MIN_SIMILARITY = 0.8
RADIUS = 3  # in 64 bits: of the four 16-bit blocks, at least one is then the same
BLOCKS, BLOCK_BITS = 4, 16
SMALLEST_WINDOW, LARGEST_WINDOW = 4, 32  # neighbouring word pairs
# Words by which start and end may be off where an item repeats its own shingles, seen from an untouched window.
SLACKS = sorted(((a, b) for a in range(-2, 3) for b in range(-2, 3)), key=lambda x: abs(x[0]) + abs(x[1]))
ITEMS_AT_ONCE = 20_000  # items whose index goes to every task together
LEAKS = "array<struct<item_id:bigint,start:int,similarity:double>>"
_SECOND = np.uint64(0xA24BAED4963EE407)


def window_fingerprints(words: np.ndarray, sizes: set[int]) -> dict[int, np.ndarray]:
    """SimHash of every run of as many neighbouring word pairs as each of ``sizes`` (powers of 2) says.

    Bit i of a fingerprint is set where more than half of the run's pairs have bit i set in their hash.
    """
    pairs = mix(words[:-1] + words[1:] * _SECOND)
    sums, size, out = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1), 1, {}
    while True:
        if size in sizes:
            out[size] = np.packbits(sums > size // 2, axis=1).view(np.uint64).ravel()
        size *= 2
        if size > max(sizes, default=0) or len(sums) <= size // 2:
            return out
        sums = sums[: -size // 2] + sums[size // 2 :]


class ItemIndex:
    """Items by the fingerprints of their windows.

    ``shared`` has, in order, the shingles that several items of the whole benchmark have, and ``spread`` in how many.
    """

    def __init__(self, items: list[tuple[int, str]], shared: np.ndarray, spread: np.ndarray):
        self.shared, self.spread = shared, spread
        words, starts = word_hashes(pa.array([text for _, text in items], pa.string()))
        self.items = []  # (item_id, number of words, shingle counts, different shingles)
        anchors: dict[int, list[tuple[int, int, int]]] = {}
        for i, (item_id, _) in enumerate(items):
            own = words[starts[i] : starts[i + 1]]
            if len(own) < SHINGLE_WORDS:
                continue
            size = min(LARGEST_WINDOW, max(SMALLEST_WINDOW, 1 << ((len(own) - 1).bit_length() - 2)))
            marks = window_fingerprints(own, {size})[size]
            for at in {*range(0, len(marks), size // 2), len(marks) - 1}:
                anchors.setdefault(size, []).append((int(marks[at]), len(self.items), at))
            counts = self._counts(own)
            self.items.append((item_id, len(own), counts, np.fromiter(counts, np.uint64, len(counts))))
        self.tables = {}
        for size, own in anchors.items():
            marks = np.array([m for m, _, _ in own], np.uint64)
            lists = []
            for b in range(BLOCKS):
                values = self._block(marks, b)
                order = np.argsort(values, kind="stable")
                lists.append((order, np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1))))
            self.tables[size] = (marks, own, lists)

    @staticmethod
    def _block(marks: np.ndarray, b: int) -> np.ndarray:
        return ((marks >> np.uint64(BLOCK_BITS * b)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    @staticmethod
    def _counts(words: np.ndarray) -> Counter:
        return Counter(shingle_hashes(words, np.array([0, len(words)]))[0].tolist())

    def _weights(self, shingles: np.ndarray) -> list[float]:
        """A shingle that many items share says less."""
        if not len(self.shared):
            return [1.0] * len(shingles)
        at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
        return np.where(self.shared[at] == shingles, 1 / self.spread[at], 1.0).tolist()

    def similarity(self, item: Counter, words: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item's shingles and those of ``words``."""
        own, less, more = self._counts(words), 0.0, 0.0
        shingles = item.keys() | own.keys()
        for s, weight in zip(shingles, self._weights(np.fromiter(shingles, np.uint64, len(shingles)))):
            less += weight * min(item[s], own[s])
            more += weight * max(item[s], own[s])
        return less / more if more else 0.0

    def leaks(self, words: np.ndarray, starts: np.ndarray) -> list[list[dict]]:
        """For each text, the items that leaked into it, each with its most similar place."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        tried = set()
        found = window_fingerprints(words, set(self.tables)) if len(words) > 1 else {}
        for size, marks in found.items():
            own_marks, own, lists = self.tables[size]
            for b, (entries, begin) in enumerate(lists):
                values = self._block(marks, b)
                at = np.flatnonzero((begin[1:] > begin[:-1])[values])
                lo, n = begin[values[at]], begin[values[at] + 1] - begin[values[at]]
                at = np.repeat(at, n)
                entry = entries[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(len(at))]
                close = np.bitwise_count(marks[at] ^ own_marks[entry]) <= RADIUS
                for place, e in zip(at[close].tolist(), entry[close].tolist()):
                    _, i, shift = own[e]
                    if (place - shift, i) not in tried:
                        tried.add((place - shift, i))
                        self._verify(i, place, place - shift, size, words, starts, best)
        out: list[list[dict]] = [[] for _ in range(len(starts) - 1)]
        for (text, i), (similarity, start) in sorted(best.items()):
            out[text].append({"item_id": self.items[i][0], "start": -start, "similarity": similarity})
        return out

    def _verify(self, i: int, place: int, start: int, size: int, words: np.ndarray, starts: np.ndarray, best: dict) -> None:
        """Keeps the best similarity of item ``i`` to the text where it would start at word ``start``."""
        text = int(np.searchsorted(starts, place, "right")) - 1
        first, end = int(starts[text]), int(starts[text + 1])
        if place + size + 1 > end:
            return  # the window runs from one text into the next
        _, length, counts, different = self.items[i]
        more = 1 + int(length * (1 / MIN_SIMILARITY - 1))  # words of its own that a similar copy may have
        lo = max(start - more, first)
        similarity, at = self._best_stretch(counts, different, words[lo : min(start + length + more, end)], place - lo, size)
        stretches = [(similarity, lo + at)]
        if similarity < MIN_SIMILARITY and len(different) < sum(counts.values()):
            for before, after in SLACKS:
                lo = max(start + before, first)
                stretches.append((self.similarity(counts, words[lo : min(start + length + after, end)]), lo))
        for similarity, lo in stretches:
            if similarity >= MIN_SIMILARITY and (similarity, first - lo) > best.get((text, i), (0, 0)):
                best[text, i] = (similarity, first - lo)

    def _best_stretch(self, counts: Counter, different: np.ndarray, words: np.ndarray, place: int, size: int) -> tuple[float, int]:
        """The similarity of the stretch of ``words`` around a window that is most like an item, and where it begins.

        A stretch has a similarity of at least x if (1 + x) times the weight it shares with the item, less x times its own
        weight, is at least x times the item's. Each shingle adds its part to that sum, so both ends are chosen on their own.
        """
        shingles = shingle_hashes(words, np.array([0, len(words)]))[0]
        weights = np.array(self._weights(shingles))
        shared = np.where(np.isin(shingles, different), weights, 0)
        best, least = (0.0, 0), MIN_SIMILARITY
        while True:
            sums = np.concatenate([[0.0], np.cumsum((1 + least) * shared - least * weights)])
            inside = place + size + 2 - SHINGLE_WORDS
            lo, hi = int(sums[: place + 1].argmin()), inside + int(sums[inside:].argmax())
            similarity = self.similarity(counts, words[lo : hi + SHINGLE_WORDS - 1])
            if similarity <= best[0]:
                return best
            best = similarity, lo
            if similarity < MIN_SIMILARITY:
                return best
            least = similarity


@F.arrow_udf(ArrayType(LongType()))
def _item_shingles(texts: pa.Array) -> pa.Array:
    """The different shingles of each item that is long enough to match."""
    out: list[np.ndarray] = []
    for lo, hi in text_slices(texts):
        words, starts = word_hashes(texts[lo:hi])
        for a, b in zip(starts[:-1], starts[1:]):
            own = words[a:b] if b - a >= SHINGLE_WORDS else words[:0]
            out.append(np.unique(shingle_hashes(own, np.array([0, len(own)]))[0]).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def _finders(benchmark: DataFrame) -> tuple[int, Iterator[Callable[[Column], Column]]]:
    """The number of parts of the benchmark, and for each part what finds its items in a text."""
    known = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    parts = 1 + known.count() // ITEMS_AT_ONCE

    def each() -> Iterator[Callable[[Column], Column]]:
        counts = known.select(F.explode(_item_shingles("text")).alias("shingle")).groupBy("shingle").count().where("count > 1").toArrow()
        shared, spread = counts["shingle"].to_numpy().view(np.uint64), counts["count"].to_numpy()
        order = np.argsort(shared)
        for part in range(parts):
            rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
            yield _finder(ItemIndex(sorted((r["item_id"] or 0, r["text"]) for r in rows), shared[order], spread[order]))

    return parts, each()


def leaked_items(docs: DataFrame, benchmark: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``docs`` and a ``leak`` for each benchmark item (item_id, text) that a whole text holds.

    A leak has item_id, start (number of words before the place) and similarity, at least 0.8 over
    shingles of five words; each item is listed once, at its most similar place. A null or empty text holds
    none. Items that are null or have fewer than five words are too short to tell a leak from chance and match
    nothing; equal items are all listed. A large benchmark is searched for in parts, each in a pass that is
    written before the next; the parts do not change what is found.
    """
    parts, finders = _finders(benchmark)
    found = (docs.select(*columns, F.explode(find(F.col("text"))).alias("leak")) for find in finders)
    return reduce(DataFrame.union, [saved(leaks, "leaks") if parts > 1 else leaks for leaks in found])


def _finder(index: ItemIndex):
    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for lo, hi in text_slices(texts, 1 << 18):
            out += index.leaks(*word_hashes(texts[lo:hi]))
        entry = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("similarity", pa.float64())])
        return pa.array(out, pa.list_(entry))

    return leaks


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    parts, finders = _finders(benchmark)
    if parts == 1:
        return docs.where(F.size(next(finders)(F.col("text"))) == 0)
    digest, of_text = unused(docs, "digest"), F.sha2(F.col("text").cast("binary"), 256)
    leaked = leaked_items(docs, benchmark, of_text.alias(digest)).select(digest).distinct()
    return docs.withColumn(digest, of_text).join(leaked, digest, "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item found in a document, with its place and similarity."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    leaks = leaked_items(docs, spark.read.parquet(f"{base}/benchmark.parquet"), "doc_id")
    return leaks.select("doc_id", "leak.item_id", "leak.start", "leak.similarity")
