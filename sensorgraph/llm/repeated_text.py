"""Passages that an earlier document already has, removed byte by byte.

Every string of 50 bytes has an anchor: the 16 bytes in it with the lowest hash. Equal strings have equal anchors,
so documents that share a string meet at its anchor's hash. There a document has one part of its text: all its
strings around that anchor. A part that a lower document has in full, by its hash, repeats as a whole. Only parts that
differ at one meeting are compared byte by byte, each different one once. For that, each shard sorts its suffixes by refinement, doubling the compared length each
round from 8 up to 50 bytes, and so finds the least document of every string. Where more parts differ around one anchor
than a shard holds, Spark groups their single strings by hash instead, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgraph.llm.words import _power_table, mix, text_bytes, text_slices

MATCH_BYTES = 50
ANCHOR_BYTES = 16
PART_BYTES = 2 * MATCH_BYTES - ANCHOR_BYTES  # of the longest part: all strings around one anchor
SLICE_BYTES = 1 << 18  # of texts whose anchors are found at once; working arrays of larger slices outgrow the processor's cache
SHARD_BYTES = 1 << 18  # different text that one suffix array holds; larger ones outgrow the processor's cache
_BYTES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchored_runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring 50-byte strings with one anchor: text, first start, strings, and the hashes of the anchor
    and of all the run's bytes."""
    empty = np.zeros(0, np.int64)
    if len(raw) < MATCH_BYTES:
        return (empty,) * 5
    up, down = _power_table(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * up, out=total[1:])
    hashes = mix((total[ANCHOR_BYTES:] - total[:-ANCHOR_BYTES]) * down[: len(raw) - ANCHOR_BYTES + 1])
    # The upper half orders by hash, the lower by place: of equal anchors the first counts.
    low = np.uint64(0xFFFFFFFF)
    least, width, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, MATCH_BYTES - ANCHOR_BYTES + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    # No string begins in the last bytes of a text, so neighbours that have an anchor in common are of one text.
    inside = np.arange(MATCH_BYTES, len(raw) + 1) <= np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    other = np.r_[True, least[1:] != least[:-1], True]
    begin = np.flatnonzero(inside & (other[:-1] | np.r_[True, ~inside[:-1]]))
    if not len(begin):
        return (empty,) * 5
    strings = np.flatnonzero(inside & (other[1:] | np.r_[~inside[1:], True])) + 1 - begin
    text, anchor = np.searchsorted(offsets, begin, "right") - 1, (least[begin] & low).astype(np.int64)
    # 48 bits are enough to tell parts apart. The other bytes are zero and lie next to those of doc_id, or of the next row, so
    # that they compress well in the shuffle. Texts that meet at equal hashes of different anchors are compared all the same.
    part = (total[begin + strings + MATCH_BYTES - 1] - total[begin]) * down[begin] + strings.astype(np.uint64)
    key, part = hashes[anchor] & ~np.uint64(0xFFFF), mix(part) >> np.uint64(16)
    return text, begin, strings, key.view(np.int64), part.view(np.int64)


def equal_strings(text: np.ndarray, length: int = MATCH_BYTES) -> np.ndarray:
    """For each place, the rank of the ``length`` bytes from there among all such strings of ``text``."""
    width = min(5, length)  # the first bytes, read as a number, are the first ranks
    rank = np.zeros(len(text) - width + 1, np.int64)
    for i in range(width):
        rank = rank << 8 | text[i : i + len(rank)]
    rank = _ranked(rank)
    while width < length:
        step = min(width, length - width)
        rank, width = _ranked(rank[:-step] * (int(rank.max()) + 1) + rank[step:]), width + step
    return rank


def _ranked(values: np.ndarray) -> np.ndarray:
    """The rank of each value, not negative, among all different ones."""
    bits = len(values).bit_length()
    if int(values.max()) >> (63 - bits):
        return np.unique(values, return_inverse=True)[1]
    placed = np.sort(values << bits | np.arange(len(values)))  # numbers that carry their place sort faster than places by their numbers
    ordered, rank = placed >> bits, np.empty(len(values), np.int64)
    rank[placed & ((1 << bits) - 1)] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    return rank


def _string_places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each 50-byte string begins in joined parts of these sizes, and how many strings each part has."""
    first, counts = np.cumsum(sizes) - sizes, sizes - MATCH_BYTES + 1
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()), counts


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, string, doc_id, start) of every string, as a hash, in the parts that have a ``spread``."""
    for batch in batches:
        batch = batch.filter(batch.column("spread").is_valid())
        parts = batch.column("part").to_pylist()
        at, counts = _string_places(np.array([len(p) for p in parts], np.int64))
        raw = np.frombuffer(b"".join(parts), np.uint8)
        up, down = _power_table(len(raw) + 1)
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[raw] * up[:-1], out=total[1:])
        key, doc, start = (np.repeat(batch.column(c).to_numpy(), counts) for c in ("key", "doc_id", "start"))
        inside = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        columns = key, mix((total[at + MATCH_BYTES] - total[at]) * down[at]).view(np.int64), doc, start + inside
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "string", "doc_id", "start"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, strings) of strings that a lower doc_id has too, from (key, doc_id, start, strings, part)
    sorted by key and doc_id. Rows without a part are known to repeat."""
    parts: dict[bytes, tuple[int, int]] = {}  # different texts of the shard: number, least document
    places: list[tuple[int, int, int]] = []  # number, document, start
    held, last = 0, None

    def search() -> pa.RecordBatch:
        if len(parts) < 2:
            return batch_of([])
        sizes = np.array([len(p) for p in parts])
        rank = equal_strings(np.frombuffer(b"".join(parts), np.uint8))
        at, counts = _string_places(sizes)
        docs, ranks = np.repeat(np.array([doc for _, doc in parts.values()], np.int64), counts), rank[at]
        least = np.full(rank.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, ranks, docs)
        # Runs of repeated strings in each part, with a gap between parts, and then at every place of the part.
        first = np.cumsum(counts + 1) - counts
        again = np.zeros(counts.sum() + len(counts) + 1, bool)
        again[np.arange(len(ranks)) + np.repeat(np.arange(1, len(counts) + 1), counts)] = least[ranks] < docs
        begin, end = (np.flatnonzero(np.diff(again)) + 1).reshape(-1, 2).T
        own = np.searchsorted(begin, np.r_[first, len(again)])
        part, doc, start = np.array(places, np.int64).T
        runs = own[part + 1] - own[part]
        run = np.repeat(own[part] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        columns = np.repeat(doc, runs), np.repeat(start - first[part], runs) + begin[run], (end - begin)[run]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "strings"])

    def batch_of(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "strings"])

    for batch in batches:
        found = []
        for key, doc, start, strings, part in zip(*(c.to_pylist() for c in batch.columns)):
            if part is None:
                found.append((doc, start, strings))
                continue
            if key != last and held > SHARD_BYTES:
                yield search()
                parts.clear()
                places.clear()
                held = 0
            last = key
            if part not in parts:
                places.append((len(parts), doc, start))
                parts[part] = (len(parts), doc)
                held += len(part)
            elif doc > parts[part][1]:  # an equal part of a lower document: every string in it repeats
                found.append((doc, start, strings))
            else:  # the same document says it twice; both places repeat what lower documents have
                places.append((parts[part][0], doc, start))
        yield batch_of(found)
    yield search()


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, the removed ``spans`` (start, end) and the ``kept`` bytes of every document.

    A byte goes if it is part of a 50-byte string that also begins in a document with a lower doc_id. Texts are
    compared as UTF-8 bytes, as they came; a null text is empty. Strings inside one document, or of rows with the
    same doc_id, do not count as repeats. Kept bytes may begin or end inside a character. Other columns are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def runs_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        for lo, hi in text_slices(batch.column(1), SLICE_BYTES):
            raw, offsets = text_bytes(batch.column(1)[lo:hi])
            yield lo, raw, offsets, *anchored_runs(raw, offsets)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, _, _, text, _, _, key, part in runs_of(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids[lo + text], key, part)], ["doc_id", "key", "part"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy()
            for lo, raw, offsets, text, start, strings, key, part in runs_of(batch):
                # A slice has few texts as long as a string, so their numbers fit above the 48 bits of a part.
                own, wanted = pa.array(text << 48 | part), []
                for column in (2, 3, 4):
                    lists = batch.column(column)[lo : lo + len(offsets) - 1]
                    chosen = pc.list_parent_indices(lists).to_numpy().astype(np.int64) << 48 | lists.flatten().to_numpy()
                    wanted.append(pc.is_in(own, value_set=pa.array(chosen)).to_numpy(zero_copy_only=False))
                known, compared, crowded = wanted
                # Neighbouring parts that are known to repeat are one row.
                after = np.r_[True, ~known[:-1] | (text[1:] != text[:-1])][: len(known)]
                first, whole = np.flatnonzero(known & after), np.flatnonzero(compared | crowded)
                sums = np.bincount(np.cumsum(known & after)[known] - 1, strings[known], len(first)).astype(np.int64)
                at, sizes = np.r_[first, whole], strings[whole] + MATCH_BYTES - 1
                ends = np.r_[np.zeros(len(first) + 1, np.int64), np.cumsum(sizes)]
                held = raw[np.repeat(start[whole] - ends[len(first) : -1], sizes) + np.arange(ends[-1])]
                texts = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(held)])
                doc, is_known = ids[lo + text[at]], np.arange(len(at)) < len(first)
                columns = [pa.array(c) for c in (key[at], doc, start[at] - offsets[text[at]], np.r_[sums, strings[whole]])]
                columns += [pc.if_else(pa.array(is_known), None, texts), pa.array(doc, mask=is_known | ~crowded[at])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start", "strings", "part", "spread"])

    def in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _repeats(b.filter(b.column("spread").is_null()).select(["key", "doc_id", "start", "strings", "part"]) for b in batches)

    meeting, equal = Window.partitionBy("key"), Window.partitionBy("key", "part")
    met = (
        docs.mapInArrow(anchors, "doc_id long, key long, part long").repartition("key")
        .withColumn("known", F.col("doc_id") > F.min("doc_id").over(equal))
        .withColumn("differ", (F.min("part").over(meeting) < F.max("part").over(meeting)) & (F.min("doc_id").over(meeting) < F.max("doc_id").over(meeting)))
        .withColumn("crowded", F.count(F.when(~F.col("known"), 1)).over(meeting) * PART_BYTES > SHARD_BYTES)
        .where("known or differ").groupBy("doc_id")
        .agg(
            F.collect_set(F.when(F.col("known"), F.col("part"))).alias("known"),
            F.collect_set(F.when(~F.col("known") & ~F.col("crowded"), F.col("part"))).alias("compared"),
            F.collect_set(F.when(~F.col("known") & F.col("crowded"), F.col("part"))).alias("crowded"),
        )
    )
    # Both joins with the texts are left joins over the same rows, so that Spark shuffles the texts only once.
    text = F.when(F.col("known").isNotNull(), F.col("text")).alias("text")
    met = docs.join(met, "doc_id", "left").select("doc_id", text, "known", "compared", "crowded")
    met = met.mapInArrow(parts, "key long, doc_id long, start long, strings long, part binary, spread long").repartition("key", "spread")
    repeats = met.sortWithinPartitions("key", "doc_id").mapInArrow(in_shards, "doc_id long, start long, strings long")
    # Both functions pick their rows themselves: a filter would move before the shuffle, which then ran twice.
    strings = met.mapInArrow(_single_strings, "key long, string long, doc_id long, start long")
    least = strings.groupBy("key", "string").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    again = strings.join(least, ["key", "string"]).where("doc_id > least").select("doc_id", "start", F.lit(1).cast("long").alias("strings"))
    repeats = repeats.unionByName(again).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                raw = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int32)
                for r in found or ():
                    change[min(r["start"], len(raw))] += 1
                    change[min(r["start"] + r["strings"] - 1 + MATCH_BYTES, len(raw))] -= 1
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2).tolist()
                rows.append((len(raw), [{"start": a, "end": b} for a, b in edges], raw[~gone].tobytes()))
            sizes, spans, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"]
            )

    whole = docs.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats")
    return whole.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document earlier ones already have, with a digest of what is left."""
    lengths = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return drop_repeated_text(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_bytes", lengths.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
