"""Documents with nearly the same word shingles: an exact Jaccard similarity join.

Most documents resemble no other, so the join first finds groups outside which there can be no link. Each
document's shingles are dealt into parts by their hashes. Two sets as similar as asked differ in few shingles, so
in few parts; a document that gives a key for one part more than that shares a key with each of its partners.
Unlike documents that share a passage may share a key too. Where few documents have a key, bit sketches of their
sets tell such pairs apart, so that they do not chain groups together.

Inside a group, index lists of the sets' rarest shingles are skipped where size or position rules a link out, and a
set gets its overlaps from those of a similar set by looking only at the shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgraph.llm.components import connected_components
from sensorgraph.llm.tables import saved
from sensorgraph.llm.words import mix, shingle_hashes, text_slices, word_hashes
from sensorgraph.session import broadcast_if_small

# Sets link when 100 * common >= 80 * all, that is 9 * common >= 4 * (one size + other size), that is when at most a
# ninth of their sizes' sum is found in one only.
COUNTERS, COUNTER_PARTS = 1 << 22, 256
SIZE_CLASS = 1.5  # each class of set sizes ends at so many times its beginning
PART_SHINGLES = 3  # in each part of a class's largest sets
BLOCK_SHINGLES = 500_000  # shingles that one task compares at once; larger groups are compared block by block
LEADERS = 16
CHECKED_MEETINGS = 4  # documents with one key whose sketches are compared pair by pair; further ones count as met
CROWD = 2_000  # the same, inside groups that are too large for one task
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order; none for a text without words."""
    for lo, hi in text_slices(texts):
        hashes, begin = shingle_hashes(*word_hashes(texts[lo:hi]))
        for i in range(hi - lo):
            own = np.sort(hashes[begin[i] : begin[i + 1]])
            yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Flags, by the last bits of a hash, of shingles that far more documents hold than is usual.

    Counts every shingle of every document, in a table of a fixed size. The flags decide only which shingles
    make keys first, never whether two documents link.
    """
    size = COUNTERS // COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for own in shingle_sets(batch.column(0)):
                total[own & np.uint64(COUNTERS - 1)] += 1
        parts = np.minimum(total, 65535).astype(np.uint16).reshape(COUNTER_PARTS, size)
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
        flags = [np.packbits(c > c.mean() + 8 * np.sqrt(c.mean()) + 8).tobytes() for c in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(flags, pa.binary())], ["part", "flags"])

    counted = docs.select("text").mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(flag, "part int, flags binary")
    flags = np.zeros((COUNTER_PARTS, size // 8), np.uint8)
    for row in counted.collect():  # half a megabyte, whatever the input
        flags[row["part"]] = np.frombuffer(row["flags"], np.uint8)
    return np.unpackbits(flags.ravel()).astype(bool)


def size_classes(size: int) -> Iterator[tuple[int, int, int]]:
    """For each class that the larger of two linked sets may be in: its number, parts, and keys that suffice."""
    largest = size * 5 // 4
    c = int(np.log(size) / np.log(SIZE_CLASS)) - 1
    while (begin := int(np.ceil(SIZE_CLASS**c))) <= largest:
        end = int(np.ceil(SIZE_CLASS ** (c + 1)))
        if end > size and end > begin:
            yield c, -(-end // PART_SHINGLES), (size + min(end - 1, largest)) // 9 + 1
        c += 1


def _part_keys(own: np.ndarray, parts: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    part = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(own) else np.zeros(0, int)
    sums = np.add.reduceat(own, first) if len(own) else own
    part = part[first]
    return mix(sums * np.uint64(0x9FB21C651E98DF25) + part * np.uint64(0xD6E8FEB86659FD93) + np.uint64(salt)), part


def group_keys(own: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Keys of a set such that any two linked sets share one.

    Parts without shingles give no key. Linked sets differ in fewer parts than ``enough``, so among the first
    ``enough`` filled parts of either set, counted in the same order, one is the same in both. Frequent shingles are left out
    at first, which takes differences away and adds none. A set that then fills too few parts also gives keys
    of all its shingles, and if those fill too few, keys of its empty parts: two such sets meet there.
    """
    keys = []
    rare = own[~frequent[own & np.uint64(COUNTERS - 1)]]
    for c, parts, enough in size_classes(len(own)):
        found, _ = _part_keys(rare, parts, 4 * c)
        keys.append(found[:enough])
        if len(found) < enough:
            found, filled = _part_keys(own, parts, 4 * c + 1)
            keys.append(found[:enough])
            if len(found) < enough:
                empty = np.setdiff1d(np.arange(parts), filled.astype(np.int64)).astype(np.uint64)
                keys.append(mix(empty * np.uint64(0xD6E8FEB86659FD93) + np.uint64(4 * c + 2)))
    return np.concatenate(keys)


def parity_sketch(own: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls into each of 2**k buckets, at least one bucket a shingle."""
    size = max(64, 1 << (len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).tobytes()


def may_link(one: bytes, other: bytes, sizes: int) -> bool:
    """False only for sets that do not link: each bucket that differs takes a shingle that only one set has."""
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)  # the sketch of the same set in fewer buckets
    return 9 * int(np.bitwise_count(a ^ b).sum()) <= sizes


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the index of the first set (by size) that it reaches over links."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sets = sizes[order], [sets[i] for i in order]
    n = len(sets)
    _, token, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_rarity = np.empty(len(spread), np.int64)
    by_rarity[np.argsort(spread, kind="stable")] = np.arange(len(spread))
    token, owner = by_rarity[token], np.repeat(np.arange(n), sizes)
    lonely = int((spread == 1).sum())  # these come first, and no list needs them
    full = np.lexsort((owner, token))
    lists, starts = owner[full], np.searchsorted(token[full], np.arange(len(spread) + 1))
    ends = np.cumsum(sizes)
    sets = [np.sort(token[e - s : e]) for e, s in zip(ends, sizes)]

    # A set's first shingles by rarity: of two linked sets, these have one in common.
    heads = [s[: len(s) - -(-4 * len(s) // 5) + 1] for s in sets]
    head_token = np.concatenate(heads)
    head_owner = np.repeat(np.arange(n), [len(h) for h in heads])
    head_place = np.concatenate([np.arange(len(h)) for h in heads])
    by_token = np.lexsort((head_owner, head_token))
    head_owner, head_place = head_owner[by_token], head_place[by_token]
    head_starts = np.searchsorted(head_token[by_token], np.arange(len(spread) + 1))

    def gather(tokens: np.ndarray, begin: np.ndarray) -> np.ndarray:
        lo, count = begin[tokens], begin[tokens + 1] - begin[tokens]
        return np.repeat(lo - np.cumsum(count) + count, count) + np.arange(count.sum())

    def overlaps(tokens: np.ndarray) -> np.ndarray:
        return np.bincount(lists[gather(tokens[tokens >= lonely], starts)], minlength=n)

    label = np.arange(n)
    leaders: dict[int, np.ndarray] = {}  # set -> its overlaps with all sets
    for x in range(n):
        near = next((r for r in reversed(leaders) if 9 * leaders[r][x] >= 4 * (sizes[r] + sizes[x])), None)
        if near is not None:
            common = leaders[near] + overlaps(np.setdiff1d(sets[x], sets[near], True)) - overlaps(np.setdiff1d(sets[near], sets[x], True))
        else:
            places = np.flatnonzero(heads[x] >= lonely)
            at = gather(heads[x][places], head_starts)
            mine = np.repeat(places, head_starts[heads[x][places] + 1] - head_starts[heads[x][places]])
            other = head_owner[at]
            # What follows both places bounds how much the sets can have in common.
            most = np.minimum(sizes[x] - mine, sizes[other] - head_place[at])
            if not ((other != x) & (9 * (most + np.minimum(mine, head_place[at])) >= 4 * (sizes[x] + sizes[other]))).any():
                continue
            common = overlaps(sets[x])
            leaders[x] = common
            if len(leaders) > LEADERS:
                del leaders[next(iter(leaders))]
        linked = np.unique(label[9 * common >= 4 * (sizes[x] + sizes)])
        if len(linked) > 1:
            label[np.isin(label, linked)] = linked[0]
    out = np.empty(n, np.int64)
    out[order] = order[label]
    return out


def _links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of documents whose rows (group, doc_id, text) come sorted by group."""
    ids, sets, held, last = [], [], 0, None

    def links() -> pa.RecordBatch:
        first = link_sets(sets)
        a = np.array(ids, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(a[first])], ["a", "b"])

    for batch in batches:
        for group, doc, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2))):
            if group != last and held > BLOCK_SHINGLES // 2:  # several small groups are compared together
                yield links()
                ids, sets, held = [], [], 0
            ids.append(doc)
            sets.append(own)
            held, last = held + len(own), group
    if sets:
        yield links()


def _described(docs: DataFrame) -> DataFrame:
    """doc_id, number of shingles, two checksums of the set, its sketch and its group keys."""
    frequent = frequent_shingles(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in shingle_sets(batch.column(1)):
                keys = group_keys(own, frequent).view(np.int64) if len(own) else np.zeros(0, np.int64)
                check = np.array([(own * np.uint64(0x9FB21C651E98DF25)).sum(), mix(own).sum()], np.uint64).view(np.int64)
                rows.append((len(own), *check.tolist(), parity_sketch(own), keys))
            sizes, one, two, sketches, keys = zip(*rows) if rows else ((), (), (), (), ())
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                    pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "one", "two", "sketch", "keys"],
            )

    return saved(docs.mapInArrow(describe, "doc_id long, n_shingles long, one long, two long, sketch binary, keys array<long>"), "shingles")


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose sketches allow a link, from (a, b, sketch of a, sketch of b, sum of their sizes)."""
    for batch in batches:
        keep = [may_link(*row) for row in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def sketch_groups(sizes: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """For each set, the index of the first one that it reaches over pairs whose sketches allow a link."""
    label, lengths = np.arange(len(sizes)), np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        # The sketches of two linked sets are equally long, or one is twice as long as the other.
        at = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        rows = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, length // 8), axis=0) for i in at])
        for i in np.flatnonzero(lengths[at] == length):
            differ = np.bitwise_count(rows ^ rows[i]).sum(axis=1, dtype=np.int64)
            near = np.unique(label[at[9 * differ <= sizes[at] + sizes[at[i]]]])
            if len(near) > 1:
                label[np.isin(label, near)] = near[0]
    return label


def _likely_in_crowds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) that connect what may link in each crowd, from (crowd, doc_id, size, sketch) sorted by crowd."""
    rows, last = [], None

    def pairs() -> pa.RecordBatch:
        ids, sizes, sketches = zip(*rows)
        a = np.array(ids, np.int64)
        b = a[sketch_groups(np.array(sizes), sketches)]
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    for batch in batches:
        for crowd, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if crowd != last and rows:
                yield pairs()
                rows = []
            rows.append(row)
            last = crowd
    if rows:
        yield pairs()


def _crowd_meetings(described: DataFrame) -> DataFrame:
    """Like ``_meetings``, but up to ``CROWD`` documents with one key meet only where their sketches allow a link."""
    key = Window.partitionBy("key")
    shared = described.select(F.col("doc_id").alias("a"), F.explode("keys").alias("key")).select(
        "a", F.count(F.lit(1)).over(key).alias("n"), F.min("a").over(key).alias("first"), F.expr("bit_xor(xxhash64(a))").over(key).alias("all")
    )
    shared = saved(shared.where("n > 1").distinct(), "crowds")  # keys that the same documents have are one crowd
    crowds = shared.where(F.col("n") <= CROWD).select(F.xxhash64("n", "first", "all").alias("crowd"), F.col("a").alias("doc_id"))
    crowds = crowds.join(described.select("doc_id", "n_shingles", "sketch"), "doc_id").select("crowd", "doc_id", "n_shingles", "sketch")
    likely = crowds.repartition("crowd").sortWithinPartitions("crowd").mapInArrow(_likely_in_crowds, "a long, b long")
    return shared.where(F.col("n") > CROWD).select("a", F.col("first").alias("b")).union(likely)


def _meetings(described: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents that share a key, enough to connect all that may link.

    The first few documents with a key meet pair by pair, and only if their sketches allow a link. Where more have
    it, all of them meet the first one.
    """
    by_key = Window.partitionBy("key").orderBy("a")
    before = [F.lag("a", i).over(by_key) for i in range(1, CHECKED_MEETINGS + 1)]
    place = F.row_number().over(by_key)
    met = (
        described.select(F.col("doc_id").alias("a"), F.explode("keys").alias("key"))
        .select("a", place.alias("place"), F.first("a").over(by_key).alias("first"), F.array(*before).alias("before"))
        .where("place > 1")
        .select(
            "a", (F.col("place") > CHECKED_MEETINGS).alias("sure"),
            F.explode(F.when(F.col("place") > CHECKED_MEETINGS + 1, F.array("first")).otherwise(F.col("before"))).alias("b"),
        )
        .where("a != b").groupBy("a", "b").agg(F.max("sure").alias("sure"))
    )
    met = saved(met, "meetings")
    sets = described.select("doc_id", "n_shingles", "sketch")
    one, other = (sets.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    pairs = met.where("not sure").join(one, "a").join(other, "b").select("a", "b", "sketch_a", "sketch_b", F.expr("size_a + size_b"))
    return met.where("sure").select("a", "b").union(pairs.mapInArrow(_likely_pairs, "a long, b long"))


def _groups(described: DataFrame, meetings: Callable[[DataFrame], DataFrame] = _meetings) -> DataFrame:
    """doc_id, group and the group's number of shingles, of documents that share keys with others."""
    members = connected_components(meetings(described)).join(described.select("doc_id", "n_shingles"), F.col("node") == F.col("doc_id"))
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("held"))
    return saved(members.join(sizes, "component").select("doc_id", F.col("component").alias("group"), "held"), "groups")


def _split_groups(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Groups of ``described``, with those too large for one task divided again as far as they can be.

    Passages that a few dozen documents share can chain unlike documents into one large group. Among the
    group's own documents such passages stand out, so new keys avoid them. Where one does not, the sketches of all
    documents that have it are compared.
    """
    groups, done, before = _groups(described), None, None
    while True:
        large = F.col("held") > BLOCK_SHINGLES
        held = groups.where(large).agg(F.count(F.lit(1))).first()[0]
        if not held or (before and held > 0.8 * before):
            return groups if done is None else done.union(groups)
        small = groups.where(~large)
        done, before = small if done is None else done.union(small), held
        members = broadcast_if_small(groups.where(large).select("doc_id"), BROADCAST_ROWS)
        groups = _groups(_described(docs.join(members, "doc_id", "left_semi")), _crowd_meetings)


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their sets of distinct five-word shingles have a Jaccard similarity of 0.8 or more. The
    component is the least doc_id that a document reaches over links, its own included. A text of one to four words
    is one shingle; a null text, or one without words, has none and links to nothing. Rows that repeat a doc_id stay
    and count as linked. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    described = _described(docs)
    filled = described.where("n_shingles > 0")
    # Equal sets are one set from here on, that of the least doc_id.
    same = ["one", "two", "n_shingles"]
    firsts = filled.groupBy(same).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = saved(filled.join(firsts, same).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a != b"), "copies")
    distinct = filled.join(broadcast_if_small(copies, BROADCAST_ROWS), F.col("doc_id") == F.col("a"), "left_anti")
    members = _split_groups(docs, distinct).withColumn("blocks", F.ceil(F.col("held") / BLOCK_SHINGLES))

    # Each two blocks of a group meet in one task; nearly all groups have one block.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = docs.join(broadcast_if_small(members, BROADCAST_ROWS), "doc_id")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    task = F.xxhash64("group", F.least(own, "other"), F.greatest(own, "other"))
    dealt = dealt.select(task.alias("task"), "doc_id", "text").repartition("task").sortWithinPartitions("task")
    links = dealt.mapInArrow(_links_in_groups, "a long, b long")

    found = connected_components(copies.union(links))
    return described.join(found, described["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the least doc_id, of each group of similar ones."""
    again = saved(similar_groups(docs).where("doc_id != component_id").select("doc_id"), "repeats")
    return docs.join(broadcast_if_small(again, BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def document_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of shingles and its group of near-copies."""
    return similar_groups(spark.read.parquet(f"{base}/documents.parquet"))
