"""Exact nearest binary codes by incremental multi-index hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
SEGMENTS, SEGMENT_BITS = 4, 16
BLOCK_CODES = 250_000  # distinct codes that one task indexes, and queries that it answers at most
FAR = 999


def binary_codes(vectors: DataFrame) -> DataFrame:
    """vec_id and the 64 sign bits of each embedding as ``code``.

    Bit i is set where component i is above 0; components from the 65th on are not used and missing ones
    count as 0. A row without id or embedding has no code and is left out.
    """

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((len(batch), 64), bool)
            for i, row in enumerate(batch.column(1)):
                own = np.asarray(row.values.to_numpy(zero_copy_only=False)[:64], float)
                bits[i, : len(own)] = own > 0
            codes = np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], ["vec_id", "code"])

    known = vectors.where("vec_id is not null and embedding is not null")
    return known.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(signs, "vec_id long, code long")


class SegmentIndex:
    """Distinct 64-bit codes, listed under each of their four 16-bit segments."""

    def __init__(self, codes: np.ndarray, copies: np.ndarray):
        self.codes, self.copies = codes, copies
        self.lists = []
        for s in range(SEGMENTS):
            values = self._segment(codes, s)
            self.lists.append((np.argsort(values, kind="stable"), np.searchsorted(np.sort(values), np.arange((1 << SEGMENT_BITS) + 1))))

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(SEGMENT_BITS * s)) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and distances of all codes as near as the kth nearest row, counting copies.

        Segments are searched in turn for values within radius 0, then 1 and so on. With ``s`` segments
        done at radius r, every code within distance 4 r + s - 1 has been met. The search ends when the
        kth distance lies inside that. Where the next radius has more values than there are codes, one
        look at all codes is cheaper and as exact.
        """
        within = np.zeros(64 + 1, np.int64)  # rows met at each distance
        met = np.zeros(len(self.codes), bool)
        found = []
        for radius in range(SEGMENT_BITS + 1):
            if math.comb(SEGMENT_BITS, radius) * SEGMENTS > len(self.codes):
                break
            flips = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT_BITS), radius)], np.int64)
            for s, (order, starts) in enumerate(self.lists):
                values = self._segment(np.array([query]), s)[0] ^ flips
                lo, n = starts[values], starts[values + 1] - starts[values]
                own = order[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())]
                own = own[~met[own]]
                met[own] = True
                far = np.bitwise_count(self.codes[own] ^ query)
                np.add.at(within, far, self.copies[own])
                found.append(own)
                if within[: SEGMENTS * radius + s + 1].sum() >= k:
                    return self._cut(np.concatenate(found), query, k)
        return self._cut(np.arange(len(self.codes)), query, k)

    def _cut(self, own: np.ndarray, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        far = np.bitwise_count(self.codes[own] ^ query).astype(np.int64)
        rows = np.cumsum(np.bincount(far, self.copies[own], minlength=65))
        keep = far <= np.searchsorted(rows, min(k, rows[-1]))
        return own[keep], far[keep]


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``codes`` with the least Hamming distance to each row of ``queries``.

    Both have vec_id and code. Returns query_id, rank (from 1), vec_id and distance; ties go to the lower
    vec_id, and a query that is in ``codes`` finds itself. Fewer than ``k`` rows give fewer answers.

    Equal codes are searched once: of each code's rows only the ``k`` lowest ids can be answers. Blocks of
    query codes meet blocks of distinct codes, each pair in its own task, and the best of each block are merged.
    """
    spark = codes.sparkSession
    lowest = Window.partitionBy("code").orderBy("vec_id")
    listed = codes.select("code", "vec_id").withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= k)
    listed = listed.groupBy("code").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    asked = queries.select("code").distinct()
    code_blocks = 1 + codes.count() // BLOCK_CODES
    # Every code is copied once for each block of queries, so there are no more of these than keep all cores busy.
    query_blocks = max(1 + queries.count() // BLOCK_CODES, math.ceil(spark.sparkContext.defaultParallelism / code_blocks))

    def blocks(n: int):
        return F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")

    left = asked.select("code", blocks(query_blocks).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(code_blocks - 1))).alias("c"))
    right = listed.select("code", "ids", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"), blocks(code_blocks).alias("c"))

    def search(own: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        if len(own) and len(known):
            ids = known["ids"].to_pylist()
            index = SegmentIndex(known["code"].to_numpy().view(np.uint64), np.array([len(x) for x in ids]))
            for query in own["code"].to_numpy():
                at, far = index.nearest(query.view(np.uint64), k)
                near = sorted((int(d), i) for a, d in zip(at, far) for i in ids[a])[:k]
                rows += [(int(query), i, d) for d, i in near]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({"code": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "distance": pa.array(columns[2], pa.int32())})

    best = Window.partitionBy("code").orderBy("distance", "vec_id")
    answers = (
        left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(search, "code long, vec_id long, distance int")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    )
    return queries.select(F.col("vec_id").alias("query_id"), "code").join(answers, "code").select("query_id", "rank", "vec_id", "distance")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings, by sign bits, of every embedding whose id is divisible by 20."""
    codes = binary_codes(spark.read.parquet(f"{base}/embeddings.parquet"))
    return nearest_codes(codes.where("vec_id % 20 = 0"), codes)
