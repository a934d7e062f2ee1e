"""Packing documents into training sequences of fixed length as a cutting-stock problem.

Every sequence is a stock length to be cut into pieces. A pattern says how many pieces of each length
class one sequence holds. A linear program chooses how often to use each pattern; patterns are made as
they are needed (column generation), each by a knapsack over the classes' current prices. Only the
histogram of lengths reaches the Spark driver, so the program is as small for a petabyte as for a test.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgraph.llm.tables import saved
from sensorgraph.llm.tokens import text_encoder, tokenizer_path
from sensorgraph.llm.words import text_slices

SEQUENCE_TOKENS = 4096
CLASSES = 256  # length classes, each SEQUENCE_TOKENS / CLASSES tokens wide; lengths round up
MAX_GAP = 0.001  # of the sequences, between the plan and the linear program's optimum
END_ID = 2
BUCKET_PIECES = 50_000  # pieces that are ranked together


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document and ``end_id``, cut into pieces of at most ``length`` tokens.

    Returns doc_id, start (tokens of the document before the piece), length, doc_tokens and ids
    (little-endian 32-bit). A null or empty text is the end id alone. Repeated rows are all kept.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for lo, hi in text_slices(texts):
                rows = []
                for doc, ids in zip(batch.column(0)[lo:hi].to_pylist(), encoder.encode(texts[lo:hi].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc, at, min(length, n - at), n, ids[4 * at : 4 * (at + length)]) for at in range(0, n, length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        encoder.forget_words()

    names, kinds = ["doc_id", "start", "length", "doc_tokens", "ids"], [pa.int64()] * 4 + [pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1..n whose sizes sum to at most n (unbounded knapsack)."""
    n = len(prices)
    worth, last = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        values = prices[:room] + worth[room - 1 :: -1][:room]
        best = int(values.argmax())
        # Class 0 stands for a unit left empty.
        worth[room], last[room] = max((worth[room - 1], 0), (values[best], best + 1))
    pattern, room = np.zeros(n), n
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= last[room] or 1
    return float(worth[n]), pattern


def plan_patterns(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """(number of sequences, pieces of each class in one) that hold exactly ``counts`` pieces.

    ``counts[j]`` pieces have class j + 1, that is a size of j + 1 out of len(counts).
    """
    n = len(counts)
    sizes = np.arange(1, n + 1)
    patterns = np.diag((n // sizes).astype(float))
    # Slightly more than the true counts, by different amounts: ties would make the simplex method cycle.
    inverse, used = np.diag(1 / np.diag(patterns)), (counts + 1e-4 * np.sqrt(sizes)) / (n // sizes)
    for _ in range(100 * n):  # far more than it takes; every step on the way is a valid plan too
        worth, pattern = best_pattern(inverse.sum(axis=0))
        if worth <= 1 + MAX_GAP:  # no plan can use fewer than this plan's sequences / worth
            break
        step = inverse @ pattern
        grows = step > 1e-9
        ratios = np.where(grows, used / np.where(grows, step, 1), np.inf)
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * step, 0)
        used[out] = ratios[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = pattern
    left, plan = counts.astype(np.int64).copy(), []
    for times, pattern in zip(np.floor(used + 1e-6).astype(np.int64), patterns.T.astype(np.int64)):
        held = pattern > 0
        times = min(times, int((left[held] // pattern[held]).min()) if held.any() else 0)
        if times:
            left -= times * pattern
            plan.append((int(times), Counter({int(j) + 1: int(pattern[j]) for j in np.flatnonzero(held)})))
    # Rounding down leaves less than one sequence of each pattern: fill those greedily, largest first.
    while left.any():
        room, own = n, Counter()
        while room and left[:room].any():
            size = int(np.flatnonzero(left[:room])[-1]) + 1
            take = min(int(left[size - 1]), room // size)
            own[size] += take
            left[size - 1] -= take
            room -= take * size
        plan.append((1, own))
    return plan


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset, so that sequences of ``length`` tokens are nearly full.

    Needs doc_id, start and length (1 to ``length``); other columns ride along, so leave out heavy ones
    and join them afterwards. Pieces are ranked inside their length class, and each pattern takes the next
    ranks of its classes. Offsets in a sequence are gapless from 0. An empty table stays empty.
    """
    spark, width = pieces.sparkSession, length // CLASSES
    total = pieces.count()
    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(max(1, total // BUCKET_PIECES)))
    classed = pieces.withColumns({"_class": F.ceil(F.col("length") / width).cast("int"), "_bucket": bucket})
    counted = classed.groupBy("_class", "_bucket").count()
    counts = np.zeros(CLASSES, np.int64)
    for row in counted.groupBy("_class").agg(F.sum("count").alias("n")).collect():  # CLASSES rows at most
        counts[row["_class"] - 1] = row["n"]
    places, rank, sequence = [], Counter(), 0
    for times, pattern in plan_patterns(counts):
        for size, each in pattern.items():
            places.append((size, rank[size], rank[size] + times * each, each, sequence))
            rank[size] += times * each
        sequence += times
    # A few hundred patterns of a few classes each, whatever the number of pieces.
    places = spark.createDataFrame(places, "_class int, _first long, _end long, _each long, _sequence long")
    earlier = Window.partitionBy("_class").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("_class", "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("_class", "_bucket").orderBy("doc_id", "start")
    ranked = classed.withColumn("_own", F.row_number().over(own) - 1).join(before, ["_class", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_own") + F.col("_before"))
    placed = ranked.join(
        F.broadcast(places), (ranked["_class"] == places["_class"]) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    ).withColumn("sequence_id", F.expr("_sequence + (_rank - _first) div _each"))
    inside = Window.partitionBy("sequence_id").orderBy(ranked["_class"].desc(), "_rank")
    offset = F.coalesce(F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("offset", offset).select(*pieces.columns, "sequence_id", "offset")


def packed_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All pieces of ``docs`` with their token ids and their places in packed sequences."""
    pieces = token_pieces(docs, tokenizer or tokenizer_path()).withColumn("piece", F.monotonically_increasing_id())
    pieces = saved(pieces, "tokens")
    return pack_pieces(pieces.drop("ids")).join(pieces.select("piece", "ids"), "piece").drop("piece")


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    pieces = token_pieces(docs, tokenizer or tokenizer_path())
    return pack_pieces(saved(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces"))
