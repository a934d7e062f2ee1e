"""Stretches of a text that repeat themselves with a fixed period, found while its words arrive.

Completed blocks of 2, 4, 8, ... words, each starting at a multiple of its size, wait as catchers. Where the newest words
equal such a block, the text has begun to repeat with the distance between the two as its period. From then on
each further word is compared with the one a period before. A repetition that lasts two periods is a square, and
neighbouring squares of one period make up one run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12  # of a run, which also has at least two periods

RUN = "struct<start:bigint,length:bigint,period:bigint>"
_FOUND = pa.struct(
    [("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())]
)


class Catchers:
    """The completed blocks of ``size`` words, by content.

    A block's content is named by the names of its two halves, so equal names mean equal words. ``recent`` has the names of
    the last ``size`` stretches of that many words, for the catchers of double the size.
    """

    def __init__(self, size: int):
        self.size = size
        # In a run of 12 words or more with a period in this range, the part that comes again has a whole block.
        self.shortest, self.longest = (1, 6) if size == 2 else (2 * size - 1, 4 * size - 2)
        self.names: dict[tuple[int, int], int] = {}
        self.ends: list[list[int]] = []
        self.recent: list[tuple[int, int]] = [(-1, -1)] * size


def runs(words: Iterable[str], least: int = MIN_WORDS) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of each run of ``words``, in the order in which the runs end.

    A run is a stretch with that smallest period, of at least ``least`` words (12 or more) and two periods, which no
    neighbouring word extends. Takes words one by one and keeps all of them.
    """
    number: dict[str, int] = {}
    text: list[int] = []
    levels: list[Catchers] = []
    active: dict[int, int] = {}  # period: start of the stretch that still repeats

    def ended(periods: list[int], end: int) -> Iterator[tuple[int, int, int]]:
        smallest: dict[int, int] = {}
        for period in sorted(periods):
            start = active.pop(period)
            if end - start >= max(least, 2 * period):
                smallest.setdefault(start, period)
        yield from ((start, end - start, period) for start, period in sorted(smallest.items()))

    for end, word in enumerate(words, 1):
        name = number.setdefault(word, len(number))
        text.append(name)
        if active:
            over = [period for period in active if text[-1 - period] != name]
            if over:
                yield from ended(over, end - 1)
        before = text[end - 2] if end > 1 else None
        for depth in range(end.bit_length() - 1):
            if depth == len(levels):
                levels.append(Catchers(2 << depth))
            own = levels[depth]
            if before is None:
                break
            complete = end % own.size == 0
            name = own.names.setdefault((before, name), len(own.ends)) if complete else own.names.get((before, name))
            if name is None:
                break
            if name == len(own.ends):
                own.ends.append([])
            for block in reversed(own.ends[name]):
                period = end - block
                if period > own.longest:
                    break
                if period < own.shortest or period in active:
                    continue
                if any(period % p == 0 and start <= block - own.size for p, start in active.items()):
                    continue  # the block is part of a run with a smaller period, which ends where this one would
                start = block - own.size
                while start and text[start - 1] == text[start - 1 + period]:
                    start -= 1
                active[period] = start
            if complete:
                own.ends[name].append(end)
            # The stretch before this one, of the same size, makes up double the size with it.
            place = end % own.size
            at, earlier = own.recent[place]
            before = earlier if at == end - own.size else None
            own.recent[place] = (end, name)
    yield from ended(list(active), len(text))


def may_have_runs(words: list[str], least: int = MIN_WORDS) -> bool:
    """Whether some stretch of half the least length comes again in ``words``, as one does in every run."""
    size = (least + 1) // 2
    return len(set(zip(*(words[i:] for i in range(size))))) < len(words) - size + 1


def collapse(words: list[str], found: list[tuple[int, int, int]]) -> list[str]:
    """``words`` without those that a run repeats: of each run its first period stays, unless another run drops it."""
    dropped = bytearray(len(words))
    for start, length, period in found:
        dropped[start + period : start + length] = b"\1" * (length - period)
    return [word for word, gone in zip(words, dropped) if not gone]


def split_words(text: str | None) -> list[str]:
    """The words of a text: longest stretches without ASCII white space."""
    return [word.decode("utf-8", "surrogatepass") for word in (text or "").encode("utf-8", "surrogatepass").split()]


def periodic_runs(text: Column) -> Column:
    """A struct of each whole text's ``runs``, by start and period, and the ``collapsed`` text, joined by single spaces.

    Words are compared as they are written. A null or empty text has no runs and collapses to an empty one.
    """

    @F.arrow_udf(f"struct<runs:array<{RUN}>,collapsed:string>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for one in texts.to_pylist():
            words = split_words(one)
            found = sorted(runs(words), key=lambda run: (run[0], run[2])) if may_have_runs(words) else []
            rows = [{"start": s, "length": n, "period": p} for s, n, p in found]
            out.append({"runs": rows, "collapsed": " ".join(collapse(words, found) if found else words)})
        return pa.array(out, _FOUND)

    return find(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. A text without runs has nulls there.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", F.array_min(order))
    length = -F.col("longest.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("(1000 * -longest.shorter) div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
