"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and tokens that overlap.

Both tokenizers cover every byte of a text, so a text's cuts are two ascending lists of byte offsets. The shorter
list drives a galloping search in the longer one. Offsets in both lists part the tokens into groups, and the ranks found
on the way say which tokens of one side each token of the other side overlaps.

Neither tokenizer joins the parts of a text on either side of white space. Texts repeat most of these chunks, so a task
searches in the joined different chunks that it has not met before, and puts each text's result together from theirs.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorgraph.llm.tables import saved
from sensorgraph.llm.tokens import tokenizer_path
from sensorgraph.llm.words import text_slices
from sensorgraph.session import broadcast_if_small

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
CACHED_CHUNKS = 400_000  # about 100 MB in each Python worker
BROADCAST_PAIRS = 4_000_000

# A chunk begins with a stretch of white space.
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_STRETCH = r"^[ \n]|[\s\x0b\x1c-\x1f\x{85}\pZ][ \n]"  # as Arrow writes it; every text gets a space before it
# What the byte-level tokenizer never merges across
_PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Byte-level vocabularies write a byte as the character of that number if it can be seen, else as one from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(_HIDDEN)}


class ByteTokenizer:
    """A byte-level tokenizer whose ids follow its merges, for texts that begin with white space."""

    def __init__(self, path: str):
        full = Tokenizer.from_file(path)
        tokens = [full.id_to_token(i) for i in range(full.get_vocab_size(with_added_tokens=False))]
        special = {t.content for t in full.get_added_tokens_decoder().values()}
        self.token_bytes = [b"" if t in special else bytes(map(_BYTE_OF.__getitem__, t)) for t in tokens]
        ranks = {t: i for i, t in enumerate(self.token_bytes) if t}
        self.fast = tiktoken.Encoding("bytes", pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, parts: list[str]) -> list[int]:
        return self.fast.encode_ordinary("".join(parts))


class PieceTokenizer:
    """A tokenizer of pieces with byte fallback, which puts a space before every text."""

    def __init__(self, path: str):
        self.full = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.full.id_to_piece(i) for i in range(self.full.get_piece_size())]
        self.token_bytes = [
            bytes([int(p[3:5], 16)]) if self.full.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.first = len(self.full.encode("a"))

    def encode(self, parts: list[str]) -> list[int]:
        # The letter takes the space that is added. Long texts would take longer than their parts.
        return [i for ids in self.full.encode(["a" + p for p in parts], num_threads=1) for i in ids[self.first :]]


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` (ascending) is in ``ends`` (ascending), or would be, all at once.

    Each search begins in proportion to its own place, goes up or down in doubling steps until it has passed the wanted
    number, and then halves that range. No wanted number may exceed the last of ``ends``.
    """
    low = np.arange(len(wanted)) * len(ends) // max(len(wanted), 1)
    ends = np.concatenate([[-1], ends])  # less than any wanted number
    high = low.copy()
    for near, far, passed, way in ((low, high, np.greater_equal, 1), (high, low, np.less, -1)):
        left, step = np.flatnonzero(~passed(ends[far], wanted)), way
        while len(left):
            near[left] = far[left]
            far[left] = np.clip(far[left] + step, 0, len(ends) - 1)
            left, step = left[~passed(ends[far[left]], wanted[left])], 2 * step
    left = np.flatnonzero(high - low > 1)
    while len(left):
        middle = (low[left] + high[left]) // 2
        less = ends[middle] < wanted[left]
        low[left[less]], high[left[~less]] = middle[less], middle[~less]
        left = left[high[left] - low[left] > 1]
    return high - 1


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The last token of each group in ``a`` and in ``b``, and all pairs of tokens that share bytes, in ascending order.

    ``a`` and ``b`` are where the tokens of the same bytes end on either side.
    """
    if len(b) < len(a):
        last_b, last_a, link_b, link_a = overlaps(b, a)
        return last_a, last_b, link_a, link_b
    place = gallop(a, b)
    common = np.flatnonzero(b[place] == a)
    # A token overlaps those from the first that ends after its start to the first that ends no earlier than itself.
    first = np.append(0, place)[: len(place)]
    first[common[:-1] + 1] += 1
    count = place - first + 1
    link_a = np.repeat(np.arange(len(a)), count)
    return common, place[common], link_a, np.arange(len(link_a)) + np.repeat(first - np.cumsum(count) + count, count)


class Ragged:
    """Rows of different lengths in one array, which grows."""

    def __init__(self, kind: type):
        self.values, self.begin = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, ends: np.ndarray) -> None:
        self.begin = np.append(self.begin, len(self.values) + ends)
        self.values = np.append(self.values, values)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``rows`` one after the other, and how many each row has."""
        n = self.begin[rows + 1] - self.begin[rows]
        return self.values[np.arange(n.sum()) + np.repeat(self.begin[rows] - np.cumsum(n) + n, n)], n


class TokenPairs:
    """Aligns texts by two tokenizers, each different chunk once."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.sides = ByteTokenizer(bytes_path), PieceTokenizer(pieces_path)
        self.sizes = [len(side.token_bytes) for side in self.sides]
        self.lengths = [np.array([len(t) for t in side.token_bytes]) for side in self.sides]
        # How each token is written in a list of groups: before another of its side, and as the last one.
        self.written = [w for size, end in zip(self.sizes, "|;") for i in range(size) for w in (f"{i},", f"{i}{end}")]
        self.written_length = np.array([len(w) for w in self.written])
        self.forget()

    def forget(self) -> None:
        """Chunks are numbered. Known of each are its numbers of tokens and groups, its links and its groups as text."""
        self.known: dict[str | tuple[str], int] = {}
        self.counts = np.zeros((0, 3), np.int64)
        self.links = Ragged(np.int64)
        self.groups: list[str | None] = []  # None where a tokenizer does not give the chunk back

    def _add(self, keys: list[str | tuple[str]], parts: list[str], starts: np.ndarray) -> bool:
        """Aligns ``parts``, the chunks of ``keys`` one after the other; False if the tokens do not have their bytes."""
        raw = "".join(parts).encode()
        ids = [side.encode(parts) for side in self.sides]
        if any(b"".join(map(side.token_bytes.__getitem__, own)) != raw for side, own in zip(self.sides, ids)):
            return False
        ids = [np.array(own, np.int64) for own in ids]
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids)]
        *last, link_a, link_b = overlaps(*ends)
        stops = np.append(starts[1:], len(raw))  # of chunks; all of them end groups
        tokens = [np.searchsorted(own, stops) + 1 for own in ends]
        groups = np.searchsorted(ends[0][last[0]], stops) + 1
        self.counts = np.append(self.counts, np.diff(np.stack([*tokens, groups], 1), axis=0, prepend=0), axis=0)
        self.links.add(ids[0][link_a] * self.sizes[1] + ids[1][link_b], np.searchsorted(link_a, tokens[0]))
        # All tokens in the order in which groups are written
        order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        for side, before in ((0, np.append(0, last[1] + 1)), (1, last[0] + 1)):
            is_last = np.zeros(len(ids[side]), np.int64)
            is_last[last[side]] = 1
            order[np.arange(len(is_last)) + before[np.cumsum(is_last) - is_last]] = 2 * (ids[side] + side * self.sizes[0]) + is_last
        text = "".join(map(self.written.__getitem__, order.tolist()))
        cuts = [0, *np.cumsum(self.written_length[order])[tokens[0] + tokens[1] - 1].tolist()]
        self.groups += [text[i : j - 1] for i, j in zip(cuts[:-1], cuts[1:])]
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))
        return True

    def _learn(self, keys: set[str | tuple[str]]) -> None:
        # White space at a chunk's end would meet that of the next one.
        alone = [k for k in keys if isinstance(k, tuple) or not k or k[-1].isspace()]
        keys.difference_update(alone)
        lines = [k for k in keys if k[0] == "\n"]
        keys.difference_update(lines)
        for space, own in ((" ", list(keys)), ("\n", lines)):
            before = "" if space == "\n" else " "
            parts = [before + before.join(own[i : i + 30]) for i in range(0, len(own), 30)]
            if own and not self._add(own, parts, np.flatnonzero(np.frombuffer("".join(parts).encode(), np.uint8) == ord(space))):
                alone += own
        for key in alone:
            text = key[0] if isinstance(key, tuple) else key if key[:1] == "\n" else " " + key
            if not self._add([key], [text], np.zeros(1, np.int64)):
                self.known[key] = len(self.known)
                self.counts = np.append(self.counts, np.zeros((1, 3), np.int64), axis=0)
                self.links.add(np.zeros(0, np.int64), np.zeros(1, np.int64))
                self.groups.append(None)

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Tokens, groups and links of each text; see ``aligned_tokens``."""
        texts = texts.cast(pa.string()).fill_null("")
        odd = pc.match_substring_regex(texts, _STRETCH)
        # The same cuts as ``_CUT`` makes in the other texts, found faster; a chunk's own space is left out.
        plain = pc.split_pattern(pc.replace_substring(pc.if_else(odd, "", texts), "\n", " \n"), " ")
        chunks = plain.flatten().dictionary_encode()
        keys, own = chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), chunks.indices.to_numpy()
        text = np.repeat(np.arange(len(texts)), plain.value_lengths().to_numpy(zero_copy_only=False))
        kept = pc.and_(pc.invert(odd), pc.greater(pc.binary_length(texts), 0)).to_numpy(zero_copy_only=False)[text]
        own, text = own[kept], text[kept]
        for i in np.flatnonzero(odd):
            added = [(chunk,) for chunk in _CUT.split(" " + texts[i].as_py())]
            at = int(np.searchsorted(text, i))
            own, text = np.insert(own, at, np.arange(len(keys), len(keys) + len(added))), np.insert(text, at, [i] * len(added))
            keys += added
        self._learn(set(keys).difference(self.known))
        numbers = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        written = pa.array(map(self.groups.__getitem__, numbers.tolist()), pa.string()).take(pa.array(own))
        starts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
        groups = pc.binary_join(pa.ListArray.from_arrays(starts, written), ";")  # null where a chunk's is
        lossless = groups.is_valid().to_numpy(zero_copy_only=False)[text]
        chunks, text = numbers[own[lossless]], text[lossless]
        codes, n = self.links.take(chunks)
        counts = [np.bincount(text, weights, len(texts)).astype(np.int64) for weights in (*self.counts[chunks].T, n)]
        links = np.sort(np.repeat(text, n) * (self.sizes[0] * self.sizes[1]) + codes)
        new = np.flatnonzero(np.append(True, links[1:] != links[:-1])[: len(links)])
        times, links = np.diff(np.append(new, len(links))), links[new]
        text, codes = np.divmod(links, self.sizes[0] * self.sizes[1])
        entries = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (*np.divmod(codes, self.sizes[1]), times)], ["a", "b", "n"])
        offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
        if len(self.known) > CACHED_CHUNKS:
            self.forget()
        return pa.RecordBatch.from_arrays([*map(pa.array, counts), groups.fill_null(""), pa.ListArray.from_arrays(offsets, entries)], ALIGNED)


@functools.cache
def token_pairs(bytes_path: str, pieces_path: str) -> TokenPairs:
    """The Python worker's tokenizers, kept from task to task."""
    return TokenPairs(bytes_path, pieces_path)


ALIGNED = ["n_a", "n_b", "n_groups", "n_links", "groups", "links"]


def aligned_tokens(docs: DataFrame, bytes_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """doc_id and how the tokens of two tokenizers, a and b, cover each whole text, with a space before it.

    n_a, n_b and n_groups are numbers of tokens and groups; ``groups`` lists their token ids as ``a1,a2|b1;a3|b2,b3``. n_links is
    the number of token pairs that share bytes, and ``links`` has each pair of ids (a, b) with its number n in the text. A text
    that is null or empty, or that a tokenizer does not give back byte by byte, has no tokens. Repeated rows are all kept.
    """
    bytes_path, pieces_path = bytes_path or tokenizer_path(BYTE_TOKENIZER), pieces_path or tokenizer_path(PIECE_TOKENIZER)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = token_pairs(bytes_path, pieces_path)
        for batch in batches:
            for lo, hi in text_slices(batch.column(1)):
                found = pairs.align(batch.column(1)[lo:hi])
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], *found.columns], ["doc_id", *ALIGNED])
        pairs.forget()  # the worker lives on

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def counted_links(aligned: DataFrame) -> DataFrame:
    """(a, b, texts, best) for each linked pair of ids: how many texts hold it, and whether no other b has more for that a."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("texts"))
    return counts.withColumn("best", F.col("texts") == F.max("texts").over(Window.partitionBy("a")))  # one row per b at most


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How two public tokenizers agree on every document, and how usual its links are in the whole corpus."""
    found = aligned_tokens(spark.read.parquet(f"{base}/documents.parquet"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    # Rows are numbered, so that repeated ones stay apart.
    found = saved(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", *ALIGNED[:4], digest, "links"), "aligned")
    counts = broadcast_if_small(saved(counted_links(found), "links"), BROADCAST_PAIRS)
    links = found.select("row", F.explode("links").alias("link")).select("row", "link.*").join(counts, ["a", "b"])
    usual = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("texts")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return found.drop("links").join(usual, "row", "left").select(
        "doc_id", *ALIGNED[:4], F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
