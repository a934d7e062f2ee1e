"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a longest run of bytes other than the ASCII white space 0x09-0x0D and 0x20, with A-Z
lower-cased. All hashes are fixed functions of the bytes, so equal words get equal hashes in every
task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20  # texts hashed at a time; working arrays take about 40 times that

_BASE = np.uint64(0x9E3779B97F4A7C17)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes of text each; a longer text stands alone."""
    ends = text_bytes(texts)[1]
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + most, "right")) - 1)
        yield lo, hi
        lo = hi


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and where each row begins and the last ends; null is empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in order, and the index of each text's first word (with the total last)."""
    raw, offsets = text_bytes(texts)
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~_SPACE[raw]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    first = np.flatnonzero(inside & (cut | ~before))
    after = np.flatnonzero(before & (cut | ~inside))
    up, down = _power_table(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[raw] * up, out=total[1:])
    hashes = mix((total[after] - total[first]) * down[first])
    return hashes, np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words inside one text, and each text's first run.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    counts = np.diff(starts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=begin[1:])
    up, _ = _power_table(width + 1)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    at = np.arange(begin[-1]) + np.repeat(starts[:-1] - begin[:-1], runs)
    out = np.zeros(begin[-1], np.uint64)
    for j in range(width):
        out += padded[at + j] * up[j]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[starts[i] : starts[i + 1]]
        out[begin[i]] = (own * up[: len(own)]).sum() + np.uint64(len(own))
    return mix(out), begin
