"""Whole text columns as numpy arrays: word and byte-window hashes of many texts at once.

Texts arrive in Arrow batches. Each batch is worked through in slices of a few
megabytes, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240229)
_ODD = np.uint64(1)


def _constants(n: int, rng: np.random.Generator) -> np.ndarray:
    """Odd 64-bit values. Every module brings a generator of its own: workers load modules in
    different orders, and all of them must draw the same values."""
    return rng.integers(0, 2**64, n, dtype=np.uint64) | _ODD


BYTE_VALUES = _constants(256, _rng)
BASE = int(_constants(1, _rng)[0])
WORD_WEIGHTS = _constants(SHINGLE_WORDS + 1, _rng)
DIGEST_WEIGHTS = _constants(2, _rng)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# The same values with A-Z read as a-z: hashing through this table folds ASCII case.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int, least: int = 22) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..n-1 and their inverses modulo 2^64, from a table of at least 2^least."""
    up, down = _powers(1 << max(least, int(n).bit_length()))
    return up[:n], down[:n]


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums over data[:i] of value * base^position; a difference of two of them,
    times an inverse power, hashes the bytes between whatever their position."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0], out=sums[1:])
    return sums


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into them) of successive slices of a
    text or binary column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), n)
        yield (first, end, data[offsets[first]:offsets[end]],
               offsets[first:end + 1] - offsets[first])
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = FOLDED_VALUES,
                between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (ASCII case folded, unless ``values`` is BYTE_VALUES), and each
    text's first word index (one more at the end). ``between`` marks the bytes that part words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~between[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    s, e = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = prefix_sums(data, values)
    hashes = (sums[e] - sums[s]) * powers(len(data))[1][s]
    return mix(hashes), np.searchsorted(s, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of all lines: every text split at its line feeds."""
    feeds = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets, feeds, "right") - 1
    rows = np.concatenate([np.arange(len(offsets) - 1), text])
    order = np.lexsort((np.concatenate([np.full(len(offsets) - 1, -1), feeds]), rows))
    starts = np.concatenate([offsets[:-1], feeds + 1])[order]
    order = np.lexsort((np.concatenate([np.full(len(offsets) - 1, len(data)), feeds]), rows))
    return np.sort(rows), starts, np.concatenate([offsets[1:], feeds])[order]


def _class(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SYMBOLS = _class(b"#*$%&|<>")
CODE_POINT = np.ones(256, bool)
CODE_POINT[0x80:0xC0] = False
CLASSES = {"symbols": SYMBOLS, "capitals": _class(bytes(range(65, 91))),
           "digits": _class(b"0123456789"), "marks": _class(b"!?"), "stops": _class(b".,;:"),
           "other": _class(b"=@_~^+/\\{}[]()\"'`-")}


def counts_in(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the marked bytes lie in each span."""
    total = np.concatenate([[0], np.cumsum(mask)])
    return total[ends] - total[starts]


def word_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks the first byte of every word; a word also begins where a span does, whatever
    the text before it ends in."""
    word = ~SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = starts[starts < len(data)]
    begins[inner] = word[inner]
    return begins


def shape(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What spans of text look like, whatever they say: character classes as shares of the
    characters in words (square roots, so small shares count), word length and size."""
    chars = counts_in(~SPACE[data] & CODE_POINT[data], starts, ends)
    words = counts_in(word_starts(data, starts), starts, ends)
    whole = np.maximum(chars, 1)
    return np.column_stack([
        *[np.sqrt(counts_in(c[data], starts, ends) / whole) for c in CLASSES.values()],
        np.log1p(chars / np.maximum(words, 1)), np.log1p(words)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes: runs of five words, or all words
    as one shingle when there are fewer; no words, no shingles."""
    words, first = word_hashes(data, offsets)
    runs = np.zeros(0, np.uint64)
    if len(words) >= SHINGLE_WORDS:
        count = len(words) - SHINGLE_WORDS + 1
        runs = words[:count] * WORD_WEIGHTS[0]
        for k in range(1, SHINGLE_WORDS):
            runs += words[k:k + count] * WORD_WEIGHTS[k]
        runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            h = np.sort(runs[a:b - SHINGLE_WORDS + 1])
            keep = np.ones(len(h), bool)
            np.not_equal(h[1:], h[:-1], out=keep[1:])
            sets.append(h[keep])
        elif b > a:
            short = (words[a:b] * WORD_WEIGHTS[:b - a]).sum() ^ WORD_WEIGHTS[-b + a]
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def list_array(parts: list[np.ndarray], dtype=np.int64) -> pa.Array:
    """Arrays as one Arrow list column."""
    ends = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=ends[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(dtype)))
