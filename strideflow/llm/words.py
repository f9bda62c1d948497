"""Words of whole Arrow text batches as 64-bit hashes, without a Python object per word.

A batch's UTF-8 buffer is scanned with NumPy: a table says which bytes belong to
words, and each word's hash is a polynomial over its bytes modulo 2^64. Bytes from
0x80 up always belong to words, so no character is ever cut. Texts are taken in
slices of a few megabytes, which bounds the memory whatever the batch size; a
single longer text gets a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _byte_table(keep) -> np.ndarray:
    """64-bit value of each byte in a word (0: the byte ends words); A-Z count as a-z."""
    values = np.random.default_rng(20240117).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
    upper = np.arange(65, 91)
    values[upper] = values[upper + 32]
    return np.where([keep(b) for b in range(256)], values, 0).astype(np.uint64)


#: Words between white space (space, tab to carriage return).
SPACED = _byte_table(lambda b: b != 0x20 and not 9 <= b <= 13)
#: Words of letters, digits and everything beyond ASCII.
ALPHANUMERIC = _byte_table(lambda b: b >= 0x80 or chr(b).isalnum())


class Words(NamedTuple):
    """The words of consecutive texts: text i has words[bounds[i]:bounds[i + 1]]."""

    first: int
    bounds: np.ndarray
    words: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    filled, step = 1, base
    while filled < n:
        take = min(filled, n - filled)
        out[filled:filled + take] = out[:take] * np.uint64(step)
        filled += take
        step = step * step & _MASK
    return out


_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) >= n:
        return _cache["up"], _cache["down"]
    size = max(n, SLICE_BYTES)
    up, down = _powers(_MULTIPLIER, size), _powers(pow(_MULTIPLIER, -1, 1 << 64), size)
    if size == SLICE_BYTES:  # tables for a longer text are used once
        _cache.update(up=up, down=down)
    return up, down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with size bytes at most, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hashed_words(column: pa.Array, table: np.ndarray = SPACED) -> Iterator[Words]:
    """Hashes of every word of every text of a column, slice by slice."""
    data, offsets = text_buffer(column)
    for first, last in slices(offsets):
        own = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        if not len(part):
            yield Words(first, np.zeros(last - first + 1, np.int64), np.zeros(0, np.uint64))
            continue
        values = table[part]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        texts = own[:-1][own[:-1] < len(part)]
        begins[texts] = inside[texts]
        starts = np.flatnonzero(begins)
        if not len(starts):
            yield Words(first, np.zeros(last - first + 1, np.int64), np.zeros(0, np.uint64))
            continue
        up, down = _power_tables(len(part))
        values *= up[:len(part)]
        yield Words(first, np.searchsorted(starts, own),
                    mix(np.add.reduceat(values, starts) * down[starts]))


def word_groups(column: pa.Array, slices_each: int) -> Iterator[Words]:
    """Hashed words of so many consecutive slices together."""
    waiting: list[Words] = []
    for found in hashed_words(column):
        waiting.append(found)
        if len(waiting) == slices_each:
            yield _together(waiting)
            waiting = []
    if waiting:
        yield _together(waiting)


def _together(parts: list[Words]) -> Words:
    starts = np.cumsum([0] + [len(p.words) for p in parts])
    bounds = [p.bounds[:-1] + at for p, at in zip(parts, starts)]
    return Words(parts[0].first, np.concatenate([*bounds, starts[-1:]]), np.concatenate([p.words for p in parts]))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n consecutive words from each position; n - 1 fewer than words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        out = mix(out + np.uint64(_MULTIPLIER)) ^ words[i:len(words) - n + 1 + i]
    return mix(out)


def within(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For n-grams taken over all words of a slice: which lie inside one text, and the
    bounds of each text's share among those."""
    total = max(int(bounds[-1]) - n + 1, 0)
    keep = np.ones(total, bool)
    for back in range(1, n):
        at = bounds[1:-1] - back
        keep[at[(at >= 0) & (at < total)]] = False
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return keep, np.concatenate([[0], np.cumsum(counts)])
