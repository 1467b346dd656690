"""Hashes of the words and word shingles of whole texts, for a batch at a time.

A word is a run of bytes other than the six ASCII white-space characters; the
letters A-Z count as a-z. The hash of a word is a polynomial over its bytes,
read off a running sum, so that a batch of any length takes a few passes of
numpy and memory in proportion to a window of the text, not to the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts of about so many bytes are hashed together.
PART_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(PART_BYTES, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = _powers(_BASE, size), _powers(_UNBASE, size)
    return _POWERS[size]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(_STEP)
    x ^= x >> np.uint64(32)
    x *= np.uint64(_STEP)
    x ^= x >> np.uint64(32)
    return x


def parts(batch: pa.RecordBatch, column: str = "text", size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``size`` bytes, or one longer text."""
    import pyarrow.compute as pc

    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def with_bytes(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """``texts`` (without nulls) with every byte replaced by what ``table`` has for it; the
    table must leave bytes from 128 on as they are."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    new = pa.py_buffer(table[np.frombuffer(data or b"", np.uint8)])
    return pa.LargeStringArray.from_buffers(len(texts), offsets, new, offset=texts.offset)


class Words:
    """The words of an array of texts (null: empty).

    ``hash``: of every word, text after text. ``first[i]:first[i + 1]`` are the
    words of text i. ``start``, ``end``: byte offsets of each word in ``data``;
    ``base[i]`` is where text i begins there.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.base = offsets - offsets[0]
        word = ~_SPACE[self.data]
        edge = np.zeros(len(word) + 1, bool)
        edge[self.base] = True
        begins = word.copy()
        begins[1:] &= ~word[:-1] | edge[1:-1]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | edge[1:-1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.base)
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + PART_BYTES, "right")))
            high = self.end[to - 1]
            up, down = _power_tables(int(high - low) + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTE[self.data[low:high]] * up[: high - low], out=sums[1:])
            s, e = self.start[at:to] - low, self.end[at:to] - low
            out[at:to] = mix((sums[e] - sums[s]) * down[s])
            at = to
        return out

    def __len__(self) -> int:
        return len(self.base) - 1


def runs(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` neighbouring words."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for j in range(1, k):
        out *= np.uint64(_STEP)
        out += words[j : j + n]
    return mix(out)


def shingle_sets(words: Words, k: int) -> list[np.ndarray]:
    """The set of k-word shingles of each text, sorted. A text with fewer words
    has its whole sequence as its only shingle; one without words has none."""
    every, sets = runs(words.hash, k), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= k:
            own = np.sort(every[a : b - k + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(runs(words.hash[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    return sets
