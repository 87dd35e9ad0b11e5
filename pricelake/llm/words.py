"""Words of many texts at once, split and hashed with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are separated by the six ASCII white-space characters.
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTES_AT_ONCE = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a string array: ``starts``, ``ends`` and ``hashes`` over
    ``data``, and ``counts`` of words per text.  Null texts have none.

    A word's hash is a sum over its bytes, each times a pseudo-random factor
    of its position, mixed at the end.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.empty(0, np.uint8)
        bounds = bounds - bounds[0]
        self.data = _LOWER[data] if lower else data
        word = ~_BLANK[self.data]
        edge = np.zeros(len(word) + 1, bool)
        edge[bounds] = True  # words end with their text
        self.starts = np.flatnonzero(word & (edge[:-1] | np.r_[True, ~word[:-1]]))
        self.ends = np.flatnonzero(word & (edge[1:] | np.r_[~word[1:], True])) + 1
        self.counts = np.diff(np.searchsorted(self.starts, bounds))
        self.hashes = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(self.starts):
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + _BYTES_AT_ONCE)))
            self.hashes[first:last] = self._hash(self.starts[first:last], self.ends[first:last])
            first = last

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        at = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(at, lengths)
        byte = self.data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
        factors = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return mix(np.add.reduceat(byte * factors[place], at))

    def __getitem__(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode()


def slices(texts: pa.Array, max_bytes: int = 1 << 22) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of at most ``max_bytes``, one text at least."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(first, last - first)
        first = last
