"""Words and word shingles of document batches, hashed with numpy.

A word is a maximal run of bytes other than blank, tab and the line breaks
LF, VT, FF and CR. Everything works on the UTF-8 bytes of many texts at once,
so the cost per text is a few array operations, not a Python loop over words.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # text handled at once; the working arrays take about 60 times this

_BLANKS = np.zeros(256, dtype=bool)
_BLANKS[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.where(_BLANKS, 0, np.arange(1, 257)).astype(np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=64)
def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit values; equal on every machine."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 40)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


def give_back() -> None:
    """Return free memory to the system. Spark keeps a Python worker after its task, and so what the worker holds."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only in glibc
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds about ``most`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


class Words:
    """Word hashes of a list of texts.

    ``hashes`` holds the words of all texts in order, ``bounds[i]`` to
    ``bounds[i + 1]`` those of text ``i``; ``starts`` and ``ends`` are byte
    offsets into ``data``, the texts joined by single blanks, and
    ``offsets[i]`` is where text ``i`` begins there. None counts as empty.
    Without ``hashed`` only ``data``, ``offsets`` and ``inside`` are there.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, hashed: bool = True):
        values = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
        raw = b" ".join(values) + b" "
        self.data = np.frombuffer(raw.lower() if lower else raw, dtype=np.uint8)
        sizes = np.fromiter(map(len, values), dtype=np.int64, count=len(values)) + 1
        self.offsets = np.concatenate(([0], np.cumsum(sizes)))
        self.inside = ~_BLANKS[self.data]  # whether a byte belongs to a word
        if not hashed:
            return
        edges = np.diff(self.inside.view(np.int8), prepend=np.int8(0))
        self.starts = np.flatnonzero(edges == 1)
        self.ends = np.flatnonzero(edges == -1)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        lengths = self.ends - self.starts
        first = self.starts[0]
        place = np.arange(first, len(self.data)) - np.repeat(self.starts, np.diff(self.starts, append=len(self.data)))
        weights = constants(1 << int(lengths.max()).bit_length(), 1)
        np.minimum(place, len(weights) - 1, out=place)
        letters = _BYTE_VALUE[self.data[first:]]
        letters *= weights[place]
        return mix(np.add.reduceat(letters, self.starts - first))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the distinct hashes of its runs of ``size`` words; of the whole text if it has fewer."""
    every = runs(words.hashes, size)
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= size:
            yield distinct(every[start : end - size + 1])
        else:
            yield runs(words.hashes[start:end], max(1, end - start))


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on; empty if there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    weights = constants(size, 2 + size) | np.uint64(1)
    total = words[:count] * weights[0]
    for k in range(1, size):
        total += words[k : k + count] * weights[k]
    return mix(total)
