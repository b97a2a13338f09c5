"""Hashes of words and word sequences over whole batches of texts (numpy, used inside Spark tasks)."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000  # texts are worked on in slices of about this size, to bound memory

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))  # a random value for each byte
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def release_memory() -> None:
    """Give freed memory back to the system.

    Worker processes live on after a task and would keep it from everything else on their machine.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim is not None:
        trim(0)


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task`` for ``mapInArrow``, with :func:`release_memory` after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run


def releasing_each(task: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``task`` for ``applyInArrow``, with :func:`release_memory` after each group."""
    def run(group: pa.Table) -> pa.Table:
        result = task(group)
        release_memory()
        return result

    return run


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(offsets) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``size`` bytes, at least one text each."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i]``, ``starts[i] + 1`` and so on, ``sizes[i]`` of them, for one i after another."""
    places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    places += np.arange(len(places))
    return places


class SortedHashes:
    """Finds 64-bit hashes in a sorted array of distinct ones; their leading bits say where to look."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.hashes = np.append(hashes, np.uint64(2 ** 64 - 1))
        self.firsts = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, sought: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        places = self.firsts[sought >> self.shift]
        found = self.hashes[places]
        before = np.flatnonzero(found < sought)
        while len(before):
            places[before] += 1
            found[before] = self.hashes[places[before]]
            before = before[found[before] < sought[before]]
        return np.where((found == sought) & (places < len(self.hashes) - 1), places, -1)


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Sums from which :func:`span_hashes` takes the hash of any span of the bytes."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_LOWER if lower else _EXACT)[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (A-Z lower-cased) and, per text, the offsets of its words."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    letter = ~_SPACE[data]
    before = np.concatenate(([False], letter[:-1])) if len(data) else letter
    after = np.concatenate((letter[1:], [False])) if len(data) else letter
    starts = np.flatnonzero(letter & (~before | edge[:-1]))
    ends = np.flatnonzero(letter & (~after | edge[1:])) + 1
    return span_hashes(prefix_hashes(data, lower=True), starts, ends), np.searchsorted(starts, offsets)


_PLACES = mix(np.arange(1001, 1033, dtype=np.uint64)) | np.uint64(1)


def sequence_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``length`` words within each text, with offsets per text.

    A text with fewer words gives one hash of its whole sequence, one without words none.
    """
    n = np.diff(offsets)
    count = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    out = np.concatenate(([0], np.cumsum(count)))
    starts = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], count)
    ends = np.repeat(offsets[1:], count)
    total = np.zeros(len(starts), np.uint64)
    padded = np.concatenate((words, np.zeros(length, np.uint64)))
    for k in range(length):
        total += np.where(starts + k < ends, padded[starts + k] * _PLACES[k], np.uint64(0))
    return mix(total), out
