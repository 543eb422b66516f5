"""Columnar text helpers that run inside Spark tasks on Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, taken unchanged. NULL texts count as empty.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


def release_memory() -> None:
    """Give back what this process no longer uses. Spark keeps Python workers for later tasks, next to the executor's own heap."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(run: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """A task function that gives back its memory when it ends."""

    def wrapped(batches: Iterable) -> Iterator:
        yield from run(batches)
        release_memory()

    return wrapped


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows into slices of about ``limit`` text bytes or list entries, so that memory stays bounded."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
        size = np.cumsum(pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of every text: first word of each text (one more entry than texts), word codes, vocabulary."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(real)])
    bounds = lists.offsets.to_numpy()
    coded = words.filter(pa.array(real)).dictionary_encode()
    return ends[bounds - bounds[0]].astype(np.int64), coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def word_hashes(vocabulary: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash for each word of a vocabulary."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w, seed) for w in vocabulary.to_pylist()), np.uint64, len(vocabulary))


def spelling_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash for each (non-empty) word of a vocabulary, from all its bytes and their places at once."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    words = vocabulary.cast(pa.large_binary())
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    letters = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].astype(np.uint64)
    starts = bounds[:-1] - bounds[0]
    places = np.arange(len(letters)) - np.repeat(starts, np.diff(bounds))
    return mix(np.add.reduceat(mix((places.astype(np.uint64) << np.uint64(8) | letters) + np.uint64(1)), starts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive entries; one result per window."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    for k in range(length):
        total = total * factor + hashes[k : k + count]
    return mix(total)


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every range, one range after another."""
    shift = starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(starts) else starts
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))


def spell(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all words in a row, and where each word starts (one more entry than words)."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return chars, np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]).astype(np.int64)


def substrings(chars: np.ndarray, bounds: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the length, the starts of the words' substrings and their hashes."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(chars))
    hashes = np.zeros(len(chars), np.uint64)
    for length in range(1, longest + 1):
        hashes = hashes[: len(chars) - length + 1] * np.uint64(0x100000001B3) + chars[length - 1 :] + np.uint64(1)
        starts = np.flatnonzero(room[: len(hashes)] >= length)
        if not len(starts):
            return
        yield length, starts, mix(hashes[starts])
