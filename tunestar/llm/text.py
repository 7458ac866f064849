"""Word and shingle hashing shared by the text operators.

Words are runs of characters other than ASCII white space.  Hashes come from
the words' own bytes, so every task and every run gets the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
PRIME = np.uint64(0x100000001B3)
PIECE = 4096


class Remembered(dict):
    """A dict that computes missing values and starts afresh when it grows too large."""

    def __init__(self, compute, limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def portions(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece hold about ``limit`` bytes (one text at least, PIECE at most)."""
    for whole in batches:
        for batch in (whole.slice(k, PIECE) for k in range(0, whole.num_rows, PIECE)):
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes, dtype=np.int64) // limit
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)


def raw_texts(column: pa.Array, lower: bool = True) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is empty."""
    if lower:
        column = pc.utf8_lower(column)
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a finaliser with full avalanche)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[list[bytes]], memory: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter(map(memory.__getitem__, chain.from_iterable(words)), np.uint64, int(counts.sum()))
    return flat, counts


def hash_memory() -> Remembered:
    return Remembered(xxhash.xxh3_64_intdigest)


def shingles(texts: list[bytes], memory: Remembered, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``width`` words, in order.

    A text with fewer words, but at least one, has a single shingle of all
    its words; a text without words has none.
    """
    flat, counts = word_hashes([t.split() for t in texts], memory)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(flat))  # words to the end of the text
    value = flat.copy()
    for k in range(1, width):
        value *= PRIME
        inside = left[: len(flat) - k] > k if k < len(flat) else left[:0] > 0
        value[: len(inside)] += np.where(inside, flat[k:], 0)
    first = np.zeros(len(flat), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    keep = (left >= width) | (first & (left < width))
    return owner[keep], mixed(value[keep])


def weighted_shingles(texts: list[bytes], memory: Remembered, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, hash, count) of each text's distinct shingles; at most PIECE texts."""
    owner, value = shingles(texts, memory, width)
    packed, counts = np.unique(owner.astype(np.uint64) << np.uint64(52) | value >> np.uint64(12), return_counts=True)
    return (packed >> np.uint64(52)).astype(np.int64), packed & np.uint64((1 << 52) - 1), counts
