"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item inside a long document has a tiny Jaccard similarity with
it, so whole-document signatures cannot find it.  Items are therefore
partitioned by size, each size a factor of root two above the last.  For each
partition a document is read in overlapping windows of about twice the items'
size, so an item of that partition lies wholly in one window and shares a
fixed part of its shingles (the containment threshold becomes a Jaccard
threshold, as in LSH Ensemble, Zhu et al. 2016).  A window with one of its
``HASHES`` minima equal to an item's is a candidate; it is then verified by
the exact share of the item's shingles that the document holds.  Items of fewer
than ``WIDTH`` words have no shingles; they are looked up as runs of their own length.

The documents are read once and never shuffled.  The test items are the
stated query set: they are broadcast in blocks of about ``BLOCK`` items, one
pass over the documents per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.text import MIX, hash_memory, mixed, portions, raw_texts, shingles

WIDTH = 5
CONTAINMENT = 0.8
HASHES = 32
BLOCK = 50_000

FACTORS = (mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * MIX) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


class ItemIndex:
    """Minima of items, by size partition, and the hashes of items too short for shingles, by number of words."""

    def __init__(self, texts: list[bytes]):
        self.sets: list[np.ndarray] = []
        lengths = []
        memory = hash_memory()
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, text in enumerate(texts):
            words = len(text.split())
            if 0 < words < WIDTH:
                run = int(shingles([text], memory, words)[1][0])
                self.short.setdefault(words, {}).setdefault(run, []).append(item)
            found = shingles([text], memory, WIDTH)[1] if words >= WIDTH else np.zeros(0, np.uint64)
            self.sets.append(np.unique(found))
            lengths.append(len(found))
        by_size: dict[int, list[int]] = {}
        for item, length in enumerate(lengths):
            if length:
                by_size.setdefault(math.ceil(2**(math.ceil(2 * math.log2(length)) / 2)), []).append(item)
        self.partitions = []
        for size, items in sorted(by_size.items()):
            minima = np.stack([self.hashed(self.sets[i]).min(axis=1) for i in items])  # items x HASHES
            keys = (minima.astype(np.uint64) | np.arange(HASHES, dtype=np.uint64) << np.uint64(32)).ravel()
            order = np.argsort(keys, kind="stable")
            self.partitions.append((size, keys[order], np.repeat(items, HASHES)[order]))

    @staticmethod
    def hashed(values: np.ndarray) -> np.ndarray:
        """HASHES x values."""
        low = (values >> np.uint64(32)).astype(np.uint32)
        return np.stack([spread(low, f) for f in FACTORS])


def spread(low: np.ndarray, factor: np.uint32) -> np.ndarray:
    value = low * factor
    return (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


class Searcher:
    """Finds the index's items in lists of texts."""

    def __init__(self, index: ItemIndex, at_least: float):
        self.index, self.at_least, self.memory = index, at_least, hash_memory()
        self.filters = []
        for _, keys, _ in index.partitions:
            bits = max(16, int(len(keys)).bit_length() + 4)
            flags = np.zeros(1 << bits, bool)
            flags[self.slot(keys, bits)] = True
            self.filters.append((bits, flags))

    @staticmethod
    def slot(keys: np.ndarray, bits: int) -> np.ndarray:
        return (keys * MIX) >> np.uint64(64 - bits)

    def candidates(self, owner: np.ndarray, value: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs with a window minimum in common."""
        found: set[tuple[int, int]] = set()
        low = (value >> np.uint64(32)).astype(np.uint32)
        starts = [np.arange(0, len(low), size) for size, _, _ in self.index.partitions]
        for k, factor in enumerate(FACTORS):
            hashed = spread(low, factor)
            for (size, keys, items), (bits, flags), start in zip(self.index.partitions, self.filters, starts):
                window = np.minimum.reduceat(hashed, start)
                window[:-1] = np.minimum(window[:-1], window[1:])
                wanted = window.astype(np.uint64) | np.uint64(k << 32)
                for w in np.flatnonzero(flags[self.slot(wanted, bits)]):
                    first, last = np.searchsorted(keys, wanted[w], "left"), np.searchsorted(keys, wanted[w], "right")
                    if first < last:
                        texts = np.unique(owner[start[w] : start[w] + 2 * size])
                        found.update((int(t), int(i)) for t in texts for i in items[first:last])
        return found

    def short_items(self, texts: list[bytes]) -> list[tuple[int, int, float]]:
        """(text, item, 1.0) of every item of fewer than WIDTH words that a text holds word by word."""
        found = set()
        for words, items in self.index.short.items():
            owner, value = shingles(texts, self.memory, words)
            for at in np.flatnonzero(np.isin(value, np.fromiter(items, np.uint64, len(items)))):
                found.update((int(owner[at]), item, 1.0) for item in items[int(value[at])])
        return sorted(found)

    def search(self, texts: list[bytes]) -> list[tuple[int, int, float]]:
        """(text, item, containment) of every item of at least WIDTH words found, in order."""
        owner, value = shingles(texts, self.memory, WIDTH)
        found, at, held = [], -1, value[:0]
        if not len(value):
            return found
        for text, item in sorted(self.candidates(owner, value)):
            if text != at:
                at, held = text, np.unique(value[np.searchsorted(owner, text) : np.searchsorted(owner, text, "right")])
            wanted = self.index.sets[item]
            place = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            share = float((held[place] == wanted).mean())
            if share >= self.at_least:
                found.append((text, item, share))
        return found


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[list[int | None], ItemIndex]]:
    """The benchmark's item ids and index, a block at a time."""
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = max(1, math.ceil(items.count() / BLOCK))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield part.column("item_id").to_pylist(), ItemIndex(raw_texts(part.column("text").combine_chunks()))


def leaks(docs: DataFrame, benchmark: DataFrame, at_least: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) of every test item found in a document.

    An item is found if the document holds the share ``at_least`` of its runs
    of five words, letter case aside, or, if it has fewer than five words, all
    of them in a row.  Items without words are never found, nor is anything in
    null or empty texts.  Repeated rows give repeated results.  Other columns
    are ignored.
    """
    parts = []
    for ids, index in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast((ids, index))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            searcher = Searcher(index, at_least)
            for batch in portions(batches, "text"):
                texts = raw_texts(batch.column("text"))
                found = searcher.search(texts) + searcher.short_items(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([t for t, _, _ in found], pa.int64())),
                        pa.array([ids[i] for _, i, _ in found], pa.int64()),
                        pa.array([share for _, _, share in found], pa.float64()),
                    ],
                    names=["doc_id", "item_id", "containment"],
                )

        parts.append(docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, item_id bigint, containment double"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def without_leaks(docs: DataFrame, benchmark: DataFrame, at_least: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs``, all columns, in which ``leaks`` finds no test item of five words or more.

    Shorter items are everyday phrases, so a text that holds one stays.
    """
    for _, index in item_blocks(benchmark):
        docs = docs.mapInArrow(clean_rows(docs.sparkSession.sparkContext.broadcast(index), at_least), docs.schema)
    return docs


def clean_rows(shared, at_least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(shared.value, at_least)
        for batch in portions(batches, "text"):
            keep = np.ones(batch.num_rows, bool)
            keep[[t for t, _, _ in searcher.search(raw_texts(batch.column("text")))]] = False
            yield batch.filter(pa.array(keep))

    return run
