"""Ranked word search with exact integer scores, by sequential reads of impact-sorted lists.

Documents stay where they are: each task indexes a few thousand of them at a
time.  For every word asked for, the index lists the documents holding it by
falling impact (their share of the score).  A search reads the lists of its
words from the top, in steps.  What was read gives each document a lower bound;
the last impact read bounds what each list can still add.  Documents whose upper
bound is below the k-th lower bound are given up, and reading goes on until the
scores of all others are final, so membership, scores and ties are exact.

Only each task's best documents leave it.  Word and document counts come from a
first pass over the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.text import portions, raw_texts

# Bytes of search texts whose words are looked for in one pass over the documents.
BLOCK = 4 << 20
# Bytes of documents indexed at once in a task.
SEGMENT = 8 << 20
# Entries read from each list in the first step; every step doubles it.
FIRST_READ = 128
DOCUMENTS, WORDS = -1, -2
NO_ID = np.iinfo(np.int64).min

_KEPT = {*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
LETTERS = bytes(c if c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z lower-cased."""
    return text.translate(LETTERS).split()


@dataclass
class Searches:
    """A block of searches: the ids, each one's word numbers, and the number of every word."""

    ids: list[int | None]
    wanted: list[np.ndarray]
    numbers: dict[bytes, int]


def search_blocks(items: DataFrame) -> Iterator[Searches]:
    """The items' words, a bounded block at a time; rows with the same id are one search."""
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK)
    for block in range(blocks):
        part = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        found: dict[int | None, set[int]] = {}
        numbers: dict[bytes, int] = {}
        texts = raw_texts(part.column("text").combine_chunks(), lower=False)
        for item, text in zip(part.column("item_id").to_pylist(), texts):
            found.setdefault(item, set()).update(numbers.setdefault(w, len(numbers)) for w in words(text))
        yield Searches(list(found), [np.array(sorted(f), np.int64) for f in found.values()], numbers)


def occurrences(texts: list[bytes], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and (word, text, occurrences) of the numbered words, by word and text."""
    split = [words(t) for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    known = np.fromiter(map(numbers.get, chain.from_iterable(split), repeat(-1)), np.int64, int(sizes.sum()))
    place = known * len(texts) + np.repeat(np.arange(len(texts)), sizes)
    pairs, times = np.unique(place[known >= 0], return_counts=True)
    return sizes, pairs // max(1, len(texts)), pairs % max(1, len(texts)), times


def totals(docs: DataFrame, shared) -> dict[int, int]:
    """Documents holding each numbered word; documents with a word; all their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value.numbers
        holders, filled, total = np.zeros(len(numbers), np.int64), 0, 0
        for batch in portions(batches, "text", SEGMENT):
            sizes, word, _, _ = occurrences(raw_texts(batch.column("text"), lower=False), numbers)
            holders += np.bincount(word, minlength=len(numbers))
            filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array([DOCUMENTS, WORDS, *held.tolist()], pa.int64()), pa.array([filled, total, *holders[held].tolist()], pa.int64())], names=["word", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counted.collect()}  # at most the words of one block


def final_scores(lists: list[tuple[np.ndarray, np.ndarray]], docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, score) of all documents that can be among the best ``k`` with at least ``floor``.

    ``lists`` holds (documents, impacts) by falling impact.
    """
    lower = np.zeros(docs, np.int64)
    unseen = np.ones((len(lists), docs), bool)
    alive, at, step = np.arange(docs), 0, FIRST_READ
    while True:
        bounds = np.zeros(len(lists), np.int64)
        for n, (who, impact) in enumerate(lists):
            read = who[at : at + step]
            lower[read] += impact[at : at + step]
            unseen[n, read] = False
            if at + step < len(who):
                bounds[n] = impact[at + step - 1]
        left = np.flatnonzero(bounds)
        upper = lower[alive] + bounds[left] @ unseen[np.ix_(left, alive)]
        if len(alive) > k:
            floor = max(floor, int(np.partition(lower[alive], -k)[-k]))
        possible = upper >= floor
        alive = alive[possible]
        if np.array_equal(upper[possible], lower[alive]):
            return alive, lower[alive]
        at, step = at + step, 2 * step


def best_of_task(shared, counts: dict[int, int], k: int):
    """Function for the best ``k`` documents of every search within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: Searches = shared.value
        filled, total = counts[DOCUMENTS], counts[WORDS]
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(w, 0) + 1))) for w in range(len(searches.numbers))], np.int64)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in searches.ids]
        for batch in portions(batches, "text", SEGMENT):
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            sizes, word, text, times = occurrences(raw_texts(batch.column("text"), lower=False), searches.numbers)
            length = 50 + 50 * sizes * filled // max(1, total)
            impact = weights[word] * (1_000_000_000 * times // (1000 * times + 20 * length[text]))
            order = np.lexsort((-impact, word))
            text, impact = text[order], impact[order]
            ends = np.searchsorted(word, np.arange(len(weights) + 1))  # sorting kept the words' places
            for n, wanted in enumerate(searches.wanted):
                lists = [(text[ends[w] : ends[w + 1]], impact[ends[w] : ends[w + 1]]) for w in wanted if ends[w] < ends[w + 1]]
                if lists:
                    scores, docs = best[n]
                    who, score = final_scores(lists, len(ids), k, int(scores[-1]) if len(scores) == k else 1)
                    scores, docs = np.append(scores, score), np.append(docs, ids[who])
                    top = np.lexsort((docs, -scores))[:k]
                    best[n] = scores[top], docs[top]
        for item, (scores, docs) in zip(searches.ids, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(docs), pa.int64()), pa.array(docs, mask=docs == NO_ID), pa.array(scores)], names=["item_id", "doc_id", "score"]
            )

    return run


def top(rows: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score) of every item's ``k`` best documents with a score above 0.

    A word's weight is ``w = floor(1000 ln((2N+2) / (2df+1)))`` for N documents
    with any word, df of them holding it.  A document with n words scores
    ``w * (10^9 tf div (1000 tf + 20 m))`` for each of the item's words, once
    each, with ``m = 50 + 50 n N div L`` and L the words of all documents.

    Equal scores rank by ascending doc_id, null first.  Null and empty texts
    are never found and find nothing.  Repeated document rows rank on their own;
    item rows with the same id are one search for the words of all.  Columns
    other than ``doc_id``, ``item_id`` and ``text`` are ignored.
    """
    context = docs.sparkSession.sparkContext
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for searches in search_blocks(items):
        shared = context.broadcast(searches)
        run = best_of_task(shared, totals(docs, shared), k)
        found = docs.select("doc_id", "text").mapInArrow(run, "item_id long, doc_id long, score long")
        # Tasks are many on a large input: their lists are merged in two steps.
        merged = top(found.withColumn("part", F.spark_partition_id() % 64), k, "item_id", "part").drop("rank")
        result = result.union(top(merged, k, "item_id").select("item_id", "rank", "doc_id", "score"))
    return result
