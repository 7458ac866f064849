"""Quality selection by ordinal regression on graded documents.

Grades are ordered: 0 junk, 1 usable but toxic, 2 clean.  A cumulative-link
model has one weight vector, shared by all grades, over hashed features of
the text, and one threshold between each two neighbouring grades:

    P(grade > k) = sigmoid(score(text) - threshold_k)

The score's place among the thresholds gives the expected grade and the tail
probability P(grade >= wanted), by which documents are selected.

Training reads at most ``SAMPLE`` labelled documents, chosen by the hash of
their id.  Scoring reads every document whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tunestar.llm.text import Remembered, portions, raw_texts

SAMPLE = 16_000
BITS = 22
SEEN_IN, SIGNAL = 5, 3.3
SHAPES = 64
GRADES = 3


def word_features(word: bytes) -> tuple[int, int, int]:
    """Hash places of a word, of its beginning and of its ending."""
    low = word.lower()
    return tuple(SHAPES + crc32(part, seed) % (1 << BITS) for seed, part in enumerate((word, low[:5], low[-2:])))


def shape_features(text: bytes, total: int, distinct: int) -> list[int]:
    """Places below SHAPES: share of distinct words, capitals and symbols, and length, in steps."""
    n = max(1, len(text))
    capitals = sum(map(text.count, b"AEINORST")) / n
    symbols = sum(map(text.count, b"!*#%&$|")) / n
    return [
        min(15, int(16 * distinct / max(1, total))),
        16 + min(15, int(64 * capitals)),
        32 + min(15, int(64 * symbols)),
        48 + min(15, total.bit_length()),
    ]


@dataclass
class OrdinalModel:
    """Weights by feature place, and increasing thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def sparse_rows(texts: list[bytes], grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) of every telling feature of every text; see ``train``."""
    memory, rows = Remembered(word_features, limit=100_000), []
    seen, lean = np.zeros(SHAPES + (1 << BITS), np.int32), np.zeros(SHAPES + (1 << BITS))
    for text, apart in zip(texts, (grades - grades.mean()) / max(grades.std(), 1e-9)):
        words = text.split()
        distinct = set(words)
        found = np.array([p for w in distinct for p in memory[w]] + shape_features(text, len(words), len(distinct)), np.int32)
        np.add.at(seen, found, 1)
        np.add.at(lean, found, apart)
        rows.append(found)
    telling = (lean <= -SIGNAL * np.sqrt(seen)) & (seen >= SEEN_IN)
    telling[:SHAPES] = True
    rows = [found[telling[found]] for found in rows]
    return np.repeat(np.arange(len(rows)), [len(found) for found in rows]), np.concatenate(rows)


def train(texts: list[bytes], grades: np.ndarray, rounds: int = 600, rate: float = 0.1, decay: float = 1e-5) -> OrdinalModel:
    """Fit by full-batch Adam on the cumulative-link likelihood.

    A word gets a weight if it is in ``SEEN_IN`` texts or more and their mean
    grade is ``SIGNAL`` standard errors or more below the overall mean.  No
    word speaks for a text: a long one holds every common word, and would
    otherwise outweigh what is wrong with it.
    """
    n, cuts = len(texts), GRADES - 1
    if n == 0:
        return OrdinalModel({}, np.arange(cuts) - float(cuts))
    row, place = sparse_rows(texts, grades)
    used, place = np.unique(place, return_inverse=True)
    weights, gaps = np.zeros(len(used)), np.zeros(cuts)  # first threshold, then logs of the gaps
    gaps[0] = -1.0
    state = [np.zeros_like(x) for x in (weights, weights, gaps, gaps)]
    above = grades[:, None] > np.arange(cuts)[None, :]
    for t in range(1, rounds + 1):
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        score = np.bincount(row, weights[place], minlength=n)
        tail = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
        tail = np.concatenate([np.ones((n, 1)), tail, np.zeros((n, 1))], axis=1)
        slope = tail * (1 - tail)
        at = np.arange(n)
        likely = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-9)
        d_score = -(slope[at, grades] - slope[at, grades + 1]) / likely / n
        d_cut = np.zeros((n, cuts + 2))
        np.add.at(d_cut, (at, grades), slope[at, grades] / likely / n)
        np.add.at(d_cut, (at, grades + 1), -slope[at, grades + 1] / likely / n)
        d_cut = d_cut.sum(axis=0)[1:-1]
        d_gaps = np.cumsum(d_cut[::-1])[::-1].copy()
        d_gaps[1:] *= np.exp(gaps[1:])
        d_weights = np.bincount(place, d_score[row], minlength=len(used)) + decay * weights
        for x, g, m, v in ((weights, d_weights, state[0], state[1]), (gaps, d_gaps, state[2], state[3])):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            x -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return OrdinalModel(dict(zip(used.tolist(), weights.tolist())), np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def weight_memory(model: OrdinalModel) -> Remembered:
    """Each word's summed weight."""
    return Remembered(lambda word: sum(model.weights.get(p, 0.0) for p in word_features(word)))


def scores(texts: list[bytes], model: OrdinalModel, memory: Remembered) -> np.ndarray:
    """The model's score of each text; ``memory`` comes from weight_memory."""
    out = np.empty(len(texts))
    for i, text in enumerate(texts):
        words = text.split()
        distinct = set(words)
        shape = shape_features(text, len(words), len(distinct))
        out[i] = sum(map(memory.__getitem__, distinct)) + sum(model.weights.get(p, 0.0) for p in shape)
    return out


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Train on up to ``sample`` labelled documents.

    ``labels`` has doc_id, quality and toxic (0 or 1); rows with a null in any
    of them, and labelled documents without text, are not used.
    """
    graded = labels.dropna(subset=["doc_id", "quality", "toxic"]).select(
        "doc_id",
        F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"),
    )
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)  # at most `sample` rows of two integers
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").limit(2 * sample)
    # One task trains on the sample, so its texts never come to the driver.
    learned = rows.repartition(1).sortWithinPartitions("doc_id", "grade").mapInArrow(learn, "place long, weight double").toArrow()
    weights = dict(zip(learned.column("place").to_pylist(), learned.column("weight").to_pylist()))
    if not weights:
        return train([], np.zeros(0, np.int64))
    thresholds = [weights.pop(-cut) for cut in range(1, GRADES)]
    return OrdinalModel(weights, np.array(thresholds))


def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights of a model of all given texts by place; its thresholds have the places -1, -2 and so on."""
    texts, grades = [], []
    for batch in batches:
        texts += raw_texts(batch.column("text"), lower=False)
        grades += batch.column("grade").to_pylist()
    if texts:
        model = train(texts, np.array(grades, np.int64))
        places, weights = [*model.weights, *range(-1, -GRADES, -1)], [*model.weights.values(), *model.thresholds]
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(weights, pa.float64())], names=["place", "weight"])


def grade(docs: DataFrame, model: OrdinalModel, wanted: int = GRADES - 1) -> DataFrame:
    """Add expected_grade and tail_probability, P(grade >= ``wanted``), to every document.

    A null text counts as empty.  Columns of the input with those two names
    are replaced.
    """
    added = ["expected_grade", "tail_probability"]
    kept = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        memory = weight_memory(model)
        for batch in portions(batches, "text"):
            tails = model.tails(scores(raw_texts(batch.column("text"), lower=False), model, memory))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1])],
                names=[*batch.schema.names, *added],
            )

    schema = StructType([*kept.schema, *(StructField(name, DoubleType()) for name in added)])
    return kept.mapInArrow(run, schema)


def select(docs: DataFrame, model: OrdinalModel, at_least: float = 0.8) -> DataFrame:
    """The documents that are clean with probability ``at_least``, with their grades."""
    return grade(docs, model).where(F.col("tail_probability") >= at_least)
