"""Scoring texts with a small causal self-attention language model.

Texts are lower-cased words, each encoded with a leading space by a given
byte-level BPE vocabulary, and end with an end mark.  The next token's
probability has two factors:

    P(token | context) = P(class | context) * P(token | class, last token)

The second comes from subword pair counts over all training texts.  The first
is a softmax over ``CLASSES`` token classes: the counts' own class
probabilities, corrected by masked self-attention over the tokens before,
which sees for example what language a text is in.

Within the class of its first token, a frequent word is also known as a whole:
its count, less ``DISCOUNT``, gives it a share of the class, and the subwords
spell out the rest (absolute discounting).  The probabilities of all words
still add up to one.

Training: word counts are summed over the corpus and every distinct word is
encoded once, which gives the pair counts.  Token classes group what occurs in
the same texts, seen through random projections of all texts (``company``).
Then each partition trains the attention weights on all of its texts, a
bounded batch at a time, from the same start, and the results are averaged.

Scoring: texts are cut into blocks of ``BLOCK`` tokens.  A block's window also
holds the block before it, so windows overlap but score each token once.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.neighbours import centroids, closest
from tunestar.llm.tables import stored
from tunestar.llm.text import portions

VOCABULARY = "byte_bpe_50k.tiktoken"
# Splits text into contractions, letters, digits, other signs and white space, as this vocabulary expects.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT = 4096
CLASSES, SIZE, BLOCK = 32, 16, 16
STEPS, BATCH, SLICE = 100, 256, 8192
FREQUENT, DISCOUNT = 300_000, 0.75


class Encoder:
    """Subword ids of words, remembered; ids fit the model's tables.

    Ids 0 to KEPT-1 are the most frequent subwords.  Then come the rare ones
    that continue and that start a word, and the end mark.  ``counts`` has the
    count of each remembered word in ``table``.
    """

    def __init__(self, ranks: bytes, kept: np.ndarray | None = None, table: dict[bytes, int] | None = None, limit: int = 1_000_000):
        pairs = dict((base64.b64decode(a), int(b)) for a, b in map(bytes.split, ranks.splitlines()))
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={})
        self.size = max(pairs.values()) + 1
        self.starts = np.zeros(self.size, bool)
        self.starts[[i for word, i in pairs.items() if word.startswith(b" ")]] = True
        self.kept = np.where(self.starts, KEPT + 1, KEPT)
        if kept is not None:
            self.kept[kept] = np.arange(len(kept))
        self.limit, self.table = limit, table or {}
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.words: list[bytes] = []
        self.ids, self.first, self.counts = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0)

    def raw(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' subword ids in the vocabulary, and where each word's begin."""
        text = (b" " + b" ".join(words)).decode() if words else ""
        ids = np.array(self.encoding.encode_ordinary(text), np.int64)
        first = np.flatnonzero(self.starts[ids])
        if len(first) != len(words):  # words of Unicode spaces run together
            each = [self.encoding.encode_ordinary((b" " + word).decode()) for word in words]
            ids = np.array([i for word in each for i in word], np.int64)
            first = np.cumsum([0, *map(len, each)])[:-1]
        return ids, first

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' ids, each text followed by the end mark, the number of ids of each text, and the place of every word in ``words``."""
        if len(self.known) > self.limit:
            self.forget()
        new = list(set().union(*texts).difference(self.known))
        if new:
            ids, first = self.raw(new)
            self.known.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            self.words += new
            self.first = np.concatenate([self.first[:-1], first + len(self.ids), [len(self.ids) + len(ids)]])
            self.ids = np.concatenate([self.ids, self.kept[ids].astype(np.int32)])
            self.counts = np.concatenate([self.counts, np.array([self.table.get(word, 0) for word in new], np.float64)])
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        place = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        lengths = self.first[place + 1] - self.first[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.first[place] - ends[:-1], lengths) + np.arange(ends[-1])]
        stops = ends[np.cumsum(counts)]
        return np.insert(ids, stops, KEPT + 2), np.diff(np.concatenate([[0], stops])) + 1, place


@dataclass
class Counts:
    """Pair counts as class and token probabilities, natural logs."""

    kept: np.ndarray  # vocabulary ids of the model's ids
    of: np.ndarray  # class of each model id
    by_class: np.ndarray  # log P(class | last id)
    in_class: np.ndarray  # log P(id | class, last id)
    vectors: np.ndarray  # starting embeddings
    words: np.ndarray | None = None  # number of training words that start in each class
    spelled: np.ndarray | None = None  # share of each class that subwords spell out

    def with_words(self, first: np.ndarray, n: np.ndarray, all_words: np.ndarray) -> Counts:
        """Add the shares of words known as a whole: their first ids and counts, and the words of each class."""
        held = np.bincount(self.of[first], n - DISCOUNT, minlength=CLASSES)
        words = np.maximum(all_words, 1.0)
        return replace(self, words=words, spelled=np.clip(1 - held / words, 1e-6, 1))


def counted(last: np.ndarray, after: np.ndarray, n: np.ndarray, kept: np.ndarray, starts: np.ndarray, rare: int, near: np.ndarray) -> Counts:
    """Tables from pair counts over model ids.

    ``last`` is the end mark where ``after`` starts a word, whatever stood
    before, and ``after`` is the end mark where a word ends.  ``near`` is the sum
    of ``company`` over texts.
    """
    size, end = KEPT + 3, KEPT + 2
    pairs = np.zeros((size, size), np.float32)
    np.add.at(pairs, (last, after), n)
    closing = pairs[:end, end].copy()  # how often a word ends with each id
    pairs[:end, end] = 0
    begins = np.zeros(size, bool)
    begins[: len(kept)] = starts
    begins[[KEPT + 1, end]] = True
    vectors = near / (np.linalg.norm(near, axis=1, keepdims=True) + 1e-9)
    vectors = vectors.astype(np.float32)
    of, half = np.zeros(size, np.int64), CLASSES // 2
    for side, count, base in ((~begins, half, 0), (begins, half - 1, half)):
        of[side] = base + closest(vectors[side], centroids(vectors[side], count), 1)[:, 0]
    of[end] = CLASSES - 1
    member = np.eye(CLASSES)[of]

    first = np.where(begins, pairs[end] + 0.01, 0)  # how words begin, the end mark included
    first_class = first @ member
    total = pairs[:end].sum(axis=0) + np.where(begins, 0, 0.01)  # how words go on
    total[begins] = 0
    class_total = total @ member
    pairs[end] = 0
    onward = pairs @ member
    weight = 5.0
    shared = np.divide(total, class_total[of], out=np.zeros(size), where=class_total[of] > 0)
    begin = np.where(begins, first / np.maximum(first_class[of], 1e-12), 0)
    begin[[KEPT, KEPT + 1]] /= rare  # a rare id stands for any of the vocabulary
    shared[[KEPT, KEPT + 1]] /= rare
    pairs[:, [KEPT, KEPT + 1]] /= rare
    in_class = np.empty((size, size), np.float16)
    for at in range(0, size, 256):
        part = slice(at, at + 256)
        likely = np.where(begins, begin, (pairs[part] + weight * shared) / (onward[part][:, of] + weight))
        in_class[part] = np.log(np.maximum(likely, 1e-13))
    gone_on = onward.sum(axis=1)
    stops = np.append((closing + 0.5) / (closing + gone_on[:end] + 1), 1.0)
    onward = (onward + weight * class_total / class_total.sum()) / (gone_on[:, None] + weight)
    by_class = (1 - stops)[:, None] * onward + stops[:, None] * (first_class / first_class.sum())
    return Counts(kept, of, np.log(np.maximum(by_class, 1e-13)).astype(np.float32), in_class, vectors)


def company(ids: np.ndarray, lengths: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each id, the sum of the directions of the texts it is in.

    A text's direction is the mean random vector of its ids, less what a text
    of all ids would have; ``totals`` has the count of each id in all texts.
    """
    size = KEPT + 3
    random = np.random.default_rng(3).standard_normal((size, SIZE))
    text = np.repeat(np.arange(len(lengths)), lengths)
    direction = np.stack([np.bincount(text, random[ids, k], minlength=len(lengths)) for k in range(SIZE)], axis=1) / np.maximum(lengths, 1)[:, None]
    direction -= totals @ random / totals.sum()
    direction /= np.linalg.norm(direction, axis=1, keepdims=True) + 1e-9
    return np.stack([np.bincount(ids, direction[text, k], minlength=size) for k in range(SIZE)], axis=1)


def weights(counts: Counts) -> dict[str, np.ndarray]:
    """The attention model before training: it changes nothing yet."""
    random = np.random.default_rng(5)
    square = {name: (random.standard_normal((SIZE, SIZE)) / np.sqrt(SIZE)).astype(np.float32) for name in ("query", "key", "value")}
    out = {name: np.zeros((SIZE, CLASSES), np.float32) for name in ("seen", "own")}
    return {"vectors": counts.vectors * 2, **square, **out, "near": np.zeros(2 * BLOCK, np.float32)}


def windows(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of inputs, the blocks before them (-1 for none), blocks of targets (-1 past the end), and the text of each block."""
    number = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), number)
    begin = (np.cumsum(number) - number) * BLOCK
    place = np.repeat(begin - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(ids))
    target = np.full(len(owner) * BLOCK, -1, np.int64)
    target[place] = ids
    own = np.full_like(target, KEPT + 2)  # a text's first token follows the end mark
    own[1:] = np.maximum(target[:-1], 0)
    own[begin] = KEPT + 2
    own, target = own.reshape(-1, BLOCK), target.reshape(-1, BLOCK)
    before = np.concatenate([own[:1], own[:-1]])
    before[np.concatenate([[True], owner[1:] != owner[:-1]])] = -1
    return own, before, target, owner


FAR = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None, :]  # how far back each token of the window lies
HIDDEN = np.where(FAR < 0, np.float32(-1e9), np.float32(0))


def softmax(x: np.ndarray) -> np.ndarray:
    """Over the last axis, in place.  Scores stay far below 60, so no maximum needs to be taken off."""
    np.minimum(x, np.float32(60), out=x)
    np.exp(x, out=x)
    x /= x @ np.ones((x.shape[-1], 1), np.float32)
    return x


def forward(w: dict[str, np.ndarray], counts: Counts, own: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """Class probabilities for each input of the blocks, and what training needs again."""
    whole = np.concatenate([before, own], axis=1)
    x = w["vectors"][np.maximum(whole, 0)]
    q, k, v = x[:, BLOCK:] @ w["query"], x @ w["key"], x @ w["value"]
    scores = q @ k.transpose(0, 2, 1)
    scores += HIDDEN + w["near"][np.maximum(FAR, 0)]
    scores[:, :, :BLOCK] += np.where(before[:, :1] < 0, np.float32(-1e9), np.float32(0))[:, :, None]
    heed = softmax(scores)
    mixed = heed @ v
    likely = softmax(mixed @ w["seen"] + x[:, BLOCK:] @ w["own"] + counts.by_class[own])
    return likely, heed, mixed, x, q, k, v, whole


def gradients(w: dict[str, np.ndarray], counts: Counts, own: np.ndarray, before: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean negative log probability of the targets' classes."""
    likely, heed, mixed, x, q, k, v, whole = forward(w, counts, own, before)
    real = target >= 0
    d = likely
    b, i = np.nonzero(real)
    d[b, i, counts.of[target[b, i]]] -= 1
    d *= real[:, :, None] / np.float32(max(1, real.sum()))
    tail = x[:, BLOCK:]

    def flat(a: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1])

    out = {"seen": flat(mixed).T @ flat(d), "own": flat(tail).T @ flat(d)}
    d_mixed = d @ w["seen"].T
    d_heed, d_v = d_mixed @ v.transpose(0, 2, 1), heed.transpose(0, 2, 1) @ d_mixed
    d_scores = heed * (d_heed - (d_heed * heed).sum(axis=-1, keepdims=True))
    d_q, d_k = d_scores @ k, d_scores.transpose(0, 2, 1) @ q
    out |= {"query": flat(tail).T @ flat(d_q), "key": flat(x).T @ flat(d_k), "value": flat(x).T @ flat(d_v)}
    out["near"] = np.bincount(np.maximum(FAR, 0).ravel(), d_scores.sum(axis=0).ravel(), minlength=2 * BLOCK)[: 2 * BLOCK].astype(np.float32)
    d_x = d_k @ w["key"].T + d_v @ w["value"].T
    d_x[:, BLOCK:] += d_q @ w["query"].T + d @ w["own"].T
    out["vectors"] = np.zeros_like(w["vectors"])
    np.add.at(out["vectors"], np.maximum(whole, 0), d_x)
    return out


def train(w: dict[str, np.ndarray], counts: Counts, parts: Iterator[tuple[np.ndarray, np.ndarray]], rate: float = 0.01) -> tuple[dict[str, np.ndarray], int]:
    """Adam over the blocks of all parts (ids, lengths), each part's in random order; also returns the number of ids.

    Few blocks are used again until ``STEPS`` steps are done.
    """
    random = np.random.default_rng(9)
    w = {name: x.copy() for name, x in w.items()}
    mean, square = ({name: np.zeros_like(x) for name, x in w.items()} for _ in range(2))
    step = seen = 0

    def learn(own: np.ndarray, before: np.ndarray, target: np.ndarray) -> None:
        nonlocal step
        order = random.permutation(len(own))
        for at in range(0, len(order), BATCH):
            step, chosen = step + 1, order[at : at + BATCH]
            for name, g in gradients(w, counts, own[chosen], before[chosen], target[chosen]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                w[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)

    early = []
    for ids, lengths in parts:
        blocks = windows(ids, lengths)[:3]
        seen += len(ids)
        if step < STEPS:
            early.append(blocks)
        learn(*blocks)
    while 0 < step < STEPS:
        for blocks in early:
            learn(*blocks)
    return w, seen


def log10_scores(w: dict[str, np.ndarray], counts: Counts, ids: np.ndarray, lengths: np.ndarray, known: np.ndarray) -> np.ndarray:
    """log10 probability of each text.  ``known`` has every word's count, 0 if not known as a whole, and 0 for each end mark."""
    own, before, target, _ = windows(ids, lengths)
    by_class, starting = [], []
    for at in range(0, len(own), 1024):
        part = slice(at, at + 1024)
        likely = forward(w, counts, own[part], before[part])[0]
        real = target[part] >= 0
        starting.append(likely[:, :, CLASSES // 2 :].sum(axis=-1)[real])
        by_class.append(np.take_along_axis(likely, counts.of[np.maximum(target[part], 0)][:, :, None], axis=-1)[:, :, 0][real])
    if not by_class:
        return np.zeros(0)
    a, m = (np.log(np.concatenate(x).astype(np.float64) + 1e-30) for x in (by_class, starting))
    last = np.concatenate([[KEPT + 2], ids[:-1]])
    token = counts.in_class[last, ids].astype(np.float64)
    kind = counts.of[ids]
    begins = kind >= CLASSES // 2
    word = np.cumsum(begins) - 1
    # A word is spelled by its subwords and by the start of another after it.
    spelled = np.bincount(word, token + np.where(begins, 0, a))
    follows = begins & (last != KEPT + 2)
    spelled[word[follows] - 1] += m[follows]
    kind = kind[begins]
    share = np.maximum(known - DISCOUNT, 0) / counts.words[kind] + counts.spelled[kind] * np.exp(spelled)
    logs = (a - m)[begins] + np.where(kind == CLASSES - 1, 0, np.log(share + 1e-300))
    text = np.repeat(np.arange(len(lengths)), lengths)[begins]
    return np.bincount(text, logs, minlength=len(lengths)) / np.log(10)


def split_words(column: pa.Array) -> list[list[bytes]]:
    """Words of each text, A to Z in lower case."""
    return [t.lower().split() for t in pc.fill_null(column, "").cast(pa.binary()).to_pylist()]


def scored(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Score every text; texts with crc32(doc_id) mod 7 = 2 are held out from all training.

    Returns doc_id, held_out, n_tokens (words and one end mark), n_known (those
    seen in training), train_tokens, base_score (log10 probability by word
    frequencies with one added to each count) and score (the model's).  A null
    text is empty and holds the end mark only; a row without doc_id is trained on.

    ``vocabulary`` is the path of a rank file; by default VOCABULARY in the
    folder that TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    context = docs.sparkSession.sparkContext
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = docs.where(~F.col("held_out")).select("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def summed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in portions(batches, "text"):
            for words in split_words(batch.column("text")):
                counts.update(words)
            if len(counts) > 1_000_000:
                yield summed()
                counts.clear()
        yield summed()

    words = stored(training.mapInArrow(count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "lm-words")
    ends = training.count()
    sizes = words.agg(F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("all")).first()
    all_tokens, distinct = sizes["all"] + ends, sizes["distinct"] + (ends > 0)
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()  # bounded by FREQUENT
    known = context.broadcast(dict(zip(map(bytes, frequent.column("word").to_pylist()), frequent.column("n").to_pylist())))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        end = encoder.size
        for batch in batches:
            ids, first = encoder.raw([bytes(w) for w in batch.column("word").to_pylist()])
            if not len(ids):
                continue
            begins = np.zeros(len(ids), bool)
            begins[first] = True
            n = np.repeat(batch.column("n").to_numpy(), np.diff(np.append(first, len(ids))))
            last = np.where(begins, end, np.concatenate([[end], ids[:-1]]))
            closes = np.append(begins[1:], True)
            pair = np.concatenate([last * (end + 1) + ids, ids[closes] * (end + 1) + end])
            pair, at = np.unique(pair, return_inverse=True)
            sums = np.bincount(at, np.concatenate([n, n[closes]])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair // (end + 1)), pa.array(pair % (end + 1)), pa.array(sums)], names=["last", "after", "n"])

    pairs = words.mapInArrow(count_pairs, "last bigint, after bigint, n bigint").groupBy("last", "after").agg(F.sum("n").alias("n"))
    pairs = stored(pairs, "lm-pairs")
    encoder = Encoder(ranks)
    end = encoder.size
    top = pairs.where(F.col("after") < end).groupBy("after").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "after").limit(KEPT)
    kept = np.array([r["after"] for r in top.collect()], np.int64)
    encoder = Encoder(ranks, kept)

    small = np.append(encoder.kept, KEPT + 2)  # the model's id of each vocabulary id and of the end mark
    grouped = pairs.toArrow()
    inner = grouped.filter(pc.less(grouped.column("after"), end))
    totals = np.bincount(small[inner.column("after").to_numpy()], inner.column("n").to_numpy(), minlength=KEPT + 3)
    totals[KEPT + 2] = ends

    def encoded(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in portions(batches, "text"):
            if batch.num_rows:
                yield encoder.encode(split_words(batch.column("text")))[:2]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.zeros((KEPT + 3, SIZE))
        for ids, lengths in encoded(batches, Encoder(ranks, kept)):
            near += company(ids, lengths, totals)
        if near.any():
            yield slices(near.ravel())

    near = summed(training.mapInArrow(meet, "slice bigint, value array<double>"))
    near = near.reshape(-1, SIZE) if len(near) else np.zeros((KEPT + 3, SIZE))
    counts = counted(
        small[grouped.column("last").to_numpy()], small[grouped.column("after").to_numpy()], grouped.column("n").to_numpy(), kept, encoder.starts[kept], end, near
    )
    firsts = grouped.filter(pc.and_(pc.equal(grouped.column("last"), end), pc.less(grouped.column("after"), end)))
    class_words = np.bincount(counts.of[small[firsts.column("after").to_numpy()]], firsts.column("n").to_numpy(), minlength=CLASSES)
    ids, first = encoder.raw(list(known.value))
    counts = counts.with_words(small[ids[first]], np.array(list(known.value.values()), np.float64), class_words)
    start = context.broadcast((ranks, counts, weights(counts)))

    def train_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, counts, w = start.value
        w, seen = train(w, counts, encoded(batches, Encoder(ranks, counts.kept)))
        if seen:
            yield slices(np.concatenate([*(x.ravel().astype(np.float64) * seen for x in w.values()), [seen]]))

    trained, w = summed(training.mapInArrow(train_part, "slice bigint, value array<double>")), start.value[2]
    if len(trained):
        ends_at = np.cumsum([x.size for x in w.values()])
        parts = np.split(trained[:-1] / trained[-1], ends_at[:-1])
        w = {name: part.reshape(x.shape).astype(np.float32) for (name, x), part in zip(w.items(), parts)}
    model = context.broadcast((ranks, counts, w))
    logs = np.log10(all_tokens + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, counts, w = model.value
        encoder = Encoder(ranks, counts.kept, known.value)
        for batch in portions(batches, "text"):
            texts = split_words(batch.column("text"))
            ids, lengths, place = encoder.encode(texts)
            number = np.fromiter(map(len, texts), np.int64, len(texts))
            text, n = np.repeat(np.arange(len(texts)), number), encoder.counts[place]
            found = np.bincount(text, n > 0, minlength=len(texts)).astype(np.int64)
            base = np.bincount(text, np.log10(n + 1), minlength=len(texts)) + np.log10(ends + 1) - (number + 1) * logs
            offsets = np.concatenate([[0], np.cumsum(number - found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    batch.column("row"),
                    pa.array(number + 1),
                    pa.array(found + (ends > 0)),
                    pa.array(base),
                    pa.array(log10_scores(w, counts, ids, lengths, np.insert(n, np.cumsum(number), 0))),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array([encoder.words[p] for p in place[n == 0]], pa.binary())),
                ],
                names=["doc_id", "held_out", "row", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    schema = "doc_id bigint, held_out boolean, row bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<binary>"
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, schema), "lm-scores")
    # Words outside the broadcast table are looked up by a join.
    rare = rows.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(words, "word").groupBy("row").agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )


def slices(values: np.ndarray) -> pa.RecordBatch:
    """A long row of numbers as rows (slice, value) of SLICE numbers each."""
    cut = [values[at : at + SLICE].astype(np.float64) for at in range(0, len(values), SLICE)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(cut)), pa.int64()), pa.array(cut, pa.list_(pa.float64()))], names=["slice", "value"])


def summed(parts: DataFrame) -> np.ndarray:
    """The sum over partitions of what ``slices`` made, in two steps so that no task adds up all partitions."""

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.sum([np.array(v) for v in rows.column("value").to_pylist()], axis=0)
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int64()), "value": pa.array([total], pa.list_(pa.float64()))})

    salted = parts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(64)))
    first = salted.groupBy("slice", "salt").applyInArrow(add, "slice bigint, value array<double>")
    rows = first.groupBy("slice").applyInArrow(add, "slice bigint, value array<double>").collect()
    return np.concatenate([np.array(r["value"]) for r in sorted(rows)]) if rows else np.zeros(0)
