"""Fingerprints of texts whose likeness falls with the edit distance.

A walk reads a text from its first character to its last.  At every step a
random bit, drawn for the step's number and the character read, tells whether
to stay or to go on; all texts share these draws.  What the walk reads, step by
step, embeds the text so that edit distance becomes Hamming distance: after an
insertion or a deletion two walks soon meet at the same characters again.

The fingerprint keeps a byte for each of up to ``SYMBOLS`` sampled steps.  The
steps are sampled at half the density for texts twice as long, and the sparse
samples are part of the dense ones, so texts of all lengths can be compared.

Copies are found by bands: random picks of the fingerprint's bytes.  Texts that
share one are compared by their whole fingerprints, unless others already
connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.neardup import merged, tiles, unsettled
from tunestar.llm.tables import stored
from tunestar.llm.text import MIX, mixed, portions
from tunestar.operators.graph import connected_components

SYMBOLS = 256
CONTEXT = 4  # characters that one sampled byte is drawn from
PIECE = 1 << 16  # characters of one text walked over at once
CLASSES, PERIOD = 64, 1 << 12  # the walk's draws, by character and step
FEW = 24  # pieces that are not worth walking over together
BANDS = 25
MISSED = 1e-4  # chance at most that two texts just alike enough share no band
ALIKE = 0.8

RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def stays() -> np.ndarray:
    """Steps until the walk goes on from a character, for each class of characters and step of the period."""
    draws = mixed(np.arange(CLASSES * PERIOD, dtype=np.uint64) * MIX) & np.uint64(1)
    go = draws.reshape(CLASSES, PERIOD).astype(bool)
    steps = np.tile(np.arange(2 * PERIOD), (CLASSES, 1))
    steps[~np.tile(go, 2)] = 2 * PERIOD
    following = np.minimum.accumulate(steps[:, ::-1], axis=1)[:, ::-1][:, :PERIOD]
    return (following - np.arange(PERIOD) + 1).ravel()


class Walker:
    """Computes fingerprints: a level byte (in hex) and a byte for each sampled step."""

    def __init__(self):
        self.stays = stays()
        self.listed = self.stays.tolist()

    def fingerprints(self, texts: list[str]) -> list[str]:
        """The texts' fingerprints; their first pieces are walked over together."""
        codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
        walked = self.together([c[:PIECE] for c in codes])
        return [self.fingerprint(c, starts) for c, starts in zip(codes, walked)]

    def together(self, pieces: list[np.ndarray]) -> list[np.ndarray]:
        """For each piece, the step at which the walk comes to every character, and to its end.

        Characters at the same place are walked over at once, for as long as
        enough pieces last; then each piece on its own.
        """
        order = np.argsort([-len(p) for p in pieces], kind="stable")
        sizes = np.array([len(pieces[k]) for k in order], np.int64)
        first = np.cumsum(sizes + 1) - sizes - 1
        rows = np.concatenate([np.append(draws(pieces[k]), 0) for k in order])
        starts, at = np.zeros(len(rows), np.int64), np.zeros(len(sizes), np.int64)
        shared = int(sizes[FEW]) if len(sizes) > FEW else 0
        lasting = np.searchsorted(-sizes, -np.arange(shared), "left")  # pieces longer than each place
        for place in range(shared):
            active = lasting[place]
            here = first[:active] + place
            at[:active] += self.stays[rows[here] + (at[:active] & (PERIOD - 1))]
            starts[here + 1] = at[:active]
        found = [starts[:0]] * len(pieces)
        for k, begin, size in zip(order, first, sizes):
            if size > shared:
                starts[begin + shared : begin + size + 1] = self.alone(rows[begin + shared : begin + size], int(starts[begin + shared]))
            found[k] = starts[begin : begin + size + 1]
        return found

    def alone(self, rows: np.ndarray, step: int) -> list[int]:
        stay, last = self.listed, PERIOD - 1
        return list(accumulate(rows.tolist(), lambda j, row: j + stay[row + (j & last)], initial=step))

    def fingerprint(self, codes: np.ndarray, starts: np.ndarray) -> str:
        level = (2 * len(codes) // SYMBOLS).bit_length()
        sampled, found = samples(level), [bytes([level])]
        for at in range(0, len(codes), PIECE):
            if at:
                starts = np.array(self.alone(draws(codes[at : at + PIECE]), int(starts[-1])))
            steps = sampled[np.searchsorted(sampled, starts[0]) : np.searchsorted(sampled, starts[-1])]
            where = np.searchsorted(starts, steps, "right") - 1
            found.append(symbols(codes[at : at + PIECE + CONTEXT], where).tobytes())
        return b"".join(found).hex()


def draws(codes: np.ndarray) -> np.ndarray:
    """Where the draws of each character's class begin."""
    return ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - CLASSES.bit_length() + 1)).astype(np.int64) * PERIOD


def choice(cells: np.ndarray, level: int) -> np.ndarray:
    """For cells of a level, the cells of the level below that they take their steps from."""
    return 2 * cells + (mixed(cells.astype(np.uint64) * MIX + np.uint64(level)) & np.uint64(1)).astype(np.int64)


@lru_cache
def choices(level: int) -> np.ndarray:
    return choice(np.arange(SYMBOLS), level)


@lru_cache
def samples(level: int) -> np.ndarray:
    """The sampled steps of a level, one of every 2**level, for twice as many steps as its longest texts take."""
    steps = np.arange(2 * SYMBOLS)
    for below in range(level, 0, -1):
        steps = choice(steps, below)
    return steps


def symbols(codes: np.ndarray, where: np.ndarray) -> np.ndarray:
    """A byte for the characters that start at each place."""
    padded = np.append(codes, np.zeros(CONTEXT, np.uint32)).astype(np.uint64)
    value = np.zeros(len(where), np.uint64)
    for k in range(CONTEXT):
        value = value * MIX + padded[where + k] + np.uint64(1)
    return (mixed(value) >> np.uint64(56)).astype(np.uint8)


def thinned(fingerprint: str, level: int) -> np.ndarray:
    """The fingerprint's bytes at a level at or above its own.

    Of a last pair that is cut off after its first cell, a choice of the second
    has no byte.
    """
    own, *found = bytes.fromhex(fingerprint)
    found = np.array(found, np.uint8)
    for upper in range(own + 1, level + 1):
        cells = choices(upper)[: (len(found) + 1) // 2]
        found = found[cells[cells < len(found)]]
    return found


def likeness(one: str, other: str) -> float:
    """Share of sampled steps at which both texts read the same, from 0 to 1; steps that only one has differ."""
    if one == other:
        return 1.0
    level = max(bytes.fromhex(one[:2] + other[:2]))
    a, b = thinned(one, level), thinned(other, level)
    both = min(len(a), len(b))
    return float((a[:both] == b[:both]).sum()) / max(len(a), len(b), 1)


# ---------------------------------------------------------------- texts and their edited copies


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following text's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compared(walker: Walker, ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Result rows of all texts but the last, each followed by the next one."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    both = walker.fingerprints(texts + changed)
    prints, changed_prints = both[: len(texts)], both[len(texts) :]
    columns = [
        pa.array(ids[:-1], pa.int64()),
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        pa.array(prints[:-1], pa.string()),
        pa.array(changed_prints, pa.string()),
        pa.array(list(map(likeness, prints, changed_prints)), pa.float64()),
        pa.array(list(map(likeness, prints, prints[1:])), pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def with_edge(found: pa.RecordBatch, role: str | None, text: str | None) -> pa.RecordBatch:
    return found.append_column("role", pa.array([role] * found.num_rows, pa.string())).append_column("text", pa.array([text] * found.num_rows, pa.string()))


def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted texts with their followers; the first and last text of the task are passed on as they are."""
    walker, last = Walker(), None
    for batch in portions(batches, "text", 1 << 20):
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").fill_null("").to_pylist()
        if last is None:
            yield with_edge(edge(ids[0]), "first", texts[0])
        else:
            ids, texts = [last[0], *ids], [last[1], *texts]
        yield with_edge(compared(walker, ids, texts), None, None)
        last = ids[-1], texts[-1]
    if last:
        yield with_edge(edge(last[0]), "last", last[1])


def edge(doc_id: int | None) -> pa.RecordBatch:
    empty = [pa.array([None], t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), *empty], names=[c.split()[0] for c in RESULT.split(", ")])


def over_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    walker = Walker()
    for batch in portions(batches, "text"):
        for doc_id, text, following in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "following"))):
            yield compared(walker, [doc_id, None], [text, following])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Every text's fingerprint, compared with those of an edited copy and of the next document.

    The copy's last half is the next document's beginning.  The next document is
    the one with the next higher doc_id (null lowest, equal ids by text); the
    first one follows the last.  Null texts are empty.  Texts without characters
    are wholly alike, and wholly unlike all others.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    found = stored(ordered.mapInArrow(along, RESULT + ", role string, text string").withColumn("part", F.spark_partition_id()), "fingerprints")
    # Each task had a first and a last text: the last is followed by the next task's first.
    ends = found.where("role is not null")
    parts = ends.where("role = 'first'").select("part").withColumn("next", F.lead("part").over(Window.orderBy("part")))
    parts = parts.select("part", F.coalesce("next", ends.select(F.min("part")).scalar()).alias("next"))
    firsts = ends.where("role = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following"))
    joined = ends.where("role = 'last'").select("part", "doc_id", "text").join(parts, "part").join(firsts, "next")
    rest = joined.select("doc_id", "text", "following").mapInArrow(over_edges, RESULT)
    return found.where("role is null").drop("role", "text", "part").union(rest)


# ---------------------------------------------------------------- copies


def bands(fingerprint: str, at_least: float = ALIKE) -> list[int]:
    """Keys of random picks of the bytes.

    A text nearly long enough for the next level also has keys at that one, to
    share them with copies that are a little longer.
    """
    own, size, keys = int(fingerprint[:2], 16), len(fingerprint) // 2 - 1, []
    # Walks over equally many characters differ in steps: by four standard deviations at most.
    near = at_least * SYMBOLS * (1 - 4 / (SYMBOLS << own) ** 0.5)
    for level in (own, own + 1) if size >= near else (own,) if size else ():
        held = thinned(fingerprint, level)
        picked = held[picks(at_least)[len(held)]].tobytes()
        n = len(picked) // BANDS
        keys += [xxhash.xxh3_64_intdigest(picked[b * n : (b + 1) * n], seed=level * BANDS + b) - (1 << 63) for b in range(BANDS)]
    return keys


@lru_cache
def picks(at_least: float) -> np.ndarray:
    """The places of all bands' bytes, for each number of bytes that a text can have.

    Every pick has its own random order of places and takes the first that the
    text has.  So two texts agree in a pick with the probability of their
    likeness, also if one is longer.  A band has as many picks as still let
    alike texts share one.
    """
    n = 1
    while at_least < 1 and (1 - at_least ** (n + 1)) ** BANDS <= MISSED:
        n += 1
    order = mixed(np.arange(1, 2 * SYMBOLS * BANDS * n + 1, dtype=np.uint64) * MIX).reshape(2 * SYMBOLS, -1)
    first = order == np.minimum.accumulate(order, axis=0)
    places = np.maximum.accumulate(np.where(first, np.arange(2 * SYMBOLS)[:, None], 0), axis=0)
    return np.concatenate([places[:1], places])


class Side:
    """Fingerprints to be compared with many others at once."""

    def __init__(self, prints: list[bytes], missing: int):
        self.prints, self.missing = [p.hex() for p in prints], missing
        self.levels = np.array([p[0] for p in prints])
        self.known = {}

    def at(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of each at a level, filled up by ``missing``, and their number; none of those above the level."""
        if level not in self.known:
            held = [thinned(p, level) if own <= level else np.zeros(0, np.uint8) for p, own in zip(self.prints, self.levels)]
            table = np.full((len(held), 2 * SYMBOLS), self.missing, np.uint16)
            for row, found in zip(table, held):
                row[: len(found)] = found
            sizes = np.array([len(h) for h in held])
            self.known[level] = table[:, : max(sizes.max(), 1)].copy(), sizes
        return self.known[level]


def likenesses(one: Side, place: int, others: Side, chosen: np.ndarray) -> np.ndarray:
    """:func:`likeness` of one text to each of the chosen others; their fingerprints differ."""
    found, levels = np.zeros(len(chosen)), np.maximum(others.levels[chosen], one.levels[place])
    for level in np.unique(levels):
        (own, own_sizes), (table, sizes), here = one.at(level), others.at(level), levels == level
        both = min(own.shape[1], table.shape[1])
        same = (table[chosen[here], :both] == own[place, :both]).sum(axis=1)
        found[here] = same / np.maximum(np.maximum(sizes[chosen[here]], own_sizes[place]), 1)
    return found


def connecting(tiled: DataFrame, at_least: float) -> DataFrame:
    """(src, dst): alike texts of different classes in each tile, as many as connect all classes that have any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for asking, answering in zip(batch.column("asking"), batch.column("answering")):
                if not len(asking) or not len(answering):
                    continue
                (ids, classes, outside), (own_ids, own_classes, _) = (
                    [side.values.field(c).to_numpy(zero_copy_only=False).copy() for c in ("id", "component", "outside")] for side in (answering, asking)
                )
                others, own = Side(answering.values.field("sketch").to_pylist(), 256), Side(asking.values.field("sketch").to_pylist(), 257)
                for place, one in enumerate(own_ids):
                    # Two asking texts meet once.
                    chosen = np.flatnonzero((classes != own_classes[place]) & (~outside | (ids < one)))
                    chosen = chosen[likenesses(own, place, others, chosen) >= at_least]
                    joined, first = np.unique(classes[chosen], return_index=True)
                    src += [one] * len(first)
                    dst += ids[chosen[first]].tolist()
                    for held in (classes, own_classes):
                        held[np.isin(held, joined)] = own_classes[place]
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return tiled.mapInArrow(run, "src long, dst long")


def copies(found: DataFrame, at_least: float = ALIKE) -> DataFrame:
    """(doc_id, copy_of): for each text but the first of a class of copies, the lowest doc_id of the class.

    ``found`` has ``doc_id`` and ``fingerprint``.  Texts whose fingerprints are
    alike are of one class, and so are those that others connect.  Equal
    fingerprints are one from the start.  Each text of a band is first compared
    with the band's hub; those that this leaves outside the hub's class then
    meet all texts of other classes in the band.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            ids, keys = [], []
            for one, fingerprint in zip(batch.column("id").to_pylist(), batch.column("fingerprint").to_pylist()):
                if one not in seen:
                    seen.add(one)
                    held = bands(fingerprint, at_least)
                    ids += [one] * len(held)
                    keys += held
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64())], names=["id", "band"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [likeness(a.hex(), b.hex()) >= at_least for a, b in zip(batch.column("one").to_pylist(), batch.column("two").to_pylist())]
            yield batch.select(["src", "dst"]).filter(pa.array(near, pa.bool_()))

    rows = found.where("doc_id is not null").select("doc_id", F.xxhash64("fingerprint").alias("id"), "fingerprint")
    band = Window.partitionBy("band")
    members = rows.select("id", "fingerprint").mapInArrow(keyed, "id long, band long").select(
        "band", "id", F.min("id").over(band).alias("hub"), F.max("id").over(band).alias("last")
    )
    # Written first, so that Spark knows by their size how to join the fingerprints to them.
    members = stored(members.where("hub < last").select("band", "id", "hub").distinct(), "print-bands")
    nodes = stored(members.select("id").distinct(), "print-ids")
    prints = stored(rows.join(nodes, "id").select("id", F.unhex("fingerprint").alias("sketch")).dropDuplicates(["id"]), "prints")
    pairs = stored(members.where("id <> hub").select(F.col("id").alias("src"), F.col("hub").alias("dst")).distinct(), "print-pairs")
    pairs = pairs.join(prints.toDF("src", "one"), "src").join(prints.toDF("dst", "two"), "dst")
    links = stored(pairs.select("src", "dst", "one", "two").mapInArrow(alike, "src long, dst long"), "print-links")
    classes = stored(connected_components(nodes.toDF("node"), links).toDF("id", "component"), "print-classes")
    links = stored(connecting(tiles(unsettled(members, classes), prints), at_least), "print-links")
    if not links.isEmpty():
        classes = merged(classes, links)

    placed = rows.join(classes, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component"))
    placed = stored(placed, "print-rows")
    firsts = placed.groupBy("component").agg(F.min("doc_id").alias("copy_of"), F.max("doc_id").alias("last")).where("copy_of < last")
    later = placed.join(firsts.drop("last"), "component").where("copy_of < doc_id")
    return stored(later.groupBy("doc_id").agg(F.min("copy_of").alias("copy_of")), "copies")
