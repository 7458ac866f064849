"""Near-duplicate classes of documents by ProbMinHash.

A document is the set of its runs of five words, each weighted by how often it
occurs.  ProbMinHash (Ertl 2020) lets every element arrive at random registers at
the times of a Poisson process whose rate is its weight.  A register keeps the
element that arrived first, so two documents agree in a register with the
probability Jaccard similarity of their weighted sets.  Arrivals later than every
register's current first cannot matter, which ends the process early.

A line repeated in one of two copies lowers their weighted similarity, though
they are verified as plain sets.  So texts that repeat a run also have registers
in which all runs weigh the same.  Those of other texts are the same either way.

Registers are combined into bands.  Texts that share a band are candidates.
Those whose registers show that they are not similar enough are dropped; the
others are verified by the exact Jaccard similarity of their shingle sets.

* Equal texts are one text from the start, however many copies there are.
* A shared band does not emit all pairs.  Each of its texts is first compared
  with the band's hub, the one whose bands are shared most: an original rather
  than one of its edited copies.  Texts outside the hub's class then meet all
  texts of other classes in the band, those of the hub's class included.  They
  meet in tiles of bounded size, which hold the texts themselves: likely pairs
  are verified there, and only links that join two classes leave a tile, fewer
  than it has texts.
* Classes are the connected components of verified links.
* Small sides of joins are written first, so that their real size decides
  whether the other side, often whole texts, needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.tables import stored
from tunestar.llm.text import MIX, PIECE, Remembered, hash_memory, mixed, portions, raw_texts, weighted_shingles
from tunestar.operators.graph import connected_components

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
TILE, TILE_BYTES = 1024, 16 << 20


def registers(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, size: int) -> np.ndarray:
    """The first element to arrive at each of ``size`` registers, for sets 0 to n-1.

    ``owner`` names the set of each element.  An empty set's registers are 0.
    """
    first, winner = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    time, step = np.zeros(len(element)), np.uint64(0)
    while len(element):
        with np.errstate(over="ignore"):
            step += MIX
            drawn = mixed(element + step)
        time = time - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        place = owner * size + ((drawn & np.uint64(0x7FF)) * np.uint64(size) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = element[won]
        going = time < first.reshape(n, size).max(axis=1)[owner]
        owner, element, weight, time = owner[going], element[going], weight[going], time[going]
    return winner.reshape(n, size)


def band_keys(kept: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band, from the registers."""
    texts, kept = len(kept), kept.reshape(-1, BANDS, ROWS)
    key = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], texts, axis=0)
    for row in range(ROWS):
        key = mixed(key * MIX + kept[:, :, row])
    return key.view(np.int64)


def bands_of(owner: np.ndarray, element: np.ndarray, count: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, band key) of n texts without repetition, by weighted and by plain sets, and the plain sets' registers."""
    plain = registers(owner, element, np.ones(len(element)), n, BANDS * ROWS)
    repeats = np.zeros(n, bool)
    repeats[owner[count > 1]] = True
    some = repeats[owner]
    weighted = registers((np.cumsum(repeats) - 1)[owner[some]], element[some], count[some], int(repeats.sum()), BANDS * ROWS)
    texts = np.repeat(np.concatenate([np.arange(n), np.flatnonzero(repeats)]), BANDS)
    keys = np.concatenate([band_keys(plain).ravel(), band_keys(weighted).ravel()])
    order = np.lexsort((keys, texts))
    texts, keys = texts[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (keys[1:] != keys[:-1])
    return texts[new], keys[new], plain


def text_key(text: Column) -> Column:
    """128-bit key of the whole text."""
    return F.unhex(F.md5(text))


def banded(texts: DataFrame) -> DataFrame:
    """(key, bands, sketch) for rows (key, text); the sketch is a byte of each plain register."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = hash_memory()
        for batch in portions(batches, "text"):
            texts = raw_texts(batch.column("text"))
            owner, keys, plain = bands_of(*weighted_shingles(texts, memory, WIDTH), len(texts))
            sketch = mixed(plain).astype(np.uint8)
            ends = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(ends, pa.array(keys)), pa.array([x.tobytes() for x in sketch], pa.binary())],
                names=["key", "bands", "sketch"],
            )

    return texts.mapInArrow(run, "key binary, bands array<bigint>, sketch binary")


def least_agreement(at_least: float) -> float:
    """The share of equal registers four standard errors below the similarity ``at_least``."""
    return at_least - 4 * (at_least * (1 - at_least) / (BANDS * ROWS)) ** 0.5


def likely(pairs: DataFrame, sketches: DataFrame, at_least: float) -> DataFrame:
    """The (src, dst) whose registers allow the similarity ``at_least``."""
    least = least_agreement(at_least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("one", "two"))
            yield batch.select(["src", "dst"]).filter(pa.array((one == two).mean(axis=1) >= least) if batch.num_rows else pa.array([], pa.bool_()))

    both = pairs.join(sketches.toDF("src", "one"), "src").join(sketches.toDF("dst", "two"), "dst")
    return both.select("src", "dst", "one", "two").mapInArrow(run, "src bigint, dst bigint")


def similar(pairs: DataFrame, texts: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """The (src, dst) of ``pairs`` whose shingle sets have the Jaccard similarity ``at_least``; ``texts`` has each id once."""
    both = pairs.join(texts.toDF("src", "text"), "src").join(texts.toDF("dst", "other"), "dst")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = hash_memory()
        sets = Remembered(lambda text: weighted_shingles([text], memory, WIDTH)[1], limit=16)
        for batch in portions(batches, "text"):
            keep = []
            for one, two in zip(raw_texts(batch.column("text")), raw_texts(batch.column("other"))):
                a, b = weighted_shingles([one], memory, WIDTH)[1], sets[two]
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(shared >= at_least * (len(a) + len(b) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return both.select("src", "dst", "text", "other").mapInArrow(run, "src bigint, dst bigint")


def worded() -> Column:
    """Whether the text has any word."""
    return F.col("text").rlike(r"[^\x20\x09-\x0D]")


def texts_by_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) for each row (id, key) of ``ids``, out of rows (key, text) with repetitions."""
    return stored(texts.join(ids, "key").groupBy("id").agg(F.first("text").alias("text")), "near-texts")


def compared(pairs: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """The (src, dst) of ``pairs`` whose texts are similar enough."""
    pairs = stored(pairs, "near-pairs")
    return pairs if pairs.isEmpty() else stored(similar(pairs, texts, at_least), "near-links")


def merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (id, component) after joining those that ``links`` (src, dst) connect."""
    ends = links.join(classes.toDF("src", "one"), "src").join(classes.toDF("dst", "two"), "dst")
    ends = stored(ends.select(F.col("one").alias("src"), F.col("two").alias("dst")).distinct(), "near-joined")
    joined = connected_components(ends.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), ends)
    whole = classes.join(stored(joined.toDF("component", "whole"), "near-whole"), "component", "left")
    return stored(whole.select("id", F.coalesce("whole", "component").alias("component")), "near-classes")


def unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Those (band, id, hub) of bands with several classes, with the text's component and whether it is outside the hub's."""
    placed = members.join(classes, "id").join(classes.toDF("hub", "head"), "hub")
    placed = placed.select("band", "id", "hub", "component", (F.col("component") != F.col("head")).alias("outside"))
    placed = stored(placed, "near-placed")
    return stored(placed.join(stored(placed.where("outside").select("band").distinct(), "near-open"), "band", "left_semi"), "near-unsettled")


def tiles(placed: DataFrame, found: DataFrame) -> DataFrame:
    """(asking, answering): texts of a band that still have to be compared, as lists of (id, component, outside, sketch).

    Those outside the class of the band's hub ask all others but the hub, which
    has met the whole band.  A large band is cut into tiles of about ``TILE``
    texts a side, which together hold all its pairs.
    """
    placed = placed.where("id <> hub")
    sizes = placed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.count_if("outside").alias("m")).where("n > 1 and m > 0")
    rows, columns = (F.ceil(F.col(c) / TILE).cast("int").alias(name) for c, name in (("m", "rows"), ("n", "columns")))
    placed = placed.join(stored(sizes.select("band", rows, columns), "near-sizes"), "band").join(found.select("id", "sketch"), "id")
    text = F.struct("id", "component", "outside", "sketch")

    def dealt(texts: DataFrame, own: str, other: str) -> DataFrame:
        """Each text in one row or column of tiles, with every tile of it."""
        place = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own[:-1])
        return texts.select("band", place, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]), text.alias("text"))

    asking = dealt(placed.where("outside"), "rows", "columns").withColumn("asks", F.lit(True))
    both = asking.unionByName(dealt(placed, "columns", "rows").withColumn("asks", F.lit(False)))
    sides = (F.collect_list(F.when(side, F.col("text"))).alias(name) for side, name in ((F.col("asks"), "asking"), (~F.col("asks"), "answering")))
    return stored(both.groupBy("band", "row", "column").agg(*sides).select("asking", "answering"), "near-tiles")


def meeting(placed: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts of a band that still have to be compared, with their words, one row for each tile (band, row, column) they are in.

    As in :func:`tiles`, but a tile's texts also hold about ``TILE_BYTES`` a side
    at most.  Bands of the same texts are one.
    """
    placed = placed.where("id <> hub").join(texts.select("id", F.octet_length("text").alias("bytes")), "id")
    outside_bytes = F.sum(F.when(F.col("outside"), F.col("bytes"))).alias("m_bytes")
    counts = F.count(F.lit(1)).alias("n"), F.count_if("outside").alias("m"), F.sum("bytes").alias("n_bytes"), outside_bytes
    same = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"same_{k}") for k in (1, 2)]
    sizes = placed.groupBy("band").agg(*counts, *same).where("n > 1 and m > 0").dropDuplicates(["n", "same_1", "same_2"])
    rows, columns = (
        F.ceil(F.greatest(F.col(c) / TILE, F.col(f"{c}_bytes") / TILE_BYTES)).cast("int").alias(name) for c, name in (("m", "rows"), ("n", "columns"))
    )
    placed = placed.join(stored(sizes.select("band", rows, columns), "near-sizes"), "band")
    own_row, own_column = (F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("rows", "columns"))

    def along(n: str, row: Column | None, column: Column | None) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(n) - 1), lambda k: F.struct((k if row is None else row).alias("row"), (k if column is None else column).alias("column")))

    answering, asking = along("rows", None, own_column), along("columns", own_row, None)
    each = placed.withColumn("tile", F.explode(F.when(F.col("outside"), F.array_union(answering, asking)).otherwise(answering)))
    roles = (F.col("outside") & (F.col("tile.row") == own_row)).alias("asks"), (F.col("tile.column") == own_column).alias("answers")
    each = stored(each.select("band", "tile.row", "tile.column", *roles, "id", "component", "outside"), "near-tiles")
    return each.join(sketches, "id").join(texts, "id")


def links_of_tile(tile: pa.Table, at_least: float) -> pa.Table:
    """(src, dst): similar texts of different classes, as many as connect all classes of the tile that have any."""
    ids, classes, outside, asks, answers = (tile[c].to_numpy().copy() for c in ("id", "component", "outside", "asks", "answers"))
    sketch = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
    src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    memory, pieces = hash_memory(), range(0, len(ids), PIECE)
    sets = [weighted_shingles(raw_texts(tile["text"].slice(k, PIECE).combine_chunks()), memory, WIDTH)[:2] for k in pieces]
    size = np.bincount(np.concatenate([owner + k for k, (owner, _) in zip(pieces, sets)]), minlength=len(ids))
    start = np.cumsum(size) - size
    element = np.unique(np.concatenate([x for _, x in sets]), return_inverse=True)[1]
    held = np.zeros(len(element), np.int64)
    for place in np.flatnonzero(asks):
        # Two asking texts meet once.
        others = np.flatnonzero(answers & (classes != classes[place]) & (~outside | (ids < ids[place])))
        others = others[(sketch[others] == sketch[place]).mean(axis=1) >= least_agreement(at_least)]
        if not len(others):
            continue
        own, sizes = element[start[place] : start[place] + size[place]], size[others]
        first = np.cumsum(sizes) - sizes
        held[own] = 1
        shared = np.add.reduceat(held[element[np.repeat(start[others] - first, sizes) + np.arange(sizes.sum())]], first)
        held[own] = 0
        others = others[shared >= at_least * (len(own) + sizes - shared)]
        joined, one = np.unique(classes[others], return_index=True)
        src.append(np.full(len(one), ids[place]))
        dst.append(ids[others[one]])
        classes[np.isin(classes, joined)] = classes[place]
    return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst)})


def connecting(met: DataFrame, at_least: float) -> DataFrame:
    """(src, dst): the links of all tiles of :func:`meeting`."""
    tile, tasks = ["band", "row", "column"], int(met.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(tasks, *tile).groupBy(*tile).applyInArrow(lambda texts: links_of_tile(texts, at_least), "src bigint, dst bigint")


def text_classes(docs: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """(key, component) of every distinct text that has words."""
    texts = docs.where(worded()).select(text_key(F.col("text")).alias("key"), "text")
    found = banded(texts).groupBy("key").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    found = stored(found.withColumn("id", F.monotonically_increasing_id()), "near-bands")
    members = found.select("id", F.explode("bands").alias("band"))
    shared = stored(members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "near-shared")
    members = stored(members.join(shared, "band"), "near-members")
    nodes = stored(members.groupBy("id").agg(F.sum("n").alias("central")), "near-nodes")
    members = members.join(nodes, "id").select("band", "id", "central")

    hubs = stored(members.groupBy("band").agg(F.max(F.struct("central", "id")).getField("id").alias("hub")), "near-hubs")
    members = stored(members.join(hubs, "band").select("band", "id", "hub"), "near-compared")
    pairs = members.where("id <> hub").select(F.col("id").alias("src"), F.col("hub").alias("dst")).distinct()
    texts = texts_by_id(texts, stored(found.select("id", "key").join(nodes.select("id"), "id", "left_semi"), "near-keys"))
    links = compared(likely(pairs, found.select("id", "sketch"), at_least), texts, at_least)
    classes = stored(connected_components(nodes.select(F.col("id").alias("node")), links).toDF("id", "component"), "near-classes")

    # Pairs of different classes that no hub has settled.
    met = meeting(unsettled(members, classes), found.select("id", "sketch"), texts)
    links = stored(connecting(met, at_least), "near-links")
    if not links.isEmpty():
        classes = merged(classes, links)
    return found.select("key", "id").join(classes, "id", "left").select("key", F.coalesce("component", "id").alias("component"))


def row_key() -> Column:
    """128-bit key of doc_id and text, null ids included."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.col("text"))))


def classed_rows(docs: DataFrame, at_least: float) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, row, component) of ``docs``, and for each component its class_id, first row and size."""
    classes = text_classes(docs, at_least)
    rows = docs.select("doc_id", F.when(worded(), text_key(F.col("text"))).alias("key"), row_key().alias("row"))
    rows = stored(rows.join(classes, "key", "left").select("doc_id", "row", "component"), "near-rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("class_id"), F.col("row").alias("first")))
    sizes = rows.where("component is not null").groupBy("component").agg(first.alias("head"), F.count(F.lit(1)).alias("copies"))
    return rows, sizes.select("component", "head.class_id", "head.first", "copies")


def near_duplicates(docs: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """One row (doc_id, class_id, copies) for each row of ``docs``.

    ``class_id`` is the smallest doc_id of the class, ``copies`` its number of
    rows.  Rows of equal text are always of one class.  A text without words
    (null, empty or white space) is like no other: its class is its own row.
    Texts of fewer than five words match only if all their words are equal,
    letter case aside.  A class without any doc_id has a null class_id.
    """
    rows, classes = classed_rows(docs, at_least)
    alone = F.col("component").isNull()
    return rows.join(classes, "component", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies")
    )


def one_of_each(docs: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """The row with the smallest doc_id of each near-duplicate class, all columns.

    Texts without words stay.  Rows equal in doc_id and text count as copies.
    """
    _, classes = classed_rows(docs, at_least)
    kept = docs.where(worded()).withColumn("__row", row_key()).join(classes.select(F.col("first").alias("__row")), "__row", "left_semi")
    return kept.dropDuplicates(["__row"]).drop("__row").unionByName(docs.where(F.coalesce(~worded(), F.lit(True))))
