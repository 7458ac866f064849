"""A Merkle manifest of a table of documents, and proofs that a document is in it.

Every language has a tree over its documents' digests in the order of their
ids; the languages' own digests form the tree above.  Nothing is sorted to find
a document's place in its tree: for every language, ids become bitmaps of 32,768
bits, merged from all tasks, and directories of population counts say how many
ids stand in the bitmaps before.  A document's place is the count of lower ids
in the directories plus the bits before its own.

Trees are then reduced in blocks of ``RUN ** LEVELS`` places.  A place is a key
into the block's slots, so digests arrive in any order.  On the way back down
every block hands the digests beside its path to the blocks below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.keys import surrogate_key
from tunestar.llm.tables import stored

RUN = 8
LEVELS = 4
BLOCK = RUN**LEVELS
BITS = 15  # an id's place in its bitmap
DIRECTORY = 16  # digits of the bitmap's number that one directory counts
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"

Path = list[dict[str, str]]


def leaf(text: Column | None = None) -> Column:
    """Digest of a row, with another ``text`` if given: of each field ``-`` if null, else its UTF-8 byte count, ``:`` and value."""
    values = [(text if f == "text" and text is not None else F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- places


def earlier(counts: DataFrame, group: list[str], digit: str) -> DataFrame:
    """``counts`` with ``before``: how many ids the group holds under lower digits.

    A group has at most 2**17 rows, since a digit has at most 17 bits.
    """
    lower = Window.partitionBy(*group).orderBy(digit).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0)))


def bitmaps(ids: DataFrame) -> DataFrame:
    """(lang, part, bits, before): the ids of each language as bitmaps, with the count of ids in earlier ones."""
    merged = ids.groupBy("lang", F.shiftright("key", BITS).alias("part")).agg(
        F.expr(f"bitmap_construct_agg(key & {(1 << BITS) - 1})").alias("bits")
    )
    parts = stored(merged.withColumns({"n": F.bitmap_count("bits"), "upper": F.shiftright("part", DIRECTORY), "top": F.shiftright("part", 2 * DIRECTORY)}), "bitmaps")
    uppers = parts.groupBy("lang", "top", "upper").agg(F.sum("n").alias("n"))
    tops = uppers.groupBy("lang", "top").agg(F.sum("n").alias("n"))
    tops = earlier(tops, ["lang"], "top").select(F.col("lang").alias("l2"), F.col("top").alias("t2"), F.col("before").alias("b2"))
    uppers = earlier(uppers, ["lang", "top"], "upper").select(F.col("lang").alias("l1"), F.col("upper").alias("u1"), F.col("before").alias("b1"))
    found = earlier(parts, ["lang", "upper"], "part")
    found = found.join(uppers, F.col("lang").eqNullSafe(F.col("l1")) & (F.col("upper") == F.col("u1")))
    found = found.join(tops, F.col("lang").eqNullSafe(F.col("l2")) & (F.col("top") == F.col("t2")))
    return found.select("lang", "part", "bits", "n", (F.col("before") + F.col("b1") + F.col("b2")).alias("before"))


def rank(bits: Column, position: Column) -> Column:
    """Set bits of the bitmap before ``position``: whole bytes, then the last byte's lower bits."""
    whole = F.shiftright(position, 3).cast("int")
    byte = F.conv(F.hex(F.substring(bits, whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.call_function("shiftleft", F.lit(1), position.bitwiseAND(7).cast("int")) - 1
    return F.bitmap_count(F.substring(bits, F.lit(1), whole)) + F.bit_count(byte.bitwiseAND(below))


def placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves with their tree's number and their place in it, and (tree, n) of all trees."""
    maps = stored(bitmaps(leaves.select("lang", "key")), "directory")
    trees = surrogate_key(maps.groupBy("lang").agg(F.sum("n").alias("n")), "tree", ["lang"])
    trees = stored(trees, "trees")
    named = trees.select("tree", F.col("lang").alias("named"))
    maps = maps.join(named, F.col("lang").eqNullSafe(F.col("named"))).select(F.col("lang").alias("of"), F.col("part"), "bits", "before", "tree")
    # Sparse bitmaps are far larger in memory than their files, so they are never broadcast.
    rows = leaves.join(maps.hint("merge"), F.col("lang").eqNullSafe(F.col("of")) & (F.shiftright("key", BITS) == F.col("part")))
    place = F.col("before") + rank(F.col("bits"), F.col("key").bitwiseAND((1 << BITS) - 1))
    return rows.select("tree", place.alias("place"), "doc_id", "leaf", "shown"), trees.select("tree", "n")


# ---------------------------------------------------------------- trees


def levels(slots: list[str], height: int) -> Iterator[list[str]]:
    """A block's digests, level by level upwards, ``height`` times reduced."""
    yield slots
    for _ in range(height):
        slots = [digest(slots[k : k + RUN]) for k in range(0, len(slots), RUN)]
        yield slots


def filled(places: list[int], digests: list[str]) -> list[str]:
    """The digests in their slots; the least one where several have the same place."""
    slots: dict[int, str] = {}
    for place, value in zip(places, digests):
        slots[place % BLOCK] = min(value, slots.get(place % BLOCK, value))
    return [slots[k] for k in range(len(slots))]


def reduced(nodes: DataFrame) -> DataFrame:
    """(tree, n, place, leaf) of blocks: what ``LEVELS`` levels make of each, fewer at the top of a tree."""

    def run(group: pa.Table) -> pa.Table:
        tree, n, place = (group.column(c)[0].as_py() for c in ("tree", "n", "place"))
        *_, top = levels(filled(group.column("place").to_pylist(), group.column("leaf").to_pylist()), height(n))
        return pa.table({"tree": [tree], "n": [-(-n // BLOCK)], "place": [place // BLOCK], "leaf": top})

    return nodes.groupBy("tree", F.expr(f"place div {BLOCK}")).applyInArrow(run, "tree long, n long, place long, leaf string")


def height(n: int) -> int:
    """Levels to reduce in a block of a tree that has ``n`` nodes at its lower end."""
    return next(h for h in range(LEVELS + 1) if h == LEVELS or n <= RUN**h)


def path_from(slots: list[list[str]], at: int, above: Path) -> Path:
    """The digests beside the way from slot ``at`` to the block's top, then those above."""
    path = []
    for level in slots[:-1]:
        first = at // RUN * RUN
        path.append({"before": "".join(level[first:at]), "after": "".join(level[at + 1 : first + RUN])})
        at //= RUN
    return path + above


def folded(value: str, path: Path) -> str:
    """The root that a digest and the digests beside its path lead to."""
    return reduce(lambda below, beside: digest([beside["before"], below, beside["after"]]), path, value)


def paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, place, path) of every node, given the same of the blocks."""

    def run(group: pa.Table, block: pa.Table) -> pa.Table:
        places = group.column("place").to_pylist()
        slots = list(levels(filled(places, group.column("leaf").to_pylist()), height(group.column("n")[0].as_py())))
        upper = block.column("path")[0].as_py()
        found = [path_from(slots, p % BLOCK, upper) for p in places]
        return pa.table([group.column("tree"), group.column("place"), pa.array(found, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))], ["tree", "place", "path"])

    grouped = nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))
    return grouped.cogroup(above.groupBy("tree", "place")).applyInArrow(run, f"tree long, place long, path {PATH}")


def proved(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proof and recomputed root of every document, given the paths of the blocks."""

    def run(group: pa.Table, block: pa.Table) -> pa.Table:
        places, shown = group.column("place").to_pylist(), group.column("shown").to_pylist()
        slots = list(levels(filled(places, group.column("leaf").to_pylist()), height(group.column("n")[0].as_py())))
        upper = block.column("path")[0].as_py()
        beside_upper = "".join(p["before"] + p["after"] for p in upper)
        roots: dict[str, str] = {}
        proofs, ends = [], []
        for place, value in zip(places, shown):
            path = path_from(slots, place % BLOCK, [])
            top = folded(value, path)
            if top not in roots:
                roots[top] = folded(top, upper)
            proofs.append(digest([*(p["before"] + p["after"] for p in path), beside_upper]))
            ends.append(roots[top])
        return pa.table([group.column("doc_id"), group.column("leaf"), group.column("tree"), pa.array(proofs), pa.array(ends)], ["doc_id", "leaf", "tree", "proof_sha256", "folded_root"])

    grouped = nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))
    result = "doc_id long, leaf string, tree long, proof_sha256 string, folded_root string"
    return grouped.cogroup(above.groupBy("tree", "place")).applyInArrow(run, result)


def pyramid(nodes: DataFrame, n: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks and so on, until every tree has one node; ``n``: nodes of the largest tree."""
    found = [nodes]
    while n > 1:
        found.append(stored(reduced(found[-1]), "tree-blocks"))
        n = -(-n // BLOCK)
    return found


def manifest(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every document.

    The documents have the columns of ``FIELDS``.  ``text`` is the text that is
    checked against the manifest, by default the stored one: ``folded_root`` is
    the root to which it and the digests beside its path lead, and ``verified``
    tells whether that is the manifest's.

    A language's place for an id holds one document: of rows that share both,
    the one with the least digest is in the manifest and others fail to verify,
    unless they are exact repeats.  Null ids come first.  An empty table has no rows.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    leaves = stored(docs.select("doc_id", "lang", key.alias("key"), leaf().alias("leaf"), leaf(text).alias("shown")), "leaves")
    rows, trees = placed(leaves)
    rows = stored(rows.join(trees, "tree"), "placed")
    sizes = trees.agg(F.max("n"), F.count("n")).first()

    blocks = pyramid(rows, sizes[0] or 0)
    tops = blocks[-1].groupBy("tree").agg(F.min("leaf").alias("leaf"))
    subroots = stored(tops.select(F.lit(0).cast("long").alias("tree"), F.lit(sizes[1]).cast("long").alias("n"), F.col("tree").alias("place"), "leaf"), "subroots")
    upper = pyramid(subroots, sizes[1])

    # Downwards: the top has nothing beside it.
    nothing = F.expr(f"cast(array() as {PATH})").alias("path")
    beside = upper[-1].select("tree", "place", nothing)
    for level in reversed(upper[:-1]):
        beside = stored(paths(level, beside), "paths")
    beside = beside.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    for level in reversed(blocks[1:-1]):
        beside = stored(paths(level, beside), "paths")

    root = upper[-1].select(F.min("leaf")).scalar()
    named = subroots.select(F.col("place").alias("tree"), F.col("leaf").alias("subroot"))
    found = proved(rows, beside).join(named, "tree").withColumn("root", root)
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
