"""Mixing document sources to target weights, in DataFrame operations only.

1. Targets.  Every source gets a share of all words by its weight, but never
   more than ``REPEATS`` times its own size; what a capped source cannot take
   is shared again among the others (``source_targets``).
2. Blocks.  A source's documents fall into hash blocks of roughly equal size.
   A source is taken whole as often as its target allows; the rest is made up
   of blocks in a permuted order, and the last of them is filled document by
   document (``block_draws``, ``partial_documents``).
3. Splitting tree.  The exact number of block draws per source is split in two
   again and again until each output shard has its quotas.  Each split is a
   draw without replacement, so the counts follow the multivariate
   hypergeometric distribution: every shard is a fair sample of the mix, and
   the quotas still add up exactly (``shard_quotas``).
4. Draws.  Each source's permuted blocks are dealt to the shards by quota, so
   shards hold disjoint draws, and are shuffled inside each shard
   (``materialised``).

All randomness is a hash of the rows and ``SEED``: a rerun gives the same mix.
Step 3 handles one number per source, and one row per block draw: there are at
most ``BLOCKS`` blocks besides one per source, whatever the input's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.tables import stored

REPEATS = 3
BLOCKS = 100_000
BLOCK_WORDS = 20_000
SHARDS = 16
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the columns and SEED only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *columns), 11) * F.lit(2.0**-53)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add place, weight and target to rows (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    A source is capped if its fair share exceeds ``REPEATS`` times its size.
    In order of size per weight the capped ones come first, so running sums
    give the level at which the others share what is left.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.asc_nulls_last("source"))
    ranked = sizes.withColumn("place", F.row_number().over(order)).withColumn("weight", F.pmod(F.col("place") - 1, F.lit(3)) + 1)
    ranked = ranked.withColumn("cap", F.col("source_size") * REPEATS)
    before = Window.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    ranked = ranked.withColumn("level", left / weights)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.max(fits).over(everything)
    return ranked.withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))).select(
        "source", "source_size", "place", "weight", "target"
    )


def shard_quotas(draws: DataFrame, shards: int) -> DataFrame:
    """(shard, place, quota) from rows (place, draws); ``shards`` is rounded up to a power of two."""
    quotas = F.transform(F.array_sort(F.collect_list(F.struct("place", "draws"))), lambda x: x["draws"])
    nodes = draws.agg(quotas.alias("quotas")).select(F.lit(0).cast("bigint").alias("node"), "quotas")

    def split(node: Column, quotas: Column) -> Column:
        """Draws of each source that go left: half of all, chosen without replacement."""
        total = F.aggregate(quotas, F.lit(0).cast("bigint"), lambda a, q: a + q)
        start = F.struct(
            total.alias("rows"), F.floor(total / 2).cast("bigint").alias("wanted"), F.array().cast("array<bigint>").alias("taken")
        )

        def source(state: Column, quota: Column) -> Column:
            each = F.when(quota > 0, F.sequence(F.lit(1).cast("bigint"), quota)).otherwise(F.array().cast("array<bigint>"))
            begin = F.struct(state["rows"].alias("rows"), state["wanted"].alias("wanted"))

            def one(s: Column, i: Column) -> Column:
                left = uniform(node, F.size(state["taken"]), i) * s["rows"] < s["wanted"]
                return F.struct((s["rows"] - 1).alias("rows"), (s["wanted"] - left.cast("bigint")).alias("wanted"))

            done = F.aggregate(each, begin, one)
            return F.struct(
                (state["rows"] - quota).alias("rows"),
                done["wanted"].alias("wanted"),
                F.concat(state["taken"], F.array(state["wanted"] - done["wanted"])).alias("taken"),
            )

        return F.aggregate(quotas, start, source)["taken"]

    for _ in range(max(0, shards - 1).bit_length()):
        nodes = nodes.withColumn("left", split(F.col("node"), F.col("quotas")))
        right = F.zip_with("quotas", "left", lambda q, x: q - x)
        halves = F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")),
        )
        nodes = nodes.select(F.inline(halves))
    return nodes.select(F.col("node").cast("int").alias("shard"), F.posexplode("quotas").alias("at", "quota")).select(
        "shard", (F.col("at") + 1).alias("place"), "quota"
    )


def partial_documents(rows: DataFrame) -> DataFrame:
    """Choose documents of each source's last block until its ``missing`` words are nearly made up.

    Rows are (place, key, size, missing).  Three passes each take documents
    while they fit: the first in random order, the others from what is left
    over, largest first, so that the remainder falls below most documents.
    """
    rows = rows.groupBy("place", "key", "missing").agg(F.sum("size").alias("size")).withColumn("taken", F.lit(False))
    orders = [[uniform("key"), F.col("key")], [F.desc("size"), F.col("key")], [F.desc("size"), F.col("key")]]
    for order in orders:
        of_source = Window.partitionBy("place")
        left = F.col("missing") - F.coalesce(F.sum(F.when(F.col("taken"), F.col("size"))).over(of_source), F.lit(0))
        rows = rows.withColumn("left", left)
        fits = ~F.col("taken") & (F.col("size") <= F.col("left"))
        running = F.sum("size").over(Window.partitionBy("place", "fits").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumn("fits", fits).withColumn("running", running)
        rows = rows.withColumn("taken", F.col("taken") | (F.col("fits") & (F.col("running") <= F.col("left"))))
    return rows.where("taken").select("place", "key")


def mixed(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` with its part in the mix.

    Adds size (words; null text 0), source_size, target (words its source
    should give), taken (words the mix takes from the row, repeats counted)
    and shards (the output shard of each copy; empty if not drawn).  Input
    columns with those names are replaced.  Rows equal in doc_id and text are
    taken or left together.  A source without words has the target 0 and its
    rows are not drawn.
    """
    added = ["size", "source_size", "target", "taken", "shards"]
    key = F.xxhash64("doc_id", "text")
    docs = docs.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"))
    rows = stored(docs.select("source", key.alias("key"), "size"), "mix-sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    block_words = F.greatest(F.lit(BLOCK_WORDS), F.sum("source_size").over(Window.partitionBy()) / BLOCKS)
    sources = sources.withColumn("blocks", F.ceil(F.greatest(F.lit(1), F.col("source_size") / block_words)).cast("bigint"))
    sources = sources.withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("bigint"))
    sources = stored(sources.withColumn("rest", F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("bigint")), "mix-sources")

    block = F.pmod(F.xxhash64(F.lit(SEED), F.col("key")), F.col("blocks")).alias("block")
    placed = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).select("place", "key", "size", block)
    permuted = Window.partitionBy("place").orderBy(uniform("place", "block"), "block").rowsBetween(Window.unboundedPreceding, 0)
    words = placed.groupBy("place", "block").agg(F.sum("size").alias("words")).join(sources.select("place", "rounds", "rest"), "place")
    words = words.withColumn("missing", F.col("rest") - F.sum("words").over(permuted) + F.col("words"))
    words = stored(words.withColumn("whole", F.col("rounds") + (F.col("missing") >= F.col("words")).cast("bigint")), "mix-blocks")
    last = words.where("missing > 0 and missing < words").select("place", "block", "missing")
    chosen = stored(partial_documents(placed.join(last, ["place", "block"])), "mix-partial")

    partly = (F.col("missing") > 0) & (F.col("missing") < F.col("words"))
    copies = words.select(
        "place", "block", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("whole") + 1)).alias("copy"), "whole", partly.alias("partly")
    ).where("copy <= whole or partly")
    dealt = Window.partitionBy("place").orderBy(uniform("place", "block", "copy"), "block", "copy")
    copies = copies.withColumn("turn", F.row_number().over(dealt).cast("bigint"))
    by_source = sources.join(copies.groupBy("place").count(), "place", "left")
    quotas = shard_quotas(by_source.select("place", F.coalesce("count", F.lit(0)).cast("bigint").alias("draws")), shards)
    until = F.sum("quota").over(Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    turns = quotas.withColumn("until", until).where("quota > 0")
    turns = turns.select("place", "shard", F.explode(F.sequence(F.col("until") - F.col("quota") + 1, F.col("until"))).alias("turn"))
    draws = copies.join(turns, ["place", "turn"]).groupBy("place", "block").agg(
        F.array_sort(F.collect_list(F.when(F.col("copy") <= F.col("whole"), F.col("shard")))).alias("always"),
        F.array_sort(F.collect_list(F.when(F.col("copy") > F.col("whole"), F.col("shard")))).alias("if_chosen"),
    )
    draws = stored(draws, "mix-draws")

    docs = docs.withColumn("__key", key)
    whole = docs.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    whole = whole.withColumn("__block", F.pmod(F.xxhash64(F.lit(SEED), F.col("__key")), F.col("blocks")))
    marked = chosen.select(F.col("place").alias("__place"), F.col("key").alias("__chosen"))
    draws = draws.toDF("__at", "__in", "__always", "__if_chosen")
    whole = whole.join(draws, (F.col("place") == F.col("__at")) & (F.col("__block") == F.col("__in")), "left")
    whole = whole.join(marked, (F.col("place") == F.col("__place")) & (F.col("__key") == F.col("__chosen")), "left")
    none = F.array().cast("array<int>")
    drawn = F.concat(F.coalesce("__always", none), F.when(F.col("__chosen").isNotNull(), F.coalesce("__if_chosen", none)).otherwise(none))
    columns = [c for c in docs.columns if c not in ("__key", "size")]
    return whole.withColumn("shards", drawn).select(
        *[F.col(f"`{c}`") for c in columns], "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )


def materialised(mix: DataFrame) -> DataFrame:
    """The mix itself: one row per copy, gathered by shard and shuffled inside it.

    Returns the columns of the documents and ``shard``.
    """
    copies = mix.select("*", F.posexplode("shards").alias("__copy", "shard"))
    order = uniform("doc_id", "text", "__copy")
    copies = copies.drop("size", "source_size", "target", "taken", "shards")
    return copies.repartition("shard").sortWithinPartitions("shard", order).drop("__copy")
