"""Gapless, repeatable surrogate keys without a single-task window.

A global ``row_number()`` would move every row into one task, and
``monotonically_increasing_id()`` alone is neither gapless nor tied to the
rows' order.  Instead rows are range-placed on the whole ordering key, each
range is sorted, and a row's key is the number of rows in earlier ranges
plus its position in its own range.  Range bounds come from a sample of the
ordering key; since the ordering columns make every row unique, even a burst
of rows at one instant or for one listener is split across ranges, so no
task receives more than its share.  The per-range counts form a table with
one row per range, so the running offsets over it are cheap and safe to
broadcast.

Keys follow the order of ``order_by`` exactly (NULLs first), so they are a
pure function of the rows: recomputing any task gives the same keys.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "__key_part"
POS = "__key_pos"
OFFSET = "__key_offset"
LABEL = "__key_label"


def surrogate_key(
    df: DataFrame,
    name: str,
    order_by: list[str],
    start: Column | int = 0,
    distinct: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Add column ``name`` holding ``start`` .. ``start+n-1`` in ``order_by`` order.

    ``order_by`` must make rows unique (after a DISTINCT, all columns do).
    With ``distinct`` exact repeats are removed first, combining them in
    each task before the shuffle, so many copies of one row cost no more
    than one.  ``ranges`` is the number of key ranges (default: the
    session's shuffle partitions).
    """
    return number_in_place(in_ranges(df.distinct() if distinct else df, order_by, ranges), name, start)


def in_ranges(df: DataFrame, order_by: list[str], ranges: int | None = None) -> DataFrame:
    """Rows range-placed and sorted by ``order_by``, NULLs first."""
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(f"`{c}`").asc_nulls_first() for c in order_by]
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def number_in_place(placed: DataFrame, name: str, start: Column | int = 0, each: tuple[str, str] | None = None) -> DataFrame:
    """Add column ``name`` holding ``start`` .. ``start+n-1`` in the order in which the rows lie.

    With ``each`` = (list column, element column) every element of the list
    becomes a row with a number of its own, after the rows are placed.
    """
    start_col = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    # The rows are kept on the executors' disks, compressed: the counts and the
    # keys below both read them, so they agree however ranges were sampled.
    # Spark would take kept rows for those of any equal query, also after its
    # input has changed; a label of their own prevents that.
    kept = placed.withColumn(LABEL, F.lit(uuid.uuid4().hex)).persist(StorageLevel.DISK_ONLY)
    size = F.size(each[0]) if each else F.lit(1)
    counts = kept.select(F.spark_partition_id().alias(PART), size.alias("__n")).groupBy(PART).agg(F.sum("__n").alias("__n"))
    running = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(PART, (F.sum("__n").over(running) - F.col("__n")).alias(OFFSET))
    rows = kept.drop(LABEL)
    if each:
        rows = rows.withColumn(each[1], F.explode(each[0])).drop(each[0])
    # Within a range, the row's position is the low 33 bits of
    # monotonically_increasing_id (the high bits hold the partition number).
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    keyed = rows.select("*", part.alias(PART), position.alias(POS)).join(F.broadcast(offsets), PART, "inner")
    key = (start_col + F.col(OFFSET) + F.col(POS)).cast("bigint")
    return keyed.select(key.alias(name), *[F.col(f"`{c}`") for c in rows.columns])
