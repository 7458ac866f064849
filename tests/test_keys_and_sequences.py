"""Surrogate keys, skew-safe previous values and exact percentiles."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tunestar.functions.keys import surrogate_key

ROWS = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 3 * 3_600_000), st.sampled_from(["free", "paid", None])),
    min_size=1, max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(rows=ROWS, parts=st.integers(1, 5), ranges=st.integers(1, 9))
def test_keys_follow_sorted_order_whatever_the_partitioning(spark, rows, parts, ranges):
    df = spark.createDataFrame(rows, "u int, ms long, level string").withColumn(
        "t", F.timestamp_add("MILLISECOND", F.col("ms"), F.expr("TIMESTAMP_NTZ'2025-01-01 00:00:00'"))
    )
    cols = ["u", "ms", "level", "t"]
    a = surrogate_key(df.repartition(parts), "k", cols, start=5, distinct=True, ranges=ranges)
    b = surrogate_key(df.repartition(1), "k", cols, start=5, distinct=True, ranges=1)
    ka = sorted((r.k, r.u, r.ms, r.level) for r in a.collect())
    kb = sorted((r.k, r.u, r.ms, r.level) for r in b.collect())
    # NULL levels sort first, as in the key order
    want = sorted(set(rows), key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))
    assert ka == [(5 + i, *r) for i, r in enumerate(want)]
    assert ka == kb


def test_keys_split_a_hot_instant_across_ranges(spark):
    # a third of the rows share one instant; exact copies collapse first
    rows = [(i, 0, "free") for i in range(3000)] + [(i, i, "paid") for i in range(6000)] + [(1, 0, "free")] * 500
    df = spark.createDataFrame(rows, "u int, ms long, level string")
    keyed = surrogate_key(df, "k", ["ms", "u", "level"], distinct=True, ranges=8)
    per_range = keyed.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_range) < 3000
    got = sorted((r.k, r.ms, r.u, r.level) for r in keyed.collect())
    want = sorted(set((ms, u, lvl) for u, ms, lvl in rows))
    assert got == [(i, *r) for i, r in enumerate(want)]
