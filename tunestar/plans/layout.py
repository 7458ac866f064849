"""Storage layouts: how each table's rows are spread over files and ordered.

A layout never changes a table's rows, only which file holds which rows and
in what order, so that scans skip files through parquet min/max statistics
and star joins find dimension rows already placed by key.

* even: round-robin over n files of equal size.
* by key: hash placement into n buckets (Spark's bucket hash), each bucket
  ordered by the table's sort key; joins on the key then skip their shuffle.
* auto: let adaptive execution size the output from the data.
* sorted: range placement on a compound key, sorted within each file, so
  every file covers a narrow key range.
* interleaved: a Z-order value over several columns, so a filter on any one
  of them skips most files.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this module's task functions by value, so executors need numpy and
# pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZBITS = 6  # bits per column: 64 order-preserving bins per column


def layout_even(df: DataFrame, n: int) -> DataFrame:
    return df.repartition(n)


def layout_by_key(df: DataFrame, key: str, n: int, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Rows placed by ``key`` into n partitions matching n buckets, sorted within."""
    placed = df.repartition(n, F.col(key))
    return placed.sortWithinPartitions(*sort_by) if sort_by else placed


def layout_auto(df: DataFrame) -> DataFrame:
    return df.hint("rebalance")


def layout_sorted(df: DataFrame, columns: tuple[str, ...], n: int) -> DataFrame:
    """Range placement on the compound key, sorted within each file."""
    return df.repartitionByRange(n, *columns).sortWithinPartitions(*columns)


def order_key(c: Column, dtype: str) -> Column:
    """An order-preserving 56-bit number for a value (NULLs lowest).

    Text uses its first seven UTF-8 bytes, big-endian, so byte order is kept
    up to ties among values sharing those bytes.
    """
    if dtype in ("string",):
        head = F.substring(F.encode(c, "UTF-8"), 1, 7)
        num = F.conv(F.rpad(F.hex(head), 14, "0"), 16, 10).cast("bigint")
    else:
        num = c.cast("double")
    return F.coalesce(num.cast("double"), F.lit(float("-inf")))


def interleaved(keys: list[str], edges: list[list[float]], bits: int = ZBITS) -> Column:
    """Z-order value: bit b of column j's bin lands at position b * len(keys) + j.

    A column's bin is how many of its sorted ``edges`` lie below the value.
    """

    @F.pandas_udf("long")
    def z(*values: pd.Series) -> pd.Series:
        found = np.zeros(len(values[0]), np.int64)
        for j, (value, bounds) in enumerate(zip(values, edges)):
            bins = np.searchsorted(bounds, value.to_numpy())
            for b in range(bits):
                found |= (bins >> b & 1) << (b * len(edges) + j)
        return pd.Series(found)

    return z(*keys)


# Files of an interleaved table: with five columns, two of the six bits that
# tell 64 files apart halve one column again.
SKIP_FILES = 64


def layout_interleaved(df: DataFrame, columns: tuple[str, ...], n: int, bits: int = ZBITS) -> DataFrame:
    """Rows ordered by an equal-weight Z-order over ``columns``.

    Each column is first mapped to one of 2**bits order-preserving bins whose
    bounds are approximate quantiles from one aggregate pass (a fixed number
    of values per column), so skewed columns still use every bin.
    """
    types = dict(df.dtypes)
    keyed = df.select("*", *[order_key(F.col(c), types[c]).alias(f"__k{i}") for i, c in enumerate(columns)])
    steps = [i / 2**bits for i in range(1, 2**bits)]
    # One aggregate pass; the bounds are a fixed-size result (2**bits - 1
    # numbers per column), like the sample bounds of a range partitioner.
    bounds = keyed.agg(*[F.percentile_approx(f"__k{i}", steps, 1000).alias(f"b{i}") for i in range(len(columns))]).first()
    edges = [[float(v) for v in bounds[f"b{i}"] or []] for i in range(len(columns))]
    z = interleaved([f"__k{i}" for i in range(len(columns))], edges, bits)
    ordered = keyed.withColumn("__z", z).repartitionByRange(n, "__z").sortWithinPartitions("__z")
    return ordered.select(*[F.col(f"`{c}`") for c in df.columns])
