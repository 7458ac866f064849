"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunestar.session import new_workspace


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and it
    tells Spark the table's real size: a join broadcasts it only if it is
    below the session's threshold.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
