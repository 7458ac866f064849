"""Session helpers: the shared scratch folder and engine settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor, so jobs write their
    intermediate tables and warehouses below it.  A session that names none
    (a local test session) gets a fresh folder of its own, set once.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = tempfile.mkdtemp(prefix="tunestar-checkpoint-")
        spark.conf.set(CHECKPOINT_KEY, current)
        spark.sparkContext.setCheckpointDir(current)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def tune(spark: SparkSession) -> None:
    """Settings every job relies on: adaptive execution with skew splitting.

    Adaptive execution re-plans joins from measured sizes (a side is only
    broadcast once its real size is known to be small) and splits skewed
    shuffle partitions, which matters because one listener may hold a large
    share of the log.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
