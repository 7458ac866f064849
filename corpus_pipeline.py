"""Preparation of a training corpus, from raw documents to a mixed set.

``STAGES`` lists the steps in order.  Each takes the session, the documents its
predecessor kept and the folder of input tables, and returns documents; the
last one also names each row's output shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.llm import decontaminate, mixing, neardup, quality, sanitise
from tunestar.llm.queries import table
from tunestar.llm.tables import stored


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents graded as junk or toxic."""
    return quality.select(docs, quality.fit(docs, table(spark, sf_dir, "labels"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return neardup.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a test item."""
    return decontaminate.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return sanitise.sanitised(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources to their target weights and deal them to shuffled shards."""
    return mixing.materialised(mixing.mixed(docs))


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data removal", remove_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stage's result written before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
