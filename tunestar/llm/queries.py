"""Corpus jobs over a folder of tables, each with production parameters.

Every function takes the session and the folder holding ``<table>.parquet``
and returns the operator's full result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import decontaminate, extraction, lexical, lm, manifest, mixing, neardup, neighbours, quality, sanitise, urls, warc
from tunestar.llm import fingerprints as edit_prints
from tunestar.session import new_workspace


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The documents graded clean, with expected grade and tail probability."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels"))
    return quality.select(docs.select("doc_id", "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, as places in its text."""
    found = sanitise.private_spans(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = map(number, sanitise.KINDS)
    every = F.concat("base", "terms")
    return found.withColumn("__all", every).select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("__all").alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    mixed = mixing.mixed(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "shards")


URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the words in it."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return urls.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_odds")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    path = new_workspace(spark, "archives")
    warc.write(table(spark, folder, "pages"), path)
    records = warc.read(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(table(spark, folder, "pages").select("page_id", "url", "html"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by the attention model and by word frequencies."""
    return lm.scored(table(spark, folder, "documents"))


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest, and what the proof says of copies whose capitals were lost in every third text."""
    lost = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(lost, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    return manifest.manifest(table(spark, folder, "documents"), text)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, its likeness to an edited copy and the next document, and the document it copies."""
    found = edit_prints.fingerprints(table(spark, folder, "documents"))
    return found.join(edit_prints.copies(found), "doc_id", "left")


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by its words."""
    return lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
