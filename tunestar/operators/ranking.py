"""Top-k reports over the star schema.

Global top-k uses ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition; per-group top-k filters on
``row_number``, which Spark pre-limits on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(top: DataFrame, order) -> DataFrame:
    # ``top`` holds at most k rows, so an unpartitioned window is trivial.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with the most fact rows, with their smallest title."""
    order = [F.col("plays").desc(), F.col("song_id").asc()]
    top = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays")).orderBy(*order).limit(k)
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    return _ranked(top, order).join(titles, "song_id", "left").select("rank", "song_id", "title", "plays")


def top_artists(fact: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with the most fact rows, with their listeners."""
    order = [F.col("plays").desc(), F.col("artist_id").asc()]
    top = (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
        .orderBy(*order)
        .limit(k)
    )
    names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    return _ranked(top, order).join(names, "artist_id", "left").select("rank", "artist_id", "name", "plays", "listeners")


def top_songs_per_level(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per level (NULL its own group), the k songs with the most fact rows."""
    counts = fact.groupBy("level", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("level").orderBy(F.col("plays").desc(), F.col("song_id").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("level", "rank", "song_id", "plays")
