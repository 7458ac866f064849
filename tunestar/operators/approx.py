"""Sketch-based estimates with stated error.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so a 5% bound is five standard deviations and
small counts are exact in practice (linear counting).  Quantiles use
``percentile_approx`` whose rank error is at most n / accuracy.  Heavy
hitters are found with an exact grouped count: partial aggregation bounds
the shuffle by the number of distinct songs per partition, and exact counts
are within any stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions import dates
from tunestar.functions.text import is_listener, is_play

RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_daily_listeners(events: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per UTC day with a timed row: estimated distinct listeners.

    Repeated rows do not change a distinct count, so no de-duplication runs.
    """
    rows = events.where(F.col("ts").isNotNull()).select(
        dates.utc_date("ts").alias("day"), F.when(is_listener("userId"), F.col("userId")).alias("uid")
    )
    return rows.groupBy("day").agg(F.approx_count_distinct("uid", rsd).cast("double").alias("listeners_estimate"))


def approx_listeners_per_artist(events: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per artist with a play: estimated distinct listeners."""
    rows = events.where(is_play() & F.col("artist").isNotNull() & is_listener("userId")).select(
        F.rtrim("artist").alias("artist"), "userId"
    )
    return rows.groupBy("artist").agg(F.approx_count_distinct("userId", rsd).cast("double").alias("listeners_estimate"))


def approx_play_length_quantiles(events: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of reported play length."""
    lengths = events.where(is_play() & F.col("length").isNotNull()).select("length")
    est = lengths.agg(F.percentile_approx("length", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("length_seconds"))
    return est.select(F.explode(pairs).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.length_seconds").cast("double").alias("length_seconds")
    )


def approx_top_songs(events: DataFrame, share: float = 0.001) -> DataFrame:
    """(song, artist) pairs holding at least ``share`` of all plays."""
    plays = events.where(is_play() & F.col("song").isNotNull()).select(
        F.rtrim("song").alias("song"), F.rtrim("artist").alias("artist")
    )
    total = plays.select(F.count(F.lit(1))).scalar()
    counts = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "song", "artist", F.col("n").cast("double").alias("plays_estimate")
    )
