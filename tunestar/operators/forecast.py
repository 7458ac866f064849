"""Forecast of the plays of each hour of a week from the weeks before it.

Listening repeats by the week, so an hour is forecast from the same hour of
earlier weeks, later ones counting more.  One hour of the week has few plays,
so it is steadied by its neighbours and by the same hour of all days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions import dates
from tunestar.functions.text import is_play

HOUR_MS = 3_600_000
WEEK = 168
HALF_LIFE = 3.0  # weeks after which an hour counts half
OWN_SHARE = 0.7  # weight of the hour of the week against the hour of the day


def hourly_plays(events: DataFrame) -> DataFrame:
    """(at, plays): distinct plays by whole hours since 1970."""
    plays = events.where(is_play() & F.col("ts").isNotNull()).distinct()
    return plays.groupBy(F.floor(F.col("ts") / HOUR_MS).alias("at")).agg(F.count(F.lit(1)).alias("plays"))


def forecast_hourly_plays(events: DataFrame, start: str = "2025-11-24 00:00:00", weeks: int = 12) -> DataFrame:
    """(hour, plays, forecast) for the 168 hours from ``start``, learned from the ``weeks`` before it.

    Hours without plays count as 0.  A log that begins later than ``weeks`` ago
    is learned from its first full week on; with none before ``start`` the forecast is 0.
    """
    first = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp()) * 1000 // HOUR_MS
    counts = hourly_plays(events.where(F.col("ts").between((first - weeks * WEEK) * HOUR_MS, (first + WEEK) * HOUR_MS - 1)))
    # From here on there is one row an hour: some thousand, whatever the log's size.
    hours = events.sparkSession.range(first - weeks * WEEK, first + WEEK).withColumnRenamed("id", "at")
    filled = hours.join(counts, "at", "left").select("at", F.coalesce("plays", F.lit(0)).alias("plays"), F.floor((first - 1 - F.col("at")) / WEEK).alias("ago")).checkpoint()
    since = filled.where("ago >= 0 AND plays > 0").agg(F.max("ago")).first()[0] or 0
    place = F.pmod(F.col("at") - first, F.lit(WEEK))
    known = filled.where(F.col("ago").between(0, since)).withColumn("weight", F.pow(F.lit(0.5), F.col("ago") / HALF_LIFE))
    # An hour tells half as much of its neighbours as of itself.
    near = known.select(F.explode(F.array(*[F.struct(F.pmod(place + k, F.lit(WEEK)).alias("place"), (F.col("weight") / (1 + abs(k))).alias("weight")) for k in (-1, 0, 1)])).alias("n"), "plays")
    mean = F.sum(F.col("plays") * F.col("weight")) / F.sum("weight")
    of_week = near.select("n.*", "plays").groupBy("place").agg(mean.alias("own"))
    of_day = known.groupBy(F.pmod(place, F.lit(24)).alias("hour_of_day")).agg(mean.alias("daily"))
    coming = filled.where("ago < 0").select("at", "plays", place.alias("place"), F.pmod(place, F.lit(24)).alias("hour_of_day"))
    expected = OWN_SHARE * F.coalesce("own", F.lit(0.0)) + (1 - OWN_SHARE) * F.coalesce("daily", F.lit(0.0))
    return coming.join(of_week, "place", "left").join(of_day, "hour_of_day", "left").select(
        dates.epoch_ms_to_timestamp(F.col("at") * HOUR_MS).alias("hour"), "plays", expected.alias("forecast")
    )
