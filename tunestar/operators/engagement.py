"""Engagement reports: conversion through sessions, catalog use, advert load.

All three are plain grouped aggregations (conditional min/max and counts),
so they combine map-side and need no per-listener ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions import dates
from tunestar.functions.text import is_listener, is_play


def listener_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, those reaching a play after
    Home, and those reaching Upgrade after a play.

    Rows: distinct timed rows of known listeners; a session is (listener,
    session number).
    """
    rows = events.where(is_listener("userId") & F.col("ts").isNotNull()).distinct()
    page = F.rtrim("page")
    per_session = rows.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("t0"),
        F.min(F.when(page == "Home", F.col("ts"))).alias("first_home"),
        F.min(F.when(is_play(), F.col("ts"))).alias("first_play"),
        F.max(F.when(is_play(), F.col("ts"))).alias("last_play"),
        F.max(F.when(page == "Upgrade", F.col("ts"))).alias("last_upgrade"),
    )
    flags = per_session.select(
        dates.utc_date("t0").alias("day"),
        (F.col("last_play") > F.col("first_home")).alias("home_to_play"),
        (F.col("last_upgrade") > F.col("first_play")).alias("play_to_upgrade"),
    )
    return flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("home_to_play"), 1)).alias("home_then_play"),
        F.count(F.when(F.col("play_to_upgrade"), 1)).alias("play_then_upgrade"),
    )


def catalog_coverage(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Per catalog artist: catalog songs, songs with a fact row, fact rows, share played."""
    catalog = songs.groupBy("artist_id").agg(F.countDistinct("song_id").alias("catalog_songs"))
    song_artist = songs.select("song_id", F.col("artist_id").alias("catalog_artist")).distinct()
    played = (
        fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
        .join(song_artist, "song_id")
        .groupBy(F.col("catalog_artist").alias("artist_id"))
        .agg(F.count(F.lit(1)).alias("played_songs"), F.sum("n").alias("plays"))
    )
    return catalog.join(played, "artist_id", "left").select(
        "artist_id",
        "catalog_songs",
        F.coalesce("played_songs", F.lit(0)).cast("bigint").alias("played_songs"),
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        (F.coalesce("played_songs", F.lit(0)) / F.col("catalog_songs")).alias("coverage"),
    )


def ad_load_per_listener(events: DataFrame) -> DataFrame:
    """Per listener and ISO week of free listening: ad breaks, hours played, ads per hour."""
    free = events.where(is_listener("userId") & F.col("ts").isNotNull() & (F.col("level") == "free")).distinct()
    grouped = free.groupBy(
        F.col("userId").alias("user_id"), dates.iso_week_start(dates.utc_date("ts")).alias("week_start")
    ).agg(
        F.count(F.when(F.rtrim("page") == "Ad Break", 1)).alias("ad_breaks"),
        (F.coalesce(F.sum(F.when(is_play(), F.col("length"))), F.lit(0.0)) / F.lit(3600.0)).alias("hours_played"),
    )
    return grouped.select(
        "user_id", "week_start", "ad_breaks", "hours_played",
        F.when(F.col("hours_played") > 0, F.col("ad_breaks") / F.col("hours_played")).alias("ads_per_hour"),
    )
