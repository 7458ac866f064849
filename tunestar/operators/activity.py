"""Activity reports over the raw event log.

All reports read ``listen_events`` as delivered.  A *play* is a row whose
page, trailing blanks removed, is exactly ``NextSong``; a *listener* is a
non-NULL, non-empty user id compared exactly.  Where a report counts
"distinct rows", exact repeats (equal in every column) count once; the
filter runs before the de-duplication so the shuffle carries only the rows
the report needs.  Grouped counts use partial aggregation, so a hot listener
or day is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import dates
from tunestar.functions.conform import cut_fraction
from tunestar.functions.text import delivery_day, is_listener, is_play, platform

U = "userId"


def _listener_id():
    return F.when(is_listener(U), F.col(U))


def timed_rows(events: DataFrame) -> DataFrame:
    """Distinct rows that carry a time."""
    return events.where(F.col("ts").isNotNull()).distinct()


def timed_plays(events: DataFrame) -> DataFrame:
    """Distinct play rows that carry a time."""
    return events.where(F.col("ts").isNotNull() & is_play()).distinct()


def listener_plays(events: DataFrame) -> DataFrame:
    """Distinct timed plays of known listeners."""
    return events.where(F.col("ts").isNotNull() & is_play() & is_listener(U)).distinct()


def daily_active_listeners(events: DataFrame) -> DataFrame:
    """Per UTC day: listeners with any row, listeners with a play, and plays."""
    rows = timed_rows(events).select(
        dates.utc_date("ts").alias("day"), _listener_id().alias("uid"), is_play().alias("play")
    )
    return rows.groupBy("day").agg(
        F.countDistinct("uid").alias("active_listeners"),
        F.countDistinct(F.when(F.col("play"), F.col("uid"))).alias("playing_listeners"),
        F.count(F.when(F.col("play"), 1)).alias("plays"),
    )


def monthly_active_listeners(events: DataFrame) -> DataFrame:
    """Per calendar month: distinct playing listeners and their plays."""
    rows = listener_plays(events).select(dates.month_start(dates.utc_date("ts")).alias("month"), "userId")
    return rows.groupBy("month").agg(F.countDistinct("userId").alias("listeners"), F.count(F.lit(1)).alias("plays"))


def plays_per_hour(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners by UTC hour of day."""
    rows = timed_plays(events).select(
        F.hour(dates.epoch_ms_to_timestamp("ts")).cast("int").alias("hour"), _listener_id().alias("uid")
    )
    return rows.groupBy("hour").agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("uid").alias("listeners"))


def plays_per_weekday(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners by weekday, Sunday = 0."""
    rows = timed_plays(events).select(
        (F.dayofweek(dates.epoch_ms_to_timestamp("ts")) - 1).cast("int").alias("weekday"), _listener_id().alias("uid")
    )
    return rows.groupBy("weekday").agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("uid").alias("listeners"))


def page_activity(events: DataFrame) -> DataFrame:
    """Actions, listeners, sessions and share of all rows per page as stored."""
    total = events.select(F.count(F.lit(1))).scalar()
    grouped = events.groupBy("page").agg(
        F.count(F.lit(1)).alias("actions"),
        F.countDistinct(_listener_id()).alias("listeners"),
        F.countDistinct(_listener_id(), F.col("sessionId")).alias("sessions"),
    )
    return grouped.select("page", "actions", "listeners", "sessions", (F.col("actions") / total).alias("share"))


def error_rate_per_day(events: DataFrame) -> DataFrame:
    """Per UTC day: requests, not-found responses, their share and listeners hit."""
    rows = timed_rows(events).select(
        dates.utc_date("ts").alias("day"), (F.col("status") == 404).alias("err"), _listener_id().alias("uid")
    )
    grouped = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("err"), 1)).alias("errors"),
        F.countDistinct(F.when(F.col("err"), F.col("uid"))).alias("error_listeners"),
    )
    return grouped.select(
        "day", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate"), "error_listeners"
    )


def hourly_error_spikes(events: DataFrame, factor: float = 3.0, min_errors: int = 3) -> DataFrame:
    """Per UTC hour: not-found share against the trailing 24 hours' share.

    ``is_spike`` marks hours with at least ``min_errors`` not-found responses
    whose share exceeds ``factor`` times the share over the 24 hours before
    (hours without rows count as empty).  The trailing sums run over the
    hourly counts, one row per hour with traffic, so that window's size
    follows the time span covered, not the number of rows.
    """
    hours = (
        timed_rows(events)
        .select(F.floor(F.col("ts") / F.lit(3_600_000)).alias("h"), (F.col("status") == 404).alias("err"))
        .groupBy("h")
        .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("err"), 1)).alias("errors"))
    )
    trailing = Window.orderBy("h").rangeBetween(-24, -1)
    with_trailing = hours.select(
        "h", "requests", "errors",
        F.coalesce(F.sum("requests").over(trailing), F.lit(0)).alias("trailing_requests"),
        F.coalesce(F.sum("errors").over(trailing), F.lit(0)).alias("trailing_errors"),
    )
    rate = F.col("errors") / F.col("requests")
    trailing_rate = F.when(F.col("trailing_requests") > 0, F.col("trailing_errors") / F.col("trailing_requests"))
    spike = (F.col("errors") >= min_errors) & (rate > F.lit(factor) * F.coalesce(trailing_rate, F.lit(0.0)))
    return with_trailing.select(
        dates.epoch_ms_to_timestamp(F.col("h") * F.lit(3_600_000)).alias("hour"),
        "requests",
        "errors",
        rate.alias("error_rate"),
        F.col("trailing_requests").cast("bigint").alias("trailing_requests"),
        F.col("trailing_errors").cast("bigint").alias("trailing_errors"),
        trailing_rate.alias("trailing_error_rate"),
        spike.alias("is_spike"),
    )


def level_share_of_plays(events: DataFrame) -> DataFrame:
    """Per UTC day: free, paid and other plays and the paid share."""
    rows = timed_plays(events).select(dates.utc_date("ts").alias("day"), "level")
    grouped = rows.groupBy("day").agg(
        F.count(F.when(F.col("level") == "free", 1)).alias("free_plays"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"),
        F.count(F.when(~F.coalesce(F.col("level").isin("free", "paid"), F.lit(False)), 1)).alias("other_plays"),
    )
    known = F.col("free_plays") + F.col("paid_plays")
    return grouped.select(
        "day", "free_plays", "paid_plays", "other_plays",
        F.when(known > 0, F.col("paid_plays") / known).alias("paid_share"),
    )


def client_platform_breakdown(events: DataFrame) -> DataFrame:
    """Plays and listeners per client platform read from the user agent."""
    rows = timed_plays(events).select(platform("userAgent").alias("platform"), _listener_id().alias("uid"))
    return rows.groupBy("platform").agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("uid").alias("listeners"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows per delivery day by days between the event and its delivery."""
    rows = events.where(F.col("ts").isNotNull()).select(
        delivery_day("source_file").alias("delivery_day"), dates.utc_date("ts").alias("event_day")
    )
    return (
        rows.select("delivery_day", F.datediff("delivery_day", "event_day").cast("int").alias("lag_days"))
        .groupBy("delivery_day", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def new_listeners_per_week(events: DataFrame) -> DataFrame:
    """Listeners by the ISO week (Monday) of their earliest registration."""
    firsts = (
        events.where(is_listener(U) & F.col("registration").isNotNull())
        .groupBy("userId")
        .agg(F.min(cut_fraction(F.col("registration"))).alias("reg"))
    )
    weeks = firsts.select(dates.iso_week_start(dates.utc_date(F.col("reg").cast("bigint"))).alias("week_start"), "userId")
    return weeks.groupBy("week_start").agg(F.countDistinct("userId").alias("listeners"))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows and exact repeats.

    Counting each distinct row once per file is a two-level aggregation:
    first by every column, then by file.
    """
    copies = events.groupBy(*[F.col(f"`{c}`") for c in events.columns]).agg(F.count(F.lit(1)).alias("copies"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_file.select(
        "source_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    )
