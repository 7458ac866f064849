"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls.  Each reads the raw tables it
needs, applies the operators, and returns a DataFrame (nothing is collected
here).  Jobs that store tables write below the session's shared folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import conform as cf
from tunestar.functions.text import PLAY_PAGE
from tunestar.operators import accounts, activity, approx, listeners, quality, ranking, sessions, star
from tunestar.sources import tables
from tunestar import specs


# ---------------------------------------------------------------- inputs

def staging_events(spark: SparkSession, folder: str, fraction: str = cf.CUT) -> DataFrame:
    return cf.conform_staging_events(tables.listen_events(spark, folder), fraction)


def staging_songs(spark: SparkSession, folder: str, fraction: str = cf.CUT) -> DataFrame:
    return cf.conform_staging_songs(tables.song_records(spark, folder), fraction)


def _present(*names):
    cond = F.col(names[0]).isNotNull()
    for n in names[1:]:
        cond = cond & F.col(n).isNotNull()
    return cond


def _staged_where(spark, folder, condition, fraction=cf.CUT) -> DataFrame:
    """Staged log rows, pre-filtered on raw columns so the scan can skip data.

    Each condition is implied by the builder's own filter on the staged
    values (a NULL stays NULL, and a page equal to NextSong once trailing
    blanks are gone starts with NextSong), so results do not change.
    """
    return cf.conform_staging_events(tables.listen_events(spark, folder).where(condition), fraction)


def star_tables(spark: SparkSession, folder: str, fraction: str = cf.CUT, keys: bool = True) -> dict[str, DataFrame]:
    """The five star tables as one run's inserts produce them (not stored).

    Without ``keys`` the song plays are not numbered, which saves a shuffle
    and a write where no one reads ``songplay_id``.
    """
    plays = F.col("page").startswith(PLAY_PAGE)
    so = staging_songs(spark, folder, fraction)
    songs = star.build_songs(so)
    artists = star.build_artists(so)
    return {
        "users": star.build_users(_staged_where(spark, folder, _present("userId", "firstName", "lastName"), fraction)),
        "songs": songs,
        "artists": artists,
        "time": star.build_time(_staged_where(spark, folder, plays & _present("ts"), fraction)),
        "songplays": (star.build_songplays if keys else star.songplay_candidates)(
            _staged_where(spark, folder, plays & _present("ts", "song", "userId"), fraction), songs, artists
        ),
    }


# ---------------------------------------------------------------- staging

def conform_staging_events(spark, folder):
    """Log records coerced to the staging types; fails on a value that does not fit."""
    return staging_events(spark, folder)


def conform_staging_songs(spark, folder):
    """Catalog records coerced to the staging types; fails on a value that does not fit."""
    return staging_songs(spark, folder)


def validate_staging_values(spark, folder):
    """Per staged column, values that would be too wide, out of range or lose a fraction."""
    ev = quality.validate_values(tables.listen_events(spark, folder), specs.STAGING_EVENTS)
    so = quality.validate_values(tables.song_records(spark, folder), specs.STAGING_SONGS)
    return ev.unionByName(so)


# ---------------------------------------------------------------- star

def stored_rows(spark, name: str, rows: DataFrame, warehouse=None) -> DataFrame:
    """Append ``rows`` to a table of ``warehouse`` (default: a new one) and return what it holds."""
    wh = warehouse or _warehouse(spark)
    if name == "songplays":
        rows = rows.withColumn("songplay_id", F.col("songplay_id") + wh.next_key())
    wh.append(name, rows)
    return wh.table(name)


def build_users(spark, folder, warehouse=None):
    """Append the users of the log to the users table."""
    return stored_rows(spark, "users", star_tables(spark, folder, keys=False)["users"], warehouse)


def build_songs(spark, folder, warehouse=None):
    """Append the catalog's songs to the songs table."""
    return stored_rows(spark, "songs", star.build_songs(staging_songs(spark, folder)), warehouse)


def build_artists(spark, folder, warehouse=None):
    """Append the catalog's artists to the artists table."""
    return stored_rows(spark, "artists", star.build_artists(staging_songs(spark, folder)), warehouse)


def build_time(spark, folder, warehouse=None):
    """Append every play's instant to the time table."""
    return stored_rows(spark, "time", star_tables(spark, folder, keys=False)["time"], warehouse)


def build_songplays(spark, folder, warehouse=None):
    """Append the song plays to the fact table; keys go on above the highest stored one."""
    return stored_rows(spark, "songplays", star_tables(spark, folder)["songplays"], warehouse)


def build_songplays_rounded(spark, folder):
    """The fact built with lengths and durations rounded half away from zero."""
    return star_tables(spark, folder, cf.ROUND)["songplays"]


def star_join(spark, folder, warehouse=None):
    """Every fact with its dimension rows, from the stored star of ``warehouse`` or, without one, from the log."""
    t = {s.name: warehouse.table(s.name) for s in specs.STAR} if warehouse else star_tables(spark, folder)
    return star.star_join(t["songplays"], t["users"], t["songs"], t["artists"], t["time"])


def filter_users_by_gender_level(spark, folder, gender: str = "F", level: str = "paid"):
    users = star_tables(spark, folder, keys=False)["users"]
    return users.where((F.col("gender") == gender) & (F.col("level") == level))


def filter_songs_by_year(spark, folder, first: int = 2000, last: int = 2009):
    songs = star_tables(spark, folder, keys=False)["songs"]
    return songs.where(F.col("year").between(first, last))


def headline_artist_location(artists: DataFrame, records: DataFrame):
    """Location of the artist with the most catalog songs (a scalar subquery)."""
    top = (
        records.groupBy("artist_id").agg(F.countDistinct("song_id").alias("n"))
        .orderBy(F.col("n").desc(), F.col("artist_id").asc()).limit(1)
    )
    return artists.join(top, "artist_id", "left_semi").select(F.min("location")).scalar()


def filter_artists_by_location(spark, folder, location: str | None = None):
    """Artists at one place; by default the place of the most-catalogued artist."""
    artists = star_tables(spark, folder, keys=False)["artists"]
    if location is None:
        target = headline_artist_location(artists, tables.song_records(spark, folder))
    else:
        target = F.lit(location)
    return artists.where(F.col("location") == target)


def filter_plays_by_time_range(spark, folder, start: str = "2025-10-01 00:00:00", end: str = "2025-10-08 00:00:00", warehouse=None):
    """Facts from ``start`` until before ``end``; those stored in ``warehouse`` lie in time order, so few files are read."""
    fact = warehouse.table("songplays") if warehouse else star_tables(spark, folder)["songplays"]
    _dt.datetime.fromisoformat(start), _dt.datetime.fromisoformat(end)
    lo = F.expr(f"TIMESTAMP_NTZ'{start}'")
    hi = F.expr(f"TIMESTAMP_NTZ'{end}'")
    return fact.where((F.col("start_time") >= lo) & (F.col("start_time") < hi))


def check_not_null(spark, folder):
    return quality.check_not_null(star_tables(spark, folder))


def check_unique(spark, folder):
    return quality.check_unique(star_tables(spark, folder))


def check_foreign_keys(spark, folder):
    return quality.check_foreign_keys(star_tables(spark, folder, keys=False))


def top_songs(spark, folder):
    t = star_tables(spark, folder, keys=False)
    return ranking.top_songs(t["songplays"], t["songs"])


def top_artists(spark, folder):
    t = star_tables(spark, folder, keys=False)
    return ranking.top_artists(t["songplays"], t["artists"])


def top_songs_per_level(spark, folder):
    return ranking.top_songs_per_level(star_tables(spark, folder, keys=False)["songplays"])


def ambiguous_artist_names(spark, folder):
    return quality.ambiguous_artist_names(staging_events(spark, folder), star.build_artists(staging_songs(spark, folder)))


def unmatched_plays(spark, folder):
    so = staging_songs(spark, folder)
    return quality.unmatched_plays(staging_events(spark, folder), star.build_songs(so), star.build_artists(so))


def match_rate_by_day(spark, folder):
    so = staging_songs(spark, folder)
    return quality.match_rate_by_day(staging_events(spark, folder), star.build_songs(so), star.build_artists(so))


def catalog_duplicates(spark, folder):
    return quality.catalog_duplicates(tables.song_records(spark, folder))


def artist_attribute_conflicts(spark, folder):
    return quality.artist_attribute_conflicts(tables.song_records(spark, folder))


# ---------------------------------------------------------------- log reports

def _events(spark, folder):
    return tables.listen_events(spark, folder)


def daily_active_listeners(spark, folder):
    return activity.daily_active_listeners(_events(spark, folder))


def monthly_active_listeners(spark, folder):
    return activity.monthly_active_listeners(_events(spark, folder))


def plays_per_hour(spark, folder):
    return activity.plays_per_hour(_events(spark, folder))


def plays_per_weekday(spark, folder):
    return activity.plays_per_weekday(_events(spark, folder))


def page_activity(spark, folder):
    return activity.page_activity(_events(spark, folder))


def error_rate_per_day(spark, folder):
    return activity.error_rate_per_day(_events(spark, folder))


def hourly_error_spikes(spark, folder):
    return activity.hourly_error_spikes(_events(spark, folder))


def level_share_of_plays(spark, folder):
    return activity.level_share_of_plays(_events(spark, folder))


def client_platform_breakdown(spark, folder):
    return activity.client_platform_breakdown(_events(spark, folder))


def late_arrivals(spark, folder):
    return activity.late_arrivals(_events(spark, folder))


def new_listeners_per_week(spark, folder):
    return activity.new_listeners_per_week(_events(spark, folder))


def duplicate_event_report(spark, folder):
    return activity.duplicate_event_report(_events(spark, folder))


def session_summary(spark, folder):
    return sessions.session_summary(_events(spark, folder)).drop("duration_seconds")


def session_length_percentiles(spark, folder):
    return sessions.session_length_percentiles(_events(spark, folder))


def session_gap_distribution(spark, folder):
    return sessions.session_gap_distribution(_events(spark, folder))


def repeat_listens(spark, folder):
    return sessions.repeat_listens(_events(spark, folder))


def skipped_plays(spark, folder):
    return sessions.skipped_plays(_events(spark, folder))


def song_transitions(spark, folder):
    return sessions.song_transitions(_events(spark, folder))


def listening_streaks(spark, folder):
    return sessions.listening_streaks(_events(spark, folder))


def listening_time_per_user(spark, folder):
    return sessions.listening_time_per_user(_events(spark, folder))


def churned_listeners(spark, folder):
    return listeners.churned_listeners(_events(spark, folder))


def upgrade_conversions(spark, folder):
    return listeners.upgrade_conversions(_events(spark, folder))


def downgrade_conversions(spark, folder):
    return listeners.downgrade_conversions(_events(spark, folder))


def listener_reactivation(spark, folder):
    return listeners.listener_reactivation(_events(spark, folder))


def listener_level_history(spark, folder):
    return listeners.listener_level_history(_events(spark, folder))


def weekly_retention_cohorts(spark, folder):
    return listeners.weekly_retention_cohorts(_events(spark, folder))


def listener_artist_diversity(spark, folder):
    return listeners.listener_artist_diversity(_events(spark, folder))


def top_artist_per_location(spark, folder):
    return listeners.top_artist_per_location(_events(spark, folder))


def rolling_7day_artist_plays(spark, folder):
    return listeners.rolling_7day_artist_plays(_events(spark, folder))


def approx_daily_listeners(spark, folder):
    return approx.approx_daily_listeners(_events(spark, folder))


def approx_listeners_per_artist(spark, folder):
    return approx.approx_listeners_per_artist(_events(spark, folder))


def approx_play_length_quantiles(spark, folder):
    return approx.approx_play_length_quantiles(_events(spark, folder))


def approx_top_songs(spark, folder):
    return approx.approx_top_songs(_events(spark, folder))


def shared_accounts(spark, folder):
    """Accounts that play music in several sessions at once."""
    return accounts.shared_accounts(_events(spark, folder))


def artist_follow_effect(spark, folder):
    """Plays of an artist in the weeks around a listener's first follow."""
    return accounts.artist_follow_effect(tables.artist_follows(spark, folder), _events(spark, folder))


def artist_payouts(spark, folder):
    """Every paying listener's monthly fee, split among the artists played."""
    return accounts.artist_payouts(star_tables(spark, folder, keys=False)["songplays"])


def credit_plays(spark, folder):
    """Every play with at most one catalog song, despite small differences in spelling and length."""
    return accounts.credit_plays(_events(spark, folder), tables.song_records(spark, folder))


# ---------------------------------------------------------------- warehouse writes

def _warehouse(spark, buckets: int | None = None) -> "Warehouse":
    from tunestar.plans.warehouse import Warehouse
    from tunestar.session import new_workspace, tune

    tune(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    return Warehouse.create(spark, new_workspace(spark, "warehouse"), buckets=n).reset()


def run_load(spark, folder):
    """The nightly job on a reset warehouse: stage, build the star, count six tables."""
    wh = _warehouse(spark)
    wh.load(tables.listen_events(spark, folder), tables.song_records(spark, folder))
    return wh.counts(specs.COUNTED)


def build_star(spark, folder):
    """Stage both inputs, then append users, songs, artists, time and songplays."""
    wh = _warehouse(spark)
    ev, so = tables.listen_events(spark, folder), tables.song_records(spark, folder)
    wh.load(ev, so, steps=("staging_events", "staging_songs"))
    wh.load(ev, so, steps=specs.STAR_WRITE_ORDER)
    return wh.counts(("songplays", "users", "songs", "artists", "time"))


def rerun_without_reset(spark, folder):
    """Two whole loads on one warehouse with nothing cleared between them."""
    wh = _warehouse(spark)
    ev, so = tables.listen_events(spark, folder), tables.song_records(spark, folder)
    wh.load(ev, so)
    wh.load(ev, so)
    return wh.counts(specs.CREATE_ORDER)


def resume_after_stop(spark, folder, stop_after: str = "artists"):
    """A load stopped after ``stop_after``, then restarted with the same run id."""
    import uuid

    wh = _warehouse(spark)
    ev, so = tables.listen_events(spark, folder), tables.song_records(spark, folder)
    run_id = uuid.uuid4().hex
    wh.resumable_load(run_id, ev, so, until=stop_after)
    wh.resumable_load(run_id, ev, so)
    return wh.counts(specs.CREATE_ORDER)


def load_delivery(spark, folder, delivered: str):
    """Load the JSON files below ``delivered`` into the filled warehouse; rows of each table before and after."""
    from tunestar.sources import json_lines

    wh = _warehouse(spark)
    wh.load(tables.listen_events(spark, folder), tables.song_records(spark, folder))
    return wh.load_delivery(json_lines.read_lines(spark, delivered), tables.log_jsonpaths(spark, folder))


def erase_closed_accounts(spark, folder):
    """Load the warehouse, then erase all listeners who closed their account; rows of each table before and after."""
    from tunestar.plans import erasure

    wh = _warehouse(spark)
    wh.load(tables.listen_events(spark, folder), tables.song_records(spark, folder))
    return erasure.erase_closed_accounts(wh)


def export_closed_accounts(spark, folder):
    """Load the warehouse, then write all that it holds of listeners who closed their account, as JSON files for each."""
    from tunestar.plans import export
    from tunestar.session import new_workspace

    wh = _warehouse(spark)
    wh.load(tables.listen_events(spark, folder), tables.song_records(spark, folder))
    return export.export_closed_accounts(wh, tables.artist_follows(spark, folder), new_workspace(spark, "export"))


def build_keyed_star(spark, folder):
    """Store a star whose declared keys hold and return every play with its dimensions' columns."""
    from tunestar.plans import keyed

    wh = _warehouse(spark)
    keyed.build(wh, tables.listen_events(spark, folder), tables.song_records(spark, folder))
    return keyed.joined(wh)


def refresh_daily_summary(spark, folder, batches: int = 10):
    """The catalog, then the log in batches of files; the stored daily summary follows each of them."""
    from tunestar.plans import summary

    wh = _warehouse(spark)
    ev = tables.listen_events(spark, folder)
    wh.load(ev, tables.song_records(spark, folder), steps=("staging_songs", "songs", "artists"))
    for group in _file_groups(ev, batches):
        wh.load_files(ev.where(F.col("source_file").isin(group)))
        summary.refresh(wh)
    return summary.current(wh)


def _file_groups(ev: DataFrame, batches: int) -> list[list[str]]:
    """Delivered files in name order, in at least ``batches`` groups if there are as many."""
    # File names are delivery metadata (one per delivered file), not rows.
    names = sorted(r[0] for r in ev.select("source_file").distinct().collect())
    size = max(1, len(names) // batches)
    return [names[i:i + size] for i in range(0, len(names), size)]


def incremental_file_load(spark, folder, batches: int = 4):
    """Log files loaded batch by batch in name order, one batch offered twice."""
    wh = _warehouse(spark)
    ev, so = tables.listen_events(spark, folder), tables.song_records(spark, folder)
    wh.load(ev, so, steps=("staging_songs", "songs", "artists"))
    groups = _file_groups(ev, batches)
    offered = groups[:2] + groups[1:2] + groups[2:]
    for group in offered:
        wh.load_files(ev.where(F.col("source_file").isin(group)))
    return wh.counts(("staging_events", "users", "time", "songplays"))


def write_staging_tables(spark, folder):
    """Both staging tables stored compressed; counts read back from storage."""
    wh = _warehouse(spark)
    wh.load(tables.listen_events(spark, folder), tables.song_records(spark, folder), steps=("staging_events", "staging_songs"))
    return wh.counts(("staging_events", "staging_songs"))


def write_staging_interleaved(spark, folder):
    """Staged log rows stored in Z-order over page, ts, artist, userId and song."""
    wh = _warehouse(spark)
    wh.load(tables.listen_events(spark, folder), tables.song_records(spark, folder), steps=("staging_events",))
    return wh.table("staging_events")


def write_dimensions_by_key(spark, folder):
    """The four dimensions stored in key buckets, sorted by their sort keys."""
    from tunestar.functions.dates import format_millis

    wh = _warehouse(spark)
    ev, so = tables.listen_events(spark, folder), tables.song_records(spark, folder)
    wh.load(ev, so, steps=("staging_events", "staging_songs", "users", "songs", "artists", "time"))
    parts = []
    for name in ("users", "songs", "artists", "time"):
        spec = specs.ALL_TABLES[name]
        key = F.col(spec.key)
        text = format_millis(key) if spec.column(spec.key).type == specs.TIMESTAMP else key.cast("string")
        parts.append(wh.table(name).select(F.lit(name).alias("table_name"), text.alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_fact_sorted(spark, folder):
    """The fact stored range-placed and sorted by start time, user, song, artist."""
    wh = _warehouse(spark)
    wh.load(tables.listen_events(spark, folder), tables.song_records(spark, folder))
    return wh.table("songplays")


# ---------------------------------------------------------------- JSON loads

def load_staging_events(spark, folder):
    """Strict load of delivered log lines through the path list.

    A bad line fails the load, which names the first one, and the table keeps
    its rows; otherwise one row per object is appended.
    """
    from tunestar.sources import json_lines

    return stored_rows(spark, "staging_events", json_lines.load_mapped(tables.landing_lines(spark, folder), tables.log_jsonpaths(spark, folder)))


def load_staging_songs(spark, folder):
    """Strict load of delivered catalog lines by key name."""
    from tunestar.sources import json_lines

    return stored_rows(spark, "staging_songs", json_lines.load_auto(tables.landing_lines(spark, folder)))


def quarantine_landing_lines(spark, folder):
    """Tolerant load: good records staged, bad lines kept with their reason."""
    from tunestar.sources import json_lines
    from tunestar.plans.warehouse import quarantine_load

    wh = _warehouse(spark)
    lines = tables.landing_lines(spark, folder)
    quarantine_load(wh, lines, tables.log_jsonpaths(spark, folder))
    return json_lines.line_report(lines, tables.log_jsonpaths(spark, folder))


def upsert_latest_user_level(spark, folder):
    """Users keyed by id, merged file by file with each listener's latest details."""
    from tunestar.plans import upsert
    from tunestar.session import new_workspace

    table = upsert.upsert_by_file(spark, tables.listen_events(spark, folder), new_workspace(spark, "users-latest"))
    return upsert.as_users(table)


# ---------------------------------------------------------------- graphs

def artist_co_listening_pairs(spark, folder):
    from tunestar.operators import graph

    return graph.artist_co_listening_pairs(_events(spark, folder))


def artist_listener_components(spark, folder):
    from tunestar.operators import graph

    return graph.artist_listener_components(_events(spark, folder))


def song_transition_rank(spark, folder):
    """PageRank of songs over the within-session transition graph."""
    from tunestar.operators import graph

    transitions = sessions.song_transitions(_events(spark, folder))
    # A song is (title, artist) with NULL artist its own value; its JSON text
    # is a join key that keeps NULLs distinct from every other value.
    edges = transitions.select(
        F.to_json(F.struct(F.col("from_song").alias("song"), F.col("from_artist").alias("artist"))).alias("src"),
        F.to_json(F.struct(F.col("to_song").alias("song"), F.col("to_artist").alias("artist"))).alias("dst"),
        F.col("transitions").cast("double").alias("w"),
    )
    ranks = graph.pagerank(edges)
    node = F.from_json("node", "song string, artist string")
    return ranks.select(node.song.alias("song"), node.artist.alias("artist"), "rank")


# ---------------------------------------------------------------- models

def churn_prediction(spark, folder):
    from tunestar.operators import ml

    return ml.churn_prediction(_events(spark, folder))


def listener_segments(spark, folder):
    from tunestar.operators import ml

    return ml.listener_segments(_events(spark, folder))


def upgrade_propensity(spark, folder):
    from tunestar.operators import ml

    return ml.upgrade_propensity(_events(spark, folder))


def song_recommendations(spark, folder):
    from tunestar.operators import ml

    t = star_tables(spark, folder, keys=False)
    return ml.song_recommendations(t["songplays"], t["songs"])


def forecast_hourly_plays(spark, folder):
    """Plays and their forecast for each hour of the week after the log's first twelve."""
    from tunestar.operators import forecast

    return forecast.forecast_hourly_plays(_events(spark, folder))


# ---------------------------------------------------------------- engagement

def listener_funnel(spark, folder):
    from tunestar.operators import engagement

    return engagement.listener_funnel(_events(spark, folder))


def catalog_coverage(spark, folder):
    from tunestar.operators import engagement

    t = star_tables(spark, folder, keys=False)
    return engagement.catalog_coverage(t["songplays"], t["songs"])


def ad_load_per_listener(spark, folder):
    from tunestar.operators import engagement

    return engagement.ad_load_per_listener(_events(spark, folder))


# ---------------------------------------------------------------- lookups and catalog

def match_songs(spark, folder):
    """Fact-eligible plays with every song id matching title and whole-second length."""
    so = staging_songs(spark, folder)
    plays = star.fact_plays(
        _staged_where(spark, folder, F.col("page").startswith(PLAY_PAGE) & _present("ts", "song", "userId"))
    )
    return star.match_songs(plays, star.build_songs(so))


def match_artists(spark, folder):
    """Fact-eligible plays with every artist id carrying the play's artist name."""
    so = staging_songs(spark, folder)
    plays = star.fact_plays(
        _staged_where(spark, folder, F.col("page").startswith(PLAY_PAGE) & _present("ts", "song", "userId"))
    )
    return star.match_artists(plays, star.build_artists(so))


def reset_warehouse(spark, folder):
    """Load once, reset, and report each table's existence and row count afterwards."""
    wh = _warehouse(spark)
    wh.load(tables.listen_events(spark, folder), tables.song_records(spark, folder))
    wh.reset()
    names = [t.name for t in spark.catalog.listTables(wh.db)]
    counts = wh.counts(specs.CREATE_ORDER)
    present = spark.createDataFrame([(n, n in names) for n in specs.CREATE_ORDER], "table_name string, exists boolean")
    return present.join(counts, "table_name")
