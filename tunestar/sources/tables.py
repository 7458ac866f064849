"""Reading the raw input tables.

Inputs are parquet tables, one folder per scale; each table is
``<folder>/<name>.parquet``.  Reads name their columns so that only those
columns leave the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTEN_EVENTS = "listen_events"
ARTIST_FOLLOWS = "artist_follows"
SONG_RECORDS = "song_records"
LANDING_LINES = "landing_lines"
LOG_JSONPATHS = "log_jsonpaths"

LOG_COLUMNS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
)
CATALOG_COLUMNS = (
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def listen_events(spark: SparkSession, folder: str) -> DataFrame:
    """The player's event log: 18 record columns plus the delivering file."""
    return read_table(spark, folder, LISTEN_EVENTS)


def artist_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Artists followed: artist, listener and instant of the action."""
    return read_table(spark, folder, ARTIST_FOLLOWS)


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog: one song per record, plus the delivering file."""
    return read_table(spark, folder, SONG_RECORDS)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Newly delivered JSON files, one row per line of text."""
    return read_table(spark, folder, LANDING_LINES)


def log_jsonpaths(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered path list that maps log JSON onto staging columns."""
    return read_table(spark, folder, LOG_JSONPATHS)
