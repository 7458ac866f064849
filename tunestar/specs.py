"""Declarative table specs.

One spec per warehouse table drives its DDL, the coercion of loaded values,
the not-null checks, the key checks and the storage layout.  Widths count
UTF-8 bytes; trailing blanks are removed before they are measured.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

SMALLINT = "smallint"
BIGINT = "bigint"
DECIMAL = "decimal(18,0)"
STRING = "string"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str | None = None
    layout: str = "even"
    sort_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    counted: bool = True
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"`{c.name}` {c.type}" for c in self.columns))

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c.name}` {c.type.upper()}" for c in self.columns)


def _c(name, type_, width=None, required=False):
    return Column(name, type_, width, required)


# Staged log records, in the column order the path list fills.
STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        _c("artist", STRING, 256),
        _c("auth", STRING, 10),
        _c("firstName", STRING, 256),
        _c("gender", STRING, 1),
        _c("itemInSession", SMALLINT),
        _c("lastName", STRING, 256),
        _c("length", DECIMAL),
        _c("level", STRING, 4),
        _c("location", STRING, 256),
        _c("method", STRING, 3),
        _c("page", STRING, 20),
        _c("registration", DECIMAL),
        _c("sessionId", SMALLINT),
        _c("song", STRING, 256),
        _c("status", STRING, 3),
        _c("ts", BIGINT),
        _c("userAgent", STRING, 256),
        _c("userId", STRING, 18),
    ),
    layout="interleaved",
    sort_by=("page", "ts", "artist", "userId", "song"),
)

# Staged catalog records, matched to JSON keys by name.
STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        _c("num_songs", SMALLINT),
        _c("artist_id", STRING, 18),
        _c("artist_latitude", DECIMAL),
        _c("artist_longitude", DECIMAL),
        _c("artist_location", STRING, 256),
        _c("artist_name", STRING, 256),
        _c("song_id", STRING, 18),
        _c("title", STRING, 256),
        _c("duration", DECIMAL),
        _c("year", SMALLINT),
    ),
    layout="auto",
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        _c("songplay_id", BIGINT, required=True),
        _c("start_time", TIMESTAMP, required=True),
        _c("user_id", STRING, 18, required=True),
        _c("level", STRING, 4),
        _c("song_id", STRING, 18),
        _c("artist_id", STRING, 18),
        _c("session_id", SMALLINT),
        _c("location", STRING, 256),
        _c("user_agent", STRING, 256),
    ),
    key="songplay_id",
    layout="even",
    sort_by=("start_time", "user_id", "song_id", "artist_id"),
)

USERS = TableSpec(
    "users",
    (
        _c("user_id", STRING, 18, required=True),
        _c("first_name", STRING, 256, required=True),
        _c("last_name", STRING, 256, required=True),
        _c("gender", STRING, 1),
        _c("level", STRING, 4),
    ),
    key="user_id",
    layout="key",
    bucket_by="user_id",
    sort_by=("gender", "level"),
)

SONGS = TableSpec(
    "songs",
    (
        _c("song_id", STRING, 18, required=True),
        _c("title", STRING, 256, required=True),
        _c("artist_id", STRING, 18, required=True),
        _c("year", SMALLINT),
        _c("duration", DECIMAL),
    ),
    key="song_id",
    layout="key",
    bucket_by="song_id",
    sort_by=("year",),
    counted=False,
)

ARTISTS = TableSpec(
    "artists",
    (
        _c("artist_id", STRING, 18, required=True),
        _c("name", STRING, 256, required=True),
        _c("location", STRING, 256),
        _c("latitude", DECIMAL),
        _c("longitude", DECIMAL),
    ),
    key="artist_id",
    layout="key",
    bucket_by="artist_id",
    sort_by=("location",),
)

TIME = TableSpec(
    "time",
    (
        _c("start_time", TIMESTAMP, required=True),
        _c("hour", SMALLINT, required=True),
        _c("day", SMALLINT, required=True),
        _c("week", SMALLINT, required=True),
        _c("month", SMALLINT, required=True),
        _c("year", SMALLINT, required=True),
        _c("weekday", SMALLINT, required=True),
    ),
    key="start_time",
    layout="key",
    bucket_by="start_time",
    sort_by=("start_time",),
)

# Delivered lines that could not be staged, as they came.
QUARANTINE = TableSpec(
    "quarantine", (_c("path", STRING), _c("line_no", BIGINT), _c("body", STRING), _c("reason", STRING)), layout="auto"
)
# Names of loaded files; a delivery's names are written last and make it count.
LOADED_FILES = TableSpec("loaded_files", (_c("source_file", STRING),), layout="auto")

# The keyed star: every play once, one dimension row per key.
PLAY_COLUMNS = (
    _c("start_time", TIMESTAMP, required=True),
    _c("user_id", STRING, 18, required=True),
    _c("session_id", SMALLINT),
    _c("item_in_session", SMALLINT),
    _c("song", STRING, 256),
    _c("artist", STRING, 256),
    _c("length", "double"),
    _c("level", STRING, 4),
    _c("location", STRING, 256),
    _c("user_agent", STRING, 256),
    _c("song_id", STRING, 18),
    _c("artist_id", STRING, 18),
)
KEYED_SONGPLAYS = TableSpec(
    "keyed_songplays", (_c("songplay_id", BIGINT, required=True), *PLAY_COLUMNS), key="songplay_id", layout="even", sort_by=("start_time", "user_id")
)
# Plays of listeners of whom no details are known.
ORPHAN_SONGPLAYS = TableSpec("orphan_songplays", PLAY_COLUMNS, layout="auto")
KEYED_USERS = replace(USERS, name="keyed_users", columns=(*USERS.columns, _c("last_seen", TIMESTAMP)))
KEYED_SONGS = replace(SONGS, name="keyed_songs")
KEYED_ARTISTS = replace(ARTISTS, name="keyed_artists")
KEYED_TIME = replace(TIME, name="keyed_time")

# Plays of each song by day.  Every refresh writes the days it counted again as a load of its own.
DAILY_SUMMARY = TableSpec(
    "daily_summary", (_c("day", "date"), _c("song_id", STRING, 18), _c("plays", BIGINT), _c("paid_plays", BIGINT), _c("listeners", BIGINT)), layout="auto"
)

STAGING = (STAGING_EVENTS, STAGING_SONGS)
STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
DELIVERY = (QUARANTINE, LOADED_FILES)
KEYED = (KEYED_USERS, KEYED_SONGS, KEYED_ARTISTS, KEYED_TIME, KEYED_SONGPLAYS, ORPHAN_SONGPLAYS)
# Tables whose rows are numbered in the order in which they are stored.
NUMBERED = (SONGPLAYS.name, KEYED_SONGPLAYS.name)
# Tables made when a job first needs them.
ON_DEMAND = (*KEYED, DAILY_SUMMARY)
ALL_TABLES = {t.name: t for t in STAGING + STAR + DELIVERY + ON_DEMAND}

# Creation order: staging, dimensions, then the fact that refers to them.
CREATE_ORDER = ("staging_events", "staging_songs", "users", "songs", "artists", "time", "songplays")
# Drop order: the fact before the dimensions it refers to.
DROP_ORDER = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")
# Order in which one run fills the star.
STAR_WRITE_ORDER = ("users", "songs", "artists", "time", "songplays")
# Tables whose row counts a run reports (songs is not among them).
COUNTED = ("staging_events", "staging_songs", "users", "artists", "time", "songplays")

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
