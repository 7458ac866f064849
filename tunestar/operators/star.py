"""Star-schema builders: four dimensions and the song-play fact.

Each builder takes staged (conformed) rows and returns the rows one insert
appends.  Dimensions are distinct by whole row, not by key: a listener seen
as both free and paid has two ``users`` rows, an artist whose records
disagree has one ``artists`` row per version.  The fact matches plays to
songs on title and whole-second length and, independently, to artists on
name; every matching pair is a candidate, and unmatched plays are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.functions import conform as cf
from tunestar.functions import dates
from tunestar.functions.keys import in_ranges, number_in_place
from tunestar.functions.text import PLAY_PAGE

# The order in which facts are numbered and stored: by these columns, which all
# facts of one play and song share, then by artist.
PLAY_ORDER = ["start_time", "user_id", "song_id", "level", "session_id", "location", "user_agent"]
FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def _play_rows(staging_events: DataFrame) -> DataFrame:
    return staging_events.where(F.col("page") == F.lit(PLAY_PAGE))


def build_users(staging_events: DataFrame) -> DataFrame:
    """Distinct (id, names, gender, level) of rows on any page with an id and both names."""
    return (
        staging_events.where(F.col("userId").isNotNull() & F.col("firstName").isNotNull() & F.col("lastName").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def build_songs(staging_songs: DataFrame) -> DataFrame:
    """Distinct song records with whole-second duration; a NULL id, title or artist id fails."""
    rows = staging_songs.select("song_id", "title", "artist_id", "year", "duration")
    return cf.require_not_null(rows, specs.SONGS).distinct()


def build_artists(staging_songs: DataFrame) -> DataFrame:
    """Distinct artist records with whole-degree coordinates; a NULL id or name fails."""
    rows = staging_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return cf.require_not_null(rows, specs.ARTISTS).distinct()


def calendar(start_time: Column) -> list[Column]:
    return [
        dates.extract_hour(start_time).alias("hour"),
        dates.extract_day(start_time).alias("day"),
        dates.extract_week(start_time).alias("week"),
        dates.extract_month(start_time).alias("month"),
        dates.extract_year(start_time).alias("year"),
        dates.extract_weekday(start_time).alias("weekday"),
    ]


def build_time(staging_events: DataFrame) -> DataFrame:
    """One row per distinct play instant with its calendar parts.

    Instants are made distinct before the parts are computed, so the
    shuffle carries one column.
    """
    instants = (
        _play_rows(staging_events)
        .where(F.col("ts").isNotNull())
        .select(dates.epoch_ms_to_timestamp("ts").alias("start_time"))
        .distinct()
    )
    return instants.select("start_time", *calendar(F.col("start_time")))


def match_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays joined to every song with the same title and whole-second length.

    Only the song id is taken from ``songs``, so the lookup side is first
    reduced to its distinct (title, duration, song_id) triples.
    """
    keys = songs.select(F.col("title").alias("__title"), F.col("duration").alias("__duration"), "song_id").distinct()
    cond = (F.col("song") == F.col("__title")) & (F.col("length") == F.col("__duration"))
    return plays.join(keys, cond, "inner").drop("__title", "__duration")


def artists_by_name(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays whose artist name is in the catalog, with the sorted ids that carry it in ``artist_ids``."""
    ids = artists.groupBy(F.col("name").alias("__name")).agg(F.sort_array(F.collect_set("artist_id")).alias("artist_ids"))
    return plays.join(ids, F.col("artist") == F.col("__name"), "inner").drop("__name")


def match_artists(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays joined to every artist id carrying the play's artist name."""
    return artists_by_name(plays, artists).withColumn("artist_id", F.explode("artist_ids")).drop("artist_ids")


def fact_plays(staging_events: DataFrame) -> DataFrame:
    """Plays eligible for the fact: NextSong with a time, a song and a user id."""
    return _play_rows(staging_events).where(
        F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("userId").isNotNull()
    ).select("ts", "userId", "level", "song", "length", "artist", "sessionId", "location", "userAgent")


def songplay_candidates(staging_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct fact rows without their key."""
    return each_artist(without_repeats(songplay_matches(staging_events, songs, artists)))


def songplay_matches(staging_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every matching (play, song) with the ids of all artists of the play's artist name, repeats not yet removed.

    Names are shared by more artists the larger the catalog is.  Rows are
    moved with a list of artists, and become a fact for each of them
    (:func:`each_artist`) only where they end up.
    """
    matched = artists_by_name(match_songs(fact_plays(staging_events), songs), artists)
    return matched.select(
        dates.epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_ids",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def without_repeats(matches: DataFrame, *first: Column) -> DataFrame:
    """Matches that keep only those artists that no earlier match of the same play and song has.

    Matches are taken in the order of ``first``, if given.
    """
    same = Window.partitionBy(*PLAY_ORDER).orderBy(*first, "artist_ids")
    earlier = F.flatten(F.collect_set("artist_ids").over(same.rowsBetween(Window.unboundedPreceding, -1)))
    return matches.withColumn("artist_ids", F.array_except("artist_ids", earlier))


def each_artist(matches: DataFrame) -> DataFrame:
    """A fact row for every artist of each match."""
    return matches.withColumn("artist_id", F.explode("artist_ids")).select(*FACT_COLUMNS)


def numbered_songplays(matches: DataFrame, start: Column | int = 0, known: DataFrame | None = None) -> DataFrame:
    """Distinct fact rows with keys from ``start`` on, in storage order; those in ``known`` are left out.

    Matches are placed by time, listener and song; repeats are removed and
    artists told apart where the rows are then.
    """
    if known is None:
        placed = without_repeats(in_ranges(matches, PLAY_ORDER))
    else:
        held = known.select(*PLAY_ORDER, F.array("artist_id").alias("artist_ids"), F.lit(True).alias("held"))
        both = in_ranges(matches.withColumn("held", F.lit(False)).unionByName(held), PLAY_ORDER)
        placed = without_repeats(both, F.col("held").desc()).where(~F.col("held"))
    return number_in_place(placed, "songplay_id", start, each=("artist_ids", "artist_id")).select("songplay_id", *FACT_COLUMNS)


def build_songplays(
    staging_events: DataFrame, songs: DataFrame, artists: DataFrame, start: Column | int = 0
) -> DataFrame:
    """The fact table rows one insert appends, keys starting at ``start``."""
    return numbered_songplays(songplay_matches(staging_events, songs, artists), start)


def star_join(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, time: DataFrame) -> DataFrame:
    """Every fact row with its user, song, artist and calendar rows.

    Inner joins on the declared keys; a key held by several dimension rows
    multiplies the fact once per combination.  Dimension columns are
    prefixed where their names clash with the fact's.
    """
    u = users.select(
        F.col("user_id").alias("__u"),
        F.col("first_name").alias("user_first_name"),
        F.col("last_name").alias("user_last_name"),
        F.col("gender").alias("user_gender"),
        F.col("level").alias("user_level"),
    )
    s = songs.select(
        F.col("song_id").alias("__s"),
        F.col("title").alias("song_title"),
        F.col("year").alias("song_year"),
        F.col("duration").alias("song_duration"),
    )
    a = artists.select(
        F.col("artist_id").alias("__a"),
        F.col("name").alias("artist_name"),
        F.col("location").alias("artist_location"),
        F.col("latitude").alias("artist_latitude"),
        F.col("longitude").alias("artist_longitude"),
    )
    t = time.withColumnRenamed("start_time", "__t")
    joined = (
        fact.join(u, F.col("user_id") == F.col("__u"))
        .join(s, F.col("song_id") == F.col("__s"))
        .join(a, F.col("artist_id") == F.col("__a"))
        .join(t, F.col("start_time") == F.col("__t"))
    )
    return joined.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
        "user_first_name", "user_last_name", "user_gender", "user_level",
        "song_title", "song_year", "song_duration",
        "artist_name", "artist_location", "artist_latitude", "artist_longitude",
        "hour", "day", "week", "month", "year", "weekday",
    )
