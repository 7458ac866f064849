"""Data-quality checks: declared constraints, staged values, catalog health.

The warehouse declares keys and NOT NULL columns that nothing enforces on
append.  These jobs report where the stored or incoming data breaks them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.functions import dates
from tunestar.functions.text import PLAY_PAGE


def table_counts(tables: dict[str, DataFrame], names) -> DataFrame:
    """One row per table: its name and row count."""
    parts = [tables[n].select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column of the five star tables (one pass each)."""
    parts = []
    for spec in specs.STAR:
        df = tables[spec.name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
        pairs = ", ".join(f"'{c}', `{c}`" for c in spec.required)
        parts.append(
            counts.selectExpr(f"stack({len(spec.required)}, {pairs}) as (column_name, null_count)").select(
                F.lit(spec.name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _key_text(spec, c):
    if spec.column(spec.key).type == specs.TIMESTAMP:
        return dates.format_millis(c)
    return c.cast("string")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Every primary-key value held by two or more rows of its table."""
    parts = []
    for spec in specs.STAR:
        k = F.col(spec.key)
        repeats = (
            tables[spec.name].where(k.isNotNull()).groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
        )
        parts.append(
            repeats.select(
                F.lit(spec.name).alias("table_name"), _key_text(spec, F.col("k")).alias("key_value"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEYS = (("start_time", "time"), ("user_id", "users"), ("song_id", "songs"), ("artist_id", "artists"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact values with no dimension row, per foreign key.

    One pass reduces the fact to its values of all keys and their counts, so
    the fact is built once and the anti join ships one row per distinct value.
    """

    def value(key: str) -> Column:
        text = dates.format_millis(F.col(key)) if key == "start_time" else F.col(key)
        return F.struct(F.lit(key).alias("key_name"), text.alias("missing_value"))

    values = tables["songplays"].select(F.inline(F.array(*[value(key) for key, _ in FOREIGN_KEYS])))
    values = values.where(F.col("missing_value").isNotNull()).groupBy("key_name", "missing_value").agg(F.count(F.lit(1)).alias("fact_rows"))
    held = reduce(DataFrame.union, [tables[dim].select(value(key).alias("held")).select("held.*") for key, dim in FOREIGN_KEYS])
    return values.join(held, ["key_name", "missing_value"], "left_anti")


def _fraction(c):
    x = F.col(f"`{c}`")
    return x.isNotNull() & ~F.isnan(x) & (x != F.floor(x))


def validate_values(raw: DataFrame, spec) -> DataFrame:
    """Per staged column: values too wide, out of range or with a fraction."""
    aggs = []
    for col in spec.columns:
        if col.name not in raw.columns:
            aggs += [F.lit(0).cast("bigint").alias(f"{col.name}__{s}") for s in "wrf"]
            continue
        x = F.col(f"`{col.name}`")
        dtype = raw.schema[col.name].dataType.simpleString()
        too_wide = F.lit(0)
        out_of_range = F.lit(0)
        fraction = F.lit(0)
        if col.type == specs.STRING and col.width is not None:
            too_wide = F.count_if(x.isNotNull() & (F.octet_length(F.rtrim(x.cast("string"))) > col.width))
        elif col.type == specs.SMALLINT:
            bad = (x < specs.SMALLINT_MIN) | (x > specs.SMALLINT_MAX)
            if dtype in ("double", "float"):
                bad = bad | (x != F.floor(x))
            out_of_range = F.count_if(x.isNotNull() & bad)
        elif col.type == specs.DECIMAL and dtype in ("double", "float"):
            fraction = F.count_if(_fraction(col.name))
        aggs += [
            too_wide.cast("bigint").alias(f"{col.name}__w"),
            out_of_range.cast("bigint").alias(f"{col.name}__r"),
            fraction.cast("bigint").alias(f"{col.name}__f"),
        ]
    wide = raw.agg(*aggs)
    triples = ", ".join(f"'{c.name}', `{c.name}__w`, `{c.name}__r`, `{c.name}__f`" for c in spec.columns)
    return wide.selectExpr(
        f"stack({len(spec.columns)}, {triples}) as (column_name, too_wide, out_of_range, fraction_cut)"
    ).select(
        F.lit(spec.name).alias("table_name"),
        "column_name",
        F.col("too_wide").cast("bigint"),
        F.col("out_of_range").cast("bigint"),
        F.col("fraction_cut").cast("bigint"),
    )


def catalog_duplicates(records: DataFrame) -> DataFrame:
    """Songs present in two or more catalog rows: rows, files and versions."""
    values = F.struct(*[F.col(c) for c in records.columns if c != "source_file"])
    grouped = records.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct(values).alias("versions"),
    )
    return grouped.where(F.col("records") >= 2)


def artist_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Artist ids whose catalog rows disagree on name, location or coordinates."""
    grouped = records.groupBy("artist_id").agg(
        F.countDistinct(F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")).alias("versions"),
        F.countDistinct("artist_name").alias("names"),
        F.countDistinct("artist_location").alias("locations"),
        F.countDistinct("artist_latitude", "artist_longitude").alias("coordinate_pairs"),
    )
    return grouped.where(F.col("versions") >= 2)


def fact_plays_all(staging_events: DataFrame) -> DataFrame:
    """Plays the fact considers, repeats kept."""
    return staging_events.where(
        (F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("userId").isNotNull()
    )


def ambiguous_artist_names(staging_events: DataFrame, artists: DataFrame) -> DataFrame:
    """Artist names carried by several ids, with the plays they affect."""
    names = (
        artists.select("name", "artist_id").distinct()
        .groupBy("name")
        .agg(F.array_sort(F.collect_list("artist_id")).alias("artist_ids"))
        .where(F.size("artist_ids") >= 2)
    )
    plays = fact_plays_all(staging_events).groupBy(F.col("artist").alias("name")).agg(
        F.count(F.lit(1)).alias("plays_affected")
    )
    return names.join(plays, "name", "left").select(
        "name", "artist_ids", F.coalesce("plays_affected", F.lit(0)).cast("bigint").alias("plays_affected")
    )


def _match_flags(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays flagged by whether a song and an artist row match them.

    Both lookups are reduced to distinct keys first, so the left joins never
    multiply a play.
    """
    song_keys = songs.select(
        F.col("title").alias("__t"), F.col("duration").alias("__d"), F.lit(True).alias("song_ok")
    ).distinct()
    artist_keys = artists.select(F.col("name").alias("__n"), F.lit(True).alias("artist_ok")).distinct()
    flagged = plays.join(
        song_keys, (F.col("song") == F.col("__t")) & (F.col("length") == F.col("__d")), "left"
    ).join(artist_keys, F.col("artist") == F.col("__n"), "left")
    return flagged.withColumn(
        "matched", F.coalesce(F.col("song_ok"), F.lit(False)) & F.coalesce(F.col("artist_ok"), F.lit(False))
    ).drop("__t", "__d", "__n", "song_ok", "artist_ok")


def unmatched_plays(staging_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs played that the catalog cannot match, with plays and listeners.

    Plays are pre-aggregated to (song, length, artist, listener) before the
    lookups, so a popular song crosses the shuffle once per listener.
    """
    pre = fact_plays_all(staging_events).groupBy("song", "length", "artist", "userId").agg(
        F.count(F.lit(1)).alias("n")
    )
    flagged = _match_flags(pre, songs, artists).where(~F.col("matched"))
    return flagged.groupBy("song", "artist").agg(
        F.sum("n").cast("bigint").alias("plays"), F.countDistinct("userId").alias("listeners")
    )


def match_rate_by_day(staging_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Per UTC day: distinct plays, how many the star matches, and the rate."""
    plays = fact_plays_all(staging_events).distinct()
    pre = plays.groupBy(dates.utc_date("ts").alias("day"), "song", "length", "artist").agg(
        F.count(F.lit(1)).alias("n")
    )
    flagged = _match_flags(pre, songs, artists)
    grouped = flagged.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("plays"),
        F.sum(F.when(F.col("matched"), F.col("n")).otherwise(0)).cast("bigint").alias("matched"),
    )
    return grouped.select("day", "plays", "matched", (F.col("matched") / F.col("plays")).alias("match_rate"))

