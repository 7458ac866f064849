"""The warehouse: catalog tables, committed appends and the nightly load.

A warehouse is one catalog database whose tables live below a folder the
caller names (on a cluster, a shared file system or object store).  Every write
goes to a partition of its own, named by its load, and the catalog learns of the
partition once all its files are in place.  A write thus counts whole or not at
all, files of a stopped one are never read, and the rows of one load can be taken
back without touching those of others.

The load runs seven writes in a fixed order: staging events, staging songs,
users, songs, artists, time, songplays.  A stopped run is resumed by its id.
Deliveries of files end with the files' names; what a delivery without them has
written is taken back before the next one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.functions import conform as cf
from tunestar.operators import quality, star
from tunestar.plans import layout
from tunestar.session import shared_dir

LOAD_ID = "load_id"
DELIVERY = "delivery-"
# Runs of days that a scan of stored facts is limited to one by one; more become one range.
DAY_RUNS = 64

LOAD_STEPS = ("staging_events", "staging_songs", "users", "songs", "artists", "time", "songplays")


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    db: str
    buckets: int = 8
    codec: str = "zstd"
    generation: str = "0"
    # Folders of tables that this object created: the only ones it may delete in.
    made: set[str] = field(default_factory=set)
    # Replaced folders that it may not delete.
    left: list[str] = field(default_factory=list)

    @classmethod
    def create(cls, spark: SparkSession, root: str, buckets: int = 8, name: str | None = None) -> "Warehouse":
        db = name or f"wh_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root.rstrip('/')}/{db}.db'")
        return cls(spark, root.rstrip("/"), db, buckets)

    # ------------------------------------------------------------ catalog

    def qualified(self, name: str) -> str:
        return f"`{self.db}`.`{name}`"

    def location(self, name: str) -> str:
        """Where this generation of table ``name`` keeps its files; each reset starts a new one."""
        return f"{self.root}/{self.db}.db/{name}-{self.generation}"

    def ddl(self, spec: specs.TableSpec, name: str | None = None, location: str | None = None) -> str:
        """CREATE TABLE with a partition per load, the codec, and buckets plus bucket sort for dimensions."""
        clauses = ""
        if spec.bucket_by:
            sort = ", ".join(f"`{c}`" for c in spec.sort_by)
            clauses = f" CLUSTERED BY (`{spec.bucket_by}`) SORTED BY ({sort}) INTO {self.buckets} BUCKETS"
        return (
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name or spec.name)} ({spec.ddl_columns()}, {LOAD_ID} STRING) USING parquet"
            f" OPTIONS (compression '{self.codec}') PARTITIONED BY ({LOAD_ID}){clauses}"
            f" LOCATION '{location or self.location(spec.name)}'"
        )

    def drop_tables(self) -> None:
        """Drop all tables, and free the storage of those that this object created."""
        for name in (*specs.DROP_ORDER, *(t.name for t in specs.DELIVERY + specs.ON_DEMAND)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        for folder in sorted(self.made):
            self.delete(folder)
        self.made.clear()

    def create_tables(self, names: Iterable[str] = (*specs.CREATE_ORDER, *(t.name for t in specs.DELIVERY))) -> None:
        for name in names:
            self.spark.sql(self.ddl(specs.ALL_TABLES[name]))

    def reset(self) -> "Warehouse":
        """Empty tables, whatever was there before."""
        self.drop_tables()
        self.generation = uuid.uuid4().hex[:8]
        self.create_tables()
        self.made.update(self.location(name) for name in specs.ALL_TABLES)
        return self

    def delete(self, folder: str) -> bool:
        """Delete a folder if it is, or is in, one that this object made for a table; else leave it."""
        if folder not in self.made and folder.rpartition("/")[0] not in self.made:
            return False
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def stored(self, name: str) -> DataFrame:
        """The stored table with the load of every row.

        Writes may come from another session (a streaming query's batch runs in
        a clone), so cached file listings are dropped first.  The filter makes
        Spark list the partitions' files, and so know the table's real size,
        before it plans a join.
        """
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name)).where(F.col(LOAD_ID).isNotNull())

    def table(self, name: str, load_id: str | None = None) -> DataFrame:
        """The stored table, or only what one load wrote."""
        rows = self.stored(name)
        return (rows if load_id is None else rows.where(F.col(LOAD_ID) == load_id)).drop(LOAD_ID)

    def loads(self, name: str) -> list[str]:
        """Ids of the loads with rows in a table: one per run or delivery."""
        return [r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()]

    def counts(self, names=specs.COUNTED) -> DataFrame:
        return quality.table_counts({n: self.table(n) for n in names}, names)

    # ------------------------------------------------------------ writes

    def ordered(self, name: str, df: DataFrame) -> DataFrame:
        """The table's columns, NOT NULL enforced."""
        spec = specs.ALL_TABLES[name]
        return cf.require_not_null(df.select(*spec.names), spec)

    def shaped(self, name: str, df: DataFrame) -> DataFrame:
        """``ordered`` rows, placed by the table's layout."""
        spec, rows = specs.ALL_TABLES[name], self.ordered(name, df)
        if spec.layout == "key":
            return layout.layout_by_key(rows, spec.bucket_by, self.buckets, spec.sort_by)
        if spec.layout == "even" and spec.sort_by:
            return layout.layout_sorted(rows, spec.sort_by, self.buckets)
        if spec.layout == "even":
            return layout.layout_even(rows, self.buckets)
        if spec.layout == "interleaved":
            return layout.layout_interleaved(rows, spec.sort_by, max(self.buckets, layout.SKIP_FILES))
        return layout.layout_auto(rows)

    def append(self, name: str, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` to table ``name`` as one committed write, the only one of its load to this table.

        Newly numbered plays lie in storage order already and are written as they are.
        """
        load_id = load_id or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(f"load ids have letters, digits, '_', '.' and '-' only: {load_id}")
        place = f"{self.qualified(name)} PARTITION ({LOAD_ID} = '{load_id}')"
        rows = self.ordered(name, df) if name in specs.NUMBERED else self.shaped(name, df)
        # A streaming query's batch belongs to a session of its own, which alone can name it in SQL.
        rows.sparkSession.sql(f"INSERT INTO {place} SELECT * FROM {{rows}}", rows=rows)

    def take_back(self, name: str, load_id: str) -> None:
        """Remove what one load wrote to a table."""
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({LOAD_ID} = '{load_id}')")
        self.delete(f"{self.location(name)}/{LOAD_ID}={load_id}")

    def next_key(self, name: str = "songplays") -> int:
        """First free fact key: one above the highest stored key, else 0."""
        top = self.table(name).agg(F.max("songplay_id")).first()[0]
        return 0 if top is None else int(top) + 1

    # ------------------------------------------------------------ one load

    def step_rows(self, step: str, raw_events: DataFrame, raw_songs: DataFrame, fraction: str = cf.CUT) -> DataFrame:
        """The rows one step of the load appends; star steps read stored tables."""
        if step == "staging_events":
            return cf.conform_staging_events(raw_events, fraction)
        if step == "staging_songs":
            return cf.conform_staging_songs(raw_songs, fraction)
        if step == "users":
            return star.build_users(self.table("staging_events"))
        if step == "songs":
            return star.build_songs(self.table("staging_songs"))
        if step == "artists":
            return star.build_artists(self.table("staging_songs"))
        if step == "time":
            return star.build_time(self.table("staging_events"))
        if step == "songplays":
            return star.build_songplays(
                self.table("staging_events"), self.table("songs"), self.table("artists"), self.next_key()
            )
        raise ValueError(step)

    def load(self, raw_events: DataFrame, raw_songs: DataFrame, steps=LOAD_STEPS, fraction: str = cf.CUT) -> None:
        """Run the given steps of one load, in order, each committed on its own."""
        for step in steps:
            self.append(step, self.step_rows(step, raw_events, raw_songs, fraction))

    # ------------------------------------------------------------ resumable load

    def write_once(self, run_id: str, step: str, rows: Callable[[], DataFrame]) -> None:
        """Append ``rows()`` to table ``step`` exactly once for ``run_id``, whatever stops in between.

        Every attempt has a folder of its own, which counts only once it is complete.
        """
        if not any(load.rpartition(".")[0] == run_id for load in self.loads(step)):
            self.append(step, rows(), f"{run_id}.{uuid.uuid4().hex[:8]}")

    def resumable_load(
        self, run_id: str, raw_events: DataFrame, raw_songs: DataFrame, until: str | None = None, fraction: str = cf.CUT
    ) -> None:
        """Run the load's steps not yet committed for ``run_id``, in order.

        ``until`` stops after the named step (a partial run, as a scheduler
        might do).
        """
        for step in LOAD_STEPS:
            self.write_once(run_id, step, lambda: self.step_rows(step, raw_events, raw_songs, fraction))
            if step == until:
                return

    # ------------------------------------------------------------ deliveries

    def take_back_stopped(self) -> None:
        """Remove what deliveries wrote that stopped before their files' names were."""
        complete = set(self.loads("loaded_files"))
        for name in (*specs.CREATE_ORDER, "quarantine"):
            for load in self.loads(name):
                if load.startswith(DELIVERY) and load not in complete:
                    self.take_back(name, load)

    def deliver(self, files: DataFrame, **staged: DataFrame) -> str:
        """Append staged rows by table, bring the star up to date, then record the files; returns the load's id.

        A delivery that stops anywhere leaves nothing once the next one begins.
        """
        load_id = f"{DELIVERY}{uuid.uuid4().hex}"
        for name, rows in staged.items():
            self.append(name, rows, load_id)
        self.extend_star(load_id)
        self.append("loaded_files", files, load_id)
        return load_id

    def extend_star(self, load_id: str) -> None:
        """Add the star rows that one load's staged rows bring and that are not stored yet.

        Catalog records without a required value stay out of songs or artists.
        Stored plays are matched again only with songs and artists that are new.
        """
        events, records = self.table("staging_events", load_id), self.table("staging_songs", load_id)
        built = {
            "users": star.build_users(events),
            "songs": star.build_songs(records.dropna(subset=["song_id", "title", "artist_id"])),
            "artists": star.build_artists(records.dropna(subset=["artist_id", "artist_name"])),
            "time": star.build_time(events),
        }
        for name, rows in built.items():
            self.append(name, rows.subtract(self.table(name)), load_id)
        songs, artists = self.table("songs"), self.table("artists")
        matches = star.songplay_matches(events, songs, artists)
        new_songs, new_artists = self.table("songs", load_id), self.table("artists", load_id)
        if not new_songs.isEmpty() or not new_artists.isEmpty():
            earlier = self.stored("staging_events").where(F.col(LOAD_ID) != load_id)
            by_name = earlier.join(new_artists.select(F.col("name").alias("artist")).distinct(), "artist", "left_semi")
            matches = matches.union(star.songplay_matches(earlier, new_songs, artists)).union(star.songplay_matches(by_name, songs, new_artists))
        self.append_songplays(matches, load_id)

    def append_songplays(self, matches: DataFrame, load_id: str | None = None) -> None:
        """Append the fact rows of matched plays that are not stored yet, with keys above the stored ones."""
        known = self.table("songplays").where(same_days(matches))
        self.append("songplays", star.numbered_songplays(matches, self.next_key(), known), load_id)

    def load_files(self, batch: DataFrame) -> None:
        """Load one batch of delivered log rows; files already loaded are skipped.

        Staging takes every row of each new file (repeats inside a file kept);
        users, time and songplays take only rows they do not hold yet, so the
        star stays equal to one load of everything delivered so far.  Batches
        may be offered again, in other parts, after a stop.
        """
        self.take_back_stopped()
        new = batch.join(self.table("loaded_files"), "source_file", "left_anti")
        if not new.isEmpty():
            self.deliver(new.select("source_file").distinct(), staging_events=cf.conform_staging_events(new))

    def load_delivery(self, lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
        """Load delivered JSON lines (path, line_no, body) of files that are not loaded yet.

        Good records are staged, bad lines go to ``quarantine`` and the star is
        brought up to date.  Returns (table_name, rows_before, rows_added,
        rows_after) for the seven tables and quarantine.
        """
        self.take_back_stopped()
        shared_dir(self.spark)
        loaded = self.table("loaded_files").withColumnRenamed("source_file", "path")
        new = lines.join(loaded, "path", "left_anti").checkpoint()
        load_id = ""
        if not new.isEmpty():
            events, songs, rejected = sorted_lines(new, jsonpaths)
            files = new.select(F.col("path").alias("source_file")).distinct()
            load_id = self.deliver(files, staging_events=events, staging_songs=songs, quarantine=rejected)
        return self.growth(load_id)

    def growth(self, load_id: str) -> DataFrame:
        """Rows of every table before and after one load."""
        added = F.count_if(F.col(LOAD_ID) == load_id)
        parts = [
            self.stored(name).agg((F.count(F.lit(1)) - added).alias("rows_before"), added.alias("rows_added"), F.count(F.lit(1)).alias("rows_after"))
            .select(F.lit(name).alias("table_name"), "*")
            for name in (*specs.CREATE_ORDER, "quarantine")
        ]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.union(part)
        return whole


def same_days(plays: DataFrame) -> Column:
    """Condition on ``start_time`` for the days that ``plays`` cover, which lets scans of sorted files skip most.

    Brings the days to the driver: at most one row per calendar day.
    """
    days = sorted(r[0] for r in plays.select(F.to_date("start_time")).distinct().collect())
    runs: list[list] = []
    for day in days:
        if runs and (day - runs[-1][1]).days == 1:
            runs[-1][1] = day
        else:
            runs.append([day, day])
    if len(runs) > DAY_RUNS:
        runs = [[days[0], days[-1]]]
    within = F.lit(False)
    for first, last in runs:
        from_, to = F.expr(f"TIMESTAMP_NTZ'{first} 00:00:00'"), F.expr(f"TIMESTAMP_NTZ'{last} 23:59:59.999999'")
        within = within | F.col("start_time").between(from_, to)
    return within


def sorted_lines(lines: DataFrame, jsonpaths: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delivered lines as staged events, staged catalog records, and rejected lines with their reason.

    Lines are parsed once, however often their records are read.
    """
    from tunestar.sources import json_lines

    shared_dir(lines.sparkSession)
    events = json_lines.mapped_records(lines, json_lines.path_list(jsonpaths)).checkpoint()
    songs = json_lines.auto_records(lines).checkpoint()
    good, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
    rejected = events.where(bad).select(*specs.QUARANTINE.names).union(songs.where(bad).select(*specs.QUARANTINE.names))
    return (
        cf.conform_staging_events(events.where(good).select(*specs.STAGING_EVENTS.names)),
        cf.conform_staging_songs(songs.where(good).select(*specs.STAGING_SONGS.names)),
        rejected,
    )


def staged_load(wh: Warehouse, lines: DataFrame, jsonpaths: DataFrame) -> None:
    """Strict load of delivered lines: log files, then catalog files.

    Each table's append is one job; a bad line fails it and the table keeps
    its rows.
    """
    from tunestar.sources import json_lines

    wh.append("staging_events", json_lines.load_mapped(lines, jsonpaths))
    wh.append("staging_songs", json_lines.load_auto(lines))


def quarantine_load(wh: Warehouse, lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Tolerant load: accepted records appended, rejected lines quarantined.

    Rejected lines are kept verbatim with path, line number and reason in the
    warehouse's ``quarantine`` table.  Returns that table.
    """
    for name, rows in zip(("staging_events", "staging_songs", "quarantine"), sorted_lines(lines, jsonpaths)):
        wh.append(name, rows)
    return wh.table("quarantine")
