"""Warehouse runs: resets, re-runs, resumed and incremental loads, layouts."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.plans import layout
from tunestar.plans.warehouse import Warehouse
from tunestar.session import new_workspace
from tunestar.sources import tables


def _wh(spark, n=4):
    return Warehouse.create(spark, new_workspace(spark, "wh"), buckets=n).reset()


def _counts(wh, names=specs.CREATE_ORDER):
    return {r.table_name: r.row_count for r in wh.counts(names).collect()}


def test_reset_twice_gives_empty_tables(spark):
    wh = _wh(spark)
    wh.reset()
    assert set(_counts(wh).values()) == {0}


def test_rows_of_another_session_are_appended(spark):
    wh = _wh(spark)
    wh.append("loaded_files", spark.newSession().createDataFrame([("a.json",)], "source_file string"))
    assert [r.source_file for r in wh.table("loaded_files").collect()] == ["a.json"]


def test_rerun_doubles_and_keys_stay_unique(spark, sf001):
    ev, so = tables.listen_events(spark, sf001), tables.song_records(spark, sf001)
    wh = _wh(spark)
    wh.load(ev, so)
    once = _counts(wh)
    first_max = wh.table("songplays").agg(F.max("songplay_id")).first()[0]
    wh.load(ev, so)
    twice = _counts(wh)
    assert twice == {k: 2 * v for k, v in once.items()}
    keys = wh.table("songplays").select("songplay_id")
    assert keys.distinct().count() == twice["songplays"]
    assert keys.where(F.col("songplay_id") > first_max).count() == once["songplays"]


def test_resume_after_stop_equals_one_run(spark, sf001):
    ev, so = tables.listen_events(spark, sf001), tables.song_records(spark, sf001)
    ref = _wh(spark)
    ref.load(ev, so)
    wh = _wh(spark)
    wh.resumable_load("run-1", ev, so, until="songs")
    assert _counts(wh)["artists"] == 0
    wh.resumable_load("run-1", ev, so)
    wh.resumable_load("run-1", ev, so)
    assert _counts(wh) == _counts(ref)


def test_incremental_load_equals_single_load(spark, sf001):
    ev, so = tables.listen_events(spark, sf001), tables.song_records(spark, sf001)
    ref = _wh(spark)
    ref.load(ev, so)
    wh = _wh(spark)
    wh.load(ev, so, steps=("staging_songs", "songs", "artists"))
    names = sorted(r[0] for r in ev.select("source_file").distinct().collect())
    half = len(names) // 2
    wh.load_files(ev.where(F.col("source_file").isin(names[:half])))
    wh.load_files(ev.where(F.col("source_file").isin(names[: half + 3])))
    wh.load_files(ev)
    names4 = ("staging_events", "users", "time", "songplays")
    assert _counts(wh, names4) == _counts(ref, names4)
    fact_cols = [c for c in ref.table("songplays").columns if c != "songplay_id"]
    assert wh.table("songplays").select(fact_cols).exceptAll(ref.table("songplays").select(fact_cols)).count() == 0
    assert wh.table("songplays").select("songplay_id").distinct().count() == _counts(ref, ("songplays",))["songplays"]


def _file_ranges(paths, column):
    out = []
    for p in paths:
        meta = pq.ParquetFile(p.replace("file://", "")).metadata
        for g in range(meta.num_row_groups):
            rg = meta.row_group(g)
            for c in range(rg.num_columns):
                col = rg.column(c)
                if col.path_in_schema == column and col.statistics is not None and col.statistics.has_min_max:
                    out.append((col.statistics.min, col.statistics.max))
    return out


def test_fact_files_cover_narrow_time_ranges(spark, sf01):
    wh = _wh(spark, 8)
    wh.load(tables.listen_events(spark, sf01), tables.song_records(spark, sf01))
    files = wh.table("songplays").inputFiles()
    ranges = sorted(_file_ranges(files, "start_time"))
    assert len(ranges) >= 4
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_interleaved_order_takes_bits_of_all_columns_in_turn(spark):
    values = [(float("-inf"), 5.0), (1.0, 1.0), (1.5, 2.0), (9.0, float("nan"))]
    edges = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0]]
    found = spark.createDataFrame(values, "a double, b double").select("a", layout.interleaved(["a", "b"], edges, 2).alias("z"))
    # Bins 0 and 3, 0 and 0, 1 and 1, 3 and 3.
    assert {r.a: r.z for r in found.collect()} == {float("-inf"): 0b1010, 1.0: 0, 1.5: 0b0011, 9.0: 0b1111}


def test_interleaved_staging_lets_single_column_filters_skip_files(spark, sf01):
    wh = _wh(spark, 32)
    wh.load(tables.listen_events(spark, sf01), tables.song_records(spark, sf01), steps=("staging_events",))
    staged = wh.table("staging_events")
    files = staged.inputFiles()
    for column in ("ts", "artist", "userId", "song"):
        values = sorted(r[0] for r in staged.select(column).where(F.col(column).isNotNull()).collect())
        median = values[len(values) // 2]
        hit = sum(1 for lo, hi in _file_ranges(files, column) if lo <= median <= hi)
        assert hit <= 0.75 * len(files), column
    hit = sum(1 for lo, hi in _file_ranges(files, "page") if lo <= "Home" <= hi)
    assert hit <= 0.5 * len(files)


def test_bucketed_dimension_join_skips_the_dimension_shuffle(spark, sf001):
    wh = _wh(spark, 4)
    ev, so = tables.listen_events(spark, sf001), tables.song_records(spark, sf001)
    wh.load(ev, so, steps=("staging_events", "users"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        u = wh.table("users")
        joined = u.join(u.select("user_id", F.col("level").alias("l2")), "user_id")
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan
