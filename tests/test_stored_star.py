"""Joins, filters and summaries that read the stored star."""

import glob
import io
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tunestar.operators import star
from tunestar.plans import jobs
from tunestar.plans.warehouse import Warehouse
from tunestar.session import new_workspace
from tunestar.sources import tables


def plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def filled(spark, sf001):
    wh = Warehouse.create(spark, new_workspace(spark, "warehouse"), buckets=8).reset()
    wh.load(tables.listen_events(spark, sf001), tables.song_records(spark, sf001))
    return wh


def test_a_week_of_plays_is_in_few_files(spark, filled):
    files = [pq.ParquetFile(f) for f in glob.glob(f"{filled.location('songplays').removeprefix('file:')}/**/*.parquet", recursive=True)]
    spans = []
    for file in files:
        at = file.schema_arrow.names.index("start_time")
        groups = [file.metadata.row_group(i).column(at).statistics for i in range(file.num_row_groups)]
        spans.append((min(g.min for g in groups), max(g.max for g in groups)))
    spans.sort()
    assert len(spans) == 8 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    week = jobs.filter_plays_by_time_range(spark, "", warehouse=filled)
    assert "start_time" in plan(week).partition("PushedFilters")[2] and "Exchange" not in plan(week)
    first, last = week.agg(F.min("start_time"), F.max("start_time")).first()
    assert sum(a <= last and b >= first for a, b in spans) <= 3


def test_stored_tables_answer_as_those_built_from_the_log(spark, sf001, filled):
    for job in (jobs.star_join, jobs.filter_plays_by_time_range):
        stored, built = job(spark, sf001, warehouse=filled), job(spark, sf001)
        assert stored.exceptAll(built).isEmpty() and built.exceptAll(stored).isEmpty(), job.__name__


def catalog_and_plays(spark, artists, plays):
    """Made-up catalog of one song for each (artist id, name), and plays of the first song by artist name."""
    records = [(1, a, f"S{i}", name, "Song" if i == 0 else f"Song {i}", 100.0) for i, (a, name) in enumerate(artists)]
    songs = spark.createDataFrame(records, "num_songs long, artist_id string, song_id string, artist_name string, title string, duration double")
    songs = songs.selectExpr("*", "0L as year", "'' as artist_location", "0D as artist_latitude", "0D as artist_longitude")
    rows = [("NextSong", ts, user, "Song", 100, name, 1, "free", "here", "app") for ts, user, name in plays]
    names = ("page", "ts", "userId", "song", "length", "artist", "sessionId", "level", "location", "userAgent")
    return spark.createDataFrame(rows, list(names)), star.build_songs(songs), star.build_artists(songs)


def test_plays_are_moved_once_however_many_artists_share_a_name(spark):
    tables = catalog_and_plays(spark, [(f"A{i}", "Bo") for i in range(9)], [(5, "u", "Bo")] * 3 + [(6, "u", "Bo")])
    facts = star.songplay_candidates(*tables)
    assert facts.count() == 18
    found = plan(facts)
    assert "Generate explode(artist_ids" in found.split("Exchange")[0]  # above all exchanges


def test_an_artist_with_two_names_has_one_fact_for_plays_of_both(spark):
    tables = catalog_and_plays(spark, [("A1", "Bo"), ("A1", "Bob"), ("A2", "Bob"), ("A0", "Bo")], [(5, "u", "Bo"), (5, "u", "Bob"), (5, "v", "Bob")])
    want = {("u", "A0"), ("u", "A1"), ("u", "A2"), ("v", "A1"), ("v", "A2")}
    found = star.build_songplays(*tables).select("user_id", "artist_id", "songplay_id").collect()
    assert {(r[0], r[1]) for r in found} == want and sorted(r[2] for r in found) == list(range(5))
    known = star.songplay_candidates(*tables).where("artist_id = 'A1'")
    fresh = star.numbered_songplays(star.songplay_matches(*tables), 7, known).select("user_id", "artist_id", "songplay_id").collect()
    assert {(r[0], r[1]) for r in fresh} == {w for w in want if w[1] != "A1"} and sorted(r[2] for r in fresh) == [7, 8, 9]


def test_foreign_keys_are_checked_in_one_pass_over_the_fact(spark, sf001):
    checked = jobs.check_foreign_keys(spark, sf001)
    assert plan(checked).count("Generate explode(artist_ids") == 1
