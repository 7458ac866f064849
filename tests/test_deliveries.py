"""Deliveries that stop after any write, come again in other parts, or bring songs for stored plays."""

import json

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tunestar import specs
from tunestar.operators import star
from tunestar.plans.warehouse import Warehouse
from tunestar.session import new_workspace
from tunestar.sources import json_lines, tables

TABLES = (*specs.CREATE_ORDER, "quarantine")


class Stopped(Exception):
    pass


def new_warehouse(spark):
    return Warehouse.create(spark, new_workspace(spark, "warehouse"), buckets=4).reset()


def without_key(wh, name):
    return wh.table(name).drop("songplay_id")


def same(one, other, names=TABLES):
    for name in names:
        a, b = without_key(one, name), without_key(other, name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    keys = other.table("songplays").select("songplay_id")
    assert keys.distinct().count() == keys.count()


def stop_at(monkeypatch, wh, write):
    """Let the warehouse stop after its ``write``-th write from now on."""
    append, done = wh.append, []

    def stopping(name, rows, *load):
        append(name, rows, *load)
        done.append(name)
        if len(done) == write:
            raise Stopped

    monkeypatch.setattr(wh, "append", stopping)


def delivered(spark):
    """Made-up lines: plays, a catalog record for a play that matched nothing before, and bad lines."""
    late = {"num_songs": 1, "artist_id": "A7", "artist_name": "Nia", "song_id": "S7", "title": "Delta", "duration": 100.2, "year": 2020}
    untitled = {"num_songs": 1, "artist_id": "A8", "artist_name": "Ann", "song_id": "S8", "duration": 1.0, "year": 1}
    lines = fx.event_json()[:4] + ["{oops", "  "]
    return fx.landing(spark, lines, [json.dumps(late), json.dumps(untitled), "[]"], "incoming/log_data/new.json")


def filled(spark):
    """A warehouse with made-up rows, one of them a play of a song that the catalog lacks so far."""
    wh = new_warehouse(spark)
    early = {**json.loads(fx.event_json()[0]), "song": "Delta", "artist": "Nia", "length": 100.9, "ts": 1541289700000}
    lines = fx.landing(spark, fx.event_json() + [json.dumps(early)], fx.catalog_json())
    paths = fx.jsonpaths(spark)
    wh.load(json_lines.load_mapped(lines, paths), json_lines.load_auto(lines))
    return wh


def test_a_delivery_extends_the_star_as_one_load_of_everything_would(spark):
    wh, paths = filled(spark), fx.jsonpaths(spark)
    report = {r.table_name: (r.rows_before, r.rows_added, r.rows_after) for r in wh.load_delivery(delivered(spark), paths).collect()}
    assert report["staging_events"] == (13, 4, 17) and report["staging_songs"] == (5, 2, 7)
    assert report["quarantine"] == (0, 2, 2) and report["songs"] == (4, 1, 5) and report["artists"] == (4, 2, 6)
    events, records = wh.table("staging_events"), wh.table("staging_songs")
    songs = star.build_songs(records.where("title is not null"))
    artists = star.build_artists(records)
    facts = star.songplay_candidates(events, songs, artists)
    wanted = {"users": star.build_users(events), "songs": songs, "artists": artists, "time": star.build_time(events), "songplays": facts}
    for name, rows in wanted.items():
        stored = without_key(wh, name)
        assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty(), name
    assert not wh.table("songplays").where("song_id = 'S7'").isEmpty()
    again = wh.load_delivery(delivered(spark), paths).collect()
    assert {r.rows_added for r in again} == {0} and {r.table_name: r.rows_after for r in again} == {k: v[2] for k, v in report.items()}


def test_a_delivery_stopped_after_any_write_loses_and_doubles_nothing(spark, monkeypatch):
    whole, wh, paths = filled(spark), filled(spark), fx.jsonpaths(spark)
    whole.load_delivery(delivered(spark), paths)
    for write in range(1, 9):  # the ninth completes it
        with monkeypatch.context() as patched:
            stop_at(patched, wh, write)
            with pytest.raises(Stopped):
                wh.load_delivery(delivered(spark), paths)
    wh.load_delivery(delivered(spark), paths)
    same(whole, wh)


def test_a_stopped_batch_may_come_again_with_more_files_or_after_others(spark, sf001, monkeypatch):
    ev, so = tables.listen_events(spark, sf001), tables.song_records(spark, sf001)
    names = sorted(r[0] for r in ev.select("source_file").distinct().collect())
    first, second = (ev.where(F.col("source_file").isin(part)) for part in (names[: len(names) // 2], names[len(names) // 2 :]))
    clean = new_warehouse(spark)
    clean.load(ev, so)
    for offered in ([ev], [second, first]):
        wh = new_warehouse(spark)
        wh.load(ev, so, steps=("staging_songs", "songs", "artists"))
        with monkeypatch.context() as patched:
            stop_at(patched, wh, 1)
            with pytest.raises(Stopped):
                wh.load_files(first)
        for batch in offered:
            wh.load_files(batch)
        assert wh.table("staging_events").count() == ev.count()
        same(clean, wh, ("staging_events", "users", "time", "songplays"))


def test_numbers_for_text_columns_keep_their_writing(spark):
    body = '{"song": 1.50, "artist":100.0, "location": 1e3, "userAgent": "a: 2.50, \\"x\\": 3", "userId":-0.10, "ts": 5, "length": 2.50e2, "page": 7}'
    (row,) = json_lines.load_mapped(fx.landing(spark, [body]), fx.jsonpaths(spark)).collect()
    assert (row.song, row.artist, row.location, row.userAgent, row.userId, row.page) == ("1.50", "100.0", "1e3", 'a: 2.50, "x": 3', "-0.10", "7")
    assert (row.ts, int(row.length)) == (5, 250)
    bad = ['{"ts": 01}', '{"ts": 1.}', '{"ts": -}', '{"ts": .5}', '{"ts": 1e}']
    report = json_lines.line_report(fx.landing(spark, bad), fx.jsonpaths(spark)).collect()
    assert [r.reason for r in report] == ["malformed"] * 5
    long = json.dumps({"song": "\\\"" * 50_000, "ts": 1})
    assert [r.reason for r in json_lines.line_report(fx.landing(spark, [long]), fx.jsonpaths(spark)).collect()] == ["too wide"]


def test_one_file_is_read_by_several_tasks_with_right_line_numbers(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(1, 20_001)]
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "large.json").write_text("\n".join(lines) + "\n")
    (tmp_path / "small.json").write_text("one\n\nthree")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        read = json_lines.read_lines(spark, str(tmp_path))
        found = read.withColumn("task", F.spark_partition_id()).collect()
        parts = spark.read.text(str(tmp_path / "deep")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts > 4
    assert {(r.line_no, r.body) for r in found if r.path.endswith("large.json")} == set(enumerate(lines, 1))
    assert sorted((r.line_no, r.body) for r in found if r.path.endswith("small.json")) == [(1, "one"), (2, ""), (3, "three")]


def test_a_delivery_reads_its_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = delivered(spark)
    new_warehouse(spark).load_delivery(lines.mapInArrow(seen, lines.schema), fx.jsonpaths(spark))
    assert read.value == lines.count()
