"""Loader cases: framing, key matching, type coercion and failures."""

import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tests import fixtures as fx
from tunestar.plans.warehouse import Warehouse, quarantine_load, staged_load
from tunestar.session import new_workspace
from tunestar.sources import json_lines

FAILS = (PySparkException, Py4JJavaError)


def _event(**kw):
    base = {"artist": "Ann", "auth": "Logged In", "firstName": "Ada", "gender": "F", "itemInSession": 0,
            "lastName": "L", "length": 200.4, "level": "free", "location": "X", "method": "PUT",
            "page": "NextSong", "registration": 1540919166796.0, "sessionId": 10, "song": "Alpha",
            "status": 200, "ts": 1541289600123, "userAgent": "ua", "userId": "1"}
    base.update(kw)
    return base


def _load_events(spark, bodies):
    return json_lines.load_mapped(fx.landing(spark, bodies), fx.jsonpaths(spark)).collect()


def test_nested_folders_and_blank_lines(spark, tmp_path):
    deep = tmp_path / "log_data" / "2018" / "11"
    deep.mkdir(parents=True)
    (deep / "a.json").write_text(json.dumps(_event()) + "\n\n   \n" + json.dumps(_event(itemInSession=1)) + "\n")
    (tmp_path / "log_data" / "b.json").write_text("﻿" + json.dumps(_event(itemInSession=2)) + "\r\n")
    lines = json_lines.read_lines(spark, str(tmp_path))
    rows = json_lines.load_mapped(lines, fx.jsonpaths(spark)).collect()
    assert sorted(r.itemInSession for r in rows) == [0, 1, 2]


def test_keys_any_order_unknown_and_missing(spark):
    body = json.dumps({"zzz": 1, "userId": "7", "page": "Home", "ts": 5})
    (row,) = _load_events(spark, [body])
    assert row.userId == "7" and row.page == "Home" and row.ts == 5 and row.artist is None


def test_key_case_matters_for_catalog(spark):
    body = json.dumps({"num_songs": 1, "artist_id": "A1", "artist_name": "Ann", "song_id": "S9", "Title": "x", "duration": 1.0, "year": 1})
    (row,) = json_lines.load_auto(fx.landing(spark, [], [body])).collect()
    assert row.title is None and row.song_id == "S9"


def test_quoted_numbers_and_numbers_as_text(spark):
    (row,) = _load_events(spark, [json.dumps(_event(status=200, userId=7, sessionId="12"))])
    assert row.status == "200" and row.userId == "7" and row.sessionId == 12


def test_empty_user_and_trailing_blank(spark):
    (row,) = _load_events(spark, [json.dumps(_event(userId="", song="Alpha "))])
    assert row.userId == "" and row.song == "Alpha"


def test_fraction_cut(spark):
    (row,) = _load_events(spark, [json.dumps(_event(registration=1540919166796.9, length=-0.7))])
    assert int(row.registration) == 1540919166796 and int(row.length) == 0


def test_nested_path(spark):
    cols = list(fx.LOG_COLUMNS)
    paths = spark.createDataFrame(
        [(i + 1, "$.n.a[1]" if c == "artist" else f"$['{c}']") for i, c in enumerate(cols)], "ordinal int, path string"
    )
    body = json.dumps({**_event(), "n": {"a": ["x", "deep"]}})
    (row,) = json_lines.load_mapped(fx.landing(spark, [body]), paths).collect()
    assert row.artist == "deep"


def test_short_path_list_fails_before_any_job(spark):
    paths = fx.jsonpaths(spark, fx.LOG_COLUMNS[:17])
    with pytest.raises(ValueError):
        json_lines.load_mapped(fx.landing(spark, [json.dumps(_event())]), paths)


@pytest.mark.parametrize(
    "body,reason",
    [
        (json.dumps(_event(sessionId=40000)), "out of range"),
        (json.dumps(_event(method="POST")), "too wide"),
        (json.dumps(_event(gender="é")), "too wide"),
        (json.dumps(_event(itemInSession=1.5)), "not whole"),
        ('{"bad', "malformed"),
        (json.dumps(_event()) + json.dumps(_event()), "several objects"),
        ('{"page": "Home", "page": "Home"}', "repeated key"),
        ('{"length": NaN}', "malformed"),
    ],
)
def test_bad_line_reasons_and_strict_failure(spark, body, reason):
    lines = fx.landing(spark, [json.dumps(_event()), body])
    report = {(r.line_no, r.accepted, r.reason) for r in json_lines.line_report(lines, fx.jsonpaths(spark)).collect()}
    assert report == {(1, True, None), (2, False, reason)}
    with pytest.raises(FAILS):
        json_lines.load_mapped(lines, fx.jsonpaths(spark)).collect()


def test_failed_load_leaves_table_unchanged(spark):
    wh = Warehouse.create(spark, new_workspace(spark, "wh"), buckets=2).reset()
    good = fx.landing(spark, [json.dumps(_event())], fx.catalog_json())
    staged_load(wh, good, fx.jsonpaths(spark))
    bad = fx.landing(spark, [json.dumps(_event()), json.dumps(_event(sessionId=40000))])
    with pytest.raises(FAILS):
        staged_load(wh, bad, fx.jsonpaths(spark))
    assert wh.table("staging_events").count() == 1


def test_quarantine_keeps_good_rows_and_bad_lines(spark):
    wh = Warehouse.create(spark, new_workspace(spark, "wh"), buckets=2).reset()
    lines = fx.landing(spark, [json.dumps(_event()), "{oops", "   "], fx.catalog_json())
    q = quarantine_load(wh, lines, fx.jsonpaths(spark))
    assert [(r.line_no, r.body, r.reason) for r in q.collect()] == [(2, "{oops", "malformed")]
    assert wh.table("staging_events").count() == 1
    assert wh.table("staging_songs").count() == 5


def test_null_title_fails_songs_but_keeps_earlier_tables(spark):
    wh = Warehouse.create(spark, new_workspace(spark, "wh"), buckets=2).reset()
    no_title = json.dumps({"num_songs": 1, "artist_id": "A9", "artist_name": "Zed", "song_id": "S9", "duration": 1.0, "year": 1})
    lines = fx.landing(spark, fx.event_json(), fx.catalog_json() + [no_title])
    staged_load(wh, lines, fx.jsonpaths(spark))
    from tunestar.operators import star

    wh.append("users", star.build_users(wh.table("staging_events")))
    with pytest.raises(FAILS):
        wh.append("songs", star.build_songs(wh.table("staging_songs")))
    assert wh.table("users").count() == 5
    assert wh.table("songs").count() == 0
