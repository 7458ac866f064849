"""The hand-written records, from JSON lines through all five star tables."""

from tests import fixtures as fx
from tunestar.functions.dates import format_millis
from tunestar.operators import quality, star
from tunestar.sources import json_lines


def _staged(spark, fraction="cut"):
    from tunestar.functions import conform as cf

    lines = fx.landing(spark, fx.event_json(), fx.catalog_json())
    ev = json_lines.load_mapped(lines, fx.jsonpaths(spark))
    so = json_lines.load_auto(lines)
    if fraction == "round":
        recs = json_lines.mapped_records(lines, json_lines.path_list(fx.jsonpaths(spark)))
        ev = cf.conform(recs.select(*cf.specs.STAGING_EVENTS.names), cf.specs.STAGING_EVENTS, cf.ROUND)
        so = cf.conform(json_lines.auto_records(lines).select(*cf.specs.STAGING_SONGS.names), cf.specs.STAGING_SONGS, cf.ROUND)
    return ev, so


def _fact_rows(fact):
    return sorted(
        (r.songplay_id, r.t.rstrip("0").rstrip(".") if "." in r.t else r.t, r.user_id, r.level, r.song_id, r.artist_id)
        for r in fact.select("*", format_millis(fact.start_time).alias("t")).collect()
    )


def _expected(rows):
    out = []
    for k, t, u, lvl, s, a in rows:
        full = t if "." in t else t + ".000"
        out.append((k, full.rstrip("0").rstrip("."), u, lvl, s, a))
    return sorted(out)


def test_staging_counts(spark):
    ev, so = _staged(spark)
    assert ev.count() == 12
    assert so.count() == 5


def test_songplays_cut(spark):
    ev, so = _staged(spark)
    songs, artists = star.build_songs(so), star.build_artists(so)
    fact = star.build_songplays(ev, songs, artists)
    assert _fact_rows(fact) == _expected(fx.EXPECTED_SONGPLAYS)
    assert {(r.session_id, r.location, r.user_agent) for r in fact.collect()} == {(10, "X", "ua")}


def test_songplays_rounded(spark):
    ev, so = _staged(spark, "round")
    fact = star.build_songplays(ev, star.build_songs(so), star.build_artists(so))
    rows = {(r.user_id, r.level, r.song_id, r.artist_id) for r in fact.collect()}
    assert ("2", "free", "S1", "A1") in rows
    assert ("1", "paid", "S1", "A1") not in rows
    assert sorted(r.songplay_id for r in fact.collect()) == list(range(fact.count()))


def test_time(spark):
    ev, _ = _staged(spark)
    t = star.build_time(ev)
    got = sorted(
        (r.s.rstrip("0").rstrip("."), r.hour, r.day, r.week, r.month, r.year, r.weekday)
        for r in t.select("*", format_millis(t.start_time).alias("s")).collect()
    )
    want = sorted(((s if "." in s else s + ".000").rstrip("0").rstrip("."), *rest) for s, *rest in fx.EXPECTED_TIME)
    assert got == want


def test_dimensions(spark):
    ev, so = _staged(spark)
    assert {tuple(r) for r in star.build_users(ev).collect()} == fx.EXPECTED_USERS
    assert {(r[0], r[1], r[2], r[3], int(r[4])) for r in star.build_songs(so).collect()} == fx.EXPECTED_SONGS
    got = {
        (r[0], r[1], r[2], None if r[3] is None else int(r[3]), None if r[4] is None else int(r[4]))
        for r in star.build_artists(so).collect()
    }
    assert got == fx.EXPECTED_ARTISTS


def test_checks(spark):
    ev, so = _staged(spark)
    songs, artists = star.build_songs(so), star.build_artists(so)
    t = {"users": star.build_users(ev), "songs": songs, "artists": artists, "time": star.build_time(ev),
         "songplays": star.build_songplays(ev, songs, artists)}
    repeats = {(r.table_name, r.key_value) for r in quality.check_unique(t).collect()}
    assert repeats == {("users", "1"), ("artists", "A1")}
    orphans = {(r.key_name, r.missing_value, r.fact_rows) for r in quality.check_foreign_keys(t).collect()}
    assert orphans == {("user_id", "4", 1)}
    nulls = {(r.table_name, r.column_name): r.null_count for r in quality.check_not_null(t).collect()}
    assert len(nulls) == 18 and set(nulls.values()) == {0}
