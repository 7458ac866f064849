"""Sketch error bounds, graph jobs against brute force, model quality."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tunestar.functions.text import is_listener, is_play
from tunestar.operators import approx, graph
from tunestar.sources import tables


def test_approx_daily_listeners_within_bound(spark, sf01):
    ev = tables.listen_events(spark, sf01)
    est = {r.day: r.listeners_estimate for r in approx.approx_daily_listeners(ev).collect()}
    exact = {
        r.day: r.n
        for r in ev.where(F.col("ts").isNotNull())
        .groupBy(F.timestamp_add("MILLISECOND", F.col("ts"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).cast("date").alias("day"))
        .agg(F.countDistinct(F.when(is_listener("userId"), F.col("userId"))).alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_quantiles_within_rank_bound(spark, sf01):
    ev = tables.listen_events(spark, sf01)
    lengths = sorted(r[0] for r in ev.where(is_play() & F.col("length").isNotNull()).select("length").collect())
    n = len(lengths)
    for r in approx.approx_play_length_quantiles(ev).collect():
        target = math.ceil(r.q * n)
        lo = lengths.index(r.length_seconds) + 1
        hi = n - lengths[::-1].index(r.length_seconds)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_songs_keeps_every_heavy_song(spark, sf01):
    ev = tables.listen_events(spark, sf01)
    plays = ev.where(is_play() & F.col("song").isNotNull()).select(F.rtrim("song").alias("s"), F.rtrim("artist").alias("a"))
    n = plays.count()
    exact = {(r.s, r.a): r.c for r in plays.groupBy("s", "a").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {(r.song, r.artist): r.plays_estimate for r in approx.approx_top_songs(ev).collect()}
    assert {k for k, c in exact.items() if c >= 0.001 * n} <= got.keys()
    assert all(exact[k] >= 0.0005 * n and abs(v - exact[k]) <= 0.0005 * n for k, v in got.items())


def test_block_co_listening_matches_brute_force_with_a_hot_listener(spark):
    # Made-up listeners and artists; listener "hot" plays every artist.
    rows = [("hot", f"art{i:02d}") for i in range(40)]
    rows += [(f"u{j}", f"art{(j * 7 + k) % 40:02d}") for j in range(30) for k in range(5)]
    pairs = spark.createDataFrame(rows, "userId string, artist string").distinct()
    got = {(r.artist_a, r.artist_b): r.shared for r in graph.co_listening_counts(pairs, 3, 4).collect()}
    by_user = defaultdict(set)
    for u, a in set(rows):
        by_user[u].add(a)
    want = defaultdict(int)
    for arts in by_user.values():
        for a in arts:
            for b in arts:
                if a < b:
                    want[(a, b)] += 1
    assert got == dict(want)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 1.0), ("c", "e", 3.0), ("e", "e", 1.0), ("b", "f", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r.node: r.rank for r in graph.pagerank(df, tol=1e-10).collect()}
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for s, d, w in edges:
        out[s] += w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-4 * r[idx[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_computes_its_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    edges = spark.range(40).selectExpr("id AS src", "(id * 7 + 1) % 40 AS dst", "1.0D AS w")
    assert graph.pagerank(edges.mapInArrow(seen, edges.schema)).count() == 40
    assert computed.value == 40


def busy_listeners(spark):
    """Made-up plays: four listeners play all of 300 artists, the others three neighbours each."""
    plays = [(f"all{u}", f"a{a:03}") for u in range(4) for a in range(300)] + [(f"u{u}", f"a{(u + k) % 300:03}") for u in range(300) for k in range(3)]
    return spark.createDataFrame([("NextSong", user, artist) for user, artist in plays], "page string, userId string, artist string")


def test_the_busiest_listeners_list_no_pairs_but_count(spark, monkeypatch):
    listed, count = [], graph.co_listening_counts

    def counted(*args):
        listed.append(count(*args).count())
        return count(*args)

    monkeypatch.setattr(graph, "co_listening_counts", counted)
    found = {(r.artist_a, r.artist_b): r.shared for r in graph.artist_co_listening_pairs(busy_listeners(spark)).collect()}
    wanted = {tuple(sorted((f"a{a:03}", f"a{(a + k) % 300:03}"))): 7 - k for a in range(300) for k in (1, 2)}
    assert found == wanted
    assert listed == [len(wanted)]


def test_communities_are_joined_by_number_not_by_name(spark, monkeypatch):
    kinds, joined = [], graph.connected_components

    def seen(nodes, edges):
        kinds.extend(kind for _, kind in nodes.dtypes + edges.dtypes)
        return joined(nodes, edges)

    monkeypatch.setattr(graph, "connected_components", seen)
    found = graph.artist_listener_components(busy_listeners(spark)).collect()
    assert len(found) == 300 and {(r.component, r.component_size) for r in found} == {("a000", 300)}
    assert set(kinds) == {"bigint"}


def test_components_match_union_find(spark):
    nodes = spark.createDataFrame([(c,) for c in "abcdefgh"], "node string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("e", "f"), ("g", "f")], "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e", "g": "e", "h": "h"}


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))
