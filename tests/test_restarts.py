"""Writes that stop part-way, streams that go on, and keys that stay unique."""

import json

from pyspark.sql import functions as F

from tunestar.functions.keys import surrogate_key
from tunestar.operators.graph import connected_components, pagerank
from tunestar.plans import jobs
from tunestar.plans.warehouse import Warehouse
from tunestar.session import new_workspace
from tunestar.sources import tables


def new_warehouse(spark):
    return Warehouse.create(spark, new_workspace(spark, "warehouse"), buckets=4).reset()


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_half_done_commit_is_written_again_whole(spark, sf001):
    ev, so = tables.listen_events(spark, sf001), tables.song_records(spark, sf001)
    clean, stopped = new_warehouse(spark), new_warehouse(spark)
    clean.resumable_load("run", ev, so)
    # The write of staging_songs stops with some of its files in place.
    stopped.resumable_load("run", ev, so, until="staging_events")
    part = f"{stopped.location('staging_songs')}/load_id=run.stopped"
    stopped.step_rows("staging_songs", ev, so).limit(20).write.parquet(part)
    stopped.resumable_load("run", ev, so)
    for name in ("staging_events", "staging_songs", "songs", "artists", "users", "time"):
        assert same(clean.table(name), stopped.table(name)), name
    assert clean.table("songplays").count() == stopped.table("songplays").count()


def test_a_batch_offered_again_after_its_staging_write_is_staged_once(spark, sf001, monkeypatch):
    ev = tables.listen_events(spark, sf001)
    wh = new_warehouse(spark)
    append = wh.append

    def stop_at_users(name, rows, *load):
        if name == "users":
            raise InterruptedError
        append(name, rows, *load)

    monkeypatch.setattr(wh, "append", stop_at_users)
    try:
        wh.load_files(ev)
    except InterruptedError:
        pass
    monkeypatch.setattr(wh, "append", append)
    wh.load_files(ev)
    wh.load_files(ev)
    assert wh.table("staging_events").count() == ev.count()


def test_a_second_fact_build_continues_the_keys(spark, sf001):
    wh = new_warehouse(spark)
    once = jobs.build_songplays(spark, sf001, wh).count()
    keys = jobs.build_songplays(spark, sf001, wh).agg(F.countDistinct("songplay_id"), F.min("songplay_id"), F.max("songplay_id")).first()
    assert tuple(keys) == (2 * once, 0, 2 * once - 1)


def test_keys_are_unique_with_columns_outside_the_order(spark):
    rows = spark.range(50_000).select((F.col("id") % 100).alias("a"), F.rand(3).alias("x"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        keys = surrogate_key(rows, "k", ["a"]).agg(F.countDistinct("k"), F.min("k"), F.max("k")).first()
        assert tuple(keys) == (50_000, 0, 49_999)
    spark.conf.unset("spark.sql.exchange.reuse")


def test_a_long_chain_is_one_component_and_an_empty_graph_has_no_ranks(spark):
    links = spark.range(129).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(131).withColumnRenamed("id", "node"), links)
    assert sorted(r[0] for r in found.select("component").distinct().collect()) == [0, 130]
    assert pagerank(links.limit(0).withColumn("w", F.lit(1.0))).isEmpty()
