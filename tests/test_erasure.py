"""Erased listeners are in no file of the warehouse, and a stop at any step loses no other row."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.plans.warehouse import Warehouse
from tunestar.session import new_workspace
from tunestar.sources import tables


class Stopped(Exception):
    pass


def listeners_in_files(root):
    """Every listener id in any file below the warehouse's folder."""
    found = set()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        for column in {"userId", "user_id"} & set(pq.read_schema(path).names):
            found |= set(pq.ParquetFile(path).read([column]).column(0).to_pylist())
    return found


@pytest.fixture
def filled(spark, sf001):
    """Two loads, so that a listener's rows are in several parts of a table."""
    wh = Warehouse.create(spark, new_workspace(spark, "warehouse"), buckets=2).reset()
    events, records = tables.listen_events(spark, sf001), tables.song_records(spark, sf001)
    early = events.where(F.col("source_file").contains("/2025/09/"))
    wh.load(early, records)
    wh.load_files(events.subtract(early).unionByName(early.where("page = 'Account Closed'")))
    return wh


def test_a_reset_frees_the_storage_that_the_warehouse_made(spark, sf001):
    wh = Warehouse.create(spark, new_workspace(spark, "warehouse"), buckets=2).reset()
    wh.load(tables.listen_events(spark, sf001), tables.song_records(spark, sf001), steps=("staging_songs", "songs"))
    other = Warehouse(spark, wh.root, wh.db, 2, generation=wh.generation)
    assert not other.delete(wh.location("songs")) and wh.table("songs").count()
    assert glob.glob(f"{wh.root}/**/*.parquet", recursive=True)
    wh.reset()
    assert not glob.glob(f"{wh.root}/**/*.parquet", recursive=True)
