"""Late plays of delivered log files, made up for the test."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tunestar.functions.text import delivery_day

HOUR = 3_600_000
NOON = 1_762_516_800_000  # 2025-11-07 12:00 UTC


def deliver(folder, n, times):
    name = f"log_data/2025/11/2025-11-07-events-{n:03d}.json"
    path = folder / f"{n:03d}.parquet"
    pq.write_table(pa.table({"page": ["NextSong"] * len(times), "ts": pa.array(times, pa.int64()), "source_file": [name] * len(times)}), path)
    os.utime(path, (1_762_600_000 + n, 1_762_600_000 + n))


def jobs_so_far(spark, group):
    spark.sparkContext.setJobGroup(group, "marks the place in the numbering of jobs")
    spark.range(1).write.format("noop").mode("overwrite").save()
    spark.sparkContext._jsc.clearJobGroup()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_delivery_day_is_searched_once_a_row(spark):
    names = ["a/2025-11-07-events.json", "2025-11-08/2025-11-09.json", "none", "", None]
    days = spark.createDataFrame([(n,) for n in names], "source_file string")
    assert [r[0] for r in days.select(delivery_day()).collect()] == [datetime.date(2025, 11, 7), datetime.date(2025, 11, 8), None, None, None]
    assert delivery_day()._jc.toString().count("regexp") == 1
    assert days.where(delivery_day() > F.lit(datetime.date(2025, 11, 7))).count() == 1
