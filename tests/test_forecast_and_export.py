"""Hourly forecasts, and copies of the data held about listeners."""

import glob
import json
import re

from tunestar.operators.forecast import HOUR_MS, forecast_hourly_plays

START = 1_763_942_400_000  # 2025-11-24 00:00 UTC


def test_a_steady_week_is_forecast_from_earlier_rows_only(spark):
    """Made-up log: a play in each even hour of a day for five weeks, and three in each hour of the coming one."""
    past = [("NextSong ", START - h * HOUR_MS, str(h)) for h in range(1, 5 * 168 + 1) if h % 2 == 0]
    coming = [("NextSong", START + h * HOUR_MS + k, "7") for h in range(168) for k in (0, 1, HOUR_MS - 1)]
    odd = [("NextSong", None, "1"), ("nextsong", START - 1, "1"), ("NextSong", 5, "1"), past[0]]
    schema = "page string, ts long, userId string"
    with_later = forecast_hourly_plays(spark.createDataFrame(past + coming + odd, schema)).orderBy("hour").collect()
    without = forecast_hourly_plays(spark.createDataFrame(past + odd, schema)).orderBy("hour").collect()
    assert [r.plays for r in with_later] == [3] * 168 and [r.plays for r in without] == [0] * 168
    assert [r.forecast for r in with_later] == [r.forecast for r in without]
    even, uneven = {round(r.forecast, 3) for r in without[::2]}, {round(r.forecast, 3) for r in without[1::2]}
    assert len(even) == len(uneven) == 1 and min(even) > max(uneven) >= 0
    empty = forecast_hourly_plays(spark.createDataFrame([], schema)).collect()
    assert len(empty) == 168 and {(r.plays, r.forecast) for r in empty} == {(0, 0.0)}
