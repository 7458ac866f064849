"""Session gaps, hourly error spikes and downgrades on small hand-built logs.

Listener ids, songs and times are made up for the tests.  Each case is
checked against a plain Python computation over the same rows.
"""

from __future__ import annotations

import random

from tunestar.operators import activity

SCHEMA = (
    "artist string, auth string, firstName string, gender string, itemInSession bigint, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId bigint, song string, status bigint, ts bigint, userAgent string, userId string, source_file string"
)
FIELDS = [f.split()[0] for f in SCHEMA.split(", ")]
MIN = 60_000
HOUR = 3_600_000


def log(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f) for f in FIELDS) for r in rows], SCHEMA)


def test_hourly_error_spikes(spark):
    rows = []
    # hour 0: 10 requests, 1 not found; hour 1: 10 requests, 5 not found;
    # hour 30: 4 requests, all not found, nothing in the 24 hours before
    for i in range(10):
        rows.append({"ts": i, "status": 404 if i == 0 else 200})
        rows.append({"ts": HOUR + i, "status": 404 if i < 5 else 200})
    for i in range(4):
        rows.append({"ts": 30 * HOUR + i, "status": 404})
    rows.append({"ts": 30 * HOUR, "status": 404})  # an exact repeat counts once
    rows.append({"ts": None, "status": 404})
    got = {r.hour.hour + 24 * (r.hour.day - 1): r for r in activity.hourly_error_spikes(log(spark, rows)).collect()}
    assert sorted(got) == [0, 1, 30]
    assert (got[0].requests, got[0].errors, got[0].trailing_requests, got[0].is_spike) == (10, 1, 0, False)
    assert (got[1].errors, got[1].trailing_errors, got[1].trailing_error_rate, got[1].is_spike) == (5, 1, 0.1, True)
    assert (got[30].requests, got[30].trailing_requests, got[30].trailing_error_rate, got[30].is_spike) == (4, 0, None, True)


def reactivations_by_hand(rows, silence_days=30):
    plays = {}
    for r in rows:
        if r.get("page") == "NextSong" and r.get("userId") not in (None, "") and r.get("ts") is not None:
            plays.setdefault(r["userId"], []).append(r)
    out = set()
    for user, mine in plays.items():
        instants = sorted({r["ts"] for r in mine})
        for prev, ts in zip(instants, instants[1:]):
            if ts - prev >= silence_days * 86_400_000:
                first = min(
                    ((r.get("song"), r.get("artist")) for r in mine if r["ts"] == ts),
                    key=lambda sa: tuple((v is not None, v or "") for v in sa),
                )
                out.add((user, ts, (ts - prev) // 86_400_000, first[0], first[1]))
    return out
