"""Hand-written catalog and log records with their expected star tables.

Names, ids and places are made up for the tests.
"""

from __future__ import annotations

import json

CATALOG = [
    # song_id, title, artist_id, artist_name, location, lat, lon, duration, year
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 200.4, 2001),
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 200.4, 2001),
    ("S2", "Beta", "A1", "Ann", None, None, None, 180.5, 0),
    ("S3", "Gamma", "A2", "Bo", "Lima", -12.5, -77.04, 240.0, 1999),
    ("S4", "Omega", "A3", "Bo", "Pune", 18.52, 73.86, 95.2, 2010),
]

# item, page, userId, firstName, level, ts, song, artist, length
EVENTS = [
    (1, "NextSong", "1", "Ada", "free", 1541289600123, "Alpha", "Ann", 200.4),
    (2, "NextSong", "1", "Ada", "free", 1541289600123, "Alpha", "Ann", 200.4),
    (3, "NextSong", "1", "Ada", "paid", 1546214400000, "Alpha", "Ann", 200.9),
    (4, "NextSong", "2", "Kim", "free", 1609459200000, "Alpha", "Ann", 199.6),
    (5, "NextSong", "2", "Kim", "free", 1582977600000, "Gamma", "Bo", 240.0),
    (6, "NextSong", "2", "Kim", "free", 0, "Gamma", "Ann", 240.0),
    (7, "Home", "", None, "free", 5000, None, None, None),
    (8, "NextSong", None, None, "free", -1, "Alpha", "Ann", 200.4),
    (9, "NextSong", "3", "Lou", "free", None, "Alpha", "Ann", 200.4),
    (10, "NextSong", "4", None, "free", 1541289600123, "Beta", "Ann", 180.5),
    (11, "nextsong", "5", "Max", "free", 6000, "Alpha", "Ann", 200.4),
    (12, "NextSong", "2", "Kim", "free", 7000, None, "Ann", 200.4),
]

LOG_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId",
]


def catalog_json() -> list[str]:
    out = []
    for song_id, title, artist_id, name, loc, lat, lon, duration, year in CATALOG:
        out.append(json.dumps({
            "num_songs": 1, "artist_id": artist_id, "artist_latitude": lat, "artist_longitude": lon,
            "artist_location": loc, "artist_name": name, "song_id": song_id, "title": title,
            "duration": duration, "year": year,
        }))
    return out


def event_json() -> list[str]:
    out = []
    for item, page, user, first, level, ts, song, artist, length in EVENTS:
        record = {"itemInSession": item, "page": page, "userId": user, "firstName": first, "level": level,
                  "ts": ts, "song": song, "artist": artist, "length": length,
                  "lastName": "L", "gender": "F", "sessionId": 10, "location": "X", "userAgent": "ua"}
        out.append(json.dumps(record))
    return out


def landing(spark, log_lines: list[str], song_lines: list[str] | None = None, log_path: str = "incoming/log_data/2018/11/2018-11-04-events.json"):
    rows = [(log_path, i + 1, body) for i, body in enumerate(log_lines)]
    for j, body in enumerate(song_lines or []):
        rows.append((f"incoming/song_data/A/B/C/TR{j:04d}.json", 1, body))
    return spark.createDataFrame(rows, "path string, line_no bigint, body string")


def jsonpaths(spark, columns=LOG_COLUMNS):
    return spark.createDataFrame([(i + 1, f"$['{c}']") for i, c in enumerate(columns)], "ordinal int, path string")


EXPECTED_SONGPLAYS = [
    (0, "1970-01-01 00:00:00", "2", "free", "S3", "A1"),
    (1, "2018-11-04 00:00:00.123", "1", "free", "S1", "A1"),
    (2, "2018-11-04 00:00:00.123", "4", "free", "S2", "A1"),
    (3, "2018-12-31 00:00:00", "1", "paid", "S1", "A1"),
    (4, "2020-02-29 12:00:00", "2", "free", "S3", "A2"),
    (5, "2020-02-29 12:00:00", "2", "free", "S3", "A3"),
]

EXPECTED_TIME = [
    ("1969-12-31 23:59:59.999", 23, 31, 1, 12, 1969, 3),
    ("1970-01-01 00:00:00", 0, 1, 1, 1, 1970, 4),
    ("1970-01-01 00:00:07", 0, 1, 1, 1, 1970, 4),
    ("2018-11-04 00:00:00.123", 0, 4, 44, 11, 2018, 0),
    ("2018-12-31 00:00:00", 0, 31, 1, 12, 2018, 1),
    ("2020-02-29 12:00:00", 12, 29, 9, 2, 2020, 6),
    ("2021-01-01 00:00:00", 0, 1, 53, 1, 2021, 5),
]

EXPECTED_USERS = {
    ("1", "Ada", "L", "F", "free"), ("1", "Ada", "L", "F", "paid"), ("2", "Kim", "L", "F", "free"),
    ("3", "Lou", "L", "F", "free"), ("5", "Max", "L", "F", "free"),
}
EXPECTED_SONGS = {("S1", "Alpha", "A1", 2001, 200), ("S2", "Beta", "A1", 0, 180), ("S3", "Gamma", "A2", 1999, 240), ("S4", "Omega", "A3", 2010, 95)}
EXPECTED_ARTISTS = {("A1", "Ann", "Oslo", 59, 10), ("A1", "Ann", None, None, None), ("A2", "Bo", "Lima", -12, -77), ("A3", "Bo", "Pune", 18, 73)}
