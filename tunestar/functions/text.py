"""Predicates and text helpers shared by the log reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_play(page: Column | str = "page") -> Column:
    """A song play: the page, trailing blanks removed, is exactly NextSong.

    Case counts, so a misspelled ``nextsong`` is not a play.  The prefix
    test is implied by the exact one; it is there because parquet scans can
    evaluate it (the trimmed comparison cannot be pushed down).
    """
    p = col(page)
    return p.startswith(PLAY_PAGE) & (F.rtrim(p) == F.lit(PLAY_PAGE))


def is_listener(user: Column | str = "userId") -> Column:
    """A known listener: a non-NULL, non-empty user id."""
    u = col(user)
    return u.isNotNull() & (u != F.lit(""))


def platform(user_agent: Column | str = "userAgent") -> Column:
    """Client platform: the text after the first '(' up to ';' or ')'.

    NULL when the agent is NULL or has no '('.
    """
    ua = col(user_agent)
    part = F.regexp_extract(ua, r"\(([^;)]*)", 1)
    return F.when(F.instr(ua, "(") > 0, F.trim(part))


def delivery_day(source_file: Column | str = "source_file") -> Column:
    """The YYYY-MM-DD date in a delivered file's name."""
    # The name is searched once a row, also in filters, which repeat what a condition names twice.
    return F.get(F.regexp_extract_all(col(source_file), F.lit(r"\d{4}-\d{2}-\d{2}"), F.lit(0)), F.lit(0)).cast("date")
