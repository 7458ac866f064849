"""URL filtering: rules first, then a classifier of the words in host and path.

Hosts run words together (``cheappills``).  A unigram Viterbi search splits
them into the most probable words, with word frequencies counted over the
pages' own text.  Multinomial naive Bayes, trained on the URLs that the rules
decide, then scores the words of host and path and judges the rest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.tables import stored
from tunestar.llm.text import Remembered

PLACES = 1 << 18
LONGEST = 24
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(urls: DataFrame) -> DataFrame:
    """Add host (after the first ``://``, A-Z in lower case) and path (up to ``?`` or ``#``); both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({"host": F.translate(F.regexp_extract(url, pattern, 1), CAPITALS, SMALL), "path": F.regexp_extract(url, pattern, 2)})


def rule_columns(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, its verdict) of the longest rule that fits, else null.

    A rule such as ``example.com/en/`` fits the host, its subdomains and all
    paths that start with its own.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit("/" + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def word_costs(texts: DataFrame, urls: DataFrame) -> dict[str, float]:
    """-log of the frequency in column ``html``, markup left out, of every word that occurs within a host or path of ``urls``."""
    plain = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b[^>]*>.*?</\1>", " "), "<[^>]*>", " ")
    each = texts.select(F.explode(F.split(F.lower(plain), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = stored(each.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "url-words")
    sums = counts.agg(F.sum("n").alias("total"), F.max(F.length("word")).alias("longest")).first()
    letters = F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit(r"\p{L}+"), F.lit(0))
    runs = urls.select(F.explode(letters).alias("run")).distinct()
    starts = runs.select("run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("start"))
    lengths = F.sequence(F.lit(1), F.least(F.length("run") - F.col("start") + 1, F.lit(sums["longest"] or 1)))
    pieces = starts.select("run", "start", F.explode(lengths).alias("length")).select(F.substring("run", F.col("start"), F.col("length")).alias("word"))
    return {r["word"]: math.log(sums["total"] / r["n"]) for r in counts.join(pieces.distinct(), "word", "left_semi").collect()}


def segmented(text: str, costs: dict[str, float]) -> list[str]:
    """The most probable split of ``text`` into words.  An unknown word costs more with every letter."""
    unknown = math.log(10) + max(costs.values(), default=10.0)
    longest = max(LONGEST, max(map(len, costs), default=0))
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(min(
            (best[start][0] + costs.get(text[start:end], unknown + 2.3 * (end - start)), start) for start in range(max(0, end - longest), end)
        ))
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def url_words(host: str, path: str, split: Remembered) -> list[str]:
    """Words of host and path, marked by where they stand; numbers are alike."""
    found = []
    for mark, text in (("h", host), ("p", path.lower())):
        for run in re.findall(r"[^\W\d_]+|\d+", text):
            found += [f"{mark}0"] if run[0].isdigit() else [mark + w for w in split[run]]
    return found


@dataclass
class UrlModel:
    """Word costs for splitting, and the log odds of ``block`` overall and by hashed word."""

    costs: dict[str, float]
    prior: float
    odds: np.ndarray


def fit(urls: DataFrame, pages: DataFrame) -> UrlModel:
    """Count the words of the URLs with a verdict (host, path, verdict), all of them."""
    costs, judged = word_costs(pages, urls), urls.where("verdict is not null")
    shared = judged.sparkSession.sparkContext.broadcast(costs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Remembered(lambda text: segmented(text, shared.value))
        counts = np.zeros((2, PLACES + 1), np.int64)
        for batch in batches:
            for host, path, verdict in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "verdict"))):
                side = counts[int(verdict == "block")]
                side[PLACES] += 1
                for word in url_words(host, path, split):
                    side[crc32(word.encode()) % PLACES] += 1
        side, place = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(side), pa.array(place), pa.array(counts[side, place])], names=["side", "place", "n"])

    sums = judged.select("host", "path", "verdict").mapInArrow(run, "side bigint, place bigint, n bigint").groupBy("side", "place").agg(F.sum("n").alias("n"))
    counts = np.ones((2, PLACES + 1))
    for row in sums.collect():  # at most 2 * (PLACES + 1) rows
        counts[row["side"], row["place"]] += row["n"]
    seen = (counts[:, :PLACES] > 1).any(axis=0)
    totals = np.where(seen, counts[:, :PLACES], 0).sum(axis=1) + 1
    odds = np.where(seen, np.log(counts[1, :PLACES] / totals[1]) - np.log(counts[0, :PLACES] / totals[0]), 0.0)
    return UrlModel(costs, float(np.log(counts[1, PLACES] / counts[0, PLACES])), odds.astype(np.float32))


def judge(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add host, path, rule, verdict and block_odds to rows with url and html.

    ``rules`` are (``host/path``, ``allow`` or ``block``).  Where none fits,
    the verdict is ``block`` if the classifier's log odds are above 0.
    Columns of the input with the added names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "block_odds"]
    urls = host_and_path(pages.drop(*added, "html"))
    rule, ruled = rule_columns(rules)
    urls = urls.withColumns({"rule": rule, "verdict": ruled})
    shared = pages.sparkSession.sparkContext.broadcast(fit(urls, pages.select("html")))

    @F.pandas_udf("double")
    def block_odds(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        model = shared.value
        split = Remembered(lambda text: segmented(text, model.costs))
        places = ([crc32(w.encode()) % PLACES for w in url_words(h, p, split)] for h, p in zip(hosts, paths))
        return pd.Series([model.prior + float(model.odds[p].sum()) for p in places], dtype="float64")

    judged = urls.withColumn("block_odds", block_odds("host", "path"))
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("block_odds") > 0, "block").otherwise("allow")))
