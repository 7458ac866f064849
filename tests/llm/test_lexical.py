"""Ranked word search against a plain scoring of all documents."""

import math
import re

import numpy as np

from tunestar.llm import lexical
from tunestar.llm.queries import table

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, items, k=50):
    """Every score computed, then sorted."""
    split = [(i, WORD.findall((t or "").translate(LOWER))) for i, t in docs]
    filled, total = sum(bool(w) for _, w in split), sum(len(w) for _, w in split)
    tf = [(i, len(w), {x: w.count(x) for x in set(w)}) for i, w in split]
    rows = set()
    for item, text in items:
        scores = {}
        for term in set(WORD.findall((text or "").translate(LOWER))):
            df = sum(term in c for _, _, c in tf)
            w = math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1)))
            for place, (doc, n, c) in enumerate(tf):
                if term in c:
                    m = 100 - 50 + 50 * n * filled // total
                    scores[place] = scores.get(place, 0) + w * (10**9 * c[term] // (1000 * c[term] + 20 * m))
        best = sorted((-s, tf[p][0]) for p, s in scores.items() if s > 0)[:k]
        rows |= {(item, r + 1, doc, -s) for r, (s, doc) in enumerate(best)}
    return rows


def test_search_equals_scoring_all_documents(spark, sf01):
    docs, items = table(spark, sf01, "documents"), table(spark, sf01, "benchmark").limit(12)
    found = {tuple(r) for r in lexical.search(docs, items).collect()}
    assert found == plain([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])


def test_odd_rows_ties_and_clashing_columns(spark):
    long = " ".join(f"w{i % 997}" for i in range(200_000))
    docs = [(i, "Red apple") for i in range(9, 0, -1)] + [(20, None), (21, ""), (22, "¡É…é! apple-PIE x"), (23, long), (24, "w5 é")]
    items = [(1, "APPLE apple"), (2, None), (3, "é É"), (4, "zzz"), (5, "w5 w6 red"), (6, "!!")]
    rows = spark.createDataFrame([(i, t, "n", 0) for i, t in docs], "doc_id long, text string, word string, score int")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for k in (3, 50):
        assert {tuple(r) for r in lexical.search(rows.repartition(3), wanted, k).collect()} == plain(docs, items, k)
    assert lexical.search(rows.limit(0), wanted).isEmpty() and lexical.search(rows, wanted.limit(0)).isEmpty()
    twice = lexical.search(rows.union(rows), wanted.union(wanted)).where("item_id = 4 or doc_id = 24").collect()
    assert len(twice) == 4
    unnamed = spark.createDataFrame([(None, "a b"), (1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "a")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in lexical.search(unnamed, asked).orderBy("rank").collect()] == [(None, 1, None), (None, 2, 1)]


def test_reading_stops_only_when_scores_are_final():
    random = np.random.default_rng(3)
    for _ in range(30):
        impacts = [np.sort(random.integers(1, 40, random.integers(1, 900)))[::-1] for _ in range(6)]
        lists = [(random.permutation(900)[: len(i)], i) for i in impacts]
        full = np.zeros(900, np.int64)
        for who, impact in lists:
            full[who] += impact
        docs, scores = lexical.final_scores(lists, 900, 10, 1)
        assert np.array_equal(full[docs], scores)
        assert set(np.flatnonzero(full >= np.sort(full)[-10])) == set(docs)
