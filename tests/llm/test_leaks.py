"""Test items found in documents equal a plain search, items of a few words included."""

import random

from tunestar.llm import decontaminate


def runs(text, width):
    words = text.lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def test_leaks_equal_a_plain_search(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 40, 400]))), "x") for i in range(60)]
    # Short items, made up to be found and not to be found, and long ones cut from documents.
    items = [(i, " ".join(draw.choices(words, k=1 + i % 4))) for i in range(40)]
    items += [(100 + i, " ".join(docs[i][1].upper().split()[5:30])) for i in range(60) if len(docs[i][1].split()) >= 40]
    items += [(200, None), (201, " "), (202, "w1"), (203, "w1")]
    docs += [(60, None, "x"), (61, "", "x"), (62, "w1", "x"), (62, "w1", "x")]
    wanted = []
    for doc, text, _ in docs:
        for item, run in items:
            width = min(5, len((run or "").split()))
            looked_for = runs(run or "", width) if width else set()
            share = len(looked_for & runs(text or "", width)) / len(looked_for) if looked_for else 0.0
            if share >= 0.8:
                wanted.append((doc, item, share))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert sorted(tuple(r) for r in decontaminate.leaks(frame, benchmark).collect()) == sorted(wanted)
    assert decontaminate.leaks(frame.limit(0), benchmark).isEmpty()
    kept = decontaminate.without_leaks(frame, benchmark)
    leaked = {doc for doc, item, _ in wanted if 100 <= item < 200}
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _, _ in docs if d not in leaked)
