"""Corpus operators on small made-up rows, odd ones included, and against brute-force versions."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunestar.llm import decontaminate, extraction, lm, mixing, neardup, neighbours, quality, queries, sanitise, text, urls, warc
from tunestar.session import new_workspace

DOCS = "doc_id bigint, text string, source string, note string"
LONG = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, repeated and one very long text, with a column that no operator knows."""
    edited = LONG.replace("word30 ", "other ")
    rows = [(1, LONG, "b", "x"), (2, LONG, "b", None), (2, LONG, "b", None), (3, edited, "a", ""), (4, None, None, "n"), (5, "", "a", "e"),
            (6, "one two", "c", ""), (None, "one  two", None, ""), (7, " ".join(f"very{i}" for i in range(60_000)), "a", "long")]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {(r.doc_id, r.class_id, r.copies) for r in neardup.near_duplicates(odd_docs).collect()}
    assert found == {(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 4, 1), (5, 5, 1), (6, 6, 2), (None, 6, 2), (7, 7, 1)}
    kept = neardup.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7]


def test_near_duplicate_classes_equal_brute_force(spark, sf01):
    docs = queries.table(spark, sf01, "documents")
    words = {r.doc_id: (r.text or "").lower().encode().split() for r in docs.collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in words.items() if w}
    holders, top = {}, {i: i for i in words}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, own in sorted(sets.items()):
        for j in {j for s in own for j in holders.get(s, ())}:
            both = len(own & sets[j])
            if both >= 0.8 * (len(own) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                top[b] = a
        for s in own:
            holders.setdefault(s, []).append(i)
    assert {r.doc_id: r.class_id for r in neardup.near_duplicates(docs).collect()} == {i: root(i) for i in words}


def test_texts_like_a_shortened_copy_only_join_its_class(spark):
    random = np.random.default_rng(4)

    def shortened(parts, run):
        """Without two runs of ``run`` parts each."""
        one, two = sorted(random.choice(len(parts) // run, 2, replace=False) * run)
        return parts[:one] + parts[one + run : two] + parts[two + run :]

    original = [" ".join(f"w{15 * k + i}" for i in range(15)) for k in range(40)]
    copies = [shortened(original, 3) for _ in range(400)]
    # 0.85 like their copy, 0.70 like the original.
    texts = {" ".join(t): None for t in [original, *copies, *(shortened(copy, 2) for copy in copies[:20])]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.class_id, r.copies) for r in neardup.near_duplicates(docs).collect()} == {(0, len(texts))}


def test_a_tile_returns_fewer_links_than_texts_however_many_pairs_are_alike():
    """Made-up texts: three groups of near copies, all pairs within a group similar, and texts just below the threshold."""
    texts = []
    for group in range(3):
        words = [f"g{group}w{i}" for i in range(300)]
        texts += [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 300, 5)]
        texts.append(" ".join([w for i, w in enumerate(words) if i % 100 > 25]))
    ids = np.arange(len(texts))
    raw = text.raw_texts(pa.array(texts))
    sketch = text.mixed(neardup.bands_of(*text.weighted_shingles(raw, text.hash_memory()), len(raw))[2]).astype(np.uint8)
    every = pa.array(np.ones(len(texts), bool))
    tile = pa.table({"id": ids, "component": ids, "outside": every, "asks": every, "answers": every, "sketch": [x.tobytes() for x in sketch], "text": texts})
    links = neardup.links_of_tile(tile, 0.8).to_pylist()
    assert len(links) == 3 * 59
    assert all(link["src"] // 61 == link["dst"] // 61 and 60 not in (link["src"] % 61, link["dst"] % 61) for link in links)


def test_registers_agree_as_often_as_the_weighted_similarity_says():
    one, two = {1: 1, 2: 5, 3: 2, 4: 1, 5: 9}, {2: 4, 3: 2, 4: 6, 5: 3, 6: 2}
    shared = one.keys() & two.keys()
    expected = sum(1 / sum(max(one.get(y, 0) / one[x], two.get(y, 0) / two[x]) for y in one | two) for x in shared)
    drawn = []
    for seed in range(0, 4000 * 100, 100):
        first, second = ((np.zeros(5, np.int64), text.mixed(np.array(list(s), np.uint64) + np.uint64(seed)), np.array(list(s.values()), float)) for s in (one, two))
        drawn.append((neardup.registers(*first, 1, 8) == neardup.registers(*second, 1, 8)).mean())
    assert abs(np.mean(drawn) - expected) < 0.015


def test_near_duplicates_of_an_empty_table(odd_docs):
    assert neardup.near_duplicates(odd_docs.limit(0)).isEmpty() and neardup.one_of_each(odd_docs.limit(0)).isEmpty()


def test_copies_that_repeat_a_line_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words + 9 * words[40:60]))], "doc_id long, text string")
    assert {(r.doc_id, r.class_id) for r in neardup.near_duplicates(docs).collect()} == {(1, 1), (2, 1)}


def test_test_items_are_found_inside_long_texts(spark, odd_docs):
    items = [(10, "very100 very101 very102 very103 very104 very105 very106"), (11, "word1 word9 word3 word4 word5 word6"), (12, "one two"), (13, None), (None, LONG.upper())]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = sorted(((r.doc_id, r.item_id, r.containment) for r in decontaminate.leaks(odd_docs, benchmark).collect()), key=str)
    assert [x[:2] for x in found if x[2] == 1.0] == [(1, None), (2, None), (2, None), (6, 12), (7, 10), (None, 12)]
    assert {r.doc_id for r in decontaminate.without_leaks(odd_docs, benchmark).collect()} <= {3, 4, 5, 6, None}
    assert decontaminate.leaks(odd_docs, benchmark.limit(0)).isEmpty()


def test_quality_model_tells_grades_apart():
    random = np.random.default_rng(1)
    plain = [f"w{i}" for i in range(400)]
    texts, grades = [], []
    for n in range(900):
        words = list(random.choice(plain, 80))
        grade = (0, 1, 2, 2)[n % 4]
        texts.append(" ".join(w.upper() + "!!" if grade == 0 else w for w in words + ["insult"] * (grade == 1)).encode())
        grades.append(grade)
    model = quality.train(texts[:600], np.array(grades[:600]))
    tails = model.tails(quality.scores(texts[600:], model, quality.weight_memory(model)))
    assert ((tails > 0.5).sum(axis=1) == grades[600:]).mean() > 0.97
    assert np.all(np.diff(model.thresholds) > 0)


def test_personal_data_spans_and_revealing_terms(spark):
    # Made-up contact data.
    texts = ["a@b.com_x@y.co.uk", "é😀 1.2.3.4 and 300.1.1.1", "4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (555) 123-4567", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in sanitise.sanitised(rows).orderBy("doc_id").collect()] == [
        "[EMAIL][EMAIL]", "é😀 [IP] and 300.1.1.1", "[CARD] or 4111 1111 1111 1112", "[PHONE]", None, ""]
    told = [(i, f"note{i} from zorblax writes jo@x.org about thing{i} now") for i in range(5)] + [(i, f"from the thing{i} about it, line {i} now") for i in range(5, 60)]
    clean = {r.doc_id: r.text for r in sanitise.sanitised(spark.createDataFrame(told, "doc_id long, text string")).collect()}
    assert "zorblax" not in clean[0] and "[EMAIL]" in clean[0] and "about" in clean[0]
    assert clean[30] == told[30][1]


def test_terms_far_from_what_they_reveal_are_removed_everywhere(spark):
    # Made-up letters.
    filler = " ".join(f"line{k}" for k in range(60))
    told = [(i, f"zorblax greets you{i} {filler} zorblax again {filler} write to jo@x.org" + f" by day{i}") for i in range(5)]
    told += [(i, f"greets you{i} {filler} again write to us by day{i}") for i in range(5, 60)]
    clean = {r.doc_id: r.text for r in sanitise.sanitised(spark.createDataFrame(told, "doc_id long, text string")).collect()}
    assert clean[0] == told[0][1].replace("zorblax", "").replace("jo@x.org", "[EMAIL]")
    assert clean[30] == told[30][1]


def test_mix_meets_targets_and_repeats_itself(spark, sf01, odd_docs):
    docs = queries.table(spark, sf01, "documents")
    mix = mixing.mixed(docs)
    for r in mix.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert math.isclose(r.taken, r.target, rel_tol=0.03)
    assert mix.where("taken > 3 * size").isEmpty()
    again = mixing.mixed(docs.repartition(5))
    assert mix.select("doc_id", "taken").exceptAll(again.select("doc_id", "taken")).isEmpty()
    assert mixing.mixed(odd_docs).count() == odd_docs.count()
    assert mixing.mixed(odd_docs.limit(0)).isEmpty()


def test_archives_give_back_every_payload(spark):
    page = "<p>" + "same payload " * 20 + "\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(3, "http://a/x y", page), (1, None, page), (2, "http://b/", page), (4, "http://c/", "short"), (5, "", "short"), (6, "http://d/", None)]
    path = new_workspace(spark, "archives")
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert bytes(found[1].payload).decode() == page and found[3].url == "http://a/x y" and found[3].payload_bytes == len(page)


def test_main_text_leaves_out_everything_around_it():
    page = """<title>T</title><header>Site<ul><li>A</ul></header><div id="cookie-notice">We use cookies</div><main><h1>Title</h1>
    <p>Long text, <i>with</i> emphasis &amp; so on.<p>Second<br>line<section class="comments"><p>Nice one!</section></main><aside>Side</aside>"""
    assert extraction.main_text(page, {}) == "Title Long text, with emphasis & so on. Second line"
    assert extraction.main_text("", {}) == ""
    framed = '<body class="has-sidebar"><div class="nav-open"><article><p>Whole text</article><div class="ad">Buy</div></div>'
    assert extraction.main_text(framed, {}) == "Whole text"
    assert extraction.main_text('<div class="nav-open"><p>Long text', {"tag p": 6.0}) == "Long text"
    # A weak block between strong ones follows them; a minimum cut by hand.
    assert extraction.cut([5.0, -1.0, 5.0, -9.0], [1, 1, 1, 2]) == [True, True, True, False]


def test_urls_are_judged_by_the_longest_rule_and_hosts_are_split():
    costs = {"cheap": 3.0, "pills": 4.0, "che": 6.0, "appills": 9.0}
    assert urls.segmented("cheappills", costs) == ["cheap", "pills"]


def test_every_word_within_a_url_is_known(spark):
    long = "donaudampfschifffahrtsgesellschaft"
    pages = spark.createDataFrame([("http://my" + long + ".org/", f"<p>my {long} my other")], "url string, html string")
    costs = urls.word_costs(pages, urls.host_and_path(pages))
    assert costs == {"my": math.log(4 / 2), long: math.log(4)}
    assert urls.segmented("my" + long, costs) == ["my", long]


def test_neighbours_reach_the_recall(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((1500, 24)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 1500, 100):
        distance = ((vectors - vectors[q]).astype(np.float64) ** 2).sum(axis=1)
        hits += len(found[q] & {int(i) for i in np.argsort(distance) if i != q and len(found[q])} & set(np.argsort(distance)[1:11].tolist()))
    assert len(found) == 15 and hits >= 0.9 * 150
    assert neighbours.nearest(table.limit(0), F.lit(True)).isEmpty()


def test_language_model_base_scores_and_bounds(spark, sf001):
    rows = queries.language_model_scores(spark, sf001).collect()
    assert len(rows) == queries.table(spark, sf001, "documents").count()
    assert all(r.score < 0 and r.base_score < 0 and 0 < r.n_known <= r.n_tokens for r in rows)


def test_language_model_learns_from_every_text(spark):
    texts = [f"one{k} two three four five six seven eight" for k in range(8)]

    def first_score(texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        return lm.scored(rows).where("doc_id = 0").first().score

    # The same words in another order: only the attention model can tell.
    turned = [" ".join(reversed(t.split())) if k else t for k, t in enumerate(texts)]
    assert abs(first_score(texts) - first_score(turned)) > 1e-3


def test_pipeline_keeps_the_columns_of_documents(spark, sf001):
    docs = queries.table(spark, sf001, "documents")
    assert corpus_pipeline.run(spark, sf001).columns == [*docs.columns, "shard"]
