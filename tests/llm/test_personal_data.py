"""Terms that reveal whom a text is about, on made-up letters and against a plain count of all pairs."""

import math
from collections import Counter, defaultdict

import numpy as np

from tunestar.llm import sanitise

DOCS = "doc_id long, text string"


def cleaned(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    return [r.text for r in sanitise.sanitised(rows).orderBy("doc_id").collect()]


def prose(random, words=80):
    return " ".join(f"word{k}" for k in random.integers(0, 4000, words))


def test_a_name_is_found_in_letters_that_end_alike(spark):
    # Made-up letters and contact data.
    random = np.random.default_rng(5)
    closing = " ".join(f"closing{k}" for k in range(30))
    letters = [f"Zorblax, {prose(random)} {closing} jo@x.org" for _ in range(8)]
    clean = cleaned(spark, letters + [prose(random) for _ in range(200)])
    assert not any("orblax" in text or "jo@x.org" in text for text in clean[:8])


def test_near_copies_of_one_letter_do_not_support_a_term(spark):
    # Made-up letters and contact data; each copy has another word replaced far from the address.
    random = np.random.default_rng(6)
    words = [f"own{k}" for k in range(200)]
    copies = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) + " jo@x.org" for k in range(0, 60, 3)]
    clean = cleaned(spark, copies + [prose(random) for _ in range(200)])
    assert clean[:20] == [text.replace("jo@x.org", "[EMAIL]") for text in copies]


def test_revealing_terms_equal_a_count_of_all_pairs(spark):
    # Made-up addresses, each with words that go with it more or less often.
    random = np.random.default_rng(7)
    texts = [prose(random, 30) for _ in range(150)]
    for k in range(150):
        who = int(random.integers(0, 12))
        told = [f"trait{who}x{t}" for t in range(6) if random.random() < (t + 1) / 6]
        loose = [f"trait{int(random.integers(0, 12))}x{t}" for t in range(6) if random.random() < 0.3]
        texts.append(" ".join([prose(random, 20), *told, f"p{who}@x.org", *loose, prose(random, 20)]))
    texts += texts[-20:]
    total, with_term, with_entity, both, different = len(texts), Counter(), Counter(), Counter(), defaultdict(set)
    for text in texts:
        words = set(text.split())
        people = {w for w in words if "@" in w}
        terms = words - people
        with_term.update(terms)
        with_entity.update(people)
        for pair in ((p, t) for p in people for t in terms):
            both[pair] += 1
            different[pair].add(text)
    strength = {
        (p, t): math.log(n * total / with_term[t] / with_entity[p]) / math.log(total / with_entity[p])
        for (p, t), n in both.items() if len(different[p, t]) >= sanitise.SUPPORT
    }
    found = sanitise.private_spans(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    kinds = set()
    for text, row in zip(texts, found):
        words = text.split()
        most = {t: max((strength.get((p, t), 0) for p in words if "@" in p), default=0) for t in words}
        expected = [("removed" if most[t] >= sanitise.REMOVE else "term", t) for t in words if most[t] >= sanitise.GENERALISE]
        assert [(s.kind, s.value) for s in row.terms] == sorted(expected, key=lambda span: span[0])
        kinds.update(kind for kind, _ in expected)
    assert kinds == {"removed", "term"}


def test_odd_tables(spark):
    # Made-up contact data.
    rows = spark.createDataFrame([(1, None, "a", 1), (2, "", "b", 2), (3, "- " * 50_000 + "jo@x.org " + "-" * 200_000 + "x", "c", 3)] * 4, "doc_id long, text string, base string, term int")
    assert sanitise.sanitised(rows.limit(0)).isEmpty()
    clean = sanitise.sanitised(rows.drop("base"))
    assert clean.columns == ["doc_id", "text", "term"] and clean.count() == 12
    assert clean.where("doc_id = 3 and text like '%[EMAIL]%'").count() == 4
