"""Fingerprints follow the edit distance, and copies are found by bands."""

from hashlib import sha256

import numpy as np

from tunestar.llm import fingerprints as fp
from tunestar.llm.queries import table


def drawn(random, n):
    return "".join(random.choice(list("abcdefghij klmnop é"), n))


def test_likeness_falls_with_the_edit_distance():
    random, walker = np.random.default_rng(2), fp.Walker()
    means = []
    for edits in (0, 2, 8, 40, 400):
        near = []
        for _ in range(12):
            text = list(drawn(random, 3000))
            other = text.copy()
            for _ in range(edits):
                place = int(random.integers(len(other)))
                other[place : place + int(random.integers(2))] = drawn(random, int(random.integers(2)))
            near.append(fp.likeness(*walker.fingerprints(["".join(text), "".join(other)])))
        means.append(np.mean(near))
    assert means[0] == 1 and means[1] > 0.85 and means[-1] < 0.3 and means == sorted(means, reverse=True)


def test_samples_of_a_level_are_part_of_those_below():
    for level in range(1, 12):
        held = fp.samples(level - 1)
        assert {s for s in fp.samples(level).tolist() if s <= held[-1]} <= set(held.tolist())


def test_texts_walked_over_together_or_alone_have_equal_fingerprints():
    random, walker = np.random.default_rng(1), fp.Walker()
    texts = [drawn(random, int(n)) for n in [*random.integers(0, 3000, 60), 90_000, 150_000]]
    assert walker.fingerprints(texts) == [walker.fingerprints([t])[0] for t in texts]
    assert all(len(f) - 2 <= 3 * fp.SYMBOLS for f in walker.fingerprints(texts))
    assert fp.likeness(*walker.fingerprints([texts[-1], texts[-1][:75_000]])) > 0.4


def plain(docs):
    """(n_chars, digest of the edited text) of documents in order."""
    docs = sorted(docs, key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    found = []
    for (i, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        found.append((i, len(text), sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    return sorted(found, key=str)


def test_edited_copies_equal_a_plain_version(spark, sf01):
    docs = table(spark, sf01, "documents").select("doc_id", "text")
    found = fp.fingerprints(docs).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in found), key=str) == plain([tuple(r) for r in docs.collect()])
    long = [r for r in found if r.n_chars > 300]
    assert np.mean([r.near_edited > 0.35 for r in long]) > 0.97 and np.median([r.near_next for r in long]) < 0.05


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "é😀x"), (3, "é😀x"), (None, "abc"), (9, "long text " * 60_000), (10, "long text " * 60_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, role string")
    found = fp.fingerprints(docs.repartition(3)).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in found), key=str) == plain(rows)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[1] == prints[2] != prints[3] and prints[9] == prints[10]
    assert {r.doc_id: r.near_next for r in found}[9] == 1.0
    assert fp.fingerprints(docs.limit(0)).isEmpty()
    (one,) = fp.fingerprints(docs.where("doc_id = 9")).collect()
    assert one.near_next == 1.0


def test_copies_are_found_and_other_texts_left_alone(spark):
    random = np.random.default_rng(7)
    texts = [drawn(random, int(random.integers(500, 5000))) for _ in range(150)]
    edited = [t[:200] + "#" + t[203:] for t in texts[:100]]
    docs = [(i, t) for i, t in enumerate(texts + edited + texts[:50])]
    found = fp.fingerprints(spark.createDataFrame(docs, "doc_id long, text string"))
    copies = {r.doc_id: r.copy_of for r in fp.copies(found).collect()}
    assert all(copies[250 + i] == i for i in range(50))
    right = [i for i in range(100) if copies.get(150 + i) == i]
    assert len(right) > 85 and len(copies) <= 150 and not any(i < 150 for i in copies)


def test_classes_hold_every_alike_pair(spark):
    """Texts made up for the test: originals and copies with so many edits that many pairs are just alike enough."""
    random, walker = np.random.default_rng(11), fp.Walker()
    texts = []
    for size in (20, 60, 120, 130, 250, 300, 1000, 1020, 2000, 4000, 5000):
        original = drawn(random, size)
        for _ in range(25):
            text = list(original)
            for place in random.integers(0, size, int(random.integers(1, 7))):
                text[place] = "#"
            texts.append("".join(text)[: size - int(random.integers(0, size // 12))])
    prints = walker.fingerprints(texts)
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if classes[i] != classes[j] and fp.likeness(prints[i], prints[j]) >= fp.ALIKE:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    found = fp.copies(spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint string"))
    assert {r.doc_id: r.copy_of for r in found.collect()} == {i: c for i, c in enumerate(classes) if c != i}
