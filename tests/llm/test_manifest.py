"""The Merkle manifest against a plain one built in a loop."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tunestar.llm import manifest as mf
from tunestar.llm.queries import table

ROW = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(digests):
    """The root of the digests and, for each, the ones beside its path as (before, after) pairs."""
    beside, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for n, place in enumerate(at):
            run = digests[place // 8 * 8 : place // 8 * 8 + 8]
            beside[n].append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
        digests = [h(*digests[k : k + 8]) for k in range(0, len(digests), 8)]
        at = [place // 8 for place in at]
    return digests[0], beside


def plain(rows, tampered):
    """Manifest rows of unique documents, whose texts were changed by ``tampered``."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0])) for lang in langs}
    climbed = {lang: climb([leaf(r) for r in tree]) for lang, tree in trees.items()}
    root, upper = climb([climbed[lang][0] for lang in langs])
    found = set()
    for lang, above in zip(langs, upper):
        subroot, beside = climbed[lang]
        for row, path in zip(trees[lang], beside):
            value = leaf((*row[:4], tampered(row)))
            for before, after in path + above:
                value = h(before, value, after)
            proof = h(*(x for pair in path + above for x in pair))
            found.add((row[0], leaf(row), subroot, root, proof, value, value == root))
    return found


def lowered(row):
    return row[4] and row[4].lower() if row[0] is not None and row[0] % 3 == 0 else row[4]


def lowered_column():
    return F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))


def test_manifest_equals_a_plain_one(spark, sf01):
    docs = table(spark, sf01, "documents")
    rows = [(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in docs.collect()]
    assert {tuple(r) for r in mf.manifest(docs, lowered_column()).collect()} == plain(rows, lowered)
    assert mf.manifest(docs).where("not verified").isEmpty()


def test_scattered_ids_and_odd_rows(spark):
    draw = random.Random(5)
    ids = [*{draw.randrange(-(2**62), 2**62) for _ in range(300)}, *range(5000), -1, None, 2**63 - 1]
    rows = [(i, draw.choice("ab") or None, None if n % 50 == 0 else "en" if n % 3 else "é" if n % 2 else "zz", n, "" if n % 7 == 0 else f"Text {n}") for n, i in enumerate(ids)]
    rows += [(7_000_000, None, "one", None, None), (7_000_001, "s", "two", 1, "Long " * 100_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], ROW + ", leaf string").repartition(5)
    assert {tuple(r) for r in mf.manifest(docs, lowered_column()).collect()} == plain(rows, lowered)


def test_few_empty_and_repeated_rows(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "A")], ROW)
    (row,) = mf.manifest(one).collect()
    assert (row.root, row.subroot, row.proof_sha256, row.verified) == (row.leaf, row.leaf, h(), True)
    assert mf.manifest(one.limit(0)).isEmpty()
    same = mf.manifest(one.union(one)).collect()
    assert len(same) == 2 and all(r == row for r in same)
    other = mf.manifest(one.union(spark.createDataFrame([(1, "s", "en", 1, "B")], ROW))).collect()
    assert sorted(r.verified for r in other) == [False, True]
