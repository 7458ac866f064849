"""Nearest neighbours by an inverted index with adaptive dimension scan.

Vectors are assigned to the nearest of about sqrt(n) centroids, which are
fitted on at most ``SAMPLE`` vectors; every vector is indexed.  A query looks
through the lists of its nearest centroids.  How many depends on the data: as
many as hold the share ``RECALL`` of the true neighbours within the sample.
Well clustered vectors need a few lists, evenly spread ones most of them.

Within a list, vectors are turned by one random rotation and compared column
block by column block (ADSampling, Gao & Long 2023).  After a rotation, the
distance over the first columns estimates the whole: a candidate whose partial
distance shows, by a hypothesis test, that it is farther than the current
k-th neighbour is abandoned early.  The survivors' distances are computed on
the original vectors in double precision.

Long lists are split into chunks of ``CHUNK`` vectors and sets of queries that
meet at one list into blocks of ``QUERIES``, so no task holds a whole list,
even if a third of all vectors are alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.tables import stored

SAMPLE = 20_000
CHUNK, QUERIES = 8192, 4096
RECALL = 0.97
COLUMNS = 16
SIGNIFICANCE = 2.1


def usable(vector: str) -> Column:
    """Not null, not all zero, and every component a finite number."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of the sample."""
    random = np.random.default_rng(7)
    centres = sample[random.choice(len(sample), min(count, len(sample)), replace=False)].astype(np.float32)
    for _ in range(rounds):
        nearest = closest(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres, dtype=np.float64)
        np.add.at(sums, nearest, sample)
        filled = np.bincount(nearest, minlength=len(centres))
        centres[filled > 0] = (sums[filled > 0] / filled[filled > 0, None]).astype(np.float32)
    return centres


def closest(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Indices of each vector's ``count`` nearest centres, nearest first."""
    rows = []
    for at in range(0, len(vectors), 1024):
        part = vectors[at : at + 1024].astype(np.float32)
        distance = (centres**2).sum(axis=1)[None, :] - 2 * part @ centres.T
        rows.append(np.argsort(distance, axis=1, kind="stable")[:, :count] if count > 1 else distance.argmin(axis=1)[:, None])
    return np.concatenate(rows) if rows else np.zeros((0, count), np.int64)


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0].astype(np.float32)


def lists_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float = RECALL) -> int:
    """How many lists hold the share ``recall`` of the neighbours of 200 vectors within the sample."""
    own = closest(sample, centres, 1)[:, 0]
    ranks = []
    for at in range(0, len(sample), max(1, len(sample) // 200)):
        distance = ((sample - sample[at]) ** 2).sum(axis=1)
        distance[at] = np.inf
        place = np.argsort(closest(sample[at : at + 1], centres, len(centres))[0])
        ranks += place[own[np.argsort(distance, kind="stable")[: min(k, len(sample) - 1)]]].tolist()
    return 1 + int(np.quantile(ranks, recall, method="higher")) if ranks else 1


def first_columns(base: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances over the first column block, queries x vectors."""
    a, b = queries[:, :COLUMNS], base[:, :COLUMNS]
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T, 0)


def scan(
    base: np.ndarray, turned: np.ndarray, ids: np.ndarray, query: np.ndarray, turned_query: np.ndarray, partial: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``base`` and distances of the query's nearest vectors, at most ``k``, nearest first.

    ``partial`` holds the squared distances over the first column block.
    """
    size = base.shape[1]

    def exact(places: np.ndarray) -> np.ndarray:
        return np.sqrt(((base[places].astype(np.float64) - query.astype(np.float64)) ** 2).sum(axis=1))

    alive = np.arange(len(base))
    if len(base) > k:
        limit = exact(np.argpartition(partial, k - 1)[:k]).max() ** 2
        rounding = 1e-5 * (limit + float((turned_query**2).sum()))
        for seen in range(min(COLUMNS, size), size + COLUMNS, COLUMNS):
            seen = min(seen, size)
            slack = 0 if seen == size else SIGNIFICANCE / math.sqrt(seen)
            near = partial * (size / seen) <= limit * (1 + slack) ** 2 + rounding
            alive, partial = alive[near], partial[near]
            if seen == size:
                break
            more = slice(seen, min(seen + COLUMNS, size))
            partial = partial + ((turned[alive, more] - turned_query[more]) ** 2).sum(axis=1)
    distance = exact(alive)
    best = np.lexsort((ids[alive], distance))[:k]
    return alive[best], distance[best]


def nearest(vectors: DataFrame, queries: Column, k: int = 10, vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows of every row that satisfies ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance;
    equal distances rank by vec_id.  Each query reads the lists that
    ``lists_needed`` finds for ``recall``, and more if those hold too few
    vectors.  Rows without vec_id,
    unusable vectors (see ``usable``) and vectors of another length than most
    take no part.  A repeated row is another row: its copy is its neighbour.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(vector)).select("vec_id", F.col(vector).alias("vector"), queries.alias("asks"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "near-vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, total = lengths["length"], lengths["count"]
    rows = rows.where(F.size("vector") == size)
    sample = matrix(rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").toArrow().column(0))
    context = vectors.sparkSession.sparkContext
    fitted = centroids(sample, min(SAMPLE // 8, max(1, round(math.sqrt(total)))))
    least = lists_needed(sample, fitted, k, recall)
    centres = context.broadcast(fitted)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = closest(matrix(batch.column("vector")), centres.value, 1)[:, 0] if batch.num_rows else np.zeros(0, np.int64)
            yield batch.append_column("list", pa.array(place, pa.int64()))

    kind = rows.schema["vector"].dataType.simpleString()
    placed = stored(rows.mapInArrow(assign, f"vec_id bigint, vector {kind}, asks boolean, row bigint, list bigint"), "near-lists")
    lengths = np.zeros(len(centres.value), np.int64)
    for r in placed.groupBy("list").count().collect():  # one row per centroid
        lengths[r["list"]] = r["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = closest(matrix(batch.column("vector")), centres.value, len(lengths)).reshape(batch.num_rows, -1)
                enough = (np.cumsum(lengths[order], axis=1) <= k).sum(axis=1) + 1
                number = np.minimum(np.maximum(enough, least), len(lengths))
                lists = [o[:c] for o, c in zip(order, number)]
                at = np.repeat(np.arange(batch.num_rows), number)
                yield batch.take(pa.array(at)).append_column("list", pa.array(np.concatenate(lists), pa.int64()))

    asking = placed.where("asks").select("vec_id", "row", "vector")
    probes = stored(asking.mapInArrow(probe, f"vec_id bigint, row bigint, vector {kind}, list bigint"), "near-probes")
    asked = probes.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("blocks"))
    parts = asked.join(placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks")), "list")
    parts = stored(parts, "near-parts")  # one row per centroid

    def each(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(number) - 1))

    left = placed.join(parts, "list").withColumn("chunk", F.pmod(F.xxhash64("row"), F.col("chunks"))).withColumn("block", each("blocks"))
    right = probes.join(parts, "list").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks"))).withColumn("chunk", each("chunks"))
    key = ["list", "chunk", "block"]

    def search(base: pa.Table, wanted: pa.Table) -> pa.Table:
        out = {"query_row": [], "query_id": [], "vec_id": [], "score": []}
        if base.num_rows and wanted.num_rows:
            vectors, asked = matrix(base.column("vector")), matrix(wanted.column("vector"))
            turn = rotation(vectors.shape[1])
            turned, turned_asked = vectors.astype(np.float32) @ turn, asked.astype(np.float32) @ turn
            ids, own = base.column("vec_id").to_numpy(), base.column("row").to_numpy()
            for i, (row, query) in enumerate(zip(wanted.column("row").to_pylist(), wanted.column("vec_id").to_pylist())):
                if i % 256 == 0:
                    partial = first_columns(turned, turned_asked[i : i + 256])
                places, distance = scan(vectors, turned, ids, asked[i], turned_asked[i], partial[i % 256], k + 1)
                other = own[places] != row
                places, distance = places[other][:k], distance[other][:k]
                out["query_row"] += [row] * len(places)
                out["query_id"] += [query] * len(places)
                out["vec_id"] += ids[places].tolist()
                out["score"] += distance.tolist()
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        return pa.table({name: pa.array(values, t) for (name, values), t in zip(out.items(), kinds)})

    left, right = left.select(*key, "vec_id", "row", "vector"), right.select(*key, "vec_id", "row", "vector")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_row bigint, query_id bigint, vec_id bigint, score double")
    order = "row_number() over (partition by query_row order by score, vec_id)"
    return found.withColumn("rank", F.expr(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
