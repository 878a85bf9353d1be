"""Exact top-k search by inner product, with pivots to rule candidates out.

Distances of every vector to a set of pivots are computed once. By the triangle
inequality the largest difference between a query's and a candidate's pivot
distances is a lower bound of their own distance, and so gives an upper bound of
their inner product. Candidates near the same pivot lie in groups, and a group is
evaluated at once for those queries whose best ``k`` it may still reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctsentry.session import pickle_by_value

#: Vectors that one packed block holds.
BLOCK_ROWS = 4096
QUERY_ROWS = 4096
#: Candidates of a block that are ruled out or evaluated together.
GROUP_ROWS = 512
#: Query blocks whose best matches a task holds before it passes them on.
HELD_BLOCKS = 256
#: Whole numbers under this size, and their sums, are exact as doubles.
EXACT = 2.0 ** 53
EXACT_SINGLE = 2.0 ** 24


def usable_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``(vec_id, vector)``: components times ``scale``, rounded down, as whole doubles.

    Rows without an id, and vectors that are null or hold null or non-finite
    components, are left out. Exact repeats of a row count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
                   .select("vec_id", F.transform("embedding", lambda x: F.floor(
                       x.cast("double") * scale).cast("double")).alias("vector"))
                   .distinct())


def _matrix(rows: list, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(matrix.shape[1], pivots.shape[1])
    a, b = _matrix(matrix, width), _matrix(pivots, width)
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _packed(vectors: DataFrame, pivots: np.ndarray, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors: ids, components and pivot distances as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                values = part.column("vector").to_pylist()
                matrix = _matrix(values, max(map(len, values)))
                distances = pivot_distances(matrix, pivots)
                order = np.lexsort((distances.min(axis=1), distances.argmin(axis=1)))
                ids = part.column("vec_id").to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[order].tobytes()]) for x in (ids, matrix, distances)],
                    names=["ids", "matrix", "distances"])

    return vectors.mapInArrow(run, "ids binary, matrix binary, distances binary")


def exact_products(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products as longs; sums outside their range become its ends."""
    largest = np.abs(matrix).max(initial=0) * np.abs(query).max(initial=0) * len(query)
    if largest < EXACT:
        return (matrix @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([max(-2 ** 63, min(2 ** 63 - 1, sum(int(x) * q for x, q in zip(row, whole))))
                     for row in matrix], np.int64)


def products(matrix: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of every query with every row of ``matrix``, as longs."""
    sizes = [np.sqrt((m * m).sum(axis=1).max(initial=0)) for m in (matrix, queries)]
    # no part of a sum exceeds the product of the lengths, so single precision may be exact
    if max(*sizes, sizes[0] * sizes[1]) < EXACT_SINGLE:
        return queries.astype(np.float32) @ matrix.astype(np.float32).T
    return np.array([exact_products(matrix, query) for query in queries]).reshape(
        len(queries), len(matrix))


class Best:
    """The ``k`` best ``(score, vec_id)`` found so far for each query of a block."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.rows, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))
        #: What a score must reach to count, per query.
        self.least = np.full(len(query_ids), -2 ** 63, np.int64)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        other = ids != self.query_ids[rows]
        rows = np.concatenate([self.rows, rows[other]])
        scores = np.concatenate([self.scores, scores[other].astype(np.int64)])
        ids = np.concatenate([self.ids, ids[other]])
        order = np.lexsort((ids, ~scores, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = order[place < self.k]
        self.least[rows[place == self.k - 1]] = scores[order[place == self.k - 1]]
        self.rows, self.scores, self.ids = rows[place < self.k], scores[kept], ids[kept]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (self.query_ids[self.rows], self.ids, self.scores)],
            names=["query_id", "vec_id", "score"])


def improve(best: Best, queries: np.ndarray, query_distances: np.ndarray, ids: np.ndarray,
            matrix: np.ndarray, distances: np.ndarray) -> None:
    """Add a block of candidates to ``best``, group by group.

    A group is evaluated only for the queries whose upper bound over the whole group
    reaches their ``k``-th best score so far.
    """
    width = max(queries.shape[1], matrix.shape[1])
    queries, matrix = _matrix(queries, width), _matrix(matrix, width)
    sizes, squares = (queries * queries).sum(axis=1), (matrix * matrix).sum(axis=1)
    for first in range(0, len(ids), GROUP_ROWS):
        group = slice(first, first + GROUP_ROWS)
        low, high = distances[group].min(axis=0), distances[group].max(axis=0)
        nearest = np.maximum(low - query_distances, query_distances - high).max(axis=1, initial=0)
        total = sizes + squares[group].max()
        # rounding may put a bound too low by a tiny share of the squares
        bounds = (total - nearest * nearest) / 2 + 1 + 1e-9 * total
        open_queries = np.flatnonzero(bounds >= best.least)
        if len(open_queries):
            scores = products(matrix[group], queries[open_queries])
            rows, columns = np.nonzero(
                scores >= best.least[open_queries, None].astype(scores.dtype))
            if len(rows):
                best.add(open_queries[rows], scores[rows, columns], ids[group][columns])


def search(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
           pivots: int = 16) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best other vectors.

    ``vectors`` holds ``vec_id`` and ``embedding``; queries are the rows for which
    ``is_query`` holds. Equal scores go by the smaller id. A shorter vector counts as
    filled up with zeros. Queries travel in blocks to every lane of candidates. There are
    as many lanes as the cluster can use, however large the table is, since each
    takes a copy of the queries and gives ``k`` matches for each of them.
    """
    usable = usable_vectors(vectors, scale)
    # a fixed number of rows, whatever the size of the table
    chosen = [r[0] for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id", "vector")
              .limit(pivots).select("vector").collect()]
    points = _matrix(chosen, max(map(len, chosen), default=0))
    spark = vectors.sparkSession
    lanes = 4 * spark.sparkContext.defaultParallelism
    pickle_by_value(__name__)
    candidates = (_packed(usable, points, BLOCK_ROWS)
                  .withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes))))
    queries = (_packed(usable.filter(is_query).coalesce(max(1, lanes // 8)), points, QUERY_ROWS)
               .toDF("query_ids", "query_matrix", "query_distances")
               .withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.lit(lanes - 1).cast("long")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, Best] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                one = {n: np.frombuffer(batch.column(n)[row].as_buffer(),
                                        np.int64 if n.endswith("ids") else np.float64)
                       for n in batch.schema.names}
                block = one["query_ids"].tobytes()
                if block not in found:
                    if len(found) == HELD_BLOCKS:
                        yield from (best.batch() for best in found.values())
                        found.clear()
                    found[block] = Best(one["query_ids"].copy(), k)
                improve(found[block],
                        *_shaped(one["query_ids"], one["query_matrix"], one["query_distances"]),
                        one["ids"], *_shaped(one["ids"], one["matrix"], one["distances"]))
        yield from (best.batch() for best in found.values())

    pairs = candidates.join(queries, "lane").drop("lane")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(run, "query_id long, vec_id long, score long")
                 .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def _shaped(ids: np.ndarray, *flat: np.ndarray) -> list[np.ndarray]:
    return [x.reshape(len(ids), -1) for x in flat]
