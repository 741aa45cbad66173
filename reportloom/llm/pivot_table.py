"""Exact search for the largest inner products, with a table of distances to pivots.

The distances of a vector and a query to the same pivot differ by no more than the distance between the two. The largest
such difference over many pivots therefore bounds their distance from below, and with both lengths, their inner product
from above. Each query takes candidates in the order of that bound, and stops where the bound falls short of the k-th best
product found. Nothing else is left out, so the result is exact.

Vectors hold whole numbers, and products are exact whole numbers too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Stages
from .vector_search import _matrix

PIVOTS = 32
#: Rows from which pivots are chosen.
SAMPLE = 1024
#: Vectors in a block of the table. Vectors of a block are near the same pivot, as far as the rows at hand allow.
BLOCK = 1024
#: Bytes of the query vectors that are sent to the executors at once; more are searched in several passes.
QUERY_BYTES = 32 << 20
#: Candidates with the best bounds that a query takes first from each block.
FIRST = 32
#: Bounds are off by less than this share of the squared lengths, because the table is kept in single precision.
SLACK = 1e-5
#: Up to here, sums of whole numbers are exact in double precision.
EXACT = float(1 << 53)
LEAST = np.iinfo(np.int64).min
MOST = np.iinfo(np.int64).max

RESULT = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector) with every component multiplied by `scale` and rounded down.

    Rows whose vector is null or has null or non-finite components are left out. Components beyond 64 bits become the
    largest or smallest 64-bit number.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return table.filter(v.isNotNull() & finite & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (rows * rows).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(square, 0)).astype(np.float32)


def choose_pivots(vectors: DataFrame) -> np.ndarray | None:
    """The origin, and rows of a bounded sample that lie far from each other; None for a table without rows."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().column("vector").combine_chunks()
    if not len(sample):
        return None
    rows, _ = _matrix(sample, len(sample[0]))
    chosen = [np.zeros(rows.shape[1])]
    nearest = np.full(len(rows), np.inf)
    while len(chosen) < PIVOTS:
        nearest = np.minimum(nearest, _distances(rows, chosen[-1][None])[:, 0])
        if not nearest.max() > 0:
            break
        chosen.append(rows[nearest.argmax()])
    return np.array(chosen)


def build_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Blocks of vectors with their distances to all pivots: (ids, vectors, distances), each packed."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, fits = _matrix(batch["vector"], shared.value.shape[1])
            ids = batch["id"].to_numpy()[fits]
            table = _distances(rows, shared.value)
            order = np.lexsort((ids, table.argmin(axis=1))) if len(ids) else []
            for start in range(0, len(ids), BLOCK):
                part = order[start : start + BLOCK]
                packed = ids[part].tobytes(), rows[part].tobytes(), table[part].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], names=["ids", "vectors", "distances"])

    return vectors.mapInArrow(run, "ids binary, vectors binary, distances binary")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product as 64-bit whole numbers; larger ones become the largest."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[-1] < EXACT:
        return (a @ b).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b), LEAST, MOST).astype(np.int64)


class Search:
    """The best `k` candidates of some queries, over the blocks seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.distances = _distances(vectors, pivots)
        self.squares = (vectors * vectors).sum(axis=1)
        self.scores = np.full((len(ids), k), LEAST)
        self.found = np.full((len(ids), k), MOST)
        self.counts = np.zeros(len(ids), np.int64)

    def _reaches(self, who: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which products with these upper bounds may be among the best; a bound that is no number leaves nothing out."""
        return ~((self.counts[who] >= self.k)[:, None] & (bounds < self.scores[who, -1:]))

    def _bounds(self, who: np.ndarray, gaps: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Upper bounds of the products with vectors that are at least `gaps` away."""
        lengths = self.squares[who, None] + squares
        return (lengths - np.square(gaps, dtype=float)) / 2 + SLACK * lengths

    def _enter(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge evaluated pairs into the best ones."""
        new = (ids != self.ids[query]) & ((self.counts[query] < self.k) | (scores >= self.scores[query, -1]))
        query, scores, ids = query[new], scores[new], ids[new]
        who, more = np.unique(query, return_counts=True)
        query = np.concatenate((query, np.repeat(who, self.k)))
        scores = np.concatenate((scores, self.scores[who].ravel()))
        ids = np.concatenate((ids, self.found[who].ravel()))
        order = np.lexsort((ids, ~scores, query))  # ~x falls as x rises, without overflow
        sizes = more + self.k
        best = order[np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < self.k]
        self.scores[who] = scores[best].reshape(-1, self.k)
        self.found[who] = ids[best].reshape(-1, self.k)
        self.counts[who] = np.minimum(self.counts[who] + more, self.k)

    def see(self, ids: np.ndarray, rows: np.ndarray, table: np.ndarray) -> None:
        """Search one block: first by the block's range of distances, then vector by vector."""
        squares = (rows * rows).sum(axis=1)
        gaps = np.maximum(table.min(axis=0) - self.distances, self.distances - table.max(axis=0)).clip(0).max(axis=1)
        everyone = np.arange(len(self.ids))
        near = everyone[self._reaches(everyone, self._bounds(everyone, gaps[:, None], squares.max()))[:, 0]]
        for start in range(0, len(near), 256):
            self._see(near[start : start + 256], ids, rows, table, squares)

    def _see(self, who: np.ndarray, ids: np.ndarray, rows: np.ndarray, table: np.ndarray, squares: np.ndarray) -> None:
        gaps = np.zeros((len(who), len(ids)), np.float32)
        for own, far in zip(table.T, self.distances[who].T, strict=True):
            np.maximum(gaps, np.abs(own - far[:, None]), out=gaps)
        bounds = self._bounds(who, gaps, squares)
        first = np.argpartition(-bounds, min(FIRST, len(ids)) - 1, axis=1)[:, :FIRST]
        scores = _products(self.vectors[who, None], rows[first].transpose(0, 2, 1))[:, 0]
        self._enter(np.repeat(who, first.shape[1]), scores.ravel(), ids[first].ravel())
        rest = self._reaches(who, bounds)
        np.put_along_axis(rest, first, False, axis=1)
        some, columns = np.flatnonzero(rest.any(axis=1)), np.flatnonzero(rest.any(axis=0))
        scores = _products(self.vectors[who[some]], rows[columns].T)
        at, column = np.nonzero(rest[np.ix_(some, columns)] & (scores >= self.scores[who[some], -1:]))
        self._enter(who[some[at]], scores[at, column], ids[columns[column]])

    def result(self) -> pa.RecordBatch:
        have = np.arange(self.k) < self.counts[:, None]
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.repeat(self.ids, self.counts), self.found[have], self.scores[have])], names=["query_id", "vec_id", "score"]
        )


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` vectors with the largest inner product for each query, exactly: (query_id, rank, vec_id, score).

    `vectors` and `queries` have (id, vector), as `whole_vectors` returns them. A query's own id is no candidate; equal
    scores go by the smaller id. Vectors whose length differs from the pivots' take no part. A repeated row of `vectors`
    is a candidate each time; queries with one id count once, with the least vector. Without vectors or queries, the
    result is empty.
    """
    spark = vectors.sparkSession
    stages = Stages(spark, "pivot-table")
    pivots = choose_pivots(vectors)
    found = spark.createDataFrame([], RESULT)
    if pivots is None:
        return found.selectExpr("query_id", "0 AS rank", "vec_id", "score")
    table = stages.write(build_table(vectors, pivots))
    wanted = stages.write(queries.groupBy("id").agg(F.min("vector").alias("vector")).filter(F.size("vector") == pivots.shape[1]))
    passes = -(-wanted.count() * pivots.shape[1] * 8 // QUERY_BYTES)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    for number in range(passes):
        part = wanted.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        if not len(part):
            continue
        rows, _ = _matrix(part["vector"].combine_chunks(), pivots.shape[1])
        shared = spark.sparkContext.broadcast((part["id"].to_numpy(), rows, pivots))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            state = Search(*shared.value, k)
            for batch in batches:
                for ids, rows, distances in zip(*(batch[c] for c in ("ids", "vectors", "distances")), strict=True):
                    ids = np.frombuffer(ids.as_buffer(), np.int64)
                    rows = np.frombuffer(rows.as_buffer(), np.float64).reshape(len(ids), -1)
                    state.see(ids, rows, np.frombuffer(distances.as_buffer(), np.float32).reshape(len(ids), -1))
            yield state.result()

        ranked = table.mapInArrow(run, RESULT).withColumn("rank", best).filter(F.col("rank") <= k)
        found = found.union(stages.write(ranked.select("query_id", "vec_id", "score")))
    return found.withColumn("rank", best).select("query_id", "rank", "vec_id", "score")
