"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which a set of pivot vectors lies around it. The index keeps, for each block
of vectors, an inverted file per pivot: the vectors that have it among their nearest pivots, and at which place. A
query visits the files of its own nearest pivots, ranks the vectors found by the footrule distance between the two
orders, and compares the best of each block exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Stages

PIVOTS = 256
#: Nearest pivots that represent a vector.
PLACES = 64
#: Vectors in a block of the index, and those of a block that are compared exactly for each query.
BLOCK = 4096
COMPARED = 512
#: Queries that are sent to the executors at once; more are searched in several passes.
QUERIES = 16_384


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector is not null or zero and has only finite components."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector"))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to `PIVOTS` distinct directions from a sample of four times as many rows, taken by a hash of their id."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(4 * PIVOTS).collect()
    if not sample:
        return np.zeros((0, 0))
    size = len(sample[0]["vector"])
    rows = np.array([r["vector"] for r in sample if len(r["vector"]) == size]).reshape(-1, size)
    _, first = np.unique(rows, axis=0, return_index=True)
    return _unit(rows[np.sort(first)[:PIVOTS]])


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _places(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each row, nearest first."""
    return np.argsort(-(_unit(rows) @ pivots.T), axis=1, kind="stable")[:, :PLACES]


def _matrix(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the right length as a matrix, and which rows those are."""
    fits = np.diff(column.offsets.to_numpy()) == size
    values = column.filter(pa.array(fits)).flatten().to_numpy()
    return values.reshape(-1, size), np.flatnonzero(fits)


def build_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Blocks of vectors, in id order, with their permutations."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, fits = _matrix(batch.column(1), shared.value.shape[1])
            ids = batch.column(0).to_numpy()[fits]
            for start in range(0, len(ids), BLOCK):
                part = np.argsort(ids[start : start + BLOCK], kind="stable") + start
                packed = ids[part].tobytes(), rows[part].tobytes(), _places(rows[part], shared.value).astype(np.uint8).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], names=["ids", "vectors", "places"])

    return vectors.mapInArrow(run, "ids binary, vectors binary, places binary")


def _best(ids, rows, places, wanted_ids, wanted, orders, k) -> tuple[list, list, list]:
    width = places.shape[1]
    file_order = np.argsort(places.ravel(), kind="stable")
    edges = np.searchsorted(places.ravel()[file_order], np.arange(PIVOTS + 1))
    owner, place = file_order // width, file_order % width
    lengths = np.sqrt((rows * rows).sum(axis=1))
    out = [], [], []
    for q, vector, order in zip(wanted_ids, wanted, orders, strict=True):
        # A pivot that only one of the two orders has counts as lying just past the end of the other.
        distance = np.full(len(ids), width * (width + 1), np.int64)
        for at, pivot in enumerate(order):
            low, high = edges[pivot], edges[pivot + 1]
            there = place[low:high]
            distance[owner[low:high]] -= 2 * width - at - there - np.abs(there - at)
        keys = distance * len(ids) + np.arange(len(ids))
        near = np.argpartition(keys, COMPARED)[:COMPARED] if len(ids) > COMPARED else np.arange(len(ids))
        near = near[ids[near] != q]
        score = (rows[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
        top = np.lexsort((ids[near], -score))[:k]
        out[0].extend([int(q)] * len(top))
        out[1].extend(ids[near][top].tolist())
        out[2].extend(score[top].tolist())
    return out


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` vectors with the largest cosine found for each query: (query_id, rank, vec_id, score).

    `vectors` and `queries` have (id, vector) with usable vectors. A query's own id is no candidate; equal scores go by
    the smaller id. Vectors whose length differs from the pivots' take no part. Without vectors or queries, the result
    is empty.
    """
    spark = vectors.sparkSession
    stages = Stages(spark, "permutation-index")
    pivots = choose_pivots(vectors)
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    if not len(pivots):
        return found.selectExpr("query_id", "0 AS rank", "vec_id", "score")
    index = stages.write(build_index(vectors, pivots))
    passes = -(-queries.count() // QUERIES)
    for number in range(passes):
        part = queries.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).collect()
        part = [r for r in part if len(r["vector"]) == pivots.shape[1]]
        if not part:
            continue
        wanted = np.array([r["vector"] for r in part])
        shared = spark.sparkContext.broadcast((np.array([r["id"] for r in part]), wanted, _places(wanted, pivots)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, rows, places in zip(*(batch.column(i) for i in range(3)), strict=True):
                    ids = np.frombuffer(ids.as_buffer(), np.int64)
                    rows = np.frombuffer(rows.as_buffer(), np.float64).reshape(len(ids), -1)
                    places = np.frombuffer(places.as_buffer(), np.uint8).reshape(len(ids), -1).astype(np.int64)
                    best = _best(ids, rows, places, *shared.value, k)
                    yield pa.RecordBatch.from_arrays([pa.array(best[0], pa.int64()), pa.array(best[1], pa.int64()), pa.array(best[2], pa.float64())], names=["query_id", "vec_id", "score"])

        found = found.union(index.mapInArrow(run, found.schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
