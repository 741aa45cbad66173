"""Text quality by logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates.

Words, marks between letters and short word shapes are hashed into a fixed number of weights, alone and in pairs. The
labelled rows are spread over shards; each trains its own weights in one pass, and the model is their average, so no
task holds more than a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Stages
from .words import ALPHANUMERIC, SPACED, Words, chunks, mix, split_words

WEIGHT_BITS = 18
#: Texts that share an update, and updates made with them before the next texts.
UPDATE_ROWS = 16
UPDATES = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.1, 0.1
_MARKS = ~ALPHANUMERIC & SPACED


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each text as (text, feature, value); a text's values have length 1.

    The n-grams are single words, pairs of neighbours, runs of marks such as `###`, and pairs in which a word follows
    itself, which all share one feature. One constant feature serves as the bias.
    """
    words, marks = split_words(texts), split_words(texts, _MARKS)
    twice = np.concatenate((words.hashes[1:], np.zeros(min(1, len(words.hashes)), np.uint64)))
    pairs = mix(words.hashes * np.uint64(3) + twice)
    pairs[words.hashes == twice] = 1
    last = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    pairs[last] = 2
    parts = [words, Words(pairs, words.bounds), Words(mix(marks.hashes + np.uint64(5)), marks.bounds)]
    rows = [np.repeat(np.arange(len(texts)), np.diff(p.bounds)) for p in parts] + [np.arange(len(texts))]
    hashes = [p.hashes for p in parts] + [np.full(len(texts), 3, np.uint64)]
    key = (np.concatenate(rows).astype(np.int64) << WEIGHT_BITS) | (np.concatenate(hashes) & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.int64)
    key, count = np.unique(key, return_counts=True)
    row, value = key >> WEIGHT_BITS, np.sqrt(count)
    norm = np.sqrt(np.bincount(row, value * value, len(texts)))
    return row, key & ((1 << WEIGHT_BITS) - 1), value / norm[row]


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    z, n, seen = np.zeros(1 << WEIGHT_BITS), np.zeros(1 << WEIGHT_BITS), 0
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for start in range(0, batch.num_rows, UPDATE_ROWS):
            y = labels[start : start + UPDATE_ROWS]
            row, feature, value = _features(batch.column(0).slice(start, len(y)))
            used, place = np.unique(feature, return_inverse=True)
            for _ in range(UPDATES):
                w = _weights(z[used], n[used])
                p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[place] * value, len(y)), -35, 35)))
                g = np.bincount(place, (p - y)[row] * value, len(used))
                z[used] += g - (np.sqrt(n[used] + g * g) - np.sqrt(n[used])) / ALPHA * w
                n[used] += g * g
            seen += len(y)
    if seen:
        w = _weights(z, n)
        used = np.flatnonzero(w)
        # Feature -1 carries the number of rows, by which the average is weighted.
        yield pa.RecordBatch.from_pydict({"feature": pa.array(np.append(used, -1), pa.int32()), "weight": np.append(w[used] * seen, seen)})


def train_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, shards: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> np.ndarray:
    """Learn weights from labelled documents; `labels` has (`id_col`, label) with labels 0 and 1.

    At most `sample` labelled rows are used, chosen by a hash of their id, so reruns give the same model and training
    costs the same whatever the corpus. Rows with a null label or text are left out. Without labelled rows, all
    weights are 0.
    """
    stages = Stages(docs.sparkSession, "quality-training")
    chosen = labels.filter("label is not null").select(F.col(id_col).alias("id"), "label").orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = docs.filter(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    rows = rows.join(F.broadcast(chosen), "id").select("text", F.col("label").cast("double"), "id")
    dealt = rows.repartition(shards, F.pmod(F.xxhash64("id", F.lit(2)), F.lit(shards))).sortWithinPartitions(F.xxhash64("id", F.lit(1)))
    parts = stages.write(dealt.mapInArrow(_train_shard, "feature int, weight double"))
    # One row per weight at most, whatever the number of documents.
    summed = {r["feature"]: r["weight"] for r in parts.groupBy("feature").agg(F.sum("weight").alias("weight")).collect()}
    out, total = np.zeros(1 << WEIGHT_BITS), summed.pop(-1, 1)
    for feature, weight in summed.items():
        out[feature] = weight / total
    return out


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1: (`id_col`, `score`). Null and empty texts get the score of the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            for start, stop in chunks(batch.column(1)):
                row, feature, value = _features(batch.column(1).slice(start, stop - start))
                margin = np.bincount(row, w[feature] * value, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))], names=["id", "score"]
                )

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
