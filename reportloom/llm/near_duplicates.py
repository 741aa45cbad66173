"""Near-duplicate documents by an LSH forest over word shingles, confirmed on the full shingle sets.

A document's set holds its distinct shingles of five words. Documents are linked when the Jaccard similarity of
their sets reaches a threshold, and the smallest id of each connected group is kept.

The forest has several trees. In each, a document's path is a row of min-hash values, so the longer the common
prefix of two paths, the more alike the documents; members of one region of a tree are candidates. A region is the
shallow prefix of the path, or a deeper one where the shallow region is crowded. Members whose paths agree too little
with those of all others in the region leave it. The rest are compared exactly: a region's sets are laid out as a matrix whose product with itself counts all intersections at once, and
only the links that connect the group are returned. Regions that stay crowded on the deeper prefix are compared in
pairs of blocks, so none has to fit one task.

The deeper prefix has as many values as the threshold allows. With 24 trees, a pair exactly at the threshold shares no
shallow region with probability 2e-8 at 0.85 and 3e-6 at 0.80, and no deeper one with probability 9e-5 at 0.85 (seven
values) and 7e-5 at 0.80 (five values). `thorough` compares all members of every shallow region instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Stages
from .components import connected_components
from .prefilter import rows_with_ids
from .words import chunks, mix, shingles, split_words

TREES = 24
SHALLOW = 4
DEEP = 7
#: Most members that are compared in one matrix.
REGION = 512
#: Paths hold 72 single min-hash values, whose agreement estimates the similarity within 0.05 or so. Members stay
#: candidates down to this many hundredths below the threshold.
MARGIN = 25
#: Largest probability with which crowded regions may miss a pair at the threshold.
MISSED = 1e-4
_SEED = np.random.default_rng(20_240_501)
_FACTORS = _SEED.integers(1, 1 << 31, TREES * DEEP, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _SEED.integers(0, 1 << 32, TREES * DEEP, dtype=np.uint32)[:, None]


def deeper_values(percent: int) -> int:
    """Values in the prefix that splits crowded regions: as many as keep misses at the threshold below `MISSED`."""
    return max([SHALLOW, *(d for d in range(SHALLOW, DEEP + 1) if (1 - (percent / 100) ** d) ** TREES <= MISSED)])


def _row_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for start, stop in chunks(texts):
        part = shingles(split_words(texts.slice(start, stop - start)), words)
        for row in range(stop - start):
            values = np.sort(part.of(row))
            yield values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def _min_hashes(values: np.ndarray) -> np.ndarray:
    lowest = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(lowest, ((short[at : at + 2048] ^ _SHIFTS) * _FACTORS).min(axis=1), out=lowest)
    return lowest


def _paths(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit path per row and tree: 40 bits for tree and shallow prefix, then 8 for each deeper value."""
    values = mix(lowest.reshape(-1, TREES, DEEP).astype(np.uint64) + np.uint64(1))
    path = np.tile(np.arange(TREES, dtype=np.uint64), (len(values), 1))
    for depth in range(SHALLOW):
        path = mix(path + values[:, :, depth])
    path >>= np.uint64(24)
    for depth in range(SHALLOW, DEEP):
        path = (path << np.uint64(8)) | (values[:, :, depth] & np.uint64(255))
    return path


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Set size, a 128-bit fingerprint of the set and the path in each tree (null for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, folds, lowest = [], [], [], []
            for values in _row_sets(batch.column(1), words):
                sizes.append(len(values))
                sums.append(mix(values).sum(dtype=np.uint64))
                folds.append(np.bitwise_xor.reduce(mix(values + np.uint64(7))) if len(values) else 0)
                lowest.append(_min_hashes(values))
            if not sizes:
                continue
            paths = _paths(np.array(lowest)).view(np.int64)
            lists = pa.array([row if size else None for row, size in zip(paths, sizes, strict=True)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(folds, np.uint64).view(np.int64)),
                    lists,
                ],
                names=["id", "n", "h1", "h2", "paths"],
            )

    return docs.select(id_col, text_col).mapInArrow(run, "id long, n long, h1 long, h2 long, paths array<long>")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [values.tobytes() for values in _row_sets(part.column(1), words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (member, smallest member) that connect the members whose sets are similar enough."""
    sizes = np.array([len(s) for s in sets])
    if len(ids) == 2:
        if 100 * sizes.min() < percent * sizes.max():
            return []
        both = np.sort(np.concatenate(sets))
        shared = int((both[1:] == both[:-1]).sum())
        return [(int(ids.max()), int(ids.min()))] if 100 * shared >= percent * (sizes.sum() - shared) else []
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate(([0], values[1:] != values[:-1])))
    often = np.bincount(column)[column] > 1
    owner, column = owner[often], column[often]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1])))
        for low in range(0, int(column[-1]) + 1, 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            block = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - low)), np.float32)
            block[owner[a:b], column[a:b] - low] = 1
            shared += block @ block.T
    linked = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - shared.astype(np.int64))
    out, left = [], np.ones(len(ids), bool)
    for first in np.argsort(ids):
        if left[first]:
            group = reach = linked[first] & left
            group[first] = True
            while reach.any():
                reach = linked[reach].any(axis=0) & ~group
                group = group | reach
            left &= ~group
            out += [(int(ids[i]), int(ids[first])) for i in np.flatnonzero(group) if i != first]
    return out


def _groups(batches: Iterator[pa.RecordBatch], dtype: type) -> Iterator[tuple[tuple, np.ndarray, list[np.ndarray]]]:
    """Groups of adjacent rows (region, low, high, id, packed array) with equal region, low and high; ids are distinct."""
    key, members = None, {}
    for batch in batches:
        for *at, member, packed in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if at != key:
                if len(members) > 1:
                    yield key, np.array(list(members)), list(members.values())
                key, members = at, {}
            members[member] = np.frombuffer(packed, dtype)
    if len(members) > 1:
        yield key, np.array(list(members)), list(members.values())


def _rows(schema: str, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in schema.split(", ")]
    while part := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part, strict=True)], names=names)


def _together(members: DataFrame) -> DataFrame:
    return members.repartition("region", "low", "high").sortWithinPartitions("region", "low", "high")


def _likely_members(members: DataFrame, percent: int) -> DataFrame:
    """Members whose paths agree well enough with another's in the same group."""
    schema = "region long, low long, high long, id long"

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, ids, paths in _groups(batches, np.uint8):
            values = np.stack(paths).reshape(len(ids), TREES, 8)[:, :, 8 - (DEEP - SHALLOW) :].reshape(len(ids), -1)
            least = (percent - MARGIN) * values.shape[1]
            for i, own in enumerate(values):
                agree = (values == own).sum(axis=1)
                agree[i] = 0
                if 100 * agree.max() >= least:
                    yield *key, int(ids[i])

    return _together(members).mapInArrow(lambda batches: _rows(schema, likely(batches)), schema)


def _confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between members of a group whose full sets are similar enough."""
    schema = "a long, b long"

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, ids, sets in _groups(batches, np.uint64):
            yield from _links(ids, sets, percent)

    return _together(members).mapInArrow(lambda batches: _rows(schema, links(batches)), schema)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, thorough: bool = False
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` / 100 or more.

    Returns one row per input row: `id_col`, `n_shingles`, `component_id` (smallest id reachable over links, its own
    included) and `kept` (it is that smallest id). A text with fewer than `words` words is one shingle. A null or
    wordless text has an empty set and is linked with nothing. Ids must be integers and not null; rows that repeat an
    id are each returned. Other columns are ignored.

    If `thorough`, crowded regions are not split by a deeper prefix, and no member leaves by an estimate. Work then grows
    with the square of a region's distinct texts.
    """
    stages = Stages(docs.sparkSession, "near-duplicates")
    sketches = stages.write(sketch_documents(docs, id_col, text_col, words))
    # Equal sets are one class; the forest only sees its smallest id.
    classes = stages.write(
        sketches.filter("n > 0").groupBy("n", "h1", "h2").agg(F.count("*").alias("copies"), F.min(F.struct("id", "paths")).alias("first"))
        .select("n", "h1", "h2", "copies", "first.id", "first.paths")
    )
    places = classes.select("id", F.explode("paths").alias("path")).withColumn("top", F.shiftright("path", 24))
    shallow = places.groupBy("top").agg(F.count("*").alias("size")).filter("size > 1")
    live = stages.write(places.join(shallow, "top"))
    prefix = F.shiftright("path", 8 * (DEEP - deeper_values(percent)))
    is_crowded = F.lit(False) if thorough else F.col("size") > REGION
    crowded = live.filter(is_crowded).select("id", prefix.alias("prefix"))
    deep = crowded.groupBy("prefix").agg(F.count("*").alias("deep_size"))
    crowded = crowded.join(deep.filter("deep_size > 1"), "prefix")
    regions = live.filter(~is_crowded).select("id", F.col("top").alias("region"), "size").union(
        crowded.select("id", F.xxhash64("prefix").alias("region"), F.col("deep_size"))
    )
    # The same members often meet in several trees; one region of each membership is enough.
    once = (
        regions.groupBy("region").agg(F.first("size").alias("size"), F.bit_xor(F.xxhash64("id")).alias("who"))
        .groupBy("size", "who").agg(F.min("region").alias("region")).select("region")
    )
    blocks = F.ceil(F.col("size") / REGION)
    own = F.pmod(F.xxhash64("id", F.lit(1)), blocks)
    members = (
        regions.join(once, "region")
        .select("region", "id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("region", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id")
    )
    if thorough:
        likely = stages.write(members.select("region", "low", "high", "id"))
    else:
        packed = F.unhex(F.array_join(F.transform("paths", lambda p: F.lpad(F.hex(p), 16, "0")), ""))
        likely = members.join(classes.select("id", packed.alias("paths")), "id").select(*members.columns, "paths")
        likely = stages.write(_likely_members(likely, percent))
    stages.drop(live)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = _shingle_sets(rows_with_ids(texts, likely.select("id")), words)
    labels = connected_components(_confirmed_links(likely.join(sets, "id").select(*likely.columns, "shingles"), percent), stages)
    found = classes.join(labels.withColumnRenamed("node", "id"), "id", "left").filter("copies > 1 or component is not null")
    found = found.select("n", "h1", "h2", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.join(found, ["n", "h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
