"""Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to it.

Rows form a tree per group (such as the language), and the groups' roots form a tree again. A tree's leaves are dealt
to aligned blocks; each block builds its own subtree. Blocks then swap roots as in a butterfly network: in every round,
groups of as many blocks as the tree's fanout, which differ in one digit of their number, tell each other the root of what they
know, and each computes the common ancestor for itself. After the last round every block has the whole path from its
subtree to the root, so nothing has to be sent down the tree again. No group of rows is larger than a block or the fanout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..session import Stages

FANOUT = 2
#: A block has at most this many leaves.
BLOCK_LEAVES = 512
#: Rounds of swapping after which the blocks' table is written, so that a lost executor repeats few of them.
ROUNDS_A_STAGE = 8

STEPS = "array<struct<left:string,right:string>>"
_ARROW_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in lowercase hex: each value as its UTF-8 byte count, `:` and the value; null as `-`."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _levels(count: Column, fanout: int) -> Column:
    """How often a row of nodes has to be grouped until one node is left."""
    powers = [F.lit(fanout**k) for k in range(63) if fanout**k < 1 << 62]
    return F.size(F.filter(F.array(*powers), lambda p: p < count))


def _placed(leaves: DataFrame, stages: Stages) -> DataFrame:
    """Number the leaves of each tree by (key, hash), as `pos` from 0, and add the tree's size as `total`.

    Ranges of leaves are numbered apart and then shifted by what lies before them, so that a large tree is no single task.
    """
    ranges = leaves.repartitionByRange("tree", "key", "hash").withColumn("part", F.spark_partition_id())
    ranges = stages.write(ranges)
    held = ranges.groupBy("tree", "part").agg(F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    starts = held.select(
        "tree", "part", (F.sum("held").over(tree.orderBy("part")) - F.col("held")).alias("start"), F.sum("held").over(tree).alias("total")
    )
    nth = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "hash"))
    return ranges.withColumn("nth", nth).join(starts, ["tree", "part"]).withColumn("pos", F.col("start") + F.col("nth") - 1).drop("part", "nth", "start")


def _grown(hashes: list[str], fanout: int, levels: int) -> list[list[str]]:
    """A subtree's nodes, level by level from its leaves."""
    rows = [hashes]
    for _ in range(levels):
        below = rows[-1]
        rows.append([hashlib.sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return rows


def _swapped(blocks: DataFrame, fanout: int, stages: Stages) -> DataFrame:
    """Give each block (tree, block, count, hash) the `root` of its tree and the `steps` that lead there."""
    # Blocks without leaves fill each tree up to a power of the fanout, so that every swap has all its members.
    size = F.lit(fanout).cast("double") ** F.col("rounds")
    every = F.filter(F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda k: F.col("block") + k * F.col("count")), lambda b: b < size)
    state = blocks.withColumn("rounds", _levels(F.col("count"), fanout)).withColumn("own", F.col("block")).withColumn("block", F.explode(every))
    state = state.select("tree", "block", "count", "rounds", F.when(F.col("own") == F.col("block"), F.col("hash")).alias("hash"), F.array().cast(STEPS).alias("steps"))
    state = stages.write(state)
    rounds = state.agg(F.max("rounds")).first()[0] or 0
    joined = lambda members: F.array_join(F.transform(members, lambda m: m["hash"]), "")
    for r in range(rounds):
        digit = F.pmod(F.floor(F.col("block") / F.lit(fanout**r)), F.lit(fanout))
        member = F.struct(digit.alias("digit"), "block", "hash", "steps")
        met = state.groupBy("tree", "count", "rounds", (F.col("block") - digit * fanout**r).alias("meeting")).agg(F.array_sort(F.collect_list(member)).alias("met"))
        met = met.withColumn("known", F.filter("met", lambda m: m["hash"].isNotNull())).withColumn("m", F.explode("met"))
        left = joined(F.filter("known", lambda m: m["digit"] < F.col("m.digit")))
        right = joined(F.filter("known", lambda m: m["digit"] > F.col("m.digit")))
        going = F.col("rounds") > r
        parent = F.when(F.size("known") > 0, F.sha2(joined(F.col("known")), 256))
        state = met.select(
            "tree", F.col("m.block").alias("block"), "count", "rounds",
            F.when(going, parent).otherwise(F.col("m.hash")).alias("hash"),
            F.when(going, F.concat("m.steps", F.array(F.struct(left.alias("left"), right.alias("right"))))).otherwise(F.col("m.steps")).alias("steps"),
        )
        if r % ROUNDS_A_STAGE == ROUNDS_A_STAGE - 1:
            state = stages.write(state)
    return state.filter("block < count").select("tree", "block", F.col("hash").alias("root"), "steps")


def _subtrees(leaves: DataFrame, fanout: int, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """Blocks of leaves (tree, block, levels, leaves), and the path of each block to its tree's root."""
    levels = max(1, len([k for k in range(1, 64) if fanout**k <= BLOCK_LEAVES]))
    size = fanout**levels
    held = [c for c in leaves.columns if c != "tree"]
    placed = _placed(leaves, stages).withColumn("block", F.floor(F.col("pos") / F.lit(size)))
    blocks = placed.groupBy("tree", "block", "total").agg(F.array_sort(F.collect_list(F.struct("pos", *held))).alias("leaves"))
    blocks = stages.write(blocks.select("tree", "block", "total", F.least(F.lit(levels), _levels(F.col("total"), fanout)).alias("levels"), "leaves"))

    @F.arrow_udf(StringType())
    def top(hashes: pa.Array, levels: pa.Array) -> pa.Array:
        return pa.array([_grown(h.as_py(), fanout, n)[-1][0] for h, n in zip(hashes, levels.to_pylist(), strict=True)], pa.string())

    tops = blocks.select("tree", "block", F.ceil(F.col("total") / F.lit(size)).alias("count"), top(F.col("leaves.hash"), "levels").alias("hash"))
    return blocks, stages.write(_swapped(tops, fanout, stages))


def _leaf_steps(rows: list[list[str]], fanout: int) -> Iterator[tuple[list[str], list[str]]]:
    """For each leaf, what stands left and right of its ancestor on every level below the top."""
    for at in range(len(rows[0])):
        left, right = [], []
        for row in rows[:-1]:
            first = at - at % fanout
            left.append("".join(row[first:at]))
            right.append("".join(row[at + 1 : first + fanout]))
            at //= fanout
        yield left, right


def _with_proofs(blocks: DataFrame, paths: DataFrame, fanout: int) -> DataFrame:
    """One row per leaf: its columns, the block's path columns, and `steps` from the leaf to the path's end."""
    extra = [c for c in paths.columns if c not in ("tree", "block", "steps")]
    leaf = blocks.schema["leaves"].dataType.elementType
    schema = StructType([f for f in leaf if f.name != "pos"] + [paths.schema[c] for c in extra] + [paths.schema["steps"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                leaves = batch["leaves"][i].values
                rest = batch["steps"][i].as_py()
                more = [s["left"] for s in rest], [s["right"] for s in rest]
                rows = _grown(leaves.field("hash").to_pylist(), fanout, batch["levels"][i].as_py())
                left, right = [], []
                for own in _leaf_steps(rows, fanout):
                    left += own[0] + more[0]
                    right += own[1] + more[1]
                width = len(rows) - 1 + len(rest)
                offsets = pa.array(range(0, width * len(leaves) + 1, width) if width else [0] * (len(leaves) + 1), pa.int32())
                steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["left", "right"])
                columns = [leaves.field(f.name) for f in schema if f.name in leaf.names]
                columns += [pa.repeat(batch[c][i], len(leaves)) for c in extra]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, steps)], names=schema.names)

    return blocks.join(paths, ["tree", "block"]).select("leaves", "levels", "steps", *extra).mapInArrow(run, schema)


def manifest(leaves: DataFrame, tree_col: str, key_col: str, hash_col: str, fanout: int = FANOUT) -> DataFrame:
    """Digest a table of row digests, and prove each row.

    Leaves with equal `tree_col` (text; null is a group too) form a tree in the order of `key_col`, nulls first, then
    digest. A node is the SHA-256 of its children's digests in hex; the last node of a level may have fewer children.
    A lone node is the root of its tree. The groups' roots, null first and then by their UTF-8 bytes, form the last tree.

    Returns all columns of `leaves`, `subroot` (of the leaf's tree), `root` (of everything) and `steps`, the proof:
    for each level, the digests left and right of the leaf's own ancestor. `folded` and `proof_digest` use it. Repeated
    rows are leaves of their own; an empty table gives an empty result.
    """
    stages = Stages(leaves.sparkSession, "merkle")
    others = [c for c in leaves.columns if c not in (tree_col, key_col, hash_col)]
    kept = F.struct(F.col(tree_col).alias("tree"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(others)))
    # A null group becomes an empty text, and every other one starts with a letter, so that null sorts first.
    name = F.coalesce(F.concat(F.lit("g"), F.col(tree_col)), F.lit(""))
    blocks, paths = _subtrees(leaves.select(name.alias("tree"), F.col(key_col).alias("key"), F.col(hash_col).alias("hash"), kept.alias("kept")), fanout, stages)
    groups = paths.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("hash"))
    tops = _with_proofs(*_subtrees(groups, fanout, stages), fanout)
    tops = tops.select(F.col("key").alias("tree"), F.col("root").alias("all"), F.col("steps").alias("last"))
    whole = paths.join(tops, "tree").select("tree", "block", F.col("root").alias("subroot"), F.col("all").alias("root"), F.concat("steps", "last").alias("steps"))
    proved = _with_proofs(blocks, whole, fanout)
    own = {tree_col: F.col("kept.tree"), key_col: F.col("key"), hash_col: F.col("hash")} | {c: F.col(f"kept.c{i}") for i, c in enumerate(others)}
    return proved.select(*(own[c].alias(c) for c in leaves.columns), "subroot", "root", "steps")


def folded(digest: Column, steps: str = "steps") -> Column:
    """The root that a leaf with this digest leads to; it differs from the manifest's root if the leaf was changed."""
    return F.aggregate(F.col(steps), digest, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def proof_digest(steps: str = "steps") -> Column:
    """One digest of all digests in a proof, from the leaf's level upwards, left to right."""
    return F.sha2(F.array_join(F.transform(F.col(steps), lambda s: F.concat(s["left"], s["right"])), ""), 256)
