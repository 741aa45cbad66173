"""Shard documents with a k-d tree over their metadata, so that shards have near equal sizes and alike contents.

Each step splits every node at the weighted median of its widest dimension. The median comes from histograms of
bytes by coordinate prefix: only the bucket that holds the median is split further, until what it holds no longer
matters for the balance. The driver sees one row per node and step, never rows of documents.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Stages

#: A row's key in a node: one bit (0: large group of equal texts), the node's dimension, the text's hash, the id's hash.
DIMENSION_BITS = 16
TEXT_BITS = 23
ID_BITS = 23
#: Bits that each histogram resolves. After the first three, a bucket holds one text.
STEPS = (13, 14, 13, 12, 11)
GROUP_STEPS = 3
#: Slots are numbered in groups of about this many rows.
SLOT_ROWS = 8192


def text_dimensions(text: Column) -> dict[str, Column]:
    """Metadata that equal texts share: length, share of non-ASCII characters and a fingerprint."""
    size = F.octet_length(text)
    return {
        "length": F.log2(size + F.lit(1.0)),
        "script": (size - F.char_length(text)) / (size + F.lit(1.0)),
        "fingerprint": F.crc32(text) / F.lit(float(1 << 32)),
    }


def _scaled(rows: DataFrame, count: int) -> list[Column]:
    """Each dimension as an integer over its range in all rows; null counts as lowest."""
    ends = rows.agg(*(f(f"m{i}").alias(f"{k}{i}") for i in range(count) for k, f in (("lo", F.min), ("hi", F.max)))).first()
    out = []
    for i in range(count):
        lo, hi = ends[f"lo{i}"], ends[f"hi{i}"]
        if lo is None or hi <= lo:
            out.append(F.lit(0))
        else:
            share = (F.col(f"m{i}") - F.lit(float(lo))) / F.lit(float(hi - lo))
            out.append(F.coalesce(F.floor(share * ((1 << DIMENSION_BITS) - 1)), F.lit(0)).cast("int"))
    return out


def _node_table(rows: DataFrame, nodes: list[dict], fields: dict[str, str]) -> DataFrame:
    """One row per node as a local table; its size is bounded by the number of shards."""
    schema = ", ".join(f"{k} {v}" for k, v in fields.items())
    data = json.dumps([{k: n[k] for k in fields} for n in nodes])
    return F.broadcast(rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(data), f"array<struct<{schema}>>"))))


def _key(count: int) -> Column:
    at = F.element_at(F.array(*(F.col(f"d{i}") for i in range(count))), F.col("dim") + 1).cast("long")
    return F.shiftleft(F.shiftleft(F.col("light"), DIMENSION_BITS) + at, TEXT_BITS + ID_BITS) + F.col("low")


def _find_cuts(rows: DataFrame, nodes: list[dict], count: int, slack: float) -> None:
    """Set each node's `cut`: rows with a lower key go to its first child."""
    left_bits = sum(STEPS)
    active = nodes
    for n in nodes:
        n |= {"need": n["bytes"] * (n["parts"] // 2) / n["parts"], "prefix": 0, "cut": 0}
    for step, bits in enumerate(STEPS):
        table = _node_table(rows, active, {"node": "int", "dim": "int", "prefix": "bigint", "need": "double"})
        inside = rows.join(table, "node").withColumn("key", _key(count)).filter(F.shiftright("key", left_bits) == F.col("prefix"))
        left_bits -= bits
        sums = inside.groupBy("node", "need", F.shiftright("key", left_bits).alias("bucket")).agg(F.sum("size").alias("held"))
        past = F.sum("held").over(Window.partitionBy("node").orderBy("bucket")) - F.col("held")
        last = F.max(F.when(F.col("past") <= F.col("need"), F.struct("bucket", "past", "held")))
        found = {r["node"]: r["last"] for r in sums.withColumn("past", past).groupBy("node").agg(last.alias("last")).collect()}
        deeper = []
        for n in active:
            at = found[n["node"]]
            n |= {"prefix": at["bucket"], "need": n["need"] - at["past"]}
            n["cut"] = min((at["bucket"] + (2 * n["need"] > at["held"])) << left_bits, (1 << 63) - 1)
            off = min(n["need"], at["held"] - n["need"])
            if off > (slack if step < GROUP_STEPS - 1 else 8 * slack):
                deeper.append(n)
        active = deeper
        if not active:
            return


def kd_tree_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", dimensions: dict[str, Column] | None = None
) -> DataFrame:
    """Put documents into `shards` shards of near equal bytes, each a box in metadata space.

    Returns one row per input row: `id_col`, `size` (UTF-8 bytes plus 1; a null text has no bytes), `text_crc32`
    (0 for null), `shard` and `slot` (0, 1, ... within the shard). With the default dimensions, which depend on the
    text alone, equal texts share a shard; only a group too large for any balanced split is divided by id. Repeated
    rows get slots of their own. An empty table gives an empty result. Other columns are ignored.
    """
    stages = Stages(docs.sparkSession, "kd-shards")
    dims = list((dimensions or text_dimensions(F.coalesce(F.col(text_col), F.lit("")))).values())
    crc = F.crc32(F.coalesce(F.col(text_col), F.lit("")))
    measured = stages.write(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        crc.alias("crc"), *(d.cast("double").alias(f"m{i}") for i, d in enumerate(dims)),
    ))
    total, count = measured.agg(F.sum("size"), F.count("*")).first()
    slack = (total or 0) / shards / 1000
    # Groups of equal texts above half a percent of a shard; at most 200 for each shard, so they can be broadcast.
    large = measured.groupBy("crc", "size").agg(F.sum("size").alias("held"), F.count("*").alias("copies"))
    large = large.filter((F.col("copies") > 1) & (F.col("held") > 5 * slack)).select("crc", "size", F.lit(0).cast("long").alias("large"))
    low = F.shiftleft(F.pmod(F.xxhash64("crc", "size"), F.lit(1 << TEXT_BITS)), ID_BITS) + F.pmod(F.xxhash64("id"), F.lit(1 << ID_BITS))
    scaled = [c.alias(f"d{i}") for i, c in enumerate(_scaled(measured, len(dims)))]
    rows = measured.join(F.broadcast(large), ["crc", "size"], "left").select(
        "id", "size", "crc", F.coalesce("large", F.lit(1).cast("long")).alias("light"), low.alias("low"), *scaled, F.lit(0).alias("node")
    )
    rows = stages.write(rows)
    stages.drop(measured)
    parts = {0: shards}
    while any(p > 1 for p in parts.values()):
        spread = [(F.max(f"d{i}") - F.min(f"d{i}")).alias(f"w{i}") for i in range(len(dims))]
        nodes = [
            {"node": r["node"], "bytes": r["bytes"], "parts": parts[r["node"]], "dim": max(range(len(dims)), key=lambda i: r[f"w{i}"])}
            for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect()
            if parts[r["node"]] > 1
        ]
        if not nodes:
            break
        _find_cuts(rows, nodes, len(dims), slack)
        table = _node_table(rows, [n | {"half": n["parts"] // 2} for n in nodes], {"node": "int", "dim": "int", "cut": "bigint", "half": "int"})
        side = F.when(_key(len(dims)) >= F.col("cut"), F.col("node") + F.col("half")).otherwise(F.col("node"))
        split = stages.write(rows.join(table, "node", "left").withColumn("node", side.cast("int")).drop("dim", "cut", "half"))
        stages.drop(rows)
        rows = split
        parts = {at: p for n, k in parts.items() for at, p in ((n, max(1, k // 2)), (n + k // 2, k - k // 2)) if p and (k > 1 or at == n)}
    return _with_slots(rows.withColumnRenamed("node", "shard"), max(1, (count or 0) // (shards * SLOT_ROWS))).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot"
    )


def _with_slots(rows: DataFrame, groups: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in groups that are counted first and numbered apart."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(groups)))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("held"))
    start = F.sum("held").over(Window.partitionBy("shard").orderBy("part")) - F.col("held")
    numbered = rows.withColumn("rank", F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "crc")))
    return numbered.join(counts.select("shard", "part", start.alias("start")), ["shard", "part"]).withColumn(
        "slot", (F.col("start") + F.col("rank") - 1).cast("long")
    )
