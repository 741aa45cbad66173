"""Mix sources to target weights with hash thresholds: no sort, and the same documents on every run.

Each source's target is met by whole repeats of the source plus the documents whose id hash lies under a threshold.
The threshold is found from histograms: words are summed by source and hash bucket, and only the bucket in which the
target falls is split further. All steps are aggregates that combine before the shuffle, so a source that holds most
rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Stages

#: Bits of the id hash in use, and bits resolved by each histogram.
KEY_BITS = 36
STEP_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Share the words of all sources by weight; `totals` has (source, source_size).

    Sources in code point order, null last, take the weights in turn. No target exceeds `max_repeats` times its
    source; what is cut off goes to the others by weight. Works on one row per source.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    t = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    t = t.withColumn("fill", F.col("cap") / F.col("weight"))
    rising = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    # The level at which the sources not yet full would share what the full ones leave.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    t = t.withColumn("level", level).withColumn("order", F.row_number().over(rising))
    open_level = F.min(F.when(F.col("fill") > F.col("level"), F.struct("order", "level"))).over(everything)
    target = F.least("cap", F.coalesce(open_level["level"] * F.col("weight"), F.col("cap")))
    return t.select("source", "source_size", target.alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often it is repeated whole, and the key under which documents are taken once more."""
    repeats = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    found = targets.select(
        F.col("source").alias("of"), "source_size", "target", repeats.alias("repeats"),
        (F.col("target") - repeats * F.col("source_size")).alias("need"), F.lit(0).cast("long").alias("prefix"),
    )
    kept = ["of", "source_size", "target", "repeats", "need", "prefix"]
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        in_bucket = sized.join(found, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("key", shift + STEP_BITS) == F.col("prefix")))
        sums = in_bucket.groupBy(*kept, F.shiftright("key", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        sums = sums.withColumn("past", upto - F.col("words"))
        # The bucket that holds the target: the last one that starts at or under it.
        last = F.max(F.when(F.col("past") <= F.col("need"), F.struct("bucket", "past", "words")))
        found = sums.groupBy("of", "source_size", "target", "repeats", "need").agg(last.alias("last")).select(
            "of", "source_size", "target", "repeats", (F.col("need") - F.col("last.past")).alias("need"),
            F.col("last.bucket").alias("prefix"), F.col("last.words").alias("words"),
        )
    # The last bucket is taken when that comes nearer to the target.
    over = (F.col("need") * 2 > F.col("words")).cast("long")
    return found.select("of", "source_size", "target", "repeats", (F.col("prefix") + over).alias("threshold"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, id_col: str = "doc_id",
    text_col: str = "text", source_col: str = "source", size: Column | None = None,
) -> DataFrame:
    """Decide how often each document enters a mix in which the sources have the given weights.

    Returns one row per input row: `id_col`, `size` (words, or the given column), `source_size`, `target` (words the
    source should give), `repeats` (times the document is taken) and `taken` (words it gives). A null text has no
    words; rows without words can be taken but give nothing. Null is a source of its own. Rows with equal ids are
    taken alike. Other columns are ignored.
    """
    stages = Stages(docs.sparkSession, "source-mixture")
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)) if size is None else size
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - KEY_BITS)
    sized = stages.write(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.cast("long").alias("size"), key.alias("key")
    ))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stages.write(_thresholds(sized, source_targets(totals, weights, max_repeats)))
    repeats = (F.col("repeats") + (F.col("key") < F.col("threshold")).cast("long")).cast("int")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", repeats.alias("repeats"), (repeats * F.col("size")).alias("taken")
    )
