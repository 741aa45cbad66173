"""Matching reconciled visit records to study visits, and the audits of what did not match.

A record matches an index row of its subject when the scan dates of its
tracer agree: the tau date for AV1451, the amyloid date for PIB, both for a
merged (`All`) record. Each tracer case is its own equi-join on subject and
date(s), so the planner can hash-partition on the full key instead of
comparing every record with every index row of the subject.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import parse_iso_date

GROUP_COLUMNS = ["profile", "version", "subject", "visit_tag", "tracer", "amyloid_date", "tau_date"]
INDEX_KEYS = [
    "adc_sub_id", "abeta_visit_dt", "tau_visit_dt", "nacc_instance", "image_instance", "nacc_export_seq",
    "key_record_id", "key_event", "key_instance",
]


def d1_groups(records: DataFrame) -> DataFrame:
    """One row per reconciled D1 group, with its tracer and scan dates."""
    return records.select("version", "subject", "visit_tag", "tracer", "amyloid_date", "tau_date").distinct().select(
        F.lit("D1").alias("profile"), "*"
    ).select(*GROUP_COLUMNS)


def imaging_groups(records: DataFrame) -> DataFrame:
    """One row per reconciled imaging group; its dates are the reconciled scan-date fields."""
    g = records.groupBy("subject", "visit_tag").agg(
        F.first("tracer").alias("tracer"),
        F.max(F.when(F.col("field") == "abeta_mim_dt", F.col("value"))).alias("abeta_dt"),
        F.max(F.when(F.col("field") == "tau_mim_dt", F.col("value"))).alias("tau_dt"),
    )
    return g.select(
        F.lit("Imaging").alias("profile"),
        F.lit(None).cast("string").alias("version"),
        "subject",
        "visit_tag",
        "tracer",
        parse_iso_date(F.col("abeta_dt")).alias("amyloid_date"),
        parse_iso_date(F.col("tau_dt")).alias("tau_date"),
    )


def d1_index(index_nacc: DataFrame) -> DataFrame:
    """D1 index rows: the nearest-visit index, tagged by the report versions it serves."""
    versions = F.when(F.col("version") == "UDS3", F.array(F.lit("UDS3"), F.lit("UDS4_to_UDS3"))).when(
        F.col("version") == "UDS4", F.array(F.lit("UDS4"))
    )
    return index_nacc.select(
        F.explode(versions).alias("group_version"),
        "adc_sub_id", "abeta_visit_dt", "tau_visit_dt", "nacc_instance", "image_instance", "nacc_export_seq",
        F.col("nacc_record_id").alias("key_record_id"),
        F.col("nacc_event").alias("key_event"),
        F.col("nacc_instance").alias("key_instance"),
        "image_record_id", "visit_dt",
    )


def imaging_index(iv_registered: DataFrame) -> DataFrame:
    """Imaging index rows: registered imaging visits, keyed by their own record."""
    return iv_registered.select(
        F.lit(None).cast("string").alias("group_version"),
        "adc_sub_id", "abeta_visit_dt", "tau_visit_dt",
        F.lit(None).cast("int").alias("nacc_instance"),
        F.col("redcap_repeat_instance").alias("image_instance"),
        F.lit(None).cast("long").alias("nacc_export_seq"),
        F.col("record_id").alias("key_record_id"),
        F.col("redcap_event_name").alias("key_event"),
        F.col("redcap_repeat_instance").alias("key_instance"),
        F.col("record_id").alias("image_record_id"),
        F.lit(None).cast("date").alias("visit_dt"),
    )


#: Which dates of a record and of an index row must agree, by the record's tracer.
TRACER_DATES = {
    "AV1451": {"tau_date": "tau_visit_dt"},
    "PIB": {"amyloid_date": "abeta_visit_dt"},
    "All": {"tau_date": "tau_visit_dt", "amyloid_date": "abeta_visit_dt"},
}


def _joined(groups: DataFrame, index_for: Callable[[list[str]], DataFrame]) -> DataFrame:
    """Groups with the index rows that they match: one equi-join per tracer case.

    `index_for` gives the index for a case, whose rows are looked up by the given columns and `group_version`.
    """
    out = None
    for tracer, dates in TRACER_DATES.items():
        keys = ["adc_sub_id", *dates.values()]
        left = groups.where(F.col("tracer") == tracer).select(
            "profile", "version", "visit_tag", "tracer", F.col("subject").alias("adc_sub_id"), *[F.col(g).alias(i) for g, i in dates.items()]
        )
        j = left.join(index_for(keys), keys).where(F.col("version").eqNullSafe(F.col("group_version")))
        j = j.withColumnRenamed("adc_sub_id", "subject").drop("abeta_visit_dt", "tau_visit_dt", "group_version")
        out = j if out is None else out.unionByName(j)
    return out


def _by_dates(index: DataFrame, keys: list[str]) -> DataFrame:
    """Per version and `keys`: the number of index rows, and the study keys of the last one in matching order."""
    kept = F.struct("key_record_id", "key_event", "key_instance").alias("kept")
    return index.select("group_version", *keys, kept, _match_order().alias("order")).groupBy("group_version", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.max_by("kept", "order").alias("kept"), F.max("order").alias("order")
    )


def _counted(groups: DataFrame, index: DataFrame) -> DataFrame:
    """Per matched group: the number of matching index rows, and the study keys of the last one, `kept`.

    Index rows of one subject with the same dates are summed up before groups meet them, so a subject with many visits
    and many records on a day costs one row per record, and not one per pair.
    """
    return _joined(groups, lambda keys: _by_dates(index, keys)).groupBy("profile", "version", "subject", "visit_tag").agg(
        F.sum("n").alias("n_matches"), F.max_by("kept", "order").alias("kept")
    )


def _match_order() -> Column:
    """Order of a group's matches: clinical instance, imaging instance, export position, imaging record; nulls first."""
    parts = ["nacc_instance", "image_instance", "nacc_export_seq", "image_record_id"]
    return F.struct(*[c for p in parts for c in (F.col(p).isNotNull().alias(f"has_{p}"), F.col(p))])


def visit_matches(groups: DataFrame, index: DataFrame) -> DataFrame:
    """Per matched group: the number of matching index rows and the keys of the last one.

    The kept match is the last in (clinical instance, imaging instance,
    export position, imaging record) order, nulls first.
    """
    return _counted(groups, index).select(
        "profile", "version", "subject", "visit_tag", "n_matches",
        F.col("kept.key_record_id").alias("record_id"),
        F.col("kept.key_event").alias("redcap_event_name"),
        F.col("kept.key_instance").alias("redcap_repeat_instance"),
    )


def ambiguous_matches(groups: DataFrame, index: DataFrame) -> DataFrame:
    """The index rows of every group that matches more than one; `is_last` marks the row that `visit_matches` keeps."""
    k = ["profile", "version", "subject", "visit_tag"]
    of_group = Window.partitionBy(*k)
    c = _joined(groups, lambda keys: index).withColumn("order", _match_order())
    c = c.withColumn("n", F.count(F.lit(1)).over(of_group)).withColumn("last", F.max("order").over(of_group))
    return c.where("n > 1").select(
        *k, "image_record_id", "image_instance", "nacc_export_seq",
        F.when(F.col("profile") == "D1", F.col("key_record_id")).alias("nacc_record_id"),
        "nacc_instance", "visit_dt", (F.col("order") == F.col("last")).alias("is_last"),
    )


def audit_unmatched(groups: DataFrame, index: DataFrame) -> DataFrame:
    """Groups with no matching index row, or several, with the reason and the match count."""
    k = ["profile", "version", "subject", "visit_tag"]
    counts = _counted(groups, index).drop("kept")
    known = index.select(F.col("adc_sub_id").alias("k_subject"), F.col("group_version").alias("k_version")).distinct()
    g = groups.join(counts, k, "left")
    g = g.join(
        known, (F.col("subject") == F.col("k_subject")) & F.col("version").eqNullSafe(F.col("k_version")), "left"
    ).withColumn("known", F.col("k_subject").isNotNull())
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint")
    reason = (
        F.when(~F.col("known"), F.lit("unknown_subject"))
        .when(n == 0, F.lit("no_date_match"))
        .when(n > 1, F.lit("several_matches"))
    )
    return g.select("profile", "version", "subject", "visit_tag", "tracer", reason.alias("reason"), n.alias("n_matches")).where(
        F.col("reason").isNotNull()
    )
