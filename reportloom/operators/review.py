"""Reviewing uploads before they are imported: what changed since the last one, and where each value came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .uploads import KEY_COLUMNS, SKIP_LOGIC

VALUE_KEYS = ["version", "subject", "visit_tag", "field"]


def upload_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upload values that a new run adds, changes, moves to another study visit, or removes.

    Both tables hold one row per version, subject visit and field, with the study keys of the visit.
    """
    side = lambda df, name: df.select(*VALUE_KEYS, F.struct("value", *KEY_COLUMNS).alias(name))
    both = side(old, "old").join(side(new, "new"), VALUE_KEYS, "full")
    same_visit = F.lit(True)
    for c in KEY_COLUMNS:
        same_visit = same_visit & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~same_visit, "moved")
        .when(~F.col("old.value").eqNullSafe(F.col("new.value")), "changed")
    )
    return both.withColumn("change", change).where("change is not null").select(
        *VALUE_KEYS, "change",
        F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
        F.col("old.record_id").alias("old_record_id"), F.col("new.record_id").alias("new_record_id"),
        F.col("old.redcap_repeat_instance").alias("old_instance"), F.col("new.redcap_repeat_instance").alias("new_instance"),
    )


def upload_origins(
    uploaded: DataFrame, matches: DataFrame, d1_facts: DataFrame, form_fields: DataFrame, absent: DataFrame
) -> DataFrame:
    """For each uploaded value: what every scan answered, in path order, and the rule that chose the value.

    Rules, the first that applies: `gated` (blanked, as its gate question was not answered so), `default` (no report
    of the version answers the field), `missing` (no scan has an answer), `unknown` (no scan has a real one), `agreed`
    (one real answer) and `latest` (several; the latest scan wins).
    """
    visit = ["version", "subject", "visit_tag"]
    matched = matches.where("profile = 'D1'").select(*visit, "n_matches")
    facts = d1_facts.join(matched.select(*visit), visit, "left_semi")
    # Each report of a visit has a place in the answers of every field, answered or not.
    places = facts.select(*visit, "path").distinct().join(form_fields.select("version", "item", "field"), "version")
    answers = (
        places.join(facts.select("path", "item", "value"), ["path", "item"], "left")
        .groupBy(*VALUE_KEYS)
        .agg(F.array_sort(F.collect_list(F.struct("path", "value"))).alias("by_path"))
        .select(*VALUE_KEYS, F.col("by_path.value").alias("answers"))
    )
    gates = F.lit(False)
    gate_fields = [gate for _, gate, _ in SKIP_LOGIC]
    gate_values = uploaded.where(F.col("field").isin(gate_fields)).groupBy(*visit).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("gate_values")
    )
    for field, gate, value in SKIP_LOGIC:
        answer = F.try_element_at(F.col("gate_values"), F.lit(gate))
        gates = gates | ((F.col("field") == field) & (answer != value))
    real = F.array_distinct(F.filter("answers", lambda a: a.isNotNull() & ~a.isin("null", "8")))
    origin = (
        F.when(F.coalesce(gates, F.lit(False)), "gated")
        .when(F.col("is_absent"), "default")
        .when(F.forall("answers", lambda a: a.isNull()), "missing")
        .when(F.size(real) == 0, "unknown")
        .when(F.size(real) == 1, "agreed")
        .otherwise("latest")
    )
    return (
        uploaded.join(answers, VALUE_KEYS, "left")
        .join(matched, visit)
        .join(gate_values, visit, "left")
        .join(absent.select("version", "field", F.lit(True).alias("is_absent")), ["version", "field"], "left")
        .select(*VALUE_KEYS, "answers", origin.alias("origin"), "value", "n_matches", *KEY_COLUMNS)
    )
