"""Reconciliation: merge the facts of all reports of one subject visit into one record.

Several scans (an amyloid and a tau scan, re-analyses, corrections) describe
one visit. Per group and field, missing answers and "unknown" yield to real
answers; one remaining value is the result, and several are a conflict that
a policy resolves (latest scan wins, greatest answer wins, or the whole group
is rejected).

Scale: a single subject may hold a large share of all reports. Every
per-group and per-field quantity is therefore a partial (map-side)
aggregate with constant-size state - counts, min/max, `min_by` - so hot
groups collapse before the shuffle. Sets of values are collected only for
conflicts, whose size is bounded by the number of distinct answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .facts import ignored_copies

NULL_TOKEN = "null"
UNKNOWN_CODE = "8"
SCAN_ID_VALUE_PATTERN = r"(PIB|AV)[0-9]+.*X[0-9]+"
TOKEN_SEPARATOR = "<br>"
SCAN_ID_SEPARATOR = " / "

D1_KEYS = ["version", "subject", "visit_tag"]
D1_TRACER_KEYS = ["version", "subject", "tracer"]
IMAGING_KEYS = ["subject", "visit_tag"]


def _scan_date(tracer: Column, amyloid: Column, tau: Column) -> Column:
    """A report's own scan date: the amyloid date of a PIB scan, the tau date of an AV1451 scan."""
    return F.when(tracer == "PIB", amyloid).when(tracer == "AV1451", tau)


def _latest_order(scan_date: Column, path: Column) -> Column:
    """Sort key whose minimum is the latest-dated report; undated last, ties by smallest path."""
    return F.struct(scan_date.isNull().alias("undated"), (-F.unix_date(scan_date)).alias("neg_day"), path.alias("path"))


def _null_to_unknown(value: Column) -> Column:
    return F.when(value == NULL_TOKEN, F.lit(UNKNOWN_CODE)).otherwise(value)


def _d1_inputs(facts: DataFrame, parsed: DataFrame, form_fields: DataFrame, keys: list[str]):
    """Facts with dictionary field names and report dates; and the per-report table."""
    ff = form_fields.select("version", "item", F.col("field").alias("dict_field")).distinct()
    f = (
        facts.join(ff, ["version", "item"], "left")
        .withColumn("is_dict", F.col("dict_field").isNotNull())
        .withColumn("field", F.coalesce(F.col("dict_field"), F.col("item")))
    )
    if "amyloid_date" not in facts.columns:
        f = f.join(parsed.select("path", "amyloid_date", "tau_date"), "path")
    f = f.withColumn("scan_date", _scan_date(F.col("tracer"), F.col("amyloid_date"), F.col("tau_date")))
    version_fields = f.where(F.col("is_dict")).select("version", "field").distinct()
    for k in keys:
        f = f.where(F.col(k).isNotNull())
    reports = f.select("path", "version", "subject", "visit_tag", "tracer", "amyloid_date", "tau_date", "scan_date").distinct()
    return f, reports, version_fields


def answered_fields(facts: DataFrame, form_fields: DataFrame) -> DataFrame:
    """The dictionary fields (version, field) that any report of a version answers."""
    items = facts.select("version", "item").distinct()
    return items.join(form_fields.select("version", "item", "field").distinct(), ["version", "item"]).select("version", "field").distinct()


def _d1_groups(reports: DataFrame, keys: list[str]) -> DataFrame:
    """Group-level facts: size, latest report, tracer, dates and group-level rejection reasons."""
    g = reports.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min_by(F.col("path"), _latest_order(F.col("scan_date"), F.col("path"))).alias("latest_path"),
        F.count_distinct("tracer").alias("n_tracers"),
        F.max("tracer").alias("any_tracer"),
        F.max("amyloid_date").alias("amyloid_date"),
        F.max("tau_date").alias("tau_date"),
        F.sort_array(F.collect_set(F.when(F.col("tracer") == "PIB", F.col("amyloid_date")).cast("string"))).alias("pib_dates"),
        F.sort_array(F.collect_set(F.when(F.col("tracer") == "AV1451", F.col("tau_date")).cast("string"))).alias("tau_dates"),
        F.sort_array(F.collect_set("visit_tag")).alias("visit_tags"),
        F.max("visit_tag").alias("one_visit_tag"),
    )
    tracer = F.when(F.col("n_tracers") > 1, F.lit("All")).otherwise(F.col("any_tracer"))
    multi = F.col("n_reports") > 1
    date_conflict = multi & ((F.size("pib_dates") > 1) | (F.size("tau_dates") > 1))
    return g.withColumn("tracer", tracer).withColumn("date_conflict", date_conflict)


def _d1_field_stats(f: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and dictionary field: real (not null/8) values and the latest report holding it."""
    real = F.when(~F.col("value").isin(NULL_TOKEN, UNKNOWN_CODE), F.col("value"))
    return (
        f.where(F.col("is_dict"))
        .groupBy(*keys, "field")
        .agg(
            F.min(real).alias("real_min"),
            F.max(real).alias("real_max"),
            F.min_by(F.struct(F.col("value").alias("value"), F.col("path").alias("path")),
                     _latest_order(F.col("scan_date"), F.col("path"))).alias("latest_have"),
        )
        .withColumn("conflict", F.col("real_min") != F.col("real_max"))
    )


def _attribute_values(f: DataFrame) -> DataFrame:
    """Answers to items outside the dictionary that say something: neither empty nor the null token."""
    return f.where(~F.col("is_dict") & ~F.col("value").isin("", NULL_TOKEN))


def _d1_attr_stats(f: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and attribute (item outside the dictionary): its least and greatest value."""
    return (
        _attribute_values(f)
        .groupBy(*keys, "field")
        .agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
        .withColumn("conflict", F.col("vmin") != F.col("vmax"))
    )


def reconcile_d1(
    facts: DataFrame,
    parsed: DataFrame,
    form_fields: DataFrame,
    policy: str = "latest",
    keys: list[str] | None = None,
    answered: DataFrame | None = None,
) -> DataFrame:
    """Reconciled D1 record per group and field.

    `policy` resolves a dictionary field that keeps several real answers:
    `latest` takes the raw value of the latest-dated report, `max` the
    greatest answer, and `reject` drops the whole group. Groups are
    `(version, subject, visit_tag)` unless `keys` says otherwise; with
    `(version, subject, tracer)` the visit tag becomes an attribute. `answered`
    (version, field) names the fields that any report of a version answers;
    it is needed where `facts` hold only some of the groups.
    """
    keys = keys or D1_KEYS
    by_tracer = "tracer" in keys
    f, reports, present = _d1_inputs(facts, parsed, form_fields, keys)
    present = present if answered is None else answered
    groups = _d1_groups(reports, keys)
    if by_tracer:
        groups = groups.withColumn(
            "date_conflict",
            F.col("date_conflict") | ((F.col("n_reports") > 1) & (F.size("visit_tags") > 1)),
        ).withColumn("visit_tag", F.col("one_visit_tag"))
    fs = _d1_field_stats(f, keys)
    attrs = _d1_attr_stats(f, keys)
    attr_bad = attrs.where("conflict").select(*keys).distinct().withColumn("attr_conflict", F.lit(True))
    g = groups.join(attr_bad, keys, "left").withColumn(
        "dropped", F.col("date_conflict") | ((F.col("n_reports") > 1) & F.coalesce(F.col("attr_conflict"), F.lit(False)))
    )
    if policy == "reject":
        field_bad = fs.where("conflict").select(*keys).distinct().withColumn("field_conflict", F.lit(True))
        g = g.join(field_bad, keys, "left").withColumn(
            "dropped", F.col("dropped") | F.coalesce(F.col("field_conflict"), F.lit(False))
        )
    kept = g.where(~F.col("dropped"))
    out_cols = ["version", "subject", "visit_tag", "tracer", "amyloid_date", "tau_date", "field", "value"]
    group_cols = [c for c in ["version", "subject", "visit_tag", "tracer", "amyloid_date", "tau_date", "n_reports", "latest_path"]]

    # Groups of one report keep their own values.
    # Joined on the report's path (evenly spread) rather than on the group key,
    # which can be hot.
    single = kept.where(F.col("n_reports") == 1).select(
        F.col("latest_path").alias("path"), *[c for c in group_cols if c not in ("n_reports", "latest_path")]
    )
    kept_value = F.when(F.col("is_dict"), _null_to_unknown(F.col("value"))).otherwise(F.col("value"))
    single_rows = f.select("path", "field", kept_value.alias("value")).join(single, "path").select(*out_cols)

    # Larger groups: every dictionary field present anywhere in the version.
    multi = kept.where(F.col("n_reports") > 1).select(*group_cols)
    version_fields = present
    mf = multi.join(version_fields, "version").join(fs, keys + ["field"], "left")
    has_real = F.col("real_min").isNotNull()
    if policy == "max":
        resolved = F.col("real_max")
    else:
        resolved = F.when(F.col("latest_have.path") == F.col("latest_path"), F.col("latest_have.value")).otherwise(
            F.lit(NULL_TOKEN)
        )
    value = (
        F.when(has_real & (F.col("real_min") == F.col("real_max")), F.col("real_min"))
        .when(has_real, resolved)
        .otherwise(F.lit(UNKNOWN_CODE))
    )
    field_rows = mf.select(*[c for c in out_cols if c != "value"], _null_to_unknown(value).alias("value"))
    attr_rows = (
        attrs.where(~F.col("conflict"))
        .join(multi, keys)
        .select(*[c for c in out_cols if c != "value"], F.col("vmin").alias("value"))
    )
    return single_rows.unionByName(field_rows).unionByName(attr_rows).select(*out_cols)


def d1_conflicts(facts: DataFrame, parsed: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Every conflicting field, attribute or per-tracer scan date of the D1 visit groups (latest policy)."""
    keys = D1_KEYS
    f, reports, _ = _d1_inputs(facts, parsed, form_fields, keys)
    groups = _d1_groups(reports, keys)
    real = F.when(~F.col("value").isin(NULL_TOKEN, UNKNOWN_CODE), F.col("value"))
    field_sets = (
        f.where(F.col("is_dict"))
        .groupBy(*keys, "field")
        .agg(F.sort_array(F.collect_set(real)).alias("values"))
        .where(F.size("values") > 1)
        .withColumn("is_field", F.lit(True))
    )
    attr_sets = (
        _attribute_values(f)
        .groupBy(*keys, "field")
        .agg(F.sort_array(F.collect_set("value")).alias("values"))
        .where(F.size("values") > 1)
        .withColumn("is_field", F.lit(False))
    )
    multi = groups.where(F.col("n_reports") > 1)
    date_sets = multi.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("amyloid_date").alias("field"), F.col("pib_dates").alias("values")),
                F.struct(F.lit("tau_date").alias("field"), F.col("tau_dates").alias("values")),
            )
        ).alias("d"),
    ).select(*keys, F.col("d.field").alias("field"), F.col("d.values").alias("values")).where(
        F.size("values") > 1
    ).withColumn("is_field", F.lit(False))
    conflicts = field_sets.unionByName(attr_sets).unionByName(date_sets)
    group_bad = conflicts.where(~F.col("is_field")).select(*keys).distinct().withColumn("group_dropped", F.lit(True))
    return (
        conflicts.join(group_bad, keys, "left")
        .select(
            F.lit("D1").alias("profile"),
            "version",
            "subject",
            "visit_tag",
            "field",
            "values",
            F.when(F.col("is_field") & F.col("group_dropped").isNull(), F.lit("latest")).otherwise(F.lit("rejected")).alias("action"),
        )
    )


def _imaging_inputs(facts: DataFrame, parsed: DataFrame, measure_fields: DataFrame) -> DataFrame:
    """Imaging facts with dictionary field names; withheld keys removed, ignored copies dropped."""
    mf = (
        measure_fields.select("entry_key", F.col("field").alias("dict_field"), "withheld", "integer_valued")
    )
    f = (
        facts.join(ignored_copies(parsed), "path", "left_anti")
        .join(mf, "entry_key", "left")
        .where(~F.coalesce(F.col("withheld"), F.lit(False)))
        .withColumn("is_dict", F.col("dict_field").isNotNull())
        .withColumn("field", F.coalesce(F.col("dict_field"), F.col("entry_key")))
    )
    number = F.col("value").rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$")
    as_int = F.col("value").try_cast("double").try_cast("long").cast("string")
    f = f.withColumn(
        "value", F.when(F.coalesce(F.col("integer_valued"), F.lit(False)), F.when(number, as_int)).otherwise(F.col("value"))
    )
    f = f.where(F.col("value").isNotNull())
    for k in IMAGING_KEYS:
        f = f.where(F.col(k).isNotNull())
    return f.select("path", "subject", "visit_tag", "tracer", "field", "is_dict", "value")


def _imaging_groups(f: DataFrame) -> DataFrame:
    g = f.select("path", "subject", "visit_tag", "tracer").distinct().groupBy(*IMAGING_KEYS).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("tracer").alias("n_tracers"),
        F.max("tracer").alias("any_tracer"),
        F.min("path").alias("one_path"),
    )
    return g.withColumn("tracer", F.when(F.col("n_tracers") > 1, F.lit("All")).otherwise(F.col("any_tracer")))


def _imaging_field_stats(f: DataFrame) -> DataFrame:
    v = F.col("value")
    nonempty = F.when(v != "", v)
    return (
        f.groupBy(*IMAGING_KEYS, "field")
        .agg(
            F.first("is_dict").alias("is_dict"),
            F.max(v.contains(TOKEN_SEPARATOR)).alias("has_tokens"),
            F.max(v.rlike(SCAN_ID_VALUE_PATTERN)).alias("has_scan_id"),
            F.min(nonempty).alias("vmin"),
            F.max(nonempty).alias("vmax"),
        )
        .withColumn("rule", F.when(F.col("is_dict") & F.col("has_tokens"), F.lit("tokens"))
                    .when(F.col("is_dict") & F.col("has_scan_id"), F.lit("scan_ids"))
                    .otherwise(F.lit("single")))
        .withColumn("conflict", (F.col("rule") == "single") & (F.col("vmin") != F.col("vmax")))
    )


def reconcile_imaging(facts: DataFrame, parsed: DataFrame, measure_fields: DataFrame) -> DataFrame:
    """Reconciled imaging record per (subject, visit_tag) and field; any conflict rejects the visit.

    In larger groups: values holding `<br>` merge into their sorted distinct
    tokens; values holding a scan id are all listed in path order; otherwise
    a field must have one distinct non-empty value. Attributes (keys outside
    the dictionary) must agree too.
    """
    f = _imaging_inputs(facts, parsed, measure_fields)
    groups = _imaging_groups(f)
    stats = _imaging_field_stats(f)
    bad = stats.where("conflict").select(*IMAGING_KEYS).distinct()
    kept = groups.join(bad, IMAGING_KEYS, "left_anti")
    out_cols = ["subject", "visit_tag", "tracer", "field", "value"]

    # One-report groups: their report's facts, joined on path (evenly spread) rather than the group key.
    single = kept.where(F.col("n_reports") == 1).select(F.col("one_path").alias("path"), "tracer")
    single_rows = f.drop("tracer").join(single, "path").select(*out_cols)

    multi = kept.where(F.col("n_reports") > 1).select(*IMAGING_KEYS, "tracer")
    mstats = stats.join(multi, IMAGING_KEYS)
    plain = mstats.where(F.col("rule") == "single").select(*IMAGING_KEYS, "tracer", "field", F.col("vmin").alias("value"))
    needs_list = mstats.where(F.col("rule") != "single").select(*IMAGING_KEYS, "tracer", "field", "rule")
    lf = f.drop("tracer").join(needs_list, IMAGING_KEYS + ["field"]).where(F.col("value") != "")
    listed = lf.groupBy(*IMAGING_KEYS, "tracer", "field", "rule").agg(
        F.array_sort(F.collect_list(F.struct("path", "value"))).alias("vals")
    )
    tokens = F.array_join(
        F.array_sort(F.array_distinct(F.filter(F.flatten(F.transform(F.col("vals"), lambda x: F.split(x["value"], TOKEN_SEPARATOR))), lambda t: t != ""))),
        TOKEN_SEPARATOR,
    )
    ids = F.array_join(F.transform(F.col("vals"), lambda x: x["value"]), SCAN_ID_SEPARATOR)
    listed = listed.select(*IMAGING_KEYS, "tracer", "field", F.when(F.col("rule") == "tokens", tokens).otherwise(ids).alias("value"))
    out = single_rows.unionByName(plain).unionByName(listed)
    return out.where(F.col("value").isNotNull() & (F.col("value") != "")).select(*out_cols)


def imaging_conflicts(facts: DataFrame, parsed: DataFrame, measure_fields: DataFrame) -> DataFrame:
    """Conflicting imaging fields and attributes per visit group; every such group is rejected."""
    f = _imaging_inputs(facts, parsed, measure_fields)
    stats = _imaging_field_stats(f).where("conflict").select(*IMAGING_KEYS, "field")
    vals = f.join(stats, IMAGING_KEYS + ["field"]).where(F.col("value") != "")
    return vals.groupBy(*IMAGING_KEYS, "field").agg(F.sort_array(F.collect_set("value")).alias("values")).select(
        F.lit("Imaging").alias("profile"),
        F.lit(None).cast("string").alias("version"),
        "subject",
        "visit_tag",
        "field",
        "values",
        F.lit("rejected").alias("action"),
    )
