"""Upload forms: widen reconciled records into the study database's import layout.

Each upload starts with the three study keys (record, event, repeat
instance) of the matched visit, followed by one text column per dictionary
field in dictionary order. Records stay long until this point; the widening
is a per-group map lookup, so it costs one aggregation and no pivot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISIT = ("subject", "visit_tag")
KEY_COLUMNS = ["record_id", "redcap_event_name", "redcap_repeat_instance"]

# Field blanked unless its gate field holds the gate value (new form only).
SKIP_LOGIC = [("imagwmhsev", "imagmwmh", "1")]


def absent_fields_by_version(d1_facts: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Dictionary rows whose item no report of the same version answers (they take defaults)."""
    seen = d1_facts.select("version", "item").distinct()
    return form_fields.join(seen, ["version", "item"], "left_anti").select(
        "version", "position", "item", "field", "default_value"
    )


def _field_list(form_fields: DataFrame, version: str) -> list[str]:
    """Upload columns of one version, in position order (read from the fixed dictionary)."""
    rows = (
        form_fields.where(F.col("version") == version)
        .select("position", "field")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [r["field"] for r in rows]


def d1_upload_rows(
    version: str, records: DataFrame, matches: DataFrame, form_fields: DataFrame, absent: DataFrame
) -> DataFrame:
    """D1 upload of one version, with `subject` and `visit_tag` kept for ordering and merging."""
    fields = _field_list(form_fields, version)
    k = ["version", "subject", "visit_tag"]
    vals = records.where(F.col("version") == version).groupBy(*k).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("m")
    )
    m = matches.where((F.col("profile") == "D1") & (F.col("version") == version)).select(*k, *KEY_COLUMNS)
    defaults = absent.where(F.col("version") == version).groupBy("version").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "default_value"))).alias("defaults")
    )
    rows = vals.join(m, k).join(defaults, "version", "left")
    cols = [
        F.coalesce(
            F.col("m").getItem(f), F.try_element_at(F.col("defaults"), F.lit(f)), F.lit("")
        ).alias(f)
        for f in fields
    ]
    out = rows.select("subject", "visit_tag", *KEY_COLUMNS, *cols)
    for field, gate, value in SKIP_LOGIC:
        if field in fields and gate in fields:
            out = out.withColumn(field, F.when(F.col(gate) == value, F.col(field)).otherwise(F.lit("")))
    return out


def imaging_upload_rows(records: DataFrame, matches: DataFrame, measure_fields: DataFrame) -> DataFrame:
    """Imaging upload: matched visit keys and every published measurement field, blank when absent."""
    rows = (
        measure_fields.where(~F.col("withheld"))
        .select("position", "field")
        .orderBy("position")
        .collect()
    )
    fields = list(dict.fromkeys(r["field"] for r in rows))
    k = ["subject", "visit_tag"]
    vals = records.groupBy(*k).agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("m"))
    m = matches.where(F.col("profile") == "Imaging").select(*k, *KEY_COLUMNS)
    joined = vals.join(m, k)
    cols = [F.coalesce(F.col("m").getItem(f), F.lit("")).alias(f) for f in fields]
    return joined.select("subject", "visit_tag", *KEY_COLUMNS, *cols)


def upload_long(version: str, upload: DataFrame) -> DataFrame:
    """One row per uploaded group and form field: the long form kept in the upload table."""
    fields = [c for c in upload.columns if c not in ["subject", "visit_tag", *KEY_COLUMNS]]
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return upload.select(
        F.lit(version).alias("version"), "subject", "visit_tag", *KEY_COLUMNS, F.explode(entries).alias("e")
    ).select("version", "subject", "visit_tag", F.col("e.field").alias("field"), F.col("e.value").alias("value"), *KEY_COLUMNS)


def answer_distribution(long_rows: DataFrame) -> DataFrame:
    """Count of uploaded rows per version, field and value written."""
    return long_rows.groupBy("version", "field", "value").agg(F.count(F.lit(1)).alias("rows"))


def report_disposition(
    current: DataFrame,
    parsed: DataFrame,
    d1_facts: DataFrame,
    d1_records: DataFrame,
    imaging_facts: DataFrame,
    imaging_records: DataFrame,
    matches: DataFrame,
    copies: DataFrame,
) -> DataFrame:
    """Where each current report ended, per profile: uploaded, or the first stage that stopped it."""
    def marked(rows: DataFrame, mark: str, *columns: str) -> DataFrame:
        return rows.select(*columns, F.lit(True).alias(mark))

    def together(*parts: DataFrame, by: tuple[str, ...]) -> DataFrame:
        """All marks of each key, in one aggregate."""
        every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        return every.groupBy(*by).agg(*[F.max(c).alias(c) for c in every.columns if c not in by])

    reports = together(
        current.select("path", F.col("folder").alias("version")),
        marked(parsed, "parsed", "path", *VISIT),
        marked(d1_facts, "d1_facts", "path"),
        marked(imaging_facts, "im_facts", "path"),
        marked(copies, "copy", "path"),
        by=("path",),
    )
    d1_visits = together(
        marked(d1_records, "d1_kept", "version", *VISIT),
        marked(matches.where("profile = 'D1'"), "d1_matched", "version", *VISIT),
        by=("version", *VISIT),
    )
    imaging_visits = together(
        marked(imaging_records, "im_kept", *VISIT), marked(matches.where("profile = 'Imaging'"), "im_matched", *VISIT), by=VISIT
    )
    # Reports without a visit find none under their path either, but are spread over all tasks by it.
    keys = {c: f"{c}_key" for c in VISIT}
    r = reports.select("*", *[F.coalesce(c, "path").alias(key) for c, key in keys.items()])
    r = r.join(d1_visits.withColumnsRenamed(keys), ["version", *keys.values()], "left")
    r = r.join(imaging_visits.withColumnsRenamed(keys), [*keys.values()], "left")
    no_visit = F.col("subject").isNull() | F.col("visit_tag").isNull()
    d1 = (
        F.when(F.col("parsed").isNull(), F.lit("malformed"))
        .when(no_visit, F.lit("no_visit"))
        .when(F.col("d1_facts").isNull(), F.lit("no_facts"))
        .when(F.col("d1_kept").isNull(), F.lit("rejected"))
        .when(F.col("d1_matched").isNull(), F.lit("unmatched"))
        .otherwise(F.lit("uploaded"))
    )
    im = (
        F.when(F.col("parsed").isNull(), F.lit("malformed"))
        .when(no_visit, F.lit("no_visit"))
        .when(F.col("copy").isNotNull(), F.lit("ignored_copy"))
        .when(F.col("im_facts").isNull(), F.lit("no_facts"))
        .when(F.col("im_kept").isNull(), F.lit("rejected"))
        .when(F.col("im_matched").isNull(), F.lit("unmatched"))
        .otherwise(F.lit("uploaded"))
    )
    return r.select("path", "version", d1.alias("d1_status"), im.alias("imaging_status"))
