"""Study-database exports: registry, clinical visits and imaging visits.

Cleans the exports (fill subject-level values down each record, keep dated
visits, normalise ids and form versions) and links each imaging visit to its
nearest clinical visits.

The nearest-visit link is an as-of join in both directions with ties kept
and no distance limit. It is computed without pairing every imaging visit
with every clinical visit of its subject: both sides are reduced to distinct dates
per subject and sorted, the previous and next clinical dates are read
with window functions, and only clinical visits lying exactly at the nearest
distance are joined back (an equi-join on subject and date, which spreads a busy subject).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Form versions of the clinical projects, and the visit-date column of each.
VISIT_DATE_COLUMN = {"UDS3": "a1_form_dt", "UDS4": "frmdatea1"}
FORM_VERSION_LABEL = {"UDS3": "V3.1", "UDS4": "V4"}
PROJECTS = ["UDS3", "UDS4"]

SUBJECT_EVENTS = ["dmsc_only_arm_1", "subject_data_arm_1"]
VISIT_EVENTS = ["dmsc_only_arm_1", "visit_info_arm_1"]
KNOWN_EVENTS = ["subject_data_arm_1", "visit_info_arm_1", "biomarker_arm_1", "dmsc_only_arm_1"]
FILLABLE = [
    "redcap_event_name", "redcap_repeat_instance", "adc_sub_id", "site", "form_ver_num", "a1_form_dt", "frmdatea1",
]
TEXT_COLUMNS = ["project", "redcap_event_name", "adc_sub_id", "site", "form_ver_num"]


def registry_keys(registry: DataFrame, prefix: str = "SIT") -> DataFrame:
    """Site registry key: the site code and the record id left-padded with zeros to six digits."""
    return registry.select("record_id", F.format_string("%s%06d", F.lit(prefix), F.col("record_id")).alias("regist_key"))


def normalize_subject(adc: Column) -> Column:
    """Removes the one extra zero after `ADC` that the registry stores (`ADC04732` -> `ADC4732`)."""
    return F.regexp_replace(adc, r"^(.*?)ADC0([0-9])", "$1ADC$2")


def registry_subjects(registry: DataFrame) -> DataFrame:
    return registry.select(
        "record_id", F.col("adc_sub_id").alias("adc_sub_id_raw"), normalize_subject(F.col("adc_sub_id")).alias("adc_sub_id")
    )


def _subject_level_flags(events: DataFrame) -> DataFrame:
    """Per project: which columns subject-level rows populate (one row per project).

    One partial aggregation per project computes, for both candidate
    subject-level events, whether each column is populated; the project's
    choice of event then picks one set of flags. No per-project window, so a
    large project is never gathered into one task.
    """
    ev = F.col("redcap_event_name")
    aggs = [F.max((ev == "dmsc_only_arm_1").cast("int")).alias("has_dmsc")]
    for c in FILLABLE:
        aggs.append(F.max((ev == "dmsc_only_arm_1") & F.col(c).isNotNull()).alias(f"dmsc_{c}"))
        aggs.append(F.max((ev == "subject_data_arm_1") & F.col(c).isNotNull()).alias(f"subj_{c}"))
    per = events.groupBy("project").agg(*aggs)
    return per.select(
        "project",
        *[
            F.coalesce(F.when(F.col("has_dmsc") == 1, F.col(f"dmsc_{c}")).otherwise(F.col(f"subj_{c}")), F.lit(False)).alias(f"fill_{c}")
            for c in FILLABLE
        ],
    )


def subject_level_columns(events: DataFrame) -> DataFrame:
    """Per project, the columns that subject-level rows populate and that are carried forward."""
    flags = _subject_level_flags(events)
    entries = F.array(*[F.when(F.col(f"fill_{c}"), F.lit(c)) for c in FILLABLE])
    return flags.select("project", F.explode(F.array_compact(entries)).alias("column_name"))


def clinical_events_filled(events: DataFrame) -> DataFrame:
    """Carries subject-level values forward within each record, in export order."""
    flags = _subject_level_flags(events)
    w = Window.partitionBy("project", "record_id").orderBy("export_seq").rowsBetween(Window.unboundedPreceding, 0)
    e = events.join(flags, "project", "left")
    cols = []
    for c in events.columns:
        if c in FILLABLE:
            cols.append(F.when(F.coalesce(F.col(f"fill_{c}"), F.lit(False)), F.last(c, ignorenulls=True).over(w)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return e.select(*cols)


def _visit_date() -> Column:
    return F.when(F.col("project") == "UDS3", F.col("a1_form_dt")).when(F.col("project") == "UDS4", F.col("frmdatea1"))


def dated_visits(filled: DataFrame) -> DataFrame:
    """Each project's dated clinical visits, preferring its visit-level event, with normalised form version."""
    d = filled.withColumn("visit_dt", _visit_date()).where(F.col("visit_dt").isNotNull())
    # Which event each project's visits use: one row per project, broadcast back.
    ev = F.col("redcap_event_name")
    prefs = d.groupBy("project").agg(
        F.max(ev == "dmsc_only_arm_1").alias("has_dmsc"), F.max(ev == "visit_info_arm_1").alias("has_visit")
    )
    d = d.join(prefs, "project")
    keep = (
        F.when(F.col("has_dmsc"), ev == "dmsc_only_arm_1")
        .when(F.col("has_visit"), ev == "visit_info_arm_1")
        .otherwise(F.lit(True))
    )
    formver = F.create_map(*[x for k, v in FORM_VERSION_LABEL.items() for x in (F.lit(k), F.lit(v))])
    fv = F.col("form_ver_num")
    return d.withColumn("keep", keep).where(F.col("keep")).select(
        F.col("project").alias("version"),
        "export_seq",
        "record_id",
        "redcap_event_name",
        "redcap_repeat_instance",
        "adc_sub_id",
        "site",
        F.when(fv.rlike(r"^[0-9.]+$"), F.concat(F.lit("V"), fv)).otherwise(fv).alias("form_ver_num"),
        "visit_dt",
        F.element_at(formver, F.col("project")).alias("formver"),
    )


def imaging_visits_in_registry(imaging: DataFrame, registry: DataFrame) -> DataFrame:
    """Imaging visits whose subject is registered (normalised id, exact match)."""
    reg = registry_subjects(registry).where(F.col("adc_sub_id").isNotNull()).select("adc_sub_id").distinct()
    return imaging.where(F.col("adc_sub_id").isNotNull()).join(reg, "adc_sub_id", "left_semi").select(*imaging.columns)


def _image_cols(iv: DataFrame) -> DataFrame:
    return iv.select(
        F.col("record_id").alias("image_record_id"),
        F.col("redcap_repeat_instance").alias("image_instance"),
        "adc_sub_id",
        "abeta_visit_dt",
        "tau_visit_dt",
        F.col("redcap_event_name").alias("image_event"),
    )


def _nacc_cols(dv: DataFrame) -> DataFrame:
    return dv.select(
        "version",
        "adc_sub_id",
        F.col("export_seq").alias("nacc_export_seq"),
        F.col("record_id").alias("nacc_record_id"),
        F.col("redcap_repeat_instance").alias("nacc_instance"),
        "visit_dt",
        F.col("redcap_event_name").alias("nacc_event"),
        "form_ver_num",
        "formver",
    )


def imaging_clinical_pairs(iv: DataFrame, dv: DataFrame) -> DataFrame:
    """Every registered imaging visit paired with every dated clinical visit of its subject, per version."""
    img = _image_cols(iv)
    nacc = _nacc_cols(dv.where(F.col("version").isin(PROJECTS)))
    p = img.join(nacc, "adc_sub_id")
    return p.select(
        "version", "image_record_id", "image_instance", "adc_sub_id", "abeta_visit_dt", "tau_visit_dt",
        "nacc_export_seq", "nacc_record_id", "nacc_instance", "visit_dt",
        F.abs(F.datediff("visit_dt", "abeta_visit_dt")).alias("abeta_days"),
        F.abs(F.datediff("visit_dt", "tau_visit_dt")).alias("tau_days"),
    )


def nearest_dates(probes: DataFrame, dates: DataFrame, keys: list[str]) -> DataFrame:
    """For each distinct (keys, d) of `probes`, the nearest d of `dates` with these keys: (keys, d, nearest).

    The earlier date wins ties. Both sides are reduced to distinct dates before they are sorted, so however many visits a
    subject has, a task never sees more of its rows than there are calendar days.
    """
    marked = (
        probes.select(*keys, "d", F.lit(False).alias("target"))
        .union(dates.select(*keys, "d", F.lit(True)))
        .dropna(subset=[*keys, "d"])
        .groupBy(*keys, "d")
        .agg(F.max("target").alias("target"), F.min("target").alias("only_target"))
    )
    seen = F.when(F.col("target"), F.col("d"))
    to_here = lambda order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    near = marked.withColumn("before", F.last(seen, True).over(to_here(F.col("d").asc()))).withColumn(
        "after", F.last(seen, True).over(to_here(F.col("d").desc()))
    )
    later = F.datediff("after", "d") < F.datediff("d", "before")
    nearest = F.when(F.col("before").isNull() | later, F.col("after")).otherwise(F.col("before"))
    return near.where(~F.col("only_target")).select(*keys, "d", nearest.alias("nearest")).where("nearest is not null")


def _with_nearest_days(img_v: DataFrame, nacc: DataFrame) -> DataFrame:
    """Imaging visits with the least distance in days from each scan date to a clinical visit: `min_abeta` and `min_tau`."""
    keys = ["version", "adc_sub_id"]
    probes = img_v.select(*keys, F.explode(F.array("abeta_visit_dt", "tau_visit_dt")).alias("d"))
    near = nearest_dates(probes, nacc.select(*keys, F.col("visit_dt").alias("d")), keys)
    days = F.abs(F.datediff("nearest", "d"))
    for date_col, name in (("abeta_visit_dt", "min_abeta"), ("tau_visit_dt", "min_tau")):
        img_v = img_v.join(near.select(*keys, F.col("d").alias(date_col), days.alias(name)), [*keys, date_col], "left")
    return img_v


def _expand_versions(iv: DataFrame) -> DataFrame:
    """One copy of each imaging visit per clinical form version."""
    img = _image_cols(iv)
    vers = F.array(*[F.lit(v) for v in PROJECTS])
    return img.withColumn("version", F.explode(vers))


def nearest_visit_gap(iv: DataFrame, dv: DataFrame) -> DataFrame:
    """Per version and registered imaging visit: number of pairs and least day distance per tracer date."""
    img_v = _expand_versions(iv)
    nacc = _nacc_cols(dv.where(F.col("version").isin(PROJECTS)))
    per_subject = nacc.groupBy("version", "adc_sub_id").agg(F.count(F.lit(1)).alias("pairs"))
    return (
        _with_nearest_days(img_v, nacc)
        .join(per_subject, ["version", "adc_sub_id"], "left")
        .select(
            "version", "image_record_id", "image_instance", "adc_sub_id",
            F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
            F.col("min_abeta").cast("int").alias("min_abeta_days"),
            F.col("min_tau").cast("int").alias("min_tau_days"),
        )
    )


INDEX_COLUMNS = [
    "version", "image_record_id", "image_instance", "adc_sub_id", "abeta_visit_dt", "tau_visit_dt",
    "nacc_export_seq", "nacc_record_id", "nacc_instance", "visit_dt", "image_event", "nacc_event",
    "form_ver_num", "formver", "abeta_nearest", "tau_nearest",
]


def visit_index(iv: DataFrame, dv: DataFrame, keep_unpaired: bool = False) -> DataFrame:
    """Nearest clinical visits of each registered imaging visit, per version; ties kept, no distance limit.

    A visit's amyloid (tau) flag is true on its clinical visits at the least
    distance from the amyloid (tau) date, and null when that date is missing.
    When both dates are missing, the clinical visit with the smallest
    (instance, export position) gets both flags. With `keep_unpaired`,
    imaging visits with no clinical visit in a version are kept once, with
    null clinical columns and both flags true.
    """
    img_v = _expand_versions(iv)
    nacc = _nacc_cols(dv.where(F.col("version").isin(PROJECTS)))
    k = ["version", "image_record_id", "image_instance"]
    iv2 = _with_nearest_days(img_v, nacc)

    # Target dates: the clinical visits at the least distance lie exactly at one of these.
    targets = F.array_compact(F.array(
        F.date_sub("abeta_visit_dt", F.col("min_abeta")), F.date_add("abeta_visit_dt", F.col("min_abeta")),
        F.date_sub("tau_visit_dt", F.col("min_tau")), F.date_add("tau_visit_dt", F.col("min_tau")),
    ))
    probes = iv2.select("*", F.explode(F.array_distinct(targets)).alias("visit_dt"))
    near = probes.join(nacc, ["version", "adc_sub_id", "visit_dt"]).dropDuplicates(k + ["nacc_export_seq"])
    near = near.select(
        *k, "adc_sub_id", "abeta_visit_dt", "tau_visit_dt", "nacc_export_seq", "nacc_record_id", "nacc_instance",
        "visit_dt", "image_event", "nacc_event", "form_ver_num", "formver",
        F.when(F.col("abeta_visit_dt").isNotNull(), F.abs(F.datediff("visit_dt", "abeta_visit_dt")) == F.col("min_abeta")).alias("abeta_nearest"),
        F.when(F.col("tau_visit_dt").isNotNull(), F.abs(F.datediff("visit_dt", "tau_visit_dt")) == F.col("min_tau")).alias("tau_nearest"),
    )

    # Visits with neither date: their first clinical visit, by (instance, export position).
    first_visit = nacc.groupBy("version", "adc_sub_id").agg(
        F.min(F.struct("nacc_instance", "nacc_export_seq", "nacc_record_id", "visit_dt", "nacc_event", "form_ver_num", "formver")).alias("fv")
    )
    undated = img_v.where(F.col("abeta_visit_dt").isNull() & F.col("tau_visit_dt").isNull()).join(
        first_visit, ["version", "adc_sub_id"]
    ).select(
        *k, "adc_sub_id", "abeta_visit_dt", "tau_visit_dt",
        F.col("fv.nacc_export_seq").alias("nacc_export_seq"), F.col("fv.nacc_record_id").alias("nacc_record_id"),
        F.col("fv.nacc_instance").alias("nacc_instance"), F.col("fv.visit_dt").alias("visit_dt"), "image_event",
        F.col("fv.nacc_event").alias("nacc_event"), F.col("fv.form_ver_num").alias("form_ver_num"),
        F.col("fv.formver").alias("formver"), F.lit(True).alias("abeta_nearest"), F.lit(True).alias("tau_nearest"),
    )
    out = near.unionByName(undated)
    if keep_unpaired:
        has = nacc.select("version", "adc_sub_id").distinct()
        formver = F.create_map(*[x for kk, v in FORM_VERSION_LABEL.items() for x in (F.lit(kk), F.lit(v))])
        lonely = img_v.join(has, ["version", "adc_sub_id"], "left_anti").select(
            *k, "adc_sub_id", "abeta_visit_dt", "tau_visit_dt",
            F.lit(None).cast("long").alias("nacc_export_seq"), F.lit(None).cast("long").alias("nacc_record_id"),
            F.lit(None).cast("int").alias("nacc_instance"), F.lit(None).cast("date").alias("visit_dt"), "image_event",
            F.lit(None).cast("string").alias("nacc_event"), F.lit(None).cast("string").alias("form_ver_num"),
            F.element_at(formver, F.col("version")).alias("formver"),
            F.lit(True).alias("abeta_nearest"), F.lit(True).alias("tau_nearest"),
        )
        out = out.unionByName(lonely)
    return out.select(*INDEX_COLUMNS)


def check_exports(registry: DataFrame, events: DataFrame, imaging: DataFrame) -> dict[str, DataFrame]:
    """Each study export with one more column, `reasons`: the rules that the row breaks."""
    subject = F.col("adc_sub_id")
    shared = registry.where(subject.isNotNull()).groupBy("adc_sub_id").agg(F.count_distinct("record_id").alias("n"))
    shared = shared.where("n > 1").select("adc_sub_id", F.lit(True).alias("shared"))
    event = F.col("redcap_event_name")

    def reasons(**broken: Column) -> Column:
        return F.array_compact(F.array(*[F.when(rule, F.lit(reason)) for reason, rule in broken.items()])).alias("reasons")

    return {
        "registry": registry.join(shared, "adc_sub_id", "left").select(*registry.columns, reasons(
            null_subject=subject.isNull(), bad_subject=~subject.rlike(r"^ADC[0-9]+\z"), duplicate_subject=F.col("shared"),
        )),
        "clinical_events": events.select("*", reasons(
            undated_visit=event.isin("visit_info_arm_1", "dmsc_only_arm_1") & F.col("a1_form_dt").isNull() & F.col("frmdatea1").isNull(),
            unknown_event=~event.isin(KNOWN_EVENTS),
        )),
        "imaging_visits": imaging.select("*", reasons(
            null_subject=subject.isNull(), undated_visit=F.col("abeta_visit_dt").isNull() & F.col("tau_visit_dt").isNull(),
        )),
    }


def quarantined_rows(checked: dict[str, DataFrame]) -> DataFrame:
    """One row per export row and broken rule, with the source table and row key."""
    def listed(source: str, *key: str) -> DataFrame:
        row_key = F.concat_ws(":", *(F.col(c).cast("string") for c in key)) if len(key) > 1 else F.col(key[0]).cast("string")
        return checked[source].select(F.lit(source).alias("source"), row_key.alias("row_key"), F.explode("reasons").alias("reason"))

    visits = listed("imaging_visits", "record_id", "redcap_repeat_instance").distinct()
    return listed("registry", "record_id").union(listed("clinical_events", "export_seq")).union(visits)


#: A decimal number, with white space around it allowed.
DECIMAL_NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def numeric_column_profile(events: DataFrame) -> DataFrame:
    """Which text columns of the clinical export would be read as numbers, and how many values that loses."""
    aggs = []
    for c in TEXT_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__n"), F.count_if(F.col(c).rlike(DECIMAL_NUMBER)).alias(f"{c}__k")]
    one = events.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n_values"), F.col(f"{c}__k").alias("n_numeric"))
        for c in TEXT_COLUMNS
    ])
    return one.select(F.explode(entries).alias("e")).select(
        "e.column_name",
        F.col("e.n_values").cast("bigint").alias("n_values"),
        F.col("e.n_numeric").cast("bigint").alias("n_numeric"),
        (F.col("e.n_numeric") > 0).alias("is_numeric"),
        F.when(F.col("e.n_numeric") > 0, F.col("e.n_values") - F.col("e.n_numeric")).otherwise(F.lit(0)).cast("bigint").alias("n_lost"),
    )


def numeric_columns(events: DataFrame) -> DataFrame:
    """The text columns of the clinical export, one row per value, with number-like columns converted to numbers.

    A column with at least one number is converted whole: its other texts become null and are marked as `lost`.
    Values of the other columns stay as they are, in `text`.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_COLUMNS])
    values = events.select("export_seq", F.inline(entries))
    number = F.when(F.col("is_numeric") & F.col("value").rlike(DECIMAL_NUMBER), F.col("value").try_cast("double"))
    return values.join(numeric_column_profile(events).select("column_name", "is_numeric"), "column_name").select(
        "export_seq",
        "column_name",
        number.alias("number"),
        F.when(~F.col("is_numeric"), F.col("value")).alias("text"),
        (F.col("is_numeric") & F.col("value").isNotNull() & number.isNull()).alias("lost"),
    )


def audit_duplicate_imaging_visits(imaging: DataFrame) -> DataFrame:
    """Imaging visits entered more than once in a record with the same subject and scan dates."""
    return (
        imaging.groupBy("record_id", "adc_sub_id", "abeta_visit_dt", "tau_visit_dt")
        .agg(F.sort_array(F.collect_list("redcap_repeat_instance")).alias("instances"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .drop("n")
    )
