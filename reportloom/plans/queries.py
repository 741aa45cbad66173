"""Named jobs: each takes (spark, data folder) and returns its result DataFrame.

These are the entry points a data team schedules. Each one reads the tables
it needs from the folder and returns flat, named columns. Jobs that also write
tables or files say so, and put them in a new folder unless told where.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import facts as FA
from ..operators import landing, parse, reconcile, review, study, uploads
from ..operators.forms import Form, form_records
from ..session import Stages, fresh_dir
from ..sources import exports, tables
from .flow import ReportFlow
from .refresh import VisitRecords

def _written(table: DataFrame, out_dir: str, name: str, *partitions: str) -> DataFrame:
    """Write a table as `name` below `out_dir`, where it must not exist yet, and return it as read from there."""
    path = tables.table_path(out_dir, name)
    table.write.partitionBy(*partitions).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


# --- Landing -------------------------------------------------------------------


def landing_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files, repeated listings, re-deliveries and late arrivals per UTC landing day and folder."""
    return landing.landing_daily_counts(ReportFlow(spark, root).report_files)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Paths delivered more than once, with row, landing and body counts."""
    return landing.duplicate_deliveries(ReportFlow(spark, root).report_files)


def file_name_fields(spark: SparkSession, root: str) -> DataFrame:
    """Subject, tracer and scan date from every distinct report path."""
    return landing.file_name_fields(ReportFlow(spark, root).report_files)


def audit_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Report paths with a missing or non-canonical subject, tracer or date in their file name."""
    return landing.audit_file_names(ReportFlow(spark, root).report_files)


# --- Parsing ---------------------------------------------------------------------


def report_grid(spark: SparkSession, root: str) -> DataFrame:
    """Ordered CSV records of cleaned cells of each current report."""
    return ReportFlow(spark, root).grid.select("path", "pos", "cells")


def report_sections(spark: SparkSession, root: str) -> DataFrame:
    """Sections of each current report: kind, column names, first record, preamble and body sizes."""
    return ReportFlow(spark, root).sections.select(
        "path", "section", "kind", "columns", "first_pos", "preamble_records", "body_records"
    )


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Body records keyed by column name, with summary (footer) records removed."""
    return ReportFlow(spark, root).rows.select("path", "section", "pos", "kind", "cells")


def report_footer_fields(spark: SparkSession, root: str) -> DataFrame:
    """Summary scores captured from footer records."""
    return ReportFlow(spark, root).footers.select("path", "name", "value")


def parse_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One metadata row per well-formed current report.

    Writes them as `parsed_reports` below `out_dir` (a new folder unless given), and the reports that can't be parsed,
    with the reason, as `malformed_reports`.
    """
    out_dir = out_dir or fresh_dir(spark, "parsed")
    f = ReportFlow(spark, root)
    _written(parse.malformed_reports(f.current, f.records), out_dir, "malformed_reports")
    return _written(parse.parse_reports(f.records), out_dir, "parsed_reports")


def malformed_reports(spark: SparkSession, root: str) -> DataFrame:
    """Current reports set aside by parsing, with the reason."""
    f = ReportFlow(spark, root)
    return parse.malformed_reports(f.current, f.records)


def study_series(spark: SparkSession, root: str) -> DataFrame:
    """T1, T2, SWAN and PET series names per parsed report."""
    return ReportFlow(spark, root).series


def audit_subject_ids(spark: SparkSession, root: str) -> DataFrame:
    """Reports whose preamble MRN subject is missing or differs from the file-name subject."""
    return parse.audit_subject_ids(ReportFlow(spark, root).records)


def audit_study_dates(spark: SparkSession, root: str) -> DataFrame:
    """Reports whose scan dates disagree across file name and preamble."""
    return parse.audit_study_dates(ReportFlow(spark, root).records)


def audit_label_columns(spark: SparkSession, root: str) -> DataFrame:
    """Sections without exactly one row-label column."""
    f = ReportFlow(spark, root)
    return parse.audit_label_columns(f.records, f.parsed)


def positional_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Legacy positional reading of each report's first record."""
    return parse.positional_header_rows(ReportFlow(spark, root).records)


#: How the sections and labelled fields of today's forms are found; `custom_layout` takes any other.
SECTION_STARTS = {"findings": ["IMAGING RESULT/PARAMETER", "IMAGING PARAMETER"], "regions": ["REGION"]}
LABELLED_FIELDS = {
    "scan_id": ["Subject ID: ", "Patient ID: "],
    "volume_series": ["Series name for volumes: "],
    "acquired": ["Date of acquisition: "],
}


def custom_layout(
    spark: SparkSession, root: str, kinds: dict[str, list[str]] = SECTION_STARTS,
    fields: dict[str, list[str]] = LABELLED_FIELDS, date_fields: tuple[str, ...] = ("acquired",),
) -> DataFrame:
    """Sections of each current report with the kinds and labelled fields that the caller describes."""
    return parse.parse_layout(ReportFlow(spark, root).grid, kinds, fields, date_fields)


#: Vascular findings of a visit, as an example of a form that needs settings only.
VASCULAR_FORM = Form(
    label_column="IMAGING PARAMETER",
    labels={
        "Large vessel infarct(s)?": "infarct",
        "Lacunar infarct(s)?": "lacune",
        "Macrohemorrhage(s)?": "macrobleed",
        "Microhemorrage(s)?": "microbleed",
    },
    value_columns={"RESULT": "", "LOCATION": "_location"},
    ignored=("", "null", "Not applicable"),
    recodes={"RESULT": {"Yes": "present", "No": "absent"}},
)


def custom_form_records(spark: SparkSession, root: str, form: Form = VASCULAR_FORM) -> DataFrame:
    """Visit records of the form that the settings describe."""
    f = ReportFlow(spark, root)
    return form_records(f.rows, f.distinct_parsed, form)


# --- Facts -----------------------------------------------------------------------


def d1_facts(spark: SparkSession, root: str) -> DataFrame:
    """Recoded D1 answers per report and item."""
    return ReportFlow(spark, root).d1_facts


def imaging_facts(spark: SparkSession, root: str) -> DataFrame:
    """Imaging measurements per report and entry key."""
    return ReportFlow(spark, root).imaging_facts


def absent_fields_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary fields no report of the version answers."""
    return ReportFlow(spark, root).absent_fields


def offlist_d1_answers(spark: SparkSession, root: str) -> DataFrame:
    """D1 answers outside the recode table, per version, item and answer."""
    f = ReportFlow(spark, root)
    return FA.offlist_d1_answers(f.rows, f.parsed)


# --- Reconciliation --------------------------------------------------------------


def d1_visit_records(spark: SparkSession, root: str) -> DataFrame:
    """D1 answers reconciled per subject visit; the latest scan wins conflicts."""
    return ReportFlow(spark, root).d1_visit_records


def refresh_visit_records(spark: SparkSession, root: str, store: str | None = None, cutoff: str = "2020-01-01 00:00:00+00:00") -> DataFrame:
    """Bring stored D1 visit records up to date with the reports landed since `cutoff`, and mark the visits they touch.

    Records of earlier reports are taken from `store`, and made there first if it is new.
    """
    records = VisitRecords(spark, store or fresh_dir(spark, "visit-records"))
    f = ReportFlow(spark, root)
    since = F.col("landed_at") >= F.lit(cutoff).cast("timestamp")
    if records.records.read() is None:
        records.take_in(f.report_files.where(~since), f.form_fields)
    touched = records.take_in(f.report_files.where(since), f.form_fields).withColumn("touched", F.lit(True))
    now = records.records.read()
    return now.join(touched, reconcile.D1_KEYS, "left").select(*now.columns, F.coalesce("touched", F.lit(False)).alias("touched"))


def d1_visit_records_reject(spark: SparkSession, root: str) -> DataFrame:
    """D1 answers reconciled per subject visit; any conflict drops the visit."""
    return ReportFlow(spark, root).d1_records("reject")


def d1_visit_records_max(spark: SparkSession, root: str) -> DataFrame:
    """D1 answers reconciled per subject visit; conflicts take the greatest answer."""
    return ReportFlow(spark, root).d1_records("max")


def d1_merge_by_tracer(spark: SparkSession, root: str) -> DataFrame:
    """D1 answers reconciled per subject and tracer, rejecting conflicts."""
    f = ReportFlow(spark, root)
    return reconcile.reconcile_d1(f.d1_facts_dated, f.parsed, f.form_fields, policy="reject", keys=reconcile.D1_TRACER_KEYS)


def imaging_visit_records(spark: SparkSession, root: str) -> DataFrame:
    """Imaging measurements reconciled per subject visit, rejecting conflicting visits."""
    return ReportFlow(spark, root).imaging_visit_records


def audit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Every conflicting field or attribute found while reconciling, with the action taken."""
    return ReportFlow(spark, root).conflicts


def conflict_counts_by_field(spark: SparkSession, root: str) -> DataFrame:
    """Conflict counts per profile, version and field."""
    c = ReportFlow(spark, root).conflicts
    return c.groupBy("profile", "version", "field").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("action") == "rejected").alias("rejected"),
        F.count_distinct("subject").alias("subjects"),
    )


# --- Study exports and linking -----------------------------------------------------


#: The study exports, with what identifies a record of each.
EXPORTS = {
    "registry": ["record_id"],
    "clinical_events": ["export_seq"],
    "imaging_visits": ["record_id", "redcap_repeat_instance"],
}


def read_export_files(spark: SparkSession, files: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Read study exports from CSV files (export name -> path), and report every record, with the reason if it is damaged.

    Writes below `out_dir` (a new folder unless given) one table per export with its sound rows, which the other jobs can
    read, and `damaged_records`, with the text of every damaged record.
    """
    out_dir = out_dir or fresh_dir(spark, "study-exports")
    found = None
    for name, path in files.items():
        schema = tables.SCHEMAS[name]
        records = Stages(spark, "export-records").write(exports.read_export(spark, path, schema))
        exports.sound_rows(records, schema).write.mode("overwrite").parquet(tables.table_path(out_dir, name))
        values = F.create_map(*(x for f in schema for x in (F.lit(f.name), F.col(f.name))))
        part = records.select(
            F.lit(name).alias("source"), F.concat_ws(":", *EXPORTS[name]).alias("row_key"), "reason", F.when(F.col("reason").isNull(), values).alias("values"), "record"
        )
        found = part if found is None else found.union(part)
    found.where(F.col("reason").isNotNull()).drop("values").write.mode("overwrite").parquet(f"{out_dir}/damaged_records")
    return found.drop("record")


def validate_study_exports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the three study exports that break their rules, with the reason.

    Writes them as `quarantined_rows` below `out_dir` (a new folder unless given), and the rows that keep all rules,
    unchanged, under the names of their exports, so that other jobs can read them there.
    """
    out_dir = out_dir or fresh_dir(spark, "validated-exports")
    f = ReportFlow(spark, root)
    checked = study.check_exports(f.registry, f.clinical_events, f.imaging_visits)
    for name, rows in checked.items():
        _written(rows.where(F.size("reasons") == 0).drop("reasons"), out_dir, name)
    return _written(study.quarantined_rows(checked), out_dir, "quarantined_rows")


def registry_keys(spark: SparkSession, root: str) -> DataFrame:
    """Site registry key of every registry record."""
    return study.registry_keys(ReportFlow(spark, root).registry)


def registry_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Registry subject ids normalised to the report form."""
    return study.registry_subjects(ReportFlow(spark, root).registry)


def numeric_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Text columns of the clinical export that would be read as numbers."""
    return study.numeric_column_profile(ReportFlow(spark, root).clinical_events)


def clinical_events_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Text columns of the clinical export with number-like columns converted, and the texts that this erases."""
    return study.numeric_columns(ReportFlow(spark, root).clinical_events)


def clinical_events_filled(spark: SparkSession, root: str) -> DataFrame:
    """Clinical export with subject-level values carried forward within each record."""
    return ReportFlow(spark, root).events_filled


def subject_level_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns populated by subject-level rows, per project."""
    return study.subject_level_columns(ReportFlow(spark, root).clinical_events)


def dated_visits(spark: SparkSession, root: str) -> DataFrame:
    """Dated clinical visits per project, with normalised form version."""
    return ReportFlow(spark, root).dated_visits


def imaging_visits_in_registry(spark: SparkSession, root: str) -> DataFrame:
    """Imaging visits of registered subjects."""
    return ReportFlow(spark, root).imaging_in_registry


def imaging_clinical_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every registered imaging visit with every dated clinical visit of its subject."""
    f = ReportFlow(spark, root)
    return study.imaging_clinical_pairs(f.imaging_in_registry, f.dated_visits)


def nearest_visit_gap(spark: SparkSession, root: str) -> DataFrame:
    """Distance in days to the nearest clinical visit per registered imaging visit and version."""
    f = ReportFlow(spark, root)
    return study.nearest_visit_gap(f.imaging_in_registry, f.dated_visits)


def visit_index_nacc(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Nearest clinical visits of each registered imaging visit, per version.

    Writes the index as `visit_index_nacc` below `out_dir` (a new folder unless given), one folder per version.
    """
    return _written(ReportFlow(spark, root).index_nacc, out_dir or fresh_dir(spark, "visit-index"), "visit_index_nacc", "version")


def visit_index_imaging(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Nearest-visit index that also keeps imaging visits with no clinical visit.

    Writes the index as `visit_index_imaging` below `out_dir` (a new folder unless given), one folder per version.
    """
    return _written(ReportFlow(spark, root).index_imaging, out_dir or fresh_dir(spark, "visit-index"), "visit_index_imaging", "version")


def audit_duplicate_imaging_visits(spark: SparkSession, root: str) -> DataFrame:
    """Imaging visits entered more than once with the same dates."""
    return study.audit_duplicate_imaging_visits(ReportFlow(spark, root).imaging_visits)


def visit_matches(spark: SparkSession, root: str) -> DataFrame:
    """Study visit matched to each reconciled visit record."""
    return ReportFlow(spark, root).matches


def audit_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled records with no study visit or several."""
    return ReportFlow(spark, root).unmatched


# --- Uploads ---------------------------------------------------------------------

D1_PREFIX = "redcap_D1_input_"


def imaging_upload(spark: SparkSession, root: str) -> DataFrame:
    """Imaging measurement upload rows."""
    return ReportFlow(spark, root).imaging_upload_rows.drop("subject", "visit_tag")


def d1_answer_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded D1 answers counted per version, field and value."""
    return uploads.answer_distribution(ReportFlow(spark, root).d1_upload_long)


def report_disposition(spark: SparkSession, root: str) -> DataFrame:
    """Where each current report ended, per profile."""
    return ReportFlow(spark, root).disposition


def d1_upload_changes(spark: SparkSession, root: str, cutoff: str = "2025-01-01 00:00:00+00:00") -> DataFrame:
    """What the reports landed since `cutoff` add, change, move or remove among the uploaded D1 values."""
    before = ReportFlow(spark, root, landed_before=cutoff)
    return review.upload_changes(before.d1_upload_long, ReportFlow(spark, root).d1_upload_long)


def d1_upload_origins(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded D1 value with the answers of each scan and the rule that chose it."""
    f = ReportFlow(spark, root)
    return review.upload_origins(f.d1_upload_long, f.d1_matches, f.d1_facts, f.form_fields, f.absent_fields)


# --- Summaries -------------------------------------------------------------------


# --- Incremental ingest and the whole run ------------------------------------------


def ingest_reports_incremental(
    spark: SparkSession, root: str, out_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Parsed-report table kept current by a stream over the landed report files.

    `out_dir` holds the table and `checkpoint_dir` the stream's state; called again with the same folders, the job
    resumes where it stopped. Without them, it starts afresh in a new folder under the session's shared folder.
    """
    from ..streaming.ingest import ingest_reports

    out = out_dir or fresh_dir(spark, "parsed_reports")
    return ingest_reports(spark, f"{root}/report_files.parquet", out, checkpoint_dir or f"{out}/_checkpoint")


RUN_OUTPUTS = [
     "imaging_upload", "audit_file_names",
    "audit_study_dates", "audit_label_columns", "audit_conflicts", "audit_unmatched", "report_disposition",
]
