"""The whole report-to-upload flow over one data folder, as lazily built DataFrames.

`ReportFlow(spark, root)` reads the landed report files, the three study
exports and the two dictionaries under `root` (each `<name>.parquet`) and
exposes every intermediate table as a property. Each property is built once
per flow object, so queries that share stages share one logical plan.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import facts as FA
from ..operators import landing, match, parse, reconcile, study, uploads
from ..sources import tables as T

D1_VERSIONS = ["UDS3", "UDS4_to_UDS3", "UDS4"]


def _checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


class ReportFlow:
    """Lazily built stages of the flow over one data folder.

    Stages that many later steps read (parsed records, facts, reconciled
    records, visit indexes) are materialised once: checkpointed to the
    session's shared checkpoint folder as Parquet tables when one is
    configured, which also cuts their lineage so a lost executor does not
    replay the whole parse; otherwise persisted. This keeps every downstream plan shallow.

    With `landed_before` (a timestamp text), the flow sees only the report files landed before it. With
    `hold_ambiguous`, uploads leave out visit records that match several study visits.
    """

    def __init__(self, spark: SparkSession, root: str, materialize: bool = True, landed_before: str | None = None,
                 hold_ambiguous: bool = False):
        self.landed_before = landed_before
        self.hold_ambiguous = hold_ambiguous
        self.spark = spark
        self.root = root
        self.materialize = materialize
        self._held: list[DataFrame] = []
        self._written: list[str] = []
        self._run = uuid.uuid4().hex[:12]

    def _stage(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        d = _checkpoint_dir(self.spark)
        if d:
            # A Parquet table in the shared folder: columnar, cheap to read back,
            # and it cuts the lineage so a lost executor rereads instead of re-parsing.
            path = f"{d.rstrip('/')}/reportloom-stages/{self._run}/{len(self._written)}"
            df.write.parquet(path)
            self._written.append(path)
            return self.spark.read.schema(df.schema).parquet(path)
        held = df.persist(StorageLevel.MEMORY_AND_DISK)
        held.count()
        self._held.append(held)
        return held

    def release(self) -> None:
        """Drops persisted stages of this flow."""
        for df in self._held:
            df.unpersist()
        self._held.clear()

    # Inputs -------------------------------------------------------------
    @cached_property
    def report_files(self) -> DataFrame:
        files = T.report_files(self.spark, self.root)
        return files.where(F.col("landed_at") < F.lit(self.landed_before).cast("timestamp")) if self.landed_before else files

    @cached_property
    def registry(self) -> DataFrame:
        return T.registry(self.spark, self.root)

    @cached_property
    def clinical_events(self) -> DataFrame:
        return T.clinical_events(self.spark, self.root)

    @cached_property
    def imaging_visits(self) -> DataFrame:
        return T.imaging_visits(self.spark, self.root)

    @cached_property
    def form_fields(self) -> DataFrame:
        return T.form_fields(self.spark, self.root)

    @cached_property
    def measure_fields(self) -> DataFrame:
        return T.measure_fields(self.spark, self.root)

    # Reports ------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return landing.latest_reports(self.report_files)

    @cached_property
    def grid(self) -> DataFrame:
        return parse.report_grid(self.current)

    @cached_property
    def records(self) -> DataFrame:
        return parse.section_records(parse.run_records(self._stage(parse.record_runs(self.current))))

    @cached_property
    def sections(self) -> DataFrame:
        return parse.report_sections(self.records)

    @cached_property
    def rows(self) -> DataFrame:
        return parse.report_rows(self.records)

    @cached_property
    def parsed(self) -> DataFrame:
        return self._stage(parse.parse_reports(self.records))

    @cached_property
    def distinct_parsed(self) -> DataFrame:
        return FA.distinct_reports(self.parsed)

    @cached_property
    def footers(self) -> DataFrame:
        return parse.report_footer_fields(self.records)

    @cached_property
    def series(self) -> DataFrame:
        return parse.study_series(self.rows, self.parsed)

    @cached_property
    def d1_facts_dated(self) -> DataFrame:
        return self._stage(FA.d1_facts(self.rows, self.parsed, with_dates=True))

    @cached_property
    def d1_facts(self) -> DataFrame:
        return self.d1_facts_dated.drop("amyloid_date", "tau_date")

    @cached_property
    def imaging_facts(self) -> DataFrame:
        return self._stage(FA.imaging_facts(self.rows, self.parsed, self.footers, self.series))

    # Reconciliation -----------------------------------------------------
    def d1_records(self, policy: str = "latest") -> DataFrame:
        return reconcile.reconcile_d1(self.d1_facts_dated, self.parsed, self.form_fields, policy=policy)

    @cached_property
    def d1_visit_records(self) -> DataFrame:
        return self._stage(self.d1_records("latest"))

    @cached_property
    def imaging_visit_records(self) -> DataFrame:
        return self._stage(reconcile.reconcile_imaging(self.imaging_facts, self.parsed, self.measure_fields))

    # Study exports ------------------------------------------------------
    @cached_property
    def events_filled(self) -> DataFrame:
        return study.clinical_events_filled(self.clinical_events)

    @cached_property
    def dated_visits(self) -> DataFrame:
        return self._stage(study.dated_visits(self.events_filled))

    @cached_property
    def imaging_in_registry(self) -> DataFrame:
        return study.imaging_visits_in_registry(self.imaging_visits, self.registry)

    @cached_property
    def index_nacc(self) -> DataFrame:
        return self._stage(study.visit_index(self.imaging_in_registry, self.dated_visits, keep_unpaired=False))

    @cached_property
    def index_imaging(self) -> DataFrame:
        return self._stage(study.visit_index(self.imaging_in_registry, self.dated_visits, keep_unpaired=True))

    # Matching and uploads -------------------------------------------------
    @cached_property
    def d1_groups(self) -> DataFrame:
        return match.d1_groups(self.d1_visit_records)

    @cached_property
    def imaging_groups(self) -> DataFrame:
        return match.imaging_groups(self.imaging_visit_records)

    @cached_property
    def d1_index_rows(self) -> DataFrame:
        return match.d1_index(self.index_nacc)

    @cached_property
    def imaging_index_rows(self) -> DataFrame:
        return match.imaging_index(self.imaging_in_registry)

    @cached_property
    def d1_matches(self) -> DataFrame:
        return self._stage(match.visit_matches(self.d1_groups, self.d1_index_rows))

    @cached_property
    def imaging_matches(self) -> DataFrame:
        return self._stage(match.visit_matches(self.imaging_groups, self.imaging_index_rows))

    @cached_property
    def matches(self) -> DataFrame:
        return self.d1_matches.unionByName(self.imaging_matches)

    @cached_property
    def unmatched(self) -> DataFrame:
        return match.audit_unmatched(self.d1_groups, self.d1_index_rows).unionByName(
            match.audit_unmatched(self.imaging_groups, self.imaging_index_rows)
        )

    @cached_property
    def absent_fields(self) -> DataFrame:
        return uploads.absent_fields_by_version(self.d1_facts, self.form_fields)

    @cached_property
    def ambiguous_matches(self) -> DataFrame:
        return match.ambiguous_matches(self.d1_groups, self.d1_index_rows).unionByName(
            match.ambiguous_matches(self.imaging_groups, self.imaging_index_rows)
        )

    def _uploaded(self, matches: DataFrame) -> DataFrame:
        return matches.where("n_matches = 1") if self.hold_ambiguous else matches

    def d1_upload_rows(self, version: str) -> DataFrame:
        return uploads.d1_upload_rows(version, self.d1_visit_records, self._uploaded(self.d1_matches), self.form_fields, self.absent_fields)

    def d1_upload(self, version: str) -> DataFrame:
        return self.d1_upload_rows(version).drop("subject", "visit_tag")

    @cached_property
    def d1_upload_long(self) -> DataFrame:
        out = None
        for v in D1_VERSIONS:
            part = uploads.upload_long(v, self.d1_upload_rows(v))
            out = part if out is None else out.unionByName(part)
        return out

    @cached_property
    def imaging_upload_rows(self) -> DataFrame:
        return uploads.imaging_upload_rows(self.imaging_visit_records, self._uploaded(self.imaging_matches), self.measure_fields)

    @cached_property
    def conflicts(self) -> DataFrame:
        d1 = reconcile.d1_conflicts(self.d1_facts_dated, self.parsed, self.form_fields)
        im = reconcile.imaging_conflicts(self.imaging_facts, self.parsed, self.measure_fields)
        return d1.unionByName(im)

    @cached_property
    def disposition(self) -> DataFrame:
        return uploads.report_disposition(
            self.current, self.parsed, self.d1_facts, self.d1_visit_records, self.imaging_facts,
            self.imaging_visit_records, self.matches, FA.ignored_copies(self.parsed),
        )
