"""D1 visit records that are kept up to date as report files land, at the cost of the visits that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import facts as FA
from ..operators import landing, parse, reconcile
from ..session import Stages
from ..sinks.keyed import KeyedTable

VISIT = reconcile.D1_KEYS


class VisitRecords:
    """Stored D1 visit records, with the state from which they follow.

    `path` holds three tables: `reports` (the newest delivery of each path and the visit it belongs to), `facts` (the coded answers
    of each report) and `records`. Taking in report files parses only new and corrected ones, and reconciles only visits
    to which such a report belongs now or belonged before.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.reports = KeyedTable(spark, f"{path}/reports", ["path"])
        self.facts = KeyedTable(spark, f"{path}/facts", ["path"])
        self.records = KeyedTable(spark, f"{path}/records", VISIT)

    def take_in(self, report_files: DataFrame, form_fields: DataFrame) -> DataFrame:
        """Bring the records up to date with landed files; returns the visits that their reports touch.

        Deliveries may come in any order and repeatedly: older and repeated ones change nothing. If a run fails, call it again
        with the same files; the table of reports is written last, so they still count as new.
        """
        stages = Stages(self.spark, "visit-records")
        known = self.reports.find(report_files)
        newer = stages.write(landing.newer_reports(report_files, known))
        changed = newer.filter("changed")
        sections = stages.write(parse.section_records(parse.report_grid(changed.select("path", "folder", "landed_at", "body"))))
        parsed = stages.write(parse.parse_reports(sections))
        facts = stages.write(FA.d1_facts(parse.report_rows(sections), parsed, with_dates=True))

        before = self.facts.read()
        answered_before = None if before is None else stages.write(reconcile.answered_fields(before, form_fields))
        visits = parsed.select(*VISIT)
        if known is not None:
            visits = visits.union(known.join(changed.select("path"), "path", "left_semi").select(*VISIT))
        touched = stages.write(visits.dropna().distinct())
        self.facts.update(facts, removed=changed.select("path"))
        every = self.facts.read()
        answered = stages.write(reconcile.answered_fields(every, form_fields))

        again = touched
        if answered_before is not None:
            # Visits of several reports have a value for each field that any report of their version answers.
            other = answered.exceptAll(answered_before).union(answered_before.exceptAll(answered)).select("version").distinct()
            several = every.join(other, "version", "left_semi").groupBy(*VISIT).agg(F.count_distinct("path").alias("n")).filter("n > 1")
            again = stages.write(touched.union(several.select(*VISIT).dropna()).distinct())
        records = reconcile.reconcile_d1(every.join(again, VISIT, "left_semi").select(*every.columns), None, form_fields, answered=answered)
        self.records.update(stages.write(records), removed=again)

        placed = changed.select("path", "landed_at", "body_digest").join(parsed.select("path", *VISIT), "path", "left")
        if known is not None:
            same = newer.filter("NOT changed").select("path", "landed_at", "body_digest")
            placed = placed.unionByName(same.join(known.select("path", *VISIT), "path"))
        self.reports.update(placed)
        return touched
