"""Stored visit records that take in new reports equal records made from all reports at once."""

import datetime as dt

from pyspark.sql import functions as F

from reportloom.plans import queries as Q
from reportloom.plans.refresh import VisitRecords
from reportloom.sources import tables as T

FORM = [("UDS3", 1, "6a", "amylpet", "8"), ("UDS3", 2, "6c", "fdgad", "8")]


def delivery(name, day, visit, answers):
    """A made-up report of subject ADC901, landed on the given day of 2030."""
    lines = [f"Subject ID: STUDYPIB901{visit},,", "IMAGING PARAMETER,RESULT,NACC ITEM ID", *(f"q,{answer},{item}" for item, answer in answers.items())]
    return (f"UDS3/ADC901_20300101_PIB_{name}_summary.csv", "UDS3", dt.datetime(2030, 1, day), "\n".join(lines) + "\n")


def test_new_corrected_and_late_reports(spark, scratch_dir):
    form = spark.createDataFrame(FORM, T.FORM_FIELDS)
    store = VisitRecords(spark, scratch_dir)

    def take_in(*deliveries):
        touched = store.take_in(spark.createDataFrame(deliveries, T.REPORT_FILES), form)
        records = {(r["visit_tag"], r["field"]): r["value"] for r in store.records.read().collect()}
        return {r["visit_tag"] for r in touched.collect()}, records

    first = [delivery("a", 2, "X1", {"6a": "Yes"}), delivery("b", 2, "X1", {"6a": "null"}), delivery("c", 2, "X2", {"6a": "No"})]
    known = {("X1", "amylpet"): "1", ("X2", "amylpet"): "0"}
    assert take_in(*first) == ({"X1", "X2"}, known)
    assert take_in(*first, delivery("c", 1, "X2", {"6a": "Yes"})) == (set(), known)
    assert take_in(delivery("c", 4, "X2", {"6a": "No"}), delivery("c", 3, "X2", {"6a": "Yes"})) == (set(), known)
    assert take_in(delivery("c", 3, "X2", {"6a": "Yes"})) == (set(), known)
    # The first answer to 6c in this version gives the untouched visit of two reports a value too.
    known |= {("X1", "fdgad"): "8", ("X3", "amylpet"): "1", ("X3", "fdgad"): "0"}
    assert take_in(delivery("d", 5, "X3", {"6a": "Yes", "6c": "No"})) == ({"X3"}, known)
    # A correction moves a report to another visit, and an empty one removes it.
    moved = {("X1", "amylpet"): "1", ("X1", "fdgad"): "0", ("X2", "amylpet"): "0"}
    assert take_in(delivery("d", 6, "X1", {"6a": "Yes", "6c": "No"})) == ({"X1", "X3"}, moved)
    gone = ("UDS3/ADC901_20300101_PIB_d_summary.csv", "UDS3", dt.datetime(2030, 1, 7), "")
    assert take_in(gone) == ({"X1"}, {("X1", "amylpet"): "1", ("X2", "amylpet"): "0"})


def test_refreshed_records_equal_a_full_run(spark, sf0001):
    out = Q.refresh_visit_records(spark, sf0001, cutoff="2022-06-01 00:00:00+00:00")
    assert sorted(out.drop("touched").collect(), key=str) == sorted(Q.d1_visit_records(spark, sf0001).collect(), key=str)
    assert out.groupBy("version", "subject", "visit_tag").agg(F.count_distinct("touched").alias("n")).filter("n > 1").count() == 0
