"""Drifted exports, tables in part files, stream restarts, large dictionaries and nearest visits. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reportloom.functions.text import record_cells
from reportloom.operators import study, uploads
from reportloom.plans import queries as Q
from reportloom.sources import tables as T


def test_renamed_column_stops_the_job(spark, scratch_dir):
    spark.createDataFrame([(1, "ADC0100", None)], "record_id long, subject string, enrol_dt date").write.parquet(f"{scratch_dir}/registry.parquet")
    with pytest.raises(ValueError, match="adc_sub_id"):
        T.registry(spark, scratch_dir)


def test_ingest_reads_part_files_and_resumes(spark, sf0001, scratch_dir):
    files = spark.read.parquet(f"{sf0001}/report_files.parquet").orderBy("path").limit(30).persist()
    cut = files.agg(F.sort_array(F.collect_set("path"))[12]).first()[0]
    out = f"{scratch_dir}/out", f"{scratch_dir}/state"
    seen = []
    for part in (F.col("path") < cut, F.col("path") >= cut):
        files.filter(part).repartition(2).write.mode("append").parquet(f"{scratch_dir}/data/report_files.parquet")
        seen.append({r["path"] for r in Q.ingest_reports_incremental(spark, f"{scratch_dir}/data", *out).select("path").collect()})
    assert seen[0] < seen[1] and all(path < cut for path in seen[0])
    whole = {r["path"] for r in Q.ingest_reports_incremental(spark, f"{scratch_dir}/data").select("path").collect()}
    assert seen[1] == whole


def test_upload_columns_have_no_limit(spark):
    fields = spark.range(1, 10_502).select(F.lit("UDS3").alias("version"), F.col("id").cast("int").alias("position"), F.concat(F.lit("f"), "id").alias("field"))
    assert uploads._field_list(fields, "UDS3") == [f"f{i}" for i in range(1, 10_502)]


def test_na_with_line_break_is_null(spark):
    row = spark.createDataFrame([('"NA\n","N A",x',)], "r string").select(record_cells(F.col("r")).alias("c")).first()
    assert row["c"] == [None, "N A", "x"]


def test_nearest_days(spark):
    day = lambda n: None if n is None else dt.date(2020, 1, 1) + dt.timedelta(n)
    images = [("3", "S1", 1, 10, 0), ("3", "S1", 2, None, 90), ("3", "S2", 3, 5, 5), ("4", "S2", 4, 7, None), ("3", None, 5, 4, 4)]
    visits = [("3", "S1", 4), ("3", "S1", 13), ("3", "S1", 90), ("3", "S1", 90), ("4", "S2", 5), ("3", None, 4)]
    out = study._with_nearest_days(
        spark.createDataFrame([(*r[:3], day(r[3]), day(r[4])) for r in images], "version string, adc_sub_id string, id long, abeta_visit_dt date, tau_visit_dt date"),
        spark.createDataFrame([(*r[:2], day(r[2])) for r in visits], "version string, adc_sub_id string, visit_dt date"),
    )
    assert {r["id"]: (r["min_abeta"], r["min_tau"]) for r in out.collect()} == {1: (3, 4), 2: (None, 0), 3: (None, None), 4: (2, None), 5: (None, None)}


def test_busy_subject_is_sorted_by_distinct_dates(spark):
    """A million visits of one subject on ten days reach the sort as ten rows."""
    visits = spark.range(1_000_000).selectExpr("'s' AS subject", "date_add(DATE'2020-01-01', CAST(id % 10 AS INT)) AS d")
    near = study.nearest_dates(visits, visits, ["subject"])
    assert near.count() == 10 and near.filter("d <> nearest").count() == 0


def test_number_like_columns_are_converted_whole(spark):
    from reportloom.operators import study

    # Rows made up for the test.
    rows = [(1, "UDS3", "visit", "ADC1", " MAIN ", "3.1"), (2, "UDS4", "visit", None, None, "V4"), (3, "UDS4", "visit", "ADC2", "x", " 4.0\t")]
    events = spark.createDataFrame(
        rows, "export_seq long, project string, redcap_event_name string, adc_sub_id string, site string, form_ver_num string"
    )
    got = {(r["export_seq"], r["column_name"]): (r["number"], r["text"], r["lost"]) for r in study.numeric_columns(events).collect()}
    assert len(got) == 15
    assert [got[i, "form_ver_num"] for i in (1, 2, 3)] == [(3.1, None, False), (None, None, True), (4.0, None, False)]
    assert [got[i, "site"] for i in (1, 2, 3)] == [(None, " MAIN ", False), (None, None, False), (None, "x", False)]
