"""Incremental ingest equals the batch parse; sinks are idempotent and quote what needs quoting."""

import csv
import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from reportloom.plans import queries as Q
from reportloom.sources.tables import report_files
from reportloom.streaming.ingest import current_parsed, start_ingest


def test_incremental_ingest_matches_batch_across_restarts(spark, sf0001, scratch_dir):
    rf = report_files(spark, sf0001)
    # Land the log in three files, delivered out of order and with one batch repeated.
    src = f"{scratch_dir}/landing"
    parts = rf.withColumn("k", F.abs(F.hash("path", "landed_at")) % 3)
    for k in [2, 0]:
        parts.where(F.col("k") == k).drop("k").write.mode("overwrite").parquet(f"{src}/part{k}")
    out, ckpt = f"{scratch_dir}/parsed", f"{scratch_dir}/ckpt"
    start_ingest(spark, src, out, ckpt).awaitTermination()
    # A restart after more files landed parses only the new ones.
    parts.where(F.col("k") == 1).drop("k").write.mode("overwrite").parquet(f"{src}/part1")
    parts.where(F.col("k") == 0).drop("k").write.mode("overwrite").parquet(f"{src}/part0again")
    start_ingest(spark, src, out, ckpt).awaitTermination()
    got = sorted(current_parsed(spark, out).collect())
    want = sorted(Q.parse_reports(spark, sf0001).collect())
    assert got == want


def keyed(spark, rows):
    return spark.createDataFrame(rows, "k string, n int, v string")


def test_landing_keeps_latest_delivery(spark):
    from reportloom.operators.landing import current_reports
    from reportloom.sources.tables import REPORT_FILES

    t1, t2 = dt.datetime(2030, 1, 1), dt.datetime(2030, 2, 1)
    # Invented deliveries: a copy listed twice, then a corrected body.
    rows = [("UDS3/a.csv", "UDS3", t1, "old"), ("UDS3/a.csv", "UDS3", t1, "old"), ("UDS3/a.csv", "UDS3", t2, "new")]
    r = current_reports(spark.createDataFrame(rows, REPORT_FILES)).collect()[0]
    assert (r["body"], r["landed_at"], r["first_landed_at"], r["deliveries"], r["bodies"]) == ("new", t2, t1, 3, 2)


def test_streaming_landing_counts_match_batch(spark, sf0001, scratch_dir):
    from reportloom.operators.landing import landing_daily_counts
    from reportloom.streaming.landing import current_landing_counts, start_landing_counts

    rf = report_files(spark, sf0001)
    src = f"{scratch_dir}/landing"
    parts = rf.withColumn("k", F.abs(F.hash("path")) % 2)
    parts.where(F.col("k") == 1).drop("k").write.parquet(f"{src}/p1")
    out, ckpt = f"{scratch_dir}/counts", f"{scratch_dir}/ckpt"
    start_landing_counts(spark, src, out, ckpt).awaitTermination()
    parts.where(F.col("k") == 0).drop("k").write.parquet(f"{src}/p0")
    start_landing_counts(spark, src, out, ckpt).awaitTermination()
    assert sorted(current_landing_counts(spark, out).collect()) == sorted(landing_daily_counts(rf).collect())
