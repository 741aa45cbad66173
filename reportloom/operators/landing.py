"""Landing: turn the log of delivered report files into the current report per path.

The delivery log can repeat a row (the same file listed twice) and can carry
later corrections of a path. Everything here is one aggregation keyed by
path; its output stays hash-partitioned by path, which every later
per-report step reuses without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import base_name, canonical_tracer, date_from_name, folder_of, subject_from_name, tracer_raw_from_name
from ..functions.text import utc_date


def _body_digest(body):
    # Distinct bodies are counted on a 256-bit digest of their UTF-8 bytes, so
    # whole report texts are not shuffled a second time just to be compared.
    return F.sha2(body, 256)


def current_reports(report_files: DataFrame) -> DataFrame:
    """One row per path: the latest delivery's folder, landed_at and body, with delivery counts.

    Rows sharing path and landed_at are identical copies, so the latest
    delivery is unique. `deliveries` counts every row of the path, copies
    included; `bodies` counts distinct bodies byte for byte.
    """
    latest = F.max_by(F.struct("folder", "landed_at", "body"), F.col("landed_at"))
    return (
        report_files.groupBy("path")
        .agg(
            latest.alias("cur"),
            F.min("landed_at").alias("first_landed_at"),
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(_body_digest(F.col("body"))).alias("bodies"),
        )
        .select(
            "path",
            F.col("cur.folder").alias("folder"),
            F.col("cur.landed_at").alias("landed_at"),
            "first_landed_at",
            F.col("cur.body").alias("body"),
            "deliveries",
            "bodies",
        )
    )


def latest_reports(report_files: DataFrame) -> DataFrame:
    """Current report per path (path, folder, landed_at, body) without delivery counts.

    Most paths have one delivery, so texts are brought together first: a partial aggregate would sort them twice.
    """
    latest = F.max_by(F.struct("folder", "landed_at", "body"), F.col("landed_at"))
    return report_files.repartition("path").groupBy("path").agg(latest.alias("cur")).select(
        "path", F.col("cur.folder").alias("folder"), F.col("cur.landed_at").alias("landed_at"), F.col("cur.body").alias("body")
    )


def newer_reports(report_files: DataFrame, known: DataFrame | None) -> DataFrame:
    """Latest deliveries that are newer than the known ones (path, landed_at, body_digest), with `changed`.

    `changed` tells whether the body is another one than before, or the path is new.
    """
    latest = latest_reports(report_files).withColumn("body_digest", _body_digest(F.col("body")))
    if known is None:
        return latest.withColumn("changed", F.lit(True))
    before = known.select("path", F.col("landed_at").alias("was_landed"), F.col("body_digest").alias("was_digest"))
    newer = latest.join(before, "path", "left").where("was_landed IS NULL OR landed_at > was_landed")
    return newer.withColumn("changed", ~F.col("body_digest").eqNullSafe(F.col("was_digest"))).drop("was_landed", "was_digest")


def duplicate_deliveries(report_files: DataFrame) -> DataFrame:
    """Paths delivered more than once, with row, landing and distinct-body counts."""
    return (
        report_files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("landed_at").alias("landings"),
            F.count_distinct(_body_digest(F.col("body"))).alias("bodies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("changed", F.col("bodies") > 1)
    )


def landing_daily_counts(report_files: DataFrame) -> DataFrame:
    """Per UTC landing day and folder: files, repeated listings, re-deliveries and late arrivals.

    A landing is a distinct (path, landed_at) pair. It is a re-delivery when
    its path landed earlier anywhere in the log, and late when it lands 90
    or more days after the date in its file name.
    """
    landings = report_files.groupBy("path", "landed_at", "folder").agg(F.count(F.lit(1)).alias("n"))
    return daily_counts_from_landings(landings)


def daily_counts_from_landings(landings: DataFrame) -> DataFrame:
    """Daily counts from landings already reduced to (path, landed_at, folder, n rows)."""
    first = landings.groupBy("path").agg(F.min("landed_at").alias("first_landed_at"))
    per = (
        landings.join(first, "path")
        .withColumn("land_date", utc_date(F.col("landed_at")))
        .withColumn("name_date", date_from_name(base_name(F.col("path"))))
        .withColumn("is_redelivery", F.col("landed_at") > F.col("first_landed_at"))
        .withColumn(
            "is_late",
            F.coalesce(F.datediff(F.col("land_date"), F.col("name_date")) >= 90, F.lit(False)),
        )
    )
    return per.groupBy("land_date", "folder").agg(
        F.sum("n").cast("bigint").alias("files"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.count_if(F.col("is_redelivery")).cast("bigint").alias("redeliveries"),
        F.count_if(F.col("is_late")).cast("bigint").alias("late"),
    )


def file_name_fields(report_files: DataFrame) -> DataFrame:
    """Subject, tracer and scan date parsed from every distinct path."""
    paths = report_files.select("path").distinct()
    name = base_name(F.col("path"))
    return paths.select(
        "path",
        folder_of(F.col("path")).alias("folder"),
        subject_from_name(name).alias("subject"),
        tracer_raw_from_name(name).alias("tracer_raw"),
        canonical_tracer(tracer_raw_from_name(name)).alias("tracer"),
        date_from_name(name).alias("image_date"),
    )


def audit_file_names(report_files: DataFrame) -> DataFrame:
    """One row per path and file-name problem: missing subject, tracer or date, or an odd tracer."""
    f = file_name_fields(report_files)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("subject").isNull(), F.lit("missing_subject")),
            F.when(F.col("tracer_raw").isNull(), F.lit("missing_tracer")),
            F.when(F.col("tracer_raw").isNotNull() & F.col("tracer").isNull(), F.lit("unknown_tracer")),
            F.when(
                F.col("tracer").isNotNull() & (F.col("tracer") != F.col("tracer_raw")), F.lit("noncanonical_tracer")
            ),
            F.when(F.col("image_date").isNull(), F.lit("missing_date")),
        )
    )
    return f.select("path", F.explode(reasons).alias("reason"))
