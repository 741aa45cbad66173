"""Incremental ingest: keep the parsed-report table current as report files land.

The landing log is read as a stream. Each micro-batch parses only deliveries
that are newer than what the table holds for their path, and puts them in its place. The
table is stored in buckets by path, so a batch rewrites the buckets of its
own paths. A replayed batch, a repeated row and an older landing that arrives late change
nothing. Malformed deliveries are kept as markers: they hide what the path held before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import landing, parse
from ..session import Stages
from ..sinks.keyed import KeyedTable
from ..sources.tables import REPORT_FILES

PARSED_COLUMNS = [
    "path", "version", "subject", "tracer", "visit_tag", "scan_id", "analyst",
    "analysis_date", "image_date", "amyloid_date", "tau_date", "mri_date",
]


def parse_batch(cur: DataFrame) -> DataFrame:
    """Parses deliveries, one per path (path, folder, landed_at, body, body_digest); malformed ones become markers."""
    parsed = parse.parse_reports(parse.section_records(parse.report_grid(cur.select("path", "folder", "landed_at", "body"))))
    stamps = cur.select("path", "landed_at", "body_digest")
    rows = stamps.join(parsed.withColumn("malformed", F.lit(False)), "path", "left")
    return rows.withColumn("malformed", F.coalesce("malformed", F.lit(True)))


def _table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/reports", ["path"])


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        table = _table(batch.sparkSession, out_dir)
        stages = Stages(batch.sparkSession, "ingest-batch")
        newer = stages.write(landing.newer_reports(batch, table.find(batch)))
        rows = stages.write(parse_batch(newer.drop("changed")))
        table.update(rows)
        stages.drop(newer, rows)

    return write


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Starts the stream over the Parquet files of `source_dir` matching `file_glob`; returns the StreamingQuery."""
    reader = (
        spark.readStream.schema(REPORT_FILES)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed-report table as of the batches taken in so far."""
    rows = _table(spark, out_dir).read()
    if rows is None:
        rows = parse_batch(landing.newer_reports(spark.createDataFrame([], REPORT_FILES), None))
    return rows.where(~F.col("malformed")).select(*PARSED_COLUMNS)


def ingest_reports(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the stream over everything landed so far (available-now trigger) and returns the current table."""
    q = start_ingest(spark, source_dir, out_dir, checkpoint_dir, file_glob, max_files_per_trigger)
    q.awaitTermination()
    return current_parsed(spark, out_dir)
