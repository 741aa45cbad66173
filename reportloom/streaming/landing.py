"""Streaming landing counts: daily files, repeats, re-deliveries and late arrivals as files keep landing.

Each micro-batch reduces its rows to landings - (path, landed_at, folder)
with a row count - and writes them to `landings/batch=<id>` with overwrite,
so a replayed batch rewrites rather than doubles its rows. The daily counts
are then an aggregation over every landing written so far; re-deliveries
need each path's first landing across all batches, which this global view
provides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.landing import daily_counts_from_landings
from ..sources.tables import REPORT_FILES


def _write_landings(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy("path", "landed_at", "folder")
            .agg(F.count(F.lit(1)).alias("n"))
            .write.mode("overwrite")
            .parquet(f"{out_dir}/landings/batch={batch_id}")
        )

    return write


def start_landing_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         file_glob: str = "*.parquet", available_now: bool = True):
    """Starts the landing stream over Parquet files of `source_dir` matching `file_glob`."""
    stream = (
        spark.readStream.schema(REPORT_FILES)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
        .select("path", "folder", "landed_at")
    )
    writer = stream.writeStream.foreachBatch(_write_landings(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_landing_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily landing counts over every landing the stream has written so far."""
    landings = spark.read.parquet(f"{out_dir}/landings")
    # A landing repeated across batches is summed back into one landing with all its rows.
    merged = landings.groupBy("path", "landed_at", "folder").agg(F.sum("n").alias("n"))
    return daily_counts_from_landings(merged)
