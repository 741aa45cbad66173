"""Study exports as the CSV files in which the study database delivers them.

Records are read without failing: one with too many or too few cells, or with a cell that is no value of its column's type, is set
aside with the reason, and every sound text survives exactly as it was exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

CSV_OPTIONS = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"', "mode": "PERMISSIVE"}


def _is_value(cell: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.lit(True)
    sound = cell.try_cast(field.dataType).isNotNull()
    return sound & cell.rlike(r"^\d{4}-\d{2}-\d{2}$") if isinstance(field.dataType, DateType) else sound


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per record of the CSV files at `path`, each with a header that must name the columns of `schema`.

    Returns every column as text, `reason` (`cell_count`, `bad_value` or null for a sound record) and `record`, the text
    of a damaged one; with a bad value it is written anew from its cells. Empty cells are null.
    """
    texts = StructType([StructField(f.name, StringType()) for f in schema] + [StructField("_record", StringType())])
    rows = spark.read.options(**CSV_OPTIONS, columnNameOfCorruptRecord="_record").schema(texts).csv(path)
    cells = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in schema]
    bad = F.lit(False)
    for field in schema:
        cell = F.nullif(F.col(field.name), F.lit(""))
        bad = bad | (cell.isNotNull() & ~_is_value(cell, field))
    reason = F.when(F.col("_record").isNotNull(), F.lit("cell_count")).when(bad, F.lit("bad_value"))
    written = F.to_csv(F.struct(*cells), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return rows.select(*cells, reason.alias("reason"), F.when(reason.isNotNull(), F.coalesce("_record", written)).alias("record"))


def sound_rows(records: DataFrame, schema: StructType) -> DataFrame:
    """The sound records as rows of the declared types."""
    return records.where(F.col("reason").isNull()).select(*(F.col(f.name).cast(f.dataType) for f in schema))
