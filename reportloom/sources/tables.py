"""Declared schemas and readers for the landed report files, study exports and dictionaries.

Every table is read with its schema declared up front, so no job depends on
schema inference and a drifting export fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


REPORT_FILES = _schema(
    ("path", StringType()),
    ("folder", StringType()),
    ("landed_at", TimestampType()),
    ("body", StringType()),
)

REGISTRY = _schema(
    ("record_id", LongType()),
    ("adc_sub_id", StringType()),
    ("enrol_dt", DateType()),
)

CLINICAL_EVENTS = _schema(
    ("export_seq", LongType()),
    ("project", StringType()),
    ("record_id", LongType()),
    ("redcap_event_name", StringType()),
    ("redcap_repeat_instance", IntegerType()),
    ("adc_sub_id", StringType()),
    ("site", StringType()),
    ("form_ver_num", StringType()),
    ("a1_form_dt", DateType()),
    ("frmdatea1", DateType()),
)

IMAGING_VISITS = _schema(
    ("record_id", LongType()),
    ("redcap_event_name", StringType()),
    ("redcap_repeat_instance", IntegerType()),
    ("adc_sub_id", StringType()),
    ("abeta_visit_dt", DateType()),
    ("tau_visit_dt", DateType()),
)

FORM_FIELDS = _schema(
    ("version", StringType()),
    ("position", IntegerType()),
    ("item", StringType()),
    ("field", StringType()),
    ("default_value", StringType()),
)

MEASURE_FIELDS = _schema(
    ("entry_key", StringType()),
    ("position", IntegerType()),
    ("field", StringType()),
    ("withheld", BooleanType()),
    ("integer_valued", BooleanType()),
)

SCHEMAS: dict[str, StructType] = {
    "report_files": REPORT_FILES,
    "registry": REGISTRY,
    "clinical_events": CLINICAL_EVENTS,
    "imaging_visits": IMAGING_VISITS,
    "form_fields": FORM_FIELDS,
    "measure_fields": MEASURE_FIELDS,
}


def table_path(root: str, name: str) -> str:
    """Location of one table under a data folder: `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one table of a data folder with its declared schema; a missing or renamed column is an error."""
    path = table_path(root, name)
    missing = set(SCHEMAS[name].fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def report_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_files")


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry")


def clinical_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clinical_events")


def imaging_visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "imaging_visits")


def form_fields(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "form_fields")


def measure_fields(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measure_fields")
