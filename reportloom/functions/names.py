"""File-name fields of a landed report: subject, tracer and scan date.

Rules read the base name only (text after the last `/`) and ignore case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import parse_compact_date

# Tracer spellings recognised in file names, in the order they are tried.
TRACER_NAME_PATTERN = r"(AV[0-9]+|PiB|Tau|Abeta)"


def base_name(path: Column) -> Column:
    """Text after the last `/` of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_of(path: Column) -> Column:
    """Text before the first `/` of a path."""
    return F.substring_index(path, "/", 1)


def subject_from_name(name: Column) -> Column:
    """First `ADC` plus digits, written as upper-case `ADC` plus those digits."""
    rx = r"(?i)ADC([0-9]+)"
    return F.when(name.rlike(rx), F.concat(F.lit("ADC"), F.regexp_extract(name, rx, 1)))


def tracer_raw_from_name(name: Column) -> Column:
    """First tracer spelling in the name, upper-cased."""
    rx = "(?i)" + TRACER_NAME_PATTERN
    return F.when(name.rlike(rx), F.upper(F.regexp_extract(name, rx, 1)))


def canonical_tracer(tracer_raw: Column) -> Column:
    """Canonical tracer: `AV1451` for any `AV…` or `TAU`, `PIB` for `PIB` or `ABETA`."""
    return (
        F.when(tracer_raw.startswith("AV") | (tracer_raw == "TAU"), F.lit("AV1451"))
        .when(tracer_raw.isin("PIB", "ABETA"), F.lit("PIB"))
        .otherwise(F.lit(None).cast("string"))
    )


def date_from_name(name: Column) -> Column:
    """First run of digits between two underscores, read as `yyyyMMdd`."""
    rx = r"_([0-9]+)_"
    return parse_compact_date(F.when(name.rlike(rx), F.regexp_extract(name, rx, 1)))


def tracer_family(tracer: Column) -> Column:
    """`abeta` for amyloid (PIB) reports, `tau` for tau (AV1451) reports."""
    return F.when(tracer == "PIB", F.lit("abeta")).when(tracer == "AV1451", F.lit("tau"))


def with_file_name_fields(df, path_col: str = "path"):
    """Adds folder, subject, tracer_raw, tracer and image_date parsed from the path."""
    name = base_name(F.col(path_col))
    return (
        df.withColumn("folder_of_path", folder_of(F.col(path_col)))
        .withColumn("subject", subject_from_name(name))
        .withColumn("tracer_raw", tracer_raw_from_name(name))
        .withColumn("tracer", canonical_tracer(F.col("tracer_raw")))
        .withColumn("image_date", date_from_name(name))
    )
