"""Visit records of a form that is described by settings alone."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Form:
    """How report tables fill a form.

    The row whose cell in `label_column` is a key of `labels` fills the output columns that begin with its value, one for each
    of `value_columns` (report column -> suffix). Null and `ignored` texts don't count; `recodes` (report column -> text ->
    text) changes the others. Columns without a value get `default`.
    """

    label_column: str
    labels: dict[str, str]
    value_columns: dict[str, str]
    ignored: tuple[str, ...] = ()
    recodes: dict[str, dict[str, str]] = field(default_factory=dict)
    default: str = ""


def form_records(rows: DataFrame, reports: DataFrame, form: Form) -> DataFrame:
    """One row per subject visit with any value: each column from the latest report that has one.

    `rows` are report rows keyed by column name, `reports` parsed reports with copies left out. Reports without a date come
    last, equal dates go by path, and within a report the first row counts.
    """
    label = F.create_map(*(F.lit(x) for pair in form.labels.items() for x in pair))
    entries = []
    for column, suffix in form.value_columns.items():
        cell = F.try_element_at("cells", F.lit(column))
        value = F.when(~cell.isin(*form.ignored), cell) if form.ignored else cell
        for text, code in form.recodes.get(column, {}).items():
            value = F.when(cell == text, F.when(value.isNotNull(), F.lit(code))).otherwise(value)
        entries.append(F.struct(F.lit(suffix).alias("suffix"), value.alias("value")))
    name = F.try_element_at(label, F.try_element_at("cells", F.lit(form.label_column)))
    values = rows.select("path", "pos", name.alias("name"), "cells").where("name IS NOT NULL")
    values = values.select("path", "pos", "name", F.inline(F.array(*entries))).where("value IS NOT NULL")
    visits = reports.where("subject IS NOT NULL AND visit_tag IS NOT NULL").select("path", "subject", "visit_tag", "image_date")
    latest = F.struct(F.col("image_date").isNull(), -F.unix_date("image_date"), "path", "pos")
    outputs = [
        F.coalesce(F.min_by("value", F.when((F.col("name") == name) & (F.col("suffix") == suffix), latest)), F.lit(form.default)).alias(name + suffix)
        for name in form.labels.values()
        for suffix in form.value_columns.values()
    ]
    return values.join(visits, "path").groupBy("subject", "visit_tag").agg(*outputs)
