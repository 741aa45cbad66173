"""Facts: the long (report, key, value) form of each report for the two upload profiles.

* D1 (coded form): one recoded answer per report and item code.
* Imaging: one value per report and entry key `<row label>_<tracer>_<column>`,
  plus metadata keys (scan date, analysis date, scan id, analyst, summary
  scores and series names) suffixed by tracer family.

Facts stay long; they are widened only at the upload, from the dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import base_name, tracer_family
from ..functions.recode import D1_KNOWN_ANSWERS, D1_RECODE, IMAGING_RECODE, recode
from .parse import LABEL_COLUMNS

# Columns of a table row that become imaging facts.
MEASURE_COLUMNS = ["RESULT", "CONFIDENCE", "LOCATION", "Volume (mL)", "Region volume as percent of entire brain"]

# Separator for distinct values of a key repeated within one report.
VALUE_SEPARATOR = "<br>"


def _ordered_distinct_join(pos: Column, value: Column) -> Column:
    """Distinct values in first-seen (record) order, joined with the value separator."""
    ordered = F.array_sort(F.collect_list(F.struct(pos.alias("p"), value.alias("v"))))
    return F.array_join(F.array_distinct(F.transform(ordered, lambda x: x["v"])), VALUE_SEPARATOR)


def _merged(found: Column, name: str) -> Column:
    """The field `name` of records in an array that starts with their positions: its distinct values in record order, joined.

    Null if no record has a value. Nearly all arrays have one record, which needs no sorting.
    """
    values = F.array_distinct(F.transform(F.filter(F.array_sort(found), lambda x: x[name].isNotNull()), lambda x: x[name]))
    return F.when(F.size(found) == 1, F.get(found, F.lit(0))[name]).when(F.size(values) > 0, F.array_join(values, VALUE_SEPARATOR))


def d1_answer_rows(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Item/answer rows of parsed reports, before joining and recoding.

    Only sections having both a RESULT and a NACC ITEM ID column take part;
    rows with no item, item `Not applicable`, or no answer are dropped.
    """
    cells = F.col("cells")
    r = rows.where(F.map_contains_key(cells, "RESULT") & F.map_contains_key(cells, "NACC ITEM ID")).select(
        "path", "pos", cells.getItem("NACC ITEM ID").alias("item"), cells.getItem("RESULT").alias("answer")
    )
    r = r.where(F.col("item").isNotNull() & (F.col("item") != "Not applicable") & F.col("answer").isNotNull())
    return r.join(
        parsed.select("path", "version", "subject", "visit_tag", "tracer", "amyloid_date", "tau_date"), "path"
    )


def d1_facts(rows: DataFrame, parsed: DataFrame, with_dates: bool = False) -> DataFrame:
    """One recoded D1 answer per report and item, with the report's version, subject, visit and tracer.

    With `with_dates` the report's amyloid and tau dates ride along, so
    reconciliation need not join the facts back to the reports.
    """
    r = d1_answer_rows(rows, parsed)
    carried = ["version", "subject", "visit_tag", "tracer"] + (["amyloid_date", "tau_date"] if with_dates else [])
    joined = r.groupBy("path", "item").agg(
        *[F.first(c).alias(c) for c in carried],
        _ordered_distinct_join(F.col("pos"), F.col("answer")).alias("raw"),
    )
    return joined.select("path", *carried[:4], "item", recode(F.col("raw"), D1_RECODE).alias("value"), *carried[4:])


def offlist_d1_answers(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Raw D1 answers outside the recode table, per version, item and answer, with report and row counts."""
    r = d1_answer_rows(rows, parsed).where(~F.col("answer").isin(D1_KNOWN_ANSWERS))
    return r.groupBy("version", "item", "answer").agg(
        F.count_distinct("path").alias("reports"), F.count(F.lit(1)).alias("rows")
    )


def imaging_facts(rows: DataFrame, parsed: DataFrame, footers: DataFrame, series: DataFrame) -> DataFrame:
    """One imaging value per report and entry key, for parsed reports with a tracer.

    Only values of table rows can repeat within a report. They are merged per row label, before each becomes a row of its
    own, and only the cells they need meet the table of reports.
    """
    reports = parsed.where(F.col("tracer").isNotNull()).select(
        "path", "subject", "visit_tag", "tracer", tracer_family(F.col("tracer")).alias("family"),
        "scan_id", "analyst", "analysis_date", "amyloid_date", "tau_date",
    )
    carried = ["path", "subject", "visit_tag", "tracer"]
    cells = F.col("cells")
    labels = F.array_intersect(F.map_keys(cells), F.array(*[F.lit(c) for c in LABEL_COLUMNS]))
    result = cells.getItem("RESULT")
    t = rows.where(F.size(labels) == 1).where(
        ~F.map_contains_key(cells, "RESULT") | (result.isNotNull() & (result != "null"))
    )
    measures = {f"m{i}": c for i, c in enumerate(MEASURE_COLUMNS)}
    t = t.select(
        "path", "pos", F.try_element_at(cells, F.element_at(labels, 1)).alias("label"), *(cells.getItem(c).alias(m) for m, c in measures.items())
    ).where(F.col("label").isNotNull() & F.coalesce(*measures).isNotNull())
    t = t.join(reports.select("path"), "path", "left_semi").groupBy("path", "label").agg(F.collect_list(F.struct("pos", *measures)).alias("found"))
    entry = lambda key, value: F.struct(key.alias("k"), value.alias("v"))
    table_entries = F.array(
        *[entry(F.concat_ws("_", F.col("label"), F.col("tracer"), F.lit(c)), _merged(F.col("found"), m)) for m, c in measures.items()]
    )
    table_facts = t.join(reports.select(carried), "path").select(*carried, F.explode(table_entries).alias("e"))

    fam = F.col("family")
    scan_date = F.when(fam == "abeta", F.col("amyloid_date")).otherwise(F.col("tau_date"))
    meta = {
        "Scan_date": F.date_format(scan_date, "yyyy-MM-dd"),
        "MIM_date": F.date_format(F.col("analysis_date"), "yyyyMMdd"),
        "mim_neuro_id": F.col("scan_id"),
        "Analyzed_by": F.col("analyst"),
        **{f"mim_{name}": F.col(name) for name in ["t1_info", "t2_info", "swan_info", "pet_info"]},
    }
    meta_entries = F.array(*[entry(F.concat(F.lit(f"{name}_"), fam), value) for name, value in meta.items()])
    meta_facts = reports.join(series, "path", "left").select(*carried, F.explode(meta_entries).alias("e"))
    scores = footers.where(F.col("name").isin("amyl_suvr", "tau_score"))
    score_facts = scores.join(reports.select(carried), "path").select(*carried, entry(F.col("name"), F.col("value")).alias("e"))
    facts = table_facts.unionByName(meta_facts).unionByName(score_facts).where(F.col("e.v").isNotNull() & F.col("e.k").isNotNull())
    return facts.select(*carried, F.col("e.k").alias("entry_key"), recode(F.col("e.v"), IMAGING_RECODE).alias("value")).where(
        F.col("value").isNotNull() & (F.col("value") != "")
    )


def ignored_copies(parsed: DataFrame) -> DataFrame:
    """Paths of `UDS4_to_UDS3` reports whose base name also exists under `UDS4`.

    Such a report is a byte-for-byte re-landing of a new-layout report; the
    imaging profile and the per-subject summaries count the `UDS4` one only.
    """
    b = parsed.select("path", "version", base_name(F.col("path")).alias("base"))
    new = b.where(F.col("version") == "UDS4").select("base").distinct()
    return b.where(F.col("version") == "UDS4_to_UDS3").join(new, "base", "left_semi").select("path")


def distinct_reports(parsed: DataFrame) -> DataFrame:
    """Parsed reports with each base name counted once: the `UDS4` report wins over its `UDS4_to_UDS3` copy."""
    return parsed.join(ignored_copies(parsed), "path", "left_anti")
