"""Report parsing: text to records, records to sections, sections to rows and metadata.

A report is one landed CSV file holding several small tables. Each table is
a *section*: preamble records with metadata, a column-name record, body
records, and sometimes summary (footer) records inside the body. Sections
end at delimiter records whose first cell contains `==`.

A report is small, so its sections are found while its text is split. Each record then carries the outline of its
section, and later steps read what they need from there: they neither sort
nor shuffle records to bring a section together again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import base_name, canonical_tracer, date_from_name, subject_from_name, tracer_raw_from_name
from ..functions.sections import SCHEMA, splitter
from ..functions.text import after, joined_record, labelled, parse_compact_date, parse_iso_date

# Column-name records of the known section layouts.
LAYOUT_COLUMNS: dict[str, list[str]] = {
    "PET": ["IMAGING RESULT/PARAMETER", "RESULT", "NACC ITEM ID", "CONFIDENCE", "STUDY INFORMATION"],
    "Atrophy": ["IMAGING RESULT/PARAMETER", "", "NACC", "CONFIDENCE", "STUDY INFORMATION"],
    "Vascular": ["IMAGING PARAMETER", "RESULT", "NACC ITEM ID", "LOCATION", "STUDY INFORMATION"],
    "Volumes": ["REGION", "Volume (mL)", "Region volume as percent of entire brain"],
}

# Layouts each form version (report folder) may contain, in tie-breaking order.
VERSION_LAYOUTS: dict[str, list[str]] = {
    "UDS3": ["PET", "Vascular", "Volumes"],
    "UDS4_to_UDS3": ["PET", "Atrophy", "Vascular", "Volumes"],
    "UDS4": ["PET", "Atrophy", "Vascular", "Volumes"],
}

# Body records starting with one of these labels, in any case, are summary (footer) records.
FOOTER_LABELS = ["Amyloid SUVR", "Tauopathy summary score", "Centiloid value (CL)", "SUVR for CL", "Centiloid equation"]

# Row-label columns: a section must have exactly one of them for imaging extraction.
LABEL_COLUMNS = ["IMAGING RESULT/PARAMETER", "IMAGING PARAMETER", "REGION"]

# What stands before each summary score in a footer record, and before each field in a preamble record (in upper case).
FOOTER_FIELDS = {
    "amyl_suvr": "CORTICAL SUVR FOR AMYLOID: ",
    "tau_score": "TAUPATHY SUMMARY SCORE: ",
    "amyl_centiloid": "CENTILOID VALUE (CL)_",
    "amyl_suvr_cl": "SUVR FOR CL CALCULATION_",
    "amyl_centiloid_eq": " X SUVR) - ",
}
PREAMBLE_FIELDS = {
    "scan_id": "SUBJECT ID: ",
    "mrn_subject": "MRN: ",
    "analyst": "ANALYSIS PERFORMED BY: ",
    "analysis_date_raw": "DATE ANALYSIS PERFORMED: ",
    "acquisition_raw": "DATE OF ACQUISITION: ",
}
# Scan dates stand after a label that may go on up to a colon.
SCAN_DATES = {"amyloid_raw": "DATE OF AMYLOID", "tau_raw": "DATE OF TAU", "mri_raw": "DATE OF MRI"}
# Fields whose values must look like this to count.
VALUE_FORMS = {"amyl_suvr_cl": r"^[0-9]+\.[0-9]+$", "mrn_subject": r"^ADC[0-9]*$", "analysis_date_raw": r"^[0-9]*$"}
# New layouts name the scanner protocol before a tracer's date, in one of three cells; `null` fills the other two.
PROTOCOL = "PET BRAIN MAC"

NEW_LAYOUT_VERSIONS = ["UDS4", "UDS4_to_UDS3"]

# Series keywords and the metadata names they fill.
SERIES_KEYWORDS: list[tuple[str, str]] = [("t1_info", "T1"), ("t2_info", "T2"), ("swan_info", "SWAN"), ("pet_info", "PET")]


def record_runs(current: DataFrame) -> DataFrame:
    """The records of each current report, one row per section or stretch between sections, with the section's outline.

    This is the form to store: an outline is kept once and not with each record. `run_records` gives the records.
    """
    layouts = {version: {kind: LAYOUT_COLUMNS[kind] for kind in kinds} for version, kinds in VERSION_LAYOUTS.items()}
    reports = current.select("path", "folder", "landed_at", F.make_valid_utf8("body").alias("body"))
    return reports.mapInArrow(splitter(layouts), SCHEMA)


def run_records(runs: DataFrame) -> DataFrame:
    """One row per record of the runs: (path, folder, landed_at, pos, cells) and the outline of its section."""
    outline = [c for c in runs.columns if c not in ("path", "folder", "landed_at", "start", "records")]
    records = runs.select("path", "folder", "landed_at", "start", *outline, F.posexplode("records").alias("at", "cells"))
    return records.select("path", "folder", "landed_at", (F.col("start") + F.col("at")).alias("pos"), "cells", *outline)


def report_grid(current: DataFrame) -> DataFrame:
    """One row per CSV record of each current report: (path, folder, landed_at, pos, cells) and the outline of its section.

    All fields of the outline, which `functions.sections.outline` describes, are null for a record outside of sections.
    """
    return run_records(record_runs(current))


def parse_layout(
    grid: DataFrame, kinds: dict[str, list[str]], fields: dict[str, list[str]], date_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Sections of each report, read by a layout that the caller describes.

    `kinds` lists, per section kind, the first column names that start its column-name record. `fields` lists, per
    output column, the labels that introduce its value in a preamble cell, whatever their case: the first such cell
    gives the value, the rest of its text. Columns in `date_fields` are dates, written `yyyy-MM-dd`.
    """
    first_cell = F.try_element_at(F.col("cells"), F.lit(1))
    kind = F.lit(None).cast("string")
    for name, starts in kinds.items():
        kind = F.coalesce(kind, F.when(first_cell.isin(starts), F.lit(name)))
    section = Window.partitionBy("path", "section")
    records = grid.where("section IS NOT NULL").select("path", "section", "pos", "cells", kind.alias("starts"))
    records = records.withColumn("header_pos", F.min(F.when(F.col("starts").isNotNull(), F.col("pos"))).over(section))
    preamble = F.col("header_pos").isNull() | (F.col("pos") < F.col("header_pos"))

    def value(labels: list[str]) -> Column:
        def rest(cell: Column) -> Column:
            found = [F.when(F.lower(cell).startswith(x.lower()), F.substring(cell, F.lit(len(x) + 1), F.length(cell))) for x in labels]
            return F.coalesce(*found)

        return F.when(preamble, F.get(F.array_compact(F.transform("cells", rest)), F.lit(0)))

    named = records.select("*", *[value(labels).alias(f"field_{name}") for name, labels in fields.items()])
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("pos")))
    out = named.groupBy("path", "section").agg(
        F.max(F.when(F.col("pos") == F.col("header_pos"), F.col("starts"))).alias("kind"),
        F.count_if(F.col("pos") > F.col("header_pos")).cast("int").alias("body_records"),
        *[first(f"field_{name}").alias(name) for name in fields],
    )
    return out.withColumns({name: parse_iso_date(F.col(name)) for name in date_fields}) if date_fields else out


def section_records(grid: DataFrame) -> DataFrame:
    """Assigns each record of a section its role (preamble, header or body), with the outline of the section.

    Records before the column-name record, or all without one, are the preamble; those after it are the body.
    """
    role = (
        F.when(F.col("header_pos").isNull() | (F.col("pos") < F.col("header_pos")), F.lit("preamble"))
        .when(F.col("pos") == F.col("header_pos"), F.lit("header"))
        .otherwise(F.lit("body"))
    )
    return grid.where("section IS NOT NULL").withColumn("role", role)


def _section_starts() -> Column:
    """True for one record of each section."""
    return F.col("pos") == F.col("first_pos")


def report_sections(records: DataFrame) -> DataFrame:
    """One row per section: kind, column names, first record and preamble/body record counts."""
    header, last = F.col("header_pos"), F.col("last_pos")
    return records.where(_section_starts()).select(
        "path",
        "section",
        "folder",
        "columns",
        "first_pos",
        (F.coalesce(header, last + 1) - F.col("first_pos")).alias("preamble_records"),
        (last - F.coalesce(header, last)).alias("body_records"),
        "landed_at",
        "kind",
    )


def is_footer(cells: Column) -> Column:
    """True for a summary record: its first cell starts with a footer label."""
    first = F.upper(F.try_element_at(cells, F.lit(1)))
    return F.coalesce(reduce(or_, (first.startswith(label.upper()) for label in FOOTER_LABELS)), F.lit(False))


def _field(text: Column, name: str, label: str) -> Column:
    value = labelled(text, label)
    return F.when(value.rlike(VALUE_FORMS[name]), value) if name in VALUE_FORMS else value


def report_rows(records: DataFrame) -> DataFrame:
    """Body records of sections with a column-name record, keyed by column name; footers removed.

    Empty names are left out, and so is a column whose cells are the empty
    string in every body record of the section (footers included; null is
    not empty). A short record gives null for its missing cells, and a
    repeated name keeps its first position.
    """
    n = F.size("places")
    # Mostly, no column is left out and no cell is missing.
    first = (F.try_element_at("places", F.lit(-1)) == n - 1) & (F.size("cells") >= n)
    values = F.when(first, F.slice("cells", 1, n)).otherwise(F.transform("places", lambda j: F.get("cells", j)))
    return records.where((F.col("role") == "body") & ~is_footer(F.col("cells"))).select(
        "path", "folder", "section", "pos", "kind", F.map_from_arrays("names", values).alias("cells")
    )


def footer_records(records: DataFrame) -> DataFrame:
    """Body records of sections with a column-name record whose first cell is a footer label."""
    return records.where((F.col("role") == "body") & is_footer(F.col("cells")))


def report_footer_fields(records: DataFrame) -> DataFrame:
    """Summary scores captured from footer records: one row per report and name, earliest record wins."""
    f = footer_records(records).withColumn("text", joined_record(F.col("cells"), null_as="NA"))
    caps = F.array(
        *[F.struct(F.lit(name).alias("name"), _field(F.col("text"), name, label).alias("value")) for name, label in FOOTER_FIELDS.items()]
    )
    found = f.select("path", "pos", F.explode(caps).alias("c")).where(
        F.col("c.value").isNotNull() & (F.col("c.value") != "NULL")
    )
    return found.groupBy("path", F.col("c.name").alias("name")).agg(F.min_by(F.col("c.value"), F.col("pos")).alias("value"))


def malformed_reports(current: DataFrame, records: DataFrame) -> DataFrame:
    """Current reports that cannot be parsed, with the reason: no sections, or a section without column names."""
    per = records.where(_section_starts()).groupBy("path").agg(
        F.count("section").alias("sections"), F.count_if(F.col("header_pos").isNull()).alias("headless")
    )
    return (
        current.select("path", "folder", "landed_at")
        .join(per, "path", "left")
        .where(F.col("sections").isNull() | (F.col("headless") > 0))
        .select(
            "path",
            F.col("folder").alias("version"),
            "landed_at",
            F.when(F.col("sections").isNull(), F.lit("no_sections")).otherwise(F.lit("section_without_columns")).alias("reason"),
        )
    )


def _protocol_dates(cells: Column) -> dict[str, Column]:
    """Tracer dates of the new layouts: a `null` cell on both sides means tau, two after it amyloid."""
    is_null = lambda c: F.upper(c) == "NULL"
    at = F.array_position(F.transform(cells, lambda c: F.contains(F.upper(c), F.lit(PROTOCOL))), True)
    value = F.element_at(F.transform(F.slice(cells, F.greatest(at, F.lit(1)), 1), lambda c: after(after(F.upper(c), PROTOCOL), " - ")), 1)
    before = F.exists(F.slice(cells, 1, F.greatest(at - 1, F.lit(0))), is_null)
    behind = F.size(F.filter(F.slice(cells, at + 1, F.size(cells)), is_null))
    return {"amyloid_raw": F.when((at > 0) & (behind > 1), value), "tau_raw": F.when((at > 0) & before & (behind > 0), value)}


def _preamble_fields(records: DataFrame) -> DataFrame:
    """Each record with the raw value of every metadata field; all are null outside preambles."""
    is_preamble = F.col("role") == "preamble"
    new = F.col("folder").isin(NEW_LAYOUT_VERSIONS)
    text = F.col("text")
    dates = {name: labelled(text, label, ": ") for name, label in SCAN_DATES.items()}
    for name, value in _protocol_dates(F.col("cells")).items():
        dates[name] = F.when(new, F.when(is_preamble, value)).otherwise(dates[name])
    return records.withColumn("text", F.when(is_preamble, joined_record(F.col("cells")))).select(
        "path", "folder", "section", "pos", "role", "header_pos", new.alias("new_layout"),
        *(_field(text, name, label).alias(name) for name, label in PREAMBLE_FIELDS.items()),
        *(value.alias(name) for name, value in dates.items()),
    )


def _tracer_date(raw: Column, new_layout: Column) -> Column:
    return F.when(new_layout, parse_compact_date(raw)).otherwise(parse_iso_date(raw))


def parse_reports(records: DataFrame) -> DataFrame:
    """One metadata row per well-formed report, in one aggregation of its records keyed by path.

    A report is well formed when it has at least one section and every
    section has a column-name record (a report without sections has no
    records at all). Subject, tracer and scan date come from the file name;
    the rest from preamble records, the earliest holding a field winning.
    """
    caps = _preamble_fields(records.where((F.col("role") == "preamble") | _section_starts()))

    def first(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("pos"))).alias(c)

    meta = caps.groupBy("path").agg(
        F.first("folder").alias("folder"),
        F.count_if(F.col("header_pos").isNull()).alias("headless"),
        *[first(c) for c in ["scan_id", "analyst", "analysis_date_raw", "amyloid_raw", "tau_raw", "mri_raw"]],
    )
    name = base_name(F.col("path"))
    new_layout = F.col("folder").isin(NEW_LAYOUT_VERSIONS)
    return meta.where(F.col("headless") == 0).select(
        "path",
        F.col("folder").alias("version"),
        subject_from_name(name).alias("subject"),
        canonical_tracer(tracer_raw_from_name(name)).alias("tracer"),
        F.when(
            F.col("scan_id").rlike(r"[xX][0-9]*$"), F.upper(F.regexp_extract(F.col("scan_id"), r"([xX][0-9]*)$", 1))
        ).alias("visit_tag"),
        "scan_id",
        "analyst",
        parse_compact_date(F.col("analysis_date_raw")).alias("analysis_date"),
        date_from_name(name).alias("image_date"),
        _tracer_date(F.col("amyloid_raw"), new_layout).alias("amyloid_date"),
        _tracer_date(F.col("tau_raw"), new_layout).alias("tau_date"),
        parse_iso_date(F.col("mri_raw")).alias("mri_date"),
    )


def audit_subject_ids(records: DataFrame) -> DataFrame:
    """Reports whose preamble MRN subject is missing or differs from the file-name subject."""
    caps = _preamble_fields(records).where("role = 'preamble'")
    mrn = caps.groupBy("path").agg(
        F.min_by(F.col("mrn_subject"), F.when(F.col("mrn_subject").isNotNull(), F.col("pos"))).alias("mrn_subject")
    )
    sectioned = records.where(_section_starts()).select("path").distinct()
    return (
        sectioned.join(mrn, "path", "left")
        .withColumn("file_subject", subject_from_name(base_name(F.col("path"))))
        .where(
            F.col("mrn_subject").isNull()
            | F.col("file_subject").isNull()
            | (F.col("mrn_subject") != F.col("file_subject"))
        )
        .select("path", "file_subject", "mrn_subject")
    )


def audit_study_dates(records: DataFrame) -> DataFrame:
    """Reports whose scan dates disagree across the file name and preamble records.

    Collects the file-name date and every amyloid, tau, MRI and acquisition
    date captured in any preamble record (invalid captures count as null) and
    lists the report when these values, null included, are not all equal.
    """
    caps = _preamble_fields(records).where("role = 'preamble'")
    new = F.col("new_layout")
    dates = F.array(
        F.when(F.col("amyloid_raw").isNotNull(), F.struct(_tracer_date(F.col("amyloid_raw"), new).alias("d"))),
        F.when(F.col("tau_raw").isNotNull(), F.struct(_tracer_date(F.col("tau_raw"), new).alias("d"))),
        F.when(F.col("mri_raw").isNotNull(), F.struct(parse_iso_date(F.col("mri_raw")).alias("d"))),
        F.when(F.col("acquisition_raw").isNotNull(), F.struct(parse_iso_date(F.col("acquisition_raw")).alias("d"))),
    )
    per_record = caps.select("path", F.explode(F.array_compact(dates)).alias("x")).select("path", F.col("x.d").alias("d"))
    name_dates = records.where(_section_starts()).select("path").distinct().select("path", date_from_name(base_name(F.col("path"))).alias("d"))
    alld = per_record.unionByName(name_dates)
    return (
        alld.groupBy("path")
        .agg(
            F.array_sort(F.collect_set("d")).alias("dates"),
            F.max(F.col("d").isNull()).alias("has_null"),
        )
        .where((F.size("dates") + F.col("has_null").cast("int")) != 1)
    )


def _contains(keyword: str):
    return lambda s: s.contains(keyword)


def study_series(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Series names (T1, T2, SWAN, PET) that each parsed report's findings were read from."""
    result = F.col("cells").getItem("RESULT")
    keep = ~F.map_contains_key(F.col("cells"), "RESULT") | (result.isNotNull() & (result != "null"))
    info = F.col("cells").getItem("STUDY INFORMATION")
    found = rows.where(keep & info.isNotNull()).select("path", "pos", info.alias("v")).groupBy("path").agg(
        F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda x: x["v"])).alias("infos")
    )
    # A report names each series many times, so the texts before the names are removed from distinct values.
    names = F.array_distinct(F.transform("infos", lambda v: F.regexp_replace(v, r"^.*?; ", "")))
    per = found.select("path", names.alias("series"))
    out = parsed.select("path").join(per, "path", "left")
    return out.select(
        "path",
        *[
            F.try_element_at(F.filter(F.col("series"), _contains(kw)), F.lit(1)).alias(name)
            for name, kw in SERIES_KEYWORDS
        ],
    )


def audit_label_columns(records: DataFrame, parsed: DataFrame) -> DataFrame:
    """Sections with a column-name record, in parsed reports, lacking exactly one row-label column."""
    sec = report_sections(records).join(parsed.select("path"), "path", "left_semi").where(F.col("columns").isNotNull())
    n = F.size(F.array_intersect(F.array_distinct(F.col("columns")), F.array(*[F.lit(x) for x in LABEL_COLUMNS])))
    return sec.select("path", "section", "kind", n.cast("int").alias("n_labels")).where(F.col("n_labels") != 1)


# Positional names of a legacy one-row header, and the one holding its date.
LEGACY_HEADER_NAMES = ["scan_id", "mrn", "analyst", "analysis_date", "extra"]
LEGACY_DATE_NAME = "analysis_date"


def positional_header_rows(
    records: DataFrame, names: list[str] | None = None, date_name: str = LEGACY_DATE_NAME
) -> DataFrame:
    """Legacy reading of each section's first preamble record as a one-row header, by cell position.

    A record of the wrong width is rejected (`width_ok` false, no values).
    Otherwise each cell is stripped through its last colon and trimmed, the
    cells are named by position, and the cell named `date_name` is parsed as
    a `yyyyMMdd` or `yyyy-MM-dd` date.
    """
    names = names or LEGACY_HEADER_NAMES
    first_pre = records.where((F.col("role") == "preamble") & _section_starts())
    width_ok = F.size("cells") == len(names)
    stripped = F.transform(F.col("cells"), lambda c: F.trim(F.regexp_replace(c, r"^.*:", "")))
    values = F.when(width_ok, stripped)
    raw_date = F.when(width_ok, F.try_element_at(stripped, F.lit(names.index(date_name) + 1)))
    dt = F.coalesce(parse_compact_date(raw_date), parse_iso_date(raw_date))
    return first_pre.select(
        "path", "section", "pos", F.size("cells").alias("n_cells"), width_ok.alias("width_ok"),
        F.when(width_ok, F.map_from_arrays(F.array(*[F.lit(n) for n in names]), values)).alias("fields"),
        dt.alias("dt"),
    )
