"""Work lists, read courses and forms made from settings, on rows made up for the tests."""

from datetime import date

from reportloom.operators import match
from reportloom.operators.forms import Form, form_records

MATCHES = "profile string, subject string, visit_tag string, record_id long, redcap_repeat_instance int"
VISITS = "record_id long, redcap_repeat_instance int, adc_sub_id string, abeta_visit_dt date, tau_visit_dt date"


def day(n):
    return None if n is None else date(2024, 1, n)


def visits_of(spark, *rows):
    return spark.createDataFrame([(*r[:3], day(r[3]), day(r[4])) for r in rows], VISITS)


def test_form_takes_each_column_from_the_latest_report_that_has_it(spark):
    form = Form("ITEM", {"Bleed?": "bleed", "Other?": "other"}, {"R": "", "W": "_where"}, ("", "null"), {"R": {"Yes": "present"}}, "-")
    row = lambda path, pos, item, result, where: (path, pos, {"ITEM": item, "R": result, "W": where})
    rows = [
        row("old", 1, "Bleed?", "Yes", "left"), row("new", 1, "Bleed?", "No", "null"), row("new", 2, "Bleed?", "Yes", ""), row("undated", 1, "Bleed?", "Yes", "top"),
        row("undated", 2, "Other?", None, "Yes"), row("lone", 1, "Bleed?", "null", None), row("lone", 2, "Else?", "Yes", "x"),
    ]
    reports = [("old", "s", "X1", day(1)), ("new", "s", "X1", day(2)), ("undated", "s", "X1", None), ("lone", "s", "X2", day(1))]
    out = form_records(
        spark.createDataFrame(rows, "path string, pos int, cells map<string,string>"),
        spark.createDataFrame(reports, "path string, subject string, visit_tag string, image_date date"), form,
    )
    assert out.columns == ["subject", "visit_tag", "bleed", "bleed_where", "other", "other_where"]
    assert [tuple(r) for r in out.collect()] == [("s", "X1", "No", "left", "-", "Yes")]


def test_matching_counts_busy_days_without_pairing_records_and_visits(spark):
    n, day = 300, "date'2030-01-05'"
    groups = spark.range(n).selectExpr(
        "'D1' AS profile", "'UDS3' AS version", "'ADC1' AS subject", "concat('X', id) AS visit_tag", "'PIB' AS tracer",
        f"{day} AS amyloid_date", "cast(null AS date) AS tau_date",
    )
    index = spark.range(n).selectExpr(
        "'UDS3' AS group_version", "'ADC1' AS adc_sub_id", f"{day} AS abeta_visit_dt", f"{day} AS tau_visit_dt",
        "cast(id AS int) AS nacc_instance", "1 AS image_instance", "id AS nacc_export_seq", "id AS key_record_id",
        "'visit' AS key_event", "cast(id AS int) AS key_instance", "7L AS image_record_id", f"{day} AS visit_dt",
    )
    joined = match._joined(groups, lambda keys: match._by_dates(index, keys))
    assert joined.count() == n
    found = match.visit_matches(groups, index).select("n_matches", "record_id", "redcap_repeat_instance").distinct().collect()
    assert [tuple(r) for r in found] == [(n, n - 1, n - 1)]
