"""Reconciliation of one D1 field under each conflict policy, and the imaging merge rules.

Facts, paths and dates are made up for the tests.
"""

import datetime as dt

import pytest

from reportloom.operators import reconcile

FACT_SCHEMA = "path string, version string, subject string, visit_tag string, tracer string, item string, value string"
PARSED_SCHEMA = "path string, amyloid_date date, tau_date date"
FORM_SCHEMA = "version string, position int, item string, field string, default_value string"

D1 = dt.date(2030, 1, 10)
D2 = dt.date(2030, 3, 1)


def _reports(spec):
    """spec: list of (tracer, date, value or None for absent)."""
    facts, parsed = [], []
    for i, (tracer, date, value) in enumerate(spec):
        path = f"UDS3/ADC901_{date:%Y%m%d}_{tracer}_r{i}_summary.csv"
        parsed.append((path, date if tracer == "PIB" else None, date if tracer == "AV1451" else None))
        if value is not None:
            facts.append((path, "UDS3", "ADC901", "X1", tracer, "6a", value))
        # Another item present in every report, so the group has facts.
        facts.append((path, "UDS3", "ADC901", "X1", tracer, "6c", "0"))
    # Another visit answers 6a, so the field is present in the version.
    facts.append(("UDS3/ADC777_20300101_PIB_summary.csv", "UDS3", "ADC777", "X1", "PIB", "6a", "1"))
    parsed.append(("UDS3/ADC777_20300101_PIB_summary.csv", dt.date(2030, 1, 1), None))
    return facts, parsed


def _run(spark, spec, policy):
    facts, parsed = _reports(spec)
    form = spark.createDataFrame([("UDS3", 1, "6a", "amylpet", "8"), ("UDS3", 3, "6c", "fdgad", "8")], FORM_SCHEMA)
    out = reconcile.reconcile_d1(
        spark.createDataFrame(facts, FACT_SCHEMA), spark.createDataFrame(parsed, PARSED_SCHEMA), form, policy=policy
    ).where("subject = 'ADC901'")
    rows = out.collect()
    if not rows:
        return "dropped"
    vals = {r["field"]: r["value"] for r in rows}
    return vals.get("amylpet", "blank")


CASES = [
    # (reports, reject, latest, max)
    ([("PIB", D1, "null")], "8", "8", "8"),
    ([("PIB", D1, None)], "blank", "blank", "blank"),
    ([("PIB", D1, None), ("AV1451", D2, None)], "8", "8", "8"),
    ([("PIB", D1, "null"), ("AV1451", D2, "null")], "8", "8", "8"),
    ([("PIB", D1, "8"), ("AV1451", D2, "null")], "8", "8", "8"),
    ([("PIB", D1, "1"), ("AV1451", D2, "null")], "1", "1", "1"),
    ([("PIB", D1, "0"), ("AV1451", D2, "8")], "0", "0", "0"),
    ([("PIB", D1, "1"), ("AV1451", D2, "0")], "dropped", "0", "1"),
    ([("PIB", D1, "Indeterminate"), ("AV1451", D2, "0")], "dropped", "0", "Indeterminate"),
    ([("PIB", D1, "1"), ("PIB", D1, "0"), ("AV1451", D2, "null")], "dropped", "8", "1"),
    ([("PIB", D1, "1"), ("PIB", D2, "1")], "dropped", "dropped", "dropped"),
]


@pytest.mark.parametrize("spec,reject,latest,greatest", CASES)
def test_one_field_under_each_policy(spark, spec, reject, latest, greatest):
    assert _run(spark, spec, "reject") == reject
    assert _run(spark, spec, "latest") == latest
    assert _run(spark, spec, "max") == greatest


def test_same_day_tie_takes_smallest_path(spark):
    # Both scans on one day: the AV1451 path sorts first and wins under the latest policy.
    facts = [
        ("UDS3/ADC901_20300110_AV1451_summary.csv", "UDS3", "ADC901", "X1", "AV1451", "6a", "0"),
        ("UDS3/ADC901_20300110_PIB_summary.csv", "UDS3", "ADC901", "X1", "PIB", "6a", "1"),
    ]
    parsed = [("UDS3/ADC901_20300110_AV1451_summary.csv", None, D1), ("UDS3/ADC901_20300110_PIB_summary.csv", D1, None)]
    form = spark.createDataFrame([("UDS3", 1, "6a", "amylpet", "8")], FORM_SCHEMA)
    out = reconcile.reconcile_d1(
        spark.createDataFrame(facts, FACT_SCHEMA), spark.createDataFrame(parsed, PARSED_SCHEMA), form, policy="latest"
    ).collect()
    assert [(r["field"], r["value"], r["tracer"]) for r in out] == [("amylpet", "0", "All")]


def test_attribute_conflict_drops_group(spark):
    facts = [
        ("UDS3/a.csv", "UDS3", "ADC901", "X1", "PIB", "zz", "1"),
        ("UDS3/b.csv", "UDS3", "ADC901", "X1", "AV1451", "zz", "2"),
        ("UDS3/a.csv", "UDS3", "ADC901", "X1", "PIB", "6a", "1"),
    ]
    parsed = [("UDS3/a.csv", D1, None), ("UDS3/b.csv", None, D2)]
    form = spark.createDataFrame([("UDS3", 1, "6a", "amylpet", "8")], FORM_SCHEMA)
    out = reconcile.reconcile_d1(
        spark.createDataFrame(facts, FACT_SCHEMA), spark.createDataFrame(parsed, PARSED_SCHEMA), form
    )
    assert out.count() == 0


@pytest.mark.parametrize(
    ("first", "second", "kept"),
    [("null", "free text", "free text"), ("", "free text", "free text"), ("null", "", None), ("null", None, None)],
)
def test_attributes_ignore_missing_answers(spark, first, second, kept):
    """An item outside the dictionary takes the one answer that says something, and never becomes a code."""
    facts = [("UDS3/a.csv", "UDS3", "ADC901", "X1", "PIB", "zz", first), ("UDS3/b.csv", "UDS3", "ADC901", "X1", "AV1451", "6a", "1")]
    if second is not None:
        facts.append(("UDS3/b.csv", "UDS3", "ADC901", "X1", "AV1451", "zz", second))
    parsed = spark.createDataFrame([("UDS3/a.csv", D1, None), ("UDS3/b.csv", None, D2)], PARSED_SCHEMA)
    form = spark.createDataFrame([("UDS3", 1, "6a", "amylpet", "8")], FORM_SCHEMA)
    facts = spark.createDataFrame(facts, FACT_SCHEMA)
    for policy in ("latest", "max", "reject"):
        rows = {r["field"]: r["value"] for r in reconcile.reconcile_d1(facts, parsed, form, policy=policy).collect()}
        assert rows == {"amylpet": "1"} | ({"zz": kept} if kept else {})
    assert reconcile.d1_conflicts(facts, parsed, form).count() == 0


def test_attribute_of_a_single_report_keeps_its_text(spark):
    facts = [("UDS3/a.csv", "UDS3", "ADC901", "X1", "PIB", item, "null") for item in ("zz", "6a")]
    parsed = spark.createDataFrame([("UDS3/a.csv", D1, None)], PARSED_SCHEMA)
    form = spark.createDataFrame([("UDS3", 1, "6a", "amylpet", "8")], FORM_SCHEMA)
    out = reconcile.reconcile_d1(spark.createDataFrame(facts, FACT_SCHEMA), parsed, form).collect()
    assert {r["field"]: r["value"] for r in out} == {"zz": "null", "amylpet": "8"}


IMG_FACTS = "path string, subject string, visit_tag string, tracer string, entry_key string, value string"
IMG_PARSED = "path string, version string"
MEASURES = "entry_key string, position int, field string, withheld boolean, integer_valued boolean"


def test_imaging_merge_rules(spark):
    facts = [
        ("UDS3/a.csv", "ADC901", "X1", "PIB", "mim_neuro_id_abeta", "STUDYPIB901X1"),
        ("UDS3/b.csv", "ADC901", "X1", "AV1451", "mim_neuro_id_tau", "STUDYAV901X1"),
        ("UDS3/a.csv", "ADC901", "X1", "PIB", "series", "T1 a<br>T2 b"),
        ("UDS3/b.csv", "ADC901", "X1", "AV1451", "series", "T2 b<br>PET c"),
        ("UDS3/a.csv", "ADC901", "X1", "PIB", "score", "2.0"),
        ("UDS3/b.csv", "ADC901", "X1", "AV1451", "score", "2"),
        ("UDS3/a.csv", "ADC901", "X1", "PIB", "hidden", "x"),
        ("UDS3/b.csv", "ADC901", "X1", "AV1451", "hidden", "y"),
    ]
    parsed = [("UDS3/a.csv", "UDS3"), ("UDS3/b.csv", "UDS3")]
    measures = [
        ("mim_neuro_id_abeta", 1, "abeta_id", False, False), ("mim_neuro_id_tau", 2, "tau_id", False, False),
        ("series", 3, "series", False, False), ("score", 4, "score", False, True), ("hidden", 5, "hidden", True, False),
    ]
    out = reconcile.reconcile_imaging(
        spark.createDataFrame(facts, IMG_FACTS), spark.createDataFrame(parsed, IMG_PARSED),
        spark.createDataFrame(measures, MEASURES),
    )
    got = {r["field"]: (r["value"], r["tracer"]) for r in out.collect()}
    assert got == {
        "abeta_id": ("STUDYPIB901X1", "All"),
        "tau_id": ("STUDYAV901X1", "All"),
        "series": ("PET c<br>T1 a<br>T2 b", "All"),
        "score": ("2", "All"),
    }


def test_imaging_conflict_rejects_visit(spark):
    facts = [
        ("UDS3/a.csv", "ADC901", "X1", "PIB", "vol", "1.0"),
        ("UDS3/b.csv", "ADC901", "X1", "AV1451", "vol", "2.0"),
    ]
    parsed = [("UDS3/a.csv", "UDS3"), ("UDS3/b.csv", "UDS3")]
    measures = [("vol", 1, "vol", False, False)]
    args = (spark.createDataFrame(facts, IMG_FACTS), spark.createDataFrame(parsed, IMG_PARSED),
            spark.createDataFrame(measures, MEASURES))
    assert reconcile.reconcile_imaging(*args).count() == 0
    c = reconcile.imaging_conflicts(*args).collect()
    assert [(r["field"], r["values"], r["action"]) for r in c] == [("vol", ["1.0", "2.0"], "rejected")]
