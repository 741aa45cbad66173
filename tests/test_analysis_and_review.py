"""Analysis tables, upload review and caller-described layouts, on rows made up for the tests."""

from datetime import date

import pytest

from reportloom.operators import parse, review, study
from reportloom.plans import queries
from reportloom.plans.flow import ReportFlow


def test_nearest_date_prefers_the_earlier_of_two_as_near(spark):
    day = lambda n: date(2024, 1, n)
    probes = spark.createDataFrame([("a", day(10)), ("a", day(20)), ("b", day(5)), ("a", day(3))], "subject string, d date")
    dates = spark.createDataFrame([("a", day(8)), ("a", day(12)), ("a", day(12)), ("a", day(20))], "subject string, d date")
    got = {(r.subject, r.d.day): r.nearest.day for r in study.nearest_dates(probes, dates, ["subject"]).collect()}
    assert got == {("a", 10): 8, ("a", 20): 20, ("a", 3): 8}


def test_upload_changes(spark):
    schema = "version string, subject string, visit_tag string, field string, value string, record_id long, redcap_event_name string, redcap_repeat_instance int"
    row = lambda field, value, record=1: ("UDS3", "s", "X1", field, value, record, "visit", 1)
    old = spark.createDataFrame([row("same", "1"), row("changed", "1"), row("moved", "1"), row("removed", "1")], schema)
    new = spark.createDataFrame([row("same", "1"), row("changed", None), row("moved", "0", 2), row("added", "1")], schema)
    got = {r.field: r.change for r in review.upload_changes(old, new).collect()}
    assert got == {f: f for f in ("changed", "moved", "removed", "added")}


def test_layout_and_fields_come_from_the_caller(spark):
    body = 'Code: ab,x\nSeen: 2024-02-30\n\nITEM,V\n1,2\n"Code: no",\n====\nother code: z,CODE: Q \n'
    files = spark.createDataFrame([("p", "new", None, body)], "path string, folder string, landed_at timestamp, body string")
    out = parse.parse_layout(parse.report_grid(files), {"items": ["ITEM"]}, {"code": ["Code: "], "seen": ["Seen: "]}, ("seen",))
    got = [tuple(r) for r in out.select("section", "kind", "body_records", "code", "seen").orderBy("section").collect()]
    assert got == [(1, "items", 2, "ab", None), (2, None, 0, "Q ", None)]


def test_origins_of_uploaded_answers_need_no_imaging_records(monkeypatch):
    used = ("d1_upload_long", "d1_matches", "d1_facts", "form_fields", "absent_fields")
    for name in used:
        monkeypatch.setattr(ReportFlow, name, name)
    monkeypatch.setattr(queries.review, "upload_origins", lambda *tables: tables)
    assert queries.d1_upload_origins(None, "") == used
