"""Report parsing on small invented reports, covering the layout irregularities seen in practice.

All report texts here are made up for the tests.
"""

import datetime as dt
import random

import pyarrow as pa
from pyspark.sql import functions as F

from reportloom.functions.sections import plain_records, text_records
from reportloom.functions.text import record_cells, split_records
from reportloom.operators import facts, parse
from reportloom.plans.flow import ReportFlow
from reportloom.sources.tables import REPORT_FILES


def _current(spark, reports):
    rows = [(p, p.split("/")[0], dt.datetime(2030, 1, 1), body) for p, body in reports]
    return spark.createDataFrame(rows, REPORT_FILES)


def _grid(spark, body, path="UDS3/ADC901_20300110_PIB_summary.csv"):
    g = parse.report_grid(_current(spark, [(path, body)]))
    return [(r["pos"], r["cells"]) for r in g.orderBy("pos").collect()]


def test_csv_records_quotes_newlines_and_commas(spark):
    body = '"a,b","line\none",plain\r\n"say ""hi""",,x\n"tab\there","NA",NA\n'
    g = _grid(spark, body)
    assert g == [
        (0, ["a,b", "lineone", "plain"]),
        (1, ['say "hi"', "", "x"]),
        (2, ["tabhere", None, None]),
    ]


def test_empty_body_and_unclosed_quote(spark):
    assert _grid(spark, "") == []
    g = _grid(spark, 'a,"open\nstill open')
    assert g == [(0, ["a", "openstill open"])]


def test_records_keep_their_own_width(spark):
    g = _grid(spark, "a,b,c\nd\n,e,\n")
    assert g == [(0, ["a", "b", "c"]), (1, ["d"]), (2, ["", "e", ""])]


OLD_LAYOUT = (
    '"Subject ID: STUDYPIB901x1","Subject ID#/MRN: ADC901","Analysis performed by: Tester","Date analysis performed: 20300112",""\n'
    '"Date of amyloid PET study: 2030-01-10","null","null","Date of MRI study: 2030-01-09",""\n'
    '"IMAGING RESULT/PARAMETER","RESULT\n","NACC ITEM ID\n","CONFIDENCE","STUDY INFORMATION"\n'
    '"Abnormally elevated amyloid on PET?","Yes","6a","Highly confident","2030-01-10; PET static"\n'
    '"Amyloid SUVR = ratio","Mean cortical SUVR for amyloid: 1.42","","Tauopathy summary score","null"\n'
    '"Hippocampal atrophy?","No","6d","","2030-01-09; T1 3D volumetric"\n'
    '"=====","=====","=====","=====","====="\n'
    '"=====","=====","=====","",""\n'
    '"Subject ID: STUDYPIB901x1","Series name for volumes: T1 3D","Date of acquisition: 2030-01-09","",""\n'
    '"REGION","Volume (mL)","Region volume as percent of entire brain","",""\n'
    '"Entire brain","1000.5","NA","",""\n'
    '"Left caudate","3.5","0.35","",""\n'
)


def _flow(spark, reports):
    cur = _current(spark, reports)
    records = parse.section_records(parse.report_grid(cur))
    return cur, records


def test_sections_adjacent_delimiters_kinds_and_roles(spark):
    cur, records = _flow(spark, [("UDS3/ADC901_20300110_PIB_summary.csv", OLD_LAYOUT)])
    secs = {r["section"]: r for r in parse.report_sections(records).collect()}
    assert sorted(secs) == [1, 2]
    assert secs[1]["kind"] == "PET" and secs[1]["preamble_records"] == 2 and secs[1]["body_records"] == 3
    assert secs[1]["columns"] == ["IMAGING RESULT/PARAMETER", "RESULT", "NACC ITEM ID", "CONFIDENCE", "STUDY INFORMATION"]
    assert secs[2]["kind"] == "Volumes" and secs[2]["first_pos"] == 8


def test_rows_drop_footers_and_blank_columns(spark):
    cur, records = _flow(spark, [("UDS3/ADC901_20300110_PIB_summary.csv", OLD_LAYOUT)])
    rows = {r["pos"]: r["cells"] for r in parse.report_rows(records).collect()}
    assert 4 not in rows  # the footer record
    assert rows[5]["CONFIDENCE"] == ""
    vol = rows[10]
    assert set(vol) == {"REGION", "Volume (mL)", "Region volume as percent of entire brain"}
    assert vol["Region volume as percent of entire brain"] is None


def test_metadata_footers_and_series(spark):
    cur, records = _flow(spark, [("UDS3/ADC901_20300110_PIB_summary.csv", OLD_LAYOUT)])
    p = parse.parse_reports(records).collect()[0]
    assert (p["subject"], p["tracer"], p["visit_tag"], p["scan_id"], p["analyst"]) == (
        "ADC901", "PIB", "X1", "STUDYPIB901X1", "TESTER")
    assert p["analysis_date"] == dt.date(2030, 1, 12)
    assert p["amyloid_date"] == dt.date(2030, 1, 10) and p["tau_date"] is None
    assert p["mri_date"] == dt.date(2030, 1, 9)
    f = {r["name"]: r["value"] for r in parse.report_footer_fields(records).collect()}
    assert f == {"amyl_suvr": "1.42"}
    s = parse.study_series(parse.report_rows(records), parse.parse_reports(records)).collect()[0]
    assert s["pet_info"] == "PET static" and s["t1_info"] == "T1 3D volumetric" and s["swan_info"] is None


NEW_LAYOUT_TAU = (
    '"Subject ID: STUDYAV902x2","Subject ID#/MRN: ADC902","Analysis performed by: Tester","Date analysis performed: 20300305",""\n'
    '"null","Brain PET BRAIN MAC TAU_REG - 20300301","null","STUDYAV902x2 - 20300301",""\n'
    '"IMAGING RESULT/PARAMETER","RESULT","NACC ITEM ID","CONFIDENCE","STUDY INFORMATION"\n'
    '"Tau-PET evidence for AD?","No","6a2","null","2030-03-01; PET dyn"\n'
    '"Other disease?","null","64b","","2030-03-01; Ax T2"\n'
    '"Other disease (specify)","Yes","64b","","2030-03-01; Ax T2"\n'
)

NEW_LAYOUT_AMYLOID_PREAMBLE = (
    '"Subject ID: STUDYPIB903x1","Analysis performed by: Tester","Date analysis performed: 20300305","",""\n'
    '"Brain PET BRAIN MAC AMY_REG - 20300302","null","null","STUDYPIB903x1 - 20300302",""\n'
    '"IMAGING RESULT/PARAMETER","RESULT","NACC ITEM ID","CONFIDENCE","STUDY INFORMATION"\n'
    '"Abnormally elevated amyloid on PET?","Yes","6a1","null","2030-03-02; PET"\n'
)


def test_new_layout_tracer_dates(spark):
    cur, records = _flow(spark, [
        ("UDS4/ADC902_20300301_AV1451_summary.csv", NEW_LAYOUT_TAU),
        ("UDS4/ADC903_20300302_PIB_summary.csv", NEW_LAYOUT_AMYLOID_PREAMBLE),
    ])
    p = {r["path"]: r for r in parse.parse_reports(records).collect()}
    tau = p["UDS4/ADC902_20300301_AV1451_summary.csv"]
    amy = p["UDS4/ADC903_20300302_PIB_summary.csv"]
    assert tau["tau_date"] == dt.date(2030, 3, 1) and tau["amyloid_date"] is None
    assert amy["amyloid_date"] == dt.date(2030, 3, 2) and amy["tau_date"] is None


def test_malformed_reports_are_set_aside(spark):
    no_header = '"Subject ID: X","b"\n"c","d"\n'
    cur, records = _flow(spark, [
        ("UDS3/ADC1_20300101_PIB_summary.csv", no_header),
        ("UDS3/ADC2_20300101_PIB_summary.csv", ""),
        ("UDS3/ADC901_20300110_PIB_summary.csv", OLD_LAYOUT),
    ])
    bad = {r["path"]: r["reason"] for r in parse.malformed_reports(cur, records).collect()}
    assert bad == {"UDS3/ADC1_20300101_PIB_summary.csv": "section_without_columns",
                   "UDS3/ADC2_20300101_PIB_summary.csv": "no_sections"}
    assert [r["path"] for r in parse.parse_reports(records).collect()] == ["UDS3/ADC901_20300110_PIB_summary.csv"]


def test_repeated_item_joins_distinct_answers(spark):
    from reportloom.operators import facts
    cur, records = _flow(spark, [("UDS4/ADC902_20300301_AV1451_summary.csv", NEW_LAYOUT_TAU)])
    parsed = parse.parse_reports(records)
    f = {r["item"]: r["value"] for r in facts.d1_facts(parse.report_rows(records), parsed).collect()}
    assert f == {"6a2": "0", "64b": "null<br>Yes"}


def test_parsing_does_not_depend_on_partitioning(spark):
    reports = [(f"UDS3/ADC9{i:02d}_20300110_PIB_summary.csv", OLD_LAYOUT) for i in range(12)]
    cur = _current(spark, reports)
    one = parse.parse_reports(parse.section_records(parse.report_grid(cur.coalesce(1))))
    many = parse.parse_reports(parse.section_records(parse.report_grid(cur.repartition(7))))
    assert sorted(one.collect()) == sorted(many.collect())
    assert one.count() == 12


def test_records_are_not_sorted_or_shuffled_to_find_sections_and_rows(spark):
    cur, records = _flow(spark, [("UDS3/ADC901_20300110_PIB_summary.csv", OLD_LAYOUT)])
    for table in (parse.report_sections(records), parse.report_rows(records)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert not any(step in plan for step in ("Window", "Sort", "Exchange")), plan


def test_columns_with_repeated_empty_and_blank_names(spark):
    body = "x\nREGION,A,A,,B,C\nr1,,2,3,,NA\nr2,,4\n==\nREGION,A\n"
    cur, records = _flow(spark, [("UDS3/ADC901_20300110_PIB_summary.csv", body)])
    rows = {r["pos"]: r["cells"] for r in parse.report_rows(records).collect()}
    assert rows == {2: {"REGION": "r1", "A": "2", "B": "", "C": None}, 3: {"REGION": "r2", "A": "4", "B": None, "C": None}}
    secs = {r["section"]: (r["first_pos"], r["preamble_records"], r["body_records"]) for r in parse.report_sections(records).collect()}
    assert secs == {1: (0, 1, 2), 2: (5, 0, 0)}


def test_odd_texts_are_split_as_by_column_expressions(spark):
    # Texts made up for the test, with quotes and line breaks in all places.
    rng = random.Random(3)
    parts = ['"', '"', '""', ",", "\n", "\r\n", "\r", "\t", "NA", "a", "==", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    split = spark.createDataFrame([(t,) for t in texts], "body string").select("body", F.transform(split_records(F.col("body")), record_cells).alias("records"))
    assert all(text_records(r["body"]) == r["records"] for r in split.collect())


def test_texts_cut_together_are_split_as_one_by_one():
    # Texts made up for the test, with quotes and line breaks in all places.
    rng = random.Random(5)
    parts = ['"a,b"', '"', '""', ",", ",", "\n", "\r\n", "\r", "\t", "NA", "é", "=="]
    texts = ["", *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)), '"a","b ""c""\n"\n']
    odd, found = plain_records(pa.array(texts))
    cells = found.cells.to_pylist()
    records = [cells[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    for text, alone, a, b in zip(texts, odd, found.texts[:-1], found.texts[1:]):
        assert alone or records[a:b] == text_records(text), text
    assert 500 < odd.sum() < 4000 and not odd[0] and not odd[-1]


def test_rows_are_not_stored_again(spark, sf0001):
    flow = ReportFlow(spark, sf0001)
    assert flow.rows.count() > 0
    assert len(flow._written) == 1


def test_sections_split_each_text_once(spark):
    cur = _current(spark, [("UDS3/a.csv", "REGION,x\n1,2")])
    plan = parse.report_sections(parse.section_records(parse.report_grid(cur)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("regexp_extract_all") == 1


def test_outlines_are_stored_once_per_section(spark):
    cur = _current(spark, [("UDS3/a.csv", "==\nREGION,x\na,1\nb,2\n==\n==\nREGION,y\nc,3\n"), ("UDS3/b.csv", "")])
    runs = parse.record_runs(cur)
    assert sorted((r["start"], r["section"], len(r["records"])) for r in runs.collect() if r["section"]) == [(1, 1, 3), (6, 2, 2)]
    assert runs.where("section IS NULL AND columns IS NOT NULL").count() == 0
    records = parse.run_records(runs).orderBy("pos").select("pos", "section", "cells").collect()
    assert [r["pos"] for r in records] == list(range(8))
    assert [r["section"] for r in records] == [None, 1, 1, 1, None, None, 2, 2]
    assert records[7]["cells"] == ["c", "3"]


def test_repeated_row_labels_are_merged_in_record_order(spark):
    body = "REGION,Volume (mL)\nPons,9\nPons,NA\nPons,10\nPons,9\nCortex,1\n"
    cur, records = _flow(spark, [("UDS3/ADC901_20300110_PIB_summary.csv", body)])
    rows, parsed = parse.report_rows(records), parse.parse_reports(records)
    found = facts.imaging_facts(rows, parsed, parse.report_footer_fields(records), parse.study_series(rows, parsed))
    volumes = {r["entry_key"]: r["value"] for r in found.collect() if r["entry_key"].endswith("(mL)")}
    assert volumes == {"Pons_PIB_Volume (mL)": "9<br>10", "Cortex_PIB_Volume (mL)": "1"}
