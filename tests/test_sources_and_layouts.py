"""Raw folders, CSV exports and tables of layouts; all files and rows are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from reportloom.operators.layouts import recognise_layouts
from reportloom.plans import queries as Q
from reportloom.sources import exports
from reportloom.sources import tables as T


def test_damaged_export_records_are_set_aside(spark, scratch_dir):
    lines = [
        "record_id,adc_sub_id,enrol_dt", '1," A ""q"", é\nb ",2020-01-31', '2,"",', "3,ADC3", "4,ADC4,2020-01-01,x", "5,ADC5,2020-02-30", "six,ADC6,", "7,ADC7,2020-1-1",
    ]
    with open(f"{scratch_dir}/registry.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    got = {r["row_key"]: r for r in Q.read_export_files(spark, {"registry": f"{scratch_dir}/registry.csv"}, f"{scratch_dir}/out").collect()}
    assert {k: r["reason"] for k, r in got.items()} == {
        "1": None, "2": None, "3": "cell_count", "4": "cell_count", "5": "bad_value", "six": "bad_value", "7": "bad_value"
    }
    assert got["1"]["values"] == {"record_id": "1", "adc_sub_id": ' A "q", é\nb ', "enrol_dt": "2020-01-31"}
    assert got["2"]["values"] == {"record_id": "2", "adc_sub_id": None, "enrol_dt": None} and got["3"]["values"] is None
    assert sorted(T.registry(spark, f"{scratch_dir}/out").collect()) == [(1, ' A "q", é\nb ', dt.date(2020, 1, 31)), (2, None, None)]
    damaged = {r["row_key"]: r["record"].strip() for r in spark.read.parquet(f"{scratch_dir}/out/damaged_records").collect()}
    assert damaged == {"3": lines[3 - 0], "4": lines[4], "5": lines[5], "six": lines[6], "7": lines[7]}


def test_renamed_export_column_is_an_error(spark, scratch_dir):
    with open(f"{scratch_dir}/registry.csv", "w", encoding="utf-8") as out:
        out.write("record_id,subject,enrol_dt\n1,ADC1,\n")
    with pytest.raises(Exception, match="adc_sub_id"):
        exports.read_export(spark, f"{scratch_dir}/registry.csv", T.REGISTRY).collect()


@pytest.mark.parametrize("common", [0, 3, 10_000])
def test_best_layout_matches_all_pairs(spark, common):
    rng = random.Random(4)
    names = [f"n{i}" for i in range(12)] + ["", None]
    weights = [30, 20, 10, *[2] * 9, 5, 5]
    pick = lambda: rng.choices(names, weights, k=rng.randint(0, 6))
    layouts = [(site, position, f"k{position}", pick()) for site in range(3, 23) for position in range(3)]
    sections = [(f"p{i}", 1, pick() + rng.choice([[], ["unknown"]])) for i in range(80)] + [("none", 1, None), ("empty", 2, [])]
    out = recognise_layouts(
        spark.createDataFrame(sections, "path string, section int, columns array<string>"),
        spark.createDataFrame(layouts, "site int, position int, kind string, columns array<string>"), common,
    )
    real = lambda columns: {c for c in columns if c}
    expected = set()
    for path, section, columns in sections:
        if columns is not None:
            less, site, position = min((-len(real(columns) & real(own)), site, position) for site, position, _, own in layouts)
            expected.add((path, section, site, f"k{position}", -less))
    assert set(map(tuple, out.collect())) == expected
    none = spark.createDataFrame([], "site int, position int, kind string, columns array<string>")
    assert recognise_layouts(out.withColumn("columns", F.array(F.lit("n1"))), none).count() == 0
