"""Jobs leave behind the tables that they promise, and return the same rows."""

import datetime as dt

from reportloom.operators import study
from reportloom.plans import queries as Q
from reportloom.sources import tables as T


def rows(table):
    return sorted(table.collect(), key=str)


def test_clean_export_rows_pass_unchanged(spark, sf0001, scratch_dir):
    broken = Q.validate_study_exports(spark, sf0001, scratch_dir)
    assert rows(spark.read.parquet(T.table_path(scratch_dir, "quarantined_rows"))) == rows(broken)
    for name, key in Q.EXPORTS.items():
        bad = {r["row_key"] for r in broken.filter(broken.source == name).collect()}
        every = T.read_table(spark, sf0001, name).collect()
        clean = [r for r in every if ":".join(str(r[c]) for c in key) not in bad]
        assert rows(T.read_table(spark, scratch_dir, name)) == sorted(clean, key=str)


def test_a_subject_id_is_all_digits_after_its_prefix(spark):
    """The ids are made up for this test."""
    ids = ["ADC1", "ADC", "ADC1\n", "adc1", None, "ADC2", "ADC2"]
    registry = spark.createDataFrame(list(enumerate(ids)), "record_id long, adc_sub_id string")
    exports = [spark.createDataFrame([], schema) for schema in (T.SCHEMAS["clinical_events"], T.SCHEMAS["imaging_visits"])]
    found = {r["record_id"]: r["reasons"] for r in study.check_exports(registry, *exports)["registry"].collect()}
    bad, shared = ["bad_subject"], ["duplicate_subject"]
    assert found == {0: [], 1: bad, 2: bad, 3: bad, 4: ["null_subject"], 5: shared, 6: shared}


def test_each_version_has_its_visit_index(spark, sf0001, scratch_dir):
    index = Q.visit_index_imaging(spark, sf0001, scratch_dir)
    for version in study.PROJECTS:
        part = spark.read.parquet(f"{T.table_path(scratch_dir, 'visit_index_imaging')}/version={version}")
        assert rows(part) == rows(index.filter(index.version == version).drop("version"))
        assert part.count()
