"""Each job with a reference SQL statement returns exactly the rows that statement states."""

import pytest

from reportloom.plans import queries as Q
from reportloom.plans.reference_sql import ORACLE_SQL

from .compare import diff, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(Q, name)(spark, sf001)
    got = spark_rows(df)
    want = duckdb_rows(sf001, ORACLE_SQL[name], df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["visit_index_nacc", "visit_index_imaging", "nearest_visit_gap", "clinical_events_filled"])
def test_nearest_visit_index_on_smallest_data(spark, sf0001, name):
    df = getattr(Q, name)(spark, sf0001)
    got = spark_rows(df)
    want = duckdb_rows(sf0001, ORACLE_SQL[name], df.columns)
    assert got == want, diff(got, want)
