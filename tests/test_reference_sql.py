"""Every job against its restatement in DuckDB SQL, on tables with nulls, repeats and dirty values."""

import os

import pytest

from compraflow import jobs
from tests.compare import difference, duckdb_rows


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, odd_dir, name):
    job = getattr(jobs, name)
    result = job(spark, odd_dir)
    spark_rows = result.collect()
    columns, duck = duckdb_rows(jobs.REFERENCE_SQL[name], odd_dir)
    assert result.columns == columns
    only_spark, only_duck, n_spark, n_duck = difference(spark_rows, duck)
    assert (n_spark, n_duck) == (0, 0), f"spark-only {only_spark} duckdb-only {only_duck}"
