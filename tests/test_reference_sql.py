"""Jobs compared row for row with their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from siteseries.plans import catalog, power, reference_sql, responses, site_files, trends, weather, year_consistency
from siteseries.plans import tables as table_jobs
from siteseries.streaming import power_stream

from .compare import assert_same_rows

MODULES = [power, trends, weather, responses, power_stream, catalog, table_jobs, site_files, year_consistency]


def job(name):
    if name == "testing_table":
        return table_jobs.testing_table_drop_irregular_days
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.all_sql()))
def test_job_matches_reference_sql(spark, small_dir, name):
    df = job(name)(spark, small_dir)
    assert_same_rows(df, small_dir, reference_sql.all_sql()[name])


@pytest.mark.parametrize("name", sorted(reference_sql.all_sql()))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, reference_sql.all_sql()[name])
