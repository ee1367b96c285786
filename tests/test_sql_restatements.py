"""Every job with an SQL restatement returns the same rows as DuckDB does,
on a small scale folder and on the folder of odd rows (NULLs, repeated rows
and repeated keys)."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duckdb_over
from salegrain.plans import queries
from salegrain.plans.reference_sql import statements

JOBS = sorted(statements())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_statement(spark, folder, con, job):
    if job == "control_figures":
        queries.build_star(spark, folder)
    assert_same_rows(getattr(queries, job)(spark, folder), con, statements()[job])


MEDIAN_JOBS = ["median_by_year_type", "measures_by_commune_year", "gap_to_department_by_year",
               "top_communes", "commune_yoy_change", "prior_year_by_month", "gap_to_own_department",
               "commune_extremes", "index_by_type"]


@pytest.mark.parametrize("job", MEDIAN_JOBS)
def test_medians_of_larger_groups_match_statement(spark, data_dir, job):
    folder = os.path.join(data_dir, "sf0.01")
    assert_same_rows(getattr(queries, job)(spark, folder), duckdb_over(folder), statements()[job])
