"""Every job that has reference SQL returns what DuckDB returns for that SQL."""

import pytest

from lakecheck.compare import frames_match
from lakecheck.jobs import JOBS
from lakecheck.plans.oracles import oracle_queries
from tests.sqlcheck import run_sql

CASES = sorted(oracle_queries().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, sql):
    tables = str(data_dir / folder)
    actual = JOBS[name](spark, tables).toPandas()
    expected = run_sql(tables, sql)
    ok, why = frames_match(actual, expected)
    assert ok, f"{name} on {folder}: {why}"
