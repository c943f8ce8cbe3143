"""Every job that has check SQL returns exactly the SQL's rows and columns."""

import os

import pytest

from voxelmill import jobs
from voxelmill.sql import check_sql

from helpers import duckdb_result, rows_of

CHECKS = check_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    cols, expected = duckdb_result(tables, CHECKS[name])
    df = getattr(jobs, name)(spark, tables)
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(expected)
