"""Volumes asked for are either written or listed with a reason, never both."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from voxelmill import jobs

ASKED = """
    WITH files AS (SELECT path, max(page) + 1 AS n FROM '{0}/frame_pages.parquet' GROUP BY path),
         channels AS (SELECT DISTINCT path, c FROM '{0}/frame_pages.parquet')
    SELECT request_id, t, c
    FROM (SELECT *, unnest(range(greatest(t_start, 0), least(coalesce(t_end, n // n_z), n // n_z))) AS t
          FROM '{0}/run_requests.parquet' JOIN files ON path = trim(input_path, E' \\t\\r\\n')) AS r
    JOIN channels USING (path)
    WHERE channels IS NULL OR list_contains(r.channels, c + 1)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nothing_is_lost(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    listed = [(r.request_id, r.t, r.c) for r in jobs.unwritten_volumes_report(spark, tables).filter("t is not null").collect()]
    volumes = jobs.preprocess_requests(spark, tables).filter(F.array_max("pixels") <= 32767)
    written = [(r.request_id, r.t, r.c) for r in volumes.select("request_id", "t", "c").collect()]
    asked = duckdb.sql(ASKED.replace("channels IS NULL", "r.channels IS NULL").format(tables)).fetchall()
    assert sorted(listed + written) == sorted(asked)
    assert listed
