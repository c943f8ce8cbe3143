"""Streams over stored tables: a table may be one Parquet file or a folder of several.

The frames and requests are made up for the test.
"""

import datetime as dt

import pytest

from voxelmill import jobs
from voxelmill.plans.requests import preprocess_requests
from voxelmill.sources.tables import Tables
from voxelmill.streaming import frames as streams

from helpers import rows_of
from test_streaming import T0, frame_rows, requests, write_chunks


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    rows = frame_rows()
    (root / "frame_pages.parquet").mkdir()
    write_chunks(str(root / "frame_pages.parquet"), rows, [("part-0.parquet", range(500)), ("part-1.parquet", range(400, len(rows)))])
    requests(spark).write.parquet(f"{root}/run_requests.parquet")
    return str(root)


def test_mean_frame_of_a_folder(spark, tables):
    expected = jobs.mean_frame(spark, tables).select("path", "c", "n_planes", "means")
    assert rows_of(jobs.stream_mean_frame(spark, tables).collect()) == rows_of(expected.collect())


def test_completed_volumes_of_a_folder(spark, tables):
    t = Tables(spark, tables)
    expected = streams.finish_completeness(streams.completeness_state(t.frame_pages), t.run_requests)
    found = rows_of(jobs.stream_volume_completeness(spark, tables).collect())
    assert found and found == rows_of(expected.collect())


def test_corrected_volumes_of_a_folder(spark, tables):
    t = Tables(spark, tables)
    found = rows_of(jobs.stream_preprocess_arrivals(spark, tables).collect())
    assert found and found == rows_of(preprocess_requests(t.frame_pages, t.run_requests).collect())


def test_measured_latency_of_a_folder(spark, tables):
    t = Tables(spark, tables)
    expected = preprocess_requests(t.frame_pages, t.run_requests).select("request_id", "t", "c")
    found = jobs.stream_measure_latency(spark, tables).collect()
    assert sorted((r.request_id, r.t, r.c) for r in found) == sorted(map(tuple, expected.collect()))
    assert all(r.latency_us >= 0 for r in found)


def test_logged_latency_of_folders(spark, tables):
    arrivals = [("/d/s/2025-01-01-02.nd2", page, T0 + dt.timedelta(seconds=page)) for page in range(20)]
    spark.createDataFrame(arrivals, streams.LOG_SCHEMAS["page_arrivals"]).repartition(2).write.parquet(f"{tables}/page_arrivals.parquet")
    emissions = [(2, t, 1, T0 + dt.timedelta(seconds=60)) for t in (2, 3)]
    spark.createDataFrame(emissions, streams.LOG_SCHEMAS["volume_emissions"]).repartition(2).write.parquet(f"{tables}/volume_emissions.parquet")
    found = jobs.stream_preprocess_arrivals_latency(spark, tables).select("request_id", "t", "c", "latency_us").collect()
    assert sorted(map(tuple, found)) == [(2, 2, 1, 46_000_000), (2, 3, 1, 41_000_000)]
