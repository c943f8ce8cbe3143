"""Plan shape: filters reach the scan, control tables are broadcast, raw planes are not shuffled for joins."""

from voxelmill import jobs
from voxelmill.operators import frames as fr
from voxelmill.plans.requests import preprocess_requests
from voxelmill.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_pages_are_filtered_in_the_scan(spark, sf0001):
    text = plan_text(jobs.read_frames(spark, sf0001))
    scan = [line for line in text.split("\n") if "FileScan parquet" in line and "frame_pages" in line]
    assert scan and all("page" in line.split("PushedFilters")[1].split("]")[0] for line in scan)


def test_head_pages_filter_is_pushed(spark, sf0001):
    text = plan_text(jobs.head_pages(spark, sf0001))
    assert "LessThan(page,400)" in text


def test_correction_joins_are_broadcast(spark, sf0001):
    t = Tables(spark, sf0001)
    text = plan_text(preprocess_requests(t.frame_pages, t.run_requests))
    assert "SortMergeJoin" not in text
    assert "BroadcastHashJoin" in text


def test_key_only_reports_prune_pixels(spark, sf0001):
    t = Tables(spark, sf0001)
    text = plan_text(fr.repeat_counts(t.frame_pages))
    assert "pixels" not in text


def test_broadcast_bound_counts_bytes(spark):
    from pyspark.sql import types as T

    from voxelmill.operators.joins import BROADCAST_BYTE_LIMIT, broadcast_row_limit, estimated_row_bytes

    narrow = spark.createDataFrame([(1, 2)], "a int, b int")
    wide = spark.createDataFrame([tuple(["x"] * 200)], ", ".join(f"s{i} string" for i in range(200)))
    assert broadcast_row_limit(narrow) == 1_000_000
    assert broadcast_row_limit(wide) == BROADCAST_BYTE_LIMIT // estimated_row_bytes(wide.schema) < 20_000
    assert estimated_row_bytes(T.StructType([T.StructField("a", T.IntegerType())])) == 16


def test_exploded_voxels_share_the_work_of_their_plane(spark):
    frames = spark.createDataFrame([("/d/a.nd2", 0, 1, 2, 3, [1, 2, 3, 4, 5, 6])], "path string, page int, c int, n_x int, n_y int, pixels array<int>")
    voxels = fr.explode_voxels(frames)
    assert sorted(map(tuple, voxels.collect())) == [("/d/a.nd2", "a", 0, 1, i // 3, i % 3, i + 1) for i in range(6)]
    per_voxel = voxels._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert "regexp" not in per_voxel
