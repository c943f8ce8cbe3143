"""Planning reads the plane index, never pixels, and the index is built once for each version of the frames."""

import pytest

from voxelmill import jobs
from voxelmill.sources.plane_index import plane_index
from voxelmill.sources.tables import Tables

COLS = "path string, page int, c int, n_x int, n_y int, pixels array<int>"


@pytest.mark.parametrize("job", [
    "planned_volume_files", "output_file_collisions", "partial_volume_report", "resolve_background", "check_background_shape"])
def test_planning_reads_no_pixels(spark, sf0001, job):
    plan = getattr(jobs, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "pixels" not in plan and "frame_pages" not in plan


def test_index_says_which_planes_are_usable(spark, tmp_path):
    rows = [("/a.nd2", 0, 0, 1, 2, [1, 2]), ("/a.nd2", 0, 0, 1, 2, [1, 2]), ("/a.nd2", 1, 0, 1, 2, [1]), ("/a.nd2", 2, 0, 1, 2, None)]
    table = f"{tmp_path}/frames.parquet"
    spark.createDataFrame(rows, COLS).write.parquet(table)
    first = plane_index(spark, table, str(tmp_path))
    assert sorted(map(tuple, first.collect())) == [("/a.nd2", 0, 0, 1, 2, True), ("/a.nd2", 1, 0, 1, 2, False), ("/a.nd2", 2, 0, 1, 2, False)]
    again = plane_index(spark, table, str(tmp_path))
    assert again.inputFiles() == first.inputFiles()
    spark.createDataFrame([("/b.nd2", 0, 0, 1, 1, [1])], COLS).write.mode("append").parquet(table)
    assert plane_index(spark, table, str(tmp_path)).count() == 4


def test_one_scan_of_the_pixels_with_repeats(spark, sf0001):
    frames = Tables(spark, sf0001).frame_pages
    assert frames.groupBy("path", "page", "c").count().filter("count > 1").count() > 0
    for job in ("bin_xy", "clip_to_bitdepth", "cast_pixels", "head_pages", "crop_xy", "max_projection", "describe_recordings", "mean_frame"):
        plan = getattr(jobs, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert sum("FileScan" in line and "pixels:array" in line for line in plan.split("\n")) == 1, job


def test_the_report_never_broadcasts_the_index(spark, sf0001):
    plan = jobs.partial_volume_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan
