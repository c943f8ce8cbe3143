"""A whole session: every routed recording has the volumes of its latest request, in its routed folder."""

import pytest
from pyspark.sql import functions as F

from voxelmill import jobs
from voxelmill.plans.requests import REQUEST_FIELDS, latest_requests, preprocess_requests
from voxelmill.sources.tables import Tables

from helpers import rows_of

VOLUME = ["t", "c", "n_x", "n_y", "n_z", "pixels"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_routed_folders_hold_the_latest_volumes(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    t = Tables(spark, tables_dir)
    latest = latest_requests(t.run_requests)
    volumes = preprocess_requests(t.frame_pages, latest.select(*REQUEST_FIELDS))
    routed = jobs.route_from_manifest(spark, tables_dir).select("output_dir", "path").join(latest.select("path", "request_id"), "path")
    expected = rows_of(volumes.join(routed, "request_id").select("output_dir", *VOLUME).collect())
    found = jobs.preprocess_session(spark, tables_dir)
    assert rows_of(found.select("output_dir", *VOLUME).collect()) == expected
    assert expected
    names = found.select("file_name", F.format_string("_t%04d_ch%d.nrrd", F.col("t") + 1, F.col("c") + 1).alias("end"))
    assert names.filter(~F.endswith("file_name", F.col("end"))).isEmpty()
