"""The request queue and the reference volumes, on small sessions made up for the test."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from voxelmill.plans.queue import run_queue
from voxelmill.plans.references import children_without_volumes, reference_volumes
from voxelmill.plans.requests import preprocess_requests
from voxelmill.sources.plane_index import plane_index
from voxelmill.sources.tables import Tables

REQUEST = {
    "output_dir": "/out/2031-01-01-01_output", "blank_dir": None, "noise_path": None, "bg_percentile": 20, "binsize": 1, "bitdepth": 12,
    "n_z": 2, "z_start": 0, "z_end": 2, "t_start": 0, "t_end": None, "x_start": None, "x_end": None, "y_start": None, "y_end": None,
    "channels": None, "save_as": "nrrd"}


def session(spark, folder, schema_of, requests):
    """Three recordings of four volumes, and the given requests, as tables of their own."""
    pick = np.random.default_rng(4)
    frames = [(f"/d/2031-01-01-0{i}.nd2", page, c, 2, 3, pick.integers(0, 900, 6).tolist(), None)
              for i in (1, 2, 3) for page in range(8) for c in range(2)]
    spark.createDataFrame(frames, schema_of.frame_pages.schema).write.parquet(f"{folder}/frame_pages.parquet")
    names = schema_of.run_requests.columns
    rows = [REQUEST | {"request_id": i, "submitted_at": dt.datetime(2031, 1, 1, hour), "input_path": path} | more for i, hour, path, more in requests]
    table = spark.createDataFrame([tuple(row[n] for n in names) for row in rows], schema_of.run_requests.schema)
    return spark.read.parquet(f"{folder}/frame_pages.parquet"), table


def test_invalid_requests_are_refused_and_the_latest_valid_one_runs(spark, sf0001, tmp_path):
    a, b = "/d/2031-01-01-01.nd2", "/d/2031-01-01-02.nd2"
    frames, requests = session(spark, str(tmp_path), Tables(spark, sf0001), [
        (1, 1, a, {}), (2, 2, a + " ", {"save_as": " TIF "}), (3, 3, a, {"binsize": 0, "bg_percentile": 200}), (4, 1, b, {"t_end": 0}),
        (5, 1, "/d/none.nd2", {}), (6, 1, "/d/empty.nd2", {})])
    files = spark.createDataFrame([(a,), (b,), ("/d/empty.nd2",)], "path string")
    index = plane_index(spark, f"{tmp_path}/frame_pages.parquet", str(tmp_path))
    got = {r.request_id: tuple(r)[1:] for r in run_queue(frames, index, requests, files, f"{tmp_path}/run").collect()}
    assert got == {
        1: ("superseded", [], 0, 0), 2: ("run", [], 8, 0), 3: ("refused", ["bad_binsize", "bad_percentile"], 0, 0), 4: ("run", [], 0, 0),
        5: ("refused", ["no_file"], 0, 0), 6: ("run", [], 0, 0)}
    written = [name for _, _, names in os.walk(f"{tmp_path}/run/files") for name in names if name.endswith((".tif", ".nrrd"))]
    assert len(written) == 8 and all(name.endswith(".tif") for name in written)
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/run/unwritten").collect()] == ["no_frames"]


def test_reference_volumes_are_means_over_time(spark, sf0001, tmp_path):
    frames, requests = session(spark, str(tmp_path), Tables(spark, sf0001), [
        (1, 1, "/d/2031-01-01-02.nd2", {"t_end": 1}), (2, 2, "/d/2031-01-01-02.nd2", {}), (3, 1, "/d/2031-01-01-03.nd2", {"t_end": 1}),
        (4, 1, "/d/2031-01-01-01.nd2", {})])
    links = [("/m", 3, "p", "Head", "2031-01-01-02"), ("/m", 4, "p", "Head", "2031-01-01-02"), ("/m", 5, "p", "tail", "2031-01-01-02"),
             ("/m", 6, "q", "x", "2031-01-01-03"), ("/m", 7, "q", "x", "gone"), ("/m", 8, "r", None, None)]
    manifest = spark.createDataFrame(links, "manifest_path string, line_no int, parent string, label string, child string")
    found = reference_volumes(frames, manifest, requests)
    got = {(r.parent, r.label, r.child, r.c): (r.n_t, r.pixels) for r in found.collect()}
    volumes = preprocess_requests(frames, requests.filter(F.col("request_id").isin(2, 3))).collect()

    def mean(request, c):
        pixels = [v.pixels for v in volumes if (v.request_id, v.c) == (request, c)]
        return len(pixels), np.mean(pixels, axis=0).tolist()

    assert got == {
        (parent, label, child, c): mean(request, c) for c in (0, 1)
        for parent, label, child, request in [("p", "Head", "2031-01-01-02", 2), ("p", "tail", "2031-01-01-02", 2), ("q", "x", "2031-01-01-03", 3)]}
    assert mean(2, 0)[0] == 4 and mean(3, 0)[0] == 1
    assert [r.child for r in children_without_volumes(found, manifest).collect()] == ["gone"]
