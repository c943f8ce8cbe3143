"""Correction with a stored, a blank and an unfitting background, on a small session made up for the test."""

import datetime

import numpy as np

from voxelmill.plans.resolved import preprocess_with_resolved_background, unfitting_backgrounds

FRAMES = "path string, page int, c int, n_x int, n_y int, pixels array<int>"
STORED = "source string, c int, binsize int, n_x int, n_y int, pixels array<int>, params string, written_at timestamp"
REQUESTS = (
    "request_id long, submitted_at timestamp, input_path string, output_dir string, blank_dir string, noise_path string, "
    "bg_percentile int, binsize int, bitdepth int, n_z int, z_start int, z_end int, t_start int, t_end int, x_start int, "
    "x_end int, y_start int, y_end int, channels array<int>, save_as string")
NOON = datetime.datetime(2031, 5, 4, 12)


def request(request_id, blank_dir=None, channels=None):
    return (request_id, NOON, "/rig/run.nd2 ", "/out/run", blank_dir, None, 20, 2, 12, 2, None, None, 0, None, 2, None, None, 5,
            channels, "nrrd")


def test_each_choice_is_applied_to_its_volumes(spark):
    rng = np.random.default_rng(5)
    raw = rng.integers(100, 900, size=(5, 2, 6, 6))
    dark, small = rng.integers(0, 90, size=(6, 6)), rng.integers(0, 90, size=(4, 4))
    old, kept = rng.integers(0, 300, size=(2, 3, 3))
    frames = spark.createDataFrame(
        [("/rig/run.nd2", page, c, 6, 6, raw[page, c].ravel().tolist()) for page in range(5) for c in range(2)]
        + [("/rig/blank/a.nd2", 0, 1, 6, 6, dark.ravel().tolist()), ("/other/blank/b.nd2", 0, 0, 4, 4, small.ravel().tolist())], FRAMES)
    stored = spark.createDataFrame(
        [("run", 0, 2, 3, 3, plane.ravel().tolist(), "percentile=20;binsize=2", NOON + datetime.timedelta(hours=hour))
         for hour, plane in enumerate([old, kept])], STORED)
    requests = spark.createDataFrame([request(1, "/rig/blank/"), request(2, "/other/blank", [1])], REQUESTS)

    rows = {(r.request_id, r.t, r.c): r for r in preprocess_with_resolved_background(frames, requests, stored).collect()}

    def binned(plane):
        return plane[2:6, 0:4].reshape(2, 2, 2, 2).sum(axis=(1, 3))

    chosen = {0: ("stored", kept[1:3, 0:2]), 1: ("blank", binned(dark))}
    assert set(rows) == {(1, t, c) for t in range(2) for c in range(2)}
    for (_, t, c), row in rows.items():
        choice, background = chosen[c]
        expected = [np.clip(binned(raw[2 * t + z, c]) - background, 0, 4096) for z in range(2)]
        assert (row.choice, row.n_x, row.n_y, row.n_z) == (choice, 2, 2, 2)
        assert row.pixels == np.concatenate(expected).ravel().tolist()
    assert [tuple(r) for r in unfitting_backgrounds(frames, requests, stored).collect()] == [(2, 0, "blank", "/other/blank")]
