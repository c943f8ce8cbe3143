"""Volume files: exact bytes, round trips through Spark, and atomic writes."""

import os
import struct
import tempfile

import numpy as np
import pytest


VOLUME = "request_id long, output_path string, priority int, n_x int, n_y int, n_z int, pixels array<int>"


def test_store_job_keeps_latest_entry_per_key(spark, sf0001):
    from voxelmill import jobs
    from voxelmill.plans.backgrounds import load_stored_backgrounds, uniform_store_entries

    got = jobs.store_uniform_backgrounds(spark, sf0001).collect()
    stored = spark.read.parquet(os.path.join(sf0001, "stored_backgrounds.parquet"))
    fresh = {(r.source, r.c, r.binsize): r.pixels for r in uniform_store_entries(spark.read.parquet(
        os.path.join(sf0001, "frame_pages.parquet"))).collect()}
    old = {(r.source, r.c, r.binsize): r.pixels for r in load_stored_backgrounds(stored).collect()}
    keys = [(r.source, r.c, r.binsize) for r in got]
    assert len(keys) == len(set(keys)) and set(keys) == set(old) | set(fresh)
    for r in got:
        key = (r.source, r.c, r.binsize)
        assert r.pixels == fresh.get(key, old.get(key))
