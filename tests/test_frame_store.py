"""Ingesting twice adds nothing, and other recordings stay."""

import tempfile

from voxelmill.operators.frames import ingest, quarantine
from voxelmill.sources.frame_store import write_frames
from voxelmill.sources.tables import Tables

from helpers import rows_of


def test_ingest_is_repeatable(spark, data_root):
    frames = Tables(spark, f"{data_root}/odd").frame_pages
    root = tempfile.mkdtemp(prefix="voxelmill-test-")
    clean, bad = root + "/clean", root + "/bad"
    expected = rows_of(ingest(frames).collect())
    assert rows_of(write_frames(frames, clean, bad).collect()) == expected
    one = frames.first()["path"]
    assert rows_of(write_frames(frames.filter(frames.path == one), clean, bad).collect()) == expected
    kept = spark.read.parquet(bad).select("path", "page", "c", "reason")
    assert rows_of(kept.collect()) == rows_of(quarantine(frames).select(*kept.columns).collect())


def test_planes_are_corrected_or_reported(spark, data_root):
    from voxelmill import jobs

    tables = f"{data_root}/sf0.001"
    keys = ["path", "page", "c"]
    corrected = jobs.subtract_background(spark, tables).select(keys)
    reported = jobs.planes_without_background_report(spark, tables).select(keys)
    assert rows_of(corrected.union(reported).collect()) == rows_of(ingest(Tables(spark, tables).frame_pages).select(keys).collect())
