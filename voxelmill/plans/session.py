"""Whole-session processing: route every recording by the manifests, then correct it.

The routed recordings, each with its latest request's settings and its
routed output folder, become one job table; the correction pipeline then
runs once over all of them, keyed by output folder, with no driver loop.
A recording listed under two primaries is processed once per folder, while
its background is still estimated once per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.functions.naming import recording_prefix, volume_file_name
from voxelmill.plans.requests import REQUEST_FIELDS, latest_requests, preprocess_requests
from voxelmill.sources import manifest as man


def session_jobs(files: DataFrame, manifest_lines: DataFrame, requests: DataFrame, base: str = man.DEFAULT_BASE) -> DataFrame:
    """Routed recordings joined with their latest request; ``output_dir`` is the routed folder."""
    rows = man.read_manifest(manifest_lines)
    routed = man.route_from_manifest(files, rows, base).select(F.col("output_dir").alias("routed_dir"), "path")
    latest = latest_requests(requests).select("path", *[c for c in REQUEST_FIELDS if c != "output_dir"])
    jobs = routed.join(latest, "path")
    return jobs.withColumn("output_dir", F.col("routed_dir")).drop("routed_dir", "path")


def preprocess_session(
    files: DataFrame, manifest_lines: DataFrame, frames: DataFrame, requests: DataFrame, base: str = man.DEFAULT_BASE
) -> DataFrame:
    """Corrected volumes of every routed recording, one row per (output_dir, t, c)."""
    jobs = session_jobs(files, manifest_lines, requests, base)
    volumes = preprocess_requests(frames, jobs, key="output_dir")
    name = volume_file_name(recording_prefix("output_dir"), "t", "c")
    return volumes.select(
        "output_dir", name.alias("file_name"), "recording", "t", "c", "n_x", "n_y", "n_z", "pixels"
    )


def session_missing(files: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Primaries and children listed without a file (reported, then skipped)."""
    return man.missing_children(files, man.read_manifest(manifest_lines))
