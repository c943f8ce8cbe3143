"""Backgrounds that a run makes, shaped for the store so that the next run reuses them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.operators.background import BLANK_PAGES, UNIFORM_PAGES, calibrate_blank_sets, expand_level
from voxelmill.operators.joins import broadcast_checked
from voxelmill.operators.planes import file_summary
from voxelmill.plans.backgrounds import resolve_background
from voxelmill.plans.requests import request_levels, with_path

BLANK_PARAMS = f"method=fold;pages={BLANK_PAGES}"
ENTRY = ["source", "c", "binsize", "params", "n_x", "n_y", "pixels"]


def blank_entries(calibrated: DataFrame) -> DataFrame:
    """Blank calibrations as store entries, at raw resolution."""
    return calibrated.withColumns({"binsize": F.lit(1), "params": F.lit(BLANK_PARAMS)}).select(*ENTRY)


def run_backgrounds(frames: DataFrame, index: DataFrame, requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Every blank calibration and new flat estimate that a run over ``requests`` makes, as store entries.

    Requests whose background is already stored add nothing.  Where several
    requests make one entry, that of the latest counts.  ``index`` is the plane
    index of the frames.
    """
    choices = broadcast_checked(resolve_background(index, requests, stored))
    chosen = choices.filter("choice = 'blank'").select("source", "c").distinct()
    blanks = calibrate_blank_sets(frames, folders=chosen.select("source").distinct()).join(chosen, ["source", "c"], "left_semi")

    estimates = choices.filter("choice = 'estimate'").select("request_id", "c", "source")
    asking = with_path(requests).join(estimates.select("request_id").distinct(), "request_id", "left_semi")
    levels = request_levels(frames, asking).select("request_id", "c", "level").join(estimates, ["request_id", "c"])
    extents = file_summary(index).select("path", "file_n_x", "file_n_y")
    b = F.col("binsize")
    settings = asking.join(extents, "path").select(
        "request_id", "submitted_at", "binsize", F.floor(F.col("file_n_x") / b).cast("int").alias("n_x"), F.floor(F.col("file_n_y") / b).cast("int").alias("n_y"),
        F.concat(F.lit("percentile="), "bg_percentile", F.lit(";binsize="), "binsize", F.lit(f";pages={UNIFORM_PAGES}")).alias("params"))
    key = ["source", "c", "binsize", "params"]
    latest = F.max_by(F.struct("n_x", "n_y", (F.col("level") * b * b).cast("int").alias("value")), F.struct("submitted_at", "request_id"))
    flat = (
        levels.join(settings, "request_id").filter("n_x > 0 and n_y > 0").groupBy(*key).agg(latest.alias("_e"))
        .select(*key, "_e.n_x", "_e.n_y", expand_level(F.col("_e.value"), F.col("_e.n_x"), F.col("_e.n_y")).alias("pixels"))
    )
    return blank_entries(blanks).unionByName(flat)
