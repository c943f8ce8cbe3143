"""Correction with the background chosen for each request and channel.

The chosen background may be a whole plane, and a session's planes together
may be too big for every task to hold.  So each volume gets its background as
one more slice when its planes are stacked: no second shuffle of the volumes
and no broadcast of planes, at the cost of one slice per volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.functions.paths import strip_trailing_slash
from voxelmill.functions.slices import slice_length, slice_range
from voxelmill.operators.background import calibrate_blank_sets, expand_level
from voxelmill.operators.joins import broadcast_checked
from voxelmill.operators.planes import is_valid_plane, transform_planes
from voxelmill.operators.volumes import assemble
from voxelmill.plans.backgrounds import latest_stored_any, resolve_background
from voxelmill.plans.requests import (
    PLANE_SETTINGS,
    crop_and_bin,
    request_levels,
    request_settings,
    select_request_pages,
)

# Volumes that one copy of a background is sent out for.
VOLUMES_PER_COPY = 64

BACKGROUND = ["request_id", "c", "choice", "n_x", "n_y", "pixels"]


def chosen_backgrounds(frames: DataFrame, settings: DataFrame, choices: DataFrame, stored: DataFrame) -> DataFrame:
    """The background of each (request, channel), cropped and binned like the request's frames.

    ``choices`` comes from :func:`resolve_background`.  There is no row for a
    blank plane of another extent than the frames, for a stored one whose
    pixels do not fill its extent, and for an estimate without valid planes.
    """
    wanted = choices.join(settings, "request_id")

    blanks = wanted.filter("choice = 'blank'")
    planes = calibrate_blank_sets(frames, folders=blanks.select("source").distinct())
    blank = crop_and_bin(
        blanks.join(planes, ["source", "c"]).filter("n_x = file_n_x and n_y = file_n_y"), ["request_id", "c", "choice"])

    current = latest_stored_any(stored, ["source", "c", "binsize"], ties=("params", "pixels"))
    found = wanted.filter("choice = 'stored'").join(current, ["source", "c", "binsize"]).filter(is_valid_plane())
    b = F.col("binsize")
    x0, y0 = (F.floor(slice_range(f"{a}_start", f"{a}_end", f"file_n_{a}")[0] / b) for a in "xy")
    n_x, n_y = (F.floor(slice_length(f"{a}_start", f"{a}_end", f"file_n_{a}") / b) for a in "xy")
    kept = transform_planes(found, ["request_id", "c", "choice"], x0=x0, x1=x0 + n_x, y0=y0, y1=y0 + n_y)

    estimates = wanted.filter("choice = 'estimate'")
    levels = request_levels(frames, settings.join(estimates.select("request_id").distinct(), "request_id", "left_semi"))
    flat = estimates.join(levels.select("request_id", "c", "level"), ["request_id", "c"]).select(
        "request_id", "c", "choice", n_x.cast("int").alias("n_x"), n_y.cast("int").alias("n_y"),
        expand_level((F.col("level") * b * b).cast("int"), n_x.cast("int"), n_y.cast("int")).alias("pixels"))
    return blank.select(BACKGROUND).unionByName(kept.select(BACKGROUND)).unionByName(flat)


def _subtract_first_slice(volumes: DataFrame) -> DataFrame:
    """Volumes minus their first slice, which goes, clipped to 0 .. 2^bitdepth."""

    def subtract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("pixels")
            done = []
            for voxels, n_z, bits in zip(batch.column(at), batch.column("n_z").to_pylist(), batch.column("bitdepth").to_pylist()):
                slices = voxels.values.to_numpy().astype(np.int64).reshape(n_z, -1)
                done.append(np.clip(slices[1:] - slices[0], 0, 1 << bits).astype(np.int32).ravel())
            ends = np.cumsum([0, *map(len, done)]).astype(np.int32)
            pixels = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *done])))
            yield batch.set_column(at, "pixels", pixels)

    return volumes.mapInArrow(subtract, volumes.schema).withColumn("n_z", F.col("n_z") - 1)


def _settings_and_choices(index: DataFrame, requests: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    settings = broadcast_checked(request_settings(requests, index).filter("n_zk > 0"))
    return settings, broadcast_checked(resolve_background(index, requests, stored))


def preprocess_with_resolved_background(
    frames: DataFrame, requests: DataFrame, stored: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Corrected volumes per (request, t, c), minus the background that was chosen for them.

    The choice is a blank calibration, a stored background or a new flat
    estimate.  Volumes whose background does not fit are left out and listed
    by :func:`unfitting_backgrounds`.  With the plane ``index`` of the frames, the
    choice reads no pixels.
    """
    settings, choices = _settings_and_choices(frames if index is None else index, requests, stored)
    keys = ["request_id", "recording", "t", "c", "bitdepth"]
    pages = select_request_pages(frames.filter(is_valid_plane()), settings, ["request_id", *PLANE_SETTINGS], checked=True)
    planes = crop_and_bin(pages, [*keys, "z", "n_zk"]).withColumn("z", F.col("z") + 1)

    starts = F.explode(F.sequence("t_lo", F.col("t_hi") - 1, F.lit(VOLUMES_PER_COPY)))
    spans = settings.filter("t_lo < t_hi").select("request_id", "recording", "bitdepth", "n_zk", "t_hi", starts.alias("first"))
    backgrounds = chosen_backgrounds(frames, settings, choices, stored).drop("choice")
    times = F.sequence("first", F.least(F.col("first") + VOLUMES_PER_COPY, "t_hi") - 1)
    slices = backgrounds.join(spans, "request_id").repartition("request_id", "c", "first").withColumn("t", F.explode(times))

    stacked = planes.unionByName(slices.select(*keys, F.lit(0).alias("z"), "n_zk", "n_x", "n_y", "pixels"))
    volumes = assemble(stacked.withColumn("n_zk", F.col("n_zk") + 1), keys)
    return _subtract_first_slice(volumes).join(choices.select("request_id", "c", "choice"), ["request_id", "c"]).select(
        "request_id", "recording", "t", "c", "n_x", "n_y", "n_z", "pixels", "choice")


def unfitting_backgrounds(
    frames: DataFrame, requests: DataFrame, stored: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Requests and channels left uncorrected because their chosen background does not fit or cannot be made."""
    settings, choices = _settings_and_choices(frames if index is None else index, requests, stored)
    fitting = chosen_backgrounds(frames, settings, choices, stored).select("request_id", "c")
    asked = choices.join(settings.filter("t_lo < t_hi").select("request_id"), "request_id", "left_semi")
    return asked.join(fitting, ["request_id", "c"], "left_anti").select("request_id", "c", "choice", strip_trailing_slash("source").alias("source"))
