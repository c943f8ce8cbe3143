"""Background plans: per-request backgrounds, the background store and its reports.

Stored backgrounds carry ``source`` (a recording id for uniform ones, a
blank folder for fixed-pattern ones), channel, bin size, extent, the plane
and a ``params`` text such as ``percentile=20;binsize=3;pages=400``.  A
stored background is reused only when its bin size, percentile and extent
match the request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelmill.functions.levels import quantize_level
from voxelmill.functions.paths import is_blank_file, recording_id, strip_trailing_slash
from voxelmill.operators.background import (
    DEFAULT_PERCENTILE,
    UNIFORM_PAGES,
    blank_channels,
    calibrate_blank_sets,
    expand_level,
    latest_stored,
    raw_recording_levels,
    uniform_levels,
)
from voxelmill.operators.folds import fold_planes
from voxelmill.operators.joins import broadcast_checked
from voxelmill.operators.planes import clean_planes, file_summary, transform_planes
from voxelmill.plans.requests import runnable, with_path

UNIFORM_PARAMS = f"percentile={DEFAULT_PERCENTILE};binsize=3;pages={UNIFORM_PAGES}"


def _extents(frames: DataFrame) -> DataFrame:
    return file_summary(frames).select("path", "file_n_x", "file_n_y", "channels_present")


def request_uniform_background(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Flat binned background per (request, channel): ``level * binsize**2`` everywhere."""
    r = runnable(with_path(requests)).select("request_id", "path", "bg_percentile", "binsize")
    levels = uniform_levels(frames, r)
    ext = _extents(frames)
    out = levels.join(ext, "path")
    nx = F.floor(F.col("file_n_x") / F.col("binsize")).cast("int")
    ny = F.floor(F.col("file_n_y") / F.col("binsize")).cast("int")
    binned = F.col("level") * F.col("binsize") * F.col("binsize")
    return out.select(
        "request_id", "c", nx.alias("n_x"), ny.alias("n_y"), "level",
        expand_level(binned.cast("int"), nx, ny).alias("pixels"),
    )


def background_levels(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Percentile, level and binned level per (request, channel); ``zero`` flags a level of 0."""
    r = runnable(with_path(requests)).select("request_id", "path", "bg_percentile", "binsize")
    levels = uniform_levels(frames, r)
    return levels.select(
        "request_id", "c", "q", "level",
        (F.col("level") * F.col("binsize") * F.col("binsize")).cast("int").alias("binned_level"),
        (F.col("level") == 0).alias("zero"),
    )


def estimate_uniform_backgrounds(frames: DataFrame, binsize: int = 3) -> DataFrame:
    """Flat binned background for every raw recording from its first pages."""
    levels = raw_recording_levels(frames)
    ext = _extents(frames.filter(~is_blank_file("path")))
    out = levels.join(ext, "path")
    nx = F.floor(F.col("file_n_x") / binsize).cast("int")
    ny = F.floor(F.col("file_n_y") / binsize).cast("int")
    return out.select(
        recording_id("path").alias("source"), "c", F.lit(binsize).alias("binsize"), nx.alias("n_x"),
        ny.alias("n_y"), "level", expand_level((F.col("level") * binsize * binsize).cast("int"), nx, ny).alias("pixels"),
    )


def expand_background(frames: DataFrame) -> DataFrame:
    """Each raw recording's level expanded to a full raw-resolution plane."""
    levels = raw_recording_levels(frames)
    ext = _extents(frames.filter(~is_blank_file("path")))
    out = levels.join(ext, "path")
    return out.select(
        recording_id("path").alias("source"), "c", F.col("file_n_x").alias("n_x"), F.col("file_n_y").alias("n_y"),
        expand_level(F.col("level"), F.col("file_n_x"), F.col("file_n_y")).alias("pixels"),
    )


def quantized_levels(frames: DataFrame) -> DataFrame:
    """Level per (file, channel): the 20th percentile of the mean image, rounded and floored."""
    from voxelmill.operators.background import channel_percentile

    return channel_percentile(frames).select("path", "c", quantize_level("q").alias("level"))


def approx_channel_percentile(frames: DataFrame, percent: float = DEFAULT_PERCENTILE, accuracy: int = 10000) -> DataFrame:
    """Approximate percentile of each (file, channel) mean image over all its pages.

    ``percentile_approx`` is a mergeable sketch: its rank error is at most
    ``1/accuracy`` of the values, and it never needs a sorted copy.
    """
    means = fold_planes(clean_planes(frames), ["path", "c"], "mean").select("path", "c", F.explode("values").alias("m"))
    return means.groupBy("path", "c").agg(F.percentile_approx("m", percent / 100.0, accuracy).alias("q"))


def bin_and_subtract(frames: DataFrame, binsize: int = 3, bitdepth: int = 12) -> DataFrame:
    """Bin raw planes, subtract the recording's flat binned level, then clip (clipping last)."""
    levels = broadcast_checked(raw_recording_levels(frames).select("path", "c", "level"))
    planes = clean_planes(frames.filter(~is_blank_file("path"))).join(levels, ["path", "c"])
    return transform_planes(
        planes, ["path", "page", "c"], binsize=binsize, subtract=F.col("level") * (binsize * binsize),
        clip_lo=0, clip_hi=2**bitdepth,
    ).select("path", "page", "c", "n_x", "n_y", "pixels")


def subtract_stored_background(frames: DataFrame, stored: DataFrame, binsize: int = 3) -> tuple[DataFrame, DataFrame]:
    """Binned planes minus their recording's stored binned background (unclipped).

    Returns ``(corrected, unmatched)``: planes without a stored background of
    their binned extent are reported in ``unmatched`` instead of passing
    through.  The background side is one plane per (recording, channel) and
    is joined by key; Spark broadcasts it when its measured size allows.
    """
    bg = latest_stored_any(stored.filter(F.col("binsize") == binsize), ["source", "c"])
    bg = broadcast_checked(bg).select(
        F.col("source").alias("recording"), "c", F.col("n_x").alias("bg_n_x"), F.col("n_y").alias("bg_n_y"),
        F.col("pixels").alias("bg"),
    )
    planes = clean_planes(frames).withColumn("recording", recording_id("path"))
    binned = transform_planes(planes, ["path", "recording", "page", "c"], binsize=binsize)
    joined = binned.join(bg, ["recording", "c"], "left")
    match = (F.col("bg_n_x") == F.col("n_x")) & (F.col("bg_n_y") == F.col("n_y")) & (F.size("bg") == F.size("pixels"))
    match = F.coalesce(match, F.lit(False))
    corrected = joined.filter(match).select(
        "path", "page", "c", "n_x", "n_y", F.zip_with("pixels", "bg", lambda a, b: a - b).alias("pixels")
    )
    unmatched = joined.filter(~match).select(
        "path", "page", "c", "n_x", "n_y",
        F.when(F.col("bg").isNull(), F.lit("no_background")).otherwise(F.lit("other_extent")).alias("reason"),
    )
    return corrected, unmatched


def latest_stored_any(stored: DataFrame, keys, ties=("params",)) -> DataFrame:
    """Latest stored row per key over all rows: greatest written_at, then greatest ``ties``."""
    cols = [c for c in stored.columns if c not in keys]
    best = F.max_by(F.struct(*cols), F.struct("written_at", *ties))
    return stored.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def load_stored_backgrounds(stored: DataFrame) -> DataFrame:
    """Current stored background per (source, c, binsize); only complete planes compete."""
    return latest_stored(stored).select("source", "c", "binsize", "n_x", "n_y", "pixels", "params", "written_at")


def params_match(params, percent) -> Column:
    """``params`` holds ``percentile=<percent>`` followed by ';' or the end."""
    pattern = F.concat(F.lit("percentile="), percent.cast("string"), F.lit("(;|$)"))
    return F.regexp_like(params, pattern)


def _request_extents(frames: DataFrame, requests: DataFrame) -> DataFrame:
    r = runnable(with_path(requests))
    ext = _extents(frames)
    return r.join(ext, "path").withColumn("recording", recording_id("path")).withColumn(
        "bin_n_x", F.floor(F.col("file_n_x") / F.col("binsize")).cast("int")
    ).withColumn("bin_n_y", F.floor(F.col("file_n_y") / F.col("binsize")).cast("int"))


def check_background_shape(frames: DataFrame, requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Requests whose binned frame extent differs from the stored background they would use."""
    r = _request_extents(frames, requests)
    bg = latest_stored_any(stored.drop("pixels"), ["source", "c", "binsize"]).select(
        F.col("source").alias("recording"), "c", "binsize", F.col("n_x").alias("bg_n_x"), F.col("n_y").alias("bg_n_y")
    )
    j = r.join(bg, ["recording", "binsize"])
    return j.filter((F.col("bg_n_x") != F.col("bin_n_x")) | (F.col("bg_n_y") != F.col("bin_n_y"))).select(
        "request_id", "c", F.col("bin_n_x").alias("frame_n_x"), F.col("bin_n_y").alias("frame_n_y"), "bg_n_x", "bg_n_y"
    )


def resolve_background(frames: DataFrame, requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Which background each (request, channel) uses: blank calibration, a stored one, or a new estimate.

    Only keys and extents are read here; no background is computed.
    """
    r = _request_extents(frames, requests).withColumn("folder", strip_trailing_slash("blank_dir"))
    chans = r.select("request_id", F.explode("channels_present").alias("c"), "channels")
    chans = chans.filter(F.col("channels").isNull() | F.array_contains("channels", F.col("c") + 1)).drop("channels")
    r = r.join(chans, "request_id")
    folders = r.select(F.col("folder").alias("source")).filter(is_blank_file(F.concat("folder", F.lit("/")))).distinct()
    calibrated = blank_channels(frames, folders=folders).select(
        F.col("source").alias("folder"), "c", F.lit(True).alias("has_blank")
    )
    bg = latest_stored_any(stored.drop("pixels"), ["source", "c", "binsize"]).select(
        F.col("source").alias("recording"), "c", "binsize", F.col("n_x").alias("bg_n_x"),
        F.col("n_y").alias("bg_n_y"), F.col("params").alias("bg_params"),
    )
    j = r.join(calibrated, ["folder", "c"], "left").join(bg, ["recording", "c", "binsize"], "left")
    stored_ok = (
        F.col("bg_params").isNotNull()
        & params_match(F.col("bg_params"), F.col("bg_percentile"))
        & (F.col("bg_n_x") == F.col("bin_n_x"))
        & (F.col("bg_n_y") == F.col("bin_n_y"))
    )
    choice = (
        F.when(F.coalesce(F.col("has_blank"), F.lit(False)), F.lit("blank"))
        .when(F.coalesce(stored_ok, F.lit(False)), F.lit("stored"))
        .otherwise(F.lit("estimate"))
    )
    source = F.when(F.col("choice") == "blank", F.col("folder")).otherwise(F.col("recording"))
    return j.withColumn("choice", choice).select("request_id", "c", "choice", source.alias("source"))


def stale_backgrounds(stored: DataFrame, requests: DataFrame, frames: DataFrame) -> DataFrame:
    """Latest stored backgrounds of recordings that no request of the file could reuse."""
    cand = latest_stored_any(stored.drop("pixels"), ["source", "c", "binsize"])
    paths = frames.select("path").distinct().withColumn("source", recording_id("path"))
    cand = cand.join(paths.select("source").distinct(), "source", "left_semi")
    r = _request_extents(frames, requests).select(
        F.col("recording").alias("source"), "binsize", "bg_percentile", "bin_n_x", "bin_n_y"
    )
    fits = cand.join(r, ["source", "binsize"]).filter(
        params_match(F.col("params"), F.col("bg_percentile"))
        & (F.col("bin_n_x") == F.col("n_x"))
        & (F.col("bin_n_y") == F.col("n_y"))
    ).select("source", "c", "binsize").distinct()
    return cand.join(fits, ["source", "c", "binsize"], "left_anti").select("source", "c", "binsize", "params")


def fixed_pattern_background(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request with a blank folder: the folded blank plane, binned with its bin size."""
    r = runnable(requests).filter(F.col("blank_dir").isNotNull()).select(
        "request_id", "binsize", strip_trailing_slash("blank_dir").alias("source")
    )
    folders = r.select("source").distinct()
    cal = calibrate_blank_sets(frames, folders=folders)
    j = cal.join(r, "source")
    return transform_planes(j, ["request_id", "c"], binsize="binsize").select(
        "request_id", "c", "n_x", "n_y", "pixels"
    )


def as_store_entries(estimated: DataFrame) -> DataFrame:
    """What :func:`estimate_uniform_backgrounds` returned, shaped as store entries."""
    return estimated.withColumn("params", F.lit(UNIFORM_PARAMS)).select(
        "source", "c", "binsize", "params", "n_x", "n_y", "pixels"
    )


def uniform_store_entries(frames: DataFrame) -> DataFrame:
    """Newly estimated uniform backgrounds shaped as store entries."""
    return as_store_entries(estimate_uniform_backgrounds(frames))
