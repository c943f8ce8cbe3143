"""Processing requests: settings, selection and the main correction pipeline.

A request names one recording file and how to process it: pages per
volume (``n_z``), the depth slice range, the time range, an optional crop
and channel list, the bin size, bit depth and background percentile.
Requests are a small control table; frames are the big one.  Every plan
below joins the two on ``path`` (Spark broadcasts the request side when
its measured size allows, and falls back to a shuffle join otherwise), so
one plan serves one request or thousands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelmill.functions.paths import recording_id, strip_space
from voxelmill.functions.slices import slice_range
from voxelmill.operators.background import uniform_levels
from voxelmill.operators.joins import broadcast_checked
from voxelmill.operators.planes import distinct_planes, file_summary, is_valid_plane, page_ranges, transform_planes, valid_planes
from voxelmill.operators.volumes import assemble

REQUEST_FIELDS = [
    "request_id", "submitted_at", "input_path", "output_dir", "blank_dir", "noise_path", "bg_percentile",
    "binsize", "bitdepth", "n_z", "z_start", "z_end", "t_start", "t_end", "x_start", "x_end", "y_start",
    "y_end", "channels", "save_as",
]

# Settings that page selection, cropping and binning read.
PLANE_SETTINGS = [
    "path", "recording", "n_z", "zs", "ze", "n_zk", "page_lo", "page_hi", "channels",
    "binsize", "bitdepth", "x_start", "x_end", "y_start", "y_end",
]


def with_path(requests: DataFrame) -> DataFrame:
    """Add ``path``: the request's input path without surrounding white space."""
    return requests.withColumn("path", strip_space("input_path"))


def latest_requests(requests: DataFrame) -> DataFrame:
    """The latest request per file (greatest submitted_at, then request_id).

    Returns every request column with ``path`` and ``n_submissions``.
    Resubmissions replace earlier requests of the same file.
    """
    r = with_path(requests)
    cols = [c for c in r.columns if c != "path"]
    best = F.max_by(F.struct(*cols), F.struct("submitted_at", "request_id"))
    return (
        r.groupBy("path")
        .agg(best.alias("_r"), F.count(F.lit(1)).cast("int").alias("n_submissions"))
        .select("path", *[F.col(f"_r.{c}").alias(c) for c in cols], "n_submissions")
    )


def runnable(requests: DataFrame) -> DataFrame:
    """Requests whose settings allow a computation (others are reported by validation)."""
    return requests.filter(
        (F.col("n_z") >= 1)
        & (F.col("binsize") >= 1)
        & F.col("bitdepth").between(1, 30)
        & F.col("bg_percentile").between(0, 100)
    )


def request_settings(requests: DataFrame, frames: DataFrame) -> DataFrame:
    """Resolve each request against its file: time, depth and page bounds.

    Adds ``n_pages``, ``n_t``, ``t_lo``/``t_hi`` (time range), ``zs``/``ze``
    (kept depth slices), ``n_zk`` (their count), ``page_lo``/``page_hi`` and
    the file extent.  Requests whose file has no frames drop out.
    """
    summary = file_summary(frames)
    r = runnable(with_path(requests)).join(summary, "path")
    n_t = F.floor(F.col("n_pages") / F.col("n_z")).cast("int")
    zs, ze = slice_range("z_start", "z_end", "n_z")
    r = (
        r.withColumn("n_t", n_t)
        .withColumn("t_lo", F.greatest(F.col("t_start"), F.lit(0)))
        .withColumn("t_hi", F.least(F.coalesce(F.col("t_end"), F.col("n_t")), F.col("n_t")))
        .withColumn("zs", zs)
        .withColumn("ze", ze)
        .withColumn("n_zk", F.greatest(F.col("ze") - F.col("zs"), F.lit(0)))
        .withColumn("page_lo", F.col("t_lo") * F.col("n_z"))
        .withColumn("page_hi", F.col("t_hi") * F.col("n_z"))
        .withColumn("recording", recording_id("path"))
    )
    return r


def channel_wanted(channels="channels", c="c") -> Column:
    """True when ``c`` (0-based) is listed, one-based, in ``channels``; a null list keeps all."""
    return F.col(channels).isNull() | F.array_contains(F.col(channels), F.col(c) + 1)


def select_request_pages(frames: DataFrame, settings: DataFrame, columns: list[str], checked: bool = False) -> DataFrame:
    """Frames rows inside each request's time range, kept depth slices and channels.

    Adds ``t`` (absolute) and ``z`` (renumbered from 0).  The scan reads only
    the requests' files and pages (see :func:`page_ranges`).  ``checked`` says
    that ``settings`` already went through :func:`broadcast_checked`.
    """
    s = settings.select(*columns) if checked else broadcast_checked(settings.select(*columns))
    f = frames.filter(page_ranges(s)).join(s, "path")
    zraw = F.col("page") % F.col("n_z")
    return (
        f.filter((F.col("page") >= F.col("page_lo")) & (F.col("page") < F.col("page_hi")))
        .filter((zraw >= F.col("zs")) & (zraw < F.col("ze")))
        .filter(channel_wanted())
        .withColumn("t", F.floor(F.col("page") / F.col("n_z")).cast("int"))
        .withColumn("z", (zraw - F.col("zs")).cast("int"))
    )


def request_levels(frames: DataFrame, requests: DataFrame, key: str = "request_id", checked: bool = False) -> DataFrame:
    """Uniform level per (``key``, c) from the file's first 400 valid pages.

    ``checked`` says that ``requests`` already passed the broadcast size check.
    """
    recs = runnable(with_path(requests)).select(key, "path", "bg_percentile")
    return uniform_levels(frames, recs, checked=checked).select(key, "path", "c", "q", "level")


def crop_and_bin(planes: DataFrame, keep: list[str], **more) -> DataFrame:
    """Planes with their request's crop and bin size applied; empty results drop out.

    ``more`` goes to :func:`transform_planes`.
    """
    x0, x1 = slice_range("x_start", "x_end", "n_x")
    y0, y1 = slice_range("y_start", "y_end", "n_y")
    binned = transform_planes(
        planes, keep, x0=x0, x1=F.greatest(x1, x0), y0=y0, y1=F.greatest(y1, y0), binsize="binsize", **more)
    return binned.filter((F.col("n_x") > 0) & (F.col("n_y") > 0))


def corrected_planes(
    frames: DataFrame,
    settings: DataFrame,
    key: str = "request_id",
    ready_levels: DataFrame | None = None,
) -> DataFrame:
    """Every kept plane of every request, cropped, binned, background-subtracted and clipped.

    One narrow Arrow stage over the raw planes; only the binned planes (a
    ``binsize**2`` smaller result) leave the task.  ``key`` names the column
    that identifies a job (a request id, or a routed output folder).  The
    settings are computed once into the checkpoint folder; the page
    selection and the background levels both read that copy.
    """
    settings = broadcast_checked(settings)
    planes = select_request_pages(frames.filter(is_valid_plane()), settings, [key, *PLANE_SETTINGS], checked=True)
    levels = request_levels(frames, settings, key, checked=True)
    if ready_levels is not None:
        levels = levels.join(ready_levels.select("path", "c"), ["path", "c"], "left_semi")
    levels = broadcast_checked(levels.drop("path"))
    planes = planes.join(levels, [key, "c"])
    binned = crop_and_bin(
        planes,
        [key, "recording", "t", "c", "z", "n_zk", "bitdepth"],
        subtract=F.col("level") * F.col("binsize") * F.col("binsize"),
        clip_lo=0,
        clip_hi=F.expr("shiftleft(CAST(1 AS BIGINT), bitdepth)"),
    )
    return binned


def unfinished_requests(
    frames: DataFrame, settings: DataFrame, done: DataFrame, key: str = "request_id", ready_levels: DataFrame | None = None
) -> DataFrame:
    """The ``settings`` of requests with whole volumes that are not in ``done`` (``key, t, c``).

    Their page range shrinks to these volumes.  With ``ready_levels``, only its
    channels count.  Frames with a ``valid`` column are not asked for pixels.
    """
    settings = broadcast_checked(settings)
    planes = valid_planes(frames.drop("pixels") if "valid" in frames.columns else frames)
    if ready_levels is not None:
        planes = planes.join(ready_levels, ["path", "c"], "left_semi")
    kept = select_request_pages(planes, settings, [key, *PLANE_SETTINGS], checked=True)
    whole = kept.groupBy(key, "t", "c", "n_zk").count().filter("count >= n_zk")
    due = whole.join(done, [key, "t", "c"], "left_anti").groupBy(key).agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    return (
        settings.join(due, key)
        .withColumn("page_lo", F.greatest("page_lo", F.col("_first") * F.col("n_z")))
        .withColumn("page_hi", F.least("page_hi", (F.col("_last") + 1) * F.col("n_z")))
        .drop("_first", "_last")
    )


def preprocess_requests(
    frames: DataFrame, requests: DataFrame, key: str = "request_id", ready_levels: DataFrame | None = None,
    done: DataFrame | None = None,
) -> DataFrame:
    """Binned, background-corrected, clipped volumes: one row per (request, t, c).

    Plan: small control stages for page counts and background levels, one
    narrow Arrow stage that crops, bins, subtracts and clips the raw planes,
    then a shuffle of the binned planes only, to stack them by volume.
    ``ready_levels`` (``path, c``), when given, limits the output to channels
    whose background inputs are final (used by the arrival-driven job).
    Volumes in ``done`` (``key, t, c``) are left out; pages are read only from
    the first to the last volume that each request still lacks.
    """
    settings = request_settings(requests, frames)
    if done is not None:
        settings = unfinished_requests(frames, settings, done, key, ready_levels)
    planes = corrected_planes(frames, settings, key, ready_levels)
    volumes = assemble(planes, [key, "recording", "t", "c"])
    if done is not None:
        volumes = volumes.join(done, [key, "t", "c"], "left_anti")
    return volumes.select(key, "recording", "t", "c", "n_x", "n_y", "n_z", "pixels")


def read_request_frames(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """The frames of each request's time range (invalid planes kept, repeats once).

    Pages outside the ranges are filtered in the scan itself (see
    :func:`page_ranges`); the join then applies the exact bounds.
    """
    s = broadcast_checked(request_settings(requests, frames).select("path", "request_id", "n_z", "page_lo", "page_hi"))
    planes = distinct_planes(frames.filter(page_ranges(s)).select("path", "page", "c", "n_x", "n_y", "pixels"))
    j = planes.join(s, "path").filter((F.col("page") >= F.col("page_lo")) & (F.col("page") < F.col("page_hi")))
    return j.select(
        "request_id", "path", "page", "c",
        F.floor(F.col("page") / F.col("n_z")).cast("int").alias("t"),
        (F.col("page") % F.col("n_z")).cast("int").alias("z"),
        "n_x", "n_y", "pixels",
    )


def explode_volume_voxels(volumes: DataFrame, keys: list[str]) -> DataFrame:
    """One row per voxel: ``z``, ``x``, ``y`` and ``v`` from ``pixels[z*n_x*n_y + x*n_y + y]``."""
    plane = F.col("n_x") * F.col("n_y")
    e = volumes.select(*keys, "n_x", "n_y", F.posexplode("pixels").alias("i", "v"))
    return e.select(
        *keys,
        F.floor(F.col("i") / plane).cast("int").alias("z"),
        F.floor((F.col("i") % plane) / F.col("n_y")).cast("int").alias("x"),
        (F.col("i") % F.col("n_y")).cast("int").alias("y"),
        "v",
    )


def preprocess(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Corrected voxels of each recording under its latest request, one row per voxel."""
    latest = latest_requests(requests).select(*REQUEST_FIELDS)
    volumes = preprocess_requests(frames, latest)
    vox = explode_volume_voxels(volumes, ["recording", "t", "c"])
    return vox.select("recording", "t", "z", "c", "x", "y", "v")
