"""Frame-table operators: ingest, quarantine, selections and per-plane pixel maps.

Each operator takes the raw ``frame_pages`` DataFrame (plus, where the
selection depends on a request, the per-file request settings) and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelmill.functions.paths import recording_id
from voxelmill.functions.slices import slice_range
from voxelmill.operators.joins import broadcast_checked
from voxelmill.operators.planes import (
    clean_planes,
    clip_pixels,
    count_outside_int16,
    distinct_planes,
    is_valid_plane,
    transform_planes,
    wrap_int16,
)

FRAME_COLUMNS = ["path", "page", "c", "n_x", "n_y", "pixels", "acquired_at"]

# Pages per bucket for per-page work on long files (predecessors, page
# grids): a window or a generator handles at most this many pages at once.
PAGE_BUCKET = 4096


def ingest(frames: DataFrame) -> DataFrame:
    """Clean frames: distinct valid planes with their recording id; all columns kept."""
    clean = clean_planes(frames)
    return clean.select(
        "path", recording_id("path").alias("recording"), "page", "c", "n_x", "n_y", "pixels", "acquired_at"
    )


def invalid_reason() -> Column:
    """Why a row cannot be used, or null when it can."""
    return (
        F.when(F.col("pixels").isNull(), F.lit("null_pixels"))
        .when(F.size("pixels") != F.col("n_x") * F.col("n_y"), F.lit("wrong_length"))
        .when((F.col("page") < 0) | (F.col("c") < 0), F.lit("negative_index"))
    )


def quarantine(frames: DataFrame) -> DataFrame:
    """Invalid rows, one per plane key, with the reason and the sizes involved."""
    bad = frames.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
    bad = distinct_planes(bad.select("path", "page", "c", "reason", "pixels", "n_x", "n_y"), key_source=frames)
    return bad.select(
        "path",
        "page",
        "c",
        "reason",
        F.when(F.col("pixels").isNotNull(), F.size("pixels")).alias("n_values"),
        (F.col("n_x") * F.col("n_y")).alias("expected"),
    )


def repeat_counts(frames: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeats per file.

    Rows with equal (path, page, c) are copies, so distinct rows are counted
    on those keys alone; the pixel arrays never enter the aggregation.
    """
    per_key = frames.groupBy("path", "page", "c").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_key.groupBy("path")
        .agg(F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .select("path", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"))
    )


def head_pages(frames: DataFrame, n: int = 400) -> DataFrame:
    """The first ``n`` pages of every file (per file, whatever the row order)."""
    return distinct_planes(frames.filter(F.col("page") < n)).select("path", "page", "c", "pixels")


def explode_voxels(frames: DataFrame) -> DataFrame:
    """One row per pixel of every distinct valid plane; what a plane's pixels share is worked out once per plane."""
    planes = clean_planes(frames).select("path", recording_id("path").alias("recording"), "page", "c", "n_y", "pixels")
    e = planes.select("path", "recording", "page", "c", "n_y", F.posexplode("pixels").alias("i", "v"))
    return e.select(
        "path", "recording", "page", "c", F.expr("cast(i div n_y as int)").alias("x"), (F.col("i") % F.col("n_y")).alias("y"), "v")


def bin_xy(frames: DataFrame, binsize: int = 3) -> DataFrame:
    """Sum non-overlapping ``binsize`` blocks of every distinct valid plane."""
    planes = clean_planes(frames).filter((F.col("n_x") >= binsize) & (F.col("n_y") >= binsize))
    return transform_planes(planes, ["path", "page", "c"], binsize=binsize)


def clip_to_bitdepth(frames: DataFrame, bitdepth: int = 12) -> DataFrame:
    """Clamp every pixel to ``[0, 2**bitdepth]``, both ends included."""
    planes = clean_planes(frames)
    return planes.select("path", "page", "c", clip_pixels("pixels", 0, 2**bitdepth).alias("pixels"))


def cast_pixels(frames: DataFrame, mode: str = "wrap") -> DataFrame:
    """Narrow pixels to signed 16 bits, wrapping (``wrap``) or failing (``raise``)."""
    planes = clean_planes(frames)
    n_out = count_outside_int16("pixels")
    if mode == "wrap":
        narrowed = wrap_int16("pixels")
    elif mode == "raise":
        narrowed = F.when(n_out == 0, F.col("pixels")).otherwise(
            F.raise_error(F.concat(F.lit("pixel value outside int16 in "), F.col("path")))
        )
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return planes.select("path", "page", "c", narrowed.alias("pixels"), n_out.cast("int").alias("n_wrapped"))


def describe(frames: DataFrame) -> DataFrame:
    """Pages, channels, extent, largest value and bit depth of every read file."""
    planes = distinct_planes(frames)
    first = F.min_by(F.struct("n_x", "n_y"), F.struct("page", "c"))
    valid_max = F.max(F.when(is_valid_plane(), F.array_max("pixels")))
    agg = planes.groupBy("path").agg(
        (F.max("page") + 1).cast("int").alias("n_pages"),
        F.count_distinct("c").cast("int").alias("n_channels"),
        first.alias("_f"),
        valid_max.alias("max_value"),
    )
    bits = F.when(F.col("max_value").isNull(), F.lit(None)).when(F.col("max_value") <= 4095, 12).otherwise(16)
    return agg.select(
        "path", "n_pages", "n_channels", F.col("_f.n_x").alias("n_x"), F.col("_f.n_y").alias("n_y"),
        "max_value", bits.cast("int").alias("bits"),
    )


def missing_pages(frames: DataFrame) -> DataFrame:
    """(path, page, c) below each file's last page with no row at all.

    Works on keys only; the expected grid is generated per (file, channel)
    and anti-joined with the keys present.  The grid is generated in buckets
    of ``PAGE_BUCKET`` pages that are spread over tasks, so a long file's
    page numbers are not produced by one task.
    """
    keys = frames.select("path", "page", "c")
    per_file = keys.groupBy("path").agg(F.max("page").alias("last"))
    channels = keys.select("path", "c").distinct()
    buckets = channels.join(per_file, "path").filter(F.col("last") >= 0).select(
        "path", "c", "last", F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / PAGE_BUCKET))).alias("blk")
    )
    lo = F.col("blk") * PAGE_BUCKET
    hi = F.least(lo + PAGE_BUCKET - 1, F.col("last"))
    grid = buckets.repartition("path", "c", "blk").select("path", "c", F.explode(F.sequence(lo, hi)).alias("page"))
    return grid.join(keys.distinct(), ["path", "page", "c"], "left_anti").select("path", "page", "c")


def page_gaps(frames: DataFrame) -> DataFrame:
    """``path, page, at, gap``: each acquired page and the microseconds since the file's previous acquired page.

    A page's acquisition time is the earliest among its rows.  The previous
    page is found inside buckets of ``PAGE_BUCKET`` pages; a bucket's first
    page takes the last time of the nearest earlier bucket, from a table of
    one row per bucket.  No window ever holds a whole file.
    """
    pages = (
        frames.filter(F.col("acquired_at").isNotNull())
        .groupBy("path", "page")
        .agg(F.min("acquired_at").alias("at"))
        .withColumn("us", F.unix_micros(F.col("at").cast("timestamp")))
        .withColumn("blk", F.floor(F.col("page") / PAGE_BUCKET))
    )
    inner = pages.withColumn("prev", F.lag("us").over(Window.partitionBy("path", "blk").orderBy("page")))
    ends = pages.groupBy("path", "blk").agg(F.max_by("us", "page").alias("last_us"))
    ends = ends.select("path", "blk", F.lag("last_us").over(Window.partitionBy("path").orderBy("blk")).alias("before"))
    gap = F.col("us") - F.coalesce(F.col("prev"), F.col("before"))
    return inner.join(ends, ["path", "blk"]).select("path", "page", "at", gap.alias("gap"))


def lower_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """The lower median of ``value`` per ``key`` (element ``floor((n-1)/2)`` of the sorted values).

    Values are counted per (key, value) with partial aggregation, then a
    running sum over each key's distinct values finds the median, so no
    task gathers a key's raw values.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("k"))
    totals = counts.groupBy(key).agg(F.sum("k").alias("n"))
    running = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("cum", F.sum("k").over(running)).join(totals, key)
    rank = F.floor((F.col("n") - 1) / 2) + 1
    return cum.filter((F.col("cum") >= rank) & (F.col("cum") - F.col("k") < rank)).select(key, F.col(value).alias("median"))


def acquisition_timing(frames: DataFrame) -> DataFrame:
    """Start, end, median page interval and backward clock jumps per file."""
    gaps = page_gaps(frames)
    stats = gaps.groupBy("path").agg(
        F.min_by("at", "page").alias("first_at"),
        F.max_by("at", "page").alias("last_at"),
        F.sum(F.when(F.col("gap") < 0, 1).otherwise(0)).cast("long").alias("n_backward"),
    )
    median = lower_median(gaps, "path", "gap")
    return stats.join(median, "path", "left").select(
        "path", "first_at", "last_at", "n_backward", F.col("median").cast("long").alias("median_gap_us")
    )


def saturation(frames: DataFrame) -> DataFrame:
    """Share of values at the sensor ceiling (4095 for 12-bit files, else 65535) per file and channel."""
    planes = clean_planes(frames)
    per = planes.groupBy("path", "c").agg(
        F.sum(F.size("pixels")).alias("n_values"),
        F.max(F.array_max("pixels")).alias("max_c"),
        F.sum(F.size(F.filter("pixels", lambda v: v == 4095))).alias("n4095"),
        F.sum(F.size(F.filter("pixels", lambda v: v == 65535))).alias("n65535"),
    )
    file_max = F.max("max_c").over(Window.partitionBy("path"))
    ceiling = F.when(file_max <= 4095, 4095).otherwise(65535)
    out = per.withColumn("ceiling", ceiling.cast("int"))
    n_sat = F.when(F.col("ceiling") == 4095, F.col("n4095")).otherwise(F.col("n65535"))
    return out.select(
        "path", "c", "ceiling", F.col("n_values").cast("long").alias("n_values"),
        n_sat.cast("long").alias("n_saturated"), (n_sat / F.col("n_values")).cast("double").alias("share"),
    )


def overflow_pixels(frames: DataFrame, binsize: int = 3) -> DataFrame:
    """Files whose raw values or binned block sums exceed the int16 range."""
    planes = clean_planes(frames).select(
        "path", "n_x", "n_y", "pixels",
        F.size(F.filter("pixels", lambda v: v > 32767)).cast("long").alias("raw_over"),
        F.array_max("pixels").alias("plane_max"),
    )
    binned = transform_planes(planes, ["path", "raw_over", "plane_max"], binsize=binsize)
    per_plane = binned.select(
        "path", "raw_over", "plane_max", F.size(F.filter("pixels", lambda v: v > 32767)).cast("long").alias("bin_over")
    )
    agg = per_plane.groupBy("path").agg(
        F.max("plane_max").alias("max_value"),
        F.sum("raw_over").alias("n_raw_over"),
        F.sum("bin_over").alias("n_binned_over"),
    )
    return agg.filter((F.col("n_raw_over") > 0) | (F.col("n_binned_over") > 0))


# ------------------------------------------------ request-driven selections


def with_latest(frames: DataFrame, latest: DataFrame, columns: list[str]) -> DataFrame:
    """Attach the latest request's settings to each frame row (files without one drop out)."""
    return frames.join(broadcast_checked(latest.select("path", *columns)), "path")


def page_counts(frames: DataFrame) -> DataFrame:
    return frames.groupBy("path").agg((F.max("page") + 1).alias("n_pages"))


def index_volumes(frames: DataFrame, latest: DataFrame) -> DataFrame:
    """Split pages into (t, z) with the latest request's n_z; the partial last volume is dropped."""
    keys = distinct_planes(frames.select("path", "page", "c"))
    f = with_latest(keys, latest.filter(F.col("n_z") >= 1), ["n_z"]).join(page_counts(frames), "path")
    n_t = F.floor(F.col("n_pages") / F.col("n_z"))
    return f.filter(F.col("page") < n_t * F.col("n_z")).select(
        "path", "page", "c",
        F.floor(F.col("page") / F.col("n_z")).cast("int").alias("t"),
        (F.col("page") % F.col("n_z")).cast("int").alias("z"),
    )


def select_time(frames: DataFrame, latest: DataFrame) -> DataFrame:
    """Pages whose time point lies in the latest request's range; t stays absolute."""
    keys = distinct_planes(frames.select("path", "page", "c"))
    f = with_latest(keys, latest.filter(F.col("n_z") >= 1), ["n_z", "t_start", "t_end"]).join(page_counts(frames), "path")
    n_t = F.floor(F.col("n_pages") / F.col("n_z"))
    t = F.floor(F.col("page") / F.col("n_z"))
    hi = F.least(F.coalesce(F.col("t_end"), n_t), n_t)
    return f.filter((t >= F.col("t_start")) & (t < hi)).select("path", "page", "c", t.cast("int").alias("t"))


def select_z(frames: DataFrame, latest: DataFrame) -> DataFrame:
    """Depth slices inside the latest request's slice range, renumbered from zero."""
    keys = distinct_planes(frames.select("path", "page", "c"))
    f = with_latest(keys, latest.filter(F.col("n_z") >= 1), ["n_z", "z_start", "z_end"]).join(page_counts(frames), "path")
    n_t = F.floor(F.col("n_pages") / F.col("n_z"))
    zs, ze = slice_range("z_start", "z_end", "n_z")
    z = F.col("page") % F.col("n_z")
    return f.filter((F.col("page") < n_t * F.col("n_z")) & (z >= zs) & (z < ze)).select(
        "path", "page", "c",
        F.floor(F.col("page") / F.col("n_z")).cast("int").alias("t"),
        (z - zs).cast("int").alias("new_z"),
    )


def select_channels(frames: DataFrame, latest: DataFrame) -> DataFrame:
    """Channels listed (one-based) by the latest request; a null list keeps all."""
    keys = distinct_planes(frames.select("path", "page", "c"))
    f = with_latest(keys, latest, ["channels"])
    keep = F.col("channels").isNull() | F.array_contains("channels", F.col("c") + 1)
    return f.filter(keep).select("path", "page", "c")


def crop_xy(frames: DataFrame, latest: DataFrame) -> DataFrame:
    """Crop every distinct valid plane to the latest request's region (Python slice rules)."""
    planes = clean_planes(frames)
    f = with_latest(planes, latest, ["x_start", "x_end", "y_start", "y_end"])
    x0, x1 = slice_range("x_start", "x_end", "n_x")
    y0, y1 = slice_range("y_start", "y_end", "n_y")
    f = f.withColumn("_x0", x0).withColumn("_x1", x1).withColumn("_y0", y0).withColumn("_y1", y1)
    f = f.filter((F.col("_x1") > F.col("_x0")) & (F.col("_y1") > F.col("_y0")))
    return transform_planes(f, ["path", "page", "c"], x0="_x0", x1="_x1", y0="_y0", y1="_y1")
