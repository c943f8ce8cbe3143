"""Background estimation: mean images, percentiles, levels and blank calibration.

Two kinds of background exist.  A *uniform* background is one level per
recording and channel: the percentile of the recording's mean image over
its first pages, rounded half to even and floored to a multiple of 100,
then multiplied by ``binsize**2`` once binned.  A *fixed-pattern*
background is a per-pixel plane folded from blank (dark) recordings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelmill.functions.levels import interpolated_percentile, quantize_level
from voxelmill.functions.paths import folder, is_blank_file
from voxelmill.operators.folds import fold_in_order, fold_planes, planes_of_tiles
from voxelmill.operators.joins import broadcast_checked
from voxelmill.operators.planes import clean_planes, file_summary, page_ranges, valid_planes

# Pages used for the uniform estimate and for blank calibration.
UNIFORM_PAGES = 400
BLANK_PAGES = 2000
DEFAULT_PERCENTILE = 20


def sorted_means(planes: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's mean image as an ascending array, for exact percentiles.

    The array has one value per pixel position, so its size is bounded by
    the plane size whatever the number of pages.
    """
    tiles = fold_planes(planes, keys, "mean")
    return tiles.groupBy(*keys).agg(F.sort_array(F.flatten(F.collect_list("values"))).alias("sorted_means"))


def mean_frame(frames: DataFrame) -> DataFrame:
    """Per-pixel mean over all distinct valid planes of each file and channel.

    Only planes with the extent of the file's smallest (page, c) row count.
    """
    extent = broadcast_checked(file_summary(frames).select("path", "file_n_x", "file_n_y"))
    planes = (
        clean_planes(frames)
        .join(extent, "path")
        .filter((F.col("n_x") == F.col("file_n_x")) & (F.col("n_y") == F.col("file_n_y")))
    )
    keys = ["path", "c", "n_x", "n_y"]
    means = planes_of_tiles(fold_planes(planes, keys, "mean"), keys, ["values"], {"n_planes": F.max("n").cast("int")})
    return means.select(*keys, "n_planes", F.col("values").alias("means"))


def head_planes(frames: DataFrame, pages: int = UNIFORM_PAGES, paths: DataFrame | None = None) -> DataFrame:
    """Distinct valid planes among the first ``pages`` pages (the filter reaches the scan).

    With ``paths`` (``path``, small enough to broadcast or checkpointed), only
    these files are read.
    """
    if paths is None:
        return clean_planes(frames.filter(F.col("page") < pages))
    ranges = page_ranges(paths.select("path", F.lit(0).alias("page_lo"), F.lit(pages).alias("page_hi")))
    return clean_planes(frames.filter(ranges & (F.col("page") < pages))).join(paths, "path", "left_semi")


def channel_percentile(frames: DataFrame, percent: float = DEFAULT_PERCENTILE, pages: int = UNIFORM_PAGES) -> DataFrame:
    """Exact, linearly interpolated percentile of each (file, channel) mean image."""
    sm = sorted_means(head_planes(frames, pages), ["path", "c"])
    return sm.select("path", "c", interpolated_percentile("sorted_means", F.lit(percent)).alias("q"))


def background_drift(frames: DataFrame, percent: float = DEFAULT_PERCENTILE, pages: int = UNIFORM_PAGES) -> DataFrame:
    """Uniform level of each file and channel from its first and from its last ``pages`` pages.

    The flat background is estimated from the head of a recording and
    subtracted from all of it.  When the level at the end differs
    (bleaching, lamp drift), late volumes are corrected by the wrong amount;
    ``level_change`` (tail minus head, after quantisation) shows by how much.
    The tail is the pages at or above ``n_pages - pages``, where ``n_pages``
    is one past the file's last page.  A side without valid planes is null.
    """
    head = channel_percentile(frames, percent, pages).withColumnRenamed("q", "head_q")
    ends = broadcast_checked(file_summary(frames).select("path", "n_pages"))
    tail_planes = clean_planes(frames).join(ends, "path").filter(F.col("page") >= F.col("n_pages") - pages)
    tail = sorted_means(tail_planes, ["path", "c"]).select(
        "path", "c", interpolated_percentile("sorted_means", F.lit(percent)).alias("tail_q")
    )
    both = head.join(tail, ["path", "c"], "full")
    return both.select(
        "path", "c", "head_q", "tail_q",
        quantize_level("head_q").alias("head_level"),
        quantize_level("tail_q").alias("tail_level"),
        (quantize_level("tail_q") - quantize_level("head_q")).alias("level_change"),
    )


def level_columns(q, binsize) -> dict[str, Column]:
    level = quantize_level(q)
    return {"level": level, "binned_level": level * binsize * binsize}


def uniform_levels(
    frames: DataFrame, recordings: DataFrame, pages: int = UNIFORM_PAGES, checked: bool = False
) -> DataFrame:
    """Uniform background level per row of ``recordings`` and channel.

    ``recordings`` holds at least ``path`` and ``bg_percentile`` plus any
    identifying columns (a request id).  The mean image is computed once per
    file, however many rows name it; only the cheap percentile step runs per
    row.  Returns the ``recordings`` columns plus ``c``, ``q`` and ``level``.
    ``checked`` says that ``recordings`` already passed the broadcast size
    check, so its distinct paths (no more rows) are broadcast directly.
    """
    wanted = recordings.select("path").distinct()
    paths = F.broadcast(wanted) if checked else broadcast_checked(wanted)
    sm = sorted_means(head_planes(frames, pages, paths), ["path", "c"])
    joined = recordings.join(sm, "path")
    q = interpolated_percentile("sorted_means", F.col("bg_percentile"))
    return joined.withColumn("q", q).drop("sorted_means").withColumn("level", quantize_level("q"))


def raw_recording_levels(frames: DataFrame, percent: int = DEFAULT_PERCENTILE, pages: int = UNIFORM_PAGES) -> DataFrame:
    """Uniform level per raw (non-blank) file and channel: ``path, c, q, level``."""
    raw = frames.filter(~is_blank_file("path"))
    levels = channel_percentile(raw, percent, pages)
    return levels.withColumn("level", quantize_level("q"))


def expand_level(level, n_x, n_y) -> Column:
    """A flat plane of ``n_x * n_y`` copies of ``level``."""
    return F.array_repeat(level, n_x * n_y)


# ---------------------------------------------------------------- blanks


def blank_files(frames: DataFrame, folders: DataFrame | None = None) -> DataFrame:
    """Blank files with their folder (``source``), extent and the folder's first file extent.

    Without ``folders`` the blank files are those in folders named
    ``blank``; with it (a ``source`` column of folder paths) they are the
    files directly inside those folders.  ``usable`` is false for files
    whose extent differs from the first file (smallest path) of their folder.
    """
    if folders is None:
        candidates = frames.filter(is_blank_file("path"))
    else:
        wanted = folders.select("source").distinct()
        candidates = frames.withColumn("source", folder("path")).join(wanted, "source", "left_semi").drop("source")
    summary = file_summary(candidates)
    files = summary.select("path", folder("path").alias("source"), "file_n_x", "file_n_y")
    first = files.groupBy("source").agg(
        F.min_by(F.struct("file_n_x", "file_n_y"), "path").alias("_f")
    ).select("source", F.col("_f.file_n_x").alias("first_n_x"), F.col("_f.file_n_y").alias("first_n_y"))
    same = (F.col("file_n_x") == F.col("first_n_x")) & (F.col("file_n_y") == F.col("first_n_y"))
    return files.join(first, "source").withColumn("usable", same)


def check_blank_shapes(frames: DataFrame) -> DataFrame:
    """Blank files whose extent differs from their folder's first file."""
    return blank_files(frames).filter(~F.col("usable")).select(
        "source", "path", F.col("file_n_x").alias("n_x"), F.col("file_n_y").alias("n_y"), "first_n_x", "first_n_y"
    )


def blank_file_means(frames: DataFrame, files: DataFrame, pages: int = BLANK_PAGES) -> DataFrame:
    """Per usable blank file and channel: the mean image in tiles, ``source, path, c, tile, values``."""
    usable = broadcast_checked(files.filter("usable").select("path", "source"))
    planes = head_planes(frames, pages, usable.select("path"))
    return fold_planes(planes, ["path", "c"], "mean").drop("n").join(usable, "path")


def fold_file_means(means: DataFrame, keys: list[str], methods=("fold", "mean")) -> DataFrame:
    """Combine the mean images of several files per ``keys`` and tile, in path order.

    ``means`` holds ``path, tile, values``.  ``fold`` is the pairwise running mean
    ``acc = (acc + m_i) / 2`` (means of 100, 200, 400 give 275); ``mean`` weighs
    the files equally (233).  Returns one ``array<int>`` per method, rounded half
    to even, and ``n_files``; a position counts the files that have it.
    """
    methods = list(methods)
    unknown = set(methods) - {"fold", "mean"}
    if unknown:
        raise ValueError(f"unknown methods {sorted(unknown)}")

    def combine(files: Iterator[tuple]) -> tuple:
        running, total, counts = np.empty(0), np.empty(0), np.empty(0)
        for _, means_of_file in files:
            more = max(len(means_of_file) - len(counts), 0)
            running, total, counts = (np.append(a, np.zeros(more)) for a in (running, total, counts))
            at = slice(len(means_of_file))
            running[at] = np.where(counts[at] > 0, (running[at] + means_of_file) / 2, means_of_file)
            total[at] += means_of_file
            counts[at] += 1
        results = {"fold": running, "mean": total / counts}
        return *(np.rint(results[m]).astype(np.int32) for m in methods), int(counts.max(initial=0))

    result = ", ".join(f"{m} array<int>" for m in methods) + ", n_files int"
    return fold_in_order(means.select(*keys, "tile", "path", "values"), [*keys, "tile"], ["path"], result, combine)


def combine_blanks(frames: DataFrame, methods=("fold", "mean"), pages: int = BLANK_PAGES) -> DataFrame:
    """Fixed-pattern background per blank folder and channel, one row per method."""
    methods = list(methods)
    folded = fold_file_means(blank_file_means(frames, blank_files(frames), pages), ["source", "c"], methods)
    planes = planes_of_tiles(folded, ["source", "c"], methods, {"n_files": F.max("n_files")})
    per_method = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("pixels")) for m in methods])
    return planes.select("source", "c", "n_files", F.explode(per_method).alias("_m")).select(
        "source", "c", "_m.method", "n_files", "_m.pixels"
    )


def calibrate_blank_sets(frames: DataFrame, pages: int = BLANK_PAGES, folders: DataFrame | None = None) -> DataFrame:
    """Per blank folder and channel: the folded, rounded raw-resolution plane."""
    files = blank_files(frames, folders)
    extent = files.select("source", F.col("first_n_x").alias("n_x"), F.col("first_n_y").alias("n_y")).distinct()
    folded = fold_file_means(blank_file_means(frames, files, pages), ["source", "c"], ["fold"])
    planes = planes_of_tiles(folded, ["source", "c"], ["fold"], {"n_files": F.max("n_files")})
    return planes.join(extent, "source").select(
        "source", "c", "n_x", "n_y", "n_files", F.col("fold").alias("pixels")
    )


def blank_channels(frames: DataFrame, pages: int = BLANK_PAGES, folders: DataFrame | None = None) -> DataFrame:
    """(source, c) pairs a calibration would produce, found from plane keys without folding pixels."""
    files = blank_files(frames, folders).filter("usable").select("path", "source")
    planes = valid_planes(frames.filter(F.col("page") < pages)).select("path", "c")
    return planes.join(files, "path").select("source", "c").distinct()


def require_usable_blanks(frames: DataFrame, pages: int = BLANK_PAGES) -> None:
    """Raise if a blank folder has no usable file (an action on the small file list)."""
    sources = blank_files(frames).select("source").distinct()
    bad = sources.join(blank_channels(frames, pages), "source", "left_anti").limit(5).collect()
    if bad:
        raise ValueError(f"blank folders without a usable file: {[r.source for r in bad]}")


def latest_stored(stored: DataFrame, keys=("source", "c", "binsize")) -> DataFrame:
    """Current stored background per key: greatest written_at, ties greatest params.

    Only rows whose pixel list holds n_x * n_y values compete.
    """
    usable = stored.filter(F.col("pixels").isNotNull() & (F.size("pixels") == F.col("n_x") * F.col("n_y")))
    cols = [c for c in stored.columns if c not in keys]
    best = F.max_by(F.struct(*cols), F.struct("written_at", "params"))
    return usable.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])

