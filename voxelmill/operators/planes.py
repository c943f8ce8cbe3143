"""Plane-level operators: validity, repeats, extents and pixel kernels.

A plane is one ``frame_pages`` row: ``pixels`` holds ``n_x * n_y`` values in
row-major order, so pixel ``(x, y)`` is ``pixels[x * n_y + y]``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelmill.operators import kernels
from voxelmill.operators.joins import broadcast_checked, broadcast_row_limit, checkpoint_counted

PLANE_KEY = ["path", "page", "c"]

# Largest number of files whose names are pushed into a Parquet scan as a filter.
MAX_PUSHED_PATHS = 512

# Most page ranges pushed into one scan.
MAX_RANGES = 32


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def is_valid_plane(pixels="pixels", n_x="n_x", n_y="n_y") -> Column:
    """A plane is usable when its pixel list is present and holds n_x * n_y values."""
    p = _col(pixels)
    return p.isNotNull() & (F.size(p) == _col(n_x) * _col(n_y))


def valid_planes(frames: DataFrame) -> DataFrame:
    """The usable planes of a frames table, or of a plane index, which knows them without pixels."""
    return frames.filter(is_valid_plane() if "pixels" in frames.columns else F.col("valid"))


def page_ranges(settings: DataFrame, max_ranges: int = MAX_RANGES) -> Column:
    """A predicate for the frames scan that covers the pages of every request.

    ``settings`` holds ``path``, ``page_lo`` and ``page_hi``.  Parquet compares
    the ranges with row-group statistics, so files and pages that nobody asked
    for are skipped at the source.  Neighbouring files share a range when there
    are more than ``max_ranges``, so the predicate stays short however many
    requests there are; the join with the settings applies the exact bounds.
    """
    files = settings.filter("page_lo < page_hi").groupBy("path").agg(F.min("page_lo").alias("lo"), F.max("page_hi").alias("hi"))
    ranges = files.repartitionByRange(max_ranges, "path").groupBy(F.spark_partition_id().alias("range")).agg(
        F.min("path").alias("first"), F.max("path").alias("last"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    wanted = F.lit(False)
    for r in ranges.collect():
        wanted = wanted | (F.col("path").between(r["first"], r["last"]) & (F.col("page") >= r["lo"]) & (F.col("page") < r["hi"]))
    return wanted


def repeated_keys(frames: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row; reads key columns only, never pixels."""
    return frames.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)


def copy_span_filter(repeated: DataFrame, keys: list[str]) -> Column | None:
    """A scan predicate covering every repeated key: its file and, per file, its page span.

    Parquet evaluates it against row-group statistics, so the scan for
    copies skips the row groups that cannot hold one.  Returns None when
    the keys have no ``path`` or the copies lie in more than
    ``MAX_PUSHED_PATHS`` files.
    """
    if "path" not in keys:
        return None
    has_page = "page" in keys
    spans = repeated.groupBy("path")
    spans = spans.agg(F.min("page").alias("lo"), F.max("page").alias("hi")) if has_page else spans.count()
    rows = spans.limit(MAX_PUSHED_PATHS + 1).collect()
    if len(rows) > MAX_PUSHED_PATHS or any(r.path is None for r in rows):
        return None
    pred = F.lit(False)
    for r in rows:
        cond = F.col("path") == r.path
        if has_page:
            # A null page may be a repeated key too; min and max skip it.
            in_span = F.col("page").isNull()
            if r.lo is not None:
                in_span = in_span | F.col("page").between(r.lo, r.hi)
            cond = cond & in_span
        pred = pred | cond
    return pred


def _same_keys(keys: list[str], prefix: str) -> Column:
    match = F.lit(True)
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"{prefix}{i}"))
    return match


def with_position(frames: DataFrame) -> DataFrame | None:
    """``frames`` with the file and row that each row is stored in (``_file``, ``_row``); None if not read from files.

    Frames that bring these columns keep them.
    """
    if {"_file", "_row"} <= set(frames.columns):
        return frames
    try:
        return frames.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None


def distinct_planes(frames: DataFrame, keys: list[str] | None = None, key_source: DataFrame | None = None) -> DataFrame:
    """One row per plane key.

    Rows with equal keys are copies, so any copy may be kept.  Copies are
    rare, and shuffling every plane to find them would move the whole pixel
    table.  Instead the repeated keys are found from the key columns alone
    (in ``key_source``, any table whose repeated keys include those of
    ``frames``, such as the unfiltered scan):

    - no repeated key: ``frames`` is returned as it is;
    - frames read from files: all copies of a key but the first are known by
      their file and row, again from key columns alone, and the one scan of
      the pixels leaves these rows out;
    - other frames: see :func:`_merge_copies`.
    """
    keys = list(keys or PLANE_KEY)
    if "pixels" not in frames.columns:
        return frames.dropDuplicates(keys)
    source = frames if key_source is None else key_source
    candidates = repeated_keys(source, keys)
    limit = broadcast_row_limit(candidates)
    repeated, n = checkpoint_counted(candidates, limit)
    if n == 0:
        return frames
    placed, places = with_position(frames), with_position(source)
    if placed is None or places is None:
        return _merge_copies(frames, keys, repeated, n <= limit)
    flags = repeated.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)])
    places = places.select(*keys, "_file", "_row")
    copies = places.join(F.broadcast(flags) if n <= limit else flags, _same_keys(keys, "_rk"), "left_semi")
    order = F.row_number().over(Window.partitionBy(*keys).orderBy("_file", "_row"))
    surplus = broadcast_checked(copies.withColumn("_copy", order).filter(F.col("_copy") > 1).select("_file", "_row"))
    return placed.join(surplus, ["_file", "_row"], "left_anti").select(*frames.columns)


def _merge_copies(frames: DataFrame, keys: list[str], repeated: DataFrame, few: bool) -> DataFrame:
    """One row per plane key, for frames whose rows have no place in a file.

    With ``few`` repeated keys, they are broadcast: planes with a key seen once
    pass through without a shuffle, and only the copies go through an
    aggregation (which keeps one copy per map task before its shuffle).  Where
    the copies lie in few recordings, their scan reads only those.  Otherwise
    every plane goes through that aggregation.
    """
    if not few:
        return frames.dropDuplicates(keys)
    flags = repeated.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)], F.lit(True).alias("_repeated"))
    match = _same_keys(keys, "_rk")
    once = frames.join(F.broadcast(flags), match, "left").filter(F.col("_repeated").isNull())
    pushed = copy_span_filter(repeated, keys)
    copy_rows = frames if pushed is None else frames.filter(pushed)
    copies = copy_rows.join(F.broadcast(flags), match, "left_semi").dropDuplicates(keys)
    return once.select(*frames.columns).unionByName(copies.select(*frames.columns))


def clean_planes(frames: DataFrame) -> DataFrame:
    """Distinct, valid planes; repeats are looked up on the unfiltered keys, so pixels are read once."""
    return distinct_planes(valid_planes(frames), key_source=frames)


def file_summary(frames: DataFrame) -> DataFrame:
    """Per file: last page, page count, channels and the extent of its smallest (page, c) row.

    Reads only key columns, never pixels, so it is a cheap partial aggregate.
    """
    first = F.min_by(F.struct("n_x", "n_y"), F.struct("page", "c"))
    return (
        frames.groupBy("path")
        .agg(
            F.max("page").alias("last_page"),
            F.array_sort(F.collect_set("c")).alias("channels_present"),
            first.alias("_first"),
        )
        .select(
            "path",
            "last_page",
            (F.col("last_page") + 1).alias("n_pages"),
            "channels_present",
            F.col("_first.n_x").alias("file_n_x"),
            F.col("_first.n_y").alias("file_n_y"),
        )
    )


def transform_planes(
    df: DataFrame,
    keep: list[str],
    *,
    n_x="n_x",
    n_y="n_y",
    x0=0,
    x1=None,
    y0=0,
    y1=None,
    binsize=1,
    subtract=0,
    clip_lo=None,
    clip_hi=None,
) -> DataFrame:
    """Crop to ``[x0, x1) x [y0, y1)``, sum ``binsize`` blocks, subtract, clip.

    Every argument is a column name, a Column or a constant, so each row may
    carry its own request settings.  Leftover rows and columns of a crop that
    does not divide by ``binsize`` are dropped.  Returns ``keep`` plus the
    new ``n_x``, ``n_y`` and ``pixels``; runs as one narrow Arrow stage.
    """
    params = {
        "_n_x": _col(n_x),
        "_n_y": _col(n_y),
        "_x0": _col(x0),
        "_x1": _col(n_x if x1 is None else x1),
        "_y0": _col(y0),
        "_y1": _col(n_y if y1 is None else y1),
        "_b": _col(binsize),
        "_sub": _col(subtract),
        "_lo": _col(kernels.NO_CLIP_LO if clip_lo is None else clip_lo),
        "_hi": _col(kernels.NO_CLIP_HI if clip_hi is None else clip_hi),
    }
    staged = df.select(*keep, "pixels", *[c.cast("long").alias(k) for k, c in params.items()])
    fields = [staged.schema[k] for k in keep] + [
        T.StructField("n_x", T.IntegerType()),
        T.StructField("n_y", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ]
    keep_names = list(keep)

    def run(batches):
        for batch in batches:
            yield kernels.transform_batch(batch, keep_names)

    return staged.mapInArrow(run, T.StructType(fields))


def clip_pixels(pixels, lo, hi) -> Column:
    """Clamp every value to ``[lo, hi]``, both ends included."""
    return F.transform(_col(pixels), lambda v: F.least(F.greatest(v, _col(lo)), _col(hi)))


def wrap_int16(pixels) -> Column:
    """Two's-complement narrowing to signed 16 bits: 32768 -> -32768, 40000 -> -25536."""
    return F.transform(_col(pixels), lambda v: F.pmod(v + 32768, F.lit(65536)) - 32768)


def count_outside_int16(pixels) -> Column:
    return F.size(F.filter(_col(pixels), lambda v: (v < -32768) | (v > 32767)))
