"""Volume operators: stack planes by depth, and project them.

A volume is the ``n_z`` planes of one time point and channel.  Stacking
holds one volume at a time; projection is a fold that is pre-reduced inside
each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.operators import kernels
from voxelmill.operators.folds import fold_in_order, fold_planes, planes_of_tiles
from voxelmill.operators.joins import broadcast_checked
from voxelmill.operators.planes import clean_planes, file_summary

# Physical voxel spacing written with every volume (micrometres, diagonal).
VOXEL_SPACING = 0.54
SPACING_MATRIX = [[VOXEL_SPACING, 0.0, 0.0], [0.0, VOXEL_SPACING, 0.0], [0.0, 0.0, VOXEL_SPACING]]


def spacing_column():
    return F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in SPACING_MATRIX])


def assemble(planes: DataFrame, keys: list[str], z: str = "z", n_zk: str = "n_zk") -> DataFrame:
    """Stack planes into one volume per ``keys``, ordered by depth.

    The planes are shuffled and sorted once, then stacked as they arrive: a task
    holds one volume at a time.  Repeated planes are identical copies, of which
    the second and later ones are passed over.  A volume is kept only when every
    depth is present once and all planes share one extent;
    ``pixels[z*n_x*n_y + x*n_y + y]``.
    """
    staged = planes.select(*keys, F.col(n_zk).cast("int").alias("n_z"), F.col(z).alias("_z"), "n_x", "n_y", "pixels")

    def stack(rows: Iterator[tuple]) -> tuple | None:
        stacked, last = [], None
        for n_z, depth, n_x, n_y, pixels in rows:
            if last and depth == last[0]:
                if (n_x, n_y) != last[1] or not np.array_equal(pixels, stacked[-1]):
                    return None
                continue
            if len(stacked) == n_z or (last and (n_x, n_y) != last[1]):
                return None
            stacked.append(pixels)
            last = (depth, (n_x, n_y))
        return (*last[1], n_z, np.concatenate(stacked)) if len(stacked) == n_z else None

    return fold_in_order(staged, keys, ["_z"], "n_x int, n_y int, n_z int, pixels array<int>", stack)


def raw_volume_planes(frames: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct valid planes with (t, z) from the latest request's n_z, partial last volume dropped."""
    summary = file_summary(frames).select("path", "n_pages", "file_n_x", "file_n_y")
    control = broadcast_checked(latest.filter(F.col("n_z") >= 1).select("path", "n_z").join(summary, "path"))
    planes = clean_planes(frames).join(control, "path")
    n_t = F.floor(F.col("n_pages") / F.col("n_z"))
    return planes.filter(F.col("page") < n_t * F.col("n_z")).select(
        "path", "page", "c", "n_x", "n_y", "pixels", "n_z", "file_n_x", "file_n_y",
        F.floor(F.col("page") / F.col("n_z")).cast("int").alias("t"),
        (F.col("page") % F.col("n_z")).cast("int").alias("z"),
    )


def assemble_raw_volumes(frames: DataFrame, latest: DataFrame) -> DataFrame:
    """Raw planes regrouped into one (Y, X, Z)-sized volume per (path, t, c)."""
    planes = raw_volume_planes(frames, latest)
    vols = assemble(planes, ["path", "t", "c"], z="z", n_zk="n_z")
    return vols.select(
        "path", "t", "c",
        F.array(F.col("n_y"), F.col("n_x"), F.col("n_z")).alias("sizes"),
        spacing_column().alias("spacing"),
        "pixels",
    )


def max_projection(frames: DataFrame, latest: DataFrame) -> DataFrame:
    """Maximum over depth of every raw volume, from planes with the file's extent."""
    planes = raw_volume_planes(frames, latest).filter(
        (F.col("n_x") == F.col("file_n_x")) & (F.col("n_y") == F.col("file_n_y"))
    )
    keys = ["path", "t", "c", "n_x", "n_y"]
    proj = planes_of_tiles(fold_planes(planes, keys, "max"), keys, ["values"], {"n_planes": F.max("n").cast("int")})
    return proj.select(*keys, "n_planes", F.col("values").cast("array<int>").alias("pixels"))


def project_volumes(volumes: DataFrame, keys: list[str]) -> DataFrame:
    """Maximum over depth of already stacked volumes (``pixels[z*n_x*n_y + i]``)."""
    staged = volumes.select(*keys, "n_x", "n_y", "n_z", "pixels")
    at = len(staged.columns) - 1

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, values = kernels.list_parts(batch.column(at))
            depths = np.maximum(batch.column("n_z").to_numpy(), 1)
            flat = [values[a:b].reshape(n, -1).max(axis=0) for a, b, n in zip(offsets, offsets[1:], depths)]
            ends = np.cumsum([0, *map(len, flat)]).astype(np.int32)
            pixels = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *flat]), pa.int32()))
            yield batch.set_column(at, "pixels", pixels)

    return staged.mapInArrow(project, staged.schema).drop("n_z")
