"""Where a recording shows coherent activity, as a guide for segmentation.

A cell's voxels brighten together.  So each voxel's brightness over time is
correlated with that of its neighbours in the same depth slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.operators.folds import fold_in_order

# Volumes folded in one group, so that a long recording spreads over many tasks.
VOLUMES_PER_STRETCH = 256
# Half of a pixel's eight neighbours; each of the others has the pixel as such a neighbour.
SHIFTS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Smaller correlations are rounding errors of none.
SMALLEST = 1e-9


def _neighbours(plane: np.ndarray, shift: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Views of the pixels that have a neighbour at ``shift``, and of these neighbours."""
    (n_x, n_y), (dx, dy) = plane.shape, shift
    return plane[: n_x - dx, max(0, -dy) : n_y - max(0, dy)], plane[dx:, max(0, dy) : n_y - max(0, -dy)]


def _moments(rows: Iterator[tuple]) -> tuple:
    """Count, mean and summed products of deviations of a slice over time, merged from those of its parts.

    ``moments`` holds each pixel's squared deviations, then its products with
    the neighbour at every shift.  Merging by the difference of the means loses
    no precision, and a constant series keeps exactly zero.
    """
    seen, mean, moments = 0, None, None
    for _, n_x, n_y, n, part, part_moments in rows:
        part = part.reshape(n_x, n_y).astype(float)
        if seen:
            gap, weight = part - mean, seen * n / (seen + n)
            moments[0] += weight * gap**2
            for products, shift in zip(moments[1:], SHIFTS):
                here, there = _neighbours(gap, shift)
                _neighbours(products, shift)[0][...] += weight * here * there
            mean += gap * (n / (seen + n))
        else:
            mean, moments = part, np.zeros((1 + len(SHIFTS), n_x, n_y))
        if len(part_moments):
            moments += part_moments.reshape(moments.shape)
        seen += n
    return n_x, n_y, seen, mean.ravel(), moments.ravel()


def _mean_correlation(rows: Iterator[tuple]) -> tuple:
    """Mean correlation of every pixel of a slice with its neighbours, NaN where it has none."""
    n_x, n_y, n, _, moments = _moments(rows)
    spread, *products = moments.reshape(-1, n_x, n_y)
    total, count = np.zeros((n_x, n_y)), np.zeros((n_x, n_y))
    for product, shift in zip(products, SHIFTS):
        here, there = _neighbours(spread, shift)
        varies = (here > 0) & (there > 0)
        scale = np.where(varies, np.sqrt(here) * np.sqrt(there), 1)
        correlation = np.where(varies, _neighbours(product, shift)[0] / scale, 0)
        for side in (0, 1):
            _neighbours(total, shift)[side][...] += correlation
            _neighbours(count, shift)[side][...] += varies
    mean = np.where(count > 0, total / np.maximum(count, 1), np.nan)
    return n, np.where(np.abs(mean) <= SMALLEST, 0, mean).ravel()


def _stack(rows: Iterator[tuple]) -> tuple:
    slices = [(n, values) for _, n, values in rows]
    return slices[0][0], np.concatenate([values for _, values in slices])


def correlation_map(volumes: DataFrame, stretch: int = VOLUMES_PER_STRETCH) -> DataFrame:
    """Each voxel's mean correlation over time with its neighbours, per request, channel and extent.

    ``volumes`` holds one row per (request_id, t, c) with ``n_x, n_y, n_z, pixels``.
    ``correlation`` follows the order of ``pixels``; ``n_t`` counts the volumes.
    Voxels that never change are null and left out of their neighbours' means.
    Every slice is folded by itself, first within stretches of volumes.
    """
    keys = ["request_id", "c", "n_x", "n_y", "n_z"]
    size = F.col("n_x") * F.col("n_y")
    slices = F.transform(
        F.sequence(F.lit(0), F.col("n_z") - 1), lambda z: F.struct(z.alias("z"), F.slice("pixels", z * size + 1, size).alias("mean")))
    planes = volumes.select(*keys, "t", F.explode(slices).alias("slice")).select(
        *keys, "slice.z", F.floor(F.col("t") / stretch).alias("stretch"), "t", F.col("n_x").alias("rows"),
        F.col("n_y").alias("columns"), F.lit(1).alias("n"), "slice.mean", F.array().cast("array<double>").alias("moments"))
    parts = fold_in_order(
        planes, [*keys, "z", "stretch"], ["t"], "rows int, columns int, n int, mean array<double>, moments array<double>", _moments)
    found = fold_in_order(parts, [*keys, "z"], ["stretch"], "n_t int, correlation array<double>", _mean_correlation)
    return fold_in_order(found, keys, ["z"], "n_t int, correlation array<double>", _stack)
