"""How much each depth slice changes between successive volumes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelmill.operators.volumes import raw_volume_planes

# Successive volumes compared in one group, so that a long recording spreads over many tasks.
VOLUMES_PER_GROUP = 64


def _with_change(pairs: DataFrame) -> DataFrame:
    """(path, c, z, pixels, later) to (path, c, z, change, total); without a later plane both are null."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            change, total = [], []
            for earlier, later in zip(batch.column("pixels"), batch.column("later")):
                if later.is_valid:
                    a, b = (p.values.to_numpy(zero_copy_only=False).astype(np.int64) for p in (earlier, later))
                    change.append(int(np.abs(b - a).sum()))
                    total.append(int((a + b).sum()))
                else:
                    change.append(None)
                    total.append(None)
            yield pa.record_batch(
                [*batch.select(["path", "c", "z"]).columns, pa.array(change, pa.int64()), pa.array(total, pa.int64())],
                ["path", "c", "z", "change", "total"])

    return pairs.mapInArrow(compare, "path string, c int, z int, change long, total long")


def slice_motion(frames: DataFrame, latest: DataFrame) -> DataFrame:
    """Change per (path, c, z) between successive volumes, as a share of the brightness.

    ``motion`` is the sum of absolute differences over all pairs of successive
    planes of one extent, divided by the sum of both planes' pixels; null
    without a pair or any light.  ``latest`` names each file's ``n_z``.
    Planes are grouped by stretches of volumes, and the first plane of a
    stretch also closes the stretch before.
    """
    planes = raw_volume_planes(frames, latest).select("path", "c", "z", "t", "n_x", "n_y", "pixels")
    group = F.floor(F.col("t") / VOLUMES_PER_GROUP)
    closes = (F.col("t") % VOLUMES_PER_GROUP == 0) & (F.col("t") > 0)
    grouped = planes.withColumn("group", F.explode(F.when(closes, F.array(group, group - 1)).otherwise(F.array(group))))
    following = Window.partitionBy("path", "c", "z", "group").orderBy("t")
    after = F.lead(F.struct("t", "n_x", "n_y", "pixels")).over(following)
    fits = (F.col("after.t") == F.col("t") + 1) & (F.col("after.n_x") == F.col("n_x")) & (F.col("after.n_y") == F.col("n_y"))
    pairs = (
        grouped.withColumn("after", after).filter(F.col("group") == group)
        .select("path", "c", "z", "pixels", F.when(fits, F.col("after.pixels")).alias("later"))
    )
    return _with_change(pairs).groupBy("path", "c", "z").agg(
        F.count("change").cast("int").alias("n_pairs"),
        F.try_divide(F.sum("change").cast("double"), F.sum("total").cast("double")).alias("motion"),
    )
