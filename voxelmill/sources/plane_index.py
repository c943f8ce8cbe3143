"""The plane index: what planning needs to know of every plane, stored without pixels.

Which volumes a request yields, which background it can use and which pages are
missing follow from a plane's place, extent and validity.  Whether a plane is
valid shows only in its pixels, so it is found out once, when a table of frames
is first met, and kept in a small Parquet table on the shared file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelmill.operators.planes import PLANE_KEY, is_valid_plane
from voxelmill.sources.folders import finished

INDEX_COLUMNS = [*PLANE_KEY, "n_x", "n_y", "valid"]


def write_plane_index(frames: DataFrame, folder: str) -> None:
    """One row per plane of ``frames`` (repeated rows once), sorted so that a recording's pages lie together."""
    planes = frames.select(*PLANE_KEY, "n_x", "n_y", F.coalesce(is_valid_plane(), F.lit(False)).alias("valid"))
    planes.dropDuplicates(PLANE_KEY).repartitionByRange("path", "page").sortWithinPartitions(*PLANE_KEY).write.parquet(folder)


def _version(spark: SparkSession, table: str) -> str:
    """A number that changes when a file of ``table`` is added, removed or written anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
    return str(files.agg(F.sum(mark)).first()[0]).replace("-", "m")


def plane_index(spark: SparkSession, table: str, root: str) -> DataFrame:
    """The index of the frames in the Parquet ``table``, kept below ``root`` and built if there is none yet.

    A changed table gets a new index.  An index counts only once it is written in
    full; two runs that build it at the same time each write their own.
    """
    name = f"{root.rstrip('/')}/plane-index-{_version(spark, table)}"
    ready = finished(spark, f"{name}-*")
    if ready:
        return spark.read.parquet(ready[0])
    folder = f"{name}-{uuid.uuid4().hex[:12]}"
    write_plane_index(spark.read.parquet(table), folder)
    return spark.read.parquet(folder)
