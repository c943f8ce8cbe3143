"""Reference volumes: labelled recordings of an immobilized animal, averaged over time.

A session manifest names, under each primary recording, children that were taken
with the animal held still, each with a label.  The mean of a child's corrected
volumes is a clean image of what the label marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.functions.paths import recording_id
from voxelmill.operators.folds import fold_planes, planes_of_tiles
from voxelmill.plans.requests import preprocess_requests, with_path

LINK = ["manifest_path", "parent", "label", "child"]
EXTENT = ["c", "n_x", "n_y", "n_z"]


def labelled_children(manifest: DataFrame) -> DataFrame:
    """Distinct links from a primary recording to its labelled children."""
    return manifest.filter(F.col("child").isNotNull()).select(*LINK).distinct()


def reference_volumes(frames: DataFrame, manifest: DataFrame, requests: DataFrame) -> DataFrame:
    """Mean volume over time of every labelled child, per link, channel and volume extent.

    A child's volumes are those of the latest request for its recording id.
    ``n_t`` counts them; ``pixels`` are not rounded.  Each child is corrected and
    averaged once, however many primaries and labels name it.
    """
    links = labelled_children(manifest)
    asked = with_path(requests).withColumn("child", recording_id("path")).join(links.select("child").distinct(), "child", "left_semi")
    latest = asked.groupBy("child").agg(
        F.max_by(F.struct(*requests.columns), F.struct("submitted_at", "request_id")).alias("request"))
    volumes = preprocess_requests(frames, latest.select("request.*"))
    keys = ["recording", *EXTENT]
    means = planes_of_tiles(fold_planes(volumes, keys, "mean"), keys, ["values"], {"n_t": F.max("n").cast("int")})
    return links.join(means, F.col("child") == F.col("recording")).select(*LINK, *EXTENT, "n_t", F.col("values").alias("pixels"))


def children_without_volumes(references: DataFrame, manifest: DataFrame) -> DataFrame:
    """Links whose child gave no reference volume, from what :func:`reference_volumes` returned."""
    return labelled_children(manifest).join(references.select("manifest_path", "child").distinct(), ["manifest_path", "child"], "left_anti").select(*LINK)
