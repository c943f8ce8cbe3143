"""The clean frames table on shared storage, and the quarantine beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.functions.paths import recording_id
from voxelmill.operators.frames import ingest, quarantine


def write_frames(frames: DataFrame, clean: str, bad: str) -> DataFrame:
    """Write usable planes to ``clean`` and the others, with their reason, to ``bad``; returns the clean table.

    Both are partitioned by recording.  A recording's partition is replaced as
    a whole, so ingesting the same files again adds nothing, and other
    recordings stay.
    """
    planes = ingest(frames)
    for rows, folder in ((planes, clean), (quarantine(frames).withColumn("recording", recording_id("path")), bad)):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("recording").parquet(folder)
    # The schema keeps Spark from reading dated recording ids as dates.
    stored = frames.sparkSession.read.schema(planes.schema).parquet(clean)
    return stored.withColumn("recording", F.coalesce("recording", F.lit(""))).select(*planes.columns)
