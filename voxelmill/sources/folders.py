"""Folders that count only once they are written in full."""

from __future__ import annotations

from pyspark.sql import SparkSession


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write was committed, by name.

    Spark leaves a ``_SUCCESS`` file as the last step of a write, so a folder
    appears here all at once or, after a failure, never.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().toString() for mark in found or [])
