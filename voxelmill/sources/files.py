"""Recording file listings, catalogues and session folder summaries.

The file list comes either from a ``scope_files`` table or, for a live
folder tree, from Spark's ``binaryFile`` source with only path, length and
modification time selected (file contents are never read for a listing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelmill.functions.paths import file_name, folder, folder_name, is_blank_file, is_recording_file, recording_id
from voxelmill.functions.paths import BLANK_FOLDER_NAME
from voxelmill.operators.planes import file_summary


def scan_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List files under ``root`` as a ``scope_files``-shaped table (no content read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    return df.select(
        F.regexp_replace("path", r"^file:", "").alias("path"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("modified_at"),
    )


def list_recordings(files: DataFrame) -> DataFrame:
    """Recording files (``.nd2`` in any case, no ``._`` copies) with id and kind."""
    rec = files.filter(is_recording_file("path"))
    kind = F.when(is_blank_file("path"), F.lit("blank")).otherwise(F.lit("raw"))
    return rec.select("path", recording_id("path").alias("recording"), kind.alias("kind"))


def raw_files(files: DataFrame) -> DataFrame:
    return list_recordings(files).filter(F.col("kind") == "raw")


def require_blank_files(files: DataFrame, blank_dirs: DataFrame) -> None:
    """Raise when a requested blank folder (column ``blank_dir``) lists no blank recording."""
    wanted = blank_dirs.select(F.regexp_replace("blank_dir", r"/+$", "").alias("source")).filter(
        F.col("source").isNotNull()
    ).distinct()
    have = list_recordings(files).filter(F.col("kind") == "blank").select(folder("path").alias("source")).distinct()
    missing = wanted.join(have, "source", "left_anti").limit(5).collect()
    if missing:
        raise FileNotFoundError(f"blank folders without recordings: {[r.source for r in missing]}")


def catalog(files: DataFrame, frames: DataFrame) -> DataFrame:
    """Every recording file with kind, size, and page/channel/extent counts from its frames.

    Only key columns of the frames are read; the counts are null for files
    without rows (truncated or empty files).
    """
    listed = list_recordings(files).join(files.select("path", "file_size"), "path")
    summary = file_summary(frames).select(
        "path",
        F.col("n_pages").cast("int").alias("n_pages"),
        F.size("channels_present").cast("int").alias("n_channels"),
        F.col("file_n_x").alias("n_x"),
        F.col("file_n_y").alias("n_y"),
    )
    return listed.join(summary, "path", "left").select(
        "path", "recording", "kind", "file_size", "n_pages", "n_channels", "n_x", "n_y"
    )


def session_folder(path_col="path"):
    """The session folder of a recording: its folder, or the parent of its blank folder."""
    return F.when(is_blank_file(path_col), folder(folder(path_col))).otherwise(folder(path_col))


def session_inventory(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per session folder: raw and blank recordings, other files, bytes and manifest entries."""
    recs = list_recordings(files).join(files.select("path", "file_size"), "path")
    sessions = recs.groupBy(session_folder().alias("folder")).agg(
        F.sum(F.when(F.col("kind") == "raw", 1).otherwise(0)).cast("int").alias("n_raw"),
        F.sum(F.when(F.col("kind") == "blank", 1).otherwise(0)).cast("int").alias("n_blank"),
        F.sum("file_size").cast("long").alias("total_bytes"),
    )
    others = files.join(recs.select("path"), "path", "left_anti")
    parent = folder("path")
    other_folder = F.when(folder_name("path") == BLANK_FOLDER_NAME, folder(parent)).otherwise(parent)
    other_counts = others.groupBy(other_folder.alias("folder")).agg(F.count(F.lit(1)).cast("int").alias("n_other"))
    entries = manifest.groupBy(F.regexp_replace("manifest_path", r"/metadata\.txt$", "").alias("folder")).agg(
        F.count_distinct("parent").cast("int").alias("n_primaries"),
        F.count_distinct("child").cast("int").alias("n_children"),
    )
    man_folder = manifest.select("manifest_path").filter(F.col("manifest_path").endswith("/metadata.txt"))
    entries = entries.join(
        man_folder.select(F.regexp_replace("manifest_path", r"/metadata\.txt$", "").alias("folder")).distinct(),
        "folder",
    )
    out = sessions.join(other_counts, "folder", "left").join(entries, "folder", "left")
    return out.select(
        "folder", "n_raw", "n_blank",
        F.coalesce("n_other", F.lit(0)).alias("n_other"),
        "total_bytes",
        F.coalesce("n_primaries", F.lit(0)).alias("n_primaries"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
    )


def name_of(path_col="path"):
    return file_name(path_col)
