"""Session manifests: parse ``metadata.txt`` sections and route recordings.

A manifest lists primary recordings.  A quoted id and a colon open the section
of a primary; in it, each line ``label = "id"`` names a labelled child.

Lines are parsed independently after removing all white space; a window
over each manifest's lines carries the section header down.  Routing
then decides each recording's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxelmill.sources.files import raw_files

HEADER_PATTERN = r'^"([^"]+)"'
CHILD_PATTERN = r'^([^="]+)="([^"]*)"$'
DEFAULT_BASE = "/out"


def manifest_lines(spark: SparkSession, paths) -> DataFrame:
    """Read ``metadata.txt`` files into ``manifest_path, line_no, line`` rows (1-based lines).

    Each file is read whole (manifests are small text files) so that line
    numbers are exact; a CR before the line break is kept in ``line``.
    """
    df = spark.read.text(paths, wholetext=True).withColumn("manifest_path", F.input_file_name())
    lines = df.select(
        F.regexp_replace("manifest_path", r"^file:", "").alias("manifest_path"),
        F.posexplode(F.split("value", "\n")).alias("i", "line"),
    )
    # A final line break does not open another (empty) line.
    total = F.max("i").over(Window.partitionBy("manifest_path"))
    lines = lines.withColumn("_last", total)
    keep = ~((F.col("i") == F.col("_last")) & (F.col("line") == ""))
    return lines.filter(keep).select("manifest_path", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def assign_sections(lines: DataFrame) -> DataFrame:
    """Cleaned text, header (if the line opens a section) and the section each line is in."""
    cleaned = F.regexp_replace("line", r"\s", "")
    header = F.regexp_extract("cleaned", HEADER_PATTERN, 1)
    w = Window.partitionBy("manifest_path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    out = lines.select("manifest_path", "line_no", cleaned.alias("cleaned"))
    out = out.withColumn("header", F.when(header != "", header))
    return out.withColumn("section", F.last("header", ignorenulls=True).over(w))


def read_manifest(lines: DataFrame) -> DataFrame:
    """Manifest rows ``manifest_path, line_no, parent, label, child``.

    Each ``LABEL="VALUE"`` line with a non-empty value under a primary gives
    a row; a primary without any child, in all its sections, gives one row with
    null label and child at its first header line.  Lines before any primary are ignored.
    """
    s = assign_sections(lines)
    label = F.regexp_extract("cleaned", CHILD_PATTERN, 1)
    value = F.regexp_extract("cleaned", CHILD_PATTERN, 2)
    is_child = F.col("cleaned").rlike(CHILD_PATTERN) & (value != "") & F.col("section").isNotNull()
    children = s.filter(is_child).select(
        "manifest_path", "line_no", F.col("section").alias("parent"), label.alias("label"), value.alias("child"),
    )
    primaries = s.filter(F.col("header").isNotNull()).groupBy("manifest_path", F.col("header").alias("parent")).agg(
        F.min("line_no").alias("line_no"))
    childless = primaries.join(
        children.select("manifest_path", "parent").distinct(), ["manifest_path", "parent"], "left_anti"
    ).select(
        "manifest_path", "line_no", "parent", F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("child"),
    )
    return children.unionByName(childless)


def list_primaries(lines: DataFrame) -> DataFrame:
    """Primary recordings of each manifest with their first header line and the manifest's count."""
    s = assign_sections(lines).filter(F.col("header").isNotNull())
    firsts = s.groupBy("manifest_path", F.col("header").alias("primary_id")).agg(
        F.min("line_no").alias("line_no")
    )
    w = Window.partitionBy("manifest_path")
    return firsts.withColumn("n_primaries", F.count(F.lit(1)).over(w).cast("int"))


def route_recordings(files: DataFrame, manifest: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """File-driven routing: every raw file gets a folder; children go under their primary.

    When a child is listed more than once, the row with the greatest
    (manifest_path, line_no) wins.
    """
    raw = raw_files(files).select("path", "recording")
    last_parent = (
        manifest.filter(F.col("child").isNotNull())
        .groupBy(F.col("child").alias("recording"))
        .agg(F.max_by("parent", F.struct("manifest_path", "line_no")).alias("parent"))
    )
    routed = raw.join(last_parent, "recording", "left")
    out_dir = F.when(
        F.col("parent").isNotNull(),
        F.concat(F.lit(base + "/"), F.col("parent"), F.lit("_output/neuropal/"), F.col("recording")),
    ).otherwise(F.concat(F.lit(base + "/"), F.col("recording"), F.lit("_output")))
    return routed.select("path", "recording", "parent", out_dir.alias("output_dir"))


def route_from_manifest(files: DataFrame, manifest: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Manifest-driven routing: only listed recordings with files; missing primaries skip their children."""
    raw = raw_files(files).select("path", "recording")
    primaries = manifest.select(F.col("parent").alias("recording")).distinct().join(raw, "recording")
    prim_rows = primaries.select(
        F.concat(F.lit(base + "/"), F.col("recording"), F.lit("_output")).alias("output_dir"),
        "recording", "path", F.lit(None).cast("string").alias("parent"),
    )
    pairs = manifest.filter(F.col("child").isNotNull()).select("parent", F.col("child").alias("recording")).distinct()
    pairs = pairs.join(raw.select(F.col("recording").alias("parent")).distinct(), "parent", "left_semi")
    child_rows = pairs.join(raw, "recording").select(
        F.concat(F.lit(base + "/"), F.col("parent"), F.lit("_output/neuropal/"), F.col("recording")).alias("output_dir"),
        "recording", "path", "parent",
    )
    return prim_rows.unionByName(child_rows)


def listed_ids(manifest: DataFrame) -> DataFrame:
    """Every id named by a manifest with its role (``primary`` or ``child``)."""
    prim = manifest.select("manifest_path", F.col("parent").alias("id"), F.lit("primary").alias("role"))
    kids = manifest.filter(F.col("child").isNotNull()).select(
        "manifest_path", F.col("child").alias("id"), F.lit("child").alias("role")
    )
    return prim.unionByName(kids).distinct()


def missing_children(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Ids named by manifests (as primary or child) that have no raw recording file."""
    have = raw_files(files).select(F.col("recording").alias("id")).distinct()
    return listed_ids(manifest).join(have, "id", "left_anti").select("manifest_path", "id", "role")


def unlisted_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Raw files no manifest names, which manifest-driven runs would ignore."""
    ids = listed_ids(manifest).select(F.col("id").alias("recording")).distinct()
    raw = raw_files(files).join(ids, "recording", "left_anti")
    with_folder = raw.select("path", "recording", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"))
    manifests = files.select(F.col("path").alias("_m")).filter(F.col("_m").endswith("/metadata.txt"))
    joined = with_folder.join(
        manifests, F.concat(F.col("folder"), F.lit("/metadata.txt")) == F.col("_m"), "left"
    )
    return joined.select("path", "recording", "folder", F.col("_m").isNotNull().alias("has_manifest"))
