"""Structured Streaming jobs over arriving frame pages.

Frames arrive as Parquet files in a drop folder; each micro-batch reads
new files.  The correcting stream removes repeated planes with streaming
deduplication on (path, page, c), whose state holds keys only, so a copy that
arrives late is still dropped.  The running mean finds them from a list of keys,
so that its planes are folded where they are read.  Results are written by ``foreachBatch`` into one folder
per batch id, overwritten on replay, so a restart from the checkpoint never
duplicates output.  Aggregating streams run in update mode: a batch writes
only the groups it changed, and the current state is, per key, the row of
the latest batch that wrote it.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelmill.operators.background import UNIFORM_PAGES
from voxelmill.operators.folds import fold_in_order, fold_planes, planes_of_tiles
from voxelmill.operators.joins import broadcast_checked
from voxelmill.operators.planes import (
    MAX_PUSHED_PATHS, PLANE_KEY, distinct_planes, file_summary, is_valid_plane, page_ranges, valid_planes, with_position)
from voxelmill.plans.requests import latest_requests, preprocess_requests, runnable, with_path

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("n_x", T.IntegerType()),
        T.StructField("n_y", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
        T.StructField("acquired_at", T.TimestampNTZType()),
    ]
)

# Logs that the correcting stream keeps of itself, below its work folder.
ARRIVALS, EMISSIONS = "page_arrivals", "volume_emissions"
LOG_SCHEMAS = {
    ARRIVALS: "path string, page int, arrived_at timestamp_ntz",
    EMISSIONS: "request_id long, t int, c int, emitted_at timestamp_ntz",
}

# Ended recordings are closed in batches of their own, numbered from here.
FIRST_CLOSING_BATCH = 10**12


def frame_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_trigger: int = 1,
                 schema: T.StructType | None = None) -> DataFrame:
    """Frame pages arriving as Parquet files in ``folder`` (``files_per_trigger`` per micro-batch)."""
    return (
        spark.readStream.schema(schema or FRAME_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def table_stream(spark: SparkSession, table: str, schema: T.StructType, bytes_per_trigger: int = 512 << 20) -> DataFrame:
    """The rows of the Parquet ``table``, which may be one file or a folder of files, as a stream.

    Spark streams from folders only, except where the path is a pattern; the
    braces make it one that matches the table alone.  Micro-batches are bounded
    by bytes, so a table in many small files does not take many batches.
    """
    folder, name = table.rstrip("/").rsplit("/", 1)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(f"{folder}/{{{name}}}")


def _run(stream: DataFrame, on_batch, checkpoint: str, mode: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def _read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there (any file system)."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _latest_rows(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current state from update-mode output: per key, the row of the latest batch that changed it."""
    batches = spark.read.parquet(out)
    cols = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*cols), "batch_id")
    return batches.groupBy(*keys).agg(latest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def run_to_latest_rows(state: DataFrame, work: str, keys: list[str]) -> DataFrame:
    """Run an aggregating stream to the end of its input; the current row of every key."""
    _run(state, _batch_writer(f"{work}/state"), f"{work}/checkpoint", "update")
    return _latest_rows(state.sparkSession, f"{work}/state", keys)


# ------------------------------------------------------------ running mean

MEAN_KEYS = ["path", "c", "n_x", "n_y"]


def running_mean_state(planes: DataFrame) -> DataFrame:
    """Pixel sums of the planes of each file, channel and extent, in tiles, and the number ``n`` of planes.

    Pixels without a value add nothing.  The rows with ``gaps`` count them, so that the mean leaves them out.
    """
    missing = F.exists("pixels", lambda v: v.isNull())
    filled = F.transform("pixels", lambda v: F.coalesce(v, F.lit(0)))
    marked = F.transform("pixels", lambda v: v.isNull().cast("int"))

    def part(gaps: bool, pixels: Column) -> Column:
        return F.struct(F.lit(gaps).alias("gaps"), pixels.alias("pixels"))

    parts = F.when(missing, F.array(part(False, filled), part(True, marked))).otherwise(F.array(part(False, F.col("pixels"))))
    return fold_planes(planes.select(*MEAN_KEYS, F.inline(parts)), [*MEAN_KEYS, "gaps"], "sum")


def finish_mean_frame(sums: DataFrame, planes: DataFrame) -> DataFrame:
    """Mean image per (path, c) from the sums of all batches, planes of the file's first extent only."""
    extent = broadcast_checked(file_summary(planes).select("path", "file_n_x", "file_n_y"))
    same = (F.col("n_x") == F.col("file_n_x")) & (F.col("n_y") == F.col("file_n_y"))

    def mean(rows: Iterator[tuple]) -> tuple:
        total, counts = 0, 0
        for gaps, values, n in rows:
            total, counts = (total, counts - values) if gaps else (total + values, counts + n)
        counts = np.broadcast_to(counts, total.shape)
        return np.divide(total, counts, out=np.full(total.shape, np.nan), where=counts > 0), int(counts.max())

    tiles = sums.join(extent, "path").filter(same).select("path", "c", "tile", "gaps", "values", "n")
    means = fold_in_order(tiles, ["path", "c", "tile"], [], "means array<double>, n int", mean)
    return planes_of_tiles(means, ["path", "c"], ["means"], {"n_planes": F.max("n")}).select("path", "c", "n_planes", "means")


def stream_mean_frame(stream: DataFrame, work: str) -> DataFrame:
    """Run the running-mean stream to the end of its input and return the final mean images.

    A batch adds the sums of its planes, folded where they are read.  Copies of
    planes, also of earlier batches, are found from a list of all planes without
    their pixels; the copy that arrived first counts.
    """
    spark = stream.sparkSession
    listed, sums = f"{work}/planes", f"{work}/sums"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Places sort by batch, so that a plane's first copy stays the same.
        placed = batch.withColumn("_file", F.concat(F.lit(f"{batch_id:020d} "), "_file"))
        written = f"{listed}/batch_id={batch_id}"
        placed.select(*PLANE_KEY, "n_x", "n_y", "_file", "_row").write.mode("overwrite").parquet(written)
        known = spark.read.parquet(written)
        if batch_id:
            pages = known.groupBy("path").agg(F.min("page").alias("page_lo"), (F.max("page") + 1).alias("page_hi"))
            earlier = spark.read.parquet(listed).filter(F.col("batch_id") < batch_id).drop("batch_id")
            known = known.unionByName(earlier.filter(page_ranges(pages) | F.col("page").isNull()))
        new = distinct_planes(valid_planes(placed), key_source=known)
        running_mean_state(new).write.mode("overwrite").parquet(f"{sums}/batch_id={batch_id}")

    _run(with_position(stream), on_batch, f"{work}/checkpoint", "append")
    return finish_mean_frame(spark.read.parquet(sums), spark.read.parquet(listed))


# ------------------------------------------------------ volume completeness


def completeness_state(frames: DataFrame) -> DataFrame:
    """Per (path, page): the channels with a valid plane, and when the page was first acquired.

    Both stay as they are when a row comes again.
    """
    channels = F.collect_set(F.when(is_valid_plane(), F.col("c")))
    return frames.groupBy("path", "page").agg(F.min("acquired_at").alias("acquired_at"), channels.alias("channels"))


def finish_completeness(state: DataFrame, requests: DataFrame) -> DataFrame:
    """Volumes whose pages all have a valid plane; without the time of every page, ``completed_at`` is null."""
    latest = broadcast_checked(latest_requests(requests).filter("n_z >= 1").select("path", "n_z"))
    t = F.floor(F.col("page") / F.col("n_z")).cast("int")
    planes = state.join(latest, "path").select("path", t.alias("t"), F.explode("channels").alias("c"), "n_z", "acquired_at")
    volumes = planes.groupBy("path", "t", "c", "n_z").agg(
        F.count("*").alias("n"), F.count("acquired_at").alias("n_times"), F.max("acquired_at").alias("last"))
    return volumes.filter("n = n_z").select("path", "t", "c", F.when(F.col("n_times") == F.col("n"), F.col("last")).alias("completed_at"))


def stream_volume_completeness(stream: DataFrame, requests: DataFrame, work: str) -> DataFrame:
    return finish_completeness(run_to_latest_rows(completeness_state(stream), work, ["path", "page"]), requests)


# ------------------------------------------------- arrival-driven correction


def touched_volumes_filter(batch: DataFrame, requests: DataFrame, head_pages: int = UNIFORM_PAGES,
                           max_files: int = MAX_PUSHED_PATHS) -> Column | None:
    """Predicate over staged planes: the volumes a batch touched, plus each touched file's head pages.

    Per touched file, the page span runs from the start of the volume before
    the earliest one holding a page of the batch (a later page can make it
    whole) to the end of the latest one, under any request's ``n_z``.  A batch that brings a head page selects the whole
    file, since completing the head may make earlier volumes ready.  Returns
    None when the batch touches more than ``max_files`` files.
    """
    r = runnable(with_path(requests)).select("path", "n_z")
    pages = batch.groupBy("path").agg(F.min("page").alias("lo"), F.max("page").alias("hi"))
    spans = pages.join(r, "path").groupBy("path").agg(
        F.min("lo").alias("first"),
        F.min((F.floor(F.col("lo") / F.col("n_z")) - 1) * F.col("n_z")).alias("lo"),
        F.max((F.floor(F.col("hi") / F.col("n_z")) + 1) * F.col("n_z") - 1).alias("hi"),
    )
    rows = spans.limit(max_files + 1).collect()
    if len(rows) > max_files:
        return None
    later = [row for row in rows if row.first is not None and row.first >= head_pages]
    pred = F.col("path").isin([row.path for row in rows if row not in later])
    for row in later:
        in_span = (F.col("page") < head_pages) | F.col("page").between(int(row.lo), int(row.hi))
        pred = pred | ((F.col("path") == row.path) & in_span)
    return pred


def _log(rows: DataFrame, time_column: str, log: str, batch_id: int, at: datetime) -> None:
    """Write a batch's part of a log, all rows with the time ``at``; a replayed batch replaces its own part."""
    time = F.lit(at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    rows.withColumn(time_column, time).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")


def _ready_levels(planes: DataFrame, pages: int = UNIFORM_PAGES) -> DataFrame:
    """(path, c) whose first ``pages`` pages have all arrived; one with a bad plane will not get better."""
    head = planes.filter(F.col("page") < pages)
    return head.groupBy("path", "c").agg(F.count_distinct("page").alias("k")).filter(F.col("k") == pages)


def stream_preprocess_arrivals(
    stream: DataFrame, requests: DataFrame, work: str, input_complete: bool = True, ended: DataFrame | None = None
) -> DataFrame:
    """Correct volumes as their pages arrive; each volume is written once.

    A volume is emitted when all its kept pages have arrived, a page of the
    next volume exists (so it is not a partial last volume), and its
    channel's background inputs (the first 400 pages) are complete.  A
    recording that has ended does not wait for pages that never came: its
    remaining volumes are emitted with the background from the pages that
    exist.  ``ended`` (``path``) names such recordings; ``input_complete``
    says that all have.  Others wait for a later run on the same ``work``
    folder, which resumes from the checkpoint.  Each batch only revisits
    files it touched, and volumes emitted before are not corrected again.
    When pages were received and volumes emitted is logged under ``work``, in
    the folders and columns of ``LOG_SCHEMAS``.
    """
    spark = stream.sparkSession
    staging, emitted = f"{work}/planes", f"{work}/volumes"
    unique = stream.dropDuplicates(["path", "page", "c"])
    staged_schema = T.StructType([*stream.schema.fields, T.StructField("valid", T.BooleanType())])

    def staged_planes() -> DataFrame | None:
        # Planes staged without a note count as valid until their pixels are read.
        planes = _read_if_present(spark, staging, staged_schema)
        return None if planes is None else planes.withColumn("valid", F.coalesce("valid", F.lit(True)))

    def emit(planes: DataFrame, batch_id: int, final: bool) -> None:
        ready = None if final else broadcast_checked(_ready_levels(planes).select("path", "c"))
        vols = preprocess_requests(planes, requests, ready_levels=ready, done=_emitted_by_others(spark, emitted, batch_id))
        written = f"{emitted}/batch_id={batch_id}"
        vols.write.mode("overwrite").parquet(written)
        done = datetime.now(UTC)
        _log(spark.read.parquet(written).select("request_id", "t", "c"), "emitted_at", f"{work}/{EMISSIONS}", batch_id, done)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        received = datetime.now(UTC)
        # Stage the batch once and work from the staged copy, so the stream
        # (source scan and deduplication) is not recomputed.
        noted = batch.withColumn("valid", F.coalesce(is_valid_plane(), F.lit(False)))
        noted.write.mode("overwrite").parquet(f"{staging}/batch_id={batch_id}")
        fresh = spark.read.parquet(f"{staging}/batch_id={batch_id}")
        _log(fresh.select("path", "page").distinct(), "arrived_at", f"{work}/{ARRIVALS}", batch_id, received)
        # The log has one row per page, the staged planes one per page and channel.
        pages = spark.read.parquet(f"{work}/{ARRIVALS}/batch_id={batch_id}")
        arrived = staged_planes().filter(F.col("batch_id") <= batch_id).drop("batch_id")
        pred = touched_volumes_filter(pages, requests)
        if pred is None:
            arrived = arrived.join(F.broadcast(pages.select("path").distinct()), "path", "left_semi")
        else:
            arrived = arrived.filter(pred)
        emit(arrived, batch_id, final=False)

    _run(unique, on_batch, f"{work}/checkpoint", "append")
    staged = staged_planes()
    if staged is not None and (input_complete or ended is not None):
        if not input_complete:
            staged = staged.join(ended.select("path").distinct(), "path", "left_semi")
        out = _read_if_present(spark, emitted)
        last = None if out is None else out.agg(F.max("batch_id")).first()[0]
        emit(staged.drop("batch_id"), max(FIRST_CLOSING_BATCH, (last or 0) + 1), final=True)
    out = _read_if_present(spark, emitted)
    return None if out is None else out.drop("batch_id")


def _emitted_by_others(spark: SparkSession, emitted: str, batch_id: int) -> DataFrame | None:
    """Volumes emitted by other batches; a replayed batch replaces its own."""
    out = _read_if_present(spark, emitted)
    return None if out is None else out.filter(F.col("batch_id") != batch_id)
