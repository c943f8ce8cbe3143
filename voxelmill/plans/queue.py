"""Working off the request queue: refuse, run the latest valid request of each recording, report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.plans.outputs import accepted_requests, request_problems, unwritten_volumes
from voxelmill.plans.requests import latest_requests
from voxelmill.plans.runs import write_requests


def run_queue(frames: DataFrame, index: DataFrame, requests: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Run every request that is due and return one row per request.

    Requests with a problem (other than an empty time range) are refused before
    any pixel is read, and refuse no other's run: of the rest, the latest of each
    recording runs.  Its volumes are written below ``root/files`` in the format
    it asks for and as the table ``root/volumes``; what cannot be written is
    listed with its reason in the table ``root/unwritten``.

    Returns ``request_id``, ``outcome`` (``refused``, ``superseded`` or ``run``),
    ``problems``, ``n_written`` and ``n_unwritten`` (volumes).
    """
    due = latest_requests(accepted_requests(requests, files)).select(*requests.columns).checkpoint()
    problems = request_problems(requests, files).groupBy("request_id").agg(F.array_sort(F.collect_set("problem")).alias("problems"))
    written = write_requests(frames, due, f"{root}/files", f"{root}/volumes").filter("error is null").groupBy("request_id").agg(
        F.count("*").alias("n_written"))
    unwritten_volumes(frames, due, index).write.parquet(f"{root}/unwritten")
    left = frames.sparkSession.read.parquet(f"{root}/unwritten").groupBy("request_id").agg(F.count("t").alias("n_unwritten"))
    outcome = F.when(F.col("problems").isNotNull(), "refused").when(F.col("due"), "run").otherwise("superseded")
    return (
        requests.select("request_id").join(problems, "request_id", "left")
        .join(due.select("request_id", F.lit(True).alias("due")), "request_id", "left")
        .join(written, "request_id", "left").join(left, "request_id", "left")
        .select(
            "request_id", outcome.alias("outcome"), F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
            F.coalesce("n_written", F.lit(0)).cast("long").alias("n_written"),
            F.coalesce("n_unwritten", F.lit(0)).cast("long").alias("n_unwritten"))
    )
