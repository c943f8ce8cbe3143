"""How long volumes wait between their last page's arrival and their emission.

Both logs are read as streams whose state is one time per page and one per
volume.  The smallest time wins, so repeated log lines, pages sent again and
emissions repeated after a restart change nothing, in whatever order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.functions.slices import slice_range
from voxelmill.operators.joins import broadcast_checked
from voxelmill.plans.requests import with_path
from voxelmill.streaming.frames import ARRIVALS, EMISSIONS, LOG_SCHEMAS, frame_stream, run_to_latest_rows, stream_preprocess_arrivals


def volume_arrivals(arrivals: DataFrame, requests: DataFrame) -> DataFrame:
    """When the last kept page of each (request, t) arrived; volumes with a page that never did have no row."""
    zs, ze = slice_range("z_start", "z_end", "n_z")
    kept = broadcast_checked(
        with_path(requests).filter("n_z >= 1").select("path", "request_id", "n_z", zs.alias("zs"), ze.alias("ze")))
    z = F.col("page") % F.col("n_z")
    return (
        arrivals.join(kept, "path").filter((z >= F.col("zs")) & (z < F.col("ze")))
        .groupBy("request_id", F.floor(F.col("page") / F.col("n_z")).cast("int").alias("t"), (F.col("ze") - F.col("zs")).alias("n_zk"))
        .agg(F.count("arrived_at").alias("n"), F.max("arrived_at").alias("last_arrival"))
        .filter("n = n_zk").select("request_id", "t", "last_arrival")
    )


def emission_latency(arrivals: DataFrame, emissions: DataFrame, requests: DataFrame, work: str) -> DataFrame:
    """Latency of every emitted volume (request, t, c), from streams of page arrivals and volume emissions.

    Each stream runs to the end of its input and keeps its state and checkpoint
    under ``work``; a later run on the same folder goes on from there.
    ``last_arrival`` and ``latency_us`` are null for unknown requests and for
    volumes with a page that was never logged.
    """
    pages = run_to_latest_rows(
        arrivals.groupBy("path", "page").agg(F.min("arrived_at").alias("arrived_at")), f"{work}/arrivals", ["path", "page"])
    volumes = run_to_latest_rows(
        emissions.groupBy("request_id", "t", "c").agg(F.min("emitted_at").alias("emitted_at")), f"{work}/emissions",
        ["request_id", "t", "c"])
    latency = F.unix_micros(F.col("emitted_at").cast("timestamp")) - F.unix_micros(F.col("last_arrival").cast("timestamp"))
    return volumes.join(volume_arrivals(pages, requests), ["request_id", "t"], "left").select(
        "request_id", "t", "c", "last_arrival", "emitted_at", latency.alias("latency_us"))


def measure_latency(stream: DataFrame, requests: DataFrame, work: str) -> DataFrame:
    """Run the correcting stream to the end of its input and report every volume's latency from the logs it kept.

    A later run on the same ``work`` folder continues the stream and its logs.
    """
    stream_preprocess_arrivals(stream, requests, work)
    arrivals, emissions = (
        frame_stream(stream.sparkSession, f"{work}/{log}", files_per_trigger=1000, schema=LOG_SCHEMAS[log]) for log in (ARRIVALS, EMISSIONS))
    return emission_latency(arrivals, emissions, requests, f"{work}/latency")
