"""Every job of the library, bound to a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the session tables it
needs from ``tables_dir`` (``frame_pages``, ``run_requests``,
``scope_files``, ``session_manifests``, ``stored_backgrounds``,
``volume_writes``) and returns a DataFrame.  Jobs that export files write
them under a fresh folder of the session's checkpoint root and return the
written-file report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelmill.operators import background as bg
from voxelmill.operators import frames as fr
from voxelmill.operators import activity, motion
from voxelmill.operators import volumes as vol
from voxelmill.plans import backgrounds as pbg
from voxelmill.plans import outputs as out
from voxelmill.plans import requests as req
from voxelmill.plans import kept, queue, references, resolved, runs
from voxelmill.plans import session as ses
from voxelmill.session import work_dir
from voxelmill.sources import background_store as bstore
from voxelmill.sources import export, files, frame_store, manifest
from voxelmill.sources.tables import Tables
from voxelmill.streaming import frames as streams
from voxelmill.streaming import latency


VOLUME_COLUMNS = ["request_id", "recording", "t", "c", "n_x", "n_y", "n_z", "pixels"]


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ------------------------------------------------------------- ingest


def ingest_frame_pages(spark, tables_dir) -> DataFrame:
    """Clean frames table, written by recording beside the quarantine of unusable rows."""
    root = work_dir(spark, "frames")
    return frame_store.write_frames(_t(spark, tables_dir).frame_pages, root + "/clean", root + "/quarantine")


def quarantine_bad_frames(spark, tables_dir) -> DataFrame:
    """Frame rows that cannot be used, with the reason."""
    return fr.quarantine(_t(spark, tables_dir).frame_pages)


def dedupe_frames(spark, tables_dir) -> DataFrame:
    """Rows, distinct rows and repeats per file."""
    return fr.repeat_counts(_t(spark, tables_dir).frame_pages)


def describe_recordings(spark, tables_dir) -> DataFrame:
    """Pages, channels, extent and pixel depth of each read file."""
    return fr.describe(_t(spark, tables_dir).frame_pages)


def missing_pages_report(spark, tables_dir) -> DataFrame:
    """Pages missing inside each recording, per channel."""
    return fr.missing_pages(_t(spark, tables_dir).frame_pages)


def acquisition_timing_report(spark, tables_dir) -> DataFrame:
    """Acquisition start, end, median page interval and backward clock jumps per file."""
    return fr.acquisition_timing(_t(spark, tables_dir).frame_pages)


def saturation_report(spark, tables_dir) -> DataFrame:
    """Share of saturated pixels per file and channel."""
    return fr.saturation(_t(spark, tables_dir).frame_pages)


def overflow_pixels_report(spark, tables_dir) -> DataFrame:
    """Files whose raw or binned values would overflow int16."""
    return fr.overflow_pixels(_t(spark, tables_dir).frame_pages)


def head_pages(spark, tables_dir) -> DataFrame:
    """The first 400 pages of each recording."""
    return fr.head_pages(_t(spark, tables_dir).frame_pages, 400)


def explode_voxels(spark, tables_dir) -> DataFrame:
    """One row per pixel of every distinct valid plane."""
    return fr.explode_voxels(_t(spark, tables_dir).frame_pages)


def bin_xy(spark, tables_dir) -> DataFrame:
    """3 x 3 block sums of every distinct valid plane."""
    return fr.bin_xy(_t(spark, tables_dir).frame_pages, 3)


def clip_to_bitdepth(spark, tables_dir) -> DataFrame:
    """Every distinct valid plane clamped to [0, 4096]."""
    return fr.clip_to_bitdepth(_t(spark, tables_dir).frame_pages, 12)


def cast_pixels(spark, tables_dir) -> DataFrame:
    """Pixels narrowed to int16 with wrapping, and the count of wrapped values."""
    return fr.cast_pixels(_t(spark, tables_dir).frame_pages, "wrap")


# --------------------------------------------- latest-request selections


def _latest(t: Tables) -> DataFrame:
    return req.latest_requests(t.run_requests)


def index_volumes(spark, tables_dir) -> DataFrame:
    """(t, z) of every page under its file's latest request."""
    t = _t(spark, tables_dir)
    return fr.index_volumes(t.frame_pages, _latest(t))


def select_time(spark, tables_dir) -> DataFrame:
    """Pages inside the latest request's time range."""
    t = _t(spark, tables_dir)
    return fr.select_time(t.frame_pages, _latest(t))


def select_z(spark, tables_dir) -> DataFrame:
    """Pages inside the latest request's depth range, renumbered."""
    t = _t(spark, tables_dir)
    return fr.select_z(t.frame_pages, _latest(t))


def select_channels(spark, tables_dir) -> DataFrame:
    """Pages of the channels the latest request lists."""
    t = _t(spark, tables_dir)
    return fr.select_channels(t.frame_pages, _latest(t))


def crop_xy(spark, tables_dir) -> DataFrame:
    """Planes cropped to the latest request's region."""
    t = _t(spark, tables_dir)
    return fr.crop_xy(t.frame_pages, _latest(t))


def max_projection(spark, tables_dir) -> DataFrame:
    """Maximum over depth of every raw volume."""
    t = _t(spark, tables_dir)
    return vol.max_projection(t.frame_pages, _latest(t))


def assemble_volumes(spark, tables_dir) -> DataFrame:
    """Raw planes stacked into one volume per (file, t, c)."""
    t = _t(spark, tables_dir)
    return vol.assemble_raw_volumes(t.frame_pages, _latest(t))


# --------------------------------------------------------- backgrounds


def mean_frame(spark, tables_dir) -> DataFrame:
    """Per-pixel mean over all pages of each file and channel."""
    return bg.mean_frame(_t(spark, tables_dir).frame_pages)


def channel_percentile(spark, tables_dir) -> DataFrame:
    """Exact 20th percentile of each file's mean image over its first 400 pages."""
    return bg.channel_percentile(_t(spark, tables_dir).frame_pages, 20, 400)


def quantize_level(spark, tables_dir) -> DataFrame:
    """Background level per file and channel (percentile rounded and floored to 100)."""
    return pbg.quantized_levels(_t(spark, tables_dir).frame_pages)


def background_drift_report(spark, tables_dir) -> DataFrame:
    """Flat background level from the first and the last 400 pages of every file and channel."""
    return bg.background_drift(_t(spark, tables_dir).frame_pages, 20, 400)


def approx_channel_percentile(spark, tables_dir) -> DataFrame:
    """Approximate 20th percentile of each file's mean image over all pages."""
    return pbg.approx_channel_percentile(_t(spark, tables_dir).frame_pages)


def combine_blanks(spark, tables_dir) -> DataFrame:
    """Blank folder backgrounds by pairwise fold and by plain mean."""
    return bg.combine_blanks(_t(spark, tables_dir).frame_pages)


def check_blank_shapes(spark, tables_dir) -> DataFrame:
    """Blank files whose extent differs from their folder's first file."""
    return bg.check_blank_shapes(_t(spark, tables_dir).frame_pages)


def calibrate_blank_sets(spark, tables_dir) -> DataFrame:
    """Fixed-pattern background of every blank folder, also stored; a folder without a usable file is an error."""
    frames = _t(spark, tables_dir).frame_pages
    bg.require_usable_blanks(frames)
    calibrated = bg.calibrate_blank_sets(frames).checkpoint()
    bstore.write_background(kept.blank_entries(calibrated), work_dir(spark, "background-store"))
    return calibrated


def estimate_uniform_backgrounds(spark, tables_dir) -> DataFrame:
    """Flat 3 x 3-binned background of every raw recording, also stored."""
    estimated = pbg.estimate_uniform_backgrounds(_t(spark, tables_dir).frame_pages, 3).checkpoint()
    bstore.write_background(pbg.as_store_entries(estimated), work_dir(spark, "background-store"))
    return estimated


def expand_background(spark, tables_dir) -> DataFrame:
    """Each raw recording's level as a full raw-resolution plane."""
    return pbg.expand_background(_t(spark, tables_dir).frame_pages)


def uniform_background(spark, tables_dir) -> DataFrame:
    """Flat binned background per request and channel."""
    t = _t(spark, tables_dir)
    return pbg.request_uniform_background(t.frame_pages, t.run_requests)


def background_levels_report(spark, tables_dir) -> DataFrame:
    """Percentile and level per request and channel, flagging zero levels."""
    t = _t(spark, tables_dir)
    return pbg.background_levels(t.frame_pages, t.run_requests)


def fixed_pattern_background(spark, tables_dir) -> DataFrame:
    """Blank-folder background per request, binned with its bin size."""
    t = _t(spark, tables_dir)
    return pbg.fixed_pattern_background(t.frame_pages, t.run_requests)


def bin_and_subtract(spark, tables_dir) -> DataFrame:
    """Raw planes binned 3 x 3, minus the flat level, clipped to [0, 4096]."""
    return pbg.bin_and_subtract(_t(spark, tables_dir).frame_pages, 3, 12)


def subtract_background(spark, tables_dir) -> DataFrame:
    """Binned planes minus their recording's stored binned background."""
    t = _t(spark, tables_dir)
    corrected, _ = pbg.subtract_stored_background(t.frame_pages, t.stored_backgrounds, 3)
    return corrected


def planes_without_background_report(spark, tables_dir) -> DataFrame:
    """Planes that have no stored background of their binned extent, with the reason."""
    t = _t(spark, tables_dir)
    _, unmatched = pbg.subtract_stored_background(t.frame_pages, t.stored_backgrounds, 3)
    return unmatched


def load_stored_backgrounds(spark, tables_dir) -> DataFrame:
    """Current stored background per source, channel and bin size."""
    return pbg.load_stored_backgrounds(_t(spark, tables_dir).stored_backgrounds)


def _run_time(stored: DataFrame) -> _dt.datetime:
    """Now (UTC), or just after the store's latest entry if its clock is ahead."""
    latest = stored.agg(F.max("written_at")).first()[0]
    run_time = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if latest is not None and latest >= run_time:
        run_time = latest + _dt.timedelta(seconds=1)
    return run_time


def _store_with(spark, tables_dir, entries) -> tuple[str, _dt.datetime]:
    """A store of the backgrounds from earlier runs and the new ``entries``, and the time these got."""
    stored, store = _t(spark, tables_dir).stored_backgrounds, work_dir(spark, "background-store")
    run_time = _run_time(stored)
    bstore.write_background(stored, store)
    bstore.write_background(entries, store, run_time)
    return store, run_time


def store_uniform_backgrounds(spark, tables_dir) -> DataFrame:
    """Store new uniform estimates beside the stored backgrounds; the current entry of each source, channel and bin size."""
    store, _ = _store_with(spark, tables_dir, pbg.uniform_store_entries(_t(spark, tables_dir).frame_pages))
    return bstore.read_background(spark, store)


def upsert_background_store(spark, tables_dir) -> DataFrame:
    """The background store merged with newly estimated uniform backgrounds, as written."""
    store, _ = _store_with(spark, tables_dir, pbg.uniform_store_entries(_t(spark, tables_dir).frame_pages))
    return bstore.read_store(spark, store).select("source", "c", "binsize", "params", "n_x", "n_y", "pixels")


def keep_run_backgrounds(spark, tables_dir) -> DataFrame:
    """The background store after a run over all requests, with every background that the run made (``is_new``)."""
    t = _t(spark, tables_dir)
    made = kept.run_backgrounds(t.frame_pages, t.plane_index, t.run_requests, t.stored_backgrounds)
    store, run_time = _store_with(spark, tables_dir, made)
    return bstore.read_store(spark, store).select(
        "source", "c", "binsize", "params", "n_x", "n_y", "pixels", (F.col("written_at") == F.lit(run_time)).alias("is_new"))


def resolve_background(spark, tables_dir) -> DataFrame:
    """Background choice per request and channel."""
    t = _t(spark, tables_dir)
    return pbg.resolve_background(t.plane_index, t.run_requests, t.stored_backgrounds)


def check_background_shape(spark, tables_dir) -> DataFrame:
    """Requests whose binned extent differs from their stored background."""
    t = _t(spark, tables_dir)
    return pbg.check_background_shape(t.plane_index, t.run_requests, t.stored_backgrounds)


def stale_backgrounds_report(spark, tables_dir) -> DataFrame:
    """Stored backgrounds no request could reuse."""
    t = _t(spark, tables_dir)
    return pbg.stale_backgrounds(t.stored_backgrounds, t.run_requests, t.frame_pages)


# ------------------------------------------------------------ requests


def latest_requests(spark, tables_dir) -> DataFrame:
    """Latest request of each recording file."""
    lr = req.latest_requests(_t(spark, tables_dir).run_requests)
    return lr.select(F.col("path").alias("input_path"), "request_id", "submitted_at", "n_submissions")


def validate_requests(spark, tables_dir) -> DataFrame:
    """Problems found in each request's settings and input file."""
    t = _t(spark, tables_dir)
    return out.validate_requests(t.run_requests, t.scope_files)


def read_frames(spark, tables_dir) -> DataFrame:
    """Pages of every request's time range, read without the pages outside."""
    t = _t(spark, tables_dir)
    return req.read_request_frames(t.frame_pages, t.run_requests)


def preprocess_requests(spark, tables_dir) -> DataFrame:
    """Corrected volumes of every request, each also written as a file in the request's format."""
    t = _t(spark, tables_dir)
    root = work_dir(spark, "volumes")
    return runs.write_requests(t.frame_pages, t.run_requests, root + "/files", root + "/table").select(*VOLUME_COLUMNS)


def run_request_queue(spark, tables_dir) -> DataFrame:
    """Refuse invalid requests, run the latest valid one of each recording, and report every request's outcome."""
    t = _t(spark, tables_dir)
    return queue.run_queue(t.frame_pages, t.plane_index, t.run_requests, t.scope_files, work_dir(spark, "queue"))


def label_reference_volumes(spark, tables_dir) -> DataFrame:
    """Mean volume over time of every labelled child recording, per primary, label and channel."""
    t = _t(spark, tables_dir)
    return references.reference_volumes(t.frame_pages, manifest.read_manifest(t.session_manifests), t.run_requests)


def children_without_volumes_report(spark, tables_dir) -> DataFrame:
    """Labelled children that gave no reference volume."""
    t = _t(spark, tables_dir)
    rows = manifest.read_manifest(t.session_manifests)
    return references.children_without_volumes(references.reference_volumes(t.frame_pages, rows, t.run_requests), rows)


def preprocess_with_resolved_background(spark, tables_dir) -> DataFrame:
    """Corrected volumes of every request, minus the background chosen for each channel."""
    t = _t(spark, tables_dir)
    return resolved.preprocess_with_resolved_background(t.frame_pages, t.run_requests, t.stored_backgrounds, t.plane_index)


def unfitting_backgrounds_report(spark, tables_dir) -> DataFrame:
    """Requests and channels left uncorrected because their chosen background does not fit."""
    t = _t(spark, tables_dir)
    return resolved.unfitting_backgrounds(t.frame_pages, t.run_requests, t.stored_backgrounds, t.plane_index)


def slice_motion_report(spark, tables_dir) -> DataFrame:
    """How much each depth slice changes between successive volumes, to choose the depth range."""
    t = _t(spark, tables_dir)
    return motion.slice_motion(t.frame_pages, _latest(t))


def activity_correlation_map(spark, tables_dir) -> DataFrame:
    """Each voxel's mean correlation over time with its neighbours, as a guide for segmentation."""
    t = _t(spark, tables_dir)
    return activity.correlation_map(req.preprocess_requests(t.frame_pages, t.run_requests))


def preprocess(spark, tables_dir) -> DataFrame:
    """Corrected voxels of every recording under its latest request."""
    t = _t(spark, tables_dir)
    return req.preprocess(t.frame_pages, t.run_requests)


def planned_volume_files(spark, tables_dir) -> DataFrame:
    """Output files each request will write."""
    t = _t(spark, tables_dir)
    return out.planned_volume_files(t.plane_index, t.run_requests)


def unwritten_volumes_report(spark, tables_dir) -> DataFrame:
    """Volumes that requests ask for but that cannot be written, with the reason."""
    t = _t(spark, tables_dir)
    return out.unwritten_volumes(t.frame_pages, t.run_requests, t.plane_index)


def output_file_collisions(spark, tables_dir) -> DataFrame:
    """Output files more than one request would write."""
    t = _t(spark, tables_dir)
    return out.output_file_collisions(t.plane_index, t.run_requests)


def resume_preprocessing(spark, tables_dir) -> DataFrame:
    """Volumes that a stopped run left unwritten; they are written, and the attempts logged."""
    t = _t(spark, tables_dir)
    root = work_dir(spark, "resumed")
    t.volume_writes.write.parquet(root + "/log")
    return runs.resume(
        t.frame_pages, t.plane_index, t.run_requests, t.volume_writes, root + "/files", root + "/table", root + "/log")


def refresh_output_tree(spark, tables_dir) -> DataFrame:
    """What every output file needs after resubmissions, stopped runs and replaced recordings; outdated ones are written."""
    t = _t(spark, tables_dir)
    root = work_dir(spark, "refreshed")
    t.volume_writes.write.parquet(root + "/log")
    return runs.refresh(
        t.frame_pages, t.run_requests, t.scope_files, t.volume_writes, root + "/files", root + "/table", root + "/log")


def write_log_status(spark, tables_dir) -> DataFrame:
    """Latest outcome of every logged output file."""
    return out.write_log_status(_t(spark, tables_dir).volume_writes)


def volume_file_name(spark, tables_dir) -> DataFrame:
    """Logged file names parsed into prefix, t and c."""
    return out.parse_logged_names(_t(spark, tables_dir).volume_writes)


def recording_prefix(spark, tables_dir) -> DataFrame:
    """Output file prefix of each request."""
    return out.request_prefixes(_t(spark, tables_dir).run_requests)


def partial_volume_report(spark, tables_dir) -> DataFrame:
    """Whole volumes, leftover pages and incomplete volumes per request."""
    t = _t(spark, tables_dir)
    return out.partial_volume_report(t.plane_index, t.run_requests)


def volume_intensity_summary(spark, tables_dir) -> DataFrame:
    """Sum, maximum, zeros and ceiling hits per corrected volume."""
    t = _t(spark, tables_dir)
    volumes = req.preprocess_requests(t.frame_pages, t.run_requests)
    return out.volume_intensity_summary(volumes, t.run_requests)


def export_max_projections(spark, tables_dir) -> DataFrame:
    """Maximum-intensity projection of every corrected volume, each also written as an image."""
    t = _t(spark, tables_dir)
    volumes = req.preprocess_requests(t.frame_pages, t.run_requests)
    root = work_dir(spark, "projections")
    saved = runs.write_projections(volumes, t.run_requests, root + "/files", root + "/table")
    return saved.select("request_id", "t", "c", "n_x", "n_y", "pixels")


def _write_all_nrrd(spark, tables_dir) -> tuple[DataFrame, str]:
    t = _t(spark, tables_dir)
    volumes = export.with_output_paths(req.preprocess_requests(t.frame_pages, t.run_requests), t.run_requests, "NRRD")
    root = work_dir(spark, "export")
    return export.write_volumes(volumes, root + "/files", root + "/table"), root + "/files"


def write_volumes_nrrd(spark, tables_dir) -> DataFrame:
    """Export every corrected volume as NRRD; one report row per volume, written or not."""
    saved, _ = _write_all_nrrd(spark, tables_dir)
    return export.nrrd_report(saved)


def write_volumes_tiff(spark, tables_dir) -> DataFrame:
    """Export the volumes of TIFF requests as multi-page TIFF; returns the report."""
    t = _t(spark, tables_dir)
    requests = t.run_requests.filter(export.wants_tiff())
    volumes = export.with_output_paths(req.preprocess_requests(t.frame_pages, requests), requests, "TIFF", "tif")
    root = work_dir(spark, "export")
    return export.tiff_report(export.write_volumes(volumes, root + "/files", root + "/table"))


def read_exported_volumes(spark, tables_dir) -> DataFrame:
    """Write the corrected volumes as NRRD, then load the written files back."""
    _, folder = _write_all_nrrd(spark, tables_dir)
    return export.read_nrrd(spark, folder)


# ---------------------------------------------------- files and sessions


def list_recordings(spark, tables_dir) -> DataFrame:
    """Recording files with id and kind."""
    return files.list_recordings(_t(spark, tables_dir).scope_files)


def catalog_recordings(spark, tables_dir) -> DataFrame:
    """Every recording file with kind, size, pages, channels and extent."""
    t = _t(spark, tables_dir)
    return files.catalog(t.scope_files, t.frame_pages)


def session_inventory(spark, tables_dir) -> DataFrame:
    """Per session folder: recordings, blanks, stray files, bytes and manifest entries."""
    t = _t(spark, tables_dir)
    return files.session_inventory(t.scope_files, manifest.read_manifest(t.session_manifests))


def assign_sections(spark, tables_dir) -> DataFrame:
    """Each manifest line with its cleaned text, header and section."""
    return manifest.assign_sections(_t(spark, tables_dir).session_manifests)


def read_manifest(spark, tables_dir) -> DataFrame:
    """Manifest rows of primary, label and child."""
    return manifest.read_manifest(_t(spark, tables_dir).session_manifests)


def parse_session_manifests(spark, tables_dir) -> DataFrame:
    """Manifest rows of primary, label and child, ready for routing."""
    return manifest.read_manifest(_t(spark, tables_dir).session_manifests)


def list_primaries(spark, tables_dir) -> DataFrame:
    """Primary recordings of each manifest."""
    return manifest.list_primaries(_t(spark, tables_dir).session_manifests)


def route_recordings(spark, tables_dir) -> DataFrame:
    """File-driven routing of raw recordings."""
    t = _t(spark, tables_dir)
    return manifest.route_recordings(t.scope_files, manifest.read_manifest(t.session_manifests))


def route_from_manifest(spark, tables_dir) -> DataFrame:
    """Manifest-driven routing of listed recordings."""
    t = _t(spark, tables_dir)
    return manifest.route_from_manifest(t.scope_files, manifest.read_manifest(t.session_manifests))


def missing_children_report(spark, tables_dir) -> DataFrame:
    """Ids named by manifests without a recording file."""
    t = _t(spark, tables_dir)
    return manifest.missing_children(t.scope_files, manifest.read_manifest(t.session_manifests))


def unlisted_files_report(spark, tables_dir) -> DataFrame:
    """Raw files no manifest names."""
    t = _t(spark, tables_dir)
    return manifest.unlisted_files(t.scope_files, manifest.read_manifest(t.session_manifests))


def preprocess_session(spark, tables_dir) -> DataFrame:
    """A whole session: route by manifests, correct each routed recording and write its volume files."""
    t = _t(spark, tables_dir)
    volumes = ses.preprocess_session(t.scope_files, t.session_manifests, t.frame_pages, t.run_requests)
    root = work_dir(spark, "session")
    return runs.write_session(volumes, root + "/files", root + "/table").select(*volumes.columns)


# ------------------------------------------------------------- streaming


def _stream(spark, tables_dir, table):
    schema = _t(spark, tables_dir).read(table).schema
    return streams.table_stream(spark, f"{tables_dir.rstrip('/')}/{table}.parquet", schema)


def _frame_stream(spark, tables_dir):
    return _stream(spark, tables_dir, "frame_pages")


def stream_mean_frame(spark, tables_dir) -> DataFrame:
    """Running per-pixel mean of each file and channel, read as a stream to its end."""
    return streams.stream_mean_frame(_frame_stream(spark, tables_dir), work_dir(spark, "stream-mean"))


def stream_volume_completeness(spark, tables_dir) -> DataFrame:
    """Completed volumes of each file and when each was completed, read as a stream."""
    t = _t(spark, tables_dir)
    return streams.stream_volume_completeness(
        _frame_stream(spark, tables_dir), t.run_requests, work_dir(spark, "stream-complete")
    )


def stream_preprocess_arrivals(spark, tables_dir) -> DataFrame:
    """Corrected volumes emitted as their pages arrive, read as a stream to its end."""
    t = _t(spark, tables_dir)
    vols = streams.stream_preprocess_arrivals(
        _frame_stream(spark, tables_dir), t.run_requests, work_dir(spark, "stream-correct")
    )
    return vols.select("request_id", "recording", "t", "c", "n_x", "n_y", "n_z", "pixels")


def stream_preprocess_arrivals_latency(spark, tables_dir) -> DataFrame:
    """Time from each emitted volume's last page arrival to its emission, from both logs read as streams."""
    return latency.emission_latency(
        _stream(spark, tables_dir, "page_arrivals"), _stream(spark, tables_dir, "volume_emissions"),
        _t(spark, tables_dir).run_requests, work_dir(spark, "stream-latency"))


def stream_measure_latency(spark, tables_dir) -> DataFrame:
    """Latency of every volume that the correcting stream emits, from the logs of this very run, to size triggers."""
    return latency.measure_latency(
        _frame_stream(spark, tables_dir), _t(spark, tables_dir).run_requests, work_dir(spark, "stream-measured"))
