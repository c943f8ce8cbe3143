"""Streaming jobs: several drop files with late copies, a restart, and the batch result at the end.

The frames and requests here are made up for the test: one file long enough
(420 pages) for its background inputs to complete mid-stream, one short file.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from voxelmill.operators.background import mean_frame
from voxelmill.plans.requests import preprocess_requests, request_settings, unfinished_requests
from voxelmill.streaming import frames as streams
from voxelmill.streaming.latency import measure_latency

from helpers import rows_of

T0 = dt.datetime(2025, 1, 1)


def frame_rows():
    rows = []
    for path, pages in (("/d/s/2025-01-01-01.nd2", 420), ("/d/s/2025-01-01-02.nd2", 53)):
        for page in range(pages):
            for c in (0, 1):
                values = [(page * 7 + c * 300 + k * 13) % 900 + 50 for k in range(12)]
                rows.append((path, page, c, 3, 4, values, T0 + dt.timedelta(seconds=page)))
    rows.append(("/d/s/2025-01-01-02.nd2", 7, 1, 3, 4, None, None))
    return rows


def write_chunks(folder, rows, chunks):
    schema = pa.schema([("path", pa.string()), ("page", pa.int32()), ("c", pa.int32()), ("n_x", pa.int32()),
                        ("n_y", pa.int32()), ("pixels", pa.list_(pa.int32())), ("acquired_at", pa.timestamp("us"))])
    for name, idx in chunks:
        part = [rows[i] for i in idx]
        cols = list(zip(*part))
        table = pa.Table.from_arrays([pa.array(list(col), type=f.type) for col, f in zip(cols, schema)], schema=schema)
        pq.write_table(table, os.path.join(folder, name))


def requests(spark):
    rows = [
        (1, T0, "/d/s/2025-01-01-01.nd2 ", "/o/2025-01-01-01_output", None, None, 20, 3, 12, 10, 1, 9, 0, None,
         None, None, None, None, None, "nrrd"),
        (2, T0, "/d/s/2025-01-01-02.nd2", "/o/2025-01-01-02_output", None, None, 50, 1, 12, 5, -3, None, 2, 9,
         0, 2, None, None, [2], "nrrd"),
    ]
    schema = ("request_id long, submitted_at timestamp_ntz, input_path string, output_dir string, blank_dir string, "
              "noise_path string, bg_percentile int, binsize int, bitdepth int, n_z int, z_start int, z_end int, "
              "t_start int, t_end int, x_start int, x_end int, y_start int, y_end int, channels array<int>, "
              "save_as string")
    return spark.createDataFrame(rows, schema)


def test_arrivals_with_late_copies_and_restart(spark):
    rows = frame_rows()
    n = len(rows)
    drop = tempfile.mkdtemp(prefix="voxelmill-test-drop-")
    work = tempfile.mkdtemp(prefix="voxelmill-test-work-")
    first = [i for i in range(n) if rows[i][1] < 410]
    rest = [i for i in range(n) if rows[i][1] >= 410]
    late_copies = first[::9]
    write_chunks(drop, rows, [("a-000.parquet", first[: len(first) // 2]), ("a-001.parquet", first[len(first) // 2:])])
    stream = streams.frame_stream(spark, drop, files_per_trigger=1)
    early = streams.stream_preprocess_arrivals(stream, requests(spark), work, input_complete=False)
    assert early is not None and early.count() > 0
    write_chunks(drop, rows, [("a-002.parquet", rest[::-1]), ("a-003.parquet", late_copies)])
    stream = streams.frame_stream(spark, drop, files_per_trigger=1)
    final = streams.stream_preprocess_arrivals(stream, requests(spark), work, input_complete=True)
    batch_frames = spark.read.parquet(*[os.path.join(drop, f) for f in sorted(os.listdir(drop)) if f.endswith(".parquet")])
    expected = preprocess_requests(batch_frames, requests(spark))
    cols = ["request_id", "recording", "t", "c", "n_x", "n_y", "n_z", "pixels"]
    got = final.select(*cols).collect()
    assert len({(r.request_id, r.t, r.c) for r in got}) == len(got)
    assert rows_of(got) == rows_of(expected.select(*cols).collect())


def test_ended_and_damaged_recordings_are_emitted_once(spark):
    rows = [r for r in frame_rows() if r[5] is not None]
    # One head plane of the long recording has lost its pixels.
    rows = [(*r[:5], None, r[6]) if r[:3] == ("/d/s/2025-01-01-01.nd2", 33, 0) else r for r in rows]
    drop = tempfile.mkdtemp(prefix="voxelmill-test-drop-")
    work = tempfile.mkdtemp(prefix="voxelmill-test-work-")
    short = [i for i, r in enumerate(rows) if r[0].endswith("-02.nd2")]
    long = [i for i, r in enumerate(rows) if r[0].endswith("-01.nd2")]

    def run(ended=None):
        stream = streams.frame_stream(spark, drop, files_per_trigger=1)
        out = streams.stream_preprocess_arrivals(stream, requests(spark), work, input_complete=False, ended=ended)
        found = [(r.request_id, r.t, r.c) for r in out.select("request_id", "t", "c").collect()]
        assert len(set(found)) == len(found)
        return set(found)

    write_chunks(drop, rows, [("c-000.parquet", short)])
    assert run() == set()
    closed = run(spark.createDataFrame([("/d/s/2025-01-01-02.nd2",)], "path string"))
    assert closed == {(2, t, 1) for t in range(2, 9)}
    # Pages that come after a closing pass emit nothing twice.
    write_chunks(drop, rows, [("c-001.parquet", long)])
    emitted = run()
    assert emitted == closed | {(1, t, c) for t in range(42) for c in (0, 1)} - {(1, 3, 0)}


def test_only_missing_volumes_are_corrected(spark):
    # One plane of volume 30 has lost its pixels, so that volume is never whole.
    rows = [(*r[:5], None, r[6]) if r[:3] == ("/d/s/2025-01-01-01.nd2", 305, 0) else r for r in frame_rows()]
    frames = spark.createDataFrame(rows, streams.FRAME_SCHEMA)
    volumes = {(r.request_id, r.t, r.c): r for r in preprocess_requests(frames, requests(spark)).collect()}
    missing = [(1, 5, 0), (1, 7, 1)]
    done = spark.createDataFrame([v for v in volumes if v not in missing], "request_id long, t int, c int")
    left = unfinished_requests(frames, request_settings(requests(spark), frames), done).collect()
    assert [(r.request_id, r.page_lo, r.page_hi) for r in left] == [(1, 50, 80)]
    found = preprocess_requests(frames, requests(spark), done=done).collect()
    assert rows_of(found) == rows_of([volumes[v] for v in missing])


def test_planes_staged_without_a_note_of_validity_are_corrected(spark):
    drop = tempfile.mkdtemp(prefix="voxelmill-test-drop-")
    work = tempfile.mkdtemp(prefix="voxelmill-test-work-")
    rows = [r for r in frame_rows() if r[0].endswith("-02.nd2") and r[5]]

    def run(complete):
        out = streams.stream_preprocess_arrivals(streams.frame_stream(spark, drop), requests(spark), work, input_complete=complete)
        return {(r.t, r.c) for r in out.collect()}

    write_chunks(drop, rows, [("g-000.parquet", range(len(rows)))])
    assert run(False) == set()
    staged = spark.read.parquet(f"{work}/planes/batch_id=0").drop("valid").toPandas()
    spark.createDataFrame(staged, streams.FRAME_SCHEMA).write.mode("overwrite").parquet(f"{work}/planes/batch_id=0")
    assert run(True) == {(t, 1) for t in range(2, 9)}


def test_running_mean_matches_batch(spark):
    rows = frame_rows()
    drop = tempfile.mkdtemp(prefix="voxelmill-test-drop-")
    idx = list(range(len(rows)))
    write_chunks(drop, rows, [("b-000.parquet", idx[1::2]), ("b-001.parquet", idx[::2]), ("b-002.parquet", idx[::50])])
    stream = streams.frame_stream(spark, drop, files_per_trigger=1)
    got = streams.stream_mean_frame(stream, tempfile.mkdtemp(prefix="voxelmill-test-work-"))
    batch = mean_frame(spark.read.parquet(drop)).select("path", "c", "n_planes", "means")
    assert rows_of(got.collect()) == rows_of(batch.collect())


def test_running_mean_folds_planes_where_they_are_read(spark):
    """Late copies count once, pixels without a value not at all, and no plane goes through the state of a stream."""
    path = "/d/s/2025-01-01-01.nd2"
    rows = [(path, page, 0, 1, 2, pixels, T0) for page, pixels in enumerate([[2, 4], [4, None], [9, None], None, [1, 1, 1]])]
    rows += [(path, 5, 0, 2, 1, [70, 70], T0), (path, 0, None, 1, 2, [3, 5], T0), (path, 1, 1, 1, 2, [None, 8], T0)]
    drop = tempfile.mkdtemp(prefix="voxelmill-test-drop-")
    work = tempfile.mkdtemp(prefix="voxelmill-test-work-")
    expected = {(0, 3, (5.0, 4.0)), (None, 1, (3.0, 5.0)), (1, 1, (None, 8.0))}
    for name, idx in (("f-000.parquet", [0, 1, 1, 2, 3, 4, 5, 6, 7]), ("f-001.parquet", [1, 6]), ("f-002.parquet", [0, 0, 5])):
        write_chunks(drop, rows, [(name, idx)])
        found = streams.stream_mean_frame(streams.frame_stream(spark, drop), work).collect()
        assert {(r.c, r.n_planes, tuple(r.means)) for r in found} == expected
    assert not os.path.exists(f"{work}/checkpoint/state")


def test_touched_pages_come_from_the_log_of_arrivals(spark, monkeypatch):
    drop = tempfile.mkdtemp(prefix="voxelmill-test-drop-")
    rows = frame_rows()[:40]
    write_chunks(drop, rows, [("h-000.parquet", range(len(rows)))])
    asked, find = [], streams.touched_volumes_filter
    monkeypatch.setattr(streams, "touched_volumes_filter", lambda pages, r: asked.append(pages.count()) or find(pages, r))
    work = tempfile.mkdtemp(prefix="voxelmill-test-work-")
    streams.stream_preprocess_arrivals(streams.frame_stream(spark, drop), requests(spark), work, input_complete=False)
    # Two channels of 20 pages.
    assert asked == [20]


def test_batch_reads_only_touched_volumes(spark):
    staged = spark.createDataFrame([("/d/s/2025-01-01-01.nd2", p) for p in range(1000)] + [("/d/s/other.nd2", 3)],
                                   "path string, page int")
    late = spark.createDataFrame([("/d/s/2025-01-01-01.nd2", p) for p in (503, 517)], "path string, page int")
    pred = streams.touched_volumes_filter(late, requests(spark))
    pages = sorted(r.page for r in staged.filter(pred).collect())
    # Head pages, the volume before the first touched one, and the touched volumes (n_z = 10).
    assert pages == list(range(400)) + list(range(490, 520))
    early = spark.createDataFrame([("/d/s/2025-01-01-01.nd2", 12)], "path string, page int")
    assert staged.filter(streams.touched_volumes_filter(early, requests(spark))).count() == 1000


def test_volumes_are_complete_at_the_time_of_their_pages(spark):
    """A page counts from its first plane in any channel, also a damaged one."""
    at = [T0 + dt.timedelta(seconds=s) for s in range(100)]
    path = "/d/s/2025-01-01-01.nd2"
    rows = [(path, page, c, 1, 1, [5], at[50 + page]) for page in range(20) for c in (0, 1)]
    rows[19 * 2] = (path, 19, 0, 1, 1, None, at[3])
    rows[18 * 2] = (path, 18, 0, 1, 1, [5], None)
    rows[4 * 2] = rows[4 * 2 + 1] = (path, 4, 0, 1, 1, [5], None)
    drop = tempfile.mkdtemp(prefix="voxelmill-test-drop-")
    write_chunks(drop, rows, [("d-000.parquet", range(25)), ("d-001.parquet", range(20, 40))])
    stream = streams.frame_stream(spark, drop, files_per_trigger=1)
    found = streams.stream_volume_completeness(stream, requests(spark), tempfile.mkdtemp(prefix="voxelmill-test-work-"))
    assert {(r.t, r.c): r.completed_at for r in found.collect()} == {(0, 0): None, (1, 1): at[68]}


def test_the_stream_logs_when_pages_came_and_volumes_went(spark):
    rows = frame_rows()
    drop = tempfile.mkdtemp(prefix="voxelmill-test-drop-")
    work = tempfile.mkdtemp(prefix="voxelmill-test-work-")
    half = len(rows) // 2

    def run(name, idx):
        write_chunks(drop, rows, [(name, idx)])
        return measure_latency(streams.frame_stream(spark, drop, files_per_trigger=1), requests(spark), work).collect()

    first = run("e-000.parquet", range(half))
    # The rest comes after a restart, with copies of earlier rows.
    last = run("e-001.parquet", [*range(half, len(rows)), *range(0, half, 7)])
    expected = preprocess_requests(spark.read.parquet(drop), requests(spark)).select("request_id", "t", "c").collect()
    assert sorted((r.request_id, r.t, r.c) for r in last) == sorted(map(tuple, expected))
    assert all(r.latency_us >= 0 and r.emitted_at >= r.last_arrival for r in last)
    assert first and set(first) <= set(last)
