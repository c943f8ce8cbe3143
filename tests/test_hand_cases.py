"""Small hand-worked cases for the pixel kernels, levels, slices and names."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from voxelmill.functions.levels import interpolated_percentile, quantize_level
from voxelmill.functions.slices import slice_range
from voxelmill.operators import kernels
from voxelmill.operators.background import fold_file_means
from voxelmill.operators.planes import clip_pixels, transform_planes, wrap_int16
from voxelmill.operators.volumes import assemble, project_volumes


def plane_df(spark, planes):
    rows = [("f", i, 0, len(p), len(p[0]), [int(v) for v in np.asarray(p).ravel()]) for i, p in enumerate(planes)]
    return spark.createDataFrame(rows, "path string, page int, c int, n_x int, n_y int, pixels array<int>")


def test_bin_drops_leftover_column(spark):
    df = plane_df(spark, [np.arange(20).reshape(4, 5)])
    out = transform_planes(df, ["path", "page", "c"], binsize=2).collect()[0]
    assert (out.n_x, out.n_y, out.pixels) == (2, 2, [12, 20, 52, 60])


def test_bin_sum_does_not_overflow(spark):
    df = plane_df(spark, [np.full((3, 3), 4095)])
    assert transform_planes(df, ["path"], binsize=3).collect()[0].pixels == [36855]


def test_bin_subtract_clip_order(spark):
    df = plane_df(spark, [np.ones((6, 6), dtype=int)])
    out = transform_planes(df, ["path"], binsize=3, subtract=1, clip_lo=0, clip_hi=4096).collect()[0]
    assert out.pixels == [8, 8, 8, 8]


def test_clip_both_ends_included(spark):
    df = spark.createDataFrame([([-5, 0, 4095, 4096, 5000],)], "p array<int>")
    assert df.select(clip_pixels("p", 0, 4096)).first()[0] == [0, 0, 4095, 4096, 4096]


def test_wrap_to_int16(spark):
    df = spark.createDataFrame([([32767, 32768, 40000, 65536],)], "p array<int>")
    assert df.select(wrap_int16("p")).first()[0] == [32767, -32768, -25536, 0]


def test_percentile_and_quantize(spark):
    df = spark.createDataFrame([([100.0, 200.0, 300.0, 400.0],)], "s array<double>")
    assert df.select(interpolated_percentile("s", F.lit(20))).first()[0] == 160.0
    q = spark.createDataFrame([(99.4,), (99.5,), (160.0,), (199.5,)], "q double")
    assert [r[0] for r in q.select(quantize_level("q")).collect()] == [0, 100, 100, 200]


def test_fold_and_mean_of_blank_files(spark):
    def combined(*files):
        rows = [("s", 0, path, 0, values) for path, values in files]
        means = spark.createDataFrame(rows, "source string, c int, path string, tile int, values array<double>")
        row = fold_file_means(means.repartition(3), ["source", "c"]).first()
        return row.fold, row.mean, row.n_files

    assert combined(("c", [400.0]), ("a", [100.0]), ("b", [200.0])) == ([275], [233], 3)
    assert combined(("a", [100.0]), ("b", [101.0]))[0] == [100]
    assert combined(("a", [101.0]), ("b", [102.0]))[0] == [102]
    # The second position is missing in the first file.
    assert combined(("a", [100.0]), ("b", [200.0, 8.0]), ("c", [400.0, 4.0])) == ([275, 6], [233, 6], 3)


def test_assemble_and_project(spark):
    rows = [("v", 1, 0, 2, 3, [1, 2, 3, 4, 5, 6], 2), ("v", 0, 0, 2, 3, [6, 5, 4, 3, 2, 1], 2),
            ("v", 1, 0, 2, 3, [1, 2, 3, 4, 5, 6], 2)]
    df = spark.createDataFrame(rows, "k string, z int, c int, n_x int, n_y int, pixels array<int>, n_zk int")
    vol = assemble(df, ["k", "c"]).collect()[0]
    assert vol.pixels == [6, 5, 4, 3, 2, 1, 1, 2, 3, 4, 5, 6] and vol.n_z == 2
    proj = project_volumes(assemble(df, ["k", "c"]), ["k", "c"]).collect()[0]
    assert proj.pixels == [6, 5, 4, 4, 5, 6]


def test_incomplete_volume_is_dropped(spark):
    rows = [("v", 0, 0, 1, 1, [1], 3), ("v", 2, 0, 1, 1, [2], 3)]
    df = spark.createDataFrame(rows, "k string, z int, c int, n_x int, n_y int, pixels array<int>, n_zk int")
    assert assemble(df, ["k", "c"]).count() == 0


def test_python_slice_rules(spark):
    cases = [(1, 80, 5), (-2, 5, 5), (None, None, 5), (3, 1, 5), (-15, 45, 40), (None, -1, 4)]
    df = spark.createDataFrame(cases, "s int, e int, n int")
    got = [tuple(r) for r in df.select(*slice_range("s", "e", "n")).collect()]
    want = []
    for s, e, n in cases:
        r = range(n)[slice(s, e)]
        want.append((r.start, r.stop) if len(r) else None)
    for g, w in zip(got, want):
        if w is None:
            assert g[1] <= g[0]
        else:
            assert g == w


def test_kernel_batch_with_mixed_geometries():
    planes = [np.arange(12).reshape(3, 4), np.arange(20).reshape(4, 5), np.arange(12).reshape(3, 4) * 2]
    batch = pa.RecordBatch.from_pydict({
        "k": [0, 1, 2],
        "pixels": [p.ravel().tolist() for p in planes],
        "_n_x": [3, 4, 3], "_n_y": [4, 5, 4], "_x0": [0, 0, 0], "_x1": [3, 4, 3], "_y0": [0, 1, 0],
        "_y1": [4, 5, 4], "_b": [2, 2, 2], "_sub": [0, 0, 1], "_lo": [kernels.NO_CLIP_LO] * 3, "_hi": [kernels.NO_CLIP_HI] * 3,
    })
    out = kernels.transform_batch(batch, ["k"]).to_pydict()
    assert out["pixels"][0] == [10, 18]
    assert out["pixels"][1] == [16, 24, 56, 64]
    assert out["pixels"][2] == [19, 35]


def test_background_drift_between_head_and_tail(spark):
    from voxelmill.operators.background import background_drift

    # A made-up 1000-page recording whose level rises by one per page, with a
    # repeated tail page, plus a channel whose valid planes are all in the head.
    rows = [("/s/2025-01-01-01.nd2", p, 0, 2, 2, [100 + p] * 4) for p in range(1000)]
    rows += [("/s/2025-01-01-01.nd2", 999, 0, 2, 2, [1099] * 4)] * 3
    rows += [("/s/2025-01-01-01.nd2", p, 1, 2, 2, [50] * 4) for p in range(10)]
    rows += [("/s/2025-01-01-01.nd2", 900, 1, 2, 2, [50, 50])]
    frames = spark.createDataFrame(rows, "path string, page int, c int, n_x int, n_y int, pixels array<int>")
    got = {r.c: r for r in background_drift(frames, 20, 400).collect()}
    # Head: mean of 100..499 = 299.5, rounded half to even 300.  Tail: pages
    # 600..999, mean 899.5, rounded to 900.
    assert (got[0].head_q, got[0].tail_q) == (299.5, 899.5)
    assert (got[0].head_level, got[0].tail_level, got[0].level_change) == (300, 900, 600)
    assert (got[1].head_q, got[1].tail_q, got[1].level_change) == (50.0, None, None)
