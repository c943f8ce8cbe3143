"""Property tests of the plane kernel against a direct NumPy model."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from voxelmill.operators import kernels


def model(plane, x0, x1, y0, y1, b, sub, lo, hi):
    region = plane[x0:x1, y0:y1]
    bx, by = region.shape[0] // b, region.shape[1] // b
    out = region[: bx * b, : by * b].reshape(bx, b, by, b).sum(axis=(1, 3)).astype(np.int64) - sub
    return np.clip(out, lo, hi).ravel().tolist()


@st.composite
def planes(draw):
    n = draw(st.integers(1, 6))
    rows = []
    for _ in range(n):
        nx, ny = draw(st.integers(1, 9)), draw(st.integers(1, 9))
        values = draw(st.lists(st.integers(0, 65535), min_size=nx * ny, max_size=nx * ny))
        x0 = draw(st.integers(0, nx))
        x1 = draw(st.integers(x0, nx))
        y0 = draw(st.integers(0, ny))
        y1 = draw(st.integers(y0, ny))
        b = draw(st.integers(1, 4))
        sub = draw(st.integers(0, 5000))
        rows.append((np.array(values).reshape(nx, ny), x0, x1, y0, y1, b, sub))
    return rows


@settings(max_examples=60, deadline=None)
@given(planes())
def test_kernel_matches_model(rows):
    lo, hi = 0, 4096
    batch = pa.RecordBatch.from_pydict({
        "pixels": [r[0].ravel().tolist() for r in rows],
        "_n_x": [r[0].shape[0] for r in rows], "_n_y": [r[0].shape[1] for r in rows],
        "_x0": [r[1] for r in rows], "_x1": [r[2] for r in rows], "_y0": [r[3] for r in rows], "_y1": [r[4] for r in rows],
        "_b": [r[5] for r in rows], "_sub": [r[6] for r in rows], "_lo": [lo] * len(rows), "_hi": [hi] * len(rows),
    })
    out = kernels.transform_batch(batch, []).to_pydict()["pixels"]
    for got, r in zip(out, rows):
        assert got == model(r[0], r[1], r[2], r[3], r[4], r[5], r[6], lo, hi)


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 8), st.integers(1, 8), st.integers(1, 4), st.data())
def test_binning_keeps_the_sum_of_the_kept_region(nx, ny, b, data):
    plane = np.array(data.draw(st.lists(st.integers(0, 4095), min_size=nx * ny, max_size=nx * ny))).reshape(nx, ny)
    batch = pa.RecordBatch.from_pydict({
        "pixels": [plane.ravel().tolist()], "_n_x": [nx], "_n_y": [ny], "_x0": [0], "_x1": [nx], "_y0": [0],
        "_y1": [ny], "_b": [b], "_sub": [0], "_lo": [kernels.NO_CLIP_LO], "_hi": [kernels.NO_CLIP_HI],
    })
    out = kernels.transform_batch(batch, []).to_pydict()["pixels"][0]
    kept = plane[: (nx // b) * b, : (ny // b) * b]
    assert sum(out) == int(kept.sum())
    if b == 1:
        assert out == plane.ravel().tolist()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.lists(st.integers(0, 4095), min_size=3, max_size=3)), min_size=1, max_size=12))
def test_partial_fold_matches_model(rows):
    keys = [r[0] for r in rows]
    batch = pa.RecordBatch.from_pydict({"k": keys, "pixels": [r[1] for r in rows]})
    half = len(rows) // 2
    parts = [batch.slice(0, half), batch.slice(half)]
    for how in ("sum", "max"):
        out = list(kernels.partial_pixelwise(iter(parts), ["k"], how))
        got = {}
        for b in out:
            d = b.to_pydict()
            for k, n, acc in zip(d["k"], d["n"], d["acc"]):
                got[k] = (n, acc)
        for k in set(keys):
            vals = np.array([r[1] for r in rows if r[0] == k])
            want = vals.sum(axis=0) if how == "sum" else vals.max(axis=0)
            assert got[k] == (len(vals), want.tolist())
