"""Vectorised per-plane pixel kernels that run inside Spark tasks.

Planes are ``ARRAY<INT>`` values in row-major order (``pixels[x*n_y + y]``).
The kernels below receive Arrow record batches through ``mapInArrow``,
view the list values as NumPy arrays without copying, group rows that share
a plane geometry, and process each group as one 3-D array.  This keeps the
hot loop in NumPy; Spark still owns partitioning, scheduling and retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Largest number of pixels gathered into one NumPy block at a time; bounds
# the memory a task needs for very large planes.
BLOCK_PIXELS = 1 << 22

# Hidden parameter columns the plane kernel reads from each row.
KERNEL_PARAMS = ["_n_x", "_n_y", "_x0", "_x1", "_y0", "_y1", "_b", "_sub", "_lo", "_hi"]
NO_CLIP_LO = -(1 << 62)
NO_CLIP_HI = 1 << 62


def list_parts(arr: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list starts and ends, and the values of all lists."""
    offsets = arr.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    values = arr.values.to_numpy(zero_copy_only=False)
    return offsets, values


def _row_groups(params: np.ndarray) -> list[np.ndarray]:
    """Row indices of each distinct parameter tuple (rows of ``params``)."""
    if len(params) == 0:
        return []
    _, inverse = np.unique(params, axis=0, return_inverse=True)
    inverse = inverse.reshape(-1)
    order = np.argsort(inverse, kind="stable")
    bounds = np.flatnonzero(np.diff(inverse[order])) + 1
    return np.split(order, bounds)


def _chunks(rows: np.ndarray, per_row: int) -> Iterator[np.ndarray]:
    step = max(1, BLOCK_PIXELS // max(per_row, 1))
    for i in range(0, len(rows), step):
        yield rows[i : i + step]


def transform_batch(batch: pa.RecordBatch, keep: list[str]) -> pa.RecordBatch:
    """Crop, bin (block sum), subtract a per-row level and clip every plane.

    Reads ``pixels`` and the ``KERNEL_PARAMS`` columns; returns ``keep``
    columns unchanged plus the new ``n_x``, ``n_y`` and ``pixels``.
    """
    n = batch.num_rows
    cols = {name: batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in KERNEL_PARAMS}
    offsets, values = list_parts(batch.column("pixels"))
    b = np.maximum(cols["_b"], 1)
    out_nx = np.maximum(cols["_x1"] - cols["_x0"], 0) // b
    out_ny = np.maximum(cols["_y1"] - cols["_y0"], 0) // b
    out_len = out_nx * out_ny
    out_offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(out_len, out=out_offsets[1:])
    out_values = np.empty(int(out_offsets[-1]), dtype=np.int32)

    geometry = np.stack([cols[k] for k in ("_n_x", "_n_y", "_x0", "_x1", "_y0", "_y1")] + [b], axis=1)
    for rows in _row_groups(geometry):
        nx, ny, x0, x1, y0, y1, bb = (int(v) for v in geometry[rows[0]])
        ox, oy = int(out_nx[rows[0]]), int(out_ny[rows[0]])
        if ox == 0 or oy == 0:
            continue
        plane = nx * ny
        for part in _chunks(rows, plane):
            stack = values[offsets[part][:, None] + np.arange(plane)].reshape(len(part), nx, ny)
            region = stack[:, x0 : x0 + ox * bb, y0 : y0 + oy * bb].astype(np.int64)
            if bb > 1:
                region = region.reshape(len(part), ox, bb, oy, bb).sum(axis=(2, 4))
            region = region - cols["_sub"][part][:, None, None]
            region = np.clip(region, cols["_lo"][part][:, None, None], cols["_hi"][part][:, None, None])
            dest = out_offsets[part][:, None] + np.arange(ox * oy)
            out_values[dest] = region.reshape(len(part), ox * oy)

    pixels = pa.ListArray.from_arrays(pa.array(out_offsets, pa.int32()), pa.array(out_values, pa.int32()))
    arrays = [batch.column(k) for k in keep] + [
        pa.array(out_nx, pa.int32()),
        pa.array(out_ny, pa.int32()),
        pixels,
    ]
    return pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["n_x", "n_y", "pixels"])


def partial_pixelwise(batches: Iterator[pa.RecordBatch], keys: list[str], how: str) -> Iterator[pa.RecordBatch]:
    """Pre-reduce the planes of one partition per (keys, plane length).

    Emits one row per group with ``n`` (planes folded) and ``acc`` (the
    elementwise sum or maximum as ``ARRAY<BIGINT>``).  Memory is bounded by
    the number of groups present in the partition, never by a group's size.
    """
    import pandas as pd

    acc: dict[tuple, list] = {}
    key_types = None
    for batch in batches:
        if key_types is None:
            key_types = [batch.schema.field(k).type for k in keys]
        if batch.num_rows == 0:
            continue
        offsets, values = list_parts(batch.column("pixels"))
        lengths = np.diff(offsets)
        frame = batch.select(keys).to_pandas()
        frame["_len"] = lengths
        for group, rows in frame.groupby(keys + ["_len"], sort=False, dropna=False).indices.items():
            group = group if isinstance(group, tuple) else (group,)
            length = int(group[-1])
            rows = np.asarray(rows)
            for part in _chunks(rows, length):
                stack = values[offsets[part][:, None] + np.arange(length)].astype(np.int64)
                folded = stack.sum(axis=0) if how == "sum" else stack.max(axis=0)
                slot = acc.get(group)
                if slot is None:
                    acc[group] = [folded, len(part)]
                else:
                    slot[0] = slot[0] + folded if how == "sum" else np.maximum(slot[0], folded)
                    slot[1] += len(part)
    if not acc:
        return
    groups = list(acc.keys())
    key_arrays = [
        pa.array([None if pd.isna(g[i]) else g[i] for g in groups], type=key_types[i]) for i in range(len(keys))
    ]
    lens = [len(acc[g][0]) for g in groups]
    offs = np.zeros(len(groups) + 1, dtype=np.int64)
    np.cumsum(lens, out=offs[1:])
    flat = np.concatenate([acc[g][0] for g in groups]) if groups else np.zeros(0, np.int64)
    acc_col = pa.ListArray.from_arrays(pa.array(offs, pa.int32()), pa.array(flat, pa.int64()))
    n_col = pa.array([acc[g][1] for g in groups], pa.int64())
    arrays = key_arrays + [n_col, acc_col]
    yield pa.RecordBatch.from_arrays(arrays, names=list(keys) + ["n", "acc"])
