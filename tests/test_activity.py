"""The correlation map against NumPy's correlation of every pair of neighbours, on volumes made up for the test."""

import numpy as np
import pytest

from voxelmill.operators.activity import correlation_map


def expected_map(series):
    """``series[t, z, x, y]`` to the mean correlation of each voxel with its neighbours, None where there is none."""
    n_t, n_z, n_x, n_y = series.shape
    out = []
    for z, x, y in np.ndindex(n_z, n_x, n_y):
        own, found = series[:, z, x, y], []
        for i in range(max(0, x - 1), min(n_x, x + 2)):
            for j in range(max(0, y - 1), min(n_y, y + 2)):
                other = series[:, z, i, j]
                if (i, j) != (x, y) and np.ptp(own) and np.ptp(other):
                    found.append(np.corrcoef(own, other)[0, 1])
        out.append(np.mean(found) if found else None)
    return out


def as_rows(request, c, series, times):
    n_z, n_x, n_y = series.shape[1:]
    return [(request, t, c, n_x, n_y, n_z, volume.ravel().tolist()) for t, volume in zip(times, series)]


def test_correlation_map(spark):
    pick = np.random.default_rng(3)
    moving = pick.integers(0, 4096, (11, 3, 4, 5))
    moving[:, 1, 2, 2] = 77
    moving[:, 2, :2, :2] = 5
    moving[:, 0, 0, 1] = moving[:, 0, 0, 0] * 2 + 1
    line = pick.integers(0, 9, (3, 1, 1, 6))
    cases = {(1, 0): moving, (1, 1): moving[:1], (2, 0): line, (None, 0): pick.integers(0, 9, (4, 1, 3, 1))}
    times = [0, 1, 2, 5, 6, 7, 8, 20, 21, 22, 40]
    rows = [row for (request, c), series in cases.items() for row in as_rows(request, c, series, times)]
    volumes = spark.createDataFrame(rows, "request_id long, t int, c int, n_x int, n_y int, n_z int, pixels array<int>")
    found = correlation_map(volumes.repartition(5), stretch=4).collect()
    assert len(found) == len(cases)
    for row in found:
        series = cases[row.request_id, row.c]
        assert (row.n_t, row.n_z, row.n_x, row.n_y) == series.shape
        assert row.correlation == [v if v is None else pytest.approx(v, abs=1e-9) for v in expected_map(series)]
    assert correlation_map(volumes.limit(0)).count() == 0
