"""The approximate channel percentile against a brute-force mean image and its ranks."""

import math

import numpy as np

from voxelmill.plans.backgrounds import approx_channel_percentile

SCHEMA = "path string, page int, c int, n_x int, n_y int, pixels array<int>"


def _planes(seed=7, n_x=6, n_y=7, pages=5):
    rng = np.random.default_rng(seed)
    rows = []
    for path in ["/rec/a.nd2", "/rec/b.nd2"]:
        for page in range(pages):
            for c in (0, 1):
                rows.append((path, page, c, n_x, n_y, rng.integers(0, 4096, n_x * n_y).tolist()))
    good = list(rows)
    # Odd rows: an exact repeat, a plane of the wrong size and a plane without pixels.
    rows.append(rows[3])
    rows.append(("/rec/a.nd2", pages, 0, n_x, n_y, [1] * (n_x * n_y - 1)))
    rows.append(("/rec/b.nd2", pages, 1, n_x, n_y, None))
    return rows, good


def _means(good):
    groups = {}
    for path, _page, c, _nx, _ny, pixels in good:
        groups.setdefault((path, c), []).append(pixels)
    return {k: np.mean(np.array(v, dtype=float), axis=0) for k, v in groups.items()}


def test_approx_percentile_is_a_mean_value_at_the_right_rank(spark):
    rows, good = _planes()
    got = approx_channel_percentile(spark.createDataFrame(rows, SCHEMA), percent=20, accuracy=10000).collect()
    means = _means(good)
    assert {(r.path, r.c) for r in got} == set(means)
    for r in got:
        m = means[(r.path, r.c)]
        n = len(m)
        assert np.isclose(m, r.q).any()
        at_most = int(np.sum(m <= r.q + 1e-9))
        below = int(np.sum(m < r.q - 1e-9))
        slack = math.ceil(n / 10000) + 1
        assert below <= 0.2 * n + slack
        assert at_most >= 0.2 * n - slack


def test_approx_percentile_extremes(spark):
    rows, good = _planes(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    means = _means(good)
    low = {(r.path, r.c): r.q for r in approx_channel_percentile(df, percent=0).collect()}
    high = {(r.path, r.c): r.q for r in approx_channel_percentile(df, percent=100).collect()}
    for key, m in means.items():
        assert math.isclose(low[key], m.min(), abs_tol=1e-9)
        assert math.isclose(high[key], m.max(), abs_tol=1e-9)
