"""Per-page work in buckets (timing, missing pages) equals a brute-force pass."""

import datetime as dt

import numpy as np
import pytest

from voxelmill.operators import frames as fr

T0 = dt.datetime(2025, 1, 1)


def brute_force(rows):
    out = {}
    for path in sorted({r[0] for r in rows}):
        pages = {}
        for p, page, at in ((r[0], r[1], r[2]) for r in rows if r[0] == path and r[2] is not None):
            pages[page] = min(at, pages.get(page, at))
        order = sorted(pages)
        gaps = [int((pages[b] - pages[a]) / dt.timedelta(microseconds=1)) for a, b in zip(order, order[1:])]
        median = int(np.sort(gaps)[(len(gaps) - 1) // 2]) if gaps else None
        out[path] = (pages[order[0]], pages[order[-1]], sum(g < 0 for g in gaps), median)
    return out


@pytest.mark.parametrize("bucket", [4096, 7])
def test_timing_matches_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(fr, "PAGE_BUCKET", bucket)
    rng = np.random.default_rng(5)
    # Made-up acquisition times: a steady clock with jitter, missing pages
    # around bucket edges, a backward jump, repeated rows and null times.
    rows = []
    t = T0
    for page in range(60):
        t += dt.timedelta(microseconds=int(200_000 + rng.integers(-50, 50)))
        if page in (13, 14, 20, 27):
            continue
        at = t - dt.timedelta(seconds=5) if page == 35 else t
        rows.append(("/s/a.nd2", page, at))
        if page % 11 == 0:
            rows.append(("/s/a.nd2", page, at + dt.timedelta(microseconds=3)))
    rows += [("/s/a.nd2", 61, None), ("/s/b.nd2", 0, T0), ("/s/c.nd2", 3, T0), ("/s/c.nd2", 9, T0)]
    df = spark.createDataFrame(rows, "path string, page int, acquired_at timestamp_ntz").repartition(4)
    got = {r.path: (r.first_at, r.last_at, r.n_backward, r.median_gap_us) for r in fr.acquisition_timing(df).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("bucket", [4096, 5])
def test_missing_pages_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(fr, "PAGE_BUCKET", bucket)
    present = {("/s/a.nd2", p, c) for p in range(40) for c in (0, 1) if (p * 7 + c) % 6}
    present |= {("/s/b.nd2", -3, 0), ("/s/c.nd2", 0, 0), ("/s/c.nd2", 12, 1)}
    df = spark.createDataFrame(sorted(present) + [("/s/a.nd2", 4, 1)], "path string, page int, c int")
    expected = set()
    for path in {p for p, _, _ in present}:
        last = max(pg for p, pg, _ in present if p == path)
        for c in {c for p, _, c in present if p == path}:
            expected |= {(path, pg, c) for pg in range(0, last + 1) if (path, pg, c) not in present}
    assert {tuple(r) for r in fr.missing_pages(df).collect()} == expected
