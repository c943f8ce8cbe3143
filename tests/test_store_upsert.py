"""Merging new background estimates into the background store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voxelmill import jobs
from voxelmill.plans.backgrounds import resolve_background
from voxelmill.sources.tables import Tables

STORED = "source string, c int, binsize int, params string, n_x int, n_y int, pixels array<int>, written_at timestamp"
NEW = "source string, c int, binsize int, params string, n_x int, n_y int, pixels array<int>"

T1 = dt.datetime(2024, 1, 1, 10, 0)
T2 = dt.datetime(2024, 1, 2, 10, 0)
RUN = dt.datetime(2024, 2, 1, 9, 30)


def test_the_next_run_reuses_what_a_run_made(spark, sf0001):
    t = Tables(spark, sf0001)
    before = resolve_background(t.plane_index, t.run_requests, t.stored_backgrounds)
    result = jobs.keep_run_backgrounds(spark, sf0001).cache()
    old = {(r.source, r.c, r.binsize, r.params) for r in t.stored_backgrounds.collect()}
    assert old <= {(r.source, r.c, r.binsize, r.params) for r in result.collect()}
    store = result.drop("is_new").withColumn("written_at", F.lit(RUN))
    after = resolve_background(t.plane_index, t.run_requests, store)
    counts = [{r.choice: r["count"] for r in chosen.groupBy("choice").count().collect()} for chosen in (before, after)]
    assert counts[0]["estimate"] > 0 and counts[1]["stored"] > counts[0].get("stored", 0)
    blank = {r.source for r in before.filter("choice = 'blank'").select("source").distinct().collect()}
    assert {r.source for r in result.filter("is_new and params like 'method=%'").collect()} == blank
