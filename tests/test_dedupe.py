"""Repeated planes: only the copies are aggregated, and the result equals a plain dropDuplicates."""

from pyspark.sql import functions as F

from voxelmill.operators.planes import clean_planes, distinct_planes

COLS = "path string, page int, c int, n_x int, n_y int, pixels array<int>"


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_no_repeats_passes_frames_through(spark):
    frames = spark.createDataFrame([("/a/f.nd2", p, 0, 1, 2, [p, p]) for p in range(5)], COLS)
    out = distinct_planes(frames)
    assert "Exchange" not in plan_text(out)
    assert sorted_rows(out) == sorted_rows(frames)


def test_copies_match_brute_force(spark):
    rows = [("/a/f.nd2", p, c, 1, 2, [p, c]) for p in range(20) for c in range(2)]
    # Copies of a few planes, spread over partitions, plus odd rows: a null
    # page repeated, a null pixel list repeated and a second file.
    rows += [("/a/f.nd2", 3, 1, 1, 2, [3, 1])] * 4 + [("/a/f.nd2", 17, 0, 1, 2, [17, 0])] * 2
    rows += [("/a/f.nd2", None, 0, 1, 2, [9, 9])] * 3 + [("/a/g.nd2", 0, 0, 1, 2, None)] * 2
    rows += [("/a/g.nd2", 1, 0, 1, 2, [5, 6])]
    frames = spark.createDataFrame(rows, COLS).repartition(6)
    expected = sorted_rows(frames.dropDuplicates(["path", "page", "c"]))
    assert sorted_rows(distinct_planes(frames)) == expected
    valid = frames.filter(F.col("pixels").isNotNull())
    assert sorted_rows(clean_planes(frames)) == sorted_rows(valid.dropDuplicates(["path", "page", "c"]))


def test_unrepeated_planes_are_not_shuffled(spark):
    rows = [("/a/f.nd2", p, 0, 1, 2, [p, p]) for p in range(10)] + [("/a/f.nd2", 4, 0, 1, 2, [4, 4])]
    rows += [("/a/g.nd2", p, 0, 1, 2, [p, 0]) for p in range(10)]
    out = distinct_planes(spark.createDataFrame(rows, COLS))
    plan = out._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.inputPlan()
    node = plan
    while node.nodeName() != "Union":
        node = node.children().apply(0)
    once, copies = node.children().apply(0), node.children().apply(1)
    assert "Exchange" not in once.treeString() and "Aggregate" not in once.treeString()
    assert "Aggregate" in copies.treeString()
    assert sorted(r.page for r in out.collect() if r.path == "/a/f.nd2") == list(range(10))
