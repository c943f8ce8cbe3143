import numpy as np
import pytest
from pyspark.sql import functions as F

from voxelmill.llm.posting_lists import IndexSettings, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, id string, vector int"


def brute_force(rows, k=5):
    usable = [(i, np.array(v, float)) for i, v in rows if v and len(v) == 16 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    out = {}
    for i, v in usable:
        if i % 50 == 0:
            scores = sorted((-float(v @ w / np.sqrt((v @ v) * (w @ w))), j) for j, w in usable if j != i)
            out[i] = [(j, -s) for s, j in scores[:k]]
    return out


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(30, 16))
    vectors = (centres[pick.integers(0, 30, 4000)] + 0.3 * pick.normal(size=(4000, 16))).astype(np.float32).tolist()
    common = vectors[7]
    rows = [(i, common if i % 3 == 0 else v) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0] * 3]
    return rows + [(5000 + 50 * i, v) for i, v in enumerate(odd)]


def test_recall_order_and_scores(spark, rows):
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(4)
    settings = IndexSettings(list_size=100, part_size=300)
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, settings=settings).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = brute_force(rows)
    assert found.keys() == expected.keys()
    hits = 0
    scores = dict(rows)
    for query, near in found.items():
        near.sort()
        assert [rank for rank, _, _ in near] == [1, 2, 3, 4, 5]
        assert near == sorted(near, key=lambda x: (-x[2], x[1]))
        for _, other, score in near:
            v, w = np.array(scores[query]), np.array(scores[other])
            assert abs(score - v @ w / np.sqrt((v @ v) * (w @ w))) < 1e-12
        hits += len({j for _, j, _ in near} & {j for j, _ in expected[query]})
    assert hits >= 0.9 * 5 * len(expected)
    # The common vector's copies tie, so the smallest ids are the answer.
    assert [j for _, j, _ in found[300]] == [0, 3, 6, 7, 9]


def test_ties_go_to_smaller_ids(spark):
    """Forty different vectors of one length and angle to the query, in an order that favours no id."""
    rows = [(0, [1.0] + [0.0] * 40)] + [(i, [1.0] + [float(i * 7 % 41 == j) for j in range(1, 41)]) for i in range(1, 41)]
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in reversed(rows)], SCHEMA)
    found = nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_recall_holds_with_many_lists(spark):
    """The lists read grow with the number of lists, here 400; the wide ratio leaves only their number as a limit."""
    rows = list(enumerate(np.random.default_rng(2).normal(size=(4000, 16)).tolist()))
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    settings = IndexSettings(list_size=10, probes=8, probe_ratio=1.5)
    expected = {(query, other) for query, near in brute_force(rows).items() for other, _ in near}
    found = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, settings=settings).collect()
    assert len(expected & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(expected)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "", 0), (1, [1.0, 1.0], "", 0), (None, [1.0, 1.0], "", 0)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(few, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(few.filter("vec_id > 5"), F.col("vec_id") % 50 == 0).count() == 0
