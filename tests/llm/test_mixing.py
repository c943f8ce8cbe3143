import random
from fractions import Fraction

from pyspark.sql import functions as F

from voxelmill.llm.mixing import mix_sources, take_mix


def water_filled(sizes):
    """Targets by sharing again and again what capped sources leave over."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left = Fraction(total - sum(capped.values()))
        level = left / max(1, sum(weights[s] for s in free))
        over = [s for s in free if level * weights[s] > 3 * sizes[s]]
        if not over:
            return {**capped, **{s: level * weights[s] for s in free}}
        capped.update({s: 3 * sizes[s] for s in over})


def corpus():
    pick = random.Random(3)
    sources = ["b", "a", "z", "é", None, "tiny", "void"]
    rows = [(i, " ".join(["w"] * pick.randint(1, 30)), "en", pick.choices(sources[:5], [9, 3, 1, 1, 1])[0]) for i in range(3000)]
    return rows + [(3001, "one two", "en", "tiny"), (3002, None, "en", "void"), (3003, " \n ", None, "void"), (None, "x y", "en", "a"), (None, "x y", "en", "a")]


def test_sources_come_near_their_targets(make_docs):
    docs = make_docs(corpus())
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sources = {row[0]: row[3] for row in corpus()}
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        source = sources[r.doc_id] if r.doc_id is not None else "a"
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
        targets[source] = r.target
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
    expected = water_filled(sizes)
    for source, target in targets.items():
        assert abs(target - float(expected[source])) < 1e-6
        assert abs(taken[source] - target) <= 60, source
    assert sorted(rows, key=repr) == sorted(mix_sources(docs.repartition(5)).collect(), key=repr)


def test_taken_documents_keep_their_columns(make_docs):
    docs = make_docs(corpus())
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.doc_id is not None}
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns
    found = {r.doc_id: r["count"] for r in mixed.filter("doc_id is not null").groupBy("doc_id").count().collect()}
    assert found == {k: v for k, v in copies.items() if v}


def test_documents_without_an_id_are_taken(make_docs):
    docs = make_docs([(None if i % 2 else i, f"text {i}", "en", "a") for i in range(40)])
    mixed = take_mix(docs).collect()
    assert sorted(r.text for r in mixed) == sorted(f"text {i}" for i in range(40))


def test_empty_table(make_docs):
    assert mix_sources(make_docs([(1, "x")]).filter(F.lit(False))).count() == 0
    assert [r.taken for r in mix_sources(make_docs([(1, None), (2, "")])).collect()] == [0, 0]
