import random

import numpy as np
from pyspark.sql import functions as F

from voxelmill.llm.line_runs import hash_lines, remove_repeated_runs, select_fingerprints, window_minima


def lines(n, seed, words=6):
    pick = random.Random(seed)
    return [" ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(words)) for _ in range(n)]


def test_later_runs_go_and_everything_else_stays(make_docs, odd_texts):
    run, long_line = lines(12, 1), lines(1, 2, words=60)
    texts = {
        10: lines(5, 3) + run + lines(3, 4) + long_line,
        11: lines(2, 5) + run + lines(9, 6),
        12: lines(4, 7) + run[2:] + lines(1, 8),
        13: long_line + lines(4, 9) + run[:4] + lines(4, 10),
        14: lines(3, 11) + run + run + lines(3, 12),
        15: run[:1] + lines(3, 13),
    }
    expected = {
        10: texts[10],
        11: lines(2, 5) + lines(9, 6),
        12: lines(4, 7) + lines(1, 8),
        # Four lines of the run have fewer than 50 words.
        13: lines(4, 9) + run[:4] + lines(4, 10),
        14: lines(3, 11) + lines(3, 12),
        15: texts[15],
    }
    docs = make_docs([(k, "\n".join(v)) for k, v in texts.items()] + [(None, "\n".join(run)), (10, "\n".join(texts[10]))])
    found = remove_repeated_runs(docs.repartition(3))
    assert found.columns == docs.columns
    rows = found.collect()
    assert len(rows) == 8
    for row in rows:
        assert row.text == "\n".join(expected.get(row.doc_id, run)), row.doc_id
    odd = make_docs(list(enumerate(odd_texts)))
    assert {r.doc_id: r.text for r in remove_repeated_runs(odd).collect()} == dict(enumerate(odd_texts))


def test_runs_of_mixed_origin_are_covered(make_docs):
    """Every repeated line stays covered where neighbouring lines come from different earlier documents."""
    first, second = lines(8, 20, words=10), lines(8, 21, words=10)
    docs = make_docs([(1, "\n".join(first)), (2, "\n".join(second)), (3, "\n".join(first + second + ["own"]))])
    assert {r.doc_id: r.text for r in remove_repeated_runs(docs).collect()}[3] == "own"


def test_short_runs_beside_longer_lines_go(make_docs):
    """Two lines of 30 words repeat between longer lines of each document's own."""
    run = lines(2, 30, words=30)
    own = [lines(6, 31 + i, words=45) for i in range(2)]
    docs = make_docs([(i, "\n".join(own[i][:3] + run + own[i][3:])) for i in range(2)])
    assert {r.doc_id: r.text for r in remove_repeated_runs(docs).collect()}[1] == "\n".join(own[1])


def test_passages_around_a_frequent_line_go(make_docs):
    """The line stands alone in the first document; the passage around it repeats in two later ones."""
    frequent, above, below = lines(1, 50, words=60), lines(3, 51, words=10), lines(3, 52, words=10)
    passage = above + frequent + below
    docs = make_docs([(1, "\n".join(frequent)), (2, "\n".join(passage)), (3, "\n".join(["own", *passage]))])
    found = {r.doc_id: r.text for r in remove_repeated_runs(docs).collect()}
    assert found == {1: frequent[0], 2: "\n".join(above + below), 3: "own"}


def test_equals_a_full_comparison(make_docs):
    """Every run of 50 words or more that came earlier goes, and nothing else."""
    pick = random.Random(40)
    pool = [""] + [line for n in (1, 4, 12, 30, 48, 55) for line in lines(2, 40 + n, words=n)]
    texts = [pick.choices(pool, k=pick.randint(1, 14)) for _ in range(60)]
    earlier, expected = set(), {}
    for i, text in enumerate(texts):
        drop = set()
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                run = tuple(text[start:end])
                if len(" ".join(run).split()) >= 50:
                    if run in earlier:
                        drop.update(range(start, end))
                    earlier.add(run)
        expected[i] = "\n".join(line for at, line in enumerate(text) if at not in drop)
    docs = make_docs([(i, "\n".join(text)) for i, text in enumerate(texts)])
    assert {r.doc_id: r.text for r in remove_repeated_runs(docs).collect()} == expected


def test_empty_table(make_docs):
    assert remove_repeated_runs(make_docs([(1, "x")]).filter(F.lit(False))).count() == 0


def test_windows_select_the_first_of_their_smallest_ranks():
    pick = np.random.default_rng(60)
    ranks = pick.integers(0, 6, 40).astype(np.uint64)
    first, last = np.array([(i, j) for i in range(40) for j in range(i, 40)]).T
    assert window_minima(ranks, first, last).tolist() == [i + ranks[i : j + 1].argmin() for i, j in zip(first, last)]
    assert window_minima(ranks, first[:0], last[:0]).tolist() == []


def test_copies_of_a_run_share_a_fingerprint(make_docs):
    """Whatever stands around it, a run of 50 words holds a line that both texts select; few lines are selected."""
    run, own = lines(10, 61, words=5), [lines(200, 62 + i, words=5) for i in range(2)]
    docs = make_docs([(i, "\n".join(own[i][:90] + run + own[i][90:])) for i in range(2)])
    hashed = hash_lines(docs.select(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("mark"), "text"), 50)
    found = {i: {r.fingerprint: r.line for r in select_fingerprints(hashed, 50).collect() if r.id == i} for i in range(2)}
    shared = found[0].keys() & found[1].keys()
    assert shared and all(90 <= found[i][f] < 100 for f in shared for i in range(2))
    assert len(found[0]) < 80
