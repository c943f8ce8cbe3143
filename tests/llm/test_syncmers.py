import random

import numpy as np

from voxelmill.llm import syncmers
from voxelmill.llm.syncmers import anchor_positions, closed_syncmers, fingerprint_column, fingerprints, likeness_column


def words(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghié", k=pick.randint(2, 9))) for _ in range(n))


def test_anchors_equal_the_definition():
    for text in ["a", "short text", words(80, 1)]:
        padded = b"\0" * 23 + text.encode()
        mixed = lambda part: int(~syncmers._mix(np.frombuffer(part, "<u8"))[0])
        expected = []
        for end in range(24, len(padded) + 1):
            parts = [mixed(padded[i: i + 8]) for i in range(end - 24, end - 7)]
            if min(parts) in (parts[0], parts[-1]):
                expected.append(end - 23)
        assert [e for _, ends, _ in closed_syncmers([None, text, ""]) for e in ends.tolist()] == expected


def test_shared_passages_have_shared_anchors_at_one_shift(make_docs):
    passage = words(100, 2)
    docs = make_docs([(1, words(40, 3) + passage), (2, words(90, 4) + passage + words(10, 5))])
    rows = anchor_positions(docs).collect()
    places = [{r.anchor: r.position for r in rows if r.doc_id == i} for i in (1, 2)]
    shifts = {places[1][a] - places[0][a] for a in places[0].keys() & places[1].keys()}
    assert shifts == {len(words(90, 4).encode()) - len(words(40, 3).encode())}


def test_likeness_follows_shared_text(make_docs, odd_texts):
    whole, other = words(800, 6), words(800, 7)
    pairs = [(whole, whole), (whole, whole[:2600] + other[2600:]), (whole, other), (None, ""), ("", "a"), *zip(odd_texts, odd_texts)]
    docs = make_docs([(i, a) for i, (a, _) in enumerate(pairs)]).join(
        make_docs([(i, b) for i, (_, b) in enumerate(pairs)]).selectExpr("doc_id", "text as other"), "doc_id")
    mark, like = fingerprint_column(), likeness_column()
    near = {r.doc_id: r.near for r in docs.select("doc_id", like(mark("text"), mark("other")).alias("near")).collect()}
    assert near[0] == 1 and 0.2 < near[1] < 0.6 and near[2] < 0.05 and near[3] == 1 and near[4] == 0
    assert all(near[i] == 1 for i in range(5, len(pairs)))
    assert fingerprints([]) == []


def test_long_texts_are_read_whole():
    text = words(30_000, 8)
    assert fingerprints([text]) == fingerprints(["x", text, "y"])[1:2]
    assert fingerprints([text[:-60_000]]) != fingerprints([text])
