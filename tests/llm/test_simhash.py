import random

import xxhash
from pyspark.sql import functions as F

from voxelmill.llm.simhash import anchors, fingerprint_links, keep_one_of_each_group, near_duplicate_groups, simhash


def slow_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))]
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def groups(values):
    """Smallest index linked to each value, by comparing all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 2:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(values))]


def test_fingerprints_equal_the_definition(odd_texts):
    for text in odd_texts + ["One two THREE four five", "Éa b", "a b", "x y z x y z x y z"]:
        assert simhash((text or "").encode()) == slow_simhash(text)


def test_groups_equal_all_pairs(make_docs, odd_texts):
    pick = random.Random(2)
    base = [" ".join(pick.choices("abcdefghijklmnop", k=400)) for _ in range(15)]
    texts = odd_texts + base + [b[: -2 * n] + " q" * n for b in base for n in (1, 2, 4, 9)] + base[:5]
    rows = near_duplicate_groups(make_docs(list(enumerate(texts)))).collect()
    expected = groups([slow_simhash(t) for t in texts])
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))
    assert all(int(r.fingerprint, 16) == slow_simhash(texts[r.doc_id]) and len(r.fingerprint) == 16 for r in rows)
    assert len(set(expected)) < len(texts) - 20


def test_links_connect_every_close_pair(spark):
    pick = random.Random(4)
    values = {pick.getrandbits(64) for _ in range(20)} | {0, 1 << 63, (1 << 64) - 1}
    for value in list(values):
        for _ in range(12):
            value ^= sum(1 << b for b in pick.sample(range(64), pick.choice([1, 2, 2, 3])))
            values.add(value)
    values = sorted(values)
    frame = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fp long")
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in fingerprint_links(frame).collect():
        root[find(a % (1 << 64))] = find(b % (1 << 64))
    ours = [find(v) for v in values]
    expected = groups(values)
    assert len(set(zip(ours, expected))) == len(set(ours)) == len(set(expected))
    assert frame.select(F.max(F.size(anchors(F.col("fp"))))).first()[0] <= 33


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(3, "a b c d"), (1, "a b c d"), (2, "other words here now"), (2, "other words here now"), (None, "a b c d"), (None, "a b c d")])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 2]


def test_texts_that_share_an_id_are_kept_apart(make_docs):
    """A, B and B2 are made up; B and B2 are near each other, and neither is near A."""
    a, b = "one two three four five", " ".join(f"w{i}" for i in range(400))
    b2 = b + " more"
    docs = make_docs([(1, a), (5, a), (5, b), (7, b), (5, b2), (None, None), (9, None), (9, "")])
    kept = {(r.doc_id, r.text) for r in keep_one_of_each_group(docs).collect()}
    assert kept in ({(1, a), (5, b), (None, None), (9, None)}, {(1, a), (5, b2), (None, None), (9, None)},
                    {(1, a), (5, b), (None, None), (9, "")}, {(1, a), (5, b2), (None, None), (9, "")})


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([(1, "x")]).filter(F.lit(False))).count() == 0
