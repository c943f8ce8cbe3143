import random

import numpy as np
from pyspark.sql import functions as F

from voxelmill.llm import repeated_passages
from voxelmill.llm.fm_index import FMIndex
from voxelmill.llm.repeated_passages import remove_repeated_passages, word_hashes


def kept_words(texts, window=13):
    """(words, kept words) of each text by comparing all windows; texts are in order of their ids."""
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        windows = [tuple(words[i: i + window]) for i in range(len(words) - window + 1)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(window)}
        seen.update(windows)
        out.append((len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def texts():
    """Random texts with shared passages, copies and one passage in most of them."""
    pick = random.Random(9)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 5))) for _ in range(60)]
    text = lambda n: pick.choices(vocabulary, k=n)
    shared, common = [text(n) for n in (13, 14, 20, 70)], text(25)
    out = []
    for _ in range(250):
        words = text(pick.randint(0, 60))
        if pick.random() < 0.5:
            words += pick.choice(shared)[pick.randint(0, 2):] + text(9)
        if pick.random() < 0.7:
            words = words + common + text(20)
        out.append(pick.choice([" ", "\n", " \t"]).join(words))
    return out + out[:20] + ["a " * 300, "b " + "a " * 40]


def check(docs, expected):
    rows = {r.doc_id: (r.n_words, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert rows == dict(enumerate(expected))


def test_equals_comparing_all_windows(make_docs, odd_texts):
    rows = odd_texts + texts()
    check(make_docs(list(enumerate(rows))).repartition(4), kept_words(rows))


def test_crowded_sequences_and_many_shards_change_nothing(make_docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 20)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 3_000)
    rows = texts()
    check(make_docs(list(enumerate(rows))), kept_words(rows))


def test_null_and_repeated_ids(make_docs):
    passage = " ".join(map(str, range(20)))
    rows = remove_repeated_passages(make_docs([(1, passage), (1, passage), (None, passage + " own"), (None, None)])).collect()
    assert sorted((r.doc_id or 9, r.n_words, r.n_removed, r.kept_text) for r in rows) == [
        (1, 20, 0, passage), (1, 20, 0, passage), (9, 0, 0, ""), (9, 21, 20, "own")]
    assert remove_repeated_passages(make_docs([(1, "x")]).filter(F.lit(False))).count() == 0


def test_word_hashes_depend_on_the_word_alone():
    a, b = word_hashes("one two\tthree é one".encode()), word_hashes("é\n\n one".encode())
    assert a[0] == a[4] == b[1] and a[3] == b[0] and len(set(a.tolist())) == 4
    assert len(word_hashes(b"")) == len(word_hashes(b" \n")) == 0


def test_index_finds_longest_matches():
    pick = np.random.default_rng(3)
    text, query = np.append(pick.integers(1, 5, 400), 0), pick.integers(1, 5, 200)
    index = FMIndex(text, 5, depth=8)
    length, low, high = index.matching_statistics(query, 8)
    whole = bytes(text.tolist())
    for end in range(len(query)):
        best = max(n for n in range(min(8, end + 1) + 1) if bytes(query[end + 1 - n: end + 1].tolist()) in whole)
        assert length[end] == best
        if best:
            places = {i for i in range(len(whole)) if whole[i: i + best] == bytes(query[end + 1 - best: end + 1].tolist())}
            assert set(index.suffixes[low[end]: high[end]].tolist()) == places
