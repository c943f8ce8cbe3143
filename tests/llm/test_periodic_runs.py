import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxelmill.llm.periodic_runs import _numbered, collapse_runs, find_runs


def runs_by_definition(words, least):
    """Every period, word by word; the smallest period of each stretch."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_words(pick):
    """Words with repeated stretches of many periods, some within each other, made up for the test."""
    words = []
    for _ in range(pick.randint(0, 6)):
        kind = pick.random()
        block = pick.choices("abcd" if pick.random() < 0.5 else [str(i) for i in range(500)], k=pick.randint(1, 90))
        if kind < 0.4:
            block = pick.choices("ab", k=pick.randint(1, 4)) * pick.randint(2, 25) + block
        words += (block * pick.randint(3, 5))[: pick.randint(1, 400)] if kind < 0.8 else block
    return words


@pytest.mark.parametrize("least", [3, 24])
def test_runs_against_the_definition(least):
    pick = random.Random(least)
    for _ in range(60):
        documents = [made_up_words(pick) for _ in range(pick.randint(1, 8))]
        numbers, lengths = _numbered(documents)
        begins = np.cumsum(lengths) - lengths
        expected = [(start + begin, start + begin + length, period)
                    for words, begin in zip(documents, begins) for start, length, period in runs_by_definition(words, least)]
        assert sorted(map(tuple, find_runs(numbers, lengths, least).tolist())) == sorted(expected)


def test_long_periods_are_found():
    pick = random.Random(3)
    block = [str(pick.randrange(50)) for _ in range(7001)]
    for words in (block * 3, ["x"] * 900 + block * 3 + block[:9], block * 3 + ["y"] + block * 4):
        assert find_runs(*_numbered([words])).tolist() == [
            [s, s + length, q] for s, length, q in runs_by_definition_of_long(words, len(block))]


def runs_by_definition_of_long(words, period):
    """As above, for the given period and one repeated word alone."""
    found = []
    for q in (1, period):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.append((start, i + q - start, q))
                start = i + 1
    return sorted(found)


def test_documents_lose_their_repetitions(make_docs, odd_texts):
    pick = random.Random(8)
    texts = odd_texts + [" ".join(made_up_words(pick)) for _ in range(60)] + ["to be or not " * 9] * 3
    rows = {r.doc_id: r for r in collapse_runs(make_docs(list(enumerate(texts))).repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_definition(words, 24) if len(words) < 3000 else [(0, len(words), 1)]
        assert [(r.start, r.length, r.period) for r in rows[i].runs] == runs
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_empty_table(make_docs):
    assert collapse_runs(make_docs([(1, "x")]).filter(F.lit(False))).count() == 0
