import random
import re
from collections import Counter, defaultdict

import pytest

from voxelmill.llm.collocations import _search_spellings, _spellings, frequent_phrases, mine_collocations


def collocations_by_definition(docs, threshold, top, percent):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i: i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= threshold}
        fragments = {p[i:j] for p, n in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                     if j - i < len(p) and 100 * n >= percent * f[p[i:j]]}
        best = []
        for phrase, a in candidates.items():
            if phrase not in fragments:
                score, k = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        rows += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(rows)


def made_up_docs(n):
    """Random texts with passages that many share, made up for the test."""
    pick = random.Random(2)
    words = ["The", "the", "cat", "sat", "on", "mat", "été", "日本", "\x1c", "a", "b", "c", "x."] + [f"w{i}" for i in range(30)]
    passages = [" ".join(pick.choices(words, k=pick.randint(2, 9))) for _ in range(15)]
    return [(pick.choice([" ", "  ", "\t", "\n", ", "]).join(pick.choices(passages + words, k=pick.randint(1, 30))),
             pick.choice(["en", "fr", "", None, "und"])) for _ in range(n)]


@pytest.mark.parametrize("shards, top", [(2, 2000), (3, 7)])
def test_collocations_against_the_definition(make_docs, odd_texts, shards, top):
    docs = made_up_docs(400) + [(text, "en") for text in odd_texts]
    table = make_docs([(i, text, lang, "s") for i, (text, lang) in enumerate(docs)]).repartition(4)
    rows = mine_collocations(table, threshold=12, top=top, shards=shards).collect()
    assert sorted(map(tuple, rows)) == collocations_by_definition(docs, 12, top, 80)
    assert len(rows) > 20


def test_empty_table(make_docs):
    assert mine_collocations(make_docs([(1, "x")]).limit(0)).count() == 0


def test_a_word_of_many_tasks_is_joined_once(make_docs):
    texts = make_docs([(i, "sun moon", "en", "s") for i in range(40)]).repartition(8).select("text", "lang")
    word = _spellings(texts, texts.sparkSession.createDataFrame([(0,)], "word long"))._jdf.queryExecution().optimizedPlan().toString()
    assert word.index("Join") < word.index("Aggregate")


def test_common_words_are_spelled_by_few_tasks(make_docs):
    pick = random.Random(3)
    rows = [(i, " ".join(f"w{pick.randrange(500)}" for _ in range(20)), "en", "s") for i in range(2000)] + [(2000, "once", "en", "s")]
    texts = make_docs(rows).repartition(20).selectExpr("text", "lang", "0 AS shard").localCheckpoint()
    words = frequent_phrases(texts, 1, 1).filter("size(phrase) = 1").selectExpr("phrase[0] AS word")
    found = _search_spellings(texts, words).collect()
    assert {r.spelling for r in found} == {f"w{i}" for i in range(500)} | {"once"}
    # Each of the 20 tasks meets nearly all of the 501 words.
    assert len(found) < 2500
