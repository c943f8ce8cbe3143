"""Language identification by words first, then by ever shorter character n-grams.

The model holds per-language log frequencies of known words and of character
n-grams.  A known word votes with its own frequencies.  An unseen word votes
with those of its longest known n-grams.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_NGRAM = 5
# Votes of unseen words remembered at a time, as numbers held.
MEMORY = 4_000_000


def letter_words(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case."""
    words = LETTERS.findall((text or "").lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def ngrams(word: str, length: int) -> list[str]:
    """The character n-grams of a word whose ends are marked."""
    marked = f" {word} "
    return [marked[i: i + length] for i in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """Known words and n-grams, each with one row of log frequencies by language, scaled to shares."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    votes: np.ndarray

    def classifier(self) -> Callable[[str | None], tuple[str, float]]:
        """A function from a text to (language, score) that remembers the words it met."""
        n = len(self.languages)
        uniform = np.full(n, -np.log(max(n, 1)))
        room = MEMORY // max(n, 1)
        table = np.concatenate([self.votes, np.zeros((room, n))]) if n else None
        grams, votes, known = self.grams, self.votes, len(self.votes)

        class Rows(dict):
            def __missing__(rows, word: str) -> int:
                vote = uniform
                for length in range(LONGEST_NGRAM, 0, -1):
                    found = [grams[g] for g in ngrams(word, length) if g in grams]
                    if found:
                        vote = votes[found].mean(axis=0)
                        break
                row = known + len(rows) - len(self.words)
                table[row] = vote
                rows[word] = row
                return row

        rows = Rows(self.words)

        def classify(text: str | None) -> tuple[str, float]:
            nonlocal rows
            words = letter_words(text)
            if not words or not n:
                return UNDETERMINED, 0.0
            total, share = np.zeros(n), np.zeros(n)
            for at in range(0, len(words), room // 2):
                part = words[at: at + room // 2]
                if len(rows) - len(self.words) + len(part) > room:
                    rows = Rows(self.words)
                said = table[np.fromiter(map(rows.__getitem__, part), dtype=np.int64, count=len(part))]
                total += said.sum(axis=0)
                share += np.exp(said).sum(axis=0)
            best = int(np.argmax(total))
            return self.languages[best], float(min(1.0, share[best] / share.sum()))

        return classify


def fit_language_model(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
    docs_per_language: int = 1000, min_count: int = 3,
) -> LanguageModel:
    """Learn a model from labelled documents; rows without a language are left out.

    About ``docs_per_language`` documents of each language, chosen by a hash of
    the id, are read (all, if there are fewer), which bounds the model's size.
    Words and n-grams seen fewer than ``min_count`` times are not kept.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
    ).filter("lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    chance = F.element_at(F.create_map(*[
        F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))]), F.col("lang"))
    sample = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < chance * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, Counter] = {}
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                by_lang.setdefault(lang, Counter()).update(letter_words(text))
            for lang, words in by_lang.items():
                found = Counter({(0, word): n for word, n in words.items()})
                for word, n in words.items():
                    for length in range(1, LONGEST_NGRAM + 1):
                        for gram in ngrams(word, length):
                            found[length, gram] += n
                lengths, grams = zip(*found) if found else ((), ())
                yield pa.record_batch(
                    [pa.array([lang] * len(found), pa.string()), pa.array(lengths, pa.int32()),
                     pa.array(grams, pa.string()), pa.array(list(found.values()), pa.int64())],
                    ["lang", "length", "gram", "n"])

    counted = (
        sample.select("lang", "text").mapInArrow(count, "lang string, length int, gram string, n long")
        .groupBy("length", "gram", "lang").agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count).toPandas()
    )
    items = counted.groupby(["length", "gram"], sort=True).ngroup().to_numpy()
    counts = np.zeros((items.max(initial=-1) + 1, len(languages)))
    counts[items, counted["lang"].map({lang: i for i, lang in enumerate(languages)})] = counted["n"]
    firsts = counted.assign(item=items).drop_duplicates("item").sort_values("item")
    lengths = firsts["length"].to_numpy()
    votes = np.zeros_like(counts)
    for length in np.unique(lengths):
        own = counts[lengths == length] + 0.5
        votes[lengths == length] = np.log(own / own.sum(axis=0))
    votes -= np.logaddexp.reduce(votes, axis=1, keepdims=True)
    rows = list(zip(firsts["length"], firsts["gram"]))
    return LanguageModel(
        languages,
        {gram: i for i, (length, gram) in enumerate(rows) if length == 0},
        {gram: i for i, (length, gram) in enumerate(rows) if length > 0},
        votes,
    )


def language_column(model: LanguageModel) -> Callable:
    """A column function: struct (``lang_pred``, ``score``) of a text.

    The score is the mean share of the text's words that speaks for the
    language.  A text that is null or has no letter is ``und`` with score 0;
    equal totals go to the language that sorts first.
    """
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.pandas_udf(schema)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classify = model.classifier()
        for texts in batches:
            yield pd.DataFrame([classify(text) for text in texts], columns=schema.names)

    return identify
