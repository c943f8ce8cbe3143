"""Removing runs of lines that an earlier document already has, by winnowing.

From every line, a window reads on until it has ``min_words`` words, and selects
the line with the smallest hash as a fingerprint.  A run of ``min_words`` words
or more holds a whole window, so its copies share a fingerprint.  Fingerprints
are joined by their hash; around those found in several places, the match is
extended both ways to the shortest stretches of ``min_words`` words.  Every long
run is covered by the stretches inside it, and each is compared with its
earliest place, so later copies go whichever documents had them before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelmill.session import work_dir

# An odd number, so that its powers can be divided by modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15


def shortest_stretches(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last lines of the stretches that reach ``min_words`` words and would not without an end line."""
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    last = np.searchsorted(total, total[:-1] + min_words) - 1
    first = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    forwards, backwards = last < len(words), first >= 0
    pairs = np.concatenate([
        np.stack([lines[forwards], last[forwards]], axis=1), np.stack([first[backwards], lines[backwards]], axis=1)])
    return tuple(np.unique(pairs, axis=0).T)


def window_minima(ranks: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The place of the smallest rank from ``first`` to ``last`` of each window, the first place of equal ones.

    ``smallest`` holds the answer for all blocks of 1, 2, 4, ... places in turn;
    two overlapping blocks make up any window.
    """
    def smaller(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(ranks[right] < ranks[left], right, left)

    doublings = np.log2(last - first + 1).astype(int)
    found, smallest = np.empty(len(first), int), np.arange(len(ranks))
    for step in range(doublings.max(initial=-1) + 1):
        at, block = np.flatnonzero(doublings == step), 1 << step
        found[at] = smaller(smallest[first[at]], smallest[last[at] + 1 - block])
        smallest = smaller(smallest[:-block], smallest[block:])
    return found


def stretch_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of stretches of lines: polynomials of the lines' hashes modulo 2 ** 64, from running sums."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(len(hashes), base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE), dtype=np.uint64)])
    return (total[last + 1] - total[first]) * powers(pow(BASE, -1, 1 << 64))[first]


def _selected(hashes: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest stretches of a text, and for each the line that the window from its first line selects.

    A backward stretch holds the whole window from its first line, and so its
    fingerprint.  Lines without words are common and never selected.
    """
    first, last = shortest_stretches(words, min_words)
    ranks = np.where(words > 0, hashes, np.uint64(2**64 - 1))
    # The shortest stretch from a line comes first among those that start there.
    starts, window = np.unique(first, return_index=True)
    minima = window_minima(ranks, starts, last[window])
    return first, last, minima[np.searchsorted(starts, first)]


def hash_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Documents (id, mark, text) of ``min_words`` words or more as ``id, mark, hashes, words``.

    ``hashes`` holds 128 bits and ``words`` a 32-bit count for every line.
    """
    schema = T.StructType([docs.schema["id"], docs.schema["mark"], *T._parse_datatype_string("hashes binary, words binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            kept, hashes, words = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                lines = text.split("\n")
                sizes = np.array([len(line.split()) for line in lines], dtype=np.int32)
                if sizes.sum() >= min_words:
                    kept.append(row)
                    hashes.append(b"".join(xxh3_128_digest(line.encode("utf-8", "surrogatepass")) for line in lines))
                    words.append(sizes.tobytes())
            owner = pa.array(kept, pa.int64())
            yield pa.record_batch(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(hashes, pa.binary()), pa.array(words, pa.binary())],
                schema.names)

    return docs.select("id", "mark", "text").mapInArrow(run, schema)


def _per_document(lines: DataFrame, result: str, found) -> DataFrame:
    """``id, mark`` and the columns of ``result``, of which ``found(hashes, words, *others)`` gives arrays per document."""
    added = T._parse_datatype_string(result)
    schema = T.StructType([lines.schema["id"], lines.schema["mark"], *added])
    types = {"bigint": np.int64, "int": np.int32}
    dtypes = [types[field.dataType.simpleString()] for field in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [np.zeros(0, np.int64)], [[np.zeros(0, dtype)] for dtype in dtypes]
            for row, (hashes, words, *others) in enumerate(zip(*(column.to_pylist() for column in batch.columns[2:]))):
                arrays = found(np.frombuffer(hashes, np.uint64).reshape(-1, 2).T, np.frombuffer(words, np.int32), *others)
                rows.append(np.full(len(arrays[0]), row))
                for part, values, dtype in zip(parts, arrays, dtypes):
                    part.append(values.view(dtype) if values.dtype == np.uint64 else values.astype(dtype))
            owner = pa.array(np.concatenate(rows))
            yield pa.record_batch(
                [batch.column(0).take(owner), batch.column(1).take(owner), *(pa.array(np.concatenate(part)) for part in parts)],
                schema.names)

    return lines.mapInArrow(run, schema)


def select_fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """The lines that windows of ``min_words`` words select: ``id, mark, fingerprint, line``."""
    def found(hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.unique(_selected(hashes[0], words, min_words)[2])
        return hashes[0][places], places

    return _per_document(lines.select("id", "mark", "hashes", "words"), "fingerprint long, line int", found)


def extend_matches(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest stretches around the fingerprints at the lines ``matched``: ``id, mark, hash, check, line, last``."""
    def found(hashes: np.ndarray, words: np.ndarray, matched: list[int]) -> tuple[np.ndarray, ...]:
        first, last, fingerprint = _selected(hashes[0], words, min_words)
        around = np.isin(fingerprint, matched)
        first, last = first[around], last[around]
        return stretch_hashes(hashes[0], first, last), stretch_hashes(hashes[1], first, last), first, last

    return _per_document(
        lines.select("id", "mark", "hashes", "words", "matched"), "hash long, check long, line int, last int", found)


@F.pandas_udf(T.StringType())
def _without_lines(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
    def shortened(text: str | None, first, last) -> str | None:
        if text is None or first is None:
            return text
        lines = text.split("\n")
        size = len(lines) + 1
        covered = np.cumsum(np.bincount(first, minlength=size) - np.bincount(np.add(last, 1), minlength=size))
        return "\n".join(line for line, times in zip(lines, covered) if not times)

    return pd.Series(map(shortened, texts, firsts, lasts), dtype=object)


def remove_repeated_runs(
    docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The documents, each without the runs of lines of ``min_words`` words or more that came earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one.  All columns are kept.  Null texts stay null; rows without an id are
    kept as they are and compared with nothing; rows repeated as a whole count
    as one document, so both stay.
    """
    packed = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
    ).withColumn("mark", F.xxhash64("text"))
    table = work_dir(docs.sparkSession, "lines")
    hash_lines(packed.select("id", "mark", "text").filter("id is not null and text is not null"), min_words).write.parquet(table)
    lines = docs.sparkSession.read.parquet(table)
    fingerprints = select_fingerprints(lines, min_words)
    shared = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    matched = fingerprints.join(shared, "fingerprint").groupBy("id", "mark").agg(F.collect_set("line").alias("matched"))
    stretches = extend_matches(lines.join(matched, ["id", "mark"]), min_words)
    place, content = F.struct("id", "mark", "line"), ["hash", "check"]
    earliest = stretches.groupBy(*content).agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    repeated = (
        stretches.join(earliest, content).filter(place > F.col("first"))
        .groupBy("id", "mark").agg(F.collect_list(F.struct("line", "last")).alias("repeated"))
    )
    joined = packed.join(repeated, ["id", "mark"], "left")
    shortened = joined.withColumn("short", _without_lines(
        F.when(F.col("repeated").isNotNull(), F.col("text")), F.col("repeated.line"), F.col("repeated.last")))
    text = F.coalesce("short", "text").alias(text_col)
    return shortened.select(*[text if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])
