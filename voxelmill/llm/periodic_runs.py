"""Periodic runs: stretches of words that repeat themselves with some period.

A run is a stretch of consecutive words with smallest period q, at least three
periods long, that no neighbouring word extends.  Runs of small periods are
found by comparing the words with themselves, shifted.  For longer periods, a
synchronising set picks positions by the hash of the words that follow, at
every power of two: equal surroundings have equal picks, and every stretch has
some, unless it is itself highly periodic.  Two picked positions with equal
surroundings propose their distance as a period, which is then checked word by
word.

The words of many documents lie in one array, each document closed by a word of
its own, so that no run reaches over an end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.llm.words import WORD

# Smallest distance of equal surroundings is twice the scale, so periods below 2 * FIRST_SCALE are compared directly.
FIRST_SCALE = 8
# Words of documents looked at together.
GROUP_WORDS = 1 << 18

_WORDS = re.compile(WORD)
_NO_PICK = np.iinfo(np.uint64).max

Runs = np.ndarray  # one row per run: start, end, period


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x7F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _equal_stretches(words: np.ndarray, period: int, least: int) -> Runs:
    """Maximal stretches of at least ``least`` words that repeat with ``period``."""
    other = np.flatnonzero(words[period:] != words[:-period])
    starts = np.append(0, other + 1)
    ends = np.append(other, len(words) - period) + period
    long = ends - starts >= max(least, period + 1)
    return np.stack([starts[long], ends[long], np.full(long.sum(), period)], axis=1)


def _smallest_periods(runs: Runs) -> Runs:
    """One row per stretch, with its smallest period; a stretch of period q also repeats with 2q, 3q and so on."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _highly_periodic(runs: Runs, scale: int, n: int) -> np.ndarray:
    """Positions whose next ``scale`` words repeat with a period of at most a third of ``scale``."""
    inside = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, inside[:, 0], 1)
    np.add.at(change, inside[:, 1] - scale + 1, -1)
    return np.cumsum(change[:-1]) > 0


def synchronising_set(hashes: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Positions i where the smallest hash among i .. i + scale lies at either end.

    ``hashes[i]`` stands for the ``scale`` words from i on; those at highly
    periodic positions do not count.
    """
    values = np.where(periodic[: len(hashes)], _NO_PICK, hashes)
    smallest, span = values, 1
    while span < scale:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    first, last = values[:-scale], values[scale:]
    smallest = np.minimum(smallest[: len(first)], last)
    return np.flatnonzero((smallest != _NO_PICK) & ((smallest == first) | (smallest == last)))


def _extend(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """The maximal stretch with ``period`` around the equal words at ``start`` and ``start + period``."""
    end, low, step = start, start, 64
    while end + period < len(words):
        other = np.flatnonzero(words[end + period: end + period + step] != words[end: end + step][: len(words) - period - end])
        if len(other):
            end += int(other[0])
            break
        end, step = min(end + step, len(words) - period), step * 2
    step = 64
    while low > 0:
        at = max(low - step, 0)
        other = np.flatnonzero(words[at:low] != words[at + period: low + period])
        if len(other):
            low = at + int(other[-1]) + 1
            break
        low, step = at, step * 2
    return low, end + period


def _runs_at_scale(words: np.ndarray, hashes: np.ndarray, periodic: np.ndarray, scale: int) -> Runs:
    """All runs with a period of at least ``2 * scale`` and less than ``4 * scale``, and perhaps multiples of others."""
    picked = synchronising_set(hashes, periodic, scale)
    picked = picked[picked + scale < len(hashes)]
    around = _mix(hashes[picked], hashes[picked + scale])
    proposals, ahead = [], 1
    while ahead < len(picked):
        distance = picked[ahead:] - picked[:-ahead]
        if distance.min() >= 4 * scale:
            break
        near = np.flatnonzero((distance >= 2 * scale) & (distance < 4 * scale) & (around[ahead:] == around[:-ahead]))
        proposals.append(np.stack([distance[near], picked[near]], axis=1))
        ahead += 1
    runs = []
    if proposals:
        proposed = np.concatenate(proposals)
        last_period, last_end = 0, 0
        for period, start in proposed[np.lexsort(proposed.T[::-1])].tolist():
            # Proposals within a stretch already looked at with this period say nothing new.
            if period == last_period and start + period < last_end:
                continue
            low, end = _extend(words, start, period)
            last_period, last_end = period, end
            if end - low >= 3 * period:
                runs.append((low, end, period))
    return np.array(runs, dtype=np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, lengths: np.ndarray, least: int = 24) -> Runs:
    """All runs of at least ``least`` words and three periods, by start and period.

    ``words`` holds the numbers of the words of several documents one after
    another, ``lengths`` how many each document has; the last word of each is
    one that stands nowhere else.
    """
    small = [_equal_stretches(words, q, max(3 * q, min(FIRST_SCALE, least))) for q in range(1, min(2 * FIRST_SCALE, len(words)))]
    runs = _smallest_periods(np.concatenate(small)) if small else np.empty((0, 3), dtype=np.int64)
    found = [runs[runs[:, 1] - runs[:, 0] >= least]]
    hashes, scale = _mix(words.astype(np.uint64), np.uint64(1)), 1
    place = np.arange(len(words))
    while True:
        # Only documents with room for three periods go on to a longer scale.
        if scale >= FIRST_SCALE:
            room = lengths > 6 * scale
            if not room.any():
                break
            if not room.all():
                kept = np.repeat(room, lengths)
                moved = np.cumsum(kept) - 1
                runs = runs[kept[runs[:, 0]]]
                runs[:, 1] += moved[runs[:, 0]] - runs[:, 0]
                runs[:, 0] = moved[runs[:, 0]]
                words, place, lengths, hashes = words[kept], place[kept], lengths[room], hashes[kept[: len(hashes)]]
            longer = _runs_at_scale(words, hashes, _highly_periodic(runs, scale, len(words)), scale)
            if len(longer):
                runs = _smallest_periods(np.concatenate([runs, longer]))
                start = place[longer[:, 0]]
                found.append(np.stack([start, start + longer[:, 1] - longer[:, 0], longer[:, 2]], axis=1))
        if len(hashes) <= scale:
            break
        hashes = _mix(hashes[:-scale], hashes[scale:])
        scale *= 2
    runs = _smallest_periods(np.concatenate(found))
    return runs[(runs[:, 1] - runs[:, 0] >= least)]


def _numbered(documents: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all documents as numbers, each document closed by a number of its own."""
    numbers: dict[str, int] = {}
    flat: list[int] = []
    for i, words in enumerate(documents):
        flat += [numbers.setdefault(word, len(numbers)) for word in words]
        flat.append(-1 - i)
    return np.array(flat, dtype=np.int64), np.array([len(words) + 1 for words in documents], dtype=np.int64)


def _collapsed(words: list[str], runs: Runs) -> str:
    """The words outside runs and the first period of every run."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return " ".join([word for word, gone in zip(words, np.cumsum(change[:-1]).tolist()) if not gone])


def collapse_runs(docs: DataFrame, least: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every document and take out their repetitions.

    One row per input row: the id column, ``runs`` (an array of start, length and
    period in words, by start and period) and ``collapsed``, the words that are
    left, joined by one space: a word goes if it lies in a run after the run's
    first period.  Runs have at least ``least`` words (three or more) and three
    periods.  Null and blank texts have no runs and an empty ``collapsed``;
    repeated rows and null ids are handled like any others; an empty input gives
    no rows.
    """
    if least < 3:
        raise ValueError("a run has three words at least")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, first, size = [], 0, 0
            for i, text in enumerate(batch.column(1).to_pylist(), 1):
                group.append(_WORDS.findall(text or ""))
                size += len(group[-1])
                if size >= GROUP_WORDS or i == batch.num_rows:
                    yield searched(group, batch.column(0)[first:i])
                    group, first, size = [], i, 0

    def searched(documents: list[list[str]], ids: pa.Array) -> pa.RecordBatch:
        numbers, lengths = _numbered(documents)
        runs = find_runs(numbers, lengths, least)
        begins = np.cumsum(lengths) - lengths
        owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
        ends = np.searchsorted(owner, np.arange(len(documents) + 1))
        runs[:, :2] -= begins[owner][:, None]
        texts = [_collapsed(words, runs[a:b]) if b > a else " ".join(words) for words, a, b in zip(documents, ends, ends[1:])]
        structs = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
        return pa.record_batch(
            [ids, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), structs), pa.array(texts, pa.string())],
            [id_col, "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        collapse, f"`{id_col}` {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
