"""Removing passages of words that a document with a smaller id already has.

A passage is a window of consecutive words.  Windows are sorted into shards by
the smallest hash among their short word sequences, so equal windows always
meet in one shard, whichever documents they are in.  Only sequences that more
than one document has are looked at.  Each shard builds a compressed full-text
index of the distinct stretches of words dealt to it and searches every window
there; the match's interval gives the smallest id that has the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelmill.llm.fm_index import FMIndex
from voxelmill.session import checkpoint_root

# Words per short sequence whose smallest hash sorts a window into a shard.
GRAM = 5
# A sequence found in more documents than this has its windows dealt one by one.
CROWD = 2_000
# Words of text per shard, about.
SHARD_WORDS = 400_000
# Bitmaps that stand for the shared sequences, of 32768 bits each: 16 MiB in all, however big the corpus.
BITMAPS = 4096
# Bytes of text hashed at a time.
GROUP_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LETTER = np.frombuffer(hashlib.shake_256(b"letters").digest(256 * 8), dtype="<u8")


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_BASE, 1 << 19), _powers(pow(_BASE, -1, 1 << 64), 1 << 19)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, from running sums over its bytes."""
    letters = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(letters) < len(_UP) else (
        _powers(_BASE, len(letters)), _powers(pow(_BASE, -1, 1 << 64), len(letters)))
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(_LETTER[letters] * up[: len(letters)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_keys(words: np.ndarray, window: int) -> np.ndarray:
    """For every window of words, the smallest hash of the short sequences in it."""
    gram = min(GRAM, window)
    n = len(words) - gram + 1
    if len(words) < window:
        return np.empty(0, dtype=np.uint64)
    grams = words[:n].copy()
    for i in range(1, gram):
        grams = grams * np.uint64(_BASE) + words[i: i + n]
    keys, width, span = _mix(grams), window - gram + 1, 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def _bytes(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def _windows(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of several texts at a time, their windows' keys, and the text and place of each word."""
    group, first, size = [], 0, 0

    def joined():
        words = word_hashes(b" ".join(group))
        counts = [_count_words(text) for text in group]
        text = np.repeat(np.arange(first, first + len(group)), counts)
        place = np.arange(len(words)) - np.repeat(np.cumsum([0, *counts[:-1]]), counts)
        return words, window_keys(words, window), text, place

    for row, text in enumerate(_bytes(texts)):
        group.append(text)
        size += len(text)
        if size > GROUP_BYTES:
            yield joined()
            group, first, size = [], row + 1, 0
    if group:
        yield joined()


def _count_words(text: bytes) -> int:
    space = _SPACE[np.frombuffer(text, dtype=np.uint8)]
    return int(np.count_nonzero(space[:-1] > space[1:])) + int(len(space) > 0 and not space[0])


def _runs(keys: np.ndarray, text: np.ndarray, window: int, alone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of windows with one key in one text; windows marked ``alone`` are runs of one."""
    whole = text[: len(keys)] == text[window - 1:]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (whole[1:] != whole[:-1]) | (text[1: len(keys)] != text[: len(keys) - 1])
    starts = np.flatnonzero(new if alone is None else new | alone)
    ends = np.append(starts[1:], len(keys))
    return starts[whole[starts]], ends[whole[starts]]


def _keys_of_documents(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words, keys, text, _ in _windows(batch.column(1), window):
                if len(keys):
                    starts, _ = _runs(keys, text, window)
                    yield pa.record_batch([pa.array(keys[starts].view(np.int64)), pa.array(ids[text[starts]])], ["key", "id"])

    return docs.select("id", "text").mapInArrow(find, "key long, id long")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside leave no shuffle files behind: their results are checkpointed."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _likely_in(keys: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose key is in ``shared``, and few others, found without a shuffle of ``keys``."""
    place = F.pmod("key", F.lit(BITMAPS << 15))
    number, bit = F.shiftright(place, 15).alias("number"), F.col("place") % 8
    bitmaps = shared.groupBy(number).agg(F.bitmap_construct_agg(place % (1 << 15)).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(F.col("place") % (1 << 15), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        keys.select("*", number, place.alias("place")).join(F.broadcast(bitmaps), "number")
        .filter(F.floor(byte / F.pow(F.lit(2), bit)) % 2 == 1).select(*keys.columns)
    )


def _stretches(candidates: DataFrame, window: int, distinct: bool) -> DataFrame:
    """Stretches of words whose windows have one wanted key: ``key``, ``stretch`` (its hash), ``id``, ``mark``, ``start``, ``words``.

    With ``distinct``, a task leaves out a stretch that it had with a smaller id.
    """
    names = ["key", "stretch", "id", "mark", "start", "words"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest: dict[int, int] = {}

        def is_new(stretch: int, owner: int) -> bool:
            new = owner < smallest.get(stretch, owner + 1)
            if new:
                smallest[stretch] = owner
            return new

        for batch in batches:
            ids, marks = batch.column("id").to_numpy(), batch.column("mark").to_numpy()
            for words, keys, text, place in _windows(batch.column("text"), window):
                if not len(keys):
                    continue
                # A key is wanted, or crowded, in all documents alike.
                rows = slice(int(text[0]), int(text[-1]) + 1)
                wanted, crowded = (
                    batch.column(name)[rows].flatten().to_numpy().view(np.uint64) for name in ("wanted", "crowded"))
                alone = np.isin(keys, crowded)
                starts, ends = _runs(keys, text, window, alone)
                kept = alone[starts] | np.isin(keys[starts], wanted)
                starts, ends = starts[kept], ends[kept]
                if not len(starts):
                    continue
                lengths = ends - starts + window - 1
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                inside = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
                taken = words[inside + np.repeat(starts, lengths)]
                up = _UP if lengths.max() < len(_UP) else _powers(_BASE, int(lengths.max()))
                stretch = _mix(np.add.reduceat(taken * up[inside], offsets[:-1]) + lengths.astype(np.uint64))
                shard_key = np.where(alone[starts], stretch, keys[starts])
                found = pa.record_batch([
                    pa.array(shard_key.view(np.int64)), pa.array(stretch.view(np.int64)),
                    pa.array(ids[text[starts]]), pa.array(marks[text[starts]]), pa.array(place[starts].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(taken.astype(np.uint32).view(np.int32)))], names)
                if distinct:
                    found = found.filter(pa.array(map(is_new, stretch.tolist(), ids[text[starts]].tolist()), pa.bool_()))
                yield found

    return candidates.select("id", F.xxhash64("text").alias("mark"), "text", "wanted", "crowded").mapInArrow(
        cut, "key long, stretch long, id long, mark long, start int, words array<int>")


def smallest_owners(stretches: list[np.ndarray], ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For every window of every stretch, the smallest id among all stretches that hold the same window."""
    lengths = np.array([len(s) for s in stretches])
    ends = np.cumsum(lengths + 1)
    text = np.zeros(ends[-1], dtype=np.int64)
    inside = np.ones(len(text), dtype=bool)
    inside[ends - 1] = False
    # Symbol 0 ends every stretch, so no match reaches over an end.
    names, symbols = np.unique(np.concatenate(stretches), return_inverse=True)
    text[inside] = symbols + 1
    index = FMIndex(text, len(names) + 1, depth=window)
    within = np.arange(len(text)) - np.repeat(ends - lengths - 1, lengths + 1)
    last = np.flatnonzero(inside & (within >= window - 1))
    length, low, high = index.matching_statistics(text, window, ends=last, least=2)
    owner = np.repeat(ids, lengths + 1)
    smallest, again = owner[last], np.flatnonzero(length == window)
    # Equal windows have one interval, and different ones don't overlap.
    lows, first, which = np.unique(low[again], return_index=True, return_inverse=True)
    if len(again):
        bounds = np.stack([lows, high[again][first]], axis=1).ravel()
        smallest[again] = np.minimum.reduceat(np.append(owner[index.suffixes], owner[:1]), bounds)[::2][which]
    return np.split(smallest, np.cumsum(lengths - window + 1)[:-1])


def _owners_by_shard(distinct: DataFrame, window: int) -> DataFrame:
    def search(table: pa.Table) -> pa.Table:
        words = table["words"].combine_chunks()
        flat = words.flatten().to_numpy()
        stretches = np.split(flat, np.cumsum(words.value_lengths().to_numpy())[:-1])
        owners = smallest_owners(stretches, table["id"].to_numpy(), window)
        ends = np.cumsum([0] + [len(o) for o in owners]).astype(np.int32)
        return pa.table([
            table["key"], table["stretch"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(owners)))],
            names=["key", "stretch", "owners"])

    return distinct.groupBy("shard").applyInArrow(search, "key long, stretch long, owners array<long>")


def _remove(docs: DataFrame, window: int) -> DataFrame:
    """(id, text, windows) to (id, n_words, n_removed, kept_text)."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept_texts = [], [], []
            for text, windows in zip(_bytes(batch.column(1)), batch.column(2)):
                words = text.split()
                gone = 0
                total.append(len(words))
                if windows.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = windows.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    kept = np.cumsum(change[:-1]) == 0
                    gone = len(words) - int(kept.sum())
                    words = [word for word, keep in zip(words, kept.tolist()) if keep]
                removed.append(gone)
                kept_texts.append(b" ".join(words))
            yield pa.record_batch(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept_texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    return docs.select("id", "text", "windows").mapInArrow(remove, "id long, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a window of ``window`` words that a document with a smaller id also has.

    One row per input row: the id column, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by one space.  Ids are whole numbers;
    a null id counts as larger than all others.  Null texts have no words.
    Rows that share an id take nothing from each other.  An empty input gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"), F.col(text_col).cast("string").alias("text"))
    with freed_shuffles(docs.sparkSession):
        keys = _keys_of_documents(texts, window)
        shared = (
            keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
            .filter("low < high").select("key", (F.col("n") > CROWD).alias("crowd")).checkpoint()
        )
        wanted = _likely_in(keys, shared).join(shared, "key").groupBy("id").agg(
            F.collect_set(F.when(~F.col("crowd"), F.col("key"))).alias("wanted"),
            F.collect_set(F.when(F.col("crowd"), F.col("key"))).alias("crowded"),
        ).checkpoint()
    n_keys = wanted.agg(F.sum(F.size("wanted") + window * F.size("crowded"))).first()[0] or 0
    shards = 1 + n_keys * 2 * window // SHARD_WORDS

    candidates = texts.join(wanted, "id")
    stretches = _stretches(candidates, window, distinct=False)
    # Dealt by shard once: what follows needs no other shuffle.
    distinct = (
        _stretches(candidates, window, distinct=True).select("key", "stretch", "id", "words")
        .withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).repartition("shard")
        .groupBy("shard", "key", "stretch").agg(F.min("id").alias("id"), F.first("words").alias("words"))
    )
    earlier = F.filter(
        F.transform("owners", lambda owner, i: F.when(owner < F.col("id"), F.col("start") + i)), lambda start: start.isNotNull())
    windows = (
        stretches.select("key", "stretch", "id", "mark", "start").join(_owners_by_shard(distinct, window), ["key", "stretch"])
        .select("id", F.struct("mark", earlier.alias("starts")).alias("windows")).filter(F.size("windows.starts") > 0)
        .groupBy("id").agg(F.collect_list("windows").alias("windows"))
    )
    # Rows that share an id may hold different texts.
    own = F.filter("windows", lambda found: found["mark"] == F.xxhash64("text"))
    joined = texts.join(windows, "id", "left").withColumn("windows", F.flatten(own["starts"]))
    return _remove(joined, window).select(
        F.when(F.col("id") != last, F.col("id")).cast(docs.schema[id_col].dataType).alias(id_col), "n_words", "n_removed", "kept_text")
