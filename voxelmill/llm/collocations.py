"""Frequent phrases of words that occur together more than their parts suggest.

Phrases are counted by dynamic itemset counting.  The corpus is dealt to a few
shards that are scanned in turn, again and again.  Single words are counted from
the first shard on.  As soon as both shorter phrases within a longer one have
reached the threshold, the longer one is counted as well, from the next shard on
and for one full cycle, so that every count is exact.

A phrase is known by the hashes of its words, which take in the language.
Which phrases have reached the threshold, and when, stands in an array of fixed
size that every task gets.  Phrases that share a place in it are counted from
the earlier of their times on, which costs work but changes no count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxelmill.llm.repeated_passages import freed_shuffles, word_hashes
from voxelmill.session import work_dir

LONGEST = 4
# Places for phrases that reached the threshold: 2 ** PLACE_BITS bytes, however big the corpus.
PLACE_BITS = 25
# Bytes of text whose words are hashed at a time, and words whose phrases are counted before Spark adds the counts up.
GROUP_BYTES = 1 << 18
GROUP_WORDS = 1 << 19
# A task ranks phrases of one language on its own before the best are ranked together.
RANKING_PARTS = 32
# Shares of the texts that are searched for the spelling of words before all texts are.
FIRST_LOOKS = (1 / 64, 1 / 8)

BREAKS = b".,;:!?\n\x0b\x0c\r"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
UNKNOWN_LANGUAGE = "und"

_NEVER = 255
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IS_SPACE = _IS_BREAK | np.isin(np.arange(256), [9, 32])
_TO_SPACES = bytes(32 if space else letter for letter, space in enumerate(_IS_SPACE))

WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
COUNTS = ", ".join(f"{w} long" for w in WORDS) + ", start int, n long"
SPELLINGS = "word long, lang string, spelling string"


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return _mix(phrases * _BASE + words)


def _place(phrases: np.ndarray) -> np.ndarray:
    return (phrases >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, list[str]]]:
    """Lower-case texts joined by line breaks, where each of them ends, and their languages."""
    for batch in batches:
        group, languages, size = [], [], 0
        texts = batch.column("text").cast(pa.large_binary())
        for i, (text, language) in enumerate(zip(texts, batch.column("lang").to_pylist()), 1):
            group.append(text.as_py().lower())
            languages.append(language)
            size += len(group[-1]) + 1
            if size >= GROUP_BYTES or i == batch.num_rows:
                yield b"\n".join(group), np.cumsum([len(t) + 1 for t in group]), languages
                group, languages, size = [], [], 0


def _words(text: bytes, text_ends: np.ndarray, languages: list[str]) -> tuple[np.ndarray, ...]:
    """Hash, start, end, text and piece of every word."""
    letters = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[letters], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    of_text = np.searchsorted(text_ends, starts, side="right")
    salts = {language: hashlib.blake2b(language.encode(), digest_size=8).digest() for language in set(languages)}
    salt = np.frombuffer(b"".join(map(salts.__getitem__, languages)), dtype="<u8")
    words = _mix(word_hashes(text.translate(_TO_SPACES)) * _BASE + salt[of_text])
    # Zero stands for no word.
    return np.maximum(words, 1), starts, ends, of_text, np.cumsum(_IS_BREAK[letters])[starts]


def _words_and_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of many texts, with the number of the piece that each is in."""
    words, pieces, size = [], [], 0
    for group in _groups(batches):
        found, _, _, _, piece = _words(*group)
        if len(found):
            words.append(found)
            pieces.append(piece + (pieces[-1][-1] + 1 if pieces else 0))
            size += len(found)
        if size >= GROUP_WORDS:
            yield np.concatenate(words), np.concatenate(pieces)
            words, pieces, size = [], [], 0
    if words:
        yield np.concatenate(words), np.concatenate(pieces)


def _count_active(texts: DataFrame, step: int, shards: int, reached: Broadcast) -> DataFrame:
    """Counts of the phrases that are in their cycle at ``step``, added up in part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = reached.value
        for words, piece in _words_and_pieces(batches):
            phrases, start = words, np.zeros(len(words), dtype=np.int16)
            for length in range(1, min(LONGEST, len(words)) + 1):
                if length > 1:
                    times = since[_place(phrases)].astype(np.int16)
                    start = np.maximum(times[:-1], times[1:])
                    phrases = _longer(phrases[:-1], words[length - 1:])
                active = (start <= step) & (step < start + shards) & (piece[: len(phrases)] == piece[length - 1:])
                at = np.flatnonzero(active)
                _, first, n = np.unique(phrases[at], return_index=True, return_counts=True)
                at = at[first]
                parts = [words[at + i].view(np.int64) if i < length else np.zeros(len(at), dtype=np.int64) for i in range(LONGEST)]
                yield pa.record_batch([*map(pa.array, parts), pa.array(start[at].astype(np.int32)), pa.array(n)], [*WORDS, "start", "n"])

    return texts.mapInArrow(count, COUNTS)


def _places(phrases: DataFrame) -> np.ndarray:
    """Which places the phrases take, as packed bits, lowest first."""
    part_bytes = 1 << 12  # the size of Spark's bitmaps

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.zeros(1 << PLACE_BITS, dtype=bool)
        for batch in batches:
            first, *more = (batch.column(w).to_numpy().view(np.uint64) for w in WORDS[:-1])
            found = first
            for words in more:
                found = np.where(words == 0, found, _longer(found, words))
            taken[_place(found)] = True
        parts = np.packbits(taken, bitorder="little").reshape(-1, part_bytes)
        at = np.flatnonzero(parts.any(axis=1))
        yield pa.record_batch([pa.array(at), pa.array([parts[i].tobytes() for i in at], pa.binary())], ["part", "bits"])

    bitmaps = phrases.select(*WORDS[:-1]).mapInArrow(find, "part long, bits binary").groupBy("part").agg(F.bitmap_or_agg("bits").alias("bits"))
    taken = np.zeros((1 << PLACE_BITS) // 8, dtype=np.uint8).reshape(-1, part_bytes)
    for row in bitmaps.collect():
        taken[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return taken.ravel()


def _unpacked(places: np.ndarray) -> np.ndarray:
    return np.unpackbits(places, bitorder="little").view(bool)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def frequent_phrases(texts: DataFrame, threshold: int, shards: int = 2) -> DataFrame:
    """Exact counts of all phrases of up to four words that occur ``threshold`` times: their word hashes and ``n``.

    ``texts`` holds ``text`` and ``lang``, without nulls, and the ``shard`` (from 0) of each row.
    """
    spark, root = texts.sparkSession, work_dir(texts.sparkSession, "phrases")
    since = np.full(1 << PLACE_BITS, _NEVER, dtype=np.uint8)
    counts, step, end = spark.createDataFrame([], COUNTS), 0, shards
    while step < end:
        reached = spark.sparkContext.broadcast(since)
        scanned = _count_active(texts.filter(F.col("shard") == step % shards).select("text", "lang"), step, shards, reached)
        total = counts.unionByName(scanned).groupBy(*WORDS).agg(F.max("start").alias("start"), F.sum("n").alias("n"))
        # A phrase that stayed below the threshold for its whole cycle is done with.
        in_cycle = F.col("start") + shards > step + 1
        with freed_shuffles(spark):
            total.filter((F.col("n") >= threshold) | in_cycle).write.parquet(f"{root}/{step}")
        counts = spark.read.schema(COUNTS).parquet(f"{root}/{step}")
        if step:
            _remove(spark, f"{root}/{step - 1}")
        reached.destroy()
        taken = np.flatnonzero(_unpacked(_places(counts.filter((F.col("n") >= threshold) & (F.col(WORDS[-1]) == 0)))))
        new = taken[since[taken] == _NEVER]
        step += 1
        if len(new):
            since[new] = step
            end = step + shards
    return counts.filter(F.col("n") >= threshold).select(F.filter(F.array(*WORDS), lambda word: word != 0).alias("phrase"), "n")


def _write_spellings(texts: DataFrame, wanted: DataFrame, folder: str) -> None:
    """Write the spellings of the words that ``wanted`` holds, and of some others, once from every task that meets them."""
    alone = wanted.select(F.col("word").alias(WORDS[0]), *[F.lit(0).cast("long").alias(w) for w in WORDS[1:]])
    places = texts.sparkSession.sparkContext.broadcast(_places(alone))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = _unpacked(places.value)
        seen = np.empty(0, dtype=np.uint64)
        for text, text_ends, languages in _groups(batches):
            words, starts, ends, of_text, _ = _words(text, text_ends, languages)
            at = np.flatnonzero(taken[_place(words)])
            new, first = np.unique(words[at], return_index=True)
            unseen = ~np.isin(new, seen)
            seen, at = np.concatenate([seen, new[unseen]]), at[first[unseen]]
            spelled = [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.record_batch(
                [pa.array(words[at].view(np.int64)), pa.array([languages[i] for i in of_text[at]], pa.string()), pa.array(spelled, pa.string())],
                ["word", "lang", "spelling"])

    texts.select("text", "lang").mapInArrow(spell, SPELLINGS).write.parquet(folder)
    places.destroy()


def _search_spellings(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Spellings of all words that ``wanted`` holds, most of them from a few tasks only.

    One occurrence is enough to spell a word.  So common words are taken from a
    few texts, and all texts are searched only for the words still missing then.
    """
    spark, root, missing = texts.sparkSession, work_dir(texts.sparkSession, "spellings"), wanted
    looks = [*[texts.sample(share, seed=i) for i, share in enumerate(FIRST_LOOKS)], texts]
    for i, some in enumerate(looks):
        _write_spellings(some, missing, f"{root}/{i}")
        missing = missing.join(spark.read.schema(SPELLINGS).parquet(f"{root}/{i}"), "word", "left_anti")
    return spark.read.schema(SPELLINGS).parquet(*[f"{root}/{i}" for i in range(len(looks))])


def _spellings(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Language and spelling of the words whose hashes ``wanted`` holds, each once: ``word``, ``lang``, ``spelling``."""
    # The same word may come from several tasks.
    return _search_spellings(texts, wanted).repartition("word").distinct().join(wanted, "word")


def score_by_weakest_cut(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``a`` (their count) and ``l``, ``r`` and ``score`` of their lowest-scoring cut.

    ``phrases`` holds ``phrase`` (an array) and ``n``, for every part of a phrase
    as well.  A cut after the first words scores ``floor(2000000 * a / (l + r))``
    from the counts of both parts; ties go to the earliest cut.
    """
    cuts = phrases.filter(F.size("phrase") > 1).select(
        "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    left, right = F.slice("phrase", 1, F.col("cut")), F.slice("phrase", F.col("cut") + 1, F.size("phrase"))
    parts = cuts.select("*", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), left.alias("part")), F.struct(F.lit(False).alias("first"), right.alias("part")))).alias("p"))
    counted = parts.join(phrases.select(F.col("phrase").alias("part"), "n"), F.col("p.part") == F.col("part")).groupBy("phrase", "a", "cut").agg(
        F.max(F.when(F.col("p.first"), F.col("n"))).alias("l"), F.max(F.when(~F.col("p.first"), F.col("n"))).alias("r"))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    lowest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut"))
    return counted.withColumn("score", score).groupBy("phrase", "a").agg(lowest.alias("lowest")).select("phrase", "a", "lowest.*")


def without_fragments(scored: DataFrame, percent: int) -> DataFrame:
    """Phrases that no longer phrase around them accounts for, with ``percent`` of their count or more."""
    size = F.size("phrase")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("phrase", start, length))))
    longer = scored.filter(size > 2).select("a", F.explode(inner).alias("phrase")).groupBy("phrase").agg(F.max("a").alias("longer"))
    accounted = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * percent
    return scored.join(longer, "phrase", "left").filter(F.col("longer").isNull() | ~accounted).drop("longer")


def mine_collocations(
    docs: DataFrame, threshold: int = 30, top: int = 2000, fragment_percent: int = 80, shards: int = 2,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how much their words belong together.

    Texts are lower-cased (A to Z) and cut at punctuation and line breaks; no
    phrase reaches over a cut.  A phrase counts if it occurs ``threshold`` times
    and no longer phrase around it has ``fragment_percent`` of its count.
    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and
    ``r`` (the counts of its parts at the weakest cut), ``n`` (all words of the
    language) and ``score`` (see :func:`score_by_weakest_cut`); equal scores rank
    by count, then by phrase.  A null language is ``und``; null and empty texts
    have no words; repeated rows all count; an empty input gives no rows.
    """
    spark, table = docs.sparkSession, work_dir(docs.sparkSession, "shards")
    dealt = docs.select(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    dealt.write.partitionBy("shard").parquet(table)
    texts = spark.read.schema(dealt.schema).parquet(table)

    phrases = frequent_phrases(texts, threshold, shards)
    kept = without_fragments(score_by_weakest_cut(phrases), fragment_percent).checkpoint()
    words = kept.select("phrase", "a", "l", "r", "score", F.posexplode("phrase").alias("place", "word"))
    spelled = words.join(_spellings(texts, words.select("word").distinct()), "word").groupBy("phrase", "a", "l", "r", "score").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "spelling"))).alias("spelled"))
    named = spelled.select("lang", F.array_join("spelled.spelling", " ").alias("phrase"), "a", "l", "r", "score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = named.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    totals = texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
