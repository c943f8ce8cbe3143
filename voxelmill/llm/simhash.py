"""SimHash fingerprints and near-duplicate groups found through covering anchors.

Two fingerprints at most two bits apart have a midpoint at most one bit from
each.  The anchors are the words of the perfect Hamming code on bits 1 to 63,
with bit 0 free: every 64-bit word lies within one bit of an anchor.  So each
fingerprint goes to all anchors within two bits, 33 at most, and linked
fingerprints meet at one of them.  An anchor has 2081 words around it, which
bounds what meets there, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelmill.llm.components import connected_components
from voxelmill.session import checkpoint_root

SHINGLES_PER_BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text: the bits set in over half its shingles' XXH64 values.

    A-Z are lower-cased; repeated shingles count each time.  A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), dtype=np.int64, count=len(words)) - 1).tolist()
    stops = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(stops), SHINGLES_PER_BLOCK):
        block = stops[at: at + SHINGLES_PER_BLOCK]
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[at:], block)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(stops), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """(id, fp) of every row, the fingerprint as a signed 64-bit number; null texts give 0."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fp", T.LongType())])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            values = np.array([simhash(text.as_py() or b"", shingle_words) for text in texts], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(fingerprint, schema)


def anchors(fp: Column) -> Column:
    """All anchors within two bits of a fingerprint, as an array."""
    # The position of the one bit to flip, 0 for none, to get a code word: the
    # exclusive or of the positions of all set bits.
    syndrome = F.lit(0)
    for k in range(6):
        mask = sum(1 << i for i in range(64) if i >> k & 1)
        mask -= (mask >> 63) << 64
        syndrome = syndrome + F.bit_count(fp.bitwiseAND(F.lit(mask).cast("long"))) % 2 * (1 << k)
    flip = [F.lit(0).cast("long")] + [F.lit((1 << i) - ((1 << i >> 63) << 64)).cast("long") for i in range(1, 64)]
    flips = F.array(*flip)
    # Two flips give a code word where their positions' exclusive or is the syndrome.
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: i < i.bitwiseXOR(syndrome)),
        lambda i: fp.bitwiseXOR(F.get(flips, i)).bitwiseXOR(F.get(flips, i.bitwiseXOR(syndrome))),
    )
    nearest = fp.bitwiseXOR(F.get(flips, syndrome))
    return F.array_union(F.array(nearest, nearest.bitwiseXOR(F.lit(1).cast("long"))), pairs)


def _forest(members: np.ndarray, max_bits: int) -> np.ndarray:
    """Each member's smallest connected member, links being at most ``max_bits`` bits."""
    root = np.arange(len(members))
    unseen = np.ones(len(members), dtype=bool)
    for first in range(len(members)):
        if not unseen[first]:
            continue
        unseen[first] = False
        reached = [first]
        while reached:
            at = reached.pop()
            near = np.flatnonzero(unseen & (np.bitwise_count((members ^ members[at]).view(np.uint64)) <= max_bits))
            unseen[near] = False
            root[near] = first
            reached.extend(near.tolist())
    return members[root]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` at most ``max_bits`` (up to 2) bits apart."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: the anchors cover two bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for members in np.split(values, ends[:-1]):
                members = np.sort(members)
                roots = _forest(members, max_bits)
                a.append(members[members != roots])
                b.append(roots[members != roots])
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    met = (
        fingerprints.select("fp", F.explode(anchors(F.col("fp"))).alias("anchor"))
        .groupBy("anchor").agg(F.collect_set("fp").alias("members")).filter(F.size("members") > 1)
    )
    return met.select("members").mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits, directly or through others.

    One row per input row: the id column, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id of the group.  Texts that are
    null or hold no word have fingerprint 0 and are grouped like any other.
    Null ids take no part in the smallest id.  An empty input gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    hashed = with_simhash(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = hashed.groupBy("fp").agg(F.min("id").alias("first_id"))
    components = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(components, distinct["fp"] == components["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = grouped.join(smallest, "component").select("fp", "component_id")
    return hashed.join(labelled, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Rows that share both id and text are one document, of which one row stays.
    Different texts under one id are documents of their own, each kept or removed
    with its own group.  Rows without an id are kept.
    """
    text = F.col(text_col).cast("string")
    # A null text gets a mark of its own, by which ids with several texts are told apart.
    known = docs.select(
        F.struct("*").alias("row"), F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("mark"))).alias("id"),
        text.alias("text"), F.xxhash64(*[F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind]).alias("order"))
    groups = near_duplicate_groups(known, shingle_words, max_bits, "id", "text")
    gone = groups.filter(F.col("id") != F.col("component_id")).select("id").distinct()
    left = known.drop("text").join(gone, "id", "left_anti")
    alone = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
    first = F.row_number().over(Window.partitionBy("id", alone).orderBy("order"))
    return left.withColumn("place", first).filter("place = 1").select("row.*")
