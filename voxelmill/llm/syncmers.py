"""Document fingerprints from closed syncmers.

A closed syncmer is a 24-byte piece of a text whose smallest 8-byte part, by
hash, is its first or its last.  Whether a piece is chosen depends on nothing
around it, so equal passages are anchored at equal places in all texts, and
two pieces in seventeen are anchors.  A fingerprint sorts a text's anchors
into 128 bins by hash and keeps a mark of the smallest of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART, PIECE = 8, 24
BINS = 128
EMPTY = "----"
# Start positions handled at a time, which keeps the work arrays in cache.
BLOCK = 1 << 16


def _mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers that leaves 0 alone."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def closed_syncmers(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of texts, in blocks of arrays: index of the text, byte position of the piece's end, hash.

    Texts are read as if 23 zero bytes came before them, so that every
    non-empty text has an anchor.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    lead = b"\0" * (PIECE - 1)
    buffer = lead.join([b"", *encoded]) + lead
    starts = np.cumsum([0] + [len(e) + len(lead) for e in encoded])
    span = PIECE - PART
    for at in range(0, len(buffer) - PIECE + 1, BLOCK):
        n = min(BLOCK, len(buffer) - PIECE + 1 - at)
        parts = np.ndarray((n + span,), dtype="<u8", buffer=buffer, offset=at, strides=(1,)).copy()
        # Zeros before a text must never be the smallest part.
        hashes = ~_mix(parts)
        low = hashes
        for shift in (1, 2, 4, 8):
            low = np.minimum(low[:-shift], low[shift:])
        low = np.minimum(low[:n], hashes[span:])
        chosen = np.flatnonzero((hashes[:n] == low) | (hashes[span:] == low))
        text = np.searchsorted(starts, at + chosen, side="right") - 1
        end = at + chosen - starts[text]
        inside = (text < len(encoded)) & (end < np.diff(starts, append=0)[text] - len(lead))
        chosen, text, end = chosen[inside], text[inside], end[inside]
        whole = _mix(hashes[chosen] + _mix(hashes[chosen + PART] + _mix(hashes[chosen + 2 * PART])))
        yield text, end + 1, whole


def fingerprints(texts: list[str | None]) -> list[str]:
    """Fingerprint of each text: 128 marks of four hexadecimal digits, or dashes for a bin without anchors."""
    smallest = np.full(len(texts) * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for text, _, hashes in closed_syncmers(texts):
        np.minimum.at(smallest, text * BINS + (hashes >> np.uint64(57)).astype(np.int64), hashes)
    marks = (smallest & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()
    empty = np.flatnonzero(smallest == np.iinfo(np.uint64).max)
    marks = np.frombuffer(bytearray(marks, "ascii"), dtype="S4").copy()
    marks[empty] = EMPTY
    joined = marks.tobytes().decode("ascii")
    width = BINS * len(EMPTY)
    return [joined[i: i + width] for i in range(0, len(joined), width)]


def fingerprint_column() -> Callable:
    """A column function: the fingerprint of a text.  Null and empty texts have dashes only."""

    @F.pandas_udf(T.StringType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.tolist()), dtype=object)

    return fingerprint


def likeness_column() -> Callable:
    """A column function: the share of bins with equal marks among those that either fingerprint fills.

    It estimates how many of two texts' anchors are common to both, from 0 to
    1; two texts without anchors are alike (1).
    """

    @F.pandas_udf(T.DoubleType())
    def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.array(s.tolist(), dtype=f"S{BINS * 4}").view("S4").reshape(-1, BINS) for s in (left, right))
        filled = (a != EMPTY.encode()) | (b != EMPTY.encode())
        used = filled.sum(axis=1)
        return pd.Series(np.where(used == 0, 1.0, ((a == b) & filled).sum(axis=1) / np.maximum(used, 1)))

    return likeness


def anchor_positions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every anchor of every text, for matching passages by place: the id column, ``position``, ``anchor``.

    ``position`` counts the bytes up to the anchor's end.  Documents that share
    a passage have its anchors in common, at positions that differ by one and
    the same shift.  Null and empty texts have none.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("position", T.LongType()),
        T.StructField("anchor", T.LongType()),
    ])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, end, hashes in closed_syncmers(batch.column(1).to_pylist()):
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(text)), pa.array(end), pa.array(hashes.view(np.int64))], schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(find, schema)
