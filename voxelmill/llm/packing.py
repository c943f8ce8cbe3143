"""Packing documents into fixed-length training sequences.

Every partition packs its own documents as they come.  A document's whole
windows stand alone; its rest goes to the fill level that keeps the sum of
squared counts of partly filled windows smallest, which a level array tracks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelmill.llm.tokens import WordCachedEncoder, tokenizer_folder

SEPARATOR = np.zeros(1, dtype="<u4").tobytes()


class LevelPacker:
    """Online sum-of-squares packing of pieces into windows of ``size`` tokens.

    A piece is ``(document, start, ids)`` with packed ids.  ``add`` returns the
    windows that became full.  At most ``max_open`` windows stay open: beyond
    that, and in ``close``, the open windows' pieces are joined and cut anew.
    """

    def __init__(self, size: int, max_open: int = 4096):
        self.size = size
        self.max_open = max_open
        self._count = np.zeros(size + 1, dtype=np.int64)
        self._open: list[list[list]] = [[] for _ in range(size)]
        self._n_open = 0

    def level_for(self, length: int) -> int:
        """Fill level at which placing ``length`` tokens adds least to the squared counts."""
        after = 2 * self._count[length:] + 1
        after[-1] = 0
        before = 1 - 2 * self._count[: self.size - length + 1]
        before[0] = 0
        cost = np.where(self._count[: len(before)] > 0, before + after, np.iinfo(np.int64).max)
        cost[0] = after[0]
        return len(cost) - 1 - int(np.argmin(cost[::-1]))

    def add(self, document, start: int, ids: bytes) -> list[list]:
        length = len(ids) // 4
        if length == self.size:
            return [[(document, start, ids)]]
        level = self.level_for(length)
        if level:
            window = self._open[level].pop()
            self._count[level] -= 1
            self._n_open -= 1
        else:
            window = []
        window.append((document, start, ids))
        if level + length == self.size:
            return [window]
        self._keep(window, level + length)
        return self._recut(last=False) if self._n_open > self.max_open else []

    def close(self) -> list[list]:
        return self._recut(last=True)

    def _keep(self, window: list, level: int) -> None:
        self._open[level].append(window)
        self._count[level] += 1
        self._n_open += 1

    def _recut(self, last: bool) -> list[list]:
        pieces = [piece for level in self._open for window in level for piece in window]
        left = sum(len(ids) // 4 for _, _, ids in pieces)
        self._open = [[] for _ in range(self.size)]
        self._count[:] = 0
        self._n_open = 0
        full, window, room = [], [], min(self.size, left)
        if last and left < self.size:
            room = 1 << max(left.bit_length() - 1, 0)
        for document, start, ids in pieces:
            while ids:
                part = ids[: room * 4]
                window.append((document, start, part))
                start, ids, room, left = start + len(part) // 4, ids[len(part):], room - len(part) // 4, left - len(part) // 4
                if not room:
                    if last or sum(len(p) for _, _, p in window) == self.size * 4:
                        full.append(window)
                    else:
                        self._keep(window, sum(len(p) for _, _, p in window) // 4)
                    # A short end is cut to powers of two, which need no padding.
                    room = self.size if left >= self.size else (1 << max(left.bit_length() - 1, 0) if last else left)
                    window = []
        return full


def pack_documents(
    docs: DataFrame, size: int = 1024, id_col: str = "doc_id", text_col: str = "text",
    tokenizers: str | None = None, with_ids: bool = True,
) -> DataFrame:
    """Pack every document, each ended by token id 0, into sequences of at most ``size`` tokens.

    One row per piece of a document: the id column, ``start`` (tokens of the
    document before the piece), ``length``, ``ids_crc32`` (checksum of the ids
    as little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence and, unless ``with_ids`` is false,
    ``token_ids``.  Sequences shorter than ``size`` have a power of two as
    length.  A null or empty text is packed as its end token alone; repeated
    rows and null ids are packed like any others; an empty input gives no rows.
    """
    folder = tokenizer_folder(tokenizers)
    id_type = docs.schema[id_col].dataType
    fields = [T.StructField(id_col, id_type)] + [
        T.StructField(name, T.LongType())
        for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    ]
    if with_ids:
        fields.append(T.StructField("token_ids", T.ArrayType(T.IntegerType())))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordCachedEncoder(folder), LevelPacker(size)
        sequence = TaskContext.get().partitionId() << 32
        key_type = None

        def rows(windows: list[list]) -> pa.RecordBatch:
            nonlocal sequence
            keys, numbers, parts = [], [], []
            for window in windows:
                offset = 0
                for (key, total), start, ids in window:
                    length = len(ids) // 4
                    keys.append(key)
                    numbers.append((start, length, zlib.crc32(ids), total, sequence, offset))
                    parts.append(ids)
                    offset += length
                sequence += 1
            table = np.array(numbers, dtype=np.int64).reshape(-1, 6)
            columns = [pa.array(keys, type=key_type), *(pa.array(column) for column in table.T.copy())]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(table[:, 1])]).astype(np.int32)
                ids = np.frombuffer(b"".join(parts), dtype="<i4")
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))
            return pa.record_batch(columns, [field.name for field in fields])

        for batch in batches:
            key_type = batch.schema.field(0).type
            ready, held = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text) + SEPARATOR
                total = len(ids) // 4
                for start in range(0, total, size):
                    ready += packer.add((key, total), start, ids[start * 4: (start + size) * 4])
                held += total
                if held > 1 << 20:
                    yield rows(ready)
                    ready, held = [], 0
            if ready:
                yield rows(ready)
        rest = packer.close()
        if rest:
            yield rows(rest)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(pack, T.StructType(fields))
