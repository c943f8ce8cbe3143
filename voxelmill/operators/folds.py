"""Folds over planes, position by position, and over groups of rows that arrive in order.

A mean image or a projection has as many values as a plane has pixels.  Each
task folds its own planes first; the partial results then travel as tiles of a
few thousand positions, so a recording that holds a third of all planes is
spread over many reducers, and no shuffled row holds a single pixel.  A group's
rows are handed to NumPy one after another, never gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from voxelmill.operators import kernels

# Positions per shuffled row.
TILE = 4096
# Bytes of results gathered before they leave a task.
BATCH_BYTES = 32 << 20


def _keyed_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, tuple]]:
    """Each row's keys and other values; arrays share the batch's memory."""
    for batch in batches:
        columns = []
        for name in batch.schema.names:
            column = batch.column(name)
            if name not in keys and pa.types.is_list(column.type):
                offsets, values = kernels.list_parts(column)
                columns.append([values[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
            else:
                columns.append(column.to_pylist())
        key_columns = [columns[batch.schema.get_field_index(k)] for k in keys]
        others = [c for name, c in zip(batch.schema.names, columns) if name not in keys]
        yield from zip(zip(*key_columns), zip(*others))


def fold_in_order(
    df: DataFrame, keys: list[str], order: list[str], result: str, fold: Callable[[Iterator[tuple]], tuple | None],
) -> DataFrame:
    """One row per ``keys`` group: the keys and what ``fold`` makes of the group's other columns.

    The rows reach ``fold`` sorted by ``order``, one at a time, with arrays as
    NumPy arrays.  ``result`` names and types the returned values, in whose arrays
    NaN stands for null; a group for which it returns None gives no row.
    """
    schema = T.StructType([df.schema[k] for k in keys] + T._parse_datatype_string(result).fields)
    arrow = to_arrow_schema(schema)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        arrays = []
        for field, values in zip(arrow, zip(*rows)):
            if pa.types.is_list(field.type) and isinstance(values[0], np.ndarray):
                ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values), field.type.value_type, from_pandas=True)))
            else:
                arrays.append(pa.array(values, field.type))
        return pa.record_batch(arrays, arrow.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for key, rows in groupby(_keyed_rows(batches, keys), key=itemgetter(0)):
            folded = fold(map(itemgetter(1), rows))
            if folded is None:
                continue
            done.append((*key, *folded))
            size += 64 + sum(v.nbytes for v in folded if isinstance(v, np.ndarray))
            if size > BATCH_BYTES:
                yield batch_of(done)
                done, size = [], 0
        if done:
            yield batch_of(done)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def _added(total: np.ndarray, values: np.ndarray, how) -> np.ndarray:
    """``how`` applied position by position; positions that only one side has keep its value."""
    if len(total) < len(values):
        total, values = values.copy(), total
    total[: len(values)] = how(total[: len(values)], values)
    return total


def fold_planes(planes: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Elementwise ``mean``, ``sum`` or ``max`` of the planes of each group, in tiles.

    Returns ``keys, tile, values, n``: tile ``i`` holds the positions from
    ``i * TILE`` on, as ``array<double>``, and ``n`` counts the planes that reach
    into it.  A position's mean is over the planes that have it.
    """
    if how not in ("mean", "sum", "max"):
        raise ValueError(f"unknown fold {how!r}")
    staged = planes.select(*keys, "pixels")
    schema = T.StructType([staged.schema[k] for k in keys] + T._parse_datatype_string("n long, acc array<long>").fields)

    def reduce_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernels.partial_pixelwise(batches, keys, "max" if how == "max" else "sum")

    starts = F.sequence(F.lit(0), F.floor((F.size("acc") - 1) / TILE).cast("int"))
    tiles = F.transform(starts, lambda i: F.struct(i.alias("tile"), F.slice("acc", i * TILE + 1, F.lit(TILE)).alias("acc")))
    cut = staged.mapInArrow(reduce_own, schema).filter(F.size("acc") > 0).select(*keys, "n", F.explode(tiles).alias("_t")).select(
        *keys, "_t.tile", "n", "_t.acc")

    def merge(rows: Iterator[tuple]) -> tuple:
        total, counts, planes_seen = np.empty(0, np.int64), np.empty(0, np.int64), 0
        for n, acc in rows:
            total = _added(total, acc, np.maximum if how == "max" else np.add)
            counts = _added(counts, np.full(len(acc), n), np.add)
            planes_seen += n
        return (total / counts if how == "mean" else total.astype(float)), planes_seen

    return fold_in_order(cut, [*keys, "tile"], [], "values array<double>, n long", merge)


def planes_of_tiles(tiles: DataFrame, keys: list[str], columns: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Whole planes, one row per group, from tiles; ``columns`` names the arrays to put together.

    ``extra`` adds aggregates over a group's tiles.  A group holds one plane.
    """
    ordered = F.array_sort(F.collect_list(F.struct("tile", *columns)))

    def joined(name: str) -> Column:
        return F.flatten(F.transform(ordered, lambda tile: tile[name])).alias(name)

    more = [column.alias(name) for name, column in (extra or {}).items()]
    return tiles.groupBy(*keys).agg(*map(joined, columns), *more)
