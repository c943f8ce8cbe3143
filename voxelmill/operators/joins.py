"""Joins of the big plane table with small control tables.

Per-file, per-request and per-channel tables (page counts, request
settings, background levels) are tiny next to the planes, but Spark cannot
know their size before they are computed, so it would plan a sort-merge
join and shuffle the raw planes.  :func:`broadcast_checked` computes such a
table once into the shared checkpoint folder, counts it, and broadcasts it
only when the count is within a bound (rows, and bytes estimated from the
schema); beyond the bound the checkpointed table joins by an ordinary
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelmill.session import checkpoint_root

# Largest control table broadcast to every task: rows, and estimated bytes.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 << 20

# Bytes assumed per value when estimating a row's width (variable-length
# values are counted at a typical control-table size: paths, short lists).
_VALUE_BYTES = {"string": 64, "binary": 64, "array": 64, "map": 128}


def estimated_row_bytes(schema: T.DataType) -> int:
    """A row's width as Spark holds it: 8 bytes per fixed-size field, more for variable ones."""
    if isinstance(schema, T.StructType):
        return 8 + sum(estimated_row_bytes(f.dataType) for f in schema.fields)
    return max(8, _VALUE_BYTES.get(schema.typeName(), 8))


def broadcast_row_limit(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> int:
    """Rows of ``df`` that fit both the row and the byte bound."""
    return max(1, min(max_rows, BROADCAST_BYTE_LIMIT // estimated_row_bytes(df.schema)))


def checkpoint_counted(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` (reliable, in the shared folder) and count its rows, stopping past ``max_rows``.

    The count is exact up to ``max_rows``; ``max_rows + 1`` means "more".
    """
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return saved, saved.limit(max_rows + 1).count()


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if it fits ``max_rows`` rows and the byte bound.

    Otherwise its joins sort and merge: Spark judges the other side by its
    compressed files and might broadcast that, however many rows it has.
    """
    limit = broadcast_row_limit(df, max_rows)
    saved, n = checkpoint_counted(df, limit)
    return F.broadcast(saved) if n <= limit else saved.hint("merge")
