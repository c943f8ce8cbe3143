"""Python slice rules as column expressions.

A range ``slice(start, end)`` over ``0..n-1`` keeps indices ``s <= i < e``
where a null bound means the whole axis, a negative bound counts from the
end, and bounds are clamped to ``[0, n]``; ``e <= s`` is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def slice_bound(bound, n, default) -> Column:
    b, n = _col(bound), _col(n)
    return (
        F.when(b.isNull(), _col(default))
        .when(b < 0, F.greatest(b + n, F.lit(0)))
        .otherwise(F.least(b, n))
    )


def slice_range(start, end, n) -> tuple[Column, Column]:
    """Effective ``(s, e)`` of ``slice(start, end).indices(n)``; empty when ``e <= s``."""
    return slice_bound(start, n, F.lit(0)), slice_bound(end, n, _col(n))


def slice_length(start, end, n) -> Column:
    s, e = slice_range(start, end, n)
    return F.greatest(e - s, F.lit(0))
