"""Background level arithmetic: exact percentiles and quantisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Background levels are floored to a multiple of this step.
LEVEL_STEP = 100


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def interpolated_percentile(sorted_values, percent) -> Column:
    """Exact percentile of an ascending array, linear between closest ranks.

    ``h = (n - 1) * p / 100``; the result is ``v[floor h] + (h - floor h) *
    (v[ceil h] - v[floor h])``.  ``percent`` may differ per row, which the
    built-in ``percentile`` aggregate (a constant percentage) cannot do.
    """
    arr, p = _col(sorted_values), _col(percent)
    n = F.size(arr)
    h = (n - 1) * p / F.lit(100.0)
    lo = F.floor(h)
    hi = F.ceil(h)
    a = F.element_at(arr, (lo + 1).cast("int"))
    b = F.element_at(arr, (hi + 1).cast("int"))
    return F.when(n > 0, a + (h - lo) * (b - a))


def quantize_level(q, step: int = LEVEL_STEP) -> Column:
    """Round half to even, then floor to a multiple of ``step``: 99.5 -> 100, 160 -> 100."""
    return (F.floor(F.rint(_col(q)) / step) * step).cast("int")
