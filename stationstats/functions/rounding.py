"""Reproducible one-decimal aggregates.

Means of one-decimal values often land exactly on a half, where floating-point
error would decide the rounding and could reorder a ranking.  These helpers
aggregate exact integer tenths instead: a mean is rounded from the integer sum
``S`` of tenths over ``n`` values as ``sign(S) * floor((2|S| + n) / 2n) / 10``,
which rounds halves away from zero with no floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_tenths(x: Column) -> Column:
    """A one-decimal double as exact integer tenths (a long)."""
    return F.round(x * 10.0).cast("long")


def rounded_mean(tenth_sum: Column, n: Column) -> Column:
    """Mean rounded to one place from a sum of tenths and a count; null when n is 0."""
    # Both operands are exact integers, so the quotient's floor is exact.
    mag = F.floor((F.abs(tenth_sum) * 2 + n) / (n * 2))
    # Adding 0.0 turns a negative zero into zero.
    return F.when(n > 0, F.signum(tenth_sum) * mag / 10.0 + 0.0)


def exact_mean(tenth_sum: Column, n: Column) -> Column:
    """Unrounded mean from a sum of tenths and a count; null when n is 0."""
    return F.when(n > 0, tenth_sum / (n * 10.0))


def rounded_place(x: Column) -> Column:
    """A computed number rounded to one place; within 1e-6 of a half it rounds away from zero."""
    return F.signum(x) * F.floor(F.abs(x) * 10.0 + 0.5 + 1e-5) / 10.0 + 0.0


def tenths_value(tenth_sum: Column) -> Column:
    """A sum of tenths as a double."""
    return tenth_sum / 10.0


def rounded_aggregate(agg: str, tenth_sum: Column, n: Column, lo: Column | None = None,
                      hi: Column | None = None) -> Column:
    """One-decimal yearly aggregate: avg and sum come from tenths, min and max are exact."""
    if agg == "avg":
        return rounded_mean(tenth_sum, n)
    if agg == "sum":
        return F.when(n > 0, tenths_value(tenth_sum))
    if agg == "min":
        return F.when(n > 0, lo / 10.0)
    if agg == "max":
        return F.when(n > 0, hi / 10.0)
    raise ValueError(f"unsupported aggregate {agg!r}")


def unrounded_aggregate(agg: str, tenth_sum: Column, n: Column, lo: Column | None = None,
                        hi: Column | None = None) -> Column:
    """Unrounded yearly aggregate, as used by trend fits and baselines."""
    if agg == "avg":
        return exact_mean(tenth_sum, n)
    if agg == "sum":
        return F.when(n > 0, tenths_value(tenth_sum))
    if agg == "min":
        return F.when(n > 0, lo / 10.0)
    if agg == "max":
        return F.when(n > 0, hi / 10.0)
    raise ValueError(f"unsupported aggregate {agg!r}")
