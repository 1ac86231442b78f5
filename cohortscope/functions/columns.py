"""Scalar Column helpers. All are built-in Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_alias(alias: Column, lowercase: bool = False) -> Column:
    """Turn every ASCII hyphen-minus into an underscore; optionally lower-case first.

    Nothing else changes: spaces, other dash characters and (by default) case are kept.
    """
    if lowercase:
        alias = F.lower(alias)
    return F.translate(alias, "-", "_")


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(d.cast("date"), "month")


def month_index(d: Column, start: Column) -> Column:
    """1-based count of calendar-month boundaries from ``start`` to ``d``.

    31 January to 1 February is month 2; any day of the start's own month is month 1.
    """
    return (F.year(d) - F.year(start)) * 12 + F.month(d) - F.month(start) + 1


def ratio(n: Column, d: Column) -> Column:
    """``n / d`` as a double, null when ``d`` is zero or null."""
    return F.try_divide(n.cast("double"), d.cast("double"))


def pct(n: Column, d: Column) -> Column:
    """Unrounded percentage ``100 * n / d`` as a double, null when ``d`` is zero."""
    return F.try_divide((n * 100).cast("double"), d.cast("double"))


def pct_half_up(n: Column, d: Column) -> Column:
    """``100 * n / d`` rounded half up to one decimal, computed exactly on integers.

    ``round(1000 n / d)`` half up equals ``floor((2000 n + d) / (2 d))`` for non-negative counts,
    so no floating-point error can move a value across a rounding boundary.
    """
    a = n.cast("long") * 2000 + d.cast("long")
    b = d.cast("long") * 2
    tenths = F.try_divide(a - F.pmod(a, b), b)
    return F.when(d > 0, tenths / 10.0)


def stage_label(stage: Column, labels: Sequence[str]) -> Column:
    """Label of a 0-based stage number from a fixed list."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), stage + 1)
