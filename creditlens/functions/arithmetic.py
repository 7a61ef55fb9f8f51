"""Guarded arithmetic as native column expressions (all stay inside whole-stage codegen).

Spark runs with ANSI semantics, where ``/`` raises on a zero divisor and a bad cast raises.
These helpers return NULL instead, which is the missing-value convention of every job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, else Spark would sort it last and average it; infinities are kept."""
    c = as_col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_divide(num: Column | str, den: Column | str, fill_value: float | None = None) -> Column:
    """num / den, NULL when either side is NULL or den is 0; ``fill_value`` replaces every NULL."""
    q = F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))
    if fill_value is not None:
        q = F.coalesce(q, F.lit(float(fill_value)))
    return q


def clip(c: Column | str, lo: Column | float | None, hi: Column | float | None) -> Column:
    """min(max(c, lo), hi) that keeps NULL as NULL.

    ``least``/``greatest`` skip NULL arguments, so an unguarded clip would turn a NULL
    into a bound; a NULL bound leaves that side open.
    """
    c = as_col(c)
    out = c
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
        out = F.when(lo_c.isNull(), out).otherwise(F.greatest(out, lo_c))
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
        out = F.when(hi_c.isNull(), out).otherwise(F.least(out, hi_c))
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(out)


def rule(cond: Column) -> Column:
    """A predicate where a NULL comparison counts as false."""
    return F.coalesce(cond, F.lit(False))
