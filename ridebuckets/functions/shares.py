"""Share arithmetic: totals across columns, percentages and rounding."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_total(cols) -> Column:
    """Sum of several columns within one row (NULL if any is NULL)."""
    cols = [_col(c) for c in cols]
    if not cols:
        raise ValueError("row_total needs at least one column")
    return functools.reduce(operator.add, cols)


def percent_of_total(part: str | Column, total: str | Column) -> Column:
    """``part / total * 100`` in doubles, in that order; NULL when total is 0 or NULL."""
    return F.try_divide(_col(part), _col(total)) * F.lit(100.0)


def round_double(x: str | Column, scale: int = 2) -> Column:
    """Cast to double and round half up to ``scale`` places; -0.0 becomes 0.0."""
    r = F.round(_col(x).cast("double"), scale)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)


def pct(part: str | Column, total: str | Column, scale: int = 2) -> Column:
    """The share of ``part`` in ``total`` as a percentage rounded to 2 places.

    Division comes first, then the multiplication by 100, then half-up
    rounding, so 23 of 160 gives 14.37. A zero or NULL total gives NULL and
    a negative zero is returned as 0.0.
    """
    return round_double(percent_of_total(part, total), scale)


def cast_decimal(x: str | Column, precision: int = 6, scale: int = 2) -> Column:
    """Cast to a fixed-point decimal, rounding half up (NULL if it overflows)."""
    return _col(x).try_cast(f"decimal({precision},{scale})")
