"""Passenger-count buckets and their predicates.

A bucket is a closed range of counts (or the NULL count) with two labels:
one for its share column (``percentage_<share>``) and one for its extreme
columns (``maxP<extreme>``, ``minP<extreme>``). Negative counts fall in no
bucket, so they never enter a day's total.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest number of buckets a dynamic report may have unless the caller
# raises it: one outlier count would otherwise add three columns per integer.
DEFAULT_BUCKET_CAP = 100


@dataclass(frozen=True)
class Bucket:
    """One bucket: counts ``lo..hi`` (``hi=None`` means no upper end).

    ``lo is None`` marks the bucket of unknown (NULL) counts.
    """

    share: str
    extreme: str
    lo: int | None
    hi: int | None

    @property
    def is_null(self) -> bool:
        return self.lo is None

    @property
    def value(self) -> int | None:
        """The single count this bucket holds, or None for NULL/open buckets."""
        return self.lo if (self.lo is not None and self.hi == self.lo) else None

    def predicate(self, c: Column) -> Column:
        """Boolean column; a NULL count matches only the NULL bucket."""
        if self.is_null:
            return c.isNull()
        if self.hi == self.lo:
            return c == F.lit(self.lo)
        if self.hi is None:
            return c >= F.lit(self.lo)
        return c.between(F.lit(self.lo), F.lit(self.hi))

    def sql_predicate(self, name: str) -> str:
        """The same predicate as SQL text over column ``name``."""
        if self.is_null:
            return f"{name} IS NULL"
        if self.hi == self.lo:
            return f"{name} = {self.lo}"
        if self.hi is None:
            return f"{name} >= {self.lo}"
        return f"{name} BETWEEN {self.lo} AND {self.hi}"


NULL_BUCKET = Bucket("null", "null", None, None)

# The fixed buckets of the daily share reports: unknown, none, one, two,
# three, and four or more passengers.
FIXED_BUCKETS: tuple[Bucket, ...] = (
    NULL_BUCKET,
    Bucket("zero", "0", 0, 0),
    Bucket("1p", "1", 1, 1),
    Bucket("2p", "2", 2, 2),
    Bucket("3p", "3", 3, 3),
    Bucket("4p_plus", "G3", 4, None),
)


def check_bucket_cap(max_count: int | None, cap: int = DEFAULT_BUCKET_CAP) -> int:
    """Number of dynamic buckets for ``max_count``; fails above ``cap``."""
    n = 1 if max_count is None or max_count < 0 else max_count + 2
    if n > cap:
        raise ValueError(
            f"a largest count of {max_count} needs {n} buckets, above the bucket cap of {cap}"
        )
    return n


def dynamic_buckets(max_count: int | None, cap: int = DEFAULT_BUCKET_CAP) -> tuple[Bucket, ...]:
    """The NULL bucket, then one bucket per count ``0..max_count``.

    With no largest count (empty input, or only NULL or negative counts)
    only the NULL bucket exists.
    """
    check_bucket_cap(max_count, cap)
    if max_count is None or max_count < 0:
        return (NULL_BUCKET,)
    return (NULL_BUCKET,) + tuple(Bucket(f"{i}p", str(i), i, i) for i in range(max_count + 1))
