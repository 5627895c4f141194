"""Sorting, previews and output partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys=("date",)) -> DataFrame:
    """Global ascending sort; NULLs first, as in Spark's default order."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def first_rows(df: DataFrame, keys=("date",), n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, not a full sort)."""
    return sort_by(df, keys).limit(n)


def repartition_n(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions."""
    return df.repartition(n)


def write_order(df: DataFrame, files: int, key: str = "date") -> DataFrame:
    """``files`` range partitions on ``key``, each sorted by it.

    Every key value lands in exactly one partition and the partitions hold
    contiguous, ascending key ranges, so the written files can be read in
    order and a date never spans two files.
    """
    return df.repartitionByRange(files, F.col(key).asc_nulls_first()).sortWithinPartitions(
        F.col(key).asc_nulls_first()
    )
