"""Approximate per-bucket quantiles of the amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridebuckets.functions.buckets import FIXED_BUCKETS


def bucket_label(category: str | Column = "passenger_count", buckets=FIXED_BUCKETS) -> Column:
    """The name of the bucket a count falls in; NULL for a negative count."""
    c = F.col(category) if isinstance(category, str) else category
    expr = None
    for b in buckets:
        expr = F.when(b.predicate(c), F.lit(b.share)) if expr is None else expr.when(b.predicate(c), F.lit(b.share))
    return expr


def bucket_quantiles(
    df: DataFrame,
    keys=("date",),
    category: str = "passenger_count",
    measure: str = "total_amount",
    quantiles=(0.5, 0.95),
    names=("median_amount", "p95_amount"),
    accuracy: int = 1000,
    buckets=FIXED_BUCKETS,
) -> DataFrame:
    """Per key and bucket: rows with an amount, and approximate quantiles.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the aggregation is partial per task like a sum and never gathers a
    group's amounts in one place. The buckets are columns of one aggregation
    by key, then turned into rows: Spark sorts the input of such an
    aggregation once a task holds more than 128 groups. For windows of more
    days, raise ``spark.sql.objectHashAggregate.sortBased.fallbackThreshold``.

    Each result is one of the bucket's amounts, with a rank error of at most
    ``n / accuracy``. Every map task ships one summary per key and bucket,
    whose size grows with ``accuracy``: the default of 1000 (0.1% rank
    error) keeps them to a few kilobytes.
    """
    keys = list(keys)
    aggs = []
    for i, b in enumerate(buckets):
        amount = F.when(b.predicate(F.col(category)), F.col(measure))
        aggs += [F.count(amount).alias(f"_n{i}"), F.percentile_approx(amount, list(quantiles), accuracy).alias(f"_q{i}")]
    rows = [
        F.struct(F.lit(b.share).alias("bucket"), F.col(f"_n{i}").alias("n"), F.col(f"_q{i}").alias("q"))
        for i, b in enumerate(buckets)
    ]
    found = df.groupBy(*keys).agg(*aggs).select(*keys, F.explode(F.array(*rows)).alias("_b")).where("_b.n > 0")
    return found.select(
        *keys,
        "_b.bucket",
        F.col("_b.n").alias("trips_with_amount"),
        *[F.col("_b.q")[i].alias(name) for i, name in enumerate(names)],
    )
