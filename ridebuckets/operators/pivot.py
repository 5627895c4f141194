"""Long to wide: one row per key with a column (or triple) per bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridebuckets.functions.buckets import FIXED_BUCKETS, dynamic_buckets
from ridebuckets.operators.profile import fail_above, spread_buckets, spread_rows, summary_and_width


def pivot_fixed(
    df: DataFrame, keys=("date",), category: str = "passenger_count", buckets=FIXED_BUCKETS, prefix: str = "trips_"
) -> DataFrame:
    """Per key, the row count of each fixed bucket; an empty bucket is 0.

    One aggregation of one ``count_if`` per bucket, combined map-side. A
    negative count is in no bucket, so the columns may total less than
    the key's rows.
    """
    keys = list(keys)
    spread = spread_rows(df, keys, category, None, buckets, None)
    return spread.select(*keys, *[F.col(f"_n{i}").alias(prefix + b.share) for i, b in enumerate(buckets)])


def pivot_dynamic(
    df: DataFrame,
    max_count: int | None = None,
    keys=("date",),
    category: str = "passenger_count",
    measure: str = "total_amount",
    cap: int = 100,
) -> DataFrame:
    """Per key: rows, highest and lowest ``measure`` for NULL and each count ``0..max_count``.

    Every bucket gets its three columns even where no row has that count:
    ``trips_<b>`` is then 0 and ``maxP<b>``/``minP<b>`` are NULL. Without
    ``max_count``, the largest count is read from the long summary, which
    is materialised once (see :func:`summary_and_width`); with it, a count
    above ``max_count`` fails the job.
    """
    keys = list(keys)
    fixed = max_count is not None
    summary, max_count = summary_and_width(df, keys, category, measure, max_count)
    buckets = dynamic_buckets(max_count, cap)
    spread = spread_buckets(summary, keys, category, buckets, "true", with_max_category=fixed)
    if fixed:
        spread = fail_above(spread, category, max_count)
    cols = list(keys)
    for i, b in enumerate(buckets):
        cols += [
            F.col(f"_n{i}").alias("trips_" + b.share),
            F.col(f"_mx{i}").alias("maxP" + b.extreme),
            F.col(f"_mn{i}").alias("minP" + b.extreme),
        ]
    return spread.select(*cols)
