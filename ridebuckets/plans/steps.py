"""The building steps of the reports, each runnable on its own over the trips.

A report is a short chain of steps: derive the pickup day, keep the window,
test bucket predicates, count and take extremes conditionally, add bucket
counts across a row, divide, round and order. Each step is exposed here as
a query over the whole trips table, so a team can check one step in
isolation or assemble a report of its own from them. Every step is a
built-in Spark expression or operator; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridebuckets.functions.buckets import FIXED_BUCKETS
from ridebuckets.functions.days import as_date, to_day
from ridebuckets.functions.shares import cast_decimal, percent_of_total, round_double, row_total
from ridebuckets.operators.grouping import group_count, regroup_sum, trips_in_window
from ridebuckets.operators.ordering import first_rows, repartition_n, sort_by
from ridebuckets.operators.profile import spread_rows
from ridebuckets.operators.quantiles import bucket_label
from ridebuckets.plans.reports import AMOUNT, COUNT, DEFAULT_END, DEFAULT_START, PICKUP, daily_share
from ridebuckets.plans.sql_reports import register_trips, statement

SHARE_NAMES = [b.share for b in FIXED_BUCKETS]


def pickup_days(trips: DataFrame) -> DataFrame:
    """Every trip's pickup time and its calendar day (NULL for a NULL time).

    Text times are read as ``yyyy-MM-dd HH:mm:ss`` first; other text gives
    a NULL day rather than a wrong one.
    """
    return trips.select(PICKUP, to_day(PICKUP, trips).alias("date"))


def with_pickup_day(trips: DataFrame) -> DataFrame:
    """Every trip with its pickup day appended as ``date``; other columns unchanged."""
    return trips.withColumn("date", to_day(PICKUP, trips))


def window_trips(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The trips whose pickup day lies in ``[start, end]``, with that day."""
    return trips_in_window(trips, start, end, PICKUP)


def profile_columns(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The window's trips projected onto the names a bucket profile uses."""
    return window_trips(trips, start, end).select(
        F.col("date"),
        F.col(PICKUP).alias("pickup_time"),
        F.col(COUNT).alias("category"),
        F.col(AMOUNT).alias("amount"),
    )


def bucket_flags(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per trip in the window, whether it falls in each fixed bucket.

    ``in_<bucket>`` is never NULL: a NULL count is only in the unknown
    bucket, and a negative count is in none.
    """
    w = window_trips(trips, start, end)
    c = F.col(COUNT)
    flags = [F.coalesce(b.predicate(c), F.lit(False)).alias(f"in_{b.share}") for b in FIXED_BUCKETS]
    return w.select("date", COUNT, *flags)


def _sql_if_label() -> str:
    """Nested SQL ``if`` naming a count's fixed bucket; a NULL test takes the else branch."""
    text = "CAST(NULL AS STRING)"
    for b in reversed(FIXED_BUCKETS):
        text = f"if({b.sql_predicate(COUNT)}, '{b.share}', {text})"
    return text


def bucket_names_sql_if(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per trip in the window, its bucket's name, chosen with SQL ``if`` text."""
    w = window_trips(trips, start, end)
    return w.select("date", COUNT, F.expr(_sql_if_label()).alias("bucket"))


def bucket_names_when(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per trip in the window, its bucket's name, chosen with ``when`` columns.

    Without a default branch, a count in no bucket gives NULL.
    """
    w = window_trips(trips, start, end)
    return w.select("date", COUNT, bucket_label(COUNT).alias("bucket"))


def trips_per_day(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Trips per day, summed again from the per-(day, count) summary."""
    counts = group_count(window_trips(trips, start, end), ("date", COUNT), "trips_count")
    return regroup_sum(counts, ("date",), ["trips_count"])


def conditional_counts(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day: trips with an unknown count, with no passengers, and with one or more.

    Each is a ``count_if`` of the day's trips, 0 when none match.
    """
    c = F.col(COUNT)
    return (
        window_trips(trips, start, end)
        .groupBy("date")
        .agg(
            F.count_if(c.isNull()).alias("trips_unknown"),
            F.count_if(c == 0).alias("trips_without_passengers"),
            F.count_if(c >= 1).alias("trips_with_passengers"),
        )
    )


def conditional_extremes(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day: highest and lowest amount among trips with an unknown count and with 4+.

    NULL when no such trip has an amount.
    """
    c, amount = F.col(COUNT), F.col(AMOUNT)
    unknown, many = c.isNull(), c > 3
    return (
        window_trips(trips, start, end)
        .groupBy("date")
        .agg(
            F.max(F.when(unknown, amount)).alias("max_amount_unknown"),
            F.min(F.when(unknown, amount)).alias("min_amount_unknown"),
            F.max(F.when(many, amount)).alias("max_amount_4p_plus"),
            F.min(F.when(many, amount)).alias("min_amount_4p_plus"),
        )
    )


def daily_share_by_date(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The daily shares in ascending date order (one global sort)."""
    return sort_by(daily_share(trips, start, end), ("date",))


def group_count_by_date_and_count(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Trips per (day, count), sorted by day, then count with NULL first."""
    counts = group_count(window_trips(trips, start, end), ("date", COUNT), "trips_count")
    return sort_by(counts, ("date", COUNT))


def daily_share_spread(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 2) -> DataFrame:
    """The daily shares spread round-robin over ``n`` partitions."""
    return repartition_n(daily_share(trips, start, end), n)


def first_days(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 20) -> DataFrame:
    """The first ``n`` days of the daily shares, as a top-k rather than a full sort."""
    return first_rows(daily_share(trips, start, end), ("date",), n)


def _fixed_counts(trips: DataFrame, start, end) -> DataFrame:
    spread = spread_rows(window_trips(trips, start, end), ("date",), COUNT, None, FIXED_BUCKETS, None)
    return spread.select("date", *[F.col(f"_n{i}").alias(f"trips_{s}") for i, s in enumerate(SHARE_NAMES)])


def bucket_totals(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day, each fixed bucket's trips and their sum across the row (``N``)."""
    counts = _fixed_counts(trips, start, end)
    return counts.withColumn("trips_total", row_total([f"trips_{s}" for s in SHARE_NAMES]))


def _percent(trips, start, end):
    counts = bucket_totals(trips, start, end)
    return counts.select(
        "date", *[percent_of_total(f"trips_{s}", "trips_total").alias(f"percentage_{s}") for s in SHARE_NAMES]
    )


def unrounded_shares(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day, each fixed bucket's share before rounding: ``n / N * 100``, NULL when N is 0."""
    return _percent(trips, start, end)


def rounded_shares(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The unrounded shares cast to double and rounded half up to 2 places."""
    pct = _percent(trips, start, end)
    return pct.select("date", *[round_double(f"percentage_{s}").alias(f"percentage_{s}") for s in SHARE_NAMES])


def decimal_shares(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The unrounded shares cast to ``decimal(6,2)``, which rounds half up."""
    pct = _percent(trips, start, end)
    return pct.select("date", *[cast_decimal(f"percentage_{s}").alias(f"percentage_{s}") for s in SHARE_NAMES])


def trips_view(spark: SparkSession, trips: DataFrame, view: str = "trips") -> DataFrame:
    """The trips named as a view for SQL, read back through that name."""
    register_trips(trips, view)
    return spark.table(view)


def trips_per_day_sql(
    spark: SparkSession, trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, view: str = "trips"
) -> DataFrame:
    """Trips per day through chained SQL: a summary view, then a statement over it.

    The first statement summarises the view per (day, count) and is named
    ``<view>_day_counts``; the second sums that view per day.
    """
    register_trips(trips, view)
    window = {"view": view, "start_date": as_date(start), "end_date": as_date(end)}
    summary_view = f"{view}_day_counts"
    spark.sql(statement("daily_count_extremes"), args=window).createOrReplaceTempView(summary_view)
    return spark.sql(
        "SELECT date, sum(trips) AS trips_count FROM IDENTIFIER(:summary) GROUP BY date",
        args={"summary": summary_view},
    )
