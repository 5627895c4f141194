"""The SQL entry points: reports answered with SQL text over a named view.

The trips are registered as a temporary view and the statement reads it
through ``IDENTIFIER(:view)`` with typed date parameters, so no value is
ever pasted into SQL text. The dynamic profile first summarises the view
per (day, count) with a packaged statement, then answers with a statement
generated for the buckets 0..M, one conditional aggregate per bucket and
measure over that small summary.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ridebuckets.functions.buckets import DEFAULT_BUCKET_CAP, dynamic_buckets
from ridebuckets.functions.days import as_date
from ridebuckets.sources.scratch import can_materialise
from ridebuckets.plans.reports import DEFAULT_END, DEFAULT_START


def statement(name: str) -> str:
    """The text of a packaged SQL statement."""
    return resources.files("ridebuckets.plans").joinpath("sql", f"{name}.sql").read_text()


def register_trips(trips: DataFrame, view: str = "trips") -> str:
    """Name the trips for SQL, replacing any view of that name."""
    trips.createOrReplaceTempView(view)
    return view


def daily_share_sql(
    spark: SparkSession, trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, view: str = "trips"
) -> DataFrame:
    """The daily shares answered by SQL text over a view of ``trips``."""
    register_trips(trips, view)
    args = {"view": view, "start_date": as_date(start), "end_date": as_date(end)}
    return spark.sql(statement("daily_share"), args=args)


def profile_statement(buckets, check_max: bool = False) -> str:
    """SQL for the dynamic daily profile over ``buckets``, read from the summary view.

    The view named ``:summary`` holds one row per (date, passenger_count)
    with trips and extreme amounts. Shares are ``n / N * 100`` cast to
    ``decimal(6,2)``; an empty bucket's extremes are 0.0. With
    ``check_max``, a count above the parameter ``:max_count`` fails the
    statement instead of falling outside every bucket.
    """
    aggs, shares = ["max(passenger_count) AS top_count"], []
    for i, b in enumerate(buckets):
        p = b.sql_predicate("passenger_count")
        aggs.append(f"coalesce(sum(trips) FILTER (WHERE {p}), 0) AS n_{i}")
        aggs.append(f"max(max_amount) FILTER (WHERE {p}) AS mx_{i}")
        aggs.append(f"min(min_amount) FILTER (WHERE {p}) AS mn_{i}")
        shares.append(f"try_cast(try_divide(n_{i}, n_all) * 100 AS DECIMAL(6,2)) AS percentage_{b.share}")
        shares.append(f"coalesce(mx_{i}, 0.0) AS maxP{b.extreme}")
        shares.append(f"coalesce(mn_{i}, 0.0) AS minP{b.extreme}")
    total = " + ".join(f"n_{i}" for i in range(len(buckets)))
    sep = ",\n         "
    return (
        "WITH day_counts AS (\n"
        f"  SELECT date,\n         {sep.join(aggs)}\n"
        "  FROM IDENTIFIER(:summary)\n"
        "  GROUP BY date\n"
        "),\n"
        f"day_totals AS (SELECT *, {total} AS n_all FROM day_counts)\n"
        f"SELECT date,\n       {sep.join(shares)}\n"
        "FROM day_totals"
        + (
            "\nWHERE CASE WHEN top_count > :max_count THEN raise_error(concat("
            "'passenger_count above the largest bucket ', :max_count, ': found ', top_count)) ELSE true END"
            if check_max
            else ""
        )
    )


LARGEST_COUNT = "SELECT max(passenger_count) AS m FROM IDENTIFIER(:summary)"


def daily_profile_sql(
    spark: SparkSession,
    trips: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    max_count: int | None = None,
    cap: int = DEFAULT_BUCKET_CAP,
    view: str = "trips",
) -> DataFrame:
    """Per day, decimal shares and extreme amounts for unknown and each count 0..M, via SQL.

    Two statements: the first summarises the trips view per (day, count);
    that summary is written once to the shared checkpoint folder and named
    ``<view>_day_counts``. ``M`` (unless given) and the wide row are both
    read from it, so the trips are scanned once. ``M`` decides the second
    statement's columns. Rows come in no particular order.
    """
    register_trips(trips, view)
    window = {"view": view, "start_date": as_date(start), "end_date": as_date(end)}
    summary = spark.sql(statement("daily_count_extremes"), args=window)
    if max_count is None and can_materialise(spark):
        summary = summary.checkpoint(eager=True)
    summary_view = f"{view}_day_counts"
    summary.createOrReplaceTempView(summary_view)
    if max_count is None:
        max_count = spark.sql(LARGEST_COUNT, args={"summary": summary_view}).first()["m"]
        return spark.sql(profile_statement(dynamic_buckets(max_count, cap)), args={"summary": summary_view})
    statement_text = profile_statement(dynamic_buckets(max_count, cap), check_max=True)
    return spark.sql(statement_text, args={"summary": summary_view, "max_count": max_count})
