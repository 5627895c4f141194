"""How complete the trip feed's days are after each day of waiting.

A watermarked stream closes a day after a fixed lateness limit. This report shows what each limit would
cost: the trips still missing, and how far the day's shares would be off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridebuckets.functions.buckets import FIXED_BUCKETS
from ridebuckets.functions.shares import pct, row_total
from ridebuckets.operators.grouping import first_messages, trips_in_window
from ridebuckets.plans.reports import DEFAULT_END, DEFAULT_START

COLUMNS = ("trip_uid", "msg_id", "received_at", "tpep_pickup_datetime", "passenger_count")


def feed_lateness(feed: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per pickup day and days waited for trips to arrive: the trips so far, their part of all, and the largest error of a share.

    A trip counts once, by its first message. ``days_waited`` is negative for a message dated before the
    pickup. The trips are aggregated once per day and wait; the running sums read a few rows a day.
    """
    trips = trips_in_window(first_messages(feed, COLUMNS), start, end)
    waited = F.date_diff(F.to_date("received_at"), F.col("date")).alias("days_waited")
    names = [bucket.share for bucket in FIXED_BUCKETS]
    counts = trips.groupBy("date", waited).agg(
        F.count("*").alias("trips"),
        *[F.count_if(bucket.predicate(F.col("passenger_count"))).alias(bucket.share) for bucket in FIXED_BUCKETS],
    )
    day = Window.partitionBy("date")
    so_far = day.orderBy("days_waited").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.select(
        "date",
        "days_waited",
        *[F.sum(name).over(so_far).alias(f"{name}_so_far") for name in ("trips", *names)],
        *[F.sum(name).over(day).alias(f"{name}_all") for name in ("trips", *names)],
    )

    def share(name: str, when: str):
        return pct(f"{name}_{when}", row_total([f"{other}_{when}" for other in names]))

    errors = [F.abs(share(name, "so_far") - share(name, "all")) for name in names]
    return summed.select(
        "date",
        "days_waited",
        F.col("trips_so_far"),
        pct("trips_so_far", "trips_all").alias("percentage_so_far"),
        F.greatest(*errors).alias("largest_share_error"),
    )
