"""The named reports: presets of the bucket profile over a trips table.

Every function takes a DataFrame with at least ``tpep_pickup_datetime``
(``timestamp_ntz``), ``passenger_count`` and, for extremes,
``total_amount``, plus an inclusive window of pickup days. Days without
trips are absent. ``n`` is a bucket's trips that day and ``N`` the sum over
all buckets; shares are ``round(n / N * 100, 2)``, NULL when ``N`` is 0.

Reports whose width follows the data (one bucket per count up to the
largest ``M``) aggregate the trips once to a small per-(day, count)
summary, written to the shared checkpoint folder, and read ``M`` from it
unless the caller passes ``M``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridebuckets.functions.buckets import DEFAULT_BUCKET_CAP, FIXED_BUCKETS, check_bucket_cap, dynamic_buckets
from ridebuckets.functions.days import pickup_hour, pickup_month
from ridebuckets.operators.grouping import (
    global_max,
    group_count,
    group_count_extremes,
    group_sum,
    trips_in_window,
)
from ridebuckets.operators.ordering import first_rows, sort_by
from ridebuckets.operators.pivot import pivot_dynamic, pivot_fixed
from ridebuckets.operators.profile import ProfileSpec, bucket_profile, bucket_profile_long, dynamic_profile
from ridebuckets.operators.quantiles import bucket_quantiles

DEFAULT_START = _dt.date(2025, 1, 1)
DEFAULT_END = _dt.date(2025, 1, 31)
PICKUP = "tpep_pickup_datetime"
COUNT = "passenger_count"
AMOUNT = "total_amount"

SHARE = ProfileSpec()
SHARE_SENTINEL = ProfileSpec(null_bucket="sentinel")
SHARE_EXTREMES = ProfileSpec(extremes="true")
SHARE_SUMMED_EXTREMES = ProfileSpec(extremes="summed", empty_extreme="zero")


def _window(trips: DataFrame, start, end) -> DataFrame:
    return trips_in_window(trips, start, end, PICKUP)


# --- long summaries --------------------------------------------------------


def group_count_report(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Trips per (day, passenger count); NULL counts form their own group."""
    return group_count(_window(trips, start, end), ("date", COUNT))


def group_count_extremes_report(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Trips and extreme amounts per (day, passenger count), in day and count order."""
    out = group_count_extremes(_window(trips, start, end), ("date", COUNT), AMOUNT)
    return sort_by(out, ("date", COUNT))


def global_max_report(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row: the largest passenger count inside the window."""
    return global_max(_window(trips, start, end), COUNT, "max_passenger_count")


def group_sum_report(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Passengers carried per day; NULL when every count that day is NULL."""
    return group_sum(_window(trips, start, end), ("date",), COUNT, "passengers")


def pivot_fixed_report(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Trips per day in each fixed bucket, as ``trips_<bucket>`` columns."""
    return pivot_fixed(_window(trips, start, end), ("date",), COUNT)


def pivot_dynamic_report(
    trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, max_count: int | None = None, cap: int = DEFAULT_BUCKET_CAP
) -> DataFrame:
    """Trips and extreme amounts per day for NULL and every count 0..M."""
    return sort_by(pivot_dynamic(_window(trips, start, end), max_count, ("date",), COUNT, AMOUNT, cap))


# --- fixed-bucket share reports --------------------------------------------


def daily_share(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day, the percentage of trips with unknown, 0, 1, 2, 3 and 4+ passengers."""
    return bucket_profile(_window(trips, start, end), ("date",), SHARE, COUNT, AMOUNT)


def daily_share_null_sentinel(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The daily shares where unknown counts add a constant -1 instead of their trips.

    The unknown bucket's ``n`` is -1 on a day with any NULL count and 0
    otherwise, and ``N`` includes it: the unknown share turns negative (or
    0.0), the others grow, and a day with NULL counts and one other trip
    has ``N`` = 0 and NULL shares.
    """
    return bucket_profile(_window(trips, start, end), ("date",), SHARE_SENTINEL, COUNT, AMOUNT)


def daily_share_extremes(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily shares plus each bucket's highest and lowest amount (NULL if none)."""
    return bucket_profile(_window(trips, start, end), ("date",), SHARE_EXTREMES, COUNT, AMOUNT)


def daily_share_summed_extremes(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily shares plus, per bucket, the sum of each distinct count's extremes.

    Single-count buckets carry that count's extremes; the 4+ bucket adds
    up the maxima (and minima) of counts 4, 5, 6 and so on. A NULL extreme
    counts as 0 and an empty bucket gives 0.0.
    """
    return bucket_profile(_window(trips, start, end), ("date",), SHARE_SUMMED_EXTREMES, COUNT, AMOUNT)


def keyed_daily_share(trips: DataFrame, key: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily shares computed separately for each value of ``key`` (NULL included)."""
    return bucket_profile(_window(trips, start, end), (key, "date"), SHARE, COUNT, AMOUNT)


def zone_daily_share(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily shares per pickup zone."""
    return keyed_daily_share(trips, "pu_location_id", start, end)


def vendor_daily_share(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily shares per meter vendor."""
    return keyed_daily_share(trips, "vendor_id", start, end)


def hourly_share(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Shares per pickup hour (the window still applies to pickup days)."""
    w = _window(trips, start, end).withColumn("hour", pickup_hour(PICKUP))
    return bucket_profile(w, ("hour",), SHARE, COUNT, AMOUNT)


# --- dynamic-bucket reports ------------------------------------------------


def _dynamic_spec(max_count, cap, **kw) -> ProfileSpec:
    return ProfileSpec(buckets=dynamic_buckets(max_count, cap), extremes="true", **kw)


def daily_profile(
    trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, max_count: int | None = None, cap: int = DEFAULT_BUCKET_CAP
) -> DataFrame:
    """Per day, share and extreme amounts for unknown and each count 0..M, in date order.

    Shares are doubles; an empty bucket's extremes are 0.0.
    """
    w = _window(trips, start, end)
    out = dynamic_profile(
        w, ("date",), lambda m: _dynamic_spec(m, cap, empty_extreme="zero"), COUNT, AMOUNT, max_count, cap
    )
    return sort_by(out)


def daily_trips_per_100_passengers(
    trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, max_count: int | None = None, cap: int = DEFAULT_BUCKET_CAP
) -> DataFrame:
    """Per day and bucket 0..M: trips per 100 passengers carried that day.

    The divisor is the day's passenger total, not its trips, so the values
    need not add up to 100; it is NULL (and so is every value) when the
    day's counts are all NULL or sum to 0. Empty buckets have NULL extremes.
    """
    w = _window(trips, start, end)
    out = dynamic_profile(
        w, ("date",), lambda m: _dynamic_spec(m, cap, divisor="category_sum"), COUNT, AMOUNT, max_count, cap
    )
    return sort_by(out)


def passenger_profile_preview(
    trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, rows: int = 20, max_count: int | None = None
) -> DataFrame:
    """The first ``rows`` days of :func:`daily_trips_per_100_passengers`."""
    return first_rows(daily_trips_per_100_passengers(trips, start, end, max_count), ("date",), rows)


def daily_profile_given_max(
    trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, max_count: int = 9, cap: int = DEFAULT_BUCKET_CAP
) -> DataFrame:
    """The dynamic profile with ``M`` fixed by the caller: stable columns, no extra scan.

    More than ``cap`` buckets is refused up front; a trip in the window
    with a count above ``M`` fails the job with an error naming ``M`` and
    the count found, checked inside the same aggregation.
    """
    check_bucket_cap(max_count, cap)
    spec = _dynamic_spec(max_count, cap, empty_extreme="zero")
    out = bucket_profile(_window(trips, start, end), ("date",), spec, COUNT, AMOUNT, max_allowed=max_count)
    return sort_by(out)


def daily_bucket_profile_long(
    trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, cap: int = DEFAULT_BUCKET_CAP
) -> DataFrame:
    """The daily profile in long form: a row per (day, bucket), fixed width."""
    return bucket_profile_long(_window(trips, start, end), ("date",), COUNT, AMOUNT, cap)


def monthly_profile(
    trips: DataFrame,
    start=_dt.date(2025, 1, 1),
    end=_dt.date(2025, 3, 31),
    max_count: int | None = None,
    cap: int = DEFAULT_BUCKET_CAP,
) -> DataFrame:
    """The dynamic profile per calendar month (``month`` is its first day)."""
    w = _window(trips, start, end).withColumn("month", pickup_month(PICKUP))
    out = dynamic_profile(
        w, ("month",), lambda m: _dynamic_spec(m, cap, empty_extreme="zero"), COUNT, AMOUNT, max_count, cap
    )
    return sort_by(out, ("month",))


def daily_amount_quantiles(
    trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, accuracy: int = 1000
) -> DataFrame:
    """Median and 95th percentile amount per day and fixed bucket (approximate)."""
    return bucket_quantiles(_window(trips, start, end), ("date",), COUNT, AMOUNT, accuracy=accuracy)


__all__ = [
    "DEFAULT_END",
    "DEFAULT_START",
    "FIXED_BUCKETS",
    "daily_amount_quantiles",
    "daily_bucket_profile_long",
    "daily_profile",
    "daily_profile_given_max",
    "daily_share",
    "daily_share_extremes",
    "daily_share_null_sentinel",
    "daily_share_summed_extremes",
    "daily_trips_per_100_passengers",
    "global_max_report",
    "group_count_extremes_report",
    "group_count_report",
    "group_sum_report",
    "hourly_share",
    "keyed_daily_share",
    "monthly_profile",
    "passenger_profile_preview",
    "pivot_dynamic_report",
    "pivot_fixed_report",
    "vendor_daily_share",
    "zone_daily_share",
]
