"""Column expressions shared by every report."""

from ridebuckets.functions.buckets import (
    Bucket,
    FIXED_BUCKETS,
    NULL_BUCKET,
    check_bucket_cap,
    dynamic_buckets,
)
from ridebuckets.functions.days import (
    as_date,
    event_time,
    pickup_day,
    pickup_hour,
    pickup_month,
    to_day,
    wallclock,
    within_days,
)
from ridebuckets.functions.shares import (
    cast_decimal,
    pct,
    percent_of_total,
    round_double,
    row_total,
)

__all__ = [
    "Bucket",
    "FIXED_BUCKETS",
    "NULL_BUCKET",
    "as_date",
    "cast_decimal",
    "check_bucket_cap",
    "dynamic_buckets",
    "event_time",
    "pct",
    "percent_of_total",
    "pickup_day",
    "pickup_hour",
    "pickup_month",
    "round_double",
    "row_total",
    "to_day",
    "wallclock",
    "within_days",
]
