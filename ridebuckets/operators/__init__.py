"""Grouping, pivoting, ordering and the general bucket profile."""

from ridebuckets.operators.grouping import (
    global_max,
    group_count,
    group_count_extremes,
    group_sum,
    largest_count,
    regroup_sum,
    trips_in_window,
)
from ridebuckets.operators.ordering import first_rows, repartition_n, sort_by, write_order
from ridebuckets.operators.pivot import pivot_dynamic, pivot_fixed
from ridebuckets.operators.profile import (
    ProfileSpec,
    bucket_profile,
    bucket_profile_long,
    long_summary,
    shape_profile,
    spread_buckets,
)
from ridebuckets.operators.quantiles import bucket_label, bucket_quantiles

__all__ = [
    "ProfileSpec",
    "bucket_label",
    "bucket_profile",
    "bucket_profile_long",
    "bucket_quantiles",
    "first_rows",
    "global_max",
    "group_count",
    "group_count_extremes",
    "group_sum",
    "largest_count",
    "long_summary",
    "pivot_dynamic",
    "pivot_fixed",
    "regroup_sum",
    "repartition_n",
    "shape_profile",
    "sort_by",
    "spread_buckets",
    "trips_in_window",
    "write_order",
]
