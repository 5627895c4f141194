"""Small pure helpers: month windows, bucket lists, the day window."""

from __future__ import annotations

import datetime as dt

import pytest

from ridebuckets.functions.buckets import FIXED_BUCKETS, check_bucket_cap, dynamic_buckets
from ridebuckets.functions.days import as_date, within_days
from ridebuckets.plans.jobs import month_windows


def test_month_windows_cross_a_year_end():
    got = month_windows("2024-11", "2025-02")
    assert [m for m, _, _ in got] == ["2024-11", "2024-12", "2025-01", "2025-02"]
    assert got[1][1:] == (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    assert got[3][2] == dt.date(2025, 2, 28)
    assert month_windows("2024-02", "2024-02")[0][2] == dt.date(2024, 2, 29)
    with pytest.raises(ValueError):
        month_windows("2025-03", "2025-01")


def test_bucket_lists():
    assert [b.share for b in dynamic_buckets(None)] == ["null"]
    assert [b.share for b in dynamic_buckets(-3)] == ["null"]
    assert [b.share for b in dynamic_buckets(2)] == ["null", "0p", "1p", "2p"]
    assert check_bucket_cap(98) == 100
    with pytest.raises(ValueError, match="bucket cap of 100"):
        check_bucket_cap(99)
    assert [b.extreme for b in FIXED_BUCKETS] == ["null", "0", "1", "2", "3", "G3"]
    assert FIXED_BUCKETS[-1].sql_predicate("c") == "c >= 4"


def test_window_arguments():
    assert as_date("2025-01-31") == dt.date(2025, 1, 31)
    assert as_date(dt.datetime(2025, 1, 31, 23, 59)) == dt.date(2025, 1, 31)
    with pytest.raises(ValueError, match="before its start"):
        within_days("tpep_pickup_datetime", "2025-02-01", "2025-01-01")
