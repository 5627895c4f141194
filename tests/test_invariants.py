"""Laws the reports obey on the small and the odd tables, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import spark_rows
from ridebuckets.operators.grouping import trips_in_window
from ridebuckets.plans import reports
from ridebuckets.sources.tables import trips

FIXED = ["percentage_null", "percentage_zero", "percentage_1p", "percentage_2p", "percentage_3p", "percentage_4p_plus"]
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def table(request, spark):
    return trips(spark, data_dir(request.param))


def test_shares_total_one_hundred(table):
    rows = reports.daily_share(table).collect()
    assert rows
    for r in rows:
        shares = [r[c] for c in FIXED]
        if shares[0] is not None:
            assert abs(sum(shares) - 100) <= 0.005 * len(shares) + 1e-9
    for r in reports.daily_profile(table).collect():
        shares = [v for k, v in r.asDict().items() if k.startswith("percentage_")]
        if shares[0] is not None:
            assert abs(sum(shares) - 100) <= 0.005 * len(shares) + 1e-9


def test_sentinel_equals_plain_shares_without_unknown_counts(table):
    w = trips_in_window(table, reports.DEFAULT_START, reports.DEFAULT_END)
    unknown_days = {r["date"] for r in w.filter(F.col("passenger_count").isNull()).select("date").distinct().collect()}
    plain = {r["date"]: r for r in reports.daily_share(table).collect()}
    sentinel = {r["date"]: r for r in reports.daily_share_null_sentinel(table).collect()}
    assert plain.keys() == sentinel.keys()
    for d in plain:
        if d not in unknown_days:
            assert plain[d] == sentinel[d]
        else:
            assert sentinel[d]["percentage_null"] is None or sentinel[d]["percentage_null"] <= 0


def test_true_and_summed_extremes_agree_on_single_count_buckets(table):
    true = {r["date"]: r for r in reports.daily_share_extremes(table).collect()}
    summed = {r["date"]: r for r in reports.daily_share_summed_extremes(table).collect()}
    for d, r in true.items():
        for s in ("null", "0", "1", "2", "3"):
            for m in ("maxP", "minP"):
                want = r[m + s]
                assert summed[d][m + s] == (0.0 if want is None else want)
        assert [r[c] for c in FIXED] == [summed[d][c] for c in FIXED]
        if r["maxPG3"] is not None:
            assert r["minPG3"] <= r["maxPG3"]


def test_results_do_not_depend_on_partitioning(spark, table):
    shuffled = table.repartition(7).orderBy(F.rand(seed=3))
    for report in (
        reports.daily_share_extremes,
        reports.daily_share_summed_extremes,
        reports.daily_trips_per_100_passengers,
        reports.zone_daily_share,
    ):
        assert spark_rows(report(shuffled)) == spark_rows(report(table)), report.__name__


def test_group_count_and_long_profile_laws(table):
    w = trips_in_window(table, reports.DEFAULT_START, reports.DEFAULT_END)
    per_day = {r["date"]: r["count"] for r in w.groupBy("date").count().collect()}
    counted = {}
    for r in reports.group_count_report(table).collect():
        counted[r["date"]] = counted.get(r["date"], 0) + r["trips_count"]
    assert counted == per_day
    m = reports.global_max_report(table).first()["max_passenger_count"]
    long_rows = reports.daily_bucket_profile_long(table).collect()
    by_day = {}
    for r in long_rows:
        by_day.setdefault(r["date"], []).append(r)
    for d, rows in by_day.items():
        assert len(rows) == m + 2
        n = sum(r["trips"] for r in rows)
        assert n <= per_day[d]
        shares = [r["share"] for r in rows if r["share"] is not None]
        if shares:
            assert abs(sum(shares) - 100) <= 0.005 * len(rows) + 1e-9


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_session_time_zone_changes_nothing(spark, zone):
    folder = data_dir("sf0.001")
    from ridebuckets import catalog

    queries = (catalog.daily_share, catalog.hourly_share, catalog.csv_scan, catalog.daily_share_extremes)
    before = {q.__name__: spark_rows(q(spark, folder)) for q in queries}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = {q.__name__: spark_rows(q(spark, folder)) for q in queries}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert after == before


def test_without_a_checkpoint_folder_results_are_the_same(spark, monkeypatch):
    """Sessions naming no shared folder recompute the small summaries instead of materialising them."""
    import ridebuckets.operators.profile as profile
    import ridebuckets.plans.sql_reports as sql_reports
    import ridebuckets.sources.trip_csv as trip_csv
    from ridebuckets import catalog

    folder = data_dir("odd")
    queries = (
        catalog.daily_profile,
        catalog.daily_profile_sql,
        catalog.daily_bucket_profile_long,
        catalog.pivot_dynamic,
        catalog.csv_scan,
    )
    with_folder = {q.__name__: spark_rows(q(spark, folder)) for q in queries}
    for module in (profile, sql_reports, trip_csv):
        monkeypatch.setattr(module, "can_materialise", lambda session: False)
    without = {q.__name__: spark_rows(q(spark, folder)) for q in queries}
    assert without == with_folder
