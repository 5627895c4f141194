"""Row order, numbers of partitions, exact sums and the checks that name the largest count."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows, normalised, spark_rows
from ridebuckets import catalog
from ridebuckets.plans import expected, reports
from ridebuckets.sources.trip_csv import csv_scan, csv_trips_for_reports

TRIPS = "tpep_pickup_datetime timestamp_ntz, passenger_count int, total_amount double"


def test_sorted_steps_are_sorted(spark, small_dir):
    days = [r["date"] for r in catalog.sort_by_date(spark, small_dir).collect()]
    assert len(days) > 1 and days == sorted(days)
    keys = [(r["date"], -1 if r["passenger_count"] is None else r["passenger_count"]) for r in catalog.sort_multi_key(spark, small_dir).collect()]
    assert any(count == -1 for _, count in keys) and keys == sorted(keys)


def test_repartition_gives_two_parts(spark, small_dir):
    assert catalog.repartition_n(spark, small_dir).rdd.getNumPartitions() == 2


def test_summed_extremes_are_plain_double_sums(spark):
    day = dt.datetime(2025, 1, 5, 9)
    rows = [(day, 4, 0.1), (day, 5, 0.2), (day, 1, 1e21)]
    got = reports.daily_share_summed_extremes(spark.createDataFrame(rows, TRIPS)).first()
    assert (got["maxPG3"], got["maxP1"]) == (0.1 + 0.2, 1e21)


def test_error_names_the_largest_count_of_all_days(spark):
    rows = [(dt.datetime(2025, 1, 1 + i, 9), 10 + i, 1.0) for i in range(20)] + [(dt.datetime(2025, 1, 30), 50, 1.0)]
    with pytest.raises(Exception, match="above the largest bucket 9: found 50"):
        reports.daily_profile_given_max(spark.createDataFrame(rows, TRIPS).repartition(7)).collect()


def test_extreme_trips_match_the_extremes_report(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/trip_csv.parquet")
    report = {r["date"]: r for r in reports.daily_share_extremes(csv_trips_for_reports(lines)).collect()}
    found = catalog.extreme_trip_trace_job(spark, small_dir).collect()
    names = {"null": "null", "zero": "0", "1p": "1", "2p": "2", "3p": "3", "4p_plus": "G3"}
    seen = {(r["date"], r["bucket"], r["extreme"]) for r in found}
    for r in found:
        assert r["amount"] == report[r["date"]][f"{r['extreme']}P{names[r['bucket']]}"]
    for day, row in report.items():
        for bucket, name in names.items():
            for extreme in ("max", "min"):
                assert ((day, bucket, extreme) in seen) == (row[f"{extreme}P{name}"] is not None)


def test_reconciliation_totals(spark, small_dir, duck_for):
    got = catalog.feed_file_reconciliation_job(spark, small_dir)
    totals = got.agg(F.sum("file_trips"), F.sum("feed_trips"), F.sum("difference")).first()
    files = csv_scan(spark.read.parquet(f"{small_dir}/trip_csv.parquet")).count()
    trips = spark.read.parquet(f"{small_dir}/trip_feed.parquet").select("trip_uid").distinct().count()
    assert tuple(totals) == (files, trips, trips - files)
    assert spark_rows(got) == duck_rows(duck_for(small_dir), expected.FEED_FILE_RECONCILIATION)
    assert len(normalised(got.select("date", "passenger_count").distinct().collect())) == got.count()
