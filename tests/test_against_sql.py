"""Each query equals its DuckDB statement on the small and the odd tables.

The statements in :mod:`ridebuckets.plans.expected` say what a query
returns in plain SQL; here DuckDB runs them over the same Parquet files
and the Spark results must match row for row (order aside), with the
same column names.
"""

from __future__ import annotations

import pytest

from conftest import data_dir
from helpers import assert_same_rows, duck_columns, duck_rows, spark_rows
from ridebuckets import catalog
from ridebuckets.plans import expected

CASES = {
    "daily_share": (catalog.daily_share, expected.DAILY_SHARE),
    "daily_share_null_sentinel": (catalog.daily_share_null_sentinel, expected.DAILY_SHARE_NULL_SENTINEL),
    "daily_share_extremes": (catalog.daily_share_extremes, expected.DAILY_SHARE_EXTREMES),
    "daily_share_summed_extremes": (catalog.daily_share_summed_extremes, expected.DAILY_SHARE_SUMMED_EXTREMES),
    "daily_share_sql": (catalog.daily_share_sql, expected.DAILY_SHARE),
    "zone_daily_share": (catalog.zone_daily_share, expected.ZONE_DAILY_SHARE),
    "vendor_daily_share": (catalog.vendor_daily_share, expected.VENDOR_DAILY_SHARE),
    "hourly_share": (catalog.hourly_share, expected.HOURLY_SHARE),
    "daily_profile_given_max": (catalog.daily_profile_given_max, expected.DAILY_PROFILE_GIVEN_MAX),
    "daily_bucket_profile_long": (catalog.daily_bucket_profile_long, expected.DAILY_BUCKET_PROFILE_LONG),
    "group_count": (catalog.group_count, expected.GROUP_COUNT),
    "group_count_extremes": (catalog.group_count_extremes, expected.GROUP_COUNT_EXTREMES),
    "global_max": (catalog.global_max, expected.GLOBAL_MAX),
    "group_sum": (catalog.group_sum, expected.GROUP_SUM),
    "pivot_fixed": (catalog.pivot_fixed, expected.PIVOT_FIXED),
    "csv_scan": (catalog.csv_scan, expected.CSV_SCAN),
    "csv_line_quarantine": (catalog.csv_line_quarantine, expected.CSV_LINE_QUARANTINE),
    "csv_quarantine_summary": (catalog.csv_quarantine_summary, expected.CSV_QUARANTINE_SUMMARY),
    "trip_csv_ingest": (catalog.trip_csv_ingest, expected.TRIP_CSV_INGEST),
    "share_report_job": (catalog.share_report_job, expected.SHARE_REPORT_JOB),
    "share_report_sentinel_job": (catalog.share_report_sentinel_job, expected.SHARE_REPORT_SENTINEL_JOB),
    "extremes_report_job": (catalog.extremes_report_job, expected.EXTREMES_REPORT_JOB),
    "summed_extremes_report_job": (catalog.summed_extremes_report_job, expected.SUMMED_EXTREMES_REPORT_JOB),
    "monthly_share_reports_job": (catalog.monthly_share_reports_job, expected.MONTHLY_SHARE_REPORTS_JOB),
    "parquet_sink": (catalog.parquet_sink, expected.DAILY_SHARE),
    "to_day": (catalog.to_day, expected.PICKUP_DAYS),
    "derive_column": (catalog.derive_column, expected.WITH_PICKUP_DAY),
    "date_range_filter": (catalog.date_range_filter, expected.WINDOW_TRIPS),
    "project_alias": (catalog.project_alias, expected.PROFILE_COLUMNS),
    "bucket_predicates": (catalog.bucket_predicates, expected.BUCKET_FLAGS),
    "conditional_sql_if": (catalog.conditional_sql_if, expected.BUCKET_NAMES),
    "conditional_when": (catalog.conditional_when, expected.BUCKET_NAMES),
    "regroup_sum": (catalog.regroup_sum, expected.TRIPS_PER_DAY),
    "conditional_count": (catalog.conditional_count, expected.CONDITIONAL_COUNTS),
    "conditional_extremes": (catalog.conditional_extremes, expected.CONDITIONAL_EXTREMES),
    "sort_by_date": (catalog.sort_by_date, expected.DAILY_SHARE),
    "sort_multi_key": (catalog.sort_multi_key, expected.GROUP_COUNT),
    "repartition_n": (catalog.repartition_n, expected.DAILY_SHARE),
    "first_rows": (catalog.first_rows, expected.FIRST_DAYS),
    "row_total": (catalog.row_total, expected.BUCKET_TOTALS),
    "percent_of_total": (catalog.percent_of_total, expected.UNROUNDED_SHARES),
    "round_double": (catalog.round_double, expected.DAILY_SHARE),
    "cast_decimal": (catalog.cast_decimal, expected.DECIMAL_SHARES),
    "temp_view": (catalog.temp_view, expected.ALL_TRIPS),
    "sql_over_views": (catalog.sql_over_views, expected.TRIPS_PER_DAY),
    "feed_dedup_stream": (catalog.feed_dedup_stream, expected.FEED_DEDUP),
    "daily_share_stream": (catalog.daily_share_stream, expected.DAILY_SHARE_FEED),
    "daily_extremes_stream": (catalog.daily_extremes_stream, expected.DAILY_EXTREMES_FEED),
    "daily_count_extremes_stream": (catalog.daily_count_extremes_stream, expected.DAILY_COUNT_EXTREMES_FEED),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck_for, name, folder):
    run, statement = CASES[name]
    path = data_dir(folder)
    con = duck_for(path)
    df = run(spark, path)
    assert df.columns == duck_columns(con, statement)
    assert_same_rows(spark_rows(df), duck_rows(con, statement), name)


def test_report_jobs_over_csv_equal_reports_over_typed_csv(spark, small_dir):
    """A CSV job returns the report computed over the trips csv_scan types."""
    from ridebuckets.plans import reports
    from ridebuckets.sources.tables import trip_csv
    from ridebuckets.sources.trip_csv import csv_trips_for_reports

    trips = csv_trips_for_reports(trip_csv(spark, small_dir))
    for job, report in [
        (catalog.profile_report_job, reports.daily_profile),
        (catalog.passenger_profile_preview_job, reports.passenger_profile_preview),
    ]:
        assert spark_rows(job(spark, small_dir)) == spark_rows(report(trips))
    sql_rows = spark_rows(catalog.profile_report_sql_job(spark, small_dir))
    assert sql_rows == spark_rows(reports.daily_profile(trips))


DYNAMIC = {
    "daily_profile": (catalog.daily_profile, {}),
    "daily_profile_sql": (catalog.daily_profile_sql, {}),
    "daily_trips_per_100_passengers": (
        catalog.daily_trips_per_100_passengers,
        {"divisor": "passengers", "empty_extreme": "null"},
    ),
    "pivot_dynamic": (catalog.pivot_dynamic, {"empty_extreme": "null", "layout": "pivot"}),
    "monthly_profile": (
        catalog.monthly_profile,
        {
            "end": "2025-03-31",
            "key": "month",
            "key_expr": "CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)",
        },
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(DYNAMIC))
def test_dynamic_report_matches_sql_for_its_width(spark, duck_for, name, folder):
    """Reports whose width follows the data equal a statement written for the largest count found."""
    run, options = DYNAMIC[name]
    path = data_dir(folder)
    con = duck_for(path)
    end = options.get("end", "2025-01-31")
    m = con.execute(expected.largest_count_statement(end=end)).fetchone()[0]
    statement = expected.dynamic_statement(m, **options)
    df = run(spark, path)
    assert df.columns == duck_columns(con, statement)
    assert_same_rows(spark_rows(df), duck_rows(con, statement), name)


def test_csv_profile_jobs_match_sql(spark, duck_for, small_dir):
    con = duck_for(small_dir)
    m = con.execute(expected.over_csv(expected.largest_count_statement())).fetchone()[0]
    statement = expected.over_csv(expected.dynamic_statement(m))
    for job in (catalog.profile_report_job, catalog.profile_report_sql_job):
        assert_same_rows(spark_rows(job(spark, small_dir)), duck_rows(con, statement), job.__name__)


def test_preview_job_matches_sql(spark, duck_for, small_dir):
    con = duck_for(small_dir)
    m = con.execute(expected.over_csv(expected.largest_count_statement())).fetchone()[0]
    per_100 = expected.dynamic_statement(m, divisor="passengers", empty_extreme="null")
    statement = expected.over_csv(f"SELECT * FROM ({per_100}) ORDER BY date LIMIT 20")
    got = catalog.passenger_profile_preview_job(spark, small_dir)
    assert got.columns == duck_columns(con, statement)
    assert_same_rows(spark_rows(got), duck_rows(con, statement), "passenger_profile_preview_job")
