"""Every named query as a function of ``(spark, folder)``.

``folder`` holds the tables as Parquet (``trips.parquet``,
``trip_csv.parquet``, ``trip_feed.parquet``). Each function reads what it
needs from there and returns the query's result as a DataFrame with the
default parameters; keyword arguments override them. Queries that write
(the jobs, the sink and the streams) put their output in a fresh folder
under ``spark.checkpoint.dir`` unless told where.

This is the surface for running a query by name, e.g.::

    from ridebuckets import catalog
    catalog.daily_share(spark, "/data/taxi").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridebuckets.plans import archive, jobs, lateness, reports, sql_reports, steps
from ridebuckets.sources import any_header, tables
from ridebuckets.sources.parquet_sink import write_report
from ridebuckets.sources.scratch import fresh_dir
from ridebuckets.sources.trip_csv import csv_scan as _csv_scan
from ridebuckets.sources.trip_csv import ingest, quarantine_summary, read_ingest, write_ingest
from ridebuckets.streaming import feed as feed_streams


# --- reports over the typed trips -------------------------------------------


def daily_share(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per day, percentage of trips with unknown, 0, 1, 2, 3 and 4+ passengers."""
    return reports.daily_share(tables.trips(spark, folder), **kw)


def daily_share_null_sentinel(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares where unknown counts add a constant -1."""
    return reports.daily_share_null_sentinel(tables.trips(spark, folder), **kw)


def daily_share_extremes(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares with each bucket's most and least expensive trip."""
    return reports.daily_share_extremes(tables.trips(spark, folder), **kw)


def daily_share_summed_extremes(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares with summed per-count extremes for each bucket."""
    return reports.daily_share_summed_extremes(tables.trips(spark, folder), **kw)


def daily_profile(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Dynamic buckets 0..M per day, double shares, date order."""
    return reports.daily_profile(tables.trips(spark, folder), **kw)


def daily_profile_sql(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Dynamic buckets 0..M per day through SQL text, decimal shares."""
    return sql_reports.daily_profile_sql(spark, tables.trips(spark, folder), **kw)


def daily_trips_per_100_passengers(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per day and bucket 0..M, trips per 100 passengers carried."""
    return reports.daily_trips_per_100_passengers(tables.trips(spark, folder), **kw)


def daily_profile_given_max(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Dynamic profile with the largest bucket fixed by the caller (default 9)."""
    return reports.daily_profile_given_max(tables.trips(spark, folder), **kw)


def daily_bucket_profile_long(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Dynamic profile in long form: a row per day and bucket."""
    return reports.daily_bucket_profile_long(tables.trips(spark, folder), **kw)


def daily_share_sql(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares from SQL text over a named view of the trips."""
    return sql_reports.daily_share_sql(spark, tables.trips(spark, folder), **kw)


def zone_daily_share(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares per pickup zone."""
    return reports.zone_daily_share(tables.trips(spark, folder), **kw)


def vendor_daily_share(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares per meter vendor."""
    return reports.vendor_daily_share(tables.trips(spark, folder), **kw)


def hourly_share(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Shares per pickup hour."""
    return reports.hourly_share(tables.trips(spark, folder), **kw)


def monthly_profile(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Dynamic profile per calendar month, January to March 2025 by default."""
    return reports.monthly_profile(tables.trips(spark, folder), **kw)


def daily_amount_quantiles(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Median and 95th percentile amount per day and bucket."""
    return reports.daily_amount_quantiles(tables.trips(spark, folder), **kw)


def group_count(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Trips per (day, passenger count)."""
    return reports.group_count_report(tables.trips(spark, folder), **kw)


def group_count_extremes(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Trips and extreme amounts per (day, passenger count), sorted."""
    return reports.group_count_extremes_report(tables.trips(spark, folder), **kw)


def global_max(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The largest passenger count in the window, as one row."""
    return reports.global_max_report(tables.trips(spark, folder), **kw)


def group_sum(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Passengers carried per day."""
    return reports.group_sum_report(tables.trips(spark, folder), **kw)


def pivot_fixed(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Trips per day in each fixed bucket, one wide row per day."""
    return reports.pivot_fixed_report(tables.trips(spark, folder), **kw)


def pivot_dynamic(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Trips and extremes per day for unknown and each count 0..M."""
    return reports.pivot_dynamic_report(tables.trips(spark, folder), **kw)


def parquet_sink(
    spark: SparkSession, folder: str, output: str | None = None, files: int = 2, mode: str = "errorifexists"
) -> DataFrame:
    """Daily shares written as ordered Parquet; returns the rows read back."""
    out = output or fresh_dir(spark, "parquet_sink")
    return write_report(reports.daily_share(tables.trips(spark, folder)), out, files, mode)


# --- the building steps, each over the whole trips table ---------------------


def to_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip's pickup time and calendar day."""
    return steps.pickup_days(tables.trips(spark, folder))


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with its pickup day appended."""
    return steps.with_pickup_day(tables.trips(spark, folder))


def date_range_filter(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The trips whose pickup day is in the window, with that day."""
    return steps.window_trips(tables.trips(spark, folder), **kw)


def project_alias(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The window's trips under the names a bucket profile uses."""
    return steps.profile_columns(tables.trips(spark, folder), **kw)


def bucket_predicates(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per trip in the window, whether it falls in each fixed bucket."""
    return steps.bucket_flags(tables.trips(spark, folder), **kw)


def conditional_sql_if(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per trip in the window, its bucket's name, chosen with SQL if()."""
    return steps.bucket_names_sql_if(tables.trips(spark, folder), **kw)


def conditional_when(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per trip in the window, its bucket's name, chosen with when()."""
    return steps.bucket_names_when(tables.trips(spark, folder), **kw)


def regroup_sum(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Trips per day, summed again from the per-(day, count) summary."""
    return steps.trips_per_day(tables.trips(spark, folder), **kw)


def conditional_count(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per day, trips with an unknown count, with none and with passengers."""
    return steps.conditional_counts(tables.trips(spark, folder), **kw)


def conditional_extremes(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per day, extreme amounts of trips with an unknown count and with 4+."""
    return steps.conditional_extremes(tables.trips(spark, folder), **kw)


def sort_by_date(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The daily shares in date order."""
    return steps.daily_share_by_date(tables.trips(spark, folder), **kw)


def sort_multi_key(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Trips per (day, count) in day, then count order, NULL first."""
    return steps.group_count_by_date_and_count(tables.trips(spark, folder), **kw)


def repartition_n(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The daily shares spread round-robin over two partitions."""
    return steps.daily_share_spread(tables.trips(spark, folder), **kw)


def first_rows(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The first 20 days of the daily shares."""
    return steps.first_days(tables.trips(spark, folder), **kw)


def row_total(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per day, each fixed bucket's trips and their total."""
    return steps.bucket_totals(tables.trips(spark, folder), **kw)


def percent_of_total(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per day, each fixed bucket's share before rounding."""
    return steps.unrounded_shares(tables.trips(spark, folder), **kw)


def round_double(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per day, each fixed bucket's share rounded half up to 2 places."""
    return steps.rounded_shares(tables.trips(spark, folder), **kw)


def cast_decimal(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per day, each fixed bucket's share as decimal(6,2)."""
    return steps.decimal_shares(tables.trips(spark, folder), **kw)


def temp_view(spark: SparkSession, folder: str) -> DataFrame:
    """The trips named as a SQL view and read back through it."""
    return steps.trips_view(spark, tables.trips(spark, folder))


def sql_over_views(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Trips per day through chained SQL statements over views."""
    return steps.trips_per_day_sql(spark, tables.trips(spark, folder), **kw)


# --- the delivered CSV files ------------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip rows from the CSV lines, columns named as in the header."""
    return _csv_scan(tables.trip_csv(spark, folder))


def trip_csv_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Accepted CSV lines as a typed trips table; quarantined lines go beside it.

    Writes ``<output>/accepted`` (the trips) and ``<output>/quarantined``
    (the lines set aside, with their reason) as Parquet; returns the
    accepted rows read back.
    """
    out = (output or fresh_dir(spark, "trip_csv_ingest")).rstrip("/")
    write_ingest(tables.trip_csv(spark, folder), out)
    return read_ingest(spark, out)[0]


def csv_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """CSV data lines that cannot be read, with the reason."""
    return ingest(tables.trip_csv(spark, folder))[1]


def csv_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file: data lines, accepted lines and lines set aside per reason."""
    return quarantine_summary(tables.trip_csv(spark, folder))


def any_header_ingest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Trips from CSV files of any header in one typed table, further columns listed beside.

    Writes ``<output>/trips``, ``<output>/set_aside`` (lines with their
    reason) and ``<output>/files_without_header``; returns the trips.
    """
    out = output or fresh_dir(spark, "any_header_ingest")
    any_header.write_any_header_ingest(tables.load_table(spark, folder, "trip_csv_mixed"), out)
    return spark.read.parquet(f"{out}/trips")


def trip_archive_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All deliveries in one trips table without repeats, a folder per pickup day under ``output``."""
    deliveries = (tables.load_table(spark, folder, name) for name in ("trips", "trip_csv", "trip_csv_mixed"))
    return archive.write_trip_archive(*deliveries, output or fresh_dir(spark, "trip_archive"))


def feed_lateness_report(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """How complete each pickup day is after each day of waiting, for choosing the feed's lateness limit."""
    return lateness.feed_lateness(tables.trip_feed(spark, folder), **kw)


def csv_schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file and header field: its name, and how many of its values look like which type."""
    return any_header.schema_drift(tables.load_table(spark, folder, "trip_csv_mixed"))


def extreme_trip_trace_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The CSV lines behind each day's and bucket's highest and lowest amount."""
    return jobs.extreme_trip_trace(tables.trip_csv(spark, folder), **kw)


def feed_file_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per day and passenger count in the feed and in the CSV files, and the difference."""
    return jobs.feed_file_reconciliation(tables.trip_csv(spark, folder), tables.trip_feed(spark, folder))


def share_report_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares from the CSV files, written as two Parquet files."""
    return jobs.share_report_job(spark, tables.trip_csv(spark, folder), **kw)


def share_report_sentinel_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Sentinel daily shares from the CSV files, written as two Parquet files."""
    return jobs.share_report_sentinel_job(spark, tables.trip_csv(spark, folder), **kw)


def extremes_report_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares and extremes from the CSV files, written as two Parquet files."""
    return jobs.extremes_report_job(spark, tables.trip_csv(spark, folder), **kw)


def summed_extremes_report_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares and summed extremes from the CSV files, as two Parquet files."""
    return jobs.summed_extremes_report_job(spark, tables.trip_csv(spark, folder), **kw)


def profile_report_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Dynamic daily profile from the CSV files, written as two Parquet files."""
    return jobs.profile_report_job(spark, tables.trip_csv(spark, folder), **kw)


def profile_report_sql_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Dynamic daily profile through SQL from the CSV files, as two Parquet files."""
    return jobs.profile_report_sql_job(spark, tables.trip_csv(spark, folder), **kw)


def passenger_profile_preview_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """First 20 days of trips per 100 passengers, from the CSV files."""
    return jobs.passenger_profile_preview_job(spark, tables.trip_csv(spark, folder), **kw)


def monthly_share_reports_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares per month from the CSV files, each month in its own folder."""
    return jobs.monthly_share_reports_job(spark, tables.trip_csv(spark, folder), **kw)


# --- the trip feed, as a stream -----------------------------------------------


def feed_dedup_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Each trip of the feed once, with its first message, appended as it arrives."""
    return feed_streams.feed_dedup(spark, tables.table_path(folder, "trip_feed"), **kw)


def daily_share_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares kept current over the feed, each trip counted once."""
    return feed_streams.daily_shares_from_feed(spark, tables.table_path(folder, "trip_feed"), **kw)


def daily_extremes_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Daily shares and bucket extremes kept current over the feed."""
    return feed_streams.daily_shares_from_feed(spark, tables.table_path(folder, "trip_feed"), extremes=True, **kw)


def daily_count_extremes_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Trips and extremes per (day, passenger count) kept current over the feed."""
    return feed_streams.daily_count_extremes_from_feed(spark, tables.table_path(folder, "trip_feed"), **kw)
