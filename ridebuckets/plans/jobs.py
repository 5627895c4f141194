"""End-to-end jobs: delivered CSV lines in, ordered Parquet reports out.

Each job types the CSV lines (see :mod:`ridebuckets.sources.trip_csv`),
keeps pickup days in the window, computes a report and writes it with
:func:`ridebuckets.sources.parquet_sink.write_report` -- two files from two
rows up, one date range per file, failing if the folder exists. The rows
are returned as read back from the written folder, so nothing is computed
twice. Without an explicit output folder, a fresh one is made under the
cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import calendar
import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridebuckets.operators.grouping import first_messages, trips_in_window
from ridebuckets.operators.quantiles import bucket_label
from ridebuckets.plans import reports
from ridebuckets.plans.reports import DEFAULT_END, DEFAULT_START
from ridebuckets.plans.sql_reports import daily_profile_sql
from ridebuckets.sources.parquet_sink import FAIL_MODES, write_report
from ridebuckets.sources.scratch import fresh_dir, path_exists
from ridebuckets.sources.trip_csv import classify_lines, csv_trips_for_reports, header_columns

Report = Callable[[DataFrame, object, object], DataFrame]


def csv_trips(lines: DataFrame) -> DataFrame:
    """Pickup time, passenger count and amount of every CSV trip line."""
    return csv_trips_for_reports(lines)


def report_job(
    spark: SparkSession,
    lines: DataFrame,
    report: Report,
    start=DEFAULT_START,
    end=DEFAULT_END,
    output: str | None = None,
    files: int = 2,
    mode: str = "errorifexists",
    name: str = "report",
) -> DataFrame:
    """Run ``report`` over the CSV trips and write it; returns the written rows."""
    out = output or fresh_dir(spark, name)
    return write_report(report(csv_trips(lines), start, end), out, files, mode)


def share_report_job(spark, lines, start=DEFAULT_START, end=DEFAULT_END, output=None, files=2, mode="errorifexists"):
    """Daily shares from CSV, written as Parquet."""
    return report_job(spark, lines, reports.daily_share, start, end, output, files, mode, "share_report")


def share_report_sentinel_job(
    spark, lines, start=DEFAULT_START, end=DEFAULT_END, output=None, files=2, mode="errorifexists"
):
    """Daily shares with the -1 unknown-count sentinel, from CSV to Parquet."""
    return report_job(
        spark, lines, reports.daily_share_null_sentinel, start, end, output, files, mode, "share_report_sentinel"
    )


def extremes_report_job(spark, lines, start=DEFAULT_START, end=DEFAULT_END, output=None, files=2, mode="errorifexists"):
    """Daily shares with each bucket's extreme amounts, from CSV to Parquet."""
    return report_job(spark, lines, reports.daily_share_extremes, start, end, output, files, mode, "extremes_report")


def summed_extremes_report_job(
    spark, lines, start=DEFAULT_START, end=DEFAULT_END, output=None, files=2, mode="errorifexists"
):
    """Daily shares with summed per-count extremes, from CSV to Parquet."""
    return report_job(
        spark, lines, reports.daily_share_summed_extremes, start, end, output, files, mode, "summed_extremes_report"
    )


def profile_report_job(spark, lines, start=DEFAULT_START, end=DEFAULT_END, output=None, files=2, mode="errorifexists"):
    """The dynamic daily profile (double shares, date order) from CSV to Parquet."""
    return report_job(spark, lines, reports.daily_profile, start, end, output, files, mode, "profile_report")


def profile_report_sql_job(
    spark, lines, start=DEFAULT_START, end=DEFAULT_END, output=None, files=2, mode="errorifexists", view="csv_trips"
):
    """The dynamic daily profile through SQL text (decimal shares) from CSV to Parquet."""

    def report(trips, s, e):
        return daily_profile_sql(spark, trips, s, e, view=view)

    return report_job(spark, lines, report, start, end, output, files, mode, "profile_report_sql")


def passenger_profile_preview_job(spark, lines, start=DEFAULT_START, end=DEFAULT_END, rows: int = 20):
    """The first ``rows`` days of trips per 100 passengers, from CSV."""
    return reports.passenger_profile_preview(csv_trips(lines), start, end, rows)


def month_windows(first_month: str, last_month: str) -> list[tuple[str, _dt.date, _dt.date]]:
    """``(yyyy-MM, first day, last day)`` for each month from first to last."""
    y, m = (int(x) for x in first_month.split("-"))
    ly, lm = (int(x) for x in last_month.split("-"))
    if (ly, lm) < (y, m):
        raise ValueError(f"last month {last_month} is before first month {first_month}")
    out = []
    while (y, m) <= (ly, lm):
        out.append((f"{y:04d}-{m:02d}", _dt.date(y, m, 1), _dt.date(y, m, calendar.monthrange(y, m)[1])))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_share_reports_job(
    spark: SparkSession,
    lines: DataFrame,
    first_month: str = "2025-01",
    last_month: str = "2025-03",
    base: str | None = None,
    files: int = 2,
    mode: str = "errorifexists",
) -> DataFrame:
    """Daily shares for each month, each written to ``base/yyyy-MM``.

    The CSV lines are read and aggregated once for the whole span: the
    daily rows are checkpointed to the shared folder, and each month's
    folder is written from that small table. Existing month folders are
    refused before anything is written. Returns the union of all months.
    """
    months = month_windows(first_month, last_month)
    base = (base or fresh_dir(spark, "monthly_share_reports")).rstrip("/")
    if mode in FAIL_MODES:
        taken = [f"{base}/{label}" for label, _, _ in months if path_exists(spark, f"{base}/{label}")]
        if taken:
            raise FileExistsError(f"output folders already exist: {', '.join(taken)}")
    days = reports.daily_share(csv_trips(lines), months[0][1], months[-1][2]).checkpoint(eager=True)
    written = None
    for label, lo, hi in months:
        month_rows = days.filter(days["date"].between(lo, hi))
        back = write_report(month_rows, f"{base}/{label}", files, mode)
        written = back if written is None else written.unionByName(back)
    return written


def extreme_trip_trace(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every CSV line whose amount is its day's and bucket's highest or lowest, ties included.

    The extremes are at most two values for each bucket of the window's
    days, so they are broadcast to the lines instead of sorting the lines.
    """
    typed = classify_lines(lines).where("_n_fields = _width")
    trips = typed.select("file_name", "line_no", "line", *header_columns())
    trips = trips_in_window(trips, start, end).select(
        "date", bucket_label().alias("bucket"), F.col("total_amount").alias("amount"), "file_name", "line_no", "line"
    )
    trips = trips.where("bucket IS NOT NULL AND amount IS NOT NULL")
    ends = trips.groupBy("date", "bucket").agg(F.max("amount").alias("max"), F.min("amount").alias("min"))
    extremes = ends.unpivot(["date", "bucket"], ["max", "min"], "extreme", "amount")
    return trips.join(F.broadcast(extremes), ["date", "bucket", "amount"]).select(
        "date", "bucket", "extreme", "file_name", F.col("line_no").cast("bigint").alias("line_no"), "amount", "line"
    )


def feed_file_reconciliation(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Trips per (day, passenger count) in the CSV files and in the feed; ``difference`` is feed minus files."""
    keys = [F.to_date("tpep_pickup_datetime").alias("date"), "passenger_count"]
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    files = csv_trips(lines).select(*keys, one.alias("file_trips"), none.alias("feed_trips"))
    sent = first_messages(feed).select(*keys, none.alias("file_trips"), one.alias("feed_trips"))
    both = files.unionByName(sent).groupBy("date", "passenger_count").agg(
        F.sum("file_trips").alias("file_trips"), F.sum("feed_trips").alias("feed_trips")
    )
    return both.withColumn("difference", F.col("feed_trips") - F.col("file_trips"))
