"""The Parquet sink's file layout, and the physical plans of the core reports."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from ridebuckets import catalog
from ridebuckets.operators.quantiles import bucket_quantiles
from ridebuckets.plans import reports
from ridebuckets.sources.parquet_sink import write_report
from ridebuckets.sources.tables import trips


def _days(spark, n):
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(n)]
    return spark.createDataFrame(rows, "date date, value double")


def _files(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


@pytest.mark.parametrize("rows,files,want", [(0, 2, 1), (1, 2, 1), (2, 2, 2), (31, 2, 2), (31, 5, 5), (3, 5, 3)])
def test_file_count_and_order(spark, tmp_path, rows, files, want):
    out = str(tmp_path / "report")
    back = write_report(_days(spark, rows), out, files)
    assert back.count() == rows
    names = _files(out)
    assert len(names) == want
    ranges = []
    for name in names:
        dates = pq.read_table(os.path.join(out, name)).column("date").to_pylist()
        assert dates == sorted(dates)
        if dates:
            ranges.append((dates[0], dates[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert back.dtypes == [("date", "date"), ("value", "double")]


def test_existing_folder_fails_and_is_kept(spark, tmp_path):
    out = str(tmp_path / "report")
    write_report(_days(spark, 5), out)
    before = _files(out)
    with pytest.raises(FileExistsError):
        write_report(_days(spark, 9), out)
    assert _files(out) == before
    assert write_report(_days(spark, 9), out, mode="overwrite").count() == 9


def test_parquet_sink_query_returns_daily_share(spark, small_dir, tmp_path):
    out = str(tmp_path / "sink")
    back = catalog.parquet_sink(spark, small_dir, output=out, files=3)
    assert sorted(back.collect()) == sorted(catalog.daily_share(spark, small_dir).collect())
    assert len(_files(out)) == 3


def test_monthly_job_folders(spark, small_dir, tmp_path):
    base = str(tmp_path / "months")
    rows = catalog.monthly_share_reports_job(spark, small_dir, base=base).collect()
    assert sorted(os.listdir(base)) == ["2025-01", "2025-02", "2025-03"]
    for month in ("2025-01", "2025-02", "2025-03"):
        assert len(_files(os.path.join(base, month))) == 2
    assert {r["date"].month for r in rows} == {1, 2, 3}
    with pytest.raises(FileExistsError):
        catalog.monthly_share_reports_job(spark, small_dir, base=base, first_month="2025-03")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_share_plan(spark, small_dir):
    df = reports.daily_share(trips(spark, small_dir))
    plan = _plan(df)
    # One aggregation shuffle, fed by a partial aggregate in every scan task.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    # The window reaches the Parquet reader; only the two used columns are read.
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:int>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_extremes_plan_reads_three_columns(spark, small_dir):
    plan = _plan(reports.daily_share_extremes(trips(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:int,total_amount:double>" in plan
    assert "Python" not in plan


def test_given_max_needs_no_extra_scan(spark, small_dir):
    df = reports.daily_profile_given_max(trips(spark, small_dir))
    assert _plan(df).count("FileScan parquet") == 1


def test_quantiles_within_rank_error(spark, small_dir):
    """Brute force: every reported quantile is a bucket amount of nearly the right rank."""
    t = trips(spark, small_dir)
    got = reports.daily_amount_quantiles(t).collect()
    from ridebuckets.operators.grouping import trips_in_window
    from ridebuckets.operators.quantiles import bucket_label

    w = trips_in_window(t, reports.DEFAULT_START, reports.DEFAULT_END)
    amounts = {}
    for r in w.select("date", bucket_label("passenger_count").alias("b"), "total_amount").collect():
        if r["b"] is not None and r["total_amount"] is not None:
            amounts.setdefault((r["date"], r["b"]), []).append(r["total_amount"])
    assert len(got) == len(amounts)
    for r in got:
        values = sorted(amounts[(r["date"], r["bucket"])])
        n = len(values)
        assert r["trips_with_amount"] == n
        for q, v in ((0.5, r["median_amount"]), (0.95, r["p95_amount"])):
            allowed = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not an amount of the bucket"
            assert min(abs(k - q * n) for k in ranks) <= allowed


def test_quantiles_of_a_hot_bucket(spark):
    """One bucket holding most rows still gets exact counts and close quantiles."""
    rows = [(dt.date(2025, 1, 1), 1, float(i)) for i in range(20000)] + [(dt.date(2025, 1, 1), 2, 5.0)]
    df = spark.createDataFrame(rows, "date date, passenger_count int, total_amount double").repartition(8)
    got = {r["bucket"]: r for r in bucket_quantiles(df).collect()}
    assert got["1p"]["trips_with_amount"] == 20000
    assert abs(got["1p"]["median_amount"] - 10000) <= 200
    assert got["2p"]["median_amount"] == 5.0
