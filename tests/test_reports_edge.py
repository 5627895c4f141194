"""Golden rows for every report on the hand-checked edge table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edge_trips import END, START, day, edge_trips
from ridebuckets.plans import reports
from ridebuckets.plans.sql_reports import daily_profile_sql

N = None


def by_date(df):
    return {r["date"]: r for r in df.collect()}


def shares(row, names):
    return [row[n] for n in names]


FIXED = ["percentage_null", "percentage_zero", "percentage_1p", "percentage_2p", "percentage_3p", "percentage_4p_plus"]
DYN = ["percentage_null"] + [f"percentage_{i}p" for i in range(7)]


@pytest.fixture(scope="module")
def edge(spark):
    return edge_trips(spark)


def test_daily_share_golden(edge):
    rows = by_date(reports.daily_share(edge, START, END))
    assert sorted(rows) == [day(d) for d in ("2020-01-01", "2020-01-02", "2020-01-03", "2020-01-04", "2020-01-31")]
    assert shares(rows[day("2020-01-01")], FIXED) == [22.22, 11.11, 22.22, 11.11, 0.0, 33.33]
    assert shares(rows[day("2020-01-02")], FIXED) == [100.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert shares(rows[day("2020-01-03")], FIXED) == [50.0, 50.0, 0.0, 0.0, 0.0, 0.0]
    assert shares(rows[day("2020-01-04")], FIXED) == [N] * 6
    assert shares(rows[day("2020-01-31")], FIXED) == [0.0, 0.0, 0.0, 0.0, 100.0, 0.0]


def test_null_sentinel_golden(edge):
    rows = by_date(reports.daily_share_null_sentinel(edge, START, END))
    assert shares(rows[day("2020-01-01")], FIXED) == [-16.67, 16.67, 33.33, 16.67, 0.0, 50.0]
    assert shares(rows[day("2020-01-02")], FIXED) == [100.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert shares(rows[day("2020-01-03")], FIXED) == [N] * 6
    assert shares(rows[day("2020-01-04")], FIXED) == [N] * 6
    assert shares(rows[day("2020-01-31")], FIXED) == [0.0, 0.0, 0.0, 0.0, 100.0, 0.0]


def test_sentinel_never_negative_zero(spark):
    import datetime as dt

    from edge_trips import SCHEMA

    # One NULL count among many trips: the NULL share rounds to zero and must be +0.0.
    rows = [(dt.datetime(2020, 1, 1, 0, 0, i % 60), None if i == 0 else 1, 1.0) for i in range(1000)]
    out = reports.daily_share_null_sentinel(spark.createDataFrame(rows, SCHEMA), START, END).first()
    assert out["percentage_null"] == -0.1
    rows = [(dt.datetime(2020, 1, 1, 0, 0, 0), None, 1.0)] + [(dt.datetime(2020, 1, 1), 1, 1.0)] * 30000
    out = reports.daily_share_null_sentinel(spark.createDataFrame(rows, SCHEMA), START, END).first()
    assert out["percentage_null"] == 0.0 and str(out["percentage_null"]) == "0.0"


def test_true_extremes_golden(edge):
    r = by_date(reports.daily_share_extremes(edge, START, END))[day("2020-01-01")]
    got = [(r[f"maxP{s}"], r[f"minP{s}"]) for s in ("null", "0", "1", "2", "3", "G3")]
    assert got == [(40.0, 15.0), (7.5, 7.5), (10.0, -5.0), (20.0, 20.0), (N, N), (50.0, 12.0)]
    r3 = by_date(reports.daily_share_extremes(edge, START, END))[day("2020-01-03")]
    assert (r3["maxP0"], r3["minP0"]) == (N, N)


def test_summed_extremes_golden(edge):
    r = by_date(reports.daily_share_summed_extremes(edge, START, END))[day("2020-01-01")]
    got = [(r[f"maxP{s}"], r[f"minP{s}"]) for s in ("null", "0", "1", "2", "3", "G3")]
    assert got == [(40.0, 15.0), (7.5, 7.5), (10.0, -5.0), (20.0, 20.0), (0.0, 0.0), (80.0, 62.0)]
    assert shares(r, FIXED) == [22.22, 11.11, 22.22, 11.11, 0.0, 33.33]


def test_daily_profile_golden(edge):
    df = reports.daily_profile(edge, START, END)
    assert df.columns[:4] == ["date", "percentage_null", "maxPnull", "minPnull"]
    assert len(df.columns) == 1 + 3 * 8
    rows = df.collect()
    assert [r["date"] for r in rows] == sorted(r["date"] for r in rows)
    r = {x["date"]: x for x in rows}
    assert shares(r[day("2020-01-01")], DYN) == [22.22, 11.11, 22.22, 11.11, 0.0, 22.22, 0.0, 11.11]
    assert shares(r[day("2020-01-04")], DYN) == [N] * 8
    one = r[day("2020-01-01")]
    assert (one["maxP4"], one["minP4"], one["maxP6"], one["minP6"]) == (30.0, 12.0, 50.0, 50.0)
    assert (one["maxP3"], one["minP3"], one["maxP5"], one["minP5"]) == (0.0, 0.0, 0.0, 0.0)


def test_daily_profile_sql_matches_dataframe_form(spark, edge):
    sql = by_date(daily_profile_sql(spark, edge, START, END, view="edge_trips"))
    dfr = by_date(reports.daily_profile(edge, START, END))
    assert sql.keys() == dfr.keys()
    for d, row in sql.items():
        for c in row.asDict():
            if c.startswith("percentage_"):
                want = dfr[d][c]
                assert (row[c] is None and want is None) or float(row[c]) == want
            else:
                assert row[c] == dfr[d][c]
    assert str(daily_profile_sql(spark, edge, START, END, view="edge_trips").schema["percentage_1p"].dataType) == (
        "DecimalType(6,2)"
    )


def test_trips_per_100_passengers_golden(edge):
    r = by_date(reports.daily_trips_per_100_passengers(edge, START, END))
    assert shares(r[day("2020-01-01")], DYN) == [11.11, 5.56, 11.11, 5.56, 0.0, 11.11, 0.0, 5.56]
    assert shares(r[day("2020-01-02")], DYN) == [N] * 8
    assert shares(r[day("2020-01-03")], DYN) == [N] * 8
    assert shares(r[day("2020-01-04")], DYN) == [0.0] * 8
    assert shares(r[day("2020-01-31")], DYN) == [0.0, 0.0, 0.0, 0.0, 33.33, 0.0, 0.0, 0.0]
    one = r[day("2020-01-01")]
    assert (one["maxP3"], one["minP3"], one["maxP5"], one["minP5"]) == (N, N, N, N)


def test_preview_is_first_days(edge):
    out = reports.passenger_profile_preview(edge, START, END, rows=2).collect()
    assert [r["date"] for r in out] == [day("2020-01-01"), day("2020-01-02")]


def test_long_profile_golden(edge):
    rows = reports.daily_bucket_profile_long(edge, START, END).collect()
    per_day = {}
    for r in rows:
        per_day.setdefault(r["date"], {})[r["bucket"]] = r
    assert all(len(b) == 8 for b in per_day.values())
    first = per_day[day("2020-01-01")]
    assert first[None]["trips"] == 2 and first[None]["share"] == 22.22
    assert first[5]["trips"] == 0 and first[5]["max_amount"] is None and first[5]["share"] == 0.0
    assert (first[4]["max_amount"], first[4]["min_amount"]) == (30.0, 12.0)
    neg = per_day[day("2020-01-04")]
    assert all(v["trips"] == 0 and v["share"] is None for v in neg.values())
    for d, b in per_day.items():
        counted = sum(v["trips"] for v in b.values())
        assert counted == {"2020-01-01": 9, "2020-01-02": 1, "2020-01-03": 2, "2020-01-04": 0, "2020-01-31": 1}[str(d)]


def test_long_profile_cap(spark, edge):
    with pytest.raises(Exception, match="bucket cap of 5"):
        reports.daily_bucket_profile_long(edge, START, END, cap=5).collect()


def test_given_max(spark, edge):
    df = reports.daily_profile_given_max(edge, START, END, max_count=7)
    assert len(df.columns) == 1 + 3 * 9
    r = by_date(df)[day("2020-01-01")]
    assert r["percentage_7p"] == 0.0 and r["maxP7"] == 0.0
    with pytest.raises(Exception, match="largest bucket 5: found 6"):
        reports.daily_profile_given_max(edge, START, END, max_count=5).collect()
    with pytest.raises(ValueError, match="bucket cap of 10"):
        reports.daily_profile_given_max(edge, START, END, max_count=9, cap=10)


def test_outside_window_never_widens(edge):
    assert reports.global_max_report(edge, START, END).first()["max_passenger_count"] == 6


def test_long_summaries(edge):
    rows = reports.group_count_extremes_report(edge, START, END).collect()
    assert [(r["date"], r["passenger_count"]) for r in rows][:3] == [
        (day("2020-01-01"), None),
        (day("2020-01-01"), 0),
        (day("2020-01-01"), 1),
    ]
    first_null = rows[0]
    assert (first_null["trips_count"], first_null["max_amount"], first_null["min_amount"]) == (2, 40.0, 15.0)
    zero3 = [r for r in rows if r["date"] == day("2020-01-03") and r["passenger_count"] == 0][0]
    assert (zero3["trips_count"], zero3["max_amount"]) == (1, None)
    sums = {r["date"]: r["passengers"] for r in reports.group_sum_report(edge, START, END).collect()}
    assert sums[day("2020-01-01")] == 18 and sums[day("2020-01-02")] is None and sums[day("2020-01-04")] == -1
    piv = by_date(reports.pivot_fixed_report(edge, START, END))
    assert [piv[day("2020-01-04")][c] for c in piv[day("2020-01-04")].asDict() if c != "date"] == [0] * 6
    assert piv[day("2020-01-01")]["trips_4p_plus"] == 3


def test_pivot_dynamic_gaps(edge):
    r = by_date(reports.pivot_dynamic_report(edge, START, END))[day("2020-01-01")]
    assert r["trips_5p"] == 0 and r["maxP5"] is None and r["trips_4p"] == 2


def test_empty_and_all_null_inputs(spark, edge):
    empty = edge.filter(F.lit(False))
    assert reports.daily_share(empty, START, END).count() == 0
    assert reports.daily_profile(empty, START, END).columns == ["date", "percentage_null", "maxPnull", "minPnull"]
    nulls = edge.withColumn("passenger_count", F.lit(None).cast("int"))
    df = reports.daily_trips_per_100_passengers(nulls, START, END)
    assert df.columns == ["date", "percentage_null", "maxPnull", "minPnull"]
    assert all(r["percentage_null"] is None for r in df.collect())


def test_float_counts_and_fraction(spark, edge):
    floats = edge.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    assert reports.daily_profile(floats, START, END).collect() == reports.daily_profile(edge, START, END).collect()
    frac = floats.withColumn("passenger_count", F.when(F.col("passenger_count") == 2, 1.5).otherwise(F.col("passenger_count")))
    with pytest.raises(ValueError, match="not whole numbers"):
        reports.daily_profile(frac, START, END)


def test_outlier_count_hits_the_cap(edge):
    outlier = edge.withColumn(
        "passenger_count", F.when(F.col("passenger_count") == 6, 100000).otherwise(F.col("passenger_count"))
    )
    with pytest.raises(ValueError, match="bucket cap of 100"):
        reports.daily_profile(outlier, START, END)


def test_string_times_give_same_answers(edge):
    text = edge.withColumn("tpep_pickup_datetime", F.date_format("tpep_pickup_datetime", "yyyy-MM-dd HH:mm:ss"))
    assert sorted(reports.daily_share(text, START, END).collect()) == sorted(
        reports.daily_share(edge, START, END).collect()
    )


def test_rounding_tie(spark):
    import datetime as dt

    from edge_trips import SCHEMA

    rows = [(dt.datetime(2020, 1, 5, 10), 1 if i < 23 else 2, 1.0) for i in range(160)]
    out = reports.daily_share(spark.createDataFrame(rows, SCHEMA), START, END).first()
    assert out["percentage_1p"] == 14.37
    assert out["percentage_2p"] == 85.63


def test_hourly_and_keyed_shares(spark, edge):
    hours = reports.hourly_share(edge, START, END)
    assert str(hours.schema["hour"].dataType) == "TimestampNTZType()"
    keyed = edge.withColumn("vendor_id", F.lit(2))
    per_vendor = reports.vendor_daily_share(keyed, START, END).drop("vendor_id")
    assert sorted(per_vendor.collect()) == sorted(reports.daily_share(edge, START, END).collect())


def test_steps_on_edge_rows(spark, edge):
    from ridebuckets.plans import steps

    text = edge.withColumn("tpep_pickup_datetime", F.date_format("tpep_pickup_datetime", "yyyy-MM-dd HH:mm:ss"))
    assert sorted(r["date"] for r in steps.pickup_days(text).collect() if r["date"]) == sorted(
        r["date"] for r in steps.pickup_days(edge).collect() if r["date"]
    )
    odd_text = edge.withColumn("tpep_pickup_datetime", F.lit("2020-01-01T10:00:00"))
    assert all(r["date"] is None for r in steps.pickup_days(odd_text).collect())
    by_if = sorted(steps.bucket_names_sql_if(edge, START, END).collect(), key=str)
    by_when = sorted(steps.bucket_names_when(edge, START, END).collect(), key=str)
    assert by_if == by_when
    names = {(r["passenger_count"], r["bucket"]) for r in by_when}
    assert (None, "null") in names and (-1, None) in names and (6, "4p_plus") in names
    flags = [r for r in steps.bucket_flags(edge, START, END).collect() if r["passenger_count"] is None]
    assert all(r["in_null"] and not r["in_zero"] and not r["in_4p_plus"] for r in flags)
    totals = {r["date"]: r["trips_total"] for r in steps.bucket_totals(edge, START, END).collect()}
    assert totals[day("2020-01-01")] == 9 and totals[day("2020-01-04")] == 0
    dec = {r["date"]: r for r in steps.decimal_shares(edge, START, END).collect()}
    assert str(dec[day("2020-01-01")]["percentage_4p_plus"]) == "33.33"
    assert dec[day("2020-01-04")]["percentage_null"] is None
    assert [r["date"] for r in steps.first_days(edge, START, END, n=2).collect()] == [
        day("2020-01-01"),
        day("2020-01-02"),
    ]


def test_fixed_width_below_the_data_fails(spark, edge):
    from ridebuckets.plans.sql_reports import daily_profile_sql

    for build in (
        lambda: reports.daily_profile(edge, START, END, max_count=5),
        lambda: reports.daily_trips_per_100_passengers(edge, START, END, max_count=5),
        lambda: reports.pivot_dynamic_report(edge, START, END, max_count=5),
        lambda: daily_profile_sql(spark, edge, START, END, max_count=5, view="edge_trips"),
    ):
        with pytest.raises(Exception, match="largest bucket 5: found 6"):
            build().collect()
    wide = by_date(reports.daily_profile(edge, START, END, max_count=7))
    assert wide[day("2020-01-01")]["percentage_7p"] == 0.0
    sql_wide = by_date(daily_profile_sql(spark, edge, START, END, max_count=6, view="edge_trips"))
    assert float(sql_wide[day("2020-01-01")]["percentage_6p"]) == 11.11
