"""The combined trips table and the report on late feed messages."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import data_dir
from helpers import duck_rows, spark_rows

from ridebuckets import catalog
from ridebuckets.plans import archive, expected, lateness
from ridebuckets.sources.tables import load_table
from ridebuckets.sources.trip_csv import TRIP_CSV_COLUMNS, csv_scan

HEADER = "VendorID,tpep_pickup_datetime,total_amount"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lateness_matches_sql(spark, duck_for, folder):
    got = catalog.feed_lateness_report(spark, data_dir(folder))
    assert spark_rows(got) == duck_rows(duck_for(data_dir(folder)), expected.FEED_LATENESS)


def test_lateness_ends_complete(spark, small_dir):
    rows = catalog.feed_lateness_report(spark, small_dir).orderBy("date", "days_waited").collect()
    last = {r["date"]: r for r in rows}
    assert all(r["percentage_so_far"] == 100.0 and r["largest_share_error"] in (0.0, None) for r in last.values())
    assert lateness.feed_lateness(load_table(spark, small_dir, "trip_feed").limit(0)).collect() == []


def test_archive_holds_every_delivery(spark, small_dir, tmp_path):
    tables = [load_table(spark, small_dir, name) for name in ("trips", "trip_csv", "trip_csv_mixed")]
    got = archive.write_trip_archive(*tables, str(tmp_path / "once"))
    names = [c.name for c in TRIP_CSV_COLUMNS]
    assert got.columns == ["date", *names, "copies"]
    assert got.select(*names).distinct().count() == got.count()
    typed = Counter(map(str, (tuple(r) for r in tables[0].select(*names).collect())))
    typed += Counter(map(str, (tuple(r) for r in csv_scan(tables[1]).collect())))
    found = {str(tuple(r)[1:-1]): r["copies"] for r in got.collect()}
    assert all(found[row.replace("-0.0", "0.0")] >= n for row, n in typed.items() if "-0.0" not in row)
    assert (tmp_path / "once" / "date=2025-01-15").is_dir()
    # A table given twice changes the copies alone.
    twice = archive.combined_trips(tables[0].unionByName(tables[0]), *tables[1:])
    assert spark_rows(twice.drop("copies")) == spark_rows(got.drop("copies"))


def test_archive_of_odd_trips(spark, tmp_path):
    """Made-up trips: equal ones from a typed table and two kinds of file, zeros of both signs, NaN and no pickup time."""
    header = ",".join(c.header for c in TRIP_CSV_COLUMNS)
    typed = spark.createDataFrame(
        [(1, "2025-01-05 10:00:00", 0.0), (1, "2025-01-05 10:00:00", -0.0), (2, None, float("nan")), (2, None, float("nan"))],
        "vendor_id int, tpep_pickup_datetime string, total_amount double",
    ).selectExpr(
        *[
            f"CAST({c.name if c.name in ('vendor_id', 'tpep_pickup_datetime', 'total_amount') else 'NULL'} AS "
            f"{ {'time': 'timestamp_ntz', 'whole': 'int', 'string': 'string'}.get(c.kind, c.kind)}) AS {c.name}"
            for c in TRIP_CSV_COLUMNS
        ]
    )
    fields = ["1", "2025-01-05 10:00:00", *[""] * 14, "-0.0", ""]
    of = lambda name, texts: spark.createDataFrame([(name, n, t) for n, t in enumerate(texts, 1)], "file_name string, line_no bigint, line string")
    usual, mixed = of("a.csv", [header, ",".join(fields)]), of("b.csv", [HEADER, "1,2025-01-05 10:00:00,0", "bad"])
    got = archive.write_trip_archive(typed, usual, mixed, str(tmp_path / "odd"))
    assert sorted((str(r["date"]), str(r["total_amount"]), r["copies"]) for r in got.collect()) == [("2025-01-05", "0.0", 4), ("None", "nan", 2)]
    nothing = archive.write_trip_archive(typed.limit(0), usual.limit(0), mixed.limit(0), str(tmp_path / "none"))
    assert nothing.collect() == []
