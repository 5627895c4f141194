"""Typing raw CSV trip lines: every dirty case the delivered files show.

The lines below are made up for the test; each one exercises one rule.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridebuckets.sources.trip_csv import (
    TRIP_CSV_COLUMNS,
    csv_scan,
    ingest,
    quarantine_summary,
    read_csv_files,
    read_ingest,
    write_ingest,
)

HEADER = ",".join(c.header for c in TRIP_CSV_COLUMNS)
GOOD = "2,2025-01-15 10:03:15,2025-01-15 10:20:00,1,2.5,1,N,132,48,1,12.5,1.0,0.5,3.0,0.0,0.3,17.3,2.5"

# (line_no, text, reason ingest gives it: None = accepted, "skip" = not a data line)
FILE_A = [
    (1, "﻿" + HEADER, "skip"),
    (2, GOOD, None),
    (3, "1,2025-01-16 08:00:00,2025-01-16 08:10:00,2.0,1.0,1,N,10,20,2,5.0,0,0.5,0,0,0.3,5.8,0", None),
    (4, '1, "2025-01-16 09:00:00" ,2025-01-16 09:10:00, 3 ,1.0,1,"N",10,20,2,5.0,0,0.5,0,0,0.3,  -12.50 ,0', None),
    (5, "1,2025-01-17 09:00:00,2025-01-17 09:10:00,1,1.0,1,N,10,20,2,5.0,0,0.5,0,0,0.3,N/A,0", "bad_value"),
    (6, "1,2025-01-15T10:03:15,2025-01-15 10:20:00,1,1.0,1,N,10,20,2,5.0,0,0.5,0,0,0.3,5.8,0", "pickup_time"),
    (7, "1,01/15/2025 10:03:15 AM,2025-01-15 10:20:00,1,1.0,1,N,10,20,2,5.0,0,0.5,0,0,0.3,5.8,0", "pickup_time"),
    (8, "1,,2025-01-15 10:20:00,1,1.0,1,N,10,20,2,5.0,0,0.5,0,0,0.3,5.8,0", "pickup_time"),
    (9, "1,2025-01-15 10:03:15,2025-01-15", "field_count"),
    (10, GOOD + ",surplus", "field_count"),
    (11, "", "skip"),
    (12, "   \r", "skip"),
    (13, HEADER, "skip"),
    (14, "lorem ipsum dolor sit amet " * 40, "field_count"),
    (15, GOOD, None),
    (16, "1,2025-01-18 09:00:00,2025-01-18 09:10:00,1.5,1.0,1,N,10,20,2,5.0,0,0.5,0,0,0.3,5.8,0", "bad_value"),
    (17, "1,2025-01-18 10:00:00,2025-01-18 10:10:00,,1.0,,,10,20,0,5.0,0,0.5,0,0,0.3,5.8,", None),
    (18, "x,2025-01-18 11:00:00,2025-01-18 11:10:00,1,1.0,1,N,10,20,2,5.0,0,0.5,0,0,0.3,5.8,0", "bad_value"),
    (19, "1,2025-02-30 11:00:00,2025-01-18 11:10:00,1,1.0,1,N,10,20,2,5.0,0,0.5,0,0,0.3,5.8,0", "pickup_time"),
]

# A March-style file: every line ends with a carriage return.
FILE_B = [
    (1, HEADER + "\r", "skip"),
    (2, GOOD.replace("2025-01-15", "2025-03-02") + "\r", None),
]

# A file whose header orders two columns differently: values bind by name.
SWAPPED = HEADER.replace("fare_amount", "@").replace("total_amount", "fare_amount").replace("@", "total_amount")
FILE_C = [
    (1, SWAPPED, "skip"),
    (2, "2,2025-01-20 10:00:00,2025-01-20 10:20:00,4,2.5,1,N,132,48,1,99.0,1.0,0.5,3.0,0.0,0.3,11.0,2.5", None),
]

FILES = {"a.csv": FILE_A, "b.csv": FILE_B, "c.csv": FILE_C}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, n, text) for name, lines in FILES.items() for n, text, _ in lines]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def expected_reasons():
    return {(name, n): r for name, lines in FILES.items() for n, _, r in lines if r != "skip"}


def test_scan_keeps_every_18_field_data_line(lines):
    rows = csv_scan(lines).collect()
    n18 = sum(
        1
        for name, ls in FILES.items()
        for n, text, r in ls
        if r != "skip" and len(text.lstrip("﻿").split(",")) == 18
    )
    assert len(rows) == n18
    assert [c for c in csv_scan(lines).columns] == [c.header for c in TRIP_CSV_COLUMNS]
    pickups = [r["tpep_pickup_datetime"] for r in rows]
    assert pickups.count(dt.datetime(2025, 1, 15, 10, 3, 15)) == 2  # the repeated line stays twice
    assert pickups.count(None) == 4  # ISO, US, missing and impossible dates


def test_scan_values(lines):
    rows = {(r["tpep_pickup_datetime"], r["total_amount"]): r for r in csv_scan(lines).collect()}
    padded = rows[(dt.datetime(2025, 1, 16, 9), -12.5)]
    assert padded["passenger_count"] == 3 and padded["store_and_fwd_flag"] == "N"
    assert rows[(dt.datetime(2025, 1, 16, 8), 5.8)]["passenger_count"] == 2
    assert rows[(dt.datetime(2025, 1, 17, 9), None)]["fare_amount"] == 5.0
    fraction = rows[(dt.datetime(2025, 1, 18, 9), 5.8)]
    assert fraction["passenger_count"] is None
    empty = rows[(dt.datetime(2025, 1, 18, 10), 5.8)]
    assert empty["passenger_count"] is None and empty["store_and_fwd_flag"] is None
    assert empty["congestion_surcharge"] is None and empty["payment_type"] == 0
    march = rows[(dt.datetime(2025, 3, 2, 10, 3, 15), 17.3)]
    assert march["congestion_surcharge"] == 2.5
    swapped = rows[(dt.datetime(2025, 1, 20, 10), 99.0)]
    assert swapped["fare_amount"] == 11.0 and swapped["passenger_count"] == 4


def test_ingest_reasons_cover_every_data_line_once(lines):
    accepted, quarantined = ingest(lines)
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantined.collect()}
    acc = [(r["file_name"], r["line_no"]) for r in accepted.collect()]
    assert len(acc) == len(set(acc))
    assert not set(acc) & set(got)
    want = expected_reasons()
    assert set(acc) | set(got) == set(want)
    assert got == {k: v for k, v in want.items() if v is not None}
    texts = {(r["file_name"], r["line_no"]): r["line"] for r in quarantined.collect()}
    original = {(name, n): text for name, ls in FILES.items() for n, text, _ in ls}
    assert all(texts[k] == original[k] for k in texts)


def test_ingest_names_and_types(lines):
    accepted, _ = ingest(lines)
    assert accepted.columns[:4] == ["file_name", "line_no", "vendor_id", "tpep_pickup_datetime"]
    types = dict(accepted.dtypes)
    assert types["tpep_pickup_datetime"] == "timestamp_ntz" and types["passenger_count"] == "int"
    assert types["pu_location_id"] == "int" and types["total_amount"] == "double"


def test_write_ingest_round_trip(spark, lines, tmp_path):
    out = str(tmp_path / "ingest")
    write_ingest(lines, out)
    accepted, quarantined = read_ingest(spark, out)
    want_acc, want_q = ingest(lines)
    assert sorted(accepted.collect()) == sorted(want_acc.collect())
    assert sorted(quarantined.collect()) == sorted(want_q.collect())
    assert "reason" not in accepted.columns
    with pytest.raises(Exception):
        write_ingest(lines, out)


@pytest.mark.parametrize("texts", [[HEADER, GOOD], [HEADER, "made-up junk"], [HEADER]])
def test_ingest_of_one_kind_of_line(spark, tmp_path, texts):
    """All lines good, all bad, or a header alone: both tables are there, and the summary has the file."""
    rows = [("one.csv", n, text) for n, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    write_ingest(lines, str(tmp_path / "ingest"))
    accepted, quarantined = read_ingest(spark, str(tmp_path / "ingest"))
    good = int(GOOD in texts)
    assert (accepted.count(), quarantined.count()) == (good, len(texts) - 1 - good)
    summary = quarantine_summary(lines).first()
    assert (summary["data_lines"], summary["accepted_lines"]) == (len(texts) - 1, good)


def test_headers_that_differ(spark, tmp_path):
    """Made-up files: one more column, one fewer, and no header; no line is lost, numbered or not."""
    from ridebuckets.streaming import csv_folder, feed

    fewer = lambda text: ",".join(text.split(",")[:-1])
    files = {
        "more.csv": ["note," + HEADER.upper(), "hello," + GOOD],
        "fewer.csv": [fewer(HEADER), fewer(GOOD)],
        "none.csv": [GOOD, GOOD],
    }
    rows = [(name, n, text) for name, texts in files.items() for n, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    folder = tmp_path / "delivered"
    folder.mkdir()
    for name, texts in files.items():
        (folder / name).write_text("\n".join(texts) + "\n")
    for given in (lines, read_csv_files(spark, str(folder))):
        accepted, quarantined = ingest(given)
        assert sorted(r["congestion_surcharge"] or 0 for r in accepted.collect()) == [0, 2.5]
        assert [r["reason"] for r in quarantined.collect()] == ["no_header"] * 2
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    assert csv_folder.csv_folder_shares(spark, str(folder), run).first()["percentage_1p"] == 100.0


def test_any_header_ingest_and_drift(spark, tmp_path):
    """Made-up files with a free-text column, a second column of one name, and no header."""
    from ridebuckets.sources.any_header import schema_drift, write_any_header_ingest

    files = {
        "a.csv": [
            'Tpep_Pickup_Datetime, "note" ,passenger_count,passenger_count\r',
            '2025-01-15 10:03:15,"one, two",1.0,7\r',
            "2025-01-15T10:03:15,,x,\r",
            "short\r",
            "",
            'tpep_pickup_datetime,"note",passenger_count,passenger_count',
            'Tpep_Pickup_Datetime,note,passenger_count,passenger_count',
        ],
        "b.csv": ["1,2.5,2025-01-15 10:03:15", "-2,3,2025-01-16 10:03:15"],
        "c.csv": ["tpep_pickup_datetime"],
        "d.csv": [""],
    }
    rows = [(name, n, text) for name, texts in files.items() for n, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    write_any_header_ingest(lines, str(tmp_path / "out"))
    read = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    trips = {r["line_no"]: r for r in read("trips").collect()}
    assert [tuple(o) for o in trips[2]["other_columns"]] == [("note", "one, two"), ("passenger_count", "7")]
    assert [tuple(o) for o in trips[3]["other_columns"]] == [("note", None), ("passenger_count", None)]
    assert trips[2]["passenger_count"] == 1 and trips[3]["tpep_pickup_datetime"] is None and trips[2]["VendorID"] is None
    aside = sorted((r["file_name"], r["line_no"], r["reason"]) for r in read("set_aside").collect())
    assert aside == [("a.csv", 4, "field_count"), ("b.csv", 1, "no_header"), ("b.csv", 2, "no_header")]
    assert sorted(r["file_name"] for r in read("files_without_header").collect()) == ["b.csv", "d.csv"]
    drift = {(r["file_name"], r["position"]): tuple(r)[2:] for r in schema_drift(lines).collect()}
    assert drift["b.csv", 1] == ("1", 1, 1, 1, 0, "int")
    assert drift["b.csv", 3] == ("2025-01-15 10:03:15", 1, 0, 0, 1, "timestamp")
    assert drift["c.csv", 1] == ("tpep_pickup_datetime", 0, 0, 0, 0, None)
    drift.pop(("d.csv", 1), None)
    assert len(drift) == 8 and drift["a.csv", 2][:2] == ("note", 2)


def test_many_files_join_by_shuffle(lines):
    """Above the broadcast bound the header join shuffles and gives the same rows."""
    from ridebuckets.sources import trip_csv

    big = trip_csv.classify_lines(lines, broadcast_bytes=0)
    small = trip_csv.classify_lines(lines)
    assert "BroadcastHashJoin" not in big._jdf.queryExecution().executedPlan().toString()
    cols = ["file_name", "line_no", "reason"]
    assert sorted(big.select(*cols).collect()) == sorted(small.select(*cols).collect())


def test_bom_only_at_line_start(lines):
    first = lines.filter(F.col("line_no") == 1).filter(F.col("file_name") == "a.csv").first()
    assert first["line"].startswith("﻿")


def test_csv_files_on_storage(spark, lines, tmp_path):
    """The same made-up lines written as files and read back with the text source."""
    from ridebuckets.plans import jobs
    from ridebuckets.sources.trip_csv import read_csv_files

    folder = tmp_path / "delivered"
    folder.mkdir()
    for name, file_lines in FILES.items():
        with open(folder / name, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(text for _, text, _ in file_lines) + "\n")
    # A made-up junk line holding a carriage return in its middle stays one line.
    with open(folder / "d.csv", "w", encoding="utf-8", newline="") as f:
        f.write(HEADER + "\r\n" + "junk\rtext" + "\r\n")
    from_files = read_csv_files(spark, str(folder))
    junk = from_files.filter("file_name LIKE '%d.csv'").collect()
    assert [r["line"] for r in junk] == [HEADER + "\r", "junk\rtext\r"]
    from_files = from_files.filter("file_name NOT LIKE '%d.csv'")
    assert from_files.filter("line_no IS NOT NULL").count() == 0
    # Empty lines are not kept by the text source, and the same values come back.
    from helpers import spark_rows

    assert spark_rows(csv_scan(from_files)) == spark_rows(csv_scan(lines))
    accepted, quarantined = ingest(from_files)
    want_accepted, want_quarantined = ingest(lines)
    assert accepted.count() == want_accepted.count()
    assert sorted(r["reason"] for r in quarantined.collect()) == sorted(r["reason"] for r in want_quarantined.collect())
    report = jobs.share_report_job(spark, from_files, "2025-01-01", "2025-03-31", output=str(tmp_path / "report"))
    want = jobs.share_report_job(spark, lines, "2025-01-01", "2025-03-31", output=str(tmp_path / "report2"))
    assert spark_rows(report) == spark_rows(want)
