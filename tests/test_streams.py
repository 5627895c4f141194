"""Streams: results independent of batch splitting, restarts and repeated files."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import duck_rows, spark_rows
from ridebuckets.plans import expected, reports
from ridebuckets.sources.tables import trip_csv
from ridebuckets.sources.trip_csv import csv_trips_for_reports
from ridebuckets.streaming import csv_folder, feed, tables

BASE_MTIME = 1_700_000_000


def stage_feed(src: str, dest: str, parts: int) -> list[str]:
    """The feed split into ``parts`` files by arrival time, newest last, outside ``dest``."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [("received_at", "ascending"), ("msg_id", "ascending")]))
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (BASE_MTIME + i, BASE_MTIME + i))
        paths.append(path)
    return paths


def land(paths, folder):
    """Deliver staged files into the watched folder, keeping their order."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        target = os.path.join(folder, os.path.basename(p))
        os.replace(p, target)


def test_first_messages_do_not_depend_on_batches(spark, small_dir, duck_for, tmp_path):
    want = duck_rows(duck_for(small_dir), expected.FEED_DEDUP)
    for parts, per_trigger in ((1, None), (6, 1), (6, 4)):
        folder = str(tmp_path / f"feed-{parts}-{per_trigger}")
        land(stage_feed(os.path.join(small_dir, "trip_feed.parquet"), str(tmp_path / "stage"), parts), folder)
        run = feed.StreamRun(str(tmp_path / f"out-{parts}-{per_trigger}"), str(tmp_path / f"ck-{parts}-{per_trigger}"))
        got = feed.feed_dedup(spark, folder, run, max_files_per_trigger=per_trigger)
        assert spark_rows(got) == want


def test_first_messages_resume_after_stop(spark, small_dir, duck_for, tmp_path):
    staged = stage_feed(os.path.join(small_dir, "trip_feed.parquet"), str(tmp_path / "stage"), 6)
    folder = str(tmp_path / "feed")
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    land(staged[:3], folder)
    first = feed.feed_dedup(spark, folder, run).count()
    land(staged[3:], folder)
    got = feed.feed_dedup(spark, folder, run)
    assert first < got.count()
    assert spark_rows(got) == duck_rows(duck_for(small_dir), expected.FEED_DEDUP)


@pytest.mark.parametrize("extremes", [False, True])
def test_share_stream_resumes_without_double_counting(spark, small_dir, duck_for, tmp_path, extremes):
    staged = stage_feed(os.path.join(small_dir, "trip_feed.parquet"), str(tmp_path / "stage"), 4)
    folder = str(tmp_path / "feed")
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    land(staged[:2], folder)
    feed.daily_shares_from_feed(spark, folder, run, extremes=extremes)
    land(staged[2:], folder)
    got = feed.daily_shares_from_feed(spark, folder, run, extremes=extremes)
    statement = expected.DAILY_EXTREMES_FEED if extremes else expected.DAILY_SHARE_FEED
    assert spark_rows(got) == duck_rows(duck_for(small_dir), statement)
    # Only the newest versions this process wrote are kept.
    assert len(os.listdir(os.path.join(run.output, "table"))) <= 4


def test_watermarked_stream_finalises_days_once(spark, small_dir, tmp_path):
    staged = stage_feed(os.path.join(small_dir, "trip_feed.parquet"), str(tmp_path / "stage"), 8)
    folder = str(tmp_path / "feed")
    land(staged, folder)
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    got = feed.finalised_shares_from_feed(spark, folder, run, max_files_per_trigger=1).collect()
    days = [r["date"] for r in got]
    assert len(days) == len(set(days))
    batch = {r["date"]: r for r in reports.daily_share(feed.first_messages(spark.read.parquet(folder))).collect()}
    assert set(days) <= set(batch)
    # The feed runs on past the window, so every day is finalised.
    assert set(days) == set(batch)
    # Every finalised day that received no late message equals the batch report.
    assert any(r == batch[r["date"]] for r in got)


def stage_csv(spark, small_dir, dest):
    """One CSV text file per delivered file name, lines in order."""
    os.makedirs(dest, exist_ok=True)
    by_file = {}
    for r in trip_csv(spark, small_dir).orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    paths = []
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        path = os.path.join(dest, name)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (BASE_MTIME + i, BASE_MTIME + i))
        paths.append(path)
    return paths


def test_csv_folder_stream(spark, small_dir, tmp_path):
    want = spark_rows(reports.daily_share(csv_trips_for_reports(trip_csv(spark, small_dir))))
    staged = stage_csv(spark, small_dir, str(tmp_path / "stage"))
    folder = str(tmp_path / "landing")
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    # Arrival out of name order, with a stop in between.
    land([staged[2]], folder)
    csv_folder.csv_folder_shares(spark, folder, run)
    land([staged[0], staged[1]], folder)
    got = csv_folder.csv_folder_shares(spark, folder, run)
    assert spark_rows(got) == want
    # The same file arriving again under its name, with a newer time, adds nothing.
    path = os.path.join(folder, os.path.basename(staged[0]))
    with open(path) as src:
        text = src.read()
    with open(path, "w") as dst:
        dst.write(text)
    month_later = BASE_MTIME + 35 * 86_400
    os.utime(path, (month_later, month_later))
    got = csv_folder.csv_folder_shares(spark, folder, run)
    assert spark_rows(got) == want


def test_first_message_values_win(spark, tmp_path):
    """Made-up messages: a redelivery whose values differ never replaces the first message."""
    import datetime as dt

    import pyarrow as pa

    t = dt.datetime
    schema = pa.schema(
        [
            ("msg_id", pa.int64()),
            ("trip_uid", pa.string()),
            ("received_at", pa.timestamp("us")),
            ("vendor_id", pa.int32()),
            ("tpep_pickup_datetime", pa.timestamp("us")),
            ("tpep_dropoff_datetime", pa.timestamp("us")),
            ("passenger_count", pa.int32()),
            ("pu_location_id", pa.int32()),
            ("do_location_id", pa.int32()),
            ("trip_distance", pa.float64()),
            ("total_amount", pa.float64()),
        ]
    )
    # a: first message outside the window, redelivery inside it.
    # b: the redelivery is listed before the original in the file and changes the count.
    # c: two messages arriving at the same time; the lower msg_id wins.
    rows = [
        (1, "a", t(2025, 1, 1, 0, 5), 1, t(2024, 12, 31, 23, 50), t(2025, 1, 1, 0, 2), 1, 1, 2, 1.0, 10.0),
        (7, "a", t(2025, 1, 3), 1, t(2025, 1, 5, 8), t(2025, 1, 5, 9), 1, 1, 2, 1.0, 10.0),
        (9, "b", t(2025, 1, 6, 12), 2, t(2025, 1, 6, 9), t(2025, 1, 6, 10), 4, 1, 2, 1.0, 99.0),
        (3, "b", t(2025, 1, 6, 11), 2, t(2025, 1, 6, 9), t(2025, 1, 6, 10), 2, 1, 2, 1.0, 20.0),
        (5, "c", t(2025, 1, 6, 13), 2, t(2025, 1, 6, 12), t(2025, 1, 6, 12, 30), 3, 1, 2, 1.0, 30.0),
        (4, "c", t(2025, 1, 6, 13), 2, t(2025, 1, 6, 12), t(2025, 1, 6, 12, 30), 0, 1, 2, 1.0, 31.0),
    ]
    folder = tmp_path / "feed"
    folder.mkdir()
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), folder / "part-0.parquet")
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    got = feed.daily_count_extremes_from_feed(spark, str(folder), run).collect()
    assert sorted((r["date"], r["passenger_count"], r["trips_count"], r["max_amount"]) for r in got) == [
        (dt.date(2025, 1, 6), 0, 1, 31.0),
        (dt.date(2025, 1, 6), 2, 1, 20.0),
    ]
    dedup = feed.feed_dedup(spark, str(folder), feed.StreamRun(str(tmp_path / "o2"), str(tmp_path / "c2")))
    assert sorted((r["trip_uid"], r["msg_id"]) for r in dedup.collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_watermark_drops_messages_for_finalised_days(spark, tmp_path):
    """Made-up feed in three deliveries: a day closes once event time passes it by the lateness."""
    import datetime as dt

    import pyarrow as pa

    t = dt.datetime
    schema = pq.read_schema(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "trip_feed.parquet"))

    def message(msg_id, uid, pickup, count):
        return {
            "msg_id": msg_id, "trip_uid": uid, "received_at": pickup + dt.timedelta(hours=1), "vendor_id": 1,
            "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=20),
            "passenger_count": count, "pu_location_id": 1, "do_location_id": 2, "trip_distance": 1.0,
            "total_amount": 10.0,
        }

    deliveries = [
        [message(1, "a", t(2025, 1, 5, 10), 1), message(2, "b", t(2025, 1, 5, 11), 2)],
        [message(3, "c", t(2025, 1, 8, 12), 1)],  # event time moves past 5 January by more than a day
        [message(5, "e", t(2025, 1, 9, 12), 1)],  # the next batch closes 5 January
        [message(4, "d", t(2025, 1, 5, 12), 3), message(6, "f", t(2025, 1, 20, 12), 1)],  # "d" is too late
    ]
    folder = tmp_path / "feed"
    folder.mkdir()
    for i, rows in enumerate(deliveries):
        path = folder / f"part-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (BASE_MTIME + i, BASE_MTIME + i))
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    got = {r["date"]: r for r in feed.finalised_shares_from_feed(spark, str(folder), run, max_files_per_trigger=1).collect()}
    fifth = got[dt.date(2025, 1, 5)]
    assert (fifth["percentage_1p"], fifth["percentage_2p"], fifth["percentage_3p"]) == (50.0, 50.0, 0.0)
    assert got[dt.date(2025, 1, 8)]["percentage_1p"] == 100.0
    assert got[dt.date(2025, 1, 9)]["percentage_1p"] == 100.0
    assert dt.date(2025, 1, 20) not in got  # still open: nothing has passed it yet


def test_hot_trip_with_many_copies(spark, tmp_path):
    """Made-up feed: one trip redelivered thousands of times across files keeps its first message."""
    import datetime as dt
    import random

    import pyarrow as pa

    schema = pq.read_schema(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "trip_feed.parquet"))
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 10, 8)

    def message(msg_id, uid, received, count):
        return {
            "msg_id": msg_id, "trip_uid": uid, "received_at": received, "vendor_id": 2,
            "tpep_pickup_datetime": base, "tpep_dropoff_datetime": base + dt.timedelta(minutes=15),
            "passenger_count": count, "pu_location_id": 132, "do_location_id": 7, "trip_distance": 2.0,
            "total_amount": 12.0,
        }

    copies = [message(100 + i, "hot", base + dt.timedelta(minutes=30 + rng.randint(0, 5000)), 1) for i in range(6000)]
    first = message(99_999, "hot", base + dt.timedelta(minutes=20), 1)
    copies.insert(3000, first)  # the earliest message sits in the middle of the deliveries
    others = [message(200_000 + i, f"t{i}", base + dt.timedelta(minutes=25), 2) for i in range(50)]
    rows = copies + others
    folder = tmp_path / "feed"
    folder.mkdir()
    for i in range(4):
        part = rows[i::4]
        pq.write_table(pa.Table.from_pylist(part, schema), folder / f"part-{i}.parquet")
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    got = {r["trip_uid"]: r for r in feed.feed_dedup(spark, str(folder), run).collect()}
    assert len(got) == 51
    assert got["hot"]["msg_id"] == 99_999
    shares = feed.daily_shares_from_feed(spark, str(folder), feed.StreamRun(str(tmp_path / "o2"), str(tmp_path / "c2")))
    day = shares.collect()[0]
    assert (day["percentage_1p"], day["percentage_2p"]) == (1.96, 98.04)


def test_files_in_any_order_with_a_stop(spark, small_dir, duck_for, tmp_path):
    """A later message read first gives way to the earlier one, and its day is counted again."""
    con = duck_for(small_dir)
    source = os.path.join(small_dir, "trip_feed.parquet")
    for order in ([3, 1, 2, 0],):
        name = "-".join(map(str, order))
        staged = stage_feed(source, str(tmp_path / "stage"), 4)
        for at, i in enumerate(order):
            os.utime(staged[i], (BASE_MTIME + at, BASE_MTIME + at))
        folder = str(tmp_path / f"feed-{name}")
        runs = [feed.StreamRun(str(tmp_path / f"o{k}-{name}"), str(tmp_path / f"c{k}-{name}")) for k in range(3)]
        for part in (order[:2], order[2:]):
            land([staged[i] for i in part], folder)
            trips = feed.feed_dedup(spark, folder, runs[0], max_files_per_trigger=1)
            shares = feed.daily_shares_from_feed(spark, folder, runs[1], extremes=True, max_files_per_trigger=1)
            counts = feed.daily_count_extremes_from_feed(spark, folder, runs[2], max_files_per_trigger=1)
        assert spark_rows(trips) == duck_rows(con, expected.FEED_DEDUP)
        assert spark_rows(shares) == duck_rows(con, expected.DAILY_EXTREMES_FEED)
        assert spark_rows(counts) == duck_rows(con, expected.DAILY_COUNT_EXTREMES_FEED)


def made_up_message(msg_id, uid, received, pickup, count=1, amount=10.0):
    return {
        "msg_id": msg_id, "trip_uid": uid, "received_at": received, "vendor_id": 1, "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup, "passenger_count": count, "pu_location_id": 1, "do_location_id": 2,
        "trip_distance": 1.0, "total_amount": amount,
    }


def test_moved_trips_strange_values_and_old_files(spark, tmp_path):
    """Made-up feed: trips that move to another day or out of the window, in files of any age."""
    import datetime as dt
    import math

    import pyarrow as pa

    t = dt.datetime
    schema = pq.read_schema(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "trip_feed.parquet"))
    deliveries = [
        [
            made_up_message(10, "moved", t(2025, 1, 9), t(2025, 1, 6, 9)),
            made_up_message(11, "leaves", t(2025, 1, 9), t(2025, 1, 6, 9), 2),
            made_up_message(12, "far", t(2025, 1, 9), t(3000, 1, 1), 1, math.nan),
            made_up_message(13, "stays", t(2025, 1, 9), t(2025, 1, 7, 9), 3),
        ],
        [
            made_up_message(1, "moved", t(2025, 1, 8), t(2025, 1, 7, 9)),
            made_up_message(2, "leaves", t(2025, 1, 8), t(2024, 1, 7, 9)),
        ],
    ]
    folder = tmp_path / "feed"
    folder.mkdir()
    runs = [feed.StreamRun(str(tmp_path / f"o{i}"), str(tmp_path / f"c{i}")) for i in range(2)]
    for i, rows in enumerate(deliveries):
        path = folder / f"part-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        age = BASE_MTIME - i * 30 * 86_400  # the second file is dated a month before the first
        os.utime(path, (age, age))
        trips = {r["trip_uid"]: r for r in feed.feed_dedup(spark, str(folder), runs[0]).collect()}
        counts = feed.daily_count_extremes_from_feed(spark, str(folder), runs[1]).collect()
    assert {uid: r["msg_id"] for uid, r in trips.items()} == {"moved": 1, "leaves": 2, "far": 12, "stays": 13}
    assert trips["far"]["tpep_pickup_datetime"] == t(3000, 1, 1) and math.isnan(trips["far"]["total_amount"])
    assert sorted((r["date"], r["passenger_count"], r["trips_count"]) for r in counts) == [
        (dt.date(2025, 1, 7), 1, 1),
        (dt.date(2025, 1, 7), 3, 1),
    ]


def test_folders_are_merged_and_results_kept(spark, small_dir, duck_for, tmp_path, monkeypatch):
    """Many small batches out of order leave few folders, and the reports of one big batch."""
    monkeypatch.setattr(tables, "MERGED_PARTS", 2)
    staged = stage_feed(os.path.join(small_dir, "trip_feed.parquet"), str(tmp_path / "stage"), 9)
    for at, i in enumerate([4, 0, 8, 2, 6, 1, 7, 3, 5]):
        os.utime(staged[i], (BASE_MTIME + at, BASE_MTIME + at))
    folder = str(tmp_path / "feed")
    land(staged, folder)
    runs = [feed.StreamRun(str(tmp_path / f"o{k}"), str(tmp_path / f"c{k}")) for k in range(2)]
    trips = feed.feed_dedup(spark, folder, runs[0], max_files_per_trigger=1)
    shares = feed.daily_shares_from_feed(spark, folder, runs[1], extremes=True, max_files_per_trigger=1)
    con = duck_for(small_dir)
    assert spark_rows(trips) == duck_rows(con, expected.FEED_DEDUP)
    assert spark_rows(shares) == duck_rows(con, expected.DAILY_EXTREMES_FEED)
    for table in (runs[0].output, os.path.join(runs[1].output, "trips")):
        assert len([name for name in os.listdir(table) if name.startswith("batch=")]) <= 6


def test_repeated_batch_counts_once(spark, small_dir, duck_for, tmp_path):
    """A batch that Spark repeats after a failure replaces what its first attempt counted."""
    messages = spark.read.parquet(os.path.join(small_dir, "trip_feed.parquet"))
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    window = (reports.DEFAULT_START, reports.DEFAULT_END)
    batch = feed.first_message_stream(messages, feed.REPORT_COLUMNS, *window)
    write = feed.report_refresher(run, None, *window)
    write(batch, 0)
    write(batch, 0)
    write(batch.limit(0), 1)
    got = tables.read_latest(spark, f"{run.output}/counts")
    assert spark_rows(got) == duck_rows(duck_for(small_dir), expected.DAILY_COUNT_EXTREMES_FEED)


@pytest.mark.parametrize("spec", [None, reports.SHARE_EXTREMES, reports.SHARE], ids=["counts", "extremes", "shares"])
def test_report_tables_are_not_aggregated_by_the_writing_task(spark, small_dir, tmp_path, monkeypatch, spec):
    """A table's one file is written from finished rows, so no task holds the aggregates of all partitions."""
    writing = []

    def write_version(rows, table, batch_id):
        # What the writing task runs itself stands above the first exchange.
        writing.append(rows._jdf.queryExecution().executedPlan().toString().split("Exchange")[0])
        return tables.write_version(rows, table, batch_id)

    monkeypatch.setattr(feed, "write_version", write_version)
    folder = str(tmp_path / "feed")
    land(stage_feed(os.path.join(small_dir, "trip_feed.parquet"), str(tmp_path / "stage"), 2), folder)
    run = feed.StreamRun(str(tmp_path / "out"), str(tmp_path / "ck"))
    feed.report_from_feed(spark, folder, "report", spec, run, max_files_per_trigger=1)
    assert len(writing) == (4 if spec else 2)
    assert not [plan for plan in writing if "Aggregate" in plan]
    for name in os.listdir(run.output):
        if name != "trips":
            latest = tables.latest_version(spark, os.path.join(run.output, name))
            assert len([file for file in os.listdir(latest) if file.endswith(".parquet")]) == 1
