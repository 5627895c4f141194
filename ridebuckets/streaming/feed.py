"""Reports kept current over the at-least-once trip feed.

The feed redelivers some messages under the same ``trip_uid``; a copy's
values usually repeat the first message's but need not. Every report here
counts each trip once, with the values of its first message (earliest
``received_at``, then lowest ``msg_id``), however messages are split into
files and batches:

* one streaming aggregation keeps each trip's first message as its state;
* a trip is appended to a trips table when its first message is found, and
  again only if an earlier message turns up in a later batch. Reading the
  table keeps the earliest row of each trip;
* a daily report follows from a small table of trips and extreme amounts per
  day and passenger count, to which each batch adds its new trips. Only if
  an earlier message changes what a known trip counted as are the trip's
  days counted again from the trips table.

The watermarked stream instead closes each pickup day once event time has
passed its end by a lateness limit, and drops messages for closed days.

All streams keep their progress and state under a checkpoint folder and
resume where they stopped. The feed streams' state grows with the number of
trips: set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider for large feeds.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridebuckets.functions.days import as_date, event_time, within_days
from ridebuckets.operators.grouping import TRIP_COLUMNS, first_messages, group_count_extremes, message_struct, trips_in_window
from ridebuckets.operators.profile import ProfileSpec, bucket_profile, shape_profile, spread_buckets
from ridebuckets.plans.reports import DEFAULT_END, DEFAULT_START, SHARE, SHARE_EXTREMES
from ridebuckets.sources.scratch import fresh_dir, path_exists
from ridebuckets.streaming.tables import (
    AppendedTable,
    latest_version,
    prune_versions,
    read_latest,
    read_parquet_stream,
    write_version,
)

PICKUP = "tpep_pickup_datetime"

REPORT_COLUMNS = ("trip_uid", "msg_id", "received_at", PICKUP, "passenger_count", "total_amount")


@dataclass
class StreamRun:
    """Where a streaming report keeps its result and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamRun:
        base = fresh_dir(spark, name)
        return cls(f"{base}/result", f"{base}/checkpoint")


def _start(writer, run: StreamRun, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", run.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# --- each trip's first message ------------------------------------------------


def first_message_stream(feed: DataFrame, columns=TRIP_COLUMNS, start=None, end=None) -> DataFrame:
    """The trips that a batch touches: their first message so far and whether this batch brought it.

    ``seen`` is the batch's time, which Spark keeps when it repeats a batch, and ``since`` the time of
    the trip's first batch. With a window, ``days`` holds the days in it that any message of the trip
    named, and ``alike`` tells whether all of them count as the same.
    """
    found = [F.min(message_struct(columns, "seen")).alias("first"), F.min("seen").alias("since")]
    if start is not None:
        day = F.when(within_days(PICKUP, start, end), F.to_date(PICKUP))
        counted = F.struct(day.alias("day"), "passenger_count", "total_amount")
        found += [F.collect_set(day).alias("days"), F.min(counted).eqNullSafe(F.max(counted)).alias("alike")]
    # The batch's own time, so that a restart on a machine with a slower clock loses nothing.
    return feed.withColumn("seen", F.current_timestamp()).groupBy("trip_uid").agg(*found).withColumn("now", F.current_timestamp())


def new_first_messages(batch: DataFrame) -> DataFrame:
    """The rows of a batch whose first message was not known before it."""
    return batch.where("first.seen = now")


def read_trips(spark: SparkSession, table: str, columns=TRIP_COLUMNS) -> DataFrame:
    """The trips table as it stands: each trip once, with its first message."""
    return first_messages(spark.read.parquet(table), columns)


def start_first_messages(
    feed: DataFrame, run: StreamRun, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append each trip to the Parquet table ``run.output`` when its first message arrives."""

    table = AppendedTable(run.output)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.append(new_first_messages(batch).select("trip_uid", "first.*").select(*TRIP_COLUMNS), batch_id)

    writer = first_message_stream(feed).writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, run, available_now, processing_time)


# --- daily reports over the trips ---------------------------------------------


COUNTS = ("trips_count", "max_amount", "min_amount")


def count_extremes(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Trips and extreme amounts per (day, passenger count)."""
    return group_count_extremes(trips_in_window(trips, start, end), names=COUNTS)


def added_counts(parts: list[DataFrame]) -> DataFrame:
    """Counts of different trips put together: one row per (day, passenger count)."""
    n, most, least = COUNTS
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("date", "passenger_count").agg(F.sum(n).alias(n), F.max(most).alias(most), F.min(least).alias(least))


def shares_of_counts(counts: DataFrame, spec: ProfileSpec) -> DataFrame:
    """The daily share report that belongs to a table of counts."""
    summary = counts.withColumnsRenamed(dict(zip(COUNTS, ("_n", "_mx", "_mn"))))
    spread = spread_buckets(summary, ["date"], "passenger_count", spec.buckets, spec.extremes)
    return shape_profile(spread, ["date"], spec)


def report_refresher(run: StreamRun, spec: ProfileSpec | None, start, end):
    """``foreachBatch`` function: add the batch's new trips to the counts and write the report anew.

    The work follows the size of the batch and of the counts, a few rows a day. The trips table is
    read only for days that a changed trip named. It keeps a trip once for each day it ever named, in
    day order within each file, so such a reading skips the row groups of other days.
    """
    trips = AppendedTable(f"{run.output}/trips", order="day")
    written: dict[str, list[str]] = {"counts": [], "table": []}

    def replace(name: str, rows: DataFrame, batch_id: int) -> str:
        # One file, by a shuffle of the finished rows: coalesce would have one task aggregate every partition.
        written[name].append(write_version(rows.repartition(1), f"{run.output}/{name}", batch_id))
        prune_versions(rows.sparkSession, written[name])
        return written[name][-1]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = F.col("since") < F.col("now")
        rows = new_first_messages(batch).select(
            F.explode("days").alias("day"), "trip_uid", "first.*", known.alias("known"), (known & ~F.col("alike")).alias("changed")
        )
        added = spark.read.parquet(trips.append(rows.drop("seen"), batch_id))
        # At most as many days as the window has.
        again = [r["day"] for r in added.where("changed").select("day").distinct().collect()]
        new = added.where(~F.col("known") & (F.col("day") == F.to_date(PICKUP)) & ~F.col("day").isin(again))
        parts = [count_extremes(new, start, end)]
        before = latest_version(spark, f"{run.output}/counts", below=batch_id)
        if before:
            parts.append(spark.read.parquet(before).where(~F.col("date").isin(again)))
        if again:
            named = first_messages(spark.read.parquet(trips.path).where(F.col("day").isin(again)), REPORT_COLUMNS)
            parts.append(count_extremes(named.where(F.to_date(PICKUP).isin(again)), start, end))
        counts = replace("counts", added_counts(parts), batch_id)
        if spec:
            replace("table", shares_of_counts(spark.read.parquet(counts), spec), batch_id)

    return write


def start_report(
    feed: DataFrame, run: StreamRun, spec: ProfileSpec | None = None, start=DEFAULT_START, end=DEFAULT_END,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a daily report current over the feed.

    ``run.output`` gets the versioned table ``counts``, trips and extreme amounts per day and passenger
    count, and with a ``spec`` the share report it describes as ``table``.
    """
    trips = first_message_stream(feed, REPORT_COLUMNS, start, end)
    writer = trips.writeStream.outputMode("update").foreachBatch(report_refresher(run, spec, start, end))
    return _start(writer, run, available_now, processing_time)


# --- watermarked daily shares -----------------------------------------------


def finalised_share_stream(
    feed: DataFrame, start=DEFAULT_START, end=DEFAULT_END, lateness: str = "1 day"
) -> DataFrame:
    """Daily shares emitted once per day, after event time passes it by ``lateness``.

    Each trip counts once for a day, with the first message that names the day. A redelivery that
    names another day counts there too, since a closed day can't be corrected. Pickups after the
    window move the watermark too, so that its last days are finalised, but only those up to
    ``lateness`` and two days after it: a stray far-future pickup can't close every day at once.
    """
    first, after = as_date(start), as_date(end) + timedelta(days=1)
    event = event_time(PICKUP)
    near = (event >= event_time(F.lit(first).cast("timestamp_ntz"))) & (
        event < event_time(F.lit(after).cast("timestamp_ntz")) + F.expr(f"INTERVAL 1 day + INTERVAL {lateness}")
    )
    messages = feed.withColumn("_event", event).where(near).withWatermark("_event", lateness)
    trips = messages.groupBy(F.window("_event", "1 day").alias("_day"), "trip_uid").agg(
        F.min(message_struct(REPORT_COLUMNS)).alias("first")
    )
    dated = trips.select(F.window_time("_day").alias("_time"), F.to_date(f"first.{PICKUP}").alias("date"), "first.*")
    keyed = dated.withColumn("_day", F.window("_time", "1 day"))
    report = bucket_profile(keyed, ("_day", "date"), SHARE, "passenger_count", "total_amount", strategy="direct")
    return report.drop("_day").where(F.col("date") < F.lit(after))


def start_finalised_shares(
    feed: DataFrame, run: StreamRun, lateness: str = "1 day", start=DEFAULT_START, end=DEFAULT_END,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Append each finalised day to a Parquet table once."""
    days = finalised_share_stream(feed, start, end, lateness)
    writer = days.writeStream.outputMode("append").format("parquet").option("path", run.output)
    return _start(writer, run, available_now, processing_time)


# --- run to completion ------------------------------------------------------


def feed_dedup(spark: SparkSession, source: str, run: StreamRun | None = None, max_files_per_trigger=None) -> DataFrame:
    """Process the feed at ``source`` to its end; return the de-duplicated trips."""
    run = run or StreamRun.fresh(spark, "feed_dedup_stream")
    feed = read_parquet_stream(spark, source, max_files_per_trigger)
    run_to_end(start_first_messages(feed, run))
    if not path_exists(spark, run.output):
        return spark.createDataFrame([], feed.select(*TRIP_COLUMNS).schema)
    return read_trips(spark, run.output)


def report_from_feed(
    spark: SparkSession, source: str, name: str, spec: ProfileSpec | None, run: StreamRun | None = None,
    start=DEFAULT_START, end=DEFAULT_END, max_files_per_trigger=None,
) -> DataFrame:
    """Process the feed to its end; return the report as it stands (see :func:`start_report`)."""
    run = run or StreamRun.fresh(spark, name)
    feed = read_parquet_stream(spark, source, max_files_per_trigger)
    run_to_end(start_report(feed, run, spec, start, end))
    empty = count_extremes(spark.createDataFrame([], feed.select(*REPORT_COLUMNS).schema), start, end)
    if spec is None:
        return read_latest(spark, f"{run.output}/counts", empty.schema)
    return read_latest(spark, f"{run.output}/table", shares_of_counts(empty, spec).schema)


def daily_shares_from_feed(spark: SparkSession, source: str, run=None, extremes: bool = False, **options) -> DataFrame:
    """Process the feed to its end; return the current daily share table."""
    name, spec = ("daily_extremes_stream", SHARE_EXTREMES) if extremes else ("daily_share_stream", SHARE)
    return report_from_feed(spark, source, name, spec, run, **options)


def daily_count_extremes_from_feed(spark: SparkSession, source: str, run=None, **options) -> DataFrame:
    """Process the feed to its end; return trips and extremes per (day, count)."""
    return report_from_feed(spark, source, "daily_count_extremes_stream", None, run, **options)


def finalised_shares_from_feed(
    spark: SparkSession, source: str, run: StreamRun | None = None, lateness: str = "1 day",
    start=DEFAULT_START, end=DEFAULT_END, max_files_per_trigger=None,
) -> DataFrame:
    """Process the feed to its end; return the days finalised so far."""
    run = run or StreamRun.fresh(spark, "daily_share_stream_watermark")
    feed = read_parquet_stream(spark, source, max_files_per_trigger)
    query = start_finalised_shares(feed, run, lateness, start, end)
    run_to_end(query)
    return spark.read.schema(finalised_share_stream(feed, start, end, lateness).schema).parquet(run.output)
