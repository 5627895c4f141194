"""Daily shares kept current as CSV trip files land in a folder.

Files are read as text, many to a micro-batch; a file is
picked up once, by path, and the stream's checkpoint remembers which files
are done. Every line of a file arrives in the same micro-batch, so each
batch is parsed exactly like a batch of CSV lines -- header found by its
content, columns bound by name -- and reduced to per-day bucket counts.

Each batch adds its counts to the running counts of the batch before it
and writes the sum as a version of ``<output>/counts``, then the share
table computed from it as one of ``<output>/table``. A repeated batch
starts from the version before its own id again, so a restart never
counts a file twice; each batch reads one
small table (a row per day), however many files came before. Days
spanning several files add up their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridebuckets.operators.grouping import trips_in_window
from ridebuckets.operators.profile import ProfileSpec, shape_profile, spread_rows
from ridebuckets.plans.reports import DEFAULT_END, DEFAULT_START, SHARE
from ridebuckets.sources.trip_csv import csv_scan, file_headers, text_lines
from ridebuckets.streaming.feed import StreamRun, run_to_end
from ridebuckets.streaming.tables import latest_version, prune_versions, read_latest, stream_source, write_version


def csv_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of CSV files landing in ``folder``, with the path of their file.

    A file is known by its name: one arriving again under a name already
    read is skipped. Lines end at a newline only, as in
    :func:`ridebuckets.sources.trip_csv.read_csv_files`.
    """
    reader, path = stream_source(spark, folder, "text", files_per_batch)
    return reader.option("fileNameOnly", "true").option("lineSep", "\n").load(path).select("value", F.col("_metadata.file_path").alias("_file"))


def batch_counts(batch: DataFrame, spec: ProfileSpec, start, end) -> DataFrame:
    """Per-day bucket counts of one batch of CSV lines."""
    lines = text_lines(batch, "_file")
    # A batch's header table is a few rows read right away: it is not materialised.
    trips = csv_scan(lines, "file_name", heads=file_headers(lines), materialise_heads=False)
    in_window = trips_in_window(trips.select("tpep_pickup_datetime", "passenger_count", "total_amount"), start, end)
    return spread_rows(in_window, ("date",), "passenger_count", "total_amount", spec.buckets, None)


def add_counts(counts: DataFrame) -> DataFrame:
    """Per-day bucket counts summed over the rows given (several batches)."""
    n_cols = [c for c in counts.columns if c.startswith("_n")]
    return counts.groupBy("date").agg(*[F.sum(c).cast("bigint").alias(c) for c in n_cols])


def counts_writer(spark: SparkSession, run: StreamRun, spec: ProfileSpec, start, end):
    """``foreachBatch`` function: add this batch's counts to the running ones, then refresh the result."""
    counts_dir = f"{run.output}/counts"
    table_dir = f"{run.output}/table"
    counted: list[str] = []
    shaped: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        # Finding the headers and typing the lines read the batch twice; keep it
        # for the length of this call (it is bounded by the files per batch, and
        # a lost block is read again from the replayable file source).
        batch = batch.persist()
        try:
            counts = batch_counts(batch, spec, start, end)
            before = latest_version(spark, counts_dir, below=batch_id)
            if before is not None:
                counts = counts.unionByName(spark.read.parquet(before))
            counted.append(write_version(add_counts(counts), counts_dir, batch_id))
        finally:
            batch.unpersist()
        running = spark.read.parquet(counted[-1])
        shaped.append(write_version(shape_profile(running, ("date",), spec), table_dir, batch_id))
        prune_versions(spark, counted)
        prune_versions(spark, shaped)

    return write


def start_csv_folder_shares(
    spark: SparkSession,
    folder: str,
    run: StreamRun,
    start=DEFAULT_START,
    end=DEFAULT_END,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over ``folder``; results go under ``run.output``."""
    writer = csv_line_stream(spark, folder, files_per_batch).writeStream.foreachBatch(
        counts_writer(spark, run, SHARE, start, end)
    )
    writer = writer.option("checkpointLocation", run.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_shares(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The daily share table as of the last finished batch."""
    return read_latest(spark, f"{run.output}/table")


def csv_folder_shares(
    spark: SparkSession, folder: str, run: StreamRun | None = None, start=DEFAULT_START, end=DEFAULT_END,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file in ``folder`` so far; return the daily shares."""
    run = run or StreamRun.fresh(spark, "csv_folder_stream_share")
    run_to_end(start_csv_folder_shares(spark, folder, run, start, end, files_per_batch))
    return current_shares(spark, run)
