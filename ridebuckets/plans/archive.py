"""One trips table without repeats, combined from typed records and CSV files of any header."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridebuckets.sources.trip_csv import SPARK_TYPES, TRIP_CSV_COLUMNS, classify_lines, csv_scan, header_columns

PICKUP = "tpep_pickup_datetime"


def combined_trips(trips: DataFrame, lines: DataFrame, mixed_lines: DataFrame) -> DataFrame:
    """Each different trip of the three deliveries once, with its pickup date and the number of its copies.

    ``lines`` are those of CSV files with the usual header, ``mixed_lines`` those of files with any
    header; lines that can't be read give no trip. Trips are the same if they agree in all 18 columns,
    NULL with NULL, NaN with NaN and -0.0 with 0.0. Copies are added up before anything is shuffled.
    """
    any_header = classify_lines(mixed_lines, quoted_commas=True).where("_n_fields = _width").select(*header_columns())
    from_files = [rows.toDF(*[c.name for c in TRIP_CSV_COLUMNS]) for rows in (csv_scan(lines), any_header)]
    typed = trips.select(*[F.col(c.name).cast(SPARK_TYPES[c.kind]).alias(c.name) for c in TRIP_CSV_COLUMNS])
    every = reduce(DataFrame.unionByName, from_files, typed)
    without_sign = lambda name: F.when(F.col(name) == 0, F.lit(0.0)).otherwise(F.col(name)).alias(name)
    values = [without_sign(c.name) if c.kind == "double" else F.col(c.name) for c in TRIP_CSV_COLUMNS]
    names = [c.name for c in TRIP_CSV_COLUMNS]
    once = every.select(*values).groupBy(*names).agg(F.count("*").alias("copies"))
    return once.select(F.to_date(PICKUP).alias("date"), *names, "copies")


def write_trip_archive(trips: DataFrame, lines: DataFrame, mixed_lines: DataFrame, output: str) -> DataFrame:
    """Write the combined trips with a folder per pickup day, and return them as read back.

    A day's trips are gathered in few files; a day too large for one task is split over several.
    """
    combined = combined_trips(trips, lines, mixed_lines)
    combined.hint("rebalance", "date").write.partitionBy("date").parquet(output)
    return trips.sparkSession.read.schema(combined.schema).parquet(output).select(*combined.columns)
