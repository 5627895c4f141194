"""Loading the trip tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; only the columns a query uses are ever decoded."""
    return spark.read.parquet(table_path(folder, name))


def trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip records: one row per recorded trip."""
    return load_table(spark, folder, "trips")


def trip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the delivered CSV files: (file_name, line_no, line)."""
    return load_table(spark, folder, "trip_csv")


def trip_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the at-least-once trip feed, read as a batch table."""
    return load_table(spark, folder, "trip_feed")
