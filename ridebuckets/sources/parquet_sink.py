"""Writing reports as ordered Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridebuckets.operators.ordering import write_order
from ridebuckets.sources.scratch import path_exists

FAIL_MODES = ("error", "errorifexists", "default")


def write_report(
    df: DataFrame, path: str, files: int = 2, mode: str = "errorifexists", key: str = "date"
) -> DataFrame:
    """Write ``df`` to ``path`` as at most ``files`` Parquet files and read it back.

    Rows are range-partitioned on ``key`` and sorted within each file, so
    every file holds one contiguous, ascending range and no key value spans
    two files. Empty range partitions write nothing, which gives
    ``min(files, rows)`` files, and one file for an empty report.

    With the default mode an existing ``path`` fails the job before anything
    is computed and is left unchanged; ``mode="overwrite"`` replaces it.
    Returns the rows as read back from ``path``.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    if mode in FAIL_MODES and path_exists(df.sparkSession, path):
        raise FileExistsError(f"output folder already exists: {path}")
    write_order(df, files, key).write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
