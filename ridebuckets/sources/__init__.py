"""Table loading, CSV line parsing, output folders and the Parquet sink."""

from ridebuckets.sources.parquet_sink import write_report
from ridebuckets.sources.scratch import fresh_dir, path_exists, shared_dir
from ridebuckets.sources.tables import load_table, table_path, trip_csv, trip_feed, trips
from ridebuckets.sources.trip_csv import (
    TRIP_CSV_COLUMNS,
    accepted_trips,
    classify_lines,
    csv_scan,
    file_headers,
    header_table,
    ingest,
    quarantined_lines,
    read_csv_files,
    read_ingest,
    text_lines,
    write_ingest,
)

__all__ = [
    "TRIP_CSV_COLUMNS",
    "accepted_trips",
    "classify_lines",
    "csv_scan",
    "file_headers",
    "fresh_dir",
    "header_table",
    "ingest",
    "load_table",
    "path_exists",
    "quarantined_lines",
    "read_csv_files",
    "read_ingest",
    "shared_dir",
    "table_path",
    "text_lines",
    "trip_csv",
    "trip_feed",
    "trips",
    "write_ingest",
    "write_report",
]
