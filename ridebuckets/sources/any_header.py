"""CSV trip files whose headers differ: one typed table, and a report of what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridebuckets.functions.days import wallclock
from ridebuckets.sources.scratch import can_materialise
from ridebuckets.sources.trip_csv import classify_lines, header_columns, header_table


def write_any_header_ingest(lines: DataFrame, output: str) -> None:
    """Type the lines of CSV files by whatever header each file has.

    ``trips`` holds a row per line with as many fields as its header: the
    known columns, typed, NULL where the header lacks them or the text is
    unreadable, and ``other_columns`` with every further column as text.
    ``set_aside`` holds the other lines with their reason, among them all
    lines of a file whose header names no pickup time; such files are
    listed in ``files_without_header``.
    """
    # Lines are split by their number of fields alone, which is known before any field is typed.
    rows = classify_lines(lines, quoted_commas=True)
    typed = rows.where("_n_fields = _width").select("file_name", "line_no", *header_columns(), F.col("_others").alias("other_columns"))
    typed.write.parquet(f"{output}/trips")
    reason = F.when(F.col("_width").isNull(), "no_header").otherwise("field_count").alias("reason")
    aside = rows.where("_width IS NULL OR _n_fields <> _width").select("file_name", "line_no", "line", reason)
    aside.write.parquet(f"{output}/set_aside")
    usable = header_table(lines, quoted_commas=True).select(F.col("_hfile").alias("file_name"))
    lines.select("file_name").distinct().join(usable, "file_name", "left_anti").write.parquet(f"{output}/files_without_header")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per file and header field: its position and name, its values by form, and the type they fit.

    Line 1 is the header whatever it names. Values are the non-empty fields
    of lines with as many fields as the header; copies of the header don't
    count. A file that holds only its header has rows too, with no type.
    """
    heads = header_table(lines, first_line=F.col("line_no") == 1, quoted_commas=True, usable=False)
    if can_materialise(lines.sparkSession):
        heads = heads.checkpoint()
    rows = classify_lines(lines, heads=heads, materialise_heads=False, quoted_commas=True).where("_n_fields = _width")
    value, matches = F.col("value"), lambda pattern: F.count_if(F.col("value").rlike(pattern))
    fields = rows.select("file_name", F.posexplode("_fields").alias("at", "value")).withColumn("name", F.lit(None).cast("string"))
    named = heads.select(F.col("_hfile").alias("file_name"), F.posexplode("_header").alias("at", "name"))
    counts = fields.unionByName(named.withColumn("value", F.lit(None).cast("string"))).groupBy("file_name", "at").agg(
        F.max("name").alias("column_name"),
        F.count_if(value != "").alias("filled"),
        matches("^-?[0-9]+$").alias("whole_numbers"),
        matches("^-?[0-9]+([.][0-9]+)?$").alias("numbers"),
        F.count(wallclock("value")).alias("times"),
    )
    all_are = lambda column: F.col("filled") == F.col(column)
    kind = F.when(all_are("whole_numbers"), "int").when(all_are("numbers"), "double").when(all_are("times"), "timestamp")
    return counts.select(
        "file_name",
        (F.col("at") + 1).alias("position"),
        "column_name",
        "filled",
        "whole_numbers",
        "numbers",
        "times",
        F.when(F.col("filled") > 0, kind.otherwise("string")).alias("value_type"),
    )
