"""Typed trips from raw CSV lines, with unreadable lines set aside.

The delivered trip files arrive as a table of lines ``(file_name, line_no,
line)``. Each file is one CSV file whose line 1 is a header. Parsing runs
entirely in Spark expressions:

* a leading byte-order mark, a trailing carriage return and white space
  around fields are ignored, and a pair of double quotes around a field is
  removed;
* columns are bound by the names in each file's own header, whatever their
  order and case. Columns that a header lacks are NULL, others that it has
  are left out, and the lines of a file whose header does not name the
  pickup time are set aside under the reason ``no_header``;
* every field is validated against its column's type with a strict form
  (``yyyy-MM-dd HH:mm:ss`` wall-clock times, whole numbers, plain
  decimals) and ``try_cast``: a bad field never fails the job.

Each file's header row is joined to its lines. There is one header per
file, so that table is tiny; it is broadcast after its size has been
measured, and above the limit the join falls back to a shuffle in which
adaptive execution splits files with many lines.

Typing a line costs far more than reading it. A table of lines in few row
groups is scanned in few tasks: call ``lines.repartition(n)`` first to use
more cores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridebuckets.sources.scratch import can_materialise



@dataclass(frozen=True)
class CsvColumn:
    header: str  # name in the file header
    kind: str  # time, whole, int, double or string
    name: str  # name in the trips table


# The 18 columns of the delivered trip files, in file order, with the type
# each is read as and its name in the typed trips table.
TRIP_CSV_COLUMNS: tuple[CsvColumn, ...] = (
    CsvColumn("VendorID", "int", "vendor_id"),
    CsvColumn("tpep_pickup_datetime", "time", "tpep_pickup_datetime"),
    CsvColumn("tpep_dropoff_datetime", "time", "tpep_dropoff_datetime"),
    CsvColumn("passenger_count", "whole", "passenger_count"),
    CsvColumn("trip_distance", "double", "trip_distance"),
    CsvColumn("RatecodeID", "int", "ratecode_id"),
    CsvColumn("store_and_fwd_flag", "string", "store_and_fwd_flag"),
    CsvColumn("PULocationID", "int", "pu_location_id"),
    CsvColumn("DOLocationID", "int", "do_location_id"),
    CsvColumn("payment_type", "int", "payment_type"),
    CsvColumn("fare_amount", "double", "fare_amount"),
    CsvColumn("extra", "double", "extra"),
    CsvColumn("mta_tax", "double", "mta_tax"),
    CsvColumn("tip_amount", "double", "tip_amount"),
    CsvColumn("tolls_amount", "double", "tolls_amount"),
    CsvColumn("improvement_surcharge", "double", "improvement_surcharge"),
    CsvColumn("total_amount", "double", "total_amount"),
    CsvColumn("congestion_surcharge", "double", "congestion_surcharge"),
)

SPARK_TYPES = {"time": "timestamp_ntz", "whole": "int", "int": "int", "double": "double", "string": "string"}
PICKUP = "tpep_pickup_datetime"

# The header table is broadcast only while its text, summed over all
# files, stays under this many bytes; above it the join shuffles.
BROADCAST_HEADER_BYTES = 32 * 1024 * 1024

# The field rules are SQL expression templates over column names. Each
# stage of the parser is then one projection built from a few strings,
# rather than hundreds of column objects assembled one call at a time;
# only our own column names are ever substituted, never data values.

# Characters trimmed around lines and fields: space, tab, carriage return, newline.
_SPACE = "' \t\r\n'"
_BOM = "\ufeff"

# Accepted text forms: whole numbers (2 or 2.0), integers, plain decimals.
_WHOLE = "^[+-]?[0-9]+([.]0*)?$"
_INT = "^[+-]?[0-9]+$"
_DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_WALLCLOCK = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_sql(x: str) -> str:
    """``x`` without surrounding white space."""
    return f"btrim({x}, {_SPACE})"


def clean_field_sql(x: str) -> str:
    """Field ``x`` trimmed, without one pair of surrounding double quotes, trimmed again."""
    t = strip_sql(x)
    unquoted = (
        f"CASE WHEN startswith({t}, '\"') AND endswith({t}, '\"') AND length({t}) >= 2 "
        f"THEN substring({t}, 2, length({t}) - 2) ELSE {t} END"
    )
    return strip_sql(unquoted)


def line_text_sql(line: str = "line") -> str:
    """Line ``line`` without a leading byte-order mark."""
    return f"CASE WHEN startswith({line}, '{_BOM}') THEN substring({line}, 2) ELSE {line} END"


# A comma and the field after it, which in double quotes may hold commas.
_QUOTED_FIELD = ',([ \t]*"[^"]*(?:""[^"]*)*"[ \t\r]*(?=,|$)|[^,]*)'


def raw_fields_sql(line: str = "line", quoted_commas: bool = False) -> str:
    """The comma-separated fields of a line, uncleaned; fields in double quotes may hold commas if asked."""
    if quoted_commas:
        return f"regexp_extract_all(concat(',', {line_text_sql(line)}), '{_QUOTED_FIELD}', 1)"
    return f"split({line_text_sql(line)}, ',', -1)"


def cleaned_fields_sql(line: str = "line", quoted_commas: bool = False) -> str:
    """All fields of a line, cleaned (used for headers and header copies)."""
    return f"transform({raw_fields_sql(line, quoted_commas)}, f -> {clean_field_sql('f')})"


def parse_field_sql(text: str, kind: str) -> str:
    """Cleaned field ``text`` typed by ``kind``; empty or unreadable gives NULL."""
    if kind == "time":
        return f"CASE WHEN {text} RLIKE '{_WALLCLOCK}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    if kind == "whole":
        whole = f"regexp_extract({text}, '^([+-]?[0-9]+)', 1)"
        return f"CASE WHEN {text} RLIKE '{_WHOLE}' THEN try_cast({whole} AS INT) END"
    if kind == "int":
        return f"CASE WHEN {text} RLIKE '{_INT}' THEN try_cast({text} AS INT) END"
    if kind == "double":
        return f"CASE WHEN {text} RLIKE '{_DECIMAL}' THEN try_cast({text} AS DOUBLE) END"
    if kind == "string":
        return f"CASE WHEN {text} <> '' THEN {text} END"
    raise ValueError(f"unknown field kind {kind}")


def header_lines(lines: DataFrame) -> DataFrame:
    """The lines that hold their file's header.

    Line 1 of each file; for lines without numbers (read straight from
    files by :func:`read_csv_files`), a line naming the pickup time.
    The two cases are separate selections so that both reach the Parquet
    reader as pushed filters (``line_no = 1`` and ``line_no IS NULL``); on
    the numbered line table the second is skipped from row-group
    statistics alone.
    """
    number = F.col("line_no")
    numbered = lines.filter(number == F.lit(1))
    unnumbered = lines.filter(number.isNull()).filter(looks_like_header("line"))
    return numbered.unionByName(unnumbered)


def names_pickup(fields: str) -> str:
    """Whether an array of cleaned fields names the pickup time, the one column that every trip needs."""
    return f"array_contains(transform({fields}, f -> lower(f)), '{PICKUP}')"


def header_table(
    lines: DataFrame, file_col: str = "file_name", first_line=None, quoted_commas: bool = False, usable: bool = True
) -> DataFrame:
    """One row per file: its cleaned header and each column's 1-based position.

    ``first_line`` selects header rows; by default :func:`header_lines`.
    Position 0 marks a column the header does not name. ``usable`` keeps
    only headers that name the pickup time.
    """
    chosen = lines.filter(first_line) if first_line is not None else header_lines(lines)
    heads = chosen.select(F.col(file_col).alias("_hfile"), F.expr(cleaned_fields_sql("line", quoted_commas)).alias("_header"))
    heads = heads.groupBy("_hfile").agg(F.min("_header").alias("_header"))
    if usable:
        heads = heads.filter(names_pickup("_header"))
    named = heads.selectExpr("*", "transform(_header, f -> lower(f)) AS _names")
    return named.selectExpr(
        "_hfile",
        "_header",
        *[
            f"CAST(array_position(_names, '{c.header.lower()}') AS INT) AS _pos{i}"
            for i, c in enumerate(TRIP_CSV_COLUMNS)
        ],
    )


def looks_like_header(line: str = "line") -> Column:
    """Whether a line names the pickup time (for lines without numbers)."""
    return F.expr(f"CASE WHEN lower({line}) LIKE '%{PICKUP}%' THEN {names_pickup(cleaned_fields_sql(line))} ELSE false END")


def _join_headers(
    lines: DataFrame, heads: DataFrame, file_col: str, broadcast_bytes: int, materialise: bool = True
) -> DataFrame:
    """Attach each file's header to its lines.

    The header table has one row per file. With ``materialise`` it is
    computed once -- written to the shared checkpoint folder when the
    session names one -- and its size is measured on that small copy. It
    is broadcast only below ``broadcast_bytes``; otherwise the join
    shuffles on the file name and adaptive execution splits files with
    very many lines.
    """
    if materialise and can_materialise(heads.sparkSession):
        heads = heads.checkpoint(eager=True)
    size = heads.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.length(F.array_join("_header", ",")) + F.length("_hfile")), F.lit(0)).alias("chars"),
    ).first()
    estimate = size["chars"] + 96 * size["files"]
    small = F.broadcast(heads) if estimate <= broadcast_bytes else heads
    return lines.join(small, F.col(file_col) == F.col("_hfile"), "left")


def classify_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    heads: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_HEADER_BYTES,
    materialise_heads: bool = True,
    quoted_commas: bool = False,
) -> DataFrame:
    """Every data line with its typed fields and the reason it cannot be read.

    Data lines are all lines except each file's header, empty lines and
    copies of the header. Output: the input columns, ``_v{i}`` typed
    values in :data:`TRIP_CSV_COLUMNS` order, and ``reason``: NULL for a
    readable line, else ``no_header`` (its file names no pickup time),
    ``field_count`` (not as many fields as the header), ``pickup_time``
    (pickup missing or not ``yyyy-MM-dd HH:mm:ss``) or ``bad_value``
    (another non-empty field unreadable as its type). ``_others`` lists the
    header's further columns, or second ones of a name, with their text,
    and ``_fields`` all fields as text.

    The work is staged in projections -- split the line once, clean each
    field once, type it, then judge the line -- so no expression is
    evaluated twice per line; Catalyst keeps the stages apart because each
    stage's columns are read several times by the next.
    """
    if heads is None:
        heads = header_table(lines, file_col, quoted_commas=quoted_commas)
    keep = list(lines.columns)
    n_cols = len(TRIP_CSV_COLUMNS)
    pickup_i = next(i for i, c in enumerate(TRIP_CSV_COLUMNS) if c.header == PICKUP)
    joined = _join_headers(lines, heads, file_col, broadcast_bytes, materialise_heads)
    quoted = [f"`{c}`" for c in keep]

    split = joined.selectExpr(
        *quoted,
        "_header",
        *[f"_pos{i}" for i in range(n_cols)],
        f"{raw_fields_sql('line', quoted_commas)} AS _raw",
        f"{strip_sql(line_text_sql('line'))} AS _body",
    )
    is_copy = (
        f"CASE WHEN size(_raw) = size(_header) AND {clean_field_sql('_raw[0]')} = _header[0] "
        f"THEN transform(_raw, f -> {clean_field_sql('f')}) = _header ELSE false END"
    )
    data = split.filter(f"_body <> '' AND NOT ({is_copy})")

    known = ", ".join(f"_pos{i}" for i in range(n_cols))
    others = (
        f"transform(filter(sequence(1, size(_header)), i -> NOT array_contains(array({known}), i)), i -> named_struct("
        f"'name', _header[i - 1], 'value', nullif({clean_field_sql('try_element_at(_raw, i)')}, ''))) AS _others"
    )
    fields = data.selectExpr(
        *quoted,
        "size(_raw) AS _n_fields",
        "size(_header) AS _width",
        f"transform(_raw, f -> {clean_field_sql('f')}) AS _fields",
        others,
        *[
            f"{clean_field_sql(f'try_element_at(_raw, nullif(_pos{i}, 0))')} AS _t{i}"
            for i in range(n_cols)
        ],
    )
    typed = fields.selectExpr(
        *quoted,
        "_n_fields",
        "_width",
        "_fields",
        "_others",
        *[f"_t{i}" for i in range(n_cols)],
        *[f"{parse_field_sql(f'_t{i}', c.kind)} AS _v{i}" for i, c in enumerate(TRIP_CSV_COLUMNS)],
    )
    bad = " OR ".join(f"(_t{i} <> '' AND _v{i} IS NULL)" for i in range(n_cols) if i != pickup_i)
    reason = (
        f"CASE WHEN _width IS NULL THEN 'no_header' WHEN _n_fields <> _width THEN 'field_count' "
        f"WHEN _v{pickup_i} IS NULL THEN 'pickup_time' "
        f"WHEN coalesce({bad}, false) THEN 'bad_value' END AS reason"
    )
    return typed.selectExpr(*quoted, *[f"_v{i}" for i in range(n_cols)], reason, "_n_fields", "_width", "_fields", "_others")


def text_lines(text: DataFrame, file_col: str = "_metadata.file_path") -> DataFrame:
    """Lines of real CSV files read with the text source, as (file_name, line_no, line).

    The text source knows no line numbers, so ``line_no`` is NULL and each
    file's header is recognised by its content (see :func:`file_headers`).
    """
    return text.select(
        F.col(file_col).alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_csv_files(spark, path: str) -> DataFrame:
    """Lines of delivered CSV files on storage, as (file_name, line_no, line).

    Spark's text source splits large files across tasks; ``file_name`` is
    each file's full path and ``line_no`` is NULL, since the text source
    does not number lines. Headers are then recognised by their content
    (:func:`header_lines`), so every query over the line table -- the
    scan, the ingest and the report jobs -- runs on the files as they are.
    """
    # Lines end at a newline only; a trailing carriage return stays in the line and is trimmed later.
    text = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("_file"))
    return text_lines(text, "_file")


def file_headers(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Header table for lines without numbers: a line naming the pickup time."""
    return header_table(lines, file_col, first_line=looks_like_header("line"))


def csv_scan(
    lines: DataFrame, file_col: str = "file_name", heads: DataFrame | None = None, materialise_heads: bool = True
) -> DataFrame:
    """Typed trip rows from CSV lines, one per line with as many fields as its file's header.

    Columns are the 18 known ones, under the header's names. A field that cannot be
    read as its column's type is NULL and the row stays; repeated lines
    give repeated rows.
    """
    parsed = classify_lines(lines, file_col, heads, materialise_heads=materialise_heads)
    rows = parsed.filter(F.col("_n_fields") == F.col("_width"))
    return rows.select(*header_columns())


def header_columns() -> list[Column]:
    """The typed values of classified lines, under the header's names."""
    return [F.col(f"_v{i}").cast(SPARK_TYPES[c.kind]).alias(c.header) for i, c in enumerate(TRIP_CSV_COLUMNS)]


def accepted_trips(classified: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Readable lines as typed trips under the trips table's column names."""
    ok = classified.filter(F.col("reason").isNull())
    return ok.select(
        F.col(file_col).alias("file_name"),
        F.col("line_no").cast("bigint").alias("line_no"),
        *[F.col(f"_v{i}").cast(SPARK_TYPES[c.kind]).alias(c.name) for i, c in enumerate(TRIP_CSV_COLUMNS)],
    )


def quarantined_lines(classified: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Unreadable data lines, unchanged, with the reason they were set aside."""
    bad = classified.filter(F.col("reason").isNotNull())
    return bad.select(
        F.col(file_col).alias("file_name"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("line"),
        F.col("reason"),
    )


def ingest(lines: DataFrame, file_col: str = "file_name") -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into (accepted trips, quarantined lines).

    Every data line lands in exactly one of the two.
    """
    classified = classify_lines(lines, file_col)
    return accepted_trips(classified, file_col), quarantined_lines(classified, file_col)


REASONS = ("no_header", "field_count", "pickup_time", "bad_value")


def quarantine_summary(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per delivered file: its data lines, how many were accepted, and how many set aside per reason.

    A file that holds only its header has a row of zeros. One aggregation
    over the classified lines, combined map-side, so a file holding most
    lines costs no more shuffle than any other.
    """
    heads = header_table(lines, file_col)
    if can_materialise(lines.sparkSession):
        heads = heads.checkpoint()
    classified = classify_lines(lines, file_col, heads, materialise_heads=False)
    counted = classified.select(F.col(file_col).alias("file_name"), "reason", F.lit(1).alias("n"))
    files = heads.select(F.col("_hfile").alias("file_name"), F.lit(None).cast("string").alias("reason"), F.lit(0).alias("n"))
    reason, count = F.col("reason"), lambda p: F.coalesce(F.sum(F.when(p, F.col("n"))), F.lit(0))
    return counted.unionByName(files).groupBy("file_name").agg(
        F.sum("n").alias("data_lines"),
        count(reason.isNull()).alias("accepted_lines"),
        *[count(reason == F.lit(r)).alias(f"{r}_lines") for r in REASONS],
    )


def write_ingest(lines: DataFrame, output: str, file_col: str = "file_name", mode: str = "errorifexists") -> None:
    """Write the typed trips to ``<output>/accepted`` and the lines set aside to ``<output>/quarantined``.

    Both are Parquet tables, also where they are empty. With a checkpoint
    folder the lines are typed once, for both.
    """
    classified = classify_lines(lines, file_col)
    ok = F.col("reason").isNull()
    kept = F.when(~ok, F.col("line")).alias("line")
    rows = classified.select(file_col, "line_no", kept, "reason", *[f"_v{i}" for i in range(len(TRIP_CSV_COLUMNS))])
    if can_materialise(lines.sparkSession):
        rows = rows.checkpoint()
    accepted_trips(rows, file_col).write.mode(mode).parquet(f"{output}/accepted")
    quarantined_lines(rows, file_col).write.mode(mode).parquet(f"{output}/quarantined")


def read_ingest(spark, output: str) -> tuple[DataFrame, DataFrame]:
    """The (accepted trips, quarantined lines) tables written by :func:`write_ingest`."""
    return spark.read.parquet(f"{output}/accepted"), spark.read.parquet(f"{output}/quarantined")


def csv_trips_for_reports(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """The three columns the share reports read, from CSV lines as csv_scan types them."""
    return csv_scan(lines, file_col).select(PICKUP, "passenger_count", "total_amount")
