"""DuckDB statements that state what the queries return, for testing.

Each constant is one statement over the tables registered as views under
their own names (``trips``, ``trip_csv``, ``trip_feed``). They are written
independently of the Spark code -- plain conditional aggregates and window
functions -- and the tests compare every query with its statement.
"""

from __future__ import annotations

from ridebuckets.sources.trip_csv import TRIP_CSV_COLUMNS

# Fixed buckets as (share name, extreme name, DuckDB predicate on pc).
_FIXED = (
    ("null", "null", "pc IS NULL"),
    ("zero", "0", "pc = 0"),
    ("1p", "1", "pc = 1"),
    ("2p", "2", "pc = 2"),
    ("3p", "3", "pc = 3"),
    ("4p_plus", "G3", "pc > 3"),
)


def _window_rows(source: str, start: str, end: str, keys: str = "CAST(tpep_pickup_datetime AS DATE) AS date") -> str:
    return (
        f"SELECT {keys}, passenger_count AS pc, total_amount AS amt FROM {source} "
        f"WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'"
    )


def _pct(n: str, total: str) -> str:
    return f"round(CAST({n} AS DOUBLE) / nullif({total}, 0) * 100, 2) + 0.0"


def share_statement(
    source: str = "trips",
    start: str = "2025-01-01",
    end: str = "2025-01-31",
    keys=("date",),
    key_exprs: str | None = None,
    sentinel: bool = False,
    extremes: str | None = None,
) -> str:
    """Daily-share family over ``source``: plain, sentinel, true or summed extremes."""
    key_list = ", ".join(keys)
    rows = _window_rows(source, start, end, key_exprs or "CAST(tpep_pickup_datetime AS DATE) AS date")
    if extremes == "summed":
        inner = f"SELECT {key_list}, pc, count(*) AS n, max(amt) AS mx, min(amt) AS mn FROM w GROUP BY ALL"
        aggs = []
        for s, e, p in _FIXED:
            aggs.append(f"CAST(coalesce(sum(n) FILTER (WHERE {p}), 0) AS BIGINT) AS n_{s}")
            for m in ("mx", "mn"):
                in_order = f"list(coalesce({m}, 0.0) ORDER BY pc) FILTER (WHERE {p})"
                aggs.append(f"coalesce(list_sum({in_order}), 0.0) AS {m}_{s}")
        counted = f"WITH w AS ({rows}), g AS ({inner}), d AS (SELECT {key_list}, {', '.join(aggs)} FROM g GROUP BY ALL)"
    else:
        aggs = []
        for s, e, p in _FIXED:
            aggs.append(f"CAST(count(*) FILTER (WHERE {p}) AS BIGINT) AS n_{s}")
            if extremes == "true":
                aggs.append(f"max(amt) FILTER (WHERE {p}) AS mx_{s}")
                aggs.append(f"min(amt) FILTER (WHERE {p}) AS mn_{s}")
        counted = f"WITH w AS ({rows}), d AS (SELECT {key_list}, {', '.join(aggs)} FROM w GROUP BY ALL)"
    null_n = "CASE WHEN n_null > 0 THEN -1 ELSE 0 END" if sentinel else "n_null"
    total = f"({null_n} + n_zero + n_1p + n_2p + n_3p + n_4p_plus)"
    cols = [key_list]
    for s, e, _ in _FIXED:
        n = null_n if s == "null" else f"n_{s}"
        cols.append(f"{_pct(n, total)} AS percentage_{s}")
        if extremes:
            cols.append(f"mx_{s} AS maxP{e}")
            cols.append(f"mn_{s} AS minP{e}")
    return f"{counted} SELECT {', '.join(cols)} FROM d"


def dynamic_statement(
    max_count: int | None,
    source: str = "trips",
    start="2025-01-01",
    end="2025-01-31",
    key: str = "date",
    key_expr: str = "CAST(tpep_pickup_datetime AS DATE)",
    divisor: str = "trips",
    empty_extreme: str = "zero",
    layout: str = "profile",
) -> str:
    """A dynamic-bucket report for buckets NULL and 0..max_count, for a known largest count.

    ``divisor`` is "trips" (the buckets' trips) or "passengers" (the sum of
    the day's counts); ``empty_extreme`` is "zero" or "null"; ``layout`` is
    "profile" (share, maxP, minP per bucket) or "pivot" (trips, maxP, minP).
    """
    buckets = [("null", "null", "pc IS NULL")]
    if max_count is not None and max_count >= 0:
        buckets += [(f"{i}p", str(i), f"pc = {i}") for i in range(max_count + 1)]
    aggs = ["CAST(sum(pc) AS BIGINT) AS passengers"]
    for s, e, p in buckets:
        aggs.append(f"CAST(count(*) FILTER (WHERE {p}) AS BIGINT) AS n_{e}")
        aggs.append(f"max(amt) FILTER (WHERE {p}) AS mx_{e}")
        aggs.append(f"min(amt) FILTER (WHERE {p}) AS mn_{e}")
    total = "(" + " + ".join(f"n_{e}" for _, e, _ in buckets) + ")" if divisor == "trips" else "passengers"
    cols = [key]
    for s, e, _ in buckets:
        if layout == "pivot":
            cols.append(f"n_{e} AS trips_{s}")
        else:
            cols.append(f"{_pct(f'n_{e}', total)} AS percentage_{s}")
        for m, prefix in (("mx", "maxP"), ("mn", "minP")):
            value = f"coalesce({m}_{e}, 0.0)" if empty_extreme == "zero" else f"{m}_{e}"
            cols.append(f"{value} AS {prefix}{e}")
    rows = _window_rows(source, start, end, f"{key_expr} AS {key}")
    return (
        f"WITH w AS ({rows}), d AS (SELECT {key}, {', '.join(aggs)} FROM w GROUP BY {key}) "
        f"SELECT {', '.join(cols)} FROM d"
    )


def given_max_statement(source: str = "trips", start="2025-01-01", end="2025-01-31", max_count: int = 9) -> str:
    """The dynamic profile for buckets NULL and 0..max_count, extremes 0.0 when empty."""
    return dynamic_statement(max_count, source, start, end)


def largest_count_statement(source: str = "trips", start="2025-01-01", end="2025-01-31") -> str:
    """The largest passenger count in the window, which sets the dynamic reports' width."""
    return f"SELECT max(pc) FROM ({_window_rows(source, start, end)})"


def long_profile_statement(source: str = "trips", start="2025-01-01", end="2025-01-31") -> str:
    """One row per (day, bucket) over NULL and 0..M, empty buckets included."""
    rows = _window_rows(source, start, end)
    return (
        f"WITH w AS ({rows}), "
        "g AS (SELECT date, pc, count(*) AS n, max(amt) AS mx, min(amt) AS mn FROM w GROUP BY ALL), "
        "m AS (SELECT max(pc) AS m FROM w), "
        "days AS (SELECT date, CAST(coalesce(sum(n) FILTER (WHERE pc IS NULL OR pc >= 0), 0) AS BIGINT) AS total "
        "FROM g GROUP BY date), "
        "b AS (SELECT CAST(NULL AS INTEGER) AS bucket UNION ALL "
        "SELECT CAST(unnest(range(0, coalesce(m.m, -1) + 1)) AS INTEGER) FROM m), "
        "grid AS (SELECT days.date, days.total, b.bucket FROM days CROSS JOIN b) "
        "SELECT grid.date, grid.bucket, CAST(coalesce(g.n, 0) AS BIGINT) AS trips, "
        f"{_pct('coalesce(g.n, 0)', 'grid.total')} AS share, g.mx AS max_amount, g.mn AS min_amount "
        "FROM grid LEFT JOIN g ON grid.date = g.date AND grid.bucket IS NOT DISTINCT FROM g.pc"
    )


def long_summary_statement(source="trips", start="2025-01-01", end="2025-01-31", extremes=False) -> str:
    """Trips (and extremes) per (day, passenger count)."""
    rows = _window_rows(source, start, end)
    ext = ", max(amt) AS max_amount, min(amt) AS min_amount" if extremes else ""
    return (
        f"WITH w AS ({rows}) SELECT date, pc AS passenger_count, CAST(count(*) AS BIGINT) AS trips_count{ext} "
        "FROM w GROUP BY ALL"
    )


# --- the CSV lines ----------------------------------------------------------

_WS = "' \t\r\n'"


def _clean(f: str) -> str:
    return f"trim(regexp_replace(trim({f}, {_WS}), '^\"(.*)\"$', '\\1'), {_WS})"


def _parse(f: str, kind: str) -> str:
    if kind == "time":
        return (
            f"CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_cast({f} AS TIMESTAMP) END"
        )
    if kind == "whole":
        return (
            f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN try_cast(regexp_extract({f}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
        )
    if kind == "int":
        return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN try_cast({f} AS INTEGER) END"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({f} AS DOUBLE) END"
    return f"nullif({f}, '')"


def csv_classified_statement() -> str:
    """Every CSV data line with its typed values ``v0..v17``, field count and reason."""
    n = len(TRIP_CSV_COLUMNS)
    pos = ", ".join(f"list_position(header, '{c.header}') AS p{i}" for i, c in enumerate(TRIP_CSV_COLUMNS))
    texts = ", ".join(
        f"CASE WHEN p{i} > 0 THEN {_clean(f'list_extract(raw, p{i})')} END AS t{i}" for i in range(n)
    )
    values = ", ".join(f"{_parse(f't{i}', c.kind)} AS v{i}" for i, c in enumerate(TRIP_CSV_COLUMNS))
    pickup = next(i for i, c in enumerate(TRIP_CSV_COLUMNS) if c.header == "tpep_pickup_datetime")
    bad = " OR ".join(
        f"(t{i} <> '' AND v{i} IS NULL)" for i, c in enumerate(TRIP_CSV_COLUMNS) if i != pickup
    )
    return (
        "WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '^\\x{FEFF}', '') AS body FROM trip_csv), "
        f"h AS (SELECT file_name AS hfile, list_transform(string_split(body, ','), lambda f: {_clean('f')}) AS header "
        "FROM l WHERE line_no = 1), "
        f"hp AS (SELECT hfile, header, {pos} FROM h), "
        "j AS (SELECT l.*, hp.*, string_split(l.body, ',') AS raw FROM l JOIN hp ON l.file_name = hp.hfile), "
        f"d AS (SELECT *, len(raw) AS nf FROM j WHERE trim(body, {_WS}) <> '' "
        f"AND NOT coalesce(list_transform(raw, lambda f: {_clean('f')}) = header, false)), "
        f"t AS (SELECT *, {texts} FROM d), "
        f"v AS (SELECT *, {values} FROM t) "
        f"SELECT file_name, line_no, line, nf, {', '.join(f'v{i}' for i in range(n))}, "
        f"CASE WHEN nf <> {n} THEN 'field_count' WHEN v{pickup} IS NULL THEN 'pickup_time' "
        f"WHEN {bad} THEN 'bad_value' END AS reason FROM v"
    )


def csv_scan_statement() -> str:
    """Typed rows of every 18-field CSV data line, header names."""
    cols = ", ".join(f"v{i} AS {c.header}" for i, c in enumerate(TRIP_CSV_COLUMNS))
    return f"WITH c AS ({csv_classified_statement()}) SELECT {cols} FROM c WHERE nf = {len(TRIP_CSV_COLUMNS)}"


def csv_ingest_statement() -> str:
    """Accepted CSV lines under the trips table's names."""
    cols = ", ".join(f"v{i} AS {c.name}" for i, c in enumerate(TRIP_CSV_COLUMNS))
    return f"WITH c AS ({csv_classified_statement()}) SELECT file_name, line_no, {cols} FROM c WHERE reason IS NULL"


def csv_quarantine_statement() -> str:
    """Unreadable CSV data lines with their reason."""
    return f"WITH c AS ({csv_classified_statement()}) SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL"


def _with(cte: str, statement: str) -> str:
    """Prefix a common table expression to a statement that may have its own."""
    if statement.startswith("WITH "):
        return f"WITH {cte}, {statement[len('WITH '):]}"
    return f"WITH {cte} {statement}"


def over_csv(statement: str) -> str:
    """Run a trips statement over the typed CSV trips instead of ``trips``."""
    return _with(f"csv_trips AS ({csv_scan_statement()})", statement.replace("FROM trips", "FROM csv_trips", 1))


def first_messages_statement() -> str:
    """Each trip of the feed once, with its first message."""
    return (
        "SELECT trip_uid, msg_id, received_at, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, "
        "passenger_count, pu_location_id, do_location_id, trip_distance, total_amount FROM ("
        "SELECT *, row_number() OVER (PARTITION BY trip_uid ORDER BY received_at, msg_id) AS rn FROM trip_feed"
        ") WHERE rn = 1"
    )


def over_feed(statement: str) -> str:
    """Run a trips statement over the de-duplicated feed instead of ``trips``."""
    return _with(f"feed_trips AS ({first_messages_statement()})", statement.replace("FROM trips", "FROM feed_trips", 1))


DAILY_SHARE = share_statement()
DAILY_SHARE_NULL_SENTINEL = share_statement(sentinel=True)
DAILY_SHARE_EXTREMES = share_statement(extremes="true")
DAILY_SHARE_SUMMED_EXTREMES = share_statement(extremes="summed")
ZONE_DAILY_SHARE = share_statement(
    keys=("pu_location_id", "date"),
    key_exprs="pu_location_id, CAST(tpep_pickup_datetime AS DATE) AS date",
)
VENDOR_DAILY_SHARE = share_statement(
    keys=("vendor_id", "date"),
    key_exprs="vendor_id, CAST(tpep_pickup_datetime AS DATE) AS date",
)
HOURLY_SHARE = share_statement(keys=("hour",), key_exprs="date_trunc('hour', tpep_pickup_datetime) AS hour")
DAILY_PROFILE_GIVEN_MAX = given_max_statement()
DAILY_BUCKET_PROFILE_LONG = long_profile_statement()
GROUP_COUNT = long_summary_statement()
GROUP_COUNT_EXTREMES = long_summary_statement(extremes=True)
GLOBAL_MAX = (
    "SELECT max(passenger_count) AS max_passenger_count FROM trips "
    "WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'"
)
GROUP_SUM = (
    "SELECT CAST(tpep_pickup_datetime AS DATE) AS date, CAST(sum(passenger_count) AS BIGINT) AS passengers "
    "FROM trips WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY 1"
)
PIVOT_FIXED = (
    "WITH w AS (" + _window_rows("trips", "2025-01-01", "2025-01-31") + ") SELECT date, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE {p}) AS BIGINT) AS trips_{s}" for s, _, p in _FIXED)
    + " FROM w GROUP BY date"
)
CSV_SCAN = csv_scan_statement()
TRIP_CSV_INGEST = csv_ingest_statement()
CSV_LINE_QUARANTINE = csv_quarantine_statement()
CSV_QUARANTINE_SUMMARY = (
    f"WITH c AS ({csv_classified_statement()}), f AS (SELECT file_name, reason, 1 AS n FROM c "
    "UNION ALL SELECT file_name, NULL, 0 FROM trip_csv WHERE line_no = 1) "
    "SELECT file_name, CAST(sum(n) AS BIGINT) AS data_lines, "
    "CAST(coalesce(sum(n) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS accepted_lines, CAST(0 AS BIGINT) AS no_header_lines, "
    "CAST(coalesce(sum(n) FILTER (WHERE reason = 'field_count'), 0) AS BIGINT) AS field_count_lines, "
    "CAST(coalesce(sum(n) FILTER (WHERE reason = 'pickup_time'), 0) AS BIGINT) AS pickup_time_lines, "
    "CAST(coalesce(sum(n) FILTER (WHERE reason = 'bad_value'), 0) AS BIGINT) AS bad_value_lines "
    "FROM f GROUP BY file_name"
)
SHARE_REPORT_JOB = over_csv(DAILY_SHARE)
SHARE_REPORT_SENTINEL_JOB = over_csv(DAILY_SHARE_NULL_SENTINEL)
EXTREMES_REPORT_JOB = over_csv(DAILY_SHARE_EXTREMES)
SUMMED_EXTREMES_REPORT_JOB = over_csv(DAILY_SHARE_SUMMED_EXTREMES)
MONTHLY_SHARE_REPORTS_JOB = over_csv(share_statement(start="2025-01-01", end="2025-03-31"))
FEED_DEDUP = first_messages_statement()
DAILY_SHARE_FEED = over_feed(DAILY_SHARE)
DAILY_EXTREMES_FEED = over_feed(DAILY_SHARE_EXTREMES)
DAILY_COUNT_EXTREMES_FEED = over_feed(GROUP_COUNT_EXTREMES)



def feed_lateness_statement(start: str = "2025-01-01", end: str = "2025-01-31") -> str:
    """Every day's trips joined to each of its waits, so far and in all."""
    day, n = "CAST(tpep_pickup_datetime AS DATE)", "count(*) FILTER (WHERE {})"
    total = {late: n.format(f"{late} AND (pc IS NULL OR pc >= 0)") for late in ("m.w <= k.w", "true")}
    errors = [
        f"abs({_pct(n.format(f'm.w <= k.w AND {p}'), total['m.w <= k.w'])} - ({_pct(n.format(p), total['true'])}))"
        for _, _, p in _FIXED
    ]
    return (
        f"WITH f AS ({first_messages_statement()}), m AS (SELECT {day} AS date, passenger_count AS pc, "
        f"date_diff('day', {day}, CAST(received_at AS DATE)) AS w FROM f WHERE {day} BETWEEN DATE '{start}' AND DATE '{end}'), "
        "k AS (SELECT DISTINCT date, w FROM m) SELECT k.date, CAST(k.w AS INT) AS days_waited, "
        f"{n.format('m.w <= k.w')} AS trips_so_far, {_pct(n.format('m.w <= k.w'), 'count(*)')} AS percentage_so_far, "
        f"greatest({', '.join(errors)}) AS largest_share_error FROM k JOIN m USING (date) GROUP BY k.date, k.w"
    )


FEED_LATENESS = feed_lateness_statement()
FEED_FILE_RECONCILIATION = (
    f"WITH f AS ({csv_scan_statement()}), m AS ({first_messages_statement()}), "
    "b AS (SELECT tpep_pickup_datetime AS t, passenger_count AS c, 1 AS f, 0 AS m FROM f "
    "UNION ALL SELECT tpep_pickup_datetime, passenger_count, 0, 1 FROM m) "
    "SELECT CAST(t AS DATE) AS date, c AS passenger_count, CAST(sum(f) AS BIGINT) AS file_trips, "
    "CAST(sum(m) AS BIGINT) AS feed_trips, CAST(sum(m) - sum(f) AS BIGINT) AS difference FROM b GROUP BY 1, 2"
)


# --- the building steps, over the whole trips table ---------------------------

_DAY = "CAST(tpep_pickup_datetime AS DATE)"
_IN_JANUARY = f"{_DAY} BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'"
_WINDOW_TRIPS = f"SELECT *, {_DAY} AS date FROM trips WHERE {_IN_JANUARY}"
_BUCKET_NAME = (
    "CASE WHEN passenger_count IS NULL THEN 'null' WHEN passenger_count = 0 THEN 'zero' "
    "WHEN passenger_count = 1 THEN '1p' WHEN passenger_count = 2 THEN '2p' "
    "WHEN passenger_count = 3 THEN '3p' WHEN passenger_count > 3 THEN '4p_plus' END"
)
_SHARES = [s for s, _, _ in _FIXED]

PICKUP_DAYS = f"SELECT tpep_pickup_datetime, {_DAY} AS date FROM trips"
WITH_PICKUP_DAY = f"SELECT *, {_DAY} AS date FROM trips"
WINDOW_TRIPS = _WINDOW_TRIPS
PROFILE_COLUMNS = (
    f"SELECT {_DAY} AS date, tpep_pickup_datetime AS pickup_time, passenger_count AS category, "
    f"total_amount AS amount FROM trips WHERE {_IN_JANUARY}"
)
BUCKET_FLAGS = (
    "SELECT date, passenger_count, "
    + ", ".join(
        f"{p.replace('pc', 'passenger_count')} AS in_{s}"
        if s == "null"
        else f"coalesce({p.replace('pc', 'passenger_count')}, false) AS in_{s}"
        for s, _, p in _FIXED
    )
    + f" FROM ({_WINDOW_TRIPS})"
)
BUCKET_NAMES = f"SELECT date, passenger_count, {_BUCKET_NAME} AS bucket FROM ({_WINDOW_TRIPS})"
TRIPS_PER_DAY = f"SELECT date, CAST(count(*) AS BIGINT) AS trips_count FROM ({_WINDOW_TRIPS}) GROUP BY date"
CONDITIONAL_COUNTS = (
    "SELECT date, "
    "CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS trips_unknown, "
    "CAST(count(*) FILTER (WHERE passenger_count = 0) AS BIGINT) AS trips_without_passengers, "
    "CAST(count(*) FILTER (WHERE passenger_count >= 1) AS BIGINT) AS trips_with_passengers "
    f"FROM ({_WINDOW_TRIPS}) GROUP BY date"
)
CONDITIONAL_EXTREMES = (
    "SELECT date, "
    "max(total_amount) FILTER (WHERE passenger_count IS NULL) AS max_amount_unknown, "
    "min(total_amount) FILTER (WHERE passenger_count IS NULL) AS min_amount_unknown, "
    "max(total_amount) FILTER (WHERE passenger_count > 3) AS max_amount_4p_plus, "
    "min(total_amount) FILTER (WHERE passenger_count > 3) AS min_amount_4p_plus "
    f"FROM ({_WINDOW_TRIPS}) GROUP BY date"
)
FIRST_DAYS = f"SELECT * FROM ({DAILY_SHARE}) ORDER BY date LIMIT 20"
BUCKET_TOTALS = (
    f"SELECT *, {' + '.join(f'trips_{s}' for s in _SHARES)} AS trips_total FROM ({PIVOT_FIXED})"
)
UNROUNDED_SHARES = (
    "SELECT date, "
    + ", ".join(f"CAST(trips_{s} AS DOUBLE) / nullif(trips_total, 0) * 100 AS percentage_{s}" for s in _SHARES)
    + f" FROM ({BUCKET_TOTALS})"
)
DECIMAL_SHARES = (
    "SELECT date, "
    + ", ".join(
        f"CAST(CAST(trips_{s} AS DOUBLE) / nullif(trips_total, 0) * 100 AS DECIMAL(6,2)) AS percentage_{s}"
        for s in _SHARES
    )
    + f" FROM ({BUCKET_TOTALS})"
)
ALL_TRIPS = "SELECT * FROM trips"
