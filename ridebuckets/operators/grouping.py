"""Long summaries: counts, extremes and sums per (key, category).

These are the building blocks every report starts from. Each is one
``groupBy().agg()``: Spark aggregates partially inside every scan task and
shuffles at most one row per group per task, so a day or zone that holds a
third of all trips costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

from ridebuckets.functions.days import wallclock, within_days


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def trips_in_window(
    trips: DataFrame, start, end, ts: str = "tpep_pickup_datetime", day: str = "date"
) -> DataFrame:
    """Keep trips whose pickup day is in ``[start, end]`` and add that day.

    NULL pickup times never pass. The predicate reaches the Parquet scan as
    a timestamp range, so row groups outside the window are skipped. A
    text time column is first read as ``yyyy-MM-dd HH:mm:ss`` wall-clock
    time; other text gives NULL and drops out.
    """
    if isinstance(trips.schema[ts].dataType, StringType):
        trips = trips.withColumn(ts, wallclock(ts))
    return trips.filter(within_days(ts, start, end)).withColumn(day, F.to_date(F.col(ts)))


def group_count(df: DataFrame, keys=("date", "passenger_count"), name: str = "trips_count") -> DataFrame:
    """Rows per group; a NULL key is a group of its own."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def group_count_extremes(
    df: DataFrame,
    keys=("date", "passenger_count"),
    measure: str = "total_amount",
    names=("trips_count", "max_amount", "min_amount"),
) -> DataFrame:
    """Rows, highest and lowest ``measure`` per group.

    Rows with a NULL measure are counted but never compared, so a group of
    only NULL amounts has NULL extremes.
    """
    n, mx, mn = names
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias(n), F.max(measure).alias(mx), F.min(measure).alias(mn)
    )


def group_sum(df: DataFrame, keys=("date",), col: str = "passenger_count", name: str = "passengers") -> DataFrame:
    """Sum of ``col`` per group; NULLs are skipped, NULL if all are NULL."""
    return df.groupBy(*_keys(keys)).agg(F.sum(col).alias(name))


def regroup_sum(df: DataFrame, keys, cols) -> DataFrame:
    """Sum already aggregated columns again over coarser keys."""
    return df.groupBy(*_keys(keys)).agg(*[F.sum(c).alias(c) for c in cols])


def global_max(df: DataFrame, col: str = "passenger_count", name: str = "max_passenger_count") -> DataFrame:
    """One row holding the largest non-NULL ``col``; NULL for no such value."""
    return df.agg(F.max(col).alias(name))


def largest_count(df: DataFrame, col: str = "passenger_count") -> int | None:
    """The largest category value as a Python int, for sizing a wide report.

    The dynamic reports call it on their small materialised per-(day,
    count) summary, so it reads a few hundred rows, not the trips.
    Whole-valued fractional counts (``2.0``) are accepted; a fraction such
    as ``1.5`` is an error, since it names no bucket.
    """
    c: Column = F.col(col)
    dtype = df.schema[col].dataType
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        row = df.agg(F.max(c).alias("m"), F.count_if(c != F.floor(c)).alias("frac")).first()
        if row["frac"]:
            raise ValueError(f"{col} holds {row['frac']} values that are not whole numbers")
    else:
        row = df.agg(F.max(c).alias("m")).first()
    m = row["m"]
    return None if m is None else int(m)


ARRIVAL = ("received_at", "msg_id")

# Columns of the de-duplicated trips table, in order.
TRIP_COLUMNS = (
    "trip_uid",
    "msg_id",
    "received_at",
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "total_amount",
)


def message_struct(columns, *more) -> Column:
    """A message as a struct that sorts by arrival."""
    rest = [c for c in columns if c not in ARRIVAL and c != "trip_uid"]
    return F.struct(*ARRIVAL, *rest, *more)


def first_messages(messages: DataFrame, columns=TRIP_COLUMNS) -> DataFrame:
    """Each trip once, with the values of its earliest message among the rows given."""
    first = messages.groupBy("trip_uid").agg(F.min(message_struct(columns)).alias("first"))
    return first.select("trip_uid", "first.*").select(*columns)
