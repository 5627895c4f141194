"""A small hand-checked trips table, made up for the tests, with every awkward case the reports meet.

Window 2020-01-01 to 2020-01-31. It holds a count outside the window that
must not widen dynamic reports, NULL counts (alone on a day and mixed),
a NULL amount, a negative count alone on its day, the first and last
second of the window, a row just after it and a NULL pickup time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType, TimestampNTZType

START, END = "2020-01-01", "2020-01-31"

SCHEMA = StructType(
    [
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("total_amount", DoubleType()),
    ]
)


def _t(text):
    return None if text is None else dt.datetime.fromisoformat(text)


ROWS = [
    (_t("2019-12-31 23:59:59"), 9, 99.0),
    (_t("2020-01-01 00:00:00"), 1, 10.0),
    (_t("2020-01-01 00:28:15"), 1, -5.0),
    (_t("2020-01-01 12:00:00"), 0, 7.5),
    (_t("2020-01-01 13:05:00"), 2, 20.0),
    (_t("2020-01-01 14:00:00"), 4, 30.0),
    (_t("2020-01-01 15:00:00"), 4, 12.0),
    (_t("2020-01-01 16:00:00"), 6, 50.0),
    (_t("2020-01-01 17:00:00"), None, 40.0),
    (_t("2020-01-01 23:59:59"), None, 15.0),
    (_t("2020-01-02 08:00:00"), None, 9.0),
    (_t("2020-01-03 08:00:00"), None, 8.0),
    (_t("2020-01-03 09:00:00"), 0, None),
    (_t("2020-01-04 08:00:00"), -1, 5.0),
    (_t("2020-01-31 23:59:59"), 3, 11.0),
    (_t("2020-02-01 00:00:00"), 1, 6.0),
    (None, 1, 6.0),
]


def edge_trips(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
