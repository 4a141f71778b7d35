"""Insert-only and upsert merges on a small made-up USD table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kursmart.operators.merge import first_per_key, last_per_key, merge_insert_missing, merge_upsert

T0 = dt.datetime(2020, 1, 1, 9, 0)
T1 = dt.datetime(2021, 1, 1, 0, 0)


def d(day):
    return dt.date(2020, 1, day)


def frames(spark):
    target = spark.createDataFrame(
        [(d(1), "USD", 1, Decimal(60), T0), (d(2), "USD", 1, Decimal(61), None), (d(3), "USD", 1, Decimal(62), T0)],
        "rate_date date, currency_code string, nominal int, rate_value decimal(12,4), update_timestamp timestamp_ntz",
    )
    source = spark.createDataFrame(
        [(1, d(2), "USD", 10, Decimal(615)), (2, d(3), "USD", 1, Decimal(62)), (3, d(4), "USD", 1, Decimal(63)),
         (4, d(5), "USD", 1, Decimal(64)), (5, d(5), "USD", 1, Decimal(65))],
        "seq bigint, rate_date date, currency_code string, nominal int, rate_value decimal(12,4)",
    )
    return target, source


def as_map(df):
    return {r.rate_date.day: (r.nominal, int(r.rate_value), r.update_timestamp) for r in df.collect()}


def test_insert_missing_keeps_existing_rows_and_first_write(spark):
    target, source = frames(spark)
    first = first_per_key(source, ["rate_date", "currency_code"], ["nominal", "rate_value"], ["seq"])
    out = merge_insert_missing(target, first)
    assert as_map(out) == {1: (1, 60, T0), 2: (1, 61, None), 3: (1, 62, T0), 4: (1, 63, None), 5: (1, 64, None)}
    assert as_map(merge_insert_missing(out, first)) == as_map(out)


def test_upsert_stamps_matches_and_last_write_wins(spark):
    target, source = frames(spark)
    last = last_per_key(source, ["rate_date", "currency_code"], ["nominal", "rate_value"], ["seq"])
    out = merge_upsert(target, last, F.lit(T1).cast("timestamp_ntz"))
    assert as_map(out) == {1: (1, 60, T0), 2: (10, 615, T1), 3: (1, 62, T1), 4: (1, 63, None), 5: (1, 65, T1)}
