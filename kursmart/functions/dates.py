"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ISO timestamp with a required offset: Z, +HH:MM or +HHMM (either sign), seconds optional fraction.
_ISO_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def offset_timestamp_date(text: Column) -> Column:
    """The calendar date written in an ISO timestamp with an offset, in that offset (no zone shift).

    NULL when the offset is missing, the form differs, or the date or time is not a real one.
    """
    local = F.substring(text, 1, 19)
    valid = F.regexp_like(text, F.lit(_ISO_WITH_OFFSET)) & F.try_to_timestamp(
        local, F.lit("yyyy-MM-dd'T'HH:mm:ss")
    ).isNotNull()
    return F.when(valid, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_day(text: Column, *patterns: str) -> Column:
    """The first pattern that yields a real date; NULL when none does (31.02.2020 is NULL)."""
    return F.coalesce(*[F.try_to_date(text, p) for p in patterns])


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def date_spine(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included; empty when reversed."""
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    bounds = spark.range(1).select(F.lit(start).alias("s"), F.lit(end).alias("e"))
    days = F.when(F.col("s") <= F.col("e"), F.sequence(F.col("s"), F.col("e"), F.expr("interval 1 day")))
    return bounds.select(F.explode(days).alias(name))
