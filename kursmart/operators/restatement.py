"""How published figures change afterwards: late data after a month's close, and revised rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursmart.functions.dates import month_start
from kursmart.operators.mart import BASE_CURRENCY, attach_model_and_rate, revenue_base


def _known_sessions(web_sessions: DataFrame, year: int) -> DataFrame:
    """Session versions that count in a figure: as known when their month closed, and as known today.

    A version holds from its export to the next one. It belongs to the month of its own date, so it can
    count in one close only, and one window over the versions finds all closes of the year. ``closed`` and
    ``final`` tell in which figures a version counts; no session has two versions in one of them.
    """
    versions = Window.partitionBy("session_id").orderBy("loaded_at")
    close = F.add_months(month_start(F.col("session_date")), 1).cast("timestamp_ntz")
    rows = web_sessions.select("session_id", "session_date", "model_id", "loaded_at")
    rows = rows.withColumn("_next", F.lead("loaded_at").over(versions)).filter(F.year("session_date") == year)
    final = F.col("_next").isNull()
    at_close = (F.col("loaded_at") < close) & (final | (F.col("_next") >= close))
    return rows.select("session_id", "session_date", "model_id", at_close.alias("closed"), final.alias("final")).filter("closed or final")


def _units_at_closes(deals: DataFrame, year: int) -> DataFrame:
    """Per session with deals: the units sold before each month's close, as an array, and all units."""
    closes = [F.make_date(F.lit(year + month // 12), F.lit(month % 12 + 1), F.lit(1)) for month in range(1, 13)]
    before = [F.sum(F.when(F.col("deal_date") < close, F.col("quantity"))) for close in closes]
    sold = deals.filter(F.col("session_id").isNotNull())
    return sold.groupBy("session_id").agg(F.array(*before).alias("_closed_units"), F.sum("quantity").alias("_final_units"))


def month_close_restatement(
    web_sessions: DataFrame, deals: DataFrame, car_models: DataFrame, rates: DataFrame, year: int = 2020
) -> DataFrame:
    """Per month of ``year``: sessions, conversions and revenue as known at its close, and as known today.

    At the close only session versions exported before it and deals dated before it were known; deals
    without a date count today only. Models and rates are today's on both sides.
    """
    known = _known_sessions(web_sessions, year).join(_units_at_closes(deals, year), "session_id", "left")
    states = F.array_compact(F.array(
        F.when(F.col("closed"), F.struct(F.lit("closed").alias("state"), F.get("_closed_units", F.month("session_date") - 1).alias("sold"))),
        F.when(F.col("final"), F.struct(F.lit("final").alias("state"), F.col("_final_units").alias("sold"))),
    ))
    with_units = known.select("session_date", "model_id", F.inline(states)).withColumn("units", F.coalesce("sold", F.lit(0)).cast("bigint"))
    priced = attach_model_and_rate(with_units, car_models, rates)
    revenue = revenue_base(F.col("units"), F.col("price"), F.col("rate_value"), F.col("nominal"))
    priced = priced.select(month_start(F.col("session_date")).alias("month"), "state", (F.col("units") > 0).alias("converted"), revenue.alias("revenue"))

    def figure(state: str) -> list[Column]:
        counted = F.col("state") == state
        return [
            F.count_if(counted).alias(f"{state}_sessions"),
            F.count_if(counted & F.col("converted")).alias(f"{state}_converted"),
            F.coalesce(F.sum(F.when(counted, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias(f"{state}_revenue"),
        ]

    found = priced.groupBy("month").agg(*figure("closed"), *figure("final"))
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    months = web_sessions.sparkSession.range(12).select(F.add_months(first, F.col("id").cast("int")).alias("month"))
    columns = [f"{state}_{figure}" for figure in ("sessions", "converted", "revenue") for state in ("closed", "final")]
    return months.join(found, "month", "left").select("month", *columns).fillna(0)


def constant_currency_revenue(mart: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly revenue per currency at each day's rate and at the currency's first rate; the gap is the rate's effect."""
    first = rates.groupBy("currency_code").agg(F.min_by(F.struct("nominal", "rate_value"), "rate_date").alias("_first"))
    base = F.col("currency_code") == BASE_CURRENCY
    sold = mart.filter(F.col("converted") & F.col("session_date").isNotNull() & F.col("revenue_base").isNotNull())
    sold = sold.join(first, "currency_code", "left").select(
        month_start(F.col("session_date")).alias("month"), "currency_code", "units", "price", "revenue_base",
        F.when(base, F.lit(1)).otherwise(F.col("_first.nominal")).alias("nominal"),
        F.when(base, F.lit(1)).otherwise(F.col("_first.rate_value")).cast("decimal(12,4)").alias("rate_value"),
    )
    fixed = revenue_base(F.col("units"), F.col("price"), F.col("rate_value"), F.col("nominal"))
    sums = sold.groupBy("month", "currency_code").agg(
        F.sum("units").alias("units"),
        F.sum("revenue_base").cast("decimal(28,2)").alias("revenue_base"),
        F.sum(fixed).cast("decimal(28,2)").alias("revenue_fixed"),
    )
    return sums.withColumn("fx_effect", (F.col("revenue_base") - F.col("revenue_fixed")).cast("decimal(28,2)"))


# ------------------------------------------------------------------------------------ revised rates


def rate_changes(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Days and currencies whose nominal or rate differs between two rate tables, with both quotes."""
    sides = [
        rates.filter(F.col("currency_code") != BASE_CURRENCY).select(
            F.col("rate_date").alias("session_date"), "currency_code", F.col("nominal").alias(f"{side}_nominal"), F.col("rate_value").alias(f"{side}_rate_value")
        )
        for side, rates in (("old", old_rates), ("new", new_rates))
    ]
    same = F.col("old_nominal").eqNullSafe(F.col("new_nominal")) & F.col("old_rate_value").eqNullSafe(F.col("new_rate_value"))
    return sides[0].join(sides[1], ["session_date", "currency_code"], "full").filter(~same)


def _new_revenue() -> Column:
    return revenue_base(F.col("units"), F.col("price"), F.col("new_rate_value"), F.col("new_nominal"))


def repriced_sessions(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """Every mart row whose rate changes, with its rates and revenue before and after.

    A row that already has the new rate, from an earlier run, is not listed.
    """
    same = F.col("nominal").eqNullSafe(F.col("new_nominal")) & F.col("rate_value").eqNullSafe(F.col("new_rate_value"))
    return mart.join(changes, ["session_date", "currency_code"]).filter(~same).select(
        "session_id", "session_date", "currency_code", F.col("nominal").alias("old_nominal"), F.col("rate_value").alias("old_rate_value"),
        "new_nominal", "new_rate_value", F.col("revenue_base").alias("old_revenue_base"), _new_revenue().alias("new_revenue_base"),
    )


def reprice(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """The mart with changed rates applied: only rows of a changed day and currency get new values."""
    joined = mart.join(changes.withColumn("_changed", F.lit(True)), ["session_date", "currency_code"], "left")
    new = {"nominal": F.col("new_nominal"), "rate_value": F.col("new_rate_value"), "revenue_base": _new_revenue()}
    return joined.withColumns({c: F.when(F.col("_changed"), v).otherwise(F.col(c)) for c, v in new.items()}).select(*mart.columns)
