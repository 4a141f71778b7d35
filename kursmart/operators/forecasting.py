"""Forecasts from history: next days of rouble rates and next weeks of units per model.

Both fit a least-squares line per series to its whole history, with weights that halve with every
half-life of age. A line needs five weighted sums, so fitting is one grouped aggregate however many
series there are, and the horizon is generated with ``sequence``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kursmart.operators.rate_analytics import unit_rate
from kursmart.session import materialize


def _line(w: Column, wx: Column, wxx: Column, wy: Column, wxy: Column) -> tuple[Column, Column]:
    """Slope and value at x = 0 of the weighted least-squares line; null where x does not vary."""
    spread = F.nullif(w * wxx - wx * wx, F.lit(0.0))
    slope = (w * wxy - wx * wy) / spread
    return slope, (wy - slope * wx) / w


def rate_forecast(rates: DataFrame, horizon_days: int = 7, half_life_days: int = 30) -> DataFrame:
    """Per currency: a linear trend over all its days, projected forward.

    A rate weighs half as much as one that is ``half_life_days`` younger. Output: currency_code,
    forecast_date, horizon (days after the last rate), unit_rate_forecast, and the number of fitted
    rates and last observed unit rate.
    """
    r = rates.select("currency_code", "rate_date", unit_rate().alias("unit_rate"), F.unix_date("rate_date").alias("_day"))
    last = r.groupBy("currency_code").agg(F.max("_day").alias("_last_x"))
    x, y = (F.col("_day") - F.col("_last_x")).cast("double"), F.col("unit_rate").cast("double")
    w = F.when(y.isNotNull(), F.pow(F.lit(2.0), x / half_life_days))
    sums = {"_w": w, "_wx": w * x, "_wxx": w * x * x, "_wy": w * y, "_wxy": w * x * y}
    fit = r.join(last, "currency_code").groupBy("currency_code").agg(
        F.max("_last_x").alias("_last_x"),
        F.count(F.lit(1)).alias("fit_points"),
        F.max_by("unit_rate", "_day").alias("last_unit_rate"),
        *(F.sum(v).alias(k) for k, v in sums.items()),
    )
    slope, level = _line(*map(F.col, sums))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon"))
    x = F.col("_last_x") + F.col("horizon")
    forecast = F.coalesce(level + slope * F.col("horizon"), F.col("last_unit_rate"))
    return steps.select(
        "currency_code",
        F.date_from_unix_date(x.cast("int")).alias("forecast_date"),
        F.col("horizon").cast("int"),
        forecast.alias("unit_rate_forecast"),
        F.col("fit_points").cast("int"),
        "last_unit_rate",
    )


def weekly_model_units(sessions: DataFrame, deals: DataFrame) -> DataFrame:
    """Units sold per car model and week (Monday) of the deal date."""
    model_of = sessions.select("session_id", "model_id").filter(F.col("model_id").isNotNull())
    d = deals.filter(F.col("deal_date").isNotNull() & F.col("session_id").isNotNull())
    j = d.join(model_of, "session_id")
    return j.groupBy("model_id", F.date_trunc("week", F.col("deal_date")).cast("date").alias("week_start")).agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("units")
    )


def _week_weights(totals: list[tuple[date, int]], half_life: int, usual_weeks: int = 8) -> tuple[date, dict[date, float]]:
    """The last week with the usual sales, and the weight of every week from the first to the latest sale.

    ``totals`` are the units of all models in the weeks with sales, in order. Sales are usual from
    half the mean of the ``usual_weeks`` weeks with sales before. Later weeks are still filling up, or
    hold a wrong date: they weigh as much less as they lack of that mean, and nothing without sales.
    """
    last, usual = totals[0][0], float(totals[0][1])
    for i, (week, units) in enumerate(totals[1:], 1):
        before = [n for _, n in totals[max(0, i - usual_weeks) : i]]
        if 2 * units * len(before) >= sum(before):
            last, usual = week, sum(before) / len(before)
    fade = lambda week: 0.5 ** (abs((last - week).days) / 7 / half_life)
    days = range(totals[0][0].toordinal(), last.toordinal() + 1, 7)
    weights = {week: fade(week) for week in map(date.fromordinal, days)}
    late = {week: fade(week) * min(1.0, max(units, 0) / max(usual, 1.0)) for week, units in totals if week > last}
    return last, weights | late


def model_demand_forecast(sessions: DataFrame, deals: DataFrame, horizon_weeks: int = 4, half_life_weeks: int = 12) -> DataFrame:
    """Per model: a trend over the units of all weeks (zero weeks included), projected forward.

    A week weighs half as much as one that is ``half_life_weeks`` younger. Forecasts are for the
    ``horizon_weeks`` weeks after the last one with the usual sales of all models, so a few deals
    with late dates do not move them; they are floored at 0. ``recent_weekly_avg`` is the weighted mean.
    """
    # one row per model and week; read by two branches, so written once
    weekly = materialize(weekly_model_units(sessions, deals))
    totals = weekly.groupBy("week_start").agg(F.sum("units").alias("units")).orderBy("week_start").collect()  # a row per week
    last, weights = _week_weights([tuple(r) for r in totals], half_life_weeks) if totals else (date(1970, 1, 5), {})
    places = [(week, (week - last).days / 7, weight) for week, weight in weights.items()]
    w, wx, wxx = (F.lit(float(sum(v * x**power for _, x, v in places))) for power in (0, 1, 2))
    weeks = sessions.sparkSession.createDataFrame(places, "week_start date, _x double, _weight double")
    fit = weekly.join(F.broadcast(weeks), "week_start").groupBy("model_id").agg(
        F.sum(F.col("_weight") * F.col("units")).alias("_wy"), F.sum(F.col("_weight") * F.col("_x") * F.col("units")).alias("_wxy")
    )
    slope, level = _line(w, wx, wxx, F.col("_wy"), F.col("_wxy"))
    average = F.col("_wy") / w
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("horizon"))
    forecast = F.greatest(F.coalesce(level + slope * F.col("horizon"), average), F.lit(0.0))
    return steps.select(
        "model_id",
        F.date_add(F.lit(last), F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int"),
        forecast.alias("units_forecast"),
        average.alias("recent_weekly_avg"),
    )
