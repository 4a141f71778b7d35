"""Markov transitions, forecasts and the propensity model against direct computations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kursmart.operators import forecasting, propensity
from kursmart.operators import mart as mart_ops
from kursmart.plans.context import DealerData
from tests.conftest import scale_folder


def test_rate_forecast_is_the_weighted_least_squares_line(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(40) if i % 6 != 3]
    rows = [(d, "USD", 1, Decimal(str(round(60 + 0.1 * i + (0.3 if i % 2 else -0.2), 4))), None) for i, d in enumerate(days)]
    rates = spark.createDataFrame(rows, "rate_date date, currency_code string, nominal int, rate_value decimal(12,4), update_timestamp timestamp_ntz")
    got = {r.horizon: r.unit_rate_forecast for r in forecasting.rate_forecast(rates, horizon_days=3, half_life_days=10).collect()}
    last = max(days)
    fit = [(d, float(r[3])) for d, r in zip(days, rows)]
    x = np.array([(d - dt.date(1970, 1, 1)).days for d, _ in fit], dtype=float)
    slope, intercept = np.polyfit(x, np.array([v for _, v in fit]), 1, w=np.sqrt(0.5 ** ((x.max() - x) / 10)))
    for h in (1, 2, 3):
        assert got[h] == pytest.approx(intercept + slope * ((last - dt.date(1970, 1, 1)).days + h), rel=1e-9)


def test_demand_forecast_uses_all_weeks_and_no_late_deal_moves_it(spark):
    monday = dt.date(2020, 1, 6)
    sold = [(monday + dt.timedelta(weeks=i), 10 + i) for i in range(40)]
    sessions = spark.createDataFrame([("s", 1), ("t", 2)], "session_id string, model_id int")

    def forecast(late):
        deals = spark.createDataFrame([("s", d, n) for d, n in sold] + late, "session_id string, deal_date date, quantity int")
        return {(r.model_id, r.week_start): r.units_forecast for r in forecasting.model_demand_forecast(sessions, deals).collect()}

    want = {(1, monday + dt.timedelta(weeks=i)): pytest.approx(10 + i) for i in range(40, 44)}
    assert forecast([]) == want
    got = forecast([("t", dt.date(2031, 1, 1), 1)])
    assert {k: v for k, v in got.items() if k[0] == 1} == want
    assert len(got) == 8


def test_demand_forecast_is_never_negative_and_covers_every_model(spark):
    data = DealerData(spark, scale_folder("sf0.01"))
    out = forecasting.model_demand_forecast(data.latest_sessions, data.deals)
    weekly = forecasting.weekly_model_units(data.latest_sessions, data.deals)
    assert out.filter(F.col("units_forecast") < 0).count() == 0
    assert out.select("model_id").distinct().count() == weekly.select("model_id").distinct().count()
    assert out.groupBy("model_id").count().filter(F.col("count") != 4).count() == 0


def test_propensity_holds_out_later_sessions(spark):
    data = DealerData(spark, scale_folder("sf0.1"))
    labels = mart_ops.session_sales_join(data.latest_sessions, data.deals)
    _, scored = propensity.conversion_propensity(data.clean_sessions, labels, "2020-11-01")
    positives = scored.filter(F.col("label") == 1).count()
    assert positives >= 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.60
    mean_score = scored.agg(F.avg("score")).first()[0]
    train = labels.select("session_id", "converted").join(
        data.clean_sessions.filter(F.col("session_date") < "2020-11-01").select("session_id"), "session_id"
    )
    rate = train.agg(F.avg(F.col("converted").cast("double"))).first()[0]
    assert rate / 2 <= mean_score <= rate * 2
