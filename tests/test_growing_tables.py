"""Jobs that must stay cheap as tables grow, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import random
import re

from kursmart.operators import propensity, restatement, visitors
from kursmart.operators.mart import session_sales_join
from kursmart.plans import jobs
from kursmart.plans.context import DealerData
from kursmart.session import work_dir
from tests.conftest import scale_folder


def test_propensity_features_are_written_once(spark):
    data = DealerData(spark, scale_folder("sf0.001"))
    labels = session_sales_join(data.latest_sessions, data.deals)
    scores, _ = propensity.conversion_propensity(data.clean_sessions, labels, "2020-11-01")
    assert "Join" not in scores._jdf.queryExecution().executedPlan().toString()


def test_closed_months_are_counted_without_a_group_per_session(spark):
    data = DealerData(spark, scale_folder("sf0.001"))
    found = restatement.month_close_restatement(data.raw.web_sessions, data.deals, data.raw.car_models, data.rates_history)
    assert not re.search(r"keys=\[session_id#\d+L?, ", found._jdf.queryExecution().executedPlan().toString())


def test_only_visitors_with_gaps_are_searched(spark, monkeypatch):
    """Made-up sessions: visitor 0 lacks a device once, the nine others never."""
    clean = spark.range(100).selectExpr(
        "id AS session_id", "id % 10 AS client_id", "date'2020-01-01' AS session_date", "timestamp_ntz'2020-01-01 10:00:00' AS session_start",
        "if(id = 50, '(not set)', 'device ' || id) AS device", "'city' AS city", "'/long/path' AS landing_path",
    )
    searched, nearest = [], visitors._nearest_known
    monkeypatch.setattr(visitors, "_nearest_known", lambda timed, columns: searched.append(timed) or nearest(timed, columns))
    filled = visitors.repair_gaps(clean).filter("size(filled_columns) > 0").collect()
    assert [(r.session_id, r.device, r.filled_columns) for r in filled] == [(50, "device 40", ["device"])]
    assert searched[0].count() == 10 and "landing_path" not in searched[0].columns


def test_sessions_move_once_by_visitor_and_day(spark):
    """Made-up sessions: both the values of each day and the order within it come from one exchange."""
    timed = spark.range(1000).selectExpr(
        "id % 7 AS client_id", "id AS session_id", "timestamp_ntz'2020-01-01' + make_interval(0, 0, 0, int(id % 11)) AS session_start",
        "if(id % 5 = 0, '(not set)', 'device ' || id) AS device", "'city' AS city",
    ).selectExpr("*", "to_date(session_start) AS _day")
    near = visitors._nearest_known(timed, ("device", "city"))
    assert all(r._device.startswith("device ") for r in near.collect())
    assert "ReusedExchange" in near._jdf.queryExecution().executedPlan().toString()


def test_sessions_without_visitor_or_label_stay_as_they_are(spark):
    """Made-up sessions: one has no visitor, one no device at all, one no start time, and one visitor knows no device."""
    day = dt.datetime(2020, 1, 1)
    rows = [
        (1, None, day, "(not set)"), (2, None, day, "phone"), (3, 5, day, None), (4, 5, day, "(not set)"), (5, 5, day + dt.timedelta(days=2), "phone"),
        (6, 5, None, "(not set)"), (7, 6, day, "(not set)"),
    ]
    clean = spark.createDataFrame(rows, "session_id long, client_id long, session_start timestamp_ntz, device string").selectExpr("*", "date'2020-01-01' AS session_date", "'city' AS city")
    repaired = lambda df: {r.session_id: (r.device, r.filled_columns) for r in visitors.repair_gaps(df).collect()}
    assert repaired(clean) == {i: (device, []) for i, _, _, device in rows} | {4: ("phone", ["device"])}
    assert repaired(clean.limit(0)) == {}


def test_expired_rows_are_matched_by_session(spark, monkeypatch):
    data = DealerData(spark, scale_folder("sf0.001"))
    published, publish = [], jobs._publish_together
    monkeypatch.setattr(jobs, "_publish_together", lambda spark, root, tables: published.append(tables) or publish(spark, root, tables))
    jobs.visitor_data_expiry_job(spark, {"sessions": data.clean_sessions, "mart": data.mart, "deals": data.deals}, work_dir(spark, "by-session"), "2020-07-01")
    for name in ("sessions", "mart"):
        assert "Join LeftAnti, (session_id#" in published[0][name]._jdf.queryExecution().optimizedPlan().toString()
