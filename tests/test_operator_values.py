"""Rows that small operators return for small made-up inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kursmart.operators import feeds, modeling, rates
from kursmart.operators.mart import mart_metrics
from tests.test_feeds import feed_frame

ENTRY = "<Valute><CharCode>{}</CharCode><Nominal>1</Nominal><Value>{}</Value></Valute>"


def test_only_exact_codes_pass_the_currency_filter(spark):
    codes = ["USD", " USD", "usd", "EUR", "GBP", "", None]
    quotes = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "position int, currency_code string")
    assert {r.position for r in feeds.currency_filter(quotes, ["USD", "EUR"]).collect()} == {0, 3}


def test_metrics_of_priced_unsold_and_unpriced_sessions(spark):
    day = dt.date(2020, 2, 3)
    sessions = [(1, day, 10, 2, True), (2, day, 10, 0, False), (3, day, 11, 1, True), (4, day, 12, 3, True), (5, None, 10, 1, True), (6, day, None, 0, False)]
    sessions = spark.createDataFrame(sessions, "session_id long, session_date date, model_id long, units long, converted boolean")
    models = [(10, "A", "a", " jpy", Decimal("1000.01")), (11, "B", "b", "USD", Decimal(5)), (12, "C", "c", "RUB", Decimal("7.5"))]
    models = spark.createDataFrame(models, "model_id long, brand string, model_name string, currency_code string, price decimal(14,2)")
    table = spark.createDataFrame([(day, "JPY", 100, Decimal("58.1234"))], "rate_date date, currency_code string, nominal int, rate_value decimal(12,4)")
    found = {r.session_id: (r.revenue_currency, r.revenue_base) for r in mart_metrics(sessions, models, table).collect()}
    # 2 x 1000.01 x 58.1234 / 100 = 1162.4796...
    assert found == {
        1: (Decimal("2000.02"), Decimal("1162.48")), 2: (0, 0), 3: (5, None), 4: (Decimal("22.5"), Decimal("22.5")), 5: (Decimal("1000.01"), None), 6: (0, 0),
    }


def test_a_normalized_table_gives_its_rows_back(spark):
    rows = [(1, "cpc", "paid"), (2, "cpc", "paid"), (3, "new label", None), (4, "cpc", None)]
    wide = spark.createDataFrame(rows, "session_id long, medium string, channel_group string")
    dimension = {r.medium_id: (r.medium, r.channel_group) for r in modeling.dimension_extract(wide, ["medium", "channel_group"], "medium_id").collect()}
    table = modeling.normalize_table(wide, ["medium", "channel_group"], "medium_id")
    assert table.columns == ["session_id", "medium_id"] and len(dimension) == 3
    assert sorted((r.session_id, *dimension[r.medium_id]) for r in table.collect()) == rows


def test_each_day_of_a_load_has_its_status(spark):
    usd, broken = ENTRY.format("USD", "61,25"), ENTRY.format("USD", "n/a")
    docs = {1: f"<R>{usd}{ENTRY.format('EUR', '70')}{usd}</R>", 2: f"<R>{broken}</R>"}  # one rejected document does not undo the day
    report = lambda docs: rates.load_report(spark, feed_frame(spark, docs, {}), "2020-01-11", "2020-01-12", ["USD", "EUR"]).collect()
    day = lambda rows: {r.request_date.day: (r.status, r.n_rates) for r in rows}
    assert day(report(docs)) == {11: ("missing", 0), 12: ("loaded", 2)}
    assert day(report({2: docs[2]}))[12] == ("failed", 0)
    assert day(report({3: "<html><body>503</body></html>"}))[12] == ("empty", 0)
