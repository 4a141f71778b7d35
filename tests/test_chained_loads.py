"""Rate loads that follow each other, and revenue at constant rates, against plain-Python loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from kursmart.operators import restatement
from kursmart.plans import dealer_queries
from kursmart.plans.context import DealerData
from tests import test_rates_bruteforce as plain
from tests.conftest import scale_folder


def plain_loads(folder: str) -> dict:
    """The stored rates after all four runs, one document after another."""
    read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    table = {(r["rate_date"], r["currency_code"]): (r["nominal"], r["rate_value"], r["update_timestamp"]) for r in read("currency_rates")}
    feed = sorted(read("rate_feed"), key=lambda r: r["ingest_seq"])

    def backfill(start: dt.date, end: dt.date):
        for doc in feed:
            if doc["feed"] == "xml" and start <= doc["request_date"] <= end:
                for code, nominal, value in plain.xml_quotes(doc["body"])[1]:
                    table.setdefault((doc["request_date"], code), (nominal, value, None))

    def update(wanted, run_ts: dt.datetime):
        quoted = defaultdict(list)
        for doc in feed:
            if doc["feed"] == "json" and wanted(doc["landed_at"]):
                _, day, quotes = plain.json_quotes(doc["body"])
                for code, *quote in quotes:
                    quoted[day, code].append(quote)
        for key, quotes in quoted.items():
            table[key] = (*quotes[-1], run_ts if key in table or len(quotes) > 1 else None)

    middle = dt.datetime(2020, 7, 1)
    backfill(dt.date(2020, 1, 1), dt.date(2020, 2, 29))
    update(lambda landed: landed < middle, middle)
    update(lambda landed: landed >= middle, dt.datetime(2021, 3, 1))
    backfill(dt.date(2020, 1, 1), dt.date(2020, 12, 31))
    return table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_load_continues_from_the_one_before(spark, monkeypatch, scale):
    monkeypatch.setattr(plain, "CODES", ("USD", "EUR"))
    found = dealer_queries.rates_chained_loads(spark, scale_folder(scale)).collect()
    assert {(r.rate_date, r.currency_code): tuple(r)[2:] for r in found} == plain_loads(scale_folder(scale))


def test_revenue_at_constant_rates(spark):
    data = DealerData(spark, scale_folder("sf0.01"))
    first: dict = {}
    for r in sorted(data.rates_history.collect(), key=lambda r: r.rate_date):
        first.setdefault(r.currency_code, (r.nominal, r.rate_value))
    first["RUB"] = (1, Decimal(1))
    wanted = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in data.mart.collect():
        if r.converted and r.session_date and r.revenue_base is not None:
            nominal, rate = first[r.currency_code]
            fixed = (r.units * r.price * rate / nominal).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            for at, value in enumerate((r.units, r.revenue_base, fixed)):
                wanted[r.session_date.replace(day=1), r.currency_code][at] += value
    found = {tuple(r)[:2]: tuple(r)[2:] for r in restatement.constant_currency_revenue(data.mart, data.rates_history).collect()}
    assert found == {key: (*sums, sums[1] - sums[2]) for key, sums in wanted.items()}
    assert all(row[3] == 0 for (_, code), row in found.items() if code == "RUB") and any(row[3] for row in found.values())
