"""Loads that continue from what was published before: rate tables, change logs and the incremental mart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kursmart.operators.mart import sales_mart
from kursmart.operators.deals import deals_union
from kursmart.operators.sessions import clean_sessions
from kursmart.plans import jobs
from kursmart.plans.context import DealerData
from tests.conftest import scale_folder

CODES = ["USD", "EUR"]


def test_rate_loads_continue_from_the_published_table(spark, tmp_path):
    data, out = DealerData(spark, scale_folder("sf0.01")), str(tmp_path)
    keys = lambda df: {(r.rate_date, r.currency_code) for r in df.select("rate_date", "currency_code").collect()}
    first = jobs.rates_backfill_job(spark, data, out, "2020-01-01", "2020-06-30", CODES)
    again = jobs.rates_backfill_job(spark, data, out, "2020-01-01", "2020-06-30", CODES)
    assert sorted(first.collect(), key=repr) == sorted(again.collect(), key=repr)
    assert keys(first) > keys(data.raw.currency_rates)
    updated = jobs.rates_daily_update_job(spark, data, out, "2021-01-01 00:00:00", CODES)
    assert keys(updated) >= keys(first)
