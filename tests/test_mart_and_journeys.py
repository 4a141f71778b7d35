"""The mart's row metrics, report laws and attribution, against plain-Python computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from kursmart.operators import reports
from kursmart.plans.context import DealerData
from tests.conftest import scale_folder


@pytest.fixture(scope="module")
def mart_rows(spark):
    data = DealerData(spark, scale_folder("sf0.01"))
    return data, data.report_mart.collect()


def test_one_row_per_session_and_exact_revenue(mart_rows):
    data, rows = mart_rows
    assert len(rows) == len({r.session_id for r in rows}) == data.raw.web_sessions.select("session_id").distinct().count()
    for r in rows:
        if r.units == 0:
            assert r.revenue_base == 0
        elif None in (r.price, r.rate_value, r.nominal):
            assert r.revenue_base is None
        else:
            exact = Decimal(r.units) * r.price * r.rate_value / Decimal(r.nominal)
            assert r.revenue_base == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.converted == (r.units > 0)


def test_report_levels_add_up(mart_rows):
    data, rows = mart_rows
    rollup = reports.report_rollup_totals(data.mart).collect()
    total = [r for r in rollup if r.level == "total"][0]
    assert total.sessions == len(rows)
    assert total.converted_sessions == sum(r.converted for r in rows)
    assert total.revenue_base == sum(r.revenue_base for r in rows if r.revenue_base is not None)
    per_medium = defaultdict(int)
    for r in rollup:
        if r.level == "medium_brand":
            per_medium[r.medium] += r.sessions
    assert per_medium == {r.medium: r.sessions for r in rollup if r.level == "medium"}


MART_DDL = (
    "session_id bigint, client_id bigint, session_start timestamp_ntz, medium string, converted boolean, "
    "units bigint, revenue_base decimal(18,2)"
)


def made_up_journeys(seed: int = 7):
    """Made-up sessions of a few visitors over several days, with equal start times and untimed rows."""
    rng = random.Random(seed)
    rows, sid = [], 0
    for client in range(6):
        for _ in range(rng.randint(1, 14)):
            sid += 1
            start = None if rng.random() < 0.1 else dt.datetime(2020, 1, 1 + rng.randint(0, 4), rng.choice([9, 12]), 0)
            medium = rng.choice(["(none)", "cpc", "organic", "email"])
            conv = rng.random() < 0.35
            units = rng.randint(1, 3) if conv else 0
            rev = None if conv and rng.random() < 0.2 else Decimal(units * 1000 + sid) if conv else Decimal(0)
            rows.append((sid, client, start, medium, conv, units, rev))
    return rows


def path_of(rows, c):
    if c[2] is None:
        return [c]
    return [p for p in rows if p[1] == c[1] and p[2] is not None and p[2] <= c[2]]


def test_mart_report_levels(mart_rows):
    data, rows = mart_rows
    out = reports.mart_report(data.mart, ["medium", "brand"], totals=True).collect()
    rollup = reports.report_rollup_totals(data.mart).collect()
    names = {2: "medium_brand", 1: "medium", 0: "total"}
    assert sorted(((names[r.level], r.medium, r.brand, r.sessions, r.units) for r in out), key=repr) == sorted(
        ((r.level, r.medium, r.brand, r.sessions, r.units) for r in rollup), key=repr
    )
    flat = reports.mart_report(data.report_mart, ["device"]).collect()
    assert sum(r.sessions for r in flat) == len(rows)
