"""Jobs about single visitors against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kursmart.operators import rate_analytics, visitors
from kursmart.operators.sessions import CLEAN_COLUMNS
from kursmart.plans import jobs
from kursmart.plans.context import DealerData
from kursmart.session import materialize, work_dir
from tests.conftest import scale_folder

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def data(spark, request):
    found = DealerData(spark, scale_folder(request.param))
    found.clean_sessions = materialize(found.clean_sessions)
    found.mart = materialize(found.mart)
    return found


# ------------------------------------------------------------------------------------------- gaps


def repaired_by_loop(rows: list[dict]) -> dict[int, dict]:
    out = {r["session_id"]: dict(r, filled_columns=[]) for r in rows}
    visits = defaultdict(list)
    for r in rows:
        if r["session_start"] is not None:
            visits[r["client_id"]].append(r)
            if r["session_date"] is None:
                out[r["session_id"]]["session_date"] = r["session_start"].date()
                out[r["session_id"]]["filled_columns"].append("session_date")
    for own in visits.values():
        own.sort(key=lambda r: (r["session_start"], r["session_id"]))
        for column in ("device", "city"):
            for i, r in enumerate(own):
                if r[column] == "(not set)":
                    near = [o[column] for o in own[:i][::-1] + own[i + 1:] if o[column] != "(not set)"]
                    if near:
                        out[r["session_id"]][column] = near[0]
                        out[r["session_id"]]["filled_columns"].append(column)
    return out


def by_session(df) -> dict[int, dict]:
    rows = [r.asDict() for r in df.collect()]
    found = {r["session_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_gaps_are_filled_from_the_nearest_visit(data):
    repaired = visitors.repair_gaps(data.clean_sessions)
    assert by_session(repaired) == repaired_by_loop([r.asDict() for r in data.clean_sessions.collect()])
    assert repaired.filter(F.size("filled_columns") > 0).count() > 0
    again = visitors.repair_gaps(repaired.select(*CLEAN_COLUMNS))
    assert again.filter(F.size("filled_columns") > 0).isEmpty()


def test_gaps_of_a_visitor_with_thousands_of_sessions(spark):
    """Made-up sessions: few have a value, several share a start time, and days lie between known ones."""
    clean = spark.range(6000).select(
        F.col("id").alias("session_id"), (F.col("id") % 50 == 1).cast("bigint").alias("client_id"), F.lit(None).cast("date").alias("session_date"),
        F.when(F.col("id") % 11 > 0, F.expr("timestamp_ntz'2020-01-01' + make_interval(0, 0, 0, int(pmod(hash(id), 40)), int(id % 5))")).alias("session_start"),
        F.when(F.pmod(F.hash("id", F.lit(1)), F.lit(300)) == 0, F.concat(F.lit("device "), "id")).otherwise(F.lit("(not set)")).alias("device"),
        F.when(F.pmod(F.hash("id", F.lit(2)), F.lit(9)) == 0, F.concat(F.lit("city "), "id")).otherwise(F.lit("(not set)")).alias("city"),
    )
    assert by_session(visitors.repair_gaps(clean)) == repaired_by_loop([r.asDict() for r in clean.collect()])


# ----------------------------------------------------------------------------------------- buyers


def test_buyer_scores_follow_the_share_with_less(data):
    bought = defaultdict(list)
    for r in data.mart.filter("converted").collect():
        bought[r.client_id].append(r)
    want = {
        c: (max((r.session_date for r in rows if r.session_date), default=None), len(rows), sum((r.revenue_base or Decimal(0) for r in rows), Decimal(0)))
        for c, rows in bought.items()
    }
    ranked = [sorted((v[i] or dt.date.min) if i == 0 else v[i] for v in want.values()) for i in range(3)]
    got = visitors.client_rfm_scores(data.mart).collect()
    assert len(got) == len(want) > 0
    for r in got:
        values = want[r.client_id]
        assert tuple(r)[1:4] == values
        for i, score in enumerate(tuple(r)[4:]):
            own = (values[i] or dt.date.min) if i == 0 else values[i]
            assert score == 1 + 5 * sum(v < own for v in ranked[i]) // len(want)


def test_no_buyers_and_equal_buyers(spark):
    schema = "client_id long, session_date date, converted boolean, revenue_base decimal(18,2)"
    assert visitors.client_rfm_scores(spark.createDataFrame([], schema)).collect() == []
    same = spark.createDataFrame([(i, None, True, None) for i in range(7)], schema)
    assert {tuple(r)[1:] for r in visitors.client_rfm_scores(same).collect()} == {(None, 1, Decimal("0.00"), 1, 1, 1)}


def test_demand_around_rate_jumps(data):
    rows = [r for r in data.mart.collect() if r.session_date is not None]
    jumps = rate_analytics.rate_jump_alerts(data.rates_history).collect()
    got = {(r.currency_code, r.rate_date): r for r in rate_analytics.rate_jump_demand(data.mart, data.rates_history).collect()}
    assert len(got) == len(jumps) > 0
    for jump in jumps:
        counted = Counter()
        for r in rows:
            day = (r.session_date - jump.rate_date).days
            if -7 <= day < 7:
                side = "before" if day < 0 else "after"
                counted[r.currency_code, side] += 1
                counted[r.currency_code, side, "units"] += r.units
        own, side = jump.currency_code, ("before", "after")
        want = [counted[own, s] for s in side] + [counted[own, s, "units"] for s in side] + [counted["RUB", s] for s in side]
        r = got[own, jump.rate_date]
        assert [r.change, *tuple(r)[3:9]] == [jump.change, *want]
        if want[0] and want[4] and want[5]:
            assert r.relative_demand == pytest.approx(float(Fraction(want[1], want[0]) / Fraction(want[5], want[4])))
        else:
            assert r.relative_demand is None


# ----------------------------------------------------------------------------------------- expiry


def test_expired_visitors_leave_only_totals(spark, data):
    last = defaultdict(lambda: None)
    for r in data.clean_sessions.collect():
        if r.session_date is not None:
            last[r.client_id] = max(r.session_date, last[r.client_id] or r.session_date)
    expired = {c for c, day in last.items() if day < dt.date(2020, 7, 1)}
    assert expired
    tables = {"sessions": data.clean_sessions, "mart": data.mart, "deals": data.deals}
    out = work_dir(spark, "expiry")
    totals = jobs.visitor_data_expiry_job(spark, tables, out, "2020-07-01")
    stored = {name: spark.read.parquet(f"{out}/visitor_tables/version=00000001/{name}") for name in (*tables, "expired_totals")}

    removed = set()
    for name in ("sessions", "mart"):
        before, after = ({r.session_id: r for r in df.collect()} for df in (tables[name], stored[name]))
        assert after == {i: r for i, r in before.items() if r.client_id not in expired}
        removed |= before.keys() - after.keys()
    want = Counter((r.deal_id, None if r.session_id in removed else r.session_id) for r in data.deals.collect())
    assert Counter((r.deal_id, r.session_id) for r in stored["deals"].collect()) == want

    whole = visitors.anonymous_totals(data.mart)
    rest = visitors.anonymous_totals(stored["mart"])
    assert set(visitors.add_totals(totals, rest).collect()) == set(whole.collect())
    again = jobs.visitor_data_expiry_job(spark, stored, work_dir(spark, "expiry"), "2020-07-01")
    assert set(again.collect()) == set(totals.collect())
    with pytest.raises(ValueError, match="older versions"):
        jobs.visitor_data_expiry_job(spark, tables, out, "2020-07-01")


def test_repaired_sessions_are_stored(spark, data):
    stored = jobs.session_gap_repair_job(spark, data, work_dir(spark, "gaps"))
    assert stored.columns == [*CLEAN_COLUMNS, "filled_columns"]
    assert stored.count() == data.clean_sessions.count()
