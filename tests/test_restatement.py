"""Closed months, revised rates, conversion paths, model pairs and label spellings against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from kursmart.operators import restatement
from kursmart.operators.mart import sales_mart
from kursmart.operators.sessions import clean_sessions, latest_sessions, normalize_places_and_sources
from kursmart.plans import jobs, publish
from kursmart.plans.context import DealerData
from kursmart.session import work_dir
from tests.conftest import canonical, scale_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(spark, request):
    return DealerData(spark, scale_folder(request.param))


def month_figures(mart, month: dt.date):
    rows = [r for r in mart if r.session_date and r.session_date.replace(day=1) == month]
    return len(rows), sum(r.converted for r in rows), sum((r.revenue_base for r in rows if r.revenue_base is not None), Decimal(0))


def test_closed_months_equal_marts_built_at_each_close(data):
    raw, mart = data.raw, data.mart.collect()
    found = restatement.month_close_restatement(raw.web_sessions, data.deals, raw.car_models, data.rates_history)
    found = {r.month: tuple(r)[1:] for r in found.collect()}
    assert sorted(found) == [dt.date(2020, m, 1) for m in range(1, 13)]
    for month in sorted(found)[::3] + [dt.date(2020, 12, 1)]:
        close = (month + dt.timedelta(days=31)).replace(day=1)
        known = latest_sessions(raw.web_sessions.filter(F.col("loaded_at") < F.lit(close)))
        then = sales_mart(clean_sessions(known, raw.traffic_mediums), data.deals.filter(F.col("deal_date") < F.lit(close)), raw.car_models, data.rates_history)
        closed, final = month_figures(then.collect(), month), month_figures(mart, month)
        assert found[month] == tuple(figure for pair in zip(closed, final) for figure in pair)


def test_a_version_counts_in_the_close_it_was_known_at(spark, data):
    day = lambda m, d=1: dt.datetime(2020, m, d)
    rows = [
        (1, day(1, 5).date(), None, day(1, 5)), (1, day(2, 5).date(), None, day(2, 5)),  # moved to February later
        (2, day(1, 5).date(), None, day(1, 5)), (2, day(1, 5).date(), None, day(1, 5)),  # a repeated row
        (3, day(1, 31).date(), None, day(2, 1)),  # exported at the very close: not known yet
        (4, day(1, 5).date(), None, day(1, 5)), (4, None, None, day(1, 6)),  # its date was withdrawn
    ]
    sessions = spark.createDataFrame(rows, "session_id long, session_date date, model_id long, loaded_at timestamp_ntz")
    sold = spark.createDataFrame([(2, day(1, 31).date(), 2), (2, day(2, 1).date(), 1), (1, None, 1)], "session_id long, deal_date date, quantity int")
    found = restatement.month_close_restatement(sessions, sold, data.raw.car_models, data.rates_history)
    found = {r.month.month: tuple(r)[1:5] for r in found.collect()}
    assert found[1] == (2, 2, 1, 1) and found[2] == (1, 1, 0, 1) and found[3] == (0, 0, 0, 0)


def test_repricing_gives_the_mart_of_the_final_rates(spark, data):
    out = work_dir(spark, "reprice-test")
    changed = jobs.mart_reprice_job(spark, data, out).collect()
    before = {r.session_id: r for r in spark.read.parquet(publish.version_path(f"{out}/mart", 1)).collect()}
    final = {r.session_id: r for r in data.mart.collect()}
    repriced = publish.read_latest(spark, f"{out}/mart").select(data.mart.columns)
    assert canonical(repriced.collect()) == canonical(final.values())
    rate = lambda r: (r.nominal, r.rate_value)
    assert {r.session_id for r in changed} == {i for i, r in final.items() if rate(r) != rate(before[i])}
    for r in changed:
        old, new = before[r.session_id], final[r.session_id]
        assert tuple(r)[1:] == (new.session_date, new.currency_code, *rate(old), *rate(new), old.revenue_base, new.revenue_base)
    assert jobs.mart_reprice_job(spark, data, out).count() == 0  # nothing is left to change


def plain_paths(rows) -> dict:
    found = defaultdict(lambda: [0, 0, 0, Decimal(0)])

    def add(path, last):
        entry = found[" > ".join(medium for medium, _ in groupby(r[3] for r in path))]
        for at, value in enumerate((1, len(path), last[5], last[6] or 0)):
            entry[at] += value

    timed = sorted((r for r in rows if r[2] is not None), key=lambda r: (r[1], r[2], r[0]))
    for _, visits in groupby(timed, key=lambda r: r[1]):
        path = []
        for row in visits:
            path.append(row)
            if row[4]:
                add(path, row)
                path = []
    for row in rows:
        if row[4] and row[2] is None:
            add([row], row)
    return {path: tuple(v) for path, v in found.items()}


def test_spellings_of_one_name_become_one_label(spark):
    names = [("мейлер", "Новоозёрск"), ("новоозерск", "Новоозерск "), ("x", "Novoozyorsk"), ("Ёлка", None), (None, "елка")]
    raw = spark.createDataFrame([(i, *n) for i, n in enumerate(names)], "session_id long, source string, city string")
    others = {c: F.lit(None).cast("string") for c in ("client_id", "session_date", "session_start", "visit_number", "medium", "campaign", "device", "model_id", "landing_path")}
    lookup = spark.createDataFrame([("a", "b", "c")], "raw_label string, medium string, channel_group string")
    spellings = [("city", "новоозерск", "Новоозёрск"), ("city", "novoozyorsk", "Новоозёрск"), ("source", "мейлер", "mailer")]
    spellings = spark.createDataFrame(spellings, "field string, raw_label string, label string")
    found = normalize_places_and_sources(clean_sessions(raw.withColumns(others), lookup), spellings).collect()
    assert {r.session_id: (r.source, r.city) for r in found} == {
        0: ("mailer", "Новоозёрск"), 1: ("новоозерск", "Новоозёрск"), 2: ("x", "Новоозёрск"), 3: ("елка", "(not set)"), 4: ("(not set)", "елка"),
    }
