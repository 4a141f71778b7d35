"""Promises that have no exact restatement: approximation bounds, idempotent reruns, determinism."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kursmart.operators import rates as rate_ops
from kursmart.operators import reports
from kursmart.plans import dealer_queries as q
from kursmart.plans.context import DealerData
from tests.conftest import canonical, scale_folder


def test_distinct_visitors_within_five_percent(spark):
    data = DealerData(spark, scale_folder("sf0.1"))
    approx = reports.approx_distinct_clients_daily(data.clean_sessions)
    exact = data.clean_sessions.groupBy(F.col("session_date").alias("d"), F.col("medium").alias("m")).agg(
        F.count_distinct("client_id").alias("exact")
    )
    on = F.col("session_date").eqNullSafe(F.col("d")) & F.col("medium").eqNullSafe(F.col("m"))
    joined = approx.join(exact, on, "full_outer")
    worst = joined.select(F.max(F.abs(F.col("clients_approx") - F.col("exact")) / F.col("exact")).alias("w")).first().w
    assert joined.filter(F.col("clients_approx").isNull() | F.col("exact").isNull()).count() == 0
    assert worst <= 0.05


def test_quantiles_within_one_percent_of_rank(spark):
    mart = DealerData(spark, scale_folder("sf0.1")).mart
    got = {r.brand: r for r in reports.approx_deal_value_quantiles(mart).collect()}
    values = {}
    for r in mart.filter(F.col("converted") & F.col("brand").isNotNull() & F.col("revenue_base").isNotNull()).select("brand", "revenue_base").collect():
        values.setdefault(r.brand, []).append(r.revenue_base)
    for brand, vals in values.items():
        vals.sort()
        n = len(vals)
        tol = max(1, math.floor(0.01 * n))
        assert got[brand].n == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            allowed = {vals[k - 1] for k in range(max(1, target - tol), min(n, target + tol) + 1)}
            assert getattr(got[brand], col) in allowed


def test_backfill_rerun_changes_nothing(spark):
    raw = DealerData(spark, scale_folder("sf0.01")).raw
    once = rate_ops.rates_backfill(raw.currency_rates, raw.rate_feed, "2020-01-01", "2020-02-29", ("USD", "EUR")).rates
    once = once.checkpoint(eager=True)
    twice = rate_ops.rates_backfill(once, raw.rate_feed, "2020-01-01", "2020-02-29", ("USD", "EUR")).rates
    assert canonical(once.collect()) == canonical(twice.collect())


def test_propensity_scores_are_probabilities_and_repeatable(spark):
    folder = scale_folder("sf0.01")
    a = q.conversion_propensity(spark, folder)
    b = q.conversion_propensity(spark, folder)
    rows_a = {r.session_id: r.score for r in a.collect()}
    rows_b = {r.session_id: r.score for r in b.collect()}
    assert rows_a.keys() == rows_b.keys()
    assert all(0.0 <= s <= 1.0 for s in rows_a.values())
    assert all(abs(rows_a[k] - rows_b[k]) < 1e-9 for k in rows_a)


def test_dimension_keys_are_stable_and_distinct(spark):
    folder = scale_folder("sf0.01")
    dim = q.dimension_extract(spark, folder).collect()
    assert len({r.medium_id for r in dim}) == len(dim)
    again = {(r.medium, r.channel_group): r.medium_id for r in q.dimension_extract(spark, scale_folder("odd")).collect()}
    for r in dim:
        if (r.medium, r.channel_group) in again:
            assert again[(r.medium, r.channel_group)] == r.medium_id
    normalized = q.normalize_table(spark, folder)
    restored = normalized.join(q.dimension_extract(spark, folder).drop("n_sessions"), "medium_id")
    assert restored.count() == normalized.count()
