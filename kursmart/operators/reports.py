"""Dashboard tables aggregated from the mart.

Every report is a grouped aggregate with a partial (map-side) step; ratios are computed from the
counts of the same level, never averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursmart.functions.dates import month_start


def sessions_count() -> Column:
    return F.count(F.lit(1)).alias("sessions")


def conversion_aggs(revenue: bool = True, unpriced: bool = False) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("converted")).alias("converted_sessions"),
        F.sum("units").cast("bigint").alias("units"),
    ]
    if revenue:
        aggs.append(F.coalesce(F.sum("revenue_base"), F.lit(0)).cast("decimal(28,2)").alias("revenue_base"))
    if unpriced:
        aggs.append(F.count_if(F.col("converted") & F.col("revenue_base").isNull()).alias("unpriced_sessions"))
    return aggs


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("conversion_rate", F.col("converted_sessions") / F.col("sessions"))


def conversion_by(
    mart: DataFrame, keys: Sequence[str | Column], revenue: bool = True, unpriced: bool = False, clients: bool = False
) -> DataFrame:
    """sessions, converted_sessions, conversion_rate, units and revenue per group of ``keys``."""
    aggs = conversion_aggs(revenue, unpriced)
    if clients:
        aggs.insert(1, F.count_distinct("client_id").alias("clients"))
    out = with_rate(mart.groupBy(*keys).agg(*aggs))
    metrics = {"sessions", "clients", "converted_sessions", "conversion_rate", "units", "revenue_base", "unpriced_sessions"}
    head = [c for c in out.columns if c not in metrics]
    tail = ["sessions"] + (["clients"] if clients else []) + ["converted_sessions", "conversion_rate", "units"]
    tail += (["revenue_base"] if revenue else []) + (["unpriced_sessions"] if unpriced else [])
    return out.select(*head, *tail)


def mart_report(mart: DataFrame, dimensions: Sequence[str], totals: bool = False) -> DataFrame:
    """Conversion metrics for any grouping of the mart; with ``totals``, subtotals by ``rollup``.

    ``level`` counts the dimensions kept (all of them for detail rows, 0 for the grand total), so a
    NULL group value and a subtotal never merge. Ratios are recomputed at every level.
    """
    dims = list(dimensions)
    if not totals:
        return conversion_by(mart, dims, unpriced=True)
    agg = mart.rollup(*dims).agg(*conversion_aggs(unpriced=True), F.grouping_id().alias("_gid"))
    kept = sum((F.col("_gid").bitwiseAND(1 << i) == 0).cast("int") for i in range(len(dims)))
    return with_rate(agg).select(
        kept.alias("level"), *dims, "sessions", "converted_sessions", "conversion_rate", "units", "revenue_base", "unpriced_sessions"
    )


def conversion_by_medium_brand(mart: DataFrame) -> DataFrame:
    """Flagship table: conversion and rouble revenue per traffic medium and brand."""
    return conversion_by(mart, ["medium", "brand"], unpriced=True)


def report_rollup_totals(mart: DataFrame) -> DataFrame:
    """Medium-by-brand figures with a subtotal per medium and a grand total, told apart by ``level``."""
    agg = mart.rollup("medium", "brand").agg(*conversion_aggs(unpriced=True), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, F.lit("medium_brand")).when(F.col("_gid") == 1, F.lit("medium")).otherwise(
        F.lit("total")
    )
    return with_rate(agg).select(
        level.alias("level"),
        "medium",
        "brand",
        "sessions",
        "converted_sessions",
        "conversion_rate",
        "units",
        "revenue_base",
        "unpriced_sessions",
    )


def daily_conversion_trend(mart: DataFrame) -> DataFrame:
    return conversion_by(mart, ["session_date"], clients=True)


def monthly_brand_revenue(mart: DataFrame) -> DataFrame:
    """Monthly units and revenue per brand with the brand's share of the month's revenue."""
    per = (
        mart.filter(F.col("session_date").isNotNull())
        .groupBy(month_start(F.col("session_date")).alias("month"), "brand")
        .agg(
            F.count_if(F.col("converted")).alias("converted_sessions"),
            F.sum("units").cast("bigint").alias("units"),
            F.coalesce(F.sum("revenue_base"), F.lit(0)).cast("decimal(28,2)").alias("revenue_base"),
        )
        .filter(F.col("converted_sessions") > 0)
    )
    month_total = F.sum("revenue_base").over(Window.partitionBy("month"))
    share = F.when(month_total != 0, F.col("revenue_base").cast("double") / month_total.cast("double"))
    return per.withColumn("revenue_share", share)


def top_models_by_revenue(mart: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` models with the highest revenue within each brand (ties by smaller model id)."""
    per_model = (
        mart.filter(F.col("brand").isNotNull())
        .groupBy("brand", "model_id")
        .agg(
            F.first("model_name", ignorenulls=True).alias("model_name"),
            F.sum("units").cast("bigint").alias("units"),
            F.coalesce(F.sum("revenue_base"), F.lit(0)).cast("decimal(28,2)").alias("revenue_base"),
        )
        .filter(F.col("revenue_base") > 0)
    )
    rank = F.row_number().over(Window.partitionBy("brand").orderBy(F.col("revenue_base").desc(), F.col("model_id")))
    return (
        per_model.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= k)
        .select("brand", "rank", "model_id", "model_name", "units", "revenue_base")
    )


def hourly_traffic_profile(mart: DataFrame) -> DataFrame:
    """Sessions and conversions by ISO weekday (1 = Monday) and hour of the recorded start time."""
    weekday = ((F.dayofweek("session_start") + 5) % 7 + 1).cast("int")
    return with_rate(
        mart.filter(F.col("session_start").isNotNull())
        .groupBy(weekday.alias("weekday"), F.hour("session_start").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("converted")).alias("converted_sessions"))
    ).select("weekday", "hour", "sessions", "converted_sessions", "conversion_rate")


def landing_page_conversion(mart: DataFrame) -> DataFrame:
    page = F.substring_index(F.col("landing_path"), "?", 1)
    return conversion_by(mart, [page.alias("page")], revenue=False)


def model_interest_funnel(mart: DataFrame) -> DataFrame:
    """Viewing sessions, visitors, converting sessions and units per viewed model."""
    out = (
        mart.filter(F.col("model_id").isNotNull())
        .groupBy("model_id")
        .agg(
            F.first("brand", ignorenulls=True).alias("brand"),
            F.first("model_name", ignorenulls=True).alias("model_name"),
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("client_id").alias("clients"),
            F.count_if(F.col("converted")).alias("converted_sessions"),
            F.sum("units").cast("bigint").alias("units"),
        )
    )
    return with_rate(out).select(
        "model_id", "brand", "model_name", "sessions", "clients", "converted_sessions", "conversion_rate", "units"
    )


def new_vs_returning(mart: DataFrame) -> DataFrame:
    visit_type = (
        F.when(F.col("visit_number") == 1, F.lit("new"))
        .when(F.col("visit_number") > 1, F.lit("returning"))
        .otherwise(F.lit("unknown"))
    )
    return conversion_by(mart, ["medium", visit_type.alias("visit_type")])


def channel_group_daily(mart: DataFrame) -> DataFrame:
    """Sessions, conversion and rouble revenue per channel group and day."""
    return conversion_by(mart, ["session_date", "channel_group"])


def client_summary(mart: DataFrame) -> DataFrame:
    """One profile row per visitor."""
    return mart.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("session_date").alias("first_session_date"),
        F.max("session_date").alias("last_session_date"),
        F.count_distinct("medium").alias("n_mediums"),
        F.count_if(F.col("converted")).alias("converted_sessions"),
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue_base"), F.lit(0)).cast("decimal(28,2)").alias("revenue_base"),
    )


def unpriced_models(mart: DataFrame, model_ids: DataFrame) -> DataFrame:
    """Converted rows without revenue, by model and the first missing factor."""
    known = model_ids.select(F.col("model_id").alias("_known_id")).distinct()
    rows = mart.filter(F.col("converted") & F.col("revenue_base").isNull())
    rows = rows.join(known, rows.model_id == F.col("_known_id"), "left")
    reason = (
        F.when(F.col("model_id").isNull() | F.col("_known_id").isNull(), F.lit("no_model"))
        .when(F.col("price").isNull(), F.lit("no_price"))
        .when(F.col("currency_code").isNull(), F.lit("no_currency"))
        .otherwise(F.lit("no_rate"))
    )
    return rows.groupBy("model_id", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("units").cast("bigint").alias("units")
    )


def revenue_in_usd(mart: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly brand revenue restated in US dollars at each session day's USD rate."""
    usd = rates.filter(F.col("currency_code") == "USD").select(
        F.col("rate_date").alias("_d"), F.col("nominal").alias("_n"), F.col("rate_value").alias("_r")
    )
    rows = mart.filter(F.col("converted") & F.col("session_date").isNotNull() & F.col("revenue_base").isNotNull())
    rows = rows.join(usd, rows.session_date == F.col("_d"), "left")
    usd_value = F.col("revenue_base").cast("double") * F.col("_n").cast("double") / F.col("_r").cast("double")
    return rows.groupBy(month_start(F.col("session_date")).alias("month"), "brand").agg(
        F.sum("revenue_base").cast("decimal(28,2)").alias("revenue_base"),
        F.coalesce(F.sum(usd_value), F.lit(0.0)).alias("revenue_usd"),
        F.count_if(F.col("_d").isNull()).alias("n_without_rate"),
    )


def approx_distinct_clients_daily(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sessions and HyperLogLog++ visitor estimates per day and medium."""
    return sessions.groupBy("session_date", "medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("client_id", rsd).alias("clients_approx"),
    )


def approx_deal_value_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of revenue per converted session, by brand (Greenwald-Khanna)."""
    rows = mart.filter(F.col("converted") & F.col("brand").isNotNull() & F.col("revenue_base").isNotNull())
    q = F.percentile_approx("revenue_base", [0.5, 0.9], accuracy)
    return rows.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "brand",
        "n",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
    )


def approx_top_models(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Models viewed by at least ``min_share`` of all sessions.

    Counting per model is a hash aggregate whose partial step leaves one row per model and task,
    so even the most viewed model is never gathered in one place; the one-row total is broadcast.
    """
    per_model = sessions.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_model.agg(F.sum("n").alias("_total")).withColumn("_one", F.lit(1))
    return (
        per_model.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .filter(F.col("model_id").isNotNull() & (F.col("n") >= F.col("_total") * min_share))
        .select("model_id", F.col("n").alias("sessions_approx"))
    )


# ------------------------------------------------------------------------- SQL restatements (DuckDB)
# The reports restated over a view ``mart`` holding the mart with the clean-session report columns,
# and ``usd_rates`` (USD rows of the rate history) for the dollar restatement.

_METRICS_SQL = """count(*) AS sessions, count(*) FILTER (WHERE converted) AS converted_sessions,
       (count(*) FILTER (WHERE converted)) / count(*) AS conversion_rate, CAST(sum(units) AS BIGINT) AS units"""
_REVENUE_SQL = "CAST(COALESCE(sum(revenue_base), 0) AS DECIMAL(28,2)) AS revenue_base"

REPORT_SQL = {
    "conversion_by_medium_brand": f"""
SELECT medium, brand, {_METRICS_SQL}, {_REVENUE_SQL},
       count(*) FILTER (WHERE converted AND revenue_base IS NULL) AS unpriced_sessions
FROM mart GROUP BY medium, brand""",
    "report_rollup_totals": f"""
SELECT CASE GROUPING(medium, brand) WHEN 0 THEN 'medium_brand' WHEN 1 THEN 'medium' ELSE 'total' END AS level,
       medium, brand, {_METRICS_SQL}, {_REVENUE_SQL},
       count(*) FILTER (WHERE converted AND revenue_base IS NULL) AS unpriced_sessions
FROM mart GROUP BY ROLLUP (medium, brand)""",
    "daily_conversion_trend": f"""
SELECT session_date, count(*) AS sessions, count(DISTINCT client_id) AS clients,
       count(*) FILTER (WHERE converted) AS converted_sessions,
       (count(*) FILTER (WHERE converted)) / count(*) AS conversion_rate, CAST(sum(units) AS BIGINT) AS units, {_REVENUE_SQL}
FROM mart GROUP BY session_date""",
    "device_conversion": f"SELECT device, medium, {_METRICS_SQL}, {_REVENUE_SQL} FROM mart GROUP BY device, medium",
    "city_conversion": f"""
SELECT city, count(*) AS sessions, count(DISTINCT client_id) AS clients,
       count(*) FILTER (WHERE converted) AS converted_sessions,
       (count(*) FILTER (WHERE converted)) / count(*) AS conversion_rate, CAST(sum(units) AS BIGINT) AS units, {_REVENUE_SQL}
FROM mart GROUP BY city""",
    "campaign_performance": f"SELECT source, campaign, {_METRICS_SQL}, {_REVENUE_SQL} FROM mart GROUP BY source, campaign",
    "landing_page_conversion": f"""
SELECT split_part(landing_path, '?', 1) AS page, {_METRICS_SQL} FROM mart GROUP BY 1""",
    "new_vs_returning": f"""
SELECT medium, CASE WHEN visit_number = 1 THEN 'new' WHEN visit_number > 1 THEN 'returning' ELSE 'unknown' END AS visit_type,
       {_METRICS_SQL}, {_REVENUE_SQL}
FROM mart GROUP BY 1, 2""",
    "hourly_traffic_profile": """
SELECT CAST(isodow(session_start) AS INTEGER) AS weekday, CAST(hour(session_start) AS INTEGER) AS hour,
       count(*) AS sessions, count(*) FILTER (WHERE converted) AS converted_sessions,
       (count(*) FILTER (WHERE converted)) / count(*) AS conversion_rate
FROM mart WHERE session_start IS NOT NULL GROUP BY 1, 2""",
    "model_interest_funnel": """
SELECT model_id, any_value(brand) AS brand, any_value(model_name) AS model_name, count(*) AS sessions,
       count(DISTINCT client_id) AS clients, count(*) FILTER (WHERE converted) AS converted_sessions,
       (count(*) FILTER (WHERE converted)) / count(*) AS conversion_rate, CAST(sum(units) AS BIGINT) AS units
FROM mart WHERE model_id IS NOT NULL GROUP BY model_id""",
    "channel_group_daily": f"""
SELECT session_date, channel_group, {_METRICS_SQL}, {_REVENUE_SQL} FROM mart GROUP BY session_date, channel_group""",
    "client_summary": f"""
SELECT client_id, count(*) AS sessions, min(session_date) AS first_session_date, max(session_date) AS last_session_date,
       count(DISTINCT medium) AS n_mediums, count(*) FILTER (WHERE converted) AS converted_sessions,
       CAST(sum(units) AS BIGINT) AS units, {_REVENUE_SQL}
FROM mart GROUP BY client_id""",
    "monthly_brand_revenue": f"""
WITH m AS (
  SELECT CAST(date_trunc('month', session_date) AS DATE) AS month, brand,
         count(*) FILTER (WHERE converted) AS converted_sessions, CAST(sum(units) AS BIGINT) AS units, {_REVENUE_SQL}
  FROM mart WHERE session_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE converted) > 0
)
SELECT month, brand, converted_sessions, units, revenue_base,
       CASE WHEN sum(revenue_base) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue_base AS DOUBLE) / CAST(sum(revenue_base) OVER (PARTITION BY month) AS DOUBLE) END AS revenue_share
FROM m""",
    "top_models_by_revenue": f"""
WITH p AS (
  SELECT brand, model_id, any_value(model_name) AS model_name, CAST(sum(units) AS BIGINT) AS units, {_REVENUE_SQL}
  FROM mart WHERE brand IS NOT NULL GROUP BY brand, model_id HAVING COALESCE(sum(revenue_base), 0) > 0
)
SELECT brand, CAST(rank AS INTEGER) AS rank, model_id, model_name, units, revenue_base FROM (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY revenue_base DESC, model_id) AS rank FROM p
) WHERE rank <= 3""",
    "unpriced_models": """
SELECT m.model_id,
       CASE WHEN m.model_id IS NULL OR c.model_id IS NULL THEN 'no_model' WHEN m.price IS NULL THEN 'no_price'
            WHEN m.currency_code IS NULL THEN 'no_currency' ELSE 'no_rate' END AS reason,
       count(*) AS n_sessions, CAST(sum(m.units) AS BIGINT) AS units
FROM mart m LEFT JOIN car_models c ON m.model_id = c.model_id
WHERE m.converted AND m.revenue_base IS NULL GROUP BY 1, 2""",
    "revenue_in_usd": """
SELECT CAST(date_trunc('month', m.session_date) AS DATE) AS month, m.brand,
       CAST(sum(m.revenue_base) AS DECIMAL(28,2)) AS revenue_base,
       COALESCE(sum(CAST(m.revenue_base AS DOUBLE) * u.nominal / CAST(u.rate_value AS DOUBLE)), 0) AS revenue_usd,
       count(*) FILTER (WHERE u.rate_date IS NULL) AS n_without_rate
FROM mart m LEFT JOIN usd_rates u ON m.session_date = u.rate_date
WHERE m.converted AND m.session_date IS NOT NULL AND m.revenue_base IS NOT NULL GROUP BY 1, 2""",
}
