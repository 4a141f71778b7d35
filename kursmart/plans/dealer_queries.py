"""Entry points: each function takes a session and a data folder and returns the job's result.

The folder holds the raw tables as ``<name>.parquet``. Parameters that the jobs fix (date ranges,
currency codes, run stamps) are the module constants of the operators they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursmart.operators import deals as deal_ops
from kursmart.operators import feeds
from kursmart.operators import forecasting
from kursmart.operators import journeys
from kursmart.operators import mart as mart_ops
from kursmart.operators import modeling
from kursmart.operators import propensity
from kursmart.operators import quality
from kursmart.operators import rate_analytics as ra
from kursmart.operators import rates as rate_ops
from kursmart.operators import reports
from kursmart.operators import restatement
from kursmart.operators import sessions as session_ops
from kursmart.operators import visitors
from kursmart.plans import jobs
from kursmart.plans.context import DealerData
from kursmart.session import work_dir
from kursmart.sources import jdbc as jdbc_source

# Historical backfill window and currency codes of the rate loads.
BACKFILL_START = "2020-01-01"
BACKFILL_END = "2020-02-29"
FEED_CODES = ("USD", "EUR")
FEED_URL = "http://www.cbr.ru/scripts/XML_daily.asp"
DAILY_RUN_TS = "2021-01-01 00:00:00"
MIDYEAR_RUN_TS = "2020-07-01 00:00:00"
LATE_RUN_TS = "2021-03-01 00:00:00"
# Visitors last seen before this day are removed from the stored tables.
VISITORS_SEEN_SINCE = "2020-07-01"


# ------------------------------------------------------------------------------------------- feeds


def xml_rates_extract(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.xml_rates_extract(feeds.feed_payloads(DealerData(spark, folder).raw.rate_feed))


def json_rates_extract(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.json_rates_extract(feeds.feed_payloads(DealerData(spark, folder).raw.rate_feed), FEED_CODES)


def currency_filter(spark: SparkSession, folder: str) -> DataFrame:
    extracted = xml_rates_extract(spark, folder)
    return feeds.currency_filter(extracted, FEED_CODES).select(
        "ingest_seq", "position", "rate_date", "currency_code", "raw_nominal", "raw_value"
    )


def rate_normalize(spark: SparkSession, folder: str) -> DataFrame:
    extracted = xml_rates_extract(spark, folder).filter(F.col("position").isNotNull())
    return feeds.rate_normalize(extracted).select("ingest_seq", "position", "currency_code", "nominal", "rate_value")


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_quarantine(DealerData(spark, folder).raw.rate_feed, FEED_CODES)


def rates_backfill(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "rates_backfill")
    return jobs.rates_backfill_job(spark, DealerData(spark, folder), out, BACKFILL_START, BACKFILL_END, FEED_CODES)


def rates_chained_loads(spark: SparkSession, folder: str) -> DataFrame:
    """A year of rate loads, each continuing from the table that the one before it published."""
    data, out = DealerData(spark, folder), work_dir(spark, "rates_chained_loads")
    first_half = F.col("landed_at") < F.lit(MIDYEAR_RUN_TS).cast("timestamp_ntz")
    jobs.rates_backfill_job(spark, data, out, BACKFILL_START, BACKFILL_END, FEED_CODES)
    jobs.rates_daily_update_job(spark, data, out, MIDYEAR_RUN_TS, FEED_CODES, first_half)
    jobs.rates_daily_update_job(spark, data, out, LATE_RUN_TS, FEED_CODES, ~first_half)
    return jobs.rates_backfill_job(spark, data, out, rate_ops.HISTORY_START, rate_ops.HISTORY_END, FEED_CODES)


def feed_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The days still without a rate after the historical load, each with the request that fetches it."""
    missing = rate_ops.dates_without_rates(spark, rates_backfill(spark, folder), BACKFILL_START, BACKFILL_END, FEED_CODES)
    plan = rate_ops.feed_request_plan(missing, FEED_URL)
    return plan.select("request_date", F.col("request_param").alias("date_req"), F.col("request_url").alias("url"))


def rate_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How many days of each month have a stored rate, to see how often rates are carried over gaps."""
    return ra.rate_coverage_by_month(DealerData(spark, folder).rates_history, 2020)


def rates_daily_update(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "rates_daily_update")
    return jobs.rates_daily_update_job(spark, DealerData(spark, folder), out, DAILY_RUN_TS, FEED_CODES)


def rates_history_build(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.rates_history_job(spark, DealerData(spark, folder), work_dir(spark, "rates_history_build"))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = DealerData(spark, folder).raw
    return rate_ops.load_report(spark, raw.rate_feed, BACKFILL_START, BACKFILL_END, FEED_CODES)


# ---------------------------------------------------------------------------------------- sessions


def session_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    return session_ops.latest_sessions(DealerData(spark, folder).raw.web_sessions, with_counts=True)


def clean_missing(spark: SparkSession, folder: str) -> DataFrame:
    return session_ops.clean_missing(DealerData(spark, folder).raw.web_sessions)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    raw = DealerData(spark, folder).raw
    return session_ops.clean_text(raw.web_sessions, raw.traffic_mediums)


def unmapped_mediums(spark: SparkSession, folder: str) -> DataFrame:
    raw = DealerData(spark, folder).raw
    return session_ops.unmapped_mediums(raw.web_sessions, raw.traffic_mediums)


def session_reexport_changes(spark: SparkSession, folder: str) -> DataFrame:
    return session_ops.session_reexport_changes(DealerData(spark, folder).raw.web_sessions)


def late_session_rows(spark: SparkSession, folder: str) -> DataFrame:
    return session_ops.late_session_rows(DealerData(spark, folder).raw.web_sessions)


# ------------------------------------------------------------------------------------------- deals


def deals_union(spark: SparkSession, folder: str) -> DataFrame:
    return DealerData(spark, folder).deals


def deals_export_overlap(spark: SparkSession, folder: str) -> DataFrame:
    raw = DealerData(spark, folder).raw
    return deal_ops.deals_export_overlap(raw.deals, raw.deals_legacy)


def session_sales_join(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    joined = mart_ops.session_sales_join(data.latest_sessions, data.deals)
    return joined.select("session_id", "session_date", "n_deals", "units", "converted")


# -------------------------------------------------------------------------------------------- mart


def mart_metrics(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    with_units = mart_ops.session_sales_join(data.latest_sessions, data.deals)
    return mart_ops.mart_metrics(with_units, data.raw.car_models, data.rates_history)


def conversion_by_medium_brand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_by_medium_brand(DealerData(spark, folder).mart)


def report_rollup_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_rollup_totals(DealerData(spark, folder).mart)


def daily_conversion_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_conversion_trend(DealerData(spark, folder).mart)


def monthly_brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_brand_revenue(DealerData(spark, folder).mart)


def top_models_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_models_by_revenue(DealerData(spark, folder).mart)


def device_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_by(DealerData(spark, folder).report_mart, ["device", "medium"])


def city_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_by(DealerData(spark, folder).report_mart, ["city"], clients=True)


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_by(DealerData(spark, folder).report_mart, ["source", "campaign"])


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_vs_returning(DealerData(spark, folder).report_mart)


def hourly_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_traffic_profile(DealerData(spark, folder).report_mart)


def landing_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.landing_page_conversion(DealerData(spark, folder).report_mart)


def model_interest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_interest_funnel(DealerData(spark, folder).mart)


def channel_group_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_group_daily(DealerData(spark, folder).report_mart)


def session_to_deal_lag(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return journeys.session_to_deal_lag(data.clean_sessions, data.deals)


def client_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_summary(DealerData(spark, folder).mart)


def unpriced_models(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return reports.unpriced_models(data.mart, data.raw.car_models)


def revenue_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return reports.revenue_in_usd(data.mart, data.rates_history)


def approx_distinct_clients_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_clients_daily(DealerData(spark, folder).clean_sessions)


def approx_deal_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_deal_value_quantiles(DealerData(spark, folder).mart)


def approx_top_models(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_top_models(DealerData(spark, folder).latest_sessions)


# ------------------------------------------------------------------------------------- rate history


PRICE_AS_OF = "2020-12-31"
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2020-12-31"


def rate_daily_change(spark: SparkSession, folder: str) -> DataFrame:
    return ra.rate_daily_change(DealerData(spark, folder).rates_history)


def rate_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return ra.rate_moving_average(DealerData(spark, folder).rates_history)


def rate_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ra.rate_monthly_stats(DealerData(spark, folder).rates_history)


def rate_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return ra.rate_jump_alerts(DealerData(spark, folder).rates_history)


def rate_jump_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Whether demand moves after the exchange rate of a car's price jumps."""
    data = DealerData(spark, folder)
    return ra.rate_jump_demand(data.mart, data.rates_history)


def rate_pivot_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ra.rate_pivot_daily(DealerData(spark, folder).rates_history)


def rate_calendar_filled(spark: SparkSession, folder: str) -> DataFrame:
    return ra.rate_calendar_filled(DealerData(spark, folder).rates_history, CALENDAR_START, CALENDAR_END)


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ra.rate_gaps(DealerData(spark, folder).rates_history)


def cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    return ra.cross_rates(DealerData(spark, folder).rates_history)


def rate_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return ra.rate_asof_join(data.latest_sessions, data.raw.car_models, data.rates_history)


def rate_table_diff(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return ra.rate_table_diff(data.raw.currency_rates, data.rates_history)


def quote_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return ra.quote_conflicts(DealerData(spark, folder).raw.rate_feed, FEED_CODES)


def feed_arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    return ra.feed_arrival_latency(DealerData(spark, folder).raw.rate_feed)


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return ra.duplicate_payloads(DealerData(spark, folder).raw.rate_feed)


def rates_snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ra.rates_snapshot_dedup(DealerData(spark, folder).raw.rate_feed, FEED_CODES)


def model_price_base(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return ra.model_price_base(data.raw.car_models, data.rates_history, PRICE_AS_OF)


# ---------------------------------------------------------------------------------------- quality


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    raw = DealerData(spark, folder).raw
    return quality.union_all(
        [
            quality.primary_key_check(raw.web_sessions, "session_id", "web_sessions"),
            quality.primary_key_check(raw.deals, "deal_id", "deals"),
            quality.primary_key_check(raw.deals_legacy, "deal_id", "deals_legacy"),
        ]
    )


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    raw = DealerData(spark, folder).raw
    session_refs = [(raw.deals, "session_id", "deals.session_id"), (raw.deals_legacy, "session_id", "deals_legacy.session_id")]
    return quality.union_all(
        [
            quality.foreign_key_checks(session_refs, raw.web_sessions, "session_id"),
            quality.foreign_key_check(raw.web_sessions, "model_id", raw.car_models, "model_id", "web_sessions.model_id"),
        ]
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    raw = DealerData(spark, folder).raw
    return quality.union_all(
        [quality.null_profile(raw.read(name), name) for name in ("web_sessions", "deals", "deals_legacy", "car_models")]
    )


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far late sessions and deals move the figures of months that were already closed."""
    data = DealerData(spark, folder)
    return restatement.month_close_restatement(data.raw.web_sessions, data.deals, data.raw.car_models, data.rates_history)


def constant_currency_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the monthly revenue comes from exchange rates that moved since the year's first one."""
    data = DealerData(spark, folder)
    return restatement.constant_currency_revenue(data.mart, data.rates_history)


def mart_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return quality.mart_reconcile(data.raw.web_sessions, data.mart, data.deals)


# --------------------------------------------------------------------------------------- modeling

MEDIUM_ATTRIBUTES = ("medium", "channel_group")


def dimension_extract(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.dimension_extract(DealerData(spark, folder).clean_sessions, MEDIUM_ATTRIBUTES, "medium_id")


def normalize_table(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.normalize_table(DealerData(spark, folder).clean_sessions, MEDIUM_ATTRIBUTES, "medium_id")


# --------------------------------------------------------------------------------------- journeys


def first_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.first_touch_attribution(DealerData(spark, folder).report_mart)


def last_non_direct_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.last_non_direct_attribution(DealerData(spark, folder).report_mart)


def linear_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.linear_attribution(DealerData(spark, folder).report_mart)


def conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Which sequences of traffic media lead to a purchase."""
    return journeys.conversion_paths(DealerData(spark, folder).report_mart)


def model_comparison_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which car models visitors weigh against each other."""
    data = DealerData(spark, folder)
    return journeys.model_comparison_pairs(data.latest_sessions, data.raw.car_models)


def model_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Which car models to show a visitor next."""
    data = DealerData(spark, folder)
    return journeys.model_recommendations(data.latest_sessions, data.raw.car_models)


def client_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Which buyers to contact first: recency, frequency and value of their purchases."""
    return visitors.client_rfm_scores(DealerData(spark, folder).mart)


def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return journeys.markov_attribution(spark, data.report_mart, data.raw.traffic_mediums)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.cohort_retention(DealerData(spark, folder).latest_sessions)


def time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return journeys.time_to_purchase(data.latest_sessions, data.deals)


# ------------------------------------------------------------------------------- jobs that write


def sessions_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sessions_clean_load_job(spark, DealerData(spark, folder), work_dir(spark, "sessions_clean_load"))


def sales_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sales_mart_build_job(spark, DealerData(spark, folder), work_dir(spark, "sales_mart_build"))


def session_source_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sessions with one source and city label per real name."""
    return jobs.session_labels_job(spark, DealerData(spark, folder), work_dir(spark, "session_labels"))


def session_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sessions with dates, devices and cities filled from what the table itself knows."""
    return jobs.session_gap_repair_job(spark, DealerData(spark, folder), work_dir(spark, "session_gap_repair"))


def visitor_data_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymous totals of the visitors that the stored tables no longer hold."""
    data = DealerData(spark, folder)
    tables = {"sessions": data.clean_sessions, "mart": data.mart, "deals": data.deals}
    return jobs.visitor_data_expiry_job(spark, tables, work_dir(spark, "visitor_data_expiry"), VISITORS_SEEN_SINCE)


def mart_reprice(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose exchange rate changed after the historical load, with revenue before and after."""
    return jobs.mart_reprice_job(spark, DealerData(spark, folder), work_dir(spark, "mart_reprice"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "dashboard_refresh")
    url = jdbc_source.embedded_derby_url(f"{out}/bi")
    return jobs.dashboard_refresh_job(spark, DealerData(spark, folder), out, url, jdbc_source.DERBY_PROPERTIES)


def db_normalize_load(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.db_normalize_load_job(spark, DealerData(spark, folder), work_dir(spark, "db_normalize_load"))


def mart_db_export(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "mart_db_export")
    url = jdbc_source.embedded_derby_url(out)
    mart = DealerData(spark, folder).mart
    return jobs.export_and_read_back(spark, mart, url, "sales_mart", jobs.MART_SCHEMA, jdbc_source.DERBY_PROPERTIES, "session_id")


def rates_db_export(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "rates_db_export")
    url = jdbc_source.embedded_derby_url(out)
    rates = DealerData(spark, folder).rates_history
    return jobs.export_and_read_back(spark, rates, url, "currency_rates", jobs.RATE_SCHEMA, jdbc_source.DERBY_PROPERTIES, "rate_date")


# ------------------------------------------------------------------------------------ forecasts, ML


PROPENSITY_SPLIT = "2020-11-01"


def rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.rate_forecast(DealerData(spark, folder).rates_history)


def model_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    return forecasting.model_demand_forecast(data.latest_sessions, data.deals)


def conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    data = DealerData(spark, folder)
    labels = mart_ops.session_sales_join(data.latest_sessions, data.deals)
    scores, _ = propensity.conversion_propensity(data.clean_sessions, labels, PROPENSITY_SPLIT)
    return scores
