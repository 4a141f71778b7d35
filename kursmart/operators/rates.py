"""Rate table loads: historical backfill from XML, daily upsert from JSON, and the full history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursmart.functions.dates import date_spine
from kursmart.operators import feeds
from kursmart.operators.merge import RATE_COLUMNS, RATE_KEYS, first_per_key, last_per_key, merge_insert_missing, merge_upsert

# The foreign currencies that model prices use; the mart's rate history covers them.
MART_CODES = ("USD", "EUR", "JPY")
HISTORY_START = "2020-01-01"
HISTORY_END = "2020-12-31"
HISTORY_RUN_TS = "2021-01-01 00:00:00"


@dataclass
class LoadResult:
    """A rate load: the new table, the rejected documents and the checked documents."""

    rates: DataFrame
    rejects: DataFrame
    checked: DataFrame
    quotes: DataFrame


def _materialized(checked: DataFrame) -> DataFrame:
    """Caches the parsed, checked documents so each document is parsed once.

    Quotes, rejects and reports all read the checked documents, and Catalyst would otherwise
    re-run the parser under every filter it pushes down; a cached relation is a leaf it cannot
    inline. A lost cached block is recomputed from the feed, so executor loss is harmless.
    """
    return checked.persist(StorageLevel.MEMORY_AND_DISK)


def rate_table(df: DataFrame) -> DataFrame:
    """The rate table's columns and types."""
    return df.select(
        F.col("rate_date").cast("date"),
        F.col("currency_code").cast("string"),
        F.col("nominal").cast("int"),
        F.col("rate_value").cast("decimal(12,4)"),
        F.col("update_timestamp").cast("timestamp_ntz"),
    )


def rates_backfill(
    target: DataFrame, rate_feed: DataFrame, start, end, codes: Sequence[str] = feeds.DEFAULT_CODES
) -> LoadResult:
    """Inserts the rates the table lacks from the XML documents requested between ``start`` and ``end``.

    Rejected documents are set aside whole. Within the accepted quotes the first one for each key
    wins, by ingest order then document order; keys already stored are left alone.
    """
    start, end = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    in_range = rate_feed.filter((F.col("feed") == "xml") & F.col("request_date").between(start, end))
    checked = _materialized(feeds.xml_checked(feeds.feed_payloads(in_range), codes))
    quotes = feeds.xml_quotes(checked, codes)
    winners = first_per_key(quotes, RATE_KEYS, ["nominal", "rate_value"], ["ingest_seq", "position"])
    rates = merge_insert_missing(rate_table(target), winners)
    return LoadResult(rate_table(rates), feeds.rejects_of(checked, "xml"), checked, quotes)


def rates_daily_update(
    target: DataFrame, rate_feed: DataFrame, run_ts: str, codes: Sequence[str] = feeds.DEFAULT_CODES
) -> LoadResult:
    """Upserts the quotes of every accepted JSON snapshot, applied in ingest order (last one wins)."""
    checked = _materialized(feeds.json_checked(feeds.feed_payloads(rate_feed.filter(F.col("feed") == "json")), codes))
    quotes = feeds.json_quotes(checked)
    winners = last_per_key(quotes, RATE_KEYS, ["nominal", "rate_value"], ["ingest_seq"])
    run_ts_col = F.lit(run_ts).cast("timestamp_ntz")
    rates = merge_upsert(rate_table(target), winners, run_ts_col)
    return LoadResult(rate_table(rates), feeds.rejects_of(checked, "json"), checked, quotes)


def rates_history(
    currency_rates: DataFrame,
    rate_feed: DataFrame,
    codes: Sequence[str] = MART_CODES,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    run_ts: str = HISTORY_RUN_TS,
) -> tuple[DataFrame, DataFrame]:
    """The rate history the mart uses: backfill the period from XML, then apply every JSON snapshot.

    Returns the final table and the rejects of both feeds.
    """
    backfill = rates_backfill(currency_rates, rate_feed, start, end, codes)
    update = rates_daily_update(backfill.rates, rate_feed, run_ts, codes)
    return update.rates, backfill.rejects.unionByName(update.rejects)


def load_report(
    spark: SparkSession, rate_feed: DataFrame, start, end, codes: Sequence[str] = feeds.DEFAULT_CODES
) -> DataFrame:
    """One status row per requested backfill date: loaded, failed, empty or missing.

    ``n_rates`` counts the distinct wanted codes quoted by accepted documents for the date.
    """
    start, end = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    in_range = rate_feed.filter((F.col("feed") == "xml") & F.col("request_date").between(start, end))
    checked = _materialized(feeds.xml_checked(feeds.feed_payloads(in_range), codes))
    doc_status = checked.groupBy("request_date").agg(
        F.max(F.col("reason").isNotNull()).alias("any_rejected"),
        F.max(F.col("reason").isNull()).alias("any_accepted"),
    )
    quoted = (
        feeds.xml_quotes(checked, codes)
        .groupBy(F.col("rate_date").alias("request_date"))
        .agg(F.count_distinct("currency_code").alias("n_rates"))
    )
    per_date = doc_status.join(quoted, "request_date", "left")
    spine = date_spine(spark, start, end, "request_date")
    joined = spine.join(per_date, "request_date", "left")
    n_rates = F.coalesce(F.col("n_rates"), F.lit(0)).cast("bigint")
    status = (
        F.when(n_rates > 0, F.lit("loaded"))
        .when(F.coalesce(F.col("any_rejected"), F.lit(False)), F.lit("failed"))
        .when(F.coalesce(F.col("any_accepted"), F.lit(False)), F.lit("empty"))
        .otherwise(F.lit("missing"))
    )
    return joined.select("request_date", status.alias("status"), n_rates.alias("n_rates"))


def feed_request_plan(days: DataFrame, base_url: str, day_col: str = "request_date") -> DataFrame:
    """Adds the feed's ``dd/MM/yyyy`` date parameter and the request URL to each date; nothing is requested."""
    param = F.date_format(F.col(day_col), "dd/MM/yyyy")
    return days.withColumns({"request_param": param, "request_url": F.concat(F.lit(f"{base_url}?date_req="), param)})


def dates_without_rates(
    spark: SparkSession, rates: DataFrame, start, end, codes: Sequence[str] = feeds.DEFAULT_CODES
) -> DataFrame:
    """The days (``request_date``) for which the rate table lacks at least one of ``codes``."""
    complete = (
        rates.filter(F.col("currency_code").isin(list(codes)))
        .groupBy(F.col("rate_date").alias("request_date"))
        .agg(F.count_distinct("currency_code").alias("n"))
        .filter(F.col("n") == len(set(codes)))
    )
    days = date_spine(spark, dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end)), "request_date")
    return days.join(complete, "request_date", "left_anti")


def dates_to_request(
    spark: SparkSession, rate_feed: DataFrame, start, end, codes: Sequence[str], base_url: str
) -> DataFrame:
    """The backfill dates that no accepted XML document has quoted yet, with their request URLs.

    Fetching exactly these dates again completes the backfill; ``load_report`` gives the reason.
    """
    report = load_report(spark, rate_feed, start, end, codes).filter(F.col("status") != "loaded")
    return feed_request_plan(report, base_url)
