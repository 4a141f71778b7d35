"""Shared derived tables of one data folder: rate history, clean sessions, deals and the mart.

Each property is a lazy DataFrame; a query builds only what it uses, and Catalyst prunes the
columns it does not need down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kursmart.operators import deals as deal_ops
from kursmart.operators import mart as mart_ops
from kursmart.operators import rates as rate_ops
from kursmart.operators import sessions as session_ops
from kursmart.plans import publish
from kursmart.session import checkpoint_root
from kursmart.sources.tables import RawTables

# Clean-session columns that reports group by, carried through the mart build.
REPORT_COLUMNS = ("session_start", "visit_number", "source", "campaign", "device", "city", "landing_path", "channel_group")


class DealerData:
    """The raw tables of one folder and the derived tables the jobs share."""

    def __init__(self, spark: SparkSession, folder: str, rates_root: str | None = None):
        """``rates_root``: a rate history published by the history job; when given, jobs read its
        newest version instead of rebuilding the history from the feed documents."""
        self.spark = spark
        self.raw = RawTables(spark, folder)
        self.rates_root = rates_root

    @cached_property
    def rates_history(self) -> DataFrame:
        """The rate history, checkpointed once: it is small (days x currencies) and every mart
        join reads it twice (size check, then broadcast), so its feed parsing runs only once."""
        if self.rates_root and publish.published_versions(self.spark, self.rates_root):
            return publish.read_latest(self.spark, self.rates_root)
        rates, _ = rate_ops.rates_history(self.raw.currency_rates, self.raw.rate_feed)
        checkpoint_root(self.spark)
        return rates.checkpoint(eager=True)

    @cached_property
    def latest_sessions(self) -> DataFrame:
        return session_ops.latest_sessions(self.raw.web_sessions)

    @cached_property
    def clean_sessions(self) -> DataFrame:
        return session_ops.clean_sessions(self.latest_sessions, self.raw.traffic_mediums)

    @cached_property
    def deals(self) -> DataFrame:
        return deal_ops.deals_union(self.raw.deals, self.raw.deals_legacy)

    @cached_property
    def mart(self) -> DataFrame:
        return mart_ops.sales_mart(self.clean_sessions, self.deals, self.raw.car_models, self.rates_history)

    @cached_property
    def report_mart(self) -> DataFrame:
        """The mart with the clean-session columns that reports group by."""
        return mart_ops.sales_mart(
            self.clean_sessions, self.deals, self.raw.car_models, self.rates_history, extra_columns=REPORT_COLUMNS
        )
