"""Access to the raw input tables of one data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "web_sessions",
    "deals",
    "deals_legacy",
    "rate_feed",
    "car_models",
    "traffic_mediums",
    "label_spellings",
    "currency_rates",
)


class RawTables:
    """Lazily opened Parquet inputs; each property is a plain scan, so Catalyst prunes and pushes down."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def web_sessions(self) -> DataFrame:
        return self.read("web_sessions")

    @cached_property
    def deals(self) -> DataFrame:
        return self.read("deals")

    @cached_property
    def deals_legacy(self) -> DataFrame:
        return self.read("deals_legacy")

    @cached_property
    def rate_feed(self) -> DataFrame:
        return self.read("rate_feed")

    @cached_property
    def car_models(self) -> DataFrame:
        return self.read("car_models")

    @cached_property
    def traffic_mediums(self) -> DataFrame:
        return self.read("traffic_mediums")

    @cached_property
    def label_spellings(self) -> DataFrame:
        return self.read("label_spellings")

    @cached_property
    def currency_rates(self) -> DataFrame:
        return self.read("currency_rates")
