"""Landed feed files: ``<root>/xml/request_date=YYYY-MM-DD/<ingest_seq>.xml`` and ``<root>/json/<ingest_seq>.json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursmart.functions.text import decode_xml_document


def scan_feed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """One row per landed file: ingest_seq, feed, request_date, landed_at (file time) and body bytes.

    ``binaryFile`` lists the files in parallel and keeps their bytes; the feed, request date and
    ingest sequence are read from the path, so no partition inference is needed.
    """
    root = landing_root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{xml,json}")
        .load(root)
    )
    path = F.col("path")
    feed = F.regexp_extract(path, r"/(xml|json)/(?:request_date=[0-9-]+/)?[0-9]+\.(?:xml|json)$", 1)
    return files.select(
        F.regexp_extract(path, r"/([0-9]+)\.(?:xml|json)$", 1).cast("bigint").alias("ingest_seq"),
        F.nullif(feed, F.lit("")).alias("feed"),
        F.try_to_date(F.nullif(F.regexp_extract(path, r"request_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), F.lit("")), "yyyy-MM-dd").alias(
            "request_date"
        ),
        F.col("modificationTime").alias("file_time"),
        F.col("content").alias("body"),
    ).filter(F.col("feed").isNotNull())


def feed_payload_scan(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed documents as text: XML decoded by its prolog's charset, JSON as UTF-8."""
    files = scan_feed_files(spark, landing_root)
    payload = F.when(F.col("feed") == "xml", decode_xml_document(F.col("body"))).otherwise(F.col("body").cast("string"))
    return files.select("ingest_seq", "feed", "request_date", payload.alias("payload"))
