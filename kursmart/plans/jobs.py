"""Jobs that write their results: rate loads, clean tables, the mart, dashboards and database loads.

Every job writes under an output folder it is given. Tables are published as versions (see
:mod:`kursmart.plans.publish`), so readers switch from one complete result to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kursmart.functions.dates import month_start
from kursmart.operators import modeling, quality, reports, restatement, visitors
from kursmart.operators import rates as rate_ops
from kursmart.operators.mart import MART_COLUMNS, clean_models, sales_mart
from kursmart.operators.merge import table_changes
from kursmart.operators.sessions import CLEAN_COLUMNS, normalize_places_and_sources
from kursmart.plans import publish
from kursmart.plans.context import DealerData
from kursmart.session import materialize
from kursmart.sources import jdbc


def _marker(spark: SparkSession, folder: str) -> None:
    """Writes the ``_SUCCESS`` marker that makes a multi-table version visible."""
    fs, jpath, jvm = publish._fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS"), True).close()


def _publish_together(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Writes the tables into one new version under ``root``, visible once all are complete, and reads them back."""
    existing = publish.published_versions(spark, root)
    folder = publish.version_path(root, (existing[-1] + 1) if existing else 1)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    _marker(spark, folder)
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def _read_version(spark: SparkSession, root: str, version: int, name: str | None = None) -> DataFrame:
    path = publish.version_path(root, version)
    return spark.read.parquet(f"{path}/{name}" if name else path)


# ------------------------------------------------------------------------------------- rate loads


def run_rate_load(spark: SparkSession, result: rate_ops.LoadResult, out: str, report: DataFrame | None = None) -> DataFrame:
    """Publishes a rate load: rejects appended with their reason, the report, then the new table."""
    result.rejects.write.mode("append").parquet(f"{out}/rejects")
    if report is not None:
        report.write.mode("overwrite").parquet(f"{out}/load_report")
    version = publish.publish(result.rates.coalesce(1), f"{out}/rates")
    return _read_version(spark, f"{out}/rates", version)


def stored_rates(data: DealerData, out: str) -> DataFrame:
    """The rate table that a load continues from: the last one published under ``out``, else the raw table."""
    spark = data.raw.currency_rates.sparkSession
    if publish.published_versions(spark, f"{out}/rates"):
        return publish.read_latest(spark, f"{out}/rates")
    return data.raw.currency_rates


def rates_backfill_job(spark: SparkSession, data: DealerData, out: str, start, end, codes: Sequence[str]) -> DataFrame:
    raw = data.raw
    result = rate_ops.rates_backfill(stored_rates(data, out), raw.rate_feed, start, end, codes)
    report = rate_ops.load_report(spark, raw.rate_feed, start, end, codes)
    return run_rate_load(spark, result, out, report)


def rates_daily_update_job(
    spark: SparkSession, data: DealerData, out: str, run_ts: str, codes: Sequence[str], landed: Column | None = None
) -> DataFrame:
    """Applies the snapshots to the stored rates; ``landed`` may narrow them down to those of one run."""
    feed = data.raw.rate_feed if landed is None else data.raw.rate_feed.filter(landed)
    return run_rate_load(spark, rate_ops.rates_daily_update(stored_rates(data, out), feed, run_ts, codes), out)


def rates_history_job(spark: SparkSession, data: DealerData, out: str) -> DataFrame:
    """Writes the rate history and the rejected documents of both feeds."""
    rates, rejects = rate_ops.rates_history(data.raw.currency_rates, data.raw.rate_feed)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    version = publish.publish(rates.coalesce(1), f"{out}/rates")
    return _read_version(spark, f"{out}/rates", version)


# ----------------------------------------------------------------------------------- clean tables


def write_by_month(df: DataFrame, root: str, date_col: str = "session_date", gather: bool = True) -> int:
    """Publishes ``df`` partitioned by month of ``date_col`` (NULL dates in their own partition).

    Rows are brought together by month; adaptive execution splits a large month over as many tasks
    as its size asks for. Without ``gather`` every task writes its own file for each of its months, which
    spares moving all rows once more.
    """
    with_month = df.withColumn("month", month_start(F.col(date_col)))
    return publish.publish(with_month.hint("rebalance", "month") if gather else with_month, root, partition_by=["month"])


def sessions_clean_load_job(spark: SparkSession, data: DealerData, out: str) -> DataFrame:
    version = write_by_month(data.clean_sessions, f"{out}/sessions_clean")
    return _read_version(spark, f"{out}/sessions_clean", version).select(*CLEAN_COLUMNS)


def sales_mart_build_job(spark: SparkSession, data: DealerData, out: str) -> DataFrame:
    version = write_by_month(data.mart, f"{out}/mart")
    return _read_version(spark, f"{out}/mart", version).select(*MART_COLUMNS)


def session_labels_job(spark: SparkSession, data: DealerData, out: str) -> DataFrame:
    """Writes the clean sessions with one label per source and city, for reports that group by them."""
    version = write_by_month(normalize_places_and_sources(data.clean_sessions, data.raw.label_spellings), f"{out}/sessions_labelled")
    return _read_version(spark, f"{out}/sessions_labelled", version).select(*CLEAN_COLUMNS)


def session_gap_repair_job(spark: SparkSession, data: DealerData, out: str) -> DataFrame:
    """Writes the clean sessions with their gaps filled, and which columns were filled."""
    version = write_by_month(visitors.repair_gaps(data.clean_sessions), f"{out}/sessions_repaired", gather=False)
    return _read_version(spark, f"{out}/sessions_repaired", version).select(*CLEAN_COLUMNS, "filled_columns")


def visitor_data_expiry_job(spark: SparkSession, tables: dict[str, DataFrame], out: str, before: str) -> DataFrame:
    """Publishes ``sessions``, ``mart`` and ``deals`` without the visitors last seen before the day ``before``.

    Their figures stay as ``expired_totals``, which is also returned; totals of an earlier run, given in
    ``tables`` under that name, are added. All four appear together. ``out`` must be new: then no older version
    beside the new one holds a removed visitor. The folder that the given tables came from still does, and is its
    owner's to delete once readers have moved.

    Visitors are looked up by narrow rows; the wide tables are then matched by ``session_id``, by which sessions and
    deals are brought together anyway.
    """
    root = f"{out}/visitor_tables"
    if publish.published_versions(spark, root):
        raise ValueError(f"{root} holds older versions, in which expired visitors would remain; give a new folder")
    sessions, mart = tables["sessions"], tables["mart"]
    visits = materialize(sessions.select("session_id", "client_id", "session_date"))
    removed = materialize(visits.join(visitors.expired_clients(visits, before), "client_id", "left_semi").select("session_id"))
    totals = visitors.anonymous_totals(mart.join(removed, "session_id", "left_semi"))
    if "expired_totals" in tables:
        totals = visitors.add_totals(tables["expired_totals"], totals)
    written = _publish_together(spark, root, {
        "sessions": sessions.join(removed, "session_id", "left_anti").select(*sessions.columns),
        "mart": mart.join(removed, "session_id", "left_anti").select(*mart.columns),
        "deals": visitors.without_sessions(tables["deals"], removed),
        "expired_totals": totals,
    })
    return written["expired_totals"]


def mart_reprice_job(spark: SparkSession, data: DealerData, out: str) -> DataFrame:
    """Applies the year's daily snapshots to a mart priced from the historical load, and reports what changed.

    The mart published under ``out`` is repriced; without one, it is built and published first. The repriced
    mart becomes the next version, so readers see all new prices or none.
    """
    raw, root = data.raw, f"{out}/mart"
    loaded = rate_ops.rates_backfill(raw.currency_rates, raw.rate_feed, rate_ops.HISTORY_START, rate_ops.HISTORY_END, rate_ops.MART_CODES)
    old = materialize(loaded.rates)
    new = rate_ops.rates_daily_update(old, raw.rate_feed, rate_ops.HISTORY_RUN_TS, rate_ops.MART_CODES).rates
    changes = materialize(restatement.rate_changes(old, new))
    if not publish.published_versions(spark, root):
        write_by_month(sales_mart(data.clean_sessions, data.deals, raw.car_models, old), root)
    mart = publish.read_latest(spark, root).select(*MART_COLUMNS)
    write_by_month(restatement.reprice(mart, changes), root)
    return restatement.repriced_sessions(mart, changes)


# ----------------------------------------------------------------------------------- dashboards

DASHBOARD_TABLES = {
    "conversion_by_medium_brand": reports.conversion_by_medium_brand,
    "report_rollup_totals": reports.report_rollup_totals,
    "daily_conversion_trend": reports.daily_conversion_trend,
    "monthly_brand_revenue": reports.monthly_brand_revenue,
    "top_models_by_revenue": reports.top_models_by_revenue,
}


def dashboard_refresh_job(
    spark: SparkSession, data: DealerData, out: str, jdbc_url: str | None = None, jdbc_properties: dict | None = None
) -> DataFrame:
    """Rebuilds every dashboard table from one written mart and publishes them together.

    The mart is written once and all tables are computed from that copy, so they agree. They are
    written into one version folder whose marker is created last; readers never mix refreshes.
    With ``jdbc_url`` the tables are also delivered to the BI database.
    """
    mart_version = publish.publish(data.mart, f"{out}/mart")
    mart = _read_version(spark, f"{out}/mart", mart_version)
    root = f"{out}/dashboards"
    existing = publish.published_versions(spark, root)
    version = (existing[-1] + 1) if existing else 1
    folder = publish.version_path(root, version)
    for name, build in DASHBOARD_TABLES.items():
        build(mart).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
    _marker(spark, folder)
    if jdbc_url:
        for name in DASHBOARD_TABLES:
            jdbc.jdbc_export(spark.read.parquet(f"{folder}/{name}"), jdbc_url, name, jdbc_properties)
    counts = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in DASHBOARD_TABLES
    ]
    return quality.union_all(counts)


# ------------------------------------------------------------------------------ normalized tables

MEDIUM_ATTRIBUTES = ("medium", "channel_group")


def db_normalize_load_job(spark: SparkSession, data: DealerData, out: str) -> DataFrame:
    """Writes the normalized tables, then checks their keys and relationships from what was written."""
    clean = data.clean_sessions
    tables = {
        "sessions": modeling.normalize_table(clean, MEDIUM_ATTRIBUTES, "medium_id"),
        "mediums": modeling.dimension_extract(clean, MEDIUM_ATTRIBUTES, "medium_id"),
        "models": clean_models(data.raw.car_models),
        "deals": data.deals,
        "rates": data.rates_history,
    }
    t = _publish_together(spark, f"{out}/normalized", tables)
    keys = {"sessions": ["session_id"], "mediums": ["medium_id"], "models": ["model_id"], "deals": ["deal_id"], "rates": ["rate_date", "currency_code"]}
    fks = {
        "sessions": [("model_id", "models", "model_id"), ("medium_id", "mediums", "medium_id")],
        "deals": [("session_id", "sessions", "session_id")],
    }
    rows = []
    for name in tables:
        n = t[name].agg(F.count(F.lit(1)).alias("n_rows"))
        kv = quality.key_violations(t[name], keys[name])
        fk_parts = [quality.reference_violations(t[name], c, t[p], pk) for c, p, pk in fks.get(name, [])]
        if fk_parts:
            fk = quality.union_all(fk_parts).agg(F.sum("n").cast("bigint").alias("n_fk_violations"))
        else:
            fk = spark.range(1).select(F.lit(0).cast("bigint").alias("n_fk_violations"))
        rows.append(quality.one_row(n, kv, fk).select(F.lit(name).alias("table_name"), "n_rows", "n_key_violations", "n_fk_violations"))
    return quality.union_all(rows)


# -------------------------------------------------------------------------------------- exports

MART_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("medium", T.StringType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("price", T.DecimalType(14, 2)),
        T.StructField("nominal", T.IntegerType()),
        T.StructField("rate_value", T.DecimalType(12, 4)),
        T.StructField("units", T.LongType()),
        T.StructField("converted", T.BooleanType()),
        T.StructField("revenue_base", T.DecimalType(18, 2)),
    ]
)

RATE_SCHEMA = T.StructType(
    [
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("nominal", T.IntegerType()),
        T.StructField("rate_value", T.DecimalType(12, 4)),
        T.StructField("update_timestamp", T.TimestampNTZType()),
    ]
)


def export_and_read_back(
    spark: SparkSession, df: DataFrame, url: str, table: str, schema: T.StructType, properties: dict | None = None, key: str | None = None
) -> DataFrame:
    """Replaces the database table's content with ``df`` and returns what the database holds, read by ranges of ``key``."""
    jdbc.jdbc_export(df, url, table, properties)
    return jdbc.jdbc_read(spark, url, table, schema, properties, key)


def mart_db_sync_job(spark: SparkSession, mart: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Turns the database's mart table into ``mart``, writing only sessions that changed since the last delivery.

    Returns these sessions with what changed. The table is read back afterwards; the job fails if it differs.
    """
    def changes_left() -> DataFrame:
        return table_changes(jdbc.jdbc_read(spark, url, table, MART_SCHEMA, properties, "session_id"), mart, "session_id")

    mart = materialize(mart.select(*MART_COLUMNS))
    changes = materialize(changes_left())
    if not changes.isEmpty():
        jdbc.jdbc_apply(changes, url, table, "session_id", properties)
        if not changes_left().isEmpty():
            raise RuntimeError(f"{table} differs from the mart after its delivery")
    return changes.select("session_id", "change", "changed_columns")


# ------------------------------------------------------------------------------------ CSV exports


def raw_tables_load_job(spark: SparkSession, csv_root: str, out: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """Loads each ``<csv_root>/<table>`` export with its declared schema into Parquet.

    Typed rows land in ``<out>/<table>/status=typed``; rows that fail their types are quarantined
    with their raw line in ``<out>/<table>/status=rejected``.
    Returns one row per table with the rows read and rejected, counted from what was written.
    """
    from kursmart.sources.csv_tables import load_csv_table

    results = []
    for name, schema in schemas.items():
        good, bad = load_csv_table(spark, f"{csv_root}/{name}", schema, f"{out}/{name}")
        counts = quality.one_row(
            good.agg(F.count(F.lit(1)).alias("_g")), bad.agg(F.count(F.lit(1)).alias("n_rejected"))
        )
        results.append(
            counts.select(F.lit(name).alias("table_name"), (F.col("_g") + F.col("n_rejected")).alias("n_rows"), "n_rejected")
        )
    return quality.union_all(results)
