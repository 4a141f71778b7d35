"""The two sales-history exports stacked into one typed deal table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursmart.functions.dates import parse_day
from kursmart.functions.numbers import parse_whole_number

DEAL_COLUMNS = ("deal_id", "session_id", "deal_ts", "deal_date", "quantity", "source_system")

# Date forms typed in the older system's export.
LEGACY_DATE_PATTERNS = ("dd.MM.yyyy", "yyyy-MM-dd")


def typed_current(deals: DataFrame) -> DataFrame:
    return deals.select(
        "deal_id",
        "session_id",
        "deal_ts",
        F.to_date("deal_ts").alias("deal_date"),
        F.col("quantity").cast("int").alias("quantity"),
        F.lit("current").alias("source_system"),
    )


def typed_legacy(deals_legacy: DataFrame) -> DataFrame:
    return deals_legacy.select(
        "deal_id",
        "session_id",
        F.lit(None).cast("timestamp_ntz").alias("deal_ts"),
        parse_day(F.col("deal_date"), *LEGACY_DATE_PATTERNS).alias("deal_date"),
        parse_whole_number(F.col("qty")).alias("quantity"),
        F.lit("legacy").alias("source_system"),
    )


def deals_union(deals: DataFrame, deals_legacy: DataFrame) -> DataFrame:
    """One typed row per deal; a deal in both exports keeps the current system's row.

    Both exports are stacked and reduced per ``deal_id`` in one hash aggregate, so repeats collapse
    map-side before the single shuffle.
    """
    stacked = typed_current(deals).withColumn("_rank", F.lit(0)).unionByName(
        typed_legacy(deals_legacy).withColumn("_rank", F.lit(1))
    )
    row = F.struct(*[c for c in DEAL_COLUMNS if c != "deal_id"])
    return stacked.groupBy("deal_id").agg(F.min_by(row, F.col("_rank")).alias("_d")).select("deal_id", "_d.*")


def session_deal_totals(deals: DataFrame) -> DataFrame:
    """Per session: number of deals and units sold (NULL quantity counts 0)."""
    return (
        deals.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("n_deals"),
            F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("units"),
        )
    )


def deals_export_overlap(deals: DataFrame, deals_legacy: DataFrame) -> DataFrame:
    """Deals recorded by both systems, and whether session, date and quantity agree (NULL-safe)."""
    cur = typed_current(deals).dropDuplicates(["deal_id"]).select(
        "deal_id", F.col("session_id").alias("c_session"), F.col("deal_date").alias("current_date"),
        F.col("quantity").alias("current_quantity"),
    )
    leg = typed_legacy(deals_legacy).dropDuplicates(["deal_id"]).select(
        "deal_id", F.col("session_id").alias("l_session"), F.col("deal_date").alias("legacy_date"),
        F.col("quantity").alias("legacy_quantity"),
    )
    both = cur.join(leg, "deal_id", "inner")
    same_session = F.col("c_session").eqNullSafe(F.col("l_session"))
    agree = (
        same_session
        & F.col("current_date").eqNullSafe(F.col("legacy_date"))
        & F.col("current_quantity").eqNullSafe(F.col("legacy_quantity"))
    )
    return both.select(
        "deal_id", "current_date", "legacy_date", "current_quantity", "legacy_quantity",
        same_session.alias("same_session"), agree.alias("agree"),
    )


# ------------------------------------------------------------------------- SQL restatements (DuckDB)

_LEGACY_QUANTITY_SQL = """
CASE WHEN regexp_full_match(replace(regexp_replace(qty, '^\\s+|\\s+$', '', 'g'), ',', '.'), '[+-]?[0-9]+([.][0-9]+)?')
      AND CAST(replace(regexp_replace(qty, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DECIMAL(38,10))
          = floor(CAST(replace(regexp_replace(qty, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DECIMAL(38,10)))
     THEN CAST(CAST(replace(regexp_replace(qty, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DECIMAL(38,10)) AS INTEGER) END
"""

_LEGACY_DATE_SQL = """
CAST(COALESCE(try_strptime(deal_date, '%d.%m.%Y'), try_strptime(deal_date, '%Y-%m-%d')) AS DATE)
"""

DEALS_UNION_SQL = f"""
WITH cur AS (
  SELECT DISTINCT deal_id, session_id, deal_ts, CAST(deal_ts AS DATE) AS deal_date, quantity, 'current' AS source_system
  FROM deals
), leg AS (
  SELECT DISTINCT deal_id, session_id, CAST(NULL AS TIMESTAMP) AS deal_ts, {_LEGACY_DATE_SQL} AS deal_date,
         {_LEGACY_QUANTITY_SQL} AS quantity, 'legacy' AS source_system
  FROM deals_legacy
)
SELECT * FROM cur
UNION ALL
SELECT * FROM leg WHERE deal_id NOT IN (SELECT deal_id FROM cur)
"""

DEALS_EXPORT_OVERLAP_SQL = f"""
WITH cur AS (SELECT DISTINCT deal_id, session_id, CAST(deal_ts AS DATE) AS d, quantity AS q FROM deals),
leg AS (SELECT DISTINCT deal_id, session_id, {_LEGACY_DATE_SQL} AS d, {_LEGACY_QUANTITY_SQL} AS q FROM deals_legacy)
SELECT c.deal_id, c.d AS "current_date", l.d AS legacy_date, c.q AS current_quantity, l.q AS legacy_quantity,
       c.session_id IS NOT DISTINCT FROM l.session_id AS same_session,
       (c.session_id IS NOT DISTINCT FROM l.session_id AND c.d IS NOT DISTINCT FROM l.d
        AND c.q IS NOT DISTINCT FROM l.q) AS agree
FROM cur c JOIN leg l ON c.deal_id = l.deal_id
"""

DEAL_DAILY_COUNTS_SQL = """
SELECT CAST(deal_ts AS DATE) AS deal_date, count(DISTINCT deal_id) AS n_deals,
       CAST(COALESCE(sum(COALESCE(quantity, 0)), 0) AS BIGINT) AS units, count(DISTINCT session_id) AS n_sessions
FROM (SELECT DISTINCT deal_id, session_id, deal_ts, quantity FROM deals) GROUP BY 1
"""
