"""The sales mart: one row per session with its model, the day's rate, units and rouble revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kursmart.functions.numbers import round_half_up_money
from kursmart.functions.text import collapse_spaces, strip_spaces
from kursmart.operators.deals import session_deal_totals

BASE_CURRENCY = "RUB"

MART_COLUMNS = (
    "session_id",
    "client_id",
    "session_date",
    "medium",
    "model_id",
    "brand",
    "model_name",
    "currency_code",
    "price",
    "nominal",
    "rate_value",
    "units",
    "converted",
    "revenue_base",
)


def clean_models(car_models: DataFrame) -> DataFrame:
    """The catalogue with brand evened out (spaces, lower case) and currency codes trimmed, upper-cased."""
    return car_models.select(
        "model_id",
        F.lower(collapse_spaces(F.col("brand"))).alias("brand"),
        "model_name",
        F.nullif(F.upper(strip_spaces(F.col("currency_code"))), F.lit("")).alias("currency_code"),
        F.col("price").cast("decimal(14,2)").alias("price"),
    )


def session_sales_join(sessions: DataFrame, deals: DataFrame) -> DataFrame:
    """Every session with its deal count and units; sessions without deals get zeros.

    Deals are summed per session before the join, so a session with two deals stays one row.
    """
    totals = session_deal_totals(deals)
    joined = sessions.join(totals, "session_id", "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return joined.withColumns(
        {
            "n_deals": F.coalesce(F.col("n_deals"), F.lit(0)).cast("bigint"),
            "units": units,
            "converted": units > 0,
        }
    )


def revenue_base(units: Column, price: Column, rate_value: Column, nominal: Column) -> Column:
    """Roubles: 0 without a sale, else units x price x rate / nominal rounded half-up to 2 places.

    NULL when any factor is missing. ``units x price`` is exact in decimal(20,2) and the product
    with the rate is exact in 6 places, so only the final division rounds.
    """
    amount = (units.cast("decimal(20,0)") * price).cast("decimal(20,2)") * rate_value
    return F.when(units == 0, F.lit(0).cast("decimal(18,2)")).otherwise(round_half_up_money(amount, nominal))


def revenue_in_currency(units: Column, price: Column) -> Column:
    """units x price in the model's currency; 0 without a sale, NULL without a price."""
    return F.when(units == 0, F.lit(0).cast("decimal(18,2)")).otherwise(
        (units.cast("decimal(20,0)") * price).cast("decimal(18,2)")
    )


def attach_model_and_rate(sessions: DataFrame, car_models: DataFrame, rates: DataFrame) -> DataFrame:
    """Left-joins the session rows to their model and to that day's rate in the model's currency.

    Both lookups are small (a catalogue, and dates x currencies), so Spark broadcasts them by their
    measured size and does not shuffle the sessions. The base currency has rate 1 per 1.
    """
    models = clean_models(car_models)
    day_rates = rates.select(
        F.col("rate_date").alias("_rate_date"),
        F.col("currency_code").alias("_rate_code"),
        F.col("nominal").alias("_nominal"),
        F.col("rate_value").alias("_rate_value"),
    )
    with_model = sessions.join(models, "model_id", "left")
    cond = (F.col("session_date") == F.col("_rate_date")) & (F.col("currency_code") == F.col("_rate_code"))
    with_rate = with_model.join(day_rates, cond, "left")
    base = F.col("currency_code") == BASE_CURRENCY
    return with_rate.withColumns(
        {
            "nominal": F.when(base, F.lit(1)).otherwise(F.col("_nominal")).cast("int"),
            "rate_value": F.when(base, F.lit(1)).otherwise(F.col("_rate_value")).cast("decimal(12,4)"),
        }
    ).drop("_rate_date", "_rate_code", "_nominal", "_rate_value")


def sales_mart(
    clean_sessions: DataFrame,
    deals: DataFrame,
    car_models: DataFrame,
    rates: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """The mart: one row per clean session, sold or not, with model, rate, units and revenue.

    ``extra_columns`` carries more clean-session columns (device, city, ...) for reports that group
    by them, without a second join.
    """
    with_units = session_sales_join(clean_sessions, deals)
    joined = attach_model_and_rate(with_units, car_models, rates)
    revenue = revenue_base(F.col("units"), F.col("price"), F.col("rate_value"), F.col("nominal"))
    return joined.withColumn("revenue_base", revenue).select(*MART_COLUMNS, *extra_columns)


def mart_metrics(sessions_with_units: DataFrame, car_models: DataFrame, rates: DataFrame) -> DataFrame:
    """Row metrics from joined session, deal, model and rate fields."""
    joined = attach_model_and_rate(sessions_with_units, car_models, rates)
    return joined.select(
        "session_id",
        "units",
        "converted",
        revenue_in_currency(F.col("units"), F.col("price")).alias("revenue_currency"),
        revenue_base(F.col("units"), F.col("price"), F.col("rate_value"), F.col("nominal")).alias("revenue_base"),
    )


# ------------------------------------------------------------------------- SQL restatements (DuckDB)

def _deals_union_sql() -> str:
    from kursmart.operators.deals import DEALS_UNION_SQL

    return DEALS_UNION_SQL


SESSION_SALES_JOIN_SQL = f"""
WITH s AS (
  SELECT session_id, session_date FROM web_sessions
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1
), d AS ({_deals_union_sql()}),
t AS (SELECT session_id, count(*) AS n_deals, sum(COALESCE(quantity, 0)) AS units FROM d
      WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT s.session_id, s.session_date, CAST(COALESCE(t.n_deals, 0) AS BIGINT) AS n_deals,
       CAST(COALESCE(t.units, 0) AS BIGINT) AS units, COALESCE(t.units, 0) > 0 AS converted
FROM s LEFT JOIN t ON s.session_id = t.session_id
"""
