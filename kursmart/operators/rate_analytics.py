"""Analytics over the rate history and the feed documents.

The rate history is bounded by calendar days x currencies, whatever the data volume, so windows
partitioned by currency stay small; feed-level aggregates are hash aggregates with a partial step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursmart.functions.dates import month_start, offset_timestamp_date
from kursmart.functions.numbers import round_half_up_money
from kursmart.operators import feeds
from kursmart.operators.mart import BASE_CURRENCY, clean_models
from kursmart.session import checkpoint_root


def unit_rate() -> Column:
    """Roubles per one unit of the currency."""
    return F.try_divide(F.col("rate_value").cast("double"), F.col("nominal").cast("double"))


def rate_coverage_by_month(rates: DataFrame, year: int) -> DataFrame:
    """Per currency and month of ``year``: calendar days, days with a stored rate, and their share.

    Every month has a row, also one without any rate; nothing is carried over from other days.
    """
    months = F.explode(F.sequence(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-01").cast("date"), F.expr("interval 1 month")))
    grid = rates.select("currency_code").distinct().select("currency_code", months.alias("month"))
    stored = rates.groupBy("currency_code", F.trunc("rate_date", "month").alias("month")).agg(F.count_distinct("rate_date").alias("stored"))
    n_days = F.day(F.last_day("month"))
    n_rate_days = F.coalesce("stored", F.lit(0)).cast("int")
    return grid.join(stored, ["currency_code", "month"], "left").select(
        "currency_code", "month", n_days.alias("n_days"), n_rate_days.alias("n_rate_days"), (n_rate_days / n_days).alias("coverage")
    )


def _by_currency() -> Window:
    return Window.partitionBy("currency_code").orderBy("rate_date")


def rate_daily_change(rates: DataFrame) -> DataFrame:
    """Relative change of the unit rate since the currency's previous rate date (gaps allowed)."""
    w = _by_currency()
    with_unit = rates.withColumn("unit_rate", unit_rate())
    return with_unit.select(
        "currency_code",
        "rate_date",
        "unit_rate",
        F.lag("rate_date").over(w).alias("prev_rate_date"),
        F.lag("unit_rate").over(w).alias("prev_unit_rate"),
    ).withColumn("change", F.col("unit_rate") / F.col("prev_unit_rate") - 1)


def rate_jump_alerts(rates: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Days on which the unit rate moved by at least ``threshold`` since the previous rate."""
    changes = rate_daily_change(rates).filter(F.col("change").isNotNull() & (F.abs("change") >= threshold))
    direction = F.when(F.col("change") > 0, F.lit("up")).otherwise(F.lit("down"))
    return changes.select("currency_code", "rate_date", "prev_rate_date", "change", direction.alias("direction"))


def rate_jump_demand(mart: DataFrame, rates: DataFrame, threshold: float = 0.02, days: int = 7) -> DataFrame:
    """Sessions and units of each jumping currency's models in the ``days`` days before and from the jump on.

    ``relative_demand`` compares the change in sessions with that of models priced in the base currency; it is
    NULL where a count to divide by is 0. Sessions are counted per day and currency before jumps look them up.
    """
    daily = mart.groupBy("session_date", F.col("currency_code").alias("priced_in")).agg(F.count(F.lit(1)).alias("sessions"), F.sum("units").alias("units"))
    jumps = rate_jump_alerts(rates, threshold).select(
        "currency_code", "rate_date", "change", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset")
    )
    jumps = jumps.select("*", F.date_add("rate_date", F.col("offset")).alias("session_date"), F.explode(F.array("currency_code", F.lit(BASE_CURRENCY))).alias("priced_in"))
    own, base = F.col("priced_in") == F.col("currency_code"), F.col("priced_in") == BASE_CURRENCY
    before, after = F.col("offset") < 0, F.col("offset") >= 0

    def total(column: str, counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col(column))), F.lit(0)).cast("bigint")

    sums = jumps.join(daily, ["session_date", "priced_in"], "left").groupBy("currency_code", "rate_date").agg(
        F.any_value("change").alias("change"),
        total("sessions", own & before).alias("sessions_before"),
        total("sessions", own & after).alias("sessions_after"),
        total("units", own & before).alias("units_before"),
        total("units", own & after).alias("units_after"),
        total("sessions", base & before).alias("rub_sessions_before"),
        total("sessions", base & after).alias("rub_sessions_after"),
    )
    growth = F.try_divide(F.col("sessions_after"), F.col("sessions_before"))
    base_growth = F.try_divide(F.col("rub_sessions_after"), F.col("rub_sessions_before"))
    return sums.withColumn("relative_demand", F.try_divide(growth, base_growth))


def rate_moving_average(rates: DataFrame, days: int = 7) -> DataFrame:
    """Mean unit rate over the rows of the ``days`` calendar days ending on each rate date."""
    day_number = F.unix_date("rate_date")
    w = Window.partitionBy("currency_code").orderBy(day_number).rangeBetween(-(days - 1), 0)
    with_unit = rates.withColumn("unit_rate", unit_rate())
    return with_unit.select(
        "currency_code",
        "rate_date",
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
        F.avg("unit_rate").over(w).alias("avg_unit_rate"),
    )


def rate_monthly_stats(rates: DataFrame) -> DataFrame:
    """Per currency and month: rows, range, mean, opening and closing unit rate."""
    with_unit = rates.withColumn("unit_rate", unit_rate())
    return with_unit.groupBy("currency_code", month_start(F.col("rate_date")).alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.min("unit_rate").alias("min_unit_rate"),
        F.max("unit_rate").alias("max_unit_rate"),
        F.avg("unit_rate").alias("avg_unit_rate"),
        F.min_by("unit_rate", "rate_date").alias("open_unit_rate"),
        F.max_by("unit_rate", "rate_date").alias("close_unit_rate"),
    )


def rate_pivot_daily(rates: DataFrame, codes: Sequence[str] = ("USD", "EUR", "JPY")) -> DataFrame:
    """One row per date with each currency's unit rate in its own lower-case column."""
    wanted = rates.filter(F.col("currency_code").isin(list(codes))).withColumn("unit_rate", unit_rate())
    pivoted = wanted.groupBy("rate_date").pivot("currency_code", list(codes)).agg(F.first("unit_rate"))
    return pivoted.select("rate_date", *[F.col(c).alias(c.lower()) for c in codes])


def rate_calendar_filled(rates: DataFrame, start, end) -> DataFrame:
    """Every calendar day x currency with the last known rate on or before the day."""
    start, end = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    days = rates.select("currency_code").distinct().select(
        "currency_code", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("calendar_date")
    )
    stored = rates.select(
        "currency_code",
        F.col("rate_date").alias("calendar_date"),
        F.struct("rate_date", "nominal", "rate_value").alias("_rate"),
    )
    joined = days.join(stored, ["currency_code", "calendar_date"], "left")
    w = Window.partitionBy("currency_code").orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.withColumn("_last", F.last("_rate", ignorenulls=True).over(w))
    carried = F.when(F.col("_last").isNotNull(), F.col("_last.rate_date") < F.col("calendar_date"))
    return filled.select(
        "calendar_date",
        "currency_code",
        F.col("_last.rate_date").alias("rate_date"),
        F.col("_last.nominal").alias("nominal"),
        F.col("_last.rate_value").alias("rate_value"),
        carried.alias("carried"),
    )


def rate_gaps(rates: DataFrame) -> DataFrame:
    """Runs of calendar days without a rate inside each currency's covered period."""
    w = _by_currency()
    with_prev = rates.select("currency_code", "rate_date", F.lag("rate_date").over(w).alias("_prev"))
    gap = F.datediff("rate_date", "_prev") - 1
    return with_prev.filter(gap > 0).select(
        "currency_code",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("rate_date", 1).alias("gap_end"),
        gap.cast("int").alias("gap_days"),
    )


def cross_rates(rates: DataFrame, codes: Sequence[str] = ("USD", "EUR", "JPY")) -> DataFrame:
    """Units of ``quote_code`` worth one unit of ``base_code``, per date both are quoted.

    The self-join is on the date; each date holds at most one row per code, so it yields at most
    codes x (codes - 1) rows per date.
    """
    unit = rates.filter(F.col("currency_code").isin(list(codes))).select(
        "rate_date", "currency_code", unit_rate().alias("unit_rate")
    )
    b = unit.select("rate_date", F.col("currency_code").alias("base_code"), F.col("unit_rate").alias("_b"))
    q = unit.select("rate_date", F.col("currency_code").alias("quote_code"), F.col("unit_rate").alias("_q"))
    pairs = b.join(q, "rate_date").filter(F.col("base_code") != F.col("quote_code"))
    return pairs.select("rate_date", "base_code", "quote_code", (F.col("_b") / F.col("_q")).alias("cross_rate"))


def asof_rates(keys: DataFrame, rates: DataFrame, date_col: str = "on_date") -> DataFrame:
    """For each distinct (currency_code, ``date_col``) the latest rate on or before that date.

    Both inputs are small (dates x currencies): the keys are stacked with the rate rows and a
    running ``last`` over each currency's dates picks the latest rate, with stored rates ordered
    before keys of the same day.
    """
    k = keys.select("currency_code", F.col(date_col).alias("_d"), F.lit(1).alias("_order"), F.lit(None).alias("_rate"))
    r = rates.select(
        "currency_code",
        F.col("rate_date").alias("_d"),
        F.lit(0).alias("_order"),
        F.struct("rate_date", "nominal", "rate_value").alias("_rate"),
    )
    w = Window.partitionBy("currency_code").orderBy("_d", "_order").rowsBetween(Window.unboundedPreceding, 0)
    stacked = k.unionByName(r, allowMissingColumns=True)
    resolved = stacked.withColumn("_last", F.last("_rate", ignorenulls=True).over(w)).filter(F.col("_order") == 1)
    return resolved.select(
        "currency_code",
        F.col("_d").alias(date_col),
        F.col("_last.rate_date").alias("rate_date"),
        F.col("_last.nominal").alias("nominal"),
        F.col("_last.rate_value").alias("rate_value"),
    )


def rate_asof_join(sessions: DataFrame, car_models: DataFrame, rates: DataFrame, codes=("USD", "EUR", "JPY")) -> DataFrame:
    """Each priced session with the latest rate of its model's currency on or before its date."""
    models = clean_models(car_models).select("model_id", "currency_code")
    priced = (
        sessions.filter(F.col("session_date").isNotNull())
        .join(models, "model_id", "inner")
        .filter(F.col("currency_code").isin(list(codes)))
        .select("session_id", "session_date", "currency_code")
    )
    keys = priced.select("currency_code", F.col("session_date").alias("on_date")).distinct()
    resolved = asof_rates(keys, rates, "on_date").select(
        F.col("currency_code").alias("_code"),
        F.col("on_date").alias("_on"),
        "rate_date",
        "nominal",
        "rate_value",
    )
    # at most one row per currency and day: checkpoint it so that later steps do not rescan sessions
    checkpoint_root(sessions.sparkSession)
    resolved = resolved.checkpoint(eager=True)
    cond = (F.col("currency_code") == F.col("_code")) & (F.col("session_date") == F.col("_on"))
    out = priced.join(resolved, cond, "left")
    return out.select("session_id", "session_date", "currency_code", "rate_date", "nominal", "rate_value")


def rate_table_diff(before: DataFrame, after: DataFrame, keys=("rate_date", "currency_code")) -> DataFrame:
    """Per key of ``after``: inserted, changed, restamped or same, with old and new values."""
    keys = list(keys)
    b = before.select(
        *keys,
        F.col("nominal").alias("old_nominal"),
        F.col("rate_value").alias("old_rate_value"),
        F.col("update_timestamp").alias("_old_ts"),
        F.lit(True).alias("_in_before"),
    )
    a = after.select(*keys, F.col("nominal").alias("new_nominal"), F.col("rate_value").alias("new_rate_value"), F.col("update_timestamp").alias("_new_ts"))
    j = a.join(b, keys, "left")
    same_values = F.col("old_nominal").eqNullSafe(F.col("new_nominal")) & F.col("old_rate_value").eqNullSafe(F.col("new_rate_value"))
    change = (
        F.when(F.col("_in_before").isNull(), F.lit("inserted"))
        .when(~same_values, F.lit("changed"))
        .when(~F.col("_old_ts").eqNullSafe(F.col("_new_ts")), F.lit("restamped"))
        .otherwise(F.lit("same"))
    )
    return j.select(*keys, change.alias("change"), "old_nominal", "old_rate_value", "new_nominal", "new_rate_value")


def accepted_quotes(rate_feed: DataFrame, codes: Sequence[str] = feeds.DEFAULT_CODES) -> DataFrame:
    """Quotes of every accepted document of both feeds: ingest_seq, rate_date, code, nominal, rate."""
    payloads = feeds.feed_payloads(rate_feed)
    xml = feeds.xml_quotes(feeds.xml_checked(payloads, codes), codes).select(
        "ingest_seq", "rate_date", "currency_code", "nominal", "rate_value"
    )
    js = feeds.json_quotes(feeds.json_checked(payloads, codes)).select(
        "ingest_seq", "rate_date", "currency_code", "nominal", "rate_value"
    )
    return xml.unionByName(js)


def quote_conflicts(rate_feed: DataFrame, codes: Sequence[str] = feeds.DEFAULT_CODES) -> DataFrame:
    """Dates and currencies whose accepted quotes disagree on (nominal, rate_value)."""
    q = accepted_quotes(rate_feed, codes)
    return (
        q.groupBy("rate_date", "currency_code")
        .agg(
            F.count(F.lit(1)).alias("n_quotes"),
            F.count_distinct("ingest_seq").alias("n_documents"),
            F.count_distinct("nominal", "rate_value").alias("n_values"),
            F.min("rate_value").alias("min_rate_value"),
            F.max("rate_value").alias("max_rate_value"),
        )
        .filter(F.col("n_values") >= 2)
    )


def feed_arrival_latency(rate_feed: DataFrame) -> DataFrame:
    """How many days after the date they describe the documents land, per feed and month."""
    json_date = F.when(
        F.coalesce(F.schema_of_variant(F.try_parse_json(F.col("body").cast("string"))).startswith("OBJECT"), F.lit(False)),
        offset_timestamp_date(F.try_variant_get(F.try_parse_json(F.col("body").cast("string")), "$.Date", "string")),
    )
    doc_date = F.when(F.col("feed") == "xml", F.col("request_date")).otherwise(json_date)
    docs = rate_feed.select("feed", doc_date.alias("doc_date"), "landed_at").withColumn(
        "lag_days", F.datediff(F.to_date("landed_at"), F.col("doc_date"))
    )
    return docs.groupBy("feed", month_start(F.col("doc_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(F.col("lag_days") > 1).alias("n_late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.avg("lag_days").alias("avg_lag_days"),
    )


def duplicate_payloads(rate_feed: DataFrame) -> DataFrame:
    """Documents that landed two or more times with byte-identical bodies."""
    return (
        rate_feed.groupBy("feed", "body")
        .agg(
            F.min("ingest_seq").alias("first_ingest_seq"),
            F.count(F.lit(1)).alias("n_copies"),
            F.array_sort(F.collect_list("ingest_seq")).alias("ingest_seqs"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("n_copies") >= 2)
        .select("first_ingest_seq", "feed", "n_copies", "ingest_seqs", "first_landed_at", "last_landed_at")
    )


def rates_snapshot_dedup(rate_feed: DataFrame, codes: Sequence[str] = feeds.DEFAULT_CODES) -> DataFrame:
    """The last landed accepted JSON snapshot per rate date, one row per wanted code."""
    checked = feeds.json_checked(feeds.feed_payloads(rate_feed.filter(F.col("feed") == "json")), codes)
    accepted = checked.filter(F.col("reason").isNull())
    per_date = accepted.groupBy("rate_date").agg(
        F.max_by(F.struct("ingest_seq", "landed_at", "quotes"), F.col("ingest_seq")).alias("_s"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    return per_date.select("rate_date", "_s.ingest_seq", "_s.landed_at", "n_snapshots", F.explode("_s.quotes").alias("q")).select(
        "rate_date",
        F.col("q.currency_code").alias("currency_code"),
        "ingest_seq",
        "landed_at",
        F.col("q.nominal").alias("nominal"),
        F.col("q.rate_value").alias("rate_value"),
        "n_snapshots",
    )


def model_price_base(car_models: DataFrame, rates: DataFrame, as_of) -> DataFrame:
    """Catalogue prices in roubles at each currency's latest rate on or before ``as_of``."""
    as_of = dt.date.fromisoformat(str(as_of))
    latest = (
        rates.filter(F.col("rate_date") <= F.lit(as_of))
        .groupBy("currency_code")
        .agg(F.max_by(F.struct("rate_date", "nominal", "rate_value"), F.col("rate_date")).alias("_r"))
        .select(
            F.col("currency_code").alias("_code"),
            F.col("_r.rate_date").alias("_rate_date"),
            F.col("_r.nominal").alias("_nominal"),
            F.col("_r.rate_value").alias("_rate_value"),
        )
    )
    models = clean_models(car_models)
    j = models.join(latest, models.currency_code == F.col("_code"), "left")
    base = F.col("currency_code") == BASE_CURRENCY
    nominal = F.when(base, F.lit(1)).otherwise(F.col("_nominal"))
    rate = F.when(base, F.lit(1).cast("decimal(12,4)")).otherwise(F.col("_rate_value"))
    price_base = round_half_up_money(F.col("price") * rate, nominal)
    return j.select(
        "model_id",
        "brand",
        "model_name",
        "currency_code",
        "price",
        F.when(base, F.lit(None).cast("date")).otherwise(F.col("_rate_date")).alias("rate_date"),
        price_base.alias("price_base"),
    )


# ------------------------------------------------------------------------- SQL restatements (DuckDB)

DUPLICATE_PAYLOADS_SQL = """
SELECT min(ingest_seq) AS first_ingest_seq, feed, count(*) AS n_copies, list_sort(list(ingest_seq)) AS ingest_seqs,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM rate_feed GROUP BY feed, body HAVING count(*) >= 2
"""

# The rate analytics restated in DuckDB SQL over a view ``rates`` holding the rate history (and
# ``currency_rates``, ``web_sessions`` and ``car_models`` for the as-of join and the diff).
_UNIT = "CAST(rate_value AS DOUBLE) / nominal"

RATE_DAILY_CHANGE_SQL = f"""
SELECT currency_code, rate_date, {_UNIT} AS unit_rate,
       lag(rate_date) OVER w AS prev_rate_date, lag({_UNIT}) OVER w AS prev_unit_rate,
       {_UNIT} / lag({_UNIT}) OVER w - 1 AS change
FROM rates WINDOW w AS (PARTITION BY currency_code ORDER BY rate_date)
"""

RATE_MOVING_AVERAGE_SQL = f"""
SELECT currency_code, rate_date, CAST(count(*) OVER w AS INTEGER) AS n_days, avg({_UNIT}) OVER w AS avg_unit_rate
FROM rates
WINDOW w AS (PARTITION BY currency_code ORDER BY rate_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

RATE_MONTHLY_STATS_SQL = f"""
SELECT currency_code, CAST(date_trunc('month', rate_date) AS DATE) AS month, CAST(count(*) AS INTEGER) AS n_days,
       min({_UNIT}) AS min_unit_rate, max({_UNIT}) AS max_unit_rate, avg({_UNIT}) AS avg_unit_rate,
       arg_min({_UNIT}, rate_date) AS open_unit_rate, arg_max({_UNIT}, rate_date) AS close_unit_rate
FROM rates GROUP BY 1, 2
"""

RATE_GAPS_SQL = """
SELECT currency_code, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(rate_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', prev, rate_date) - 1 AS INTEGER) AS gap_days
FROM (SELECT currency_code, rate_date, lag(rate_date) OVER (PARTITION BY currency_code ORDER BY rate_date) AS prev FROM rates)
WHERE date_diff('day', prev, rate_date) > 1
"""

RATE_PIVOT_DAILY_SQL = f"""
SELECT rate_date,
       max(CASE WHEN currency_code = 'USD' THEN {_UNIT} END) AS usd,
       max(CASE WHEN currency_code = 'EUR' THEN {_UNIT} END) AS eur,
       max(CASE WHEN currency_code = 'JPY' THEN {_UNIT} END) AS jpy
FROM rates WHERE currency_code IN ('USD', 'EUR', 'JPY') GROUP BY rate_date
"""

RATE_CALENDAR_FILLED_SQL = """
WITH days AS (
  SELECT c.currency_code, CAST(d.day AS DATE) AS calendar_date
  FROM (SELECT DISTINCT currency_code FROM rates) c,
       generate_series(DATE '2020-01-01', DATE '2020-12-31', INTERVAL 1 DAY) AS d(day)
)
SELECT days.calendar_date, days.currency_code, r.rate_date, r.nominal, r.rate_value,
       CASE WHEN r.rate_date IS NULL THEN NULL ELSE r.rate_date < days.calendar_date END AS carried
FROM days ASOF LEFT JOIN rates r ON days.currency_code = r.currency_code AND days.calendar_date >= r.rate_date
"""

CROSS_RATES_SQL = f"""
WITH u AS (SELECT rate_date, currency_code, {_UNIT} AS unit FROM rates WHERE currency_code IN ('USD', 'EUR', 'JPY'))
SELECT b.rate_date, b.currency_code AS base_code, q.currency_code AS quote_code, b.unit / q.unit AS cross_rate
FROM u b JOIN u q ON b.rate_date = q.rate_date AND b.currency_code <> q.currency_code
"""

RATE_ASOF_JOIN_SQL = """
WITH s AS (
  SELECT session_id, session_date, model_id FROM web_sessions
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1
), p AS (
  SELECT s.session_id, s.session_date, upper(trim(m.currency_code)) AS currency_code
  FROM s JOIN car_models m ON s.model_id = m.model_id
  WHERE s.session_date IS NOT NULL AND upper(trim(m.currency_code)) IN ('USD', 'EUR', 'JPY')
)
SELECT p.session_id, p.session_date, p.currency_code, r.rate_date, r.nominal, r.rate_value
FROM p ASOF LEFT JOIN rates r ON p.currency_code = r.currency_code AND p.session_date >= r.rate_date
"""

RATE_TABLE_DIFF_SQL = """
SELECT a.rate_date, a.currency_code,
       CASE WHEN b.rate_date IS NULL THEN 'inserted'
            WHEN a.nominal IS DISTINCT FROM b.nominal OR a.rate_value IS DISTINCT FROM b.rate_value THEN 'changed'
            WHEN a.update_timestamp IS DISTINCT FROM b.update_timestamp THEN 'restamped'
            ELSE 'same' END AS change,
       b.nominal AS old_nominal, b.rate_value AS old_rate_value, a.nominal AS new_nominal, a.rate_value AS new_rate_value
FROM rates a LEFT JOIN currency_rates b ON a.rate_date = b.rate_date AND a.currency_code = b.currency_code
"""

FEED_ARRIVAL_LATENCY_SQL = """
WITH d AS (
  SELECT feed, landed_at,
         CASE WHEN feed = 'xml' THEN request_date
              WHEN json_valid(decode(body)) AND json_type(decode(body)) = 'OBJECT'
                   AND regexp_full_match(json_extract_string(decode(body), '$.Date'),
                         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})')
                   AND try_strptime(substr(json_extract_string(decode(body), '$.Date'), 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
              THEN CAST(substr(json_extract_string(decode(body), '$.Date'), 1, 10) AS DATE) END AS doc_date
  FROM rate_feed
)
SELECT feed, CAST(date_trunc('month', doc_date) AS DATE) AS month, count(*) AS n_documents,
       count(*) FILTER (WHERE date_diff('day', doc_date, CAST(landed_at AS DATE)) > 1) AS n_late,
       CAST(max(date_diff('day', doc_date, CAST(landed_at AS DATE))) AS INTEGER) AS max_lag_days,
       avg(date_diff('day', doc_date, CAST(landed_at AS DATE))) AS avg_lag_days
FROM d GROUP BY 1, 2
"""
