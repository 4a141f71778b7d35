"""Web-session cleaning: deduplication, blanks, label mapping and the clean session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kursmart.functions.text import blank_to_null, clean_category, normalize_label

SESSION_COLUMNS = (
    "session_id",
    "client_id",
    "session_date",
    "session_start",
    "visit_number",
    "medium",
    "source",
    "campaign",
    "device",
    "city",
    "model_id",
    "landing_path",
    "loaded_at",
)

CLEAN_COLUMNS = (
    "session_id",
    "client_id",
    "session_date",
    "session_start",
    "visit_number",
    "medium",
    "channel_group",
    "source",
    "campaign",
    "device",
    "city",
    "model_id",
    "landing_path",
)

# The medium a missing or blank label stands for.
NO_MEDIUM = "(none)"


def latest_sessions(web_sessions: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per ``session_id``: the exported row with the greatest ``loaded_at``.

    Without counts it is ``row_number() = 1`` over the session, which Spark plans with a map-side
    group limit before the shuffle and which lets Catalyst prune the columns a job does not use.
    With ``with_counts`` the rows also get ``n_versions`` (distinct export times) and ``n_rows``, which the
    last row of each session has as its ranks.
    """
    if not with_counts:
        w = Window.partitionBy("session_id").orderBy(F.col("loaded_at").desc())
        return web_sessions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return _last_exports(web_sessions).drop("_first")


def _last_exports(web_sessions: DataFrame) -> DataFrame:
    """The last exported row of each session with its ranks, and its first export as ``_first``: one shuffle, one sort."""
    exports = Window.partitionBy("session_id").orderBy("loaded_at")
    ranked = web_sessions.withColumns(
        {
            "n_versions": F.dense_rank().over(exports),
            "n_rows": F.row_number().over(exports),
            "_first": F.first(F.struct(*[c for c in web_sessions.columns if c != "session_id"])).over(exports),
            "_more": F.lead(F.lit(True)).over(exports),
        }
    )
    return ranked.filter(F.col("_more").isNull()).drop("_more")


def clean_missing(
    web_sessions: DataFrame,
    defaults: dict[str, str] | None = None,
    required: tuple[str, ...] = ("session_date",),
) -> DataFrame:
    """Blank text becomes NULL, NULLs get their defaults, rows lacking a required column are dropped.

    Non-blank text is kept exactly as it is, untrimmed.
    """
    if defaults is None:
        defaults = {"medium": NO_MEDIUM, "source": "(direct)", "device": "(not set)", "city": "(not set)"}
    string_cols = {f.name for f in web_sessions.schema.fields if isinstance(f.dataType, T.StringType)}
    cols = []
    for name in web_sessions.columns:
        c = blank_to_null(F.col(name)) if name in string_cols else F.col(name)
        if name in defaults:
            c = F.coalesce(c, F.lit(defaults[name]))
        cols.append(c.alias(name))
    out = web_sessions.select(*cols)
    for name in required:
        out = out.filter(F.col(name).isNotNull())
    return out


def medium_lookup(traffic_mediums: DataFrame) -> DataFrame:
    """The lookup keyed by normalized label."""
    return traffic_mediums.select(
        F.col("raw_label").alias("_label"),
        F.col("medium").alias("_mapped_medium"),
        F.col("channel_group").alias("_channel_group"),
    )


def map_medium(df: DataFrame, traffic_mediums: DataFrame, raw: str = "medium") -> DataFrame:
    """Adds ``normalized``, ``mapped``, ``medium_clean`` and ``channel_group`` for the raw label column.

    A label the lookup lacks keeps its normalized spelling; a missing or blank one is ``(none)`` and
    takes the lookup's group for ``(none)``, so cleaning a clean table changes nothing.
    """
    normalized = normalize_label(F.col(raw))
    with_label = df.withColumn("normalized", normalized).withColumn(
        "_key", F.coalesce(F.col("normalized"), F.lit(NO_MEDIUM))
    )
    joined = with_label.join(medium_lookup(traffic_mediums), F.col("_key") == F.col("_label"), "left")
    mapped = F.col("normalized").isNotNull() & F.col("_label").isNotNull()
    return joined.withColumns(
        {
            "mapped": mapped,
            "medium_clean": F.coalesce(F.col("_mapped_medium"), F.col("_key")),
            "channel_group": F.col("_channel_group"),
        }
    ).drop("_key", "_label", "_mapped_medium", "_channel_group")


def clean_text(web_sessions: DataFrame, traffic_mediums: DataFrame) -> DataFrame:
    """One row per distinct raw medium spelling (NULL included) with its row count and mapping."""
    spellings = web_sessions.groupBy(F.col("medium").alias("raw_medium")).agg(F.count(F.lit(1)).alias("n_rows"))
    mapped = map_medium(spellings, traffic_mediums, raw="raw_medium")
    return mapped.select(
        "raw_medium", "n_rows", "normalized", F.col("medium_clean").alias("medium"), F.coalesce("mapped", F.lit(False)).alias("mapped")
    )


def unmapped_mediums(web_sessions: DataFrame, traffic_mediums: DataFrame) -> DataFrame:
    """Normalized medium labels that the lookup does not map, with counts and an example spelling."""
    spellings = clean_text(web_sessions, traffic_mediums).filter(F.col("normalized").isNotNull() & ~F.col("mapped"))
    return spellings.groupBy("normalized").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_spellings"),
        F.min("raw_medium").alias("example"),
    )


def clean_sessions(latest: DataFrame, traffic_mediums: DataFrame, *more: str) -> DataFrame:
    """Cleans one-row-per-session data: mapped medium and channel group, even source/device/city.

    The columns named in ``more`` are carried along as they are.
    """
    mapped = map_medium(latest, traffic_mediums)
    return mapped.select(
        "session_id",
        "client_id",
        "session_date",
        "session_start",
        "visit_number",
        F.col("medium_clean").alias("medium"),
        "channel_group",
        clean_category(F.col("source")).alias("source"),
        "campaign",
        clean_category(F.col("device")).alias("device"),
        clean_category(F.col("city")).alias("city"),
        "model_id",
        "landing_path",
        *more,
    )


def sessions_clean_load(web_sessions: DataFrame, traffic_mediums: DataFrame) -> DataFrame:
    """The clean session table: latest version of each session, labels normalized, none dropped."""
    return clean_sessions(latest_sessions(web_sessions), traffic_mediums)


def normalize_places_and_sources(clean: DataFrame, label_spellings: DataFrame) -> DataFrame:
    """Clean sessions with one source and one city label per real name.

    ``ё`` is written ``е`` first; then the spelling lookup of that column, if it lists the result, gives
    the label to report. Other labels keep the result of the first step.
    """
    out = clean
    for field in ("source", "city"):
        spellings = label_spellings.filter(F.col("field") == field).groupBy(F.col("raw_label").alias("_raw")).agg(F.min("label").alias("_label"))
        plain = out.withColumn(field, F.translate(field, "ё", "е"))
        out = plain.join(spellings, F.col(field) == F.col("_raw"), "left").withColumn(field, F.coalesce("_label", field)).drop("_raw", "_label")
    return out.select(*clean.columns)


def session_reexport_changes(web_sessions: DataFrame) -> DataFrame:
    """Sessions exported more than once and the columns that differ between first and latest export."""
    others = [c for c in web_sessions.columns if c not in ("session_id", "loaded_at")]
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(c)), F.lit(c))
                for c in others
            ]
        )
    )
    return _last_exports(web_sessions).filter(F.col("n_versions") >= 2).select(
        "session_id", "n_versions", F.col("_first.loaded_at").alias("first_loaded_at"), F.col("loaded_at").alias("last_loaded_at"),
        changed.alias("changed_columns"),
    )


def late_session_rows(web_sessions: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per session date: rows, rows exported more than ``late_after_days`` late, worst lag, last load."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("session_date"))
    return (
        web_sessions.filter(F.col("session_date").isNotNull())
        .withColumn("lag_days", lag)
        .groupBy("session_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("lag_days") > late_after_days).alias("n_late"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


# ------------------------------------------------------------------------- SQL restatements (DuckDB)
# The same results stated in DuckDB SQL over the raw tables, used to test the jobs above.
# Unicode white space, as the Java \s class with UNICODE_CHARACTER_CLASS matches it.
DUCKDB_WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

LATEST_SESSIONS_SQL = """
WITH c AS (
  SELECT session_id, count(DISTINCT loaded_at) AS n_versions, count(*) AS n_rows
  FROM web_sessions GROUP BY session_id
), l AS (
  SELECT * FROM web_sessions
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1
)
SELECT l.session_id, client_id, session_date, session_start, visit_number, medium, source, campaign, device,
       city, model_id, landing_path, loaded_at,
       CAST(c.n_versions AS INTEGER) AS n_versions, CAST(c.n_rows AS INTEGER) AS n_rows
FROM l JOIN c ON l.session_id = c.session_id
"""

MEDIUM_SPELLINGS_SQL = f"""
WITH s AS (SELECT medium AS raw_medium, count(*) AS n_rows FROM web_sessions GROUP BY medium),
n AS (
  SELECT raw_medium, n_rows,
         NULLIF(lower(trim(regexp_replace(raw_medium, '{DUCKDB_WHITE_SPACE}+', ' ', 'g'))), '') AS normalized
  FROM s
)
SELECT n.raw_medium, n.n_rows, n.normalized,
       COALESCE(t.medium, COALESCE(n.normalized, '(none)')) AS medium,
       (n.normalized IS NOT NULL AND t.raw_label IS NOT NULL) AS mapped
FROM n LEFT JOIN traffic_mediums t ON t.raw_label = COALESCE(n.normalized, '(none)')
"""

UNMAPPED_MEDIUMS_SQL = f"""
WITH spellings AS ({MEDIUM_SPELLINGS_SQL})
SELECT normalized, CAST(sum(n_rows) AS BIGINT) AS n_rows, count(*) AS n_spellings, min(raw_medium) AS example
FROM spellings WHERE normalized IS NOT NULL AND NOT mapped GROUP BY normalized
"""

LATE_SESSION_ROWS_SQL = """
SELECT session_date, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('day', session_date, CAST(loaded_at AS DATE)) > 7) AS n_late,
       CAST(max(date_diff('day', session_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days,
       max(loaded_at) AS last_loaded_at
FROM web_sessions WHERE session_date IS NOT NULL GROUP BY session_date
"""

CLEAN_MISSING_SQL = f"""
SELECT session_id, client_id, session_date, session_start, visit_number,
       COALESCE(CASE WHEN regexp_full_match(medium, '{DUCKDB_WHITE_SPACE}*') THEN NULL ELSE medium END, '(none)') AS medium,
       COALESCE(CASE WHEN regexp_full_match(source, '{DUCKDB_WHITE_SPACE}*') THEN NULL ELSE source END, '(direct)') AS source,
       CASE WHEN regexp_full_match(campaign, '{DUCKDB_WHITE_SPACE}*') THEN NULL ELSE campaign END AS campaign,
       COALESCE(CASE WHEN regexp_full_match(device, '{DUCKDB_WHITE_SPACE}*') THEN NULL ELSE device END, '(not set)') AS device,
       COALESCE(CASE WHEN regexp_full_match(city, '{DUCKDB_WHITE_SPACE}*') THEN NULL ELSE city END, '(not set)') AS city,
       model_id,
       CASE WHEN regexp_full_match(landing_path, '{DUCKDB_WHITE_SPACE}*') THEN NULL ELSE landing_path END AS landing_path,
       loaded_at
FROM web_sessions WHERE session_date IS NOT NULL
"""


def _clean_label_sql(col: str) -> str:
    return f"COALESCE(NULLIF(lower(trim(regexp_replace({col}, '{DUCKDB_WHITE_SPACE}+', ' ', 'g'))), ''), '(not set)')"


CLEAN_SESSIONS_SQL = f"""
WITH l AS (
  SELECT * FROM web_sessions
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1
), n AS (
  SELECT *, NULLIF(lower(trim(regexp_replace(medium, '{DUCKDB_WHITE_SPACE}+', ' ', 'g'))), '') AS normalized FROM l
)
SELECT n.session_id, n.client_id, n.session_date, n.session_start, n.visit_number,
       COALESCE(t.medium, COALESCE(n.normalized, '(none)')) AS medium, t.channel_group,
       {_clean_label_sql("n.source")} AS source, n.campaign, {_clean_label_sql("n.device")} AS device,
       {_clean_label_sql("n.city")} AS city, n.model_id, n.landing_path
FROM n LEFT JOIN traffic_mediums t ON t.raw_label = COALESCE(n.normalized, '(none)')
"""

DAILY_SESSION_COUNTS_SQL = f"""
SELECT session_date, medium, count(*) AS sessions, count(DISTINCT client_id) AS clients
FROM ({CLEAN_SESSIONS_SQL}) GROUP BY session_date, medium
"""

_SESSION_FIELDS = (
    "client_id", "session_date", "session_start", "visit_number", "medium", "source", "campaign", "device", "city",
    "model_id", "landing_path",
)

REEXPORT_CHANGES_SQL = f"""
WITH v AS (
  SELECT session_id, count(DISTINCT loaded_at) AS n_versions, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at
  FROM web_sessions GROUP BY session_id HAVING count(DISTINCT loaded_at) >= 2
), f AS (
  SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at) = 1
), l AS (
  SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1
)
SELECT v.session_id, CAST(v.n_versions AS INTEGER) AS n_versions, v.first_loaded_at, v.last_loaded_at,
       list_filter([{", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _SESSION_FIELDS)}],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM v JOIN f ON v.session_id = f.session_id JOIN l ON v.session_id = l.session_id
"""

TOP_MODELS_SQL = """
WITH s AS (
  SELECT model_id FROM web_sessions
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1
)
SELECT model_id, count(*) AS sessions_approx FROM s WHERE model_id IS NOT NULL GROUP BY model_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM s)
"""
