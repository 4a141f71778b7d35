"""Set-based merges into a keyed table (the two MERGE forms of the rate loads).

A Parquet table cannot be updated in place, so a merge returns the whole new table; the caller
publishes it as a new version (see :mod:`kursmart.plans.publish`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


RATE_KEYS = ("rate_date", "currency_code")
RATE_COLUMNS = ("rate_date", "currency_code", "nominal", "rate_value", "update_timestamp")


def first_per_key(source: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The source row with the smallest ``order`` tuple for each key (insert-only loads: first wins)."""
    payload = F.struct(*values)
    rank = F.struct(*order)
    return source.groupBy(*keys).agg(F.min_by(payload, rank).alias("_w")).select(*keys, "_w.*")


def last_per_key(source: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The source row with the largest ``order`` tuple for each key, plus ``n_sources`` rows per key."""
    payload = F.struct(*values)
    rank = F.struct(*order)
    return (
        source.groupBy(*keys)
        .agg(F.max_by(payload, rank).alias("_w"), F.count(F.lit(1)).alias("n_sources"))
        .select(*keys, "_w.*", "n_sources")
    )


def merge_insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str] = RATE_KEYS) -> DataFrame:
    """Adds the source rows whose key the target lacks; existing rows stay untouched.

    ``source`` holds one row per key. New rows get a NULL ``update_timestamp``.
    """
    keys = list(keys)
    new_rows = source.join(target.select(*keys).distinct(), keys, "left_anti")
    new_rows = new_rows.withColumn("update_timestamp", F.lit(None).cast("timestamp_ntz"))
    return target.unionByName(new_rows.select(*target.columns))


def merge_upsert(target: DataFrame, source: DataFrame, run_ts: Column, keys: Sequence[str] = RATE_KEYS) -> DataFrame:
    """Overwrites and stamps matched keys with ``run_ts``, inserts the others.

    ``source`` holds one row per key with ``nominal``, ``rate_value`` and ``n_sources``. A matched
    key is stamped even when nothing changed. A new key is stamped only when two or more source
    documents wrote it (as separate runs would have done), else its stamp is NULL.
    """
    keys = list(keys)
    t = target.withColumn("_in_t", F.lit(True))
    s = source.select(
        *keys,
        F.col("nominal").alias("_s_nominal"),
        F.col("rate_value").alias("_s_rate_value"),
        F.col("n_sources").alias("_s_n"),
        F.lit(True).alias("_in_s"),
    )
    joined = t.join(s, keys, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    stamp = (
        F.when(in_t & in_s, run_ts)
        .when(in_s & (F.col("_s_n") >= 2), run_ts)
        .when(in_s, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("update_timestamp"))
    )
    return joined.select(
        *keys,
        F.when(in_s, F.col("_s_nominal")).otherwise(F.col("nominal")).alias("nominal"),
        F.when(in_s, F.col("_s_rate_value")).otherwise(F.col("rate_value")).alias("rate_value"),
        stamp.cast("timestamp_ntz").alias("update_timestamp"),
    )


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns ``old`` into ``new``: one row per key that is inserted, updated or deleted, with its new values.

    Both hold one row per key. NULL against a value is a difference; text is compared exactly.
    ``changed_columns`` names what differs in an updated row, in the order of ``new``.
    """
    columns = [c for c in new.columns if c != key]
    sides = old.select(key, F.struct(*columns).alias("_old")).join(new.select(key, F.struct(*columns).alias("_new")), key, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]))
    in_both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    sides = sides.withColumn("changed_columns", F.when(in_both, differing).otherwise(F.array().cast("array<string>")))
    change = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_new").isNull(), F.lit("deleted"))
        .when(F.size("changed_columns") > 0, F.lit("updated"))
    )
    return sides.withColumn("change", change).filter(F.col("change").isNotNull()).select(key, "_new.*", "change", "changed_columns")
