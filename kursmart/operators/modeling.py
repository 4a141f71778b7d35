"""Normalizing the session table: the medium dimension and its surrogate key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(*cols: str) -> Column:
    """A stable key for a tuple of attributes: MD5 of its JSON form (NULL fields are left out).

    It depends only on the values, never on the run, partitioning or load order, so the same
    attributes get the same key in every load and dimension rows need no lookup to be keyed.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))


def dimension_extract(df: DataFrame, attributes: Sequence[str], id_column: str) -> DataFrame:
    """One row per distinct attribute tuple (NULL counting as a value), keyed, with its row count."""
    attributes = list(attributes)
    return df.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n_sessions")).select(
        *attributes, surrogate_key(*attributes).alias(id_column), "n_sessions"
    )


def normalize_table(df: DataFrame, attributes: Sequence[str], id_column: str) -> DataFrame:
    """Replaces the attribute columns with the dimension key.

    The key is a function of the attributes, so it is computed in place rather than looked up;
    joining the result to :func:`dimension_extract` on the key restores the input.
    """
    attributes = list(attributes)
    first = min(df.columns.index(a) for a in attributes)
    cols = [c for c in df.columns if c not in attributes]
    keyed = df.withColumn(id_column, surrogate_key(*attributes))
    return keyed.select(*cols[:first], id_column, *cols[first:])
