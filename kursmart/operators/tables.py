"""Table-level helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_parts(*parts: DataFrame) -> DataFrame:
    """Stacks parts of one table by column name; a column missing from a part is NULL there."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
