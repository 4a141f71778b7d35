"""Connected components of a large graph as Spark joins: each node gets its smallest reachable node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursmart.session import materialize


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
    return tuple(row)


def _pairs(rows: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """Two or more pairs of columns of each row, one below the other; ``rows`` is computed once."""
    return rows.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in columns))))


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """(node, other, low): each pair with the smallest node among ``node`` and its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(lowest, "node").select("node", "other", F.least("node", "least").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long); component is the smallest node id.

    Each round links the larger neighbours of a node to its smallest neighbour, then does the same
    among the smaller ones, until the graph is a set of stars; the number of rounds grows with the
    logarithm of the longest path. Edges never outnumber those given, and every round is written to
    the checkpoint folder. Self-links and repeated links change nothing.
    """
    edges = materialize(
        edges.filter("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    )
    state = _state(edges)
    while state[0]:
        both = _pairs(edges, ("low", "high"), ("high", "low")).toDF("node", "other")
        large = _with_lowest(both).filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        small = _with_lowest(large)
        edges = materialize(_pairs(small, ("low", "other"), ("low", "node")).toDF("low", "high").filter("low != high").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
