"""Approximate nearest neighbours by a few stable random projections and a kd-tree over them.

Vectors are projected to ``dimensions`` normal directions. A projected squared distance, divided by
the true one, follows a chi-square distribution, so a query visits the tree's leaves in the order
of their projected distance, verifies their vectors exactly, and stops once a better neighbour is
unlikely to be further out. For inner products each vector first gets one more component that makes
all lengths equal; the nearest vector then is the one with the largest product.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursmart.session import materialize


def chi_square_share(x: np.ndarray, degrees: int) -> np.ndarray:
    """The share of a chi-square distribution (an even number of degrees) below ``x``."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(degrees // 2))


class ProjectedTree:
    """A kd-tree over projected vectors: its leaves' members and bounding boxes."""

    def __init__(self, vectors: np.ndarray, dimensions: int = 8, leaf: int = 64, seed: int = 5):
        self.vectors = vectors
        self.longest = float(np.sqrt((vectors**2).sum(axis=1).max()))
        lift = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, dimensions))
        points = np.column_stack([vectors, lift]) @ self.directions
        parts, whole = [], [np.arange(len(points))]
        while whole:
            part = whole.pop()
            if len(part) <= leaf:
                parts.append(part)
                continue
            axis = int(np.ptp(points[part], axis=0).argmax())
            order = np.argpartition(points[part, axis], len(part) // 2)
            whole += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        self.low = np.stack([points[p].min(axis=0) for p in parts])
        self.high = np.stack([points[p].max(axis=0) for p in parts])
        self.members = np.full((len(parts), max(map(len, parts))), -1)
        for i, part in enumerate(parts):
            self.members[i, : len(part)] = part

    def search(self, queries: np.ndarray, k: int, certainty: float) -> tuple[np.ndarray, np.ndarray]:
        """Indexes (-1: none) and inner products of the ``k`` best found per query, in no order."""
        degrees = self.directions.shape[1]
        lengths = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        scaled = queries * (self.longest / lengths)  # the order of products does not depend on the query's length
        points = scaled @ self.directions[:-1]
        bound = np.zeros((len(queries), len(self.low)))
        for d in range(degrees):
            x = points[:, d : d + 1]
            bound += np.maximum(np.maximum(self.low[:, d] - x, x - self.high[:, d]), 0) ** 2
        order = np.argsort(bound, axis=1)
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1)
        active = np.arange(len(queries))
        for step in range(order.shape[1]):
            leaf = order[active, step]
            worst = best[active].min(axis=1)
            distance = np.maximum(2 * self.longest**2 - 2 * worst, 1e-12)
            going = np.isinf(worst) | (chi_square_share(bound[active, leaf] / distance, degrees) < certainty)
            active, leaf = active[going], leaf[going]
            if not len(active):
                break
            members = self.members[leaf]
            products = (self.vectors[members] @ scaled[active][:, :, None])[:, :, 0]
            products[members < 0] = -np.inf
            both = np.concatenate([best[active], products], axis=1)
            names = np.concatenate([found[active], members], axis=1)
            top = np.argpartition(-both, k - 1, axis=1)[:, :k]
            best[active] = np.take_along_axis(both, top, axis=1)
            found[active] = np.take_along_axis(names, top, axis=1)
        return found, best * lengths / self.longest


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector is not null, not zero and has only finite components."""
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col("vector").isNotNull() & F.col("id").isNotNull()).filter(~bad & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(
    rows: DataFrame,
    is_query: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    shard_rows: int = 20_000,
    query_rows: int = 5_000,
    dimensions: int = 8,
    certainty: float = 0.99,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the largest inner product for each query.

    Queries are the rows for which the SQL condition ``is_query`` over the column ``id`` holds; a
    row is no candidate for itself. Rows are split into shards with a tree each, queries into
    blocks, and every block meets every shard; the best of all shards are ranked, equal scores by id.

    * vectors that are null, zero or hold null or non-finite components take no part, nor do
      vectors of another length than most;
    * copies of a vector are searched once and listed by id; of a group, only the ``k + 1``
      smallest ids can be anyone's neighbours, so no others are carried along;
    * rows with a null id take no part; repeated rows count once.

    Other columns of ``rows`` are neither read nor returned.
    """
    spark = rows.sparkSession
    usable = materialize(usable_vectors(rows, id_col, vector_col).distinct())
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double").withColumnRenamed("id", id_col)
    usable = usable.filter(F.size("vector") == lengths[0].n)
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = usable.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    distinct = distinct.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    queries = usable.filter(is_query)
    shards = max(1, -(-lengths[0]["count"] // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = distinct.select(F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"), "ids", "vector")
    right = queries.select(every(shards).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector")

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
        if not len(candidates) or not len(wanted):
            return schema.empty_table()
        tree = ProjectedTree(matrix(candidates["vector"]), dimensions)
        ids, asked, points = candidates["ids"].to_pylist(), wanted["id"].to_pylist(), matrix(wanted["vector"])
        out = []
        for at in range(0, len(asked), 256):
            part = points[at : at + 256]
            found, _ = tree.search(part, k + 1, certainty)  # one more: the query's own vector may be among them
            for query, point, near in zip(asked[at : at + 256], part, found):
                near = near[near >= 0]
                scores = (tree.vectors[near] * point).sum(axis=1)
                hits = sorted((-s, i) for s, n in zip(scores.tolist(), near.tolist()) for i in ids[n] if i != query)
                out += [(query, i, -s) for s, i in hits[:k]]
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    hits = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
