"""Hard negatives for contrastive training: vectors of another label that score almost as high as a positive.

Vectors are packed into R-trees by sorting and tiling. The bounding box of a node gives an interval
for each component's share of an inner product, and so bounds for all scores below it. A search
takes nodes from a queue, the most promising first, and leaves out those whose scores lie outside
the wanted window or below the worst of the results so far.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursmart.session import materialize

LARGEST = 2**24  # components beyond it could carry a score past the range of a long
HITS = "anchor long, positive long, positive_score long, id long, score long"


def tile(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of each leaf: rows are sorted by one component, cut into slices, and these by the next component."""
    parts = [np.arange(len(points))]
    axes = np.argsort(-np.ptp(points, axis=0), kind="stable") if len(points) else []
    for done, axis in enumerate(axes):
        leaves = max(-(-len(p) // leaf) for p in parts)
        if leaves <= 1:
            break
        slices = int(np.ceil(leaves ** (1 / (len(axes) - done)) - 1e-9))
        parts = [cut for p in parts for cut in np.array_split(p[np.argsort(points[p, axis], kind="stable")], min(slices, -(-len(p) // leaf)))]
    return [cut for p in parts for cut in np.array_split(p, -(-len(p) // leaf))]


class BoxTree:
    """An R-tree over leaves in tiled order: each node's box covers ``fan`` neighbouring boxes of the level below."""

    def __init__(self, leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]], fan: int = 16):
        self.leaves, self.fan = leaves, fan
        self.low = [np.stack([points.min(axis=0) for _, _, points in leaves])]
        self.high = [np.stack([points.max(axis=0) for _, _, points in leaves])]
        while len(self.low[-1]) > 1:
            starts = np.arange(0, len(self.low[-1]), fan)
            self.low.append(np.minimum.reduceat(self.low[-1], starts))
            self.high.append(np.maximum.reduceat(self.high[-1], starts))

    def scores(self, point: np.ndarray) -> "Scores":
        return Scores(self, point)


class Scores:
    """Inner products of one point with a tree's vectors; those of a leaf are computed once, when first needed."""

    def __init__(self, tree: BoxTree, point: np.ndarray):
        self.tree, self.known = tree, {}
        self.point, self.up, self.down = point, np.maximum(point, 0), np.minimum(point, 0)

    def best(self, wanted, k: int, low: int | None = None, high: int | None = None) -> list[tuple[int, int]]:
        """The first ``k`` (score, id) with low <= score <= high for which ``wanted(ids, labels)`` holds, equal scores by id."""
        tree, found = self.tree, []  # a heap with the worst result on top
        queue = [(0, len(tree.low) - 1, 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if len(found) == k and level < len(tree.low) - 1 and -bound < found[0][0]:
                break
            if level:
                below = slice(node * tree.fan, (node + 1) * tree.fan)
                least, most = tree.low[level - 1][below], tree.high[level - 1][below]
                top, bottom = most @ self.up + least @ self.down, least @ self.up + most @ self.down
                for child, (b, t) in enumerate(zip(bottom.tolist(), top.tolist()), node * tree.fan):
                    if (low is None or t >= low) and (high is None or b <= high):
                        heapq.heappush(queue, (-t if high is None else -min(t, high), level - 1, child))
                continue
            ids, labels, points = tree.leaves[node]
            if node not in self.known:
                self.known[node] = points @ self.point
            scores = self.known[node]
            fit = wanted(ids, labels)
            if low is not None:
                fit &= scores >= low
            if high is not None:
                fit &= scores <= high
            if len(found) == k:
                fit &= scores >= found[0][0]
            fit = np.flatnonzero(fit)
            for at in fit[np.lexsort((ids[fit], -scores[fit]))[:k]].tolist():
                entry = (int(scores[at]), -int(ids[at]))
                if len(found) < k:
                    heapq.heappush(found, entry)
                else:
                    heapq.heappushpop(found, entry)
        return [(score, -i) for score, i in sorted(found, reverse=True)]


def labelled_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, point) with whole-number components, of the rows whose label and vector are complete."""
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / scale))
    rows = rows.filter("id is not null and label is not null and vector is not null").filter(F.coalesce(fits, F.lit(False)))
    return rows.select("id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("point")).distinct()


def _leaves(rows: DataFrame, shards: int, leaf: int) -> DataFrame:
    """(shard, part, ids, labels, points): the tiled leaves of each shard's tree."""

    def pack(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        ids, points = part["id"].to_numpy(), part["point"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
        cuts = tile(points, leaf)
        return pa.table({
            "shard": pa.array([part["shard"][0].as_py()] * len(cuts), pa.int32()),
            "part": pa.array(range(len(cuts)), pa.int32()),
            "ids": pa.array([ids[c] for c in cuts]),
            "labels": pa.array([part["label"].take(pa.array(c)).to_pylist() for c in cuts], pa.list_(pa.string())),
            "points": pa.array([points[c].ravel() for c in cuts]),
        })

    sharded = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInArrow(pack, "shard int, part int, ids array<long>, labels array<string>, points array<long>")


def _search(leaves: DataFrame, queries: DataFrame, shards: int, answer) -> DataFrame:
    """Sends every query to every shard. A shard's leaves come first and make its tree; queries stream past it.

    ``answer(scores, query)`` returns the hits of one query in one shard.
    """
    asked = [f.name for f in queries.schema.fields]
    leaf_columns = ["ids", "labels", "points"]
    sent = queries.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "part": F.lit(2**31 - 1)})
    both = leaves.unionByName(sent, allowMissingColumns=True)
    both = both.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "part")

    def run(batches):
        parts, tree = [], None
        for batch in batches:
            hits = []
            for row in range(len(batch)):
                ids = batch.column("ids")[row]
                if ids.is_valid:
                    numbers, points = ids.values.to_numpy(), batch.column("points")[row].values.to_numpy()
                    labels = np.array(batch.column("labels")[row].as_py(), object)
                    # products are exact in floating point while they stay below 2**53
                    exact = np.abs(points).max(initial=0) < 2**20
                    parts.append((numbers, labels, points.reshape(len(numbers), -1).astype(float if exact else np.int64)))
                    continue
                tree = tree or (BoxTree(parts) if parts else None)
                if tree:
                    query = {name: batch.column(name)[row] for name in asked}
                    hits += answer(tree.scores(query["point"].values.to_numpy()), {n: v.as_py() for n, v in query.items() if n != "point"})
            if hits:
                names = [field.split()[0] for field in HITS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*hits)], names)

    return both.select(*leaf_columns, *asked).mapInArrow(run, HITS)


def hard_negatives(
    rows: DataFrame,
    is_anchor: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
    shard_rows: int = 200_000,
    leaf: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of components scaled by ``scale`` and rounded down. An anchor (SQL
    condition ``is_anchor`` over the column ``id``) is paired with the ``positives`` rows of its label
    that score highest. For each pair, the ``negatives`` highest rows of other labels follow whose score
    lies between the two percentages ``window`` of the positive's. Equal scores are ordered by id.

    * rows with a null id or label take no part, nor do those whose vector is null, of another length
      than most, or holds a null, non-finite or huge (over 2**24 when scaled) component;
    * repeated rows count once; an id with several vectors stands for each of them;
    * an anchor without positives, or a pair without negatives in its window, has no row.

    Trees are packed once, each over a random share of at most about ``shard_rows`` vectors, and only
    anchors travel to them. Other columns of ``rows`` are neither read nor returned.
    """
    spark = rows.sparkSession
    usable = materialize(labelled_vectors(rows, id_col, vector_col, label_col, scale))
    lengths = usable.groupBy(F.size("point").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not lengths or not lengths[0]["size"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    usable = usable.filter(F.size("point") == lengths[0]["size"])
    shards = -(-lengths[0]["count"] // shard_rows)
    shards = max(shards, min(spark.sparkContext.defaultParallelism, lengths[0]["count"] // (8 * leaf)), 1)
    leaves = materialize(_leaves(usable, shards, leaf))
    anchors = usable.filter(is_anchor).select(F.col("id").alias("anchor"), "label", "point")

    def same_label(scores, query):
        fits = lambda ids, labels: (labels == query["label"]) & (ids != query["anchor"])
        return [(query["anchor"], None, None, i, score) for score, i in scores.best(fits, positives)]

    def other_labels(scores, query):
        fits, hits = lambda ids, labels: labels != query["label"], []
        for positive in query["positives"]:
            low, high = -(-window[0] * positive["score"] // 100), window[1] * positive["score"] // 100
            if low <= high:
                hits += [(query["anchor"], positive["id"], positive["score"], i, score) for score, i in scores.best(fits, negatives, low, high)]
        return hits

    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    pairs = _search(leaves, anchors, shards, same_label).withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= positives)
    pairs = pairs.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _search(leaves, materialize(anchors.join(pairs, "anchor")), shards, other_labels)
    first = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= negatives)
    return found.select("anchor", "positive", "rank", "id", "positive_score", "score").toDF(*columns)
