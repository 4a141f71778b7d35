"""The prefix trie of conversations: which openings they share, and what reuse of those openings saves.

Each distinct sequence of first turns is a node. Figures of a node's subtree come from an Euler tour:
every node has an arc that enters it and one that leaves it, all arcs form one list, and sums over
a subtree are differences of sums along the list at these two arcs. The list is ranked in parts:
within each batch of neighbouring nodes first, then by pointer jumping over what links the batches.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursmart.session import materialize

SPAN = 1000  # consecutive turns, or conversation ids, that one window holds at most
WEIGHTS = ("steps", "leaves", "saved")
ARCS = "conv_id long, depth long, leaving boolean, head boolean, to_conv long, to_depth long, to_leaving boolean, steps long, leaves long, saved long"


def _running(rows: DataFrame, group: str, span: Column, order: list[str], name: str, value: Column, fold, plus) -> DataFrame:
    """Adds ``name``: ``value`` folded over all rows of the group up to this one.

    Windows hold one span of a group each, and one row per earlier span is added to them, so that a
    group of any size is spread over tasks.
    """
    rows = rows.withColumns({"span": span, "value": value})
    inside = Window.partitionBy(group, "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(group, "span").agg(fold("value").alias("whole"))
    spans = spans.select(group, "span", F.coalesce(fold("whole").over(earlier), F.lit(0)).alias("before"))
    joined = rows.withColumn(name, fold("value").over(inside)).join(spans, [group, "span"])
    return joined.withColumn(name, plus(F.col(name), F.col("before"))).drop("span", "value", "before")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, chars) per turn: two hashes of all turns so far, and of those before.

    The hash of a sequence is the exclusive or of its turns' hashes, each taken with its position.
    """
    numbered = _running(
        turns, "conv_id", F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(2**62))), ["turn", "text_hash", "role_hash"],
        "depth", F.lit(1).cast("long"), F.sum, lambda x, y: x + y,
    )
    rows = numbered
    for name, seed in (("a", 1), ("b", 2)):
        own = F.xxhash64("depth", "text_hash", "role_hash", F.lit(seed))
        rows = _running(rows, "conv_id", F.floor(F.col("depth") / SPAN), ["depth"], name, own, F.bit_xor, Column.bitwiseXOR)
        rows = rows.withColumn(f"up_{name}", F.col(name).bitwiseXOR(own))
    return rows.select("conv_id", "depth", "a", "b", "up_a", "up_b", "chars")


def _digests(ends: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256): SHA-256 of the ascending ids of the conversations that end at a node.

    Ids are joined to texts in sorted order first; a node's texts are then hashed one by one, so no
    task holds all ids of a node.
    """
    node = ["depth", "a", "b"]

    def join(batches):
        for batch in batches:
            keys = np.column_stack([batch.column(n).to_numpy() for n in node])
            if not len(keys):
                continue
            ids = batch.column("conv_id").to_pylist()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])]
            firsts = batch.take(pa.array(starts))
            yield pa.RecordBatch.from_arrays([*(firsts.column(n) for n in [*node, "conv_id"]), pa.array(texts, pa.string())], [*node, "conv_id", "ids"])

    def digest(batches):
        at, sha = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(n).to_pylist() for n in [*node, "ids"])):
                if key == at:
                    sha.update(b",")
                else:
                    done += [(*at, sha.hexdigest())] if at else []
                    at, sha = key, hashlib.sha256()
                sha.update(ids.encode())
            yield from _table(done)
        if at:
            yield from _table([(*at, sha.hexdigest())])

    def _table(rows):
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*node, "ends_sha256"])

    key = "depth long, a long, b long"
    parts = ends.select(*node, "conv_id").repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id")
    parts = parts.mapInArrow(join, f"{key}, conv_id long, ids string").repartition(*node).sortWithinPartitions(*node, "conv_id")
    return parts.mapInArrow(digest, f"{key}, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """Adds each node's first child and next sibling, where there are any, and its number of children."""
    children = nodes.filter("depth > 0")
    family = ["parent_conv_id", "depth"]
    children = children.select(*family, "conv_id", F.floor(F.col("conv_id") / SPAN).alias("span"))
    inside = Window.partitionBy(*family, "span").orderBy("conv_id")
    spans = children.groupBy(*family, "span").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    after = F.lead("first").over(Window.partitionBy(*family).orderBy("span"))
    siblings = children.withColumn("next", F.lead("conv_id").over(inside)).join(spans.withColumn("after", after), [*family, "span"])
    siblings = siblings.select("conv_id", "depth", F.coalesce("next", "after").alias("sibling"))
    parents = spans.groupBy(*family).agg(F.min("first").alias("child"), F.sum("n").alias("n_children"))
    parents = parents.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "child", "n_children")
    return nodes.join(siblings, ["conv_id", "depth"], "left").join(parents, ["conv_id", "depth"], "left").fillna(0, ["n_children"])


def rank_batch(conv, depth, parent, child, sibling, weights: np.ndarray):
    """Follows the tour of a batch of nodes, sorted by id and depth, as far as it stays in the batch.

    A missing parent, child or sibling is -1 in ``depth``'s terms: pass masked arrays. Returns, per arc
    (entering arcs first, then leaving ones): whether no arc of the batch leads to it, the arc outside
    the batch that it reaches (id, depth, leaving) or a mask, and the weights summed up to there.
    """
    n = len(conv)
    has_child, has_sibling, top = ~np.ma.getmaskarray(child), ~np.ma.getmaskarray(sibling), depth == 0
    to_conv = np.r_[np.where(has_child, child.filled(0), conv), np.where(has_sibling, sibling.filled(0), parent.filled(0))]
    to_depth = np.r_[depth + has_child, np.where(has_sibling, depth, depth - 1)]
    to_leaving = np.r_[~has_child, ~has_sibling]
    last = np.r_[np.zeros(n, bool), top]

    starts = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])  # depths of one id follow each other without gaps
    group = np.minimum(np.searchsorted(conv[starts], to_conv), len(starts) - 1)
    node = starts[group] + to_depth - depth[starts[group]]
    inside = (conv[starts[group]] == to_conv) & (node >= starts[group]) & (node < np.r_[starts[1:], n][group]) & ~last
    arc = np.arange(2 * n)
    jump = np.where(inside, node + n * to_leaving, arc)
    head = np.ones(2 * n, bool)
    head[jump[inside]] = False

    own = np.concatenate([weights, np.zeros_like(weights)], axis=1)
    own[0] = 1
    sums = np.where(inside, own, 0)
    while True:
        further = jump[jump]
        if (further == jump).all():
            break
        sums += sums[:, jump]
        jump = further
    sums += own[:, jump]
    return head, np.ma.array(to_conv[jump], mask=last[jump]), to_depth[jump], to_leaving[jump], sums


def _rank(nodes: DataFrame) -> DataFrame:
    """(conv_id, depth, leaving, steps, leaves, saved) per arc: sums from this arc to the end of the tour."""

    def walk(batches):
        for batch in batches:
            if not len(batch):
                continue
            column = lambda name: np.ma.array(batch.column(name).fill_null(0).to_numpy(), mask=batch.column(name).is_null().to_numpy(zero_copy_only=False))
            conv, depth = column("conv_id").data, column("depth").data
            weights = np.stack([np.zeros_like(conv), column("n_children").data == 0, column("own_saved").data]).astype(np.int64)
            head, to, to_depth, to_leaving, sums = rank_batch(conv, depth, column("parent_conv_id"), column("child"), column("sibling"), weights)
            none = np.ma.getmaskarray(to)
            target = [pa.array(x, t, mask=none) for x, t in ((to.data, pa.int64()), (to_depth, pa.int64()), (to_leaving, pa.bool_()))]
            arcs = [np.tile(conv, 2), np.tile(depth, 2), np.repeat([False, True], len(conv)), head]
            names = [field.split()[0] for field in ARCS.split(", ")]
            yield pa.RecordBatch.from_arrays([*map(pa.array, arcs), *target, *map(pa.array, sums)], names)

    ordered = nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    arcs = materialize(ordered.mapInArrow(walk, ARCS))
    to = ["to_conv", "to_depth", "to_leaving"]
    onward = lambda rows, ends: rows.join(
        ends.select(*(F.col(a).alias(b) for a, b in zip(["conv_id", "depth", "leaving"], to)), *(F.col(c).alias(f"on_{c}") for c in [*to, *WEIGHTS])), to, "left"
    )
    added = {w: F.col(w) + F.coalesce(f"on_{w}", F.lit(0)) for w in WEIGHTS}
    heads = arcs.filter("head").drop("head")
    while heads.filter("to_conv is not null").limit(1).count():
        heads = materialize(onward(heads, heads).withColumns(added | {c: F.col(f"on_{c}") for c in to}).select(heads.columns))
    return onward(arcs, heads).withColumns(added).select("conv_id", "depth", "leaving", *WEIGHTS)


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the empty one at depth 0.

    Columns: ``conv_id`` (smallest conversation that starts so; with ``depth`` it names the node),
    ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in the subtree), ``saved_tokens`` (characters of turns that need no second
    reading if every shared opening is kept, over the subtree), ``ends_sha256`` (SHA-256 of the ids of
    the conversations that end here, ascending, joined by commas) and ``entered`` (place in the tour).

    * turns follow their number, null first; equal numbers follow the texts' hashes, and repeated rows
      are turns of their own;
    * a null role or text counts as empty;
    * rows with a null id take no part;
    * ``conversations`` may name conversations (column ``id_col``) that have no turn: they end at the root;
    * without any conversation there is no node.

    Other columns of ``turns`` are neither read nor returned.
    """
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.xxhash64(text, F.lit(3)).alias("text_hash"),
        F.xxhash64(role, text).alias("role_hash"),
        F.length(text).cast("long").alias("chars"),
    )
    prefixes = materialize(_prefixes(rows))
    ids = prefixes.filter("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.select(F.col(id_col).cast("long").alias("conv_id"))).filter("conv_id is not null").distinct()
    zero = F.lit(0).cast("long")
    empty = ids.select("conv_id", *(zero.alias(c) for c in prefixes.columns[1:]))
    prefixes = prefixes.unionAll(empty)

    node = ["depth", "a", "b"]
    nodes = prefixes.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("up_a", "up_b", "chars"))
    )
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*node)).alias("end")).select("conv_id", "end.*")
    nodes = materialize(nodes.join(_digests(last), node, "left"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
    nodes = materialize(_tour(materialize(nodes)))

    within = lambda name: F.sum(F.when(F.col("leaving"), -F.col(name)).otherwise(F.col(name)))
    sums = _rank(nodes).groupBy("conv_id", "depth").agg(
        within("leaves").alias("n_leaves"), within("saved").alias("saved_tokens"), F.max("steps").alias("left")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.join(sums, ["conv_id", "depth"]).select(*columns, (2 * nodes.count() - F.col("left")).alias("entered"))
