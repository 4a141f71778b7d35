"""Near-duplicate vectors: all whose cosine reaches a bound are linked, and linked ones grouped.

Candidates come from spherical caps. A filter is a direction, and a vector passes it if it lies in the
cap around that direction. Directions are products of two small codes, so the filters that a vector
passes are listed without trying them all. Vectors that meet under a filter are verified.

Where many vectors lie close together, a knot of them stands for all its members: it is so narrow
that every two of them are linked, and it is compared with others by its centre and radius.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kursmart.llm.components import connected_components
from kursmart.llm.nearest import usable_vectors
from kursmart.session import materialize


class CapFilters:
    """Filter directions made of ``size`` x ``size`` pairs of unit vectors, one for each half of a turned space."""

    def __init__(self, dimensions: int, size: int, seed: int):
        rng = np.random.default_rng(seed)
        half = -(-dimensions // 2)
        self.turn = np.linalg.qr(rng.normal(size=(2 * half, 2 * half)))[0][:dimensions]
        words = rng.normal(size=(2, size, half)) if half > 1 else np.array([[[1.0], [-1.0]]] * 2)
        self.words = words / np.linalg.norm(words, axis=2, keepdims=True) / np.sqrt(2)

    def passed(self, units: np.ndarray, cap: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter whose inner product with the row's unit vector is at least ``cap``."""
        first, second = (part @ words.T for part, words in zip(np.split(units @ self.turn, 2, axis=1), self.words))
        row, one = np.nonzero(first + second.max(axis=1, keepdims=True) >= cap)
        found = [np.nonzero(first[row[a : a + 4096], one[a : a + 4096], None] + second[row[a : a + 4096]] >= cap) for a in range(0, len(row), 4096)]
        entry = np.concatenate([e + 4096 * i for i, (e, _) in enumerate(found)] or [row])
        return row[entry], one[entry] * self.words.shape[1] + np.concatenate([two for _, two in found] or [row])


def cap_height(filters: CapFilters, cosine: float, shared: float, pairs: int = 400) -> float:
    """The cap at which random vectors with that cosine meet under ``shared`` filters on average."""
    rng = np.random.default_rng(1)
    one, other = rng.normal(size=(2, pairs, len(filters.turn)))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    near = cosine * one + np.sqrt(1 - cosine**2) * other
    low, high = 0.0, 1.0
    while high - low > 0.002:
        cap = (low + high) / 2
        # few rows while the cap is low, where they pass many filters
        met = [np.intersect1d(*(filters.passed(x[i : i + 1], cap)[1] for x in (one, near))).size for i in range(10)]
        if np.mean(met) < 10 * shared:
            (a, f), (b, g) = filters.passed(one, cap), filters.passed(near, cap)
            size = filters.words.shape[1] ** 2
            met = [np.intersect1d(a * size + f, b * size + g).size / pairs]
        low, high = (cap, high) if np.mean(met) >= shared else (low, cap)
    return low


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of huge or tiny components stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angle(a: str, b: str) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)
    return F.acos(F.greatest(F.least(dot, F.lit(1.0)), F.lit(-1.0)))


def _passed_filters(units: DataFrame, dimensions: int, cosine: float, codes: int, size: int, shared: float) -> DataFrame:
    """(id, filter) for every filter that a vector passes; a pair at the bound shares ``shared`` on average."""
    cap = cap_height(CapFilters(dimensions, size, 0), cosine, shared / codes)

    def rows(batches):
        filters = [CapFilters(dimensions, size, seed) for seed in range(codes)]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids, vectors = part.column("id").to_numpy(), _matrix(part.column("unit"))
                for number, code in enumerate(filters):
                    row, passed = code.passed(vectors, cap)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(passed + number * size**2)], ["id", "filter"])

    return units.mapInArrow(rows, "id long, filter long")


def _knots(units: DataFrame, passed: DataFrame, widest: float, crowd: int) -> DataFrame:
    """(id, home, unit, centre, off): vectors at most ``widest`` from the centre of those with the same most crowded filter."""
    crowded = passed.groupBy("filter").agg(F.count("*").alias("n")).filter(F.col("n") >= crowd)
    homes = passed.join(crowded, "filter").groupBy("id").agg(F.max(F.struct("n", "filter")).getField("filter").alias("home"))
    members = materialize(units.join(homes, "id"))

    def add(batches):
        for batch in batches:
            if len(batch):
                homes, place = np.unique(batch.column("home").to_numpy(), return_inverse=True)
                vectors = _matrix(batch.column("unit"))
                sums = np.zeros((len(homes), vectors.shape[1]))
                np.add.at(sums, place, vectors)
                yield pa.RecordBatch.from_arrays([pa.array(homes), pa.array(list(sums))], ["home", "total"])

    def centre(sums: pa.Table) -> pa.Table:
        total = _matrix(sums["total"].combine_chunks()).sum(axis=0)
        return pa.table({"home": sums["home"][:1], "centre": pa.array([total / max(np.linalg.norm(total), 1e-300)])})

    sums = members.select("home", "unit").mapInArrow(add, "home long, total array<double>")
    centres = sums.groupBy("home").applyInArrow(centre, "home long, centre array<double>")
    near = members.join(centres, "home").withColumn("off", _angle("unit", "centre"))
    return near.filter(F.col("off") <= widest)


def _members_linked(pairs: DataFrame, blocks: DataFrame, cosine: float) -> DataFrame:
    """(a, b, id, n): how many members of the other knot each member of a pair of knots is linked to."""
    sides = [blocks.select(F.col("knot").alias(s), F.col("ids").alias(f"{s}_ids"), F.col("units").alias(f"{s}_units")) for s in "ab"]
    met = pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b")

    def count(batches):
        for batch in batches:
            for a, b, a_ids, a_units, b_ids, b_units in zip(*(batch.column(n) for n in ("a", "b", "a_ids", "a_units", "b_ids", "b_units"))):
                linked = _matrix(a_units.values) @ _matrix(b_units.values).T >= cosine
                if linked.any():
                    ids = np.r_[a_ids.values.to_numpy(), b_ids.values.to_numpy()]
                    n = np.r_[linked.sum(axis=1), linked.sum(axis=0)]
                    pair = [pa.array(np.full(len(ids), x.as_py())) for x in (a, b)]
                    yield pa.RecordBatch.from_arrays([*pair, pa.array(ids), pa.array(n.astype(np.int64))], ["a", "b", "id", "n"])

    return met.mapInArrow(count, "a long, b long, id long, n long")


def similar_vector_groups(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    codes: int = 12,
    shared: float = 12.0,
    crowd: int = 32,
    block: int = 512,
) -> DataFrame:
    """(id, n_links, component_id, kept): how many vectors each one is linked to, and the smallest id it is linked with.

    Two vectors are linked if their cosine is at least ``cosine``, a positive number. A pair at that bound
    passes ``shared`` common filters on average and so is rarely missed; closer pairs pass more. The
    number of filters grows with the rows, so that unlike vectors seldom meet. ``kept`` marks the vector
    with the smallest id of each group.

    * vectors that are null, zero or hold null or non-finite components link with nothing, nor do vectors
      of another length than most; they are returned with no link, as groups of their own;
    * rows with a null id link with nothing and are returned with a null ``component_id``, kept;
    * of rows with the same id one vector is used, and one row is returned, null ids apart.

    Knots of vectors are compared member by member only where centre and radius leave a link open.
    Other columns of ``rows`` are neither read nor returned.
    """
    own = F.col(id_col).cast("long")
    every = rows.filter(own.isNotNull()).select(own.alias("id")).distinct()
    unnamed = rows.filter(own.isNull()).select(own.alias("id"), F.lit(0).cast("long").alias("n_links"), own.alias("component_id"))

    usable = usable_vectors(rows, id_col, vector_col)
    usable = usable.groupBy("id").agg(F.min("vector").alias("vector"))

    def scale(batches):
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(_units(_matrix(batch.column("vector")))))], ["id", "unit"])

    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if lengths:
        units = materialize(usable.filter(F.size("vector") == lengths[0]["size"]).mapInArrow(scale, "id long, unit array<double>"))
        size = int(np.ceil(np.sqrt(64 * lengths[0]["count"])))
        links = _linked(units, lengths[0]["size"], size, cosine, codes, shared, crowd, block)
        every = every.join(links, "id", "left")
    else:
        every = every.withColumns({"n_links": F.lit(0), "component_id": F.col("id")})
    found = every.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return found.unionAll(unnamed).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _linked(units: DataFrame, dimensions: int, size: int, cosine: float, codes: int, shared: float, crowd: int, block: int) -> DataFrame:
    bound, sure = float(np.arccos(cosine)), 1e-9
    passed = materialize(_passed_filters(units, dimensions, cosine, codes, size, shared))
    near = materialize(_knots(units, passed, bound / 2 - sure, crowd))
    knots = near.groupBy("home").agg(
        F.min("id").alias("knot"), F.count("*").alias("n"), F.max("off").alias("radius"), F.min("centre").alias("centre")
    )
    members = materialize(near.join(knots.select("home", "knot", "n"), "home").select("id", "knot", "n", "unit"))
    single = units.join(members.select("id"), "id", "left_anti")
    shapes = single.select(F.col("id").alias("knot"), F.lit(1).cast("long").alias("n"), F.lit(0.0).alias("radius"), F.col("unit").alias("centre"))
    shapes = materialize(shapes.unionByName(knots.drop("home")))

    listed = passed.join(members.select("id", "knot"), "id", "left").select("filter", F.coalesce("knot", "id").alias("knot")).distinct()
    pairs = listed.withColumnRenamed("knot", "a").join(listed.withColumnRenamed("knot", "b"), "filter").filter("a < b").select("a", "b").distinct()
    for side in "ab":
        pairs = pairs.join(shapes.select(*(F.col(c).alias(s) for c, s in (("knot", side), ("n", f"{side}_n"), ("radius", f"{side}_radius"), ("centre", f"{side}_centre")))), side)
    reach = F.col("a_radius") + F.col("b_radius")
    dot = F.aggregate(F.zip_with("a_centre", "b_centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    wide = reach > 0
    pairs = pairs.select("a", "b", "a_n", "b_n", wide.alias("wide"), dot.alias("dot"), _angle("a_centre", "b_centre").alias("angle"), reach.alias("reach"))
    whole = (~F.col("wide") & (F.col("dot") >= cosine)) | (F.col("wide") & (F.col("angle") + F.col("reach") <= bound - sure))
    open_ = F.col("wide") & (F.col("angle") - F.col("reach") <= bound + sure)
    pairs = materialize(pairs.select("a", "b", "a_n", "b_n", whole.alias("whole"), open_.alias("open")).filter("whole or open"))

    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / block))
    blocks = members.groupBy("knot", part.alias("part")).agg(F.collect_list(F.struct("id", "unit")).alias("rows"))
    blocks = blocks.select("knot", F.col("rows.id").alias("ids"), F.col("rows.unit").alias("units"))
    blocks = blocks.unionAll(single.select("id", F.array("id"), F.array("unit")))
    counted = materialize(_members_linked(pairs.filter("not whole"), blocks, cosine))

    linked = pairs.filter("whole")
    groups = connected_components(linked.select("a", "b").unionAll(counted.select("a", "b").distinct()))
    more = linked.selectExpr("inline(array(named_struct('knot', a, 'n', b_n), named_struct('knot', b, 'n', a_n)))")
    more = more.groupBy("knot").agg(F.sum("n").alias("others"))
    single_links = counted.groupBy("id").agg(F.sum("n").alias("some"))
    named = shapes.select("knot", "n").join(more, "knot", "left").join(groups.withColumnRenamed("node", "knot"), "knot", "left")
    named = named.select("knot", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "knot").alias("component_id"))
    ids = single.select("id", F.col("id").alias("knot")).unionAll(members.select("id", "knot"))
    return ids.join(named, "knot").join(single_links, "id", "left").select(
        "id", (F.col("links") + F.coalesce("some", F.lit(0))).alias("n_links"), "component_id"
    )
