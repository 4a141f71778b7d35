"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document's expected number of copies is its source's
target divided by its source's size; the whole part of it is certain, and for the rest documents
are ranked by their random odds divided by the odds of their inclusion, which are higher for longer
documents: whole long texts serve training better than many fragments. The ranking is cut where the
source's target is met, so the sample has a fixed size in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursmart.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
RANK_BUCKETS = 1024
PREFERENCE = 4.0  # the inclusion odds of a long document against an average one, and of that against a short one


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place in the given order (from 0) as ``place``, without gathering them in one task."""
    placed = materialize(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("part").count()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")  # a row per partition
    return (
        placed.join(parts.select("part", before.alias("before")), "part")
        .withColumn("place", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("at", "part", "before")
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """(source, source_size, documents, target) of a frame with the columns (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` times all
    words by them. No target exceeds ``most`` times its source's size; what is above is divided
    again among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = numbered(sources, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    sources = materialize(sources.select("source", "source_size", "documents", weight.alias("weight")))
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight for sources below their limit
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        held, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        rise = (total * share - (held or 0)) / free if free else level
        if rise <= level:
            break
        level = rise
    return sources.select("source", "source_size", "documents", F.least(F.col("weight") * F.lit(level), limit).cast("double").alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 11,
) -> DataFrame:
    """(id, source, size, source_size, target, copies) per row: how often the mix takes each document.

    ``size`` is the number of words. A source's taken words differ from its target by at most half
    a document. The same rows and seed always give the same copies.

    * null and empty texts have size 0; a source without words has target 0;
    * rows with a null source form a source of their own, which comes last;
    * repeated rows are ranked one by one and may get different numbers of copies.

    Other columns of ``docs`` are neither read nor returned.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "its_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    random = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # Odds against those of an average document. The source's own odds are a common factor of the quotients
    # compared, so they do not change the order; they decide where it is cut.
    average = F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0))
    inclusion = F.least(F.greatest(F.col("size") / average, F.lit(1 / PREFERENCE)), F.lit(PREFERENCE))
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("certain", F.floor(rate))
        .withColumn("chance", rate - F.col("certain"))
        .withColumn("odds", random / (1 - random) / inclusion)
        .withColumn("bucket", F.floor(F.col("odds") / (1 + F.col("odds")) * RANK_BUCKETS))
    )
    # running totals in two steps: over a source's buckets, then within each bucket
    in_order = Window.partitionBy("its_source").orderBy("bucket")
    before = (
        rows.groupBy("its_source", "bucket")
        .agg(F.sum("size").alias("words"))
        .select(F.col("its_source").alias("b_source"), F.col("bucket").alias("b_bucket"), (F.sum("words").over(in_order) - F.col("words")).alias("before"))
    )
    ranked = Window.partitionBy("its_source", "bucket").orderBy("odds", "id").rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum("size").over(ranked), F.lit(0))
    ranked_rows = rows.withColumn("ahead", running)
    wanted = F.col("target") - F.col("certain") * F.col("source_size")
    extra = (F.col("chance") > 0) & (F.col("before") + F.col("ahead") + F.col("size") / 2 <= wanted)
    return (
        ranked_rows.join(before, F.col("its_source").eqNullSafe(F.col("b_source")) & (F.col("bucket") == F.col("b_bucket")))
        .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", (F.col("certain") + extra.cast("long")).alias("copies"))
    )
