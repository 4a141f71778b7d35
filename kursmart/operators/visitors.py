"""What the stored sessions tell about each visitor: gaps to fill, buyers to contact, visitors to forget.

A crawler-like visitor can hold a large share of all sessions, so sessions of one visitor are never gathered
in one task: running values are split into a window within the day and one over the days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursmart.functions.dates import month_start
from kursmart.session import materialize

NOT_SET = "(not set)"


# ------------------------------------------------------------------------------------------- gaps


def _nearest_known(timed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows of every visitor's days with a gap, with ``_<column>``: the visitor's nearest earlier value that is set,
    this row's included, else the nearest later one."""
    known = {c: F.when(F.col(c) != NOT_SET, F.col(c)) for c in columns}
    in_day, days = Window.partitionBy("client_id", "_day"), Window.partitionBy("client_id")
    so_far = in_day.orderBy("session_start", "session_id").rowsBetween(Window.unboundedPreceding, 0)
    from_here = in_day.orderBy(F.desc("session_start"), F.desc("session_id")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = days.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    later = days.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)

    # one exchange by visitor and day serves both uses below
    timed = timed.filter(F.col("_day").isNotNull()).repartition("client_id", "_day")
    dated = {c: F.when(v.isNotNull(), F.struct("session_start", "session_id", v.alias("value"))) for c, v in known.items()}
    ends = [end(v).alias(f"{name}_{c}") for c, v in dated.items() for name, end in (("first", F.min), ("last", F.max))]
    gaps = F.max(F.array_contains(F.array(*columns), NOT_SET)).alias("_gaps")
    carried = timed.groupBy("client_id", "_day").agg(*ends, gaps).select(
        "client_id", "_day", "_gaps",
        *[F.last(f"last_{c}.value", ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in columns],
        *[F.last(f"first_{c}.value", ignorenulls=True).over(later).alias(f"_after_{c}") for c in columns],
    )
    rows = timed.join(carried.filter("_gaps").drop("_gaps"), ["client_id", "_day"])
    rows = rows.withColumns({f"_up_{c}": F.last(v, ignorenulls=True).over(so_far) for c, v in known.items()})
    rows = rows.withColumns({f"_down_{c}": F.last(v, ignorenulls=True).over(from_here) for c, v in known.items()})
    steps = ("_up", "_before", "_down", "_after")
    return rows.withColumns({f"_{c}": F.coalesce(*[F.col(f"{s}_{c}") for s in steps]) for c in columns})


def repair_gaps(clean: DataFrame, columns: tuple[str, ...] = ("device", "city")) -> DataFrame:
    """Clean sessions with gaps filled from what the table knows, and the names of the filled columns.

    A missing date is taken from the start time. ``(not set)`` in ``columns`` takes the value of the same
    visitor's nearest earlier session that has one, else of the nearest later one. Sessions without a start
    time neither give nor take such values. A value that was set never changes.

    Only visitors with such a gap are looked through, by the columns that this needs; rows without a gap stay
    where they are. ``clean`` has one row per session.
    """
    rows = materialize(clean)
    gap = F.lit(False)
    for c in columns:
        gap |= F.col(c).eqNullSafe(F.lit(NOT_SET))
    gap &= F.col("session_start").isNotNull()
    timed = rows.filter(F.col("session_start").isNotNull()).select("client_id", "session_id", "session_start", *columns)
    searched = timed.join(rows.filter(gap).select("client_id").distinct(), "client_id", "left_semi")
    near = _nearest_known(searched.withColumn("_day", F.to_date("session_start")), columns).filter(gap)
    values = {f"_{c}": F.when(F.col(c) == NOT_SET, F.col(f"_{c}")) for c in columns}
    found = near.select(F.col("session_id").alias("_session"), *[v.alias(name) for name, v in values.items()])
    open_rows = rows.filter(gap).join(found, F.col("session_id").eqNullSafe(F.col("_session")), "left").drop("_session")
    every = open_rows.unionByName(rows.filter(~gap), allowMissingColumns=True)

    day = F.to_date("session_start")
    undated = F.when(F.col("session_date").isNull() & day.isNotNull(), F.lit("session_date"))
    filled = [F.when(F.col(f"_{c}").isNotNull(), F.lit(c)) for c in columns]
    every = every.withColumn("filled_columns", F.array_compact(F.array(undated, *filled))).withColumns(
        {"session_date": F.coalesce("session_date", day), **{c: F.coalesce(f"_{c}", c) for c in columns}}
    )
    return every.select(*clean.columns, "filled_columns")


# ----------------------------------------------------------------------------------------- buyers


def _score_starts(clients: DataFrame, column: str, scores: int) -> Column:
    """The smallest value of each score above 1, as one small array.

    Distinct values are counted and dealt by range, so that a value's rank is what lies in the ranges before
    its own plus what lies before it in there.
    """
    counts = clients.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = materialize(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").agg(F.sum("n").alias("size"))
    add = lambda total, part: total + part["size"]
    zero = F.lit(0).cast("bigint")
    sizes = sizes.withColumn("_all", sizes.agg(F.collect_list(F.struct("range", "size"))).scalar()).select(
        "range",
        F.aggregate(F.filter("_all", lambda part: part["range"] < F.col("range")), zero, add).alias("before"),
        F.aggregate("_all", zero, add).alias("total"),
    )
    within = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranges.withColumn("lower", F.coalesce(F.sum("n").over(within), zero)).join(sizes, "range")
    ranked = ranked.withColumn("score", F.expr(f"cast(1 + ({scores} * (before + lower)) div total as int)"))
    starts = ranked.filter("score > 1").groupBy("score").agg(F.min("value").alias("start"))
    return starts.agg(F.collect_list(F.struct("score", "start"))).scalar()


def _reached_score(starts: str, column: str) -> Column:
    """The highest score whose smallest value ``column`` reaches; 1 if it reaches none or is NULL."""
    reached = F.filter(starts, lambda s: s["start"] <= F.col(column))
    return F.coalesce(F.array_max(F.transform(reached, lambda s: s["score"])), F.lit(1))


def client_rfm_scores(mart: DataFrame, scores: int = 5) -> DataFrame:
    """Every buyer's last purchase, number of purchases and revenue, each scored from 1 to ``scores`` (best).

    A score follows from the share of buyers with a strictly lower value, so equal values score alike; a
    missing date counts as the lowest.
    """
    buyers = materialize(
        mart.filter("converted").groupBy("client_id").agg(
            F.max("session_date").alias("last_purchase_date"),
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("revenue_base"), F.lit(0)).cast("decimal(28,2)").alias("revenue_base"),
        )
    )
    scored = {"recency_score": "last_purchase_date", "frequency_score": "purchases", "monetary_score": "revenue_base"}
    starts = buyers.withColumns({f"_{name}": _score_starts(buyers, column, scores) for name, column in scored.items()})
    return starts.select(*buyers.columns, *[_reached_score(f"_{name}", column).alias(name) for name, column in scored.items()])


# ----------------------------------------------------------------------------------------- expiry


def expired_clients(sessions: DataFrame, before: str) -> DataFrame:
    """Visitors whose last dated session lies before the day ``before``; one without any date stays."""
    return sessions.groupBy("client_id").agg(F.max("session_date").alias("_last")).filter(F.col("_last") < F.lit(before).cast("date")).select("client_id")


def anonymous_totals(mart: DataFrame) -> DataFrame:
    """Sessions, sales and revenue per month, medium and brand, without any visitor."""
    return mart.groupBy(month_start(F.col("session_date")).alias("month"), "medium", "brand").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("converted_sessions"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue_base"), F.lit(0)).cast("decimal(28,2)").alias("revenue_base"),
        F.count_if(F.col("converted") & F.col("revenue_base").isNull()).alias("unpriced_sessions"),
    )


def add_totals(*totals: DataFrame) -> DataFrame:
    """Sums several tables of :func:`anonymous_totals`."""
    rows = totals[0]
    for more in totals[1:]:
        rows = rows.unionByName(more)
    keys = ("month", "medium", "brand")
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in rows.dtypes if c not in keys])


def without_sessions(deals: DataFrame, removed: DataFrame) -> DataFrame:
    """All deals; those of a removed session no longer name it."""
    gone = removed.select("session_id", F.lit(True).alias("_gone"))
    kept = F.when(F.col("_gone").isNull(), F.col("session_id"))
    return deals.join(gone, "session_id", "left").withColumn("session_id", kept).select(*deals.columns)
