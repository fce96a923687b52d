"""Point-in-time joins: validity intervals, as-of matches and next-period pairing.

As-of joins are written as a union of both sides and one window per entity
that carries the latest right-side payload forward. The window is partitioned
by entity, so each task holds one entity's own time line (bounded by the
calendar, not by the table), and no pair of rows is ever enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_interval(
    left: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    start: str,
    end: str,
    left_keys: Sequence[str],
    take: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Attaches the history row of the same key whose ``[start, end]`` holds the date.

    A null ``end`` is open. When intervals overlap, the one with the latest
    ``start`` wins (then the greatest ``take`` values). ``left_keys`` must
    identify a left row; ``take`` names the history columns to attach.
    ``how='inner'`` drops rows with no match.

    The join is an equi-join on ``key`` with the date range as a residual
    filter; the pick among overlaps groups by ``left_keys``, which the join's
    partitioning on ``key`` already satisfies, so it adds no shuffle.
    """
    h = history.select(
        F.col(key).alias("_hk"),
        F.col(start).alias("_hs"),
        F.col(end).alias("_he"),
        *[F.col(c).alias(f"_h_{c}") for c in take],
    )
    cond = (
        (F.col(key) == F.col("_hk"))
        & (F.col("_hs") <= F.col(date_col))
        & (F.col("_he").isNull() | (F.col(date_col) <= F.col("_he")))
    )
    joined = left.join(h, cond, "left")
    others = [c for c in left.columns if c not in left_keys]
    packed = F.struct(F.col("_hs").alias("_start"), *[F.col(f"_h_{c}").alias(c) for c in take])
    agg = joined.groupBy(*left_keys).agg(*[F.first(c).alias(c) for c in others], F.max(packed).alias("_m"))
    if how == "inner":
        agg = agg.where(F.col("_m._start").isNotNull())
    return agg.select(*left.columns, *[F.col(f"_m.{c}").alias(c) for c in take])


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    tie_order: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """For each left row, the latest right row of the same ``by`` with time ``<=`` (or ``<``) the left time.

    Right rows at equal time are ordered by ``tie_order`` ascending and the
    last wins. The payload travels as one struct, so a null field of a newer
    record is never filled from an older one. Left rows without a match keep
    null payload columns. ``left`` must not already have payload columns.
    """
    lcols = left.columns
    other_left = [c for c in lcols if c != by]
    ties = [f"_tie{i}" for i in range(len(tie_order))]
    # At equal times the right row sorts first for "<=" and last for "<".
    left_side, right_side = (0, 1) if strict else (1, 0)
    r = right.select(
        F.col(by),
        F.col(right_time).alias("_t"),
        F.lit(right_side).alias("_side"),
        *[F.col(c).alias(t) for c, t in zip(tie_order, ties)],
        F.struct(*[F.col(c) for c in payload]).alias("_p"),
    )
    l = left.select(
        F.col(by),
        *[F.col(c) for c in other_left],
        F.col(left_time).alias("_t"),
        F.lit(left_side).alias("_side"),
        *[F.lit(None).cast(r.schema[t].dataType).alias(t) for t in ties],
        F.lit(None).cast(r.schema["_p"].dataType).alias("_p"),
        F.lit(True).alias("_is_left"),
    )
    r = r.select(
        F.col(by),
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in other_left],
        "_t",
        "_side",
        *ties,
        "_p",
        F.lit(False).alias("_is_left"),
    )
    w = (
        Window.partitionBy(by)
        .orderBy(F.col("_t"), F.col("_side"), *[F.col(t) for t in ties])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = l.unionByName(r).withColumn("_carry", F.last("_p", ignorenulls=True).over(w))
    return carried.where(F.col("_is_left")).select(*lcols, *[F.col(f"_carry.{c}").alias(c) for c in payload])


def next_present_period(df: DataFrame, time: str, next_name: str) -> DataFrame:
    """Maps each distinct period to the next period present in ``df``.

    The distinct periods form a small calendar table (one row per period), so
    the unpartitioned window runs over that table only.
    """
    periods = df.select(time).distinct()
    w = Window.orderBy(time)
    return periods.select(time, F.lead(time).over(w).alias(next_name)).where(F.col(next_name).isNotNull())
