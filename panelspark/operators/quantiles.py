"""Quantile edges and buckets.

Edges are exact, linearly interpolated percentiles (the ``k/q`` points of
each group's sorted values). Buckets count the distinct edges strictly below
a value, so repeated edges merge buckets instead of creating empty ones; this
matches a right-closed quantile cut and differs from ``ntile``, which splits
ties arbitrarily.

Equal values are counted before anything is sorted, and the distinct values of
all groups are sorted together over many tasks. A month that holds most of the
rows, or one value that most rows share, therefore never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import checkpoint_root


def quantile_probs(q: int) -> list[float]:
    """Interior cut points ``k/q`` for ``k = 1 .. q-1``."""
    return [k / q for k in range(1, q)]


def _normalised(value: str | Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    # Adding 0.0 folds -0.0 into 0.0, so the two never count as separate edges.
    return v + F.lit(0.0)


def value_positions(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Where each distinct value stands in its group's sorted values.

    Returns ``keys``, the value ``_v``, the position ``_start`` of its first row
    (from 0), its number of rows ``_c`` and the group's size ``_n``. Nulls are left out.
    """
    keys, spark = list(keys), df.sparkSession
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, _normalised(value).alias("_v")).agg(F.count("*").alias("_c"))
    # Stored, because partition numbers must come from one evaluation of the range partitioning.
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = counts.repartitionByRange(parts, *keys, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    # One row per partition and group.
    totals = placed.groupBy("_pid", *keys).agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "_pid", *keys, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"), F.sum("_t").over(Window.partitionBy(*keys)).alias("_n")
    )
    within = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_before", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    return placed.join(totals, ["_pid", *keys]).select(*keys, "_v", (F.col("_off") + F.col("_before")).alias("_start"), "_c", "_n")


def group_edges(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], name: str = "edges") -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group, or of all rows if there are no keys.

    Returns ``keys``, the array ``name`` with one edge per probability, and the
    group's smallest and largest value and its size as ``name_min``, ``name_max``
    and ``name_n``. Groups without a value have no row.
    """
    keys = list(keys)
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate([*probs, 0.0, 1.0])])
    at = value_positions(df, keys, value).select("*", F.explode(wanted).alias("w")).withColumn("_h", F.col("w.p") * (F.col("_n") - 1))
    covers = lambda position: (position >= F.col("_start")) & (position < F.col("_start") + F.col("_c"))
    low, high = F.floor("_h"), F.ceil("_h")
    ends = at.where(covers(low) | covers(high)).groupBy(*keys, F.col("w.i").alias("_i"), "_h", "_n").agg(
        F.max(F.when(covers(low), F.col("_v"))).alias("_lo"), F.max(F.when(covers(high), F.col("_v"))).alias("_hi")
    )
    # The interpolation of Spark's own percentile function.
    edge = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise((high - F.col("_h")) * F.col("_lo") + (F.col("_h") - low) * F.col("_hi"))
    packed = F.array_sort(F.collect_list(F.struct("_i", edge.alias("_e"))))
    grouped = ends.groupBy(*keys).agg(F.transform(packed, lambda s: s["_e"]).alias("_all"), F.max("_n").alias("_n")).where("_n is not null")
    count = len(probs)
    return grouped.select(
        *keys, F.slice("_all", 1, count).alias(name), F.col("_all")[count].alias(f"{name}_min"),
        F.col("_all")[count + 1].alias(f"{name}_max"), F.col("_n").alias(f"{name}_n"),
    )


def bucket_of(value: str | Column, edges: str | Column, merge_equal: bool = True) -> Column:
    """``1 + number of edges strictly below the value``; null for a null value.

    Equal edges count once, so that they merge buckets, unless ``merge_equal``
    is off: then a value above them keeps its place among all quantiles.
    """
    v = _normalised(value)
    e = F.col(edges) if isinstance(edges, str) else edges
    return F.when(v.isNull() | e.isNull(), F.lit(None).cast("int")).otherwise(
        (F.lit(1) + F.size(F.filter(F.array_distinct(e) if merge_equal else e, lambda x: x < v))).cast("int")
    )


def edges_repeat(edges: str | Column) -> Column:
    """True when two interior edges are equal (a sort that should be skipped)."""
    e = F.col(edges) if isinstance(edges, str) else edges
    return F.size(F.array_distinct(e)) < F.size(e)


def period_buckets(
    df: DataFrame,
    time: str,
    value: str,
    q: int = 10,
    name: str = "bucket",
    null_if_constant: bool = False,
    skip_repeated_edges: bool = False,
    closed_lowest: bool = False,
) -> DataFrame:
    """Adds a ``q``-quantile bucket of ``value`` computed within each ``time`` period.

    Rows with a null value get a null bucket. ``null_if_constant`` gives null
    buckets to periods whose values are all equal; ``skip_repeated_edges``
    drops periods in which two edges coincide. ``closed_lowest`` lets the lowest
    bucket reach from the smallest value to the next distinct edge.
    """
    edges = group_edges(df, [time], value, quantile_probs(q), "_e")
    if skip_repeated_edges:
        edges = edges.where(~edges_repeat("_e"))
    joined = df.join(edges, [time], "inner" if skip_repeated_edges else "left")
    # An edge at the smallest value bounds no bucket of its own: the lowest one includes both its ends.
    b = bucket_of(value, F.filter("_e", lambda x: x > F.col("_e_min")) if closed_lowest else "_e")
    if null_if_constant:
        b = F.when(F.col("_e_min") == F.col("_e_max"), F.lit(None).cast("int")).otherwise(b)
    return joined.withColumn(name, b).drop("_e", "_e_min", "_e_max", "_e_n")


def pooled_edges(df: DataFrame, value: str, probs: Sequence[float]) -> list[float] | None:
    """Exact interpolated percentiles of a whole column, as many numbers as ``probs``; None for an empty column."""
    row = group_edges(df, [], value, probs).first()
    return None if row is None else [float(e) for e in row["edges"]]


def edges_literal(edges: Sequence[float] | None) -> Column:
    """A constant edge array for :func:`bucket_of` (null when there are no edges)."""
    if edges is None:
        return F.lit(None).cast("array<double>")
    return F.array(*[F.lit(float(e)) for e in edges])
