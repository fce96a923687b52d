"""Cross-sectional transforms: each period's values are clipped, filled or scaled
against that period's own distribution.

Per-period statistics are computed by one grouped aggregation (map-side
combined) over all characteristics at once and joined back; the statistics
table has one row per period, so it is small next to the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.quantiles import group_edges, value_positions


def clip_keep_null(x: Column, lo: Column, hi: Column) -> Column:
    """Clips to ``[lo, hi]``; a null value stays null (``least/greatest`` would fill it)."""
    return F.when(x.isNull(), x).when(x < lo, lo).when(x > hi, hi).otherwise(x)


def period_percentiles(df: DataFrame, time: str, cols: Sequence[str], probs: Sequence[float], name: str) -> DataFrame:
    """One row per period with a map ``name`` from each column to its exact percentiles; columns without a value are left out."""
    each = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    long = df.select(time, F.explode(each).alias("_s")).select(time, "_s.*")
    edges = group_edges(long, [time, "column"], "value", probs, "_e")
    return edges.groupBy(time).agg(F.map_from_entries(F.collect_list(F.struct("column", "_e"))).alias(name))


def winsorize(df: DataFrame, time: str, cols: Sequence[str], p: float = 0.01, suffix: str = "_w") -> DataFrame:
    """Clips each column to that period's interpolated ``p`` and ``1 - p`` percentiles."""
    out = df.join(period_percentiles(df, time, cols, [p, 1.0 - p], "_q"), [time], "left")
    clipped = {f"{c}{suffix}": clip_keep_null(F.col(c), F.col("_q")[c][0], F.col("_q")[c][1]) for c in cols}
    return out.withColumns(clipped).drop("_q")


def impute_median(df: DataFrame, time: str, cols: Sequence[str]) -> DataFrame:
    """Fills nulls with the period's median (midpoint of the middle pair for even counts)."""
    out = df.join(period_percentiles(df, time, cols, [0.5], "_m"), [time], "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col("_m")[c][0]) for c in cols}).drop("_m")


def zscore(df: DataFrame, time: str, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """``(x - mean) / sample std`` within the period; null below two values or at zero std."""
    stats = df.groupBy(time).agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in cols],
        *[F.stddev_samp(c).alias(f"_sd_{c}") for c in cols],
        *[F.count(c).alias(f"_n_{c}") for c in cols],
    )
    out = df.join(stats, [time], "left")
    for c in cols:
        ok = (F.col(f"_n_{c}") >= 2) & (F.col(f"_sd_{c}") > 0)
        out = out.withColumn(f"{c}{suffix}", F.when(ok, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")))
    return out.drop(*[f"_{s}_{c}" for c in cols for s in ("mu", "sd", "n")])


def rank_score(df: DataFrame, time: str, col: str, name: str) -> DataFrame:
    """``(r - 1) / (n - 1)`` with ``r`` the ascending rank (ties lowest) among the period's non-null values; 0 when n = 1."""
    score = F.when(F.col("_n") > 1, F.col("_start") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    ranks = value_positions(df, [time], col).select(time, "_v", score.alias(name))
    return df.withColumn("_v", F.col(col) + F.lit(0.0)).join(ranks, [time, "_v"], "left").drop("_v")
