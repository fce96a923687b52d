"""Per-entity time-series operators over calendar windows.

Windows are partitioned by entity and ordered by the month ordinal
``k = year * 12 + month``; range frames on ``k`` count calendar months, so a
missing month shrinks a trailing window instead of reaching further back.
Each window partition is one entity's own history, whose length is bounded
by the calendar rather than by the size of the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from panelspark.functions.periods import month_ordinal


def with_ordinal(df: DataFrame, time: str = "date", name: str = "k") -> DataFrame:
    return df.withColumn(name, month_ordinal(time))


def calendar_window(entity: str, k: str, lo: int | None, hi: int | None) -> WindowSpec:
    """Range frame ``[k + lo, k + hi]`` over an entity's month ordinals; ``None`` is unbounded."""
    lo_b = Window.unboundedPreceding if lo is None else lo
    hi_b = Window.unboundedFollowing if hi is None else hi
    return Window.partitionBy(entity).orderBy(k).rangeBetween(lo_b, hi_b)


def row_window(entity: str, order: str) -> WindowSpec:
    return Window.partitionBy(entity).orderBy(order)


def value_at_offset(col: str, entity: str, k: str, offset: int) -> Column:
    """The entity's value at calendar month ``k + offset``; null when that month is absent."""
    return F.max(col).over(calendar_window(entity, k, offset, offset))


def momentum(
    df: DataFrame, entity: str = "permno", k: str = "k", ret: str = "ret", min_lag: int = 2, max_lag: int = 12, min_obs: int = 8
) -> DataFrame:
    """Compounded return over months ``k - max_lag`` to ``k - min_lag``, with ``n_valid`` non-null months.

    Nulls are skipped, never filled; the result is null below ``min_obs``.
    """
    w = calendar_window(entity, k, -max_lag, -min_lag)
    n_valid = F.count(ret).over(w)
    mom = F.product(F.lit(1.0) + F.col(ret)).over(w) - F.lit(1.0)
    return df.withColumn("n_valid", n_valid.cast("int")).withColumn(
        "mom", F.when(F.col("n_valid") >= min_obs, mom)
    )


def rolling_volatility(
    df: DataFrame, entity: str = "permno", k: str = "k", ret: str = "ret", window: int = 12, min_obs: int = 6
) -> DataFrame:
    """Trailing sample standard deviation over months ``[k - window + 1, k]``."""
    w = calendar_window(entity, k, -(window - 1), 0)
    return df.withColumn("n_obs", F.count(ret).over(w).cast("int")).withColumn(
        "vol", F.when(F.col("n_obs") >= min_obs, F.stddev_samp(ret).over(w))
    )


def rolling_liquidity(
    df: DataFrame, entity: str = "permno", k: str = "k", window: int = 12, min_obs: int = 6
) -> DataFrame:
    """Trailing turnover (volume over shares) and Amihud illiquidity (``|ret| / dollar volume * 1e6``)."""
    w = calendar_window(entity, k, -(window - 1), 0)
    turn = F.when(F.col("vol").isNotNull() & (F.col("shrout") > 0), F.col("vol") / F.col("shrout"))
    dollar = F.abs(F.col("prc")) * F.col("vol")
    ill = F.when(F.col("ret").isNotNull() & (dollar > 0), F.abs(F.col("ret")) / dollar * F.lit(1e6))
    return (
        df.withColumn("_turn", turn)
        .withColumn("_ill", ill)
        .withColumn("turnover", F.when(F.count("_turn").over(w) >= min_obs, F.avg("_turn").over(w)))
        .withColumn("illiq", F.when(F.count("_ill").over(w) >= min_obs, F.avg("_ill").over(w)))
        .drop("_turn", "_ill")
    )


def rolling_beta(
    df: DataFrame, y: str, x: str, entity: str = "permno", k: str = "k", window: int = 36, min_obs: int = 24
) -> DataFrame:
    """Trailing OLS slope of ``y`` on ``x`` (with intercept) over months ``[k - window + 1, k]``.

    Null below ``min_obs`` complete pairs or when ``x`` does not vary.
    """
    w = calendar_window(entity, k, -(window - 1), 0)
    return df.withColumn("n_obs", F.regr_count(y, x).over(w).cast("int")).withColumn(
        "beta", F.when(F.col("n_obs") >= min_obs, F.regr_slope(y, x).over(w))
    )


def running_valid_count(df: DataFrame, col: str, entity: str = "permno", k: str = "k", name: str = "n_hist") -> DataFrame:
    """Number of the entity's non-null ``col`` values up to and including this month."""
    return df.withColumn(name, F.count(col).over(calendar_window(entity, k, None, 0)))


def calendar_grid(df: DataFrame, entity: str, k: str) -> DataFrame:
    """One row per entity and month ordinal from its first to its last month present."""
    spans = df.groupBy(entity).agg(F.min(k).alias("_k0"), F.max(k).alias("_k1"))
    return spans.select(entity, F.explode(F.sequence(F.col("_k0"), F.col("_k1"))).alias(k))


def forward_fill(df: DataFrame, entity: str, k: str, cols: list[str]) -> DataFrame:
    """Carries each column's latest non-null value forward in entity time order."""
    w = Window.partitionBy(entity).orderBy(k).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in cols:
        df = df.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return df


def wealth_path(df: DataFrame, entity: str, time: str, ret: str) -> DataFrame:
    """Adds ``wealth = prod(1 + r)``, its running ``peak`` (from the first period) and ``drawdown``."""
    w = Window.partitionBy(entity).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("wealth", F.product(F.lit(1.0) + F.col(ret)).over(w))
        .withColumn("peak", F.max("wealth").over(w))
        .withColumn("drawdown", (F.col("wealth") - F.col("peak")) / F.col("peak"))
    )
