"""Regressions as Spark jobs.

Grouped OLS is computed from cross-product sums: one grouped aggregation
(map-side combined, so a group of any size never sits in one task) produces
``X'X``, ``X'y`` and ``y'y`` per group, and a vectorised NumPy solve runs over
that small moments table with ``mapInPandas``.

Newey-West standard errors need each series' residuals in time order. They
run per series with ``applyInPandas``; a series is one portfolio's or fund's
history, whose length is bounded by the calendar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _moment_names(k: int) -> tuple[list[tuple[int, int]], list[int]]:
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    return pairs, list(range(k))


def ols_by_group(df: DataFrame, by: Sequence[str], y: str, xs: Sequence[str], min_obs: int = 1) -> DataFrame:
    """OLS with intercept of ``y`` on ``xs`` per group, over rows where all are non-null.

    Returns ``by``, ``intercept``, one ``b_<x>`` per regressor, ``r2`` and
    ``n``. Groups below ``min_obs`` rows are dropped. Singular designs use
    the pseudo-inverse (minimum-norm solution).
    """
    by = list(by)
    xs = list(xs)
    cols = ["_one"] + xs
    k = len(cols)
    complete = F.col(y).isNotNull()
    for x in xs:
        complete = complete & F.col(x).isNotNull()
    d = df.where(complete).withColumn("_one", F.lit(1.0))
    pairs, _ = _moment_names(k)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"xx_{i}_{j}") for i, j in pairs]
    aggs += [F.sum(F.col(cols[i]) * F.col(y)).alias(f"xy_{i}") for i in range(k)]
    aggs += [F.sum(F.col(y) * F.col(y)).alias("yy"), F.sum(F.col(y)).alias("sy")]
    moments = d.groupBy(*by).agg(*aggs).where(F.col("n") >= min_obs)

    out_fields = [moments.schema[c] for c in by] + [T.StructField("intercept", T.DoubleType())]
    out_fields += [T.StructField(f"b_{x}", T.DoubleType()) for x in xs]
    out_fields += [T.StructField("r2", T.DoubleType()), T.StructField("n", T.LongType())]
    schema = T.StructType(out_fields)

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            m = len(pdf)
            xtx = np.zeros((m, k, k))
            for i, j in pairs:
                v = pdf[f"xx_{i}_{j}"].to_numpy(dtype=float)
                xtx[:, i, j] = v
                xtx[:, j, i] = v
            xty = np.stack([pdf[f"xy_{i}"].to_numpy(dtype=float) for i in range(k)], axis=1)
            beta = np.einsum("mij,mj->mi", np.linalg.pinv(xtx), xty)
            n = pdf["n"].to_numpy(dtype=float)
            yy = pdf["yy"].to_numpy(dtype=float)
            sy = pdf["sy"].to_numpy(dtype=float)
            sse = yy - 2 * np.einsum("mi,mi->m", beta, xty) + np.einsum("mi,mij,mj->m", beta, xtx, beta)
            sst = yy - sy * sy / n
            with np.errstate(divide="ignore", invalid="ignore"):
                r2 = np.where(sst > 0, 1.0 - sse / sst, np.nan)
            res = pdf[by].copy()
            res["intercept"] = beta[:, 0]
            for idx, x in enumerate(xs, start=1):
                res[f"b_{x}"] = beta[:, idx]
            res["r2"] = r2
            res["n"] = pdf["n"].astype("int64")
            yield res

    return moments.mapInPandas(solve, schema)


def hac_ols(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    y: str,
    xs: Sequence[str],
    max_lags: int = 4,
    min_obs: int = 12,
) -> DataFrame:
    """OLS with intercept and Newey-West (Bartlett kernel) standard errors, per time series.

    Rows with any null are dropped; the rest are ordered by ``time`` and lags
    count rows. ``S = G0 + sum_l (1 - l/(L+1)) (G_l + G_l')``,
    ``V = (X'X)^-1 S (X'X)^-1``, no small-sample correction, two-sided normal
    p-values. Returns one row per series and coefficient (``term`` is
    ``intercept`` or the regressor name) with ``coef``, ``se``, ``t_stat``,
    ``p_value``, ``n`` and ``r2``; series below ``min_obs`` rows give none.
    """
    by = list(by)
    xs = list(xs)
    complete = F.col(y).isNotNull()
    for x in xs:
        complete = complete & F.col(x).isNotNull()
    d = df.where(complete).select(*by, time, y, *xs)
    fields = [d.schema[c] for c in by] + [
        T.StructField("term", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("t_stat", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("r2", T.DoubleType()),
    ]
    schema = T.StructType(fields)
    terms = ["intercept"] + xs

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        n = len(pdf)
        if n < min_obs:
            return pd.DataFrame(columns=[f.name for f in fields])
        X = np.column_stack([np.ones(n)] + [pdf[x].to_numpy(dtype=float) for x in xs])
        yv = pdf[y].to_numpy(dtype=float)
        xtx_inv = np.linalg.pinv(X.T @ X)
        beta = xtx_inv @ X.T @ yv
        u = yv - X @ beta
        g = X * u[:, None]
        s = g.T @ g
        for lag in range(1, max_lags + 1):
            if lag >= n:
                break
            w = 1.0 - lag / (max_lags + 1.0)
            gl = g[lag:].T @ g[:-lag]
            s += w * (gl + gl.T)
        v = xtx_inv @ s @ xtx_inv
        se = np.sqrt(np.clip(np.diag(v), 0.0, None))
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(se > 0, beta / se, np.nan)
        p = [math.erfc(abs(tv) / math.sqrt(2.0)) if np.isfinite(tv) else np.nan for tv in t]
        sst = float(((yv - yv.mean()) ** 2).sum())
        r2 = 1.0 - float(u @ u) / sst if sst > 0 else np.nan
        key = {c: pdf[c].iloc[0] for c in by}
        rows = [{**key, "term": terms[i], "coef": beta[i], "se": se[i], "t_stat": t[i], "p_value": p[i], "n": n, "r2": r2}
                for i in range(len(terms))]
        return pd.DataFrame(rows, columns=[f.name for f in fields])

    if by:
        return d.groupBy(*by).applyInPandas(fit, schema)
    return d.withColumn("_series", F.lit(0)).groupBy("_series").applyInPandas(
        lambda pdf: fit(pdf.drop(columns=["_series"])), schema
    )


def significance_stars(t: str) -> F.Column:
    """'***', '**', '*' when ``|t|`` exceeds 2.576, 1.96 and 1.645; '' otherwise."""
    a = F.abs(F.col(t))
    return F.when(a > 2.576, "***").when(a > 1.96, "**").when(a > 1.645, "*").otherwise("")
