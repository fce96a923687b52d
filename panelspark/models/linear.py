"""Linear return models fitted exactly from distributed co-moments.

One grouped aggregation over the panel gives, for every month, the row
count, the means of the features and the target, and their co-moment matrix
(``covar_pop * n``, Spark's numerically stable online form). The training
statistics of any set of months follow by the pairwise combination rule

    n = sum n_t,  mu = sum n_t mu_t / n,
    M = sum M_t + sum n_t (mu_t - mu)(mu_t - mu)'

so all walk-forward folds are fitted from one pass over the data, and no
training row is ever copied per fold or sent to the driver: only the
calendar-sized table of monthly moments is.

Features are standardised with the training mean and population standard
deviation (a feature with zero spread is held at zero). On standardised
features the estimators solve:

- lasso / elastic net: ``(1/2m)||y - b - Zw||^2 + a(r|w|_1 + (1-r)/2 |w|^2)``
  by cyclic coordinate descent on the correlation matrix (exact to the
  optimiser tolerance);
- principal component regression: OLS on the top principal components of
  the training features;
- partial least squares (one target): the kernel algorithm of Dayal and
  MacGregor (1997) on ``Z'Z`` and ``Z'y``.

Every fit is returned as raw-feature coefficients ``c`` and an intercept, so
predictions are one column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: float
    mean: np.ndarray  # features then target
    comoment: np.ndarray  # (k+1) x (k+1), centred cross products
    low: np.ndarray | None = None  # smallest and largest values, where known
    high: np.ndarray | None = None


@dataclass
class LinearFit:
    intercept: float
    coef: np.ndarray  # raw-feature coefficients
    mean: np.ndarray  # training feature means
    scale: np.ndarray  # training population std (0 for constant features)
    y_mean: float


def monthly_moments(df: DataFrame, features: Sequence[str], target: str, time: str = "date") -> DataFrame:
    """Per-period count, means and co-moments of ``features + [target]`` (one row per period)."""
    cols = list(features) + [target]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    aggs += [f(c).alias(f"{name}_{i}") for i, c in enumerate(cols) for name, f in (("low", F.min), ("high", F.max))]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append((F.covar_pop(cols[i], cols[j]) * F.count(F.lit(1))).alias(f"c_{i}_{j}"))
    return df.groupBy(time).agg(*aggs)


def collect_moments(moments: DataFrame, k: int, time: str = "date") -> dict:
    """Period -> Moments, from the calendar-sized moments table."""
    out = {}
    for r in moments.collect():
        mean = np.array([r[f"m_{i}"] for i in range(k + 1)], dtype=float)
        c = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                v = r[f"c_{i}_{j}"] or 0.0
                c[i, j] = c[j, i] = v
        low, high = (np.array([r[f"{name}_{i}"] for i in range(k + 1)], dtype=float) for name in ("low", "high"))
        out[r[time]] = Moments(float(r["n"]), mean, c, low, high)
    return out


def combine(parts: Sequence[Moments]) -> Moments:
    """Moments of all parts together.

    A column whose smallest and largest values are equal gets exactly zero
    spread: the parts' means of a constant differ by rounding, which would
    otherwise leave a tiny spread to divide by.
    """
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    com = sum(p.comoment for p in parts)
    for p in parts:
        d = p.mean - mean
        com = com + p.n * np.outer(d, d)
    if any(p.low is None for p in parts):
        return Moments(n, mean, com)
    low, high = np.min([p.low for p in parts], axis=0), np.max([p.high for p in parts], axis=0)
    varies = low != high
    return Moments(n, np.where(varies, mean, low), com * np.outer(varies, varies), low, high)


def _standardised(m: Moments):
    k = len(m.mean) - 1
    cov = m.comoment / m.n
    sd = np.sqrt(np.clip(np.diag(cov)[:k], 0.0, None))
    active = sd > 0
    inv = np.where(active, 1.0 / np.where(active, sd, 1.0), 0.0)
    gram = cov[:k, :k] * np.outer(inv, inv)  # covariance of standardised features
    cy = cov[:k, k] * inv  # covariance of standardised features with the target
    return gram, cy, sd, inv, active


def _to_raw(w_std: np.ndarray, m: Moments, sd: np.ndarray, inv: np.ndarray) -> LinearFit:
    k = len(m.mean) - 1
    coef = w_std * inv
    intercept = m.mean[k] - float(coef @ m.mean[:k])
    return LinearFit(intercept, coef, m.mean[:k].copy(), sd, float(m.mean[k]))


def elastic_net(m: Moments, alpha: float, l1_ratio: float = 1.0, tol: float = 1e-13, max_iter: int = 100000) -> LinearFit:
    """Coordinate descent for ``1/2 w'Gw - c'w + a r |w|_1 + a (1-r)/2 |w|^2`` on standardised features."""
    gram, cy, sd, inv, active = _standardised(m)
    k = len(cy)
    w = np.zeros(k)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(k):
            if not active[j]:
                continue
            rho = cy[j] - gram[j] @ w + gram[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (gram[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return _to_raw(w, m, sd, inv)


def principal_component_regression(m: Moments, n_components: int = 5) -> LinearFit:
    """OLS of the target on the top principal components of the standardised training features."""
    gram, cy, sd, inv, active = _standardised(m)
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(vals)[::-1]
    a = min(n_components, int(active.sum()), int(m.n))
    vals, vecs = vals[order][:a], vecs[:, order][:, :a]
    keep = vals > 1e-12 * max(vals.max(initial=0.0), 1e-300)
    vals, vecs = vals[keep], vecs[:, keep]
    w = vecs @ ((vecs.T @ cy) / vals)
    return _to_raw(w, m, sd, inv)


def partial_least_squares(m: Moments, n_components: int = 5) -> LinearFit:
    """Single-target PLS by the kernel algorithm on the standardised training cross products."""
    gram, cy, sd, inv, active = _standardised(m)
    k = len(cy)
    a = min(n_components, int(active.sum()), int(m.n))
    xy = cy.copy()
    rs, ps, qs = [], [], []
    scale = max(np.abs(cy).max(initial=0.0), 1e-300)
    for _ in range(a):
        norm = np.linalg.norm(xy)
        if norm <= 1e-12 * scale:
            break
        wv = xy / norm
        r = wv.copy()
        for rj, pj in zip(rs, ps):
            r = r - (pj @ wv) * rj
        tt = float(r @ gram @ r)
        if tt <= 0:
            break
        p = gram @ r / tt
        q = float(r @ xy) / tt
        xy = xy - tt * p * q
        rs.append(r)
        ps.append(p)
        qs.append(q)
    w = np.zeros(k) if not rs else np.column_stack(rs) @ np.array(qs)
    return _to_raw(w, m, sd, inv)


def fit_folds(moments: dict, folds, fit) -> dict[int, LinearFit]:
    """Fits ``fit(Moments)`` on each fold's training months."""
    out = {}
    for f in folds:
        parts = [m for p, m in moments.items() if f.train_start <= p <= f.train_end]
        out[f.fold] = fit(combine(parts))
    return out


def coefficient_table(spark, fits: dict[int, LinearFit], features: Sequence[str]) -> DataFrame:
    """One row per fold with the intercept and raw coefficients (as many rows as folds)."""
    rows = [(fold, float(f.intercept), *[float(c) for c in f.coef]) for fold, f in fits.items()]
    schema = "fold int, _b0 double, " + ", ".join(f"_c_{i} double" for i in range(len(features)))
    return spark.createDataFrame(rows, schema)


def linear_prediction(features: Sequence[str]) -> Column:
    expr = F.col("_b0")
    for i, c in enumerate(features):
        expr = expr + F.col(f"_c_{i}") * F.col(c)
    return expr


def predict_folds(test_rows: DataFrame, fits: dict[int, LinearFit], features: Sequence[str]) -> DataFrame:
    """Adds ``prediction`` to test rows tagged with ``fold``; the coefficient table has one row per fold."""
    coefs = coefficient_table(test_rows.sparkSession, fits, features)
    out = test_rows.join(F.broadcast(coefs), ["fold"], "inner").withColumn("prediction", linear_prediction(features))
    return out.drop("_b0", *[f"_c_{i}" for i in range(len(features))])
