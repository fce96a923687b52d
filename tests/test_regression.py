"""Grouped OLS and Newey-West regressions against direct NumPy computations."""

import math

import numpy as np

from panelspark.operators.regression import hac_ols, ols_by_group


def _nw(X, y, lags):
    n = len(y)
    xtx_inv = np.linalg.inv(X.T @ X)
    b = xtx_inv @ X.T @ y
    u = y - X @ b
    g = X * u[:, None]
    s = g.T @ g
    for l in range(1, lags + 1):
        gl = g[l:].T @ g[:-l]
        s += (1 - l / (lags + 1)) * (gl + gl.T)
    v = xtx_inv @ s @ xtx_inv
    return b, np.sqrt(np.diag(v))


def test_grouped_ols_and_hac(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        for t in range(40 + 10 * g):
            x1, x2 = (float(v) for v in rng.normal(size=2))
            y = float(0.01 * g + 0.5 * x1 - 0.2 * x2 + rng.normal(scale=0.1))
            rows.append((g, t, y, x1, x2))
    rows.append((0, 999, None, 1.0, 1.0))  # an incomplete row is ignored
    rows.append((9, 0, 1.0, 1.0, 1.0))  # a group below the minimum gives nothing
    df = spark.createDataFrame(rows, "g int, t int, y double, x1 double, x2 double")
    ols = {r.g: r for r in ols_by_group(df, ["g"], "y", ["x1", "x2"], min_obs=12).collect()}
    hac = {(r.g, r.term): r for r in hac_ols(df, ["g"], "t", "y", ["x1", "x2"], max_lags=4, min_obs=12).collect()}
    assert set(ols) == {0, 1, 2}
    for g in range(3):
        sub = [r for r in rows if r[0] == g and r[2] is not None]
        X = np.column_stack([np.ones(len(sub)), [r[3] for r in sub], [r[4] for r in sub]])
        y = np.array([r[2] for r in sub])
        b, se = _nw(X, y, 4)
        np.testing.assert_allclose([ols[g].intercept, ols[g].b_x1, ols[g].b_x2], b, rtol=1e-9, atol=1e-12)
        for i, term in enumerate(["intercept", "x1", "x2"]):
            r = hac[(g, term)]
            assert math.isclose(r.coef, b[i], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(r.se, se[i], rel_tol=1e-9)
            assert math.isclose(r.p_value, math.erfc(abs(b[i] / se[i]) / math.sqrt(2)), rel_tol=1e-9)
        resid = y - X @ b
        r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
        assert math.isclose(ols[g].r2, r2, rel_tol=1e-8)
