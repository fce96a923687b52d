"""Walk-forward linear models against row-level NumPy solutions of the same objectives."""

import numpy as np
import pytest

from panelspark.models import folds as fl
from panelspark.models import linear
from panelspark.plans import modeling
from panelspark.plans.common import OPTION_FEATURES, complete_option_panel


def _lasso_rows(z, y, alpha, l1_ratio, iters=20000):
    m = len(y)
    yc = y - y.mean()
    w = np.zeros(z.shape[1])
    col_sq = (z * z).sum(axis=0) / m
    resid = yc.copy()
    for _ in range(iters):
        old = w.copy()
        for j in range(z.shape[1]):
            if col_sq[j] == 0:
                continue
            resid += z[:, j] * w[j]
            rho = z[:, j] @ resid / m
            w[j] = np.sign(rho) * max(abs(rho) - alpha * l1_ratio, 0) / (col_sq[j] + alpha * (1 - l1_ratio))
            resid -= z[:, j] * w[j]
        if np.abs(w - old).max() < 1e-14:
            break
    return w


def _pls_rows(z, y, a):
    x = z.copy()
    yc = y - y.mean()
    ws, ps, qs = [], [], []
    for _ in range(a):
        w = x.T @ yc
        w /= np.linalg.norm(w)
        t = x @ w
        p = x.T @ t / (t @ t)
        q = yc @ t / (t @ t)
        x = x - np.outer(t, p)
        yc = yc - q * t
        ws.append(w), ps.append(p), qs.append(q)
    W, P = np.column_stack(ws), np.column_stack(ps)
    return W @ np.linalg.solve(P.T @ W, np.array(qs))


@pytest.fixture(scope="module")
def fold_data(spark, sf001):
    panel = complete_option_panel(spark, sf001).toPandas()
    periods = sorted(panel["date"].unique())
    folds = fl.equal_folds(periods, modeling.N_SPLITS)
    return panel, folds


@pytest.mark.parametrize("name", ["lasso", "enet", "pcr", "pls"])
def test_walk_forward_linear_matches_row_solution(spark, sf001, fold_data, name):
    panel, folds = fold_data
    job = {
        "lasso": modeling.lasso_walk_forward,
        "enet": modeling.elastic_net_walk_forward,
        "pcr": modeling.pcr_walk_forward,
        "pls": modeling.pls_walk_forward,
    }[name]
    got = job(spark, sf001).toPandas().set_index(["option_id", "date"]).sort_index()
    expected = []
    for f in folds:
        tr = panel[(panel.date >= f.train_start) & (panel.date <= f.train_end)]
        te = panel[(panel.date >= f.test_start) & (panel.date <= f.test_end)]
        x = tr[OPTION_FEATURES].to_numpy(float)
        mu, sd = x.mean(axis=0), x.std(axis=0)
        sd_safe = np.where(sd > 0, sd, 1.0)
        z = np.where(sd > 0, (x - mu) / sd_safe, 0.0)
        y = tr["ret"].to_numpy(float)
        if name == "lasso":
            w = _lasso_rows(z, y, modeling.PENALTY, 1.0)
        elif name == "enet":
            w = _lasso_rows(z, y, modeling.PENALTY, modeling.ENET_L1_RATIO)
        elif name == "pcr":
            u, s, vt = np.linalg.svd(z - z.mean(axis=0), full_matrices=False)
            v = vt[: modeling.N_COMPONENTS].T
            t = z @ v
            w = v @ np.linalg.lstsq(t - t.mean(axis=0), y - y.mean(), rcond=None)[0]
        else:
            w = _pls_rows(z, y, modeling.N_COMPONENTS)
        zt = np.where(sd > 0, (te[OPTION_FEATURES].to_numpy(float) - mu) / sd_safe, 0.0)
        pred = y.mean() + zt @ w
        expected.append(te.assign(exp=pred, fold_exp=f.fold)[["option_id", "date", "exp", "fold_exp"]])
    import pandas as pd

    exp = pd.concat(expected).set_index(["option_id", "date"]).sort_index()
    assert len(got) == len(exp)
    assert (got.index == exp.index).all()
    assert (got["fold"].to_numpy() == exp["fold_exp"].to_numpy()).all()
    np.testing.assert_allclose(got["prediction"].to_numpy(), exp["exp"].to_numpy(), rtol=1e-6, atol=1e-9)


def test_moment_combination_equals_pooled_moments():
    rng = np.random.default_rng(0)
    parts, rows = [], []
    for n in (3, 7, 1, 12):
        x = rng.normal(size=(n, 3)) + rng.normal(size=3) * 5
        rows.append(x)
        mu = x.mean(axis=0)
        parts.append(linear.Moments(float(n), mu, (x - mu).T @ (x - mu)))
    allx = np.vstack(rows)
    got = linear.combine(parts)
    np.testing.assert_allclose(got.mean, allx.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(got.comoment, (allx - allx.mean(axis=0)).T @ (allx - allx.mean(axis=0)), rtol=1e-10)


def test_constant_feature_gets_no_weight(spark):
    rng = np.random.default_rng(0)
    rows = [(month, 0.1, float(x), float(2 * x)) for month, size in enumerate([7, 31, 12]) for x in rng.normal(size=size)]
    df = spark.createDataFrame(rows, "date int, flat double, x double, y double")
    m = linear.combine(list(linear.collect_moments(linear.monthly_moments(df, ["flat", "x"], "y"), 2).values()))
    assert m.comoment[0, 0] == 0.0 and m.mean[0] == 0.1
    for fit in (lambda: linear.partial_least_squares(m, 2), lambda: linear.principal_component_regression(m, 2), lambda: linear.elastic_net(m, 0.0)):
        coef = fit().coef
        assert coef[0] == 0.0 and abs(coef[1] - 2) < 1e-6
