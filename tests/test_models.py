"""Boosting engine and Shapley attributions against brute-force definitions on small made-up panels."""

import datetime as dt
import itertools
import math
import pickle

import numpy as np
import pytest
from panelspark.models.boosting import BoostParams, FoldBooster, predict_values

FEATS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(3)
    rows = []
    for pos in range(12):
        for i in range(60):
            x = rng.normal(size=4)
            # Planted signal: an interaction and a threshold effect.
            y = float((1.0 if x[0] > 0 else -1.0) + 0.5 * x[1] * x[2] + rng.normal(scale=0.1))
            rows.append((i, dt.date(2020, 1, 1) + dt.timedelta(days=31 * pos), pos, y, *[float(v) for v in x]))
    return spark.createDataFrame(rows, "option_id long, date date, pos int, y double, a double, b double, c double, d double")


def _fit(panel, **params):
    booster = FoldBooster(panel, FEATS, {1: (0, 10), 2: (0, 12)}, BoostParams(**params))
    models, _ = booster.fit()
    return booster, models


@pytest.mark.parametrize("policy", [
    dict(n_rounds=15, learning_rate=0.3, max_depth=3),
    dict(n_rounds=15, learning_rate=0.3, max_depth=None, max_leaves=6, min_child_rows=20, reg_lambda=1.0),
])
def test_boosting_learns_planted_signal(spark, panel, policy):
    booster, models = _fit(panel, **policy)
    pdf = panel.toPandas()
    x, y = pdf[FEATS].to_numpy(), pdf["y"].to_numpy()
    for fold, (a, b) in booster.folds.items():
        pred = booster.base[fold] + sum(predict_values(x, t) for t in models[fold])
        train = (pdf["pos"] >= a) & (pdf["pos"] < b)
        assert np.isfinite(pred).all()
        assert ((y - pred)[train] ** 2).mean() < 0.5 * ((y - y[train].mean())[train] ** 2).mean()
        for t in models[fold]:
            leaves = [i for i, f in enumerate(t.feature) if f < 0]
            if policy.get("max_leaves"):
                assert len(leaves) <= policy["max_leaves"]
                assert min(t.cover[i] for i in leaves) >= policy["min_child_rows"]
            else:
                assert max(_depth(t, i) for i in leaves) <= policy["max_depth"]


def test_boosting_does_not_depend_on_partitions(spark, panel):
    common = dict(n_rounds=4, learning_rate=0.3, max_depth=3)
    booster, one = _fit(panel, **common)
    _, several = _fit(panel, rows_per_partition=100, **common)
    for fold in one:
        for a, b in zip(one[fold], several[fold]):
            assert a.feature == b.feature and a.bin == b.bin
            assert np.allclose(a.value, b.value, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("policy", [dict(max_depth=3), dict(max_depth=None, max_leaves=8, min_child_rows=5)])
def test_small_folds_are_trained_without_a_job_per_tree(spark, panel, policy):
    spark.sparkContext.setJobGroup("boosting", "small folds")
    _fit(panel, n_rounds=30, learning_rate=0.3, **policy)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < 15


def test_adding_up_equal_rows_changes_no_model(spark, panel):
    """65 bins of one feature are fewer than the rows, so that rows in one bin are added up; with room for 50 rows only, they are not."""
    models = []
    for most in (1000, 50):
        booster = FoldBooster(panel, ["a"], {1: (0, 10), 2: (0, 12)}, BoostParams(n_rounds=12, max_leaves=6, max_depth=None, rows_per_partition=most))
        models.append(booster.fit()[0])
    for fold in models[0]:
        for a, b in zip(models[0][fold], models[1][fold], strict=True):
            assert a.feature == b.feature and a.bin == b.bin and a.cover == b.cover
            assert np.allclose(a.value, b.value, rtol=1e-9, atol=1e-12)


def test_large_folds_send_splits_instead_of_sums(spark, panel, monkeypatch):
    sent = []
    find = FoldBooster._find_splits

    def watched(*args):
        found = find(*args)
        sent.extend(len(pickle.dumps(split)) for split in found.values())
        return found

    monkeypatch.setattr(FoldBooster, "_find_splits", watched)
    _fit(panel, n_rounds=2, max_depth=3, rows_per_partition=100)
    assert sent and max(sent) < 1000  # the sums of one node take 4 features x 65 bins x 16 bytes


def _depth(t, node):
    parents = {c: p for p, (l, r) in enumerate(zip(t.left, t.right)) for c in (l, r) if c >= 0}
    d = 0
    while node in parents:
        node, d = parents[node], d + 1
    return d


def _cond_expectation(x, subset, feature, threshold, left, right, value, cover, node=0):
    if feature[node] < 0:
        return value[node]
    f = feature[node]
    if f in subset:
        nxt = left[node] if x[f] <= threshold[node] else right[node]
        return _cond_expectation(x, subset, feature, threshold, left, right, value, cover, nxt)
    l, r = left[node], right[node]
    return (cover[l] * _cond_expectation(x, subset, feature, threshold, left, right, value, cover, l)
            + cover[r] * _cond_expectation(x, subset, feature, threshold, left, right, value, cover, r)) / cover[node]


def exact_attributions(x, predict, background):
    """Shapley values of one row by all coalitions."""
    m = len(x)

    def v(s):
        mixed = background.copy()
        mixed[:, list(s)] = x[list(s)]
        return predict(mixed).mean()

    weight = lambda k: math.factorial(k) * math.factorial(m - 1 - k) / math.factorial(m)
    return np.array([
        sum(weight(k) * (v({*s, i}) - v(s)) for k in range(m) for s in itertools.combinations([j for j in range(m) if j != i], k))
        for i in range(m)
    ])
