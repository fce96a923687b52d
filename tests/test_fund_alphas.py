"""Alphas of the fund study against a plain double loop, and the tables that the whole study writes."""

import datetime as dt
import math

import numpy as np
import pytest

from checking import compare_with_sql
from panelspark.plans import funds

FACTORS = ["mkt", "smb", "hml", "mom"]


def plain_alpha(y, factors, lags=4):
    """Intercept, its Newey-West t-statistic and R2, summed pair by pair over all quarters."""
    x = np.column_stack((np.ones(len(y)), factors))
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = y - x @ beta
    middle = np.zeros((x.shape[1], x.shape[1]))
    for s in range(len(y)):
        for t in range(len(y)):
            middle += max(0.0, 1 - abs(s - t) / (lags + 1)) * errors[s] * errors[t] * np.outer(x[s], x[t])
    inverse = np.linalg.inv(x.T @ x)
    return beta[0], beta[0] / math.sqrt((inverse @ middle @ inverse)[0, 0]), 1 - errors @ errors / ((y - y.mean()) ** 2).sum()


@pytest.fixture(scope="module")
def quarters():
    return [dt.date(2010 + i // 4, 3 * (i % 4) + 3, 28) for i in range(30)]


@pytest.fixture(scope="module")
def factor_values():
    return np.random.default_rng(8).normal(0.01, 0.05, (30, 4))


@pytest.fixture
def factor_table(spark, quarters, factor_values):
    rows = [(q, *map(float, f)) for q, f in zip(quarters, factor_values)]
    rows[5] = (quarters[5], None, 0.1, 0.1, 0.1)  # this quarter cannot be used
    return spark.createDataFrame(rows, "quarter date, mkt double, smb double, hml double, mom double")


def test_long_short_alpha(spark, quarters, factor_values, factor_table):
    y = 0.02 + factor_values @ [0.5, -0.2, 0.1, 0.3] + np.random.default_rng(9).normal(0, 0.02, 30)
    spreads = spark.createDataFrame([(q, float(v)) for q, v in zip(quarters, y)], "quarter date, ls_return double")
    (row,) = funds.up_alpha_frame(spreads, factor_table).collect()
    used = np.arange(30) != 5
    alpha, t, r2 = plain_alpha(y[used], factor_values[used])
    assert np.allclose([row.alpha, row.alpha_annual, row.t_stat, row.r2], [alpha, 4 * alpha, t, r2], rtol=1e-9)
    assert row.n == 29 and row.stars == "***" and math.isclose(row.p_value, math.erfc(abs(t) / math.sqrt(2)), rel_tol=1e-9)
    assert funds.up_alpha_frame(spreads.orderBy("quarter").limit(12), factor_table).count() == 0  # eleven usable quarters


def test_quintile_alphas(spark, quarters, factor_values, factor_table):
    returns = np.random.default_rng(10).normal(0.01, 0.05, (30, 5))
    rows = [(q, k + 1, float(returns[i, k])) for i, q in enumerate(quarters) for k in range(5) if k < 4 or i < 9]
    series = spark.createDataFrame(rows, "quarter date, quintile int, ret double")
    found = {r.quintile: r for r in funds.up_quintile_alphas_frame(series, factor_table).collect()}
    assert sorted(found) == [1, 2, 3, 4]  # the fifth has too few quarters
    used = np.arange(30) != 5
    for k, row in found.items():
        alpha, t, _ = plain_alpha(returns[used, k - 1], factor_values[used])
        assert np.allclose([row.alpha, row.t_stat], [alpha, t], rtol=1e-9) and row.n == 29


def test_study_writes_the_tables_of_the_single_jobs(spark, data_root):
    data_dir = f"{data_root}/sf0.1"  # smaller tables have too few funds per quarter
    written = {r.result: r for r in funds.unobserved_performance_study(spark, data_dir).collect()}
    assert set(written) == {"up_panel", "long_short", "alpha", "quintile_series", "quintile_profile", "persistence"}
    for name, sql, keys in (
        ("long_short", funds.UP_LONG_SHORT_SQL, ["quarter"]), ("quintile_profile", funds.UP_QUINTILE_PROFILE_SQL, ["quintile"]),
        ("persistence", funds.UP_PERSISTENCE_SQL, []),
    ):
        table = spark.read.parquet(written[name].path)
        assert written[name].n_rows == table.count() > 0
        assert compare_with_sql(table, sql, data_dir, keys) == []
