"""Small hand-made cases whose answers follow from the formulas, including odd rows (nulls, ties, repeats)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.functions.periods import six_month_ends_after
from panelspark.functions.values import market_equity, parse_return
from panelspark.models import folds as fl
from panelspark.operators import crosssection, funds, quantiles
from panelspark.operators.joins import asof_latest
from panelspark.plans.funds import up_persistence_frame

D = dt.date


def test_quarterly_compounding_and_minimum_rows(spark):
    rows = [("A", D(2020, 1, 31), 0.10), ("A", D(2020, 2, 29), -0.10), ("A", D(2020, 3, 31), 0.05),
            ("B", D(2020, 1, 31), 0.02), ("C", D(2020, 1, 31), None), ("C", D(2020, 2, 29), None)]
    df = spark.createDataFrame(rows, "fund_id string, date date, fund_ret double")
    out = {r.fund_id: r for r in funds.quarterly_compound(df, ["fund_id"], "date", ["fund_ret"], min_rows=2).collect()}
    assert math.isclose(out["A"].fund_ret, 0.0395, rel_tol=1e-12)
    assert "B" not in out
    assert out["C"].fund_ret == 0.0 and out["C"].n_months == 2


def test_latest_snapshot_is_strictly_before_quarter_end(spark):
    quarters = spark.createDataFrame([("F1", D(2020, 3, 31)), ("F1", D(2020, 9, 30))], "fund_id string, quarter date")
    holdings = spark.createDataFrame(
        [("F1", D(2019, 12, 31), 1, 1.0, 1.0), ("F1", D(2020, 3, 31), 2, 1.0, 1.0)],
        "fund_id string, report_date date, permno long, shares double, weight double",
    )
    got = {r.quarter: r.report_date for r in funds.snapshot_dates(quarters, holdings).collect()}
    assert got == {D(2020, 3, 31): D(2019, 12, 31), D(2020, 9, 30): D(2020, 3, 31)}


def test_holdings_return_and_unobserved_performance(spark):
    q = D(2020, 6, 30)
    fq = spark.createDataFrame([("F1", q, 0.08), ("F2", q, 0.01)], "fund_id string, quarter date, fund_ret_q double")
    holdings = spark.createDataFrame(
        [
            ("F1", D(2020, 3, 31), 1, 10.0, 1.5), ("F1", D(2020, 3, 31), 1, 5.0, 0.5),  # two lots of one stock
            ("F1", D(2020, 3, 31), 2, 1.0, 1.0), ("F1", D(2020, 3, 31), 2, 1.0, 1.0),  # an exact repeated line
            ("F1", D(2020, 3, 31), 3, 1.0, 1.0), ("F1", D(2020, 3, 31), None, 1.0, 9.0),
            ("F2", D(2020, 3, 31), 1, 1.0, 1.0), ("F2", D(2020, 3, 31), 2, 1.0, -1.0),
        ],
        "fund_id string, report_date date, permno long, shares double, weight double",
    )
    sq = spark.createDataFrame([(1, q, 0.10), (2, q, -0.05)], "permno long, quarter date, ret_q double")
    up = {r.fund_id: r for r in funds.unobserved_performance(fq, holdings, sq).collect()}
    assert math.isclose(up["F1"].holdings_ret, (2 * 0.10 + 1 * -0.05) / 3, rel_tol=1e-12)
    assert math.isclose(up["F1"].up, 0.08 - up["F1"].holdings_ret, rel_tol=1e-12)
    assert "F2" not in up  # weights sum to zero


@pytest.mark.parametrize(
    "values,expected",
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
        # Edges 1, 1, 1.6, 2.8: the repeated edge merges buckets and labels skip.
        ([1, 1, 1, 1, 2, 3, 4], [1, 1, 1, 1, 3, 4, 4]),
        # Edges 1, 1, 1, 2.
        ([1, 1, 1, 1, 2, 3], [1, 1, 1, 1, 2, 3]),
    ],
)
def test_quintile_buckets_merge_repeated_edges(spark, values, expected):
    df = spark.createDataFrame([(i, "t", float(v)) for i, v in enumerate(values)], "id int, t string, x double")
    got = [r.b for r in quantiles.period_buckets(df, "t", "x", 5, "b").orderBy("id").collect()]
    assert got == expected


def test_skip_repeated_edges_and_null_values(spark):
    df = spark.createDataFrame(
        [(i, "t", float(v)) for i, v in enumerate([1, 1, 1, 1, 2, 3, 4])] + [(99, "u", None), (100, "u", 1.0)],
        "id int, t string, x double",
    )
    out = quantiles.period_buckets(df, "t", "x", 5, "b", skip_repeated_edges=True).collect()
    assert all(r.t == "u" for r in out)
    assert {r.id: r.b for r in quantiles.period_buckets(df, "t", "x", 5, "b").collect()}[99] is None


def test_distributed_group_quantiles_equal_exact_percentiles(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), float(v)) for g in range(4) for v in np.round(rng.normal(size=37 + 50 * g), 2)]
    rows += [(0, -0.0), (0, 0.0), (3, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.01, 0.1, 0.5, 0.9, 0.99]
    got = {r.g: r.e for r in quantiles.group_edges(df, ["g"], "x", probs, "e").collect()}
    want = {r.g: r.e for r in df.groupBy("g").agg(F.percentile("x", F.array(*map(F.lit, probs))).alias("e")).collect()}
    for g in want:
        np.testing.assert_allclose(got[g], want[g], rtol=1e-12)


def test_walk_forward_fold_positions():
    periods = list(range(10))
    f = fl.expanding_folds(periods, n_splits=2, test_size=3)
    assert [(x.test_start, x.test_end) for x in f] == [(4, 6), (7, 9)]
    f = fl.expanding_folds(periods, n_splits=3, test_size=3, min_train_size=5)
    assert [(x.test_start, x.test_end) for x in f] == [(5, 7), (8, 9)]
    with pytest.raises(ValueError):
        fl.expanding_folds(periods, n_splits=4, test_size=3)
    eq = fl.equal_folds(list(range(20)), 8)
    assert [(x.test_start, x.n_train) for x in eq][:2] == [(4, 4), (6, 6)]


def test_persistence_t_statistic(spark):
    # Two quarters whose cross-sectional slopes are exactly 0.1 and 0.3.
    rows = []
    for q, slope in ((D(2020, 6, 30), 0.1), (D(2020, 9, 30), 0.3)):
        for i in range(25):
            rows.append((q, f"F{i}", slope * (i + 1.0)))
    base = [(D(2020, 3, 31), f"F{i}", float(i + 1)) for i in range(25)]
    # up_t = slope * up_{t-1} only holds when the lag is the previous quarter's value; build it explicitly.
    data, prev = [], {f"F{i}": float(i + 1) for i in range(25)}
    data += base
    for q, slope in ((D(2020, 6, 30), 0.1), (D(2020, 9, 30), 0.3)):
        for f, v in list(prev.items()):
            prev[f] = slope * v
            data.append((q, f, prev[f]))
    up = spark.createDataFrame(data, "quarter date, fund_id string, up double")
    r = up_persistence_frame(up).collect()[0]
    assert math.isclose(r.mean_slope, 0.2, rel_tol=1e-9)
    assert math.isclose(r.t_stat, 2.828427, rel_tol=1e-6) and r.n_quarters == 2 and r.persistent


def test_scalar_formulas(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 15), -10.0, 2000.0, "0.05"), (D(2020, 1, 31), None, 5.0, "C"), (D(2020, 2, 29), 3.0, None, "-99.0")],
        "d date, prc double, shrout double, ret string",
    )
    r = df.select(six_month_ends_after("d").alias("e"), market_equity().alias("me"), parse_return("ret").alias("r")).collect()
    assert [x.e for x in r] == [D(2020, 6, 30), D(2020, 7, 31), D(2020, 8, 31)]
    assert r[0].me == 20.0 and r[1].me is None and r[2].me is None
    assert [x.r for x in r] == [0.05, None, None]


def test_winsorize_keeps_nulls(spark):
    rows = [(1, float(v)) for v in range(101)] + [(1, None)]
    out = crosssection.winsorize(spark.createDataFrame(rows, "t int, x double"), "t", ["x"], 0.01).collect()
    vals = [r.x_w for r in out if r.x is not None]
    assert min(vals) == 1.0 and max(vals) == 99.0
    assert [r.x_w for r in out if r.x is None] == [None]


def test_asof_join_strict_and_inclusive(spark):
    left = spark.createDataFrame([(1, D(2020, 3, 31)), (1, D(2020, 6, 30)), (2, D(2020, 6, 30))], "k int, t date")
    right = spark.createDataFrame(
        [(1, D(2020, 3, 31), "a", None), (1, D(2020, 3, 31), "b", 5.0)], "k int, e date, tag string, v double"
    )
    inc = {(r.k, r.t): r.tag for r in asof_latest(left, right, "k", "t", "e", ["tag", "v"], tie_order=["tag"]).collect()}
    assert inc == {(1, D(2020, 3, 31)): "b", (1, D(2020, 6, 30)): "b", (2, D(2020, 6, 30)): None}
    strict = {(r.k, r.t): r.tag for r in asof_latest(left, right, "k", "t", "e", ["tag"], strict=True).collect()}
    assert strict[(1, D(2020, 3, 31))] is None and strict[(1, D(2020, 6, 30))] in ("a", "b")


def test_equal_edges_count_each_or_once(spark):
    # One stock sets all breakpoints of the month, so all nine edges are equal.
    df = spark.createDataFrame([(5.0,), (6.0,), (4.0,)], "me double").withColumn("e", F.array(*[F.lit(5.0)] * 9))
    each = df.select("me", quantiles.bucket_of("me", "e", merge_equal=False).alias("b"), quantiles.bucket_of("me", "e").alias("m")).collect()
    assert {r.me: (r.b, r.m) for r in each} == {5.0: (1, 1), 6.0: (10, 2), 4.0: (1, 1)}


def test_lowest_bucket_includes_both_ends(spark):
    rows = [(1, float(v)) for v in [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8]]
    got = quantiles.period_buckets(spark.createDataFrame(rows, "t int, v double"), "t", "v", closed_lowest=True).collect()
    # Ten percent steps fall on 1 (four times), 2, 3, ... 8; equal ones count once.
    assert {r.v: r.bucket for r in got} == {1.0: 1, 2.0: 1, 3.0: 2, 4.0: 3, 5.0: 4, 6.0: 5, 7.0: 6, 8.0: 7}
