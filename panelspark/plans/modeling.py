"""Walk-forward return prediction on the option panel: fold tables, in-fold
preprocessing and the linear models, each refitted on every fold's training
months and scored on its test months.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.models import folds as fl
from panelspark.models import linear
from panelspark.models.boosting import BoostParams, FoldBooster
from panelspark.models.concurrent import run_concurrently
from panelspark.models.fold_medians import fold_medians
from panelspark.models.forest import forest_walk_forward
from panelspark.models.network import FoldNetwork, NetworkParams, network_predictions
from panelspark.models.registry import (
    BESTFIRST_PARAMS, DEPTHWISE_L2_PARAMS, ENET_L1_RATIO, GBM_PARAMS, LINEAR_MODELS, N_COMPONENTS, N_TREES, NETWORK_HIDDEN, NETWORK_MAX_STEPS, PENALTY,
)
from panelspark.plans.common import OPTION_FEATURES, complete_option_panel, option_panel, table
from panelspark.session import output_path
from panelspark.sources.sinks import write_parquet
from panelspark.sources.tables import table_path

# Walk-forward settings of the option study.
N_SPLITS = 8
# Settings of the stand-alone fold tables.
EXPANDING_SPLITS = 5
EXPANDING_TEST_SIZE = 12
ROLLING_TRAIN_WINDOW = 120
ROLLING_TEST_WINDOW = 1
IMPUTED_FEATURES = ["iv", "gamma", "vega"]

_FOLD_COLUMNS = ["fold", "train_start", "train_end", "test_start", "test_end", "n_train_periods", "n_test_periods"]


def _raw_periods(spark: SparkSession, data_dir: str) -> list:
    return fl.distinct_periods(table(spark, data_dir, "option_months"))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window folds with 12-month test blocks over the option panel's months."""
    folds = fl.expanding_folds(_raw_periods(spark, data_dir), EXPANDING_SPLITS, EXPANDING_TEST_SIZE)
    return fl.fold_table(spark, folds)


def equal_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight expanding folds with equal test blocks sized from the number of months."""
    return fl.fold_table(spark, fl.equal_folds(_raw_periods(spark, data_dir), N_SPLITS))


def rolling_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 120-month training window moving one month per fold, each testing the next month."""
    folds = fl.rolling_folds(_raw_periods(spark, data_dir), ROLLING_TRAIN_WINDOW, ROLLING_TEST_WINDOW)
    return fl.fold_table(spark, folds).select("fold", "train_start", "train_end", "test_start", "test_end")


def _fold_sql(start_expr: str, size_expr: str, count: str) -> str:
    return f"""
WITH p AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM (SELECT DISTINCT date FROM option_months)),
n AS (SELECT count(*) AS n FROM p),
f AS (
  SELECT i AS fold, {start_expr} + (i - 1) * {size_expr} AS t0, least({start_expr} + i * {size_expr}, n) - 1 AS t1
  FROM n, range(1, {count} + 1) r(i)
)
SELECT CAST(fold AS INTEGER) AS fold, (SELECT min(date) FROM p) AS train_start,
       (SELECT date FROM p WHERE pos = t0 - 1) AS train_end,
       (SELECT date FROM p WHERE pos = t0) AS test_start, (SELECT date FROM p WHERE pos = t1) AS test_end,
       CAST(t0 AS INTEGER) AS n_train_periods, CAST(t1 - t0 + 1 AS INTEGER) AS n_test_periods
FROM f, n WHERE t0 < n"""


EXPANDING_FOLDS_SQL = _fold_sql(f"(n - {EXPANDING_SPLITS} * {EXPANDING_TEST_SIZE})", str(EXPANDING_TEST_SIZE), str(EXPANDING_SPLITS))
EQUAL_FOLDS_SQL = _fold_sql(f"(n - {N_SPLITS} * (n // {N_SPLITS + 1}))", f"(n // {N_SPLITS + 1})", str(N_SPLITS))

ROLLING_FOLDS_SQL = f"""
WITH p AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM (SELECT DISTINCT date FROM option_months)),
n AS (SELECT count(*) AS n FROM p)
SELECT CAST(a.pos + 1 AS INTEGER) AS fold, a.date AS train_start, b.date AS train_end, c.date AS test_start, d.date AS test_end
FROM p a JOIN p b ON b.pos = a.pos + {ROLLING_TRAIN_WINDOW - 1}
JOIN p c ON c.pos = a.pos + {ROLLING_TRAIN_WINDOW}
JOIN p d ON d.pos = a.pos + {ROLLING_TRAIN_WINDOW + ROLLING_TEST_WINDOW - 1}"""


class WalkForward:
    """The complete option panel, its months and the eight equal walk-forward folds."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.panel = complete_option_panel(spark, data_dir)
        self.periods = fl.distinct_periods(self.panel)
        self.folds = fl.equal_folds(self.periods, N_SPLITS)

    def test_rows(self) -> DataFrame:
        return fl.with_test_fold(self.panel, self.spark, self.folds, self.periods)

    def moments(self) -> dict:
        m = linear.monthly_moments(self.panel, OPTION_FEATURES, "ret")
        return linear.collect_moments(m, len(OPTION_FEATURES))


def _linear_walk_forward(spark: SparkSession, data_dir: str, fit: Callable) -> DataFrame:
    wf = WalkForward(spark, data_dir)
    fits = linear.fit_folds(wf.moments(), wf.folds, fit)
    pred = linear.predict_folds(wf.test_rows(), fits, OPTION_FEATURES)
    return pred.select("fold", "option_id", "date", "prediction", F.col("ret").alias("actual"))


def lasso_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward lasso (penalty 0.001 on standardised features) predictions of option returns."""
    return _linear_walk_forward(spark, data_dir, LINEAR_MODELS["lasso"])


def elastic_net_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward elastic-net (penalty 0.001, L1 ratio 0.5) predictions of option returns."""
    return _linear_walk_forward(spark, data_dir, LINEAR_MODELS["elastic_net"])


def pcr_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward principal-component regression (five components) predictions of option returns."""
    return _linear_walk_forward(spark, data_dir, LINEAR_MODELS["pcr"])


def pls_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward partial least squares (five components) predictions of option returns."""
    return _linear_walk_forward(spark, data_dir, LINEAR_MODELS["pls"])


def standard_scale_in_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scaled with the mean and population std of their fold's training rows (0 for a constant feature)."""
    wf = WalkForward(spark, data_dir)
    moments = wf.moments()
    rows = []
    for f in wf.folds:
        m = linear.combine([v for p, v in moments.items() if f.train_start <= p <= f.train_end])
        sd = np_sqrt_diag(m)
        rows.append((f.fold, *[float(x) for x in m.mean[: len(OPTION_FEATURES)]], *sd))
    k = len(OPTION_FEATURES)
    schema = "fold int, " + ", ".join([f"_mu_{i} double" for i in range(k)] + [f"_sd_{i} double" for i in range(k)])
    stats = spark.createDataFrame(rows, schema)
    t = wf.test_rows().join(F.broadcast(stats), ["fold"])
    scaled = [
        F.when(F.col(f"_sd_{i}") > 0, (F.col(c) - F.col(f"_mu_{i}")) / F.col(f"_sd_{i}")).otherwise(F.lit(0.0))
        for i, c in enumerate(OPTION_FEATURES)
    ]
    return t.select("fold", "option_id", "date", F.array(*scaled).alias("features_scaled"))


def np_sqrt_diag(m: linear.Moments) -> list[float]:
    k = len(m.mean) - 1
    return [float(x) for x in np.sqrt(np.clip(np.diag(m.comoment)[:k] / m.n, 0.0, None))]


def training_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with missing iv, gamma and vega filled by medians of their fold's training rows."""
    panel = option_panel(spark, data_dir).where(F.col("ret").isNotNull())
    periods = fl.distinct_periods(panel)
    folds = fl.equal_folds(periods, N_SPLITS)
    index = {p: i for i, p in enumerate(periods)}
    positions = spark.createDataFrame([(p, i) for p, i in index.items()], "date date, pos int")
    spans = {f.fold: (index[f.train_start], index[f.train_end] + 1) for f in folds}
    medians = fold_medians(panel.join(F.broadcast(positions), "date"), IMPUTED_FEATURES, spans)
    rows = [(fold, *[None if np.isnan(m) else float(m) for m in values]) for fold, values in medians.items()]
    wide = F.broadcast(spark.createDataFrame(rows, ", ".join(["fold int", *[f"_med_{c} double" for c in IMPUTED_FEATURES]])))
    test = fl.with_test_fold(panel, spark, folds, periods).join(wide, ["fold"], "left")
    return test.select(
        "fold", "option_id", "date", *[F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c) for c in IMPUTED_FEATURES]
    )


# Reference SQL building block: the complete option panel and each row's fold role.
_FEATURE_LIST = ", ".join(OPTION_FEATURES)
WALK_FORWARD_SQL = f"""
op AS (
  SELECT option_id, date, {", ".join(f"max({c}) AS {c}" for c in OPTION_FEATURES)}, max(ret) AS ret
  FROM option_months GROUP BY option_id, date
),
cp AS (SELECT * FROM op WHERE ret IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in OPTION_FEATURES)}),
p AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM (SELECT DISTINCT date FROM cp)),
n AS (SELECT count(*) AS n, count(*) // {N_SPLITS + 1} AS ts FROM p),
f AS (SELECT i AS fold, n - ({N_SPLITS + 1} - i) * ts AS t0, ts FROM n, range(1, {N_SPLITS + 1}) r(i)),
tr AS (SELECT f.fold, cp.* FROM cp JOIN p USING (date) JOIN f ON p.pos < f.t0),
te AS (SELECT f.fold, cp.* FROM cp JOIN p USING (date) JOIN f ON p.pos >= f.t0 AND p.pos < f.t0 + f.ts)"""

STANDARD_SCALE_IN_FOLD_SQL = f"""
WITH {WALK_FORWARD_SQL.strip()},
s AS (
  SELECT fold, {", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in OPTION_FEATURES)}
  FROM tr GROUP BY fold
)
SELECT CAST(te.fold AS INTEGER) AS fold, te.option_id, te.date,
       [{", ".join(f"CASE WHEN sd_{c} > 0 THEN ({c} - mu_{c}) / sd_{c} ELSE 0.0 END" for c in OPTION_FEATURES)}] AS features_scaled
FROM te JOIN s USING (fold)"""

TRAINING_MEDIAN_IMPUTE_SQL = f"""
WITH op AS (
  SELECT option_id, date, max(iv) AS iv, max(gamma) AS gamma, max(vega) AS vega, max(ret) AS ret
  FROM option_months GROUP BY option_id, date
),
cp AS (SELECT * FROM op WHERE ret IS NOT NULL),
p AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM (SELECT DISTINCT date FROM cp)),
n AS (SELECT count(*) AS n, count(*) // {N_SPLITS + 1} AS ts FROM p),
f AS (SELECT i AS fold, n - ({N_SPLITS + 1} - i) * ts AS t0, ts FROM n, range(1, {N_SPLITS + 1}) r(i)),
tr AS (SELECT f.fold, cp.* FROM cp JOIN p USING (date) JOIN f ON p.pos < f.t0),
te AS (SELECT f.fold, cp.* FROM cp JOIN p USING (date) JOIN f ON p.pos >= f.t0 AND p.pos < f.t0 + f.ts),
m AS (SELECT fold, median(iv) AS m_iv, median(gamma) AS m_gamma, median(vega) AS m_vega FROM tr GROUP BY fold)
SELECT CAST(te.fold AS INTEGER) AS fold, te.option_id, te.date, coalesce(iv, m_iv) AS iv, coalesce(gamma, m_gamma) AS gamma,
       coalesce(vega, m_vega) AS vega
FROM te JOIN m USING (fold)"""


def positioned_panel(wf: "WalkForward") -> DataFrame:
    """The complete panel with each month's position and the target as ``y``."""
    pos = wf.spark.createDataFrame([(p, i) for i, p in enumerate(wf.periods)], "date date, pos int")
    return wf.panel.join(F.broadcast(pos), ["date"]).withColumnRenamed("ret", "y")


def fold_bounds(wf: "WalkForward") -> tuple[dict, dict]:
    """Training ``[0, t0)`` and test ``[t0, t1)`` position ranges of every fold."""
    index = {p: i for i, p in enumerate(wf.periods)}
    train = {f.fold: (0, index[f.test_start]) for f in wf.folds}
    test = {f.fold: (index[f.test_start], index[f.test_end] + 1) for f in wf.folds}
    return train, test


def _boosted_walk_forward(spark: SparkSession, data_dir: str, params: dict) -> DataFrame:
    wf = WalkForward(spark, data_dir)
    train, test = fold_bounds(wf)
    return FoldBooster(positioned_panel(wf), OPTION_FEATURES, train, BoostParams(**params)).fit(test)[1]


def gradient_boosting_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward gradient boosting: 100 rounds of depth-3 trees at rate 0.1 from the training mean."""
    return _boosted_walk_forward(spark, data_dir, GBM_PARAMS)


def regularized_boosting_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward boosting with depth-6 trees and an L2 leaf penalty of 1 on binned features."""
    return _boosted_walk_forward(spark, data_dir, DEPTHWISE_L2_PARAMS)


def leafwise_boosting_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward best-first boosting: up to 31 leaves of at least 20 rows per tree, on binned features."""
    return _boosted_walk_forward(spark, data_dir, BESTFIRST_PARAMS)


def random_forest_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward random forest: 100 bootstrap trees, all features at each split, grown to full depth."""
    wf = WalkForward(spark, data_dir)
    train, test = fold_bounds(wf)
    return forest_walk_forward(positioned_panel(wf), OPTION_FEATURES, train, test, N_TREES)


def neural_net_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward feed-forward network (64 and 32 ReLU units, Adam, at most 500 steps) on standardised features."""
    wf = WalkForward(spark, data_dir)
    train, test = fold_bounds(wf)
    moments = wf.moments()
    scaling, n_rows = {}, 0
    for f in wf.folds:
        m = linear.combine([v for p, v in moments.items() if f.train_start <= p <= f.train_end])
        k = len(OPTION_FEATURES)
        scaling[f.fold] = (m.mean[:k].copy(), np.sqrt(np.clip(np.diag(m.comoment)[:k] / m.n, 0.0, None)))
        n_rows = max(n_rows, int(m.n))
    params = NetworkParams(hidden=NETWORK_HIDDEN, max_steps=NETWORK_MAX_STEPS)
    weights = FoldNetwork(positioned_panel(wf), OPTION_FEATURES, train, scaling, params, n_rows).fit()
    test_rows = fl.with_test_fold(positioned_panel(wf), spark, wf.folds, wf.periods)
    return network_predictions(test_rows, OPTION_FEATURES, weights, scaling)


def store_option_panel(spark: SparkSession, data_dir: str) -> str:
    """Writes the merged option panel once, for several models to read, and returns the folder that holds it as a table."""
    folder = output_path(spark, "option_panel")
    write_parquet(complete_option_panel(spark, data_dir), table_path(folder, "option_months"))
    return folder


def ensemble_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward equal-weight mean of lasso, random forest, depth-wise L2 boosting and best-first boosting."""
    stored = store_option_panel(spark, data_dir)
    members = list(run_concurrently({
        "lasso": lambda: lasso_walk_forward(spark, stored),
        "randomforest": lambda: random_forest_walk_forward(spark, stored),
        "xgboost": lambda: regularized_boosting_walk_forward(spark, stored),
        "lightgbm": lambda: leafwise_boosting_walk_forward(spark, stored),
    }).values())
    keys = ["fold", "option_id", "date"]
    both = members[0].select(*keys, "actual", F.col("prediction").alias("_p0"))
    for i, m in enumerate(members[1:], start=1):
        both = both.join(m.select(*keys, F.col("prediction").alias(f"_p{i}")), keys, "inner")
    mean = sum(F.col(f"_p{i}") for i in range(len(members))) / F.lit(float(len(members)))
    return both.select(*keys, mean.alias("prediction"), "actual")
