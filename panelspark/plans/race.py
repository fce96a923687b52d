"""Model horse races: every model predicts walk-forward, predictions are sorted
into portfolios per period, and each model's long-short portfolio is scored.

All models' predictions are stacked into one long table with a ``model``
column, so the sorting and scoring run once for every model together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.models import folds as fl
from panelspark.models import linear
from panelspark.models.boosting import BoostParams, FoldBooster
from panelspark.models.concurrent import run_concurrently
from panelspark.models.forest import forest_walk_forward
from panelspark.models.registry import BOOSTED_MODELS, LINEAR_MODELS
from panelspark.operators import portfolio
from panelspark.operators.quantiles import bucket_of, group_edges, quantile_probs
from panelspark.plans import modeling
from panelspark.plans.daily import daily_features, load_factors_daily, settled_quotes
from panelspark.session import output_path
from panelspark.sources.sinks import write_csv, write_parquet

DECILES = 10
# Daily race settings: expanding folds with one trading year per test block.
DAILY_SPLITS = 5
DAILY_TEST_SIZE = 252
DAILY_PERIODS_PER_YEAR = 252
DAILY_FEATURES = ["lag_1", "lag_5", "lag_10"]
DAILY_TREES = 200
DAILY_BOOSTED = {
    "gradient_boosting": BOOSTED_MODELS["gradient_boosting"] | {"n_rounds": DAILY_TREES},
    "regularized_boosting": BOOSTED_MODELS["regularized_boosting"] | {"n_rounds": DAILY_TREES, "learning_rate": 0.05},
    "leafwise_boosting": BOOSTED_MODELS["leafwise_boosting"] | {"n_rounds": DAILY_TREES, "learning_rate": 0.05},
}

OPTION_MODELS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "lasso": modeling.lasso_walk_forward,
    "elastic_net": modeling.elastic_net_walk_forward,
    "pcr": modeling.pcr_walk_forward,
    "pls": modeling.pls_walk_forward,
    "random_forest": modeling.random_forest_walk_forward,
    "gradient_boosting": modeling.gradient_boosting_walk_forward,
    "regularized_boosting": modeling.regularized_boosting_walk_forward,
    "leafwise_boosting": modeling.leafwise_boosting_walk_forward,
    "neural_net": modeling.neural_net_walk_forward,
}


def stack_predictions(predictions: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in predictions.items():
        df = df.withColumn("model", F.lit(name))
        out = df if out is None else out.unionByName(df)
    return out


def decile_returns(predictions: DataFrame) -> DataFrame:
    """Mean realised return and row count per model, date and ``decile`` of the prediction."""
    edges = group_edges(predictions, ["model", "date"], "prediction", quantile_probs(DECILES), "_e")
    above_least = F.filter("_e", lambda edge: edge > F.col("_e_min"))
    placed = predictions.join(edges, ["model", "date"]).withColumn("decile", bucket_of("prediction", above_least))
    return portfolio.bucket_returns(placed, ["model"], "date", "decile", "actual")


def option_race_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward predictions of the nine models of the option race, written as a CSV table: one row per model and tested option-month."""
    stored = modeling.store_option_panel(spark, data_dir)
    predictions = stack_predictions(run_concurrently({name: (lambda job=job: job(spark, stored)) for name, job in OPTION_MODELS.items()}))
    return write_csv(predictions.select("model", "fold", "option_id", "date", "prediction", "actual"), output_path(spark, "option_race_predictions"))


def option_race_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top-minus-bottom decile return of every model in the option race."""
    outer = decile_returns(option_race_predictions(spark, data_dir)).where(F.col("decile").isin(1, DECILES))
    return portfolio.observed_long_short(outer, ["model"], "date", "decile")


def option_horse_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races nine return models on the option panel and returns one summary row per model.

    Predictions and the monthly long-short series are written as tables; the
    summary has the mean monthly spread, its annualised value, Sharpe ratio
    and t-statistic.
    """
    spreads = write_parquet(option_race_long_short(spark, data_dir), output_path(spark, "option_race_long_short"))
    stats = portfolio.spread_statistics(spreads, ["model"], "ls_return", 12)
    return stats.select(
        "model", F.col("mean").alias("mean_monthly"), F.col("ann_mean").alias("annualized"), "sharpe", "t_stat",
        F.col("n").alias("n_months"),
    )


def daily_race_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward predictions of eight models on daily ticker returns with lagged-return features, written as a table."""
    feats = write_parquet(daily_features(settled_quotes(spark, data_dir)).withColumnRenamed("target", "y"), output_path(spark, "daily_features"))
    periods = fl.distinct_periods(feats)
    folds = fl.expanding_folds(periods, DAILY_SPLITS, DAILY_TEST_SIZE)
    index = {p: i for i, p in enumerate(periods)}
    train = {f.fold: (0, index[f.test_start]) for f in folds}
    test = {f.fold: (index[f.test_start], index[f.test_end] + 1) for f in folds}
    pos = spark.createDataFrame([(p, i) for i, p in enumerate(periods)], "date date, pos int")
    panel, keys = feats.join(F.broadcast(pos), ["date"]), ["ticker", "date"]

    moments = linear.collect_moments(linear.monthly_moments(panel, DAILY_FEATURES, "y"), len(DAILY_FEATURES))
    test_rows = fl.with_test_fold(panel, spark, folds, periods)
    found = {}
    for name, fit in LINEAR_MODELS.items():
        p = linear.predict_folds(test_rows, linear.fit_folds(moments, folds, fit), DAILY_FEATURES)
        found[name] = p.select("fold", *keys, "prediction", F.col("y").alias("actual"))

    def boosted(params: dict) -> DataFrame:
        return FoldBooster(panel, DAILY_FEATURES, train, BoostParams(**params), keys).fit(test)[1]

    trees = {name: (lambda params=params: boosted(params)) for name, params in DAILY_BOOSTED.items()}
    found |= run_concurrently(trees | {"random_forest": lambda: forest_walk_forward(panel, DAILY_FEATURES, train, test, DAILY_TREES, keys=keys)})
    return write_parquet(stack_predictions(found), output_path(spark, "daily_race_predictions"))


def daily_race_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return of each model's portfolio in the daily race: long the highest prediction decile present, short the lowest."""
    return portfolio.observed_long_short(decile_returns(daily_race_predictions(spark, data_dir)), ["model"], "date", "decile")


def daily_horse_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races eight models on daily ticker returns with lagged-return features.

    Each model's daily long-short portfolio is scored with annualised return,
    volatility, Sharpe ratio (in excess of the daily risk-free rate) and maximum
    drawdown (252 trading days a year).
    """
    spreads = write_parquet(daily_race_long_short(spark, data_dir), output_path(spark, "daily_race_long_short"))
    ls = spreads.join(load_factors_daily(spark, data_dir).select("date", "rf"), "date", "left")
    return portfolio.performance_metrics(ls, ["model"], "date", "ls_return", "rf", periods_per_year=DAILY_PERIODS_PER_YEAR)
