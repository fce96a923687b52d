"""Forecasts of next-month stock returns, refitted every month on the ten years before.

Missing characteristics get the median of the fold's training rows, and all are
scaled by the training rows' mean and standard deviation. Linear models need one
pass over the panel for all folds: filling a gap with a median adds a multiple
of the column that marks the gaps, so each fold's moments follow from those of
the characteristics, the marks and the target per month.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_end
from panelspark.models import folds as fl
from panelspark.models import linear
from panelspark.models.concurrent import run_concurrently
from panelspark.models.fold_medians import fold_medians
from panelspark.models.registry import LINEAR_MODELS, fit_predict, model_name
from panelspark.operators.crosssection import winsorize
from panelspark.operators.selection import drop_incomplete, select_features
from panelspark.plans import equity, fundamentals
from panelspark.plans.common import option_panel
from panelspark.session import output_path
from panelspark.sources.sinks import write_parquet

TRAIN_MONTHS = 120
CHARACTERISTICS = ["mom", "bm", "op", "ag"]


def stock_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe months with a target, and their characteristics clipped to each month's 1% and 99% percentiles over the whole universe."""
    universe = equity.security_universe(spark, data_dir).select("permno", "date", month_end("date").alias("month"))
    statement = fundamentals.asof_fundamentals(spark, data_dir).select("permno", "month", "gvkey", "datadate")
    panel = (
        universe.join(equity.momentum(spark, data_dir).select("permno", "date", "mom"), ["permno", "date"], "left")
        .join(fundamentals.book_to_market_june(spark, data_dir).select("permno", "month", "bm"), ["permno", "month"], "left")
        .join(statement, ["permno", "month"], "left")
        .join(fundamentals.operating_profitability(spark, data_dir).select("gvkey", "datadate", "op"), ["gvkey", "datadate"], "left")
        .join(fundamentals.asset_growth(spark, data_dir).select("gvkey", "datadate", "ag"), ["gvkey", "datadate"], "left")
    )
    clipped = winsorize(panel.select("permno", "date", *CHARACTERISTICS), "date", CHARACTERISTICS, 0.01, suffix="")
    target = equity.forward_excess_target(spark, data_dir).where("target is not null").select("permno", "date", "target")
    return clipped.join(target, ["permno", "date"])


def filled_moments(m: linear.Moments, medians: np.ndarray) -> linear.Moments:
    """Moments of filled features and the target, from those of features (gaps as 0), gap marks and the target."""
    k = len(medians)
    fill = np.zeros((k + 1, 2 * k + 1))
    fill[:k, :k], fill[:k, k : 2 * k], fill[k, 2 * k] = np.eye(k), np.diag(medians), 1.0
    mean, comoment = fill @ m.mean, fill @ m.comoment @ fill.T
    # What rounding leaves of a constant feature's spread is no spread.
    size = np.abs(fill) ** 2 @ (np.diag(m.comoment) + m.n * m.mean**2)
    varies = np.diag(comoment) > 1e-13 * size
    return linear.Moments(m.n, mean, comoment * np.outer(varies, varies))


def rolling_forecast(
    panel: DataFrame, keys: Sequence[str], target: str = "target", model: str | Estimator = "lasso", features: Sequence[str] | None = None,
    time: str = "date", train_periods: int = TRAIN_MONTHS, max_missing: float | None = None,
) -> DataFrame:
    """Predicts every period from a model fitted on the ``train_periods`` before it.

    ``model`` is a name (see ``models.registry``) or a ``pyspark.ml`` estimator;
    ``features`` are all numeric columns beside keys, time and target if not
    listed. With ``max_missing``, rows with a larger share of missing features
    are left out. Returns the ``keys``, ``prediction`` and ``actual``; a panel
    of no more than ``train_periods`` periods gives no rows.
    """
    spark, keys = panel.sparkSession, list(keys)
    name = None if isinstance(model, Estimator) else model_name(model)
    features = select_features(panel, features, [*keys, time, target])
    if max_missing is not None:
        panel = drop_incomplete(panel, features, max_missing)
    panel = write_parquet(panel.select(*dict.fromkeys([*keys, time]), *features, F.col(target).cast("double").alias("_y")), output_path(spark, "forecast_panel"))
    periods = fl.distinct_periods(panel, time)
    spans = {i + 1: (i, i + train_periods) for i in range(len(periods) - train_periods)}
    panel = panel.join(F.broadcast(spark.createDataFrame([(p, i) for i, p in enumerate(periods)], f"{time} date, pos int")), time)
    medians = {fold: np.nan_to_num(m) for fold, m in fold_medians(panel, features, spans).items()}
    tested = panel.withColumn("fold", F.col("pos") - train_periods + 1).where("fold > 0")
    if not spans:
        return tested.select(*keys, F.lit(0.0).alias("prediction"), F.col("_y").alias("actual"))

    if name in LINEAR_MODELS:
        marked = panel.select("pos", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features], *[F.col(c).isNull().cast("double").alias(f"_gap_{c}") for c in features], "_y")
        months = linear.collect_moments(linear.monthly_moments(marked, [*features, *[f"_gap_{c}" for c in features]], "_y", "pos"), 2 * len(features), "pos")
        fits = {f: LINEAR_MODELS[name](filled_moments(linear.combine([months[p] for p in range(*span)]), medians[f])) for f, span in spans.items()}
        fills = spark.createDataFrame([(f, *map(float, m)) for f, m in medians.items()], ", ".join(["fold int", *[f"_fill_{c} double" for c in features]]))
        filled = tested.join(F.broadcast(fills), "fold").withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}")) for c in features})
        return linear.predict_folds(filled, fits, features).select(*keys, "prediction", F.col("_y").alias("actual"))

    def predict(fold: int) -> DataFrame:
        start, end = spans[fold]
        fill = lambda rows: rows.select(*keys, "_y", *[F.coalesce(F.col(c).cast("double"), F.lit(float(m))).alias(c) for c, m in zip(features, medians[fold], strict=True)])
        train, test = fill(panel.where(F.col("pos").between(start, end - 1))), fill(panel.where(F.col("pos") == end))
        stats = train.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in features for f in (F.avg, F.stddev_pop)]).first()
        scale = lambda rows: rows.withColumns({
            c: (F.col(c) - stats[f"avg_{c}"]) / stats[f"stddev_pop_{c}"] if stats[f"stddev_pop_{c}"] > 1e-12 * abs(stats[f"avg_{c}"]) else F.lit(0.0) for c in features
        })
        return fit_predict(scale(train), scale(test), keys, features, "_y", model)

    predicted = reduce(DataFrame.unionByName, run_concurrently({fold: (lambda fold=fold: predict(fold)) for fold in spans}).values())
    return predicted.join(tested.select(*keys, F.col("_y").alias("actual")), keys)


def stock_return_forecast(spark: SparkSession, data_dir: str, model: str | Estimator = "lasso") -> DataFrame:
    """Next-month excess return of every stock, predicted from characteristics known at the time."""
    return rolling_forecast(stock_panel(spark, data_dir), ["permno", "date"], model=model, features=CHARACTERISTICS)


def option_stock_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every option-month with its stock's size, return, momentum, volatility and book-to-market of the month before.

    Nothing from the month in which the option's return is earned enters. A
    stock without a row in the month before gives nulls.
    """
    stocks = equity.clean_security_months(spark, data_dir).select("permno", "date", "month", F.col("me").alias("stock_me"), F.col("ret").alias("stock_ret"))
    stocks = stocks.join(equity.momentum(spark, data_dir).select("permno", "date", F.col("mom").alias("stock_mom")), ["permno", "date"], "left")
    stocks = stocks.join(equity.rolling_volatility(spark, data_dir).select("permno", "date", F.col("vol").alias("stock_vol")), ["permno", "date"], "left")
    stocks = stocks.join(fundamentals.book_to_market_june(spark, data_dir).select("permno", "month", F.col("bm").alias("stock_bm")), ["permno", "month"], "full")
    stocks = stocks.select(F.col("permno").alias("underlying"), "month", "stock_me", "stock_ret", "stock_mom", "stock_vol", "stock_bm")
    options = option_panel(spark, data_dir).withColumn("month", F.last_day(F.add_months("date", -1)))
    own = ["iv", "delta", "gamma", "vega", "moneyness", "maturity", "mktrf", "smb", "hml", "rmw", "cma"]
    return options.join(stocks, ["underlying", "month"], "left").select(
        "option_id", "date", "underlying", *own, "stock_me", "stock_ret", "stock_mom", "stock_vol", "stock_bm", "ret"
    )
