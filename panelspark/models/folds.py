"""Walk-forward validation folds over the distinct periods of a panel.

Folds are defined on periods, not rows, so every test block holds whole
months and training never sees a month at or after its test block. The list
of distinct periods is calendar-sized, so the fold table is built from it on
the driver and joined to the panel as a small table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    fold: int
    train_start: dt.date
    train_end: dt.date
    test_start: dt.date
    test_end: dt.date
    n_train: int
    n_test: int


def distinct_periods(df: DataFrame, time: str = "date") -> list[dt.date]:
    """The sorted distinct periods of ``df`` (one value per month, so a calendar-sized list)."""
    return [r[0] for r in df.select(time).distinct().orderBy(time).collect()]


def _fold(i: int, periods: list, tr0: int, tr1: int, te0: int, te1: int) -> Fold:
    return Fold(i, periods[tr0], periods[tr1], periods[te0], periods[te1], tr1 - tr0 + 1, te1 - te0 + 1)


def expanding_folds(periods: list, n_splits: int = 5, test_size: int = 12, min_train_size: int | None = None) -> list[Fold]:
    """Consecutive test blocks from ``min_train_size`` (else ``n - n_splits * test_size``); training is everything earlier.

    Blocks are cut at the end of the data; a fold whose block would start
    past the end is not made. A fold with no training period is an error.
    """
    n = len(periods)
    start = min_train_size if min_train_size is not None else n - n_splits * test_size
    folds = []
    for i in range(1, n_splits + 1):
        t0 = start + (i - 1) * test_size
        if t0 >= n:
            break
        if t0 <= 0:
            raise ValueError(f"fold {i} has no training periods (test starts at position {t0})")
        t1 = min(t0 + test_size, n) - 1
        folds.append(_fold(i, periods, 0, t0 - 1, t0, t1))
    return folds


def equal_folds(periods: list, n_splits: int = 8) -> list[Fold]:
    """``n_splits`` expanding folds with test blocks of ``n // (n_splits + 1)`` periods ending at the last period."""
    n = len(periods)
    size = n // (n_splits + 1)
    if size == 0:
        raise ValueError(f"{n} periods are too few for {n_splits} folds")
    folds = []
    for i in range(1, n_splits + 1):
        t0 = n - (n_splits + 1 - i) * size
        folds.append(_fold(i, periods, 0, t0 - 1, t0, t0 + size - 1))
    return folds


def rolling_folds(periods: list, train_window: int = 120, test_window: int = 1) -> list[Fold]:
    """A training window of fixed length moving one period per fold; folds stop when a test block is incomplete."""
    n = len(periods)
    folds = []
    i = 1
    while True:
        tr0 = i - 1
        te0 = tr0 + train_window
        te1 = te0 + test_window - 1
        if te1 >= n:
            break
        folds.append(_fold(i, periods, tr0, te0 - 1, te0, te1))
        i += 1
    return folds


def fold_table(spark: SparkSession, folds: list[Fold]) -> DataFrame:
    rows = [(f.fold, f.train_start, f.train_end, f.test_start, f.test_end, f.n_train, f.n_test) for f in folds]
    return spark.createDataFrame(
        rows,
        "fold int, train_start date, train_end date, test_start date, test_end date, n_train_periods int, n_test_periods int",
    )


def test_months(spark: SparkSession, folds: list[Fold], periods: list) -> DataFrame:
    """``(date, fold)`` for every test period; blocks do not overlap, so each period has at most one fold."""
    rows = [(p, f.fold) for f in folds for p in periods if f.test_start <= p <= f.test_end]
    return spark.createDataFrame(rows, "date date, fold int")


def train_months(spark: SparkSession, folds: list[Fold], periods: list) -> DataFrame:
    """``(date, fold)`` for every training period of every fold (at most periods x folds rows)."""
    rows = [(p, f.fold) for f in folds for p in periods if f.train_start <= p <= f.train_end]
    return spark.createDataFrame(rows, "date date, fold int")


def with_test_fold(panel: DataFrame, spark: SparkSession, folds: list[Fold], periods: list, time: str = "date") -> DataFrame:
    """The panel's test rows, each tagged with its fold (the month table has one row per test month)."""
    months = test_months(spark, folds, periods).withColumnRenamed("date", time)
    return panel.join(F.broadcast(months), [time], "inner")
