"""Rolling forecasts against fits on each window's own rows, and the option panel's view of the month before."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from panelspark.models import linear, registry
from panelspark.models.fold_medians import fold_medians
from panelspark.operators.selection import drop_incomplete, select_features
from panelspark.plans import forecast

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    months = [dt.date(2020 + m // 12, m % 12 + 1, 28) for m in range(14)]
    t = pd.DataFrame([(i, month) for month in months for i in range(25)], columns=["permno", "date"])
    x = rng.normal(size=(len(t), 4))
    x[:, 2] = 0.1 + 0.2  # constant
    t[FEATURES] = x
    t["target"] = x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.3, size=len(t))
    t.loc[rng.random(len(t)) < 0.2, "a"] = np.nan
    t.loc[t["date"] < months[8], "d"] = np.nan  # at first without any value
    return t


@pytest.fixture(scope="module")
def panel(spark, rows):
    return spark.createDataFrame(rows.astype(object).where(rows.notna(), None), "permno long, date date, a double, b double, c double, d double, target double")


def plain_forecast(rows, fit, window=6):
    out = {}
    months = sorted(rows["date"].unique())
    for at in range(window, len(months)):
        train, test = rows[rows["date"].isin(months[at - window : at])], rows[rows["date"] == months[at]]
        medians = train[FEATURES].median().fillna(0.0)
        x, y = train[FEATURES].fillna(medians).to_numpy(), train["target"].to_numpy()
        both = np.column_stack([x, y])
        low, high = both.min(axis=0), both.max(axis=0)
        centred = both - both.mean(axis=0)
        found = fit(linear.combine([linear.Moments(len(y), both.mean(axis=0), centred.T @ centred, low, high)]))
        predicted = found.intercept + test[FEATURES].fillna(medians).to_numpy() @ found.coef
        out |= dict(zip(zip(test["permno"], test["date"]), predicted))
    return out


@pytest.mark.parametrize("name", ["lasso", " Elastic-Net", "PLS"])
def test_linear_models_equal_fits_on_each_window(rows, panel, name):
    found = forecast.rolling_forecast(panel, ["permno", "date"], model=name, train_periods=6).toPandas()
    expected = plain_forecast(rows, registry.LINEAR_MODELS[registry.model_name(name)])
    assert len(found) == len(expected) == 8 * 25
    assert np.allclose([expected[k] for k in zip(found["permno"], found["date"])], found["prediction"], atol=1e-8)
    actual = rows.set_index(["permno", "date"])["target"]
    assert np.allclose(found["actual"], [actual[k] for k in zip(found["permno"], found["date"])])


def test_other_models_and_estimators(rows, panel):
    few = panel.where("date < '2020-09-01'")  # two test months
    forest = forecast.rolling_forecast(few, ["permno", "date"], model="random_forest", features=["a", "b"], train_periods=6).toPandas()
    assert len(forest) == 50 and np.corrcoef(forest["prediction"], forest["actual"])[0, 1] > 0.5
    own = forecast.rolling_forecast(few, ["permno", "date"], model=LinearRegression(labelCol="y"), features=["a", "b"], train_periods=6).toPandas()
    least_squares = plain_forecast(rows.assign(c=0.0, d=0.0), lambda m: linear.elastic_net(m, 0.0))
    assert np.allclose(own["prediction"], [least_squares[k] for k in zip(own["permno"], own["date"])], atol=1e-6)


def test_too_few_months_unknown_names_and_features(panel):
    assert forecast.rolling_forecast(panel, ["permno", "date"], train_periods=14).count() == 0
    with pytest.raises(ValueError):
        forecast.rolling_forecast(panel, ["permno", "date"], model="oracle")
    with pytest.raises(ValueError):
        select_features(panel, ["date"])
    assert select_features(panel, exclude=["permno", "target"]) == FEATURES
    assert drop_incomplete(panel, FEATURES, 0.25).where("a is null and d is null").count() == 0
    assert drop_incomplete(panel, FEATURES, 0.5).count() == panel.count()


def test_medians_of_every_fold(rows, panel):
    months = sorted(rows["date"].unique())
    placed = panel.join(panel.sparkSession.createDataFrame(list(zip(months, range(14))), "date date, pos int"), "date")
    folds = {1: (0, 5), 2: (3, 4), 3: (0, 14), 4: (7, 10)}
    for fold, found in fold_medians(placed, FEATURES, folds).items():
        start, end = folds[fold]
        assert np.allclose(found, rows[rows["date"].isin(months[start:end])][FEATURES].median().to_numpy(), equal_nan=True, atol=1e-15)


def test_stock_forecast_does_not_see_the_future(spark, sf001):
    found = forecast.stock_return_forecast(spark, sf001).toPandas()
    assert len(found) and np.isfinite(found["prediction"]).all() and not found.duplicated(["permno", "date"]).any()
    panel = forecast.stock_panel(spark, sf001)
    last = found["date"].max()
    changed = panel.selectExpr("permno", "date", *forecast.CHARACTERISTICS, f"CASE WHEN date = DATE'{last}' THEN 99D ELSE target END AS target")
    again = forecast.rolling_forecast(changed, ["permno", "date"]).toPandas()
    both = found.merge(again, on=["permno", "date"])
    assert len(both) == len(found) and np.allclose(both["prediction_x"], both["prediction_y"])


def test_option_panel_takes_the_month_before(spark, sf001, tmp_path):
    found = forecast.option_stock_panel(spark, sf001)
    options = spark.read.parquet(f"{sf001}/option_months.parquet")
    assert found.count() == options.select("option_id", "date").distinct().count()
    assert found.where("stock_ret is not null").count() > 0
    day = found.where("stock_ret is not null").agg({"date": "max"}).first()[0]
    for name in ("option_months", "statements", "id_links"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    months = spark.read.parquet(f"{sf001}/security_months.parquet")
    now = f"date_trunc('month', date) >= date_trunc('month', DATE'{day}')"
    months.selectExpr("date", "permno", "permco", f"IF({now}, '0.5', ret) AS ret", "retx", f"IF({now}, 7D, prc) AS prc", "shrout", "vol").write.parquet(f"{tmp_path}/security_months.parquet")
    rows = lambda df: sorted(map(str, df.where(f"date = DATE'{day}'").collect()))
    assert rows(forecast.option_stock_panel(spark, str(tmp_path))) == rows(found)
