"""The daily race on made-up quotes: every model trades, in few Spark jobs."""

import numpy as np
import pandas as pd

from panelspark.plans import race


def test_daily_race_trades_every_model_without_a_job_per_tree(spark, tmp_path):
    rng = np.random.default_rng(8)
    days = pd.bdate_range("2015-01-01", periods=1330)
    quotes = []
    for ticker in ("AAA", "BBB", "CCC", "DDD"):
        returns = rng.normal(scale=0.01, size=len(days))
        for day in range(1, len(days)):
            returns[day] += returns[day - 1] / 2  # something that linear models can learn
        price = 50 * np.exp(np.cumsum(returns))
        prices = {c: price for c in ("open", "high", "low", "close", "adj_close")}
        quotes.append(pd.DataFrame({"ticker": ticker, "date": days.date, **prices, "volume": 1000, "loaded_at": days + pd.Timedelta(hours=20)}))
    spark.createDataFrame(pd.concat(quotes)).write.parquet(str(tmp_path / "quotes_daily.parquet"))
    jobs = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    before = jobs()
    found = race.daily_race_long_short(spark, str(tmp_path)).toPandas()
    assert jobs() - before < 400
    assert set(found["model"]) == {"lasso", "elastic_net", "pcr", "pls", "random_forest", *race.DAILY_BOOSTED}
    assert not found.duplicated(["model", "date"]).any()
    assert np.allclose(found["ls_return"], found["long_return"] - found["short_return"])
    assert found[found["model"] == "random_forest"]["date"].nunique() > 1200
