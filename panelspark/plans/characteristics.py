"""Portfolios of stocks sorted on a characteristic, with main-exchange breakpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_end
from panelspark.operators.quantiles import bucket_of, group_edges, quantile_probs
from panelspark.plans import equity, fundamentals
from panelspark.plans.common import security_months
from panelspark.session import checkpoint_root


def sorted_portfolios(stocks: DataFrame, signals: list[str]) -> DataFrame:
    """Next month's return of each signal's deciles.

    ``stocks`` has ``permno``, ``date``, ``exchcd``, ``me``, ``target`` (the next
    month's return, may be null) and the signals. Breakpoints come from
    exchange-1 stocks; stocks without a target count for them too.
    """
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value")) for s in signals]))
    long = stocks.select("date", "exchcd", "me", "target", each.alias("s")).select("date", "exchcd", "me", "target", "s.*").where("value is not null")
    edges = group_edges(long.where("exchcd = 1"), ["signal", "date"], "value", quantile_probs(10), "_e").select("signal", "date", "_e")
    placed = long.join(edges, ["signal", "date"]).withColumn("decile", bucket_of("value", "_e", merge_equal=False))
    weight = F.sum(F.when(F.col("me").isNotNull(), F.col("me")))
    return (
        placed.where("target is not null").groupBy("signal", "date", "decile")
        .agg(F.avg("target").alias("ew_return"), F.sum(F.col("target") * F.col("me")).alias("_r"), weight.alias("_w"), F.count("*").alias("n_stocks"))
        .select("signal", "date", "decile", "ew_return", F.when(F.col("_w") != 0, F.col("_r") / F.col("_w")).alias("vw_return"), "n_stocks")
    )


def characteristic_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, value and momentum deciles of the stock universe, each month, with the following month's returns."""
    checkpoint_root(spark)
    stocks = equity.security_universe(spark, data_dir).select("permno", "date", "exchcd", month_end("date").alias("month"))
    size = security_months(spark, data_dir).select("permno", "date", "me")
    value = fundamentals.book_to_market_june(spark, data_dir).select("permno", "month", F.col("bm").alias("value"))
    momentum = equity.momentum(spark, data_dir).select("permno", "date", F.col("mom").alias("momentum"))
    target = equity.forward_excess_target(spark, data_dir)
    joined = stocks.join(size, ["permno", "date"], "left").join(momentum, ["permno", "date"], "left").join(target, ["permno", "date"], "left")
    # Stored, as the breakpoints and the portfolios both read it.
    joined = joined.join(value, ["permno", "month"], "left").withColumn("size", F.col("me")).checkpoint()
    return sorted_portfolios(joined, ["size", "value", "momentum"])


def _cte(name: str, sql: str) -> str:
    return f"{name} AS ({sql.strip()})"


CHARACTERISTIC_PORTFOLIOS_SQL = f"""
WITH {_cte("universe", equity.SECURITY_UNIVERSE_SQL)}, {_cte("clean", equity.CLEAN_SECURITY_MONTHS_SQL)},
{_cte("book", fundamentals.BOOK_TO_MARKET_JUNE_SQL)}, {_cte("past", equity.MOMENTUM_SQL)}, {_cte("ahead", equity.FORWARD_EXCESS_TARGET_SQL)},
stocks AS (
  SELECT u.permno, u.date, u.exchcd, c.me, b.bm, p.mom, a.target
  FROM universe u LEFT JOIN clean c USING (permno, date) LEFT JOIN past p USING (permno, date) LEFT JOIN ahead a USING (permno, date)
  LEFT JOIN book b ON b.permno = u.permno AND b.month = last_day(u.date)
),
long AS (
  SELECT 'size' AS signal, me AS v, * FROM stocks UNION ALL SELECT 'value', bm, * FROM stocks UNION ALL SELECT 'momentum', mom, * FROM stocks
),
e AS (
  SELECT signal, date, quantile_cont(v + 0.0, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM long WHERE exchcd = 1 AND v IS NOT NULL GROUP BY ALL
),
d AS (
  SELECT long.*, CAST(1 + len(list_filter(e.edges, lambda x: x < long.v + 0.0)) AS INTEGER) AS decile
  FROM long JOIN e USING (signal, date) WHERE v IS NOT NULL AND target IS NOT NULL
)
SELECT signal, date, decile, avg(target) AS ew_return, sum(target * me) / nullif(sum(me), 0) AS vw_return, count(*) AS n_stocks
FROM d GROUP BY signal, date, decile"""
