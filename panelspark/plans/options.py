"""Sorts of the option panel on a signal: decile buckets, bucket returns,
long-short spreads and their statistics, cross-sectional slopes and the
export of model inputs.

The signal is implied volatility (``iv``); the same operators sort on any
column, including a model's predictions in the walk-forward race.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_ordinal
from panelspark.operators import portfolio
from panelspark.operators.quantiles import bucket_of, edges_literal, period_buckets, pooled_edges, quantile_probs
from panelspark.plans.common import OPTION_FEATURES, complete_option_panel, option_panel
from panelspark.session import output_path
from panelspark.sources.sinks import write_parquet

SIGNAL = "iv"
DECILES = 10

# Reference SQL building block: the option panel with repeated option-months merged.
OPTION_PANEL_SQL = """
op AS (
  SELECT option_id, date, max(underlying) AS underlying, max(iv) AS iv, max(delta) AS delta, max(gamma) AS gamma,
         max(vega) AS vega, max(moneyness) AS moneyness, max(maturity) AS maturity, max(mktrf) AS mktrf, max(smb) AS smb,
         max(hml) AS hml, max(rmw) AS rmw, max(cma) AS cma, max(ret) AS ret
  FROM option_months GROUP BY option_id, date
)"""

DECILE_EDGES_SQL = "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]"

# Per-date deciles of iv over rows with iv and ret present.
DATE_DECILES_SQL = f"""
{OPTION_PANEL_SQL.strip()},
x AS (SELECT * FROM op WHERE iv IS NOT NULL AND ret IS NOT NULL),
e AS (SELECT date, quantile_cont(iv + 0.0, {DECILE_EDGES_SQL}) AS edges FROM x GROUP BY date),
b AS (
  SELECT x.*, CAST(1 + len(list_filter(list_distinct(e.edges), lambda v: v < x.iv + 0.0)) AS INTEGER) AS bucket
  FROM x JOIN e USING (date)
),
bm AS (SELECT date, bucket, avg(ret) AS mean_return, count(*) AS n FROM b GROUP BY ALL)"""


def _signal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return option_panel(spark, data_dir).where(F.col(SIGNAL).isNotNull() & F.col("ret").isNotNull())


def _date_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_buckets(_signal_panel(spark, data_dir), "date", SIGNAL, DECILES)


def period_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile of implied volatility within each month for every option-month (null iv or a constant month gives null)."""
    op = option_panel(spark, data_dir).select("option_id", "date", SIGNAL)
    return period_buckets(op, "date", SIGNAL, DECILES, null_if_constant=True, closed_lowest=True).select("option_id", "date", SIGNAL, "bucket")


PERIOD_BUCKETS_SQL = f"""
WITH {OPTION_PANEL_SQL.strip()},
e AS (
  SELECT date, quantile_cont(iv + 0.0, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS edges, min(iv) = max(iv) AS flat
  FROM op WHERE iv IS NOT NULL GROUP BY date
)
SELECT op.option_id, op.date, op.iv,
       CASE WHEN op.iv IS NULL OR e.flat THEN NULL
            ELSE CAST(greatest(1, len(list_filter(list_distinct(e.edges), lambda v: v < op.iv + 0.0))) AS INTEGER) END AS bucket
FROM op LEFT JOIN e USING (date)"""


def pooled_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile of implied volatility over all months pooled together."""
    op = option_panel(spark, data_dir).select("option_id", "date", SIGNAL)
    edges = edges_literal(pooled_edges(op, SIGNAL, quantile_probs(DECILES)))
    return op.select("option_id", "date", bucket_of(SIGNAL, edges).alias("bucket"))


POOLED_BUCKETS_SQL = f"""
WITH {OPTION_PANEL_SQL.strip()},
e AS (SELECT quantile_cont(iv + 0.0, {DECILE_EDGES_SQL}) AS edges FROM op WHERE iv IS NOT NULL)
SELECT op.option_id, op.date,
       CASE WHEN op.iv IS NULL THEN NULL
            ELSE CAST(1 + len(list_filter(list_distinct(e.edges), lambda v: v < op.iv + 0.0)) AS INTEGER) END AS bucket
FROM op, e"""


def bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.bucket_returns(_date_buckets(spark, data_dir), [], "date", "bucket", "ret")


def bucket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted return and count of each monthly implied-volatility decile."""
    return bucket_means(spark, data_dir).select("date", "bucket", "mean_return", "n")


BUCKET_RETURNS_SQL = f"""
WITH {DATE_DECILES_SQL.strip()}
SELECT date, bucket, mean_return, n FROM bm"""


def long_short_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return of the top minus the bottom implied-volatility decile present."""
    return portfolio.observed_long_short(bucket_means(spark, data_dir), [], "date", "bucket")


LONG_SHORT_RETURNS_SQL = f"""
WITH {DATE_DECILES_SQL.strip()},
a AS (
  SELECT date, arg_max(mean_return, bucket) AS long_return, arg_min(mean_return, bucket) AS short_return,
         arg_max(n, bucket) AS n_long, arg_min(n, bucket) AS n_short, count(*) AS nb
  FROM bm GROUP BY date
)
SELECT date, long_return - short_return AS ls_return, long_return, short_return, n_long, n_short FROM a WHERE nb >= 2"""


def bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled mean return of each monthly decile label, plus a long-short row (highest minus lowest label)."""
    b = _date_buckets(spark, data_dir)
    per = b.groupBy("bucket").agg(F.avg("ret").alias("mean_return"))
    labelled = per.select(F.concat(F.lit("D"), F.col("bucket").cast("string")).alias("portfolio"), "mean_return")
    ls = per.agg(
        F.max_by("mean_return", "bucket").alias("_hi"), F.min_by("mean_return", "bucket").alias("_lo"), F.count("*").alias("_n")
    ).where(F.col("_n") > 0)
    ls = ls.select(F.lit("Long-Short").alias("portfolio"), (F.col("_hi") - F.col("_lo")).alias("mean_return"))
    return labelled.unionByName(ls)


BUCKET_SUMMARY_SQL = f"""
WITH {DATE_DECILES_SQL.strip()},
p AS (SELECT bucket, avg(ret) AS mean_return FROM b GROUP BY bucket)
SELECT 'D' || CAST(bucket AS VARCHAR) AS portfolio, mean_return FROM p
UNION ALL
SELECT 'Long-Short', arg_max(mean_return, bucket) - arg_min(mean_return, bucket) FROM p HAVING count(*) > 0"""


def bucket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample standard deviation and count of returns in each pooled implied-volatility decile."""
    x = _signal_panel(spark, data_dir).select(SIGNAL, "ret")
    edges = edges_literal(pooled_edges(x, SIGNAL, quantile_probs(DECILES)))
    b = x.withColumn("bucket", bucket_of(SIGNAL, edges))
    return b.groupBy("bucket").agg(
        F.avg("ret").alias("mean_return"), F.stddev_samp("ret").alias("std_return"), F.count("*").alias("n_obs")
    )


BUCKET_STATISTICS_SQL = f"""
WITH {OPTION_PANEL_SQL.strip()},
x AS (SELECT * FROM op WHERE iv IS NOT NULL AND ret IS NOT NULL),
e AS (SELECT quantile_cont(iv + 0.0, {DECILE_EDGES_SQL}) AS edges FROM x),
b AS (SELECT x.ret, CAST(1 + len(list_filter(list_distinct(e.edges), lambda v: v < x.iv + 0.0)) AS INTEGER) AS bucket FROM x, e)
SELECT bucket, avg(ret) AS mean_return, stddev_samp(ret) AS std_return, count(*) AS n_obs FROM b GROUP BY bucket"""


def spread_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-series statistics of the monthly decile 10 minus decile 1 spread."""
    spreads = portfolio.fixed_long_short(bucket_means(spark, data_dir), [], "date", "bucket", DECILES, 1)
    valid = spreads.where(F.col("ls_return").isNotNull())
    agg = valid.agg(
        F.avg("ls_return").alias("mean"),
        F.stddev_samp("ls_return").alias("std"),
        F.count("*").alias("n"),
        F.avg("long_return").alias("long_mean"),
        F.avg("short_return").alias("short_mean"),
        F.avg("breadth").alias("mean_breadth"),
    )
    return agg.select(
        "mean",
        "std",
        (F.col("mean") * 12).alias("ann_mean"),
        F.try_divide(F.col("mean") * 12, F.col("std") * math.sqrt(12)).alias("sharpe"),
        F.try_divide(F.col("mean"), F.col("std") / F.sqrt(F.col("n"))).alias("t_stat"),
        "n",
        "long_mean",
        "short_mean",
        F.col("mean_breadth").cast("double").alias("mean_breadth"),
    )


SPREAD_STATISTICS_SQL = f"""
WITH {DATE_DECILES_SQL.strip()},
s AS (
  SELECT date, max(mean_return) FILTER (WHERE bucket = 10) AS l, max(mean_return) FILTER (WHERE bucket = 1) AS s,
         sum(n) AS breadth
  FROM bm GROUP BY date
),
v AS (SELECT *, l - s AS ls FROM s WHERE l IS NOT NULL AND s IS NOT NULL)
SELECT avg(ls) AS mean, stddev_samp(ls) AS std, 12 * avg(ls) AS ann_mean,
       CASE WHEN stddev_samp(ls) > 0 THEN 12 * avg(ls) / (stddev_samp(ls) * sqrt(12)) END AS sharpe,
       CASE WHEN stddev_samp(ls) > 0 THEN avg(ls) / (stddev_samp(ls) / sqrt(count(*))) END AS t_stat,
       count(*) AS n, avg(l) AS long_mean, avg(s) AS short_mean, CAST(avg(breadth) AS DOUBLE) AS mean_breadth
FROM v"""


def decile_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of monthly decile mean returns, one column per decile."""
    bm = bucket_means(spark, data_dir)
    wide = bm.groupBy("date").pivot("bucket", list(range(1, DECILES + 1))).agg(F.first("mean_return"))
    return wide.select("date", *[F.col(str(i)).alias(f"d{i}") for i in range(1, DECILES + 1)])


DECILE_RETURN_MATRIX_SQL = f"""
WITH {DATE_DECILES_SQL.strip()}
SELECT date, {", ".join(f"max(mean_return) FILTER (WHERE bucket = {i}) AS d{i}" for i in range(1, 11))}
FROM bm GROUP BY date"""


def cross_section_slopes(spark: SparkSession, data_dir: str, min_obs: int = 10) -> DataFrame:
    """Monthly OLS slope of option returns on implied volatility, for months with enough varying rows."""
    op = option_panel(spark, data_dir)
    agg = op.groupBy("date").agg(F.regr_slope("ret", SIGNAL).alias("slope"), F.regr_count("ret", SIGNAL).alias("n"))
    return agg.where((F.col("n") >= min_obs) & F.col("slope").isNotNull()).select("date", "slope", "n")


CROSS_SECTION_SLOPES_SQL = f"""
WITH {OPTION_PANEL_SQL.strip()}
SELECT date, regr_slope(ret, iv) AS slope, regr_count(ret, iv) AS n FROM op GROUP BY date
HAVING regr_count(ret, iv) >= 10 AND regr_slope(ret, iv) IS NOT NULL"""


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature array, target and month ordinal of each complete option-month."""
    op = complete_option_panel(spark, data_dir)
    return op.select(
        "option_id",
        "date",
        month_ordinal("date").cast("int").alias("time_index"),
        F.array(*[F.col(c) for c in OPTION_FEATURES]).alias("features"),
        F.col("ret").alias("target"),
    )


def export_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the model input table with the feature names in its column metadata and returns it read back."""
    df = model_inputs(spark, data_dir)
    df = df.withMetadata("features", {"feature_names": OPTION_FEATURES})
    return write_parquet(df, output_path(spark, "model_inputs"))


EXPORT_MODEL_INPUTS_SQL = f"""
WITH {OPTION_PANEL_SQL.strip()}
SELECT option_id, date, CAST(year(date) * 12 + month(date) AS INTEGER) AS time_index,
       [iv, delta, gamma, vega, moneyness, maturity, mktrf, smb, hml, rmw, cma] AS features, ret AS target
FROM op
WHERE ret IS NOT NULL AND iv IS NOT NULL AND delta IS NOT NULL AND gamma IS NOT NULL AND vega IS NOT NULL
  AND moneyness IS NOT NULL AND maturity IS NOT NULL AND mktrf IS NOT NULL AND smb IS NOT NULL AND hml IS NOT NULL
  AND rmw IS NOT NULL AND cma IS NOT NULL"""
