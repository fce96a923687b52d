"""Data checks over the raw panels: size and shape, duplicate keys, missing
values, distributions before and after winsorizing, target alignment and the
correlation of a constructed size spread with the published size factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import crosssection, timeseries
from panelspark.operators.quantiles import group_edges
from panelspark.plans.common import factors_monthly, security_months, table
from panelspark.plans.equity import SECURITY_MONTHS_SQL, exclude_financials, security_universe
from panelspark.plans.fundamentals import asof_fundamentals

# Panels summarised by panel_summary: (table, entity column, main value column).
SUMMARY_PANELS = [("security_months", "permno", "retx"), ("fund_months", "fund_id", "fund_ret"), ("option_months", "option_id", "ret")]
# Tables checked for one row per entity and period: (table, entity column, period column).
KEYED_TABLES = [
    ("security_months", "permno", "date"),
    ("fund_months", "fund_id", "date"),
    ("option_months", "option_id", "date"),
    ("quotes_daily", "ticker", "date"),
]
MISSINGNESS_VARIABLES = ["ret", "retx", "prc", "shrout", "vol"]


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct entities and periods, date range, mean and std of the main value of each raw panel."""
    parts = []
    for name, entity, value in SUMMARY_PANELS:
        t = table(spark, data_dir, name)
        parts.append(
            t.agg(
                F.count("*").alias("n_rows"),
                F.count_distinct(entity).alias("n_entities"),
                F.count_distinct("date").alias("n_periods"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.avg(value).alias("mean"),
                F.stddev_samp(value).alias("std"),
            ).select(F.lit(name).alias("panel"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PANEL_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS panel, count(*) AS n_rows, count(DISTINCT {e}) AS n_entities, count(DISTINCT date) AS n_periods,
       min(date) AS first_date, max(date) AS last_date, avg({v}) AS mean, stddev_samp({v}) AS std FROM {n}"""
    for n, e, v in SUMMARY_PANELS
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity-period key that occurs more than once, with its row count and number of distinct rows."""
    parts = []
    for name, entity, period in KEYED_TABLES:
        t = table(spark, data_dir, name)
        per_row = t.groupBy(*t.columns).agg(F.count("*").alias("_c"))
        per_key = per_row.groupBy(entity, period).agg(F.sum("_c").alias("n"), F.count("*").alias("n_distinct"))
        parts.append(
            per_key.where(F.col("n") > 1).select(
                F.lit(name).alias("table_name"), F.col(entity).cast("string").alias("entity"), F.col(period).alias("date"),
                "n", "n_distinct",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, CAST({e} AS VARCHAR) AS entity, {d} AS date, sum(c) AS n, count(*) AS n_distinct
FROM (SELECT *, count(*) AS c FROM {n} GROUP BY ALL) GROUP BY {e}, {d} HAVING sum(c) > 1"""
    for n, e, d in KEYED_TABLES
)


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of null values of each variable in each month of the security file (codes count as null)."""
    sm = security_months(spark, data_dir).select("month", *MISSINGNESS_VARIABLES)
    long = sm.unpivot(["month"], MISSINGNESS_VARIABLES, "variable", "value")
    return long.groupBy("variable", "month").agg(
        F.avg(F.col("value").isNull().cast("double")).alias("share_null"), F.count("*").alias("n")
    )


MISSINGNESS_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}
""" + "\nUNION ALL\n".join(
    f"SELECT '{v}' AS variable, month, avg(CASE WHEN {v} IS NULL THEN 1.0 ELSE 0.0 END) AS share_null, count(*) AS n FROM sm GROUP BY month"
    for v in MISSINGNESS_VARIABLES
)


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and percentiles of return and size, raw and after monthly 1%/99% winsorizing."""
    sm = security_months(spark, data_dir).select("date", "ret", "me")
    w = crosssection.winsorize(sm, "date", ["ret", "me"], 0.01)
    long = w.select(
        F.explode(
            F.array(
                F.struct(F.lit("ret").alias("variable"), F.lit("raw").alias("stage"), F.col("ret").alias("x")),
                F.struct(F.lit("ret").alias("variable"), F.lit("winsorized").alias("stage"), F.col("ret_w").alias("x")),
                F.struct(F.lit("me").alias("variable"), F.lit("raw").alias("stage"), F.col("me").alias("x")),
                F.struct(F.lit("me").alias("variable"), F.lit("winsorized").alias("stage"), F.col("me_w").alias("x")),
            )
        ).alias("r")
    ).select("r.*").where(F.col("x").isNotNull())
    moments = long.groupBy("variable", "stage").agg(
        F.count("*").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"), F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    pct = group_edges(long, ["variable", "stage"], "x", [0.01, 0.5, 0.99], "_q")
    return moments.join(pct, ["variable", "stage"]).select(
        "variable", "stage", "n", "mean", "std", "min", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p99"), "max",
    )


DISTRIBUTION_REPORT_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
q AS (
  SELECT date, quantile_cont(ret, 0.01) AS r1, quantile_cont(ret, 0.99) AS r99,
         quantile_cont(me, 0.01) AS m1, quantile_cont(me, 0.99) AS m99
  FROM sm GROUP BY date
),
w AS (
  SELECT sm.ret, sm.me,
         CASE WHEN ret IS NULL THEN NULL WHEN ret < r1 THEN r1 WHEN ret > r99 THEN r99 ELSE ret END AS ret_w,
         CASE WHEN me IS NULL THEN NULL WHEN me < m1 THEN m1 WHEN me > m99 THEN m99 ELSE me END AS me_w
  FROM sm JOIN q USING (date)
),
l AS (
  SELECT 'ret' AS variable, 'raw' AS stage, ret AS x FROM w UNION ALL
  SELECT 'ret', 'winsorized', ret_w FROM w UNION ALL
  SELECT 'me', 'raw', me FROM w UNION ALL
  SELECT 'me', 'winsorized', me_w FROM w
)
SELECT variable, stage, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x + 0.0, 0.01) AS p01, quantile_cont(x + 0.0, 0.5) AS p50, quantile_cont(x + 0.0, 0.99) AS p99, max(x) AS max
FROM l WHERE x IS NOT NULL GROUP BY variable, stage"""


def target_alignment_check(spark: SparkSession, data_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Security months whose stated target differs from next month's excess return.

    The stated target here is the next calendar month's ``retx`` (a naive
    stand-in that omits dividends and the risk-free rate), so the check has
    something to find.
    """
    sm = security_months(spark, data_dir).join(factors_monthly(spark, data_dir).select("month", "rf"), ["month"], "left")
    sm = sm.withColumn("_ex", F.col("ret") - F.coalesce(F.col("rf"), F.lit(0.0)))
    sm = sm.withColumn("target", timeseries.value_at_offset("retx", "permno", "k", 1)).withColumn(
        "expected", timeseries.value_at_offset("_ex", "permno", "k", 1)
    )
    one_null = F.col("target").isNull() != F.col("expected").isNull()
    differ = F.abs(F.col("target") - F.col("expected")) > tolerance
    return sm.where(one_null | F.coalesce(differ, F.lit(False))).select("permno", "date", "target", "expected")


TARGET_ALIGNMENT_CHECK_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
x AS (SELECT sm.*, sm.ret - coalesce(f.rf, 0) AS ex FROM sm LEFT JOIN factors_monthly f ON last_day(f.date) = sm.month),
j AS (SELECT a.permno, a.date, b.retx AS target, b.ex AS expected FROM x a LEFT JOIN x b ON b.permno = a.permno AND b.k = a.k + 1)
SELECT permno, date, target, expected FROM j
WHERE (target IS NULL) <> (expected IS NULL) OR abs(target - expected) > 1e-9"""


def benchmark_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of a small-minus-big spread (split at the median of last month's size) with the size factor."""
    sm = security_months(spark, data_dir)
    sm = sm.withColumn("me_lag", timeseries.value_at_offset("me", "permno", "k", -1))
    usable = sm.where(F.col("ret").isNotNull() & F.col("me_lag").isNotNull())
    med = group_edges(usable, ["month"], "me_lag", [0.5], "_e").select("month", F.col("_e")[0].alias("_med"))
    s = usable.join(med, ["month"]).groupBy("month").agg(
        (
            F.avg(F.when(F.col("me_lag") <= F.col("_med"), F.col("ret")))
            - F.avg(F.when(F.col("me_lag") > F.col("_med"), F.col("ret")))
        ).alias("spread")
    )
    j = s.join(factors_monthly(spark, data_dir).select("month", "smb"), ["month"]).where(
        F.col("spread").isNotNull() & F.col("smb").isNotNull()
    )
    agg = j.agg(
        F.covar_samp("spread", "smb").alias("_c"), F.stddev_samp("spread").alias("_sx"), F.stddev_samp("smb").alias("_sy"),
        F.count("*").alias("n"), F.avg("spread").alias("mean_spread"), F.avg("smb").alias("mean_smb"),
    )
    return agg.select(F.try_divide(F.col("_c"), F.col("_sx") * F.col("_sy")).alias("correlation"), "n", "mean_spread", "mean_smb")


BENCHMARK_CORRELATION_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
l AS (SELECT a.month, a.ret, b.me AS me_lag FROM sm a JOIN sm b ON b.permno = a.permno AND b.k = a.k - 1
      WHERE a.ret IS NOT NULL AND b.me IS NOT NULL),
m AS (SELECT month, median(me_lag) AS med FROM l GROUP BY month),
s AS (
  SELECT month, avg(ret) FILTER (WHERE me_lag <= med) - avg(ret) FILTER (WHERE me_lag > med) AS spread
  FROM l JOIN m USING (month) GROUP BY month
),
j AS (SELECT s.spread, f.smb FROM s JOIN factors_monthly f ON last_day(f.date) = s.month WHERE s.spread IS NOT NULL AND f.smb IS NOT NULL)
SELECT CASE WHEN stddev_samp(spread) > 0 AND stddev_samp(smb) > 0 THEN covar_samp(spread, smb) / (stddev_samp(spread) * stddev_samp(smb)) END
         AS correlation,
       count(*) AS n, avg(spread) AS mean_spread, avg(smb) AS mean_smb
FROM j"""


def stage_stats(df: DataFrame, stage: str, step: int, entity: str = "permno", date: str = "date") -> DataFrame:
    """Rows, distinct securities, date range and mean securities per month of one panel stage (one row)."""
    per_entity = df.groupBy(entity).agg(F.count("*").alias("_r"), F.min(date).alias("_d0"), F.max(date).alias("_d1"))
    a = per_entity.agg(
        F.sum("_r").alias("n_rows"), F.count("*").alias("n_securities"), F.min("_d0").alias("first_date"),
        F.max("_d1").alias("last_date"), F.lit(None).cast("double").alias("securities_per_month"),
    )
    per_month = df.groupBy(date).agg(F.count_distinct(entity).alias("_e"))
    b = per_month.agg(
        F.lit(None).cast("long").alias("n_rows"), F.lit(None).cast("long").alias("n_securities"),
        F.lit(None).cast("date").alias("first_date"), F.lit(None).cast("date").alias("last_date"),
        F.avg("_e").alias("securities_per_month"),
    )
    both = a.unionByName(b).withColumn("step", F.lit(step)).withColumn("stage", F.lit(stage))
    return both.groupBy("step", "stage").agg(
        *[F.max(c).alias(c) for c in ["n_rows", "n_securities", "first_date", "last_date", "securities_per_month"]]
    )


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, securities and date range after each panel stage, and the share of security months matched to fundamentals."""
    raw = table(spark, data_dir, "security_months")
    dedup = security_months(spark, data_dir)
    universe = security_universe(spark, data_dir)
    ex_fin = exclude_financials(spark, data_dir).join(universe.select("permno", "date"), ["permno", "date"], "left_semi")
    matched = asof_fundamentals(spark, data_dir).withColumnRenamed("month", "date")
    stages = [
        stage_stats(raw, "raw", 1),
        stage_stats(dedup, "deduplicated", 2),
        stage_stats(universe, "common stock, main exchange, price screen", 3),
        stage_stats(ex_fin, "financials excluded", 4),
        stage_stats(matched.where(F.col("gvkey").isNotNull()), "matched to fundamentals", 5),
    ]
    out = stages[0]
    for st in stages[1:]:
        out = out.unionByName(st)
    share = matched.agg(F.avg(F.col("gvkey").isNotNull().cast("double")).alias("share_matched")).withColumn("step", F.lit(5))
    return out.join(share, ["step"], "left").orderBy("step")
