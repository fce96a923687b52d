"""The fund study: quarterly returns, holdings-implied returns, unobserved
performance (UP), sorts of funds on UP and the tests of its alpha and
persistence, plus monthly fund performance and factor exposures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.periods import month_end, quarter_end
from panelspark.operators import funds as fops
from panelspark.operators import portfolio
from panelspark.operators.joins import next_present_period
from panelspark.operators.quantiles import bucket_of, edges_repeat, group_edges
from panelspark.operators.regression import hac_ols, ols_by_group, significance_stars
from panelspark.operators.timeseries import wealth_path
from panelspark.plans.common import factors_monthly, fund_months, table
from panelspark.plans.equity import stock_quarterly
from panelspark.session import checkpoint_root, output_path
from panelspark.sources.sinks import write_csv, write_parquet

# Four factors of the fund alpha regressions.
FOUR_FACTORS = ["mkt", "smb", "hml", "mom"]
# Minimum funds per quarter for a UP sort, quintile count and HAC lags.
MIN_FUNDS = 20
UP_QUANTILES = 5
HAC_LAGS = 4
MIN_REGRESSION_ROWS = 12

FUND_QUARTERLY_SQL = """
fq AS (
  SELECT fund_id, last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) AS quarter,
         coalesce(product(1 + fund_ret), 1) - 1 AS fund_ret_q, CAST(count(*) AS INTEGER) AS n_months
  FROM (SELECT DISTINCT * FROM fund_months) GROUP BY ALL HAVING count(*) >= 2
)"""


def fund_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fops.quarterly_compound(fund_months(spark, data_dir), ["fund_id"], "date", ["fund_ret"], min_rows=2).withColumnRenamed(
        "fund_ret", "fund_ret_q"
    )


def fund_quarterly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fund returns compounded into calendar quarters that have at least two months."""
    return fund_quarterly(spark, data_dir).select("fund_id", "quarter", "fund_ret_q", "n_months")


FUND_QUARTERLY_RETURNS_SQL = f"""
WITH {FUND_QUARTERLY_SQL.strip()}
SELECT fund_id, quarter, fund_ret_q, n_months FROM fq"""


def factors_quarterly_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    f = table(spark, data_dir, "factors_monthly")
    return fops.quarterly_compound(f, [], "date", FOUR_FACTORS + ["rf"]).drop("n_months")


def factors_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly factor returns compounded into calendar quarters."""
    return factors_quarterly_frame(spark, data_dir).select("quarter", *FOUR_FACTORS, "rf")


FACTORS_QUARTERLY_SQL = """
fqt AS (
  SELECT last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) AS quarter,
         coalesce(product(1 + mkt), 1) - 1 AS mkt, coalesce(product(1 + smb), 1) - 1 AS smb,
         coalesce(product(1 + hml), 1) - 1 AS hml, coalesce(product(1 + mom), 1) - 1 AS mom,
         coalesce(product(1 + rf), 1) - 1 AS rf
  FROM factors_monthly GROUP BY ALL
)"""

FACTORS_QUARTERLY_QUERY_SQL = f"""
WITH {FACTORS_QUARTERLY_SQL.strip()}
SELECT quarter, mkt, smb, hml, mom, rf FROM fqt"""


def _fund_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return fund_months(spark, data_dir).select("fund_id", quarter_end("date").alias("quarter")).distinct()


def latest_holdings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of each fund's last report strictly before each quarter end in which it reports returns."""
    return fops.latest_snapshot(_fund_quarters(spark, data_dir), table(spark, data_dir, "fund_holdings"))


SNAPSHOT_SQL = """
rep AS (SELECT DISTINCT fund_id, report_date FROM fund_holdings),
snap AS (
  SELECT q.fund_id, q.quarter, max(r.report_date) AS report_date
  FROM qs q JOIN rep r ON r.fund_id = q.fund_id AND r.report_date < q.quarter
  GROUP BY ALL
)"""

LATEST_HOLDINGS_SNAPSHOT_SQL = f"""
WITH qs AS (SELECT DISTINCT fund_id, last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) AS quarter FROM fund_months),
{SNAPSHOT_SQL.strip()},
lines AS (
  SELECT fund_id, report_date, permno, sum(weight) AS weight, sum(shares) AS shares
  FROM (SELECT DISTINCT * FROM fund_holdings WHERE permno IS NOT NULL) GROUP BY ALL
)
SELECT s.fund_id, s.quarter, s.report_date, l.permno, l.weight, l.shares
FROM snap s JOIN lines l USING (fund_id, report_date)"""


def holdings_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly return implied by each fund's last disclosed holdings before the quarter."""
    fq = fund_quarterly(spark, data_dir)
    return fops.holdings_return(fq.select("fund_id", "quarter"), table(spark, data_dir, "fund_holdings"), stock_quarterly(spark, data_dir))


def _holdings_return_sql(quarters_cte: str) -> str:
    from panelspark.plans.equity import SECURITY_MONTHS_SQL, STOCK_QUARTERLY_SQL

    return f"""
{SECURITY_MONTHS_SQL.strip()}, {STOCK_QUARTERLY_SQL.strip()}, {quarters_cte.strip()},
{SNAPSHOT_SQL.strip()},
lines AS (
  SELECT fund_id, report_date, permno, sum(weight) AS weight
  FROM (SELECT DISTINCT * FROM fund_holdings WHERE permno IS NOT NULL AND weight IS NOT NULL) GROUP BY ALL
),
hr AS (
  SELECT s.fund_id, s.quarter, s.report_date, sum(l.weight * sq.ret_q) / sum(l.weight) AS holdings_ret,
         CAST(count(DISTINCT l.permno) AS INTEGER) AS n_priced
  FROM snap s JOIN lines l USING (fund_id, report_date) JOIN sq ON sq.permno = l.permno AND sq.quarter = s.quarter
  GROUP BY ALL HAVING sum(l.weight) > 0
)"""


HOLDINGS_RETURN_SQL = f"""
WITH {FUND_QUARTERLY_SQL.strip()},
{_holdings_return_sql("qs AS (SELECT fund_id, quarter FROM fq)").strip()}
SELECT fund_id, quarter, report_date, holdings_ret, n_priced FROM hr"""


def up_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UP panel: ``quarter, fund_id, up, fund_ret_q, holdings_ret``."""
    return fops.unobserved_performance(
        fund_quarterly(spark, data_dir), table(spark, data_dir, "fund_holdings"), stock_quarterly(spark, data_dir)
    )


def stored_up_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UP panel checkpointed once to the shared checkpoint folder.

    The quintile sorts read the panel four times (edges, sorted rows, next
    quarter, next return); reading a stored fund-quarter table avoids
    recomputing the holdings join for each of them and cuts the lineage.
    """
    checkpoint_root(spark)
    return up_panel(spark, data_dir).checkpoint(eager=True)


def unobserved_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund UP panel, written to the output folder and read back."""
    return write_parquet(up_panel(spark, data_dir), output_path(spark, "up_panel"))


def up_panel_with_next_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UP panel with each fund's return in the next quarter that the panel has, written as a CSV result table.

    Funds without a row in that quarter keep a null next return.
    """
    up = stored_up_panel(spark, data_dir)
    later = up.select("fund_id", F.col("quarter").alias("next_quarter"), F.col("fund_ret_q").alias("next_ret_q"))
    panel = up.join(next_present_period(up, "quarter", "next_quarter"), "quarter", "left").join(later, ["fund_id", "next_quarter"], "left")
    columns = ["quarter", "fund_id", "up", "fund_ret_q", "holdings_ret", "next_quarter", "next_ret_q"]
    return write_csv(panel.select(*columns), output_path(spark, "up_panel_with_next_return"))


UP_SQL = f"""
{FUND_QUARTERLY_SQL.strip()},
{_holdings_return_sql("qs AS (SELECT fund_id, quarter FROM fq)").strip()},
up AS (
  SELECT fq.quarter, fq.fund_id, fq.fund_ret_q - hr.holdings_ret AS up, fq.fund_ret_q, hr.holdings_ret
  FROM fq JOIN hr USING (fund_id, quarter)
)"""

UP_PANEL_WITH_NEXT_RETURN_SQL = f"""
WITH {UP_SQL.strip()},
nq AS (SELECT quarter, lead(quarter) OVER (ORDER BY quarter) AS next_quarter FROM (SELECT DISTINCT quarter FROM up))
SELECT up.*, nq.next_quarter, f.fund_ret_q AS next_ret_q
FROM up JOIN nq USING (quarter) LEFT JOIN up f ON f.fund_id = up.fund_id AND f.quarter = nq.next_quarter"""

UNOBSERVED_PERFORMANCE_SQL = f"""
WITH {UP_SQL.strip()}
SELECT quarter, fund_id, up, fund_ret_q, holdings_ret FROM up"""


def up_sorted(up: DataFrame, min_funds: int = MIN_FUNDS, q: int = UP_QUANTILES) -> DataFrame:
    """UP quintiles per quarter (skipping thin quarters and tied edges) with each fund's return in the next panel quarter.

    Returns ``quarter`` (the holding quarter), ``quintile``, ``fund_id`` and ``next_ret``.
    """
    probs = [k / q for k in range(1, q)]
    edges = group_edges(up, ["quarter"], "up", probs, "_e")
    edges = edges.where((F.col("_e_n") >= min_funds) & ~edges_repeat("_e")).select("quarter", "_e")
    sorted_ = up.join(edges, ["quarter"], "inner").withColumn("quintile", bucket_of("up", "_e"))
    nxt = next_present_period(up, "quarter", "next_quarter")
    fut = up.select("fund_id", F.col("quarter").alias("next_quarter"), F.col("fund_ret_q").alias("next_ret"))
    return (
        sorted_.join(nxt, ["quarter"], "inner")
        .join(fut, ["fund_id", "next_quarter"], "inner")
        .select(F.col("next_quarter").alias("quarter"), "quintile", "fund_id", "next_ret")
    )


def up_long_short_frame(up: DataFrame, min_funds: int = MIN_FUNDS) -> DataFrame:
    s = up_sorted(up, min_funds)
    agg = s.groupBy("quarter").agg(
        F.avg(F.when(F.col("quintile") == UP_QUANTILES, F.col("next_ret"))).alias("q5_return"),
        F.avg(F.when(F.col("quintile") == 1, F.col("next_ret"))).alias("q1_return"),
        F.count("*").cast("int").alias("n_funds"),
        F.count(F.when(F.col("quintile") == UP_QUANTILES, 1)).cast("int").alias("n_q5"),
        F.count(F.when(F.col("quintile") == 1, 1)).cast("int").alias("n_q1"),
    )
    agg = agg.where((F.col("n_funds") >= min_funds) & F.col("q5_return").isNotNull() & F.col("q1_return").isNotNull())
    return agg.select(
        "quarter", (F.col("q5_return") - F.col("q1_return")).alias("ls_return"), "q5_return", "q1_return", "n_funds", "n_q5", "n_q1"
    )


def up_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly top-minus-bottom UP quintile return, formed on UP and held one quarter."""
    return up_long_short_frame(stored_up_panel(spark, data_dir))


UP_SORT_SQL = """
cnt AS (SELECT quarter FROM up GROUP BY quarter HAVING count(up) >= 20),
ed AS (
  SELECT quarter, quantile_cont(up + 0.0, [0.2, 0.4, 0.6, 0.8]) AS e FROM up WHERE quarter IN (SELECT quarter FROM cnt) GROUP BY quarter
),
ed2 AS (SELECT * FROM ed WHERE len(list_distinct(e)) = len(e)),
qlist AS (SELECT DISTINCT quarter FROM up),
nx AS (SELECT quarter, lead(quarter) OVER (ORDER BY quarter) AS next_quarter FROM qlist),
srt AS (
  SELECT nx.next_quarter AS quarter, CAST(1 + len(list_filter(ed2.e, lambda v: v < up.up + 0.0)) AS INTEGER) AS quintile,
         up.fund_id, f.fund_ret_q AS next_ret
  FROM up JOIN ed2 USING (quarter) JOIN nx USING (quarter)
  JOIN up f ON f.fund_id = up.fund_id AND f.quarter = nx.next_quarter
)"""

UP_LONG_SHORT_SQL = f"""
WITH {UP_SQL.strip()}, {UP_SORT_SQL.strip()},
a AS (
  SELECT quarter, avg(next_ret) FILTER (WHERE quintile = 5) AS q5_return, avg(next_ret) FILTER (WHERE quintile = 1) AS q1_return,
         CAST(count(*) AS INTEGER) AS n_funds, CAST(count(*) FILTER (WHERE quintile = 5) AS INTEGER) AS n_q5,
         CAST(count(*) FILTER (WHERE quintile = 1) AS INTEGER) AS n_q1
  FROM srt GROUP BY quarter
)
SELECT quarter, q5_return - q1_return AS ls_return, q5_return, q1_return, n_funds, n_q5, n_q1
FROM a WHERE n_funds >= 20 AND q5_return IS NOT NULL AND q1_return IS NOT NULL"""


def up_quintile_series(up: DataFrame) -> DataFrame:
    """Equal-weighted next-quarter return of each UP quintile, stamped with the holding quarter."""
    return up_sorted(up).groupBy("quarter", "quintile").agg(F.avg("next_ret").alias("ret"))


def up_quintile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-quarter return of each UP quintile, annualised, with Sharpe ratio and a monotonicity flag."""
    return up_quintile_profile_frame(up_quintile_series(stored_up_panel(spark, data_dir)))


def up_quintile_profile_frame(series: DataFrame) -> DataFrame:
    """The profile of a table with each quintile's quarterly return."""
    prof = series.groupBy("quintile").agg(
        F.avg("ret").alias("mean_return"), F.stddev_samp("ret").alias("std_return"), F.count("*").cast("int").alias("n_quarters")
    )
    prof = prof.select(
        "quintile",
        "mean_return",
        (F.col("mean_return") * 4).alias("annual_return"),
        "std_return",
        F.when(F.col("std_return") > 0, F.col("mean_return") * 4 / (F.col("std_return") * 2)).alias("sharpe"),
        "n_quarters",
    )
    # The profile has at most five rows, so these windows run over a tiny table.
    w_all = Window.partitionBy(F.lit(1))
    step = F.col("annual_return") - F.lag("annual_return").over(Window.partitionBy(F.lit(1)).orderBy("quintile"))
    prof = prof.withColumn("_up", F.coalesce(step > 0, F.lit(True)))
    monotonic = (F.count("*").over(w_all) == UP_QUANTILES) & (F.min(F.col("_up").cast("int")).over(w_all) == 1)
    return prof.withColumn("monotonic", monotonic).drop("_up")


UP_QUINTILE_PROFILE_SQL = f"""
WITH {UP_SQL.strip()}, {UP_SORT_SQL.strip()},
s AS (SELECT quarter, quintile, avg(next_ret) AS ret FROM srt GROUP BY ALL),
p AS (
  SELECT quintile, avg(ret) AS mean_return, 4 * avg(ret) AS annual_return, stddev_samp(ret) AS std_return,
         CASE WHEN stddev_samp(ret) > 0 THEN 4 * avg(ret) / (2 * stddev_samp(ret)) END AS sharpe,
         CAST(count(*) AS INTEGER) AS n_quarters
  FROM s GROUP BY quintile
),
m AS (
  SELECT count(*) = 5 AND bool_and(coalesce(d > 0, true)) AS monotonic
  FROM (SELECT annual_return - lag(annual_return) OVER (ORDER BY quintile) AS d FROM p)
)
SELECT quintile, mean_return, annual_return, std_return, sharpe, n_quarters, m.monotonic FROM p, m"""


def up_alpha_frame(ls: DataFrame, fq: DataFrame) -> DataFrame:
    d = ls.select("quarter", "ls_return").join(fq, ["quarter"], "inner")
    res = hac_ols(d, [], "quarter", "ls_return", FOUR_FACTORS, max_lags=HAC_LAGS, min_obs=MIN_REGRESSION_ROWS)
    a = res.where(F.col("term") == "intercept")
    return a.select(
        F.col("coef").alias("alpha"),
        (F.col("coef") * 4).alias("alpha_annual"),
        "t_stat",
        "p_value",
        "n",
        "r2",
        significance_stars("t_stat").alias("stars"),
    )


def up_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-factor alpha of the UP long-short series with a Newey-West t-statistic."""
    return up_alpha_frame(up_long_short(spark, data_dir), factors_quarterly_frame(spark, data_dir))


def up_quintile_alphas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-factor alpha and Newey-West t-statistic of each UP quintile's return series."""
    return up_quintile_alphas_frame(up_quintile_series(stored_up_panel(spark, data_dir)), factors_quarterly_frame(spark, data_dir))


def up_quintile_alphas_frame(series: DataFrame, fq: DataFrame) -> DataFrame:
    d = series.join(fq, ["quarter"], "inner")
    res = hac_ols(d, ["quintile"], "quarter", "ret", FOUR_FACTORS, max_lags=HAC_LAGS, min_obs=MIN_REGRESSION_ROWS)
    return res.where(F.col("term") == "intercept").select("quintile", F.col("coef").alias("alpha"), "t_stat", "n")


def up_persistence_frame(up: DataFrame, min_funds: int = MIN_FUNDS) -> DataFrame:
    lagged = portfolio.previous_row(up, "fund_id", "quarter", "up", "up_lag")
    slopes = lagged.groupBy("quarter").agg(
        F.regr_slope("up", "up_lag").alias("slope"), F.regr_count("up", "up_lag").alias("n")
    ).where((F.col("n") >= min_funds) & F.col("slope").isNotNull())
    agg = slopes.agg(F.avg("slope").alias("mean_slope"), F.stddev_pop("slope").alias("_sd"), F.count("*").alias("_t"))
    t = F.when(F.col("_t") >= 2, F.try_divide(F.col("mean_slope"), F.col("_sd") / F.sqrt(F.col("_t"))))
    return agg.select(
        "mean_slope", t.alias("t_stat"), F.col("_t").cast("int").alias("n_quarters"),
        F.coalesce(t > 1.96, F.lit(False)).alias("persistent"),
    )


def up_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fama-MacBeth mean of quarterly slopes of UP on its own lag, with a t-test of persistence."""
    return up_persistence_frame(up_panel(spark, data_dir))


UP_PERSISTENCE_SQL = f"""
WITH {UP_SQL.strip()},
l AS (SELECT quarter, up, lag(up) OVER (PARTITION BY fund_id ORDER BY quarter) AS up_lag FROM up),
s AS (
  SELECT quarter, regr_slope(up, up_lag) AS slope FROM l GROUP BY quarter
  HAVING regr_count(up, up_lag) >= 20 AND regr_slope(up, up_lag) IS NOT NULL
),
a AS (SELECT avg(slope) AS mean_slope, stddev_pop(slope) AS sd, count(*) AS t FROM s)
SELECT mean_slope, CASE WHEN t >= 2 AND sd > 0 THEN mean_slope / (sd / sqrt(t)) END AS t_stat, CAST(t AS INTEGER) AS n_quarters,
       coalesce(CASE WHEN t >= 2 AND sd > 0 THEN mean_slope / (sd / sqrt(t)) END > 1.96, false) AS persistent
FROM a"""


def unobserved_performance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole fund study and writes its result tables; returns one row per table written.

    The UP panel is written first and every later table reads it back, so
    the holdings work runs once.
    """
    up = write_parquet(up_panel(spark, data_dir), output_path(spark, "study_up_panel"))
    fq = factors_quarterly_frame(spark, data_dir)
    ls = write_parquet(up_long_short_frame(up), output_path(spark, "study_long_short"))
    quintiles = write_parquet(up_quintile_series(up), output_path(spark, "study_quintiles"))
    results = {
        "up_panel": up,
        "long_short": ls,
        "alpha": write_parquet(up_alpha_frame(ls, fq), output_path(spark, "study_alpha")),
        "quintile_series": quintiles,
        "quintile_profile": write_parquet(up_quintile_profile_frame(quintiles), output_path(spark, "study_profile")),
        "persistence": write_parquet(up_persistence_frame(up), output_path(spark, "study_persistence")),
    }
    rows = [(name, df.inputFiles()[0].rsplit("/", 1)[0] if df.inputFiles() else "", df.count()) for name, df in results.items()]
    return spark.createDataFrame(rows, "result string, path string, n_rows long")


def fund_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fund returns minus the risk-free rate of the same month (missing rate counts as zero)."""
    fm = fund_months(spark, data_dir).withColumn("month", month_end("date"))
    j = fm.join(factors_monthly(spark, data_dir).select("month", "rf"), ["month"], "left")
    rf = F.coalesce(F.col("rf"), F.lit(0.0))
    return j.select("fund_id", "date", "fund_ret", rf.alias("rf"), (F.col("fund_ret") - rf).alias("excess"))


FUND_EXCESS_RETURNS_SQL = """
SELECT m.fund_id, m.date, m.fund_ret, coalesce(f.rf, 0) AS rf, m.fund_ret - coalesce(f.rf, 0) AS excess
FROM (SELECT DISTINCT * FROM fund_months) m LEFT JOIN factors_monthly f ON last_day(f.date) = last_day(m.date)"""


def attach_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund months with that month's factors; months without a return or a complete factor row are dropped."""
    fm = fund_months(spark, data_dir).withColumn("month", month_end("date"))
    j = fm.join(factors_monthly(spark, data_dir), ["month"], "inner")
    return j.select("fund_id", "date", "fund_ret", *FOUR_FACTORS, "rf").na.drop(subset=["fund_ret", *FOUR_FACTORS, "rf"])


ATTACH_FACTORS_SQL = """
SELECT m.fund_id, m.date, m.fund_ret, f.mkt, f.smb, f.hml, f.mom, f.rf
FROM (SELECT DISTINCT * FROM fund_months) m JOIN factors_monthly f ON last_day(f.date) = last_day(m.date)
WHERE m.fund_ret IS NOT NULL AND f.mkt IS NOT NULL AND f.smb IS NOT NULL AND f.hml IS NOT NULL AND f.mom IS NOT NULL
  AND f.rf IS NOT NULL"""


def require_cross_section(spark: SparkSession, data_dir: str, n: int = MIN_FUNDS) -> DataFrame:
    """Fund months of dates on which at least ``n`` funds report a return."""
    fm = fund_months(spark, data_dir).where(F.col("fund_ret").isNotNull())
    counts = fm.groupBy("date").agg(F.count_distinct("fund_id").alias("n_funds")).where(F.col("n_funds") >= n)
    return fm.join(counts, ["date"], "inner").select("fund_id", "date", "fund_ret", "n_funds")


REQUIRE_CROSS_SECTION_SQL = """
WITH m AS (SELECT DISTINCT * FROM fund_months WHERE fund_ret IS NOT NULL),
c AS (SELECT date, count(DISTINCT fund_id) AS n_funds FROM m GROUP BY date HAVING count(DISTINCT fund_id) >= 20)
SELECT m.fund_id, m.date, m.fund_ret, c.n_funds FROM m JOIN c USING (date)"""


def performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised return, volatility, Sharpe ratio and maximum drawdown of each fund's monthly returns."""
    fm = fund_months(spark, data_dir).withColumn("month", month_end("date"))
    j = fm.join(factors_monthly(spark, data_dir).select("month", "rf"), ["month"], "left")
    return portfolio.performance_metrics(j, ["fund_id"], "date", "fund_ret", rf="rf", periods_per_year=12)


PERFORMANCE_METRICS_SQL = """
WITH m AS (
  SELECT m.fund_id, m.date, m.fund_ret AS r, coalesce(f.rf, 0) AS rf
  FROM (SELECT DISTINCT * FROM fund_months) m LEFT JOIN factors_monthly f ON last_day(f.date) = last_day(m.date)
  WHERE m.fund_ret IS NOT NULL
),
w AS (SELECT *, product(1 + r) OVER (PARTITION BY fund_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth FROM m),
p AS (SELECT *, max(wealth) OVER (PARTITION BY fund_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM w),
a AS (SELECT fund_id, avg(r) AS mr, stddev_samp(r) AS sd, avg(r - rf) AS me, min((wealth - peak) / peak) AS dd, count(*) AS n FROM p GROUP BY fund_id)
SELECT fund_id,
       CASE WHEN n >= 2 THEN 12 * mr END AS ann_return,
       CASE WHEN n >= 2 THEN sd * sqrt(12) END AS ann_vol,
       CASE WHEN n >= 2 AND sd > 0 THEN 12 * me / (sd * sqrt(12)) END AS sharpe,
       CASE WHEN n >= 2 THEN dd END AS max_drawdown,
       CASE WHEN n >= 2 THEN n ELSE 0 END AS n_periods
FROM a"""


def drawdown_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wealth path, running peak and drawdown of each fund's monthly returns."""
    fm = fund_months(spark, data_dir).where(F.col("fund_ret").isNotNull())
    return wealth_path(fm, "fund_id", "date", "fund_ret").select("fund_id", "date", "wealth", "peak", "drawdown")


DRAWDOWN_PATH_SQL = """
WITH m AS (SELECT DISTINCT * FROM fund_months WHERE fund_ret IS NOT NULL),
w AS (SELECT fund_id, date, product(1 + fund_ret) OVER (PARTITION BY fund_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth FROM m),
p AS (SELECT *, max(wealth) OVER (PARTITION BY fund_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM w)
SELECT fund_id, date, wealth, peak, (wealth - peak) / peak AS drawdown FROM p"""


def factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-factor OLS of each fund's monthly excess return: alpha, betas, R-squared and months used."""
    fm = fund_months(spark, data_dir).withColumn("month", month_end("date"))
    j = fm.join(factors_monthly(spark, data_dir), ["month"], "left")
    j = j.withColumn("y", F.col("fund_ret") - F.coalesce(F.col("rf"), F.lit(0.0)))
    res = ols_by_group(j, ["fund_id"], "y", FOUR_FACTORS, min_obs=MIN_REGRESSION_ROWS)
    return res.select(
        "fund_id", F.col("intercept").alias("alpha"), *[F.col(f"b_{f}") for f in FOUR_FACTORS], "r2", "n"
    )
