"""Jobs over the monthly security file: cleaning, universe screens, characteristics and targets.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; the
``*_SQL`` constants state the same results in plain SQL over the raw tables
(registered as views under their table names) and serve as reference checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_end, ordinal_to_month_end, quarter_end
from panelspark.functions.values import compound
from panelspark.operators import cleaning, crosssection, quantiles, timeseries
from panelspark.operators.joins import match_interval
from panelspark.plans.common import delistings, factors_monthly, security_months, table
from panelspark.session import output_path
from panelspark.sources.sinks import write_ordered_panel, write_parquet

# Common-stock share codes, main exchanges and minimum price of the standard universe.
COMMON_SHARE_CODES = [10, 11]
MAIN_EXCHANGES = [1, 2, 3]
MIN_PRICE = 5.0
# Industry codes of financial firms.
FINANCIAL_SIC_RANGE = (6000, 6999)

# Reference SQL building blocks: deduplicated security months with the parsed return.
SECURITY_MONTHS_SQL = """
sm AS (
  SELECT permno, permco, date, last_day(date) AS month, year(date) * 12 + month(date) AS k,
         CASE WHEN TRY_CAST(trim(ret) AS DOUBLE) IN (-66.0, -99.0) OR isnan(TRY_CAST(trim(ret) AS DOUBLE))
              THEN NULL ELSE TRY_CAST(trim(ret) AS DOUBLE) END AS ret,
         retx, prc, shrout, vol, abs(prc) * shrout / 1000 AS me
  FROM (SELECT DISTINCT * FROM security_months)
)"""

NAME_MATCH_SQL = """
nm AS (
  SELECT * FROM (
    SELECT sm.permno, sm.date, n.shrcd, n.exchcd, n.siccd,
           row_number() OVER (PARTITION BY sm.permno, sm.date
                              ORDER BY n.namedt DESC, n.shrcd DESC NULLS LAST, n.exchcd DESC NULLS LAST,
                                       n.siccd DESC NULLS LAST) AS rn
    FROM sm JOIN security_names n
      ON n.permno = sm.permno AND n.namedt <= sm.date AND (n.nameendt IS NULL OR sm.date <= n.nameendt)
  ) WHERE rn = 1
)"""


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "security_names")


def clean_security_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per security and date, written to the output folder and read back."""
    cleaned = cleaning.clean_security_months(table(spark, data_dir, "security_months"))
    return write_parquet(cleaned, output_path(spark, "clean_security_months"))


CLEAN_SECURITY_MONTHS_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}
SELECT permno, permco, date, month, ret, retx, abs(prc) AS price,
       CASE WHEN prc IS NULL THEN NULL ELSE prc < 0 END AS bid_ask, shrout, vol, me
FROM sm"""


def delisting_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security months with the delisting return of the same calendar month folded in."""
    sm = security_months(spark, data_dir)
    dl = delistings(spark, data_dir).select("permno", month_end("dlstdt").alias("month"), "dlret", "dlstcd")
    j = sm.join(dl, ["permno", "month"], "left")
    adj = F.when(F.col("ret").isNotNull() & F.col("dlret").isNotNull(), (1 + F.col("ret")) * (1 + F.col("dlret")) - 1).otherwise(
        F.coalesce(F.col("ret"), F.col("dlret"))
    )
    return j.withColumn("adj_ret", adj)


def delisting_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return with the delisting return of that month compounded in."""
    return delisting_adjusted(spark, data_dir).select("permno", "date", "ret", "dlret", "dlstcd", "adj_ret")


DELISTING_SQL = """
dl AS (SELECT DISTINCT permno, last_day(dlstdt) AS month, dlret, dlstcd FROM delistings),
adj AS (
  SELECT sm.*, dl.dlret, dl.dlstcd,
         CASE WHEN sm.ret IS NOT NULL AND dl.dlret IS NOT NULL THEN (1 + sm.ret) * (1 + dl.dlret) - 1
              ELSE coalesce(sm.ret, dl.dlret) END AS adj_ret
  FROM sm LEFT JOIN dl ON dl.permno = sm.permno AND dl.month = sm.month
)"""

DELISTING_ADJUSTED_RETURNS_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}, {DELISTING_SQL.strip()}
SELECT permno, date, ret, dlret, dlstcd, adj_ret FROM adj"""


def security_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common stocks on the main exchanges priced at or above the minimum, by the name record valid on each date."""
    sm = security_months(spark, data_dir).select("permno", "date", "prc")
    m = match_interval(
        sm, _names(spark, data_dir), "permno", "date", "namedt", "nameendt", ["permno", "date"],
        ["shrcd", "exchcd", "siccd"], how="inner",
    )
    return m.where(
        F.col("shrcd").isin(*COMMON_SHARE_CODES) & F.col("exchcd").isin(*MAIN_EXCHANGES) & (F.abs("prc") >= MIN_PRICE)
    ).select("permno", "date", "shrcd", "exchcd", "siccd", F.abs("prc").alias("price"))


SECURITY_UNIVERSE_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}, {NAME_MATCH_SQL.strip()}
SELECT sm.permno, sm.date, nm.shrcd, nm.exchcd, nm.siccd, abs(sm.prc) AS price
FROM sm JOIN nm USING (permno, date)
WHERE nm.shrcd IN (10, 11) AND nm.exchcd IN (1, 2, 3) AND abs(sm.prc) >= 5"""


def exclude_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops security months whose valid industry code is financial; unknown industry is kept."""
    sm = security_months(spark, data_dir).select("permno", "date")
    m = match_interval(sm, _names(spark, data_dir), "permno", "date", "namedt", "nameendt", ["permno", "date"], ["siccd"])
    lo, hi = FINANCIAL_SIC_RANGE
    return m.where(F.col("siccd").isNull() | ~F.col("siccd").between(lo, hi)).select("permno", "date", "siccd")


EXCLUDE_FINANCIALS_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}, {NAME_MATCH_SQL.strip()}
SELECT sm.permno, sm.date, nm.siccd
FROM sm LEFT JOIN nm USING (permno, date)
WHERE nm.siccd IS NULL OR nm.siccd NOT BETWEEN 6000 AND 6999"""


def company_market_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company market equity over share classes, assigned to the largest class (ties to the larger permno)."""
    sm = security_months(spark, data_dir)
    agg = sm.groupBy("permco", "date").agg(
        F.max(F.struct(F.col("me"), F.col("permno"))).alias("_kept"),
        F.sum("me").alias("company_me"),
        F.count("*").alias("n_classes"),
    )
    return agg.select("permco", "date", F.col("_kept.permno").alias("permno"), F.col("_kept.me").alias("me"), "company_me", "n_classes")


COMPANY_MARKET_EQUITY_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}
SELECT permco, date,
       arg_max(permno, (CASE WHEN me IS NULL THEN 0 ELSE 1 END, coalesce(me, 0), permno)) AS permno,
       arg_max(me, (CASE WHEN me IS NULL THEN 0 ELSE 1 END, coalesce(me, 0), permno)) AS me,
       sum(me) AS company_me, count(*) AS n_classes
FROM sm GROUP BY permco, date"""


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded return of calendar months t-12 to t-2, needing eight valid months."""
    sm = security_months(spark, data_dir)
    return timeseries.momentum(sm).select("permno", "date", "mom", "n_valid")


MOMENTUM_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
w AS (
  SELECT permno, date,
         product(1 + ret) OVER win - 1 AS m, count(ret) OVER win AS n_valid
  FROM sm WINDOW win AS (PARTITION BY permno ORDER BY k RANGE BETWEEN 12 PRECEDING AND 2 PRECEDING)
)
SELECT permno, date, CASE WHEN n_valid >= 8 THEN m END AS mom, CAST(n_valid AS INTEGER) AS n_valid FROM w"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-month sample volatility of returns, needing six valid months."""
    sm = security_months(spark, data_dir)
    return timeseries.rolling_volatility(sm).select("permno", "date", "vol", "n_obs")


ROLLING_VOLATILITY_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
w AS (
  SELECT permno, date, stddev_samp(ret) OVER win AS sd, count(ret) OVER win AS n
  FROM sm WINDOW win AS (PARTITION BY permno ORDER BY k RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT permno, date, CASE WHEN n >= 6 THEN sd END AS vol, CAST(n AS INTEGER) AS n_obs FROM w"""


def rolling_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-month turnover and Amihud illiquidity, needing six usable months each."""
    sm = security_months(spark, data_dir)
    return timeseries.rolling_liquidity(sm).select("permno", "date", "turnover", "illiq")


ROLLING_LIQUIDITY_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
x AS (
  SELECT permno, date, k,
         CASE WHEN vol IS NOT NULL AND shrout > 0 THEN vol / shrout END AS turn,
         CASE WHEN ret IS NOT NULL AND abs(prc) * vol > 0 THEN abs(ret) / (abs(prc) * vol) * 1e6 END AS ill
  FROM sm
),
w AS (
  SELECT permno, date, avg(turn) OVER win AS t, count(turn) OVER win AS nt, avg(ill) OVER win AS i, count(ill) OVER win AS ni
  FROM x WINDOW win AS (PARTITION BY permno ORDER BY k RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT permno, date, CASE WHEN nt >= 6 THEN t END AS turnover, CASE WHEN ni >= 6 THEN i END AS illiq FROM w"""


def _with_factors(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    return df.join(factors_monthly(spark, data_dir), ["month"], "left")


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 36-month slope of excess return on the market factor, needing 24 pairs."""
    sm = _with_factors(spark, data_dir, security_months(spark, data_dir))
    sm = sm.withColumn("_y", F.col("ret") - F.coalesce(F.col("rf"), F.lit(0.0)))
    return timeseries.rolling_beta(sm, "_y", "mkt").select("permno", "date", "beta", "n_obs")


ROLLING_BETA_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
x AS (
  SELECT sm.permno, sm.date, sm.k, sm.ret - coalesce(f.rf, 0) AS y, f.mkt AS x
  FROM sm LEFT JOIN factors_monthly f ON last_day(f.date) = sm.month
),
w AS (
  SELECT permno, date, regr_slope(y, x) OVER win AS b, regr_count(y, x) OVER win AS n
  FROM x WINDOW win AS (PARTITION BY permno ORDER BY k RANGE BETWEEN 35 PRECEDING AND CURRENT ROW)
)
SELECT permno, date, CASE WHEN n >= 24 THEN b END AS beta, CAST(n AS INTEGER) AS n_obs FROM w"""


def short_term_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of the calendar month before, as a feature."""
    sm = security_months(spark, data_dir)
    return sm.select("permno", "date", timeseries.value_at_offset("ret", "permno", "k", -1).alias("rev"))


SHORT_TERM_REVERSAL_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}
SELECT a.permno, a.date, b.ret AS rev FROM sm a LEFT JOIN sm b ON b.permno = a.permno AND b.k = a.k - 1"""


def forward_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next calendar month's delisting-adjusted excess return for each security month (null when absent)."""
    adj = _with_factors(spark, data_dir, delisting_adjusted(spark, data_dir))
    adj = adj.withColumn("_ex", F.col("adj_ret") - F.coalesce(F.col("rf"), F.lit(0.0)))
    return adj.withColumn("target", timeseries.value_at_offset("_ex", "permno", "k", 1)).drop("_ex")


def forward_excess_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction target: next month's delisting-adjusted excess return; rows without one are dropped."""
    return forward_target(spark, data_dir).where(F.col("target").isNotNull()).select("permno", "date", "target")


FORWARD_EXCESS_TARGET_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}, {DELISTING_SQL.strip()},
ex AS (
  SELECT adj.permno, adj.k, adj.adj_ret - coalesce(f.rf, 0) AS x
  FROM adj LEFT JOIN factors_monthly f ON last_day(f.date) = adj.month
)
SELECT a.permno, a.date, ex.x AS target
FROM sm a JOIN ex ON ex.permno = a.permno AND ex.k = a.k + 1
WHERE ex.x IS NOT NULL"""


def require_history(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Security months admitted once the security has ``n`` valid returns up to that month."""
    sm = security_months(spark, data_dir)
    return timeseries.running_valid_count(sm, "ret").where(F.col("n_hist") >= n).select("permno", "date", "n_hist")


REQUIRE_HISTORY_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
w AS (SELECT permno, date, count(ret) OVER (PARTITION BY permno ORDER BY k) AS n_hist FROM sm)
SELECT permno, date, n_hist FROM w WHERE n_hist >= 12"""


def winsorize_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, size and turnover clipped to each month's 1st and 99th percentiles."""
    sm = security_months(spark, data_dir).withColumn(
        "turnover", F.when(F.col("shrout") > 0, F.col("vol") / F.col("shrout"))
    )
    w = crosssection.winsorize(sm, "date", ["ret", "me", "turnover"], 0.01)
    return w.select("permno", "date", "ret_w", "me_w", "turnover_w")


WINSORIZE_CHARACTERISTICS_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
x AS (SELECT *, CASE WHEN shrout > 0 THEN vol / shrout END AS turnover FROM sm),
q AS (
  SELECT date,
         quantile_cont(ret, 0.01) AS r1, quantile_cont(ret, 0.99) AS r99,
         quantile_cont(me, 0.01) AS m1, quantile_cont(me, 0.99) AS m99,
         quantile_cont(turnover, 0.01) AS t1, quantile_cont(turnover, 0.99) AS t99
  FROM x GROUP BY date
)
SELECT permno, x.date,
       CASE WHEN ret IS NULL THEN NULL WHEN ret < r1 THEN r1 WHEN ret > r99 THEN r99 ELSE ret END AS ret_w,
       CASE WHEN me IS NULL THEN NULL WHEN me < m1 THEN m1 WHEN me > m99 THEN m99 ELSE me END AS me_w,
       CASE WHEN turnover IS NULL THEN NULL WHEN turnover < t1 THEN t1 WHEN turnover > t99 THEN t99 ELSE turnover END AS turnover_w
FROM x JOIN q USING (date)"""


def impute_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing retx, size and volume filled with the month's cross-sectional median."""
    sm = security_months(spark, data_dir)
    return crosssection.impute_median(sm, "date", ["retx", "me", "vol"]).select("permno", "date", "retx", "me", "vol")


IMPUTE_CROSS_SECTION_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
q AS (SELECT date, median(retx) AS a, median(me) AS b, median(vol) AS c FROM sm GROUP BY date)
SELECT permno, date, coalesce(retx, a) AS retx, coalesce(me, b) AS me, coalesce(vol, c) AS vol
FROM sm JOIN q USING (date)"""


def standardize_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly z-scores and rank scores of size and return."""
    sm = security_months(spark, data_dir).select("permno", "date", "me", "ret")
    z = crosssection.zscore(sm, "date", ["me", "ret"])
    z = crosssection.rank_score(z, "date", "me", "me_rank")
    z = crosssection.rank_score(z, "date", "ret", "ret_rank")
    return z.select("permno", "date", "me_z", "me_rank", "ret_z", "ret_rank")


STANDARDIZE_CROSS_SECTION_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
s AS (
  SELECT date, avg(me) AS mm, stddev_samp(me) AS sdm, count(me) AS nm,
         avg(ret) AS mr, stddev_samp(ret) AS sdr, count(ret) AS nr
  FROM sm GROUP BY date
),
r AS (
  SELECT permno, date,
         CASE WHEN me IS NOT NULL THEN percent_rank() OVER (PARTITION BY date, me IS NULL ORDER BY me) END AS me_rank,
         CASE WHEN ret IS NOT NULL THEN percent_rank() OVER (PARTITION BY date, ret IS NULL ORDER BY ret) END AS ret_rank
  FROM sm
)
SELECT sm.permno, sm.date,
       CASE WHEN nm >= 2 AND sdm > 0 THEN (me - mm) / sdm END AS me_z, r.me_rank,
       CASE WHEN nr >= 2 AND sdr > 0 THEN (ret - mr) / sdr END AS ret_z, r.ret_rank
FROM sm JOIN s USING (date) JOIN r USING (permno, date)"""


def nyse_size_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size deciles with breakpoints from exchange-1 stocks only, applied to every stock."""
    sm = security_months(spark, data_dir).select("permno", "date", "me")
    m = match_interval(sm, _names(spark, data_dir), "permno", "date", "namedt", "nameendt", ["permno", "date"], ["exchcd"])
    edges = quantiles.group_edges(m.where(F.col("exchcd") == 1), ["date"], "me", quantiles.quantile_probs(10), "_e")
    out = m.join(edges.select("date", "_e"), ["date"], "left")
    return out.select("permno", "date", "me", quantiles.bucket_of("me", "_e", merge_equal=False).alias("decile"))


NYSE_SIZE_BREAKPOINTS_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}, {NAME_MATCH_SQL.strip()},
x AS (SELECT sm.permno, sm.date, sm.me, nm.exchcd FROM sm LEFT JOIN nm USING (permno, date)),
e AS (
  SELECT date, quantile_cont(me + 0.0, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM x WHERE exchcd = 1 AND me IS NOT NULL GROUP BY date
)
SELECT x.permno, x.date, x.me,
       CASE WHEN x.me IS NULL OR e.edges IS NULL THEN NULL
            ELSE CAST(1 + len(list_filter(e.edges, lambda v: v < x.me + 0.0)) AS INTEGER) END AS decile
FROM x LEFT JOIN e USING (date)"""


def calendar_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete monthly grid per security, carrying the last known price and shares into missing months."""
    sm = security_months(spark, data_dir).select("permno", "k", "ret", "prc", "shrout")
    grid = timeseries.calendar_grid(sm, "permno", "k")
    full = grid.join(sm.withColumn("present", F.lit(True)), ["permno", "k"], "left").withColumn(
        "present", F.coalesce(F.col("present"), F.lit(False))
    )
    full = timeseries.forward_fill(full, "permno", "k", ["prc", "shrout"])
    return full.select("permno", ordinal_to_month_end("k").alias("month"), "present", "ret", "prc", "shrout")


CALENDAR_FORWARD_FILL_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()},
span AS (SELECT permno, min(k) AS k0, max(k) AS k1 FROM sm GROUP BY permno),
grid AS (SELECT permno, unnest(range(k0, k1 + 1)) AS k FROM span),
g AS (
  SELECT grid.permno, grid.k, sm.permno IS NOT NULL AS present, sm.ret, sm.prc, sm.shrout
  FROM grid LEFT JOIN sm ON sm.permno = grid.permno AND sm.k = grid.k
)
SELECT permno,
       last_day(make_date(CAST((k - 1) // 12 AS BIGINT), CAST(k - ((k - 1) // 12) * 12 AS BIGINT), 1)) AS month,
       present, ret,
       last_value(prc IGNORE NULLS) OVER (PARTITION BY permno ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prc,
       last_value(shrout IGNORE NULLS) OVER (PARTITION BY permno ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shrout
FROM g"""


def write_panel(spark: SparkSession, data_dir: str, order: str = "entity") -> DataFrame:
    """Writes the security-month panel ordered entity-major (or time-major) and returns it read back.

    The read-back row count must equal the panel's, or the job fails.
    """
    sm = security_months(spark, data_dir).select("permno", "date", "ret", "prc", "shrout")
    panel = sm.persist()
    expected = panel.count()
    back = write_ordered_panel(panel, output_path(spark, f"panel_{order}"), "permno", "date", order)
    got = back.count()
    panel.unpersist()
    if got != expected:
        raise RuntimeError(f"written panel has {got} rows, expected {expected}")
    return back


WRITE_PANEL_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}
SELECT permno, date, ret, prc, shrout FROM sm"""


def stock_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded quarterly stock returns (non-null months; 0 when all are null)."""
    sm = security_months(spark, data_dir)
    return sm.groupBy("permno", quarter_end("date").alias("quarter")).agg(compound("ret").alias("ret_q"))


def stock_quarterly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stock returns compounded into calendar quarters."""
    return stock_quarterly(spark, data_dir)


STOCK_QUARTERLY_SQL = """
sq AS (
  SELECT permno, last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) AS quarter,
         coalesce(product(1 + ret), 1) - 1 AS ret_q
  FROM sm GROUP BY ALL
)"""

STOCK_QUARTERLY_RETURNS_SQL = f"""
WITH {SECURITY_MONTHS_SQL.strip()}, {STOCK_QUARTERLY_SQL.strip()}
SELECT permno, quarter, ret_q FROM sq"""
