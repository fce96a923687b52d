"""Fund study operators: quarterly compounding, holdings snapshots, holdings-implied
returns and unobserved performance (reported return minus holdings return).

A fund's latest report before each quarter end is found with an as-of window
over that fund's distinct report dates (a short time line per fund), then the
report's lines are attached with an equi-join on (fund, report date). No
quarter is ever paired with every earlier report, and a fund with a very large
report only enlarges the join on its own report keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.periods import quarter_end
from panelspark.functions.values import compound
from panelspark.operators.joins import asof_latest


def quarterly_compound(df: DataFrame, keys: list[str], date: str, cols: list[str], min_rows: int = 0) -> DataFrame:
    """``prod(1 + x) - 1`` per key and calendar quarter over non-null values (0 when none).

    ``n_months`` counts rows, nulls included; quarters below ``min_rows`` rows are dropped.
    """
    g = df.groupBy(*keys, quarter_end(date).alias("quarter")).agg(
        *[compound(c).alias(c) for c in cols], F.count("*").cast("int").alias("n_months")
    )
    if min_rows:
        g = g.where(F.col("n_months") >= min_rows)
    return g


def snapshot_dates(fund_quarters: DataFrame, holdings: DataFrame, strict: bool = True) -> DataFrame:
    """For each (fund_id, quarter), the fund's latest ``report_date`` before the quarter end (``<`` when strict)."""
    reports = holdings.select("fund_id", "report_date").distinct()
    m = asof_latest(fund_quarters.select("fund_id", "quarter"), reports, "fund_id", "quarter", "report_date",
                    ["report_date"], strict=strict)
    return m.where(F.col("report_date").isNotNull())


def report_lines(holdings: DataFrame, require_weight: bool) -> DataFrame:
    """Report lines per (fund_id, report_date, permno): exact repeats once, lots of one stock summed."""
    h = holdings.where(F.col("permno").isNotNull())
    if require_weight:
        h = h.where(F.col("weight").isNotNull())
    h = h.distinct()
    return h.groupBy("fund_id", "report_date", "permno").agg(
        F.sum("weight").alias("weight"), F.sum("shares").alias("shares")
    )


def latest_snapshot(fund_quarters: DataFrame, holdings: DataFrame) -> DataFrame:
    """All lines of each fund's last report strictly before each quarter end."""
    dates = snapshot_dates(fund_quarters, holdings)
    lines = report_lines(holdings, require_weight=False)
    return dates.join(lines, ["fund_id", "report_date"], "inner").select(
        "fund_id", "quarter", "report_date", "permno", "weight", "shares"
    )


def holdings_return(fund_quarters: DataFrame, holdings: DataFrame, stock_quarterly: DataFrame) -> DataFrame:
    """Weighted return of the last prior report's priced stocks: ``sum(w r) / sum(w)``.

    Undefined (no row) with no earlier report, no priced stock or a weight
    sum at or below zero.
    """
    dates = snapshot_dates(fund_quarters, holdings)
    lines = report_lines(holdings, require_weight=True)
    held = dates.join(lines, ["fund_id", "report_date"], "inner")
    priced = held.join(stock_quarterly.select("permno", "quarter", "ret_q"), ["permno", "quarter"], "inner")
    agg = priced.groupBy("fund_id", "quarter", "report_date").agg(
        F.sum(F.col("weight") * F.col("ret_q")).alias("_wr"),
        F.sum("weight").alias("_w"),
        F.count_distinct("permno").cast("int").alias("n_priced"),
    )
    return agg.where(F.col("_w") > 0).select(
        "fund_id", "quarter", "report_date", (F.col("_wr") / F.col("_w")).alias("holdings_ret"), "n_priced"
    )


def unobserved_performance(fund_quarterly: DataFrame, holdings: DataFrame, stock_quarterly: DataFrame) -> DataFrame:
    """``up = fund_ret_q - holdings_ret`` for fund-quarters where both are defined."""
    hr = holdings_return(fund_quarterly.select("fund_id", "quarter"), holdings, stock_quarterly)
    j = fund_quarterly.select("fund_id", "quarter", "fund_ret_q").join(hr, ["fund_id", "quarter"], "inner")
    return j.select("quarter", "fund_id", (F.col("fund_ret_q") - F.col("holdings_ret")).alias("up"), "fund_ret_q", "holdings_ret")
