"""End-to-end point-in-time firm-month panel.

Steps: deduplicate security months and parse returns; fold in delisting
returns; compute next month's delisting-adjusted excess return from all
months (before any price screen, so targets never look past a screen); sum each
company's market equity over all its share classes, and keep its largest common
stock on a main exchange by the name record valid that month;
attach the latest linked annual statement already public at month end; form
momentum; drop financials (keeping unknown industry) and prices below the
minimum; winsorize the characteristics each month; write the panel as
Parquet, entity-major.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import effective_date, yyyymm
from panelspark.functions.values import operating_profitability
from panelspark.operators import crosssection, timeseries
from panelspark.operators.joins import asof_latest, match_interval
from panelspark.plans.common import table
from panelspark.plans.equity import COMMON_SHARE_CODES, FINANCIAL_SIC_RANGE, MAIN_EXCHANGES, MIN_PRICE, forward_target
from panelspark.plans.fundamentals import asset_growth, linked_statements
from panelspark.session import output_path
from panelspark.sources.sinks import write_ordered_panel

PANEL_COLUMNS = ["permno", "permco", "gvkey", "date", "yyyymm", "ret", "retx", "dlret", "ret_adj", "rf", "rx_fwd",
                 "me_company", "bm", "op", "inv", "mom12_2", "sic"]
WINSORIZED = ["bm", "op", "inv", "mom12_2"]


def firm_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel as a lazy DataFrame (one row per kept security and month)."""
    base = forward_target(spark, data_dir)  # deduplicated months, delisting-adjusted returns, rf and next-month target
    base = timeseries.momentum(base, min_lag=2, max_lag=12, min_obs=8).withColumnRenamed("mom", "mom12_2")
    names = table(spark, data_dir, "security_names")
    base = match_interval(base, names, "permno", "date", "namedt", "nameendt", ["permno", "date"], ["shrcd", "exchcd", "siccd"])

    eligible = F.col("shrcd").isin(*COMMON_SHARE_CODES) & F.col("exchcd").isin(*MAIN_EXCHANGES)
    company = base.groupBy("permco", "date").agg(
        F.max(F.when(eligible, F.struct("me", "permno"))).alias("_kept"), F.sum("me").alias("me_company")
    )
    base = base.join(
        company.select("permco", "date", F.col("_kept.permno").alias("permno"), "me_company"), ["permco", "date", "permno"], "inner"
    )

    st = linked_statements(spark, data_dir).withColumn("effective", effective_date("datadate", "rdq"))
    st = st.withColumn("op", operating_profitability()).join(
        asset_growth(spark, data_dir).select("gvkey", "datadate", F.col("ag").alias("inv")), ["gvkey", "datadate"], "left"
    )
    st = st.select("permno", "effective", "gvkey", "datadate", "be", "op", "inv")
    panel = asof_latest(base, st, "permno", "month", "effective", ["gvkey", "be", "op", "inv"], tie_order=["datadate"])

    lo, hi = FINANCIAL_SIC_RANGE
    panel = panel.where(
        (F.col("siccd").isNull() | ~F.col("siccd").between(lo, hi)) & (F.abs(F.col("prc")) >= MIN_PRICE)
    )
    panel = panel.withColumn("bm", F.when(F.col("be") > 0, F.try_divide(F.col("be"), F.col("me_company"))))
    panel = crosssection.winsorize(panel, "date", WINSORIZED, 0.01, suffix="")
    panel = panel.withColumn("yyyymm", yyyymm("date")).withColumnRenamed("adj_ret", "ret_adj").withColumnRenamed(
        "target", "rx_fwd"
    ).withColumnRenamed("siccd", "sic")
    return panel.select(*PANEL_COLUMNS)


def build_firm_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the firm-month panel and writes it as Parquet, entity-major; returns the written panel."""
    return write_ordered_panel(firm_month_panel(spark, data_dir), output_path(spark, "firm_month_panel"), "permno", "date", "entity")
