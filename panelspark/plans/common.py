"""Shared inputs of the named jobs: raw tables and their standard cleaned forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_end, month_ordinal
from panelspark.functions.values import market_equity, parse_return
from panelspark.operators.cleaning import dedupe, merge_repeated, standard_statements
from panelspark.sources.tables import read_table

# Option-panel model features, in the order models and exports use them.
OPTION_FEATURES = ["iv", "delta", "gamma", "vega", "moneyness", "maturity", "mktrf", "smb", "hml", "rmw", "cma"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def security_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated security months with parsed ``ret``, month end ``month``, ordinal ``k`` and ``me``."""
    sm = dedupe(table(spark, data_dir, "security_months"), ["permno", "date"])
    return sm.select(
        "permno",
        "permco",
        "date",
        month_end("date").alias("month"),
        month_ordinal("date").alias("k"),
        parse_return("ret").alias("ret"),
        "retx",
        "prc",
        "shrout",
        "vol",
        market_equity().alias("me"),
    )


def fund_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe(table(spark, data_dir, "fund_months"), ["fund_id", "date"])


def factors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly factors keyed by month end (one row per month)."""
    f = table(spark, data_dir, "factors_monthly")
    return f.select(month_end("date").alias("month"), "mkt", "smb", "hml", "mom", "rf")


def delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe(table(spark, data_dir, "delistings"), ["permno"])


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_statements(table(spark, data_dir, "statements"))


def option_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option months with repeated (option_id, date) rows merged on their non-null values."""
    return merge_repeated(table(spark, data_dir, "option_months"), ["option_id", "date"])


def complete_option_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged option panel restricted to rows with every feature and the return present."""
    cond = F.col("ret").isNotNull()
    for c in OPTION_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return option_panel(spark, data_dir).where(cond)
