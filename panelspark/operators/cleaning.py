"""Cleaning operators: deduplication, record merging, latest-record selection.

All of them are hash aggregations, which Spark pre-aggregates on the map side
before the shuffle, so a hot key (one fund holding a tenth of all lines, one
ticker delivered many times) is combined inside each input task instead of
being pulled into a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.periods import month_end
from panelspark.functions.values import market_equity, parse_return

# Format filters of the standard annual statement record.
STANDARD_STATEMENT_FILTER = {"indfmt": "INDL", "datafmt": "STD", "popsrc": "D", "consol": "C"}
# Usable link types and primary-link markers of the company-to-security link table.
USABLE_LINK_TYPES = ["LU", "LC"]
PRIMARY_LINK_MARKERS = ["P", "C"]
# Closing date given to links that are still open.
OPEN_LINK_END = "2099-12-31"


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies."""
    return df.dropDuplicates(list(keys))


def merge_repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merges rows sharing a key by taking each column's non-null value.

    Meant for deliveries whose repeated rows agree wherever both are non-null.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps, per key, the row that is greatest in ``order`` (nulls lowest).

    Remaining ties go to the row greatest in its other columns, so the choice
    is deterministic. Implemented as ``max`` over a struct, a partial
    aggregation, rather than a sorted window.
    """
    others = [c for c in df.columns if c not in keys]
    rank_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*rank_fields, *[F.col(c) for c in others])
    return df.groupBy(*keys).agg(F.max(packed).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in others]
    ).select(*df.columns)


def clean_security_months(sm: DataFrame) -> DataFrame:
    """One row per (permno, date) with the return parsed and market equity computed."""
    base = dedupe(sm, ["permno", "date"])
    return base.select(
        "permno",
        "permco",
        "date",
        month_end("date").alias("month"),
        parse_return("ret").alias("ret"),
        "retx",
        F.abs("prc").alias("price"),
        F.when(F.col("prc").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("prc") < 0).alias("bid_ask"),
        "shrout",
        "vol",
        market_equity().alias("me"),
    )


def security_returns(sm: DataFrame) -> DataFrame:
    """Deduplicated security months with the parsed return and raw price fields."""
    return dedupe(sm, ["permno", "date"]).select(
        "permno", "permco", "date", parse_return("ret").alias("ret"), "retx", "prc", "shrout", "vol"
    )


def standard_statements(st: DataFrame, min_fyear: int = 1960) -> DataFrame:
    """Standard annual records, one per (gvkey, datadate): the latest reported, then the largest."""
    cond = F.col("fyear") >= min_fyear
    for c, v in STANDARD_STATEMENT_FILTER.items():
        cond = cond & (F.col(c) == v)
    kept = st.where(cond).drop(*STANDARD_STATEMENT_FILTER.keys())
    return latest_per_key(kept, ["gvkey", "datadate"], [F.col("rdq"), F.col("at")])


def clean_links(links: DataFrame) -> DataFrame:
    """Usable primary links with closed intervals; identical rows once."""
    return (
        links.where(
            F.col("linktype").isin(*USABLE_LINK_TYPES)
            & F.col("linkprim").isin(*PRIMARY_LINK_MARKERS)
            & F.col("lpermno").isNotNull()
        )
        .select(
            "gvkey",
            F.col("lpermno").alias("permno"),
            "linktype",
            "linkprim",
            F.col("linkdt").alias("link_start"),
            F.coalesce(F.col("linkenddt"), F.lit(OPEN_LINK_END).cast("date")).alias("link_end"),
        )
        .distinct()
    )


def settle_quotes(quotes: DataFrame) -> DataFrame:
    """One current row per (ticker, date): the latest delivery, ties to the larger close."""
    return latest_per_key(quotes, ["ticker", "date"], [F.col("loaded_at"), F.col("close")])
