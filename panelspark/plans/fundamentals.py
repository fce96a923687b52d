"""Jobs over annual statements and identifier links: accounting characteristics,
the dates they become public, and their point-in-time attachment to securities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.periods import effective_date, month_end, month_ordinal, six_month_ends_after
from panelspark.functions.values import book_equity, leverage as leverage_expr, log_positive, market_equity
from panelspark.functions.values import operating_profitability as op_expr
from panelspark.operators import cleaning
from panelspark.operators.joins import asof_latest
from panelspark.plans.common import statements, table

# Reference SQL building blocks: the standard statement per firm and fiscal year end.
STANDARD_STATEMENTS_SQL = """
st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT gvkey, datadate, fyear, fyr, sic, rdq, "at", ceq, seq, pstk, pstkrv, pstkl, txditc, sale, cogs, xsga, xint, ib, capx,
           row_number() OVER (PARTITION BY gvkey, datadate
                              ORDER BY rdq DESC NULLS LAST, "at" DESC NULLS LAST, fyear DESC NULLS LAST, fyr DESC NULLS LAST,
                                       sic DESC NULLS LAST, ceq DESC NULLS LAST, seq DESC NULLS LAST) AS rn
    FROM statements
    WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C' AND fyear >= 1960
  ) WHERE rn = 1
),
stb AS (
  SELECT *, coalesce(seq, ceq + coalesce(pstk, 0)) + coalesce(txditc, 0) - coalesce(pstkrv, pstkl, pstk, 0) AS be FROM st
)"""

LINKS_SQL = """
lk AS (
  SELECT DISTINCT gvkey, lpermno AS permno, linktype, linkprim, linkdt AS link_start,
         coalesce(linkenddt, DATE '2099-12-31') AS link_end
  FROM id_links WHERE linktype IN ('LU', 'LC') AND linkprim IN ('P', 'C') AND lpermno IS NOT NULL
),
sl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT stb.*, lk.permno, lk.linkprim,
           row_number() OVER (PARTITION BY stb.gvkey, stb.datadate
                              ORDER BY (lk.linkprim = 'P') DESC, lk.link_start DESC, lk.permno ASC) AS rn
    FROM stb JOIN lk ON lk.gvkey = stb.gvkey AND lk.link_start <= stb.datadate AND stb.datadate <= lk.link_end
  ) WHERE rn = 1
)"""


def standard_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard annual records (industrial, standard format, domestic, consolidated), one per firm and fiscal year end."""
    return statements(spark, data_dir)


STANDARD_STATEMENTS_QUERY_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()}
SELECT * EXCLUDE (be) FROM stb"""


def _with_be(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements(spark, data_dir).withColumn("be", book_equity())


def book_equity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book equity (and the simple common-equity version) per firm and fiscal year end."""
    return _with_be(spark, data_dir).select("gvkey", "datadate", "be", F.col("ceq").alias("be_simple"))


BOOK_EQUITY_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()}
SELECT gvkey, datadate, be, ceq AS be_simple FROM stb"""


def operating_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales minus cost of goods and SG&A over positive book equity."""
    return _with_be(spark, data_dir).select("gvkey", "datadate", op_expr().alias("op"))


OPERATING_PROFITABILITY_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()}
SELECT gvkey, datadate, CASE WHEN be > 0 THEN (sale - cogs - xsga) / be END AS op FROM stb"""


def leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liabilities over assets, ``(at - be) / at``."""
    return _with_be(spark, data_dir).select("gvkey", "datadate", leverage_expr().alias("leverage"))


LEVERAGE_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()}
SELECT gvkey, datadate, CASE WHEN "at" > 0 THEN ("at" - be) / "at" END AS leverage FROM stb"""


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs of assets, sales and common equity, null for non-positive values."""
    st = statements(spark, data_dir)
    return st.select(
        "gvkey", "datadate", log_positive("at").alias("log_at"), log_positive("sale").alias("log_sale"),
        log_positive("ceq").alias("log_ceq"),
    )


LOG_FEATURES_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()}
SELECT gvkey, datadate, CASE WHEN "at" > 0 THEN ln("at") END AS log_at, CASE WHEN sale > 0 THEN ln(sale) END AS log_sale,
       CASE WHEN ceq > 0 THEN ln(ceq) END AS log_ceq
FROM stb"""


def asset_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of total assets over the previous statement, when exactly one fiscal year earlier."""
    st = statements(spark, data_dir).select("gvkey", "datadate", "at")
    w = Window.partitionBy("gvkey").orderBy("datadate")
    prev = st.withColumn("_pd", F.lag("datadate").over(w)).withColumn("at_prev", F.lag("at").over(w))
    full_year = (month_ordinal("datadate") - month_ordinal("_pd") == 12) & (
        (F.dayofmonth("datadate") == F.dayofmonth("_pd"))
        | ((F.col("datadate") == F.last_day("datadate")) & (F.col("_pd") == F.last_day("_pd")))
    )
    ok = full_year & F.col("at").isNotNull() & (F.col("at_prev") > 0)
    return prev.select(
        "gvkey", "datadate", "at", "at_prev", F.when(ok, (F.col("at") - F.col("at_prev")) / F.col("at_prev")).alias("ag")
    )


ASSET_GROWTH_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()},
p AS (
  SELECT gvkey, datadate, "at", lag(datadate) OVER w AS pd, lag("at") OVER w AS at_prev
  FROM stb WINDOW w AS (PARTITION BY gvkey ORDER BY datadate)
)
SELECT gvkey, datadate, "at", at_prev,
       CASE WHEN (year(datadate) * 12 + month(datadate)) - (year(pd) * 12 + month(pd)) = 12
                 AND (day(datadate) = day(pd) OR (datadate = last_day(datadate) AND pd = last_day(pd)))
                 AND "at" IS NOT NULL AND at_prev > 0
            THEN ("at" - at_prev) / at_prev END AS ag
FROM p"""


def statement_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date each statement becomes usable: its report month's end, else six month ends after fiscal year end."""
    st = statements(spark, data_dir)
    return st.select(
        "gvkey",
        "datadate",
        six_month_ends_after("datadate").alias("lag_date"),
        F.col("rdq").alias("report_date"),
        effective_date("datadate", "rdq").alias("effective"),
    )


STATEMENT_EFFECTIVE_DATES_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()}
SELECT gvkey, datadate,
       last_day(datadate + to_months(CASE WHEN datadate = last_day(datadate) THEN 6 ELSE 5 END)) AS lag_date,
       rdq AS report_date,
       coalesce(last_day(rdq), last_day(datadate + to_months(CASE WHEN datadate = last_day(datadate) THEN 6 ELSE 5 END))) AS effective
FROM stb"""


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable primary company-to-security links with closed validity intervals."""
    return cleaning.clean_links(table(spark, data_dir, "id_links"))


CLEAN_LINKS_SQL = f"""
WITH {LINKS_SQL.strip()}
SELECT gvkey, permno, linktype, linkprim, link_start, link_end FROM lk"""


def linked_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard statements with the security linked at fiscal year end (primary, then latest, then smallest id)."""
    st = _with_be(spark, data_dir)
    links = cleaning.clean_links(table(spark, data_dir, "id_links"))
    links = links.withColumnRenamed("gvkey", "_lg")
    cond = (st["gvkey"] == F.col("_lg")) & (F.col("link_start") <= st["datadate"]) & (st["datadate"] <= F.col("link_end"))
    j = st.join(links, cond, "inner")
    pick = F.struct(
        (F.col("linkprim") == "P").alias("_p"), F.col("link_start").alias("_s"), (-F.col("permno")).alias("_n"),
        F.col("permno").alias("permno"), F.col("linkprim").alias("linkprim"),
    )
    keep = [c for c in st.columns if c not in ("gvkey", "datadate")]
    agg = j.groupBy("gvkey", "datadate").agg(*[F.first(c).alias(c) for c in keep], F.max(pick).alias("_l"))
    return agg.select(*st.columns, F.col("_l.permno").alias("permno"), F.col("_l.linkprim").alias("linkprim"))


def link_statements_to_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security id of each standard statement through the link valid at fiscal year end."""
    return linked_statements(spark, data_dir).select("gvkey", "datadate", "permno", "linkprim")


LINK_STATEMENTS_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()}, {LINKS_SQL.strip()}
SELECT gvkey, datadate, permno, linkprim FROM sl"""


def asof_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security month with the latest linked statement already public at month end."""
    sm = table(spark, data_dir, "security_months").select("permno", month_end("date").alias("month")).distinct()
    st = linked_statements(spark, data_dir).withColumn("effective", effective_date("datadate", "rdq"))
    st = st.select("permno", "effective", "gvkey", "datadate", "at", "ceq", "sale", "ib")
    return asof_latest(
        sm, st, "permno", "month", "effective", ["gvkey", "datadate", "effective", "at", "ceq", "sale", "ib"],
        tie_order=["datadate"],
    )


ASOF_FUNDAMENTALS_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()}, {LINKS_SQL.strip()},
m AS (SELECT DISTINCT permno, last_day(date) AS month FROM security_months),
e AS (
  SELECT permno, gvkey, datadate, "at", ceq, sale, ib,
         coalesce(last_day(rdq), last_day(datadate + to_months(CASE WHEN datadate = last_day(datadate) THEN 6 ELSE 5 END))) AS effective
  FROM sl
),
c AS (
  SELECT m.permno, m.month, e.gvkey, e.datadate, e.effective, e.at, e.ceq, e.sale, e.ib,
         row_number() OVER (PARTITION BY m.permno, m.month ORDER BY e.effective DESC NULLS LAST, e.datadate DESC NULLS LAST) AS rn
  FROM m LEFT JOIN e ON e.permno = m.permno AND e.effective <= m.month
)
SELECT permno, month, gvkey, datadate, effective, "at", ceq, sale, ib FROM c WHERE rn = 1"""


def book_to_market_june(spark: SparkSession, data_dir: str) -> DataFrame:
    """June book-to-market from the prior calendar year's last statement and December market equity, held July to June."""
    linked = linked_statements(spark, data_dir).select("permno", "datadate", "gvkey", "be")
    formation = linked.groupBy("permno", (F.year("datadate") + 1).alias("formation_year")).agg(
        F.max(F.struct("datadate", "gvkey", "be")).alias("_s")
    ).select("permno", "formation_year", F.col("_s.be").alias("be"))
    sm = cleaning.dedupe(table(spark, data_dir, "security_months"), ["permno", "date"])
    dec = sm.where(F.month("date") == 12).select(
        "permno", (F.year("date") + 1).alias("formation_year"), market_equity().alias("me_dec")
    )
    formation = formation.join(dec, ["permno", "formation_year"], "left")
    held = sm.select("permno", month_end("date").alias("month"), F.year(F.add_months("date", -6)).alias("formation_year"))
    out = held.join(formation, ["permno", "formation_year"], "inner")
    bm = F.when((F.col("be") > 0) & F.col("me_dec").isNotNull(), F.try_divide(F.col("be"), F.col("me_dec")))
    return out.select("permno", "month", "formation_year", "be", "me_dec", bm.alias("bm"))


BOOK_TO_MARKET_JUNE_SQL = f"""
WITH {STANDARD_STATEMENTS_SQL.strip()}, {LINKS_SQL.strip()},
f AS (
  SELECT permno, formation_year, arg_max(be, (datadate, gvkey)) AS be FROM (
    SELECT permno, CAST(year(datadate) + 1 AS INTEGER) AS formation_year, datadate, gvkey, be FROM sl
  ) GROUP BY ALL
),
sm AS (SELECT DISTINCT * FROM security_months),
d AS (SELECT permno, CAST(year(date) + 1 AS INTEGER) AS formation_year, abs(prc) * shrout / 1000 AS me_dec FROM sm WHERE month(date) = 12),
h AS (SELECT permno, last_day(date) AS month, CAST(year(date - INTERVAL 6 MONTH) AS INTEGER) AS formation_year FROM sm)
SELECT h.permno, h.month, h.formation_year, f.be, d.me_dec,
       CASE WHEN f.be > 0 AND d.me_dec IS NOT NULL AND d.me_dec <> 0 THEN f.be / d.me_dec END AS bm
FROM h JOIN f USING (permno, formation_year) LEFT JOIN d USING (permno, formation_year)"""
