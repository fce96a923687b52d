"""Schema-checked readers for the raw research tables.

Every table is read with an explicit schema so a file with a drifted column
type fails at the scan rather than deep inside a job. Readers return lazy
DataFrames: Catalyst prunes the columns and pushes filters into the Parquet
scan for whatever the caller selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "security_months": _schema(
        ("permno", _L), ("permco", _L), ("date", _DT), ("ret", _S), ("retx", _D), ("prc", _D), ("shrout", _D), ("vol", _D)
    ),
    "security_names": _schema(
        ("permno", _L), ("namedt", _DT), ("nameendt", _DT), ("shrcd", _I), ("exchcd", _I), ("siccd", _I),
        ("ticker", _S), ("comnam", _S),
    ),
    "delistings": _schema(("permno", _L), ("dlstdt", _DT), ("dlstcd", _I), ("dlret", _D)),
    "statements": _schema(
        ("gvkey", _S), ("datadate", _DT), ("fyear", _I), ("indfmt", _S), ("datafmt", _S), ("popsrc", _S), ("consol", _S),
        ("fyr", _I), ("sic", _I), ("rdq", _DT), ("at", _D), ("ceq", _D), ("seq", _D), ("pstk", _D), ("pstkrv", _D),
        ("pstkl", _D), ("txditc", _D), ("sale", _D), ("cogs", _D), ("xsga", _D), ("xint", _D), ("ib", _D), ("capx", _D),
    ),
    "id_links": _schema(
        ("gvkey", _S), ("lpermno", _L), ("lpermco", _L), ("linktype", _S), ("linkprim", _S), ("linkdt", _DT),
        ("linkenddt", _DT),
    ),
    "fund_months": _schema(("fund_id", _S), ("date", _DT), ("fund_ret", _D), ("tna", _D)),
    "fund_holdings": _schema(("fund_id", _S), ("report_date", _DT), ("permno", _L), ("shares", _D), ("weight", _D)),
    "quotes_daily": _schema(
        ("ticker", _S), ("date", _DT), ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("adj_close", _D),
        ("volume", _L), ("loaded_at", T.TimestampType()),
    ),
    "option_months": _schema(
        ("option_id", _L), ("date", _DT), ("underlying", _L), ("iv", _D), ("delta", _D), ("gamma", _D), ("vega", _D),
        ("moneyness", _D), ("maturity", _D), ("mktrf", _D), ("smb", _D), ("hml", _D), ("rmw", _D), ("cma", _D),
        ("ret", _D),
    ),
    "factors_monthly": _schema(("date", _DT), ("mkt", _D), ("smb", _D), ("hml", _D), ("mom", _D), ("rf", _D)),
    "factors_daily": _schema(
        ("date", _DT), ("mkt_rf", _D), ("smb", _D), ("hml", _D), ("rmw", _D), ("cma", _D), ("rf", _D)
    ),
}

# Daily factor return columns, delivered in percent.
DAILY_FACTOR_COLUMNS = ["mkt_rf", "smb", "hml", "rmw", "cma", "rf"]
# Monthly factor return columns, delivered as decimal fractions.
MONTHLY_FACTOR_COLUMNS = ["mkt", "smb", "hml", "mom", "rf"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one raw table with its declared schema (Parquet, or CSV with a header)."""
    schema = TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    if fmt == "csv":
        return reader.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(f"{data_dir.rstrip('/')}/{name}.csv")
    raise ValueError(f"unsupported format {fmt!r}")


def read_factors(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: list[str],
    unit: str = "percent",
    start: str | None = None,
    end: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Reads a factor series keyed by its first column ``date``.

    Percent values are divided by 100 exactly once; ``unit='decimal'`` leaves
    them as they are. ``start`` and ``end`` bound the dates inclusively. The
    job refuses an empty file or an empty range, because a silently empty
    factor series would turn every later regression into nothing.
    """
    if unit not in ("percent", "decimal"):
        raise ValueError("unit must be 'percent' or 'decimal'")
    reader = spark.read.schema(schema)
    df = reader.parquet(path) if fmt == "parquet" else reader.option("header", True).csv(path)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    scale = 100.0 if unit == "percent" else 1.0
    df = df.select("date", *[(F.col(c) / F.lit(scale)).alias(c) for c in columns])
    if df.limit(1).count() == 0:
        raise ValueError(f"factor series at {path} has no rows in [{start}, {end}]")
    return df
