"""Column expressions for returns, market equity and accounting ratios.

All are built-in Spark expressions, so they run inside whole-stage codegen.
Divisions use ``try_divide`` so a zero denominator gives null under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric return codes that mark missing values in the monthly security file.
MISSING_RETURN_CODES = [-66.0, -99.0]


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_return(text: str | Column, codes: list[float] = MISSING_RETURN_CODES) -> Column:
    """Parses a return delivered as text.

    Letter codes, blanks, unparsable text, NaN and the numeric missing codes
    become null, never zero.
    """
    v = F.trim(_c(text)).try_cast("double")
    return F.when(v.isNull() | F.isnan(v) | v.isin(*codes), F.lit(None).cast("double")).otherwise(v)


def market_equity(price: str | Column = "prc", shares: str | Column = "shrout") -> Column:
    """``abs(price) * shares / 1000`` in millions; a negative price is a bid-ask average."""
    return F.abs(_c(price)) * _c(shares) / F.lit(1000.0)


def preferred_stock() -> Column:
    """Redemption value, else liquidation value, else par value, else zero."""
    return F.coalesce(F.col("pstkrv"), F.col("pstkl"), F.col("pstk"), F.lit(0.0))


def book_equity() -> Column:
    """Stockholders' equity (else common plus preferred at par) plus deferred taxes minus preferred stock."""
    equity = F.coalesce(F.col("seq"), F.col("ceq") + F.coalesce(F.col("pstk"), F.lit(0.0)))
    return equity + F.coalesce(F.col("txditc"), F.lit(0.0)) - preferred_stock()


def positive_or_null(x: str | Column) -> Column:
    x = _c(x)
    return F.when(x > 0, x)


def operating_profitability(be: str | Column = "be") -> Column:
    """``(sale - cogs - xsga) / be``; interest is not subtracted; null unless ``be > 0``."""
    return F.try_divide(F.col("sale") - F.col("cogs") - F.col("xsga"), positive_or_null(be))


def leverage(be: str | Column = "be") -> Column:
    """Liabilities over assets, ``(at - be) / at``; null unless ``at > 0``."""
    return F.try_divide(F.col("at") - _c(be), positive_or_null("at"))


def log_positive(x: str | Column) -> Column:
    """Natural log, null for null or non-positive values."""
    x = _c(x)
    return F.when(x > 0, F.log(x))


def compound(x: str | Column) -> Column:
    """Aggregate ``product(1 + x) - 1`` over non-null values; 0 when there are none."""
    return F.coalesce(F.product(F.lit(1.0) + _c(x)), F.lit(1.0)) - F.lit(1.0)
