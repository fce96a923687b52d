"""Reshapes a wide download, one column per period and field, into a long panel."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMN = re.compile(r"(\d{4}-\d{2}-\d{2})_(\w+)")


def stack_wide(wide: DataFrame, entity: str, fields: Sequence[str]) -> DataFrame:
    """One row per entity and date with at least one non-empty cell.

    Cell columns are named ``<yyyy-mm-dd>_<field>``; dates are taken from these
    names, in any column order, so a download with further dates needs no
    change. Columns of other names are ignored. A field without a column for
    some date is null there. Each wide row is unfolded in place, without a shuffle.
    """
    cells = {(m[1], m[2]): name for name in wide.columns if (m := CELL_COLUMN.fullmatch(name)) and m[2] in fields}
    dates = sorted({date for date, _ in cells})
    cell = lambda date, field: F.col(f"`{cells[date, field]}`") if (date, field) in cells else F.lit(None)
    rows = [
        F.struct(F.lit(date).cast("date").alias("date"), *[cell(date, field).cast("double").alias(field) for field in fields])
        for date in dates
    ]
    if not rows:
        return wide.select(entity, F.lit(None).cast("date").alias("date"), *[F.lit(None).cast("double").alias(f) for f in fields]).limit(0)
    return wide.select(entity, F.inline(F.array(*rows))).where(F.coalesce(*fields).isNotNull())
