"""Choosing model features and the rows that have enough of them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def select_features(df: DataFrame, features: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> list[str]:
    """The given features, or all numeric columns that are not excluded. Raises ``ValueError`` for a feature that is no numeric column."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if features is None:
        return [c for c in numeric if c not in exclude]
    unusable = [c for c in features if c not in numeric]
    if unusable:
        raise ValueError(f"no numeric columns: {', '.join(unusable)}")
    return list(features)


def drop_incomplete(df: DataFrame, features: Sequence[str], max_missing: float = 0.0) -> DataFrame:
    """Drops rows in which more than a share ``max_missing`` of the features is null."""
    missing = reduce(add, [F.col(c).isNull().cast("int") for c in features], F.lit(0))
    return df.where(missing <= max_missing * len(features))
