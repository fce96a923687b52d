"""Writers for panels, result tables and model inputs.

Every writer targets a fresh folder and returns the table read back from
storage, which also cuts the lineage of the job that produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder and returns the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Texts keep their blanks, quotes and line breaks.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Writes a result table as CSV with a header (the format research users exchange) and returns it as read back, unchanged."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    # An empty text is quoted and a null is not; without a null value of its own, the reader would take both for nulls.
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS, multiLine=True, emptyValue="", nullValue="\0").csv(path)


def write_ordered_panel(df: DataFrame, path: str, entity: str, time: str, order: str = "entity", files: int | None = None) -> DataFrame:
    """Writes a panel sorted entity-major (``entity, time``) or time-major (``time, entity``).

    Range partitioning on the sort key makes file ``i`` hold keys below those
    of file ``i + 1``, and each file is sorted within, so the data set is
    ordered across and within files. Returns the table read back.
    """
    if order not in ("entity", "time"):
        raise ValueError("order must be 'entity' or 'time'")
    keys = [entity, time] if order == "entity" else [time, entity]
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ordered.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
