"""Structured Streaming upsert of the daily quote feed into a table with one row per ticker and day.

The feed delivers quotes late, twice, or corrected. The table is kept by month:
every micro-batch merges its quotes with the stored rows of the months that it
touches, writes these months anew and then commits them, so a reader always sees
whole months. Nothing already written is changed or removed.

- A correction that arrives any time later wins over the stored row.
- A batch replayed after a restart (``foreachBatch`` runs at least once) merges
  rows that are there already, which changes nothing.
- Progress lives in the query's checkpoint folder, so a stopped stream resumes
  from the first unprocessed input file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from panelspark.operators.cleaning import settle_quotes
from panelspark.sources.tables import TABLE_SCHEMAS

QUOTE_COLUMNS = [f.name for f in TABLE_SCHEMAS["quotes_daily"].fields]
COMMIT_SCHEMA = "month date, version long, attempt string"
# Quotes without a date are kept together under this month, as nulls would not find each other.
NO_MONTH = "1900-01-01"
# A month's quotes are written by up to so many tasks.
TICKER_PARTS = 8


def quote_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads Parquet quotes as a stream with the feed's schema.

    ``source`` is a folder into which files arrive, or a single file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["quotes_daily"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a file as well as a folder.
    return reader.parquet(f"{source.rstrip('/')[:-1]}[{source.rstrip('/')[-1]}]")


def _month() -> Column:
    return F.coalesce(F.trunc("date", "month"), F.lit(NO_MONTH).cast("date"))


def _latest_months(spark: SparkSession, target: str) -> DataFrame:
    """The attempt that holds each month's current rows: one row per month."""
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target}/commits")
    return commits.groupBy("month").agg(F.max_by("attempt", "version").alias("attempt"))


def _merge_batch(target: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, uuid.uuid4().hex
        arrived = batch.select(*QUOTE_COLUMNS).withColumn("month", _month())
        months = arrived.select("month").distinct()
        stored = stored_quotes(spark, target).join(F.broadcast(months), "month", "left_semi")
        merged = settle_quotes(stored.select(*QUOTE_COLUMNS).unionByName(arrived.select(*QUOTE_COLUMNS)))
        merged = merged.withColumn("month", _month())
        merged.repartition("month", F.pmod(F.xxhash64("ticker"), F.lit(TICKER_PARTS))).write.mode("errorifexists").partitionBy("month").parquet(f"{target}/data/attempt={attempt}")
        version = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target}/commits").agg(F.coalesce(F.max("version"), F.lit(0)) + 1).first()[0]
        committed = months.select("month", F.lit(version).cast("long").alias("version"), F.lit(attempt).alias("attempt"))
        committed.coalesce(1).write.mode("append").parquet(f"{target}/commits")

    return merge


def start_quote_upsert(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Starts the upsert of ``stream`` into ``target``, with progress kept in ``checkpoint``."""
    spark, target = stream.sparkSession, target.rstrip("/")
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("ignore").parquet(f"{target}/commits")
    writer = stream.writeStream.foreachBatch(_merge_batch(target)).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_quotes(spark: SparkSession, target: str) -> DataFrame:
    """The stored rows of the current version of every month, with their ``month``."""
    latest = _latest_months(spark, target)
    schema = TABLE_SCHEMAS["quotes_daily"]
    if latest.isEmpty():
        return spark.createDataFrame([], schema).withColumn("month", _month())
    stored = StructType([*schema.fields, StructField("attempt", StringType()), StructField("month", DateType())])
    rows = spark.read.schema(stored).parquet(f"{target}/data")
    return rows.join(F.broadcast(latest), ["attempt", "month"]).drop("attempt")


def current_quotes(spark: SparkSession, target: str) -> DataFrame:
    """The target table as of the last committed batch: one row per (ticker, date)."""
    return stored_quotes(spark, target.rstrip("/")).select(*QUOTE_COLUMNS)
