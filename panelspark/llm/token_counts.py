"""Exact token statistics of a corpus for every context limit.

Documents are counted by their encoded length. From this histogram, sums over
all lengths from a limit upwards answer how many tokens there are, how many
remain when documents are cut at the limit, and at which length any share of the
documents is reached. The texts are read once, whatever is asked afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from panelspark.llm.bpe import default_rank_file, read_ranks, share, worker_encoder
from panelspark.session import checkpoint_root

# Lengths are summed within blocks of this width first, then over the blocks.
BLOCK = 1_024


def count_tokens(text: Column, shared: Broadcast) -> Column:
    """Column of token counts; null counts as an empty text."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(shared)
        for batch in batches:
            yield pa.array([len(encoder.encode(value.as_py())) // 4 for value in batch], pa.int64())

    return counts(text)


def length_histogram(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Number of ``documents`` of each encoded length ``n_tokens``. Null and empty texts have length 0; every row counts."""
    checkpoint_root(documents.sparkSession)
    shared = share(read_ranks(rank_file or default_rank_file()))
    lengths = documents.select(count_tokens(F.col("text"), shared).alias("n_tokens"))
    # Stored, as the sums read it more than once and the texts should be encoded only once.
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")).checkpoint()


def context_limits(histogram: DataFrame) -> DataFrame:
    """Suffix sums of a length histogram, one row per length that occurs.

    Taking the row's ``n_tokens`` as context limit: ``documents`` have exactly
    this length, ``documents_from`` at least this length, with ``tokens_from``
    tokens in all; ``truncated_tokens`` remain of the whole corpus if every
    document is cut at the limit; ``share_within`` is the share of documents
    that fit. An empty histogram gives an empty table.
    """
    histogram = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    above = W.Window.orderBy(F.desc("block")).rowsBetween(W.Window.unboundedPreceding, -1)
    everything = W.Window.partitionBy()
    later = blocks.select(
        "block",
        *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("d", "t")],
        *[F.sum(c).over(everything).alias(f"{c}_all") for c in ("d", "t")],
    )
    within = W.Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(W.Window.unboundedPreceding, 0)
    summed = histogram.join(later, "block").select(
        "n_tokens", "documents", "d_all", "t_all",
        (F.sum("documents").over(within) + F.col("d_above")).alias("documents_from"),
        (F.sum("tokens").over(within) + F.col("t_above")).alias("tokens_from"),
    )
    return summed.select(
        "n_tokens", "documents", "documents_from", "tokens_from",
        (F.col("t_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
        (1 - (F.col("documents_from") - F.col("documents")) / F.col("d_all")).alias("share_within"),
    )


def truncated_total(limits: DataFrame, limit: int) -> int:
    """Tokens that remain if every document is cut at ``limit``, which need not be a length that occurs."""
    longer = limits.where(F.col("n_tokens") >= limit)
    row = longer.agg(F.min_by(F.struct("truncated_tokens", "documents_from", "n_tokens"), "n_tokens").alias("r")).first().r
    if row is None:
        return limits.agg(F.max("truncated_tokens")).first()[0] or 0
    return row.truncated_tokens - (row.n_tokens - limit) * row.documents_from


def length_quantile(limits: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the documents do not exceed; null for an empty corpus."""
    return limits.where(F.col("share_within") >= share - 1e-12).agg(F.min("n_tokens")).first()[0]


def context_limit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token statistics of all documents for every context limit."""
    return context_limits(length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet")))
