"""Prepares a corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``, so a failure
costs one stage at most. Every stage but the last returns the columns of
``documents``. ``run`` applies all stages to the ``documents`` table.

Every stage takes null, empty and very long texts, repeated rows, extra columns
and empty tables. Rows are told apart by id and text, so a text is never lost
because another one has its id; of equal rows, one stays. Rows without an id are
kept and prepared like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import bpe, decontamination, personal_data, simhash, toxicity
from panelspark.session import output_path
from panelspark.sources.sinks import write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; all of them if the labels do not tell toxic from clean texts."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    if not model.weights.any():
        return docs
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind and ``n_chars`` counted anew."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of every document, with the decoded text to train tokenizer-free models on."""
    encoded = bpe.encode_documents(docs)
    return encoded.select(
        "doc_id", "lang", "source", bpe.token_count(F.col("token_ids")).alias("n_tokens"), "token_ids",
        F.decode("decoded", "UTF-8").alias("text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir`` and returns the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, data_dir), output_path(spark, name.replace(" ", "_")))
    return docs
