"""Toxicity scores from a linear classifier on character n-grams.

The features are the character 3- to 5-grams present in a lower-cased text,
hashed to a fixed number of slots. Each present n-gram counts with its naive
Bayes log-count ratio (how much commoner it is in toxic than in clean texts),
and every text's features are scaled to length one, so that long texts and short
ones are weighed alike. A logistic regression gives each slot its weight.
Cross-validation chooses the penalty and turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.logistic import fit_logistic
from panelspark.session import checkpoint_root

SLOT_BITS = 18
ORDERS = (3, 4, 5)
TEXT_STEP = 1_000_000
# One model is fitted on at most so many labelled documents.
TRAINING_ROWS = 10_000
PENALTIES = (0.003, 0.03)
FOLDS = 3
# Missing a toxic text counts as (clean texts per toxic one) ** MISS_COST false alarms: at 0 as one, at 1 both classes weigh alike.
MISS_COST = 0.75


class ToxicityModel(NamedTuple):
    """Weight of each n-gram slot, its squared log-count ratio, and the intercept."""

    weights: np.ndarray
    squares: np.ndarray
    intercept: float

    def margin(self, slots: np.ndarray) -> float:
        """How far a text with these slots lies on the toxic side."""
        return self.intercept + float(self.weights[slots].sum()) / feature_length(self.squares, slots)


def feature_length(squares: np.ndarray, slots: np.ndarray) -> float:
    return max(1e-6, float(squares[slots].sum()) ** 0.5)


def ngram_slots(text: str, orders: tuple[int, ...] = ORDERS) -> Iterator[np.ndarray]:
    """Hashed slots of the character n-grams of a text, a bounded stretch and one order at a time."""
    text = text.lower()
    for start in range(0, len(text), TEXT_STEP):
        stretch = text[start : start + TEXT_STEP + max(orders) - 1].encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(stretch, np.uint32)
        codes = np.zeros(len(chars), np.uint32)
        for order in range(1, max(orders) + 1):
            if len(chars) < order:
                break
            codes = codes[: len(chars) - order + 1] * np.uint32(0x01000193) + chars[order - 1 :]
            if order in orders:
                yield (codes * np.uint32(0x9E3779B1) + np.uint32(order * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(32 - SLOT_BITS)


def present_slots(text: str | None) -> np.ndarray:
    """The slots that a text has, each once."""
    seen = np.zeros(2**SLOT_BITS, bool)
    for slots in ngram_slots(text or ""):
        seen[slots] = True
    return np.flatnonzero(seen).astype(np.int32)


def log_count_ratios(rows: Sequence[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log of each slot's share among toxic texts over its share among clean ones, both smoothed by one."""
    shares = []
    for kind in (True, False):
        counts = np.ones(2**SLOT_BITS)
        for i in np.flatnonzero(toxic == kind):
            counts[rows[i]] += 1
        shares.append(counts / ((toxic == kind).sum() + 2))
    return np.log(shares[0] / shares[1])


def best_dual(start: float, margin: float, curve: float) -> float:
    """Solves one row's part of the dual of logistic regression, by Newton steps kept inside a shrinking interval."""
    low, high, at = 0.0, 1.0, min(max(start, 1e-6), 1 - 1e-6)
    for _ in range(30):
        slope = log(at / (1 - at)) + curve * (at - start) + margin
        low, high = (low, at) if slope > 0 else (at, high)
        ahead = at - slope / (1 / (at * (1 - at)) + curve)
        ahead = ahead if low < ahead < high else (low + high) / 2
        if abs(ahead - at) < 1e-7:
            break
        at = ahead
    return at


def fit_weights(rows: Sequence[np.ndarray], toxic: np.ndarray, penalty: float, passes: int = 10, tolerance: float = 0.01) -> ToxicityModel:
    """Logistic regression over all slots by dual coordinate ascent: each step settles one text against all others."""
    squares = (log_count_ratios(rows, toxic) ** 2).astype(np.float32)
    lengths = [feature_length(squares, slots) for slots in rows]
    weights, intercept = np.zeros(2**SLOT_BITS, np.float32), 0.0
    duals, rng = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(passes):
        farthest = 0.0
        for i in rng.permutation(len(rows)).tolist():
            side = 1 if toxic[i] else -1
            margin = side * (float(weights[rows[i]].sum()) / lengths[i] + intercept)
            dual = best_dual(duals[i], margin, 2 / penalty)  # features and intercept each have length one
            moved = dual - duals[i]
            if abs(moved) > 1e-5:
                weights[rows[i]] += moved * side / penalty / lengths[i] * squares[rows[i]]
                intercept += moved * side / penalty
                duals[i], farthest = dual, max(farthest, abs(moved))
        if farthest < tolerance:
            break
    return ToxicityModel(weights, squares, intercept)


def fit_classifier(rows: Sequence[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Fits the classifier to texts given by their slots.

    Each text is judged by a model that has not seen it. These margins choose the
    penalty, and a logistic curve through them gives the scores. Toxic texts are
    rare, and missing one is worse than a false alarm, so it counts more.
    """
    fold = np.zeros(len(rows), int)
    for kind in (True, False):
        fold[toxic == kind] = np.arange((toxic == kind).sum()) % FOLDS
    trials = []
    for penalty in PENALTIES:
        margins = np.zeros(len(rows))
        for part in range(FOLDS):
            seen = np.flatnonzero(fold != part)
            model = fit_weights([rows[i] for i in seen], toxic[seen], penalty)
            for i in np.flatnonzero(fold == part):
                margins[i] = model.margin(rows[i])
        # Smoothed targets keep the curve finite when the margins part the classes without error.
        targets = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
        each = np.arange(len(rows))
        slope, shift = fit_logistic(each, np.zeros(len(rows), int), margins, targets, 1, penalty=1e-6)
        curve = np.clip(slope[0] * margins + shift, -30, 30)
        trials.append((float(np.mean(np.logaddexp(0, curve) - targets * curve)), penalty, float(slope[0]), shift))
    _, penalty, slope, shift = min(trials)
    slope = max(slope, 0.0)
    model = fit_weights(rows, toxic, penalty)
    shift += MISS_COST * log((~toxic).sum() / toxic.sum())
    return ToxicityModel(model.weights * np.float32(slope), model.squares, model.intercept * slope + shift)


def fit_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fits the classifier on at most ``training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null are ignored. The
    rows with the smallest hashes of their ids are taken, so the same tables
    give the same model. Without both classes the model gives the share of
    toxic labels (or one half, without any label) for every text.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_rows)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = pa.array([present_slots(text.as_py()) for text in part["text"]], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], found, part["toxic"]], ["doc_id", "slots", "toxic"])

    # At most training_rows pairs of numbers are broadcast; the texts stay where they are.
    chosen = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text").join(
        F.broadcast(sample.withColumn("doc_id", F.col("doc_id").cast("string"))), "doc_id"
    )
    table = chosen.mapInArrow(present, "doc_id string, slots array<int>, toxic int").toArrow()
    toxic = table["toxic"].to_numpy().astype(bool)
    if not 0 < toxic.sum() < len(toxic):
        share, none = (toxic.sum() + 1) / (len(toxic) + 2), np.zeros(2**SLOT_BITS, np.float32)
        return ToxicityModel(none, none, float(np.log(share / (1 - share))))
    rows = [slots for chunk in table["slots"].chunks for slots in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]
    # The same order on every run, however Spark dealt the rows.
    order = sorted(range(len(rows)), key=lambda i: (table["doc_id"][i].as_py(), len(rows[i]), toxic[i]))
    return fit_classifier([rows[i] for i in order], toxic[order])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Column of scores between 0 and 1, higher where a toxic label is likelier. Null counts as an empty text."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            margins = (model.margin(present_slots(text.as_py())) for text in batch)
            yield pa.array([1 / (1 + exp(-min(30.0, max(-30.0, margin)))) for margin in margins], pa.float64())

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept out of training to measure the classifier."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``score`` to a table with ``doc_id`` and ``text``; learns from the labels outside the held-out fifth.

    Every row is scored on its whole text and on nothing else, and an existing
    column ``score`` is replaced. An empty table gives an empty table.
    """
    model = fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.withColumn("score", toxicity(F.col("text"), model))


def toxicity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_documents(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
