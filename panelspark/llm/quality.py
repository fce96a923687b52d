"""Quality scores learned without hand-made labels.

Simple heuristics vote on each document: good, bad or no opinion. None is right
all the time. Expectation-maximisation finds from their agreements how far each
can be trusted, and with that how likely a document is good given its votes.
These probabilities train a linear scorer on hashed features, which also judges
documents on which the heuristics are silent or split.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.logistic import fit_logistic
from panelspark.session import checkpoint_root

SLOTS = 2**14
# At most so many documents train the scorer; votes are counted over all documents.
TRAINING_ROWS = 20_000

# Heuristic labellers: a measure of the text, up to which value it speaks for a good text, and from which for a bad one.
LABELLERS = {
    "signs": (0.05, 0.3),  # signs other than . , and letters, per word
    "capitals": (0.05, 0.3),  # words in capitals only
    "repeated_words": (0.4, 0.65),  # words that occurred before
    "same_word_again": (0.03, 0.15),  # words equal to the one before
    "repeated_lines": (0.1, 0.5),  # lines that occurred before
    "digits": (0.05, 0.3),  # digits among all characters
    "long_words": (0.05, 0.3),  # words of more than 25 characters
}
# The thresholds for bad texts are far out: at most this share of good texts may be called bad by one labeller.
FALSE_ALARMS = 0.002
MIN_WORDS = 8  # shorter texts get no votes


class QualityModel(NamedTuple):
    weights: np.ndarray
    intercept: float


def measures(text: str) -> dict[str, float]:
    """What the labellers look at, as shares of words, lines or characters. All are 0 for a text without words."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    count = max(1, len(words))
    return {
        "signs": len(re.findall(r"[^\w\s.,]", text)) / count,
        "capitals": sum(map(str.isupper, (w for w in words if len(w) > 1))) / count,
        "repeated_words": 1 - len(set(words)) / count if words else 0.0,
        "same_word_again": sum(a == b for a, b in pairwise(words)) / count,
        "repeated_lines": 1 - len(set(lines)) / len(lines) if lines else 0.0,
        "digits": len(re.findall("[0-9]", text)) / max(1, len(text)),
        "long_words": sum(len(w) > 25 for w in words) / count,
    }


def votes(text: str) -> str:
    """One letter per labeller: g for good, b for bad, - for no opinion."""
    if len(text.split(None, MIN_WORDS)) < MIN_WORDS:
        return "-" * len(LABELLERS)
    found = measures(text)
    return "".join("g" if found[name] <= good else "b" if found[name] >= bad else "-" for name, (good, bad) in LABELLERS.items())


def trust_labellers(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that a document is good, for each pattern of votes that occurs, from the number of documents with it.

    Given whether a document is good, votes count as independent; a labeller
    without an opinion says nothing. The search starts from the guess that a
    document is good unless someone calls it bad, as each labeller knows one
    kind of fault only.
    """
    seen = [*patterns]
    counts = np.array([patterns[p] for p in seen], float)
    table = np.array([["bg-".index(v) for v in p] for p in seen]).reshape(len(seen), len(LABELLERS))
    good = np.array([0.1 if "b" in p else 0.9 for p in seen])
    for _ in range(rounds):
        logs = []
        for chance, most in ((good, FALSE_ALARMS), (1 - good, 1.0)):
            weight = counts * chance
            shares = np.array([np.bincount(column, weight, minlength=3)[:2] + 0.5 for column in table.T])
            bad_votes = np.minimum(shares[:, 0] / shares.sum(axis=1), most)
            shares = np.column_stack([bad_votes, 1 - bad_votes, np.ones(len(LABELLERS))])
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.log(shares)[np.arange(len(LABELLERS)), table].sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return dict(zip(seen, good.tolist(), strict=True))


def hashed_features(text: str, forms: dict[str, str]) -> tuple[list[int], list[float]]:
    """Slots and values: the share of each word form (letters as a or A, digits as 9, without repeats) and graded measures."""
    import xxhash

    shares: Counter[str] = Counter()
    words = Counter(text.split())
    for word, count in words.items():
        form = forms.get(word)
        if form is None:
            if len(forms) > 200_000:
                forms.clear()
            plain = "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word)
            form = forms[word] = re.sub(r"(.)\1+", r"\1", plain)
        shares[form] += count
    total = max(1, sum(shares.values()))
    named = {f"form {form}": count / total for form, count in shares.items()}
    named |= {f"{name} {min(9, int(10 * value))}": 1.0 for name, value in measures(text).items()}
    slot = lambda name: xxhash.xxh32_intdigest(name.encode("utf-8", "surrogatepass")) % SLOTS
    return [slot(name) for name in named], [*named.values()]


def fit_quality(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Counts the votes on all documents, then trains the scorer on at most ``training_rows`` of them.

    The rows with the smallest hashes of their ids are taken. An empty table gives a model that scores one half.
    """
    checkpoint_root(documents.sparkSession)

    @F.arrow_udf("string")
    def all_votes(texts: pa.Array) -> pa.Array:
        return pa.array([votes(text.as_py() or "") for text in texts], pa.string())

    # There are at most three to the power of the number of labellers patterns.
    patterns = {r.votes: r["count"] for r in documents.select(all_votes("text").alias("votes")).groupBy("votes").count().collect()}
    good = trust_labellers(patterns) if patterns else {}
    chosen = documents.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).distinct()

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms: dict[str, str] = {}
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            slots, values = zip(*(hashed_features(text, forms) for text in texts), strict=True) if texts else ((), ())
            arrays = [pa.array(slots, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32())), pa.array([good[votes(t)] for t in texts], pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["slots", "values", "good"])

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    table = sample.mapInArrow(featurize, "slots array<int>, values array<float>, good double").toArrow()
    if not len(table):
        return QualityModel(np.zeros(SLOTS), 0.0)
    sizes = np.concatenate([chunk.value_lengths().to_numpy() for chunk in table["slots"].chunks])
    flat = lambda name: np.concatenate([chunk.flatten().to_numpy() for chunk in table[name].chunks])
    owners = np.repeat(np.arange(len(table)), sizes)
    return QualityModel(*fit_logistic(owners, flat("slots").astype(np.int64), flat("values").astype(float), table["good"].to_numpy(), SLOTS))


def quality(text: Column, model: QualityModel) -> Column:
    """Column of scores between 0 and 1, higher for better texts. Null counts as an empty text."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forms: dict[str, str] = {}
        for batch in batches:
            features = (hashed_features(text.as_py() or "", forms) for text in batch)
            margins = [model.intercept + model.weights[slots] @ np.array(values) for slots, values in features]
            yield pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))), pa.float64())

    return scores(text)


def score_quality(documents: DataFrame) -> DataFrame:
    """Adds ``quality_score`` to a table with ``doc_id`` and ``text``, learned from the same documents.

    Every row is scored on its whole text, repeated rows alike; an existing
    column of that name is replaced. An empty table gives an empty table.
    """
    return documents.withColumn("quality_score", quality(F.col("text"), fit_quality(documents)))


def quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    scored = score_quality(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return scored.select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
