"""The quality scorer on made-up good and bad texts, and odd rows."""

import random

from panelspark.llm import quality

WORDS = ["stone", "Cloud", "bread,", "glass", "wheel.", "grass", "salt", "paper", "lamp", "coat", "drum", "leaf", "river", "window"]


def made_up(i, bad):
    rng = random.Random(i)
    words = [rng.choice(WORDS) + rng.choice(["", "s", "ing", "ed", "er", "ly"]) for _ in range(rng.randint(20, 60))]
    if not bad:
        return " ".join(words)
    return [" ".join(w + "###" for w in words), " ".join(words).upper() + "!!", "Buy " * 50, (" ".join(words[:6]) + "\n") * 12][i % 4]


def test_learns_without_labels(spark):
    truth = {i: i % 5 > 0 for i in range(600)}
    rows = [(i, made_up(i, not good), 1.0) for i, good in truth.items()]
    rows += [(9001, None, 1.0), (9002, "", 1.0), (9002, "", 1.0), (None, made_up(3, False), 1.0), (9003, "buy now ### " * 50_000, 1.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality_score double")
    found = quality.score_quality(documents).select("doc_id", "quality_score").collect()
    assert len(found) == len(rows)
    score = {r.doc_id: r.quality_score for r in found}
    assert sum((score[i] >= 0.5) == good for i, good in truth.items()) > 0.97 * len(truth)
    assert score[9001] == score[9002]
    assert score[9003] < 0.5
    assert quality.score_quality(documents.limit(0)).count() == 0


def test_labellers_are_trusted_by_agreement():
    n = len(quality.LABELLERS)
    good, bad, silent = "g" * n, "bb" + "g" * (n - 2), "-" * n
    chance = quality.trust_labellers({good: 900, bad: 80, "b" + "g" * (n - 1): 20, silent: 10})
    assert chance[good] > 0.95 and chance[bad] < 0.05 and 0.7 < chance[silent] < 0.99
