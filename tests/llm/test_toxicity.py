"""Held-out accuracy of the toxicity classifier on made-up texts, and odd rows."""

import random

import numpy as np

from panelspark.llm import toxicity

# Made up for the test: the first list stands in for abusive words.
ABUSIVE = ["blorgface", "snerkwit", "grumbloid"]
NEUTRAL = ["river", "table", "letter", "garden", "window", "ofrece", "straße", "bridge", "paper", "morning"]


def made_up_documents(count):
    rng = random.Random(11)
    rows = []
    for i in range(count):
        words = [rng.choice(NEUTRAL) for _ in range(rng.randint(5, 200))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(ABUSIVE).upper() if rng.random() < 0.3 else rng.choice(ABUSIVE)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_documents(600)
    odd = [(9001, None, 0), (9002, "", 0), (9003, "river " * 300_000 + "snerkwit", 1), (None, "river", 0), (9004, "table", None)]
    # The label table has a column of the same name as one of the documents.
    documents = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows + odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows + odd], "doc_id long, toxic int, text string")
    scored = toxicity.score_documents(documents, labels)
    found = scored.select("doc_id", "score", toxicity.held_out(scored.doc_id).alias("held_out")).collect()
    assert len(found) == len(rows) + len(odd)
    score = {r.doc_id: r.score for r in found}
    truth = {i: y for i, _, y in rows}
    held = [r.doc_id for r in found if r.held_out and r.doc_id in truth]
    assert len(held) > 60
    assert np.mean([(score[i] >= 0.5) == truth[i] for i in held]) > 0.97
    assert score[9001] == score[9002] < 0.5 < score[9003]
    assert toxicity.score_documents(documents.limit(0), labels).count() == 0


def test_labels_of_one_class_give_their_share(spark):
    documents = spark.createDataFrame([(i, "river table") for i in range(8)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(8)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    scores = {round(r[0], 6) for r in documents.select(toxicity.toxicity(documents.text, model)).collect()}
    assert scores == {0.1}


def test_ngrams_do_not_depend_on_the_stretch_length(monkeypatch):
    text = "Ä long text, read in short stretches. " * 9
    whole = {int(s) for slots in toxicity.ngram_slots(text) for s in slots}
    monkeypatch.setattr(toxicity, "TEXT_STEP", 7)
    assert {int(s) for slots in toxicity.ngram_slots(text) for s in slots} == whole


def test_weights_solve_the_penalised_regression():
    rng = np.random.default_rng(5)
    toxic = np.arange(60) % 3 == 0
    rows = [np.unique(np.concatenate((rng.integers(0, 50, 12), rng.integers(50, 60, 4) + 10 * t))).astype(np.int32) for t in toxic]
    model = toxicity.fit_weights(rows, toxic, penalty=0.5, passes=200, tolerance=1e-4)
    # At the best weights, the penalty's pull on each weight equals that of the errors.
    chance = 1 / (1 + np.exp([-model.margin(row) for row in rows]))
    pull = np.zeros(len(model.weights))
    for row, error in zip(rows, toxic - chance, strict=True):
        pull[row] += error / np.sqrt(model.squares[row].sum())
    assert np.allclose(0.5 * model.weights, pull * model.squares, atol=0.01)
    assert abs(0.5 * model.intercept - (toxic - chance).sum()) < 0.05
