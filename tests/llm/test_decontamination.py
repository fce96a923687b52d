"""Benchmark questions found in made-up documents, with other numbers and names, and odd rows."""

import re

import pytest

from panelspark.llm import decontamination

QUESTION = (
    "A train leaves the station with Maria Lopez and 12 bags of 3.5 kg each. After two stops she gives away 12 bags. "
    "How many kilograms does Maria Lopez still carry when the train arrives at the harbour?"
)
PLAIN = "which of the following planets is the closest one to the sun at any time of the year"
OTHER_VALUES = QUESTION.replace("Maria Lopez", "Peter Novak").replace("12", "40").replace("3.5 kg", "1,000 pounds")
# The same form, but the repeated number and the repeated name no longer agree.
OTHER_FORM = OTHER_VALUES.replace("away 40", "away 7").replace("does Peter Novak", "does Ines Marquez")
FILLER = "some words about gardens and rivers that nobody asked for on this calm morning "


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, QUESTION), (2, PLAIN), (3, None), (4, "too short"), (None, PLAIN), (5, "")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_finds_copies_and_new_values_only(spark, benchmark):
    texts = {
        10: FILLER + QUESTION + " " + FILLER,
        11: FILLER + OTHER_VALUES,
        12: FILLER + OTHER_FORM,
        13: FILLER * 20_000 + PLAIN.upper(),
        14: FILLER + re.sub(" ", " *** ", PLAIN) + "\n" + QUESTION,
        15: FILLER + PLAIN[:40],
        16: FILLER, 17: None, 18: "", 19: "two words", 20: "12 12 12 12 12 12 12",
    }
    rows = [(i, t, 1) for i, t in texts.items()] + [(10, texts[10], 1), (None, QUESTION, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    found = decontamination.contaminated(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(10, 1), (11, 1), (13, 2), (14, 1), (14, 2)]
    kept = decontamination.without_benchmark(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 12, 15, 16, 17, 18, 19, 20]


def test_large_tables_are_joined_alike(spark, benchmark, monkeypatch):
    documents = spark.createDataFrame([(1, QUESTION), (2, FILLER), (3, OTHER_VALUES)], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    assert {r.doc_id for r in decontamination.contaminated(documents, benchmark).collect()} == {1, 3}
    assert decontamination.contaminated(documents.limit(0), benchmark).count() == 0
    assert decontamination.contaminated(documents, benchmark.limit(0)).count() == 0


def found_pairs(spark, questions, texts):
    """Numbers of the texts and questions that belong together, counted from 0."""
    documents = spark.createDataFrame([(i, FILLER + t + " " + FILLER) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([*enumerate(questions)], "item_id long, text string")
    return sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(documents, items).collect())


def test_finds_copies_of_questions_full_of_numbers_and_names(spark):
    questions = [
        "Compute 12 + 45 - 7 * 33 and give the result", "Did Marie Curie or Albert Einstein win the Nobel Prize first?",
        "Who wrote Pride and Prejudice?", "12 + 45 - 7 * 33 - 8",
    ]
    texts = [*questions, questions[1].lower(), "Question: " + questions[2], "Compute 3 + 4 - 15 * 6 and give the result", "1 + 4 - 5 * 3 - 9"]
    assert found_pairs(spark, questions, texts) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 1), (5, 2), (6, 0)]


def test_finds_new_names_at_sentence_starts(spark):
    questions = [
        "Tom has 5 apples. Tom eats 2 apples. How many apples does Tom have left?",
        "Tom has 5 apples. Ben has 3 apples. Eva has 2 apples. How many apples do they have together?",
        "Who was king of France?", "Trains leave the old station every 20 minutes. How many trains leave it in 3 hours?",
    ]
    texts = [
        questions[0].replace("Tom", "Anna"), questions[1].replace("Tom", "Ida").replace("Ben", "Max").replace("Eva", "Lea"),
        "Louis was king of France.", "we know that t" + questions[3][1:].replace("20", "15"),
        questions[0].replace("Tom has", "Anna has").replace("Tom eats", "Max eats").replace("does Tom", "does Lea"),
    ]
    assert found_pairs(spark, questions, texts) == [(0, 0), (1, 1), (3, 3)]


def test_another_text_under_the_same_id_is_judged_on_its_own(spark, benchmark):
    documents = spark.createDataFrame([(1, PLAIN), (1, FILLER), (2, PLAIN[:45]), (2, PLAIN[45:]), (3, QUESTION), (3, QUESTION)], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(documents, benchmark).collect()) == [(1, 2), (3, 1)]
    assert sorted(r.text for r in decontamination.without_benchmark(documents, benchmark).collect()) == sorted([FILLER, PLAIN[:45], PLAIN[45:]])
