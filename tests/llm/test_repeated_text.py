"""Removed bytes against a plain search through all substrings."""

import random
from collections import Counter

import numpy as np
import pytest

from panelspark.llm import repeated_text


def plain_result(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        starts, ends = repeated_text.runs(gone)
        out.append((len(d), bytes(np.frombuffer(d, np.uint8)[~gone]), [*zip(starts.tolist(), ends.tolist())]))
    return out


@pytest.mark.parametrize(("length", "stretch"), [(20, 2**20), (20, 64), (200, 2**20)])
def test_equals_plain_search(spark, monkeypatch, length, stretch):
    monkeypatch.setattr(repeated_text, "STRETCH", stretch)
    monkeypatch.setattr(repeated_text, "BLOCKS_PER_GROUP", 50)
    rng = random.Random(length)
    letters = "abcdefghij klmnoü"
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [text(rng.choice([length - 1, length, length + 7, 3 * length])) for _ in range(8)]
    texts = [text(rng.randint(0, 90)) + rng.choice(passages) + text(rng.randint(0, 90)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1][5:], None, "", "", "x" * (3 * length), "ab" * length, "short", passages[0][:-1]]
    texts += [texts[3][: len(texts[3]) // 2] + "!" + texts[3][len(texts[3]) // 2 :]]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "null id", "x")], "doc_id long, text string, kept string")
    found = {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in repeated_text.remove_repeated_text(rows, length).collect()}
    assert found.pop(None) == (7, b"null id", [])
    assert [found[i] for i in range(len(texts))] == plain_result(texts, length)


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_no_task_compares_all_surroundings_of_a_common_passage(spark, monkeypatch, broadcast_rows):
    search = repeated_text.repeated_windows

    def bounded(texts, *options):
        assert len(texts) <= 200
        return search(texts, *options)

    monkeypatch.setattr(repeated_text, "repeated_windows", bounded)
    monkeypatch.setattr(repeated_text, "BLOCKS_PER_GROUP", 50)
    monkeypatch.setattr(repeated_text, "BROADCAST_ROWS", broadcast_rows, raising=False)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefghij klmno") for _ in range(n))
    passage = text(70)
    texts = [text(40) + passage + text(40) for _ in range(400)]
    texts += [texts[0], texts[1][:60], text(100)]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in repeated_text.remove_repeated_text(rows, 20).collect()}
    assert [found[i] for i in range(len(texts))] == plain_result(texts, 20)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.remove_repeated_text(rows).count() == 0
