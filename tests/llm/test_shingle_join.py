"""Linked documents against a comparison of all pairs of made-up texts."""

import random
import re

import numpy as np
import pytest

from panelspark.llm import shingle_join


def plain_shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows, percent=80):
    sets = {i: plain_shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_texts(rng):
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 3000}"
    text = lambda n: [word() for _ in range(n)]
    passages = [text(60) for _ in range(3)]
    out = [text(rng.randint(0, 120)) for _ in range(60)]
    out += [rng.choice(passages) + text(rng.randint(0, 25)) + rng.choice(passages) for _ in range(80)]  # much in common, often not enough
    family = text(150)
    for _ in range(80):  # near copies at all distances around the limit
        copy = list(rng.choice([family, rng.choice(out) or family]))
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = word()
        out.append(copy)
    texts = [" ".join(words) for words in out]
    return texts + [texts[3].upper(), texts[150], "one", "One", "one two", None, "", " \t\n", "é É", "long words here " * 50_000, "Long words here " * 50_001]


@pytest.mark.parametrize("small_parts", [False, True])
def test_equals_all_pairs(spark, monkeypatch, small_parts):
    if small_parts:  # many counting tasks, and lists split into blocks
        monkeypatch.setattr(shingle_join, "COUNTED_TOGETHER", 500)
        monkeypatch.setattr(shingle_join, "SEARCHED_TOGETHER", 2_000)
        monkeypatch.setattr(shingle_join, "BROADCAST_ROWS", 0)
    rows = list(enumerate(made_up_texts(random.Random(small_parts))))
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, id int").repartition(6)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(documents).collect()}
    assert found == plain_groups(rows)


def test_searching_lists_equals_all_pairs():
    rng = random.Random(9)
    for trial in range(60):
        pool = rng.sample(range(10**9), 40)
        sets = [np.array(sorted(rng.sample(pool, rng.randint(25, 40))), np.uint64) for _ in range(12)]
        asked = None if trial % 2 else np.array([rng.random() < 0.5 for _ in range(12)])
        start = np.array([rng.randrange(12) for _ in range(12)])
        join = lambda links: [frozenset(np.flatnonzero(merged(start, links) == f).tolist()) for f in sorted(set(merged(start, links).tolist()))]

        def merged(family, links):
            family = family.copy()
            for a, b in links:
                family[family == family[b]] = family[a]
            return family

        every = [(a, b) for a in range(12) for b in range(12) if a != b and (asked is None or asked[a] != asked[b]) and shingle_join.similar(sets[a], sets[b], 80)]
        links = shingle_join.search_lists(sets, start, asked, 80)
        assert set(links) <= set(every)
        assert set(join(links)) == set(join(every))


def test_odd_rows(spark):
    rows = [(None, "a b"), (5, "a b"), (5, "a b"), (5, "c d e f g h"), (None, "no partner"), (6, "C d e f g h"), (7, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0), r.n_shingles, (r.component_id or 0)) for r in shingle_join.similar_documents(documents).collect())
    assert found == [(0, 1, 0), (0, 1, 5), (5, 1, 5), (5, 1, 5), (5, 2, 5), (6, 2, 5), (7, 0, 7)]
    assert shingle_join.similar_documents(documents.limit(0)).count() == 0


def test_sets_are_made_once_by_one_python_worker(spark):
    # Texts made up for the test.
    documents = spark.range(50).selectExpr("id AS doc_id", "concat('a b c d e f ', id % 25) AS text")
    signed = shingle_join.signatures(documents, 5).checkpoint()
    sets = shingle_join.likely_sets(documents, signed, 5, 80)
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
