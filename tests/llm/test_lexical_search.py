"""Ranked search against reference SQL and against scoring every made-up document in turn."""

import math
import random
import re
from collections import Counter

import pytest
from checking import compare_with_sql

from panelspark.llm import lexical_search


def plain_ranking(documents, queries, results):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    words = [(i, Counter(split(t))) for i, t in documents]
    n_docs, n_terms = sum(bool(c) for _, c in words), sum(c.total() for _, c in words)
    df = Counter(w for _, c in words for w in c)
    weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
    out = set()
    for item, text in set(queries):
        scores = []
        for i, counts in words:
            m = 25 + 75 * counts.total() * n_docs // max(1, n_terms)
            score = sum(weight(w) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m)) for w in split(text) if counts[w])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:results], 1)}
    return out


@pytest.mark.parametrize("results", [1, 10])
def test_equals_scoring_every_document(spark, monkeypatch, results):
    monkeypatch.setattr(lexical_search, "FIRST_MASKS", 2)
    rng = random.Random(results)
    words = ["Été", "stone", "x1", "RIVER", "año", "lamp-post", "the", "the", "the", "a", "ß", "İ"] + [f"w{i}" for i in range(90)]
    text = lambda n: rng.choice(" \n,;").join(rng.choice(words) for _ in range(n))
    documents = [(i, text(rng.randint(0, 40))) for i in range(400)]
    documents += [(900, None), (901, ""), (902, " ,. "), (None, "stone river"), (903, "the " * 200_000), (7, documents[7][1]), (904, documents[3][1])]
    queries = [(i, text(rng.randint(1, 12))) for i in range(12)]
    queries += [(50, None), (51, "?!"), (52, "unknownword"), (None, "stone lamp"), (2, queries[2][1]), (53, " ".join(words)), (54, "the the THE")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, doc_id int")
    found = [tuple(r) for r in lexical_search.ranked_search(docs, asked, results).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_ranking(documents, [q for q in queries if q[1] is not None], results)


def test_blocks_of_queries_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 3} common") for i in range(50)], "doc_id long, text string")
    asked = spark.createDataFrame([(i, f"w{i} common") for i in range(9)], "item_id long, text string")
    whole = set(lexical_search.ranked_search(docs, asked).collect())
    assert lexical_search.ranked_search(docs.limit(0), asked).count() == 0
    assert lexical_search.ranked_search(docs, asked.limit(0)).count() == 0
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 30)
    assert set(lexical_search.ranked_search(docs, asked).collect()) == whole


def test_equals_reference_sql(spark, sf001):
    found = lexical_search.ranked_search_table(spark, sf001)
    assert not compare_with_sql(found, lexical_search.RANKED_SEARCH_SQL, sf001, ["item_id", "rank"])
