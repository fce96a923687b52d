"""Fingerprints against a word-by-word version, and groups against all pairs."""

import random
import re

import pytest
import xxhash

from panelspark.llm import simhash
from panelspark.llm.components import connected_components


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "über", "delta", "eps\x0bilon", "zeta", "ETA", "a b", "1", "x"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 80))) for _ in range(120)]
    for text in texts[:60]:  # near copies: one or two words differ
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts += [" ".join(changed), text]
    texts += [None, "", " \t\n", "one", "One", "very long text " * 30_000]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = plain_components(prints, links)
    # A column named like the operator's own output does no harm.
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(rows).collect()}
    assert {i: r.fingerprint & (2**64 - 1) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == expected
    kept = {r.doc_id for r in simhash.keep_one_per_group(rows).collect()}
    assert kept == set(expected.values())


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_close_fingerprints_are_linked(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(12)}
    signed = {i: p - 2**64 if p >> 63 else p for i, p in enumerate(sorted(prints))}
    nodes = spark.createDataFrame([(p, i) for i, p in signed.items()], "fingerprint long, id long")
    found = connected_components(simhash.close_pairs(nodes, distance)).collect()
    value = {i: p & (2**64 - 1) for i, p in signed.items()}
    links = [(i, j) for i in value for j in value if i < j and (value[i] ^ value[j]).bit_count() <= distance]
    expected = plain_components(value, links)
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if any(n in link for link in links)}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(500, 900)]
    links = chain + star + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 401)} | {i: 500 for i in [*range(500, 900), 1000]}


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (None, "c d e f g h")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicate_groups(rows).collect())
    assert found == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicate_groups(rows.limit(0)).count() == 0
