"""Patterns against their plain definitions, the tagger on sentences it has not seen, and masking. All personal data here is made up."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from panelspark.llm import personal_data as pii


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m.group())
    spans = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m.group().split("."))) <= 255]
    spans += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_patterns_equal_their_definitions():
    rng = random.Random(2)
    parts = ["4111 1111 1111 1111", "a@b.co", "@", "1.2.3.4", ".5", "+1 (555) 010", "-4477", "255.300.1.1", " ", "%x", "..", "é", "4929-1234", "\n", "7"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert pii.pattern_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def tagger():
    return pii.train_tagger()


def test_tagger_finds_unseen_forms_and_leaves_numbers_alone(tagger):
    found = lambda text: [(kind, text[a:b]) for kind, a, b, _ in pii.find_spans([text], tagger)[0]]
    assert found("please call 555-010-7788 tonight") == [("phone", "555-010-7788")]
    assert found("the card 4539.1488.0343.6467, not mine") == [("card", "4539.1488.0343.6467")]
    for clean in ("in 1987 and 2003 there were 14 of them", "version 3.2.0 of 12 June 2020", "a price of $12.50 or 11 euros", "parcel 2362971821055609 came", "no digits here"):
        assert found(clean) == []


def test_numbers_in_rows_without_spaces_are_found(tagger):
    found = lambda text: [(kind, text[a:b]) for kind, a, b, _ in pii.find_spans([text], tagger)[0]]
    row = ",".join(["lamp", "42", "1,200", "north-west", "open"] * 30)
    for text in (f"{row},555-010-7788,{row}", '{"name":"lamp","seen":[3,4,5],"note":"' + "x" * 90 + '","tel":"555-010-7788"}', "\u96fb\u8a71" * 40 + "555-010-7788\u3002"):
        assert found(text) == [("phone", "555-010-7788")], text


def test_tagged_words_beside_pattern_matches_stay(tagger):
    features = np.zeros_like(tagger.features)
    features[:, 1 + pii.KINDS.index("phone")] = 1
    all_phone = pii.Tagger(features, np.zeros_like(tagger.steps))
    found = lambda text: [(kind, text[a:b], fixed) for kind, a, b, fixed in pii.find_spans([text], all_phone)[0]]
    assert found("555-010-4477 +44 20 7946 0018") == [("phone", "555-010-4477", False), ("phone", "+44 20 7946 0018", True)]
    assert found("(555) 010-2231, <10.0.0.1>:80 020 7946 0958.") == [
        ("ip", "10.0.0.1", True), ("phone", "(555) 010-2231", False), ("phone", "020 7946 0958", False)
    ]


def test_decoding_equals_trying_all_tags(tagger):
    rng = np.random.default_rng(1)
    runs = [rng.integers(0, pii.SLOTS, (n, 5)) for n in (1, 4, 2, 5, 4, 1)]
    noisy = pii.Tagger(rng.normal(size=tagger.features.shape), rng.normal(size=tagger.steps.shape))

    def score(slots, tags):
        path = [0, *tags, 0]
        return sum(noisy.features[s, t].sum() for s, t in zip(slots, tags)) + sum(noisy.steps[a, b] for a, b in zip(path, path[1:]))

    for slots, tags in zip(runs, pii.best_tags(runs, noisy), strict=True):
        assert tuple(tags) == max(itertools.product(range(5), repeat=len(slots)), key=lambda t: score(slots, t))


def test_documents_are_masked(spark, tagger):
    texts = [None, "", "mail a.b@example.com or +1 555 010 4477!", "7 " * 50_000 + "@" * 50_000 + "1" * 50_000, "ü 10.0.0.1", "ü 10.0.0.1"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, personal_data string")
    out = {r.doc_id: r for r in pii.mask_personal_data(rows, tagger).collect()}
    assert [out[i].text for i in (0, 1, 2, 4, 5)] == [None, "", "mail [email] or [phone]!", "ü [ip]", "ü [ip]"]
    assert out[2].personal_data == "x"
    spans = {r.doc_id: r.personal_data for r in pii.find_personal_data(rows, tagger).collect()}
    assert spans[0] == spans[1] == [] and [tuple(s) for s in spans[4]] == [("ip", 2, 10, True)]
    assert pii.find_personal_data(rows.limit(0), tagger).count() == 0


def test_table_lists_counts_and_spans(spark, tmp_path):
    rows = [(1, "a@b.co, 1.2.3.4 and c@d.org or call 555-010-7788 tonight"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = pii.personal_data_table(spark, str(tmp_path)).orderBy("doc_id").collect()
    base = "email:0:6,email:20:27,ip:8:15"
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 1, 0, 0)
    assert first.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert first.spans == base + ",phone:36:48"
    assert second.spans == "" and second.base_sha256 == hashlib.sha256(b"").hexdigest()
