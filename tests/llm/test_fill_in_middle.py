"""Rearranged texts against a version that works on Python strings, and their exact restoration."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm import fill_in_middle as fim


def plain_version(doc_id, text, seed=1):
    text = text or ""
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(key[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return text, len(text), "plain", None, None
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(text), "spm", a, b - a
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(text), "psm", a, b - a


def test_equals_the_plain_version(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab <P>SM\n\\$é€😀́") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "<", "a<M>b", "<S", "é" * 300_000 + "z", "x" * 2_000_000, "\0", "<P>"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (5, texts[5], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string")  # a clashing extra column does no harm
    out = fim.fill_in_middle(documents)
    found = out.select("*", fim.original_text(out.text, out.form).alias("restored")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    expected = sorted(((i, *plain_version(i, t), t or "") for i, t, _ in rows), key=key)
    assert sorted((tuple(r) for r in found), key=key) == expected
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(documents.limit(0)).count() == 0


def test_cuts_by_bytes_keep_characters_whole(spark):
    documents = spark.createDataFrame([(i, "añ€😀" * (i % 9)) for i in range(200)], "doc_id long, text string")
    out = fim.fill_in_middle(documents, fim_share=1.0, suffix_first_share=0.5, seed=8, cut_bytes=True)
    for r in out.select("*", fim.original_text(out.text, out.form).alias("restored")).collect():
        assert r.restored == "añ€😀" * (r.doc_id % 9)
        if r.form != "plain":
            assert r.text.split("<P>")[1].split("<")[0] == r.restored[: r.prefix_chars]
            assert r.text.split("<M>")[1].split("<")[0] == r.restored[r.prefix_chars : r.prefix_chars + r.middle_chars]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab\0é€😀", max_size=40))
def test_index_turns_positions_into_each_other(text):
    index = fim.CharacterIndex(text.encode())
    chars = np.arange(len(text) + 1)
    offsets = [len(text[:i].encode()) for i in chars]
    assert index.n_chars == len(text)
    assert index.to_bytes(chars).tolist() == offsets
    every = np.arange(len(text.encode()) + 1)
    assert index.to_chars(every).tolist() == [max(i for i, start in enumerate(offsets) if start <= at) for at in every]
