"""Byte-level BPE against the tiktoken library, and exact round trips."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from panelspark.llm import bpe


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def expected(ranks, texts):
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [encoding.encode_ordinary(t) for t in texts]


def test_same_ids_as_tiktoken(ranks):
    rng = random.Random(3)
    letters = "aaabbeeeththe  \n\t'sllre0123²½一二ßéñ \x1c\x85﻿😀_-.!?x́Ⅷ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    texts += ["a" * 3000, " " * 999 + "x", "it's we'll", "<|endoftext|>", "\n\n\n", "ab" * 700]
    encoder = bpe.Encoder(ranks)
    for text, ids in zip(texts, expected(ranks, texts), strict=True):
        packed = encoder.encode(text)
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == ids, text
        assert b"".join(encoder.tokens[i] for i in ids) == text.encode()


def test_full_memory_changes_nothing(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    monkeypatch.setattr(bpe, "PIECES_AT_ONCE", 5)
    text = "the thing with the other thing is that others think of these things " * 5
    packed = bpe.Encoder(ranks).encode(text)
    assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == expected(ranks, [text])[0]


def test_documents_round_trip(spark):
    texts = [None, "", "Grüße an alle\n", "same text", "same text", "long words " * 20_000]
    # Columns named like the operator's own outputs are replaced.
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    out = {r.doc_id: r for r in bpe.encode_documents(rows).collect()}
    for i, text in enumerate(texts):
        assert bytes(out[i].decoded) == (text or "").encode()
    digests = {r.doc_id: r for r in bpe.token_digests(rows).collect()}
    ids = expected(bpe.read_ranks(bpe.default_rank_file()), [t or "" for t in texts])
    for i, tokens in enumerate(ids):
        assert digests[i].n_tokens == len(tokens)
        assert digests[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(tokens)}I", *tokens)).hexdigest()
    assert bpe.token_digests(rows.limit(0)).count() == 0
