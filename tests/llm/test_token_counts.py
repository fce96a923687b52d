"""Token statistics against plain sums over the documents."""

import os

import tiktoken

from panelspark.llm import bpe, token_counts


def test_limits_equal_plain_sums(spark):
    texts = [None, "", "one", "one", "a few more words here", "word " * 3000, "longer text " * 700] + [f"n {'x y ' * i}" for i in range(60)]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n_tokens int")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    lengths = sorted(len(encoding.encode_ordinary(t or "")) for t in texts)
    limits = token_counts.context_limits(token_counts.length_histogram(rows)).cache()
    found = {r.n_tokens: r for r in limits.collect()}
    assert sorted(found) == sorted(set(lengths))
    for limit, row in found.items():
        assert row.documents == lengths.count(limit)
        assert row.documents_from == sum(n >= limit for n in lengths)
        assert row.tokens_from == sum(n for n in lengths if n >= limit)
        assert row.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert abs(row.share_within - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    for limit in (0, 3, 1000, 10**6):
        assert token_counts.truncated_total(limits, limit) == sum(min(n, limit) for n in lengths)
    assert token_counts.length_quantile(limits, 0.5) == lengths[(len(lengths) + 1) // 2 - 1]
    assert token_counts.context_limits(token_counts.length_histogram(rows.limit(0))).count() == 0
