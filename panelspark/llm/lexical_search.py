"""Ranked search of whole texts by weighted terms, exact for every query.

Each task takes its documents in batches. For one query, a batch's documents are
grouped by which of the query's terms they hold, as a bit mask. All documents of
a mask share an upper bound: the sum of the best scores that its terms reach in
the batch. Masks are scored from the highest bound downwards, until the bound of
the next one is below the results already found. Results kept from earlier
batches make later ones stop sooner.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

RESULTS = 10
# Queries are sent to the tasks in blocks of about this many bytes of text; each block is one search of the documents.
BLOCK_BYTES = 8_000_000
# Masks scored at once at first; four times as many in each further step.
FIRST_MASKS = 8
SHARDS = 64

# ASCII letters (lower-cased) and digits make up terms, and so does every byte of other characters.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return text.translate(TERM_BYTES).split()


class Query(NamedTuple):
    """A query's distinct terms, as numbers, and how often each is asked for."""

    term: np.ndarray
    times: np.ndarray


class Postings(NamedTuple):
    """Query terms found in a batch: one entry per document and term, sorted by document."""

    doc: np.ndarray
    term: np.ndarray
    score: np.ndarray


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term of the vocabulary, documents with any term, and the number of all their terms."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                words = terms(text.as_py() or b"")
                found[size] += bool(words)
                found[size + 1] += len(words)
                found[[vocabulary[w] for w in vocabulary.keys() & set(words)]] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["term", "documents"])

    counted = documents.select(F.col("text").cast("binary")).mapInArrow(count, "term long, documents long")
    total = np.zeros(size + 2, np.int64)
    for row in counted.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        total[row.term] = row.documents
    return total[:size], int(total[size]), int(total[size + 1])


def batch_postings(texts: pa.Array, vocabulary: dict[bytes, int], weights: np.ndarray, n_documents: int, n_terms: int) -> Postings:
    """Scores of all query terms in a batch of texts. A term counts less in longer texts and gains less with each repeat."""
    doc, term, times, lengths = [], [], [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = terms(text.as_py() or b"")
        lengths[i] = len(words)
        counts = Counter(words)
        found = vocabulary.keys() & counts.keys()
        doc += [i] * len(found)
        term += [vocabulary[w] for w in found]
        times += [counts[w] for w in found]
    doc, term, times = (np.array(c, np.int64) for c in (doc, term, times))
    damping = 25 + 75 * lengths * n_documents // max(1, n_terms)
    return Postings(doc, term, weights[term] * (1_000_000_000 * times // (1_000 * times + 8 * damping[doc])))


def group_by_mask(lists: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups the numbers below ``size`` by the lists that hold them.

    Returns the numbers in group order, each group's start, and for each list
    and group whether the list holds the group. Numbers in no list are left out.
    """
    masks = np.zeros((len(lists) // 64 + 1, size), np.uint64)
    for i, members in enumerate(lists):
        masks[i // 64, members] |= np.uint64(1 << i % 64)
    order = np.flatnonzero(masks.any(axis=0))
    order = order[np.lexsort(masks[:, order])]
    masks = masks[:, order]
    starts = np.flatnonzero(np.concatenate(([True], (masks[:, 1:] != masks[:, :-1]).any(axis=0)))) if len(order) else order
    held = np.array([masks[i // 64, starts] >> np.uint64(i % 64) & np.uint64(1) for i in range(len(lists))], bool)
    return order, starts, held.reshape(len(lists), len(starts))


class Batch:
    """A batch's postings, sorted both ways, with the best score that each term reaches in it."""

    def __init__(self, found: Postings, size: int, vocabulary_size: int):
        self.found, self.size = found, size
        self.doc_starts = np.searchsorted(found.doc, np.arange(size + 1))
        by_term = np.argsort(found.term, kind="stable")
        self.doc_of = found.doc[by_term]
        self.term_starts = np.searchsorted(found.term[by_term], np.arange(vocabulary_size + 1))
        self.best = np.zeros(vocabulary_size, np.int64)
        np.maximum.at(self.best, found.term, found.score)

    def scores(self, docs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Exact scores of documents that hold at least one term; ``times`` says how often each term is asked for."""
        lengths = self.doc_starts[docs + 1] - self.doc_starts[docs]
        first = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.doc_starts[docs] - first, lengths)
        return np.add.reduceat(self.found.score[at] * times[self.found.term[at]], first)

    def search(self, query: Query, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], results: int) -> tuple[np.ndarray, np.ndarray]:
        """Adds this batch to the ``best`` scores and ids so far, which come highest first, equal ones by id."""
        lists = [self.doc_of[self.term_starts[t] : self.term_starts[t + 1]] for t in query.term]
        order, starts, held = group_by_mask(lists, self.size)
        bounds = (query.times * self.best[query.term]) @ held
        groups = np.argsort(-bounds)
        ends = np.append(starts[1:], len(order))
        times = np.zeros(len(self.best), np.int64)
        times[query.term] = query.times
        at, step = 0, FIRST_MASKS
        while at < len(groups) and bounds[groups[at]] > 0 and (len(best[0]) < results or bounds[groups[at]] >= best[0][-1]):
            chosen = groups[at : at + step]
            docs = np.concatenate([order[starts[g] : ends[g]] for g in chosen])
            scores = np.concatenate((best[0], self.scores(docs, times)))
            names = np.concatenate((best[1], ids[docs]))
            top = np.lexsort((names, -scores))[:results]
            best = scores[top][scores[top] > 0], names[top][scores[top] > 0]
            at, step = at + step, step * 4
        return best


def search_block(documents: DataFrame, texts: list[str], results: int) -> DataFrame:
    """Best documents of each part of the input for each query text: ``query`` (its position), ``doc_id``, ``score``."""
    asked = [Counter(terms(text.encode())) for text in texts]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*asked)))}
    queries = [Query(np.array([vocabulary[w] for w in q], np.int64), np.array(list(q.values()), np.int64)) for q in asked]
    held_by, n_documents, n_terms = term_counts(documents, vocabulary)
    weights = np.array([math.floor(1_000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in held_by], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            found = Batch(batch_postings(batch["text"], vocabulary, weights, n_documents, n_terms), len(batch), len(vocabulary))
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            best = [found.search(query, ids, so_far, results) for query, so_far in zip(queries, best, strict=True)]
        query = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in best])
        columns = [query, *(np.concatenate([b[i] for b in best] or [query]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    named = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return named.mapInArrow(search, "query long, doc_id long, score long")


def ranked_search(documents: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """Ranks all ``documents`` (``doc_id``, ``text``) for each of the ``queries`` (``item_id``, ``text``).

    A document's score adds up its terms in common with the query, rarer ones
    weighing more. Returns the ``results`` best documents with a score above
    zero: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal scores
    in the order of ``doc_id``. Queries equal in id and text count once; another
    text under the same id is searched, and ranked, apart. Queries without terms
    give no rows, nor do documents without an id, though their terms count in
    the weights. Every other row counts as a document, also a repeated one.
    """
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    spark = documents.sparkSession
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = search_block(documents, [r.text for r in rows], results).withColumn("shard", F.spark_partition_id() % SHARDS)
        for keys in (["query", "shard"], ["query"]):  # in two steps, as every part of the input sends results for every query
            order = W.Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
        found.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def ranked_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


_TERMS_SQL = r"unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

RANKED_SEARCH_SQL = f"""
WITH words AS (SELECT doc_id, {_TERMS_SQL} AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, total GROUP BY term),
damping AS (SELECT doc_id, 25 + (75 * n * docs) // terms AS m FROM lengths, total),
asked AS (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark),
scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM asked JOIN tf USING (term) JOIN weights USING (term) JOIN damping USING (doc_id) GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= {RESULTS}"""
