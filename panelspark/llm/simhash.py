"""Near-duplicate documents by SimHash fingerprints, with an exact search for all close pairs.

Two fingerprints within ``d`` bits of each other share a value that lies within
half of ``d`` bits of both. So every fingerprint stands for the ball of all
values around it with that radius, and fingerprints that share a value are
linked. With 64 bits and a radius of 2 a ball holds 2,081 values. Sending all
of them over the network would be wasteful: values are dealt out by a few of
their bits, each fingerprint is sent once to every bucket that its ball
reaches, and the bucket's task writes out the values that fall into it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.session import checkpoint_root

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Ball values that one bucket's task holds at a time, on average; sets how many bits deal them out.
VALUES_PER_BUCKET = 2_000_000


def fingerprint_text(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: bit i is set if it is set in more than half of the shingles' hashes.

    A-Z are lower-cased and words split at ASCII white space. A text with fewer
    words than a shingle gives one shingle of all its words, a text without
    words gives zero.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: max(1, len(words) - shingle_words + 1)].tolist(), ends[min(len(words), shingle_words) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of 64-bit fingerprints as signed longs; null counts as an empty text."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_text(value.as_py() or b"", shingle_words) for value in batch], pa.int64())

    return fingerprints(text.cast("binary"))


def flips(positions: list[int], radius: int) -> np.ndarray:
    """All masks that change at most ``radius`` of the given bits, fewest first."""
    chosen = (c for n in range(radius + 1) for c in combinations(positions, n))
    return np.array([sum(1 << p for p in c) for c in chosen], np.uint64)


def close_pairs(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints at most ``max_distance`` bits apart.

    ``nodes`` has a ``fingerprint`` and its ``id``, each once. Where many
    fingerprints share a ball value, each is linked to the smallest id among
    them and not to all others; whatever is close stays connected. Returns
    ``id`` and ``other``, and may hold a pair more than once.
    """
    radius = math.ceil(max_distance / 2)
    ball = sum(math.comb(BITS, n) for n in range(radius + 1))
    bits = [F.shiftrightunsigned("fingerprint", p).bitwiseAND(F.lit(1)) for p in range(BITS)]
    total, *ones = nodes.agg(F.count("*"), *map(F.sum, bits)).first()
    dealt_by = min(24, max(6, math.ceil(math.log2(max(1, total) * ball / VALUES_PER_BUCKET + 1))))
    # The bits that split these fingerprints most evenly choose the bucket.
    chosen = sorted(range(BITS), key=lambda p: abs(2 * (ones[p] or 0) - total))[:dealt_by]
    mask = np.uint64(sum(1 << p for p in chosen))
    others = [p for p in range(BITS) if p not in chosen]
    reached = flips(chosen, radius)
    within = [flips(others, n) for n in range(radius + 1)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(zero_copy_only=False)
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for at in range(0, len(prints), 10_000):
                part = prints[at : at + 10_000]
                buckets = ((part.view(np.uint64) & mask)[:, None] ^ reached).view(np.int64)
                columns = [buckets.ravel(), np.repeat(part, len(reached)), np.repeat(ids[at : at + 10_000], len(reached))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "fingerprint", "id"])

    def link(group: pa.Table) -> pa.Table:
        bucket = np.uint64(group["bucket"][0].as_py() & (2**BITS - 1))
        ids = group["id"].to_numpy()
        order = np.argsort(ids)
        ids, prints = ids[order], group["fingerprint"].to_numpy()[order].view(np.uint64)
        spent = np.bitwise_count((prints ^ bucket) & mask)
        owners, values = [], []
        for n in range(radius + 1):
            own = np.flatnonzero(spent == n)
            owners.append(np.repeat(own, len(within[radius - n])))
            values.append(((prints[own] & ~mask)[:, None] ^ within[radius - n]).ravel())
        owner, value = np.concatenate(owners), np.concatenate(values)
        order = np.argsort(value)
        value = value[order]
        same = np.concatenate(([False], value[1:] == value[:-1], [False]))
        shared = same[1:] | same[:-1]
        owner, value = owner[order[shared]], value[shared]
        if not len(value):
            return pa.table({"id": ids[:0], "other": ids[:0]})
        # An odd distance is split unevenly: the hub of a value must be the nearer one of the pair.
        apart = np.bitwise_count((prints[owner] & ~mask) ^ value) + spent[owner]
        first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
        nearest = np.minimum.reduceat(np.where(apart <= max_distance // 2, owner, len(ids)), first)
        hub = np.repeat(nearest, np.diff(np.append(first, len(value))))
        owner, hub = owner[hub < len(ids)], hub[hub < len(ids)]
        pairs = np.unique((hub * len(ids) + owner)[hub != owner])
        a, b = pairs // len(ids), pairs % len(ids)
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
        return pa.table({"id": ids[a[close]], "other": ids[b[close]]})

    sent = nodes.select("fingerprint", "id").mapInArrow(send, "bucket long, fingerprint long, id long")
    return sent.groupBy("bucket").applyInArrow(link, "id long, other long")


def grouped_rows(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` (the group's smallest ``doc_id``) of every row."""
    checkpoint_root(documents.sparkSession)
    prints = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    # Fingerprints name themselves while they are linked, since one id may stand on several texts.
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).withColumn("id", F.col("fingerprint")).checkpoint()
    links = connected_components(close_pairs(nodes, max_distance))
    named = nodes.join(links, nodes.id == links.node, "left").select("fingerprint", "smallest", F.coalesce("component", "id").alias("group"))
    smallest = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return prints.join(named.drop("smallest").join(smallest, "group"), "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Needs the columns ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` of the group. Null, empty and blank texts have fingerprint zero
    and form a group like any other. A row whose ``doc_id`` is null gets its
    group too, and names no group itself: without another member,
    ``component_id`` is null. An empty table gives an empty table.
    """
    return grouped_rows(documents, shingle_words, max_distance).drop("text_hash", "group")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keeps one row of every near-duplicate group, one with the smallest id, and all rows without an id.

    Rows are told apart by id and text: of two texts under one id, each stays if
    it is the one that its group keeps. Of equal rows, one stays.
    """
    rows = grouped_rows(documents, shingle_words, max_distance).where("doc_id is not null")
    rows = rows.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("copies")).checkpoint()
    kept = rows.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash", "copies")).alias("kept")).select("kept.*")
    kept_twice = kept.where("copies > 1").drop("copies")
    once = documents.withColumn("_text_hash", F.xxhash64("text"))
    named = lambda keys: keys.select("doc_id", F.col("text_hash").alias("_text_hash"))
    key = ["doc_id", "_text_hash"]
    dropped = rows.select("doc_id", "text_hash").join(kept.where("copies = 1"), ["doc_id", "text_hash"], "left_anti")
    single = once.join(named(dropped), key, "left_anti")
    return single.union(once.join(named(kept_twice), key, "left_semi").dropDuplicates(key)).select(*documents.columns)


def near_duplicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
