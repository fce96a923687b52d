"""Joins documents whose sets of word shingles overlap enough, without missing a pair.

For every shingle there is a list of the documents that hold it. Two similar
documents meet in at least ``T`` of these lists. Most lists are short, and few
documents share long ones only; so a search merges a document's short lists and
looks the candidates up in its long lists by binary search (DivideSkip).

Equal sets count as one. Documents with too many shingles of their own cannot
have a partner and leave first, which needs a sample of the shingles only. The
documents of a short list are sent to the one among them with the smallest hash.
Near copies thus meet in few places, and each place is searched by a task of its
own, or by several if it is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from panelspark.llm.components import connected_components
from panelspark.session import checkpoint_root

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Shingles with a hash below this one are counted first, for all documents: three in eight.
SAMPLED_BELOW = np.uint64(3 << 61)
# Sampled shingles that one task counts, and shingles whose lists one task searches, on average.
COUNTED_TOGETHER = 750_000
SEARCHED_TOGETHER = 1_000_000
# Tables of up to so many rows of one or two numbers are broadcast.
BROADCAST_ROWS = 1_000_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, a text without words has none."""
    import xxhash

    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(len(words), shingle_words)
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ mixed >> np.uint64(31)) * MULTIPLIERS[i % 5] + hashes[i : i + len(mixed)]
    mixed = (mixed ^ mixed >> np.uint64(32)) * MULTIPLIERS[0]
    return np.unique(mixed ^ mixed >> np.uint64(29))


def signature(shingles: np.ndarray) -> int:
    """A number that stands for the whole set; zero for the empty set only."""
    import xxhash

    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes()) or 1).view(np.int64)) if len(shingles) else 0


def least_shared(n: Column | np.ndarray, min_percent: int) -> Column | np.ndarray:
    """Number of a set's ``n`` shingles that any similar set must share."""
    return -(-n * min_percent // 100) if isinstance(n, (int, np.ndarray)) else F.ceil(n * min_percent / 100)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, number of shingles ``n``, ``signature`` and the ``sampled`` hashes of every document."""

    @F.arrow_udf("struct<n: long, signature: long, sampled: binary>")
    def sign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in batch:
                found = shingle_hashes(text.as_py() or b"", shingle_words)
                rows.append((len(found), signature(found), found[: np.searchsorted(found, SAMPLED_BELOW)].tobytes()))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["n", "signature", "sampled"])

    return documents.select("doc_id", sign(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")


def runs(values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))


def shared_in_sample(signed: DataFrame) -> DataFrame:
    """For each ``signature``, how many of its sampled shingles other sets have too: ``shared``, never too few.

    A shingle that several sets of a batch hold is settled there, and one mark
    for it goes to the task that counts it, however common it is.
    """
    total = signed.agg(F.sum(F.octet_length("sampled") / 8)).first()[0] or 0
    parts = np.uint64(total // COUNTED_TOGETHER + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, first = np.unique(batch["signature"].to_numpy(), return_index=True)
            sampled = [batch["sampled"][i].as_py() for i in first.tolist()]
            hashes = np.frombuffer(b"".join(sampled), np.uint64)
            owner = np.repeat(names, [len(s) // 8 for s in sampled])
            order = np.argsort(hashes)
            hashes, owner = hashes[order], owner[order]
            starts = runs(hashes)
            common = np.diff(np.append(starts, len(hashes))) > 1
            settled = owner[np.repeat(common, np.diff(np.append(starts, len(hashes))))]
            hashes, owner = hashes[starts], np.where(common, 0, owner[starts])
            # Settled shingles are dealt out by owner, since thousands of sets may hold the same one. They are marked by a zero; of the
            # others, 32 bits suffice, as mistaking two shingles for one can only keep a document.
            part = np.concatenate((hashes, settled.view(np.uint64))) % parts
            hashes = np.concatenate(((hashes >> np.uint64(16)).astype(np.uint32) | np.uint32(1), np.zeros(len(settled), np.uint32)))
            owner = np.concatenate((owner, settled))
            order = np.argsort(part, kind="stable")
            starts = runs(part[order])
            cut = lambda values: [v.tobytes() for v in np.split(values[order], starts[1:])] if len(starts) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[order][starts].astype(np.int64)), pa.array(cut(hashes), pa.binary()), pa.array(cut(owner), pa.binary())], ["part", "hashes", "owners"]
            )

    def shared(group: pa.Table) -> pa.Table:
        hashes, owner = (np.frombuffer(b"".join(group[c].to_pylist()), t) for c, t in (("hashes", np.uint32), ("owners", np.int64)))
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        starts = runs(hashes)
        lengths = np.diff(np.append(starts, len(hashes)))
        several = owner[starts] != owner[starts + lengths - 1]
        several |= hashes[starts] == 0
        return pa.table({"signature": owner[np.repeat(several, lengths)]})

    dealt = signed.where("n > 0").select("signature", "sampled").mapInArrow(deal, "part long, hashes binary, owners binary")
    return dealt.groupBy("part").applyInArrow(shared, "signature long").groupBy("signature").agg(F.count("*").alias("shared"))


def sized(table: DataFrame) -> DataFrame:
    """Marks a table for broadcast if it is small enough; its rows are counted first."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def likely_sets(documents: DataFrame, signed: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The sets that may have a partner, each once: an ``id``, fixed once the table is stored, ``signature``, ``n`` and all ``shingles``."""
    own = F.col("n") - least_shared(F.col("n"), min_percent)
    distinct = signed.where("n > 0 and doc_id is not null").groupBy("signature").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first(F.octet_length("sampled") / 8).alias("counted")
    )
    likely = distinct.join(shared_in_sample(signed), "signature", "left").where(F.col("counted") - F.coalesce("shared", F.lit(0)) <= own)
    likely = likely.select("signature", "doc_id").checkpoint()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for wanted, text in zip(batch["signature"].to_pylist(), batch["text"]):
                found = shingle_hashes(text.as_py() or b"", shingle_words)
                # An id may stand on several texts; only the one with the right signature counts.
                if signature(found) == wanted:
                    kept.append((wanted, found.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.int64()), pa.array([s for _, s in kept], pa.binary())], ["signature", "shingles"])

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(sized(likely), "doc_id").select("signature", "text")
    # One pass makes and checks the sets, so that each task needs a single Python worker.
    sets = texts.mapInArrow(shingles, "signature long, shingles binary").groupBy("signature").agg(F.first("shingles").alias("shingles"))
    return sets.select(F.monotonically_increasing_id().alias("id"), "signature", F.expr("bigint(octet_length(shingles) / 8)").alias("n"), "shingles")


def short_lists(sets: DataFrame, min_percent: int) -> DataFrame:
    """The short lists: each set's rarest shingles, so many that two similar sets share at least one of them."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, n, held in zip(batch["id"].to_pylist(), batch["n"].to_pylist(), batch["shingles"], strict=True):
                columns = [np.frombuffer(held.as_py(), np.int64), np.full(n, i), np.full(n, n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "id", "n"])

    entries = sets.mapInArrow(spread, "shingle long, id long, n long")
    lengths = entries.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1")
    own = W.Window.partitionBy("id")
    placed = entries.join(lengths, "shingle").select(
        "shingle", "id", "n", F.row_number().over(own.orderBy("length", "shingle")).alias("place"), F.count("*").over(own).alias("shared")
    )
    return placed.where(F.col("place") <= F.col("shared") - least_shared(F.col("n"), min_percent) + 1).select("shingle", "id", "n")


def similar(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    small, large = sorted((a, b), key=len)
    both = np.count_nonzero(large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small)
    return 100 * both >= min_percent * (len(a) + len(b) - both)


def search_lists(shingles: list[np.ndarray], family: np.ndarray, asked: np.ndarray | None, min_percent: int) -> list[tuple[int, int]]:
    """Links that join different families, by position; families that a link joins count as one from then on.

    The documents that are ``asked`` are searched for among the others. Without
    ``asked``, each is searched for among those before it.
    """
    sizes = np.array([len(s) for s in shingles])
    values = np.concatenate(shingles)
    order = np.argsort(values, kind="stable")
    holders = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = runs(values[order])
    lengths = np.diff(np.append(starts, len(values)))
    list_of = np.empty(len(values), np.int64)
    list_of[order] = np.repeat(np.arange(len(starts)), lengths)
    first = np.cumsum(sizes) - sizes
    links, everyone, family = [], np.arange(len(sizes)), family.copy()
    for i in (everyone if asked is None else np.flatnonzero(asked)).tolist():
        partners = (family != family[i]) & (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * min_percent)
        partners &= everyone < i if asked is None else ~asked
        if not partners.any():
            continue
        lists = list_of[first[i] : first[i] + sizes[i]]
        lists = lists[np.argsort(lengths[lists])]
        needed = int(least_shared(int(sizes[i]), min_percent))
        n_long = needed // 2
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        count = lengths[short]
        at = np.arange(count.sum()) + np.repeat(starts[short] - np.cumsum(count) + count, count)
        hits = np.bincount(holders[at], minlength=len(sizes))
        found = np.flatnonzero(partners & (hits >= needed - n_long))
        hits = hits[found]
        for j, one in enumerate(long.tolist()):
            possible = hits + n_long - j >= needed
            found, hits = found[possible], hits[possible]
            if not len(found):
                break
            members = holders[starts[one] : starts[one] + lengths[one]]
            hits += members[np.minimum(np.searchsorted(members, found), len(members) - 1)] == found
        for other in found[100 * hits >= min_percent * (sizes[i] + sizes[found] - hits)].tolist():
            if family[other] != family[i]:
                links.append((i, other))
                family[family == family[other]] = family[i]
    return links


def meeting_places(lists: DataFrame) -> DataFrame:
    """Sends the documents of each short list to one of them, the ``hub``. Returns ``hub``, ``id``, ``n`` and the ``size`` of the place."""
    hubs = lists.groupBy("shingle").agg(F.min_by("id", F.xxhash64("id")).alias("hub"), F.count("*").alias("length")).where("length > 1")
    members = lists.join(hubs, "shingle").select("hub", "id", "n").distinct()
    return members.join(members.groupBy("hub").agg(F.sum("n").alias("size")), "hub")


def similar_to_hub(places: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Adds to large places' documents whether they are linked to the hub; a hub is linked to itself."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(*(np.frombuffer(s.as_py(), np.uint64) for s in pair), min_percent) for pair in zip(left, right, strict=True)], pa.bool_())

    both = places.join(sets.select("id", "shingles"), "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
    return both.select("hub", "id", "n", linked("shingles", "hub_shingles").alias("near"))


def links_in_places(lists: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links between documents that share a short list, enough of them to connect all that are similar.

    A large place is split into blocks. Documents linked to its hub are connected
    already, so their blocks only meet those of the others, not each other.
    """
    places = meeting_places(lists).checkpoint()
    large = F.col("size") > SEARCHED_TOGETHER
    near = similar_to_hub(places.where(large), sets, min_percent).checkpoint()
    members = places.where(~large).select("hub", "id", "n", F.lit(False).alias("near")).union(near)
    share = lambda near: F.ceil(F.sum(F.when(F.col("near") == near, F.col("n")).otherwise(0)) / SEARCHED_TOGETHER)
    blocks = members.groupBy("hub").agg(share(False).alias("others"), share(True).alias("linked")).where("others > 0")
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.when(F.col("near"), F.col("linked")).otherwise(F.col("others"))) + F.when(F.col("near"), F.col("others")).otherwise(0)
    meets = F.sequence(F.lit(0), F.when(F.col("near"), F.col("others")).otherwise(F.col("others") + F.col("linked")) - 1)
    met = members.join(blocks, "hub").select("hub", "id", "near", own.alias("block"), F.explode(meets).alias("with"))
    met = met.select("hub", "id", "near", "block", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"))

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, one = group["id"].to_numpy(), group["a"][0].as_py()
        family = np.where(group["near"].to_numpy(), -1, np.arange(len(ids)))
        shingles = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
        asked = None if one == group["b"][0].as_py() else group["block"].to_numpy() == one
        at = np.array(search_lists(shingles, family, asked, min_percent), np.int64).reshape(-1, 2)
        return pa.table({"id": ids[at[:, 0]], "other": ids[at[:, 1]]})

    found = met.join(sets.select("id", "shingles"), "id").groupBy("hub", "a", "b").applyInArrow(search, "id long, other long")
    return found.union(near.where("near").select("id", F.col("hub").alias("other")))


def similar_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups documents that are linked, directly or through others, by sets of shingles that overlap enough.

    Two documents are linked if the shingles they share are at least
    ``min_percent`` of those that either has. ``documents`` needs ``doc_id`` and
    ``text``. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to. Null, empty
    and blank texts have no shingles and stand alone. Repeated rows are linked
    like any equal texts. A row without an id belongs to the group of an equal
    text that has one; else its ``component_id`` is null.
    """
    checkpoint_root(documents.sparkSession)
    signed = signatures(documents.select("doc_id", "text"), shingle_words).checkpoint()
    sets = likely_sets(documents, signed, shingle_words, min_percent).checkpoint()
    lists = short_lists(sets, min_percent).checkpoint()
    links = links_in_places(lists, sets, min_percent)
    equal = signed.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("id"), F.count("*").alias("rows"))
    linked = connected_components(links).join(sets.select(F.col("id").alias("node"), "signature"), "node").select("signature", "component")
    groups = equal.join(linked, "signature", "left").where("rows > 1 or component is not null")
    smallest = groups.groupBy("component").agg(F.min("id").alias("smallest"))
    named = groups.join(smallest, "component", "left").select("signature", F.coalesce("smallest", "id").alias("smallest"))
    return signed.join(named, "signature", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def similar_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
