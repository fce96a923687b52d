"""Removes every byte that lies in a long string which occurs more than once in a corpus.

Each stretch of ``length`` bytes (a window) is assigned to one short string in
it, its anchor: the one with the smallest hash. Equal windows have equal anchors
at equal places, so it is enough to compare windows with the same anchor.
Neighbouring windows mostly share their anchor and travel as one block of text.

Blocks that occur twice as a whole are settled by counting their hashes, however
many copies there are, and no text moves. Only for blocks whose anchor also occurs in a
different block is one copy of the text sent and searched window by window. An
anchor with very many different blocks, such as the edge of a passage that many
documents quote, would be too much for one task: there the hashes of the windows
are counted over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import checkpoint_root, output_path
from panelspark.sources.sinks import write_parquet

LENGTH = 200
STRETCH = 2**20
# Blocks of text that one task compares at a time, on average. Anchors with more different blocks are not compared in one task.
BLOCKS_PER_GROUP = 8_000
# Tables of up to so many window hashes are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
PRIME = np.uint64(0x9E3779B97F4A7C15)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo two to the power of 64."""
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base)]))


class Rolling:
    """Hashes of all substrings of one length, from sums over byte codes times powers of a base."""

    def __init__(self, seed: int, size: int):
        self.codes = np.random.default_rng(seed).integers(1, 2**63, 256, np.uint64)
        base = PRIME + np.uint64(2 * seed)
        self.forward = powers(base, size)
        self.backward = powers(np.uint64(pow(int(base), -1, 2**64)), size)

    def hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[data] * self.forward[: len(data)])])
        mixed = (sums[length:] - sums[:-length]) * self.backward[: len(data) - length + 1]
        return (mixed ^ (mixed >> np.uint64(29))) * PRIME


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, from running minima within blocks."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


def text_blocks(data: bytes, length: int, rolling: Rolling) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts, window counts and anchor hashes of a text's blocks, a bounded stretch at a time."""
    anchor = max(4, length // 8)
    for begin in range(0, len(data) - length + 1, STRETCH):
        part = np.frombuffer(data[begin : begin + STRETCH + length - 1], np.uint8)
        hashes = rolling.hashes(part, anchor)
        places = np.arange(len(hashes), dtype=np.uint64)
        lowest = sliding_minimum((hashes & ~np.uint64(2**24 - 1)) | places, length - anchor + 1)
        at = (lowest & np.uint64(2**24 - 1)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        yield starts + begin, np.diff(np.append(starts, len(at))), hashes[at[starts]].view(np.int64)


def repeated_windows(texts: list[bytes], length: int, rolling: tuple[Rolling, Rolling]) -> list[np.ndarray]:
    """For each text, which of its windows occur in another place of these texts."""
    sizes = np.array([len(t) - length + 1 for t in texts])
    first, second = (np.concatenate([r.hashes(np.frombuffer(t, np.uint8), length) for t in texts]) for r in rolling)
    order = np.lexsort((second, first))
    same = (first[order[1:]] == first[order[:-1]]) & (second[order[1:]] == second[order[:-1]])
    repeated = np.zeros(len(first), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return np.split(repeated, np.cumsum(sizes)[:-1])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def counted_ranges(blocks: DataFrame, length: int) -> DataFrame:
    """Ranges of the repeated windows in ``blocks`` (``key``, ``at``, ``copies``, ``part``) that have no copy as a whole.

    No task needs all blocks of an anchor: equal hashes are combined before they are sent.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(p.as_py(), np.uint8) for p in batch["part"]]
            if parts:
                sizes = np.array([len(p) - length + 1 for p in parts])
                longest = max(map(len, parts))
                first, second = (np.concatenate([r.hashes(p, length) for p in parts]).view(np.int64) for r in (Rolling(2, longest + 1), Rolling(3, longest + 1)))
                offsets = np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                key, at, copies = (np.repeat(batch[c].to_numpy(), sizes) for c in ("key", "at", "copies"))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, at + offsets, copies, first, second)], ["key", "start", "copies", "first", "second"])

    windows = blocks.select("key", "at", "copies", "part").mapInArrow(hashed, "key long, start long, copies long, first long, second long")
    repeated = windows.groupBy("first", "second").agg(F.count("*").alias("n")).where("n > 1").select("first", "second")
    repeated = write_parquet(repeated, output_path(blocks.sparkSession, "repeated_windows"))
    repeated = F.broadcast(repeated) if repeated.count() <= BROADCAST_ROWS else repeated
    # Windows are hashed a second time here: that takes less than storing them all.
    return windows.where("copies = 1").join(repeated, ["first", "second"]).select("key", "start", (F.col("start") + length).alias("end"))


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (``key``, ``start``, ``end``) that strings repeated anywhere in ``texts`` cover; they may overlap.

    ``texts`` has a long ``key`` and the binary ``data``.
    """
    import xxhash

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling(1, STRETCH + length)
        for batch in batches:
            for key, data in zip(batch["key"].to_pylist(), batch["data"], strict=True):
                data = data.as_py()
                for starts, counts, anchors in text_blocks(data, length, rolling):
                    ends = (starts + counts + length - 1).tolist()
                    whole = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
                    columns = [np.full(len(starts), key), starts, counts, anchors, np.array(whole, np.uint64).view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "at", "windows", "anchor", "whole"])

    spark = texts.sparkSession
    blocks = texts.mapInArrow(cut, "key long, at long, windows long, anchor long, whole long")
    # Most anchors occur once, and their blocks need no further work.
    anchors = blocks.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1")
    anchors = write_parquet(anchors.select("anchor", "mixed"), output_path(spark, "repeated_anchors"))
    # Blocks are cut a second time here: that takes less than storing them all.
    blocks = write_parquet(blocks.join(anchors, "anchor"), output_path(spark, "text_blocks"))
    kinds = blocks.where("mixed").groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("key", "at", "windows")).alias("one"))
    kinds = write_parquet(kinds.select("anchor", "whole", "copies", "one.*"), output_path(spark, "block_kinds"))
    end = F.col("at") + F.col("windows") + (length - 1)
    several = blocks.where("mixed").join(kinds.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    settled = blocks.where("not mixed").unionByName(several.select(*blocks.columns)).select("key", F.col("at").alias("start"), end.alias("end"))

    crowded = kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > BLOCKS_PER_GROUP).select("anchor")
    crowded = write_parquet(crowded, output_path(spark, "crowded_anchors"))
    # Positions count from 1 in SQL.
    piece = lambda p: F.struct(p.at.alias("at"), p.copies.alias("copies"), p.anchor.alias("anchor"), F.substring(F.col("data"), p.at + 1, p.end - p.at).alias("part"))

    def with_text(kinds: DataFrame) -> DataFrame:
        wanted = kinds.groupBy("key").agg(F.collect_list(F.struct("at", end.alias("end"), "anchor", "copies")).alias("parts"))
        return texts.join(wanted, "key").select("key", F.inline(F.transform("parts", piece)))

    if not crowded.isEmpty():
        settled = settled.union(counted_ranges(with_text(kinds.join(F.broadcast(crowded), "anchor", "left_semi")), length))
        kinds = kinds.join(F.broadcast(crowded), "anchor", "left_anti")
    groups = max(1, kinds.count() // BLOCKS_PER_GROUP)
    sent = with_text(kinds).withColumn("bucket", F.pmod("anchor", F.lit(groups)))

    def search(group: pa.Table) -> pa.Table:
        parts = [p.as_py() for p in group["part"]]
        longest = max(map(len, parts))
        found = repeated_windows(parts, length, (Rolling(2, longest + 1), Rolling(3, longest + 1)))
        keys, starts, ends = [], [], []
        for key, at, copies, flags in zip(*(group[c].to_pylist() for c in ("key", "at", "copies")), found, strict=True):
            if copies == 1 and flags.any():
                a, b = runs(flags)
                keys += [key] * len(a)
                starts += (a + at).tolist()
                ends += (b + at + length - 1).tolist()
        return pa.table([pa.array(c, pa.int64()) for c in (keys, starts, ends)], ["key", "start", "end"])

    return settled.union(sent.groupBy("bucket").applyInArrow(search, "key long, start long, end long"))


def cut_ranges(data: Column, ranges: Column) -> Column:
    """Column of the ``kept`` bytes and the ``removed`` runs: overlapping and adjoining ranges are merged."""

    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>")
    def cuts(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, found, strict=True):
            text, removed = text.as_py(), []
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if removed and span[0] <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], span[1])
                else:
                    removed.append({"start": span[0], "end": span[1]})
            stops = [0, *(e for r in removed for e in (r["start"], r["end"])), len(text)]
            rows.append({"kept": b"".join(text[a:b] for a, b in zip(stops[::2], stops[1::2], strict=True)), "removed": removed})
        run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(run))]))

    return cuts(data, ranges)


def remove_repeated_text(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cuts all strings of at least ``length`` bytes that occur anywhere else, in the same document too.

    Needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``n_bytes`` of the whole text in UTF-8, the ``kept`` bytes joined, and the
    ``removed`` runs. Every occurrence goes, the first one too, so of repeated
    rows nothing of ``length`` bytes remains. Null counts as empty; shorter
    texts stay whole. An empty table gives an empty table.
    """
    checkpoint_root(documents.sparkSession)
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), data.alias("data"))
    ranges = repeated_ranges(texts.select("key", "data"), length).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return texts.join(ranges, "key", "left").select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), cut_ranges(F.col("data"), F.col("ranges")).alias("c")).select("doc_id", "n_bytes", "c.*")


def repeated_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without repeated strings of 200 bytes."""
    cut = remove_repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r.end - r.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
