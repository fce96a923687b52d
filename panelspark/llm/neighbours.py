"""Nearest neighbours by cosine, found through multi-probe p-stable hashing.

Vectors are scaled to length one, so that the largest cosine is the smallest
distance. A hash table projects them on a few random normal directions and cuts
each axis into cells of equal width; the cells of all axes name a bucket. The
difference between a query's and a neighbour's projection is normally
distributed with their distance as its spread. So each bucket's chance to hold a
neighbour follows from the query's place in its own cell. Buckets are visited in
the order of this chance until the wanted total is reached. Candidates of all
tables are merged and ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, log, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import checkpoint_root

TABLES = 2
CELL_WIDTH = 0.8
# Axes per table: an axis has about eight cells in common use, so each one more makes the buckets about eight times smaller.
AXES = (3, 5)
BUCKET_ROWS = 1_000
# Wanted chance to find a neighbour in any of the tables.
TARGET = 0.97
# The typical distance to a neighbour is measured by brute force among this many rows.
SAMPLE_ROWS = 4_000
# A bucket with more rows is split into blocks, each searched by a task of its own.
BLOCK_ROWS = 5_000


class Table(NamedTuple):
    """One hash table: its axes, the shift of its cells, and the cells and row counts of the buckets in use."""

    axes: np.ndarray
    shift: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.floor((vectors @ self.axes + self.shift) / CELL_WIDTH).astype(np.int64)


def axes_for(rows: int) -> int:
    """Number of axes that keeps common buckets near ``BUCKET_ROWS`` rows, so that a query's work does not grow with the table."""
    return min(max(ceil(log(max(rows, 1) / BUCKET_ROWS, 8)), AXES[0]), AXES[1])


def random_tables(dimensions: int, axes: int) -> list[Table]:
    rng, empty = np.random.default_rng(20_240), np.zeros((0, axes), np.int64)
    return [Table(rng.normal(size=(dimensions, axes)), rng.uniform(0, CELL_WIDTH, axes), empty, empty[:, 0]) for _ in range(TABLES)]


def bucket_key(cells: np.ndarray) -> np.ndarray:
    """One number per row of cell numbers; cells lie within +-500 for vectors of length one."""
    return (cells + 500) @ (1000 ** np.arange(cells.shape[1]))


def normal_share(x: np.ndarray) -> np.ndarray:
    """Share of a standard normal distribution below ``x``."""
    grid = np.linspace(-6, 6, 2401)
    return np.interp(x, grid, [(1 + erf(g / sqrt(2))) / 2 for g in grid])


def unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = np.array(column.flatten(), float).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def visited_buckets(table: Table, vectors: np.ndarray, distance: float, target: float, wanted: int) -> list[np.ndarray]:
    """For each query the buckets to visit, likeliest first: until ``target`` is reached and ``wanted`` rows are seen."""
    places = vectors @ table.axes + table.shift
    low = table.buckets[None] * CELL_WIDTH - places[:, None]
    chance = (normal_share((low + CELL_WIDTH) / distance) - normal_share(low / distance)).prod(axis=2)
    order = np.argsort(-chance, axis=1, kind="stable")
    reached = np.cumsum(np.take_along_axis(chance, order, 1), axis=1) / np.maximum(chance.sum(axis=1, keepdims=True), 1e-300)
    seen = np.cumsum(table.counts[order], axis=1)
    stops = ((reached < target) | (seen < wanted)).sum(axis=1) + 1
    return [row[:stop] for row, stop in zip(order, stops, strict=True)]


def neighbour_distance(vectors: np.ndarray, neighbours: int) -> float:
    """Distance within which nine in ten rows of a sample have their last wanted neighbour."""
    if len(vectors) < 2:
        return 1.0
    some = vectors[:500]
    cosines = np.sort(some @ vectors.T, axis=1)[:, ::-1][:, 1 : neighbours + 1]
    return float(np.quantile(np.sqrt(np.maximum(2 - 2 * cosines[:, -1], 0)), 0.9)) + 0.05


def rank_block(queries: pa.Table, rows: pa.Table, neighbours: int) -> pa.Table:
    """The nearest rows of one block for each of its queries, by exact cosine and then by id."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        ids = rows["vec_id"].to_numpy()
        vectors = np.array(rows["vector"].combine_chunks().flatten(), float).reshape(len(rows), -1)
        lengths = np.sqrt((vectors**2).sum(axis=1))
        asked = np.array(queries["vector"].combine_chunks().flatten(), float).reshape(len(queries), -1)
        for at in range(0, len(asked), 512):
            rough = (asked[at : at + 512] @ vectors.T) / lengths
            for query, line, own in zip(asked[at : at + 512], rough, queries["vec_id"].to_numpy()[at : at + 512], strict=True):
                line[ids == own] = -np.inf
                edge = np.partition(line, -neighbours)[-neighbours] if len(line) > neighbours else -np.inf
                near = np.flatnonzero((line >= edge - 1e-9 * np.abs(query).max() * len(query)) & (line > -np.inf))
                score = (vectors[near] * query).sum(axis=1) / lengths[near] / np.sqrt((query**2).sum())
                best = np.lexsort((ids[near], -score))[:neighbours]
                found["query_id"] += [own] * len(best)
                found["vec_id"] += ids[near][best].tolist()
                found["score"] += score[best].tolist()
    return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "vec_id": pa.array(found["vec_id"], pa.int64()), "score": pa.array(found["score"], pa.float64())})


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows ``vec_id`` and ``vector`` that can be compared: no nulls, finite, not all zero, and as long as most others."""
    each = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    each = each.where(finite & F.exists("vector", lambda x: x != 0))
    size = each.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return each.where(F.size("vector") == (size.size if size else 0))


def nearest_neighbours(vectors: DataFrame, is_query: str, neighbours: int = 5, target: float = TARGET) -> DataFrame:
    """The nearest other rows of every row for which the SQL condition ``is_query`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (cosine in double precision);
    equal scores are ranked by ``vec_id``. Rows whose vector is null, zero, of
    another length or has null or non-finite parts are neither queries nor
    neighbours. Equal vectors, many of them too, are found like others. A query
    gets fewer rows only if there are no more; an empty table gives none.
    """
    checkpoint_root(vectors.sparkSession)
    usable = usable_vectors(vectors).checkpoint()
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    units = unit_vectors(sample)
    distance, axes = neighbour_distance(units, neighbours), axes_for(usable.count())
    tables = random_tables(units.shape[1], axes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scaled = unit_vectors(batch["vector"])
                for number, table in enumerate(tables):
                    keys = pa.array(bucket_key(table.cells(scaled)))
                    yield pa.RecordBatch.from_arrays([pa.array([number] * len(batch), pa.int32()), keys, batch["vec_id"], batch["vector"]], ["tab", "bucket", "vec_id", "vector"])

    rows = usable.mapInArrow(place, "tab int, bucket long, vec_id long, vector array<double>")
    # Vectors of length one fill a bounded number of cells per axis, however many there are.
    counts = rows.groupBy("tab", "bucket").count().orderBy("tab", "bucket").toPandas()
    for number, table in enumerate(tables):
        own = counts[counts.tab == number]
        cells = own.bucket.to_numpy()[:, None] // 1000 ** np.arange(axes) % 1000 - 500
        tables[number] = table._replace(buckets=cells, counts=own["count"].to_numpy())
    share = 1 - (1 - target) ** (1 / TABLES)
    step = min(64, max(1, 2_000_000 // max(table.buckets.size for table in tables)))  # queries weighed at once against all buckets

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                scaled = unit_vectors(part["vector"])
                for number, table in enumerate(tables):
                    visited = visited_buckets(table, scaled, distance, share, neighbours + 1)
                    owner = np.repeat(np.arange(len(part)), list(map(len, visited)))
                    bucket = np.concatenate(visited)
                    blocks = -(-table.counts[bucket] // BLOCK_ROWS)
                    owner, bucket = np.repeat(owner, blocks), np.repeat(bucket, blocks)
                    block = np.arange(len(bucket)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                    keys = pa.array(bucket_key(table.buckets)[bucket])
                    taken = part.take(pa.array(owner))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(owner), pa.int32()), keys, pa.array(block), taken["vec_id"], taken["vector"]],
                        ["tab", "bucket", "block", "vec_id", "vector"],
                    )

    sizes = vectors.sparkSession.createDataFrame(counts).select("tab", "bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    blocks = rows.join(F.broadcast(sizes), ["tab", "bucket"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    asked = usable.where(is_query).mapInArrow(visit, "tab int, bucket long, block long, vec_id long, vector array<double>")
    keys = ["tab", "bucket", "block"]
    near = asked.groupBy(*keys).cogroup(blocks.select(*keys, "vec_id", "vector").groupBy(*keys)).applyInArrow(
        lambda queries, group: rank_block(queries, group, neighbours), "query_id long, vec_id long, score double"
    )
    # Each query has a few rows per visited block.
    merged = near.groupBy("query_id").agg(F.collect_set(F.struct((-F.col("score")).alias("s"), "vec_id")).alias("found"))
    best = merged.select("query_id", F.posexplode(F.slice(F.array_sort("found"), 1, neighbours)).alias("at", "n"))
    return best.select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", (-F.col("n.s")).alias("score"))


def neighbour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 50 = 0")
