"""Medians of every fold's training rows without copying the rows per fold.

Values are counted per bin and period. Sums of these counts tell in which bin a
fold's median lies and how far into it, so only the few values of such bins are
looked at fold by fold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

BINS = 512


def fold_medians(panel: DataFrame, features: Sequence[str], folds: dict[int, tuple[int, int]]) -> dict[int, np.ndarray]:
    """Exact median of each feature over the rows with ``start <= pos < end`` of every fold; ``nan`` where all are null.

    What reaches the driver are counts per feature, bin and period, and the medians.
    """
    spark, features = panel.sparkSession, list(features)
    edges = panel.agg(*[F.percentile_approx(F.col(c).cast("double"), [i / BINS for i in range(1, BINS)], 10_000).alias(c) for c in features]).first()
    # The bin of a value is the number of edges below it.
    each = [
        F.struct(F.lit(j).alias("feature"), (F.col(c).cast("double") + 0.0).alias("v"), F.size(F.filter(F.array(*map(F.lit, sorted(set(edges[c] or [])))), lambda e: e < F.col(c))).alias("bin"))
        for j, c in enumerate(features)
    ]
    values = panel.select("pos", F.inline(F.array(*each))).where("v is not null").groupBy("feature", "bin", "pos", "v").agg(F.count("*").alias("n"))
    last = max((end for _, end in folds.values()), default=0)
    counts = np.zeros((len(features), BINS, last + 1), np.int64)
    for row in values.where(F.col("pos") < last).groupBy("feature", "bin", "pos").agg(F.sum("n").alias("n")).collect():
        counts[row.feature, row.bin, row.pos + 1] = row.n
    until = counts.cumsum(axis=2)
    wanted = []
    for fold, (start, end) in folds.items():
        for j in range(len(features)):
            reached = (until[j, :, end] - until[j, :, start]).cumsum()
            for rank in {(reached[-1] - 1) // 2, reached[-1] // 2} if reached[-1] else ():
                at = int(np.searchsorted(reached, rank, "right"))
                wanted.append((fold, start, end, j, at, int(rank - (reached[at - 1] if at else 0))))
    medians = {fold: np.full(len(features), np.nan) for fold in folds}
    if not wanted:
        return medians
    places = spark.createDataFrame(wanted, "fold int, start int, end int, feature int, bin int, rank long")
    found = values.join(F.broadcast(places), ["feature", "bin"]).where("pos >= start and pos < end").groupBy("fold", "feature", "rank", "bin", "v").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(W.Window.partitionBy("fold", "feature", "rank", "bin").orderBy("v"))
    middle = found.withColumn("reached", so_far).where("reached > rank").groupBy("fold", "feature", "rank", "bin").agg(F.min("v").alias("v"))
    for row in middle.groupBy("fold", "feature").agg(F.avg("v").alias("v")).collect():
        medians[row.fold][row.feature] = row.v
    return medians
