"""Histogram gradient boosting (squared loss) for many folds at once.

Each feature is cut into quantile bins learned from each fold's training rows
(an approximate-quantile sketch, so no training set reaches one task). Trees
grow from sums of residuals and rows per node, feature and bin.

- A fold with up to ``rows_per_partition`` rows is trained by one task, all
  folds side by side: its binned rows are small, and hundreds of short jobs
  would take longer than the sums themselves. Where there are fewer
  combinations of bins than rows, equal rows are added up first, which changes
  no sum, so that few features stay small however long the table is.
- Larger folds keep their binned rows and predictions as NumPy blocks in a
  cached RDD. One job per growth step adds up the sums over all partitions and
  picks the splits on the executors; only the splits reach the driver.

Two growth policies:

- depth-wise: every node of a level is split when the split gains and both
  children keep at least ``min_child_rows`` rows (gradient boosting with
  depth-3 trees; depth-6 trees with an L2 leaf penalty);
- best-first: the leaf with the largest gain is split next until the tree
  has ``max_leaves`` leaves. Over many partitions, sums are computed for the
  children of all leaves that can still be split within the leaf budget, and
  the best-first order is then replayed exactly from the known gains.

Leaf weights are ``sum(residual) / (rows + lambda)`` times the learning rate;
the model starts from the training mean.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import ship_to_workers

ship_to_workers(__name__)

# Rows in one block of a fold that is spread over partitions, and rounds after which its predictions are worked out anew from the trees.
BLOCK_ROWS = 500_000
REFRESH_ROUNDS = 10


@dataclass
class BoostParams:
    n_rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 3
    max_leaves: int | None = None
    reg_lambda: float = 0.0
    min_child_rows: int = 1
    n_bins: int = 64
    rows_per_partition: int = 3_000_000


@dataclass
class Tree:
    """Node arrays; a node is a leaf when ``feature < 0``. ``value`` already includes the learning rate."""

    feature: list = field(default_factory=lambda: [-1])
    bin: list = field(default_factory=lambda: [0])
    threshold: list = field(default_factory=lambda: [0.0])
    left: list = field(default_factory=lambda: [-1])
    right: list = field(default_factory=lambda: [-1])
    value: list = field(default_factory=lambda: [0.0])
    cover: list = field(default_factory=lambda: [0.0])

    def add_children(self, node: int, feat: int, b: int, thr: float, stats):
        (gl, nl), (gr, nr) = stats
        self.feature[node], self.bin[node], self.threshold[node] = feat, b, thr
        ids = []
        for g, n in ((gl, nl), (gr, nr)):
            ids.append(len(self.feature))
            self.feature.append(-1), self.bin.append(0), self.threshold.append(0.0)
            self.left.append(-1), self.right.append(-1), self.value.append(0.0), self.cover.append(float(n))
        self.left[node], self.right[node] = ids
        return ids

    def arrays(self):
        return (np.array(self.feature), np.array(self.bin), np.array(self.left), np.array(self.right),
                np.array(self.value), np.array(self.threshold), np.array(self.cover))


def route(codes: np.ndarray, feature, bins, left, right) -> np.ndarray:
    """Node reached by each row (codes: rows x features) in a tree given as node arrays."""
    node = np.zeros(codes.shape[0], dtype=np.int64)
    while True:
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            return node
        idx = np.nonzero(inner)[0]
        go_left = codes[idx, f[idx]] <= bins[node[idx]]
        node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])


def predict_values(x: np.ndarray, tree: Tree) -> np.ndarray:
    """Tree output for raw feature rows ``x`` (thresholds on raw values: ``x <= threshold`` goes left)."""
    feature, _, left, right, value, thr, _ = tree.arrays()
    node = np.zeros(x.shape[0], dtype=np.int64)
    while True:
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            return value[node]
        idx = np.nonzero(inner)[0]
        go_left = x[idx, f[idx]] <= thr[node[idx]]
        node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])


def bin_codes(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, with a row per feature."""
    return np.array([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], dtype=np.uint8)


class TreeGrower:
    """Grows one tree per fold, given a way to find the best splits of nodes.

    With ``look_ahead``, best-first growth asks for many nodes at a time.
    """

    def __init__(self, params: BoostParams, edges: dict[int, list[np.ndarray]], look_ahead: bool):
        self.p, self.edges, self.look_ahead = params, edges, look_ahead

    def best_split(self, hist):
        """``(gain, feature, bin, (left g, n), (right g, n), (total g, n))`` of one node from its histogram."""
        lam, m = self.p.reg_lambda, self.p.min_child_rows
        g, n = hist
        gt, nt = g[0].sum(), n[0].sum()
        gl, nl = np.cumsum(g, axis=1)[:, :-1], np.cumsum(n, axis=1)[:, :-1]
        gr, nr = gt - gl, nt - nl
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = gl ** 2 / (nl + lam) + gr ** 2 / (nr + lam) - gt ** 2 / (nt + lam)
        gain = np.where((nl >= m) & (nr >= m), gain, -np.inf)
        j, b = np.unravel_index(np.argmax(gain), gain.shape)
        return float(gain[j, b]), int(j), int(b), (gl[j, b], nl[j, b]), (gr[j, b], nr[j, b]), (gt, nt)

    @staticmethod
    def _splittable(info) -> bool:
        return info is not None and np.isfinite(info[0]) and info[0] > 1e-15

    def _expand(self, f, tree: Tree, node: int, info, stats, depth) -> list[int]:
        _, j, b, left, right, _ = info
        ids = tree.add_children(node, j, b, self._threshold(f, j, b), (left, right))
        stats[ids[0]], stats[ids[1]] = left, right
        depth[ids[0]] = depth[ids[1]] = depth[node] + 1
        return ids

    def _plan_depthwise(self, f, tree, split, stats, depth, decided) -> list[int]:
        """Splits every known, gainful node above the depth limit; returns new nodes needing histograms."""
        need = []
        for node in list(split):
            if node in decided:
                continue
            decided.add(node)
            if self._splittable(split[node]) and depth[node] < self.p.max_depth:
                ids = self._expand(f, tree, node, split[node], stats, depth)
                need += [i for i in ids if depth[i] < self.p.max_depth]
        return need

    def _plan_bestfirst(self, f, tree, split, stats, depth, chosen) -> list[int]:
        """Replays best-first growth over the explored tree.

        Returns the children to explore when the replay reaches a leaf whose
        children are not known yet (with ``look_ahead``, together with the other
        leaves that could still be split within the leaf budget); an empty list when the tree is
        final, with the split nodes in ``chosen``.
        """
        chosen.clear()
        heap, counter, leaves = [], 0, 1
        if self._splittable(split.get(0)):
            heap.append((-split[0][0], 0, 0))
        while heap and leaves < self.p.max_leaves:
            _, _, node = heapq.heappop(heap)
            if tree.feature[node] < 0:
                budget = self.p.max_leaves - leaves
                others = heapq.nsmallest(max(budget - 1, 0), heap) if self.look_ahead else []
                pending = [node] + [n for _, _, n in others if tree.feature[n] < 0]
                need = []
                for n in pending:
                    need += self._expand(f, tree, n, split[n], stats, depth)
                return need
            chosen.add(node)
            leaves += 1
            for child in (tree.left[node], tree.right[node]):
                if self._splittable(split.get(child)):
                    counter += 1
                    heapq.heappush(heap, (-split[child][0], counter, child))
        return []

    def _final_tree(self, explored: Tree, chosen: set, stats: dict) -> Tree:
        out = Tree()
        stack = [(0, 0)]
        while stack:
            src, dst = stack.pop()
            g, n = stats.get(src, (0.0, 0.0))
            out.cover[dst] = float(n)
            if src in chosen:
                l, r = explored.left[src], explored.right[src]
                ids = out.add_children(dst, explored.feature[src], explored.bin[src], explored.threshold[src], (stats[l], stats[r]))
                stack += [(l, ids[0]), (r, ids[1])]
            else:
                out.value[dst] = self.p.learning_rate * g / (n + self.p.reg_lambda) if n > 0 else 0.0
        return out

    def _threshold(self, f, j, b):
        e = self.edges[f][j]
        return float(e[b]) if b < len(e) else float("inf")

    def grow(self, folds: Sequence[int], find_splits: Callable[[dict, dict], dict]) -> dict[int, Tree]:
        """One tree for each of the ``folds``. ``find_splits(trees, wanted)`` returns ``best_split`` per fold and node, for the ``wanted`` nodes that have rows."""
        explored = {f: Tree() for f in folds}
        split = {f: {} for f in folds}
        stats = {f: {} for f in folds}
        depth = {f: {0: 0} for f in folds}
        marks = {f: set() for f in folds}
        wanted = {f: [0] for f in folds}
        plan = self._plan_depthwise if self.p.max_leaves is None else self._plan_bestfirst
        while any(wanted.values()):
            found = find_splits(explored, wanted)
            for f in folds:
                for node in wanted[f]:
                    split[f][node] = found.get((f, node))
                    if node == 0:
                        stats[f][0] = split[f][0][5] if split[f][0] else (0.0, 0.0)
            for f in folds:
                wanted[f] = plan(f, explored[f], split[f], stats[f], depth[f], marks[f])
        out = {}
        for f in folds:
            chosen = marks[f] if self.p.max_leaves is not None else {i for i, ft in enumerate(explored[f].feature) if ft >= 0}
            out[f] = self._final_tree(explored[f], chosen, stats[f])
        return out


def train_in_task(fold: int, codes: np.ndarray, y: np.ndarray, n: np.ndarray, base: float, grower: TreeGrower) -> list[Tree]:
    """All trees of one fold. ``codes`` has a row of bins per feature; ``y`` and ``n`` are the target's sum and the number of equal rows."""
    bins, single, everything = grower.p.n_bins + 1, bool((n == 1).all()), np.arange(len(y), dtype=np.int32)
    pred = np.full(len(y), base)

    def sides(tree: Tree, node: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = codes[tree.feature[node]][rows] <= tree.bin[node]
        return rows[low], rows[~low]

    models = []
    for _ in range(grower.p.n_rounds):
        resid = y - n * pred
        members = {0: everything}

        def find_splits(trees: dict, wanted: dict) -> dict:
            tree, found = trees[fold], {}
            for node, left in enumerate(tree.left):
                if left >= 0 and node in members:
                    members[left], members[tree.right[node]] = sides(tree, node, members.pop(node))
            for node in wanted[fold]:
                rows = members[node]
                if len(rows):
                    r, w = resid[rows], None if single else n[rows]
                    binned = [column[rows].astype(np.intp) for column in codes]
                    hist = np.array([[np.bincount(c, r, bins) for c in binned], [np.bincount(c, w, bins) for c in binned]])
                    found[fold, node] = grower.best_split(hist)
            return found

        tree = grower.grow([fold], find_splits)[fold]
        models.append(tree)
        pending = [(0, everything)]
        while pending:
            node, rows = pending.pop()
            if tree.feature[node] < 0:
                pred[rows] += tree.value[node]
            else:
                pending += zip((tree.left[node], tree.right[node]), sides(tree, node, rows))
    return models


class FoldBooster:
    """Trains one boosted model per fold on ``panel`` rows.

    ``panel`` has the row key columns (``option_id`` and ``date`` by default), ``pos`` (the
    period's position), the feature columns and ``y``. Fold ``f`` trains on
    rows with ``start <= pos < end`` for ``folds[f] = (start, end)``.
    """

    def __init__(
        self, panel: DataFrame, features: Sequence[str], folds: dict[int, tuple[int, int]], params: BoostParams,
        keys: Sequence[str] = ("option_id", "date"),
    ):
        self.keys = list(keys)
        self.panel = panel
        self.features = list(features)
        self.folds = folds  # fold -> (first training position, first position after training)
        self.fold_ids = sorted(folds)
        self.p = params
        self.spark = panel.sparkSession

    # -- binning -----------------------------------------------------------------
    def _edges(self) -> dict[int, list[np.ndarray]]:
        probs = [i / self.p.n_bins for i in range(1, self.p.n_bins)]
        months = self.spark.createDataFrame(
            [(pos, f) for f, (a, b) in self.folds.items() for pos in range(a, b)], "pos int, fold int"
        )
        tr = self.panel.join(F.broadcast(months), ["pos"])
        aggs = [F.percentile_approx(c, probs, 10000).alias(f"_e{j}") for j, c in enumerate(self.features)]
        aggs += [F.avg("y").alias("_ym")]
        rows = tr.groupBy("fold").agg(*aggs, F.count("*").alias("_n")).collect()
        self.n_rows = {r["fold"]: r["_n"] for r in rows}
        edges, self.base = {}, {}
        for r in rows:
            edges[r["fold"]] = [np.unique(np.array(r[f"_e{j}"], dtype=float)) for j in range(len(self.features))]
            self.base[r["fold"]] = float(r["_ym"])
        return edges

    # -- folds that fit into one task ------------------------------------------------
    def _packed(self, rows: DataFrame) -> RDD:
        """Blocks of rows as arrays with ``pos``, ``y`` and the features as columns."""
        columns = ["pos", "y", *self.features]

        def pack(batches):
            for pdf in batches:
                yield pd.DataFrame({"block": [pdf[columns].to_numpy(dtype=float).tobytes()]})

        return rows.select(*columns).mapInPandas(pack, "block binary").rdd.map(lambda row: np.frombuffer(row.block).reshape(-1, len(columns)))

    def _binned_rows(self, folds: list[int]) -> RDD:
        """``(place of the fold, (order, codes, y, ones))`` for blocks of training rows."""
        edges, bounds = self.edges, self.folds

        def encode(part, blocks):
            for i, block in enumerate(blocks):
                for at, f in enumerate(folds):
                    own = block[(block[:, 0] >= bounds[f][0]) & (block[:, 0] < bounds[f][1])]
                    if len(own):
                        yield at, ((part, i), bin_codes(own[:, 2:], edges[f]), own[:, 1].copy(), np.ones(len(own)))

        return self._packed(self.panel).mapPartitionsWithIndex(encode)

    def _added_rows(self, folds: list[int]) -> RDD:
        """As ``_binned_rows``, with all rows in the same bins added up to one."""
        edges, bounds, feats, shape = self.edges, self.folds, self.features, (self.p.n_bins + 1,) * len(self.features)

        def cells(batches):
            for pdf in batches:
                for at, f in enumerate(folds):
                    own = pdf[(pdf["pos"] >= bounds[f][0]) & (pdf["pos"] < bounds[f][1])]
                    codes = bin_codes(own[feats].to_numpy(dtype=float), edges[f])
                    yield pd.DataFrame({"at": at, "cell": np.ravel_multi_index(codes, shape), "y": own["y"].to_numpy(dtype=float)})

        def pack(batches):
            for pdf in batches:
                for at, own in pdf.groupby("at"):
                    yield pd.DataFrame({"at": [at], "block": [own[["cell", "y", "n"]].to_numpy(dtype=float).tobytes()]})

        def unpack(row):
            cell, y, n = np.frombuffer(row.block).reshape(-1, 3).T
            return row.at, ((int(cell[0]), 0), np.array(np.unravel_index(cell.astype(np.int64), shape), dtype=np.uint8), y, n)

        rows = self.panel.select("pos", "y", *feats).mapInPandas(cells, "at int, cell long, y double")
        added = rows.groupBy("at", "cell").agg(F.sum("y").alias("y"), F.count("*").alias("n"))
        return added.mapInPandas(pack, "at int, block binary").rdd.map(unpack)

    def _train_in_tasks(self, folds: list[int], rows: RDD) -> dict[int, list[Tree]]:
        base, grower = self.base, TreeGrower(self.p, self.edges, look_ahead=False)

        def train(blocks):
            own = {}
            for at, block in blocks:
                own.setdefault(at, []).append(block)
            for at, parts in own.items():
                _, codes, y, n = zip(*sorted(parts, key=lambda part: part[0]))
                yield folds[at], train_in_task(folds[at], np.concatenate(codes, axis=1), np.concatenate(y), np.concatenate(n), base[folds[at]], grower)

        return dict(rows.partitionBy(len(folds), lambda at: at).mapPartitions(train).collect())

    # -- folds spread over partitions --------------------------------------------------
    def _find_splits(self, blocks: RDD, folds: list[int], grower: TreeGrower, partial: dict, wanted: dict) -> dict:
        """The best split of the ``wanted`` nodes of each fold, from sums of residual and rows per feature and bin over all partitions."""
        k, nb, bounds = len(self.features), self.p.n_bins + 1, self.folds
        trees = {f: partial[f].arrays()[:4] for f in folds if wanted[f]}

        def hist(part):
            sums = {f: np.zeros((2, len(wanted[f]) * k * nb)) for f in trees}
            for pos, y, codes, pred in part:
                for fi, f in enumerate(folds):
                    if f not in trees:
                        continue
                    rows = np.nonzero((pos >= bounds[f][0]) & (pos < bounds[f][1]))[0]
                    node = route(codes[rows, fi], *trees[f])
                    place = np.full(len(trees[f][0]), -1)
                    place[wanted[f]] = np.arange(len(wanted[f]))
                    rows, at = rows[place[node] >= 0], place[node][place[node] >= 0]
                    key = ((at[:, None] * k + np.arange(k)) * nb + codes[rows, fi]).ravel()
                    resid = np.repeat(y[rows] - pred[rows, fi], k)
                    sums[f] += [np.bincount(key, resid, minlength=sums[f].shape[1]), np.bincount(key, minlength=sums[f].shape[1])]
            for f, both in sums.items():
                each = both.reshape(2, len(wanted[f]), k, nb)
                yield from (((f, node), each[:, i]) for i, node in enumerate(wanted[f]) if each[1, i].any())

        tasks = min(blocks.getNumPartitions(), sum(map(len, wanted.values())))
        return blocks.mapPartitions(hist).reduceByKey(lambda a, b: a + b, tasks).mapValues(grower.best_split).collectAsMap()

    def _train_over_partitions(self, folds: list[int]) -> dict[int, list[Tree]]:
        edges, base, grower = self.edges, self.base, TreeGrower(self.p, self.edges, look_ahead=True)
        parts = -(-max(self.n_rows[f] for f in folds) // min(BLOCK_ROWS, self.p.rows_per_partition))

        def encode(block):
            codes = np.stack([bin_codes(block[:, 2:], edges[f]).T for f in folds], axis=1)
            return block[:, 0].astype(int), block[:, 1].copy(), codes, np.tile([base[f] for f in folds], (len(block), 1))

        def adding(rounds: list[dict]):
            arrays = [[tree[f].arrays() for f in folds] for tree in rounds]

            def add(block):
                pos, y, codes, pred = block
                for trees in arrays:
                    pred = pred + np.column_stack([value[route(codes[:, fi], *nodes)] for fi, (*nodes, value, _, _) in enumerate(trees)])
                return pos, y, codes, pred

            return add

        start = self._packed(self.panel.repartition(parts)).map(encode).persist(StorageLevel.MEMORY_AND_DISK)
        blocks, previous, rounds = start, start, []
        for r in range(1, self.p.n_rounds + 1):
            rounds.append(grower.grow(folds, lambda trees, wanted: self._find_splits(blocks, folds, grower, trees, wanted)))
            if previous is not start:
                previous.unpersist()
            # Now and then from the start, so that lost blocks never need a long chain of rounds.
            grown = start.map(adding(rounds)) if r % REFRESH_ROUNDS == 0 else blocks.map(adding(rounds[-1:]))
            previous, blocks = blocks, grown.persist(StorageLevel.MEMORY_AND_DISK)
        for cached in (previous, blocks, start):
            cached.unpersist()
        return {f: [trees[f] for trees in rounds] for f in folds}

    def _scored(self, models: dict, test_blocks: dict[int, tuple[int, int]]) -> DataFrame:
        """``(fold, keys, prediction, actual)`` for rows inside each fold's test block ``[start, end)``."""
        feats, keys, base = self.features, self.keys, self.base

        def score(batches):
            for pdf in batches:
                for f, (a, b) in test_blocks.items():
                    own = pdf[(pdf["pos"] >= a) & (pdf["pos"] < b)]
                    if len(own):
                        x = own[feats].to_numpy(dtype=float)
                        prediction = base[f] + sum(predict_values(x, tree) for tree in models[f])
                        yield own[keys].assign(fold=f, prediction=prediction, actual=own["y"])[["fold", *keys, "prediction", "actual"]]

        key_schema = ", ".join(f"{c} {self.panel.schema[c].dataType.simpleString()}" for c in keys)
        return self.panel.select(*keys, "pos", "y", *feats).mapInPandas(score, f"fold int, {key_schema}, prediction double, actual double")

    def fit(self, test_blocks: dict[int, tuple[int, int]] | None = None) -> tuple[dict, DataFrame]:
        """Trains every fold's model; returns ``{fold: [trees]}`` and ``(fold, keys, prediction, actual)`` for the rows in each fold's test block."""
        self.edges = self._edges()
        cells, most = (self.p.n_bins + 1) ** len(self.features), self.p.rows_per_partition
        added = [f for f in self.fold_ids if cells < self.n_rows[f] and cells <= most]
        small = [f for f in self.fold_ids if f not in added and self.n_rows[f] <= most]
        large = [f for f in self.fold_ids if f not in added and f not in small]
        models = self._train_in_tasks(small, self._binned_rows(small)) if small else {}
        models |= self._train_in_tasks(added, self._added_rows(added)) if added else {}
        models |= self._train_over_partitions(large) if large else {}
        return models, self._scored(models, test_blocks or {})
