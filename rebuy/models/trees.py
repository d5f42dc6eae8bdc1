"""Small regression trees for many boosted models at once, one pass over the rows per level.

Boosting small trees costs as much as its Spark jobs, whatever the number of rows. Models
that learn from one table therefore grow their next trees side by side: tasks add up the
weights and targets of their rows per model, node, feature and bin, these sums are
shuffled by model and node, and only the best split of each reaches the driver.

Splits follow Spark's tree learners: at most ``max_bins`` bins a feature, bounds halfway
between values, least squared error, the first feature and lowest bound among equals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows from which the bounds of bins are taken; a larger table is sampled for them.
BIN_ROWS = 20_000
#: Smaller relative gains are rounding, not a better fit.
_ROUNDING = 1e-12

#: What :func:`next_trees` learns from. ``score`` has one value per model.
ROWS_SCHEMA = "features ARRAY<DOUBLE>, label DOUBLE, weight DOUBLE, fold INT, score ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Learner:
    """A model's learning rate, the depth of its trees, and the fold that it doesn't see."""

    rate: float
    max_depth: int
    fold: int | None = None


#: Gives the weights and targets of rows from their labels, weights and scores.
Aim = Callable[[Learner, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class Tree:
    """Nodes by number: the root is 1, and node k leads to 2k, where the feature is at most
    the threshold, or else to 2k + 1. Leaves have the feature -1. ``weight`` and ``mean``
    are those of the targets in a node, ``value`` is what a leaf adds to a score."""

    feature: np.ndarray
    threshold: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, max_depth: int) -> Tree:
        size = 2 << max_depth
        return cls(np.full(size, -1), *(np.zeros(size) for _ in range(4)))

    def places(self, features: np.ndarray) -> np.ndarray:
        """The node that each row ends in."""
        at, every = np.ones(len(features), np.int64), np.arange(len(features))
        while True:
            by = self.feature[at]
            if (by < 0).all():
                return at
            at = np.where(by < 0, at, 2 * at + (features[every, by] > self.threshold[at]))

    def leaves(self) -> list[int]:
        nodes, leaves = [1], []
        while nodes:
            node = nodes.pop()
            if self.feature[node] < 0:
                leaves.append(node)
            else:
                nodes += [2 * node + 1, 2 * node]
        return leaves

    @property
    def toDebugString(self) -> str:
        """The tree as text, as Spark's trees give it."""
        lines, nodes = [f"Tree of depth {max(self.leaves()).bit_length() - 1}"], [(1, "")]
        while nodes:
            node, condition = nodes.pop()
            indent = " " * node.bit_length()
            lines += [indent + condition] * bool(condition)
            if self.feature[node] < 0:
                lines.append(f"{indent} Predict: {self.mean[node]}")
            else:
                by, at = self.feature[node], self.threshold[node]
                nodes += [(2 * node + 1, f"Else (feature {by} > {at})"), (2 * node, f"If (feature {by} <= {at})")]
        return "\n".join(lines)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bin_sample(rows: DataFrame, n_rows: int, seed: int) -> tuple[np.ndarray, ...]:
    """Features, labels, weights and folds of all rows, or of about ``BIN_ROWS``."""
    some = rows if n_rows <= BIN_ROWS else rows.sample(BIN_ROWS / n_rows, seed)
    table = some.select("features", "label", "weight", "fold").toArrow().combine_chunks()
    return matrix(table["features"].combine_chunks()), *(table[c].to_numpy() for c in ("label", "weight", "fold"))


def bin_bounds(features: np.ndarray, weights: np.ndarray, max_bins: int = 32) -> list[np.ndarray]:
    """For each feature the bounds between its bins: one between any two values if these
    are few, else such that bins weigh about the same."""
    bounds = []
    for column in features.T:
        values, which = np.unique(column, return_inverse=True)
        between = (values[:-1] + values[1:]) / 2
        n_bins = min(max_bins, len(features))
        if len(values) > n_bins:
            reached, taken = np.cumsum(np.bincount(which, weights)), []
            step = target = reached[-1] / n_bins
            for k in range(1, len(values)):
                if abs(reached[k - 1] - target) < abs(reached[k] - target):
                    taken.append(k - 1)
                    target += step
            between = between[taken]
        bounds.append(between)
    return bounds


def with_trees(rows: DataFrame, recent: list[list[Tree]]) -> DataFrame:
    """``rows`` with the trees, one list per model, added to their scores."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, score = matrix(batch["features"]), matrix(batch["score"]).copy()
            for m, trees in enumerate(recent):
                for tree in trees:
                    score[:, m] += tree.value[tree.places(features)]
            yield batch.set_column(batch.schema.get_field_index("score"), "score", pa.array(list(score), pa.list_(pa.float64())))

    return rows.mapInArrow(add, ROWS_SCHEMA)


_SPLIT = ["model", "node", "feature", "bound", "weight", "mean", "left_weight", "left_mean", "right_weight", "right_mean"]
_SPLIT_SCHEMA = ", ".join(f"{name} {'INT' if k < 4 else 'DOUBLE'}" for k, name in enumerate(_SPLIT))


def _best_splits(n_features: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the tasks' sums of each model and node, and finds its best split."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
        for batch in batches:
            for task, model, node, sums in zip(*(batch[c].to_pylist() for c in ("task", "model", "node")), matrix(batch["sums"])):
                found.setdefault((model, node), []).append((task, sums))
        if not found:
            return
        # In the order of tasks, so that rounding is the same in every run.
        sums = np.stack([sum(own for _, own in sorted(parts, key=lambda part: part[0])) for parts in found.values()])
        left = np.cumsum(sums.reshape(len(found), n_features, -1, 3), axis=2)
        total = left[:, :, -1:]
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            apart = left[..., 2] ** 2 / left[..., 1] + right[..., 2] ** 2 / right[..., 1]
            gain = apart - total[..., 2] ** 2 / total[..., 1]
            gain[~((left[..., 0] > 0) & (right[..., 0] > 0) & (gain > _ROUNDING * apart))] = 0.0
            every, at = np.arange(len(found)), gain.reshape(len(found), -1).argmax(axis=1)
            feature, bound = np.unravel_index(at, gain.shape[1:])
            parts = [total[:, 0, 0], left[every, feature, bound], right[every, feature, bound]]
            numbers = [column for s in parts for column in (s[:, 1], np.where(s[:, 0] > 0, s[:, 2] / s[:, 1], 0.0))]
        feature = np.where(gain[every, feature, bound] > 0, feature, -1)
        keys = np.array(list(found), np.int32)
        yield pa.record_batch([pa.array(c.astype(np.int32)) for c in (keys[:, 0], keys[:, 1], feature, bound)] + [pa.array(c) for c in numbers], _SPLIT)

    return best


def next_trees(rows: DataFrame, learners: list[Learner], recent: list[list[Tree]], aim: Aim, bounds: list[list[np.ndarray]],
               one_task: bool = False) -> list[Tree]:
    """The next tree of every model, fitted to the weights and targets that ``aim`` gives.

    ``recent`` has the trees of each model that aren't in the rows' scores yet, ``bounds``
    the bounds of its bins; models that share these are faster. ``one_task`` says that the rows are
    in one partition, so that there is nothing to shuffle.
    """
    grown = [Tree.empty(m.max_depth) for m in learners]
    open_nodes = {m: [1] for m in range(len(learners))}
    n_features = len(bounds[0])
    n_bins = 1 + max(len(b) for own in bounds for b in own)
    while open_nodes:
        level = _level_sums(rows, learners, recent, aim, bounds, grown, open_nodes, n_features, n_bins)
        level = level if one_task else level.repartition("model", "node")
        following: dict[int, list[int]] = {}
        for s in level.mapInArrow(_best_splits(n_features), _SPLIT_SCHEMA).collect():  # one row a model and node
            tree, k = grown[s.model], s.node
            tree.weight[k], tree.mean[k] = s.weight, s["mean"]
            if s.feature >= 0:
                tree.feature[k], tree.threshold[k] = s.feature, bounds[s.model][s.feature][s.bound]
                tree.weight[2 * k:2 * k + 2], tree.mean[2 * k:2 * k + 2] = (s.left_weight, s.right_weight), (s.left_mean, s.right_mean)
                if 4 * k < len(tree.feature):
                    following.setdefault(s.model, []).extend((2 * k, 2 * k + 1))
        open_nodes = following
    return grown


def _level_sums(rows: DataFrame, learners: list[Learner], recent: list[list[Tree]], aim: Aim, bounds: list[list[np.ndarray]],
                grown: list[Tree], open_nodes: dict[int, list[int]], n_features: int, n_bins: int) -> DataFrame:
    """Per task, model and open node: number, weight and weighted target of the rows in
    each bin of each feature."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {m: np.zeros((len(nodes), n_features * n_bins, 3)) for m, nodes in open_nodes.items()}
        for batch in batches:
            every, scores = matrix(batch["features"]), matrix(batch["score"])
            label, weight, fold = (batch[c].to_numpy(zero_copy_only=False) for c in ("label", "weight", "fold"))
            for left_out in {learners[m].fold for m in open_nodes}:
                seen = np.flatnonzero(fold != left_out) if left_out is not None else np.arange(len(fold))
                features = every[seen]
                binned: dict[int, np.ndarray] = {}
                for m in [m for m in open_nodes if learners[m].fold == left_out]:
                    if id(bounds[m]) not in binned:
                        binned[id(bounds[m])] = np.column_stack([np.searchsorted(b, features[:, k]) + k * n_bins for k, b in enumerate(bounds[m])])
                    bins = binned[id(bounds[m])]
                    score = scores[seen, m] + sum(tree.value[tree.places(features)] for tree in recent[m])
                    w, target = aim(learners[m], label[seen], weight[seen], score)
                    slots = np.full(len(grown[m].feature), -1)
                    slots[open_nodes[m]] = np.arange(len(open_nodes[m]))
                    slot = slots[grown[m].places(features)]
                    here = np.flatnonzero(slot >= 0)
                    cells = (slot[here, None] * (n_features * n_bins) + bins[here]).ravel()
                    own = sums[m].reshape(-1, 3)
                    own[:, 0] += np.bincount(cells, minlength=len(own))
                    own[:, 1] += np.bincount(cells, np.repeat(w[here], n_features), len(own))
                    own[:, 2] += np.bincount(cells, np.repeat((w * target)[here], n_features), len(own))
        task = TaskContext.get().partitionId()
        for m, own in sums.items():
            yield pa.record_batch({
                "task": pa.array([task] * len(own), pa.int32()), "model": pa.array([m] * len(own), pa.int32()), "node": pa.array(open_nodes[m], pa.int32()),
                "sums": pa.array(list(own.reshape(len(own), -1)), pa.list_(pa.float64()))})

    return rows.mapInArrow(add_up, "task INT, model INT, node INT, sums ARRAY<DOUBLE>")


def model_rows(df: DataFrame, features: str, label: str, weight: str | None = None, fold: str | None = None, n_models: int = 1) -> DataFrame:
    """A table with a feature vector in the form that :func:`next_trees` takes, all scores 0."""
    return df.select(
        vector_to_array(F.col(features)).alias("features"), F.col(label).cast("double").alias("label"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight"), (F.col(fold).cast("int") if fold else F.lit(-1)).alias("fold"),
        F.array_repeat(F.lit(0.0), n_models).alias("score"))
