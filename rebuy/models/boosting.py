"""Boosted trees that start from the class share and shrink every tree.

Spark's own boosting gives its first tree full weight, so small learning rates mean
something else there. Here the score starts at the log odds of label 1 and each tree,
the first included, adds ``rate`` times the value of a row's leaf.

Rows with equal features always share a leaf, so they are counted once and carried as
one. For each level of a tree, tasks place their rows in it and add up residuals per
node, feature and value; these sums are shuffled by node and feature, and only the best
split of each reaches the driver.
Thresholds are exact, not binned: this suits features with few different values, such
as counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rebuy.session import materialize, right_size

#: Trees between two checkpoints of the scores.
CHECKPOINT_EVERY = 10
#: Smaller relative gains are rounding, not a better fit.
_ROUNDING = 1e-12


@dataclass(frozen=True)
class Node:
    """A split (``feature`` and ``threshold``) or a leaf (``value``)."""

    tree: int
    node: int
    feature: int | None
    threshold: float | None
    n_rows: int
    value: float | None


def _places(nodes: list[Node], features: np.ndarray) -> np.ndarray:
    """The node of one tree, as far as it is grown, that each row ends in."""
    at = np.ones(len(features), np.int32)
    for n in sorted(nodes, key=lambda n: n.node):  # parents come first
        if n.feature is not None:
            here = np.flatnonzero(at == n.node)
            at[here] = 2 * n.node + (features[here, n.feature] > n.threshold)
    return at


def tree_values(nodes: list[Node], features: np.ndarray) -> np.ndarray:
    """The value of each row's leaf in one grown tree."""
    values = np.zeros(2 * max(n.node for n in nodes) + 2)
    for n in nodes:
        values[n.node] = n.value or 0.0
    return values[_places(nodes, features)]


def _with_trees(rows: DataFrame, trees: list[list[Node]], rate: float) -> DataFrame:
    """``rows`` with the trees added to their ``score``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, score = _matrix(batch), batch["score"].to_numpy()
            score = score + rate * sum(tree_values(tree, features) for tree in trees)
            yield batch.set_column(batch.schema.get_field_index("score"), "score", pa.array(score))

    return rows.mapInArrow(add, rows.schema)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(len(batch), -1)


def _totals(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in rising order, and the rows of ``sums`` added up for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(sums[order], first)


def _residuals(rows: DataFrame, trees: list[list[Node]], rate: float, grown: list[Node]) -> DataFrame:
    """For each node that may still split, feature and value: the rows that a task has
    there, and their sums of r = label - p and h = p * (1 - p)."""
    done = {n.node for n in grown}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            features, n = _matrix(batch), batch["n"].to_numpy()
            p = 1 / (1 + np.exp(-(batch["score"].to_numpy() + rate * sum(tree_values(tree, features) for tree in trees))))
            sums = np.column_stack([n, batch["ones"].to_numpy() - n * p, n * p * (1 - p)])
            places = _places(grown, features)
            for node in set(places.tolist()) - done:
                here = places == node
                for feature in range(features.shape[1]):
                    keys, values = found.get((node, feature), (np.empty(0), np.empty((0, 3))))
                    found[node, feature] = _totals(np.r_[keys, features[here, feature]], np.r_[values, sums[here]])
        for (node, feature), (keys, values) in found.items():
            n, r, h = values.T
            yield pa.record_batch({"node": pa.array([node] * len(keys), pa.int32()), "feature": pa.array([feature] * len(keys), pa.int32()),
                                   "threshold": keys, "n": n, "r": r, "h": h})

    return rows.mapInArrow(add_up, "node INT, feature INT, threshold DOUBLE, n DOUBLE, r DOUBLE, h DOUBLE")


_SPLIT = "node INT, feature INT, threshold DOUBLE, gain DOUBLE, n BIGINT, r DOUBLE, h DOUBLE, all_n BIGINT, all_r DOUBLE, all_h DOUBLE"


def _best_of_feature(table: pa.Table) -> pa.Table:
    """The split of one node by one feature that lowers the squared error most, the
    lowest threshold among equals, with the sums on its left side and in the node."""
    keys, sums = _totals(table["threshold"].to_numpy(), np.column_stack([table[c].to_numpy() for c in ("n", "r", "h")]))
    left = np.cumsum(sums, axis=0)
    n, r, _ = left.T
    apart = r[:-1] ** 2 / n[:-1] + (r[-1] - r[:-1]) ** 2 / (n[-1] - n[:-1])
    gain = np.r_[apart - r[-1] ** 2 / n[-1], 0.0]  # the last value has all rows on its left
    gain[:-1][gain[:-1] <= _ROUNDING * apart] = 0.0
    best = int(np.argmax(gain))
    row = [table["node"][0].as_py(), table["feature"][0].as_py(), keys[best], gain[best], int(n[best]), *left[best, 1:], int(n[-1]), *left[-1, 1:]]
    return pa.table({name.split()[0]: [value] for name, value in zip(_SPLIT.split(", "), row)}).cast(
        pa.schema([(c.split()[0], {"INT": pa.int32(), "BIGINT": pa.int64(), "DOUBLE": pa.float64()}[c.split()[1]]) for c in _SPLIT.split(", ")]))


def _best_splits(residuals: DataFrame) -> list[Row]:
    """For each node the best split over all features, the first feature among equals."""
    best: dict[int, Row] = {}
    for s in sorted(residuals.groupBy("node", "feature").applyInArrow(_best_of_feature, _SPLIT).collect()):  # one row a node and feature
        if s.node not in best or s.gain > best[s.node].gain:
            best[s.node] = s
    return list(best.values())


def _leaf(tree: int, node: int, n_rows: int, r: float, h: float) -> Node:
    return Node(tree, node, None, None, n_rows, r / h if h > 0 else 0.0)


def _grow(rows: DataFrame, trees: list[list[Node]], rate: float, tree: int, max_depth: int) -> list[Node]:
    """The next tree, fitted to what ``trees`` on top of the rows' scores leave over."""
    nodes: list[Node] = []
    for depth in range(1, max_depth + 1):
        splits = _best_splits(_residuals(rows, trees, rate, nodes))
        for s in splits:
            if s.gain <= 0:
                nodes.append(_leaf(tree, s.node, s.all_n, s.all_r, s.all_h))
                continue
            nodes.append(Node(tree, s.node, s.feature, s.threshold, s.all_n, None))
            if depth == max_depth:
                nodes.append(_leaf(tree, 2 * s.node, s.n, s.r, s.h))
                nodes.append(_leaf(tree, 2 * s.node + 1, s.all_n - s.n, s.all_r - s.r, s.all_h - s.h))
        if all(s.gain <= 0 for s in splits):
            break
    return nodes


def fit_boosting(rows: DataFrame, n_trees: int = 100, rate: float = 0.1, max_depth: int = 3) -> list[Node]:
    """All nodes of the trees fitted to ``features`` (an array without nulls) and the 0/1
    ``label``; none if there are no rows or all labels are equal."""
    counted = rows.groupBy("features").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("bigint")).alias("ones"))
    counted = right_size(materialize(counted))
    n, ones = counted.agg(F.sum("n"), F.sum("ones")).first()
    if not n or ones in (0, n):
        return []
    scored = counted.withColumn("score", F.lit(math.log(ones / (n - ones))))
    trees: list[list[Node]] = []
    for tree in range(1, n_trees + 1):
        recent = trees[(tree - 1) // CHECKPOINT_EVERY * CHECKPOINT_EVERY:]
        if not recent and trees:
            scored = materialize(_with_trees(scored, trees[-CHECKPOINT_EVERY:], rate))
        trees.append(_grow(scored, recent, rate, tree, max_depth))
    return [node for tree in trees for node in tree]
