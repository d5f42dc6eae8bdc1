"""A small neural network with ReLU units and an L2 penalty on its weights.

Spark's own network has neither. Every step of the fit is one pass over the table:
tasks add up the loss and its gradient over their rows, and only these sums, one
number per weight, reach Spark's driver, which chooses the next weights by L-BFGS.
Features may differ in size by orders of magnitude, so steps are taken as if they
were standardised, while loss, penalty and weights are those of the raw features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows whose unit outputs are held at once.
SLAB_ROWS = 4096


@dataclass
class ReluNetwork:
    """Weights and biases of each layer. The last layer has one unit, whose output is
    the logit of class 1."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]

    @classmethod
    def start(cls, sizes: list[int], share: float, seed: int) -> ReluNetwork:
        """Random hidden layers, and an output that predicts ``share`` everywhere."""
        random = np.random.default_rng(seed)
        reach = [np.sqrt(6 / (a + b)) for a, b in zip(sizes, sizes[1:])]
        weights = [random.uniform(-r, r, (a, b)) for r, a, b in zip(reach, sizes, sizes[1:])]
        weights[-1][:] = 0
        biases = [random.uniform(-r, r, b) for r, b in zip(reach, sizes[1:])]
        biases[-1][:] = np.log(share / (1 - share))
        return cls(weights, biases)

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for pair in zip(self.weights, self.biases) for x in pair])

    def like(self, values: np.ndarray) -> ReluNetwork:
        """A network of this shape with the weights that :meth:`flat` lists."""
        parts = np.split(values, np.cumsum([x.size for pair in zip(self.weights, self.biases) for x in pair])[:-1])
        return ReluNetwork([p.reshape(w.shape) for p, w in zip(parts[::2], self.weights)], parts[1::2])

    def loss_sums(self, rows: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Log loss summed over rows, and then its derivatives as :meth:`flat` lists them."""
        outputs = [rows]
        for weights, bias in zip(self.weights[:-1], self.biases[:-1]):
            outputs.append(np.maximum(outputs[-1] @ weights + bias, 0))
        logit = (outputs[-1] @ self.weights[-1] + self.biases[-1])[:, 0]
        slope = (1 / (1 + np.exp(-np.clip(logit, -500, 500))) - label)[:, None]
        found = []
        for k in range(len(self.weights) - 1, -1, -1):
            found[:0] = [(outputs[k].T @ slope).ravel(), slope.sum(axis=0)]
            slope = (slope @ self.weights[k].T) * (outputs[k] > 0)
        return np.concatenate([[np.sum(np.logaddexp(0, logit) - label * logit)], *found])

    def transform(self, df: DataFrame, features: str = "features", output: str = "relu_p1") -> DataFrame:
        """Add the probability of class 1, with Spark's own functions."""
        values, layer = df.withColumn("__layer", F.col(features)), "__layer"
        for k, (weights, bias) in enumerate(zip(self.weights, self.biases)):
            sums = [sum((F.col(layer)[i] * float(w) for i, w in enumerate(unit)), F.lit(float(b))) for unit, b in zip(weights.T, bias)]
            if k == len(self.weights) - 1:
                return values.withColumn(output, 1 / (1 + F.exp(-sums[0]))).drop(layer)
            values = values.withColumn(layer, F.array(*[F.greatest(s, F.lit(0.0)) for s in sums]))
        return values


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int, memory: int = 10, tolerance: float = 1e-5) -> np.ndarray:
    """L-BFGS (Liu and Nocedal, 1989): the lowest point found in so many steps. ``loss``
    gives a value and its gradient; the value never rises from step to step."""
    at, (value, slope), pairs = start, loss(start), []
    for _ in range(steps):
        direction, seen = -slope, []
        for moved, bent in reversed(pairs):
            seen.append(moved @ direction / (moved @ bent))
            direction = direction - seen[-1] * bent
        if pairs:
            moved, bent = pairs[-1]
            direction = direction * (moved @ bent) / (bent @ bent)
        for (moved, bent), amount in zip(pairs, reversed(seen)):
            direction = direction + (amount - bent @ direction / (moved @ bent)) * moved
        length = 1.0 if pairs else min(1.0, 1 / max(np.abs(slope).sum(), 1e-300))
        while True:
            ahead = at + length * direction
            new, steep = loss(ahead)
            if new <= value + 1e-4 * length * (slope @ direction):
                break
            length /= 4
            if length < 1e-8:
                return at
        moved, bent = ahead - at, steep - slope
        if moved @ bent > 1e-12:
            pairs = [*pairs, (moved, bent)][-memory:]
        done = np.abs(steep).max() < tolerance or value - new < 1e-9 * max(abs(value), 1)
        at, value, slope = ahead, new, steep
        if done:
            break
    return at


@dataclass
class FittedNetwork:
    """A network, the derivatives of the penalised loss at its weights, and that loss."""

    network: ReluNetwork
    gradient: ReluNetwork
    loss: float


def fit_network(df: DataFrame, features: str = "features", label: str = "label", hidden: tuple[int, ...] = (10, 10), penalty: float = 0.1, steps: int = 200, seed: int = 0) -> FittedNetwork:
    """Fit to rows with an array of numbers and a label of 0 or 1.

    What falls is the mean log loss plus ``penalty / (2n)`` times the sum of squared
    weights (not biases) over n rows. ``df`` is read once a step, so store it first.
    Rows with a null label don't count; without rows of both classes there is nothing
    to learn, which is an error.
    """
    rows = df.where(F.col(label).isNotNull()).select(F.col(features).cast("array<double>").alias("x"), F.col(label).cast("double").alias("y"))

    def add_up(sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """The sums over all rows; each task adds up its own."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for at in range(0, batch.num_rows, SLAB_ROWS):
                    part = batch.slice(at, SLAB_ROWS)
                    own = sums(part["x"].flatten().to_numpy().reshape(part.num_rows, -1), part["y"].to_numpy())
                    total = own if total is None else total + own
            if total is not None:
                yield pa.record_batch({"sums": pa.array([total])})

        return np.sum([r.sums for r in rows.mapInArrow(run, "sums array<double>").collect()], axis=0)  # one row a task

    totals = np.atleast_1d(add_up(lambda x, y: np.concatenate([[len(x), y.sum()], x.sum(axis=0)])))
    if len(totals) < 2 or not 0 < totals[1] < totals[0]:
        raise ValueError("a network needs rows of both classes")
    n, mean = totals[0], totals[2:] / totals[0]
    spread = np.sqrt(add_up(lambda x, y: ((x - mean) ** 2).sum(axis=0)) / n)
    spread[spread == 0] = 1
    shape = ReluNetwork.start([len(mean), *hidden, 1], totals[1] / n, seed)

    def raw(values: np.ndarray) -> ReluNetwork:
        """The network for raw features that does what ``values`` do for standardised ones."""
        network = shape.like(values.copy())
        network.weights[0] = network.weights[0] / spread[:, None]
        network.biases[0] = network.biases[0] - mean @ network.weights[0]
        return network

    def penalised(network: ReluNetwork) -> tuple[float, ReluNetwork]:
        sums = add_up(network.loss_sums) / n
        gradient = network.like(sums[1:])
        gradient.weights = [g + penalty / n * w for g, w in zip(gradient.weights, network.weights)]
        return sums[0] + penalty / (2 * n) * sum((w**2).sum() for w in network.weights), gradient

    def loss(values: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = penalised(raw(values))
        gradient.weights[0] = (gradient.weights[0] - np.outer(mean, gradient.biases[0])) / spread[:, None]
        return value, gradient.flat()

    network = raw(minimise(loss, shape.flat(), steps))
    value, gradient = penalised(network)
    return FittedNetwork(network, gradient, float(value))


def weight_rows(fitted: FittedNetwork) -> list[tuple[int, int, int, float, float]]:
    """One row per weight and bias: layer, from_unit (0 is the bias), to_unit, weight and
    gradient, all units counted from 1."""
    rows = []
    for layer, parts in enumerate(zip(fitted.network.weights, fitted.network.biases, fitted.gradient.weights, fitted.gradient.biases), 1):
        weights, bias, weight_slopes, bias_slopes = parts
        for values, slopes, first in ((bias[None], bias_slopes[None], 0), (weights, weight_slopes, 1)):
            rows += [(layer, i + first, j + 1, float(values[i, j]), float(slopes[i, j])) for i, j in np.ndindex(values.shape)]
    return rows
