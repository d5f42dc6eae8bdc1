"""The ReLU network against differences of its loss, and on rows it should learn."""

import random

import numpy as np
import pytest

from rebuy.models import network


def test_gradient_equals_differences():
    draw = np.random.default_rng(3)
    rows, label = draw.normal(size=(50, 4)), draw.integers(0, 2, 50).astype(float)
    start = network.ReluNetwork.start([4, 5, 3, 1], 0.4, seed=1)
    values = start.flat() + draw.normal(size=start.flat().size) / 3
    sums = start.like(values).loss_sums(rows, label)
    for k in range(len(values)):
        step = np.zeros_like(values)
        step[k] = 1e-6
        up, down = (start.like(values + s).loss_sums(rows, label)[0] for s in (step, -step))
        assert (up - down) / 2e-6 == pytest.approx(sums[k + 1], abs=1e-4)


def test_minimise_finds_the_lowest_point():
    scale, goal = np.array([1.0, 100.0, 0.01]), np.array([3.0, -2.0, 5.0])
    found = network.minimise(lambda x: (float(scale @ (x - goal) ** 2), 2 * scale * (x - goal)), np.zeros(3), 100, tolerance=1e-10)
    assert found == pytest.approx(goal, abs=1e-2)


def test_learns_and_scores(spark):
    """One feature is a thousand times as large as the other, and one never changes."""
    draw = random.Random(2)
    points = [(draw.uniform(-1, 1), draw.uniform(-1000, 1000)) for _ in range(600)]
    rows = [([x, y, 7.0], int((x > 0) != (y > 0))) for x, y in points] + [([0.0, 0.0, 7.0], None)]
    table = spark.createDataFrame(rows, "features array<double>, label int").repartition(3).cache()
    fitted = network.fit_network(table, steps=120)
    scored = fitted.network.transform(table).where("label IS NOT NULL").collect()
    assert np.mean([(r.relu_p1 > 0.5) == r.label for r in scored]) > 0.9
    squares = sum((w**2).sum() for w in fitted.network.weights)
    by_hand = -np.mean([np.log(r.relu_p1 if r.label else 1 - r.relu_p1) for r in scored]) + 0.1 / 1200 * squares
    assert fitted.loss == pytest.approx(by_hand)
    assert len(network.weight_rows(fitted)) == 3 * 10 + 10 * 10 + 10 + 21


def test_needs_both_classes(spark):
    table = spark.createDataFrame([([1.0], 1), ([2.0], 1)], "features array<double>, label int")
    for rows in (table, table.where("false")):
        with pytest.raises(ValueError, match="both classes"):
            network.fit_network(rows)
