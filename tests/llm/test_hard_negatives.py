"""Hard negatives against scores of all rows with all."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, score string"


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (4, 1)])
def test_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hard_negatives.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def wanted(rows):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in (r for r in usable if r[0] % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in usable if i != anchor)
        for score, positive, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:3]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


def test_all_windows(spark, monkeypatch):
    """With equal vectors, ties, short vectors, and rows that can't take part."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "SLAB", 3)
    draw = random.Random(4)
    step = lambda: draw.randrange(-64, 65) / 128
    rows = [(k, [step() for _ in range(4)], draw.randrange(3), "x") for k in range(200)]
    rows += [(k, [0.5, 0.5, 0.25, 0.0], k % 2, None) for k in range(200, 280)]
    rows += [(280, [0.5, 0.5], 1, None), (281, [], 1, None), (290, None, 1, None), (291, [0.5], None, None), (300, [float("nan"), 1.0], 1, None), (301, [None, 1.0], 1, None), (310, [float("inf")], 0, None)]
    table = spark.createDataFrame(rows, COLUMNS).repartition(4)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == wanted(rows)
    assert hard_negatives.hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_far_blocks_are_left_out():
    windows = hard_negatives.Windows(np.array([1]), np.array([0]), np.array([[1.0, -2.0]]), np.array([[10.0]]), np.array([[20.0]]), False)
    wants = lambda low, high, *rest: len(windows.wanted(np.array(low), np.array(high), *rest)) == 1
    assert wants([0.0, -10.0], [5.0, 0.0]) and not wants([0.0, 0.0], [9.0, 9.0]) and not wants([21.0, -9.0], [30.0, 0.0])
    assert not wants([0.0, -5.0], [5.0, 0.0], np.array([[16.0]]))
