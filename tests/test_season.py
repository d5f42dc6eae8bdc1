"""Learning from the log's months, calibrated chances, target lists and shrunken trees."""

import math
import random

import pytest

from rebuy.models.boosting import fit_boosting
from rebuy.models.calibration import calibration_curve
from rebuy.plans.model_jobs import target_lists
from rebuy.models.estimators import with_vector
from rebuy.session import published, published_path


def _non_falling_fit(counts):
    """Merge neighbours whose shares fall, one at a time."""
    blocks = []
    for prob, n, ones in counts:
        blocks.append([[prob], n, ones])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            probs, n, ones = blocks.pop()
            blocks[-1] = [blocks[-1][0] + probs, blocks[-1][1] + n, blocks[-1][2] + ones]
    return {prob: ones / n for probs, n, ones in blocks for prob in probs}


def test_curve_and_lists(spark):
    dice = random.Random(3)
    scored = [(p := dice.randrange(30) / 30, int(dice.random() < 0.2 + p / 2)) for _ in range(600)]
    curve = calibration_curve(spark.createDataFrame(scored, "prob double, label int"))
    rows = sorted(curve.collect())
    counts = [(p, sum(q == p for q, _ in scored), sum(y for q, y in scored if q == p)) for p in sorted({p for p, _ in scored})]
    assert [tuple(r)[:3] for r in rows] == counts
    best = _non_falling_fit(counts)
    assert [r.calibrated for r in rows] == pytest.approx([best[r.prob] for r in rows])

    scores = [(dice.choice([1, 1, 1, 2, None]), dice.randrange(200), dice.randrange(-2, 40) / 37) for _ in range(900)]
    lists = target_lists(spark.createDataFrame(scores, "merchant_id bigint, user_id bigint, prob double"), curve).collect()
    want = {}
    for merchant in {m for m, _, _ in scores}:
        probs = {}
        for m, user, prob in scores:
            if m == merchant:
                probs[user] = max(prob, probs.get(user, prob))
        total = 0.0
        for position, (user, prob) in enumerate(sorted(probs.items(), key=lambda x: (-x[1], x[0])), 1):
            chance = best[max([p for p in best if p <= prob], default=min(best))]
            total += chance
            want[merchant, user] = (position, prob, chance, total)
    assert {(r.merchant_id, r.user_id): r[2:] for r in lists} == {k: pytest.approx(v) for k, v in want.items()}
    assert len(lists) == len(want)


def test_no_held_out_rows_give_no_curve(spark):
    assert calibration_curve(spark.createDataFrame([], "prob double, label int")).collect() == []


def test_shrunken_trees(spark):
    dice = random.Random(5)
    rows = [([float(dice.randrange(6)), float(dice.randrange(4)), 1.0], int(dice.random() < 0.3)) for _ in range(150)]
    nodes = fit_boosting(spark.createDataFrame(rows, "features array<double>, label int").repartition(3), n_trees=12, rate=0.1, max_depth=2)
    share = sum(y for _, y in rows) / len(rows)
    scores = [math.log(share / (1 - share))] * len(rows)
    for tree in range(1, 13):
        grown = {n.node: n for n in nodes if n.tree == tree}
        p = [1 / (1 + math.exp(-s)) for s in scores]
        at = {1: list(range(len(rows)))}
        for k in sorted(grown):
            n, here = grown[k], at[k]
            assert n.n_rows == len(here)
            error = lambda part: sum((rows[i][1] - p[i]) ** 2 for i in part) - sum(rows[i][1] - p[i] for i in part) ** 2 / len(part)
            cuts = [[[i for i in here if rows[i][0][f] <= t], [i for i in here if rows[i][0][f] > t]] for f in range(3) for t in range(6)]
            best = min([error(a) + error(b) for a, b in cuts if a and b], default=error(here))
            if n.feature is None:
                assert k >= 4 or best == pytest.approx(error(here))
                assert n.value == pytest.approx(sum(rows[i][1] - p[i] for i in here) / sum(p[i] * (1 - p[i]) for i in here))
                for i in here:
                    scores[i] += 0.1 * n.value
            else:
                at[2 * k] = [i for i in here if rows[i][0][n.feature] <= n.threshold]
                at[2 * k + 1] = [i for i in here if rows[i][0][n.feature] > n.threshold]
                assert error(at[2 * k]) + error(at[2 * k + 1]) == pytest.approx(best)
    assert fit_boosting(spark.createDataFrame([([1.0], 1)], "features array<double>, label int")) == []


def test_a_stopped_run_leaves_the_earlier_version(spark):
    assert published_path(spark, "versions_test", "none") is None
    published(spark.range(3), "versions_test", "a")
    first = published_path(spark, "versions_test", "a")
    with pytest.raises(Exception):
        published(spark.range(4).selectExpr("raise_error('stopped') AS id"), "versions_test", "a")
    assert published_path(spark, "versions_test", "a") == first
    published(spark.range(5), "versions_test", "a")
    assert spark.read.parquet(first).count() == 3 and spark.read.parquet(published_path(spark, "versions_test", "a")).count() == 5
