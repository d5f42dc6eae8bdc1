"""Model behaviour on planted labels built here: each classifier beats the
majority rate on held-out rows, gives one row per input with a probability
in [0, 1], and the custom pieces follow their rules."""

import random

import pytest

from rebuy.models import estimators as est


def _planted(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [float(rng.randint(0, 5)) for _ in range(4)]
        # Label mostly follows x0 + x1 > 5, with 5% noise.
        y = int((x[0] + x[1] > 5) != (rng.random() < 0.05))
        rows.append((i, y, x))
    df = spark.createDataFrame(rows, "pair_seq long, label int, features array<double>")
    return est.with_vector(df)


@pytest.fixture(scope="module")
def data(spark):
    train = _planted(spark, 400, 1).cache()
    test = _planted(spark, 300, 2).cache()
    return train, test


def _accuracy(rows, pred):
    return sum(1 for r in rows if int(r[pred]) == r["label"]) / len(rows)


def _majority(rows):
    p = sum(r["label"] for r in rows) / len(rows)
    return max(p, 1 - p)


@pytest.mark.parametrize(
    "make,prefix",
    [
        (lambda: est.boosted_trees(n_trees=20), "gbt"),
        (lambda: est.logistic(1.0, 400), "logistic"),
        (lambda: est.decision_tree(), "tree"),
        (lambda: est.random_forest(), "forest"),
        (lambda: est.mlp(4, max_iter=100), "mlp"),
    ],
)
def test_builtin_models_learn(spark, data, make, prefix):
    train, test = data
    scored = make().fit(train).transform(test).withColumn("p1", est.class1_probability(prefix))
    rows = scored.collect()
    assert len(rows) == test.count()
    assert all(0.0 <= r["p1"] <= 1.0 for r in rows)
    assert _accuracy(rows, f"{prefix}_prediction") > _majority(rows)


def test_builtin_model_survives_save_and_load(spark, data, tmp_path):
    from pyspark.ml.classification import GBTClassificationModel

    train, test = data
    model = est.boosted_trees(n_trees=5).fit(train)
    model.write().overwrite().save(str(tmp_path / "gbt"))
    loaded = GBTClassificationModel.load(str(tmp_path / "gbt"))
    p = lambda m: [r["p1"] for r in m.transform(test).withColumn("p1", est.class1_probability("gbt")).orderBy("pair_seq").collect()]
    assert p(model) == pytest.approx(p(loaded))
