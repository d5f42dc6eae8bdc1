"""The stacked model, exact AUC and the jobs built on them."""

import random

import pytest
from pyspark.sql import functions as F
from table_checks import sf_dir

from rebuy.models import estimators as est
from rebuy.plans import feature_jobs, model_jobs, table_jobs


def _rows(spark, n, seed):
    draw = random.Random(seed)
    rows = []
    for k in range(n):
        x = [float(draw.randint(0, 5)) for _ in range(3)]
        rows.append((k, int((x[0] + x[1] > 5) != (draw.random() < 0.1)), x, draw.choice(["base", "base", "meta"])))
    return est.with_vector(spark.createDataFrame(rows, "pair_seq long, label int, features array<double>, side string")).cache()


def test_stack_jobs(spark, monkeypatch):
    folder = sf_dir("sf0.001")
    summary = model_jobs.train_stack(spark, folder).first()
    sides = {r.side: r["count"] for r in table_jobs.stacking_split_job(spark, folder).groupBy("side").count().collect()}
    assert (summary.n_base, summary.n_meta, summary.n_test) == tuple(sides[k] for k in ("base", "meta", "test"))
    monkeypatch.setattr(model_jobs, "StackingClassifier", None)  # any attempt to fit fails
    scores = model_jobs.score_candidates_stack(spark, folder).collect()
    assert len(scores) == feature_jobs.candidate_features(spark, folder).count()
    assert all(0 <= r.prob <= 1 for r in scores) and len({r.prob for r in scores}) <= 32


def test_compared_versions(spark):
    table = spark.createDataFrame([(1, 1, 0.9), (0, 1, 0.6), (0, 0, 0.6), (0, 0, 0.1)], "label int, prediction int, probability double")
    rows = model_jobs.compare_predictions(spark, {"a": table, "b": table.withColumn("probability", F.lit(0.5))}).collect()
    assert [tuple(r) for r in rows] == [("a", 4, 0.75, 1.0, 0.75), ("b", 4, 0.75, 0.5, 0.75)]


def test_adaboost_search_takes_the_best_setting(spark):
    rows = _rows(spark, 240, 3)
    grid = {"rounds": [1, 3], "learning_rate": [0.5], "max_depth": [1]}
    best, score, model = model_jobs.tune_adaboost(rows, grid, k=2)
    assert best in [(1, 0.5, 1), (3, 0.5, 1)] and len(model.trees) <= best[0] and 0.5 < score <= 1
