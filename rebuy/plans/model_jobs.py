"""Training, evaluation and scoring jobs.

All jobs start from the filled feature table turned into model input
(:func:`rebuy.plans.features.feature_matrix`), which is checkpointed once so
that the many passes of model fitting never recompute the log aggregates.
Splits are assigned per labelled pair (``pair_seq``) and joined onto the
feature rows, so fan-out rows of one pair always land on the same side.
Only model parameters, counts and metrics reach the driver.
"""

from __future__ import annotations

import hashlib
import itertools
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy import schemas
from rebuy.models import estimators as est
from rebuy.models.adaboost import RealAdaBoost, RealAdaBoostModel, fit_side_by_side, leaf_score
from rebuy.models.boosting import fit_boosting
from rebuy.models.calibration import calibrated, calibration_curve
from rebuy.models.evaluation import accuracy, accuracy_report, auc, majority_rate_expr
from rebuy.models.network import fit_network, weight_rows
from rebuy.models.selection import importance_table, importances_of, selected_positions, slicer
from rebuy.models.stacking import VOTE_COLUMNS, StackingClassifier, StackingModel, vote_patterns
from rebuy.models.trees import Learner, model_rows
from rebuy.models.tuning import BOOSTING_GRID, Score, best_setting, cross_validate_boosting, grid_settings, score_each_fit
from rebuy.operators.ranking import ranked_within
from rebuy.operators.splits import (
    HOLDOUT_SPLIT_BOOSTING_SQL,
    PAIR_KEYS,
    holdout_split,
    stacking_split,
    stratified_folds,
)
from rebuy.plans.features import FEATURES_FFILL_SQL, build_features, feature_matrix, leftover_fill
from rebuy.plans.table_jobs import ingest_log_lines
from rebuy.session import folder_key, materialize, output_path, published, right_size
from rebuy.sources.tables import load_inputs, table_state

BOOSTING_TEST_FRACTION = 0.55
STACK_TEST_FRACTION = 0.20
SPLIT_SEED = 10


def model_input(spark: SparkSession, folder: str, fill_log: bool = False, profile_fill: str = "constant") -> DataFrame:
    """Filled labelled features as pair_seq, label, features (array), vec,
    label_d; checkpointed."""
    t = load_inputs(spark, folder)
    feats = build_features(t.labelled_pairs, t.profiles, t.activity, missing="ffill", fill_log=fill_log,
                           profile_fill=profile_fill)
    return right_size(materialize(est.with_vector(feature_matrix(feats))))


def with_sides(matrix: DataFrame, sides: DataFrame) -> DataFrame:
    return matrix.join(sides.select("pair_seq", "side"), "pair_seq", "inner")


def _holdout_sides(spark: SparkSession, folder: str, fraction: float) -> DataFrame:
    pairs = load_inputs(spark, folder).labelled_pairs
    return holdout_split(pairs, PAIR_KEYS, fraction, SPLIT_SEED).select("pair_seq", "side")


def _prediction_rows(scored: DataFrame, prefix: str) -> DataFrame:
    p1 = est.class1_probability(prefix)
    return scored.select(
        "pair_seq", "label", (p1 > 0.5).cast("int").alias("prediction"), p1.alias("probability")
    )


def _holdout_fit(spark: SparkSession, folder: str, fraction: float, make_estimator, prefix: str) -> DataFrame:
    rows = with_sides(model_input(spark, folder), _holdout_sides(spark, folder, fraction))
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    model = make_estimator(train).fit(train)
    return _prediction_rows(model.transform(test), prefix)


def boosted_trees_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees (100 trees, rate 0.1, depth 3, seed 42) on the 45% training side."""
    return _holdout_fit(spark, folder, BOOSTING_TEST_FRACTION, lambda _: est.boosted_trees(), "gbt")


def logistic_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the 80% training side."""
    return _holdout_fit(spark, folder, STACK_TEST_FRACTION, lambda train: est.logistic(1.0, train.count()), "logistic")


def decision_tree_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-4 Gini tree on the 80% training side."""
    return _holdout_fit(spark, folder, STACK_TEST_FRACTION, lambda _: est.decision_tree(), "tree")


def random_forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-tree forest on the 80% training side."""
    return _holdout_fit(spark, folder, STACK_TEST_FRACTION, lambda _: est.random_forest(), "forest")


def mlp_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Neural network with two hidden layers of 10 on the 80% training side."""
    return _holdout_fit(spark, folder, STACK_TEST_FRACTION, lambda _: est.mlp(len(schemas.FEATURES)), "mlp")


def network_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the network with ReLU units and an L2 penalty, fitted to the raw
    features of the 80% training side, with the loss's derivative by each."""
    rows = with_sides(model_input(spark, folder), _holdout_sides(spark, folder, STACK_TEST_FRACTION))
    fitted = fit_network(right_size(materialize(rows.where(F.col("side") == "train").select("features", "label"))))
    return spark.createDataFrame(weight_rows(fitted), "layer INT, from_unit INT, to_unit INT, weight DOUBLE, gradient DOUBLE")


def adaboost_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Real AdaBoost (50 rounds, rate 0.1, stumps) on the 80% training side."""
    rows = with_sides(model_input(spark, folder), _holdout_sides(spark, folder, STACK_TEST_FRACTION))
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    model = RealAdaBoost(rounds=50, learning_rate=0.1, max_depth=1, seed=0).fit(train)
    scored = model.transform(test)
    return scored.select(
        "pair_seq", "label", F.col("adaboost_prediction").cast("int").alias("prediction"),
        F.col("adaboost_p1").alias("probability"),
    )


# Importances, selection, grid search ------------------------------------


def _boosting_train_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = with_sides(model_input(spark, folder), _holdout_sides(spark, folder, BOOSTING_TEST_FRACTION))
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def _importances(train: DataFrame) -> list[float]:
    model = est.boosted_trees().fit(train)
    return importances_of(model, len(schemas.FEATURES))


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each feature in the boosted trees fitted on the training side."""
    train, _ = _boosting_train_test(spark, folder)
    return importance_table(spark, schemas.FEATURES, _importances(train))


def select_by_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importances with ``selected`` = importance >= the median importance."""
    train, _ = _boosting_train_test(spark, folder)
    imps = _importances(train)
    return importance_table(spark, schemas.FEATURES, imps, selected_positions(imps))


@dataclass
class TunedBoosting:
    selected: list[int]
    scores: list[Score]
    best: Score
    model: object
    selector: object
    test_accuracy: float
    majority_rate: float
    n_train: int
    n_test: int


TRAINING_TABLES = ["activity", "profiles", "labelled_pairs"]

_TUNED_CACHE: dict[tuple[str, str], TunedBoosting] = {}
_TUNED_LOCK = threading.Lock()


def search_folds(train: DataFrame) -> DataFrame:
    """Training rows with the ``fold`` (0 to 2) of their pair, each class dealt evenly."""
    pairs = train.select("pair_seq", "label").distinct()
    folds = stratified_folds(pairs, ["pair_seq"], "label", k=3).select("pair_seq", "fold")
    return right_size(materialize(train.join(folds, "pair_seq")))


def search_boosting(train: DataFrame, grid: dict[str, list] = BOOSTING_GRID) -> tuple[list[int], list[Score], GBTClassificationModel, VectorSlicer]:
    """Selected feature positions, the score of every setting, the refit best model
    and the selector that it needs; all from the training rows."""
    positions = selected_positions(_importances(train))
    selector = slicer(positions)
    train_sel = selector.transform(train)
    scores, model = cross_validate_boosting(search_folds(train_sel), grid_settings(grid), "selected_vec")
    return positions, scores, model, selector


def tune_boosting(spark: SparkSession, folder: str, grid: dict[str, list] = BOOSTING_GRID) -> TunedBoosting:
    """The tuned boosting job: 45/55 split, median-importance selection on the
    training rows, 3-fold class-balanced search, refit, holdout accuracy.

    The fitted selector and model are kept for scoring candidates; results
    are memoised per session, folder and state of its files.
    """
    state = table_state(spark, folder, TRAINING_TABLES)
    key = (spark.sparkContext.applicationId, folder + repr(sorted(grid.items())) + state)
    with _TUNED_LOCK:
        if key in _TUNED_CACHE:
            return _TUNED_CACHE[key]
    train, test = _boosting_train_test(spark, folder)
    positions, scores, model, selector = search_boosting(train, grid)
    best = best_setting(scores)
    scored = model.transform(selector.transform(test)).withColumn(
        "prediction", (est.class1_probability("cv") > 0.5).cast("int")
    )
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        majority_rate_expr().alias("maj"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if grid == BOOSTING_GRID:
        path = _boosting_path(spark, folder, state)
        PipelineModel(stages=[selector, model]).write().overwrite().save(path)
        # Written last: a model without it comes from a run that was stopped.
        spark.createDataFrame([(state,)], "fitted_on string").write.mode("overwrite").parquet(f"{path}-complete")
    result = TunedBoosting(
        selected=positions, scores=scores, best=best, model=model, selector=selector,
        test_accuracy=float(stats["acc"]), majority_rate=float(stats["maj"]),
        n_train=train.count(), n_test=int(stats["n"]),
    )
    with _TUNED_LOCK:
        _TUNED_CACHE[key] = result
    return result


def _boosting_path(spark: SparkSession, folder: str, state: str) -> str:
    """Where the model fitted on this state of the tables is kept."""
    return output_path(spark, "models", folder_key(folder), f"tuned_boosting-{hashlib.sha256(state.encode()).hexdigest()[:16]}")


def saved_boosting(spark: SparkSession, folder: str) -> PipelineModel:
    """The tuned selector and model, loaded from an earlier run, also of another
    session. They are fitted only if none are saved for the tables as they are."""
    path = _boosting_path(spark, folder, table_state(spark, folder, TRAINING_TABLES))
    try:
        spark.read.schema("fitted_on string").parquet(f"{path}-complete")
    except AnalysisException:
        tuned = tune_boosting(spark, folder)
        return PipelineModel(stages=[tuned.selector, tuned.model])
    return PipelineModel.load(path)


GRID_SCHEMA = T.StructType([
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("mean_accuracy", T.DoubleType()),
])


def grid_search_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold accuracy of each of the 27 boosting settings."""
    tuned = tune_boosting(spark, folder)
    rows = [(s.setting.n_trees, s.setting.learning_rate, s.setting.max_depth, s.mean_accuracy) for s in tuned.scores]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    """The best setting, its fold accuracy and its refit holdout accuracy."""
    tuned = tune_boosting(spark, folder)
    s = tuned.best.setting
    schema = "n_trees INT, learning_rate DOUBLE, max_depth INT, cv_accuracy DOUBLE, test_accuracy DOUBLE, majority_rate DOUBLE"
    return spark.createDataFrame(
        [(s.n_trees, s.learning_rate, s.max_depth, tuned.best.mean_accuracy, tuned.test_accuracy, tuned.majority_rate)],
        schema,
    )


def train_tuned_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the tuned boosting job."""
    tuned = tune_boosting(spark, folder)
    s = tuned.best.setting
    schema = ("selected_features ARRAY<STRING>, n_trees INT, learning_rate DOUBLE, max_depth INT, cv_accuracy DOUBLE, "
              "test_accuracy DOUBLE, majority_rate DOUBLE, n_train BIGINT, n_test BIGINT")
    names = [schemas.FEATURES[i] for i in tuned.selected]
    return spark.createDataFrame(
        [(names, s.n_trees, s.learning_rate, s.max_depth, tuned.best.mean_accuracy, tuned.test_accuracy,
          tuned.majority_rate, tuned.n_train, tuned.n_test)],
        schema,
    )


def grid_search_scores_each_fit(spark: SparkSession, folder: str, grid: dict[str, list] = BOOSTING_GRID) -> DataFrame:
    """The grid's scores from a model of its own for every setting and fold, to check
    those of the faster search."""
    train, _ = _boosting_train_test(spark, folder)
    folds = search_folds(slicer(selected_positions(_importances(train))).transform(train))
    scores = score_each_fit(folds, grid_settings(grid), "selected_vec")
    return spark.createDataFrame([(s.setting.n_trees, s.setting.learning_rate, s.setting.max_depth, s.mean_accuracy) for s in scores], GRID_SCHEMA)


def boosting_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """All nodes of 100 boosted trees that start from the class share, each shrunk to a
    tenth, fitted to the 45% training side; for inspection and for scoring elsewhere."""
    train, _ = _boosting_train_test(spark, folder)
    rows = [(n.tree, n.node, None if n.feature is None else schemas.FEATURES[n.feature], n.threshold, n.n_rows, n.value) for n in fit_boosting(train)]
    return spark.createDataFrame(rows, "tree INT, node INT, feature STRING, threshold DOUBLE, n_rows BIGINT, value DOUBLE")


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """A fixed rule (purchase_times >= 2) scored on the boosting holdout."""
    _, test = _boosting_train_test(spark, folder)
    purchases = F.col("features")[schemas.FEATURES.index("purchase_times")]
    return accuracy_report(test.withColumn("prediction", (purchases >= 2).cast("int")))


# Scoring ------------------------------------------------------------------


def candidate_model_input(spark: SparkSession, folder: str, activity: DataFrame | None = None, fill_log: bool = False) -> DataFrame:
    """Candidate features filled forward, leftovers 0 / -1, with ``vec``; from
    the folder's log unless another one is given."""
    t = load_inputs(spark, folder)
    feats = leftover_fill(build_features(t.candidates, t.profiles, t.activity if activity is None else activity, missing="ffill",
                                         fill_log=fill_log))
    vector = F.array(*[F.col(c).cast("double") for c in schemas.FEATURES])
    return feats.select("pair_seq", "user_id", "merchant_id", array_to_vector(vector).alias(est.FEATURES_COL))


def export_scores(scored: DataFrame, folder: str, name: str) -> DataFrame:
    """Write user_id, merchant_id, prob as CSV with a header, as the new version of
    the output for this input folder."""
    return published(scored.select("user_id", "merchant_id", "prob"), "predictions", folder_key(folder), name, file_format="csv")


def score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Class-1 probability of every candidate row from the saved tuned boosting
    model, written as a CSV folder."""
    scored = saved_boosting(spark, folder).transform(candidate_model_input(spark, folder))
    return export_scores(scored.withColumn("prob", est.class1_probability("cv")), folder, "tuned_boosting")


def holdout_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """What the saved boosting model's probabilities mean on the held-out 55%: buyers per
    probability, and the corrected chance."""
    _, test = _boosting_train_test(spark, folder)
    scored = saved_boosting(spark, folder).transform(test)
    return calibration_curve(scored.select("label", est.class1_probability("cv").alias("prob")))


def target_lists(scores: DataFrame, curve: DataFrame) -> DataFrame:
    """Each merchant's shoppers by falling ``prob``, with the chance that each buys again
    and the buyers that the list up to there promises. Of repeated pairs the greatest
    ``prob`` counts; equal ones are ordered by user_id."""
    pairs = scores.groupBy("merchant_id", "user_id").agg(F.max("prob").alias("prob"))
    chances = calibrated(materialize(pairs), curve, "repeat_chance")
    ranked = ranked_within(chances, "merchant_id", [F.col("prob").desc(), F.col("user_id").asc()], "repeat_chance", running="expected_buyers")
    return ranked.select("merchant_id", "user_id", "position", "prob", "repeat_chance", "expected_buyers")


def merchant_target_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Whom each merchant should write to first; also written as CSV with a header, as a
    new version beside the earlier lists."""
    lists = target_lists(score_candidates(spark, folder), materialize(holdout_calibration(spark, folder)))
    return published(lists, "target_lists", folder_key(folder), file_format="csv")


def rescore_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """New scores from the saved model once the late log exports are merged;
    nothing is trained again."""
    merged = ingest_log_lines(spark, folder)
    scored = saved_boosting(spark, folder).transform(candidate_model_input(spark, folder, merged))
    return export_scores(scored.withColumn("prob", est.class1_probability("cv")), folder, "after_ingest")


def score_candidates_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """The neural network trained on all labelled rows, scoring every candidate row."""
    train = model_input(spark, folder)
    model = est.mlp(len(schemas.FEATURES)).fit(train)
    scored = model.transform(candidate_model_input(spark, folder)).withColumn("prob", est.class1_probability("mlp"))
    return export_scores(scored, folder, "mlp")


# Stacking -------------------------------------------------------------------


@dataclass
class Stack:
    votes: DataFrame
    model: StackingModel
    predictions: DataFrame
    n_base: int


def stack_input(spark: SparkSession, folder: str, fill_log: bool = False) -> DataFrame:
    """Model input with each row's ``side``: base, meta or test."""
    sides = stacking_split(load_inputs(spark, folder).labelled_pairs, PAIR_KEYS)
    return right_size(materialize(with_sides(model_input(spark, folder, fill_log=fill_log), sides)))


def vote_table(model: StackingModel, rows: DataFrame) -> DataFrame:
    """The base models' votes on the 'meta' and 'test' rows."""
    votes = model.votes(rows.where(F.col("side") != "base"))
    return right_size(materialize(votes.select("pair_seq", "side", "label", *VOTE_COLUMNS)))


def _stack_path(spark: SparkSession, folder: str, fill_log: bool) -> str:
    """Where the stacked model fitted on the tables as they are is kept."""
    state = hashlib.sha256(table_state(spark, folder, TRAINING_TABLES).encode()).hexdigest()[:16]
    return output_path(spark, "models", folder_key(folder), f"{'stacked_log_filled' if fill_log else 'stacked'}-{state}")


def stack(spark: SparkSession, folder: str, fill_log: bool = False, trace: bool = False) -> Stack:
    """Fit the stacked model, save it, and predict the test rows."""
    rows = stack_input(spark, folder, fill_log)
    learner = StackingClassifier(trace=trace)
    model = StackingModel(learner.fit_base(rows))
    votes = vote_table(model, rows)
    model.meta = learner.fit_meta(votes.where(F.col("side") == "meta"))
    model.write().overwrite().save(_stack_path(spark, folder, fill_log))
    predictions = model.score_votes(votes.where(F.col("side") == "test")).select(
        "pair_seq", "label", F.col("stack_prediction").alias("prediction"), F.col("stack_p1").alias("probability"))
    return Stack(votes=votes, model=model, predictions=predictions, n_base=rows.where(F.col("side") == "base").count())


def saved_stack(spark: SparkSession, folder: str) -> StackingModel:
    """The stacked model on log-filled features, loaded from an earlier run, also of
    another session. It is fitted only if none is saved for the tables as they are."""
    path = _stack_path(spark, folder, fill_log=True)
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException:
        return stack(spark, folder, fill_log=True).model
    return StackingModel.load(path)


def score_candidates_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Class-1 probability of every candidate row from the saved stacked model, on
    features of the log filled forward as in training; written as a CSV folder."""
    scored = saved_stack(spark, folder).transform(candidate_model_input(spark, folder, fill_log=True))
    return export_scores(scored.withColumn("prob", F.col("stack_p1")), folder, "stack")


def vote_features(spark: SparkSession, folder: str) -> DataFrame:
    """Base-model votes for the meta and test rows."""
    rows = stack_input(spark, folder)
    return vote_table(StackingModel(StackingClassifier().fit_base(rows)), rows)


def vote_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    return vote_patterns(vote_features(spark, folder).where(F.col("side") == "meta"))


def stacking_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return stack(spark, folder).predictions.select("pair_seq", "label", "prediction")


def train_stack(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the stacking job on the log-filled features."""
    result = stack(spark, folder, fill_log=True)
    sides = result.votes.groupBy().agg(
        F.count_if(F.col("side") == "meta").alias("n_meta"), F.count_if(F.col("side") == "test").alias("n_test")
    ).first()
    n_base = result.n_base
    stats = result.predictions.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"), majority_rate_expr().alias("maj")
    ).first()
    schema = "n_base BIGINT, n_meta BIGINT, n_test BIGINT, test_accuracy DOUBLE, majority_rate DOUBLE"
    return spark.createDataFrame(
        [(n_base, sides["n_meta"], sides["n_test"], round(float(stats["acc"]), 8), float(stats["maj"]))], schema
    )


def adaboost_vote_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Round-by-round trace of the meta-model: split, leaf rates and scores,
    weight normaliser and weighted error."""
    result = stack(spark, folder, trace=True)
    rows = []
    for r in result.model.meta.trace:
        feature = VOTE_COLUMNS[r.feature] if r.feature is not None else None
        left = None if r.left_p is None else leaf_score(r.left_p)
        right = None if r.right_p is None else leaf_score(r.right_p)
        rows.append((r.round, feature, r.threshold, r.left_p, r.right_p, left, right, r.weight_total, r.weighted_error))
    schema = ("round INT, feature STRING, threshold DOUBLE, left_p DOUBLE, right_p DOUBLE, left_score DOUBLE, "
              "right_score DOUBLE, weight_total DOUBLE, weighted_error DOUBLE")
    return spark.createDataFrame(rows, schema)


# Tuned AdaBoost --------------------------------------------------------------

# The caller supplies the AdaBoost grid (none was recorded for this job).
# Pass a larger grid for a wider search.
ADABOOST_GRID = {"rounds": [10, 25], "learning_rate": [0.1, 0.5], "max_depth": [1]}


def tune_adaboost(train: DataFrame, grid: dict[str, list] = ADABOOST_GRID, k: int = 3,
                  parallelism: int = 8) -> tuple[tuple[int, float, int], float, RealAdaBoostModel]:
    """Grid search of Real AdaBoost with class-balanced folds.

    For each (learning rate, depth) one model without each fold and one of all rows are
    fitted with the most rounds, side by side; a model with fewer rounds is its prefix,
    so each round count is scored from the same fit. Returns the best setting (ties to
    the first in grid order), its mean fold accuracy and its model of all rows.
    """
    pairs = train.select("pair_seq", "label").distinct()
    folds = stratified_folds(pairs, ["pair_seq"], "label", k=k).select("pair_seq", "fold")
    data = right_size(materialize(train.join(folds, "pair_seq")))
    learners = [Learner(*job) for job in itertools.product(grid["learning_rate"], grid["max_depth"], [*range(k), None])]
    rows = materialize(model_rows(data, est.FEATURES_COL, est.LABEL_COL, fold="fold", n_models=len(learners)))
    fitted = dict(zip(learners, fit_side_by_side(rows, learners, max(grid["rounds"]))))

    def fold_accuracy(job: tuple[int, float, int, int]) -> float:
        rounds, rate, depth, fold = job
        prefix = RealAdaBoostModel(fitted[Learner(rate, depth, fold)].trees[:rounds])
        return accuracy(prefix.transform(data.where(F.col("fold") == fold)), "label", "adaboost_prediction")

    order = list(itertools.product(grid["rounds"], grid["learning_rate"], grid["max_depth"]))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        accuracies = list(pool.map(fold_accuracy, [(*setting, fold) for setting in order for fold in range(k)]))
    means = {s: sum(accuracies[n * k:(n + 1) * k]) / k for n, s in enumerate(order)}
    best = max(order, key=lambda s: (means[s], -order.index(s)))
    rounds, rate, depth = best
    return best, means[best], RealAdaBoostModel(fitted[Learner(rate, depth)].trees[:rounds])


def train_tuned_adaboost(spark: SparkSession, folder: str, grid: dict[str, list] = ADABOOST_GRID) -> DataFrame:
    """The tuned AdaBoost job: log filled forward, mean-filled profiles, 80%
    training, grid-searched Real AdaBoost, holdout accuracy."""
    matrix = model_input(spark, folder, fill_log=True, profile_fill="mean")
    rows = with_sides(matrix, _holdout_sides(spark, folder, STACK_TEST_FRACTION))
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    (rounds, rate, depth), cv_acc, model = tune_adaboost(train, grid)
    stats = model.transform(test).agg(
        F.avg((F.col("adaboost_prediction") == F.col("label")).cast("double")).alias("acc"),
        majority_rate_expr().alias("maj"),
    ).first()
    schema = "rounds INT, learning_rate DOUBLE, max_depth INT, cv_accuracy DOUBLE, test_accuracy DOUBLE, majority_rate DOUBLE"
    return spark.createDataFrame([(rounds, rate, depth, cv_acc, float(stats["acc"]), float(stats["maj"]))], schema)


# Comparison ------------------------------------------------------------------


def _mlp_version(spark: SparkSession, folder: str) -> DataFrame:
    return mlp_holdout(spark, folder)


def _adaboost_version(spark: SparkSession, folder: str) -> DataFrame:
    rows = with_sides(model_input(spark, folder, fill_log=True, profile_fill="mean"), _holdout_sides(spark, folder, STACK_TEST_FRACTION))
    model = tune_adaboost(rows.where(F.col("side") == "train"))[2]
    return model.transform(rows.where(F.col("side") == "test")).select(
        "label", F.col("adaboost_prediction").alias("prediction"), F.col("adaboost_p1").alias("probability"))


def _stacking_version(spark: SparkSession, folder: str) -> DataFrame:
    test = stack_input(spark, folder, fill_log=True).where(F.col("side") == "test")
    return saved_stack(spark, folder).transform(test).select("label", F.col("stack_prediction").alias("prediction"), F.col("stack_p1").alias("probability"))


def _boosting_version(spark: SparkSession, folder: str) -> DataFrame:
    rows = with_sides(model_input(spark, folder), _holdout_sides(spark, folder, STACK_TEST_FRACTION))
    _, _, model, selector = search_boosting(rows.where(F.col("side") == "train"))
    return _prediction_rows(model.transform(selector.transform(rows.where(F.col("side") == "test"))), "cv")


VERSIONS = {"mlp": _mlp_version, "adaboost": _adaboost_version, "stacking": _stacking_version, "boosting": _boosting_version}


def compare_predictions(spark: SparkSession, versions: dict[str, DataFrame]) -> DataFrame:
    """One row per version from its test rows (``label``, ``prediction``,
    ``probability``): n_test, accuracy, auc and majority_rate."""
    rows = []
    for name, predictions in versions.items():
        kept = materialize(predictions.select("label", "prediction", "probability"))
        report = accuracy_report(kept).first()
        rows.append((name, report.n_rows, report.accuracy, auc(kept), report.majority_rate))
    return spark.createDataFrame(rows, "version STRING, n_test BIGINT, accuracy DOUBLE, auc DOUBLE, majority_rate DOUBLE")


def compare_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The neural network, AdaBoost, the stacked and the boosted model, each with its
    own features and settings, trained on the same 80% of the pairs and compared on the
    rest. Selection, search and fitting see no test row. A stacked model that is saved
    for these tables is used as it is, as it learned from the same pairs."""
    with ThreadPoolExecutor(max_workers=len(VERSIONS)) as pool:
        fitted = dict(zip(VERSIONS, pool.map(lambda version: version(spark, folder), VERSIONS.values())))
    return compare_predictions(spark, fitted)



HOLDOUT_ACCURACY_SQL = (
    "WITH ff AS (" + FEATURES_FFILL_SQL + "), sides AS (" + HOLDOUT_SPLIT_BOOSTING_SQL + ")\n"
    + """SELECT CAST(count(*) AS BIGINT) AS n_rows,
       avg(CASE WHEN (CASE WHEN coalesce(ff.purchase_times, 0) >= 2 THEN 1 ELSE 0 END) = ff.label
                THEN 1.0 ELSE 0.0 END) AS accuracy,
       greatest(avg(CASE WHEN ff.label = 1 THEN 1.0 ELSE 0.0 END), 1 - avg(CASE WHEN ff.label = 1 THEN 1.0 ELSE 0.0 END))
         AS majority_rate
FROM ff JOIN sides ON ff.pair_seq = sides.pair_seq
WHERE sides.side = 'test'"""
)
