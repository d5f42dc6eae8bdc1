"""Settings of the built-in Spark ML classifiers used by the jobs.

Every parameter is set explicitly: Spark's defaults (20 trees of depth 5 for
boosting, F1 for the evaluator, 32 bins) differ from the settings the jobs
are meant to use. Models read a vector column (default ``vec``) and a
numeric label column.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES_COL = "vec"
LABEL_COL = "label_d"


def with_vector(df: DataFrame, array_col: str = "features", label_col: str = "label") -> DataFrame:
    """Add the model columns: ``vec`` (a dense vector of the array column) and
    ``label_d`` (the label as a double)."""
    out = df.withColumn(FEATURES_COL, array_to_vector(F.col(array_col)))
    if label_col in df.columns:
        out = out.withColumn(LABEL_COL, F.col(label_col).cast("double"))
    return out


def _common(prefix: str) -> dict:
    return {"featuresCol": FEATURES_COL, "labelCol": LABEL_COL, "predictionCol": f"{prefix}_prediction"}


def _named(model, prefix: str):
    """Give a classifier's probability and raw outputs prefixed names, so that
    several models can score one table."""
    return model.setProbabilityCol(f"{prefix}_probability").setRawPredictionCol(f"{prefix}_raw")


def boosted_trees(n_trees: int = 100, learning_rate: float = 0.1, max_depth: int = 3, seed: int = 42,
                  prefix: str = "gbt", max_bins: int = 32) -> GBTClassifier:
    """Gradient-boosted trees with log loss."""
    return _named(GBTClassifier(
        maxIter=n_trees, stepSize=learning_rate, maxDepth=max_depth, seed=seed, lossType="logistic",
        subsamplingRate=1.0, featureSubsetStrategy="all", maxBins=max_bins, **_common(prefix),
    ), prefix)


def logistic(c: float = 1.0, n_rows: int = 1, prefix: str = "logistic") -> LogisticRegression:
    """L2-regularised logistic regression with inverse strength ``c``.

    Spark averages the loss over rows, so a penalty of ``0.5 * ||w||**2 / c``
    on the summed loss is ``regParam = 1 / (c * n_rows)``.
    """
    return _named(LogisticRegression(
        regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0, standardization=False, fitIntercept=True,
        maxIter=200, family="binomial", **_common(prefix),
    ), prefix)


def _with_leaf_shares(regressor, prefix: str) -> Pipeline:
    """A tree model fitted to the 0/1 label, whose prediction is the class-1 share
    of its leaves, as a classifier's probability column.

    For that label variance splits as Gini does, and Spark's classifiers would
    merge sibling leaves that vote alike, which loses their shares.
    """
    share, other = f"{prefix}_share", f"{prefix}_other"
    regressor.setFeaturesCol(FEATURES_COL).setLabelCol(LABEL_COL).setPredictionCol(share)
    both = SQLTransformer(statement=f"SELECT *, 1 - {share} AS {other}, CAST({share} > 0.5 AS DOUBLE) AS {prefix}_prediction FROM __THIS__")
    return Pipeline(stages=[regressor, both, VectorAssembler(inputCols=[other, share], outputCol=f"{prefix}_probability")])


def decision_tree(max_depth: int = 4, seed: int = 0, prefix: str = "tree", max_bins: int = 32) -> Pipeline:
    return _with_leaf_shares(DecisionTreeRegressor(maxDepth=max_depth, seed=seed, maxBins=max_bins), prefix)


def random_forest(n_trees: int = 10, seed: int = 2, max_depth: int = 30, prefix: str = "forest",
                  max_bins: int = 32) -> Pipeline:
    """Bootstrap forest, square root of the features per split, depth up to
    30 (Spark's limit).

    Each row's node is kept between levels; otherwise every level would send the
    trees to all tasks and pass each row down them from the root.
    """
    return _with_leaf_shares(RandomForestRegressor(
        numTrees=n_trees, featureSubsetStrategy="sqrt", maxDepth=max_depth, bootstrap=True, seed=seed, maxBins=max_bins,
        cacheNodeIds=True,
    ), prefix)


def mlp(n_features: int, hidden: tuple[int, ...] = (10, 10), seed: int = 0, max_iter: int = 200,
        prefix: str = "mlp") -> Pipeline:
    """Two hidden layers fitted with L-BFGS on standardised inputs.

    Spark's network has sigmoid hidden units and no L2 term.
    """
    scaled = f"{prefix}_scaled"
    scaler = StandardScaler(inputCol=FEATURES_COL, outputCol=scaled, withMean=True, withStd=True)
    net = _named(MultilayerPerceptronClassifier(
        layers=[n_features, *hidden, 2], solver="l-bfgs", maxIter=max_iter, seed=seed, blockSize=128,
        **{**_common(prefix), "featuresCol": scaled},
    ), prefix)
    return Pipeline(stages=[scaler, net])


def class1_probability(prefix: str) -> F.Column:
    """Probability of class 1 from a model's probability vector."""
    return vector_to_array(F.col(f"{prefix}_probability"))[1]
