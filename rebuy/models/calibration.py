"""What a model's probabilities mean in practice: the share of buyers behind each.

The correction is the best fit that never falls as the probability rises.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.fill import forward_fill
from rebuy.session import materialize

CURVE_SCHEMA = "prob DOUBLE, n_rows BIGINT, n_positive BIGINT, calibrated DOUBLE"


def calibration_curve(scored: DataFrame) -> DataFrame:
    """One row per different ``prob`` of ``scored`` (with a 0/1 ``label``): n_rows,
    n_positive and ``calibrated``, the non-falling function of ``prob`` with the least
    squared error. No rows in, no rows out."""
    counts = scored.groupBy("prob").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("label").cast("bigint")).alias("n_positive"))
    counts = materialize(counts)
    if counts.isEmpty():
        return scored.sparkSession.createDataFrame([], CURVE_SCHEMA)
    shares = counts.select("prob", (F.col("n_positive") / F.col("n_rows")).alias("share"), F.col("n_rows").cast("double").alias("weight"))
    model = IsotonicRegression(featuresCol="prob", labelCol="share", weightCol="weight", predictionCol="step").fit(shares)
    steps = materialize(model.transform(counts))
    # A step's height is the share of buyers in it; taken from whole counts it is exact.
    heights = steps.groupBy("step").agg((F.sum("n_positive") / F.sum("n_rows")).alias("calibrated"))
    return steps.join(heights, "step").select("prob", "n_rows", "n_positive", "calibrated")


def calibrated(scored: DataFrame, curve: DataFrame, column: str = "repeat_chance") -> DataFrame:
    """``scored`` with the curve's value at its greatest ``prob`` not above the row's, or
    at its smallest if all are above. An empty curve gives nulls."""
    points = curve.select("prob", "calibrated").unionByName(scored.select("prob", F.lit(None).cast("double").alias("calibrated")))
    points = points.groupBy("prob").agg(F.max("calibrated").alias("calibrated"))
    lowest = curve.agg(F.min("calibrated")).first()[0]
    filled = forward_fill(points, "prob", ["calibrated"], checkpoint_input=True)
    chances = filled.select("prob", F.coalesce("calibrated", F.lit(lowest).cast("double")).alias(column))
    return scored.join(chances, "prob", "left").select(*scored.columns, column)
