"""Feature-table jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy import schemas
from rebuy.operators import aggregates
from rebuy.operators.cleaning import clean_profiles
from rebuy.operators.fill import forward_fill
from rebuy.operators.joins import attach_profile
from rebuy.operators.profiling import feature_drift, null_counts
from rebuy.plans.features import build_features, feature_matrix
from rebuy.session import materialize
from rebuy.sources.tables import load_inputs, read_table


def features_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs with their ten features; missing values stay null."""
    t = load_inputs(spark, folder)
    return build_features(t.labelled_pairs, t.profiles, t.activity, missing="keep")


def features_ffill(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled feature table filled forward in pair order."""
    t = load_inputs(spark, folder)
    return build_features(t.labelled_pairs, t.profiles, t.activity, missing="ffill")


def features_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled feature table with absent activity 0 and absent profile -1."""
    t = load_inputs(spark, folder)
    return build_features(t.labelled_pairs, t.profiles, t.activity, missing="zero")


def features_log_ffill(spark: SparkSession, folder: str) -> DataFrame:
    """The log filled forward first, then features built and filled forward."""
    t = load_inputs(spark, folder)
    return build_features(t.labelled_pairs, t.profiles, t.activity, missing="ffill", fill_log=True)


def features_mode_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled features with unknown profile codes filled by the column mode."""
    t = load_inputs(spark, folder)
    return build_features(t.labelled_pairs, t.profiles, t.activity, missing="keep", profile_fill="mode")


def features_mean_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled features with unknown profile codes filled by the column mean."""
    t = load_inputs(spark, folder)
    return build_features(t.labelled_pairs, t.profiles, t.activity, missing="keep", profile_fill="mean")


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs with the same features, filled forward in pair order."""
    t = load_inputs(spark, folder)
    return build_features(t.candidates, t.profiles, t.activity, missing="ffill")


def feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The features for training and for scoring, filled forward, in one table;
    ``source`` names the pair table, and candidates have no label."""
    candidates = candidate_features(spark, folder).withColumn("label", F.lit(None).cast("int"))
    parts = [table.select(F.lit(name).alias("source"), "pair_seq", "user_id", "merchant_id", "label", *schemas.FEATURES)
             for name, table in (("labelled_pairs", features_ffill(spark, folder)), ("candidate_pairs", candidates))]
    return parts[0].unionByName(parts[1])


def forward_fill_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log with every gap filled from the previous event in log order."""
    activity = read_table(spark, folder, "activity")
    return forward_fill(activity, "log_seq")


def feature_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the unfilled labelled feature table."""
    return null_counts(features_keep(spark, folder))


def candidate_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's distribution among the labelled and the candidate pairs."""
    t = load_inputs(spark, folder)
    sides = [build_features(pairs, t.profiles, t.activity, missing="keep") for pairs in (t.labelled_pairs, t.candidates)]
    return feature_drift(*sides, schemas.FEATURES)


def preview_features(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Rows of the filled feature table for the first ``n`` labelled pairs. The
    fill only looks back, so no later pair is needed."""
    t = load_inputs(spark, folder)
    first = materialize(t.labelled_pairs.orderBy("pair_seq").limit(n))
    return build_features(first, t.profiles, t.activity, missing="ffill")


def feature_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Filled labelled features as (pair_seq, label, array of ten doubles)."""
    return feature_matrix(features_ffill(spark, folder))


def attach_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs with cleaned age and gender codes."""
    t = load_inputs(spark, folder)
    return attach_profile(t.labelled_pairs, clean_profiles(t.profiles, "constant"))


def merchant_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.merchant_action_counts(read_table(spark, folder, "activity"))


def pair_total_logs(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.pair_total_logs(read_table(spark, folder, "activity"))


def pair_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.pair_values(read_table(spark, folder, "activity"))


def pair_unique_items(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.pair_unique_items(read_table(spark, folder, "activity"))


def pair_categories(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.pair_categories(read_table(spark, folder, "activity"))


def pair_browse_days(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.pair_browse_days(read_table(spark, folder, "activity"))


def pair_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.pair_action_counts(read_table(spark, folder, "activity"))


def pair_action_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.pair_action_pivot(read_table(spark, folder, "activity"))


def pair_activity_features(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.pair_activity_features(read_table(spark, folder, "activity"))


def approx_pair_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.approx_pair_distinct_counts(read_table(spark, folder, "activity"))

