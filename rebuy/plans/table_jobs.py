"""Jobs over the raw tables: log load, dedupe, profiles, reports and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rebuy import schemas
from rebuy.operators import profiling
from rebuy.operators.cleaning import clean_profiles
from rebuy.operators.ingest import dedupe_activity, load_report, new_events
from rebuy.operators.splits import PAIR_KEYS, holdout_split, stacking_split, stratified_folds
from rebuy.plans.features import build_features, features_keep_sql
from rebuy.session import folder_key, fresh_output_path, materialize, published
from rebuy.sources.export_lines import INGEST_LOG_LINES_SQL, classify_lines, quarantined_lines, valid_events
from rebuy.sources.tables import load_inputs, read_as_stored, read_csv_table, read_log_lines, read_table, write_csv_table


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``; empty before anything has been appended to it."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def load_export_lines(spark: SparkSession, activity: DataFrame, log_lines: DataFrame, store: str) -> DataFrame:
    """Validate export lines, add the unseen events and the rejected lines to
    ``store``, and return the merged log: ``activity`` plus all stored events.

    Successive loads add up. Only new rows are written, so the cost follows the
    size of the exports, and nothing stored is ever replaced: loading the same
    lines again, also after a run that stopped half-way, adds what is missing and
    nothing twice. The classified lines are checkpointed because both writes read
    them.
    """
    classified = materialize(classify_lines(log_lines))
    rejected = quarantined_lines(classified)
    earlier = stored_rows(spark, f"{store}/quarantine", rejected.schema)
    materialize(rejected.join(earlier.select("file_name", "line_no").distinct(), ["file_name", "line_no"], "left_anti")
                ).select(*rejected.columns).write.mode("append").parquet(f"{store}/quarantine")
    base = activity.select(*schemas.ACTIVITY_COLUMNS)
    inserted = stored_rows(spark, f"{store}/inserted_events", schemas.ACTIVITY_SCHEMA)
    materialize(new_events(base.unionByName(inserted), valid_events(classified))).write.mode("append").parquet(f"{store}/inserted_events")
    return base.unionByName(spark.read.schema(schemas.ACTIVITY_SCHEMA).parquet(f"{store}/inserted_events"))


def ingest_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log with the unseen valid events of the late exports appended.

    Each run starts a store of its own; :func:`load_export_lines` takes one that
    is kept from load to load."""
    return load_export_lines(
        spark,
        read_table(spark, folder, "activity"),
        read_log_lines(spark, folder),
        fresh_output_path(spark, "ingest"),
    )


def quarantined_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines the log load rejects, with the reason."""
    return quarantined_lines(classify_lines(read_log_lines(spark, folder)))


def export_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the late exports accounted for, per file."""
    classified = materialize(classify_lines(read_log_lines(spark, folder)))
    return load_report(read_table(spark, folder, "activity"), classified)


def features_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled features (nulls kept) computed from the log after the late
    exports are merged; written to the shared output folder."""
    t = load_inputs(spark, folder)
    merged = ingest_log_lines(spark, folder)
    features = build_features(t.labelled_pairs, t.profiles, merged, missing="keep")
    return published(features, "features_after_ingest", folder_key(folder))


def activity_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_activity(read_table(spark, folder, "activity"))


def activity_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.activity_validation_report(read_table(spark, folder, "activity"))


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    names = ["activity", "profiles", "labelled_pairs", "candidate_pairs"]
    return profiling.table_shapes({n: read_as_stored(spark, folder, n) for n in names})


def activity_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(read_table(spark, folder, "activity"))


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(read_table(spark, folder, "profiles"))


def profile_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_key_duplicates(read_table(spark, folder, "profiles"))


def profiles_clean_constant(spark: SparkSession, folder: str) -> DataFrame:
    return clean_profiles(read_table(spark, folder, "profiles"), "constant")


def profiles_impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    return clean_profiles(read_table(spark, folder, "profiles"), "mode")


def profiles_impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_profiles(read_table(spark, folder, "profiles"), "mean")


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.label_balance(read_table(spark, folder, "labelled_pairs"))


def pair_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = load_inputs(spark, folder)
    return profiling.pair_coverage(
        {"labelled_pairs": t.labelled_pairs, "candidate_pairs": t.candidates}, t.activity, t.profiles
    )


def holdout_split_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """55% test split of the labelled pairs, seed 10."""
    pairs = read_table(spark, folder, "labelled_pairs")
    return holdout_split(pairs, PAIR_KEYS, 0.55, 10).select("pair_seq", "side")


def holdout_split_stack(spark: SparkSession, folder: str) -> DataFrame:
    """20% test split of the labelled pairs, seed 10."""
    pairs = read_table(spark, folder, "labelled_pairs")
    return holdout_split(pairs, PAIR_KEYS, 0.20, 10).select("pair_seq", "side")


def stacking_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Base / meta / test split of the labelled pairs (about 56 / 24 / 20)."""
    pairs = read_table(spark, folder, "labelled_pairs")
    return stacking_split(pairs, PAIR_KEYS).select("pair_seq", "side")


def stratified_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three class-balanced folds of the labelled pairs."""
    pairs = read_table(spark, folder, "labelled_pairs")
    return stratified_folds(pairs, PAIR_KEYS).select("pair_seq", "label", "fold")


def write_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the filled labelled and candidate feature tables (replacing any
    earlier ones) and report the rows written."""
    t = load_inputs(spark, folder)
    tables = {
        "labelled_features": build_features(t.labelled_pairs, t.profiles, t.activity, missing="ffill"),
        "candidate_features": build_features(t.candidates, t.profiles, t.activity, missing="ffill"),
    }
    counts = []
    for name, df in tables.items():
        counts.append(published(df, "feature_tables", folder_key(folder), name).agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint")))
    return counts[0].unionByName(counts[1])



FEATURES_AFTER_INGEST_SQL = features_keep_sql("(" + INGEST_LOG_LINES_SQL + ")")


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log exported as CSV and read back with its types: the
    text path by which CSV exports of the inputs are loaded."""
    target = fresh_output_path(spark, "csv", "activity")
    write_csv_table(read_table(spark, folder, "activity"), target)
    return read_csv_table(spark, target, schemas.ACTIVITY_SCHEMA)


CSV_ROUNDTRIP_SQL = "SELECT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM activity"
