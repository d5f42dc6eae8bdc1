"""Each table job against its SQL, run by DuckDB over the same Parquet files,
at sf0.01 and on the odd copy (nulls, repeated rows and keys)."""

import pytest

from table_checks import assert_same_rows, duck_for, sf_dir
from rebuy.operators import aggregates, cleaning, ingest, joins, profiling, splits
from rebuy.plans import feature_jobs, features, stream_jobs, table_jobs
from rebuy.sources import export_lines

CASES = {
    "features_keep": (feature_jobs.features_keep, features.FEATURES_KEEP_SQL),
    "features_ffill": (feature_jobs.features_ffill, features.FEATURES_FFILL_SQL),
    "features_zero": (feature_jobs.features_zero, features.FEATURES_ZERO_SQL),
    "forward_fill_log": (feature_jobs.forward_fill_log, features.FORWARD_FILL_LOG_SQL),
    "features_log_ffill": (feature_jobs.features_log_ffill, features.FEATURES_LOG_FFILL_SQL),
    "features_mode_profile": (feature_jobs.features_mode_profile, features.FEATURES_MODE_PROFILE_SQL),
    "features_mean_profile": (feature_jobs.features_mean_profile, features.FEATURES_MEAN_PROFILE_SQL),
    "candidate_features": (feature_jobs.candidate_features, features.CANDIDATE_FEATURES_SQL),
    "feature_null_counts": (feature_jobs.feature_null_counts, features.FEATURE_NULL_COUNTS_SQL),
    "candidate_feature_drift": (feature_jobs.candidate_feature_drift, features.CANDIDATE_FEATURE_DRIFT_SQL),
    "preview_features": (feature_jobs.preview_features, features.PREVIEW_FEATURES_SQL),
    "feature_matrix": (feature_jobs.feature_matrix_job, features.FEATURE_MATRIX_SQL),
    "attach_profile": (feature_jobs.attach_profile_job, joins.ATTACH_PROFILE_SQL),
    "merchant_action_counts": (feature_jobs.merchant_action_counts, aggregates.MERCHANT_ACTION_COUNTS_SQL),
    "pair_total_logs": (feature_jobs.pair_total_logs, aggregates.PAIR_TOTAL_LOGS_SQL),
    "pair_distinct_values": (feature_jobs.pair_distinct_values, aggregates.PAIR_VALUES_SQL),
    "pair_unique_items": (feature_jobs.pair_unique_items, aggregates.PAIR_UNIQUE_ITEMS_SQL),
    "pair_categories": (feature_jobs.pair_categories, aggregates.PAIR_CATEGORIES_SQL),
    "pair_browse_days": (feature_jobs.pair_browse_days, aggregates.PAIR_BROWSE_DAYS_SQL),
    "pair_action_counts": (feature_jobs.pair_action_counts, aggregates.PAIR_ACTION_COUNTS_SQL),
    "pair_action_pivot": (feature_jobs.pair_action_pivot, aggregates.PAIR_ACTION_PIVOT_SQL),
    "pair_activity_features": (feature_jobs.pair_activity_features, aggregates.PAIR_ACTIVITY_FEATURES_SQL),
    "quarantined_log_lines": (table_jobs.quarantined_log_lines, export_lines.QUARANTINED_LOG_LINES_SQL),
    "ingest_log_lines": (table_jobs.ingest_log_lines, export_lines.INGEST_LOG_LINES_SQL),
    "export_load_report": (table_jobs.export_load_report, export_lines.EXPORT_LOAD_REPORT_SQL),
    "stream_quarantined_log_lines": (stream_jobs.stream_quarantined_log_lines, export_lines.QUARANTINED_LOG_LINES_SQL),
    "activity_dedupe": (table_jobs.activity_dedupe, ingest.ACTIVITY_DEDUPE_SQL),
    "activity_validation_report": (table_jobs.activity_validation_report, profiling.ACTIVITY_VALIDATION_REPORT_SQL),
    "table_shapes": (table_jobs.table_shapes, profiling.TABLE_SHAPES_SQL),
    "activity_null_counts": (table_jobs.activity_null_counts, profiling.ACTIVITY_NULL_COUNTS_SQL),
    "profile_null_counts": (table_jobs.profile_null_counts, profiling.PROFILE_NULL_COUNTS_SQL),
    "profile_key_duplicates": (table_jobs.profile_key_duplicates, profiling.PROFILE_KEY_DUPLICATES_SQL),
    "profiles_clean_constant": (table_jobs.profiles_clean_constant, cleaning.PROFILES_CLEAN_CONSTANT_SQL),
    "profiles_impute_mode": (table_jobs.profiles_impute_mode, cleaning.PROFILES_IMPUTE_MODE_SQL),
    "profiles_impute_mean": (table_jobs.profiles_impute_mean, cleaning.PROFILES_IMPUTE_MEAN_SQL),
    "label_balance": (table_jobs.label_balance, profiling.LABEL_BALANCE_SQL),
    "pair_coverage": (table_jobs.pair_coverage, profiling.PAIR_COVERAGE_SQL),
    "holdout_split_boosting": (table_jobs.holdout_split_boosting, splits.HOLDOUT_SPLIT_BOOSTING_SQL),
    "holdout_split_stack": (table_jobs.holdout_split_stack, splits.HOLDOUT_SPLIT_STACK_SQL),
    "stacking_split": (table_jobs.stacking_split_job, splits.STACKING_SPLIT_SQL),
    "stratified_folds": (table_jobs.stratified_folds_job, splits.STRATIFIED_FOLDS_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = sf_dir(request.param)
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    folder, con = scale
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), con, sql)
