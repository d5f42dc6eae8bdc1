"""A hand-worked example of the feature rules: null keys, null items, unknown
action codes, pairs without activity or profile, and forward fill. The rows
are made up for the test."""

import pytest

from rebuy import schemas
from rebuy.operators.aggregates import merchant_action_counts
from rebuy.operators.cleaning import clean_profiles
from rebuy.plans.features import build_features

ACTIVITY = [
    (1, 1, 100, 7, 10, None, 1101, 0),
    (2, 1, 100, 7, 10, 5, 1101, 0),
    (3, 1, 101, 7, 10, None, 1111, 2),
    (4, 1, 102, 8, 10, 6, 1111, 3),
    (5, 2, 100, 7, 10, None, 1102, 1),
    (6, 2, None, 8, 10, 5, 1103, 0),
    (7, 2, 200, 9, 20, 4, 1103, 9),
    (8, 3, None, None, 20, 4, 1104, None),
    (9, 3, 201, 9, None, 4, 1105, 2),
    (10, None, 201, 9, 20, 4, 1105, 2),
]
PROFILES = [(1, 3, 0), (2, 0, 2), (3, None, 1), (5, 3, None), (6, 6, 1)]
PAIRS = [(1, 5, 10, 0), (2, 1, 10, 1), (3, 4, 10, 0), (4, 2, 10, 0), (5, 2, 20, 1), (6, 3, 20, 0)]

N = None
KEEP = [
    (1, 3, -1, N, N, N, N, N, N, N, N),
    (2, 3, 0, 4, 3, 2, 2, 2, 0, 1, 1),
    (3, N, N, N, N, N, N, N, N, N, N),
    (4, -1, -1, 1, 1, 2, 2, 0, 1, 0, 0),
    (5, -1, -1, 1, 1, 1, 1, 0, 0, 0, 0),
    (6, -1, 1, 0, N, N, 1, N, N, N, N),
]
FFILL = [
    (1, 3, -1, N, N, N, N, N, N, N, N),
    (2, 3, 0, 4, 3, 2, 2, 2, 0, 1, 1),
    (3, 3, 0, 4, 3, 2, 2, 2, 0, 1, 1),
    (4, -1, -1, 1, 1, 2, 2, 0, 1, 0, 0),
    (5, -1, -1, 1, 1, 1, 1, 0, 0, 0, 0),
    (6, -1, 1, 0, 1, 1, 1, 0, 0, 0, 0),
]
LOG_FFILL = [
    (1, 3, -1, N, N, N, N, N, N, N, N),
    (2, 3, 0, 4, 3, 2, 2, 2, 0, 1, 1),
    (3, 3, 0, 4, 3, 2, 2, 2, 0, 1, 1),
    (4, -1, -1, 2, 1, 2, 2, 1, 1, 0, 0),
    (5, -1, -1, 1, 1, 1, 1, 0, 0, 0, 0),
    (6, -1, 1, 3, 2, 1, 2, 0, 0, 2, 0),
]


@pytest.fixture(scope="module")
def tables(spark):
    activity = spark.createDataFrame(ACTIVITY, schemas.ACTIVITY_SCHEMA)
    profiles = spark.createDataFrame(PROFILES, schemas.PROFILE_SCHEMA)
    pairs = spark.createDataFrame(PAIRS, schemas.LABELLED_PAIRS_SCHEMA)
    return activity, profiles, pairs


def _feature_rows(df):
    return sorted(tuple(r[c] for c in ["pair_seq"] + schemas.FEATURES) for r in df.collect())


@pytest.mark.parametrize(
    "missing,fill_log,expected", [("keep", False, KEEP), ("ffill", False, FFILL), ("ffill", True, LOG_FFILL)]
)
def test_features(spark, tables, missing, fill_log, expected):
    activity, profiles, pairs = tables
    got = build_features(pairs, profiles, activity, missing=missing, fill_log=fill_log)
    assert got.columns == ["pair_seq", "user_id", "merchant_id", "label"] + schemas.FEATURES
    assert _feature_rows(got) == expected


def test_zero_fill_has_no_nulls(spark, tables):
    activity, profiles, pairs = tables
    rows = build_features(pairs, profiles, activity, missing="zero").collect()
    assert all(r[c] is not None for r in rows for c in schemas.FEATURES)
    by_seq = {r["pair_seq"]: r for r in rows}
    assert by_seq[3]["age_range"] == -1 and by_seq[3]["total_logs"] == 0


def test_merchant_action_counts(spark, tables):
    activity, _, _ = tables
    got = sorted(tuple(r) for r in merchant_action_counts(activity).collect())
    assert got == [(10, 0, 3), (10, 1, 1), (10, 2, 1), (10, 3, 1), (20, 2, 0), (20, 9, 1)]


def test_mode_and_mean_imputation(spark, tables):
    _, profiles, _ = tables
    mode = {r["user_id"]: (r["age_range"], r["gender"]) for r in clean_profiles(profiles, "mode").collect()}
    assert mode[2] == (3, 1) and mode[3] == (3, 1) and mode[5] == (3, 1)
    mean = {r["user_id"]: (r["age_range"], r["gender"]) for r in clean_profiles(profiles, "mean").collect()}
    assert mean[2][0] == pytest.approx(4.0) and mean[2][1] == pytest.approx(2 / 3)


def test_duplicate_profiles_fan_out(spark, tables):
    activity, profiles, pairs = tables
    doubled = profiles.unionByName(spark.createDataFrame([(1, 5, 1)], schemas.PROFILE_SCHEMA))
    rows = build_features(pairs, doubled, activity, missing="ffill").where("pair_seq = 2").collect()
    assert sorted((r["age_range"], r["gender"]) for r in rows) == [(3, 0), (5, 1)]
    assert {r["total_logs"] for r in rows} == {4}


def test_preview_is_a_top_n_report(spark, tables):
    from rebuy.operators.profiling import preview

    _, _, pairs = tables
    assert [r["pair_seq"] for r in preview(pairs, "pair_seq", 3).collect()] == [1, 2, 3]
