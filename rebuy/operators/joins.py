"""Left joins that attach profiles and activity features to pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy import schemas


def attach_profile(pairs: DataFrame, clean_profiles: DataFrame) -> DataFrame:
    """Add age_range and gender to each pair row.

    A user with k profile rows yields k rows per pair; a user without a
    profile yields one row with null codes. Clean the profiles first, so
    that a missing profile stays distinguishable (null) from an unknown
    code (-1).
    """
    profile = clean_profiles.select("user_id", *schemas.PROFILE_FEATURES)
    joined = pairs.join(profile, "user_id", "left")
    return joined.select(*pairs.columns, *schemas.PROFILE_FEATURES)


def attach_activity(pairs: DataFrame, pair_features: DataFrame) -> DataFrame:
    """Add the eight activity features of each row's (user_id, merchant_id).

    Pairs absent from the log get nulls. The features are keyed by pair, so
    the join cannot fan out; the aggregate's hash partitioning on the pair
    key is reused by the sort-merge join, and only the pair rows move.
    """
    feats = pair_features.select(
        F.col("user_id").alias("__f_user"), F.col("merchant_id").alias("__f_merchant"), *schemas.ACTIVITY_FEATURES
    )
    cond = (F.col("user_id") == F.col("__f_user")) & (F.col("merchant_id") == F.col("__f_merchant"))
    joined = pairs.join(feats, cond, "left")
    return joined.select(*pairs.columns, *schemas.ACTIVITY_FEATURES)


ATTACH_PROFILE_SQL = """
SELECT l.pair_seq, l.user_id, l.merchant_id, l.label, p.age_range, p.gender
FROM labelled_pairs l
LEFT JOIN (
  SELECT user_id,
         CAST(CASE WHEN age_range IS NULL OR age_range = 0 THEN -1 ELSE age_range END AS INTEGER) AS age_range,
         CAST(CASE WHEN gender IS NULL OR gender = 2 THEN -1 ELSE gender END AS INTEGER) AS gender
  FROM profiles
) p ON l.user_id = p.user_id
"""
