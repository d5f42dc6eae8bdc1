"""Column names, codes and schemas of the input and feature tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The activity log, in stored column order.
ACTIVITY_COLUMNS = [
    "log_seq",
    "user_id",
    "item_id",
    "cat_id",
    "seller_id",
    "brand_id",
    "time_stamp",
    "action_type",
]

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("log_seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("cat_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("time_stamp", T.IntegerType()),
        T.StructField("action_type", T.IntegerType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age_range", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

LABELLED_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("pair_seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

CANDIDATE_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("pair_seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Activity columns stored as 32-bit integers; the rest are 64-bit.
INT_ACTIVITY_COLUMNS = {"time_stamp", "action_type"}

# Action codes: 0 click, 1 add to cart, 2 purchase, 3 favourite.
ACTION_CODES = {"one_clicks": 0, "shopping_carts": 1, "purchase_times": 2, "favourite_times": 3}

# Profile codes that mean "unknown".
UNKNOWN_AGE = 0
UNKNOWN_GENDER = 2
# The constant that marks a cleaned unknown profile code.
UNKNOWN_FILL = -1

PAIR_KEYS = ["user_id", "merchant_id"]

PROFILE_FEATURES = ["age_range", "gender"]

# The eight per-pair activity features, in feature-table order.
ACTIVITY_FEATURES = [
    "total_logs",
    "unique_item_ids",
    "categories",
    "browse_days",
    "one_clicks",
    "shopping_carts",
    "purchase_times",
    "favourite_times",
]

# All ten features in positional order; importances and selection masks
# refer to these positions.
FEATURES = PROFILE_FEATURES + ACTIVITY_FEATURES

DISTINCT_FEATURES = {"unique_item_ids": "item_id", "categories": "cat_id", "browse_days": "time_stamp"}
