"""Per-merchant and per-pair aggregates over the activity log.

A "pair" is a (user_id, seller_id) combination among events where both keys
are non-null; events with a null key count for no pair. Counts of events
count rows with a non-null ``item_id``, so a pair can count 0. Distinct
counts are null, not 0, for a pair with no non-null value of the column, so
that a left join of the features gives null exactly where the pair lacks
the data.

``pair_activity_features`` computes all eight features in one aggregate
over one scan: Spark plans the three distinct counts with an ``Expand``
whose partial aggregation removes repeated (pair, value) rows before the
shuffle, so a hot pair's values are spread over many tasks and collapse to
one row per task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy import schemas
from rebuy.functions.columns import null_if_zero


def keyed_events(activity: DataFrame) -> DataFrame:
    """Events that belong to a pair: user and merchant both known."""
    return activity.where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())


def merchant_action_counts(activity: DataFrame) -> DataFrame:
    """Events with a known shopper per merchant and action code.

    Groups are (seller_id, action_type) with both non-null; ``count`` counts
    rows with a non-null user_id, so it can be 0. Unknown action codes get
    their own groups.
    """
    return (
        activity.where(F.col("seller_id").isNotNull() & F.col("action_type").isNotNull())
        .groupBy("seller_id", "action_type")
        .agg(F.count("user_id").alias("count"))
    )


def pair_total_logs(activity: DataFrame) -> DataFrame:
    """Events naming an item, per pair."""
    return (
        keyed_events(activity)
        .groupBy("user_id", F.col("seller_id").alias("merchant_id"))
        .agg(F.count("item_id").alias("total_logs"))
    )


def pair_values(activity: DataFrame, kinds: tuple[str, ...] = ("item_id", "cat_id", "time_stamp")) -> DataFrame:
    """Distinct (pair, kind, value) rows for the distinct-count features."""
    stacked = keyed_events(activity).select(
        "user_id",
        F.col("seller_id").alias("merchant_id"),
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("value")) for k in kinds])
        ).alias("kv"),
    )
    return (
        stacked.select("user_id", "merchant_id", "kv.kind", "kv.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def _pair_distinct(activity: DataFrame, column: str, name: str) -> DataFrame:
    return (
        keyed_events(activity)
        .where(F.col(column).isNotNull())
        .groupBy("user_id", F.col("seller_id").alias("merchant_id"))
        .agg(F.count_distinct(column).alias(name))
    )


def pair_unique_items(activity: DataFrame) -> DataFrame:
    """Distinct items per pair; pairs without a known item are absent."""
    return _pair_distinct(activity, "item_id", "unique_item_ids")


def pair_categories(activity: DataFrame) -> DataFrame:
    """Distinct categories per pair; pairs without a known category are absent."""
    return _pair_distinct(activity, "cat_id", "categories")


def pair_browse_days(activity: DataFrame) -> DataFrame:
    """Distinct day tokens per pair, invalid tokens included."""
    return _pair_distinct(activity, "time_stamp", "browse_days")


def pair_action_counts(activity: DataFrame) -> DataFrame:
    """Long form: events naming an item per pair and action code."""
    return (
        keyed_events(activity)
        .where(F.col("action_type").isNotNull())
        .groupBy("user_id", F.col("seller_id").alias("merchant_id"), "action_type")
        .agg(F.count("item_id").alias("times"))
    )


def _action_columns() -> list:
    return [
        F.count(F.when(F.col("action_type") == code, F.col("item_id"))).alias(name)
        for name, code in schemas.ACTION_CODES.items()
    ]


def pair_action_pivot(activity: DataFrame) -> DataFrame:
    """Click, cart, purchase and favourite counts per pair as four columns.

    Pairs appear when they have at least one known action code; codes outside
    0..3 count in no column.
    """
    return (
        keyed_events(activity)
        .where(F.col("action_type").isNotNull())
        .groupBy("user_id", F.col("seller_id").alias("merchant_id"))
        .agg(*_action_columns())
    )


def pair_activity_features(activity: DataFrame) -> DataFrame:
    """The eight activity features of every pair, in one aggregate."""
    has_action = F.count("action_type") > 0
    aggs = [F.count("item_id").alias("total_logs")]
    for name, column in schemas.DISTINCT_FEATURES.items():
        aggs.append(null_if_zero(F.count_distinct(column)).alias(name))
    aggs.append(has_action.alias("__has_action"))
    aggs.extend(_action_columns())
    grouped = keyed_events(activity).groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(*aggs)
    return grouped.select(
        "user_id",
        "merchant_id",
        *schemas.ACTIVITY_FEATURES[:4],
        *[F.when(F.col("__has_action"), F.col(n)).alias(n) for n in schemas.ACTIVITY_FEATURES[4:]],
    )


def approx_pair_distinct_counts(activity: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Bounded-memory estimates of each pair's distinct items, categories and days.

    Uses Theta sketches: a sketch is exact while a pair has fewer distinct
    values than its nominal size (2**lg_nominal_entries, 16,384 by default),
    and beyond that its relative standard error is about
    1/sqrt(2**lg_nominal_entries), under 1%. Sketches merge map-side, so the
    memory per pair is bounded however many events it has.
    """
    aggs = []
    for name, column in schemas.DISTINCT_FEATURES.items():
        sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg({column}, {lg_nominal_entries}))")
        aggs.append(null_if_zero(sketch).cast("double").alias(name))
    return keyed_events(activity).groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(*aggs)


MERCHANT_ACTION_COUNTS_SQL = """
SELECT seller_id, action_type, count(user_id) AS count
FROM activity
WHERE seller_id IS NOT NULL AND action_type IS NOT NULL
GROUP BY seller_id, action_type
"""

PAIR_TOTAL_LOGS_SQL = """
SELECT user_id, seller_id AS merchant_id, count(item_id) AS total_logs
FROM activity WHERE user_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY user_id, seller_id
"""

PAIR_VALUES_SQL = """
SELECT DISTINCT user_id, seller_id AS merchant_id, 'item_id' AS kind, CAST(item_id AS BIGINT) AS value
FROM activity WHERE user_id IS NOT NULL AND seller_id IS NOT NULL AND item_id IS NOT NULL
UNION
SELECT DISTINCT user_id, seller_id, 'cat_id', CAST(cat_id AS BIGINT)
FROM activity WHERE user_id IS NOT NULL AND seller_id IS NOT NULL AND cat_id IS NOT NULL
UNION
SELECT DISTINCT user_id, seller_id, 'time_stamp', CAST(time_stamp AS BIGINT)
FROM activity WHERE user_id IS NOT NULL AND seller_id IS NOT NULL AND time_stamp IS NOT NULL
"""

PAIR_UNIQUE_ITEMS_SQL = """
SELECT user_id, seller_id AS merchant_id, count(DISTINCT item_id) AS unique_item_ids
FROM activity
WHERE user_id IS NOT NULL AND seller_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, seller_id
"""

PAIR_CATEGORIES_SQL = """
SELECT user_id, seller_id AS merchant_id, count(DISTINCT cat_id) AS categories
FROM activity
WHERE user_id IS NOT NULL AND seller_id IS NOT NULL AND cat_id IS NOT NULL
GROUP BY user_id, seller_id
"""

PAIR_BROWSE_DAYS_SQL = """
SELECT user_id, seller_id AS merchant_id, count(DISTINCT time_stamp) AS browse_days
FROM activity
WHERE user_id IS NOT NULL AND seller_id IS NOT NULL AND time_stamp IS NOT NULL
GROUP BY user_id, seller_id
"""

PAIR_ACTION_COUNTS_SQL = """
SELECT user_id, seller_id AS merchant_id, action_type, count(item_id) AS times
FROM activity
WHERE user_id IS NOT NULL AND seller_id IS NOT NULL AND action_type IS NOT NULL
GROUP BY user_id, seller_id, action_type
"""

PAIR_ACTION_PIVOT_SQL = """
SELECT user_id, seller_id AS merchant_id,
       count(item_id) FILTER (WHERE action_type = 0) AS one_clicks,
       count(item_id) FILTER (WHERE action_type = 1) AS shopping_carts,
       count(item_id) FILTER (WHERE action_type = 2) AS purchase_times,
       count(item_id) FILTER (WHERE action_type = 3) AS favourite_times
FROM activity
WHERE user_id IS NOT NULL AND seller_id IS NOT NULL AND action_type IS NOT NULL
GROUP BY user_id, seller_id
"""

PAIR_ACTIVITY_FEATURES_SQL = """
SELECT user_id, seller_id AS merchant_id,
       count(item_id) AS total_logs,
       nullif(count(DISTINCT item_id), 0) AS unique_item_ids,
       nullif(count(DISTINCT cat_id), 0) AS categories,
       nullif(count(DISTINCT time_stamp), 0) AS browse_days,
       CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 0) END AS one_clicks,
       CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 1) END AS shopping_carts,
       CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 2) END AS purchase_times,
       CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 3) END AS favourite_times
FROM activity
WHERE user_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY user_id, seller_id
"""
