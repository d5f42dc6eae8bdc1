"""Table profiles: shapes, null counts, domain checks, key duplicates,
label balance and pair coverage.

Each report is a single aggregate (map-side combined) followed by an
``unpivot`` into one row per column, so a report over any table size costs
one scan and returns a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.columns import is_calendar_day_token

VALID_ACTIONS = [0, 1, 2, 3]


def _unpivot_counts(row: DataFrame, cols: list[str], value_name: str) -> DataFrame:
    return row.unpivot([], cols, "column_name", value_name)


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, n_null."""
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot_counts(counts, cols, "n_null").select(
        "column_name", F.col("n_null").cast("bigint").alias("n_null")
    )


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, n_rows, n_cols."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
    )


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [table_shape(df, name) for name, df in tables.items()])


def activity_validation_report(activity: DataFrame) -> DataFrame:
    """Per activity column: rows, nulls, and values outside the column's domain.

    Out of domain: action codes other than 0..3, and day tokens that are not
    month*100+day of a calendar day (February 29 allowed). Other columns have
    no domain rule.
    """
    cols = activity.columns
    domain = {
        "action_type": F.col("action_type").isNotNull() & ~F.col("action_type").isin(VALID_ACTIONS),
        "time_stamp": F.col("time_stamp").isNotNull() & ~is_calendar_day_token(F.col("time_stamp")),
    }
    aggs = [F.count(F.lit(1)).alias("__n_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        aggs.append(F.count_if(domain[c]).alias(f"ood__{c}") if c in domain else F.lit(0).cast("bigint").alias(f"ood__{c}"))
    row = activity.agg(*aggs)
    per_column = row.select(
        "__n_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("n_null"),
                               F.col(f"ood__{c}").alias("n_out_of_domain")) for c in cols])
        ).alias("r"),
    )
    return per_column.select(
        "r.column_name",
        F.col("__n_rows").cast("bigint").alias("n_rows"),
        F.col("r.n_null").cast("bigint").alias("n_null"),
        F.col("r.n_out_of_domain").cast("bigint").alias("n_out_of_domain"),
    )


def profile_key_duplicates(profiles: DataFrame) -> DataFrame:
    """Users with two or more profile rows: row count and distinct code versions."""
    return (
        profiles.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("age_range", "gender")).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
    )


def label_balance(pairs: DataFrame) -> DataFrame:
    """Share of positive labels and the majority-class accuracy."""
    counts = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    )
    rate = F.try_divide("n_positive", "n_pairs")
    return counts.select(
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
        F.col("n_positive").cast("bigint").alias("n_positive"),
        rate.alias("positive_rate"),
        F.greatest(rate, 1 - rate).alias("majority_rate"),
    )


def pair_coverage(pair_tables: dict[str, DataFrame], activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per pair table: rows, rows without any activity, rows without a profile.

    The pair tables are stacked first, so the log is reduced once to its
    distinct keyed pairs (partial aggregation before the shuffle) and the
    profiles once to distinct users; both left joins keep every pair row
    exactly once.
    """
    active = (
        activity.where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())
        .select(F.col("user_id").alias("__a_user"), F.col("seller_id").alias("__a_merchant"))
        .distinct()
        .withColumn("__active", F.lit(True))
    )
    profiled = profiles.select(F.col("user_id").alias("__p_user")).distinct().withColumn("__profiled", F.lit(True))
    stacked = reduce(
        DataFrame.unionByName,
        [pairs.select(F.lit(name).alias("table_name"), "user_id", "merchant_id") for name, pairs in pair_tables.items()],
    )
    with_act = stacked.join(
        active, (F.col("user_id") == F.col("__a_user")) & (F.col("merchant_id") == F.col("__a_merchant")), "left"
    )
    with_both = with_act.join(profiled, F.col("user_id") == F.col("__p_user"), "left")
    counts = with_both.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("__active").isNull()).alias("n_without_activity"),
        F.count_if(F.col("__profiled").isNull()).alias("n_without_profile"),
    )
    # An empty pair table still gets its row of zeros.
    names = stacked.sparkSession.createDataFrame([(n,) for n in pair_tables], "table_name STRING")
    measures = ["n_pairs", "n_without_activity", "n_without_profile"]
    return names.join(F.broadcast(counts), "table_name", "left").select(
        "table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in measures]
    )


def feature_drift(labelled: DataFrame, candidates: DataFrame, features: list[str]) -> DataFrame:
    """How far each feature's distribution differs between two tables.

    ``distance`` is the largest difference between the shares of both sides'
    non-null values that are at most v, over all v. Rows are counted per
    distinct value first, so what is sorted is as long as the value range. A side
    without rows, or without values, has null where it would be divided by.
    """
    sides = labelled.select(F.lit(1).alias("a"), F.lit(0).alias("b"), *features).unionByName(candidates.select(F.lit(0).alias("a"), F.lit(1).alias("b"), *features))
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("value")) for f in features)))
    counted = sides.select("a", "b", values.alias("v")).groupBy("v.feature", "v.value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    filled, whole = F.col("value").isNotNull(), Window.partitionBy("feature")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda side: F.try_divide(F.sum(F.when(filled, F.col(side))).over(upto), F.sum(F.when(filled, F.col(side))).over(whole))
    steps = counted.withColumn("gap", F.abs(share("a") - share("b")))
    null_rate = lambda side: F.try_divide(F.sum(F.when(filled, 0).otherwise(F.col(side))), F.sum(side))
    mean = lambda side: F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(F.when(filled, F.col(side))))
    report = steps.groupBy("feature").agg(
        null_rate("a").alias("null_rate_labelled"), null_rate("b").alias("null_rate_candidates"),
        mean("a").alias("mean_labelled"), mean("b").alias("mean_candidates"), F.max("gap").alias("distance"))
    return labelled.sparkSession.createDataFrame([(f,) for f in features], "feature string").join(report, "feature", "left")


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n report)."""
    return df.orderBy(order_by).limit(n)


def _null_count_sql(table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS n_null FROM {table}" for c in cols
    )


ACTIVITY_NULL_COUNTS_SQL = _null_count_sql(
    "activity", ["log_seq", "user_id", "item_id", "cat_id", "seller_id", "brand_id", "time_stamp", "action_type"]
)

PROFILE_NULL_COUNTS_SQL = _null_count_sql("profiles", ["user_id", "age_range", "gender"])

TABLE_SHAPES_SQL = """
SELECT 'activity' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(8 AS INTEGER) AS n_cols FROM activity
UNION ALL SELECT 'profiles', CAST(count(*) AS BIGINT), CAST(3 AS INTEGER) FROM profiles
UNION ALL SELECT 'labelled_pairs', CAST(count(*) AS BIGINT), CAST(4 AS INTEGER) FROM labelled_pairs
UNION ALL SELECT 'candidate_pairs', CAST(count(*) AS BIGINT), CAST(4 AS INTEGER) FROM candidate_pairs
"""

_DAY_OK = """(time_stamp // 100 BETWEEN 1 AND 12 AND time_stamp % 100 >= 1 AND time_stamp % 100 <=
  CASE time_stamp // 100 WHEN 2 THEN 29 WHEN 4 THEN 30 WHEN 6 THEN 30 WHEN 9 THEN 30 WHEN 11 THEN 30 ELSE 31 END)"""

ACTIVITY_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_null, "
    + (
        "CAST(count(*) FILTER (WHERE action_type IS NOT NULL AND action_type NOT IN (0, 1, 2, 3)) AS BIGINT)"
        if c == "action_type"
        else f"CAST(count(*) FILTER (WHERE time_stamp IS NOT NULL AND time_stamp >= 0 AND NOT {_DAY_OK} "
        f"OR time_stamp < 0) AS BIGINT)"
        if c == "time_stamp"
        else "CAST(0 AS BIGINT)"
    )
    + " AS n_out_of_domain FROM activity"
    for c in ["log_seq", "user_id", "item_id", "cat_id", "seller_id", "brand_id", "time_stamp", "action_type"]
)

PROFILE_KEY_DUPLICATES_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (coalesce(CAST(age_range AS VARCHAR), '~'), coalesce(CAST(gender AS VARCHAR), '~'))) AS BIGINT)
         AS n_versions
FROM profiles GROUP BY user_id HAVING count(*) > 1
"""

LABEL_BALANCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
       count(*) FILTER (WHERE label = 1) / count(*) AS positive_rate,
       greatest(count(*) FILTER (WHERE label = 1) / count(*), 1 - count(*) FILTER (WHERE label = 1) / count(*))
         AS majority_rate
FROM labelled_pairs
"""

PAIR_COVERAGE_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, seller_id FROM activity WHERE user_id IS NOT NULL AND seller_id IS NOT NULL
), users AS (SELECT DISTINCT user_id FROM profiles)
SELECT 'labelled_pairs' AS table_name, CAST(count(*) AS BIGINT) AS n_pairs,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.user_id = p.user_id
                                          AND a.seller_id = p.merchant_id)) AS BIGINT) AS n_without_activity,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id)) AS BIGINT)
    AS n_without_profile
FROM labelled_pairs p
UNION ALL
SELECT 'candidate_pairs', CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.user_id = p.user_id
                                          AND a.seller_id = p.merchant_id)) AS BIGINT),
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id)) AS BIGINT)
FROM candidate_pairs p
"""
