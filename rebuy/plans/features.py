"""The per-pair feature table and the model input built from it.

``build_features`` cleans profiles, aggregates the log once per pair, and
left-joins both onto the pair table, keeping the pair table's rows (fanned
out only by repeated profile rows) and the positional column order: keys,
label (if present), then the ten features.

Missing-value rules (``missing``):

- ``'keep'``: leave nulls.
- ``'ffill'``: fill each feature column from the previous pair in
  ``pair_seq`` order, across users (the classic behaviour). This gives a
  pair with no activity the counts of an unrelated pair; it is kept for
  parity.
- ``'zero'`` (recommended): absent activity counts 0, an absent profile -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy import schemas
from rebuy.operators.aggregates import pair_activity_features
from rebuy.operators.cleaning import clean_profiles
from rebuy.operators.fill import forward_fill
from rebuy.operators.joins import attach_activity, attach_profile


def leftover_fill(features: DataFrame) -> DataFrame:
    """Nulls that no earlier row could fill: activity 0, profile -1."""
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(features.schema[c].dataType)) for c in schemas.ACTIVITY_FEATURES}
    fills.update(
        {c: F.coalesce(F.col(c), F.lit(schemas.UNKNOWN_FILL).cast(features.schema[c].dataType))
         for c in schemas.PROFILE_FEATURES}
    )
    return features.withColumns(fills)


def build_features(
    pairs: DataFrame,
    profiles: DataFrame,
    activity: DataFrame,
    missing: str = "keep",
    fill_log: bool = False,
    profile_fill: str = "constant",
) -> DataFrame:
    """The ten-feature table for a pair table (labelled or candidate).

    ``fill_log=True`` first fills the raw log forward in ``log_seq`` order,
    keys included, so an event with a missing key joins the pair of the event
    before it. ``profile_fill`` is ``'constant'`` (-1), ``'mode'`` or
    ``'mean'``; see :func:`rebuy.operators.cleaning.clean_profiles`.
    """
    pairs = pairs.drop("prob")
    log = forward_fill(activity, "log_seq") if fill_log else activity
    # Events of other pairs are dropped before the aggregate.
    keys = pairs.select("user_id", F.col("merchant_id").alias("seller_id")).distinct()
    log = log.join(keys, ["user_id", "seller_id"], "left_semi")
    with_profile = attach_profile(pairs, clean_profiles(profiles, profile_fill))
    features = attach_activity(with_profile, pair_activity_features(log))
    if missing == "keep":
        return features
    if missing == "zero":
        return leftover_fill(features)
    if missing == "ffill":
        return forward_fill(features, "pair_seq", schemas.FEATURES, cut_source=pairs.select("pair_seq"),
                            checkpoint_input=True)
    raise ValueError(f"unknown missing-value rule {missing!r}")


def feature_matrix(features: DataFrame) -> DataFrame:
    """Model input: pair_seq, label and an array of the ten features as doubles.

    Leftover nulls are filled first (activity 0, profile -1), so no element
    is null.
    """
    filled = leftover_fill(features)
    vector = F.array(*[F.col(c).cast("double") for c in schemas.FEATURES])
    return filled.select("pair_seq", "label", vector.alias("features"))


# SQL over the input tables, for checking the Spark plans.
PAIR_FEATURES_CTE = """
pf AS (
  SELECT user_id, seller_id AS merchant_id,
         count(item_id) AS total_logs,
         nullif(count(DISTINCT item_id), 0) AS unique_item_ids,
         nullif(count(DISTINCT cat_id), 0) AS categories,
         nullif(count(DISTINCT time_stamp), 0) AS browse_days,
         CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 0) END AS one_clicks,
         CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 1) END AS shopping_carts,
         CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 2) END AS purchase_times,
         CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 3) END AS favourite_times
  FROM {log}
  WHERE user_id IS NOT NULL AND seller_id IS NOT NULL
  GROUP BY user_id, seller_id
)"""

CLEAN_PROFILES_CTE = """
cp AS (
  SELECT user_id,
         CAST(CASE WHEN age_range IS NULL OR age_range = 0 THEN -1 ELSE age_range END AS INTEGER) AS age_range,
         CAST(CASE WHEN gender IS NULL OR gender = 2 THEN -1 ELSE gender END AS INTEGER) AS gender
  FROM profiles
)"""

_FEATURE_SELECT = """
SELECT l.pair_seq, l.user_id, l.merchant_id{label}, cp.age_range, cp.gender,
       pf.total_logs, pf.unique_item_ids, pf.categories, pf.browse_days,
       pf.one_clicks, pf.shopping_carts, pf.purchase_times, pf.favourite_times
FROM {pairs} l
LEFT JOIN cp ON l.user_id = cp.user_id
LEFT JOIN pf ON l.user_id = pf.user_id AND l.merchant_id = pf.merchant_id"""

_FFILL_FRAME = "OVER (ORDER BY pair_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _ffill_select(source: str, with_label: bool) -> str:
    keys = "pair_seq, user_id, merchant_id" + (", label" if with_label else "")
    filled = ",\n       ".join(f"last_value({c} IGNORE NULLS) {_FFILL_FRAME} AS {c}" for c in schemas.FEATURES)
    return f"SELECT {keys},\n       {filled}\nFROM {source}"


FEATURES_KEEP_SQL = (
    "WITH" + CLEAN_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log="activity")
    + _FEATURE_SELECT.format(label=", l.label", pairs="labelled_pairs")
)

FEATURES_FFILL_SQL = (
    "WITH" + CLEAN_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log="activity")
    + ", keep AS (" + _FEATURE_SELECT.format(label=", l.label", pairs="labelled_pairs") + ")\n"
    + _ffill_select("keep", True)
)

CANDIDATE_FEATURES_SQL = (
    "WITH" + CLEAN_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log="activity")
    + ", keep AS (" + _FEATURE_SELECT.format(label="", pairs="candidate_pairs") + ")\n"
    + _ffill_select("keep", False)
)

FEATURES_ZERO_SQL = (
    "WITH" + CLEAN_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log="activity")
    + ", keep AS (" + _FEATURE_SELECT.format(label=", l.label", pairs="labelled_pairs") + ")\n"
    + "SELECT pair_seq, user_id, merchant_id, label, "
    + "CAST(coalesce(age_range, -1) AS INTEGER) AS age_range, CAST(coalesce(gender, -1) AS INTEGER) AS gender, "
    + ", ".join(f"coalesce({c}, 0) AS {c}" for c in schemas.ACTIVITY_FEATURES)
    + " FROM keep"
)

_LOG_FFILL_FRAME = "OVER (ORDER BY log_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

FORWARD_FILL_LOG_SQL = (
    "SELECT log_seq, "
    + ", ".join(f"last_value({c} IGNORE NULLS) {_LOG_FFILL_FRAME} AS {c}" for c in schemas.ACTIVITY_COLUMNS[1:])
    + " FROM activity"
)

FEATURES_LOG_FFILL_SQL = (
    "WITH filled_log AS (" + FORWARD_FILL_LOG_SQL + "),"
    + CLEAN_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log="filled_log")
    + ", keep AS (" + _FEATURE_SELECT.format(label=", l.label", pairs="labelled_pairs") + ")\n"
    + _ffill_select("keep", True)
)

FEATURE_MATRIX_SQL = (
    "WITH ff AS (" + FEATURES_FFILL_SQL + ")\n"
    + "SELECT pair_seq, label, [" + ", ".join(
        [f"CAST(coalesce({c}, -1) AS DOUBLE)" for c in schemas.PROFILE_FEATURES]
        + [f"CAST(coalesce({c}, 0) AS DOUBLE)" for c in schemas.ACTIVITY_FEATURES]
    ) + "] AS features FROM ff"
)

FEATURE_NULL_COUNTS_SQL = (
    "WITH" + CLEAN_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log="activity")
    + ", keep AS (" + _FEATURE_SELECT.format(label=", l.label", pairs="labelled_pairs") + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS n_null FROM keep"
        for c in ["pair_seq", "user_id", "merchant_id", "label"] + schemas.FEATURES
    )
)

PREVIEW_FEATURES_SQL = (
    "WITH ff AS (" + FEATURES_FFILL_SQL + ")\n"
    + "SELECT * FROM ff WHERE pair_seq IN (SELECT pair_seq FROM labelled_pairs ORDER BY pair_seq LIMIT 5)"
)

_MODE_PROFILES_CTE = """
p0 AS (SELECT user_id, NULLIF(age_range, 0) AS age_range, NULLIF(gender, 2) AS gender FROM profiles),
age_mode AS (SELECT age_range AS m FROM p0 WHERE age_range IS NOT NULL
             GROUP BY age_range ORDER BY count(*) DESC, age_range LIMIT 1),
gender_mode AS (SELECT gender AS m FROM p0 WHERE gender IS NOT NULL
                GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1),
cp AS (SELECT user_id, CAST(coalesce(age_range, (SELECT m FROM age_mode)) AS INTEGER) AS age_range,
              CAST(coalesce(gender, (SELECT m FROM gender_mode)) AS INTEGER) AS gender FROM p0)"""

_MEAN_PROFILES_CTE = """
p0 AS (SELECT user_id, NULLIF(age_range, 0) AS age_range, NULLIF(gender, 2) AS gender FROM profiles),
cp AS (SELECT user_id,
              coalesce(CAST(age_range AS DOUBLE), (SELECT avg(CAST(age_range AS DOUBLE)) FROM p0)) AS age_range,
              coalesce(CAST(gender AS DOUBLE), (SELECT avg(CAST(gender AS DOUBLE)) FROM p0)) AS gender FROM p0)"""

FEATURES_MODE_PROFILE_SQL = (
    "WITH" + _MODE_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log="activity")
    + _FEATURE_SELECT.format(label=", l.label", pairs="labelled_pairs")
)

FEATURES_MEAN_PROFILE_SQL = (
    "WITH" + _MEAN_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log="activity")
    + _FEATURE_SELECT.format(label=", l.label", pairs="labelled_pairs")
)


FEATURE_TABLES_SQL = (
    f"SELECT 'labelled_pairs' AS source, * FROM ({FEATURES_FFILL_SQL})\nUNION ALL\n"
    f"SELECT 'candidate_pairs', pair_seq, user_id, merchant_id, NULL, {', '.join(schemas.FEATURES)} FROM ({CANDIDATE_FEATURES_SQL})"
)

CANDIDATE_FEATURE_DRIFT_SQL = (
    "WITH" + CLEAN_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log="activity")
    + ", a AS (" + _FEATURE_SELECT.format(label="", pairs="labelled_pairs") + "), b AS (" + _FEATURE_SELECT.format(label="", pairs="candidate_pairs") + ")\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS feature, (SELECT avg(({c} IS NULL)::INT) FROM a), (SELECT avg(({c} IS NULL)::INT) FROM b),
  (SELECT avg({c}) FROM a), (SELECT avg({c}) FROM b),
  (SELECT max(abs((SELECT avg((a.{c} <= v.x)::INT) FROM a) - (SELECT avg((b.{c} <= v.x)::INT) FROM b)))
   FROM (SELECT {c} AS x FROM a UNION SELECT {c} FROM b) v WHERE v.x IS NOT NULL)"""
        for c in schemas.FEATURES)
)


def features_keep_sql(log_relation: str) -> str:
    """Unfilled labelled features over any log relation (a table or a subquery)."""
    return (
        "WITH" + CLEAN_PROFILES_CTE + "," + PAIR_FEATURES_CTE.format(log=log_relation)
        + _FEATURE_SELECT.format(label=", l.label", pairs="labelled_pairs")
    )
