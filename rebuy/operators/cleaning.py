"""Profile cleaning: unknown codes to null, constant, mode and mean fills.

The fills that need a column statistic (mode, mean) compute it with one
aggregate per column (combined map-side); only that single value per column
reaches the driver, and it is applied as a literal, so the rows are never
joined to anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy import schemas

PROFILE_UNKNOWN_CODES = {"age_range": schemas.UNKNOWN_AGE, "gender": schemas.UNKNOWN_GENDER}


def codes_to_null(df: DataFrame, codes: dict[str, int]) -> DataFrame:
    """Turn the given code of each column into null."""
    return df.withColumns({c: F.when(F.col(c) != code, F.col(c)) for c, code in codes.items()})


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls in each column with a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})


def _fill_with(df: DataFrame, stats: dict[str, object], out_type: str | None) -> DataFrame:
    filled = {}
    for c, value in stats.items():
        column = F.col(c) if out_type is None else F.col(c).cast(out_type)
        target = out_type or df.schema[c].dataType
        filled[c] = column if value is None else F.coalesce(column, F.lit(value).cast(target))
    return df.withColumns(filled)


def column_modes(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Each column's most frequent non-null value (ties to the smallest), or
    None for a column without values. Every row counts, repeats included."""
    modes = {}
    for c in cols:
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        # Highest count first, then the smallest value.
        modes[c] = counts.agg(F.min_by(F.col(c), F.struct(-F.col("n"), F.col(c)))).first()[0]
    return modes


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Each column's mean of non-null values, or None for a column without values."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with each column's most frequent non-null value."""
    return _fill_with(df, column_modes(df, cols), None)


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with each column's mean of non-null values; columns become doubles."""
    return _fill_with(df, column_means(df, cols), "double")


def clean_profiles(profiles: DataFrame, fill: str = "constant") -> DataFrame:
    """Profiles with unknown age and gender handled.

    ``fill='constant'`` makes unknown codes -1 (the feature jobs' rule),
    ``'mode'`` fills them with the most frequent known code, ``'mean'`` with
    the mean of known codes (as doubles), and ``'null'`` leaves them null.
    """
    nulled = codes_to_null(profiles, PROFILE_UNKNOWN_CODES)
    cols = list(PROFILE_UNKNOWN_CODES)
    if fill == "constant":
        return fill_constant(nulled, {c: schemas.UNKNOWN_FILL for c in cols})
    if fill == "mode":
        return impute_mode(nulled, cols)
    if fill == "mean":
        return impute_mean(nulled, cols)
    if fill == "null":
        return nulled
    raise ValueError(f"unknown profile fill {fill!r}")


PROFILES_CLEAN_CONSTANT_SQL = """
SELECT user_id,
       CAST(CASE WHEN age_range IS NULL OR age_range = 0 THEN -1 ELSE age_range END AS INTEGER) AS age_range,
       CAST(CASE WHEN gender IS NULL OR gender = 2 THEN -1 ELSE gender END AS INTEGER) AS gender
FROM profiles
"""

PROFILES_IMPUTE_MODE_SQL = """
WITH p AS (
  SELECT user_id, NULLIF(age_range, 0) AS age_range, NULLIF(gender, 2) AS gender FROM profiles
),
age_mode AS (
  SELECT age_range AS m FROM p WHERE age_range IS NOT NULL
  GROUP BY age_range ORDER BY count(*) DESC, age_range LIMIT 1
),
gender_mode AS (
  SELECT gender AS m FROM p WHERE gender IS NOT NULL
  GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1
)
SELECT user_id,
       CAST(coalesce(age_range, (SELECT m FROM age_mode)) AS INTEGER) AS age_range,
       CAST(coalesce(gender, (SELECT m FROM gender_mode)) AS INTEGER) AS gender
FROM p
"""

PROFILES_IMPUTE_MEAN_SQL = """
WITH p AS (
  SELECT user_id, NULLIF(age_range, 0) AS age_range, NULLIF(gender, 2) AS gender FROM profiles
)
SELECT user_id,
       coalesce(CAST(age_range AS DOUBLE), (SELECT avg(CAST(age_range AS DOUBLE)) FROM p)) AS age_range,
       coalesce(CAST(gender AS DOUBLE), (SELECT avg(CAST(gender AS DOUBLE)) FROM p)) AS gender
FROM p
"""
