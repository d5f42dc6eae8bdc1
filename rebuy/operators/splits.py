"""Repeatable, exactly sized splits and class-balanced folds.

``randomSplit`` depends on partitioning, so splits here rank rows by a
seeded hash of their keys (:func:`rebuy.functions.columns.split_hash`),
breaking ties by the first key. The rank is global but computed without a
single-partition window:

1. The top bits of the hash pick one of ``2**bits`` buckets; the hash is
   uniform, so buckets are balanced whatever the keys.
2. A ``row_number`` inside each bucket (window partitioned by bucket).
3. Bucket sizes (a table of at most ``2**bits`` rows per stratum) give each
   bucket's offset; that small table is broadcast and added.

The first ``ceil(fraction * n)`` ranks form the held-out side. Everything
stays lazy: no count reaches the driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.columns import split_hash

HASH = "__split_hash"
BUCKET = "__split_bucket"
RANK = "__split_rank"
TOTAL = "__split_total"


def hash_rank(
    df: DataFrame, seed: int, keys: list[str], strata: list[str] | None = None, bits: int = 10
) -> DataFrame:
    """Add ``__split_rank`` (1-based rank by seeded key hash within each
    stratum) and ``__split_total`` (the stratum's row count)."""
    strata = list(strata or [])
    hashed = df.withColumn(HASH, split_hash(seed, *keys)).withColumn(
        BUCKET, F.shiftright(F.col(HASH), 32 - bits).cast("int")
    )
    in_bucket = Window.partitionBy(*strata, BUCKET).orderBy(HASH, *keys)
    ranked = hashed.withColumn("__rank_in_bucket", F.row_number().over(in_bucket))

    sizes = hashed.groupBy(*strata, BUCKET).agg(F.count(F.lit(1)).alias("__bucket_size"))
    before = Window.partitionBy(*strata).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = sizes.select(
        *strata,
        BUCKET,
        F.coalesce(F.sum("__bucket_size").over(before), F.lit(0)).alias("__offset"),
        F.sum("__bucket_size").over(whole).alias(TOTAL),
    )
    # At most 2**bits rows per stratum: safe to broadcast.
    joined = ranked.join(F.broadcast(offsets), [*strata, BUCKET], "inner")
    return joined.withColumn(RANK, F.col("__rank_in_bucket") + F.col("__offset")).drop(
        "__rank_in_bucket", "__offset", BUCKET, HASH
    )


def _n_held_out(fraction: float, total) -> F.Column:
    # Decimal arithmetic: ceil(0.55 * 100) must be 55, not 56.
    return F.ceil(F.lit(Decimal(str(fraction))) * total)


def holdout_split(
    df: DataFrame, keys: list[str], test_fraction: float, seed: int, side_col: str = "side",
    test_name: str = "test", train_name: str = "train",
) -> DataFrame:
    """Add ``side``: exactly ceil(test_fraction * n) rows 'test', the rest 'train'."""
    ranked = hash_rank(df, seed, keys)
    side = F.when(F.col(RANK) <= _n_held_out(test_fraction, F.col(TOTAL)), F.lit(test_name)).otherwise(
        F.lit(train_name)
    )
    return ranked.withColumn(side_col, side).drop(RANK, TOTAL)


def stacking_split(
    df: DataFrame, keys: list[str], test_fraction: float = 0.2, meta_fraction: float = 0.3,
    seeds: tuple[int, int] = (10, 0), side_col: str = "side",
) -> DataFrame:
    """Three sides: 'test' (ceil(test_fraction * n)), then of the rest
    'meta' (ceil(meta_fraction * m)) and 'base'."""
    first = holdout_split(df, keys, test_fraction, seeds[0], side_col="__first", train_name="rest")
    test = first.where(F.col("__first") == "test").withColumn(side_col, F.lit("test")).drop("__first")
    rest = first.where(F.col("__first") == "rest").drop("__first")
    second = holdout_split(rest, keys, meta_fraction, seeds[1], side_col=side_col, test_name="meta", train_name="base")
    return test.unionByName(second)


def stratified_folds(
    df: DataFrame, keys: list[str], label: str = "label", k: int = 3, seed: int = 0, fold_col: str = "fold"
) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each label, hash rank modulo k, so the
    fold sizes of each class differ by at most one."""
    ranked = hash_rank(df, seed, keys, strata=[label])
    return ranked.withColumn(fold_col, ((F.col(RANK) - 1) % k).cast("int")).drop(RANK, TOTAL)


def _hash_sql(seed: int, keys: list[str]) -> str:
    return f"('0x' || substr(md5(concat_ws(':', '{seed}', {', '.join(keys)})), 1, 8))::BIGINT"


def holdout_split_sql(table: str, keys: list[str], fraction: float, seed: int) -> str:
    return f"""
SELECT {keys[0]}, CASE WHEN row_number() OVER (ORDER BY {_hash_sql(seed, keys)}, {', '.join(keys)})
                       <= ceil({fraction} * count(*) OVER ()) THEN 'test' ELSE 'train' END AS side
FROM {table}"""


def stacking_split_sql(table: str, keys: list[str], test_fraction=0.2, meta_fraction=0.3, seeds=(10, 0)) -> str:
    return f"""
WITH first AS (
  SELECT *, row_number() OVER (ORDER BY {_hash_sql(seeds[0], keys)}, {', '.join(keys)}) AS r,
         count(*) OVER () AS n
  FROM {table}
), rest AS (
  SELECT *, row_number() OVER (ORDER BY {_hash_sql(seeds[1], keys)}, {', '.join(keys)}) AS r2,
         count(*) OVER () AS m
  FROM first WHERE r > ceil({test_fraction} * n)
)
SELECT {keys[0]}, 'test' AS side FROM first WHERE r <= ceil({test_fraction} * n)
UNION ALL
SELECT {keys[0]}, CASE WHEN r2 <= ceil({meta_fraction} * m) THEN 'meta' ELSE 'base' END FROM rest"""


def stratified_folds_sql(table: str, keys: list[str], label: str = "label", k: int = 3, seed: int = 0) -> str:
    return f"""
SELECT {keys[0]}, {label},
       CAST((row_number() OVER (PARTITION BY {label} ORDER BY {_hash_sql(seed, keys)}, {', '.join(keys)}) - 1) % {k}
            AS INTEGER) AS fold
FROM {table}"""


PAIR_KEYS = ["pair_seq", "user_id", "merchant_id"]

HOLDOUT_SPLIT_BOOSTING_SQL = holdout_split_sql("labelled_pairs", PAIR_KEYS, 0.55, 10)
HOLDOUT_SPLIT_STACK_SQL = holdout_split_sql("labelled_pairs", PAIR_KEYS, 0.20, 10)
STACKING_SPLIT_SQL = stacking_split_sql("labelled_pairs", PAIR_KEYS)
STRATIFIED_FOLDS_SQL = stratified_folds_sql("labelled_pairs", PAIR_KEYS)
