"""Forward fill in a global order without a single-partition window.

A null takes the value of the nearest earlier row (in ``order_col`` order)
whose value in that column is non-null; leading nulls stay null. A window
ordered over the whole table would move every row into one task, so the
fill runs in range buckets:

1. Cut ``order_col`` into buckets at approximate quantiles (one pass over
   the order column; only the cut points reach the driver).
2. Fill inside each bucket with ``last(c, ignorenulls)`` over a window
   partitioned by bucket.
3. Take each bucket's last non-null value per column (``max_by``), a table
   with one row per bucket.
4. Carry those values over strictly earlier buckets on that small table,
   broadcast it and ``coalesce`` it into the in-bucket result.

Rows that tie on ``order_col`` are neighbours. Buckets only change which
task does the work, never the result, so approximate cut points are safe.

A value shared by many rows (a large group of copies) shows up as a repeated
cut point. Its rows are spread over several sub-buckets at random, placed
before the bucket's other rows; since tied rows fill alike, the split does
not change the result, and no task gets more than about one bucket's share
of the rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.session import materialize

BUCKET = "__fill_bucket"
SUB = "__fill_sub"


# Rows per bucket the default bucket count aims at, and the most buckets it
# uses; the carry table (one row per bucket) stays under that bound.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 100_000


def _default_buckets(df: DataFrame) -> int:
    """At least four buckets per shuffle partition, more for large inputs so
    a bucket's sort stays around ``ROWS_PER_BUCKET`` rows."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    by_size = -(-df.count() // ROWS_PER_BUCKET)
    return min(max(4 * partitions, 16, by_size), MAX_BUCKETS)


def _bucketed(df: DataFrame, order_col: str, n_buckets: int, relative_error: float,
              cut_source: DataFrame | None = None) -> DataFrame:
    """Add the bucket and sub-bucket columns; (bucket, sub) orders the rows."""
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    source = cut_source if cut_source is not None else df
    cuts = [float(c) for c in source.approxQuantile(order_col, probabilities, relative_error)] if probabilities else []
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(BUCKET, F.lit(0)).withColumn(SUB, F.lit(0))
    as_double = "__fill_order_double"
    bucketizer = Bucketizer(splits=splits, inputCol=as_double, outputCol=BUCKET, handleInvalid="keep")
    staged = df.withColumn(as_double, F.col(order_col).cast("double"))
    bucketed = bucketizer.transform(staged).withColumn(BUCKET, F.col(BUCKET).cast("int"))
    # A value repeated k times among the cut points holds about k buckets'
    # worth of rows: spread its rows over k + 1 sub-buckets. Other rows sort
    # after them (a repeated cut value is always its bucket's lower bound).
    hot = {v: cuts.count(v) + 1 for v in set(cuts) if cuts.count(v) > 1}
    after = max(hot.values(), default=1)
    if hot:
        ways = F.create_map(*[x for v, k in sorted(hot.items()) for x in (F.lit(v), F.lit(k))])
        k = F.element_at(ways, F.col(as_double))
        sub = F.when(k.isNotNull(), F.floor(F.rand(17) * k).cast("int")).otherwise(F.lit(after))
    else:
        sub = F.lit(0)
    return bucketed.withColumn(SUB, sub).drop(as_double)


def forward_fill(
    df: DataFrame,
    order_col: str,
    cols: list[str] | None = None,
    n_buckets: int | None = None,
    relative_error: float | None = None,
    cut_source: DataFrame | None = None,
    checkpoint_input: bool = False,
) -> DataFrame:
    """Fill nulls in ``cols`` from earlier rows in ``order_col`` order.

    ``cols`` defaults to every column but ``order_col``. Other columns and the
    row count are unchanged; the output keeps the input's column order.

    ``cut_source`` is a cheaper table with the same ``order_col`` values (for
    example the pair table under a feature table) to take the cut points
    from. ``checkpoint_input=True`` checkpoints the bucketed input once, for an
    input that is expensive to compute, since both the in-bucket fill and the
    bucket tails read it; a plain table scan is cheaper to read twice.
    """
    cols = [c for c in (cols if cols is not None else df.columns) if c != order_col]
    if not cols:
        return df
    n_buckets = n_buckets or _default_buckets(cut_source if cut_source is not None else df)
    # Fine enough that neighbouring cut points stay distinct.
    relative_error = relative_error or min(0.001, 1.0 / (4 * n_buckets))
    staged = _bucketed(df, order_col, n_buckets, relative_error, cut_source)
    if checkpoint_input:
        staged = materialize(staged)

    in_bucket = Window.partitionBy(BUCKET, SUB).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.select(
        *[F.col(c) for c in staged.columns if c not in cols],
        *[F.last(c, ignorenulls=True).over(in_bucket).alias(c) for c in cols],
    )

    tails = staged.groupBy(BUCKET, SUB).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in cols]
    )
    # At most two rows per bucket: a window over it without partitioning is cheap.
    earlier = Window.orderBy(BUCKET, SUB).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(BUCKET, SUB, *[F.last(c, ignorenulls=True).over(earlier).alias(f"__carry_{c}") for c in cols])

    filled = local.join(F.broadcast(carry), [BUCKET, SUB], "left")
    return filled.select(
        *[F.coalesce(F.col(c), F.col(f"__carry_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
