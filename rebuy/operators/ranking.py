"""Positions and running totals within groups, none of which has to fit one task.

A window over a group sorts all of it in one task, which a merchant with a tenth of
all rows would make slow. Rows are instead dealt over ranges of (group, order): each
range ranks its own rows and starts from the totals of the group's earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.session import materialize

_RANGE = "__range"


def ranked_within(df: DataFrame, group: str, order: list[Column], amount: str, position: str = "position",
                  running: str = "running_total", n_ranges: int | None = None) -> DataFrame:
    """``df`` with each row's ``position`` (from 1) in its group and the sum of
    ``amount`` up to it. Null groups form one group; ``order`` should leave no ties."""
    n_ranges = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranges = materialize(df.repartitionByRange(n_ranges, F.col(group), *order).withColumn(_RANGE, F.spark_partition_id()))
    so_far = Window.partitionBy(group, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most one row per group and range.
    earlier = Window.partitionBy(group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(group, _RANGE).agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amount"))
    before = totals.select(
        F.col(group).alias("__group"), F.col(_RANGE).alias("__of"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__rows"),
        F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("__amount"),
    )
    local = ranges.withColumns({"__position": F.row_number().over(so_far), "__running": F.sum(amount).over(so_far)})
    joined = local.join(before, F.col(group).eqNullSafe(F.col("__group")) & (F.col(_RANGE) == F.col("__of")))
    return joined.select(
        *df.columns, (F.col("__rows") + F.col("__position")).alias(position), (F.col("__amount") + F.col("__running")).alias(running))
