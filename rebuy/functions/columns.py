"""Reusable column expressions. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per month for the day-token check; February allows the 29th because a
# day token carries no year.
MONTH_LENGTHS = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def is_calendar_day_token(c: Column) -> Column:
    """True when ``c`` is month*100+day of a real day (null stays null)."""
    month = F.floor(c / 100)
    day = c - month * 100
    lengths = F.array(*[F.lit(n) for n in MONTH_LENGTHS])
    in_month = (month >= 1) & (month <= 12)
    length = F.when(in_month, F.element_at(lengths, month.cast("int")))
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.coalesce(in_month & (day >= 1) & (day <= length), F.lit(False))
    )


def split_hash(seed: int, *cols: str) -> Column:
    """A repeatable 32-bit hash of ``seed`` and the key columns.

    The first eight hex digits of the MD5 of ``seed:k1:k2:...`` as a BIGINT in
    [0, 2**32). It depends only on the values, never on partitioning or row
    order, and the same text in DuckDB
    (``('0x' || substr(md5(concat_ws(':', seed, ...)), 1, 8))::BIGINT``)
    gives the same number, which lets SQL check the splits.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def null_if_zero(c: Column) -> Column:
    return F.when(c != 0, c)
