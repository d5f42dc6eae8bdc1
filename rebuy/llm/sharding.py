"""Spreading documents over shards of nearly equal size."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.storage import stored

SHARDS = 16
#: Bits of the text hash that name a group. Equal texts share a group, and groups
#: are ordered by these bits; their number bounds what reaches the driver.
GROUP_BITS = 16
#: Parts of a shard that are numbered independently of each other.
PARTS = 256


def shards_needed(ends: list[int], start: int, capacity: int) -> int:
    """Shards of at most ``capacity`` that the groups from ``start`` on need when
    each takes as many as fit. ``ends`` are running totals of the group sizes."""
    n = 0
    while start < len(ends):
        start = bisect_right(ends, (ends[start - 1] if start else 0) + capacity)
        n += 1
    return n


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of each shard but the first, for contiguous shards whose
    largest is as small as possible.

    Within that bound a shard stops at its even share of what is left, so that one
    very large group doesn't leave other shards empty.
    """
    if not sizes:
        return [0] * (shards - 1)
    ends = list(accumulate(sizes))
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, 0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        before = ends[start - 1] if start else 0
        even = min(len(ends), max(start + 1, bisect_right(ends, before + (ends[-1] - before) // (left + 1))))
        start = even if shards_needed(ends, even, low) <= left else bisect_right(ends, before + low)
        cuts.append(start)
    return cuts


def _shard(group: Column, cuts: list[int]) -> Column:
    return sum((F.when(group >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard and a place in it for every document; equal texts stay together.

    Returns ``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard). A null text
    counts as empty; repeated rows get a slot each. The shards' sizes differ by no
    more than the groups allow. Only ``doc_id`` and ``text`` are read, once.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).alias("group")), "document_sizes")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()  # at most 2 ** GROUP_BITS rows
    cuts = [groups[k]["group"] if k < len(groups) else 1 << GROUP_BITS for k in minimax_cuts([g["size"] for g in groups], shards)]

    placed = rows.withColumn("shard", _shard(F.col("group"), cuts)).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return placed.withColumn("number", number).join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))


def sharding_report(documents: DataFrame) -> DataFrame:
    """:func:`shard_documents` with the law that its shards keep: equal bytes. As
    that law doesn't let the number of shards grow in place, there is no shard for
    a larger number."""
    return shard_documents(documents).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
