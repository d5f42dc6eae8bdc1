"""Packing token sequences by harmonic classes.

A sequence of ``capacity`` tokens is filled with k pieces of ``capacity // k``
tokens. Documents are cut into full sequences and then, largest first, into
pieces of exactly such lengths, so each class fills its own sequences with a fixed
number of pieces and needs no search for free space. Workers number the pieces of
each class on their own; counts per worker then give every piece its place.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.storage import stored
from rebuy.llm.texts import chunks
from rebuy.llm.tokens import TEXT_BYTES, encoder

CAPACITY = 1024


@functools.cache
def piece_lengths(n: int, capacity: int = CAPACITY) -> tuple[int, ...]:
    """Class lengths that ``n`` tokens, fewer than ``capacity``, are cut into."""
    if not n:
        return ()
    # The largest capacity // k that is no longer than n.
    longest = capacity // (capacity // n) if capacity // (capacity // n) <= n else capacity // (capacity // n + 1)
    return (longest, *piece_lengths(n - longest, capacity))


def _pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, numbered = encoder(tokenizer).encode_column, Counter()
        for batch in batches:
            for part in chunks(batch, "text", TEXT_BYTES):
                ids, at = encode(part["text"], end_id)
                totals = np.diff(at)
                cuts = [(*[capacity] * (n // capacity), *piece_lengths(n % capacity, capacity)) for n in totals.tolist()]
                owner = np.repeat(np.arange(len(cuts)), [len(own) for own in cuts])
                lengths, numbers = [length for own in cuts for length in own], []
                for length in lengths:
                    numbers.append(numbered[length])
                    numbered[length] += 1
                ends = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.record_batch({
                    "doc_id": part["doc_id"].take(pa.array(owner)), "start": pa.array(ends[:-1] - at[owner]), "length": pa.array(lengths, pa.int64()),
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)]),
                    "doc_tokens": pa.array(totals[owner]), "worker": part["worker"].take(pa.array(owner)), "number": pa.array(numbers, pa.int64())})

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.spark_partition_id().alias("worker")).mapInArrow(
        run, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, worker int, number bigint")


def place_rest(totals: dict[int, int], capacity: int = CAPACITY) -> tuple[dict[int, int], list[tuple[int, int, int, int]]]:
    """The first sequence of each class, and places for the pieces that fill none.

    Fewer than k pieces of each class are left, so their number depends on the
    capacity alone. They share sequences, the longest placed first: (length, slot
    in the class, sequence, offset).
    """
    base, following = {}, 0
    for length, total in sorted(totals.items(), reverse=True):
        base[length] = following
        following += total // (capacity // length)
    places, used = [], []
    for length, total in sorted(totals.items(), reverse=True):
        k = capacity // length
        for slot in range(total - total % k, total):
            at = next((b for b, u in enumerate(used) if u + length <= capacity), len(used))
            if at == len(used):
                used.append(0)
            places.append((length, slot, following + at, used[at]))
            used[at] += length
    return base, places


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of all documents in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (of the
    whole document, with the ``end_id`` behind it), ``sequence_id`` and ``offset``
    there. A null or empty text is its ``end_id`` alone; repeated rows are packed
    as often as they occur. Only ``doc_id`` and ``text`` are read.
    """
    pieces = stored(_pieces(documents, tokenizer, end_id, capacity), "pieces", "zstd")
    counts = stored(pieces.groupBy("worker", "length").agg(F.count("*").alias("n")), "piece_counts")
    before = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("worker", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per class
    base, places = place_rest(totals, capacity)

    spark, length = documents.sparkSession, F.col("length")
    first = spark.createDataFrame(list(base.items()), "length bigint, base bigint")
    rest = spark.createDataFrame(places, "length bigint, slot bigint, rest_sequence bigint, rest_offset bigint")
    k = F.floor(F.lit(capacity) / length)
    slotted = pieces.join(offsets, ["worker", "length"]).join(F.broadcast(first), "length").withColumn("slot", F.col("before") + F.col("number"))
    return slotted.join(F.broadcast(rest), ["length", "slot"], "left").select(
        "doc_id", "start", "length", "ids", "doc_tokens",
        F.coalesce("rest_sequence", F.col("base") + F.floor(F.col("slot") / k)).alias("sequence_id"),
        F.coalesce("rest_offset", F.col("slot") % k * length).alias("offset"))


def packing_report(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The pieces of :func:`pack_documents` with a checksum instead of their ids."""
    return pack_documents(documents, tokenizer, end_id).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
