"""Files of token ids, compressed with a grammar per block.

Re-Pair replaces frequent pairs of neighbouring symbols by new symbols, again and
again. A block holds the rules, what is left of its documents, and the expanded
length of every rule, so any stretch of ids is found and expanded without its
surroundings. Blocks are rows of a Parquet folder: a shard per range of
``doc_id``, in ascending order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.texts import chunks
from rebuy.llm.tokens import TEXT_BYTES, encoder

#: Ids in a block, about; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 20
ROUNDS, RULES_A_ROUND, MIN_PAIRS = 5, 2048, 16
_BUCKET_BITS = 18

FORMAT = """shard int, block int, first_token bigint, doc_ids array<bigint>, symbols_per_doc array<bigint>, tokens_per_doc array<bigint>,
    base bigint, lefts array<bigint>, rights array<bigint>, lengths array<bigint>, width int, symbols binary"""


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Symbols, ends of the documents in them, first new symbol, and the pair that
    each new symbol stands for. Each round replaces the most frequent pairs
    together, from left to right; none spans two documents."""
    symbols, base = ids.astype(np.uint64), int(ids.max(initial=0)) + 1
    rules, following = [np.zeros((0, 2), np.int64)], base
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        buckets = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
        buckets[ends[:-1] - 1] = 0  # pairs across documents, with the few others of that bucket
        often = np.bincount(buckets, minlength=1 << _BUCKET_BITS)
        often[0] = 0
        least = max(MIN_PAIRS, int(np.partition(often, -RULES_A_ROUND)[-RULES_A_ROUND]))
        at = np.flatnonzero((often >= least)[buckets])
        # A frequent pair fills its bucket nearly alone, so one found there stands for it.
        buckets, pairs = buckets[at], pairs[at]
        frequent = np.zeros(1 << _BUCKET_BITS, np.uint64)
        frequent[buckets] = pairs
        same = frequent[buckets] == pairs
        at, buckets = at[same], buckets[same]
        chosen = np.flatnonzero(np.bincount(buckets, minlength=1 << _BUCKET_BITS) >= MIN_PAIRS)
        if not len(chosen):
            break
        number = np.full(1 << _BUCKET_BITS, -1)
        number[chosen] = np.arange(len(chosen))
        which = number[buckets]
        at, which, found = at[which >= 0], which[which >= 0], frequent[chosen]
        # Of overlapping pairs, every other one counts, from the first.
        heads = np.append(True, np.diff(at) != 1)
        free = (at - at[heads][np.cumsum(heads) - 1]) % 2 == 0
        at, which = at[free], which[free]
        symbols[at] = (which + following).astype(np.uint64)
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        ends = np.concatenate([[0], np.cumsum(stays)])[ends]
        symbols = symbols[stays]
        rules.append(np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.int64))
        following += len(chosen)
    return symbols, ends, base, np.concatenate(rules)


def rule_lengths(base: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(len(rules), np.int64)
    for k, (left, right) in enumerate(rules.tolist()):
        lengths[k] = sum(lengths[s - base] if s >= base else 1 for s in (left, right))
    return lengths


class Expander:
    """Turns the symbols of a block back into ids."""

    def __init__(self, base: int, rules: np.ndarray, lengths: np.ndarray):
        self.base, self.lengths, self.starts = base, lengths, np.cumsum(lengths) - lengths
        self.flat = np.zeros(int(lengths.sum()), "<u4")
        for at, pair in zip(self.starts.tolist(), rules.tolist()):
            for s in pair:
                own = self.flat[self.starts[s - base]:self.starts[s - base] + lengths[s - base]] if s >= base else [s]
                self.flat[at:at + len(own)] = own
                at += len(own)

    def expand(self, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only symbols that reach into them
        are expanded."""
        symbols = symbols.astype(np.int64)
        ruled = symbols >= self.base
        sizes = np.ones(len(symbols), np.int64)
        sizes[ruled] = self.lengths[symbols[ruled] - self.base]
        ends = np.cumsum(sizes)
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        symbols, ruled, sizes = symbols[a:b], ruled[a:b], sizes[a:b]
        skipped = int(ends[a - 1]) if a else 0
        begins = np.cumsum(sizes) - sizes
        ids = np.empty(int(sizes.sum()), "<u4")
        ids[begins[~ruled]] = symbols[~ruled]
        sizes, begins = sizes[ruled], begins[ruled]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids[np.repeat(begins, sizes) + within] = self.flat[np.repeat(self.starts[symbols[ruled] - self.base], sizes) + within]
        return ids[start - skipped:stop - skipped]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all documents and write their ids to ``path``, a new folder, in
    ascending order of ``doc_id`` (null first), each with ``end_id`` behind it. A
    null or empty text is its ``end_id`` alone."""
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("doc_ids", "symbols_per_doc", "tokens_per_doc")),
                        ("base", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("lefts", "rights", "lengths")), ("width", pa.int32()), ("symbols", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block, before, held, held_ids, size, shard = encoder(tokenizer).encode_column, 0, 0, [], [], 0, None

        def packed() -> pa.RecordBatch:
            tokens = np.array([len(t) for t in held])
            symbols, ends, base, rules = compress(np.concatenate(held), np.cumsum(tokens))
            width = 2 if base + len(rules) <= 1 << 16 else 4
            row = {"shard": shard, "block": block, "first_token": before, "doc_ids": held_ids, "symbols_per_doc": np.diff(ends, prepend=0), "tokens_per_doc": tokens, "base": base,
                   "lefts": rules[:, 0], "rights": rules[:, 1], "lengths": rule_lengths(base, rules), "width": width, "symbols": symbols.astype(f"<u{width}").tobytes()}
            return pa.record_batch([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        for batch in batches:
            for part in chunks(batch, "text", TEXT_BYTES):
                shard = part["shard"][0].as_py()
                ids, at = encode(part["text"], end_id)
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), at.tolist(), at[1:].tolist()):
                    held.append(ids[a:b])
                    held_ids.append(doc_id)
                    size += b - a
                    if size >= BLOCK_TOKENS:
                        yield packed()
                        block, before, held, held_ids, size = block + 1, before + size, [], [], 0
        if held:
            yield packed()

    ordered = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(run, FORMAT).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``doc_id``, ``start`` (ids of all
    documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.schema(FORMAT).parquet(path)
    n = F.aggregate("tokens_per_doc", F.lit(0).cast("bigint"), lambda a, b: a + b)
    shards = blocks.groupBy("shard").agg(F.sum(n).alias("n"))  # one row per file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch[name][k] for name in batch.schema.names}
                numbers = {c: row[c].values.to_numpy() for c in ("symbols_per_doc", "tokens_per_doc", "lefts", "rights", "lengths")}
                expander = Expander(row["base"].as_py(), np.stack([numbers["lefts"], numbers["rights"]], axis=1), numbers["lengths"])
                ids = expander.expand(np.frombuffer(row["symbols"].as_buffer(), f"<u{row['width'].as_py()}"))
                ends = np.cumsum(numbers["tokens_per_doc"])
                starts = ends - numbers["tokens_per_doc"]
                yield pa.record_batch({"doc_id": row["doc_ids"].values, "start": pa.array(starts + row["first_token"].as_py() + row["before"].as_py()),
                                       "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return blocks.join(offsets, "shard").mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def token_report(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write token files to ``path`` and report what they hold, per document:
    where its ids start, how many there are, and their checksum."""
    write_token_files(documents, path, tokenizer, end_id)
    return read_token_files(documents.sparkSession, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
