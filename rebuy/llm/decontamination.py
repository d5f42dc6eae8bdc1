"""Finding benchmark passages in documents with a Wu-Manber search over words.

A pattern is a window of consecutive words of a benchmark item. The search
looks at the last two words of a possible window: a shift table says how many
positions can be skipped, and where none can, the patterns that end in those
two words are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.texts import ALNUM, LOWER, chunks, mix, prefix_hashes, span_hashes, text_bytes, words

WINDOW = 10
#: Benchmark text that one pass over the documents looks for; more takes
#: further passes, so neither the driver nor a task ever holds all of it.
BLOCK_BYTES = 32 << 20
_LANE = 512
_SHIFT_BITS = 18


@dataclass
class Patterns:
    """All patterns of one length in words, in the order of their last block."""

    length: int
    words: np.ndarray
    blocks: np.ndarray
    shift: np.ndarray
    items: list[tuple[str, ...]]


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = words(data, at, ALNUM)
    return span_hashes(prefix_hashes(data), starts, ends), first


def _blocks(hashes: np.ndarray) -> np.ndarray:
    """For each word, the hash of it and the word before it."""
    blocks = hashes.copy()
    blocks[1:] = mix(hashes[1:] + np.uint64(3) * hashes[:-1])
    return blocks


def compile_patterns(items: list[tuple[str, str]], window: int = WINDOW) -> list[Patterns]:
    """Patterns of (item id, text) rows, one set for each pattern length: all
    windows of an item, or an item of fewer words as a whole."""
    hashes, first = _word_hashes(pa.array([text for _, text in items], pa.large_string()))
    found: dict[int, dict[tuple, set[str]]] = {}
    for (item, _), a, b in zip(items, first, first[1:]):
        length = min(window, int(b - a))
        for k in range(a, b - length + 1) if length else ():
            found.setdefault(length, {}).setdefault(tuple(hashes[k:k + length].tolist()), set()).add(item)
    sets = []
    for length, own in sorted(found.items()):
        table = np.array(list(own), np.uint64)
        size = min(2, length)
        block = np.stack([_blocks(table[:, max(0, k - 1):k + 1].ravel())[size - 1::size] if size == 2 else table[:, k]
                          for k in range(size - 1, length)], axis=1)
        shift = np.full(1 << _SHIFT_BITS, length - size + 1, np.int64)
        for k in range(block.shape[1]):
            np.minimum.at(shift, (block[:, k] >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64), block.shape[1] - 1 - k)
        order = np.argsort(block[:, -1], kind="stable")
        names = [tuple(sorted(v)) for v in own.values()]
        sets.append(Patterns(length, table[order], block[order, -1], shift, [names[k] for k in order]))
    return sets


def search(hashes: np.ndarray, blocks: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and pattern number of every occurrence. The words are walked
    in many lanes at once, each skipping on its own."""
    n, m = len(hashes), patterns.length
    lanes = np.arange(m - 1, n, _LANE)
    stops, at, ends = np.minimum(lanes + _LANE, n), lanes, []
    keys = blocks if m > 1 else hashes
    while len(at):
        skip = patterns.shift[(keys[at] >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)]
        ends.append(at[skip == 0])
        at = at + np.maximum(skip, 1)
        stops, at = stops[at < stops], at[at < stops]
    end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    low, high = (np.searchsorted(patterns.blocks, keys[end], side) for side in ("left", "right"))
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    end, low, high = (x[high > low] for x in (end, low, high))
    while len(end):  # the next pattern of each bucket
        same = np.ones(len(end), bool)
        for k in range(m):
            same[same] = hashes[end[same] - m + 1 + k] == patterns.words[low[same], k]
        starts.append(end[same] - m + 1)
        found.append(low[same])
        low = low + 1
        end, low, high = (x[low < high] for x in (end, low, high))
    return np.concatenate(starts), np.concatenate(found)


def _matches(column: pa.Array, sets: list[Patterns]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
    """Per text: number of words, hit runs of words (start, end), and items."""
    hashes, first = _word_hashes(column)
    blocks = _blocks(hashes)
    edges = np.zeros(len(hashes) + 1, np.int32)
    items: list[set[str]] = [set() for _ in range(len(column))]
    for patterns in sets:
        starts, which = search(hashes, blocks, patterns)
        document = np.searchsorted(first, starts, "right") - 1
        inside = starts + patterns.length <= first[document + 1]
        starts, which, document = starts[inside], which[inside], document[inside]
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + patterns.length, -1)
        for d, p in set(zip(document.tolist(), which.tolist())):
            items[d].update(patterns.items[p])
    hit = np.cumsum(edges[:-1]) > 0
    runs: list[list[tuple[int, int]]] = [[] for _ in range(len(column))]
    for d in [k for k, own in enumerate(items) if own]:
        own = np.flatnonzero(np.diff(np.concatenate([[False], hit[first[d]:first[d + 1]], [False]]).astype(np.int8)))
        runs[d] = own.reshape(-1, 2).tolist()
    return np.diff(first), runs, items


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items, at most about ``BLOCK_BYTES`` at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("body")).where("item is not null and body is not null")
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    n = 1 + total // BLOCK_BYTES
    for k in range(n):
        yield [(r.item, r.body) for r in items.where(F.pmod(F.xxhash64("body"), F.lit(n)) == k).collect()]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where benchmark passages stand in documents.

    Returns one row per document: ``doc_id``, ``n_words``, ``runs`` (start and
    end of each maximal run of words inside occurrences) and ``items`` (ids of
    the items found, sorted as strings). A null or empty text has no words; a
    null or wordless item, or an empty benchmark, matches nothing. Repeated
    items count as one. Columns other than ``doc_id`` and ``text`` are not read.
    """
    schema = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,end:bigint>>, items array<string>"

    def scan(sets: list[Patterns]):
        held = documents.sparkSession.sparkContext.broadcast(sets)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    n, runs, items = _matches(part["text"], held.value)
                    yield pa.record_batch({
                        "doc_id": part["doc_id"], "n_words": pa.array(n, pa.int64()),
                        "runs": pa.array([[{"start": a, "end": b} for a, b in own] for own in runs], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        "items": pa.array([sorted(own) for own in items], pa.list_(pa.string()))})

        return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)

    passes = [scan(compile_patterns(block, window)) for block in _item_blocks(benchmark)]
    if len(passes) == 1:
        return passes[0]
    every = passes[0]
    for more in passes[1:]:
        every = every.unionByName(more)
    joined = every.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
                                         F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    merged = F.expr("""aggregate(runs, cast(array() as array<struct<start:bigint,end:bigint>>), (done, r) ->
        if(size(done) > 0 and element_at(done, -1).end >= r.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, r.end)))),
           concat(done, array(r))))""")
    return joined.withColumn("runs", merged)


def clean_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no benchmark passage stands, with all their
    columns and unchanged."""
    for block in _item_blocks(benchmark):
        held = documents.sparkSession.sparkContext.broadcast(compile_patterns(block, window))

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    yield part.filter(pa.array([not own for own in _matches(part["text"], held.value)[2]], pa.bool_()))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items."""
    n_hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return benchmark_matches(documents, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
