"""Rule statistics of documents, and an isolation forest over them.

Fixed rules reject texts that are short or repeat themselves. The forest finds
documents whose statistics are unlike those of documents labelled as good: random
splits isolate them after few steps. Its threshold comes from all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.storage import stored
from rebuy.llm.texts import VISIBLE, chunks, mix, prefix_hashes, shingles, span_hashes, text_bytes, words

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Good documents that the forest is grown from, at most.
FIT_ROWS = 20_000
#: Share of labelled good documents that the threshold may reject.
GOOD_REJECTED = 0.002
TREES, TREE_ROWS = 100, 256
#: How far splits go beyond the fitted values, which are shares.
REACH = 0.5
_BINS = 10_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_upper")
COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in COUNTS)

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?\"'()-/:;=@[]^_`{}~+\\"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_IN_LINE = np.arange(256) != 10
_CHARACTER = VISIBLE & ~((np.arange(256) >= 0x80) & (np.arange(256) < 0xC0))  # not a continuation byte


def _per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[at])


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its owner has it more than once, and whether an
    earlier one of the owner's is equal."""
    keys = mix(keys + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros((2, len(keys)), bool)
    later[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, later


def count_rules(column: pa.Array) -> np.ndarray:
    """The statistics of ``COUNTS`` for each text, one row each."""
    data, at = text_bytes(column)
    starts, ends, first = words(data, at, VISIBLE)
    running = prefix_hashes(data)

    line, stop, _ = words(data, at, _IN_LINE)
    filled = np.searchsorted(starts, stop) > np.searchsorted(ends, line, "right")
    line, stop = line[filled], stop[filled]
    owner = np.searchsorted(at, line, "right") - 1
    _, later = _repeats(span_hashes(running, line, stop), owner)
    dup_lines = np.bincount(owner[later], minlength=len(column))

    spelled = span_hashes(running, starts, ends)
    runs, run_at = shingles(spelled, first, 3)
    counts = np.diff(run_at)
    often, _ = _repeats(runs, np.repeat(np.arange(len(column)), counts))
    begin = (np.repeat(first[:-1] - run_at[:-1], counts) + np.arange(len(runs)))[often]
    covered = np.zeros(len(spelled) + 3, bool)
    for k in range(3):
        covered[begin + k] = True
    return np.stack([np.diff(first), _per_text(_CHARACTER[data], at), _per_text(_SYMBOLS[data], at), dup_lines,
                     _per_text(covered[:len(spelled)], first), _per_text(_MARKS[data], at), _per_text(_UPPER[data], at)], axis=1)


def fails_base(counts: np.ndarray) -> np.ndarray:
    """Fewer than 50 words, or over half of the words in repeated passages."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > 100 * MAX_REPEATED * counts[:, 0])


def _features(counts: np.ndarray) -> np.ndarray:
    """Shares, so that long and short documents compare: symbols and marks by
    words, and capitals by characters. Repetition has its own rule."""
    n, chars = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 1], 1)
    return np.stack([counts[:, 2] / n, counts[:, 5] / n, counts[:, 6] / chars], axis=1).clip(0, 1)


@dataclass
class Forest:
    """Trees as arrays over nodes in heap order: the column and value to split
    at, and for the last level the path length of rows that end there."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int = TREES, size: int = TREE_ROWS) -> Forest:
        """Each tree splits a random sample of ``rows`` at random. Splits reach
        beyond the sample, so that values unlike all of it fall off early."""
        height, random = int(np.ceil(np.log2(size))), np.random.default_rng(7)
        nodes = 2 ** (height + 1) - 1
        columns, values, lengths = np.zeros((trees, nodes), np.int64), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for t in range(trees):
            held = {0: rows[random.choice(len(rows), min(size, len(rows)), replace=False)]}
            for node in range(nodes):
                own, level, parent = held.pop(node), (node + 1).bit_length() - 1, (node - 1) // 2
                alone = node > 0 and lengths[t, parent] < level - 1 + _rest(2)
                lengths[t, node] = lengths[t, parent] if alone else level + _rest(len(own))
                if level < height:
                    columns[t, node] = k = random.integers(rows.shape[1])
                    low, high = (own[:, k].min(), own[:, k].max()) if len(own) else (0.0, 0.0)
                    values[t, node] = random.uniform(low, high + REACH)
                    left = own[:, k] < values[t, node]
                    held[2 * node + 1], held[2 * node + 2] = own[left], own[~left]
        return cls(columns, values, lengths)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: the shorter its paths, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for columns, values, lengths in zip(self.columns, self.values, self.lengths):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(lengths).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, columns[node]] >= values[node])
            total += lengths[node]
        return 2.0 ** (-total / len(self.lengths) / _rest(TREE_ROWS))


def _rest(n: int) -> float:
    """Mean path length below a node of ``n`` rows that isn't split further."""
    return {0: 0.0, 1: 0.0, 2: 1.0}.get(n) if n < 3 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def rule_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of ``COUNTS`` for every document; a null or
    empty text has zeros. Only ``doc_id`` and ``text`` are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                yield pa.record_batch([part["doc_id"], *(pa.array(c, pa.int64()) for c in count_rules(part["text"]).T)], ["doc_id", *COUNTS])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, f"doc_id bigint, {COUNT_SCHEMA}")


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch[name].to_numpy(zero_copy_only=False) for name in COUNTS], axis=1)


def fit_forest(statistics: DataFrame, labels: DataFrame) -> tuple[Forest | None, float]:
    """A forest grown from at most ``FIT_ROWS`` good documents, and the highest
    score that is still kept.

    The threshold tells good from bad in all labelled rows with the fewest
    errors, while rejecting at most ``GOOD_REJECTED`` of the good ones. Rows
    that the fixed rules reject and null labels don't count. Without any good
    row there is no forest.
    """
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("quality").alias("label"))
    rows = statistics.join(known, "doc_id").where((F.col("n_words") >= MIN_WORDS) & (F.col("n_repeat_words") <= MAX_REPEATED * F.col("n_words")))
    sample = rows.where("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS).select(*COUNTS).toArrow().combine_chunks()
    if not len(sample):
        return None, 1.0
    forest = Forest.grow(_features(_rows(sample)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.score(_features(_rows(batch)))
            yield pa.record_batch({"bin": pa.array((scores * _BINS).astype(np.int64)), "label": batch["label"].cast(pa.int64())})

    good, bad = np.zeros((2, _BINS + 1), np.int64)
    for r in rows.mapInArrow(run, "bin bigint, label bigint").groupBy("bin", "label").count().collect():  # at most 2 * _BINS rows
        (good if r["label"] else bad)[r["bin"]] = r["count"]
    rejected, missed = good.sum() - np.cumsum(good), np.cumsum(bad)
    errors = np.where(rejected <= GOOD_REJECTED * good.sum(), rejected + missed, np.iinfo(np.int64).max)
    best = np.flatnonzero(errors == errors.min())
    return forest, float(best[len(best) // 2] + 1) / _BINS


def judge(counts: np.ndarray, forest: Forest | None, threshold: float) -> np.ndarray:
    """Whether each document is kept."""
    kept = ~fails_base(counts)
    if forest and kept.any():
        kept[kept] = forest.score(_features(counts[kept])) < threshold
    return kept


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: rule counts, whether the fixed rules reject it, and whether
    it is kept after the forest's verdict. Null and empty texts are rejected."""
    statistics = stored(rule_statistics(documents), "rule_statistics")
    forest, threshold = fit_forest(statistics, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _rows(batch)
            yield pa.record_batch([*(batch[c] for c in ("doc_id", *COUNTS[:5])), pa.array(fails_base(counts)), pa.array(judge(counts, forest, threshold))],
                                  ["doc_id", *COUNTS[:5], "base_failed", "kept"])

    counted = ", ".join(f"{name} bigint" for name in COUNTS[:5])
    return statistics.mapInArrow(run, f"doc_id bigint, {counted}, base_failed boolean, kept boolean")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`quality_report` keeps, with all their columns."""
    forest, threshold = fit_forest(stored(rule_statistics(documents), "rule_statistics"), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                yield part.filter(pa.array(judge(count_rules(part["text"]), forest, threshold)))

    return documents.mapInArrow(run, documents.schema)
