"""A small convolutional network that reads bytes and tells good texts from bad.

Every text is read as a whole. Learned filters run over its bytes; their mean
responses in overlapping chunks go through a second layer, the strongest response
of each unit anywhere in the text is kept, and these are combined into one
probability. Training and scoring need numpy alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.texts import chunks, text_bytes

#: Labelled documents that the network learns from, at most, and the longest texts
#: among them in bytes.
FIT_ROWS, FIT_BYTES = 4000, 1 << 16
#: Longer texts are read in segments of so many bytes, which overlap by half a
#: chunk; the strongest responses of all segments count.
SEGMENT_BYTES = 1 << 18
WIDTH, STRIDE = 8, 4
#: Filter positions in half a chunk; chunks overlap by one half.
HALF = 32
FILTERS, UNITS = 16, 16
STEPS, BATCH, RATE = 500, 64, 0.01
#: Distances at which a byte's surroundings are compared with what stood before.
LAGS = range(2, 25)


def _channels() -> np.ndarray:
    """What the filters see of a byte: its kind, one number per kind."""
    kinds = [b"aeiou", b"bcdfghjklmnpqrstvwxyz", bytes(range(65, 91)), b"0123456789", b" ", b"\n", b".,", b"#*$%&|<>"]
    table = np.zeros((256, len(kinds) + 3), np.float32)
    for k, own in enumerate(kinds):
        table[list(own), k] = 1
    table[128:, len(kinds)] = 1
    table[:, len(kinds) + 1] = table.sum(axis=1) == 0
    return table


CHANNELS = _channels()


def read_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The filters' inputs at every position, and the half chunks that each text
    starts with. Each text is filled up with empty bytes to whole half chunks, two
    at least."""
    data, at = text_bytes(column)
    sizes, step = np.diff(at), STRIDE * HALF
    halves = np.maximum(2, -(-sizes // step))
    first = np.concatenate([[0], np.cumsum(halves)])
    place = np.repeat(first[:-1] * step - at[:-1], sizes) + np.arange(len(data))
    laid = np.zeros(first[-1] * step + WIDTH, np.uint8)
    laid[place] = data
    seen = CHANNELS[laid]
    seen[laid == 0] = 0
    four = np.zeros(len(laid), np.uint32)
    for k in range(4):
        four[:len(laid) - 3] |= laid[k:len(laid) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    again = np.zeros(len(laid), bool)
    for lag in LAGS:
        again[lag:] |= four[lag:] == four[:-lag]
    seen[:, -1] = again & (laid != 0)
    windows = np.lib.stride_tricks.sliding_window_view(seen, WIDTH, axis=0)[:-1:STRIDE]
    return windows.reshape(len(windows), -1), first


@dataclass
class Network:
    """Weights of both layers and of the output."""

    filters: np.ndarray
    filter_bias: np.ndarray
    units: np.ndarray
    unit_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def start(cls) -> Network:
        random = np.random.default_rng(11)
        draw = lambda *shape: (random.normal(size=shape) * np.sqrt(2 / shape[0])).astype(np.float32)
        return cls(draw(WIDTH * CHANNELS.shape[1], FILTERS), np.zeros(FILTERS, np.float32), draw(FILTERS, UNITS), np.zeros(UNITS, np.float32), draw(UNITS, 1)[:, 0], np.ones(1, np.float32))

    def respond(self, windows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """The strongest response of each unit in each text, and what the layers
        before it made."""
        found = np.maximum(windows @ self.filters + self.filter_bias, 0)
        half = found.reshape(-1, HALF, FILTERS).mean(axis=1)
        chunk = (half[:-1] + half[1:]) / 2
        chunk[first[1:-1] - 1] = half[first[1:-1] - 1]  # no chunk spans two texts
        unit = np.maximum(chunk @ self.units + self.unit_bias, 0)
        return np.maximum.reduceat(unit, first[:-1], axis=0), found, chunk, unit

    def combine(self, best: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-(best @ self.output + self.output_bias[0]).astype(float)))

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is good; null and empty ones are read as
        blank."""
        texts, step = column.cast(pa.large_binary()).to_pylist(), SEGMENT_BYTES - STRIDE * HALF
        parts = [(k, (t or b"")[a:a + SEGMENT_BYTES]) for k, t in enumerate(texts) for a in range(0, max(1, len(t or b"") - STRIDE * HALF), step)]
        best = np.zeros((len(texts), UNITS), np.float32)
        for a, b in _groups([len(t) for _, t in parts]):
            np.maximum.at(best, [k for k, _ in parts[a:b]], self.respond(*read_bytes(pa.array([t for _, t in parts[a:b]], pa.large_binary())))[0])
        return self.combine(best)

    def gradient(self, windows: np.ndarray, first: np.ndarray, good: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Of the cross-entropy, for each weight."""
        best, found, chunk, unit = self.respond(windows, first)
        wrong = ((self.combine(best) - good) * weight / len(good)).astype(np.float32)
        to_best = wrong[:, None] * self.output
        to_unit = np.zeros_like(unit)
        for k, (a, b) in enumerate(zip(first, np.append(first[1:-1], len(unit)))):
            to_unit[a + unit[a:b].argmax(axis=0), np.arange(UNITS)] += to_best[k]
        to_unit *= unit > 0
        to_chunk = to_unit @ self.units.T
        to_half = np.zeros((len(chunk) + 1, FILTERS), np.float32)
        to_half[:-1] += to_chunk / 2
        to_half[1:] += to_chunk / 2
        last = first[1:-1] - 1
        to_half[last] += to_chunk[last] / 2
        to_half[last + 1] -= to_chunk[last] / 2
        to_found = np.repeat(to_half / HALF, HALF, axis=0) * (found > 0)
        return [windows.T @ to_found, to_found.sum(axis=0), chunk.T @ to_unit, to_unit.sum(axis=0), best.T @ wrong, wrong.sum(keepdims=True)]


def _groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours with about ``SEGMENT_BYTES`` together."""
    start, total = 0, 0
    for k, size in enumerate(sizes):
        if k > start and total + size > SEGMENT_BYTES:
            yield start, k
            start, total = k, 0
        total += size
    if sizes:
        yield start, len(sizes)


def train(texts: list[str | None], good: np.ndarray) -> Network:
    """A network fitted to whole texts by Adam; both classes weigh the same."""
    network, random = Network.start(), np.random.default_rng(5)
    names = [f.name for f in fields(Network)]
    mean, square = ([np.zeros_like(getattr(network, n)) for n in names] for _ in range(2))
    share = np.clip(good.mean(), 0.01, 0.99)
    weight = np.where(good == 1, 0.5 / share, 0.5 / (1 - share))
    for step in range(1, STEPS + 1):
        own = random.choice(len(texts), min(BATCH, len(texts)), replace=False)
        slopes = network.gradient(*read_bytes(pa.array([texts[k] for k in own], pa.string())), good[own], weight[own])
        for k, (name, slope) in enumerate(zip(names, slopes)):
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope**2 - square[k])
            rate = RATE * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            setattr(network, name, (getattr(network, name) - rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32))
    return network


def held_out(doc_id: Column) -> Column:
    """Documents that the network never learns from: a third, by their ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit(documents: DataFrame, labels: DataFrame) -> Network:
    """A network that learned from labelled documents, but no held-out ones. Null
    labels don't count. Without rows of both classes it is untrained."""
    sample = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    sample = sample.select(F.col("doc_id").alias("labelled"), F.col("quality").alias("good"))
    rows = documents.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).where(F.octet_length("text") <= FIT_BYTES)
    rows = sorted((r.labelled, r.text, r.good) for r in rows.select("labelled", "text", "good").collect())  # FIT_ROWS at most
    good = np.array([r[2] for r in rows], float)
    return train([r[1] for r in rows], good) if 0 < good.sum() < len(good) else Network.start()


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every whole text: ``doc_id``, ``held_out``, ``score`` (from 0 to 1,
    higher is better) and ``predicted`` (1 from 0.5 on). Texts alone decide."""
    network = fit(documents, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                yield pa.record_batch({"doc_id": part["doc_id"], "score": pa.array(network.score(part["text"]), pa.float64())})

    scored = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
