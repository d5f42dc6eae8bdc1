"""Hard negatives: for an item and one like it, the items of other kinds that look
most alike without passing for the same.

Vectors are scaled to whole numbers, so that scores (inner products) are exact and
ties are real. They are sorted along a Hilbert curve, which keeps neighbours
together, and stored in blocks with the smallest and largest value of every
dimension. These bound each block's scores with any anchor, so an anchor's windows
of wanted scores are only compared with blocks that can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.storage import stored

BLOCK_ROWS = 1024
#: Anchors that are looked up together. They and their windows are sent to all tasks.
GROUP_ROWS = 20_000
#: The curve runs through the dimensions that vary most, each cut into 2**BITS cells.
CURVE_DIMENSIONS, BITS = 15, 4
#: Anchors compared with a block at once.
SLAB = 256

BLOCKS = "block bigint, low binary, high binary, ids binary, labels binary, vectors binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row's cell along the Hilbert curve, by J. Skilling's transform
    (2004). ``cells`` holds numbers below ``2**bits``; columns times bits may be 63."""
    axes, one = cells.T.astype(np.int64), np.int64(1)
    for level in range(bits - 1, 0, -1):
        below = (one << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for a, b in zip(axes, axes[1:]):
        b ^= a
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (one << level) - 1, 0)
    keys = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flips) >> level) & 1
    return keys


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; short ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that can take part, as ``vec_id``, ``label`` and ``vector`` (components
    times ``scale``, rounded down). Rows with any null in them, or with a component
    that is no finite number, can't."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), vector.alias("vector"))


def _spread(rows: DataFrame, width: int) -> list:
    """For the dimensions that vary most: their number, smallest and largest value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["vector"], width)
            if len(values):
                yield pa.record_batch({"d": np.arange(width), "n": np.full(width, len(values)), "low": values.min(axis=0), "high": values.max(axis=0),
                                       "total": values.sum(axis=0), "square": (values**2).sum(axis=0)})

    parts = rows.select("vector").mapInArrow(run, "d bigint, n bigint, low double, high double, total double, square double")
    variance = F.sum("square") / F.sum("n") - (F.sum("total") / F.sum("n")) ** 2
    found = parts.groupBy("d").agg(F.min("low").alias("low"), F.max("high").alias("high"), variance.alias("variance"))
    return found.orderBy(F.desc("variance"), "d").limit(CURVE_DIMENSIONS).collect()


def block_table(rows: DataFrame, width: int) -> DataFrame:
    """Rows packed into blocks of neighbours along the curve, each with its smallest
    and largest value per dimension. Equal vectors may lie in several blocks."""
    spread = _spread(rows, width)
    dims = [r.d for r in spread]
    low = np.array([r.low for r in spread])
    step = np.maximum(np.array([r.high for r in spread]) - low, 1) / 2**BITS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip((_matrix(batch["vector"], width)[:, dims] - low) / step, 0, 2**BITS - 1)
            yield batch.append_column("key", pa.array(hilbert_keys(cells.astype(np.int64), BITS) if dims else np.zeros(len(batch), np.int64)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held, n, block = [], 0, TaskContext.get().partitionId() << 32

        def blocks(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, n, block
            table = pa.Table.from_batches(held)
            at = 0
            while n - at >= BLOCK_ROWS or (last and at < n):
                own = table.slice(at, BLOCK_ROWS)
                values = _matrix(own["vector"], width)
                small = np.abs(values).max(initial=0) < 2**15
                cells = [values.min(axis=0), values.max(axis=0), own["vec_id"].to_numpy(), own["label"].to_numpy(), values.astype("<i2") if small else values]
                yield pa.record_batch([pa.array([block]), *(pa.array([x.tobytes()]) for x in cells)], ["block", "low", "high", "ids", "labels", "vectors"])
                at, block = at + BLOCK_ROWS, block + 1
            held, n = table.slice(at).to_batches(), max(0, n - at)

        for batch in batches:
            if batch.num_rows:
                held, n = [*held, batch], n + batch.num_rows
                if n >= BLOCK_ROWS:
                    yield from blocks(last=False)
        if n:
            yield from blocks(last=True)

    keyed = rows.mapInArrow(place, "vec_id bigint, label bigint, vector array<double>, key bigint")
    sorted_rows = keyed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
    return sorted_rows.mapInArrow(pack, BLOCKS)


@dataclass
class Windows:
    """Anchors, and for each the same number of score ranges to be filled from the top
    with rows of its own label, or else of other labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool

    def wanted(self, low: np.ndarray, high: np.ndarray, reached: np.ndarray | float = -np.inf) -> np.ndarray:
        """Anchors with a window that a block of these bounds may hold scores for, of
        what is at least as high as the last score kept so far (``reached``)."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        largest, smallest = up @ high + down @ low, up @ low + down @ high
        return np.flatnonzero(((largest[:, None] >= np.maximum(self.least, reached)) & (smallest[:, None] <= self.most)).any(axis=1))


@dataclass
class Best:
    """The first ``k`` rows found so far for each window: highest score first, ties to
    the smallest id."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, windows: Windows, k: int) -> Best:
        return cls(np.full((*windows.least.shape, k), -np.inf), np.full((*windows.least.shape, k), -1))

    def add(self, windows: Windows, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        allowed = ids != windows.ids[anchors, None]
        allowed &= (labels == windows.labels[anchors, None]) == windows.same_label
        k = self.ids.shape[-1]
        for w in range(windows.least.shape[1]):
            floor = np.maximum(windows.least[anchors, w], self.scores[anchors, w, -1])
            fits = allowed & (scores >= floor[:, None]) & (scores <= windows.most[anchors, w, None])
            some = np.flatnonzero(fits.any(axis=1))
            if not len(some):
                continue
            own = np.where(fits[some], scores[some], -np.inf)
            if own.shape[1] > k:  # what lies below the k-th score can't be among the first k
                own[own < np.partition(own, -k, axis=1)[:, -k, None]] = -np.inf
            row, column = np.nonzero(own > -np.inf)
            rows = np.concatenate([row, np.repeat(np.arange(len(some)), k)])
            value = np.concatenate([own[row, column], self.scores[anchors[some], w].ravel()])
            name = np.concatenate([ids[column], self.ids[anchors[some], w].ravel()])
            order = np.lexsort((name, -value, rows))
            first = np.searchsorted(rows[order], np.arange(len(some)))
            kept = order[first[:, None] + np.arange(k)]
            self.scores[anchors[some], w], self.ids[anchors[some], w] = value[kept], name[kept]


def search(blocks: DataFrame, windows: Windows, k: int) -> DataFrame:
    """The first ``k`` rows of each window over all blocks, as ``anchor`` and ``window``
    (places in ``windows``), ``place`` from 1, ``id`` and ``score``."""
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast(windows)  # GROUP_ROWS anchors at most

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = [len(shared.value.wanted(np.frombuffer(low.as_py()), np.frombuffer(high.as_py()))) > 0 for low, high in zip(batch["low"], batch["high"])]
            yield batch.select(["block"]).filter(pa.array(needed, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        best = Best.none(windows, k)
        for batch in batches:
            for low, high, ids, labels, vectors in zip(*(batch[c] for c in ("low", "high", "ids", "labels", "vectors"))):
                ids, labels, vectors = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(labels.as_py(), np.int64), vectors.as_py()
                anchors = windows.wanted(np.frombuffer(low.as_py()), np.frombuffer(high.as_py()), best.scores[:, :, -1])
                values = np.frombuffer(vectors, "<i2" if len(vectors) == 2 * len(ids) * windows.vectors.shape[1] else "<f8")
                values = values.reshape(len(ids), -1).astype(float).T
                for at in range(0, len(anchors), SLAB):
                    own = anchors[at:at + SLAB]
                    best.add(windows, own, windows.vectors[own] @ values, ids, labels)
        anchor, window, place = np.nonzero(best.scores > -np.inf)
        yield pa.record_batch({"anchor": anchor, "window": window, "id": best.ids[anchor, window, place], "score": best.scores[anchor, window, place].astype(np.int64)})

    needed = blocks.select("block", "low", "high").mapInArrow(choose, "block bigint")
    found = blocks.join(needed, "block", "left_semi").mapInArrow(compare, "anchor bigint, window bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _group(anchors: DataFrame, number: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of one group of anchors."""
    rows = anchors.where(F.col("part") == number).select("vec_id", "label", "vector").orderBy("vec_id").toArrow().combine_chunks()
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the
    first ``negatives`` rows of other labels that score from ``least`` to ``most``
    percent of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored,
    and so are rows that aren't :func:`usable`. Vectors of unequal length are filled up
    with zeros. Of rows that repeat an anchor's ``vec_id``, the smallest is the anchor
    and none is its candidate; other repeated rows count each. Anchors or positives
    without a match have no rows. Scores are exact below 2**53. ``is_anchor`` is a
    condition on ``vec_id``.
    """
    rows = usable(vectors, scale)
    spark = rows.sparkSession
    size = rows.agg(F.max(F.size("vector")).alias("width"), F.count_if(is_anchor).alias("anchors")).first()
    width = max(size.width or 0, 1)
    blocks = stored(block_table(rows, width), "vector_blocks")
    parts = -(-size.anchors // GROUP_ROWS)
    first = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(first.select("vec_id", "row.*", F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))).alias("part")), "anchors")
    results = []
    for number in range(parts):
        ids, labels, own = _group(anchors, number, width)
        everything = np.full((len(ids), 1), -np.inf)
        found = search(blocks, Windows(ids, labels, own, everything, -everything, True), positives).toArrow().combine_chunks()
        anchor, place = found["anchor"].to_numpy(), found["place"].to_numpy() - 1
        score, match = np.full((len(ids), positives), -1), np.full((len(ids), positives), -1)
        score[anchor, place], match[anchor, place] = found["score"].to_numpy(), found["id"].to_numpy()
        # A negative score has no range below it: both bounds are then impossible.
        low = np.where(score < 0, np.inf, -(-least * score // 100))
        windows = Windows(ids, labels, own, low, np.where(score < 0, -np.inf, most * score // 100), False)
        chosen = search(blocks, windows, negatives)
        names = spark.createDataFrame(pa.table({"anchor": anchor, "window": place, "anchor_id": ids[anchor], "positive_id": match[anchor, place], "positive_score": score[anchor, place]}))
        results.append(stored(chosen.join(names, ["anchor", "window"]).select(
            "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard_negatives"))
    empty = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for part in results:
        empty = empty.unionByName(part)
    return empty
