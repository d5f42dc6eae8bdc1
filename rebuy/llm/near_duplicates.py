"""Near-duplicate documents: a Jaccard join over word n-grams.

MinHash signatures are cut into bands; documents that share a band meet in a
shuffle. Their full n-gram sets are then compared, so every reported link is
exact. Documents with equal sets travel as one, and pairs are counted where they
meet instead of being written out, so a large group of copies stays as many rows
as it has documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.storage import stored
from rebuy.llm.texts import ALNUM, LOWER, chunks, mix, prefix_hashes, shingles, span_hashes, text_bytes, words

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9995
MAX_HASHES = 110
#: Documents compared with each other in one task; larger groups are compared
#: block by block.
BLOCK_ROWS = 1000
_COLUMNS = 4096


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows, hence fewest false candidates,
    with which a pair at ``similarity`` shares a band with probability
    ``recall``, using at most ``hashes`` hashes."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity**rows)) if similarity < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def _ngrams(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = words(data, at, ALNUM)
    return shingles(span_hashes(prefix_hashes(data), starts, ends), first, n)


def band_hashes(grams: np.ndarray, at: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band for every text that has n-grams."""
    filled = at[:-1][np.diff(at) > 0]
    low = (grams >> np.uint64(32)).astype(np.uint32)
    keys = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, bands, rows)
    found = np.zeros((len(filled), bands), np.uint64)
    for band in range(bands):
        for k in range(rows):
            least = np.minimum.reduceat(_spread(low, keys[0, band, k] | np.uint32(1), keys[1, band, k]), filled)
            found[:, band] = mix(found[:, band] + least + np.uint64(1))
    return found


def _spread(values: np.ndarray, factor: np.uint32, plus: np.uint32) -> np.ndarray:
    values = values * factor
    values ^= values >> np.uint32(15)
    values *= plus | np.uint32(1)
    return values


def _signatures(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, a hash of the n-gram set, and the band hashes; null for texts
    without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                grams, at = _ngrams(part["text"], n)
                filled = np.diff(at) > 0
                owner = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(at))
                order = np.lexsort((grams, owner))
                grams, owner = grams[order], owner[order]
                fresh = np.ones(len(grams), bool)
                fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
                at = np.concatenate([[0], np.cumsum(fresh)])[at]
                grams = grams[fresh]
                sums = np.add.reduceat(mix(grams), at[:-1][filled]) if len(grams) else np.zeros(0, np.uint64)
                keys = np.zeros(len(part), np.int64)
                keys[filled] = sums.view(np.int64)
                found = band_hashes(grams, at, bands, rows) if len(grams) else np.zeros((0, bands), np.uint64)
                ends = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64).ravel()))
                yield pa.record_batch({"doc_id": part["doc_id"], "same": pa.array(keys, mask=~filled), "bands": lists})

    return documents.mapInArrow(run, "doc_id bigint, same bigint, bands array<bigint>")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of the ``a``-``b`` edges is connected to,
    as ``id`` and ``root``."""
    both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    roots = stored(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jumped = lower.join(roots.select(F.col("id").alias("via"), F.col("root").alias("far")), "via").select("id", "old", F.least("via", "far").alias("root"))
        roots = stored(jumped, "roots")
        if roots.where("root != old").isEmpty():
            return roots.select("id", "root")
        roots = roots.select("id", "root")


def _overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    sizes = np.array([len(g) for g in grams])
    _, column, often = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(grams)), sizes)
    shared = often[column] > 1
    row, column = row[shared], np.cumsum(often > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(grams), len(grams)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        there = np.zeros((len(grams), min(_COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        there[row[a:b], column[a:b] - low] = 1
        total += there @ there.T
    return total


def _compare(similarity: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links within a block, or between two blocks, of one candidate group."""
        rows = rows.drop_duplicates("doc_id")
        grams = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
        sizes = np.array([len(g) for g in grams])
        linked = _overlaps(grams) * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6
        np.fill_diagonal(linked, False)
        block = rows["own"].to_numpy()
        if rows["i"].iat[0] != rows["j"].iat[0]:
            linked &= block[:, None] != block
        ids = rows["doc_id"].to_numpy()
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before, root = root, np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        return pd.DataFrame({"doc_id": ids, "root": root, "links": linked @ rows["copies"].to_numpy()})

    return compare


def near_duplicates(documents: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of documents connected by links of at least ``similarity``.

    Returns one row per ``doc_id``: ``class_id`` (the smallest ``doc_id`` of its
    class), ``n_links`` (other documents at least that similar, exact copies
    included) and ``n_copies`` (documents with the same n-grams, itself
    included). A text of fewer than ``n`` words is one n-gram. Documents without
    words, and those without a ``doc_id``, are linked to nothing. Rows that repeat
    a ``doc_id`` are copies of one document. Only ``doc_id`` and ``text`` are read.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signatures = stored(_signatures(texts, n, *choose_bands(similarity)), "signatures")
    known = signatures.where("same is not null and doc_id is not null")
    sets = stored(known.groupBy("same").agg(F.min("doc_id").alias("id"), F.count_distinct("doc_id").alias("copies"), F.first("bands").alias("bands")), "sets")

    entries = sets.select("id", F.posexplode("bands").alias("band", "key"))
    met = entries.groupBy("band", "key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected(entries.join(met, ["band", "key"]).select(F.col("id").alias("a"), "b").where("a != b").distinct())

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found, at = _ngrams(part["text"], n)
                own = [np.unique(found[a:b]).tobytes() for a, b in zip(at, at[1:])]
                yield part.drop_columns(["text"]).append_column("grams", pa.array(own, pa.binary()))

    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = groups.join(sizes, "root").join(sets.select("id", "copies"), "id").select(F.col("id").alias("doc_id"), "root", "blocks", "copies")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    filled = texts.join(members, "doc_id").mapInArrow(grams, "doc_id bigint, root bigint, blocks int, copies bigint, grams binary")
    pairs = filled.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "root", "copies", "grams", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    links = stored(pairs.groupBy("root", "i", "j").applyInPandas(_compare(similarity), "doc_id bigint, root bigint, links bigint"), "links")
    classes = connected(links.where("doc_id != root").select(F.col("doc_id").alias("a"), F.col("root").alias("b")))

    ids = sets.select("same", "id", "copies").join(classes, "id", "left").join(links.groupBy(F.col("doc_id").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
    return signatures.select("doc_id", "same").distinct().join(ids, "same", "left").select(
        "doc_id", F.coalesce("root", "id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("n_copies"))


def distinct_documents(documents: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each class, the one with the
    smallest ``doc_id`` stays, with all its columns."""
    extra = near_duplicates(documents, n, similarity).where("doc_id != class_id").select(F.col("doc_id").alias("extra_id")).distinct()
    return documents.join(extra, documents["doc_id"] == extra["extra_id"], "left_anti")
