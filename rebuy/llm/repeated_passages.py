"""Removing passages that stand elsewhere in the corpus too, exactly to the byte.

The longest previous factor of a position is the length of the longest string
from there that also starts earlier. Only whether it reaches ``length`` matters,
so suffixes are ordered by their first ``length`` bytes alone: suffixes with equal
beginnings form one run, and a position has an earlier match exactly if it isn't
the smallest of its run. Runs are kept as counts and smallest positions, which
combine before they are shuffled, and most positions never enter them:

1. From each window of ``length`` bytes, the shorter gram with the smallest hash
   is its anchor. Equal windows have equal anchors, and neighbouring windows share
   theirs, so a text is a short list of anchors with the windows they stand for.
2. An anchor that occurs once has no repeated window. Where all bytes around two
   anchors are equal, all their windows are.
3. Only what is left, the borders of repeated passages, is compared by window.

The same works over words instead of bytes, which finds passages of a number of
words however short these are, and whatever stands between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.storage import stored
from rebuy.llm.texts import ALNUM, LOWER, chunks, prefix_hashes, running_hashes, span_hashes, text_bytes, words

LENGTH = 400
_POSITION_BITS = 31
#: Bytes of text handled at once: each takes up to a hundred bytes of memory.
_CHUNK_BYTES = 1 << 20

#: Gives the running hash of all units of a text column, and where each text
#: starts in them, with the total last.
Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def byte_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(column)
    return prefix_hashes(data), at


def word_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of letters and digits; case doesn't count."""
    data, at = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = words(data, at, ALNUM)
    return running_hashes(span_hashes(prefix_hashes(data), starts, ends)), first


def _gram(length: int) -> int:
    return max(1, length * 3 // 4)


def _anchors(running: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first and last window, hash
    of the anchor's gram with its place in the window, hash of all their units."""
    gram, size = _gram(length), len(running) - 1
    starts = np.arange(max(0, size - gram + 1))
    # Hash in the upper bits, position in the lower: the leftmost of equal grams wins.
    keys = span_hashes(running, starts, starts + gram)
    keys = (keys >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | starts.astype(np.uint64)
    width = length - gram + 1
    n = size - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)

    owner = np.searchsorted(at, np.arange(n), "right") - 1
    inside = np.arange(n) + length <= at[owner + 1]
    new = np.ones(n, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new & inside)
    after = np.searchsorted(np.flatnonzero(new), first, "right")
    last = np.append(np.flatnonzero(new), n)[after] - 1
    last = np.minimum(last, at[owner[first] + 1] - length)
    place = anchor[first]
    return owner[first], first, last, span_hashes(running, place, place + gram).view(np.int64), span_hashes(running, first, last + length).view(np.int64)


def _anchor_rows(texts: DataFrame, length: int, units: Units) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", _CHUNK_BYTES):
                running, at = units(part["text"])
                owner, first, last, gram, around = _anchors(running, at, length)
                yield pa.record_batch({"doc_id": part["doc_id"].take(pa.array(owner)), "gram": pa.array(gram), "around": pa.array(around),
                                       "first": pa.array(first - at[owner]), "last": pa.array(last - at[owner])})

    return texts.mapInArrow(run, "doc_id bigint, gram bigint, around bigint, first bigint, last bigint")


def _windows(asked: DataFrame, length: int, units: Units) -> DataFrame:
    """A row per window of the asked runs of each text: hash, and position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.filter(batch["runs"].is_valid()), "text", _CHUNK_BYTES):
                running, at = units(part["text"])
                runs = part["runs"].flatten()
                owner = np.repeat(np.arange(len(part)), part["runs"].value_lengths().to_numpy())
                first, last = (runs.field(k).to_numpy() for k in (0, 1))
                sizes = last - first + 1
                begin = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                owner = np.repeat(owner, sizes)
                hashes = span_hashes(running, begin + at[owner], begin + at[owner] + length)
                yield pa.record_batch({"window": pa.array(hashes.view(np.int64)), "doc_id": part["doc_id"].take(pa.array(owner)), "start": pa.array(begin)})

    return asked.mapInArrow(run, "window bigint, doc_id bigint, start bigint")


def repeated_runs(documents: DataFrame, length: int = LENGTH, keep_first: bool = True, units: Units = byte_units) -> DataFrame:
    """Ranges of bytes, or of other ``units``, to remove, as ``doc_id`` and ``runs`` (sorted, disjoint
    ``start``-``end`` structs); documents without any are absent.

    A byte is in a range if a string of ``length`` bytes over it also starts
    earlier: in a document with a smaller ``doc_id``, or further ahead in its own.
    With ``keep_first=False``, starting anywhere else is enough. Matches never
    cross documents, and all are judged on the text as given. With other units,
    ``length`` and the ranges count those.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    anchors = stored(_anchor_rows(texts, length, units), "anchors")
    often = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    met = stored(anchors.join(often, "gram", "left_semi"), "repeated_anchors")

    kinds = stored(met.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("least")), "surroundings")
    unlike = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    mixed = kinds.join(unlike, "gram").select("least.*").distinct()
    asked = mixed.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    copies = met.join(kinds.where("n > 1").select("gram", "around", "least"), ["gram", "around"])
    if keep_first:
        copies = copies.where((F.col("doc_id") != F.col("least.doc_id")) | (F.col("first") != F.col("least.first")))
    whole = copies.select("doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    windows = stored(_windows(texts.join(asked, "doc_id"), length, units), "windows")
    place = F.struct("doc_id", "start")
    if keep_first:
        borders = windows.join(windows.groupBy("window").agg(F.min(place).alias("least")), "window").where(place != F.col("least"))
    else:
        borders = windows.join(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1"), "window", "left_semi")
    borders = borders.select("doc_id", "start", (F.col("start") + length).alias("end"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for own in batch["runs"]:
                start, end = (own.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.append(True, start[1:] > end[:-1])
                merged.append([{"start": a, "end": b} for a, b in zip(start[new], end[np.append(new[1:], True)])])
            yield pa.record_batch({"doc_id": batch["doc_id"], "runs": pa.array(merged, batch.schema.field("runs").type)})

    runs = whole.unionByName(borders).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return stored(runs.mapInArrow(merge, "doc_id bigint, runs array<struct<start:bigint,end:bigint>>"), "repeated_runs")


def _cut(column: pa.Array, runs: pa.Array) -> list[bytes]:
    kept = []
    for text, own in zip(column.cast(pa.large_binary()).to_pylist(), runs.to_pylist()):
        text, at, parts = text or b"", 0, []
        for r in own or ():
            parts.append(text[at:r["start"]])
            at = r["end"]
        kept.append(b"".join([*parts, text[at:]]))
    return kept


def kept_bytes(documents: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` of its text, the ``runs`` removed
    (null: none) and ``kept``, the remaining bytes. A null text is empty. A range
    may cut a character in two, so ``kept`` is binary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sizes = np.diff(text_bytes(part["text"])[1])
                yield pa.record_batch({"doc_id": part["doc_id"], "n_bytes": pa.array(sizes), "runs": part["runs"], "kept": pa.array(_cut(part["text"], part["runs"]), pa.binary())})

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.join(repeated_runs(documents, length, keep_first), "doc_id", "left").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, runs array<struct<start:bigint,end:bigint>>, kept binary")


def removal_report(documents: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and ranges removed where every occurrence of a
    repeated passage goes, and a digest of what remains."""
    removed = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return kept_bytes(documents, keep_first=False).select(
        "doc_id", "n_bytes", F.coalesce(removed, F.lit(0)).alias("n_removed"), F.coalesce(F.size("runs"), F.lit(0)).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _with_words(text: str, runs: list[dict] | None, word_runs: list[dict]) -> list[dict]:
    """Byte ranges that cover ``runs`` and, from their first word to their last,
    ``word_runs``."""
    data, at = text_bytes(pa.array([text]))
    starts, ends, _ = words(LOWER[data], at, ALNUM)
    merged: list[dict] = []
    for start, end in sorted([*((r["start"], r["end"]) for r in runs or ()), *((int(starts[r["start"]]), int(ends[r["end"] - 1])) for r in word_runs)]):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def without_repeats(documents: DataFrame, length: int = LENGTH, n_words: int | None = None) -> DataFrame:
    """The documents without passages that also stand earlier in the corpus.

    A passage is ``length`` equal bytes or, if ``n_words`` is given, also that many
    equal words. All columns stay; ``n_chars``, where there is one, follows the new
    text. Parts of characters at the edges of a removed range go too. Documents of
    which no word remains are left out; those without a text or ``doc_id`` stay.
    """
    runs = repeated_runs(documents, length).select(F.col("doc_id").alias("cut_id"), F.col("runs").alias("cut_runs"))
    if n_words:
        by_word = repeated_runs(documents, n_words, units=word_units).select(F.col("doc_id").alias("cut_id"), F.col("runs").alias("cut_words"))
        runs = runs.join(by_word, "cut_id", "full")
    else:
        runs = runs.withColumn("cut_words", F.lit(None).cast(runs.schema["cut_runs"].dataType))
    names, schema = documents.columns, documents.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch["cut_runs"]
            if batch["cut_words"].null_count < len(batch):
                every = zip(batch["text"], cuts.to_pylist(), batch["cut_words"].to_pylist())
                cuts = pa.array([_with_words(text.as_py(), own, by_word) if by_word else own for text, own, by_word in every], cuts.type)
            texts = [t.decode("utf-8", "ignore") if own else None for t, own in zip(_cut(batch["text"], cuts), cuts.is_valid().to_pylist())]
            texts = pa.array(texts, batch["text"].type)
            cut = texts.is_valid()
            columns = {name: batch[name] for name in names}
            columns["text"] = pc.if_else(cut, texts, batch["text"])
            if "n_chars" in columns:
                columns["n_chars"] = pc.if_else(cut, pc.utf8_length(texts).cast(batch["n_chars"].type), batch["n_chars"])
            yield pa.record_batch(columns).filter(pc.or_(pc.invert(cut), pc.match_substring_regex(texts, "[0-9A-Za-z]|[^\\x00-\\x7F]").fill_null(False)))

    return documents.join(runs, F.col("doc_id") == F.col("cut_id"), "left").drop("cut_id").mapInArrow(run, schema)
