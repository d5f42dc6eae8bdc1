"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers read every text as a whole. Where tokens of both end before a blank
that starts the next token of both, nothing before can depend on what follows, so
the text is cut there into windows, mostly words. A corpus repeats its windows, so
each different pair of id sequences is aligned once and remembered.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.storage import stored
from rebuy.llm.tokens import encoder

#: Windows that are remembered at most; the memory starts anew beyond that.
REMEMBERED = 250_000
#: Longer texts go through the piece tokenizer in parts, cut at single blanks.
PART_CHARS = 1 << 20
#: Up to so many different pairs are sent to all tasks (about 40 MB).
SENT_PAIRS = 1_000_000

#: How byte-level tokenizers of this kind split texts before merging.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{1000}")

_CUT = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer. Its vocabulary writes visible
    Latin-1 characters as themselves and all other bytes, in order, from U+0100 on."""
    from tokenizers import Tokenizer

    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    spelled = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(spelled[c] for c in token) if all(c in spelled for c in token) else token.encode()
    return tokens


class ByteTokenizer:
    """A byte-level BPE tokenizer whose ids follow the order of its merges, so that its
    vocabulary tells all merges."""

    def __init__(self, path: str):
        import tiktoken

        self.tokens = byte_level_tokens(path)
        ranks = {token: k for k, token in enumerate(self.tokens) if token != b"<|endoftext|>"}
        self._fast = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._path = path

    def encode(self, text: str) -> list[int]:
        """Ids of the text with a blank before it, whose tokens always spell it. Special
        tokens are ordinary text."""
        if _LONG_BLANK.search(text):  # beyond what the fast one's pattern can match
            return np.frombuffer(encoder(self._path).encode([" " + text])[0], "<u4").tolist()
        return self._fast.encode_ordinary(" " + text)


class PieceTokenizer:
    """A SentencePiece model whose pieces hold blanks only at their start."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        self._whole = any("▁" in p.lstrip("▁") for p in pieces)
        self.tokens = [bytes([int(p[1:-1], 16)]) if self._model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        """Ids of the text with a blank before it."""
        parts, at = [], 0
        while not self._whole and len(text) - at > PART_CHARS and (cut := _CUT.search(text, at + PART_CHARS)):
            parts.append(text[at:cut.start()])
            at = cut.end()  # the tokenizer adds this blank again
        return list(chain.from_iterable(self._model.encode(part, num_threads=1) for part in [*parts, text[at:]]))


class _Side:
    """What alignment needs to know of each id of one tokenizer."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.marked = np.array([t[:1] == b" " for t in tokens])
        #: Each id as text, before another of its group and as the last one.
        self.names = [f"{k}{end}" for k in range(len(tokens)) for end in (",", last)]


Windows = list[tuple[tuple[int, ...], tuple[int, ...]]]


class Aligner:
    """Aligns the ids of a byte-level tokenizer (a) and a piece tokenizer (b)."""

    def __init__(self, byte_path: str, piece_path: str):
        self._bytes, self._pieces = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self._a, self._b = _Side(self._bytes.tokens, "|"), _Side(self._pieces.tokens, ";")
        self._names = self._a.names + self._b.names
        self._known: dict[tuple[tuple[int, ...], tuple[int, ...]], tuple[str, bytes]] = {}

    def align(self, text: str | None) -> tuple[int, int, bytes, np.ndarray]:
        """Numbers of ids in a and b, the groups as text, and the linked pair of each
        group as ``a << 32 | b``."""
        nothing = 0, 0, b"", np.zeros(0, np.int64)
        if not text:
            return nothing
        ids_a, ids_b = tuple(self._bytes.encode(text)), tuple(self._pieces.encode(text))
        raw = b" " + text.encode()
        if b"".join(map(self._b.tokens.__getitem__, ids_b)) != raw:
            return nothing
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a, ends_b = np.cumsum(self._a.sizes[a]), np.cumsum(self._b.sizes[b])
        ends = np.zeros((2, len(raw) + 1), bool)
        ends[0, ends_a] = ends[1, ends_b] = True
        last_a, last_b = ends[1, ends_a], ends[0, ends_b]  # tokens whose end both share
        cuts_a, cuts_b = self._cuts(a, b, last_a, last_b)
        windows = [(ids_a[i:j], ids_b[k:m]) for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        found = list(map(self._known.get, windows))
        if None in found:
            self._learn(windows, found, cuts_a, cuts_b, a, b, last_a, last_b)
        return len(a), len(b), "".join([groups for groups, _ in found])[:-1].encode(), np.frombuffer(b"".join([links for _, links in found]), np.int64)

    def _cuts(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[list[int], list[int]]:
        """Where windows start in a and b: behind shared ends, if both go on with a
        blank. The numbers of ids come last."""
        at_a, at_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        both = self._a.marked[a[at_a[:-1]]] & self._b.marked[b[at_b[:-1]]]
        return [0, *at_a[:-1][both].tolist(), len(a)], [0, *at_b[:-1][both].tolist(), len(b)]

    def _learn(self, windows: Windows, found: list[tuple[str, bytes] | None], cuts_a: list[int], cuts_b: list[int], a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> None:
        """Align the windows that aren't known yet, and remember them."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        links = (a[last_a] << 32 | b[last_b]).tobytes()
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        codes = np.concatenate([2 * a + last_a, len(self._a.names) + 2 * b + last_b])[order].tolist()
        groups, names = [*group_a.tolist(), len(links) // 8], self._names
        for w in [w for w, known in enumerate(found) if known is None]:
            i, j = cuts_a[w], cuts_a[w + 1]
            spelled = "".join([names[c] for c in codes[i + cuts_b[w]:j + cuts_b[w + 1]]])
            found[w] = self._known[windows[w]] = spelled, links[8 * groups[i]:8 * groups[j]]


@functools.cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """One per Python worker."""
    return Aligner(byte_path, piece_path)


def aligned_documents(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """For each document how many ids both tokenizers give it (``n_a``, ``n_b``), its
    ``groups`` between shared token ends as a digest, and its different linked ``pairs``
    with their ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for text in part["text"]:
                    n_a, n_b, groups, links = aligner.align(text.as_py())
                    pairs, times = np.unique(links, return_counts=True)
                    rows.append((n_a, n_b, len(links), hashlib.sha256(groups).hexdigest() if n_a else "", pairs, times))
                yield pa.record_batch([part["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>")


def _links(aligned: DataFrame, *columns: str) -> DataFrame:
    """One row per document and different pair; one without pair for documents that
    have none."""
    return aligned.select(*columns, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link")).select(*columns, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` is linked in the corpus (``count``), and whether no other
    pair of its second id is linked more often (``best``)."""
    counts = _links(aligned).where("pair IS NOT NULL").groupBy("pair").agg(F.sum("times").alias("count"))
    own = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # as many rows as the first tokenizer has ids, at most
    return counts.select("pair", "count", (F.col("count") == F.max("count").over(own)).alias("best"))


def alignment_report(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How well the tokenizers agree on each document: ``n_a`` and ``n_b`` ids,
    ``n_groups`` stretches between shared token ends, ``n_links`` pairs of tokens that
    end together, ``n_best`` of them the most frequent partner of their second id in
    the corpus, ``count_sum`` the links' frequencies added up, and ``groups_sha256``.

    Texts that are null or empty, or that a tokenizer doesn't spell as they are, have
    zeros and an empty digest. Each row counts, repeated ones too; other columns are
    ignored.
    """
    aligned = stored(aligned_documents(documents, byte_path, piece_path).withColumn("row", F.monotonically_increasing_id()), "aligned_documents")
    counts = stored(pair_counts(aligned), "token_pairs")
    if counts.count() <= SENT_PAIRS:
        counts = F.broadcast(counts)
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    joined = _links(aligned, *kept).join(counts, "pair", "left").groupBy(*kept).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("n_best"), F.coalesce(F.sum(F.col("times") * F.col("count")), F.lit(0)).alias("count_sum"))
    return joined.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
