"""Token ids of whole texts, with the ids of recurring pieces remembered.

A byte-pair tokenizer never merges across the start of a white-space run, so a
text's ids are those of its pieces, one after the other. Corpora repeat most of
their pieces: Arrow numbers the distinct ones of many texts, only these are looked
up, and only unknown ones need a merge search.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rebuy.llm.texts import VISIBLE, text_bytes

#: Pieces that are kept (about 40 bytes each); beyond that, those of the latest texts stay.
REMEMBERED = 1_000_000
#: Bytes of text to encode at once: the more, the fewer pieces are looked up again.
TEXT_BYTES = 4 << 20

_LETTER = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARK = np.isin(np.arange(256), list(b",.;:!?"))
#: The last two bytes of white-space characters beyond ASCII; a few others share them.
_WIDE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81]), np.isin(np.arange(256), [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F])


def piece_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces start in texts that start at ``at``: at each text, at each run
    of white space, and at a mark between a word and white space."""
    begins = np.zeros(len(data) + 1, bool)
    begins[at] = True
    white = ~VISIBLE[data]
    starts = begins[:-1].copy()
    starts[1:] |= white[1:] & ~white[:-1]
    if len(data) and data.max() >= 128:  # a run may have started with a wide blank
        starts[2:] &= ~(_WIDE[0][data[:-2]] & _WIDE[1][data[1:-1]]) | begins[2:-1]
    marks = np.flatnonzero(_MARK[data])
    marks = marks[(marks > 0) & (begins[marks + 1] | white[np.minimum(marks + 1, len(data) - 1)])]
    starts[marks[_LETTER[data[marks - 1]]]] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes texts to unsigned 32-bit ids. Strings that spell a special token are
    ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # Known pieces, all their ids, and where each piece's ids start.
        self._known, self._ids, self._at = pa.array([], pa.large_string()), np.zeros(0, "<u4"), np.zeros(1, np.int64)
        # What the tokenizer makes of a blank and a plain word before it merges.
        shape = self._before_merging(" Ab")
        self._blank = shape[0][:-2] if len(shape) == 1 and shape[0][-2:].lower() == "ab" else None
        self._lowers = shape[0].endswith("ab")

    def _before_merging(self, text: str) -> list[str]:
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self._tokenizer.pre_tokenizer else [text]

    def encode_column(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and where each text's
        start, with the total last. Null and empty texts have none. ``end_id``, if
        given, follows each text's ids."""
        data, at = text_bytes(column)
        starts = piece_starts(data, at)
        spans = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
        coded = spans.dictionary_encode()
        which = self._look_up(coded.dictionary)[coded.indices.to_numpy()]
        begins, counts = self._at[which], np.diff(self._at)[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])]
        at = ends[np.searchsorted(starts, at)]
        return (ids, at) if end_id is None else (np.insert(ids, at[1:], end_id), at + np.arange(len(at)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, little-endian."""
        ids, at = self.encode_column(pa.array(texts, pa.large_string()))
        return [ids[a:b].tobytes() for a, b in zip(at, at[1:])]

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """The numbers of distinct ``pieces`` among the known ones, which they join."""
        where = pc.index_in(pieces, self._known)
        if len(self._known) + where.null_count > REMEMBERED:
            held = np.sort(where.drop_null().to_numpy())
            sizes = np.diff(self._at)[held]
            at = np.concatenate([[0], np.cumsum(sizes)])
            self._ids = self._ids[np.repeat(self._at[held] - at[:-1], sizes) + np.arange(at[-1])]
            self._known, self._at = self._known.take(pa.array(held)), at
            where = pc.index_in(pieces, self._known)
        new = pieces.filter(where.is_null())
        numbers = where.fill_null(0).to_numpy().astype(np.int64)
        if len(new):
            ids, at = self._merge(new.to_pylist())
            numbers[where.is_null().to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(len(new))
            self._known = pa.concat_arrays([self._known, new])
            self._ids, self._at = np.concatenate([self._ids, ids]), np.concatenate([self._at, self._at[-1] + at[1:]])
        return numbers

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and where each piece's start. Plain words after a
        blank go straight to the merges, as the steps before them cost more."""
        found: list[list[int] | None] = [None] * len(pieces)
        if self._blank is not None:
            tokenize = self._tokenizer.model.tokenize
            for k, piece in enumerate(pieces):
                if piece[0] == " " and piece.isascii() and piece[1:].isalpha():
                    found[k] = [t.id for t in tokenize(self._blank + (piece[1:].lower() if self._lowers else piece[1:]))]
        others = [k for k, own in enumerate(found) if own is None]
        if others:
            merged = self._tokenizer.encode([pieces[k] for k in others], is_pretokenized=True, add_special_tokens=False)
            ids, cuts = merged.ids, np.searchsorted(np.array(merged.word_ids, np.int64), np.arange(len(others) + 1)).tolist()
            for k, a, b in zip(others, cuts, cuts[1:]):
                found[k] = ids[a:b]
        return np.array([i for own in found for i in own], "<u4"), np.concatenate([[0], np.cumsum([len(own) for own in found])])


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker and tokenizer file."""
    return PieceEncoder(path)
