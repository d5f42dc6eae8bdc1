"""Ids of text pieces equal those that the tokenizer gives whole texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rebuy.llm import tokens

#: Made-up parts that meet in every order: blanks of all kinds, marks, and letters with accents.
PARTS = [" ", "\n", "\t", " ", "　", " ", "\x1f", "\x85", "\r\n", "  ", "a", "Word", "é", "中", "3", ".", ",", "!", "'s", "é,", "a,", "©", "́", "Σ", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_any_mix_of_blanks_and_marks_while_pieces_are_forgotten(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 300)
    path, chosen = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(3)
    tokenizer, encoder = Tokenizer.from_file(path), tokens.PieceEncoder(path)
    tokenizer.encode_special_tokens = True
    for _ in range(40):
        texts = [None, "", *("".join(chosen.choices(PARTS, k=chosen.randint(0, 14))) for _ in range(50))]
        expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
        assert len(encoder._known) <= 600
