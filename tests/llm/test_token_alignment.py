"""Token alignment against a version that compares all token ends."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

from rebuy.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = [None, "", " ", "    ", "word", "The cat's  hat\n\n sat", "The cat's  hat\n\n sat", "日本語 テキスト 😀 é", "a\x00b", "literal ▁ mark", "x \x1f y\t\tz",
         "<|endoftext|> </s> <0x41>", "a" + " " * 1500 + "b", "unbelievable antidisestablishment " * 300]


def by_brute_force(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    spelled = token_alignment.byte_level_tokens(BYTES)
    piece = lambda k: bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
    rows = []
    for text in texts:
        a, b = (first.encode(" " + text).ids, second.encode(text)) if text else ([], [])
        if not text or {b"".join(spelled[k] for k in a), b"".join(map(piece, b))} != {(" " + text).encode()}:
            rows.append((0, 0, [], ""))
            continue
        ends_a, ends_b = list(accumulate(len(spelled[k]) for k in a)), list(accumulate(len(piece(k)) for k in b))
        groups, links, i, k = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            j, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:m])))
            links.append((a[j - 1], b[m - 1]))
            i, k = j, m
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for _, _, links, _ in rows for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest) for n_a, n_b, links, digest in rows]


def test_links_and_groups(spark, monkeypatch):
    """Also where windows are forgotten, long texts are cut and pairs are shuffled."""
    documents = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a long").repartition(3)
    wanted = by_brute_force(TEXTS)
    for sent in (token_alignment.SENT_PAIRS, 0):
        monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
        rows = token_alignment.alignment_report(documents, BYTES, PIECES).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in rows] == wanted
    assert token_alignment.alignment_report(documents.where("false"), BYTES, PIECES).count() == 0


def test_parts_and_memory(monkeypatch):
    text = "one two  three\nfour ▁ five " * 40
    aligner = token_alignment.Aligner(BYTES, PIECES)
    whole = aligner.align(text)
    monkeypatch.setattr(token_alignment, "PART_CHARS", 10)
    monkeypatch.setattr(token_alignment, "REMEMBERED", 2)
    parts = aligner.align(text)
    assert whole[:3] == parts[:3] and whole[3].tolist() == parts[3].tolist()
