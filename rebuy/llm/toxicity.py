"""Toxic texts and the sentences that make them so, learned from labels of whole
documents.

A label says that something in a document is toxic, not where. So a document is
taken as a bag of sentences, each toxic by itself with a probability that its words
decide; the document is toxic unless none of them is (noisy-or). Fitting this to
document labels teaches which words matter, and the sentences' own probabilities
then show where they stand.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.texts import ALNUM, LOWER, mix, prefix_hashes, span_hashes, text_bytes, words

#: Labelled documents that the model learns from, at most, and their bytes together.
FIT_ROWS, FIT_BYTES = 5000, 16 << 20
#: Longer texts are read in parts, cut at white space. The parts' sentences count together.
PART_BYTES = 1 << 20
#: A sentence of more words is judged in stretches of so many.
SENTENCE_WORDS = 40
#: A word weighs by itself and by its beginnings of so many bytes, which most of its
#: inflected forms share.
STEMS = (4, 5, 6)
#: A word or beginning is learned if so many sampled documents hold it.
WORD_DOCUMENTS = 3
#: Logit of a sentence without telling words. So low that those of a book don't add up.
SENTENCE = -10.0
#: Logit of a toxic label that no sentence explains.
UNEXPLAINED = -5.0
STEPS, BATCH, RATE, PENALTY = 300, 256, 0.1, 3e-5

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True

OFFENCE = "array<struct<start: bigint, end: bigint, score: double>>"


@dataclass
class Bags:
    """Hashes of each sentence's different words and their beginnings, the first of each sentence, the first
    sentence of each text (with the totals last), and where sentences start and end in
    their text."""

    words: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_sentences(column: pa.Array) -> Bags:
    """Sentences of all texts, as words in lower case. They end at ``. ! ?`` or a line
    end. Null texts and those without words have none."""
    data, at = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = words(data, at, ALNUM)
    passed = np.concatenate([[0], np.cumsum(_ENDS[data])])[starts]
    new = np.ones(len(starts), bool)
    new[1:] = passed[1:] != passed[:-1]
    new[first[first < len(starts)]] = True
    heads = np.flatnonzero(new)
    place = np.arange(len(starts)) - np.repeat(heads, np.diff(np.append(heads, len(starts))))
    heads = np.flatnonzero(place % SENTENCE_WORDS == 0)
    texts = np.searchsorted(heads, first)
    before = np.repeat(at[:-1], np.diff(texts))
    spans = starts[heads] - before, ends[np.append(heads[1:], len(starts)) - 1] - before
    running = prefix_hashes(data)
    whole = span_hashes(running, starts, ends)
    sentence = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(starts))))
    own = np.sort(np.unique(mix(whole + sentence.astype(np.uint64)) ^ whole, return_index=True)[1])
    stems = [span_hashes(running, starts[own], np.minimum(starts[own] + n, ends[own])) + np.uint64(n) for n in STEMS]
    forms = np.stack([whole[own], *stems], axis=1)
    return Bags(forms.ravel(), np.searchsorted(own, np.append(heads, len(starts))) * forms.shape[1], texts, *spans)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each stretch between neighbours in ``first``; 0 for empty ones."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[first])


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


@dataclass
class ToxicityModel:
    """Weights of known words, of any sentence, and of documents whose label no
    sentence explains. All are logits, and unknown words weigh nothing."""

    known: np.ndarray
    weights: np.ndarray
    sentence: float
    unexplained: float

    def logits(self, bags: Bags) -> np.ndarray:
        """How toxic each sentence is."""
        weights = np.append(self.weights, 0)
        place = np.searchsorted(self.known, bags.words)
        found = np.append(self.known, 0)[place] == bags.words
        return self.sentence + _sums(weights[np.where(found, place, len(self.known))], bags.sentences)

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Probability that each text is toxic, and byte range and probability of the
        sentences that are toxic by themselves."""
        clean = np.full(len(texts), float(_softplus(self.unexplained)))
        offences: list[list[tuple[int, int, float]]] = [[] for _ in texts]
        for own in _groups(texts):
            bags = read_sentences(pa.array([part for _, _, part in own], pa.large_binary()))
            logits = self.logits(bags)
            np.add.at(clean, [k for k, _, _ in own], _sums(_softplus(logits), bags.texts))
            for s in np.flatnonzero(logits >= 0):
                k, before, _ = own[np.searchsorted(bags.texts, s, "right") - 1]
                offences[k].append((before + int(bags.starts[s]), before + int(bags.ends[s]), float(1 / (1 + np.exp(-logits[s])))))
        return -np.expm1(-clean), offences


def _groups(texts: list[bytes | None]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Parts of texts with about ``PART_BYTES`` together: the text's number, where
    the part starts in it, and its bytes."""
    own, size = [], 0
    for k, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            end = at + PART_BYTES
            if end < len(text):
                end = max(text.rfind(b" ", at, end), text.rfind(b"\n", at, end)) + 1 or end
            part = text[at:end]
            if own and size + len(part) > PART_BYTES:
                yield own
                own, size = [], 0
            own.append((k, at, part))
            size, at = size + len(part), end
    if own:
        yield own


def _read_all(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of hashes for each word of all sentences, the first row of each sentence
    (with the total last), and the sentence's text."""
    forms, sizes, of_sentence = [np.zeros((0, len(STEMS) + 1), np.uint64)], [], []
    for own in _groups([t.encode() if t else None for t in texts]):
        bags = read_sentences(pa.array([part for _, _, part in own], pa.large_binary()))
        forms.append(bags.words.reshape(-1, len(STEMS) + 1))
        sizes.append(np.diff(bags.sentences) // (len(STEMS) + 1))
        of_sentence.append(np.repeat([k for k, _, _ in own], np.diff(bags.texts)))
    return np.concatenate(forms), np.concatenate([[0], *sizes]).cumsum().astype(int), np.concatenate([np.zeros(0, int), *of_sentence])


def _vocabulary(forms: np.ndarray, of_text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that enough texts hold, and for each word's hashes their places among
    them; others get the place behind the last."""
    known, slot, total = [], np.empty(forms.shape, np.int32), 0
    for k in range(forms.shape[1]):
        own, index = np.unique(forms[:, k], return_inverse=True)
        once = np.unique(index * np.int64(n_texts) + of_text) // n_texts
        common = np.bincount(once, minlength=len(own)) >= WORD_DOCUMENTS
        slot[:, k] = np.where(common, np.cumsum(common) - 1 + total, -1)[index]
        known.append(own[common])
        total += len(known[-1])
    slot[slot < 0] = total
    return np.concatenate(known), slot


def train(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """A model fitted to document labels by Adam on the noisy-or's cross-entropy, in
    batches of neighbours; ``texts`` should be in random order."""
    forms, heads, of_sentence = _read_all(texts)
    known, slot = _vocabulary(forms, np.repeat(of_sentence, np.diff(heads)), len(texts))
    texts_at = np.searchsorted(of_sentence, np.arange(len(texts) + 1))
    values = np.zeros(len(known) + 1)  # the last word stands for all unknown ones
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rare = np.sqrt((len(toxic) - toxic.sum()) / toxic.sum())  # how much more a toxic text weighs
    starts = range(0, len(texts), BATCH)
    for step in range(1, STEPS + 1):
        at = starts[step % len(starts)]
        first = texts_at[at:at + BATCH + 1]
        sentences = heads[first[0]:first[-1] + 1] * slot.shape[1]
        own = slot.ravel()[sentences[0]:sentences[-1]]
        first, sentences, label = first - first[0], sentences - sentences[0], toxic[at:at + BATCH]
        logits = SENTENCE + _sums(values[own], sentences)
        clean = _softplus(UNEXPLAINED) + _sums(_softplus(logits), first)
        # Slope of the cross-entropy by -log(chance that nothing in the text is toxic).
        slope = np.where(label == 1, -rare / np.expm1(np.clip(clean, 1e-9, 500)), 1) / len(label)
        by_sentence = np.repeat(slope, np.diff(first)) / (1 + np.exp(-logits))
        by_word = np.bincount(own, np.repeat(by_sentence, np.diff(sentences)), minlength=len(values))
        steep = by_word + PENALTY * values
        steep[-1] = 0
        mean += 0.1 * (steep - mean)
        square += 0.01 * (steep**2 - square)
        rate = RATE * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        values -= rate * mean / (np.sqrt(square) + 1e-8)
    order = np.argsort(known)
    return ToxicityModel(known[order], values[:-1][order], SENTENCE, UNEXPLAINED)


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from: a fifth, by their ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that learned from labelled documents, but no held-out ones. Null labels
    don't count. Without documents of both classes, a warning is given and every text
    gets the share of toxic ones among the labels (0 without labels)."""
    chosen = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(FIT_ROWS).select(F.struct("doc_id", "toxic").alias("label"))
    texts = documents.select(F.struct("doc_id", "text").alias("document"))
    rows = texts.join(F.broadcast(chosen), F.col("document.doc_id") == F.col("label.doc_id"))
    order = Window.orderBy(F.xxhash64("label.doc_id"), "label.doc_id", "label.toxic", "document.text")
    sample = rows.where(F.coalesce(F.octet_length("document.text"), F.lit(0)) <= FIT_BYTES).select("document.text", "label.toxic", F.row_number().over(order).alias("place"), F.sum(F.coalesce(F.octet_length("document.text"), F.lit(0))).over(order).alias("bytes"))
    found = sorted((r.place, r.text, r.toxic) for r in sample.where(F.col("bytes") <= FIT_BYTES).collect())
    toxic = np.array([r[2] for r in found], float)
    if not 0 < toxic.sum() < len(toxic):
        warnings.warn("no labelled documents of both classes to learn toxicity from", stacklevel=2)
        share = toxic.mean() if len(toxic) else 0.0
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf, np.inf if share else -np.inf)
    return train([r[1] for r in found], toxic)


def find_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` (from 0 to 1, higher is more
    toxic) and ``offences``, the byte ranges of toxic sentences in the UTF-8 text, with
    their own scores. Null and empty texts have none and get the lowest score; repeated
    rows are scored alike; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            scores, offences = model.score(batch["text"].cast(pa.large_binary()).to_pylist())
            found = pa.array([[{"start": a, "end": b, "score": s} for a, b, s in own] for own in offences], kind)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64()), "offences": found})

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, f"doc_id bigint, score double, offences {OFFENCE}")


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`find_toxic` with a model learned from ``labels`` (``doc_id``, ``toxic``),
    and for each document whether it was ``held_out`` and what is ``predicted`` (1 from
    a score of 0.5 on)."""
    scored = find_toxic(documents, fit(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offences")
