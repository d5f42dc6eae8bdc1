"""Toxicity on documents that the model didn't learn from, and where it stands."""

import random

import numpy as np
import pytest

from rebuy.llm import toxicity

# Made up for the test: words that stand for insults.
INSULTS = ["blorfen", "blorfig", "blorfung", "snarkel"]


def document(seed, toxic):
    draw = random.Random(seed)
    sentences = [" ".join("".join(draw.choice(["ta", "mi", "ré", "on"]) for _ in range(draw.randint(1, 3))) for _ in range(draw.randint(3, 9))) for _ in range(draw.randint(1, 40))]
    if toxic:
        place = draw.randrange(len(sentences))
        sentences[place] += " " + draw.choice(INSULTS)
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(k, document(k, k % 4 == 0), int(k % 4 == 0)) for k in range(1200)]
    rows += [(5000, None, None), (5001, "", None), (5002, document(7, False) + " snarkel" + " ta mi" * 300_000, None), (5003, "ta " * 500_000, None), (5004, "\n..!", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    found = toxicity.toxicity_report(table.withColumnRenamed("toxic", "score"), table.select("doc_id", "toxic")).collect()
    return {r.doc_id: r for r in found}, {k: (text, toxic) for k, text, toxic in rows}


def test_held_out_documents(scored):
    found, rows = scored
    held = [k for k in range(1200) if found[k].held_out]
    assert len(found) == len(rows) and len(held) > 150
    assert np.mean([found[k].predicted == rows[k][1] for k in held]) > 0.97


def test_offending_sentences(scored):
    found, rows = scored
    for k in range(0, 1200, 4):
        for offence in found[k].offences:
            sentence = rows[k][0].encode()[offence.start:offence.end].decode()
            assert any(word in sentence for word in INSULTS) and "." not in sentence


def test_odd_texts(scored):
    found, _ = scored
    assert [found[k].predicted for k in (5000, 5001, 5002, 5003, 5004)] == [0, 0, 1, 0, 0]
    assert found[5000].score == found[5001].score == min(r.score for r in found.values())


def test_without_both_classes(spark):
    documents = spark.createDataFrame([(1, "ta"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    for own, score in ((labels, {0.0, 1.0}), (labels.where("false"), {0.0})):
        with pytest.warns(UserWarning, match="both classes"):
            found = toxicity.toxicity_report(documents, own).collect()
        assert len(found) == 2 and {r.score for r in found} <= score
    assert toxicity.toxicity_report(documents.where("false"), labels).count() == 0
