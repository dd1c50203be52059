import zlib

import numpy as np
import pyarrow as pa
import pytest

from arpent.llm.queries import toxicity_scores
from arpent.llm.toxicity import fit_toxicity_model
from tests.llm.samples import EDGE_CASE_ROWS, sort_by_repr, generate_text, rows

# Insults made up for the tests.
TOXIC_WORDS = ["grumpkin", "blockwit", "mudbrain"]
DOCUMENTS = [
    (1000 + i, generate_text(i) + f" {TOXIC_WORDS[i % 3]}!" * (i % 4 == 0))
    for i in range(300)
]
LABELS = [(1000 + i, int(i % 4 == 0)) for i in range(300)]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_scores_separate_classes_on_held_out_documents(spark, folder, table):
    labels = {row["doc_id"]: row["toxic"] for row in table("labels")}
    result = toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in result
    )
    clean, toxic = (
        np.array([r.score for r in result if r.held_out and labels.get(r.doc_id) == y])
        for y in (0, 1)
    )
    assert (toxic[:, None] > clean).mean() > 0.85
    assert (toxic >= 0.5).mean() >= 0.5 and (clean >= 0.5).mean() < 0.05


def test_ngram_embeddings_generalize_to_unseen_misspellings(spark, documents):
    model = fit_toxicity_model(
        documents(DOCUMENTS), spark.createDataFrame(LABELS, "doc_id long, toxic int")
    )
    suffixes = ["grumpkinn", "BLOCKWITZ", "muddbrain", "", "pleasant"]
    scores = model.score(
        pa.array([f"{generate_text('new', 40)} {suffix}" for suffix in suffixes])
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False, False]


def test_model_does_not_overfit_small_training_set(spark, documents):
    model = fit_toxicity_model(
        documents(DOCUMENTS),
        spark.createDataFrame(LABELS[:80], "doc_id long, toxic int"),
    )
    scores = model.score(pa.array([text for _, text in DOCUMENTS[80:]]))
    assert (scores >= 0.5).tolist() == [label == 1 for _, label in LABELS[80:]]


def test_held_out_labels_do_not_leak_into_scores(spark, corpus):
    flipped = [(i, label ^ held_out(i)) for i, label in LABELS]
    baseline, actual = (
        rows(toxicity_scores(spark, corpus(documents=DOCUMENTS, labels=x)))
        for x in (LABELS, flipped)
    )
    assert baseline == actual
    assert [(row[0], row[3]) for row in baseline] == LABELS


def test_scores_every_document_with_edge_case_rows_and_labels(spark, corpus):
    labels = LABELS + [
        (0, 1),
        (1, 1),
        (2, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 1),
        (11, 0),
        (999_999, 1),
    ]
    result = toxicity_scores(
        spark, corpus(documents=DOCUMENTS + EDGE_CASE_ROWS, labels=labels)
    ).collect()
    assert sort_by_repr(row.doc_id for row in result) == sort_by_repr(
        i for i, _ in DOCUMENTS + EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in result)
    (empty_text_score,) = {row.score for row in result if row.doc_id in (0, 1, 2)}
    assert empty_text_score < 0.5


@pytest.mark.parametrize("label, predicted", [(None, 0), (0, 0), (1, 1)])
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, corpus, label, predicted
):
    folder = corpus(
        documents=DOCUMENTS[:20], labels=[(i, label) for i, _ in LABELS[:20]]
    )
    assert set(rows(toxicity_scores(spark, folder), "predicted")) == {(predicted,)}
