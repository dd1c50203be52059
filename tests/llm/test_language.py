import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from arpent.llm.language import build_codewords, fit_language_model, predict_language
from arpent.llm.learning import collect_texts, sample_balanced, hashed_ngrams
from arpent.llm.queries import document_languages
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    sort_by_repr,
    generate_text,
    rows,
)

LABELLED_DOCS = [
    (1000 + i, generate_text(i, 40, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 30)
]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents(LABELLED_DOCS))


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 16, 40])
def test_codeword_hamming_distance_exceeds_half_length(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(2)[~np.eye(languages, dtype=bool)]
    assert distances.min() > codewords.shape[1] / 2
    assert (np.abs(codewords.sum(0)) < languages).all()


def test_chunked_ngrams_do_not_cross_text_boundaries():
    texts = ["", "a", "abc" * 100_000, "", "abca"]
    ngram_counts = Counter(
        pair
        for chunk in hashed_ngrams(texts, range(2, 4), 20)
        for pair in zip(*map(list, chunk))
    )
    assert (
        sorted(
            count for (text_index, _), count in ngram_counts.items() if text_index == 2
        )
        == [99_999] * 3 + [100_000] * 3
    )
    assert [
        count for (text_index, _), count in ngram_counts.items() if text_index != 2
    ] == [1] * 5


def test_balanced_sample_is_bounded_and_keeps_rare_labels(documents):
    input_rows = [
        (i, generate_text(i, 5), "rare" if i < 4 else "common") for i in range(1000)
    ]
    sample_df = sample_balanced(
        documents(input_rows).selectExpr("doc_id", "text", "lang AS label"), 40
    )
    label_counts = Counter(collect_texts(sample_df, 40, 10_000)["label"].to_pylist())
    assert label_counts["rare"] == 4 and 10 < label_counts["common"] <= 36
    assert (
        0 < sum(map(len, collect_texts(sample_df, 40, 300)["text"].to_pylist())) <= 300
    )


def test_held_out_accuracy_exceeds_threshold(spark, folder, table):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in table("documents")
        if row["lang"] and row["text"]
    }
    result = document_languages(spark, folder).collect()
    assert all(
        row.held_out == held_out(row.doc_id) and 0 <= row.score <= 1 for row in result
    )
    eval_rows = [row for row in result if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in eval_rows]) > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus):
    input_rows = [
        (i, text, "hidden" if held_out(i) else lang) for i, text, lang in LABELLED_DOCS
    ]
    result = document_languages(spark, corpus(documents=input_rows))
    assert rows(result, "doc_id", "lang_pred") == sort_by_repr(
        (i, lang) for i, _, lang in LABELLED_DOCS
    )


def test_decoding_tolerates_one_inverted_classifier(model):
    scale = np.where(np.arange(model.codes.shape[1]) == 2, -0.5, 1)
    corrupted_model = replace(
        model, weights=model.weights * scale, bias=model.bias * scale
    )
    texts = pa.array([generate_text("new", 30, lang) for lang in model.languages])
    assert corrupted_model.chances(texts).argmax(1).tolist() == [0, 1, 2, 3]


def test_mixed_language_text_is_flagged_ambiguous(model, documents):
    mixed_rows = [
        (n, f"{generate_text(0, n, 'north')} {generate_text(0, 200 - n, 'south')}")
        for n in range(201)
    ]
    ambiguous_df = (
        documents(mixed_rows)
        .filter(predict_language(model)["ambiguous"])
        .select("doc_id", predict_language(model)["accepted"])
    )
    assert rows(ambiguous_df) and all(
        50 < n < 150 and not accepted for n, accepted in rows(ambiguous_df)
    )


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    result = document_languages(
        spark, corpus(documents=EDGE_CASE_ROWS + LABELLED_DOCS)
    ).collect()
    expected = [
        (i, not any(map(str.isalpha, text or "")))
        for i, text, *_ in EDGE_CASE_ROWS + LABELLED_DOCS
    ]
    assert sort_by_repr(
        (row.doc_id, row.lang_pred == "und") for row in result
    ) == sort_by_repr(expected)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result)


@pytest.mark.parametrize(
    "label, verdict",
    [(None, ("und", 0.0, False, True)), ("only", ("only", 1.0, False, True))],
)
def test_prediction_with_fewer_than_two_languages(documents, label, verdict):
    docs = documents([(1, "some words", label)])
    assert (
        tuple(docs.select(predict_language(fit_language_model(docs))).first()[0])
        == verdict
    )
