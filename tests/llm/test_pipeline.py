from collections import Counter

import pytest

import corpus_pipeline
from arpent.storage import materialize
from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, generate_text, rows

CLEAN_DOCS = [
    (100 + i, generate_text(i, 300, lang), lang, f"source {i % 3}")
    for i, lang in enumerate(list(SYLLABLES) * 15)
]
FOOTER = "\nAll rights reserved"


def test_each_stage_is_applied_and_preserves_clean_documents(spark, corpus):
    near_duplicate = (900, CLEAN_DOCS[0][1] + " er", "north", "source 0")
    duplicate = (901, *CLEAN_DOCS[1][1:])
    rows_with_footer = [
        (i, text + FOOTER * (i % 2), *rest) for i, text, *rest in CLEAN_DOCS
    ]
    input_rows = [
        (*row, len(row[1]))
        for row in [
            *rows_with_footer,
            near_duplicate,
            duplicate,
            duplicate,
            (902, "1 2 3", "north", "source 1"),
        ]
    ]
    folder = corpus(documents=input_rows)
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    raw_df, lang_filtered_df, line_deduped_df, deduped_df, mixed_df, packed_df = results

    assert all(result.dtypes == raw_df.dtypes for result in results[:-1])
    assert rows(lang_filtered_df) == rows(raw_df.filter("doc_id != 902"))
    assert rows(line_deduped_df, "doc_id", "text") == [
        row[:2] for row in [*CLEAN_DOCS, near_duplicate, duplicate, duplicate]
    ]
    assert line_deduped_df.filter("n_chars != length(text) OR row != 'row'").isEmpty()
    assert rows(deduped_df) == rows(line_deduped_df.filter("doc_id < 900"))
    assert Counter(row.source for row in mixed_df.collect()) == {
        "source 0": 40,
        "source 1": 33,
        "source 2": 17,
    }
    assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(mixed_df, "doc_id")
    assert rows(corpus_pipeline.run(spark, folder)) == rows(packed_df)


@pytest.mark.parametrize("place, expected", [(0, 12), (1, 17), (2, 13), (3, 0), (4, 0)])
def test_each_stage_handles_edge_case_rows(spark, documents, place, expected):
    docs = documents(EDGE_CASE_ROWS)
    result = corpus_pipeline.STAGES[place][1](spark, docs, "")
    if expected:
        assert result.count() == expected
    if "text" in result.columns:
        assert set() < set(rows(result)) <= set(rows(docs))
    else:
        assert rows(result.filter("piece = 0"), "doc_id") == rows(docs, "doc_id")


def test_empty_corpus_produces_no_sequences(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []
