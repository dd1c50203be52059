import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from arpent.llm.mixing import apply_mix, mix_sources, prose_quality, weights_by_name
from arpent.llm.queries import source_mix
from tests.llm.samples import EDGE_CASE_ROWS, sort_by_repr, generate_text, rows


def assert_near_targets(result):
    for source in {row.source for row in result}:
        source_rows = [row for row in result if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)


def test_excess_budget_is_redistributed_until_no_target_exceeds_cap(spark, corpus):
    sizes = {"B": 10, "a": 100, "é": 390, None: 500}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    folder = corpus(
        documents=[
            (i, generate_text(i, 10), None, source) for i, source in enumerate(sources)
        ]
    )
    result = source_mix(spark, folder).collect()
    assert {row.source: row.target for row in result} == pytest.approx(
        {"B": 20, "a": 200, "é": 280, None: 1000}
    )
    assert_near_targets(result)


def test_source_mix_meets_budget_and_is_deterministic(spark, folder):
    result = source_mix(spark, folder).collect()
    assert_near_targets(result)
    assert sum({row.source: row.target for row in result}.values()) == pytest.approx(
        1.5 * sum(r.size for r in result)
    )
    assert sort_by_repr(map(tuple, result)) == rows(source_mix(spark, folder))


def test_skewed_source_is_summed_across_partitions_and_sampled_by_quality(
    documents, uncoalesced
):
    docs = documents(
        [(i, generate_text(i, 1 + i % 7), None, "hot") for i in range(2000)]
    )
    quality = when(col("doc_id") % 2 == 0, 9.0).when(col("doc_id") > 100, 1.0)
    result = mix_sources(
        docs, weights_by_name({"hot": 1}), budget=0.2, quality=quality
    ).collect()
    assert_near_targets(result)
    sampled_ids = [row.doc_id for row in result if row.copies]
    assert 0.8 < sum(i % 2 == 0 for i in sampled_ids) / len(sampled_ids) < 0.95
    assert not [i for i in sampled_ids if i % 2 and i <= 100]


def test_prose_scores_higher_than_menu_text(documents):
    (_, prose_score), (_, menu_score) = rows(
        documents([(1, "plain words."), (2, "a | b | c!!")]), "doc_id", prose_quality()
    )
    assert 0 < menu_score < prose_score <= 1


def test_size_matches_word_count_for_edge_case_rows(spark, corpus):
    input_rows = [
        (i, text, None, ["a", None, "b"][len(text or "") % 3])
        for i, text in EDGE_CASE_ROWS
    ] + [(99, "", None, "void")]
    result = source_mix(spark, corpus(documents=input_rows)).collect()
    expected = [
        (i, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for i, text, *_ in input_rows
    ]
    assert sort_by_repr((row.doc_id, row.size) for row in result) == sort_by_repr(
        expected
    )
    assert_near_targets(result)


def test_apply_mix_replicates_rows_and_preserves_schema(documents):
    docs = documents(
        [(1, "same row", "en", "a")] * 4
        + [(None, "no id", "fr", None), (2, "left out", "en", "b")]
    )
    mix_plan_df = mix_sources(
        docs, weights_by_name({"a": 3, "b": 0}, others=1), budget=4 / 3, max_epochs=2
    )
    mixed_df = apply_mix(docs, mix_plan_df)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(rows(mixed_df, "doc_id", "copies")) == {
        (1, "copies"): 6,
        (None, "copies"): 2,
    }
