import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arpent.llm.packing import assemble_sequences, bin_slots, pack_documents, plan_slots
from arpent.llm.queries import packed_sequences, token_counts
from arpent.llm.token_counts import count_tokens, build_pre_token_counts, pre_tokenize
from arpent.llm.tokenizing import (
    encode_by_words,
    read_tokenizer_definition,
    encodes_words_independently,
)
from tests.llm.samples import EDGE_CASE_ROWS, sort_by_repr, generate_text, rows

BYTE_LEVEL = read_tokenizer_definition("byte_bpe_50k.json")
WORD_LEVEL = read_tokenizer_definition("word_bpe_49k.json")


def encode_documents(definition, docs):
    encodings = Tokenizer.from_str(definition).encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    return [
        (doc_id, text or "", encoding.ids)
        for (doc_id, text), encoding in zip(docs, encodings)
    ]


def reference_best_fit(lengths, capacity):
    """Return sorted sequence lengths from best-fit decreasing packing, placing one chunk at a time."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            total for total in sequence_lengths if total + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) placements, asserting no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


@pytest.fixture(params=["tables", "odd rows"])
def case(request, folder, table, corpus):
    if request.param == "tables":
        return folder, [(row["doc_id"], row["text"]) for row in table("documents")]
    docs = EDGE_CASE_ROWS + [(50, "a " * 4095), (51, "a " * 4096)]
    return corpus(documents=docs), docs


@given(st.lists(st.integers(1, 24), max_size=200))
def test_histogram_plan_matches_reference_best_fit(lengths):
    runs = plan_slots(Counter(lengths), 24)
    slots = [(run, slot) for run in runs for slot in range(run.sequences * run.each)]
    ranks = [
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    ]
    assert sorted((run.length, run.first_rank + slot) for run, slot in slots) == sorted(
        ranks
    )
    placements = [
        (
            r.first_sequence + slot // r.each,
            r.offset + slot % r.each * r.length,
            r.length,
        )
        for r, slot in slots
    ]
    assert get_sequence_lengths(placements) == reference_best_fit(lengths, 24)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**13 // length for length in range(1, 4097)}, 4096))
        < 10 * 4096
    )


def test_slot_binning_limits_join_fanout_for_skewed_length():
    histogram = {length: 1000 for length in range(2049, 4096)} | {1: 10**9}
    hot_key_runs = [
        run for run in bin_slots(histogram, 4096).to_pylist() if run["length"] == 1
    ]
    assert len({run["first_rank"] for run in hot_key_runs}) > 1000
    assert sum(run["stride"] for run in hot_key_runs) < 3 * histogram[1]


def test_packed_chunks_match_reference_token_ids_and_best_fit(spark, case, uncoalesced):
    folder, docs = case
    expected = [
        (doc_id, start // 4096, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")))
        for doc_id, _, ids in encode_documents(WORD_LEVEL, docs)
        for start in range(0, len(ids) + 1, 4096)
        for chunk in [[*ids, 1][start : start + 4096]]
    ]
    result = packed_sequences(spark, folder).collect()
    assert sort_by_repr(tuple(row)[:5] for row in result) == sort_by_repr(expected)
    assert get_sequence_lengths(
        (r.sequence_id, r.offset, r.length) for r in result
    ) == reference_best_fit([r.length for r in result], 4096)


@settings(deadline=None, max_examples=30)
@given(
    st.lists(
        st.text("aZéßÿΣςЖİ'st.,!<|1 \n\u0301\u00a0\u0958"), min_size=1, max_size=50
    )
)
def test_encode_by_words_matches_full_text_encoding(texts):
    actual = encode_by_words(Tokenizer.from_str(WORD_LEVEL), pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        ids for *_, ids in encode_documents(WORD_LEVEL, list(enumerate(texts)))
    ]


def test_assembled_sequences_decode_to_original_documents(documents):
    assert encodes_words_independently(WORD_LEVEL) and not encodes_words_independently(
        BYTE_LEVEL
    )
    texts = [generate_text(i, i % 9, "south") + "\n" for i in range(50)]
    packed_df = pack_documents(
        documents(list(enumerate(texts))), BYTE_LEVEL, 64, 50256, with_ids=True
    )
    chunks = [
        chunk
        for row in assemble_sequences(packed_df).collect()
        for chunk in np.split(row.ids, row.offsets[1:])
    ]
    assert sorted(
        Tokenizer.from_str(BYTE_LEVEL).decode_batch(
            [chunk.tolist() for chunk in chunks]
        )
    ) == sorted(texts)


def test_token_counts_match_reference_tokenizer(spark, case):
    folder, docs = case
    expected = [
        (i, len(text.encode()), len(ids), len(ids) > 512)
        for i, text, ids in encode_documents(BYTE_LEVEL, docs)
    ]
    assert rows(token_counts(spark, folder)) == sort_by_repr(expected)


@pytest.mark.parametrize("common_entries", [0, 50])
def test_token_counts_match_reference_with_small_broadcast_table(
    documents, common_entries
):
    result_df = count_tokens(documents(EDGE_CASE_ROWS), BYTE_LEVEL, common_entries)
    assert rows(result_df, "doc_id", "n_tokens") == sort_by_repr(
        (i, len(ids)) for i, _, ids in encode_documents(BYTE_LEVEL, EDGE_CASE_ROWS)
    )


def test_pre_tokenize_splits_only_at_reference_boundaries(documents):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    docs_df = documents(
        [
            (code_point, "a{0}1{0}!{0} {0}  {0}'s b".format(chr(code_point)))
            for code_point in code_points
        ]
    )
    reference = Tokenizer.from_str(BYTE_LEVEL).pre_tokenizer
    for text, pre_tokens in zip(
        *docs_df.select("text", pre_tokenize(BYTE_LEVEL)).toArrow().to_pydict().values()
    ):
        assert "".join(pre_tokens) == text
        assert set(np.cumsum(list(map(len, pre_tokens)))) <= {
            end for _, (_, end) in reference.pre_tokenize_str(text)
        }


def test_pre_token_counts_have_one_row_per_distinct_pre_token(documents):
    counts_df = build_pre_token_counts(
        documents([(1, "the cat, the cat"), (2, "the qzx")]), BYTE_LEVEL
    )
    assert rows(counts_df) == sort_by_repr(
        [("the", 2, 1), (" cat", 2, 1), (",", 1, 1), (" the", 1, 1), (" qzx", 1, 2)]
    )


def test_pre_tokenize_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        pre_tokenize(
            json.dumps(json.loads(BYTE_LEVEL) | {"normalizer": {"type": "NFC"}})
        )
