import random
from collections import defaultdict

import pytest

from arpent.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.samples import EDGE_CASE_ROWS, sort_by_repr, rows


def reference_line_dedup(input_rows, min_documents, keep_first):
    occurrences_by_line = defaultdict(set)
    for doc_id, text in input_rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_line[line.encode().strip().lower()].add(
                (-1 if doc_id is None else doc_id, text or "", position)
            )
    dropped = set()
    for normalized_line, occurrences in occurrences_by_line.items():
        if (
            normalized_line
            and len({occurrence[:2] for occurrence in occurrences}) >= min_documents
        ):
            dropped.update(sorted(occurrences)[keep_first:])
    for doc_id, text in input_rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for i, line in enumerate(lines)
            if (-1 if doc_id is None else doc_id, text, i) not in dropped
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


@pytest.mark.parametrize(
    "min_documents, keep_first", [(10, False), (2, True), (1, True)]
)
@pytest.mark.usefixtures("uncoalesced")
def test_line_dedup_matches_reference_across_partitions_and_batches(
    documents, configure, min_documents, keep_first
):
    rng = random.Random(0)
    line_pool = ["hot", " HOT\t\r", "É", "é", "", "  "] * 30 + [
        f"line {i}" for i in range(150)
    ]
    input_rows = [
        (100 + i, "\n".join(rng.choices(line_pool, k=rng.randint(1, 30))))
        for i in range(200)
    ]
    input_rows += [
        *EDGE_CASE_ROWS,
        *input_rows[:3],
        (None, "hot\nline 1\nhot"),
        (999, "\n".join(["hot", "own"] * 2000)),
    ]
    docs = documents(input_rows)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first)
    )
    result = rows(deduped_df, "row.doc_id", "n_lines", "n_dropped", "kept_text")
    assert result == sort_by_repr(
        reference_line_dedup(input_rows, min_documents, keep_first)
    )


def test_bitmaps_are_run_length_encoded_and_keep_short_lines(documents):
    docs = documents(
        [
            (1, "menu\nlegal\nok"),
            (2, "Menu\nlegal\nown\nok\nmore\nmenu\nend"),
            (3, "ok\nalone"),
        ]
    )
    assert rows(build_keep_bitmaps(docs, min_length=3), "doc_id", "runs") == [
        (2, [0, 2, 3, 1])
    ]
