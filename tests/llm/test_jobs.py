import re

import duckdb
import pytest

from arpent.llm import queries, queries_sql
from arpent.llm.__main__ import main
from tests.llm.samples import sort_by_repr, rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.repeated_lines, queries_sql.REPEATED_LINES_SQL),
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["lines", "embeddings"],
)
def test_jobs_match_reference_sql(spark, folder, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert rows(job(spark, folder)) == sort_by_repr(connection.sql(sql).fetchall())


def test_cli_writes_job_output(spark, corpus, tmp_path):
    main(["token_counts", corpus(documents=[(1, "two words")]), f"{tmp_path}/counts"])
    assert rows(spark.read.parquet(f"{tmp_path}/counts")) == [(1, 9, 2, False)]
