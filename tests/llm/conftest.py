import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
}

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """_hash _key _range a before block col component component_id copies count digest fingerprint high kept key
length lines node piece pos position rank row rows runs scope score size spans table target turn verdict""".split()


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    """Return a factory that writes tuple rows as Parquet tables in a new directory.

    Missing fields are null. ``CONFLICTING_COLUMNS`` are appended to expose column name collisions.
    """

    def write_tables(**rows_by_table):
        output_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            arrow_table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])],
                schema,
            )
            for column in CONFLICTING_COLUMNS:
                arrow_table = arrow_table.append_column(
                    column, pa.array([column] * len(arrow_table), pa.string())
                )
            pq.write_table(arrow_table, output_dir / f"{name}.parquet")
        return str(output_dir)

    return write_tables


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return lambda rows: spark.read.parquet(
        f"{corpus(documents=rows)}/documents.parquet"
    )


@pytest.fixture(scope="session")
def embeddings(spark, corpus):
    return lambda rows: spark.read.parquet(
        f"{corpus(embeddings=rows)}/embeddings.parquet"
    )
