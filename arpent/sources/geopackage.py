"""Read and write GeoPackage files, which are SQLite databases that tasks open directly.

On a mounted filesystem, each task reads only its range of features. SQLite cannot seek on other filesystems, so a
single task downloads each file once through PyArrow and the features are then repartitioned.
"""

import itertools
import logging
import sqlite3
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from arpent.kernels import wkb
from arpent.kernels.columns import GEOMETRY_DDL, apply_kernel
from arpent.operators.partitioning import repartition_by_keys
from arpent.schemas import WGS84
from arpent.storage import create_new_folder, qualify_path, list_subfolders

FEATURES_PER_TASK = 20_000

# The subset of the GeoPackage 1.3 standard required to store features.
_FILE_SETUP_SQL = """
PRAGMA application_id = 0x47504B47;
PRAGMA user_version = 10300;
PRAGMA journal_mode = OFF;
BEGIN;
CREATE TABLE gpkg_spatial_ref_sys (
    srs_name TEXT NOT NULL, srs_id INTEGER PRIMARY KEY, organization TEXT NOT NULL,
    organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, description TEXT);
CREATE TABLE gpkg_contents (
    table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL, identifier TEXT UNIQUE, description TEXT DEFAULT '',
    last_change DATETIME NOT NULL DEFAULT (strftime('%Y-%m-%dT%H:%M:%fZ', 'now')),
    min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE, srs_id INTEGER);
CREATE TABLE gpkg_geometry_columns (
    table_name TEXT NOT NULL, column_name TEXT NOT NULL, geometry_type_name TEXT NOT NULL, srs_id INTEGER NOT NULL,
    z TINYINT NOT NULL, m TINYINT NOT NULL, PRIMARY KEY (table_name, column_name));
"""
_LIST_LAYERS_SQL = """
SELECT table_name, column_name, coalesce(identifier, table_name), g.srs_id
FROM gpkg_contents JOIN gpkg_geometry_columns AS g USING (table_name) WHERE data_type = 'features'
"""
_RANGE_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "layer_name": "string",
    "srid": "bigint",
    "first_id": "bigint",
}

log = logging.getLogger(__name__)


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


@contextmanager
def _open_database(location: str) -> Iterator[sqlite3.Connection]:
    is_local = location.startswith("file:")
    db_uri = (
        f"{Path(location.removeprefix('file:')).as_uri()}?immutable=1"
        if is_local
        else ":memory:"
    )
    with closing(sqlite3.connect(db_uri, uri=True)) as conn:
        if not is_local:
            filesystem, path = _resolve_filesystem(location)
            with filesystem.open_input_file(path) as stream:
                conn.deserialize(stream.read())
        yield conn


@contextmanager
def _create_database_atomically(location: str) -> Iterator[sqlite3.Connection]:
    """Create a database and publish it to ``location`` only when complete, so a failed task leaves no partial file."""
    if location.startswith("file:"):
        target_path = Path(location.removeprefix("file:"))
        target_path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = target_path.with_name(f".{uuid.uuid4().hex}")
        with closing(sqlite3.connect(temp_path)) as conn, conn:
            yield conn
        temp_path.replace(target_path)
    else:
        filesystem, path = _resolve_filesystem(location)
        with closing(sqlite3.connect(":memory:")) as conn:
            with conn:
                yield conn
            with filesystem.open_output_stream(path) as stream:
                stream.write(conn.serialize())


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _escape_path_segment(name: str) -> str:
    """Escape ``name`` as a single non-hidden path segment, preventing name collisions and path traversal."""
    escaped = quote(name, safe="")
    return escaped if escaped[:1].isalnum() else f"+{escaped}"


def _write_file(
    location: str,
    layer: str,
    srid: int,
    attributes: Sequence[str],
    rows: Iterable[tuple],
) -> None:
    columns = [
        "fid INTEGER PRIMARY KEY",
        "geom GEOMETRY",
        *(f"{_quote_identifier(name)} TEXT" for name in attributes),
    ]
    srs_rows = [
        (str(code), code, "EPSG" if code > 0 else "NONE", code)
        for code in sorted({-1, 0, WGS84, srid})
    ]
    with _create_database_atomically(location) as conn:
        conn.executescript(
            f"{_FILE_SETUP_SQL} CREATE TABLE zones ({', '.join(columns)});"
        )
        conn.executemany(
            "INSERT INTO gpkg_spatial_ref_sys VALUES (?, ?, ?, ?, 'undefined', NULL)",
            srs_rows,
        )
        conn.execute(
            "INSERT INTO gpkg_contents (table_name, data_type, identifier, srs_id) VALUES ('zones', 'features', ?, ?)",
            (layer, srid),
        )
        conn.execute(
            "INSERT INTO gpkg_geometry_columns VALUES ('zones', 'geom', 'GEOMETRY', ?, 0, 0)",
            [srid],
        )
        conn.executemany(
            f"INSERT INTO zones VALUES ({', '.join('?' * len(columns))})", rows
        )


def write_geopackages(
    features: DataFrame, root: str, attributes: Sequence[str]
) -> None:
    """Write a new folder with one file per ``layer_name``, ``srid`` and ``file_name``.

    Each feature must have a ``feature_id``, a ``geom`` blob and the string columns listed in ``attributes``.
    """
    spark = features.sparkSession
    partition_cols = ["layer_name", "srid", "file_name"]
    root = qualify_path(spark, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (layer, srid, file_name), file_rows in itertools.groupby(
            rows, key=lambda row: row[:3]
        ):
            location = f"{root}/{_escape_path_segment(layer)}/{srid}/{_escape_path_segment(file_name)}"
            location += "" if file_name.endswith(".gpkg") else "+.gpkg"
            _write_file(
                location, layer, srid, attributes, (row[3:] for row in file_rows)
            )
            yield pa.record_batch({"path": [location]})

    create_new_folder(spark, root)
    partitioned = repartition_by_keys(
        features.select(*partition_cols, "feature_id", "geom", *attributes),
        partition_cols,
    )
    partitioned.sortWithinPartitions(*partition_cols, "feature_id").mapInArrow(
        write_partition, "path string"
    ).count()


def _iter_feature_ranges(conn: sqlite3.Connection, range_size: int) -> Iterator[dict]:
    for layer in conn.execute(_LIST_LAYERS_SQL).fetchall():
        row_ids = conn.execute(
            f"SELECT rowid FROM {_quote_identifier(layer[0])} ORDER BY rowid"
        )
        yield from (
            dict(zip(_RANGE_COLUMNS, (*layer, first_id)))
            for (first_id,) in itertools.islice(row_ids, 0, None, range_size)
        )


def _read_range(
    conn: sqlite3.Connection, split: dict, attributes: Sequence[str], range_size: int
) -> pa.RecordBatch:
    table = _quote_identifier(split["table_name"])
    existing_cols = {
        column[1].lower() for column in conn.execute(f"PRAGMA table_info({table})")
    }
    attribute_exprs = [
        (
            f"CAST({_quote_identifier(name)} AS TEXT)"
            if name.lower() in existing_cols
            else "NULL"
        )
        for name in attributes
    ]
    select_list = ", ".join(
        [
            "rowid",
            "?",
            "?",
            f"CAST({_quote_identifier(split['column_name'])} AS BLOB)",
            *attribute_exprs,
        ]
    )
    rows = conn.execute(
        f"SELECT {select_list} FROM {table} WHERE rowid >= ? ORDER BY rowid LIMIT ?",
        (split["layer_name"], split["srid"], split["first_id"], range_size),
    ).fetchall()
    column_types = {
        "feature_id": pa.int64(),
        "layer_name": pa.string(),
        "srid": pa.int32(),
        "geom": pa.binary(),
    }
    return pa.record_batch(
        list(zip(*rows)),
        pa.schema(column_types | dict.fromkeys(attributes, pa.string())),
    )


def _read_file(
    location: str, attributes: Sequence[str], range_size: int
) -> Iterator[pa.RecordBatch]:
    with _open_database(location) as conn:
        yield from (
            _read_range(conn, split, attributes, range_size)
            for split in _iter_feature_ranges(conn, range_size)
        )


@dataclass(frozen=True)
class GeoPackageLayers:
    """The ``features`` from all files, and the layer folders that contain no GeoPackage file."""

    features: DataFrame
    empty_folders: list[str]


def read_geopackages(
    spark: SparkSession,
    root: str,
    attributes: Sequence[str],
    features_per_task: int = FEATURES_PER_TASK,
) -> GeoPackageLayers:
    """Recursively read all ``.gpkg`` files under ``root``. Attributes missing from a layer are null."""
    root = qualify_path(spark, root)
    files = (
        spark.read.format("binaryFile")
        .load(root, recursiveFileLookup=True, pathGlobFilter="*.gpkg")
        .select("path")
    )
    non_empty_folders = files.select(
        expr(f"substring_index(substring(path, {len(root) + 2}), '/', 1)")
    ).distinct()
    empty_folders = sorted(
        set(list_subfolders(spark, root))
        - {folder for (folder,) in non_empty_folders.collect()}
    )
    for folder in empty_folders:
        log.warning("No GeoPackage file in %s/%s", root, folder)

    def plan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            with _open_database(location) as conn:
                if ranges := [
                    split | {"path": location}
                    for split in _iter_feature_ranges(conn, features_per_task)
                ]:
                    yield pa.RecordBatch.from_pylist(ranges)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with _open_database(split["path"]) as conn:
                yield _read_range(conn, split, attributes, features_per_task)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            yield from _read_file(location, attributes, features_per_task)

    schema = ", ".join(
        [
            "feature_id bigint, layer_name string, srid int, geom binary",
            *(f"{name} string" for name in attributes),
        ]
    )
    if not root.startswith("file:"):
        return GeoPackageLayers(
            repartition_by_keys(files.mapInArrow(read_files, schema)), empty_folders
        )
    ranges = files.mapInArrow(
        plan_ranges, ", ".join([*map(" ".join, _RANGE_COLUMNS.items()), "path string"])
    )
    return GeoPackageLayers(
        repartition_by_keys(ranges, ["path", "first_id"]).mapInArrow(
            read_ranges, schema
        ),
        empty_folders,
    )


def decode_geometry(features: DataFrame) -> DataFrame:
    """Decode the ``geom`` blobs into geometries in the layer's native CRS. Malformed blobs become null."""
    return features.withColumn(
        "geom", apply_kernel(wkb.decode_blobs, GEOMETRY_DDL, "geom")
    )
