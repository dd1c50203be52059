"""Shared test data builders and assertions."""

import io
import itertools
import struct
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pytest

from arpent.functions.wkt import to_wkt
from arpent.schemas import TABLE_SCHEMAS
from arpent.sources.tables import materialize_shapes
from tests import brute


def make_df(spark, rows, schema):
    return spark.createDataFrame(rows, schema).coalesce(2)


def make_shapes_df(spark, key_wkt_pairs):
    """Build a DataFrame with ``key`` and ``geom`` columns from (key, WKT) pairs."""
    return materialize_shapes(
        make_df(spark, list(key_wkt_pairs), "key string, wkt string")
    )


def texts(df, *keys):
    """Collect the key columns and WKT of each row as tuples."""
    return [tuple(row) for row in df.select(*keys, to_wkt()).collect()]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def drop_null_rows(rows, *columns):
    return [row for row in rows if all(row[column] is not None for column in columns)]


def get_positions(rows):
    return [(row["lon"], row["lat"]) for row in drop_null_rows(rows, "lon", "lat")]


def approx_or_none(value, rel=1e-7):
    if isinstance(value, tuple | list):
        return type(value)(approx_or_none(item, rel) for item in value)
    return None if value is None else pytest.approx(value, rel=rel, abs=1e-14)


def to_multiset(rows):
    """Convert rows to a multiset, rounding doubles to 12 significant digits and normalizing timestamps to UTC."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize, row.values() if isinstance(row, dict) else row))
        for row in rows
    )


def assert_region(wkt, included, excluded=()):
    """Assert that ``wkt`` is valid and equals the union of ``included`` minus ``excluded``. Return the expected area."""
    assert brute.is_valid(brute.parse_polygons(wkt)), wkt
    expected_area = mismatched_area = 0.0
    for covering_set, area in brute.area_by_covering_set(
        [brute.rings_of(text) for text in (wkt, *included, *excluded)]
    ).items():
        is_expected = 0 < max(covering_set) <= len(included)
        expected_area += area * is_expected
        mismatched_area += area * (is_expected != (0 in covering_set))
    assert mismatched_area <= 1e-9 * expected_area + 1e-14
    return expected_area


def compute_overlap_areas(key_wkt_pairs):
    """Return the intersection area for each pair of keys. A key paired with itself maps to its own area."""
    keys, wkts = zip(*key_wkt_pairs)
    overlap_areas = Counter()
    for covering_set, area in brute.area_by_covering_set(
        [brute.rings_of(wkt) for wkt in wkts]
    ).items():
        for pair in itertools.product(
            {keys[shape_id] for shape_id in covering_set}, repeat=2
        ):
            overlap_areas[pair] += area
    return overlap_areas


def assert_voronoi_region(wkt, label, sites):
    """Assert that ``wkt`` is valid, contains exactly the sites of ``label``, and has no vertex nearer to another site."""
    rings = brute.rings_of(wkt)
    xy = np.array(list(sites))
    label_mask = np.array([value == label for value in sites.values()])
    assert brute.is_valid(brute.parse_polygons(wkt))
    assert (brute.points_in_rings(xy, rings) == label_mask).all()
    for vertex in itertools.chain(*rings):
        distances = np.hypot(*(xy - vertex).T)
        assert distances[label_mask].min() <= distances.min() + 1e-10


def assert_sectors_converged(rows, num_sectors):
    """Assert that the rows form ``num_sectors`` converged k-means clusters.

    Each centre must equal its sector's centroid, and reassigning points may reduce the squared error by at most 1%.
    """
    sectors = group_rows(rows, "sector")
    assert sorted(sectors) == list(range(num_sectors)) and {
        row["sectors"] for row in rows
    } == {num_sectors}
    centroids = np.array(
        [
            np.mean(get_positions(sectors[sector]), axis=0)
            for sector in range(num_sectors)
        ]
    ) @ [1, 1j]
    points = np.array(get_positions(rows)) @ [1, 1j]
    assigned_centroids = centroids[[row["sector"] for row in rows]]
    assert (
        abs(
            assigned_centroids
            - [complex(row["centre_lon"], row["centre_lat"]) for row in rows]
        ).max()
        < 1e-9
    )
    assert (abs(points[:, None] - centroids).min(axis=1) ** 2).sum() >= 0.99 * (
        abs(points - assigned_centroids) ** 2
    ).sum()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def snapshot_mtimes(root):
    """Map every file under ``root`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def make_change(
    change_id, address_id, postal_code, change_type="upsert", lon=None, delay_hours=0
):
    """Build a change feed record with an event time ``change_id`` hours after 2025-03-01 00:00 UTC."""
    changed_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=change_id)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay_hours),
    }
    return timestamps | {
        "change_id": change_id,
        "change_type": change_type,
        "id": address_id,
        "code_postal": postal_code,
        "lon": lon,
        "lat": 0.5,
    }


def run_sql(query, folder):
    """Run a DuckDB query against the input tables in ``folder`` and return the rows as dicts."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    relation = connection.sql(query)
    columns = relation.columns
    return [dict(zip(columns, row)) for row in relation.fetchall()]


def make_geopackage_blob(ring, byte_order="<", has_envelope=False):
    """Encode a single-ring polygon as a GeoPackage blob."""
    flags = (byte_order == "<") | has_envelope << 1
    header = (
        b"GP\0"
        + bytes([flags])
        + struct.pack(f"{byte_order}i", 2154)
        + bytes(32 * has_envelope)
    )
    return header + struct.pack(
        f"{byte_order}BIII{2 * len(ring)}d",
        byte_order == "<",
        3,
        1,
        len(ring),
        *np.ravel(ring),
    )


def make_feature(fid, layer="main", **overrides):
    square = make_geopackage_blob(brute.box(700000, 6600000, 700100, 6600100))
    return {
        "feature_id": fid,
        "layer_name": layer,
        "file_name": "zones.gpkg",
        "srid": 2154,
        "geom": square,
    } | overrides
