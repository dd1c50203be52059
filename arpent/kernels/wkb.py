"""Decoding of GeoPackage polygon blobs."""

import struct

import numpy as np
import pyarrow as pa

from arpent.kernels.paths import make_list_array, null_where, make_struct_array

# Envelope size in bytes for each envelope code in the blob header, and the WKB type codes used by zones.
_ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}
_GEOMETRY_TYPES = {3: "Polygon", 6: "MultiPolygon"}


def _read_header(blob: bytes, offset: int) -> tuple[str, str, int]:
    byte_order = {0: ">", 1: "<"}[blob[offset]]
    type_code, part_count = struct.unpack_from(f"{byte_order}II", blob, offset + 1)
    return byte_order, _GEOMETRY_TYPES[type_code], part_count


def _read_blob(blob: bytes) -> tuple[str, int, list[list[np.ndarray]]]:
    if blob[:2] != b"GP":
        raise ValueError("not a GeoPackage blob")
    (srid,) = struct.unpack_from("<i" if blob[3] & 1 else ">i", blob, 4)
    offset = 8 + _ENVELOPE_BYTES[blob[3] >> 1 & 7]
    _, geom_type, part_count = _read_header(blob, offset)
    offset, polygon_count = (
        (offset + 9, part_count) if geom_type == "MultiPolygon" else (offset, 1)
    )
    polygons = []
    for _ in range(polygon_count):
        byte_order, _, ring_count = _read_header(blob, offset)
        offset, rings = offset + 9, []
        for _ in range(ring_count):
            (size,) = struct.unpack_from(f"{byte_order}I", blob, offset)
            ring = np.frombuffer(blob, f"{byte_order}f8", 2 * size, offset + 4)
            if (
                size < 4
                or ring[0] != ring[-2]
                or ring[1] != ring[-1]
                or not np.isfinite(ring).all()
            ):
                raise ValueError("not a ring")
            rings.append(ring)
            offset += 4 + 16 * size
        polygons += [rings] if rings else []
    return geom_type, srid, polygons


def decode_blobs(blobs: pa.Array) -> pa.Array:
    """Decode each blob into a geometry in its source CRS. Null or unreadable blobs yield null."""
    decoded = []
    for blob in blobs.to_pylist():
        try:
            decoded.append(_read_blob(blob or b""))
        except (LookupError, ValueError, struct.error):
            decoded.append((None, None, []))
    geom_types, srids, shapes = zip(*decoded)
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    x, y = np.concatenate([np.empty(0), *rings]).reshape(-1, 2).T
    vertices = make_struct_array(x=x, y=y)
    paths = make_list_array(vertices, [len(ring) // 2 for ring in rings])
    geoms = make_struct_array(
        kind=pa.array(geom_types, pa.string()),
        srid=pa.array(srids, pa.int32()),
        points=make_list_array(vertices[:0], [0] * len(geom_types)),
        lines=make_list_array(paths[:0], [0] * len(geom_types)),
        polygons=make_list_array(
            make_list_array(paths, list(map(len, polygons))), list(map(len, shapes))
        ),
        layout=pa.nulls(len(geom_types), pa.string()),
    )
    return null_where(geoms, np.array([geom_type is None for geom_type in geom_types]))
