"""Parse GeoJSON geometry objects, and serialize geometries and Features (RFC 7946)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from arpent.functions.binding import let_sql
from arpent.functions.geometry import geometry_sql, vertices_sql, xy_sql
from arpent.functions.wkt import fill_layout_sql, layout_sql, regexp_replace_chain_sql

DEFAULT_DECIMALS = 9


def _geometry_text_sql(geom: str, decimals: int | None) -> str:
    layout = regexp_replace_chain_sql(
        layout_sql(geom),
        ("Collection EMPTY", "Collection()"),
        (r"(Multi\w++)\(([^()]*+)\)", '{"type":"$1","coordinates":[$2]}'),
        ("([A-Za-z]++)([012]| EMPTY)", '{"type":"$1","coordinates":$2}'),
        (" ?EMPTY", "[]"),
        (r"GeometryCollection\(", '{"type":"GeometryCollection","geometries":['),
        (r"\)", "]}"),
    )
    return fill_layout_sql(
        geom,
        layout,
        "'[' || {} || ',' || {} || ']'",
        "{}",
        "'[' || {} || ']'",
        decimals,
    )


def to_geojson(geom: str = "geom", decimals: int | None = DEFAULT_DECIMALS) -> Column:
    """Serialize a geometry as a GeoJSON geometry object, preserving member and vertex order."""
    return expr(_geometry_text_sql(geom, decimals))


def to_feature(
    properties: Sequence[str],
    geom: str = "geom",
    decimals: int | None = DEFAULT_DECIMALS,
    feature_id: str | None = None,
) -> Column:
    """Serialize a row as a single-line GeoJSON Feature. Null geometries and properties are written explicitly."""
    id_json = (
        f"""'"id":' || btrim(to_json(array({feature_id})), '[]') || ','"""
        if feature_id
        else "''"
    )
    properties_json = (
        f"to_json(struct({', '.join(properties)}), map('ignoreNullFields', 'false'))"
    )
    return expr(
        f"""concat('{{"type":"Feature",', {id_json}, '"geometry":',
        coalesce({_geometry_text_sql(geom, decimals)}, 'null'), ',"properties":', {properties_json}, '}}')"""
    )


def _members_sql(kind: str, depth: int) -> str:
    """Parse the non-empty members of type ``kind`` from ``objects``. Positions are nested ``depth`` arrays deep."""
    converted = xy_sql("get(level0, 0)", "get(level0, 1)")
    for level in range(depth):
        converted = f"transform(level{level + 1}, level{level} -> {converted})"
    members_json = f"""CASE o.type WHEN 'Multi{kind}' THEN o.coordinates
        WHEN '{kind}' THEN '[' || o.coordinates || ']' ELSE '[]' END"""
    members_schema = "array<" * (depth + 2) + "double" + " >" * (depth + 2)
    parsed = f"flatten(transform(objects, o -> from_json({members_json}, '{members_schema}')))"
    return f"transform(filter({parsed}, member -> size(member) > 0), level{depth} -> {converted})"


def from_geojson(text: str) -> Column:
    """Parse a GeoJSON geometry object, returning null if it is malformed. Nested collections are flattened."""
    schema = "'type STRING, coordinates STRING'"
    leaf_objects = rf"transform(regexp_extract_all({text}, r'(\{{[^{{}}]*+\}})'), part -> from_json(part, {schema}))"
    bindings = {
        "root": f"from_json({text}, {schema})",
        "objects": f"IF(root.type = 'GeometryCollection', {leaf_objects}, array(root))",
        "shape": geometry_sql(
            "root.type",
            _members_sql("Point", 0),
            _members_sql("LineString", 1),
            _members_sql("Polygon", 2),
        ),
    }
    is_well_formed = f"""shape.kind RLIKE '^((Multi)?(Point|LineString|Polygon)|GeometryCollection)$'
        AND forall(shape.lines, line -> size(line) >= 2)
        AND forall(flatten(shape.polygons), ring -> size(ring) >= 2 AND ring[0] = element_at(ring, -1))
        AND forall({vertices_sql("shape")}, v -> v.x + v.y IS NOT NULL)"""
    return expr(let_sql(bindings, f"IF({is_well_formed}, shape, NULL)"))
