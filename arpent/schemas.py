"""Schemas for the geometry type and all input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WGS84 = 4326


def make_struct_type(names: str, **types: DataType) -> StructType:
    """Build a struct from space-separated field ``names``. Fields are strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


def _double_fields(names: str) -> dict[str, DataType]:
    return dict.fromkeys(names.split(), DoubleType())


XY = make_struct_type("x y", **_double_fields("x y"))

# A polygon is an array of closed rings, shell first. EMPTY has three empty arrays and is distinct from null.
# ``layout`` preserves the original order and nesting of a collection's members, and is null for other geometry types.
GEOMETRY = make_struct_type(
    "kind srid points lines polygons layout",
    srid=IntegerType(),
    points=ArrayType(XY),
    lines=ArrayType(ArrayType(XY)),
    polygons=ArrayType(ArrayType(ArrayType(XY))),
)

ZONE_ATTRIBUTES = ["code_insee", "nom_commune", "iris", "code_iris", "nom_iris"]
ADDRESS_VALUE_COLUMNS = [
    "numero",
    "rep",
    "nom_voie",
    "code_postal",
    "code_insee",
    "lon",
    "lat",
]

_CRS_PARAMETERS = (
    "semi_major_axis inverse_flattening origin_lon origin_lat parallel_1 parallel_2 "
    "scale_factor false_easting false_northing"
)

TABLE_SCHEMAS = {
    "addresses": make_struct_type(
        "id id_fantoir numero rep nom_voie code_postal code_insee nom_commune code_insee_ancienne_commune "
        "nom_ancienne_commune x y lon lat type_position alias nom_ld libelle_acheminement nom_afnor "
        "source_position source_nom_voie certification_commune cad_parcelles",
        **_double_fields("x y lon lat"),
    ),
    "zones": make_struct_type(" ".join(["wkt", *ZONE_ATTRIBUTES])),
    "postal_registry": make_struct_type(
        "code_commune_insee nom_de_la_commune code_postal libelle_d_acheminement ligne_5 geopoint latitude longitude",
        **_double_fields("latitude longitude"),
    ),
    "municipalities": make_struct_type(
        "typecom com reg dep ctcd arr tncc ncc nccenr libelle can comparent"
    ),
    "crs_lookup": make_struct_type(
        "id region_name region_code srid", id=LongType(), srid=IntegerType()
    ),
    "crs_definitions": make_struct_type(
        f"crs_name srid projection {_CRS_PARAMETERS}",
        srid=IntegerType(),
        **_double_fields(_CRS_PARAMETERS),
    ),
    "zone_layers": make_struct_type(
        " ".join(
            ["feature_id layer_name file_name srid geom", *ZONE_ATTRIBUTES, "type_iris"]
        ),
        feature_id=LongType(),
        srid=IntegerType(),
        geom=BinaryType(),
    ),
    "layer_documents": make_struct_type("file_name geojson"),
    "source_lines": make_struct_type(
        "line_id dataset file_name line_no line_text",
        line_id=LongType(),
        line_no=LongType(),
    ),
    "drawn_areas": make_struct_type("area_id code_postal wkt", area_id=LongType()),
    "address_changes": make_struct_type(
        " ".join(
            ["change_id changed_at received_at change_type id", *ADDRESS_VALUE_COLUMNS]
        ),
        change_id=LongType(),
        changed_at=TimestampType(),
        received_at=TimestampType(),
        **_double_fields("lon lat"),
    ),
}
