"""Convert between geographic (degrees) and projected (metres) coordinates, with a per-row CRS and no datum shift.

Lambert conformal conic follows Snyder (1987), and transverse Mercator uses the Krüger series (Karney, 2011).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.binding import let_sql, evaluate_once
from arpent.functions.codes import unpadded
from arpent.functions.geometry import geometry_sql, xy_sql
from arpent.schemas import TABLE_SCHEMAS

MAINLAND_SRID = 2154

# The metric projection of each French overseas region, by unpadded region code.
_REGION_PROJECTIONS = [
    (1, "Guadeloupe", "1", 2970),
    (2, "Martinique", "2", 2973),
    (3, "Guyane", "3", 2972),
    (4, "La Réunion", "4", 2975),
    (5, "Mayotte", "6", 4471),
]

# EPSG parameters: two ellipsoids, then the ellipsoid, UTM zone and hemisphere of each overseas SRID.
_GRS80 = (6378137.0, 298.257222101)
_INTERNATIONAL_1924 = (6378388.0, 297.0)
_UTM_ZONES = {
    2970: (_INTERNATIONAL_1924, 20, "N"),
    2972: (_GRS80, 22, "N"),
    2973: (_INTERNATIONAL_1924, 20, "N"),
    2975: (_GRS80, 40, "S"),
    4467: (_GRS80, 21, "N"),
    4471: (_GRS80, 38, "S"),
    5490: (_GRS80, 20, "N"),
}

# Row j lists the coefficients of n, n^2, n^3 and n^4 in the j-th term, where n is the third flattening.
_SERIES_COEFFICIENTS = {
    "to_plane": [
        (1 / 2, -2 / 3, 5 / 16, 41 / 180),
        (0, 13 / 48, -3 / 5, 557 / 1440),
        (0, 0, 61 / 240, -103 / 140),
        (0, 0, 0, 49561 / 161280),
    ],
    "to_sphere": [
        (1 / 2, -2 / 3, 37 / 96, -1 / 360),
        (0, 1 / 48, 1 / 15, -437 / 1440),
        (0, 0, 17 / 480, -37 / 840),
        (0, 0, 0, 4397 / 161280),
    ],
    "to_latitude": [
        (2, -2 / 3, -2, 116 / 45),
        (0, 7 / 3, -8 / 5, -227 / 45),
        (0, 0, 56 / 15, -136 / 35),
        (0, 0, 0, 4279 / 630),
    ],
}


def build_default_crs_lookup(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        _REGION_PROJECTIONS, TABLE_SCHEMAS["crs_lookup"]
    ).coalesce(1)


def build_default_crs_definitions(spark: SparkSession) -> DataFrame:
    rows = [
        (
            MAINLAND_SRID,
            "lambert_conformal_conic",
            *_GRS80,
            3.0,
            46.5,
            44.0,
            49.0,
            1.0,
            700000.0,
            6600000.0,
        )
    ]
    for srid, (ellipsoid, zone, hemisphere) in _UTM_ZONES.items():
        origin = (6.0 * zone - 183, 0.0)
        false_northing = 1e7 if hemisphere == "S" else 0.0
        rows.append(
            (
                srid,
                "transverse_mercator",
                *ellipsoid,
                *origin,
                None,
                None,
                0.9996,
                500000.0,
                false_northing,
            )
        )
    return spark.createDataFrame(
        [(f"EPSG:{row[0]}", *row) for row in rows], TABLE_SCHEMAS["crs_definitions"]
    ).coalesce(1)


def _isometric_latitude_sql(lat: str, eccentricity: str) -> str:
    return f"(atanh(sin(radians({lat}))) - {eccentricity} * atanh({eccentricity} * sin(radians({lat}))))"


def _series_sql(coefficients: str, term: str) -> str:
    """Return SQL that sums a series over the angle multiples ``{k}`` = 2, 4, 6 and 8."""
    return (
        "("
        + " + ".join(
            f"{coefficients}[{j}] * {term.format(k=2 * j + 2)}" for j in range(4)
        )
        + ")"
    )


def _with_derived_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    for name, expr in exprs.items():
        df = df.selectExpr("*", f"{expr} AS {name}")
    return df


def compute_projection_constants(definitions: DataFrame) -> DataFrame:
    """Return one row per fully defined ``srid``, with its projection constants in the ``_crs`` struct."""
    exprs = {
        "conic": "projection = 'lambert_conformal_conic'",
        "n": "IF(inverse_flattening > 1, 1 / (2 * inverse_flattening - 1), 0D)",
        "e": "2 * sqrt(n) / (1 + n)",
    }
    for name, rows in _SERIES_COEFFICIENTS.items():
        terms = (
            " + ".join(f"{c}D * pow(n, {power})" for power, c in enumerate(row, 1) if c)
            for row in rows
        )
        exprs[name] = f"array({', '.join(terms)})"
    for name, lat in (("0", "origin_lat"), ("1", "parallel_1"), ("2", "parallel_2")):
        exprs[f"psi{name}"] = _isometric_latitude_sql(lat, "e")
        exprs[f"m{name}"] = (
            f"cos(radians({lat})) / sqrt(1 - pow(e * sin(radians({lat})), 2))"
        )
    exprs |= {
        "cone": "IF(parallel_1 = parallel_2, sin(radians(parallel_1)), ln(m1 / m2) / (psi2 - psi1))",
        "unit": "IF(conic, try_divide(m1 * exp(cone * psi1), cone), (1 + n * n / 4 + pow(n, 4) / 64) / (1 + n))",
        "scale": "scale_factor * semi_major_axis * unit",
        "xi0": f"atan(sinh(psi0)) + {_series_sql('to_plane', 'sin({k} * atan(sinh(psi0)))')}",
        "y0": "false_northing + scale * IF(conic, exp(-cone * psi0), -xi0)",
    }
    constants = f"struct(conic, e, cone, scale, origin_lon, false_easting AS x0, y0, {', '.join(_SERIES_COEFFICIENTS)})"
    return (
        _with_derived_columns(definitions.coalesce(1), exprs)
        .filter(
            "projection = 'transverse_mercator' OR conic AND parallel_1 + parallel_2 != 0"
        )
        .groupBy("srid")
        .agg(F.expr(f"min_by({constants}, crs_name) AS _crs"))
    )


def with_srid(
    df: DataFrame,
    lookup: DataFrame,
    region: str = "reg",
    default: int = MAINLAND_SRID,
    ignore_padding: bool = False,
) -> DataFrame:
    """Add the ``srid`` of each row's region. Region codes must match exactly unless ``ignore_padding`` is set."""
    to_join_key = unpadded if ignore_padding else F.expr
    srids = (
        lookup.coalesce(1)
        .groupBy(to_join_key("region_code").alias("_region"))
        .agg(F.expr("min(srid) AS srid"))
    )
    joined = df.withColumn("_region", to_join_key(region)).join(
        srids, "_region", "left"
    )
    return joined.selectExpr(*df.columns, f"coalesce(srid, {default}) AS srid")


def project_points(
    df: DataFrame, definitions: DataFrame, lon: str = "lon", lat: str = "lat"
) -> DataFrame:
    """Add ``easting`` and ``northing`` in each row's ``srid``. The job fails if an SRID is undefined."""
    exprs = {
        "_psi": _isometric_latitude_sql(lat, "_crs.e"),
        "_lambda": f"radians({lon} - _crs.origin_lon - 360 * rint(({lon} - _crs.origin_lon) / 360))",
        "_xi": "atan2(sinh(_psi), cos(_lambda))",
        # Transverse Mercator diverges 90 degrees from the central meridian, so clamp to keep outliers finite.
        "_eta": "atanh(greatest(-0.995D, least(0.995D, sin(_lambda) / cosh(_psi))))",
        "_radius": "exp(-_crs.cone * _psi)",
    }
    mercator_x = (
        f"_eta + {_series_sql('_crs.to_plane', 'cos({k} * _xi) * sinh({k} * _eta)')}"
    )
    mercator_y = (
        f"_xi + {_series_sql('_crs.to_plane', 'sin({k} * _xi) * cosh({k} * _eta)')}"
    )
    scale = "coalesce(_crs.scale, raise_error(concat('No projection is defined for srid ', srid)))"
    return _with_derived_columns(
        df.join(compute_projection_constants(definitions), "srid", "left"), exprs
    ).selectExpr(
        *df.columns,
        f"{scale} * IF(_crs.conic, _radius * sin(_crs.cone * _lambda), {mercator_x}) + _crs.x0 AS easting",
        f"{scale} * IF(_crs.conic, -_radius * cos(_crs.cone * _lambda), {mercator_y}) + _crs.y0 AS northing",
    )


def _inverse_projection_sql(
    easting: str, northing: str
) -> tuple[dict[str, str], str, str]:
    """Return SQL for the inverse projection: the intermediate expressions, the longitude and the latitude."""
    exprs = {
        "_u": f"({easting} - _crs.x0) / _crs.scale",
        "_v": f"({northing} - _crs.y0) / _crs.scale",
        "_xi": f"IF(_crs.conic, 0D, _v - {_series_sql('_crs.to_sphere', 'sin({k} * _v) * cosh({k} * _u)')})",
        "_eta": f"IF(_crs.conic, 0D, _u - {_series_sql('_crs.to_sphere', 'cos({k} * _v) * sinh({k} * _u)')})",
        "_chi": "IF(_crs.conic, atan(sinh(-ln(hypot(_u, _v)) / _crs.cone)), asin(sin(_xi) / cosh(_eta)))",
    }
    lon = "_crs.origin_lon + degrees(IF(_crs.conic, atan2(_u, -_v) / _crs.cone, atan2(sinh(_eta), cos(_xi))))"
    return (
        exprs,
        lon,
        f"degrees(_chi + {_series_sql('_crs.to_latitude', 'sin({k} * _chi)')})",
    )


def unproject_points(
    df: DataFrame,
    definitions: DataFrame,
    easting: str,
    northing: str,
    lon: str,
    lat: str,
) -> DataFrame:
    """Add ``lon`` and ``lat`` from coordinates in metres in each row's ``srid``; null if the SRID is undefined."""
    exprs, longitude, latitude = _inverse_projection_sql(easting, northing)
    derived = _with_derived_columns(
        df.join(compute_projection_constants(definitions), "srid", "left"), exprs
    )
    return derived.selectExpr(
        *df.columns, f"{longitude} AS {lon}", f"{latitude} AS {lat}"
    )


def shapes_to_wgs84(df: DataFrame, definitions: DataFrame) -> DataFrame:
    """Convert every vertex of ``geom`` from the row's ``srid`` to degrees; null if the SRID is undefined."""
    exprs, lon, lat = _inverse_projection_sql("vertex.x", "vertex.y")
    unproject = f"vertex -> {let_sql(exprs, xy_sql(lon, lat))}"
    shape = geometry_sql(
        kind="geom.kind",
        points=f"transform(geom.points, {unproject})",
        lines=f"transform(geom.lines, line -> transform(line, {unproject}))",
        polygons=f"transform(geom.polygons, rings -> transform(rings, ring -> transform(ring, {unproject})))",
        layout="geom.layout",
    )
    converted = evaluate_once(
        F.expr(f"IF(geom IS NULL OR _crs IS NULL, NULL, {shape})")
    )
    with_crs = df.join(compute_projection_constants(definitions), "srid", "left")
    return with_crs.withColumn("geom", converted).selectExpr(*df.columns)
