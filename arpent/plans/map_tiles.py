"""Clip boundaries to Web Mercator tiles and store them for single-tile lookups by a map server."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from arpent.functions.geojson import to_geojson
from arpent.functions.geometry import area, has_polygons
from arpent.kernels import clipping
from arpent.kernels.columns import apply_kernel
from arpent.operators.overlay import TILE_PIECES_TYPE, union_geometries
from arpent.operators.partitioning import repartition_by_keys
from arpent.storage import Versions

DEFAULT_ZOOM = 12
MIN_PIECE_AREA = 1e-8

# Each pass splits a piece into at most 64 x 64 tiles. An output partition covers a block of the same size.
_ZOOMS_PER_PASS = 6


def build_map_tiles(
    boundaries: DataFrame, zoom: int = DEFAULT_ZOOM, min_area: float = MIN_PIECE_AREA
) -> DataFrame:
    """Return one row per tile and postal code, with the clipped ``area`` and GeoJSON ``geometry``."""
    pieces = boundaries.filter(has_polygons())
    for level in sorted(range(zoom, 0, -_ZOOMS_PER_PASS)) or [0]:
        clip_expr = apply_kernel(
            clipping.mercator_tiles, TILE_PIECES_TYPE, "geom", zoom=level
        )
        pieces = pieces.select("code_postal", clip_expr.alias("pieces")).selectExpr(
            "code_postal", "inline(pieces)"
        )
        in_bounds = pieces.filter(
            f"least(tile_x, tile_y) >= 0 AND greatest(tile_x, tile_y) < {2**level}"
        )
        pieces = repartition_by_keys(in_bounds, ["tile_x", "tile_y", "code_postal"])
    return (
        pieces.withColumn("geom", union_geometries(array("geom")))
        .select(
            expr("int(tile_x) AS tile_x"),
            expr(f"int({2**zoom - 1} - tile_y) AS tile_y"),
            "code_postal",
            area().alias("area"),
            to_geojson(decimals=None).alias("geometry"),
        )
        .filter(f"area >= {min_area}D")
    )


def write_tiles(tiles: DataFrame, store: Versions) -> DataFrame:
    """Write the tiles partitioned by block and sorted by tile, and return the stored table."""
    with_blocks = tiles.selectExpr(
        "*",
        *(
            f"shiftright(tile_{axis}, {_ZOOMS_PER_PASS}) AS block_{axis}"
            for axis in "xy"
        ),
    )
    sorted_tiles = with_blocks.hint(
        "rebalance", "block_x", "block_y"
    ).sortWithinPartitions("block_x", "block_y", "tile_x", "tile_y")
    with store.new() as folder:
        sorted_tiles.write.partitionBy("block_x", "block_y").parquet(folder)
    return (
        store.spark.read.schema(with_blocks.schema)
        .parquet(folder)
        .select(tiles.columns)
    )


def read_tile(store: Versions, tile_x: int, tile_y: int) -> DataFrame:
    """Read the rows for one tile. Partition pruning limits the scan to its block."""
    partition_filter = f"block_x = {tile_x >> _ZOOMS_PER_PASS} AND block_y = {tile_y >> _ZOOMS_PER_PASS}"
    return (
        store.read()
        .filter(f"{partition_filter} AND tile_x = {tile_x} AND tile_y = {tile_y}")
        .drop("block_x", "block_y")
    )
