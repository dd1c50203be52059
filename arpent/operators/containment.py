"""Point-in-polygon join, implemented as two equi-joins that run entirely in the JVM.

Points are first joined to the shapes in the same grid cell. The cell size is chosen per shape, so city blocks and
whole forests both cover only a few cells. Each shape is also divided into short, wide subcells that hold a few of
its segments. Each candidate point is joined to its own subcell and tested by casting a ray to the east (Hormann and
Agathos, 2001); crossings beyond the subcell are precomputed. The cost per point therefore does not grow with the
size of a shape, and a shape with many points is distributed over its cells and subcells, which limits skew.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arpent.functions.geometry import (
    sum_over_segments_sql,
    bbox_sql,
    distance_to_segment_sql,
    has_polygons,
    explode_segments,
    array_sum_sql,
    xy_sql,
)
from arpent.operators.partitioning import repartition_by_keys
from arpent.session import run_concurrently
from arpent.storage import materialize, materialize_for_joins

MAX_BROADCAST_ENTRIES = 500_000
# Hull vertices are addresses, so a boundary must cover the points on its edge.
COVER_MARGIN = 1e-8

# Each point is looked up once per grid level in use, so levels are widely spaced: a ring spans 0.25 to 8 cells.
_LEVEL_RATIO = 32
# Large enough to absorb rounding error on a diagonal segment; axis-aligned segments are compared exactly.
_ON_SEGMENT_TOLERANCE = 1e-13
# Spark interprets lambdas but compiles plain expressions, so the tests for this many segments are unrolled.
_UNROLLED_SEGMENTS = 8
_RING_WIDTH, _RING_HEIGHT = (f"(box.max_{axis} - box.min_{axis})" for axis in "xy")


@dataclass(frozen=True)
class ShapeIndex:
    """Spatial index of shapes for ``points_in_polygons``. ``plots`` holds the subcells."""

    key: str
    cells: DataFrame
    plots: DataFrame
    levels: list[int]
    margin: float
    join_strategy: str

    def materialized(self) -> "ShapeIndex":
        """Return a materialized copy of the index for repeated queries. Its subcells are not shuffled again."""
        spark = self.cells.sparkSession
        persist = (
            materialize
            if self.join_strategy == "broadcast"
            else partial(materialize_for_joins, keys=["_hash"])
        )
        cells, subcells = run_concurrently(
            spark, lambda: materialize(self.cells), lambda: persist(self.plots)
        )
        return replace(self, cells=cells, plots=subcells)


def _cell_index_sql(value: str, level: int | str) -> str:
    return f"floor(({value}) / pow({_LEVEL_RATIO}, {level}))"


def _cell_sql(level: int | str, column: str, row: str) -> str:
    """Build SQL that packs a cell ID into a bigint. Distant cells may collide, which only adds candidates."""
    mask = 2**29 - 1
    return f"shiftleft(bigint({level}), 58) | shiftleft({column} & {mask}, 29) | ({row} & {mask})"


def _plot_sql(key: str, band: str, plot: str) -> list[str]:
    """Build SQL for a subcell's ID columns. Only the hash is a join key, as a single number sorts much faster."""
    subcell_id = f"struct({key} AS shape, {band} AS band, {plot} AS plot)"
    return [f"xxhash64({subcell_id}) AS _hash", f"{subcell_id} AS _plot"]


def _with_subcell_sizes(shapes: DataFrame, margin: float) -> DataFrame:
    """Add subcell sizes: two mean segments high and at least 16 wide, with at most one subcell per vertex."""
    vertex_count = "size(flatten(rings))"
    padding = f"{margin + 1e-9}D"
    total_dx, total_dy = (
        array_sum_sql(
            "rings",
            "ring",
            sum_over_segments_sql("ring", f"abs({{b}}.{axis} - {{a}}.{axis})"),
        )
        for axis in "xy"
    )
    bbox_area = array_sum_sql("boxes", "box", f"{_RING_WIDTH} * {_RING_HEIGHT}")
    return shapes.selectExpr(
        "*", f"2 * {total_dy} / {vertex_count} + {padding} AS _height"
    ).selectExpr(
        "*",
        f"greatest(16 * {total_dx}, {bbox_area} / _height) / {vertex_count} + {padding} AS _width",
    )


def _explode_to_cells(shapes: DataFrame, key: str, margin: float) -> DataFrame:
    columns, rows = (
        f"sequence({_cell_index_sql(f'box.min_{axis} - {margin}D', 'level')}, "
        f"{_cell_index_sql(f'box.max_{axis} + {margin}D', 'level')})"
        for axis in "xy"
    )
    ring_cells = f"flatten(transform({columns}, i -> transform({rows}, j -> {_cell_sql('level', 'i', 'j')})))"
    cell = f"explode(array_distinct(flatten(transform(boxes, box -> {ring_cells})))) AS _cell"
    bbox = ", ".join(
        f"array_{agg}(boxes.{agg}_{axis}) AS {agg}_{axis}"
        for agg in ("min", "max")
        for axis in "xy"
    )
    return shapes.selectExpr("*", f"struct({bbox}) AS _box").selectExpr(
        key, "_box", "_height", "_width", cell
    )


def _build_subcells(shapes: DataFrame, key: str, margin: float) -> DataFrame:
    """Return each subcell's segments (``_sides``), oriented north, and the parity of those entirely east of it.

    Segments to the east flip the crossing parity at the y of each endpoint. Endpoints below the subcell's band are
    just counted (``_odd_beyond``). Those within it cancel in pairs, unless shared with a subcell segment (``flip``).
    """

    def grid_index_sql(value: str, sign: str, size: str) -> str:
        return f"floor(({value} {sign} {margin}D) / {size})"

    bands = f"sequence({grid_index_sql('ay', '-', '_height')}, {grid_index_sql('by', '+', '_height')})"
    first = grid_index_sql("least(ax, bx)", "-", "_width")
    last = grid_index_sql("greatest(ax, bx)", "+", "_width")
    endpoints_below = (
        "int(floor(ay / _height) < band) + int(floor(by / _height) < band)"
    )
    flip_cases = " ".join(
        f"WHEN {grid_index_sql(f'{end}x', '-', '_width')} > place AND floor({end}y / _height) = band THEN {end}y"
        for end in "ab"
    )
    oriented_coords = (
        f"IF(a.y <= b.y, {end}.{axis}, {other}.{axis}) AS {end}{axis}"
        for end, other in ("ab", "ba")
        for axis in "xy"
    )
    westward_window = f"OVER (PARTITION BY {key}, band ORDER BY place DESC)"
    boundary_subcells = (
        shapes.selectExpr(key, "_height", "_width", "explode(rings) AS ring")
        .select(key, "_height", "_width", explode_segments("ring"))
        .selectExpr(key, "_height", "_width", *oriented_coords)
        .selectExpr("*", f"explode({bands}) AS band")
        .selectExpr("*", f"explode(sequence({first}, {last})) AS place")
        .repartition(key, "band")
        .groupBy(key, "band", "place")
        .agg(
            expr(
                f"collect_list(struct(ax, ay, bx, by, CASE {flip_cases} ELSE double('Infinity') END AS flip)) AS sides"
            ),
            expr(f"sum(IF(place = {first}, {endpoints_below}, 0)) AS below"),
        )
        .selectExpr(
            "*",
            f"sum(below) {westward_window} AS passed",
            f"lead(place) {westward_window} AS neighbour",
        )
    )
    # An odd count means that the empty subcells up to the western neighbour are inside the shape.
    subcells = boundary_subcells.selectExpr(
        "*",
        "explode(sequence(IF(passed % 2 = 1, neighbour + 1, place), place)) AS plot",
    )
    return subcells.selectExpr(
        *_plot_sql(key, "band", "plot"),
        "IF(plot = place, sides, array()) AS _sides",
        "(passed - IF(plot = place, below, 0)) % 2 = 1 AS _odd_beyond",
    )


def _entries_sql(margin: float) -> str:
    """Build SQL for an upper bound on a shape's cell, subcell and segment entries, each about 100 bytes."""

    def cell_count_sql(low: str, high: str, sizes: tuple[str, str]) -> str:
        counts = (
            f"(floor(({high} + {margin}D) / {size}) - floor(({low} - {margin}D) / {size}) + 1)".replace(
                "#", axis
            )
            for axis, size in zip("xy", sizes)
        )
        return " * ".join(counts)

    subcell_size = ("_width", "_height")
    cell_size = (f"pow({_LEVEL_RATIO}, level)",) * 2
    bbox_entries = [
        cell_count_sql("array_min(ring.#)", "array_max(ring.#)", sizes)
        for sizes in (cell_size, subcell_size)
    ]
    segment_entries = sum_over_segments_sql(
        "ring",
        cell_count_sql("least({a}.#, {b}.#)", "greatest({a}.#, {b}.#)", subcell_size),
    )
    return array_sum_sql("rings", "ring", " + ".join([*bbox_entries, segment_entries]))


def _drop_rare_level(
    shapes: DataFrame, levels: list[int], margin: float, max_cells: int
) -> tuple[DataFrame, list[int]]:
    """Move the largest shapes to the next finer grid level, if that requires at most ``max_cells`` cells.

    Otherwise a few large shapes would cause every point to be shuffled one extra time.
    """
    finer_level = levels[-1] - 1
    if finer_level not in levels:
        return shapes, levels
    cell_size = f"pow({_LEVEL_RATIO}, {finer_level})"
    cell_count = " * ".join(
        f"(({extent} + {2 * margin}D) / {cell_size} + 2)"
        for extent in (_RING_WIDTH, _RING_HEIGHT)
    )
    (required_cells,) = (
        shapes.filter(f"level > {finer_level}")
        .selectExpr(f"sum({array_sum_sql('boxes', 'box', cell_count)})")
        .first()
    )
    if required_cells > max_cells:
        return shapes, levels
    return shapes.withColumn("level", expr(f"least(level, {finer_level})")), levels[:-1]


def index_shapes(
    shapes: DataFrame,
    key: str = "shape_id",
    margin: float = 0.0,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> ShapeIndex:
    """Build a spatial index on ``geom``, deduplicated by ``key``. Rows with the same key must have the same shape.

    Points within ``margin`` of a ring are treated as on it. The index size is estimated before it is built: it is
    broadcast if it has at most ``broadcast_entries`` entries, and uses a sort-merge join otherwise.
    """
    max_extent = (
        f"array_max(transform(boxes, box -> greatest({_RING_WIDTH}, {_RING_HEIGHT})))"
    )
    shape_rings = (
        shapes.filter(has_polygons())
        .selectExpr(key, "flatten(geom.polygons) AS rings")
        .selectExpr("*", f"transform(rings, ring -> {bbox_sql('ring')}) AS boxes")
        .selectExpr(
            "*",
            f"int(floor(log({_LEVEL_RATIO}, 4 * ({max_extent} + {2 * margin + 1e-5}D)))) AS level",
        )
        .selectExpr("*", "size(flatten(rings)) - size(rings) AS side_count")
    )
    deduped = materialize(
        _with_subcell_sizes(
            repartition_by_keys(shape_rings, [key]).dropDuplicates([key]), margin
        )
    )
    segment_counts = dict(deduped.groupBy("level").sum("side_count").collect())
    # Every segment is an entry, so skip the full estimate if the segments alone exceed the broadcast threshold.
    entry_count = sum(segment_counts.values())
    if 0 < entry_count <= broadcast_entries:
        (entry_count,) = deduped.selectExpr(f"sum({_entries_sql(margin)})").first()
    strategy = "broadcast" if entry_count <= broadcast_entries else "merge"
    levels = sorted(segment_counts) or [0]
    if strategy == "merge":
        deduped, levels = _drop_rare_level(
            deduped, levels, margin, entry_count // _LEVEL_RATIO
        )
    return ShapeIndex(
        key,
        _explode_to_cells(deduped, key, margin),
        _build_subcells(deduped, key, margin),
        levels,
        margin,
        strategy,
    )


def _segment_predicates_sql(
    segment: str, x: str, y: str, margin: float
) -> tuple[str, str]:
    """Build SQL predicates for whether a segment flips a point's crossing parity, and whether the point is on it."""
    ax, ay, bx, by, flip = (
        f"{segment}.{field}" for field in ("ax", "ay", "bx", "by", "flip")
    )
    cross_product = f"({bx} - {ax}) * ({y} - {ay}) - ({by} - {ay}) * ({x} - {ax})"
    if margin:
        on_segment = f"{distance_to_segment_sql(x, y, xy_sql(ax, ay), xy_sql(bx, by))} <= {margin}D"
    else:
        on_segment = f"abs({cross_product}) <= {_ON_SEGMENT_TOLERANCE}D * hypot({bx} - {ax}, {by} - {ay})"
    in_bbox = f"""{ay} - {margin}D <= {y} AND {y} <= {by} + {margin}D
        AND least({ax}, {bx}) - {margin}D <= {x} AND {x} <= greatest({ax}, {bx}) + {margin}D"""
    return (
        f"({ay} <= {y} AND {y} < {by} AND {cross_product} > 0) != ({flip} <= {y})",
        f"{in_bbox} AND {on_segment}",
    )


def _subcell_predicates_sql(x: str, y: str, margin: float) -> tuple[str, str]:
    """Build SQL predicates for whether a point in a subcell is inside an odd number of rings, and is on a ring."""
    flips_parity, on_segment = _segment_predicates_sql("_s", x, y, margin)
    has_tail = f"size(_sides) > {_UNROLLED_SEGMENTS}"
    tail = f"slice(_sides, {_UNROLLED_SEGMENTS + 1}, size(_sides))"
    is_inside = f"IF({has_tail}, aggregate({tail}, _odd_beyond, (_odd, _s) -> _odd != ({flips_parity})), _odd_beyond)"
    on_ring = f"{has_tail} AND exists({tail}, _s -> {on_segment})"
    for i in range(_UNROLLED_SEGMENTS):
        flips_parity, on_segment = _segment_predicates_sql(
            f"get(_sides, {i})", x, y, margin
        )
        is_inside = f"({is_inside} != IF(size(_sides) > {i}, {flips_parity}, false))"
        on_ring = f"size(_sides) > {i} AND {on_segment} OR {on_ring}"
    return is_inside, f"({on_ring})"


def points_in_polygons(
    points: DataFrame,
    index: ShapeIndex,
    x: str = "lon",
    y: str = "lat",
    with_rings: bool = False,
) -> DataFrame:
    """Join each point to the key of every shape that contains it (even-odd rule, excluding points on a ring).

    ``with_rings`` also matches points on a ring and flags them in the ``on_ring`` column.
    """
    cells = ", ".join(
        _cell_sql(level, _cell_index_sql(x, level), _cell_index_sql(y, level))
        for level in index.levels
    )
    margin = f"{index.margin}D"
    output_columns = [*points.columns, f"_plot.shape AS {index.key}"]
    bbox_matches = (
        points.filter(f"{x} IS NOT NULL AND {y} IS NOT NULL")
        .selectExpr("*", f"explode(array({cells})) AS _cell")
        .join(index.cells.hint(index.join_strategy), "_cell")
        .filter(f"{x} >= _box.min_x - {margin} AND {x} <= _box.max_x + {margin}")
        .filter(f"{y} >= _box.min_y - {margin} AND {y} <= _box.max_y + {margin}")
        .selectExpr(
            *points.columns,
            *_plot_sql(index.key, f"floor({y} / _height)", f"floor({x} / _width)"),
        )
    )
    subcells = index.plots.withColumnRenamed("_plot", "_indexed").hint(
        index.join_strategy
    )
    # Guard against hash collisions. Written as an equality, this would become a second join key to sort by.
    candidates = bbox_matches.join(subcells, "_hash").filter(
        "_plot <= _indexed AND _plot >= _indexed"
    )
    is_inside, on_ring = _subcell_predicates_sql(x, y, index.margin)
    if with_rings:
        return candidates.filter(f"{is_inside} OR {on_ring}").selectExpr(
            *output_columns, f"{on_ring} AS on_ring"
        )
    return candidates.filter(f"{is_inside} AND NOT {on_ring}").selectExpr(
        *output_columns
    )


def find_candidate_shapes(
    points: DataFrame, index: ShapeIndex, x: str = "lon", y: str = "lat"
) -> DataFrame:
    """Return the distinct keys of shapes that match a point by cell and bounding box, without building subcells."""
    cells = ", ".join(
        _cell_sql(level, _cell_index_sql(x, level), _cell_index_sql(y, level))
        for level in index.levels
    )
    margin = f"{index.margin}D"
    return (
        points.filter(f"{x} IS NOT NULL AND {y} IS NOT NULL")
        .selectExpr(x, y, f"explode(array({cells})) AS _cell")
        .join(index.cells.hint(index.join_strategy), "_cell")
        .filter(f"{x} BETWEEN _box.min_x - {margin} AND _box.max_x + {margin}")
        .filter(f"{y} BETWEEN _box.min_y - {margin} AND _box.max_y + {margin}")
        .select(index.key)
        .distinct()
    )
