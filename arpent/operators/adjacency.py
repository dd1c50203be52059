"""Find shared borders between polygons and propagate labels across them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from arpent.functions.geometry import bbox_sql, explode_segments, xy_sql
from arpent.kernels.noding import SNAP_DISTANCE
from arpent.operators.box_join import box_join
from arpent.operators.labeling import select_top_labels
from arpent.operators.partitioning import split_skewed_groups
from arpent.storage import materialize

MIN_SHARED_LENGTH = 1e-6
COLLINEAR_TOLERANCE = 4 * SNAP_DISTANCE

_SEGMENTS_PER_LINE = 64
_STRIP_WIDTH = 2.0**-8
_INTERCEPT_BIN_SIZE = 2.0**-18
# Use an irregular offset because real-world vertices tend to have round coordinates.
_REFERENCE_OFFSET = 0.382


def extract_boundary_segments(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per ring segment, with its ``owner`` and endpoints ``a`` and ``b``."""
    rings = shapes.selectExpr(
        f"{key} AS owner", "explode(flatten(geom.polygons)) AS ring"
    )
    return rings.select("owner", explode_segments("ring"))


def project_onto_segment_sql(segment: str, vertex: str) -> str:
    """Build SQL for the distance along ``segment`` to the projection of ``vertex``."""
    terms = (
        f"({segment}.b.{axis} - {segment}.a.{axis}) * ({vertex}.{axis} - {segment}.a.{axis})"
        for axis in "xy"
    )
    return f"(({' + '.join(terms)}) / {segment}.length)"


def _relative_endpoints_sql(template: str, segment: str, other: str) -> list[str]:
    """Format ``template`` for each endpoint of ``other``.

    (``x``, ``y``) is the endpoint relative to the start of ``segment``, whose direction vector is (``dx``, ``dy``).
    """
    deltas = {f"d{axis}": f"({segment}_b{axis} - {segment}_a{axis})" for axis in "xy"}
    endpoints = (
        {axis: f"({other}_{end}{axis} - {segment}_a{axis})" for axis in "xy"}
        for end in "ab"
    )
    return [template.format(**deltas, **end) for end in endpoints]


def _is_collinear_sql(segment: str, other: str) -> str:
    cross_products = _relative_endpoints_sql("{dx} * {y} - {dy} * {x}", segment, other)
    return " AND ".join(
        f"abs({cross}) <= {COLLINEAR_TOLERANCE}D * {segment}_length"
        for cross in cross_products
    )


def _segment_struct_sql(segment: str) -> str:
    endpoints = ", ".join(
        f"{xy_sql(f'{segment}_{end}x', f'{segment}_{end}y')} AS {end}" for end in "ab"
    )
    return f"struct({segment}_owner AS owner, {endpoints}, {segment}_length AS length) AS {segment}"


def _rename_as_other(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.replace("item_", "other_") for name in df.columns))


def _add_line_keys(segments: DataFrame) -> DataFrame:
    """Emit each segment (``item_*``) once per join key (``line``), so overlapping collinear segments share a key.

    A key combines a strip perpendicular to the segment's dominant axis with the binned intercept of its line at a
    reference position in that strip. Segments that are merely close together almost never share a key.
    """
    endpoint_cols = {
        f"item_{end}{axis}": col(f"{end}.{axis}") for end in "ab" for axis in "xy"
    }
    item_cols = {
        "item_owner": col("owner"),
        **endpoint_cols,
        "item_length": expr("hypot(b.x - a.x, b.y - a.y)"),
    }
    axis_rows = ", ".join(
        f"'{u}', a.{u}, a.{v}, b.{u} - a.{u}, b.{v} - a.{v}" for u, v in ("xy", "yx")
    )
    stack_sql = f"stack(2, {axis_rows}) AS (axis, u, v, du, dv)"
    strips = f"sequence(floor(least(u, u + du) / {_STRIP_WIDTH}D), floor(greatest(u, u + du) / {_STRIP_WIDTH}D))"
    intercept = f"v + ((strip + {_REFERENCE_OFFSET}D) * {_STRIP_WIDTH}D - u) * dv / du"
    margin = f"{4 * COLLINEAR_TOLERANCE}D * (1 + {_STRIP_WIDTH}D / abs(du))"
    bin_bounds = ", ".join(
        f"floor(({intercept} {sign} {margin}) / {_INTERCEPT_BIN_SIZE}D + {_REFERENCE_OFFSET}D)"
        for sign in "-+"
    )
    return (
        segments.withColumns(item_cols)
        .selectExpr(*item_cols, stack_sql)
        .filter(
            f"abs(du) > {COLLINEAR_TOLERANCE / 2}D AND abs(du) >= abs(dv) - {4 * COLLINEAR_TOLERANCE}D"
        )
        .selectExpr("*", f"explode({strips}) AS strip")
        .selectExpr("*", f"explode(sequence({bin_bounds})) AS spot")
        .selectExpr(*item_cols, "xxhash64(axis, strip, spot) AS line")
    )


def find_overlapping_segments(segments: DataFrame) -> DataFrame:
    """Return overlapping collinear segments ``item`` and ``other`` (the greater owner) with their ``overlap`` length.

    Segments are compared as flat columns. With nested columns, the join's generated code is too large for the JVM
    to compile.
    """
    unskewed, skewed = split_skewed_groups(
        _add_line_keys(segments), ["line"], _SEGMENTS_PER_LINE
    )
    pairs = unskewed.join(_rename_as_other(unskewed).hint("merge"), "line")
    if skewed is not None:
        # A skewed key has many short consecutive segments, which can only overlap if their bounding boxes intersect.
        corners = (
            xy_sql(
                *(f"item_{end}{axis} {sign} {COLLINEAR_TOLERANCE}D" for axis in "xy")
            )
            for end in "ab"
            for sign in "-+"
        )
        with_bbox = materialize(
            skewed.selectExpr(
                *unskewed.columns, f"{bbox_sql(f'array({', '.join(corners)})')} AS box"
            )
        )
        pairs = pairs.unionByName(
            box_join(with_bbox, _rename_as_other(with_bbox), ["line"])
        )
    projections = ", ".join(
        _relative_endpoints_sql(
            "({dx} * {x} + {dy} * {y}) / item_length", "item", "other"
        )
    )
    return (
        pairs.drop("line")
        .filter("item_owner < other_owner")
        .filter(
            f"{_is_collinear_sql('item', 'other')} OR {_is_collinear_sql('other', 'item')}"
        )
        .selectExpr(
            "*",
            f"least(greatest({projections}), item_length) - greatest(least({projections}), 0D) AS overlap",
        )
        .filter(f"overlap > {COLLINEAR_TOLERANCE}D")
        .distinct()
        .selectExpr(
            _segment_struct_sql("item"), _segment_struct_sql("other"), "overlap"
        )
    )


def find_shared_borders(
    segments: DataFrame, min_length: float = MIN_SHARED_LENGTH
) -> DataFrame:
    """Return adjacent owners ``a`` < ``b`` with their ``shared_length``. Vertices along the border need not match.

    Segments of the same owner must not overlap each other, which holds for valid polygons.
    """
    return (
        find_overlapping_segments(segments)
        .groupBy(expr("item.owner AS a"), expr("other.owner AS b"))
        .agg(expr("sum(overlap) AS shared_length"))
        .filter(f"shared_length >= {min_length - 1e-13}D")
    )


def propagate_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate labels (``node``, ``label``) breadth-first along edges (``a``, ``b``) until no node changes.

    Return the initially unlabelled nodes with the most common ``label`` among their neighbours when first reached,
    that iteration's 1-based number (``wave``), and the number of ``votes``. All three are null for unreachable nodes.
    """
    unlabelled = nodes.filter("label IS NULL").select("node")
    directed_edges = edges.selectExpr(
        "inline(array(struct(a AS node, b AS giver), struct(b AS node, a AS giver)))"
    )
    directed_edges = materialize(directed_edges.join(unlabelled, "node", "left_semi"))
    state = unlabelled.selectExpr(
        "node", "string(NULL) AS label", "int(NULL) AS wave", "bigint(NULL) AS votes"
    )
    frontier = nodes.filter("label IS NOT NULL")
    iteration = 0
    # Only the frontier needs to vote: a node that is still unlabelled has no neighbour labelled any earlier.
    while not frontier.isEmpty():
        iteration += 1
        messages = directed_edges.join(
            frontier.selectExpr("node AS giver", "label"), "giver"
        )
        votes = messages.groupBy("node", "label").agg(expr("count(*) AS votes"))
        top_labels = select_top_labels(votes, ["node"], label="label").selectExpr(
            "node", f"struct(label, {iteration} AS wave, votes) AS won"
        )
        updated = state.join(top_labels, "node", "left").selectExpr(
            "node", "IF(label IS NULL, won, struct(label, wave, votes)) AS outcome"
        )
        state = materialize(updated.selectExpr("node", "outcome.*"))
        frontier = state.filter(f"wave = {iteration}")
    return state
