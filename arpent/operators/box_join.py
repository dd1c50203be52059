"""Bounding box intersection join, implemented as an equi-join on a multi-level grid.

A box's base level is the finest grid level at which it covers at most four cells. Two boxes are compared at the base
level of the larger one, and only in the cell containing the lower-left corner of their intersection, which avoids
duplicate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

_BASE_LEVEL_SQL = "int(ceil(log(4, greatest(box.max_x - box.min_x, box.max_y - box.min_y, 1E-6)))) AS _home"


def _cell_index_sql(value: str) -> str:
    return f"floor({value} / pow(4, _level))"


def _explode_to_cells(df: DataFrame, levels: list[int]) -> DataFrame:
    """Explode each row to every cell its box covers, at its base level and all coarser levels."""
    exploded = (
        df.selectExpr("*", _BASE_LEVEL_SQL)
        .withColumn("_level", explode(lit(levels)))
        .filter("_level >= _home")
    )
    for axis in "xy":
        cell_range = f"sequence({_cell_index_sql(f'box.min_{axis}')}, {_cell_index_sql(f'box.max_{axis}')})"
        exploded = exploded.selectExpr("*", f"explode({cell_range}) AS _{axis}")
    return exploded


def box_join(left: DataFrame, right: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Join rows with equal ``keys`` whose ``box`` columns overlap or touch. All other column names must differ."""
    base_levels = (
        left.selectExpr(_BASE_LEVEL_SQL)
        .union(right.selectExpr(_BASE_LEVEL_SQL))
        .distinct()
    )
    levels = sorted(level for (level,) in base_levels.collect()) or [0]
    left_cells = _explode_to_cells(left, levels).selectExpr(
        "*", "_level = _home AS _left_at_home"
    )
    right_cells = _explode_to_cells(right, levels).selectExpr(
        "*",
        "explode(IF(_level = _home, array(true, false), array(true))) AS _left_at_home",
    )
    # Prevent a broadcast join: both exploded sides are far larger than the planner estimates from their sources.
    right_cells = right_cells.withColumnRenamed("box", "_other").hint("merge")
    pairs = left_cells.join(right_cells, [*keys, "_left_at_home", "_level", "_x", "_y"])
    for axis in "xy":
        corner = f"greatest(box.min_{axis}, _other.min_{axis})"
        pairs = pairs.filter(
            f"{corner} <= least(box.max_{axis}, _other.max_{axis}) AND {_cell_index_sql(corner)} = _{axis}"
        )
    return pairs.selectExpr(
        *dict.fromkeys(name for name in left.columns + right.columns if name != "box")
    )
