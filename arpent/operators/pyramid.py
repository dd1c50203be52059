"""Top-down hierarchical grid search for distance queries over dense data.

Each level joins the probes (query points) to the bounding boxes of the non-empty children of their candidate cells.
Most boxes are accepted or pruned as a whole, so probes are compared to individual items only in small, unresolved boxes.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from arpent.operators.partitioning import join_summary, repartition_by_keys, union_all
from arpent.storage import materialize

MAX_LEAF_ITEMS = 128
_MAX_DEPTH = 11
# Broadcast up to this many cells, so that items in other cells are filtered out before any shuffle.
_MAX_COLLECTED_CELLS = 200_000


def distance_sql(a: str, b: str, axes: str = "xy") -> str:
    return norm_sql([f"{a}.{axis} - {b}.{axis}" for axis in axes])


def norm_sql(components: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'({value}) * ({value})' for value in components)})"


@dataclass(frozen=True)
class GridPyramid:
    """Grid index on the position struct ``a``. Cells are ``cell_size`` wide at depth 0 and split eightfold per axis.

    For segments, ``far_end`` names the other endpoint's column. Probes only match items with the same ``keys``.
    """

    items: DataFrame
    cell_size: str
    keys: Sequence[str] = ()
    axes: str = "xy"
    far_end: str = "a"
    leaf_items: int = MAX_LEAF_ITEMS

    def _cell_sql(self, depth: int | str) -> str:
        indices = (
            f"floor(a.{axis} / ({self.cell_size}) * pow(8, {depth})) AS {axis}"
            for axis in self.axes
        )
        return f"struct({', '.join(indices)})"

    def _boxes(self, items: DataFrame, depth: int) -> DataFrame:
        def coords_sql(template: str) -> str:
            fields = (
                f"{template.format(axis=axis, b=self.far_end)} AS {axis}"
                for axis in self.axes
            )
            return f"struct({', '.join(fields)})"

        return (
            items.groupBy(*self.keys, expr(f"{self._cell_sql(depth)} AS child"))
            .agg(
                expr("count(*) AS _items"),
                expr(coords_sql("min(least(a.{axis}, {b}.{axis}))") + " AS _low"),
                expr(coords_sql("max(greatest(a.{axis}, {b}.{axis}))") + " AS _high"),
                expr(coords_sql("min_by(a.{axis}, xxhash64(a))") + " AS _sample"),
            )
            .selectExpr("*", coords_sql("shiftright(child.{axis}, 3)") + " AS cell")
        )

    def _meet(self, probes: DataFrame, boxes: DataFrame) -> DataFrame:
        min_dist = norm_sql(
            [f"greatest(_low.{k} - at.{k}, at.{k} - _high.{k}, 0D)" for k in self.axes]
        )
        max_dist = norm_sql(
            [f"greatest(at.{k} - _low.{k}, _high.{k} - at.{k})" for k in self.axes]
        )
        sample_dist = distance_sql("at", "_sample", self.axes)
        joined = join_summary(probes, boxes, [*self.keys, "cell"])
        return joined.selectExpr(
            "*",
            f"{min_dist} AS nearest",
            f"{max_dist} AS farthest",
            f"{sample_dist} AS sampled",
        )

    def _within(self, cells: DataFrame | None, depth: int) -> DataFrame:
        """Return the items with ``depth`` and their ``cell`` at that depth, filtered to a few ``cells`` if given."""
        join_keys = [*self.keys, "cell"]
        indexed = self.items.selectExpr(
            "*", f"{depth} AS depth", f"{self._cell_sql(depth)} AS cell"
        )
        return (
            indexed
            if cells is None
            else join_summary(
                indexed, broadcast(cells.select(join_keys)), join_keys, "left_semi"
            )
        )

    def search(
        self,
        probes: DataFrame,
        radius: str,
        settled: str = "false",
        from_nearest: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """Find the boxes within ``radius`` of each probe, given its position ``at`` and a ``cell`` at depth 0.

        With ``from_nearest``, the radius is added to the distance of the nearest item seen so far. A box is subdivided
        until it is small or satisfies ``settled``: a SQL predicate on the probe's ``farthest`` distance to it, or its
        ``sampled`` distance to one actual item. Returns the probes with the ``depth`` and ``cell`` of their leaf
        boxes, and a superset of the items in those boxes, with the same two columns.
        """
        columns = [name for name in probes.columns if name != "cell"]
        probe_keys = [*self.keys, "at"]
        probe_dfs, item_dfs, items = [], [], self.items
        for depth in range(1, _MAX_DEPTH + 1):
            boxes = self._boxes(items, depth)
            if from_nearest:
                boxes = materialize(boxes)
                upper_bounds = (
                    self._meet(probes, boxes)
                    .groupBy(probe_keys)
                    .agg(expr("min(sampled) AS _base"))
                )
                probes = repartition_by_keys(probes, probe_keys).join(
                    upper_bounds, probe_keys
                )
            else:
                probes = probes.selectExpr("*", "0D AS _base")
            matches = self._meet(probes, boxes).filter(f"nearest <= _base + {radius}")
            needs_split = f"NOT ({settled}) AND _items > {self.leaf_items} AND {depth} < {_MAX_DEPTH} AS crowded"
            matches = materialize(
                matches.selectExpr(
                    *columns,
                    "child AS cell",
                    f"{depth} AS depth",
                    f"{settled} AS settled",
                    needs_split,
                )
            )
            visited = materialize(
                matches.select(*self.keys, "cell", "crowded").distinct()
            )
            counts = Counter(dict(visited.groupBy("crowded").count().collect()))
            leaf_cells, dense_cells = (
                (
                    visited.filter(col("crowded") == is_dense)
                    if counts[is_dense] <= _MAX_COLLECTED_CELLS
                    else None
                )
                for is_dense in (False, True)
            )
            probe_dfs.append(matches.filter("NOT crowded").drop("crowded"))
            if counts[False] or not counts[True]:
                item_dfs.append(self._within(leaf_cells, depth))
            if not counts[True]:
                break
            probes, items = matches.filter("crowded").selectExpr(
                *columns, "cell"
            ), self._within(dense_cells, depth)
        return union_all(probe_dfs), union_all(item_dfs)
