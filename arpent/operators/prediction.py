"""Predict a label from a position and an administrative area by weighted voting over multi-resolution grids.

The model is a table of label counts per area and cell. Each cell containing a position votes with its label shares,
smoothed to downweight cells with few training rows. Coarse cells therefore outvote occasional noisy labels, while a
street with its own code still wins through the many fine cells.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr, lit

from arpent.operators.labeling import select_top_labels
from arpent.operators.partitioning import join_summary
from arpent.storage import materialize

# (cell size in degrees, offset as a fraction of the size, whether cells are keyed by area, weight).
# The first grid has one cell per area; the last three help where the area is unknown or wrong.
_GRIDS = [
    (1024.0, 0.5, True, 1.0),
    *((2.0**-power, power % 3 / 3, True, 1.0) for power in range(6, 13)),
    (2.0**-5, 0.0, False, 0.1),
    (2.0**-7, 0.5, False, 0.2),
    (2.0**-9, 0.0, False, 0.3),
]
_PRIOR_WEIGHT = 1.0


def _votes_sql(share: str = "share") -> str:
    """Return SQL for integer votes, whose order-independent sums keep ties and predictions deterministic."""
    return f"bigint(1E9 * weight * {share})"


def _cell_sql(grid: int, area: str) -> str:
    size, offset, by_area, weight = _GRIDS[grid]
    return (
        f"struct({grid} AS grid, xxhash64({grid}, {area if by_area else 'NULL'}, floor(lon / {size}D + {offset}D), "
        f"floor(lat / {size}D + {offset}D)) AS cell, {weight}D * int({area} IS NOT NULL OR {not by_area}) AS weight)"
    )


def _explode_grid_cells(df: DataFrame, area: str, first_grid: int = 0) -> DataFrame:
    cells = ", ".join(_cell_sql(grid, area) for grid in range(first_grid, len(_GRIDS)))
    return df.selectExpr("*", f"inline(array({cells}))").filter("weight > 0")


def _assign_area_cell(df: DataFrame, area: str) -> DataFrame:
    return df.selectExpr("*", f"inline(array({_cell_sql(0, area)}))")


@dataclass(frozen=True)
class GridVoteModel:
    """The smoothed ``share`` of each label per ``cell``, and a fallback label for positions that match no cell.

    ``place`` is the label's rank within the cell, and ``next_share`` is the share of the next-ranked label.
    """

    shares: DataFrame
    area: str
    commonest: str | None

    @classmethod
    def fit(cls, df: DataFrame, label: str, area: str) -> "GridVoteModel":
        df = df.selectExpr("lon", "lat", area, f"{label} AS label")
        rank_window = "OVER (PARTITION BY cell ORDER BY count DESC, label NULLS LAST)"
        smoothed_total = f"(sum(count) OVER (PARTITION BY cell) + {_PRIOR_WEIGHT}D)"
        grouped = _explode_grid_cells(df, area).groupBy("cell", "label")
        shares = grouped.agg(
            expr("count(*) AS count"), expr("any(grid = 0) AS is_area")
        ).selectExpr(
            "cell",
            "is_area",
            "label",
            f"row_number() {rank_window} AS place",
            f"lead(count, 1, 0) {rank_window} / {smoothed_total} AS next_share",
            f"count / {smoothed_total} AS share",
        )
        most_frequent = (
            df.groupBy("label").count().orderBy(desc("count"), "label").first()
        )
        return cls(
            materialize(shares), area, most_frequent.label if most_frequent else None
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label as ``output_col``. Identical inputs get identical predictions."""
        features = ["lon", "lat", self.area]
        estimates = materialize(self._poll(df.select(features).distinct()))
        rescored = select_top_labels(
            self._recount(estimates.filter("NOT is_sure").select(features)),
            features,
            label="label",
        )
        predictions = (
            estimates.filter("is_sure")
            .select(*features, "label")
            .union(rescored.select(*features, "label"))
        )
        joined = join_summary(
            df, predictions.toDF(*features, output_col), features, "left"
        )
        return joined.withColumn(output_col, coalesce(output_col, lit(self.commonest)))

    def _poll(self, positions: DataFrame) -> DataFrame:
        """Estimate ``label`` from each cell's top label only, setting ``is_sure`` if no other can match its votes.

        The upper bound assumes another label ranks second wherever the estimate ranks first, and first elsewhere.
        """
        top_labels = _explode_grid_cells(positions, self.area).join(
            self.shares.filter("place = 1"), "cell"
        )
        return (
            top_labels.groupBy(*positions.columns, "label")
            .agg(
                expr(f"sum({_votes_sql()}) AS votes"),
                expr(f"sum({_votes_sql('next_share')}) AS contested"),
            )
            .groupBy(positions.columns)
            .agg(
                expr("max((2 * votes - contested AS edge, label)) AS best"),
                expr("sum(votes) AS votes"),
            )
            .selectExpr(
                *positions.columns, "best.label", "best.edge > votes AS is_sure"
            )
        )

    def _recount(self, positions: DataFrame) -> DataFrame:
        """Compute exact ``votes`` for the candidate labels: those seen near the position, and its area's top label.

        A large area may contain many other labels, but none of them can outscore its top label.
        """
        vote_keys = [*positions.columns, "label"]
        area_shares = self.shares.filter("is_area")
        nearby = _explode_grid_cells(positions, self.area, first_grid=1).join(
            self.shares, "cell"
        )
        top_labels = _assign_area_cell(positions, self.area).join(
            area_shares.filter("place = 1"), "cell"
        )
        votes = nearby.selectExpr(*vote_keys, f"{_votes_sql()} AS votes").union(
            top_labels.selectExpr(*vote_keys, "0L")
        )
        candidates = _assign_area_cell(
            votes.groupBy(vote_keys).agg(expr("sum(votes) AS votes")), self.area
        )
        joined = join_summary(
            candidates,
            area_shares.select("cell", "label", "share"),
            ["cell", "label"],
            "left",
        )
        return joined.selectExpr(
            *vote_keys, f"votes + coalesce({_votes_sql()}, 0) AS votes"
        )
