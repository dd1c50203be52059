"""Tests for GridVoteModel when a single area contains many labels."""

import numpy as np
from pyspark.sql.functions import expr

from arpent.operators.labeling import select_top_labels
from arpent.operators.prediction import GridVoteModel, _explode_grid_cells
from tests.helpers import make_df


def test_predict_matches_full_vote_count_and_recounts_only_close_votes(spark):
    rng = np.random.default_rng(4)
    addresses = [
        (
            x,
            y,
            None if n % 50 == 0 else "city",
            "MAIN" if x < 0.08 and n % 9 else f"{rng.integers(60):02}",
        )
        for n, (x, y) in enumerate(rng.uniform(0, 0.1, (4000, 2)).tolist())
    ]
    training_df = make_df(
        spark, addresses[:3600], "lon double, lat double, area string, code string"
    )
    query_points = [address[:3] for address in addresses[3600:]] + [(9.0, 9.0, "city")]
    query_df = make_df(spark, query_points, "lon double, lat double, area string")
    model = GridVoteModel.fit(training_df, "code", "area")
    grouped_votes = (
        _explode_grid_cells(query_df, "area")
        .join(model.shares, "cell")
        .groupBy(*query_df.columns, "label")
    )
    expected_df = select_top_labels(
        grouped_votes.agg(expr("sum(bigint(1E9 * weight * share)) AS votes")),
        query_df.columns,
        "label",
    )
    assert set(model.predict(query_df, "label").collect()) == set(
        expected_df.drop("votes").collect()
    )
    assert (
        0 < model._poll(query_df).filter("NOT is_sure").count() < len(query_points) / 3
    )
