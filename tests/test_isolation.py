"""Test isolated address detection on spatially sparse data."""

from arpent.operators.pyramid import GridPyramid
from arpent.queries.addresses import isolated_address_codes


def test_colocated_codes_are_evaluated_without_pyramid_search(
    spark, make_tables, monkeypatch
):
    monkeypatch.delattr(GridPyramid, "search")
    code_lon_pairs = [(code, lon) for code in "ABCDEF" for lon in (1.0, 2.0)] + [
        ("E", 2.001)
    ]
    data_dir = make_tables(
        addresses=[
            {"code_postal": code, "lon": lon, "lat": 45.0}
            for code, lon in code_lon_pairs * 2
        ]
    )
    assert sorted(
        map(tuple, isolated_address_codes(spark, data_dir).collect())
    ) == sorted(
        [(code, 1.0, 45.0, 5, "B" if code == "A" else "A", 1) for code in "ABCDEF"]
        + [(code, 2.0, 45.0, 6, "E", 2) for code in "ABCDF"]
    )
