"""Test that publishing boundaries in all export formats avoids redundant work."""

import gzip
from pathlib import Path
from unittest.mock import Mock

from arpent.plans import exports
from arpent.plans.release import Release


def test_release_serializes_boundaries_once_per_format(spark, make_tables, monkeypatch):
    for name in ("to_wkt", "to_feature", "read_csv"):
        monkeypatch.setattr(exports, name, Mock(wraps=getattr(exports, name)))
    registry = [
        {"code_postal": "A", "longitude": 1.5, "latitude": 45.0},
        {"code_postal": ""},
    ]
    release = Release.from_tables(spark, make_tables(postal_registry=registry))
    release.publish()
    assert exports.to_wkt.call_count == exports.to_feature.call_count == 1
    assert exports.read_csv.call_count == 1
    for export_format in (exports.CSV, exports.GEOJSON):
        path = release.fixed_path(export_format)
        actual_df = export_format.read_files(spark, path).selectExpr(
            "code_postal", "geom.points[0].x"
        )
        assert dict(actual_df.collect()) == {"A": 1.5, "": None}
        assert gzip.decompress(Path(f"{path}.gz").read_bytes()).count(b"\n") == Path(
            path
        ).read_bytes().count(b"\n")
