"""Boundary files in GeoJSON."""

from __future__ import annotations

import pytest

from beatline.plans import feeds
from beatline.sources import tables
from beatline.sources.shapes import read_geojson


def test_features_are_numbered_through_all_files(spark, tmp_path):
    # Made-up boundary files with missing and extra keys.
    (tmp_path / "a.json").write_text('{"type": "FeatureCollection", "crs": 1, "features": [{"type": "Feature", "properties": {"DISTRICT": "PARK"},\n "geometry": {"type": "Point", "coordinates": [1.5, 2]}}, {"type": "Feature"}]}')
    (tmp_path / "b.json").write_text('{"features": [{"type": "Feature", "properties": {"DISTRICT": "MISSION", "AREA_SQMI": 2.5}}]}')
    got = read_geojson(spark, str(tmp_path)).orderBy("feature_no").collect()
    assert [(r.feature_no, r.properties and r.properties.DISTRICT) for r in got] == [(0, "PARK"), (1, None), (2, "MISSION")]
    assert got[0].geometry == '{"type": "Point", "coordinates": [1.5, 2]}' and got[2].properties.AREA_SQMI == 2.5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_boundaries_come_back_from_a_file(spark, data_root, folder):
    data_dir = str(data_root / folder)
    back = feeds.boundary_file_roundtrip(spark, data_dir)
    assert back.orderBy("feature_no").collect() == tables.district_shapes(spark, data_dir).orderBy("feature_no").collect()
