"""Tests for map data and market reports."""

import json
import math

import numpy as np
import pytest

from morada.plans import maps
from morada.plans.location_sql import REPROJECT_LAYERS
from tests.support import (
    at,
    physical_plan,
    polygon,
    run_sql,
    collect_tuples,
    write_inputs,
)


def test_geojson_export_closes_groups_and_orients_rings(spark, tmp_path):
    outer = [(0, 0), (0, 9), (9, 0)]
    hole = [(1, 1), (2, 1), (1, 2), (1, 1)]
    island = [(20, 0), (20, 1), (21, 0)]
    features = [
        polygon("favelas", [(5, 5), (6, 6)], outer, hole, [], island)
        | {"attributes": {"nome": 'a"\né', "data_cadas": "1"}},
        polygon("bairros", hole) | {"attributes": None},
        polygon("bairros", [(5, 5), (6, 6)]),
    ]
    multipolygon_row, polygon_row = sorted(
        maps.export_geojson(
            spark, write_inputs(tmp_path, geo_features=features)
        ).collect()
    )
    assert multipolygon_row[:7] == (1, "favelas", "MultiPolygon", 2, 1, 12, 'a"\né')
    assert json.loads(multipolygon_row.geojson) == {
        "type": "Feature",
        "id": 1,
        "properties": {"nome": 'a"\né', "bairro": None, "complexo": None},
        "geometry": {
            "type": "MultiPolygon",
            "coordinates": [
                [[[0, 0], [9, 0], [0, 9], [0, 0]], [[1, 1], [1, 2], [2, 1], [1, 1]]],
                [[[20, 0], [21, 0], [20, 1], [20, 0]]],
            ],
        },
    }
    assert polygon_row[:7] == (2, "bairros", "Polygon", 1, 0, 4, None)
    assert json.loads(polygon_row.geojson)["properties"] == {
        "nome": None,
        "regiao_adm": None,
    }
    assert json.loads(polygon_row.geojson)["geometry"]["coordinates"] == [
        [[1, 1], [2, 1], [1, 2], [1, 1]]
    ]


def test_exported_coordinates_match_reprojected_vertices(spark, data_dir):
    vertices = (
        run_sql(data_dir, REPROJECT_LAYERS)
        .to_pandas()
        .set_index("feature_id")[["longitude", "latitude"]]
    )
    for feature in (
        maps.export_geojson(spark, data_dir)
        .where("geometry_type = 'Polygon'")
        .collect()
    ):
        exported_coords = np.concatenate(
            json.loads(feature.geojson)["geometry"]["coordinates"]
        )
        offsets = np.abs(
            exported_coords[:, None] - vertices.loc[feature.feature_id].to_numpy()
        ).max(axis=2)
        assert (
            len(exported_coords) == feature.positions
            and offsets.min(axis=1).max() < 1e-7
        )


def test_overlay_includes_only_selected_layers(spark, tiny_dir):
    def get_overlay_layers(layers):
        return [
            layer
            for (layer,) in collect_tuples(
                maps.overlay_layers(spark, tiny_dir, layers=layers)
                .select("layer")
                .distinct()
            )
        ]

    assert get_overlay_layers(["imoveis", "favelas"]) == ["favelas", "imoveis"]
    assert get_overlay_layers([]) == []
    with pytest.raises(ValueError, match="unknown layers"):
        get_overlay_layers(["rios"])


def test_listing_points_prunes_partitions_and_columns(spark, tiny_dir):
    points_df = maps.listing_points(spark, tiny_dir)
    plan = physical_plan(points_df)
    assert (
        "aluguel" in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert (
        "ReadSchema: struct<listing_id:bigint,url:string,longitude:double,latitude:double>"
        in plan
    )
