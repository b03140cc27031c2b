"""Tests for geometry encoding round trips, map projection and polygonization."""

import json
from itertools import pairwise

import numpy as np
import pytest

from layerlake.functions.encodings import with_shape_from_wkb, with_wkb
from layerlake.functions.geojson import to_geojson, with_shape
from layerlake.functions.projection import LambertConformalConic
from layerlake.functions.rings import polygonize_edges
from layerlake.queries import inputs
from tests.brute_force import shapes
from tests.comparing import create_df, collect_sorted
from tests.odd_tables import box


def test_geojson_round_trips_through_wkb(spark, odd):
    encoded_df = with_wkb(with_shape(inputs.features(spark, odd.folder)))
    decoded_df = with_shape_from_wkb(encoded_df.select("feature_id", "geomwkb"))
    geojson_rows = collect_sorted(decoded_df.select("feature_id", to_geojson()))
    for row, (_, text) in zip(odd.features, geojson_rows, strict=True):
        assert (text and shapes.parse_geojson(text).wkb) == (
            row["shape"] and row["shape"].wkb
        )


@pytest.mark.parametrize("north", [1, -1])
def test_projection_matches_snyder_manual_example(spark, north):
    clarke_1866 = {"semi_major_metres": 6378206.4, "inverse_flattening": 294.9786982}
    projection = LambertConformalConic(
        (33 * north, 45 * north), 23 * north, -96, **clarke_1866
    )
    x, y = projection.forward("-75d", f"{35 * north}d")
    projected_df = spark.range(1).selectExpr(f"{x} AS x", f"{y} AS y")
    assert projected_df.first() == pytest.approx(
        (1_894_410.9, 1_564_649.5 * north), abs=0.1
    )
    lon_lat = projected_df.selectExpr(*projection.inverse("x", "y")).first()
    assert lon_lat == pytest.approx((-75, 35 * north), abs=1e-11)


def build_polygon_parts(spark, *paths):
    edges = [[*start, *end] for path in paths for start, end in pairwise(path)]
    edges_df = create_df(spark, [(edges,)], "edges array<array<double>>")
    return edges_df.select(polygonize_edges("edges")).first()[0]


def test_polygonize_splits_touching_rings_and_assigns_holes_to_smallest_shell(spark):
    shell = [(0, 0), (9, 0), (9, 9), (0, 9), (0, 4), (0, 0)]
    hole = [(0, 4), (8, 8), (8, 1), (0, 4)]
    island = [(4, 3), (7, 3), (7, 6), (4, 3)]
    island_hole = [(6, 4), (6.5, 5), (6.5, 4), (6, 4)]
    neighbour = [(9, 9), (12, 9), (12, 12), (9, 9)]
    parts = build_polygon_parts(spark, shell, hole, island, island_hole, neighbour)
    assert [list(map(len, polygon)) for polygon in parts] == [[6, 4], [4, 4], [4]]
    rings = [set(map(tuple, ring)) for polygon in parts for ring in polygon]
    assert rings == list(map(set, (shell, hole, island, island_hole, neighbour)))


@pytest.mark.parametrize(
    ("path", "complaint"),
    [
        ([(0, 0), (9, 0), (9, 9), (0, 0.01)], "open by 0.01 feet"),
        ([(0, 0), (9, 9), (9, 0), (0, 0)], "no outer ring surrounds"),
    ],
)
def test_invalid_ring_raises(spark, path, complaint):
    assert len(build_polygon_parts(spark, [(0, 0), (9, 0), (9, 9), (0, 0.0005)])) == 1
    with pytest.raises(Exception, match=complaint):
        build_polygon_parts(spark, path)


@pytest.mark.parametrize(
    ("kept", "complaint"), [(slice(-1), "cut off"), (slice(1, 99), "flat")]
)
def test_corrupt_wkb_raises(spark, kept, complaint):
    # The value is corrupted on purpose.
    corrupt_wkb = shapes.parse_geojson(box(0, 0, 1, 1)).wkb[kept]
    with pytest.raises(Exception, match=complaint):
        with_shape_from_wkb(
            create_df(spark, [(corrupt_wkb,)], "geomwkb binary")
        ).collect()
