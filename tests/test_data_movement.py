"""Test what jobs checkpoint, shuffle and send to Python when tables are too large to broadcast."""

import random
import re

import pytest

from layerlake.operators import joins
from layerlake.plans.ingest import compute_geometry_columns
from layerlake.queries import loading
from layerlake.session import BROADCAST_BYTES, session_settings
from layerlake.sources import files
from layerlake.sources.landing import land_pages, read_landed_files, read_pages
from layerlake.spatial import pyramid
from layerlake.spatial.lookups import PlaceIndex, enrich_zones
from layerlake.spatial.placement import find_nearest_parks
from tests.brute_force import shapes
from tests.comparing import assert_same_rows, get_final_plan, create_df, collect_sorted
from tests.odd_tables import box, geojson

PARKS = [
    (f"P{x}/{y}", box(x, y, x + 700, y + 500))
    for x in range(-4300, 5000, 2000)
    for y in range(-4200, 5000, 2000)
]
_draw = random.Random(0).uniform
POINTS = [
    (n, geojson("Point", [_draw(-5000, 5000), _draw(-5000, 5000)])) for n in range(1500)
]


@pytest.fixture
def parks(spark):
    return create_df(spark, PARKS, "park_code string, geometry string")


@pytest.fixture
def points(spark):
    return create_df(spark, POINTS, "feature_id long, geometry string")


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {BROADCAST_BYTES: "-1"}):
        yield


@pytest.fixture
def stored(spark, monkeypatch):
    """Capture the DataFrames that are checkpointed during a test."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(result_df := original_checkpoint(df))
        return result_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def build_places(parks_df):
    zones_df = parks_df.selectExpr(
        "'LOTS' AS zone_layer", "park_code AS code", "geometry"
    )
    return PlaceIndex(zones_df, parks_df, ["LOTS"])


def nearest_by_brute_force(k):
    park_shapes = [(code, shapes.parse_geojson(text)) for code, text in PARKS]
    for feature_id, text in POINTS:
        point = shapes.parse_geojson(text)
        ranked = sorted(
            (round(shapes.distance(point, park), 4), code) for code, park in park_shapes
        )
        yield from ((feature_id, code, distance) for distance, code in ranked[:k])


def test_zone_enrichment_does_not_checkpoint_segment_park_pairs(
    parks, points, no_broadcasts, stored
):
    enriched_df = enrich_zones(points, build_places(parks), "feature_id")
    output_cols = [
        "feature_id",
        "geom_park_code_nearest",
        "geom_park_code_nearestdistance",
    ]
    assert_same_rows(
        enriched_df.select(output_cols).toArrow(), nearest_by_brute_force(1)
    )
    assert max(df.count() for df in stored) == len(POINTS)


def test_cell_leaf_pairs_are_ranked_without_shuffle_after_join(
    spark, parks, points, monkeypatch
):
    original_candidates = pyramid._NearestSearch._candidates
    plans = []

    def candidates_spy(search, pairs, may_split):
        plans.append(get_final_plan(pairs))
        return original_candidates(search, pairs, may_split)

    monkeypatch.setattr(pyramid._NearestSearch, "_candidates", candidates_spy)
    far_park_df = create_df(
        spark, [("far", box(30_000, 0, 30_100, 100))], parks.schema.toDDL()
    )
    nearest_df = find_nearest_parks(points, parks.union(far_park_df), k=3).drop(
        "nearness"
    )
    assert_same_rows(nearest_df.toArrow(), nearest_by_brute_force(3))
    assert re.search("Join|Exchange", plans[0]).group() == "Join"


def test_nearest_park_search_does_not_checkpoint_pairs(
    parks, points, as_if_large, stored
):
    nearest_df = find_nearest_parks(points, parks, k=1).drop("nearness")
    assert_same_rows(nearest_df.toArrow(), nearest_by_brute_force(1))
    assert max(df.count() for df in stored) == len(POINTS)


def test_block_leaves_are_aggregated_without_shuffle_after_join(
    spark, parks, points, monkeypatch
):
    original_with_edges = pyramid._NearestSearch._with_edges
    plans = []

    def with_edges_spy(search, df):
        plans.append(get_final_plan(df))
        return original_with_edges(search, df)

    monkeypatch.setattr(pyramid._NearestSearch, "_with_edges", with_edges_spy)
    far_park_df = create_df(
        spark, [("far", box(30_000, 0, 30_100, 100))], parks.schema.toDDL()
    )
    nearest_df = find_nearest_parks(points, parks.union(far_park_df), k=1).drop(
        "nearness"
    )
    assert_same_rows(nearest_df.toArrow(), nearest_by_brute_force(1))
    assert re.search("Join|Exchange", plans[0]).group() == "Join"


def test_leaves_outside_block_search_radius_are_pruned_before_shuffle(
    spark, parks, points, monkeypatch
):
    original_child_cells = pyramid._NearestSearch._child_cells
    candidate_parks = []

    def child_cells_spy(search, parents, cells, cell_count):
        candidate_parks.extend(collect_sorted(parents.select("park_code")))
        return original_child_cells(search, parents, cells, cell_count)

    monkeypatch.setattr(pyramid._NearestSearch, "_child_cells", child_cells_spy)
    west_by_park = {"near": 100, "next": -200, "beyond": -4000, "far": 30_000}
    park_rows = [
        (code, box(west, 100, west + 100, 200)) for code, west in west_by_park.items()
    ]
    point_df = create_df(
        spark, [(1, geojson("Point", [10, 150]))], points.schema.toDDL()
    )
    nearest_df = find_nearest_parks(
        point_df, create_df(spark, park_rows, parks.schema.toDDL()), k=1
    )
    assert collect_sorted(nearest_df.drop("nearness")) == [(1, "near", 90)]
    assert sorted(candidate_parks) == [("near",), ("next",)]


def test_checkpointed_segments_exclude_string_geometry_key(spark, parks, stored):
    rows = [(f"{n:032}", geojson("Point", [-80 + n / 100, 36])) for n in range(20)]
    keyed_df = create_df(spark, rows, "name string, geometry string")
    result_df = compute_geometry_columns(keyed_df, build_places(parks), "name")
    select_exprs = ["int(name)", "geom_park_code_nearest IS NOT NULL"]
    assert collect_sorted(result_df.selectExpr(*select_exprs)) == [
        (n, True) for n in range(20)
    ]
    segment_dfs = [df for df in stored if "x1" in df.columns]
    assert segment_dfs and all(
        dtype != "string" for df in segment_dfs for _, dtype in df.dtypes
    )


def test_layer_shuffles_only_its_own_geometries(spark, odd, no_broadcasts, monkeypatch):
    original_salted_join = joins.salted_join
    unmatched_counts = []

    def salted_join_spy(probe, table, keys, how="inner"):
        if keys == ["geometry_key"] and how == "left":
            unmatched_counts.append(table.join(probe, keys, "anti").count())
        return original_salted_join(probe, table, keys, how)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    loading.ingest_spatial_layers(spark, odd.folder)
    assert len(unmatched_counts) > 1 and not any(unmatched_counts)


def test_pages_are_sent_to_python_in_small_batches(spark, lake, monkeypatch):
    original_below = files._below
    batch_count = spark.sparkContext.accumulator(0)

    def below_spy(base, names):
        batch_count.add(1)
        return original_below(base, names)

    # The page bodies are synthetic padding, 20 MB in total.
    pages_df = spark.range(0, 200, 1, 1).selectExpr(
        "'gis-raw/A/' || id || '.geojson' AS file_path",
        "'A' AS layer",
        "'2024-01-01T00:00:00Z' AS ingest_ts",
        "timestamp_seconds(id) AS landed_at",
        "rpad(id, 100000, 'x') AS body",
    )
    with monkeypatch.context() as patch:
        patch.setattr(files, "_below", below_spy)
        land_pages(pages_df, lake)
    assert batch_count.value >= 15
    select_exprs = ["file_path", "md5(body)"]
    landed_df = read_pages(lake, read_landed_files(lake))
    assert collect_sorted(landed_df.selectExpr(*select_exprs)) == collect_sorted(
        pages_df.selectExpr(*select_exprs)
    )
