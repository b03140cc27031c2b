"""Tests for load balancing and fault tolerance on large, skewed data."""

import random
import re
from itertools import accumulate, pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from layerlake.functions.geojson import filter_usable_shapes
from layerlake.functions.measures import with_area, with_length, with_size
from layerlake.functions.projection import project_to_plane
from layerlake.operators import graph
from layerlake.operators.execution import checkpointed, scratch_table
from layerlake.operators.graph import connected_components, shortest_path_distances
from layerlake.operators.joins import LookupTable
from layerlake.queries import features, inputs, overlays
from layerlake.session import new_scratch_path, session_settings, get_shared_folder
from layerlake.spatial import areas
from layerlake.spatial.cutting import clip, dissolve
from layerlake.spatial.index import PolygonIndex
from layerlake.spatial.lookups import parse_park_shapes, match_zones, parse_zone_shapes
from layerlake.spatial.nearest import nearest_zones_join, checkpoint_segments
from layerlake.spatial.proximity import PointIndex
from layerlake.spatial.pyramid import NearestIndex
from tests.brute_force import shapes, spatial_jobs
from tests.brute_force.tables import Tables
from tests.comparing import assert_same_rows, get_final_plan, create_df, collect_sorted
from tests.odd_tables import box, geojson, write_table

FEATURES_SCHEMA = "feature_id long, layer string, geometry string"


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows have hot key 0 and a third have a null key."""
    return spark.range(0, 3000, 1, 30).selectExpr(
        "elt(id % 3 + 1, '0', NULL, string(id)) AS key"
    )


def test_small_lookup_is_broadcast(spark):
    lookup = LookupTable(create_df(spark, [("0", "a")], "key string, value string"))
    assert lookup.stats["row_count"] == 1
    assert "BroadcastHashJoin" in get_final_plan(
        lookup.join(create_skewed_df(spark), ["key"])
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        LookupTable(spark.range(1).toDF("key")).join(create_skewed_df(spark), ["key"])


def test_lookup_size_estimate_includes_nested_values(spark):
    nested_expr = "array_repeat(struct(repeat('x', 1000) AS text), 50) AS texts"
    assert (
        500_000
        < LookupTable(spark.range(10).selectExpr(nested_expr)).stats["bytes"]
        < 550_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    lookup_df = create_df(
        spark, [("0", "a"), ("0", "b"), ("5", "c"), (None, "d")], "key string, v string"
    )
    joined_df = LookupTable(lookup_df).join(create_skewed_df(spark), ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        create_skewed_df(spark).join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, as_if_large):
    lookup = LookupTable(create_df(spark, [("0", "a")], "key string, value string"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup.join(create_skewed_df(spark), ["key"], "left")
        partition_counts_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(count for _, count in collect_sorted(partition_counts_df)) < 3000 / 4


def test_checkpoints_and_scratch_paths_use_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    checkpointed_rdd = (
        checkpointed(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert folder in checkpointed_rdd.getCheckpointFile().get()
    assert folder in new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_zone_lookup_codegen_stays_below_jit_method_size_limit(spark, tiny, capsys):
    """The JVM does not JIT-compile methods over 8000 bytes, so they run many times slower."""
    enriched_df = overlays.enrich_zones(spark, tiny.folder)
    assert "Python" not in get_final_plan(enriched_df)
    enriched_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 1000 < max(map(int, method_sizes)) < 7000


def test_polygon_index_has_one_row_per_interior_cell(spark):
    square_df = filter_usable_shapes(
        create_df(spark, [(box(5, 5, 95, 95),)], "geometry string")
    )
    cell_counts_df = (
        PolygonIndex(square_df, [], cell_ft=8)
        .edges.rows.groupBy("cell_x", "cell_y")
        .count()
    )
    interior_df = cell_counts_df.filter(
        "cell_x BETWEEN 1 AND 10 AND cell_y BETWEEN 1 AND 10"
    )
    assert [row[2] for row in collect_sorted(interior_df)] == [1] * 100


@pytest.mark.parametrize("cell_ft", [256, 777.7, 65536])
def test_overlays_are_independent_of_cell_size(spark, odd, cell_ft):
    zones_df = parse_zone_shapes(inputs.zones(spark, odd.folder))
    index = PolygonIndex(zones_df, ["zone_layer", "code"], cell_ft)
    matches_df = match_zones(
        filter_usable_shapes(inputs.features(spark, odd.folder)), index, "feature_id"
    )
    assert_same_rows(matches_df.toArrow(), spatial_jobs.zone_lookups(odd))


@pytest.mark.parametrize(("cell_ft", "k"), [(300, 2), (2**20, 99)])
def test_nearest_parks_are_independent_of_index_cell_size(spark, odd, cell_ft, k):
    park_units_df = parse_park_shapes(inputs.parks(spark, odd.folder))
    probes_df = checkpoint_segments(
        filter_usable_shapes(inputs.features(spark, odd.folder)), ["feature_id"]
    )
    indexes = PolygonIndex(park_units_df, ["park_code"]), NearestIndex(
        park_units_df, "park_code", cell_ft=cell_ft
    )
    reference_index = spatial_jobs.BoundingBoxIndex(odd.parks)
    expected = [
        (row["feature_id"], code, distance, rank)
        for row in odd.usable()
        for rank, (distance, code) in enumerate(
            reference_index.nearest(row["shape"], k), 1
        )
    ]
    assert_same_rows(
        nearest_zones_join(probes_df, ["feature_id"], *indexes, k).toArrow(), expected
    )


def test_nearest_search_avoids_cross_join_when_both_sides_are_dense(spark):
    uniform = random.Random(0).uniform

    def make_random_lines(count, spread_ft, length_ft):
        starts = (
            (1000 + uniform(0, spread_ft), uniform(-spread_ft, 5)) for _ in range(count)
        )
        segments = (
            [p, [coord + uniform(-length_ft, length_ft) for coord in p]] for p in starts
        )
        return [geojson("LineString", path) for path in segments]

    probes = make_random_lines(100, 30, 3) + [
        geojson("Point", [uniform(1000, 1030), 0]) for _ in range(900)
    ]
    lines = make_random_lines(400, 200, 150)
    probes_df, targets_df = (
        filter_usable_shapes(
            create_df(spark, enumerate(geometries), f"{key} int, geometry string")
        )
        for key, geometries in (("seeker", probes), ("line", lines))
    )
    distances_df = NearestIndex(targets_df, "line").gaps(
        checkpoint_segments(probes_df, ["seeker"]), k=1
    )
    all_lines = shapes.Shape(
        "MultiLineString", [shapes.parse_geojson(text).paths[0] for text in lines]
    )
    expected = [
        shapes.distance(shapes.parse_geojson(text), all_lines) for text in probes
    ]
    assert_same_rows(
        distances_df.groupBy("seeker").min("gap").toArrow(), enumerate(expected)
    )
    assert distances_df.count() < len(probes) * len(lines) / 3


def test_dense_seat_clusters_match_brute_force(spark, tmp_path):
    uniform = random.Random(0).uniform
    seats = [
        geojson("Point", [x_offset + uniform(0, 9), uniform(-4, 4)])
        for x_offset, count in ((0, 300), (44, 30), (200, 100))
        for _ in range(count)
    ]
    rows = [
        {"feature_id": n, "layer": "Seats", "geometry": seat}
        for n, seat in enumerate(seats)
    ]
    write_table(tmp_path, "map_features", rows)
    clusters_df = features.amenity_clusters(spark, str(tmp_path))
    assert_same_rows(
        clusters_df.toArrow(), spatial_jobs.amenity_clusters(Tables(tmp_path))
    )


def test_clip_and_dissolve_sizes_are_rotation_invariant(spark, odd):
    """Rotation introduces rounding errors that separate exactly coincident edges."""

    class RotatedProjection:
        def forward(self, x, y):
            cos, sin = "cos(0.3d)", "sin(0.3d)"
            return (
                f"1e6 + {x} * {cos} - {y} * {sin}",
                f"2e5 + {x} * {sin} + {y} * {cos}",
            )

    shapes_df, districts_df, park_units_df = (
        project_to_plane(df, RotatedProjection())
        for df in (
            filter_usable_shapes(
                inputs.features(spark, odd.folder), "LineString", "Polygon"
            ),
            parse_zone_shapes(inputs.zones(spark, odd.folder), ["COUNCIL2021"]),
            parse_park_shapes(inputs.parks(spark, odd.folder)),
        )
    )
    clipped_df = with_size(
        clip(shapes_df, "feature_id", districts_df, ["zone_id", "code"]), "size"
    )
    dissolved_df = with_length(
        with_area(dissolve(park_units_df, "unit_id", "park_code"))
    )
    assert_same_rows(
        clipped_df.select("feature_id", "zone_id", "code", "size").toArrow(),
        (row[:4] for row in spatial_jobs.clip_to_districts(odd)),
    )
    assert_same_rows(
        dissolved_df.select("park_code", "units", "area", "length").toArrow(),
        (row[:4] for row in spatial_jobs.dissolve_parks(odd)),
    )


def test_connected_components_span_multiple_blocks(spark, as_if_large):
    path = random.Random(0).sample(range(1000, 1500), 500)
    edges = [(a, b, position) for position, (a, b) in enumerate(zip(path, path[1:]))]
    edges += [(node, 99, 7) for node in range(100)] + [(500, 500, 0)]
    components_df = connected_components(
        create_df(spark, edges, "node long, other long, place long")
    )
    expected = dict.fromkeys(range(100), 0) | {500: 500} | dict.fromkeys(path, 1000)
    assert collect_sorted(components_df) == sorted(expected.items())


def test_shortest_path_crosses_block_boundaries(spark, as_if_large):
    edges = [(float(x), 0.0, x + 1.0, 0.0, 1.0, x) for x in range(100)]
    edges += [(0.0, 0.0, 100.0, 0.0, 500.0, 0), (0.0, 9.0, 1.0, 9.0, 1.0, 0)]
    schema = "x1 double, y1 double, x2 double, y2 double, length double, place long"
    source_df = create_df(spark, [(0, 0)], "x double, y double")
    distances_df = shortest_path_distances(create_df(spark, edges, schema), source_df)
    for x1, y1, x2, _, _, distance1, distance2 in collect_sorted(distances_df):
        assert (distance1, distance2) == ((None, None) if y1 else (x1, x2))


def test_shortest_path_materializes_multi_block_chain_once(
    spark, as_if_large, monkeypatch
):
    lengths = [random.Random(x).uniform(1, 9) for x in range(800)]
    edges = [
        (float(x), 0.0, x + 1.0, 0.0, length, x) for x, length in enumerate(lengths)
    ]
    schema = "x1 double, y1 double, x2 double, y2 double, length double, place long"
    row_counts = []

    def spy_scratch_table(df):
        row_counts.append((materialized_df := scratch_table(df)).count())
        return materialized_df

    monkeypatch.setattr(graph, "scratch_table", spy_scratch_table)
    source_df = create_df(spark, [(0, 0)], "x double, y double")
    distances_df = shortest_path_distances(create_df(spark, edges, schema), source_df)
    assert [row[5:] for row in collect_sorted(distances_df)] == list(
        pairwise(accumulate(lengths, initial=0))
    )
    assert row_counts[0] == 800 and len(row_counts) > 20 and max(row_counts[1:]) < 40


def test_hot_cell_pairs_are_spread_across_partitions_without_loss(spark):
    dense_df = spark.range(0, 4000, 1, 1).selectExpr(
        "id", "3 + id / 4e3 AS x", "3d AS y"
    )
    index = PointIndex(
        dense_df.union(create_df(spark, [(-1, 99.0, 99.0)], dense_df.schema.toDDL())), 3
    )
    pairs_df = index.near(index.rows).selectExpr(
        "spark_partition_id() AS task", "id * other_id AS n"
    )
    partition_stats = collect_sorted(
        pairs_df.groupBy("task").agg(F.count("*"), F.sum("n"))
    )
    assert sum(row[1] for row in partition_stats) == 4000**2 + 1
    assert sum(row[2] for row in partition_stats) == sum(range(4000)) ** 2 + 1
    assert max(row[1] for row in partition_stats) < 4000**2 / 3


@pytest.mark.parametrize("inside", [[], [box(1000, 1000, 1010, 1020)]])
def test_oversized_polygon_is_indexed_coarsely_or_skipped(spark, inside, monkeypatch):
    geometries = [
        box(0, 0, 160_000, 160_000),
        box(-90, -90, -50, -50),
        box(-60, -60, -40, -40),
        *inside,
    ]
    features_df = create_df(
        spark, [(n, "A", g) for n, g in enumerate(geometries)], FEATURES_SCHEMA
    )
    indexes = []

    def spy_polygon_index(*args, **kwargs):
        indexes.append(index := PolygonIndex(*args, **kwargs))
        return index

    monkeypatch.setattr(areas, "PolygonIndex", spy_polygon_index)
    expected = [(1, 2, "A", 100, 0.25)] + [(0, 3, "A", 200, 1)] * len(inside)
    assert_same_rows(areas.find_overlapping_footprints(features_df).toArrow(), expected)
    assert sum(index.edges.stats["row_count"] for index in indexes) < (
        2000 if inside else 10
    )
