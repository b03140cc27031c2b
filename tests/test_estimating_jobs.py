"""Tests for jobs with approximate results: estimates, sampling, topology repair and models."""

import math
import statistics
from collections import Counter
from decimal import Decimal
from itertools import pairwise, product

import numpy as np
import pytest

from layerlake.models import territories
from layerlake.operators.sampling import stratified_sample
from layerlake.queries import boundaries, features, geometry, history, learning
from layerlake.session import HOT_KEY_ROWS, session_settings
from layerlake.sources.tables import ASSET_ATTRIBUTES
from tests.brute_force import shapes, spatial_jobs
from tests.brute_force.tables import Tables, cleaned, get_current_rows, group_by
from tests.comparing import create_df, collect_sorted
from tests.odd_tables import box, geojson, write_table

parametrize_edge_case_and_small = pytest.mark.parametrize(
    "tables", ["odd", "small"], indirect=True
)


@parametrize_edge_case_and_small
def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    rows = tables.rows("bronze_assets")
    scopes = {**group_by(rows, lambda row: row["ingest_ts"]), "all": rows}
    result = collect_sorted(history.approx_distinct_values(spark, tables.folder))
    assert len(result) == len(scopes.keys() - {None}) * len(ASSET_ATTRIBUTES)
    for scope, name, non_null_count, estimate in result:
        values = [row[name] for row in scopes[scope] if row[name] is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


@parametrize_edge_case_and_small
def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    groups = group_by(
        tables.usable(1, 2), lambda r: (r["layer"], r["shape"].dimension == 2)
    )
    result = collect_sorted(geometry.approx_measure_quantiles(spark, tables.folder))
    assert len(result) == 6 * len(groups)
    for layer, measure, percentile, count, estimate in result:
        sizes = sorted(
            getattr(row["shape"], measure) for row in groups[layer, measure == "area"]
        )
        ranks = [n for n, size in enumerate(sizes, 1) if math.isclose(size, estimate)]
        assert count == len(sizes)
        assert (
            min(abs(n - count * percentile / 100) for n in ranks) <= 0.005 * count + 1
        )


def douglas_peucker(path):
    distances = [
        shapes.distance_to_segment(position, path[0], path[-1]) for position in path
    ]
    if max(distances) <= 5:
        return [path[0], path[-1]], max(distances)
    split = distances.index(max(distances))
    (head, head_error), (tail, tail_error) = map(
        douglas_peucker, (path[: split + 1], path[split:])
    )
    return head + tail[1:], max(head_error, tail_error)


@parametrize_edge_case_and_small
def test_simplified_lines_match_douglas_peucker(spark, tables):
    result = collect_sorted(geometry.simplify_lines(spark, tables.folder))
    for row, (key, before, after, error, wkt) in zip(
        tables.usable(1), result, strict=True
    ):
        paths, errors = zip(*map(douglas_peucker, row["shape"].paths))
        simplified = shapes.from_wkt(wkt)
        assert (key, simplified.kind, simplified.paths) == (
            row["feature_id"],
            row["shape"].kind,
            list(paths),
        )
        assert (before, after) == (
            len(row["shape"].positions),
            len(simplified.positions),
        )
        assert error == pytest.approx(max(errors), abs=1e-9)


@parametrize_edge_case_and_small
def test_qaqc_sample_takes_five_percent_per_park(spark, tables):
    eligible = {row["feature_id"]: row for row in tables.first_deliveries}
    sizes = Counter(cleaned(row["park_code"]) for row in eligible.values())
    sample = collect_sorted(features.qaqc_sample(spark, tables.folder))
    assert Counter(row[2] for row in set(sample)) == {
        s: -(-n // 20) for s, n in sizes.items()
    }
    for key, layer, stratum, size in sample:
        row = eligible[key]
        assert (layer, stratum, size) == (
            row["layer"],
            cleaned(row["park_code"]),
            sizes[stratum],
        )


def test_stratified_sample_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 19990, NULL, 'few') AS park")
    sample = collect_sorted(stratified_sample(df, "id", "park", 20, seed=1))
    with session_settings(spark, {HOT_KEY_ROWS: "300"}):
        hot_key_sample_df = stratified_sample(
            df.repartition(5), "id", "park", 20, seed=1
        )
    assert (
        collect_sorted(hot_key_sample_df)
        == sample
        != collect_sorted(stratified_sample(df, "id", "park", 20, seed=2))
    )
    assert len(sample) == 1001
    assert all(
        60 < count < 140 for count in Counter(row[0] // 2000 for row in sample).values()
    )


def inside(polygon, x, y):
    x1, y1, x2, y2 = polygon.ends
    side = shapes.cross_product((x1, y1), (x2, y2), (x, y))
    return (((y1 > y) != (y2 > y)) & ((side > 0) == (y2 > y1))).sum(axis=1) % 2 == 1


def served_share(tract, parks):
    """Return the fraction of quasi-random points in the tract that are within 1320 ft of a park."""
    vertices = shapes.Shape(
        "MultiPoint", [p for row in tract for p in row["shape"].positions]
    )
    samples = np.arange(20_000)[:, None] * [0.7548776662, 0.5698402910] % 1
    x, y = (
        vertices.box[:2] + samples * np.subtract(vertices.box[2:], vertices.box[:2])
    ).T[:, :, None]
    in_tract = np.any([inside(row["shape"], x, y) for row in tract], axis=0)
    x, y = x[in_tract], y[in_tract]
    for park in (row["shape"] for row in parks.within(vertices, 1320)):
        far = (
            shapes.distance_to_segment((x, y), *park.ends.reshape(2, 2, -1)).min(axis=1)
            > 1320
        )
        unserved = far & ~inside(park, x, y)
        x, y = x[unserved], y[unserved]
    return 1 - len(x) / in_tract.sum()


def assert_park_access(spark, tables):
    tracts = group_by(tables.layer("CENSUSTRACT2020"), lambda row: row["code"])
    result = collect_sorted(boundaries.park_access_by_tract(spark, tables.folder))
    assert [row[0] for row in result] == sorted(tracts)
    for code, population, share, residents in result:
        expected = served_share(
            tracts[code], spatial_jobs.BoundingBoxIndex(tables.parks)
        )
        assert share == pytest.approx(expected, abs=0.01)
        assert population == sum(row["population"] or 0 for row in tracts[code])
        assert residents == population * share


@parametrize_edge_case_and_small
def test_park_access_matches_dense_point_sampling(spark, tables):
    assert_park_access(spark, tables)


def test_park_access_handles_narrow_tracts_and_park_interiors(spark, tmp_path):
    tracts = [
        box(9000, 9000, 9500, 9500),
        box(-2000, 100, -1000, 101),
        box(100, -1400, 101, -1300),
        box(-9000, -9000, -8000, -8000),
        box(-1500, -1500, 0, 0),
    ]
    zones = [
        {
            "zone_id": n,
            "zone_layer": "CENSUSTRACT2020",
            "code": str(n),
            "geometry": tract,
        }
        for n, tract in enumerate(tracts)
    ]
    write_table(tmp_path, "zone_boundaries", zones)
    write_table(
        tmp_path, "park_units", [{"park_code": "P", "geometry": box(0, 0, 2e4, 2e4)}]
    )
    assert_park_access(spark, Tables(tmp_path))


def repaired(spark, source, target, tolerance_ft=25):
    rows = (
        boundaries.repair_zone_topology(spark, str(source), tolerance_ft)
        .toArrow()
        .to_pylist()
    )
    write_table(target, "zone_boundaries", rows)
    return {row["zone_id"]: row for row in rows}, Tables(target)


def test_repair_fixes_gap_and_overlap_without_changing_other_zones(
    spark, tmp_path_factory
):
    misaligned_ring = [
        [1004, 0],
        [2000, 0],
        [2000, 1000],
        [996, 1000],
        [1010, 400],
        [1004, 0],
    ]
    geometries = [
        box(0, 0, 1000, 1000),
        geojson("Polygon", [misaligned_ring]),
        box(9e3, 0, 9001, 1),
        None,
    ]
    source = tmp_path_factory.mktemp("source")
    target = tmp_path_factory.mktemp("target")
    zones = [
        {"zone_id": n, "zone_layer": "A", "code": str(n), "geometry": zone}
        for n, zone in enumerate(geometries)
    ]
    write_table(source, "zone_boundaries", zones)
    rows, repaired_tables = repaired(spark, source, target)
    assert spatial_jobs.zone_overlap_audit(repaired_tables) == []
    assert rows[0]["area_after_sqft"] + rows[1]["area_after_sqft"] == 2_000_000
    assert [rows[n]["geometry"] for n in (2, 3)] == geometries[2:]


@pytest.mark.parametrize("across", [-6, 6])
@pytest.mark.parametrize("along", [0, 4])
def test_repair_keeps_endpoints_of_dense_border_on_outer_boundary(
    spark, tmp_path_factory, across, along
):
    west = [[0, 0], *([1000, y] for y in range(0, 1001, 5)), [0, 1000], [0, 0]]
    y_coords = [along, *range(12, 1000, 7), 1000]
    east = [
        [2000, 1000],
        *([1000 + across, y] for y in reversed(y_coords)),
        [2000, 0],
        [2000, 1000],
    ]
    source = tmp_path_factory.mktemp("source")
    target = tmp_path_factory.mktemp("target")
    zones = [
        {
            "zone_id": n,
            "zone_layer": "A",
            "code": str(n),
            "geometry": geojson("Polygon", [ring]),
        }
        for n, ring in enumerate((west, east))
    ]
    write_table(source, "zone_boundaries", zones)
    rows, repaired_tables = repaired(spark, source, target, boundaries.SLIVER_WIDTH_FT)
    assert spatial_jobs.zone_overlap_audit(repaired_tables) == []
    assert [row["area_after_sqft"] for row in rows.values()] == pytest.approx(
        [1e6, 1e6], abs=0.01
    )


def assert_no_gaps(tables, *widths):
    """Assert that no zone in the layer covers a point offset by `widths` from an unshared edge."""
    for zones in group_by(tables.zones, lambda zone: zone["zone_layer"]).values():
        polygons = [zone["shape"] for zone in zones]
        for (start, end), width in product(
            shapes.compute_boundary(polygons, any), widths
        ):
            offset_point = shapes.offset_midpoint(start, end, -width)
            assert not any(shapes.covers(polygon, offset_point) for polygon in polygons)


def test_default_tolerance_closes_gaps_and_preserves_layer_area(spark, small, tmp_path):
    rows, repaired_tables = repaired(
        spark, small.folder, tmp_path, boundaries.SLIVER_WIDTH_FT
    )
    assert_no_gaps(repaired_tables, 1, 20, boundaries.SLIVER_WIDTH_FT)
    for zones in group_by(rows.values(), lambda row: row["zone_layer"]).values():
        area_before = sum(zone["area_before_sqft"] or 0 for zone in zones)
        assert sum(zone["area_after_sqft"] or 0 for zone in zones) == pytest.approx(
            area_before, 1e-3
        )


def test_repaired_layers_have_no_gaps_or_overlaps(spark, small, tmp_path):
    rows, repaired_tables = repaired(spark, small.folder, tmp_path)
    assert len(rows) == len(small.rows("zone_boundaries"))
    assert len(repaired_tables.zones) == len(small.zones)
    assert spatial_jobs.zone_overlap_audit(
        small
    ) and not spatial_jobs.zone_overlap_audit(repaired_tables)
    assert max(row["max_shift_ft"] or 0 for row in rows.values()) <= 25
    assert_no_gaps(repaired_tables, 20)


def test_default_tolerance_removes_widest_slivers(spark, medium, tmp_path):
    _, repaired_tables = repaired(
        spark, medium.folder, tmp_path, boundaries.SLIVER_WIDTH_FT
    )
    assert len(repaired_tables.zones) == len(
        medium.zones
    ) and not spatial_jobs.zone_overlap_audit(repaired_tables)


def min_k_means_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(np.unique(points, axis=0), 12, replace=False)
        for _ in range(60):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[nearest == n].mean(axis=0) for n in set(nearest)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["odd", "medium"], indirect=True)
def test_territories_are_compact_and_converged(spark, tables):
    assets = get_current_rows(tables.rows("bronze_assets"))
    coords = {row["objectid"]: (row["x"], row["y"]) for row in assets}
    coords = {
        key: p for key, p in coords.items() if np.isfinite(np.array(p, float)).all()
    }
    result = collect_sorted(learning.crew_territories(spark, tables.folder))
    assert [row[0] for row in result] == sorted(coords)
    points = np.array([coords[row[0]] for row in result])
    labels = np.array([r[1] for r in result])
    centroid_rows = sorted({row[1:4] for row in result})
    centroids = np.array(centroid_rows)[:, 1:]
    assert len(centroid_rows) == 12 and all(
        a[1:] < b[1:] for a, b in pairwise(centroid_rows)
    )
    distances = np.hypot(*(points[:, None] - centroids).T).min(axis=0)
    assert [row[4] for row in result] == pytest.approx(distances)
    clusters = (points[labels == label] for label in set(labels))
    within_cluster_sse = sum(
        members.var(axis=0).sum() * len(members) for members in clusters
    )
    assert within_cluster_sse > 0.99 * (distances**2).sum()
    assert (distances**2).sum() <= 1.1 * min_k_means_cost(points)


@pytest.mark.parametrize("outliers", [[], [(3e18, 0.0)]])
def test_dense_points_produce_requested_number_of_clusters(spark, outliers):
    dense_points = (
        np.random.default_rng(0).uniform(0, 2, (2999, 2)) + [1e6, 2e5]
    ).tolist()
    points_df = create_df(spark, dense_points + outliers, "x double, y double")
    assigned_df = territories.assign_territories(
        points_df, territories.fit_centroids(points_df, 12, seed=0)
    )
    assert assigned_df.select("territory").distinct().count() == 12


def test_fewer_than_k_points_become_centroids_and_round_trip(spark, tmp_path):
    points_df = create_df(
        spark, [(5.0, 1.0)] * 9 + [(0.25, 2.0), (0.25, 2.5)], "x double, y double"
    )
    centroids = territories.fit_centroids(points_df, 12, seed=3)
    territories.save_centroids(spark, centroids, str(tmp_path / "centres"))
    loaded = territories.load_centres(spark, str(tmp_path / "centres"))
    assert loaded.tolist() == [[0.25, 2], [0.25, 2.5], [5, 1]]


@pytest.mark.parametrize(
    ("tables", "least"), [("odd", 0), ("medium", 0.8)], indirect=["tables"]
)
def test_condition_risk_meets_minimum_holdout_auc(spark, tables, least):
    result = collect_sorted(learning.predict_poor_condition(spark, tables.folder))
    inspections = sorted(
        get_current_rows(tables.rows("bronze_inspections")),
        key=lambda row: row["objectid"],
    )
    labels = {"POOR": True, "FAIR": False, "GOOD": False, "EXCELLENT": False}
    expected = [
        (row["objectid"], labels.get(cleaned(row["rating"]))) for row in inspections
    ]
    assert [row[:2] for row in result] == expected
    assert all(0 <= row[3] <= 1 for row in result)
    if least:
        holdout = group_by((row for row in result if row[2]), lambda row: row[1])
        positives, negatives = (
            np.array([row[3] for row in holdout[label]]) for label in (True, False)
        )
        assert (positives[:, None] > negatives).mean() >= least
        risks = np.append(positives, negatives)
        assert risks.mean() == pytest.approx(len(positives) / len(risks), abs=0.04)


def test_value_estimates_are_accurate_without_holdout_leakage(spark, medium, tmp_path):
    result = collect_sorted(learning.estimate_asset_value(spark, medium.folder))
    asset_codes = sorted(
        record["code"] for record in medium.records if record["obtype"] == "A"
    )
    assert [row[0] for row in result] == asset_codes
    errors = [
        abs(predicted / float(actual) - 1)
        for _, actual, is_holdout, predicted in result
        if is_holdout and actual
    ]
    assert statistics.median(errors) < 0.2

    holdout_codes = {row[0] for row in result if row[2]}
    modified_rows = [
        row | {"asset_value": Decimal(1)} if row["code"] in holdout_codes else row
        for row in medium.rows("asset_register")
    ]
    write_table(tmp_path, "asset_register", modified_rows)
    rerun_result = collect_sorted(learning.estimate_asset_value(spark, str(tmp_path)))
    assert [row[3] for row in rerun_result] == pytest.approx(
        [row[3] for row in result], rel=1e-9
    )


def test_edge_case_records_get_positive_finite_estimates(spark, odd):
    result = collect_sorted(learning.estimate_asset_value(spark, odd.folder))
    assert all(0 < row[3] < math.inf for row in result)
