"""Brute-force reference implementations of the spatial jobs. Each produces rows as tuples."""

import heapq
import math
from collections import Counter
from datetime import UTC
from itertools import combinations, product

import numpy as np

from tests.brute_force import shapes
from tests.brute_force.tables import cleaned, group_by

ZONE_LAYERS = """COUNCIL2021 LEGISLATIVE2022 CONGRESS2021 PARKPOLICEBEAT AGRESERVE
    REGIONALSERVICECENTER CENSUSTRACT2020 CENSUSTRACT2010""".split()


def round_measure(value):
    return math.floor(value * 1e4 + 0.50001) / 1e4


class BoundingBoxIndex:
    """Rows with shapes, plus an array of their bounding boxes for pruning distant candidates."""

    def __init__(self, rows, code="code"):
        self.rows, self.code = rows, code
        self.boxes = np.array([row["shape"].box for row in rows]).reshape(-1, 4)

    def _gaps(self, shape):
        axis_gaps = np.maximum(
            self.boxes[:, :2] - shape.box[2:], shape.box[:2] - self.boxes[:, 2:]
        )
        return np.hypot(*np.maximum(axis_gaps, 0).T)

    def within(self, shape, radius=0):
        return [self.rows[i] for i in np.flatnonzero(self._gaps(shape) <= radius)]

    def matches(self, shape):
        """Return the overlap measure of each matching code, grouped by layer and sorted by code."""
        totals, by_layer = Counter(), {}
        for zone in self.within(shape) if shape else []:
            totals[zone["zone_layer"], zone["code"]] += shapes.share(
                shape, zone["shape"]
            )
        for (layer, code), total in sorted(totals.items()):
            if round_measure(total) > 0:
                by_layer.setdefault(layer, {})[code] = (
                    round_measure(total) if shape.dimension else 0.0
                )
        return by_layer

    def nearest(self, shape, k):
        """Return up to k (distance, code) pairs, nearest first."""
        box_distances = self._gaps(shape)
        min_distances = {}
        for i in np.argsort(box_distances):
            if (
                len(min_distances) >= k
                and box_distances[i] > sorted(min_distances.values())[k - 1] + 1
            ):
                break
            code, distance = self.rows[i][self.code], shapes.distance(
                shape, self.rows[i]["shape"]
            )
            min_distances[code] = min(
                round_measure(distance), min_distances.get(code, math.inf)
            )
        return sorted((distance, code) for code, distance in min_distances.items())[:k]


def summarize_zone_measures(measures):
    if not measures:
        return None, None, None
    top_codes = (
        code
        for code in measures
        if measures[code] >= max(measures.values()) - 0.0010001
    )
    return ",".join(measures), min(top_codes), measures


def build_spatial_lookup(tables):
    """Return a function that maps a planar shape to its 30 lookup values."""
    zones_and_parks = BoundingBoxIndex(tables.zones + tables.parks)
    parks = BoundingBoxIndex(tables.parks)

    def lookup(shape):
        matches = zones_and_parks.matches(shape)
        nearest = parks.nearest(shape, 3) if shape else []
        values = [
            v
            for name in [*ZONE_LAYERS, "GEOM_PARK_CODE"]
            for v in summarize_zone_measures(matches.get(name))
        ]
        if not nearest:
            return *values, None, None, None
        return (
            *values,
            nearest[0][1],
            nearest[0][0],
            dict(sorted((code, distance) for distance, code in nearest)),
        )

    return lookup


def geometry_encodings(tables):
    for row in tables.features:
        shape = row["shape"]
        yield row["feature_id"], *(
            (shape.kind, shape.wkb, shape) if shape else [None] * 3
        )


def geometry_measures(tables):
    for row in tables.features:
        shape = row["shape"]
        values = (*shape.centroid, shape.area, shape.length) if shape else [None] * 4
        yield row["feature_id"], *values


def centroid_lonlat(tables):
    for row in tables.features:
        lonlat = (
            shapes.unproject(*row["shape"].centroid) if row["shape"] else (None, None)
        )
        yield row["feature_id"], *lonlat


def geometry_audit(tables):
    for row in tables.features:
        if problem := shapes.validate_geojson(row["geometry"])[0]:
            yield row["feature_id"], row["layer"], problem, row["shape"] is not None


def density_grid(tables):
    for size in (500, 4000, 32000):

        def get_cell_key(row, size=size):
            west, south, east, north = row["shape"].box
            return (
                int((west + east) / 2 // size),
                int((south + north) / 2 // size),
                row["layer"],
            )

        for key, rows in group_by(tables.usable(), get_cell_key).items():
            yield size, *key, len(rows), sum(
                cleaned(row["status"]) == "ACTIVE" for row in rows
            )


def _iter_zone_matches(tables, rows):
    zones = BoundingBoxIndex(tables.zones)
    for row in rows:
        for layer, measures in zones.matches(row["shape"]).items():
            for code, measure in measures.items():
                yield row, layer, code, measure


def point_zone_join(tables):
    exploded_points = [
        {**row, "shape": shapes.Shape("Point", position)}
        for row in tables.usable(0)
        for position in row["shape"].positions
    ]
    matches = _iter_zone_matches(tables, exploded_points)
    match_counts = Counter(
        (row["feature_id"], zone, code, row["layer"]) for row, zone, code, _ in matches
    )
    return [(*key, point_count) for key, point_count in match_counts.items()]


def line_zone_overlay(tables):
    for row, *match in _iter_zone_matches(tables, tables.usable(1)):
        yield row["feature_id"], *match, round_measure(row["shape"].length)


def polygon_zone_overlay(tables):
    for row, *match in _iter_zone_matches(tables, tables.usable(2)):
        yield row["feature_id"], *match, row["shape"].area


def zone_lookups(tables):
    zones = BoundingBoxIndex(tables.zones)
    for row in tables.usable():
        for layer, measures in zones.matches(row["shape"]).items():
            yield row["feature_id"], layer, len(measures), *summarize_zone_measures(
                measures
            )


def enrich_zones(tables):
    lookup = build_spatial_lookup(tables)
    return [(row["feature_id"], *lookup(row["shape"])) for row in tables.features]


def zone_inventory(tables):
    matches = _iter_zone_matches(tables, tables.first_deliveries)
    for key, group in group_by(matches, lambda m: (m[1], m[2], m[0]["layer"])).items():
        sums = (
            math.fsum(m[3] for m in group if m[0]["shape"].dimension == d)
            for d in (1, 2)
        )
        yield *key, len(group), *sums


def zone_coverage_audit(tables):
    covered = Counter()
    for key, layer, _, _, point_count in point_zone_join(tables):
        covered[key, layer] += point_count
    for row, layer, _, measure in _iter_zone_matches(tables, tables.usable(1, 2)):
        covered[row["feature_id"], layer] += measure
    for row, layer in product(tables.usable(), set(ZONE_LAYERS) - {"AGRESERVE"}):
        shape = row["shape"]
        key = (row["feature_id"], layer)
        size = (len(shape.positions), shape.length, shape.area)[shape.dimension]
        if abs(covered[key] - size) > 0.01:
            yield *key, covered[key] / size


def nearest_park(tables):
    parks = BoundingBoxIndex(tables.parks)
    for row in tables.features:
        distance, code = (
            row["shape"] and parks.nearest(row["shape"], 1) or [(None, None)]
        )[0]
        yield row["feature_id"], code, distance


def nearest_three_parks(tables):
    parks = BoundingBoxIndex(tables.parks)
    for row in tables.usable():
        for rank, (distance, code) in enumerate(parks.nearest(row["shape"], 3), 1):
            yield row["feature_id"], rank, code, distance


def park_code_check(tables):
    parks = group_by(tables.parks, lambda unit: cleaned(unit["code"]))
    for row in tables.features:
        code, distance = cleaned(row["park_code"]), None
        if code is None:
            status = "not_entered"
        elif code not in parks:
            status = "unknown_park"
        elif not row["shape"]:
            status = "no_geometry"
        else:
            distance = round_measure(
                min(shapes.distance(row["shape"], u["shape"]) for u in parks[code])
            )
            status = "outside" if distance else "inside"
        yield row["feature_id"], code, status, distance


class BoundaryMatcher:
    """Compares equal to any WKB with exactly these boundary segments and, if given, this area."""

    def __init__(self, segments, area=0.0):
        self.pieces, self.area = segments, area
        self.length = sum(math.dist(a, b) for a, b in segments)

    def __eq__(self, wkb):
        shape = shapes.from_wkb(wkb)
        midpoints = np.mean(self.pieces, axis=1).T[:, :, None]
        distances = shapes.distance_to_segment(
            midpoints, *shape.ends.reshape(2, 2, 1, -1)
        ).min(axis=1)
        is_closed = shape.dimension == 1 or all(
            ring[0] == ring[-1] for ring in shape.paths
        )
        errors = (
            distances.max(),
            abs(shape.length - self.length),
            abs(shape.area - self.area),
        )
        return is_closed and max(errors) < 1e-3


def clip_to_districts(tables):
    districts = BoundingBoxIndex(tables.layer("COUNCIL2021"))
    for row in tables.usable(1, 2):
        for zone in districts.within(row["shape"]):
            pair = [row["shape"], zone["shape"]]
            if (measure := round_measure(shapes.share(*pair))) < 1:
                continue
            if row["shape"].dimension == 1:
                clipped = BoundaryMatcher(shapes.find_covered_segments(*pair))
            else:
                clipped = BoundaryMatcher(shapes.compute_boundary(pair, all), measure)
            bbox = map(float, shapes.Shape("MultiLineString", clipped.pieces).box)
            yield row["feature_id"], zone["zone_id"], zone[
                "code"
            ], measure, *bbox, clipped


def dissolve_parks(tables):
    for code, units in group_by(tables.parks, lambda unit: unit["code"]).items():
        segments = shapes.compute_boundary([unit["shape"] for unit in units], any)
        boundary = BoundaryMatcher(
            segments,
            sum(shapes.cross_product(segments[0][0], a, b) for a, b in segments) / 2,
        )
        yield code, len(units), boundary.area, boundary.length, boundary


def _find_zone_pairs(left_zones, right_zones):
    right_index = BoundingBoxIndex(right_zones)
    return [
        (left, right)
        for left in left_zones
        for right in right_index.within(left["shape"])
    ]


def _group_neighbour_pairs(tables):
    pairs = [
        (a, b)
        for a, b in _find_zone_pairs(tables.zones, tables.zones)
        if a["zone_layer"] == b["zone_layer"] and a["code"] < b["code"]
    ]
    return group_by(
        pairs, lambda pair: (pair[0]["zone_layer"], pair[0]["code"], pair[1]["code"])
    )


def _sum_intersection_areas(pairs):
    return sum(shapes.intersection_area(a["shape"], b["shape"]) for a, b in pairs)


def zone_overlap_audit(tables):
    areas = (
        (*key, _sum_intersection_areas(pairs))
        for key, pairs in _group_neighbour_pairs(tables).items()
    )
    return [row for row in areas if row[-1] >= 1]


def zone_adjacency(tables):
    for key, pairs in _group_neighbour_pairs(tables).items():
        border_length = sum(
            math.dist(start, stop)
            for a, b in pairs
            for segment in a["shape"].segments
            for start, stop, on_edge in shapes.pieces(segment, [b["shape"]])
            if on_edge
        )
        if round_measure(border_length):
            yield *key, round_measure(border_length)


def tract_crosswalk(tables):
    layers = tables.layer("CENSUSTRACT2010"), tables.layer("CENSUSTRACT2020")
    by_codes = group_by(
        _find_zone_pairs(*layers), lambda pair: (pair[0]["code"], pair[1]["code"])
    )
    for codes, pairs in by_codes.items():
        if (area := _sum_intersection_areas(pairs)) >= 1:
            tract_areas = (
                sum(row["shape"].area for row in rows if row["code"] == code)
                for rows, code in zip(layers, codes)
            )
            yield *codes, area, *(area / tract_area for tract_area in tract_areas)


def apportion_population(tables):
    tracts = tables.layer("CENSUSTRACT2020")
    for key, rows in group_by(
        tables.zones, lambda zone: (zone["zone_layer"], zone["code"])
    ).items():
        if key[0] != "CENSUSTRACT2020":
            population = sum(
                (tract["population"] or 0)
                * _sum_intersection_areas([(tract, zone)])
                / tract["shape"].area
                for zone, tract in _find_zone_pairs(rows, tracts)
            )
            yield *key, sum(row["shape"].area for row in rows), round_measure(
                population
            )


def _find_pairs_within_radius(rows, radius):
    for layer, layer_rows in group_by(rows, lambda row: row["layer"]).items():
        index = BoundingBoxIndex(layer_rows)
        for a in layer_rows:
            for b in index.within(a["shape"], radius):
                if a["feature_id"] < b["feature_id"]:
                    yield a, b, (a["feature_id"], b["feature_id"], layer)


def near_duplicate_points(tables):
    for a, b, key in _find_pairs_within_radius(tables.points(), 3):
        yield *key, shapes.distance(a["shape"], b["shape"]), a["objectid"] == b[
            "objectid"
        ]


def overlapping_footprints(tables):
    for a, b, key in _find_pairs_within_radius(tables.usable(2), 0):
        if (area := _sum_intersection_areas([(a, b)])) >= 1 - 1e-9:
            yield *key, area, area / min(a["shape"].area, b["shape"].area)


def nearest_trail(tables):
    trails = BoundingBoxIndex(tables.usable(1, layers=["Trails"]), "feature_id")
    for row in tables.features:
        if row["layer"] in ("Seats", "Signposts", "Toilets"):
            is_point = row["shape"] and row["shape"].kind == "Point"
            nearest = trails.nearest(row["shape"], 1) if is_point else []
            distance, trail_id = (
                nearest[0] if nearest and nearest[0][0] <= 500 else (None, None)
            )
            yield row["feature_id"], row["layer"], trail_id, distance


def _find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = group_by(
        [pair for a, b in edges for pair in ((a, b), (b, a))], lambda p: p[0]
    )
    component = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = start
                stack += [neighbour for _, neighbour in neighbours[node]]
    return component


def _get_trail_endpoints(trails):
    return [
        (row, path, i)
        for row in trails
        for path, i in product(row["shape"].paths, (0, -1))
    ]


def trail_networks(tables):
    trails = tables.usable(1, layers=["Trails"])
    junctions = group_by(
        _get_trail_endpoints(trails), lambda endpoint: endpoint[1][endpoint[2]]
    ).values()
    ids_per_junction = (
        [row["feature_id"] for row, _, _ in endpoints] for endpoints in junctions
    )
    edges = [
        pair for trail_ids in ids_per_junction for pair in combinations(trail_ids, 2)
    ]
    component = _find_connected_components([row["feature_id"] for row in trails], edges)
    for network_id, rows in group_by(
        trails, lambda row: component[row["feature_id"]]
    ).items():
        length = sum(row["shape"].length for row in rows)
        yield from ((row["feature_id"], network_id, len(rows), length) for row in rows)


def trailhead_distances(tables):
    trails = tables.usable(1, layers=["Trails"])
    trailheads = BoundingBoxIndex(tables.points(["Trailheads"]))
    adjacency = group_by(
        _get_trail_endpoints(trails), lambda endpoint: endpoint[1][endpoint[2]]
    )
    queue = sorted(
        (0.0, node)
        for node in adjacency
        if trailheads.within(shapes.Shape("Point", node), 25)
    )
    distances = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for _, path, i in adjacency[node]:
                length = shapes.Shape("LineString", path).length
                heapq.heappush(queue, (distance + length, path[-1 - i]))
    for row in trails:
        endpoint_distances = [
            distances[path[i]]
            for _, path, i in _get_trail_endpoints([row])
            if path[i] in distances
        ]
        yield row["feature_id"], min(endpoint_distances, default=None), max(
            endpoint_distances, default=None
        )


def amenity_clusters(tables):
    seats = BoundingBoxIndex(tables.points(["Seats"]))
    neighbours = {
        seat["feature_id"]: [
            other["feature_id"] for other in seats.within(seat["shape"], 40)
        ]
        for seat in seats.rows
    }
    core_ids = {seat_id for seat_id in neighbours if len(neighbours[seat_id]) >= 4}
    clusters = _find_connected_components(
        core_ids, [(a, b) for a in core_ids for b in neighbours[a] if b in core_ids]
    )
    for seat_id, neighbour_ids in neighbours.items():
        cluster_id = min(
            (clusters[other] for other in neighbour_ids if other in core_ids),
            default=None,
        )
        role = (
            "core"
            if seat_id in core_ids
            else "noise" if cluster_id is None else "border"
        )
        yield seat_id, len(neighbour_ids), role, cluster_id


def register_district_check(tables):
    zones = BoundingBoxIndex(
        tables.layer("COUNCIL2021") + tables.layer("LEGISLATIVE2022")
    )
    columns = {
        "COUNCIL2021": "councilmanicdistrict",
        "LEGISLATIVE2022": "legislativedistrict",
    }
    for record in tables.records:
        position = record["xcoordinate"], record["ycoordinate"]
        if None in position:
            continue
        matches = zones.matches(shapes.Shape("Point", position))
        for layer, column in columns.items():
            codes = matches.get(layer, [])
            entered = record[column]
            status = "right" if cleaned(entered) in map(cleaned, codes) else "wrong"
            status = (
                "no_zone"
                if not codes
                else status if cleaned(entered) else "not_entered"
            )
            yield record["code"], layer, entered, (
                ",".join(codes) if codes else None
            ), status


def backfill_zone_lookups(tables):
    zones = BoundingBoxIndex(tables.zones)
    rows = {
        (row["objectid"], row["ingest_file"]): row
        for row in tables.rows("bronze_assets")
    }
    for wkb, group in group_by(rows.values(), lambda row: row["geomwkb"]).items():
        matches = zones.matches(wkb and shapes.from_wkb(wkb))
        for row, layer in product(group, set(ZONE_LAYERS) - {"AGRESERVE"}):
            codes, dominant, _ = summarize_zone_measures(matches.get(layer))
            changed = dominant != row[f"{layer.lower()}_dominant"]
            yield row["objectid"], row["ingest_file"], layer, codes, dominant, changed


def stream_zone_edit_counts(tables):
    districts = BoundingBoxIndex(tables.layer("COUNCIL2021"))
    edits = [
        (row["edited_at"].astimezone(UTC).date(), code, row["layer"], row["edited_at"])
        for row in tables.points()
        if row["edited_at"]
        for code in districts.matches(row["shape"]).get("COUNCIL2021", [None])
    ]
    for key, group in group_by(edits, lambda edit: edit[:3]).items():
        yield *key, len(group), max(edit[3] for edit in group)


JOBS = [
    geometry_encodings,
    geometry_measures,
    centroid_lonlat,
    geometry_audit,
    density_grid,
    point_zone_join,
    line_zone_overlay,
    polygon_zone_overlay,
    zone_lookups,
    enrich_zones,
    zone_inventory,
    zone_coverage_audit,
    nearest_park,
    nearest_three_parks,
    park_code_check,
    clip_to_districts,
    dissolve_parks,
    zone_overlap_audit,
    zone_adjacency,
    tract_crosswalk,
    apportion_population,
    near_duplicate_points,
    overlapping_footprints,
    nearest_trail,
    trail_networks,
    trailhead_distances,
    amenity_clusters,
    register_district_check,
    backfill_zone_lookups,
    stream_zone_edit_counts,
]
