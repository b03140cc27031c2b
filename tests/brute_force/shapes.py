"""Brute-force reference implementations of standard geometry algorithms, one pair of shapes at a time."""

import json
import math
import re
import struct
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np

NESTING_DEPTHS = {
    "Point": 0,
    "LineString": 1,
    "Polygon": 2,
    "MultiPoint": 1,
    "MultiLineString": 2,
    "MultiPolygon": 3,
}
INVALID_JSON = object()


def parse_strict_json(text, **options):
    """Parse JSON text, returning INVALID_JSON if it is malformed or contains NaN or Infinity literals."""
    try:
        return json.loads(text, parse_constant=int, **options)
    except (TypeError, ValueError):
        return INVALID_JSON


def cross_product(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def ring_area(ring):
    return sum(cross_product(ring[0], a, b) for a, b in pairwise(ring)) / 2


class Shape:
    def __init__(self, kind, coordinates):
        self.kind = kind
        self.dimension = NESTING_DEPTHS[kind.removeprefix("Multi")]
        members = coordinates if kind.startswith("Multi") else [coordinates]
        for _ in range(2 - self.dimension):
            members = [[member] for member in members]
        self.members = [
            [[(p[0], p[1]) for p in path] for path in member] for member in members
        ]
        self.paths = [path for member in self.members for path in member]
        self.positions = [position for path in self.paths for position in path]
        xs, ys = zip(*self.positions)
        self.box = (min(xs), min(ys), max(xs), max(ys))

    @cached_property
    def segments(self):
        if self.dimension == 0:
            return [(p, p) for p in self.positions]
        return [(a, b) for path in self.paths for a, b in pairwise(path) if a != b]

    @cached_property
    def ends(self):
        """Segment endpoints as four coordinate arrays: x1, y1, x2, y2."""
        return np.array(self.segments, float).reshape(-1, 4).T

    @cached_property
    def rings(self):
        """Rings with normalized winding order: exteriors counter-clockwise and holes clockwise."""
        return [
            ring if (ring_area(ring) > 0) == (i == 0) else ring[::-1]
            for member in self.members
            for i, ring in enumerate(member)
        ]

    @cached_property
    def area(self):
        return sum(map(ring_area, self.rings)) if self.dimension == 2 else 0.0

    @cached_property
    def length(self):
        return sum(math.dist(a, b) for a, b in self.segments)

    @cached_property
    def centroid(self):
        if self.dimension == 2:
            primitives = [
                (ring[0], a, b) for ring in self.rings for a, b in pairwise(ring)
            ]
            weights = [cross_product(*triangle) for triangle in primitives]
        else:
            primitives = self.segments
            weights = [math.dist(a, b) or 1 for a, b in primitives]
        return tuple(
            np.average(np.mean(primitives, axis=1), axis=0, weights=weights).tolist()
        )

    @property
    def wkb(self):
        def pack_array(items):
            return struct.pack("<I", len(items)) + b"".join(items)

        def encode_member(member):
            paths = [[struct.pack("<2d", *p) for p in path] for path in member]
            body = (
                paths[0][0],
                pack_array(paths[0]),
                pack_array([*map(pack_array, paths)]),
            )[self.dimension]
            return struct.pack("<BI", 1, self.dimension + 1) + body

        if not self.kind.startswith("Multi"):
            return encode_member(self.members[0])
        return struct.pack("<BI", 1, self.dimension + 4) + pack_array(
            [*map(encode_member, self.members)]
        )

    def mapped(self, transform):
        """Return a new shape with ``transform`` applied to every position."""
        members = [
            [[transform(*p) for p in path] for path in member]
            for member in self.members
        ]
        for _ in range(2 - self.dimension):
            members = [member[0] for member in members]
        return Shape(
            self.kind, members if self.kind.startswith("Multi") else members[0]
        )


def _has_valid_nesting(value, depth):
    if not isinstance(value, list) or not value:
        return False
    if depth == 0:
        return len(value) in (2, 3) and all(
            type(number) in (int, float) for number in value
        )
    return all(_has_valid_nesting(item, depth - 1) for item in value)


def validate_geojson(text):
    """Return the first validation error in GeoJSON text (or None) and its shape (or None if unusable)."""
    if text is None:
        return "missing", None
    geojson = parse_strict_json(text)
    if geojson is INVALID_JSON:
        return "not_json", None
    if not isinstance(geojson, dict) or geojson.get("type") not in list(NESTING_DEPTHS):
        return "bad_type", None
    if geojson.get("coordinates") == []:
        return "empty", None
    if not _has_valid_nesting(
        geojson.get("coordinates"), NESTING_DEPTHS[geojson["type"]]
    ):
        return "bad_coordinates", None
    shape = Shape(geojson["type"], geojson["coordinates"])
    if shape.dimension == 1 and any(len(set(path)) < 2 for path in shape.paths):
        return "too_short", None
    if shape.dimension == 2:
        if any(len(ring) < 4 for ring in shape.paths):
            return "too_short", None
        if any(ring[0] != ring[-1] for ring in shape.paths):
            return "open_ring", None
        if shape.rings != shape.paths:
            return "wrong_winding", shape
    has_repeated_position = any(
        a == b for path in shape.paths for a, b in pairwise(path)
    )
    return "repeated_position" if has_repeated_position else None, shape


def parse_geojson(text):
    return validate_geojson(text)[1]


def from_wkt(text):
    type_name, body = text.split(" ", 1)
    assert "E" not in body.upper()
    kind = next(kind for kind in NESTING_DEPTHS if kind.upper() == type_name)
    coordinates_json = (
        re.sub(r"([-\d.]+) ([-\d.]+)", r"[\1,\2]", body)
        .replace("(", "[")
        .replace(")", "]")
    )
    coordinates = json.loads(coordinates_json, parse_int=float)
    if kind == "MultiPoint":
        return Shape(kind, [member[0] for member in coordinates])
    return Shape(kind, coordinates[0] if kind == "Point" else coordinates)


def from_wkb(data):
    offset = 0

    def unpack(fmt):
        nonlocal offset
        values = struct.unpack_from(fmt, data, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_coordinates(depth):
        return (
            [read_coordinates(depth - 1) for _ in range(*unpack("<I"))]
            if depth
            else unpack("<2d")
        )

    def read_geometry():
        _, type_code = unpack("<BI")
        return (
            [read_geometry() for _ in range(*unpack("<I"))]
            if type_code > 3
            else read_coordinates(type_code - 1)
        )

    return Shape(list(NESTING_DEPTHS)[data[1] - 1], read_geometry())


def bbox_distance(a, b):
    return math.hypot(
        max(a[0] - b[2], b[0] - a[2], 0), max(a[1] - b[3], b[1] - a[3], 0)
    )


def covers(polygon, position):
    """Return whether a position is inside the polygon or on its boundary, using ray casting."""
    (x, y), (x1, y1, x2, y2) = position, polygon.ends
    side = cross_product((x1, y1), (x2, y2), position)
    if ((side == 0) & ((x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0)).any():
        return True
    return bool((((y1 > y) != (y2 > y)) & ((side > 0) == (y2 > y1))).sum() % 2)


def pieces(segment, polygons):
    """Split a segment at every intersection with a polygon edge, using exact arithmetic.

    Yields each subsegment's two endpoints and whether it lies on an edge.
    """
    (ax, ay), (bx, by) = segment
    split_params, collinear_ranges = {0, 1}, []
    for polygon in polygons:
        x1, y1, x2, y2 = polygon.ends
        bbox_disjoint = (np.maximum(x1, x2) < min(ax, bx)) | (
            np.minimum(x1, x2) > max(ax, bx)
        )
        bbox_disjoint |= (np.maximum(y1, y2) < min(ay, by)) | (
            np.minimum(y1, y2) > max(ay, by)
        )
        for i in np.flatnonzero(~bbox_disjoint):
            a, b, c, d = (
                tuple(map(Fraction, p)) for p in (*segment, *polygon.segments[i])
            )
            if cross_product(c, d, a) != cross_product(c, d, b):
                split_params.add(
                    cross_product(c, d, a)
                    / (cross_product(c, d, a) - cross_product(c, d, b))
                )
            elif cross_product(c, d, a) == 0:
                axis = 0 if ax != bx else 1
                collinear_ranges.append(
                    sorted((p[axis] - a[axis]) / (b[axis] - a[axis]) for p in (c, d))
                )
                split_params.update(collinear_ranges[-1])
    for start, stop in pairwise(sorted(t for t in split_params if 0 <= t <= 1)):
        endpoints = [
            (ax + float(t) * (bx - ax), ay + float(t) * (by - ay))
            for t in (start, stop)
        ]
        yield *endpoints, any(
            low <= start and stop <= high for low, high in collinear_ranges
        )


def offset_midpoint(a, b, left_offset):
    """Return the segment's midpoint, shifted perpendicularly to the left by ``left_offset``."""
    scale = left_offset / (math.dist(a, b) or 1)
    return (a[0] + b[0]) / 2 - scale * (b[1] - a[1]), (a[1] + b[1]) / 2 + scale * (
        b[0] - a[0]
    )


def find_covered_segments(line, polygon):
    return [
        (a, b)
        for segment in line.segments
        for a, b, on_edge in pieces(segment, [polygon])
        if on_edge or covers(polygon, offset_midpoint(a, b, 0))
    ]


def compute_boundary(polygons, combine):
    """Return the boundary segments of the union (``any``) or intersection (``all``) of polygons."""

    def is_inside(position):
        return combine(covers(polygon, position) for polygon in polygons)

    boundary = []
    for i, polygon in enumerate(polygons):
        other_polygons = polygons[:i] + polygons[i + 1 :]
        for segment in (pair for ring in polygon.rings for pair in pairwise(ring)):
            if segment[0] == segment[1]:
                continue
            for a, b, _ in pieces(segment, other_polygons):
                left, right = offset_midpoint(a, b, 1e-7), offset_midpoint(a, b, -1e-7)
                is_duplicate = any(
                    covers(p, left) and not covers(p, right) for p in polygons[:i]
                )
                if is_inside(left) and not is_inside(right) and not is_duplicate:
                    boundary.append((a, b))
    return boundary


def _clip_ring(ring, convex_ring):
    """Clip a closed ring to a counter-clockwise convex ring using Sutherland-Hodgman."""
    for a, b in pairwise([*convex_ring, convex_ring[0]]):
        clipped = []
        for p, q in pairwise(ring):
            p_side = cross_product(a, b, p)
            q_side = cross_product(a, b, q)
            if p_side >= 0:
                clipped.append(p)
            if p_side * q_side < 0:
                t = p_side / (p_side - q_side)
                clipped.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        ring = clipped + clipped[:1]
    return ring


def intersection_area(first, second):
    """Return the intersection area of two polygons.

    Clips the second polygon to each triangle in a fan triangulation of the first and sums the
    signed areas.
    """
    if bbox_distance(first.box, second.box):
        return 0.0
    west, south, east, north = first.box
    bbox_ring = [
        (0, 0),
        (east - west, 0),
        (east - west, north - south),
        (0, north - south),
    ]

    def to_local_coords(ring):
        return [(x - west, y - south) for x, y in ring]

    clipped_rings = [
        _clip_ring(to_local_coords(ring), bbox_ring) for ring in second.rings
    ]
    total_area = 0.0
    for ring in map(to_local_coords, first.rings):
        for a, b in pairwise(ring):
            if orientation := cross_product(ring[0], a, b):
                sign, triangle = (
                    (1, [ring[0], a, b]) if orientation > 0 else (-1, [ring[0], b, a])
                )
                total_area += sign * sum(
                    ring_area(_clip_ring(other, triangle)) for other in clipped_rings
                )
    return total_area


def share(shape, polygon):
    """Return the overlap with a polygon as a point count, length or area, by the shape's dimension."""
    if bbox_distance(shape.box, polygon.box):
        return 0
    if shape.dimension == 0:
        return sum(covers(polygon, position) for position in shape.positions)
    if shape.dimension == 1:
        return sum(math.dist(a, b) for a, b in find_covered_segments(shape, polygon))
    return intersection_area(shape, polygon)


def distance_to_segment(p, a, b):
    """Return the distance from point ``p`` to segment ``ab``. Also accepts coordinate arrays."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    projection = ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / np.maximum(
        dx * dx + dy * dy, 1e-300
    )
    t = np.clip(projection, 0, 1)
    return np.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def distance(first, second):
    for outer, inner in ((first, second), (second, first)):
        if outer.dimension == 2 and any(covers(outer, path[0]) for path in inner.paths):
            return 0.0
    (a, b), (c, d) = first.ends.reshape(2, 2, -1, 1), second.ends.reshape(2, 2, 1, -1)
    if (
        (cross_product(a, b, c) * cross_product(a, b, d) < 0)
        & (cross_product(c, d, a) * cross_product(c, d, b) < 0)
    ).any():
        return 0.0
    point_segment_pairs = ((a, c, d), (b, c, d), (c, a, b), (d, a, b))
    return float(min(distance_to_segment(*pair).min() for pair in point_segment_pairs))


# The agency's Lambert conformal conic projection, using the notation of Snyder's manual.
_ECCENTRICITY = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)
_SEMI_MAJOR_AXIS_FT = 6378137 / 0.3048


def _m(latitude):
    phi = math.radians(latitude)
    return math.cos(phi) / math.sqrt(1 - (_ECCENTRICITY * math.sin(phi)) ** 2)


def _t(latitude):
    phi = math.radians(latitude)
    ratio = (1 - _ECCENTRICITY * math.sin(phi)) / (1 + _ECCENTRICITY * math.sin(phi))
    return math.tan(math.pi / 4 - phi / 2) / ratio ** (_ECCENTRICITY / 2)


_CONE_CONSTANT = math.log(_m(36) / _m(41)) / math.log(_t(36) / _t(41))


def _rho(latitude):
    return (
        _SEMI_MAJOR_AXIS_FT
        * _m(36)
        / _CONE_CONSTANT
        * (_t(latitude) / _t(36)) ** _CONE_CONSTANT
    )


def project(longitude, latitude):
    theta = _CONE_CONSTANT * math.radians(longitude + 80)
    return 2e6 + _rho(latitude) * math.sin(theta), _rho(35) - _rho(latitude) * math.cos(
        theta
    )


def unproject(x, y):
    east = x - 2e6
    south = _rho(35) - y
    latitude = 0.0
    step = 45.0
    while step > 1e-15:
        latitude += step if _rho(latitude) > math.hypot(east, south) else -step
        step /= 2
    return math.degrees(math.atan2(east, south) / _CONE_CONSTANT) - 80, latitude
