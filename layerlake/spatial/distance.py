"""SQL expression builders for distances between points, segments and bounding boxes.

Bounding boxes are given as west, south, east, north; segments as x1, y1, x2, y2.
"""

from collections.abc import Sequence


def squared_length(dx: str, dy: str) -> str:
    """Return SQL for the squared length of the vector (dx, dy)."""
    return f"(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def side_of_segment(x: str, y: str, segment: Sequence[str]) -> str:
    """Return SQL for a point's orientation: positive left of the line, 0 on it, negative right."""
    x1, y1, x2, y2 = segment
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def dot_along_segment(x: str, y: str, segment: Sequence[str]) -> str:
    """Return SQL for a point's scalar projection onto a segment, times the segment's length."""
    x1, y1, x2, y2 = segment
    return f"(({x} - {x1}) * ({x2} - {x1}) + ({y} - {y1}) * ({y2} - {y1}))"


def point_to_segment_squared(x: str, y: str, segment: Sequence[str]) -> str:
    """Return SQL for the squared distance from a point to a segment, which may be zero-length."""
    (x1, y1, x2, y2), cross_product = segment, side_of_segment(x, y, segment)
    return f"""CASE
        WHEN {dot_along_segment(x, y, segment)} <= 0 THEN {squared_length(f"{x} - {x1}", f"{y} - {y1}")}
        WHEN {dot_along_segment(x, y, (x2, y2, x1, y1))} <= 0
            THEN {squared_length(f"{x} - {x2}", f"{y} - {y2}")}
        ELSE {cross_product} * {cross_product} / {squared_length(f"{x2} - {x1}", f"{y2} - {y1}")} END"""


def segments_cross(segment_a: Sequence[str], segment_b: Sequence[str]) -> str:
    """Return SQL for whether each segment has the other's endpoints strictly on opposite sides."""
    return " AND ".join(
        f"{side_of_segment(*endpoints[:2], line)} * {side_of_segment(*endpoints[2:], line)} < 0"
        for endpoints, line in ((segment_a, segment_b), (segment_b, segment_a))
    )


def segment_bbox(segment: Sequence[str]) -> list[str]:
    """Return SQL expressions for a segment's bounding box, assuming ``x1 <= x2``."""
    x1, y1, x2, y2 = segment
    return [x1, f"least({y1}, {y2})", x2, f"greatest({y1}, {y2})"]


def min_bbox_distance(bbox_a: Sequence[str], bbox_b: Sequence[str]) -> str:
    """Return SQL for the minimum distance between two bounding boxes."""
    dx, dy = (
        f"greatest({bbox_a[axis]} - {bbox_b[axis + 2]}, {bbox_b[axis]} - {bbox_a[axis + 2]}, 0d)"
        for axis in (0, 1)
    )
    return f"sqrt({squared_length(dx, dy)})"


def max_distance_to_bbox(x: str, y: str, bbox: Sequence[str]) -> str:
    """Return SQL for the maximum distance from a point to any point in a bounding box."""
    west, south, east, north = bbox
    dx = f"greatest({x} - {west}, {east} - {x})"
    dy = f"greatest({y} - {south}, {north} - {y})"
    return f"sqrt({squared_length(dx, dy)})"
