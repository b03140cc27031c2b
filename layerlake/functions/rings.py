"""Assemble boundary edges into polygon rings, the final step of clip and dissolve.

Spark has already selected the boundary edges of each result. The edges of a whole batch are linked
by sorting and ordered by pointer jumping. Positions are represented as complex numbers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, flatten, sort_array

from layerlake.functions.geojson import PARTS_TYPE
from layerlake.functions.nested import FlatParts, nest_parts, offsets

# An intersection is computed once for each of its two edges. The results agree within this distance.
SNAP_TOLERANCE_FT = 1e-4
# Largest boundary gap that is closed automatically. A wider gap raises an error.
_MAX_GAP_FT = 1e-3


def _assign_vertex_ids(positions: np.ndarray, shape_ids: np.ndarray) -> np.ndarray:
    """Assign vertex ids per shape, snapping positions that differ only by rounding error."""
    vertex_ids = shape_ids.copy()
    for axis in (positions.real, positions.imag):
        order = np.lexsort([axis, vertex_ids])
        is_new = (np.diff(axis[order]) > SNAP_TOLERANCE_FT) | (
            np.diff(vertex_ids[order]) != 0
        )
        vertex_ids[order] = np.append(0, np.cumsum(is_new))
    return vertex_ids


def _close_gaps(
    edges: np.ndarray, vertices: np.ndarray, shape_ids: np.ndarray
) -> np.ndarray:
    """Connect each dangling end to the nearest vertex of its shape missing an incoming edge."""
    out_degree, in_degree = (
        np.bincount(ends, minlength=len(vertices)) for ends in edges.T
    )
    targets = np.repeat(np.arange(len(vertices)), (out_degree - in_degree).clip(0))
    gap_edges = []
    for dangle in np.repeat(np.arange(len(vertices)), (in_degree - out_degree).clip(0)):
        gaps = abs(vertices[targets] - vertices[dangle])
        gaps[shape_ids[targets] != shape_ids[dangle]] = np.inf
        if gaps.min() > _MAX_GAP_FT:
            raise ValueError(
                f"An outline is open by {gaps.min():g} feet at {vertices[dangle]}."
            )
        gap_edges.append([dangle, targets[gaps.argmin()]])
        targets = np.delete(targets, gaps.argmin())
    return np.vstack([edges, *gap_edges])


def _group_first_and_previous(
    *sorted_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group start index and the index of its cyclic predecessor in the group."""
    starts = np.flatnonzero(
        np.any([np.diff(key, prepend=-1) != 0 for key in sorted_keys], axis=0)
    )
    sizes = np.diff(starts, append=len(sorted_keys[0]))
    previous = np.arange(sizes.sum()) - 1
    previous[starts] += sizes
    return np.repeat(starts, sizes), previous


def _find_next_edges(edges: np.ndarray, vertices: np.ndarray) -> np.ndarray:
    """Return the successor of each edge, taking the leftmost turn at junctions."""
    starts, ends = edges.T
    out_angle = np.angle(vertices[ends] - vertices[starts])
    in_angle = np.angle(vertices[starts] - vertices[ends])
    outgoing = np.lexsort([out_angle, starts])
    incoming = np.lexsort([in_angle, ends])
    # Outgoing and incoming edges alternate around a vertex.
    first, previous = _group_first_and_previous(starts[outgoing])
    next_edges = np.empty_like(outgoing)
    is_aligned = out_angle[outgoing[first]] < in_angle[incoming[first]]
    next_edges[incoming] = np.where(is_aligned, outgoing, outgoing[previous])
    return next_edges


def _label_cycles(next_edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest edge index in each edge's cycle and the number of steps to reach it."""
    labels = np.arange(len(next_edges))
    steps = np.zeros_like(next_edges)
    jump = next_edges
    stride = 1
    while (is_lower := labels[jump] < labels).any():
        steps = np.where(is_lower, steps[jump] + stride, steps)
        labels = np.minimum(labels, labels[jump])
        jump = jump[jump]
        stride = 2 * stride
    return labels, steps


def _trace_rings(
    edges: np.ndarray, vertices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trace closed, non-self-touching rings and return their vertex ids and vertex counts."""
    next_edges = _find_next_edges(edges, vertices)
    cycle_ids, steps = _label_cycles(next_edges)
    # Split a cycle into separate rings wherever it revisits a vertex.
    visits = np.lexsort([-steps, edges[:, 1], cycle_ids])
    next_edges[visits] = next_edges[
        visits[_group_first_and_previous(cycle_ids[visits], edges[visits, 1])[1]]
    ]
    cycle_ids, steps = _label_cycles(next_edges)
    vertex_ids = edges[np.lexsort([-steps, cycle_ids]), 0]
    sizes = np.unique(cycle_ids, return_counts=True)[1]
    bounds = offsets(sizes)
    return np.insert(vertex_ids, bounds[1:], vertex_ids[bounds[:-1]]), sizes + 1


def _assign_shells(
    positions: np.ndarray, bounds: np.ndarray, shape_ids: np.ndarray
) -> np.ndarray:
    """Return each ring's shell index: its own, the enclosing one for a hole, -1 if degenerate."""
    starts = positions[bounds[:-1]]
    relative = positions - np.repeat(starts, np.diff(bounds))
    areas = (
        np.add.reduceat((relative.conj() * np.roll(relative, -1)).imag, bounds[:-1]) / 2
    )
    radii = np.maximum.reduceat(abs(relative), bounds[:-1])
    shells = np.where(areas > 0, np.arange(len(areas)), -1)

    def contains(ring: int, point: complex) -> bool:
        vectors = positions[bounds[ring] : bounds[ring + 1]] - point
        return abs(np.angle(vectors[:-1].conj() * vectors[1:]).sum()) > np.pi

    # A hole belongs to the smallest shell containing it. A distance check rules out most shells.
    for hole in np.flatnonzero(areas < 0):
        midpoint = positions[bounds[hole] : bounds[hole] + 2].mean()
        rings = np.arange(
            *np.searchsorted(shape_ids, [shape_ids[hole], shape_ids[hole] + 1])
        )
        candidates = rings[
            (areas[rings] > 0) & (abs(starts[rings] - midpoint) <= radii[rings])
        ]
        by_area = candidates[np.argsort(areas[candidates])]
        shells[hole] = next((ring for ring in by_area if contains(ring, midpoint)), -1)
        if shells[hole] < 0 and -areas[hole] > _MAX_GAP_FT * radii[hole]:
            raise ValueError(
                f"An outline has a hole at {midpoint} that no outer ring surrounds."
            )
    return shells


def _build_polygons(ordinates: pa.Array) -> pa.Array:
    positions = ordinates.flatten().to_numpy().view(complex)
    shape_ids = np.repeat(
        np.arange(len(ordinates)), ordinates.value_lengths().to_numpy() // 2
    )
    vertex_ids = _assign_vertex_ids(positions, shape_ids)
    first_indices = np.unique(vertex_ids, return_index=True)[1]
    edges = vertex_ids.reshape(-1, 2)
    vertices = positions[first_indices]
    shape_ids = shape_ids[first_indices]
    ring_vertex_ids, sizes = _trace_rings(
        _close_gaps(edges[edges[:, 0] != edges[:, 1]], vertices, shape_ids), vertices
    )
    positions = vertices[ring_vertex_ids]
    bounds = offsets(sizes)
    shape_ids = shape_ids[ring_vertex_ids[bounds[:-1]]]

    shells = _assign_shells(positions, bounds, shape_ids)
    order = np.lexsort([shells != np.arange(len(shells)), shells])[
        np.count_nonzero(shells < 0) :
    ]
    shell_ids, ring_counts = np.unique(shells[order], return_counts=True)
    shifts = np.repeat(bounds[order] - offsets(sizes[order])[:-1], sizes[order])
    coordinates = positions[shifts + np.arange(len(shifts))].view(float).reshape(-1, 2)
    member_counts = np.bincount(shape_ids[shell_ids], minlength=len(ordinates))
    return nest_parts(FlatParts(member_counts, ring_counts, sizes[order], coordinates))


def polygonize_edges(edges: Column | str) -> Column:
    """Build polygons from directed ``[x1, y1, x2, y2]`` edges with the interior on their left.

    Fails if a boundary has a gap wider than 0.001 feet, or if a hole lies outside every shell.
    """
    return arrow_udf(_build_polygons, PARTS_TYPE)(flatten(sort_array(edges)))
