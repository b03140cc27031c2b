"""Douglas-Peucker line simplification, vectorized over all lines in an Arrow batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from layerlake.functions.geojson import PARTS_TYPE
from layerlake.functions.nested import flatten_parts, nest_parts, offsets


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    direction, offset = end - start, point - start
    length_sq = (direction * direction).sum(axis=1)
    t = np.clip(
        (offset * direction).sum(axis=1) / np.where(length_sq > 0, length_sq, 1), 0, 1
    )
    return np.hypot(*(offset - t[:, None] * direction).T)


def _thin(
    positions: np.ndarray, bounds: np.ndarray, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Return a keep mask and each dropped position's distance to the segment replacing it."""
    keep_mask = np.zeros(len(positions), bool)
    errors = np.zeros(len(positions))
    first, last = bounds[:-1], bounds[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_inner := last - first > 1).any():
        first, last = first[has_inner], last[has_inner]
        sizes = last - first - 1
        starts = offsets(sizes)[:-1]
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        inner = (
            np.arange(len(segment_ids)) - starts[segment_ids] + first[segment_ids] + 1
        )
        errors[inner] = _distance_to_segment(
            positions[inner],
            positions[first[segment_ids]],
            positions[last[segment_ids]],
        )
        max_errors = np.maximum.reduceat(errors[inner], starts)
        candidates = np.where(
            errors[inner] == max_errors[segment_ids], inner, len(positions)
        )
        needs_split = max_errors > tolerance
        splits = np.minimum.reduceat(candidates, starts)[needs_split]
        keep_mask[splits], errors[splits] = True, 0
        first = np.append(first[needs_split], splits)
        last = np.append(splits, last[needs_split])
    return keep_mask, errors


def simplify(lines: DataFrame, tolerance: float) -> DataFrame:
    """Simplify lines to within ``tolerance``, preserving the endpoints of each member.

    Replaces ``parts`` and adds ``max_error``, the maximum deviation of any dropped position.
    """

    def simplify_batch(parts: pa.Array) -> pa.Array:
        flat = flatten_parts(parts)
        bounds = offsets(flat.positions_per_path)
        keep_mask, errors = _thin(flat.positions, bounds, tolerance)
        simplified = flat._replace(
            positions_per_path=np.diff(offsets(keep_mask)[bounds]),
            positions=flat.positions[keep_mask],
        )
        max_errors = np.maximum.reduceat(
            errors, bounds[offsets(flat.members_per_shape)[:-1]]
        )
        return pa.StructArray.from_arrays(
            [nest_parts(simplified), max_errors], ["parts", "error"]
        )

    simplify_udf = arrow_udf(simplify_batch, f"parts {PARTS_TYPE}, error double")
    return (
        lines.withColumn("_thin", simplify_udf("parts"))
        .withColumns({"parts": expr("_thin.parts"), "max_error": expr("_thin.error")})
        .drop("_thin")
    )
