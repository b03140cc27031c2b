"""Convert batches of shapes between nested Arrow lists and flat NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

ARROW_PARTS_TYPE = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


class FlatParts(NamedTuple):
    """A batch's positions without Z values, plus the list sizes at each nesting level."""

    members_per_shape: np.ndarray
    paths_per_member: np.ndarray
    positions_per_path: np.ndarray
    positions: np.ndarray


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to Arrow offsets: the start of each list, then the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes)), values)


def flatten_parts(parts: pa.Array) -> FlatParts:
    """Flatten a ``parts`` column. A null shape is treated as having no members."""
    sizes, values = [], parts
    for _ in range(4):
        sizes.append(values.value_lengths().fill_null(0).to_numpy())
        values = values.flatten()
    ordinates = values.to_numpy(zero_copy_only=False)
    starts = offsets(sizes.pop())[:-1]
    return FlatParts(
        *sizes, np.column_stack([ordinates[starts], ordinates[starts + 1]])
    )


def nest_parts(flat: FlatParts) -> pa.ListArray:
    """Rebuild a nested ``parts`` column from flat arrays."""
    nested = to_list_array(
        pa.array(flat.positions.ravel()), np.full(len(flat.positions), 2)
    )
    for sizes in (
        flat.positions_per_path,
        flat.paths_per_member,
        flat.members_per_shape,
    ):
        nested = to_list_array(nested, sizes)
    return nested
