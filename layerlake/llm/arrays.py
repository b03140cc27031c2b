"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def high_32_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of 64-bit hashes."""
    return (hashes >> 32).astype(np.uint32)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. A larger row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(positions_to_rows(offsets, offsets[start] + limit)))
        yield slice(start, stop)
        start = stop


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered += step
    return values


def window_min_positions(
    values: np.ndarray, width: int, allowed: np.ndarray
) -> np.ndarray:
    """Return the positions of the minima, including ties, in windows of ``width`` 32-bit values.

    Only windows that start at an ``allowed`` position are considered.
    """
    if len(values) < width:
        return np.empty(0, np.int64)
    values = values | 1
    minima = _sliding_reduce(np.minimum, values, width)
    minima = np.pad(minima * allowed[: len(minima)], width - 1)
    return np.flatnonzero(_sliding_reduce(np.maximum, minima, width) == values)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest where each node points to its component's smallest node."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def unpack(
    values: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Read strings or binaries as flat ``dtype`` values and offsets. Nulls become empty rows."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per row."""
    buffers = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_list_array(
    values: np.ndarray | pa.Array, row_ids: np.ndarray, row_count: int
) -> pa.Array:
    """Group values into one list per row. ``row_ids`` must be sorted in ascending order."""
    offsets = np.searchsorted(row_ids, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``unpack``, for token ids stored as lists or packed as little-endian 32-bit integers."""
    if not ids.type.num_fields:
        return unpack(ids, "<u4")
    flat = ids.flatten().fill_null(-1).to_numpy().astype("<u4")
    return flat, sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
