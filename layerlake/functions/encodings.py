"""Serialization of shapes as 2D WKT and little-endian WKB.

WKT is built with SQL functions. Spark has no function that returns the bytes of a double,
so WKB is encoded and decoded in batches with Arrow UDFs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from layerlake.functions.geojson import PARTS_TYPE
from layerlake.functions.nested import (
    FlatParts,
    flatten_parts,
    to_list_array,
    nest_parts,
    offsets,
)

# Geometry types ordered by WKB type code, starting at 1.
_WKB_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)
_POINT, _POLYGON, _MULTI_OFFSET = 1, 3, 3

# Enough optional decimal places to format any double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def _format_number_sql(value: str) -> str:
    return f"""if(abs({value}) >= 1e-3 AND abs({value}) < 1e7,
        string({value}), format_number({value}, '{_PLAIN_DECIMAL_FORMAT}'))"""


def _wkt_list_sql(array_sql: str, item_var: str, item_sql: str) -> str:
    return f"concat('(', array_join(transform({array_sql}, {item_var} -> {item_sql}), ', '), ')')"


def with_wkt(shapes: DataFrame, name: str = "geomwkt") -> DataFrame:
    """Add a WKT column whose coordinates round-trip exactly and avoid scientific notation."""
    position_sql = (
        f"concat({_format_number_sql('p[0]')}, ' ', {_format_number_sql('p[1]')})"
    )

    def member_wkt_sql(member: str) -> str:
        rings_sql = _wkt_list_sql(
            member, "ring", _wkt_list_sql("ring", "p", position_sql)
        )
        path_sql = _wkt_list_sql(f"{member}[0]", "p", position_sql)
        return f"if(endswith(geomtype, 'Polygon'), {rings_sql}, {path_sql})"

    body_sql = f"""if(startswith(geomtype, 'Multi'),
        {_wkt_list_sql("parts", "member", member_wkt_sql("member"))}, {member_wkt_sql("parts[0]")})"""
    return shapes.withColumn(name, expr(f"concat(upper(geomtype), ' ', {body_sql})"))


def _rows_to_binary(values: np.ndarray, byte_width: int) -> pa.Array:
    buffers = [None, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(byte_width), len(values), buffers).cast(
        pa.binary()
    )


def _concat_groups(
    items: pa.Array, sizes: np.ndarray, has_count: np.ndarray
) -> pa.Array:
    """Concatenate consecutive groups of items, prefixing the group size where ``has_count`` is set."""
    prefixes = pc.if_else(has_count, _rows_to_binary(sizes.astype("<u4"), 4), b"")
    return pc.binary_join_element_wise(
        prefixes, pc.binary_join(to_list_array(items, sizes), b""), b""
    )


def _prepend_wkb_header(bodies: pa.Array, codes: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(
        b"\x01", _rows_to_binary(codes.astype("<u4"), 4), bodies, b""
    )


def _encode_wkb(types: pa.Array, parts: pa.Array) -> pa.Array:
    flat = flatten_parts(parts)
    codes = pc.index_in(types, pa.array(_WKB_TYPES)).fill_null(0).to_numpy() + 1
    is_multi = codes > _MULTI_OFFSET
    member_codes = np.repeat(codes - is_multi * _MULTI_OFFSET, flat.members_per_shape)
    path_codes = np.repeat(member_codes, flat.paths_per_member)

    positions = _rows_to_binary(flat.positions.astype("<f8"), 16)
    paths = _concat_groups(positions, flat.positions_per_path, path_codes != _POINT)
    members = _concat_groups(paths, flat.paths_per_member, member_codes == _POLYGON)
    bodies = _concat_groups(
        _prepend_wkb_header(members, member_codes), flat.members_per_shape, is_multi
    )
    encoded = pc.if_else(is_multi, _prepend_wkb_header(bodies, codes), bodies)
    return pc.if_else(parts.is_valid(), encoded, pa.scalar(None, pa.binary()))


def with_wkb(shapes: DataFrame, name: str = "geomwkb") -> DataFrame:
    """Add a WKB column, preserving the order of members, rings and positions."""
    return shapes.withColumn(
        name, arrow_udf(_encode_wkb, "binary")("geomtype", "parts")
    )


class _WkbBatchReader:
    """Vectorized reader that tracks one byte cursor for each WKB value in a batch."""

    def __init__(self, encoded: pa.Array):
        values = encoded.cast(pa.large_binary()).fill_null(b"")
        _, value_offsets, data = values.buffers()
        value_offsets = np.frombuffer(
            value_offsets, np.int64, len(values) + 1, 8 * values.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)
        self.places = value_offsets[:-1].copy()
        self.ends = value_offsets[1:]

    def skip(self, rows: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
        """Advance the cursors of the given rows and return their previous byte offsets."""
        starts = self.places[rows]
        self.places[rows] += num_bytes
        if (self.places[rows] > self.ends[rows]).any():
            raise ValueError("The WKB is cut off.")
        return starts

    def values_at(self, byte_offsets: np.ndarray, dtype: str) -> np.ndarray:
        count = max(len(self.data) - np.dtype(dtype).itemsize + 1, 0)
        return np.ndarray(count, dtype, self.data, strides=(1,))[byte_offsets]

    def counts(self, rows: np.ndarray, has_count: np.ndarray) -> np.ndarray:
        """Read a count prefix for rows where ``has_count`` is set. Other rows default to 1."""
        counts = np.ones(len(rows), np.int64)
        counts[has_count] = self.values_at(self.skip(rows[has_count], 4), "<u4")
        return counts

    def codes(self, rows: np.ndarray) -> np.ndarray:
        starts = self.skip(rows, 5)
        codes = self.values_at(starts + 1, "<u4")
        if ((self.data[starts] != 1) | (codes < 1) | (codes > len(_WKB_TYPES))).any():
            raise ValueError(
                "Expected flat, little-endian WKB of points, lines or polygons."
            )
        return codes


def _sort_by_byte_offset(chunks: list[np.ndarray]) -> np.ndarray:
    """Merge per-iteration (offset, size) arrays and sort by offset to restore nesting order."""
    merged = np.hstack([np.empty((2, 0), np.int64), *chunks])
    return merged[:, np.argsort(merged[0])]


def _decode_wkb(encoded: pa.Array) -> pa.Array:
    reader = _WkbBatchReader(encoded)
    members = []
    paths = []
    codes, member_counts, paths_left = np.zeros((3, len(encoded)), np.int64)
    rows = np.flatnonzero(reader.places < reader.ends)
    codes[rows] = reader.codes(rows)
    is_multi = codes > _MULTI_OFFSET
    member_counts[rows] = reader.counts(rows, is_multi[rows])
    base_codes = codes - is_multi * _MULTI_OFFSET
    members_left = member_counts.copy()
    # Each iteration reads the next path from every value that still has one.
    while len(rows := rows[members_left[rows] + paths_left[rows] > 0]):
        new_member_rows = rows[paths_left[rows] == 0]
        reader.codes(new_member_rows[is_multi[new_member_rows]])
        paths_left[new_member_rows] = reader.counts(
            new_member_rows, base_codes[new_member_rows] == _POLYGON
        )
        members_left[new_member_rows] -= 1
        members.append(
            np.stack([reader.places[new_member_rows], paths_left[new_member_rows]])
        )
        path_rows = rows[paths_left[rows] > 0]
        sizes = reader.counts(path_rows, base_codes[path_rows] != _POINT)
        paths.append(np.stack([reader.skip(path_rows, 16 * sizes), sizes]))
        paths_left[path_rows] -= 1

    starts, sizes = _sort_by_byte_offset(paths)
    byte_offsets = np.repeat(starts - 16 * offsets(sizes)[:-1], sizes) + 16 * np.arange(
        sizes.sum()
    )
    positions = reader.values_at(byte_offsets[:, None] + [0, 8], "<f8")
    flat = FlatParts(member_counts, _sort_by_byte_offset(members)[1], sizes, positions)
    types = pa.array([None, *_WKB_TYPES]).take(codes)
    parts = pc.if_else(codes > 0, nest_parts(flat), None)
    return pa.StructArray.from_arrays([types, parts], ["geomtype", "parts"])


def with_shape_from_wkb(df: DataFrame, encoded: str = "geomwkb") -> DataFrame:
    """Replace a WKB column with the decoded ``geomtype`` and ``parts`` columns."""
    decode_udf = arrow_udf(_decode_wkb, f"geomtype string, parts {PARTS_TYPE}")
    decoded_df = df.withColumn("_shape", decode_udf(encoded))
    return decoded_df.select("*", "_shape.*").drop("_shape", encoded)
