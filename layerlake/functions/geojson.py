"""Conversion between GeoJSON strings and *shapes*, the representation all spatial operators use.

A shape consists of two columns. ``geomtype`` is the GeoJSON type name. ``parts`` uses the same
nesting for every type: members, paths, positions and ordinates. A polygon's paths are its rings,
a line has one path, and a point has one path with one position. Both columns are null when the
geometry is invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from layerlake.functions.expressions import quoted, text_literal, with_once
from layerlake.functions.json_text import (
    is_valid_json_sql,
    is_valid_object_sql,
    parse_json_sql,
    parse_with_checksum_sql,
)

PARTS_TYPE = "array<array<array<array<double>>>>"

# 0 for points, 1 for lines, 2 for polygons.
DIMENSION_SQL = """
    CASE WHEN endswith(geomtype, 'Point') THEN 0
         WHEN endswith(geomtype, 'LineString') THEN 1
         WHEN endswith(geomtype, 'Polygon') THEN 2 END"""

# Maps each type to its coordinate nesting depth and the SQL template that normalizes it to parts.
_NESTING_BY_TYPE = {
    "Point": (1, "array(array(array({})))"),
    "LineString": (2, "array(array({}))"),
    "Polygon": (3, "array({})"),
    "MultiPoint": (2, "transform({}, position -> array(array(position)))"),
    "MultiLineString": (3, "transform({}, line -> array(line))"),
    "MultiPolygon": (4, "{}"),
}
_IS_KNOWN_TYPE_SQL = f"geomtype IN {tuple(_NESTING_BY_TYPE)}"


def twice_signed_area_sql(ring: str) -> str:
    """Return SQL for a ring's shoelace sum, which is positive for counter-clockwise rings."""
    x0, y0 = f"{ring}[0][0]", f"{ring}[0][1]"
    return f"""aggregate(sequence(1, size({ring}) - 2), 0d, (total, i) -> total
        + ({ring}[i][0] - {x0}) * ({ring}[i + 1][1] - {y0})
        - ({ring}[i + 1][0] - {x0}) * ({ring}[i][1] - {y0}))"""


def _positions_differ_sql(first: str, second: str) -> str:
    return f"({first}[0] != {second}[0] OR {first}[1] != {second}[1])"


def _is_valid_position_sql(p: str) -> str:
    return f"""(CASE size({p}) WHEN 2 THEN true WHEN 3 THEN {p}[2] IS NOT NULL ELSE false END
        AND abs(get({p}, 0) + get({p}, 1)) < double('inf'))"""


_HAS_VALID_NESTING_SQL = f"""coalesce(
    if(geomtype = 'Point', {_is_valid_position_sql("parts[0][0][0]")},
        size(parts) > 0 AND forall(parts, member ->
            size(member) > 0 AND forall(member, path ->
                size(path) > 0 AND forall(path, p -> {_is_valid_position_sql("p")})))),
    false)"""

# Error code for invalid parsed coordinates, or null if they are valid.
_GEOMETRY_ERROR_SQL = f"""
    CASE WHEN NOT {_HAS_VALID_NESTING_SQL} THEN 'bad_coordinates'
         WHEN endswith(geomtype, 'LineString') THEN
             CASE WHEN exists(parts, m -> NOT exists(m[0], p -> {_positions_differ_sql("p", "m[0][0]")}))
                  THEN 'too_short' END
         WHEN endswith(geomtype, 'Polygon') THEN
             CASE WHEN exists(flatten(parts), ring -> size(ring) < 4) THEN 'too_short'
                  WHEN exists(flatten(parts), ring -> {_positions_differ_sql("ring[0]", "element_at(ring, -1)")})
                  THEN 'open_ring' END
    END"""

# Warning code for a non-fatal issue in a valid shape, or null if there is none.
_GEOMETRY_WARNING_SQL = f"""
    CASE WHEN endswith(geomtype, 'Polygon') AND exists(parts, member ->
             size(filter(member, (ring, n) -> if(n = 0, 1, -1) * {twice_signed_area_sql("ring")} < 0))
             > 0) THEN 'wrong_winding'
         WHEN exists(flatten(parts), path ->
             size(filter(path, (p, n) -> n > 0 AND NOT {_positions_differ_sql("p", "path[n - 1]")})) > 0)
             THEN 'repeated_position' END"""


def _with_unvalidated_shape(df: DataFrame, json_sql: str) -> DataFrame:
    """Parse GeoJSON in two passes: first the type, then the coordinates with that type's schema."""
    typed_df = with_once(
        df, "_header", parse_with_checksum_sql(json_sql, "type: string")
    ).withColumn(
        "geomtype",
        expr(
            f"CASE WHEN {is_valid_object_sql('_header', json_sql)} THEN _header[0].type END"
        ),
    )
    branches = []
    for type_name, (depth, template) in _NESTING_BY_TYPE.items():
        schema = "coordinates " + "array<" * depth + "double" + ">" * depth
        coordinates_sql = f"{parse_json_sql(json_sql, schema)}.coordinates"
        branches.append(f"WHEN '{type_name}' THEN {template.format(coordinates_sql)}")
    return with_once(
        typed_df.drop("_header"), "parts", f"CASE geomtype {' '.join(branches)} END"
    )


def with_shape(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Replace a GeoJSON string column with ``geomtype`` and ``parts``, keeping all rows."""
    parsed_df = _with_unvalidated_shape(df, quoted(geometry))
    validated_df = with_once(parsed_df, "_usable", f"({_GEOMETRY_ERROR_SQL}) IS NULL")
    return validated_df.withColumns(
        {
            name: expr(f"CASE WHEN _usable THEN {name} END")
            for name in ("geomtype", "parts")
        }
    ).drop(geometry, "_usable")


def filter_usable_shapes(
    df: DataFrame, *base_types: str, geometry: str = "geometry"
) -> DataFrame:
    """Like ``with_shape``, but keep only rows with valid geometry.

    ``base_types`` restricts the result to any of Point, LineString and Polygon, including their
    Multi variants.
    """
    json_sql, type_filter = quoted(geometry), "true"
    if base_types:
        # Prefilter to avoid parsing JSON that has neither a requested type name nor an escape.
        substrings = map(text_literal, [*base_types, "\\"])
        df = df.filter(
            " OR ".join(
                f"contains({json_sql}, {substring})" for substring in substrings
            )
        )
        type_filter = " OR ".join(
            f"endswith(geomtype, {text_literal(base_type)})" for base_type in base_types
        )
    parsed_df = _with_unvalidated_shape(df, json_sql)
    return parsed_df.filter(
        f"({type_filter}) AND ({_GEOMETRY_ERROR_SQL}) IS NULL"
    ).drop(geometry)


def extract_points(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Keep rows with a valid Point and replace it with ``x`` and ``y``. Excludes MultiPoints."""
    points_df = filter_usable_shapes(df, "Point", geometry=geometry).filter(
        "geomtype = 'Point'"
    )
    return points_df.selectExpr(
        "*", "parts[0][0][0][0] AS x", "parts[0][0][0][1] AS y"
    ).drop("geomtype", "parts")


def with_geometry_problem(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add ``problem``, the geometry's first validation error or warning, and a ``usable`` flag."""
    json_sql = quoted(geometry)
    coordinates_sql = (
        parse_json_sql(json_sql, "coordinates array<string>") + ".coordinates"
    )
    error_sql = f"""
        CASE WHEN {json_sql} IS NULL THEN 'missing'
             WHEN ({_IS_KNOWN_TYPE_SQL}) IS NOT TRUE THEN if({is_valid_json_sql(json_sql)}, 'bad_type', 'not_json')
             ELSE {_GEOMETRY_ERROR_SQL} END"""
    problem_sql = f"""
        CASE WHEN _defect = 'bad_coordinates' THEN if(size({coordinates_sql}) = 0, 'empty', _defect)
             ELSE coalesce(_defect, {_GEOMETRY_WARNING_SQL}) END"""
    validated_df = with_once(
        _with_unvalidated_shape(df, json_sql), "_defect", error_sql
    )
    return (
        with_once(validated_df, "problem", problem_sql)
        .withColumn("usable", isnull("_defect"))
        .drop("geomtype", "parts", "_defect")
    )


def with_standard_winding(shapes: DataFrame) -> DataFrame:
    """Orient exterior rings counter-clockwise and holes clockwise, per RFC 7946."""
    oriented_sql = f"""transform(parts, member -> transform(member, (ring, n) ->
        if(({twice_signed_area_sql("ring")} > 0) = (n = 0), ring, reverse(ring))))"""
    return shapes.withColumn(
        "parts", expr(f"if({DIMENSION_SQL} = 2, {oriented_sql}, parts)")
    )


def to_geojson() -> Column:
    """Serialize a shape to a GeoJSON string."""
    return expr("""concat('{"type":"', geomtype, '","coordinates":', CASE geomtype
        WHEN 'Point' THEN to_json(parts[0][0][0])
        WHEN 'LineString' THEN to_json(parts[0][0])
        WHEN 'Polygon' THEN to_json(parts[0])
        WHEN 'MultiPoint' THEN to_json(flatten(flatten(parts)))
        WHEN 'MultiLineString' THEN to_json(flatten(parts))
        ELSE to_json(parts) END, '}')""")
