"""Map projections between longitude/latitude and the planar coordinates used for all measures.

The Lambert formulas follow Snyder, *Map Projections: A Working Manual* (1987), chapter 15,
written in terms of the isometric latitude.
"""

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import double_literal, with_once


class Projection(Protocol):
    """Forward and inverse transforms, each taking and returning a pair of SQL expressions."""

    def forward(self, longitude: str, latitude: str) -> tuple[str, str]: ...

    def inverse(self, x: str, y: str) -> tuple[str, str]: ...


class IdentityProjection:
    """No-op projection for layers whose coordinates are already planar."""

    def forward(self, longitude: str, latitude: str) -> tuple[str, str]:
        return longitude, latitude

    def inverse(self, x: str, y: str) -> tuple[str, str]:
        return x, y


@dataclass(frozen=True)
class LambertConformalConic:
    """A conic projection with two distinct standard parallels, on the GRS80 ellipsoid by default.

    Angles are in degrees. False easting and northing are in projected units.
    """

    parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    metres_per_unit: float = 1.0
    semi_major_metres: float = 6378137.0
    inverse_flattening: float = 298.257222101

    def _constants(self) -> tuple[float, float, float, float]:
        """Return the eccentricity, cone constant, and cone radii at the equator and the origin."""
        flattening = 1 / self.inverse_flattening
        e = math.sqrt(flattening * (2 - flattening))

        def isometric_latitude(latitude: float) -> float:
            return math.atanh(math.sin(latitude)) - e * math.atanh(
                e * math.sin(latitude)
            )

        def parallel_radius(latitude: float) -> float:
            return math.cos(latitude) / math.sqrt(1 - (e * math.sin(latitude)) ** 2)

        lat1, lat2 = map(math.radians, self.parallels)
        cone_constant = math.log(parallel_radius(lat1) / parallel_radius(lat2))
        cone_constant /= isometric_latitude(lat2) - isometric_latitude(lat1)
        equator_radius = (
            self.semi_major_metres
            / self.metres_per_unit
            * parallel_radius(lat1)
            / cone_constant
        )
        equator_radius *= math.exp(cone_constant * isometric_latitude(lat1))
        origin_radius = equator_radius * math.exp(
            -cone_constant * isometric_latitude(math.radians(self.origin_latitude))
        )
        return e, cone_constant, equator_radius, origin_radius

    def forward(self, longitude: str, latitude: str) -> tuple[str, str]:
        """Project degrees to planar coordinates. A latitude at or beyond a pole yields null."""
        e, cone_constant, equator_radius, origin_radius = map(
            double_literal, self._constants()
        )
        sin_lat = f"sin(radians({latitude}))"
        radius = f"""CASE WHEN abs({latitude}) < 90
            THEN {equator_radius} * exp(-{cone_constant} * (atanh({sin_lat}) - {e} * atanh({e} * {sin_lat}))) END"""
        angle = f"{cone_constant} * radians({longitude} - {double_literal(self.origin_longitude)})"
        return (
            f"{double_literal(self.false_easting)} + {radius} * sin({angle})",
            f"{double_literal(self.false_northing)} + {origin_radius} - {radius} * cos({angle})",
        )

    def inverse(self, x: str, y: str) -> tuple[str, str]:
        """Convert planar coordinates to longitude and latitude in degrees."""
        e, cone_constant, equator_radius, origin_radius = map(
            double_literal, self._constants()
        )
        east = f"(({x} - {double_literal(self.false_easting)}) / {equator_radius})"
        south = f"(({origin_radius} + {double_literal(self.false_northing)} - {y}) / {equator_radius})"
        isometric_lat = f"(-ln(hypot({east}, {south})) / {cone_constant})"
        # Each step of this fixed-point iteration gains more than two digits of precision.
        spherical_isometric_lat = isometric_lat
        for _ in range(7):
            spherical_isometric_lat = f"({isometric_lat} + {e} * atanh({e} * tanh({spherical_isometric_lat})))"
        return (
            f"{double_literal(self.origin_longitude)} + degrees(atan2({east}, {south}) / {cone_constant})",
            f"degrees(atan(sinh({spherical_isometric_lat})))",
        )


# The agency's projected coordinate system, in international feet.
AGENCY_PROJECTION = LambertConformalConic(
    parallels=(36, 41),
    origin_latitude=35,
    origin_longitude=-80,
    false_easting=2_000_000,
    metres_per_unit=0.3048,
)


def _transform_positions_sql(x_sql: str, y_sql: str) -> str:
    """Return SQL that maps each position ``p`` in ``parts`` to ``[x_sql, y_sql]``."""
    return f"""transform(parts, member -> transform(member, path ->
        transform(path, p -> array({x_sql}, {y_sql}))))"""


def project_to_plane(
    shapes: DataFrame, projection: Projection = AGENCY_PROJECTION
) -> DataFrame:
    """Project every position. ``parts`` becomes null if any position cannot be projected."""
    projected_sql = _transform_positions_sql(*projection.forward("p[0]", "p[1]"))
    all_finite_sql = (
        "forall(flatten(flatten(_planar)), p -> abs(p[0] + p[1]) < double('inf'))"
    )
    return (
        with_once(shapes, "_planar", projected_sql)
        .withColumn("parts", expr(f"CASE WHEN {all_finite_sql} THEN _planar END"))
        .drop("_planar")
    )


def unproject_to_degrees(
    shapes: DataFrame, projection: Projection = AGENCY_PROJECTION
) -> DataFrame:
    """Convert planar positions to longitude and latitude, to 9 decimal places (about 0.1 mm)."""
    rounded_angles = (
        f"rint(({angle}) * 1e9) / 1e9" for angle in projection.inverse("p[0]", "p[1]")
    )
    return shapes.withColumn("parts", expr(_transform_positions_sql(*rounded_angles)))


def with_lonlat(df: DataFrame, projection: Projection = AGENCY_PROJECTION) -> DataFrame:
    """Add ``longitude`` and ``latitude`` in degrees, computed from the planar ``x`` and ``y``."""
    longitude, latitude = projection.inverse("x", "y")
    return df.selectExpr("*", f"{longitude} AS longitude", f"{latitude} AS latitude")
