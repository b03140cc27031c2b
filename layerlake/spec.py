"""What a layer looks like in bronze and silver: its fields and the columns appended to them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

OBJECT_ID = "OBJECTID"
INGEST_FILE = "INGEST_FILE"
INGEST_TS = "INGEST_TS"

# Source fields that are never extracted. They match by exact, case-sensitive name.
IGNORED_FIELDS = (
    "X",
    "Y",
    "LONGITUDE",
    "LATITUDE",
    "AREA",
    "ASSET_TYPE",
    "Shape__Area",
    "Shape__Length",
)

# Case-sensitive substrings replaced in a field name, in this order, before it is upper-cased.
FIELD_RENAMES = (
    ("SIZE_", "SIZE"),
    ("CREATED_DATE", "CreationDate"),
    ("UPDATED_DATE", "EditDate"),
    ("CREATED_USER", "Creator"),
    ("UPDATED_USER", "Editor"),
)

# The silver type of each source field type.
SILVER_TYPES = {
    "String": "string",
    "GlobalID": "string",
    "GUID": "string",
    "OID": "int",
    "SmallInteger": "int",
    "Integer": "int",
    "BigInteger": "bigint",
    "Date": "timestamp_ntz",
    "Double": "decimal(38,8)",
    "Float": "decimal(12,6)",
    "Single": "decimal(12,6)",
    "Blob": "binary",
}

# The boundary layers that features are tagged with, in bronze column order.
ZONE_LAYERS = (
    "COUNCIL2021",
    "LEGISLATIVE2022",
    "CONGRESS2021",
    "PARKPOLICEBEAT",
    "AGRESERVE",
    "REGIONALSERVICECENTER",
    "CENSUSTRACT2020",
    "CENSUSTRACT2010",
)

# Parks are one more lookup layer, and the only one with nearest-neighbour columns.
PARK_LAYER = "GEOM_PARK_CODE"

# Silver widths of attributes. A String field of UNLIMITED_LENGTH or more is never cut.
UNLIMITED_LENGTH = 8000
GUID_WIDTH = 36
BLOB_WIDTH = 30

# Decimal places that silver keeps.
COORDINATE_PLACES = 8
MEASURE_PLACES = 4


@dataclass(frozen=True)
class DerivedColumn:
    """A column appended to spatial layers, with the width or decimal places it has in silver."""

    name: str
    type: DataType = StringType()
    width: int | None = None
    places: int | None = None


GEOMETRY_COLUMNS = (
    DerivedColumn("GEOMWKB", BinaryType()),
    DerivedColumn("GEOMWKT"),
    DerivedColumn("X", DoubleType(), places=COORDINATE_PLACES),
    DerivedColumn("Y", DoubleType(), places=COORDINATE_PLACES),
    DerivedColumn("LONGITUDE", DoubleType(), places=COORDINATE_PLACES),
    DerivedColumn("LATITUDE", DoubleType(), places=COORDINATE_PLACES),
    DerivedColumn("AREA", DoubleType(), places=MEASURE_PLACES),
    DerivedColumn("LENGTH", DoubleType(), places=MEASURE_PLACES),
    DerivedColumn("GEOMTYPE", width=30),
)


def zone_columns(zone_layers: Sequence[str] = ZONE_LAYERS) -> list[DerivedColumn]:
    """The code list, dominant code and per-code measures of each boundary layer."""
    widths = {"": 1020, "_DOMINANT": 255, "_AREAS": None}
    return [
        DerivedColumn(layer + suffix, width=width)
        for layer in zone_layers
        for suffix, width in widths.items()
    ]


def park_columns(layer: str = PARK_LAYER) -> list[DerivedColumn]:
    """The three lookup and three nearest-neighbour columns of the parks."""
    return [
        DerivedColumn(layer, width=150),
        DerivedColumn(f"{layer}_DOMINANT", width=30),
        DerivedColumn(f"{layer}_AREAS"),
        DerivedColumn(f"{layer}_NEAREST", width=30),
        DerivedColumn(f"{layer}_NEARESTDISTANCE", DoubleType(), places=MEASURE_PLACES),
        DerivedColumn(f"{layer}_NEARESTAREAS"),
    ]


def spatial_columns(zone_layers: Sequence[str] = ZONE_LAYERS) -> list[DerivedColumn]:
    """All geometry and lookup columns in bronze order: 39 with the default boundary layers."""
    return [*GEOMETRY_COLUMNS, *zone_columns(zone_layers), *park_columns()]


@dataclass(frozen=True)
class FieldSpec:
    """A source field under its bronze ``name``. ``silver_name`` is None if silver leaves it out.

    ``renamed_from`` is the source's name where bronze could not use that.
    """

    name: str
    type: str
    length: int | None
    silver_name: str | None
    renamed_from: str | None = None

    @property
    def source_name(self) -> str:
        return self.renamed_from or self.name

    @property
    def width(self) -> int | None:
        """The size at which silver cuts a value, if there is one."""
        if self.type == "String":
            return self.length if self.length < UNLIMITED_LENGTH else None
        return {"GUID": GUID_WIDTH, "GlobalID": GUID_WIDTH, "Blob": BLOB_WIDTH}.get(
            self.type
        )

    @property
    def numeric(self) -> bool:
        """Whether the text must be a number, as it must for dates too."""
        return SILVER_TYPES.get(self.type) not in (None, "string", "binary")


@dataclass(frozen=True)
class LayerSpec:
    """A validated layer. Its descriptor is read once; this then drives every stage.

    ``namesake`` is set if a layer that sorts before this one has its name in another case.
    """

    name: str
    spatial: bool
    fields: tuple[FieldSpec, ...]
    zone_layers: tuple[str, ...] = ZONE_LAYERS
    namesake: bool = False

    @property
    def table_name(self) -> str:
        """The name for its tables and silver folder, which ignore case."""
        return f"{self.name}_{self.name.encode().hex()}" if self.namesake else self.name

    @property
    def silver_fields(self) -> list[FieldSpec]:
        return [field for field in self.fields if field.silver_name]

    @property
    def key(self) -> str:
        """The bronze column that identifies an object."""
        return next(
            field.name for field in self.fields if field.silver_name == OBJECT_ID
        )

    @property
    def derived_columns(self) -> list[DerivedColumn]:
        return spatial_columns(self.zone_layers) if self.spatial else []

    @property
    def bronze_schema(self) -> StructType:
        """Attributes as text, then lineage, then the geometry and lookup columns."""
        texts = [*(field.name for field in self.fields), INGEST_FILE, INGEST_TS]
        return StructType(
            [StructField(name, StringType()) for name in texts]
            + [StructField(column.name, column.type) for column in self.derived_columns]
        )
