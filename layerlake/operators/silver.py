"""Cast bronze strings to a layer's typed silver columns and report any data loss."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from layerlake.functions import casts
from layerlake.functions.expressions import column, quoted, text_literal
from layerlake.spec import (
    BLOB_WIDTH,
    COORDINATE_PLACES,
    GEOMETRY_COLUMNS,
    INGEST_FILE,
    INGEST_TS,
    MEASURE_PLACES,
    PARK_LAYER,
    ZONE_LAYERS,
    DerivedColumn,
    FieldSpec,
    LayerSpec,
    park_columns,
    zone_columns,
)

Converter = Callable[[Column], Column]

# Each pair appears in the opposite order in the silver and bronze schemas.
_SWAPPED_IN_SILVER = (("AREA", "LENGTH"), ("AGRESERVE", "REGIONALSERVICECENTER"))

_BAD_VALUES_TYPE = (
    "array<struct<column_name: string, raw_value: string, reason: string>>"
)

# Fits any bigint, with enough headroom to subtract two values without losing scale.
_HIGH_PRECISION_DECIMAL = "decimal(37,18)"


@dataclass(frozen=True)
class CastOptions:
    """Options for casting bronze strings to silver types.

    ``strict`` fails the job on values that can't be cast instead of returning null.
    ``keep_offset`` adds ``<NAME>_UTC_OFFSET`` after each date. ``exact_bigints``, ``strip_braces``
    and ``blob_width`` can be set to avoid the data loss of the default casts. ``converters``
    overrides the cast for any source type.
    """

    strict: bool = False
    time_zone: str = casts.LOCAL_TIME_ZONE
    keep_offset: bool = False
    exact_bigints: bool = False
    strip_braces: bool = False
    blob_width: int | None = BLOB_WIDTH
    converters: Mapping[str, Converter] = field(default_factory=dict)


def cast_field(field_spec: FieldSpec, options: CastOptions = CastOptions()) -> Column:
    """Cast a field's bronze column to its silver type."""

    def to_local_time(raw: Column) -> Column:
        return casts.utc_to_local(casts.epoch_ms_to_timestamp(raw), options.time_zone)

    converters: dict[str, Converter] = {
        "String": lambda raw: casts.cast_string(raw, field_spec.length),
        "GlobalID": lambda raw: casts.cast_guid(raw, options.strip_braces),
        "GUID": lambda raw: casts.cast_guid(raw, options.strip_braces),
        "OID": casts.cast_oid,
        "SmallInteger": casts.cast_int,
        "Integer": casts.cast_int,
        "BigInteger": lambda raw: casts.cast_bigint(raw, options.exact_bigints),
        "Date": to_local_time,
        "Double": casts.cast_decimal_wide,
        "Float": casts.cast_decimal_narrow,
        "Single": casts.cast_decimal_narrow,
        "Blob": lambda raw: casts.cast_blob(raw, options.blob_width),
        **options.converters,
    }
    raw = column(field_spec.name)
    converted = converters[field_spec.type](raw)
    return (
        casts.fail_on_cast_error(converted, raw, field_spec.name)
        if options.strict
        else converted
    )


def _fit_to_silver_types(columns: Sequence[DerivedColumn]) -> list[Column]:
    rounders = {
        COORDINATE_PLACES: casts.round_coordinate,
        MEASURE_PLACES: casts.round_measure,
    }

    def cast_derived(derived: DerivedColumn) -> Column:
        if derived.places is None:
            return casts.cast_string(column(derived.name), derived.width)
        return rounders[derived.places](column(derived.name))

    return [cast_derived(derived).alias(derived.name) for derived in columns]


def _to_silver_order(names: Sequence[str]) -> list[str]:
    swaps = dict(pair for pair in _SWAPPED_IN_SILVER if set(pair) <= set(names))
    swaps |= {second: first for first, second in swaps.items()}
    return [swaps.get(name, name) for name in names]


def geometry_projection() -> list[Column]:
    """Return the nine geometry columns: encodings unchanged, coordinates and measures rounded."""
    by_name = {derived.name: derived for derived in GEOMETRY_COLUMNS}
    return _fit_to_silver_types(
        [by_name[name] for name in _to_silver_order(list(by_name))]
    )


def zone_projection(zone_layers: Sequence[str] = ZONE_LAYERS) -> list[Column]:
    """Return the three lookup columns of each boundary layer, truncated to their silver widths."""
    return _fit_to_silver_types(zone_columns(_to_silver_order(zone_layers)))


def nearest_projection(layer: str = PARK_LAYER) -> list[Column]:
    """Return the six park columns, truncated to their silver widths, with the distance rounded."""
    return _fit_to_silver_types(park_columns(layer))


def typed_projection(
    bronze: DataFrame, spec: LayerSpec, options: CastOptions = CastOptions()
) -> DataFrame:
    """Select the silver columns: typed attributes, lineage, then geometry and lookups if spatial."""
    columns = []
    for field_spec in spec.silver_fields:
        columns.append(cast_field(field_spec, options).alias(field_spec.silver_name))
        if options.keep_offset and field_spec.type == "Date":
            timestamp = casts.epoch_ms_to_timestamp(column(field_spec.name))
            offset = casts.utc_offset_minutes(timestamp, options.time_zone)
            columns.append(offset.alias(f"{field_spec.silver_name}_UTC_OFFSET"))
    columns += _fit_to_silver_types(
        [DerivedColumn(INGEST_TS), DerivedColumn(INGEST_FILE)]
    )
    if spec.spatial:
        columns += (
            geometry_projection()
            + zone_projection(spec.zone_layers)
            + nearest_projection()
        )
    return bronze.select(*columns)


def with_bad_values(bronze: DataFrame, spec: LayerSpec) -> DataFrame:
    """Add ``bad_values``: the ``column_name``, ``raw_value`` and ``reason`` of each failed cast."""
    failures = []
    for field_spec in spec.silver_fields:
        if field_spec.numeric:
            raw = column(field_spec.name)
            reason = when(casts.is_number(raw), "out_of_range").otherwise(
                "not_a_number"
            )
            failure = struct(lit(field_spec.name.lower()), raw.alias("text"), reason)
            failures.append(
                when(isnotnull(raw), when(isnull(cast_field(field_spec)), failure))
            )
    failure_array = array(*failures).cast(_BAD_VALUES_TYPE)
    return bronze.withColumn("bad_values", array_compact(failure_array))


def conversion_loss_report(bronze: DataFrame, spec: LayerSpec) -> DataFrame:
    """Count the values ``converted`` and ``altered`` by casting, per numeric or date column.

    Casts drop fractions, decimal places, milliseconds and the last digits of big integers.
    ``greatest_loss`` is the largest such change, in the source's unit and to 18 decimal places.
    """
    losses = []
    for field_spec in spec.silver_fields:
        if field_spec.numeric:
            raw = column(field_spec.name)
            converted = cast_field(field_spec)
            if field_spec.type == "Date":
                converted = unix_millis(casts.epoch_ms_to_timestamp(raw))
            loss = F.abs(
                raw.try_cast(_HIGH_PRECISION_DECIMAL)
                - converted.try_cast(_HIGH_PRECISION_DECIMAL)
            )
            if field_spec.type == "Double":
                # The integer part is always preserved, but may overflow a decimal with scale 18.
                fraction = casts.fractional_part(raw).try_cast(_HIGH_PRECISION_DECIMAL)
                rounding_error = F.abs(fraction - F.round(fraction, 8))
                loss = when(F.abs(converted) > 1, rounding_error).otherwise(loss)
            losses.append(
                when(isnotnull(converted), zeroifnull(loss)).alias(
                    field_spec.name.lower()
                )
            )
    return (
        bronze.select(*losses)
        .unpivot([], None, "column_name", "loss")
        .groupBy("column_name")
        .agg(
            expr("count(loss) AS converted"),
            expr("count_if(loss > 0) AS altered"),
            expr("double(max(loss)) AS greatest_loss"),
        )
    )


def truncation_report(bronze: DataFrame, spec: LayerSpec) -> DataFrame:
    """Report truncation for each column that has a silver ``width``.

    ``filled`` counts non-null values, ``cut`` counts truncated values, and ``longest`` is the
    maximum length before truncation.
    """
    blob_columns = {
        field_spec.name for field_spec in spec.fields if field_spec.type == "Blob"
    }
    stats_exprs = []
    for col_spec in [*spec.silver_fields, *spec.derived_columns]:
        if col_spec.width is not None:
            length = f"{'octet_length' if col_spec.name in blob_columns else 'length'}({quoted(col_spec.name)})"
            stats_exprs.append(f"""struct(
                {text_literal(col_spec.name.lower())} AS column_name, {col_spec.width} AS width,
                count({length}) AS filled, count_if({length} > {col_spec.width}) AS cut,
                max({length}) AS longest)""")
    return bronze.selectExpr(f"array({', '.join(stats_exprs)}) AS found").selectExpr(
        "inline(found)"
    )
