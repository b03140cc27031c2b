"""Brute-force reference implementations of the descriptor, page and publishing jobs.

Each job processes one value at a time and produces rows as tuples.
"""

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from zoneinfo import ZoneInfo

from tests.brute_force import shapes
from tests.brute_force.spatial_jobs import ZONE_LAYERS, build_spatial_lookup
from tests.brute_force.tables import get_current_rows, group_by

IGNORED_FIELDS = (
    "X Y LONGITUDE LATITUDE AREA ASSET_TYPE Shape__Area Shape__Length".split()
)
FIELD_RENAMES = {
    "SIZE_": "SIZE",
    "CREATED_DATE": "CreationDate",
    "UPDATED_DATE": "EditDate",
    "CREATED_USER": "Creator",
    "UPDATED_USER": "Editor",
}
TEXT_TYPES = {
    "String": "string",
    "GlobalID": "string",
    "GUID": "string",
    "Blob": "binary",
}
NUMBER_TYPES = {
    **dict.fromkeys(["OID", "SmallInteger", "Integer"], "int"),
    **dict.fromkeys(["Float", "Single"], "decimal(12,6)"),
    **{"BigInteger": "bigint", "Date": "timestamp_ntz", "Double": "decimal(38,8)"},
}
PARK_COLUMN = "geom_park_code"
DERIVED_COLUMNS = [
    *"geomwkb geomwkt x y longitude latitude area length geomtype".split(),
    *(
        name.lower() + suffix
        for name in [*ZONE_LAYERS, PARK_COLUMN]
        for suffix in ("", "_dominant", "_areas")
    ),
    *(f"{PARK_COLUMN}_nearest{suffix}" for suffix in ("", "distance", "areas")),
]
DERIVED_WIDTHS = {
    **{name.lower(): 1020 for name in ZONE_LAYERS},
    **{f"{name.lower()}_dominant": 255 for name in ZONE_LAYERS},
    **{
        PARK_COLUMN: 150,
        f"{PARK_COLUMN}_dominant": 30,
        f"{PARK_COLUMN}_nearest": 30,
        "geomtype": 30,
    },
}
HISTORY_TABLES = {"ParkAssets": "bronze_assets", "Inspections": "bronze_inspections"}


class JsonNumber(str):
    """A JSON number stored as its original source text."""


def is_number(text):
    return bool(
        re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
    )


def _round_half_up(text, scale):
    return Decimal(text).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=99)
    )


def cast_value(text, field):
    field_type = field["kind"]
    if text is None:
        return None
    if field_type == "Blob":
        return text.encode()[:30].ljust(30, b"\0")
    if field_type in TEXT_TYPES:
        return text[: field["width"]].ljust(0 if field_type == "String" else 36)
    if (
        not is_number(text)
        or abs(float(text)) > 1e40
        or (field_type == "OID" and set(text) & set(".eE"))
    ):
        return None
    if field_type in ("Double", "Float", "Single"):
        scale, limit = (8, 10**30) if field_type == "Double" else (6, 10**6)
        return (
            value if (value := _round_half_up(text, scale)).copy_abs() < limit else None
        )
    if field_type == "Date":
        seconds = int(float(text) / 1000)
        if not -6847804800 <= seconds <= 253402300799:
            return None
        utc_time = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
        return utc_time.astimezone(ZoneInfo("America/New_York")).replace(tzinfo=None)
    limit = 2**63 if field_type == "BigInteger" else 2**31
    return value if -limit <= (value := int(float(text))) < limit else None


class Layer:
    def __init__(self, row):
        self.name, self.url = row["layer"], row["url"]
        descriptor = shapes.parse_strict_json(row["descriptor_json"])
        self.readable = isinstance(descriptor, dict) and isinstance(
            descriptor.get("fields"), list
        )
        self.spatial = (
            descriptor.get("type") == "Feature Layer" if self.readable else None
        )
        self.fields = (
            list(map(self._field, descriptor["fields"])) if self.readable else []
        )
        self.bronze = [
            field for field in self.fields if field["name"] not in IGNORED_FIELDS
        ]
        self.silver = [field for field in self.fields if field["silver_name"]]
        self.by_silver_name = {field["silver_name"]: field for field in self.silver}

    @staticmethod
    def _field(field):
        field_type = field["type"].removeprefix("esriFieldType")
        name = field["name"]
        for old, new in FIELD_RENAMES.items():
            name = name.replace(old, new)
        in_silver = field["name"] not in IGNORED_FIELDS and field_type != "Geometry"
        length = field.get("length")
        string_width = length if length is not None and length < 8000 else None
        return {
            **field,
            "kind": field_type,
            "silver_name": name.upper() if in_silver else None,
            "silver_type": (
                (TEXT_TYPES | NUMBER_TYPES).get(field_type) if in_silver else None
            ),
            "width": {
                "String": string_width,
                "GUID": 36,
                "GlobalID": 36,
                "Blob": 30,
            }.get(field_type),
        }

    @property
    def problem(self):
        columns = [field["silver_name"] for field in self.silver] + [
            "INGEST_TS",
            "INGEST_FILE",
        ]
        columns += map(str.upper, DERIVED_COLUMNS if self.spatial else [])
        unsized_strings = [
            f for f in self.silver if f["kind"] == "String" and f.get("length") is None
        ]
        checks = {
            "unreadable": not self.readable,
            "no_fields": not self.silver,
            "bad_type": unsized_strings
            or not all(field["silver_type"] for field in self.silver),
            "name_clash": len(set(columns)) < len(columns),
            "no_key": "OBJECTID" not in columns,
        }
        return next((error for error, failed in checks.items() if failed), None)

    def typed(self, row, columns):
        fields = (self.by_silver_name.get(name) for name in columns.split())
        return [field and cast_value(row[field["name"]], field) for field in fields]


def layers(tables):
    return {row["layer"]: Layer(row) for row in tables.rows("layer_descriptors")}


def pages(tables):
    for row in tables.rows("extract_files"):
        payload = shapes.parse_strict_json(
            row["body"], parse_float=JsonNumber, parse_int=JsonNumber
        )
        is_readable = isinstance(payload, dict) and isinstance(
            payload.get("features"), list
        )
        yield {
            **row,
            "value": payload,
            "features": payload["features"] if is_readable else None,
        }


def iter_page_features(tables):
    for page in pages(tables):
        for ordinal, feature in enumerate(page["features"] or [], 1):
            yield page, ordinal, feature.get("properties") or {}, feature.get(
                "geometry"
            )


def json_text(value):
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items())
            + "}"
        )
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def to_text(value):
    return value if value is None or isinstance(value, str) else json_text(value)


def bronze_rows(tables):
    """Return the bronze rows of each layer that passes validation, keyed by layer."""
    valid_layers = {
        name: layer for name, layer in layers(tables).items() if not layer.problem
    }
    rows_by_layer = {layer: [] for layer in valid_layers.values()}
    for page, _, properties, geometry in iter_page_features(tables):
        if layer := valid_layers.get(page["layer"]):
            row = {
                field["name"]: to_text(properties.get(field["name"]))
                for field in layer.bronze
            }
            lineage = {"ingest_file": page["file_path"], "ingest_ts": page["ingest_ts"]}
            key = row[layer.by_silver_name["OBJECTID"]["name"]]
            rows_by_layer[layer].append(
                {**row, **lineage, "objectid": key, "geometry": json_text(geometry)}
            )
    return rows_by_layer


def get_bronze_layer(tables, name):
    return next(item for item in bronze_rows(tables).items() if item[0].name == name)


def add_spatial_columns(tables, rows):
    spatial_lookup = build_spatial_lookup(tables)
    for geometry, geometry_rows in group_by(rows, lambda row: row["geometry"]).items():
        values = [None] * 39
        if shape := shapes.parse_geojson(geometry):
            projected = shape.mapped(shapes.project)
            centroid_coords = (
                *projected.centroid,
                *shapes.unproject(*projected.centroid),
            )
            measures = (projected.area, projected.length)
            values = [
                shape.wkb,
                shape,
                *centroid_coords,
                *measures,
                shape.kind,
                *spatial_lookup(projected),
            ]
        yield from (row | dict(zip(DERIVED_COLUMNS, values)) for row in geometry_rows)


def truncate_to_width(row, column):
    value = row[column]
    if isinstance(value, float) and abs(value) < 1e300:
        return float(
            _round_half_up(
                repr(value), 8 if column in ("x", "y", "longitude", "latitude") else 4
            )
        )
    return value[: DERIVED_WIDTHS.get(column)] if isinstance(value, str) else value


def get_current_layer_rows(tables, name):
    """Return a layer and its current rows, with attributes also keyed by their source field names."""
    layer = layers(tables)[name]
    rows = get_current_rows(tables.rows(HISTORY_TABLES[name]))
    return layer, [
        row | {f["name"]: row[f["name"].lower()] for f in layer.bronze} for row in rows
    ]


def field_catalog(tables):
    for layer in layers(tables).values():
        for ordinal, field in enumerate(layer.fields, 1):
            source_info = (
                field["name"],
                field["kind"],
                field.get("length"),
                field["name"] not in IGNORED_FIELDS,
            )
            silver_info = field["silver_name"], field["silver_type"]
            yield layer.name, ordinal, layer.spatial, *source_info, *silver_info


def plan_layer_refresh(tables):
    for name, layer in layers(tables).items():
        scheme, _, host, path = layer.url.split("/", 3)
        targets = (
            f"B_GIS_{name.upper()}",
            f"S_GIS_{name.upper()}",
            f"silver/gis-{name.lower()}",
        )
        fields = (
            ", ".join(field["name"] for field in layer.bronze)
            if layer.readable
            else None
        )
        url_parts = f"{scheme}//{host}", path
        yield name, *url_parts, f"gis-raw/{name}", *targets, fields, layer.spatial, layer.problem


def stage_extracts(tables):
    layers_by_name = layers(tables)
    for page, ordinal, properties, geometry in iter_page_features(tables):
        if (layer := layers_by_name.get(page["layer"])) and layer.readable:
            values = [to_text(properties.get(field["name"])) for field in layer.bronze]
            geometry_type = (
                geometry.get("type")
                if layer.spatial and isinstance(geometry, dict)
                else None
            )
            yield page["file_path"], ordinal, layer.name, page[
                "ingest_ts"
            ], values, geometry_type


def _infer_json_type(value):
    if isinstance(value, JsonNumber):
        return "integer" if Decimal(value) == Decimal(value).to_integral() else "double"
    return {str: "string", bool: "boolean", list: "array", dict: "object"}[type(value)]


def infer_extract_schema(tables):
    observations = [
        (page["layer"], name, page["ingest_ts"], value)
        for page, _, properties, _ in iter_page_features(tables)
        for name, value in properties.items()
    ]
    for key, entries in group_by(observations, lambda entry: entry[:2]).items():
        _, _, timestamps, values = zip(*entries)
        json_types = {
            _infer_json_type(value) for value in values if value is not None
        } or {"null"}
        widened_type = "double" if json_types == {"integer", "double"} else "string"
        inferred_type = json_types.pop() if len(json_types) == 1 else widened_type
        yield *key, inferred_type, len(values), values.count(None), min(
            timestamps
        ), max(timestamps)


def schema_drift(tables):
    layers_by_name = layers(tables)
    drift_counts = Counter()
    feature_counts = Counter()
    for page, _, properties, _ in iter_page_features(tables):
        if not ((layer := layers_by_name.get(page["layer"])) and layer.readable):
            continue
        extract_key = layer.name, page["ingest_ts"]
        field_types = {field["name"]: field["kind"] for field in layer.fields}
        feature_counts[extract_key] += 1
        drift_counts.update(
            (*extract_key, name, "missing")
            for name in field_types
            if name not in properties
        )
        for name, value in properties.items():
            if name not in field_types:
                drift_counts[*extract_key, name, "undeclared"] += 1
            elif value is not None and field_types[name] in TEXT_TYPES | NUMBER_TYPES:
                if type(value) is not (
                    str if field_types[name] in TEXT_TYPES else JsonNumber
                ):
                    drift_counts[*extract_key, name, "wrong_type"] += 1
    return [
        (*key, count, feature_counts[key[:2]]) for key, count in drift_counts.items()
    ]


def landed_file_audit(tables):
    duplicate_groups = group_by(
        pages(tables), lambda page: (page["layer"], page["ingest_ts"], page["body"])
    )
    for duplicates in duplicate_groups.values():
        canonical_path = min(page["file_path"] for page in duplicates)
        for page in duplicates:
            body = page["body"] or ""
            payload = page["value"]
            is_readable = page["features"] is not None
            checks = {
                "blank": not body.strip(),
                "not_json": payload is shapes.INVALID_JSON,
                "ok": is_readable,
                "service_error": isinstance(payload, dict) and "error" in payload,
                "not_collection": True,
            }
            yield (
                page["file_path"],
                next(status for status, matches in checks.items() if matches),
                len(page["features"]) if is_readable else None,
                len(body.encode()),
                page["landed_at"]
                > datetime.fromisoformat(page["ingest_ts"]) + timedelta(hours=1),
                (
                    canonical_path
                    if is_readable and canonical_path != page["file_path"]
                    else None
                ),
            )


def stream_landing_sessions(tables):
    for key, files in group_by(
        pages(tables), lambda p: (p["layer"], p["ingest_ts"])
    ).items():
        sessions = []
        for page in sorted(files, key=lambda page: page["landed_at"]):
            if not sessions or page["landed_at"] - sessions[-1][-1][0] > timedelta(
                minutes=10
            ):
                sessions.append([])
            sessions[-1].append((page["landed_at"], page["features"]))
        for timestamps, feature_lists in (zip(*session) for session in sessions):
            feature_count = sum(len(features or []) for features in feature_lists)
            yield *key, timestamps[0], timestamps[-1], len(
                timestamps
            ), feature_lists.count(None), feature_count


def ingest_table_layer(tables):
    layer, rows = get_bronze_layer(tables, "PondCounts")
    columns = [*(field["name"] for field in layer.bronze), "ingest_file", "ingest_ts"]
    return [tuple(row[column] for column in columns) for row in rows]


def ingest_spatial_layers(tables):
    columns = ["objectid", "ingest_file", "ingest_ts", *DERIVED_COLUMNS]
    for layer, rows in bronze_rows(tables).items():
        for row in add_spatial_columns(tables, rows) if layer.spatial and rows else []:
            yield layer.name, *(row[column] for column in columns)


def stream_ingest_bronze(tables):
    columns = f"""objectid STATUS ingest_file ingest_ts geomtype length
        censustract2020 censustract2020_dominant {PARK_COLUMN} {PARK_COLUMN}_nearest""".split()
    for row in add_spatial_columns(tables, get_bronze_layer(tables, "Footpaths")[1]):
        yield tuple(row[column] for column in columns)


def refresh_spatial_layer(tables):
    layer, rows = get_bronze_layer(tables, "Lawns")
    typed_columns = "OBJECTID STATUS PARK_CODE GISOBJID SIZE GLOBALID DESCRIPTION EDITDATE MOW_HEIGHT"
    extra_columns = f"""ingest_ts ingest_file x y longitude latitude length area geomtype
        council2021 council2021_dominant censustract2020 censustract2020_dominant
        {PARK_COLUMN} {PARK_COLUMN}_dominant {PARK_COLUMN}_nearest {PARK_COLUMN}_nearestdistance""".split()
    for row in add_spatial_columns(tables, get_current_rows(rows)):
        yield *layer.typed(row, typed_columns), *(
            truncate_to_width(row, column) for column in extra_columns
        )


def refresh_all_layers(tables):
    layers_by_name = layers(tables)
    files_by_layer = group_by(pages(tables), lambda page: page["layer"])
    rows_by_layer = {layer.name: rows for layer, rows in bronze_rows(tables).items()}
    for name in {*layers_by_name, *files_by_layer}:
        rows = rows_by_layer.get(name, [])
        status = (
            "published" if rows else "no_data" if name in rows_by_layer else "rejected"
        )
        unreadable_count = sum(
            page["features"] is None for page in files_by_layer[name]
        )
        latest_ingest_ts = max((row["ingest_ts"] for row in rows), default=None)
        counts = (
            len(files_by_layer[name]),
            unreadable_count,
            len(rows),
            len(get_current_rows(rows)),
        )
        yield name, (
            status if name in layers_by_name else "unknown_layer"
        ), *counts, latest_ingest_ts


def _to_local_time_and_offset(text, field):
    if (local_time := cast_value(text, field)) is None:
        return None, None
    utc_time = datetime(1970, 1, 1) + timedelta(seconds=int(float(text) / 1000))
    return local_time, int((local_time - utc_time) / timedelta(minutes=1))


def refresh_configured_layers(tables):
    filters = {
        "Fountains": lambda row: row["STATUS"] == "Active",
        "Lawns": lambda row: (cast_value(row["SIZE_"], {"kind": "Double"}) or 0) >= 10,
        "Footpaths": lambda row: True,
    }
    columns = f"ingest_ts ingest_file council2021_dominant censustract2020 {PARK_COLUMN}_nearest".split()
    for name, predicate in filters.items():
        rows = list(filter(predicate, get_bronze_layer(tables, name)[1]))
        for row in add_spatial_columns(tables, get_current_rows(rows)):
            created, edited = (
                _to_local_time_and_offset(row[field], {"kind": "Date"})
                for field in ("CREATED_DATE", "UPDATED_DATE")
            )
            matched_zones = [
                zone
                for zone in ZONE_LAYERS
                if zone != "AGRESERVE" and row[zone.lower()]
            ]
            values = (
                *(truncate_to_width(row, column) for column in columns),
                ",".join(sorted(matched_zones)) or None,
            )
            yield name, int(row["objectid"]), *created, *edited, *values, len(rows)


def survey_species_totals(tables):
    def iter_species_rows(name, columns):
        layer, rows = get_bronze_layer(tables, name)
        for row in get_current_rows(rows):
            if row["objectid"] is not None:
                species, *values = layer.typed(row, columns)
                yield (species or "").strip(" ").lower() or None, *values

    taxa_by_species = group_by(
        iter_species_rows("TaxaList", "SPECIES OBJECTID GROUP"), lambda row: row[0]
    )
    survey_rows = iter_species_rows("PondCounts", "SPECIES CREATED_DATE TALLY")
    for (species, year), rows in group_by(
        survey_rows, lambda r: (r[0], r[1] and r[1].year)
    ).items():
        taxon = min(taxa_by_species[species] if species else [], default=[None] * 3)[1:]
        tallies = [tally for *_, tally in rows if tally is not None]
        totals = len(rows), len(rows) - len(tallies), sum(tallies) if tallies else None
        yield species, year, *taxon, *totals


def expire_bronze_history(tables):
    extracts = group_by(tables.rows("bronze_assets"), lambda row: row["ingest_ts"])
    timestamps = sorted(extracts, key=lambda ts: ts or "")
    latest_by_quarter = {
        (ts[:4], (int(ts[5:7]) + 2) // 3): ts for ts in timestamps if ts
    }
    retained = dict.fromkeys(latest_by_quarter.values(), "quarterly") | dict.fromkeys(
        timestamps[-2:], "recent"
    )
    retained_ids = {row["objectid"] for ts in retained for row in extracts[ts]}
    for ts, rows in extracts.items():
        row_counts = (len(rows), 0) if ts in retained else (0, len(rows))
        expired_ids = {row["objectid"] for row in rows} - retained_ids
        yield ts, retained.get(ts, "archived"), *row_counts, len(expired_ids)


def unified_asset_table(tables):
    common_columns = (
        "OBJECTID STATUS CATEGORY PARK_CODE GISOBJID MATERIAL SIZE GLOBALID EDITDATE"
    )
    landed_layers = [
        item for item in bronze_rows(tables).items() if item[0].name != "ParkAssets"
    ]
    for layer, rows in [get_current_layer_rows(tables, "ParkAssets"), *landed_layers]:
        for row in get_current_rows(rows) if layer.spatial else []:
            yield layer.name, *layer.typed(row, common_columns), row["ingest_ts"]


def publish_silver_spatial(tables):
    layer, rows = get_current_layer_rows(tables, "ParkAssets")
    # The silver column order swaps area with length, and the reserve with the service centre columns.
    column_order = [
        *range(6),
        7,
        6,
        *range(8, 21),
        24,
        25,
        26,
        21,
        22,
        23,
        *range(27, 39),
    ]
    for row in rows:
        derived_values = [
            truncate_to_width(row, DERIVED_COLUMNS[i]) for i in column_order
        ]
        typed_values = layer.typed(row, " ".join(layer.by_silver_name))
        yield *typed_values, row["ingest_ts"], row["ingest_file"], *derived_values


def quarantine_bad_values(tables):
    for layer, rows in (
        get_current_layer_rows(tables, name) for name in HISTORY_TABLES
    ):
        for row, field in ((row, field) for row in rows for field in layer.silver):
            if (text := row[field["name"]]) is not None and cast_value(
                text, field
            ) is None:
                reason = "out_of_range" if is_number(text) else "not_a_number"
                error_details = field["name"].lower(), text, reason
                yield layer.name, row["objectid"], *error_details, row["ingest_file"]


def truncation_audit(tables):
    for layer, rows in (
        get_current_layer_rows(tables, name) for name in HISTORY_TABLES
    ):
        widths = {
            field["name"].lower(): field["width"]
            for field in layer.silver
            if field["width"]
        }
        for column, width in (
            widths | (DERIVED_WIDTHS if layer.spatial else {})
        ).items():
            values = [row[column] for row in rows if row[column] is not None]
            lengths = [
                len(text.encode() if column == "signature" else text) for text in values
            ]
            truncated_count = sum(length > width for length in lengths)
            yield layer.name, column, width, len(lengths), truncated_count, max(
                lengths, default=None
            )


def conversion_loss_audit(tables):
    def compute_loss(text, field):
        converted = (
            int(float(text) / 1000) * 1000
            if field["kind"] == "Date"
            else cast_value(text, field)
        )
        return abs(Context(prec=99).subtract(Decimal(text), Decimal(converted)))

    for layer, rows in (
        get_current_layer_rows(tables, name) for name in HISTORY_TABLES
    ):
        for field in (field for field in layer.silver if field["kind"] in NUMBER_TYPES):
            raw_values = (row[field["name"]] for row in rows)
            losses = [
                float(compute_loss(v, field))
                for v in raw_values
                if cast_value(v, field) is not None
            ]
            counts = len(losses), sum(map(bool, losses))
            yield layer.name, field["name"].lower(), *counts, max(losses, default=None)


JOBS = [
    field_catalog,
    plan_layer_refresh,
    stage_extracts,
    infer_extract_schema,
    schema_drift,
    landed_file_audit,
    stream_landing_sessions,
    ingest_table_layer,
    ingest_spatial_layers,
    stream_ingest_bronze,
    refresh_spatial_layer,
    refresh_all_layers,
    refresh_configured_layers,
    survey_species_totals,
    expire_bronze_history,
    unified_asset_table,
    publish_silver_spatial,
    quarantine_bad_values,
    truncation_audit,
    conversion_loss_audit,
]
