"""Generate small, synthetic versions of all input tables, with a focus on edge cases.

Geometries lie on a lattice that aligns with the library's grid cells and spans the origin, so
vertices fall on cell corners, edges overlap cell borders and each other, and distances tie.
Strings and files are deliberately malformed, and the data is skewed toward one key.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from layerlake.sources.tables import ASSET_ATTRIBUTES, TABLES, table_schema
from tests.brute_force import shapes
from tests.brute_force.spatial_jobs import ZONE_LAYERS

EXTRACT_TIMESTAMPS = [
    f"2024-{day}T06:30:00Z" for day in ("01-15", "04-01", "07-15", "09-09", "12-16")
]
PARK_CODES = ["P1", "P2", "p2", "P3", "P10", "Pé", 'P"7\\', "R1", "R1", "R1"]
STATUSES = ["Active", " active ", "ACTIVE", "Closed", "", None, "😀" * 25]
NUMBER_STRINGS = [
    *(
        "7",
        "12.0",
        "-3.7",
        "1e2",
        " 4 ",
        "+5",
        ".5",
        "5.",
        "-2147483648.9",
        "2147483648",
    ),
    *(
        "9007199254740993",
        "9223372036854775807",
        "1e19",
        "1e31",
        "2e-05",
        "999999.9999995",
    ),
    *(
        "-1.123456785",
        "12345678901234567890.123456789",
        "1.2345678901234567890123456789e19",
    ),
    *("", "nan", "Infinity", "1,200", "1d", "0x10", "12\n", "\t1", "١٢", None),
]
DATE_STRINGS = [
    *(
        "0",
        "-2500",
        "1710053999000",
        "1710054000000",
        "1730611800000",
        "1730615400000.0",
    ),
    *("1.7172e12", "1711953000000", "1704067200000", "-2209161600000", "4102358400000"),
    *("-6847804801000", "253402300800000", "1e20", "2024-05-06", "", None),
]
INVALID_GEOMETRIES = [
    None,
    "",
    "null",
    "[1, 2]",
    '{"type":"Point","coordinates":[1,2]',
    '{"type":"Point","coordinates":[1,2]} and more',
    '{"type":"Point","coordinates":[1,2]},"properties":{}',
    '{"type":"Point","coordinates":[1,2]},{"type":"Point","coordinates":[3,4]}',
    '{"type":"Point","coordinates":[1,2]},{"seal":1}] and more',
    '[1, 2],"properties":{}',
    "{'type':'Point','coordinates':[1,2]}",
    '{"type":"Point","coordinates":[NaN,2]}',
    '{"type":"point","coordinates":[1,2]}',
    '{"coordinates":[1,2]}',
    '{"type":"GeometryCollection","geometries":[{"type":"Point","coordinates":[1,2]}]}',
    '{"type":"Point"}',
    '{"type":"Point","coordinates":[]}',
    '{"type":"Point","coordinates":"[1,2]"}',
    '{"type":"Point","coordinates":["1","2"]}',
    '{"type":"Point","coordinates":[true,2]}',
    '{"type":"Point","coordinates":[1]}',
    '{"type":"Point","coordinates":[1,2,null]}',
    '{"type":"Point","coordinates":[1,2,3,4]}',
    '{"coordinates":[[1,2]],"type":"Point"}',
    '{"type":"MultiPoint","coordinates":[[1,2],null]}',
    '{"type":"MultiPoint","coordinates":[[1,2],3]}',
    '{"type":"LineString","coordinates":[[1,2,0],[1,2,9]]}',
    '{"type":"MultiLineString","coordinates":[[[1,2],[3,4]],[]]}',
    '{"type":"Polygon","coordinates":[[]]}',
    '{"type":"Polygon","coordinates":[[0,0],[4,0],[4,4],[0,0]]}',
    '{"type":"Polygon","coordinates":[[[0,0],[4,0],[0,0]]]}',
    '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4]]]}',
    '{"type":"MultiPolygon","coordinates":[]}',
]
INVALID_RESPONSE_BODIES = [
    None,
    "",
    " \n\t",
    "<html>busy</html>",
    '{"error":{"code":500}}',
    '{"error":null,"features":{}}',
    '{"features":"none"}',
    '[{"features":[{"properties":{"OBJECTID":1}}]}]',
    "42",
    '{"features":[{"properties":{"OBJECTID":1}},{"prop',
    '{"features":[{"properties":{"OBJECTID":1}}]} trailing',
    '{"features":[{"properties":{"OBJECTID":1,"WEIGHT":NaN}}]}',
    '{"features":[{"properties":{"OBJECTID":1}}]},"exceededTransferLimit":true',
    '{"features":[{"properties":{"OBJECTID":1}}]},{"features":[]}',
    "4,2",
    '{"seal":[{}],"features":[]}',
    '{"features":[]}',
]

# Each template fits a 4x4 square and is a list of polygons, each of which is a list of rings.
POLYGON_TEMPLATES = [
    [[[(0, 0), (4, 0), (4, 4), (0, 4)]]],
    [[[(0, 0), (2, 0), (4, 0), (4, 2), (0, 2)]]],
    [[[(0, 0), (4, 0), (0, 3)]]],
    [[[(0, 0), (4, 4), (0, 4)]]],
    [[[(2, 0), (4, 2), (2, 4), (0, 2)]]],
    [[[(0, 0), (4, 0), (4, 1), (1, 1), (1, 3), (4, 3), (4, 4), (0, 4)]]],
    [[[(0, 0), (4, 0), (4, 4), (3, 4), (2, 1), (1, 4), (0, 4)]]],
    [[[(0, 0), (4, 0), (4, 4), (0, 4)], [(1, 1), (3, 1), (3, 3), (1, 3)]]],
    [[[(0, 0), (1, 0), (1, 1), (0, 1)]], [[(2, 2), (4, 2), (4, 4), (2, 4)]]],
]


def write_table(folder, name, rows):
    """Write dict rows to the named input table as Parquet. Missing columns are set to null."""
    arrow_types = {
        "string": pa.string(),
        "binary": pa.binary(),
        "int": pa.int32(),
        "bigint": pa.int64(),
        "double": pa.float64(),
        "timestamp": pa.timestamp("us", "UTC"),
        "decimal(14,2)": pa.decimal128(14, 2),
    }
    columns = (
        column.replace("`", "").split() for column in table_schema(name).split(", ")
    )
    schema = pa.schema(
        [(column, arrow_types[data_type]) for column, data_type in columns]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), f"{folder}/{name}.parquet")


def geojson(geometry_type, coordinates):
    return json.dumps({"type": geometry_type, "coordinates": coordinates})


def box(west, south, east, north):
    ring = [[west, south], [east, south], [east, north], [west, north], [west, south]]
    return geojson("Polygon", [ring])


def descriptor(layer, layer_type, fields):
    """Build a layer descriptor row from whitespace-separated NAME:Type[:length] fields."""
    field_defs = [
        {"name": name, "type": f"esriFieldType{esri_type}"}
        | {"length": int(n) for n in length}
        for name, esri_type, *length in (field.split(":") for field in fields.split())
    ]
    indent = len(layer) % 2 or None
    text = json.dumps(
        {"name": layer, "type": layer_type, "fields": field_defs}, indent=indent
    )
    url = f"https://maps.example:6443/rest/{layer}/FeatureServer/0"
    return {"layer": layer, "url": url, "descriptor_json": text}


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, folder):
        for table in TABLES:
            write_table(folder, table, getattr(self, table)())

    def spot(self, step, extent=4096):
        return [self.random.randrange(-extent, extent + 1, step) for _ in "xy"]

    def polygon(self, scale):
        x0, y0 = self.spot(max(scale, 256))
        parts = []
        for part in self.pick(POLYGON_TEMPLATES):
            rings = [
                [[x0 + (x - 2) * scale, y0 + (y - 2) * scale] for x, y in r]
                for r in part
            ]
            closed_rings = [
                ring[: self.pick([0, 1])] + ring + ring[:1] for ring in rings
            ]
            parts.append([ring[:: self.pick([1, -1])] for ring in closed_rings])
        if len(parts) > 1:
            return geojson("MultiPolygon", parts)
        return geojson("Polygon", *parts)

    def blob(self, radius):
        """Return a star-shaped polygon whose coordinates have no short binary representation."""
        x0, y0 = self.spot(1)
        ring = [
            [
                x0 + r * math.cos(n * math.tau / 11),
                y0 + r * math.sin(n * math.tau / 11),
                9.5,
            ]
            for n, r in enumerate(
                self.random.uniform(0.3, 1) * radius for _ in range(11)
            )
        ]
        return geojson("Polygon", [ring + ring[:1]])

    def line(self, step):
        def random_path():
            positions = [self.spot(step, 3072)]
            for _ in range(self.pick([1, 1, 2, 4])):
                dx, dy = self.pick([(1, 0), (0, 1), (1, 1), (1, -1), (4, -3)])
                stride, (x, y) = step * self.pick([-2, -1, 1, 2]), positions[-1]
                positions += [[x + dx * stride, y + dy * stride]] * self.pick(
                    [1, 1, 1, 2]
                )
            return positions

        if self.random.random() < 0.2:
            return geojson("MultiLineString", [random_path(), random_path()])
        return geojson("LineString", random_path())

    def layer_descriptors(self):
        date_fields = "withdraw commiss created_date updated_date latest_qaqc".split()
        types = dict.fromkeys(date_fields, "Date")
        types |= {
            "objectid": "OID",
            "gisobjid": "Integer",
            "cluster_id": "SmallInteger",
        }
        types |= {"size_": "Double", "globalid": "GlobalID", "status": "String:20"}
        types |= {
            "location_name": "String:100",
            "owner": "String:50",
            "updated_user": "String:50",
        }
        asset_fields = " ".join(
            f"{a.upper()}:{types.get(a, 'String:30')}" for a in ASSET_ATTRIBUTES
        )
        common_fields = """OBJECTID:OID STATUS:String:20 PARK_CODE:String:10 GISOBJID:Integer SIZE_:Double
            GLOBALID:GlobalID:38 DESCRIPTION:String:255 UPDATED_DATE:Date CREATED_DATE:Date"""
        spatial = {
            "ParkAssets": f"{asset_fields} ASSET_TYPE:String:30 X:Double",
            "Lawns": f"{common_fields} AREA:Double MOW_HEIGHT:Float SHAPE:Geometry Shape__Area:Double",
            "Footpaths": f"{common_fields} CATEGORY:String:3",
            "Sheds": common_fields,
            "Fountains": common_fields,
            "Railings": "OBJECTID:OID LENGTH:Double",
            "Orchards": "OBJECTID:OID Area:Double",
            "Sundials": "OBJECTID:OID SIZE_:Double SIZE:Integer",
            "Pegs": "X:Double SHAPE:Geometry",
            "Quarries": "FID:OID",
        }
        non_spatial = {
            "Inspections": """OBJECTID:OID GLOBALID:GlobalID ASSET_GUID:GUID PARK_CODE:String:10
                RATING:String:8 DEFECT_COUNT:SmallInteger MINUTES_SPENT:Integer
                TAG_SERIAL:BigInteger REPAIR_COST:Double SIZE_:Float TILT:Single
                INSPECTED_DATE:Date LAST_UPDATED_DATE:Date CREATED_USER:String:50
                NOTES:String:8000 SIGNATURE:Blob SHAPE:Geometry LONGITUDE:Double""",
            "PondCounts": """OBJECTID:OID VISIT_GUID:GUID SPECIES:String:40 TALLY:Integer
                WEIGHT:Double DESC:String:8000 GROUP:String:12 USER:String:50
                2040SERVICEAREA:String:12 created_date:Date X:Double AREA:String:20""",
            "Taxa": "FID:OID objectid:Integer LENGTH:Double Größe:String:5 Shape.len:Double",
            "TaxaList": "OBJECTID:Integer SPECIES:String:6 GROUP:String:5",
            "_Archive": "OBJECTID:OID updated_date:Date UPDATED_DATE:Date ingest_ts:Geometry",
            "Parks/Benches é+%2F*": "OBJECTID:OID",
            ".": "OBJECTID:OID",
            "Gates": "OBJECTID:OID OPENS:TimeOnly",
            "Plaques": "OBJECTID:OID WORDING:String",
            "ImportLog": "OBJECTID:OID ingest_ts:String:30",
            "Nothing": "",
        }
        malformed = {
            "Tunnels": '{"error":{"code":403}}',
            "Wells": '{"fields":[{"name":"A"}',
            "Pits": "",
        }
        return [
            *(
                descriptor(layer, "Feature Layer", fields)
                for layer, fields in spatial.items()
            ),
            *(
                descriptor(layer, "feature layer", fields)
                for layer, fields in non_spatial.items()
            ),
            *(
                descriptor(n, "", "") | {"descriptor_json": text}
                for n, text in malformed.items()
            ),
        ]

    def _feature_text(self, objectid):
        numbers = "3 3.0 1.50 -0 -0.0 1e-05 2E+3 0.0005 12345678.5 0.1234567890123456789".split()
        strings = [
            *map(json.dumps, STATUSES),
            r'": 1.50, \"a\": 2.50}"',
            r'"é\\"',
            '"tbd"',
        ]
        strings[:0] = ['"\ufdd01.50"', r'"\uFDD0!\\ufdd0\\\ufdd0"', '"a \\"\ufdd07\\""']
        nested = ['{"depth":[1,2],"ratio":1.50}', '["a","b"]', "true"]
        values = {
            **dict.fromkeys(
                ["STATUS", "status", "CATEGORY", "SPECIES", "DESC", "Größe"], strings
            ),
            **dict.fromkeys(
                ["SIZE_", "MOW_HEIGHT", "GISOBJID", "TALLY"], numbers + strings[-1:]
            ),
            **dict.fromkeys(["WEIGHT", "AREA", "Shape.len"], numbers),
            "UPDATED_DATE": ["1730611800000", "1730615400000.0", "null", "1e20"],
            "CREATED_DATE": ["1710053999000", "1710054000000", '"soon"'],
            "created_date": ["1704085199000", "1704085200000", "null"],
            "GLOBALID": ['"{12345678-1234-1234-1234-123456789ABC}"', '"short"'],
            "GROUP": nested,
            "WHOLE": ["3", "4.0", "1e2", "null"],
            "NEVER": ["null"],
            "objectid": [str(objectid), "null"],
        }
        sampled_fields = [name for name in values if self.random.random() < 0.8]
        properties = [
            f'"OBJECTID":{objectid}',
            *(f'"{n}": {self.pick(values[n])}' for n in sampled_fields),
        ]
        planar_geojson = self.pick(
            [self.blob(900), self.line(512), geojson("Point", self.spot(1))]
        )
        shape = json.loads(planar_geojson)
        shape["coordinates"] = self._in_degrees(shape["coordinates"])
        geometry = self.pick(
            [json.dumps(shape)] * 4 + ["null", *INVALID_GEOMETRIES[-2:]]
        )
        return f'{{"type":"Feature","geometry":{geometry},\n"properties":{{{",".join(properties)}}}}}'

    def _in_degrees(self, coords):
        if isinstance(coords[0], list):
            return [self._in_degrees(item) for item in coords]
        return [
            round(angle, 8)
            for angle in shapes.unproject(coords[0] + 7.3, coords[1] + 3.1)
        ]

    def extract_files(self):
        layers = ["Lawns", "Footpaths", "PondCounts", "Taxa", "Railings", "Scratch"]
        layers += ["Fountains", "TaxaList", "_Archive"]
        for layer, ingest_ts in product(layers, EXTRACT_TIMESTAMPS[2:]):
            ids = [self.random.sample(range(1, 9), 4) for _ in range(3)]
            bodies = [
                '{"features":[' + ",".join(map(self._feature_text, i)) + "]}"
                for i in ids
            ]
            bodies = (
                []
                if (layer, ingest_ts) == ("Taxa", EXTRACT_TIMESTAMPS[-1])
                else bodies + bodies[:1]
            )
            bodies += (
                INVALID_RESPONSE_BODIES
                if ingest_ts == EXTRACT_TIMESTAMPS[-1]
                else [self.pick(INVALID_RESPONSE_BODIES)]
            )
            for n, body in enumerate(bodies):
                delay = timedelta(
                    minutes=self.pick([0, 10, 20, 60, 60.001, 70, 90_000])
                )
                yield {
                    "file_path": f"gis-raw/{layer}/{ingest_ts[:10]}/page {n}+é%20.geojson",
                    "layer": layer,
                    "ingest_ts": ingest_ts,
                    "landed_at": datetime.fromisoformat(ingest_ts) + delay,
                    "body": body,
                }

    def map_features(self):
        def random_point(step, extent=4096):
            return geojson("Point", self.spot(step, extent))

        noisy_sine = [
            [x * 10.0, 12 * math.sin(x) + self.random.random()] for x in range(60)
        ]
        features = [
            *(("Trees", random_point(512)) for _ in range(60)),
            *(("Trees", random_point(3, 6)) for _ in range(15)),
            *(("Trees", geojson("Point", [-0.0, 0, 300])) for _ in range(12)),
            *(
                ("Trees", geojson("Point", outlier))
                for outlier in ([3e6, -2e7], [1e-7, 123456789.125])
            ),
            *(("Seats", random_point(8, 160)) for _ in range(90)),
            *(("Seats", geojson("Point", [900, 900])) for _ in range(5)),
            *(("Signposts", random_point(4)) for _ in range(30)),
            *(
                ("Toilets", geojson("Point", [9000, y]))
                for y in (500, 500.00004, 500.001)
            ),
            *(
                ("Toilets", geojson("MultiPoint", [self.spot(1024)] * 2 + [[0, 0]]))
                for _ in "abc"
            ),
            *(("Trailheads", random_point(1024, 2048)) for _ in range(3)),
            *(("Trailheads", geojson("Point", p)) for p in ([8015, 20], [590, 90])),
            *(("Trails", self.line(1024)) for _ in range(60)),
            ("Trails", geojson("LineString", [[8000, 0], [10000, 0]])),
            ("Trails", geojson("LineString", noisy_sine + noisy_sine[:1])),
            *(("Fences", self.line(256)) for _ in range(30)),
            *(("Pitches", self.polygon(self.pick([64, 256, 512]))) for _ in range(50)),
            *(("Pitches", box(0, 0, 1, 1)) for _ in range(3)),
            *(("Habitats", self.blob(1500)) for _ in range(10)),
            ("Habitats", box(-7000, -7000, 7000, 7000)),
            *((self.pick(["Seats", "Trails"]), text) for text in INVALID_GEOMETRIES),
        ]
        self.random.shuffle(features)
        midnight = datetime(2024, 3, 1, tzinfo=UTC)
        for n, (layer, geometry) in enumerate(features, -3):
            yield {
                "feature_id": n,
                "layer": layer,
                "objectid": self.random.randrange(300),
                "park_code": self.pick([*PARK_CODES, " r1 ", "", None, "P99"]),
                "status": self.pick(STATUSES),
                "edited_at": self.pick(
                    [None, midnight, midnight - timedelta(microseconds=1)]
                ),
                "geometry": geometry,
            }

    def zone_boundaries(self):
        for n, (layer, index) in enumerate(product(ZONE_LAYERS, range(9))):
            geometry = (
                self.polygon(self.pick([256, 512, 1024, 2048]))
                if index
                else self.blob(3000)
            )
            yield {
                "zone_id": n,
                "zone_layer": layer,
                "code": self.pick(["9", "10", "a", "A", "É", 'x"y', "1", "2", None]),
                "population": self.pick([None, 0, 1000, 4321]),
                "geometry": self.pick([geometry] * 9 + [None, INVALID_GEOMETRIES[-1]]),
            }

    def park_units(self):
        corners = [(0, 64), (64, 0), (128, 64), (64, 128)]
        frame_bounds = [(0, 0, 9, 3), (0, 6, 9, 9), (0, 3, 3, 6), (6, 0, 9, 9)]
        units = [
            *(
                (self.pick(PARK_CODES), self.polygon(self.pick([128, 256, 512])))
                for _ in range(24)
            ),
            *((self.pick(PARK_CODES), self.blob(900)) for _ in range(5)),
            *(("Copies", box(5000, 5000, 5100, 5100)) for _ in range(3)),
            *(("Corners", box(x, y, x + 64, y + 64)) for x, y in corners),
            *(("Frame", box(*bounds)) for bounds in frame_bounds),
            ("Far", box(900_000, 0, 900_010, 10)),
            (None, box(0, 0, 9, 9)),
            ("Unmapped", None),
        ]
        for n, (code, geometry) in enumerate(units):
            yield {"unit_id": n, "park_code": code, "geometry": geometry}

    def _guid(self, number):
        return self.pick(
            [f"ab-{number}", f"{{AB-{number}}}", f" Ab-{number} "] * 3 + ["{ }", None]
        )

    def _history(self, generate_values, objects=30):
        """Yield records that are updated, deleted and restored, with duplicate pages and loads."""
        state = {n: generate_values(n) for n in range(1, objects)}
        for ingest_ts, n in product([None, *EXTRACT_TIMESTAMPS], state):
            if self.random.random() < (
                0.6 if ingest_ts in (None, EXTRACT_TIMESTAMPS[2]) else 0.1
            ):
                continue
            for page in self.random.sample(
                ["9", "10", "é", "Z"], self.pick([1, 1, 2, 3])
            ):
                if self.random.random() < 0.4:
                    updates = self.random.sample(sorted(generate_values(n).items()), 5)
                    state[n] = state[n] | dict(updates)
                lineage = {
                    "ingest_file": f"{ingest_ts}/page-{page}",
                    "ingest_ts": ingest_ts,
                }
                num_copies = 20 if n == 7 else self.pick([1, 1, 2])
                yield from [{**state[n], "objectid": str(n), **lineage}] * num_copies

    def bronze_assets(self):
        def generate_values(n):
            geometries = [
                self.polygon(256),
                self.line(512),
                geojson("MultiPoint", [self.spot(1024)]),
            ]
            x, y = self.spot(10, 40)
            return {
                "globalid": self._guid(self.pick([n, n, n, 1])),
                "status": self.pick(STATUSES),
                "category": self.pick(["Bench", " bench", "Sign", None]),
                "subcategory": self.pick(["Backed", None]),
                "material": self.pick(["Wood", "Stone", None]),
                "park_code": self.pick([*PARK_CODES, " r1 ", "", None]),
                "mgmt_region": self.pick(["North", None]),
                "mgmt_area": self.pick(["Area 1", "Area 2", None]),
                "ada_compliant": self.pick(["Yes", " yes", "No", None]),
                "gisobjid": self.pick(
                    [f"{n}", f"{n}.0", f"{n}.5", "1", "nan", "", None]
                ),
                "size_": self.pick(NUMBER_STRINGS),
                **{
                    name: self.pick(DATE_STRINGS)
                    for name in ("updated_date", "commiss", "withdraw")
                },
                "updated_user": self.pick(["Crew1", " crew1", "", None]),
                "geomwkb": self.pick(
                    [None, *(shapes.parse_geojson(text).wkb for text in geometries)]
                ),
                "geomwkt": self.pick(["POINT (1 2)", "POINT (1 3)", None]),
                "geomtype": self.pick(["Point", "Point " * 9, None]),
                "x": self.pick([x] * 6 + [None, math.nan, math.inf]),
                "y": y,
                "area": self.pick([0.03125, -0.03125, 1 / 3, None]),
                "council2021": self.pick(["9", "9," * 600]),
                "council2021_dominant": self.pick(["9", "10", None]),
                "geom_park_code_dominant": self.pick(["P1", "P" * 31, None]),
            }

        return self._history(generate_values)

    def bronze_inspections(self):
        def generate_values(n):
            numeric_cols = (
                "defect_count minutes_spent tag_serial repair_cost size_ tilt".split()
            )
            return {
                "globalid": self.pick(
                    ["{12345678-1234-1234-1234-123456789ABC}", "", None]
                ),
                "asset_guid": self._guid(self.pick([n, 1, 2, 999])),
                "rating": self.pick(
                    ["Poor", " poor", "Good", "Excellent", "n/a", None]
                ),
                **{name: self.pick(NUMBER_STRINGS) for name in numeric_cols},
                **{
                    name: self.pick(DATE_STRINGS)
                    for name in ("inspected_date", "last_updated_date")
                },
                "park_code": self.pick(STATUSES),
                "notes": self.pick(["long " * 2000, "", None]),
                "signature": self.pick(["ab", "x" + "é" * 20, "", None]),
            }

        return self._history(generate_values, objects=60)

    def asset_register(self):
        parents = {f"chain{n}": f"chain{n - 1}" if n else None for n in range(70)}
        parents |= {f"circle{n}": f"circle{(n + 1) % 9}" for n in range(9)}
        parents |= {f"tail{n}": f"tail{n - 1}" if n else "circle4" for n in range(12)}
        parents |= {f"leaf{n}": "chain3" for n in range(40)}
        parents |= {
            "self": "self",
            "below": "self",
            "lost": "nobody",
            "Lost": "lost",
            "blank": "",
        }
        created_dates = [
            None,
            datetime(2020, 6, 1, tzinfo=UTC),
            datetime(2022, 6, 1, tzinfo=UTC),
        ]
        for (code, parent), month in product(parents.items(), (1, 2, 3)):
            if month != 2 and self.random.random() < 0.6:
                continue
            x, y = self.pick(
                [self.spot(10, 40), self.spot(10, 40), self.spot(512), (None, 5)]
            )
            gis_id = self.random.randrange(40)
            gis_id_variants = [f"{gis_id}", f"00{gis_id}", f"{gis_id}.00", " 3", ""]
            row = {
                "code": code,
                "parent": parent,
                "lastsaved": datetime(2023, 12, self.pick([1, 2]), tzinfo=UTC),
                "input_file": f"export-{month}",
                "last_update_ts": datetime(2024, month, 20, tzinfo=UTC),
                "created": self.pick(created_dates),
                "obtype": self.pick(["A", "A", "A", "S", None]),
                "gisobjid": self.pick(gis_id_variants + [None] * 9),
                "category": self.pick(["BENCH", "SIGN ", None]),
                "subcategory": self.pick(["backed", None]),
                "status": self.pick(STATUSES),
                "yearbuilt": self.pick([1990, 2015, 0, None]),
                "asset_value": self.pick(
                    [None, Decimal("0"), Decimal("-5"), Decimal("1234.56")]
                ),
                "xcoordinate": x,
                "ycoordinate": y,
                "councilmanicdistrict": self.pick(["9", " 10 ", "é", " ", None]),
                "legislativedistrict": self.pick(["a", "2", ""]),
            }
            yield from [row] * self.pick([1, 1, 3])
