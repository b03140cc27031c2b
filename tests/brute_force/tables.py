"""Input tables loaded as lists of dicts, with the filters and deduplication shared across jobs."""

from collections import defaultdict
from functools import cached_property

import pyarrow.parquet as pq

from tests.brute_force import shapes


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_current_rows(rows, key="objectid"):
    latest_ts = max((row["ingest_ts"] or "" for row in rows), default="")
    latest_rows = [row for row in rows if (row["ingest_ts"] or "") == latest_ts]
    return list(
        {
            row[key]: row for row in sorted(latest_rows, key=lambda r: r["ingest_file"])
        }.values()
    )


def cleaned(code):
    return (code or "").strip(" ").upper() or None


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def _with_shapes(self, name):
        return [
            {**row, "shape": shapes.parse_geojson(row["geometry"])}
            for row in self.rows(name)
        ]

    @cached_property
    def features(self):
        return sorted(
            self._with_shapes("map_features"), key=lambda row: row["feature_id"]
        )

    def usable(self, *dimensions, layers=None):
        return [
            row
            for row in self.features
            if row["shape"]
            and row["shape"].dimension in (dimensions or (0, 1, 2))
            and (layers is None or row["layer"] in layers)
        ]

    def points(self, layers=None):
        return [
            row for row in self.usable(0, layers=layers) if row["shape"].kind == "Point"
        ]

    @cached_property
    def first_deliveries(self):
        rows_by_object = group_by(
            self.features, lambda row: (row["layer"], row["objectid"])
        )
        return [rows[0] for rows in rows_by_object.values()]

    @cached_property
    def zones(self):
        rows = self._with_shapes("zone_boundaries")
        return [row for row in rows if row["shape"] and row["code"] is not None]

    def layer(self, name):
        return [zone for zone in self.zones if zone["zone_layer"] == name]

    @cached_property
    def parks(self):
        return [
            {**row, "zone_layer": "GEOM_PARK_CODE", "code": row["park_code"]}
            for row in self._with_shapes("park_units")
            if row["shape"] and row["park_code"] is not None
        ]

    @cached_property
    def records(self):
        rows = sorted(
            self.rows("asset_register"), key=lambda r: (r["lastsaved"], r["input_file"])
        )
        return list({row["code"]: row for row in rows}.values())
