"""Tests for lake storage guarantees: exactly-once loads, safe overwrites and crash recovery."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from layerlake.functions.projection import IdentityProjection
from layerlake.operators.silver import CastOptions
from layerlake.plans import ingest, maintenance
from layerlake.plans.merge import merge_new_extracts, upsert_load, upsert_new_loads
from layerlake.plans.publish import publish_or_quarantine, read_silver, rebuild_silver
from layerlake.plans.refresh import refresh_layers
from layerlake.plans.retention import expire_extracts
from layerlake.queries import inputs, loading
from layerlake.session import get_shared_folder
from layerlake.sources.bronze import append_bronze, register_bronze, scan_bronze
from layerlake.sources.descriptors import build_layer_specs
from layerlake.sources.files import StoragePath
from layerlake.sources.landing import discover_files, land_pages
from layerlake.sources.tables import read_table
from layerlake.sources.versions import VersionedTable
from layerlake.spec import FieldSpec, LayerSpec
from tests.comparing import get_final_plan, create_df, collect_sorted
from tests.odd_tables import box, descriptor

COUNTS_SPEC = LayerSpec(
    "Counts",
    False,
    (
        FieldSpec("OBJECTID", "OID", None, "OBJECTID"),
        FieldSpec("N", "Integer", None, "N"),
    ),
)
PAGES_SCHEMA = (
    "file_path string, layer string, ingest_ts string, landed_at timestamp, body string"
)
MARCH = "2024-03-01T00:00:00Z"
APRIL = "2024-04-01T00:00:00Z"


def make_page(name, ingest_ts, *objectids):
    """Build a page row for the Counts layer, with a mock malformed body if no IDs are given."""
    features = [{"properties": {"OBJECTID": n, "N": n * 10}} for n in objectids]
    body = json.dumps({"features": features}) if objectids else "<html>"
    path = f"gis-raw/Counts/{ingest_ts[:7]}/{name}.geojson"
    return path, "Counts", ingest_ts, datetime(2024, 5, 1, tzinfo=UTC), body


def create_bronze_df(spark, *rows):
    return create_df(spark, rows, COUNTS_SPEC.bronze_schema.toDDL())


def read_bronze_ids(lake):
    bronze_df = scan_bronze(lake.spark, lake.bronze_folder("Counts"), COUNTS_SPEC)
    return [int(row[0]) for row in collect_sorted(bronze_df)]


def list_parquet_files(folder):
    return sorted(Path(folder).rglob("*.parquet"))


def test_ingest_resumes_interrupted_load_and_is_idempotent(spark, lake):
    pages = [
        make_page("a", MARCH, 1, 2),
        make_page("b", MARCH, 3),
        make_page("bad", MARCH),
        make_page("c", APRIL, 1),
    ]
    land_pages(create_df(spark, pages, PAGES_SCHEMA), lake)
    ingest.append_pages(create_df(spark, pages[1:3], PAGES_SCHEMA), [COUNTS_SPEC], lake)
    ingest.ingest_landed(lake, [COUNTS_SPEC])
    assert read_bronze_ids(lake) == [1, 1, 2, 3]
    assert collect_sorted(ingest.quarantined(lake, "files")) == [
        (*pages[2][:3], "not_json")
    ]
    assert [
        row[3:] for row in collect_sorted(ingest.build_load_report(lake, [COUNTS_SPEC]))
    ] == [
        ("loaded", 2),
        ("loaded", 1),
        ("quarantined", 0),
        ("loaded", 1),
    ]

    files = list_parquet_files(lake.bronze_folder("Counts"))
    assert len({file.parent for file in files}) == 2
    land_pages(create_df(spark, pages, PAGES_SCHEMA), lake)
    assert ingest.read_pending_pages(lake).isEmpty()
    ingest.ingest_landed(lake, [COUNTS_SPEC])
    assert list_parquet_files(lake.bronze_folder("Counts")) == files


def test_ingest_applies_row_filter(spark, lake):
    pages_df = create_df(spark, [make_page("a", MARCH, 1, 2, 3)], PAGES_SCHEMA)
    ingest.append_pages(
        pages_df, [COUNTS_SPEC], lake, filters={"Counts": "N != 20", "Other": "false"}
    )
    assert read_bronze_ids(lake) == [1, 3]


def test_row_filter_reads_any_property_with_original_number_format(spark, lake):
    body = '{"features":[{"properties":{"OBJECTID":1,"AREA":1.50}},{"properties":{"OBJECTID":2}}]}'
    pages_df = create_df(spark, [(*make_page("a", MARCH)[:4], body)], PAGES_SCHEMA)
    ingest.append_pages(
        pages_df, [COUNTS_SPEC], lake, filters={"Counts": "properties['AREA'] = '1.50'"}
    )
    assert read_bronze_ids(lake) == [1]


def test_reads_only_late_arriving_page_without_shuffling_bodies(
    spark, lake, as_if_large
):
    land_pages(
        create_df(spark, [make_page(n, MARCH, n) for n in range(1, 51)], PAGES_SCHEMA),
        lake,
    )
    ingest.ingest_landed(lake, [COUNTS_SPEC])
    land_pages(
        create_df(
            spark, [make_page("late", MARCH, 99), make_page(1, MARCH, 7)], PAGES_SCHEMA
        ),
        lake,
    )
    assert (
        Path(lake.root, make_page(1, MARCH)[0]).read_text()
        == make_page(1, MARCH, 1)[-1]
    )
    pending_df = ingest.read_pending_pages(lake)
    downstream_plan, read_node, upstream_plan = get_final_plan(pending_df).partition(
        "MapInArrow"
    )
    assert (
        read_node
        and "Exchange" not in downstream_plan
        and "binaryFile" not in upstream_plan
    )
    assert [row.body for row in pending_df.collect()] == [
        make_page("late", MARCH, 99)[-1]
    ]


def test_ingest_cleans_up_staged_pages(spark, lake):
    processed_df = ingest.append_pages(
        create_df(spark, [make_page("a", MARCH, 1)], PAGES_SCHEMA), [COUNTS_SPEC], lake
    )
    assert processed_df.count() == 1
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("pages-*")
    )


def test_refresh_isolates_similarly_named_layers_and_republishes_only_stale_ones(
    spark, lake
):
    layers = ["Dog-Parks", "Dog_Parks", "DOG_PARKS", "Parks", "Parks/Dogs", "_Dogs*"]
    descriptor_rows = [
        tuple(descriptor(name, "Table", "OBJECTID:OID").values()) for name in layers
    ]
    descriptors_df = create_df(
        spark, descriptor_rows, "layer string, url string, descriptor_json string"
    )
    specs = build_layer_specs(descriptors_df)

    def refresh_and_list_files(*entries, options=CastOptions()):
        pages = [
            (f"gis-raw/{n}", name, *make_page(n, MARCH, n)[2:]) for n, name in entries
        ]
        land_pages(create_df(spark, pages, PAGES_SCHEMA), lake)
        report_df = refresh_layers(lake, descriptors_df, None, options=options)
        assert collect_sorted(report_df.select("outcome")) == [("published",)] * len(
            layers
        )
        return [
            list_parquet_files(lake.silver_folder(specs[name].table_name))
            for name in layers
        ]

    first_files = refresh_and_list_files(*enumerate(layers))
    second_files = refresh_and_list_files((9, layers[0]))
    assert first_files[0] != second_files[0] and first_files[1:] == second_files[1:]
    assert refresh_and_list_files(options=CastOptions(strict=True))[1] != first_files[1]
    for n, name in enumerate(layers):
        for get_table_name in (lake.bronze_table, lake.silver_table):
            ids_df = spark.table(get_table_name(specs[name].table_name)).selectExpr(
                "int(OBJECTID)"
            )
            assert collect_sorted(ids_df) == [(n,)] + [(9,)] * (n == 0)


def test_typed_export_round_trips_through_bronze_strings(spark, odd):
    loaded_df = loading.ingest_register_export(spark, odd.folder)
    original_df = read_table(spark, odd.folder, "asset_register")
    restored_df = loaded_df.selectExpr(
        *(
            (
                f"timestamp_millis(bigint({name}))"
                if dtype == "timestamp"
                else f"{name}::{dtype}"
            )
            for name, dtype in original_df.dtypes
        )
    )
    assert collect_sorted(restored_df) == collect_sorted(original_df)
    lineage = collect_sorted(loaded_df.select("ingest_file", "ingest_ts").distinct())
    assert lineage == [(f"export-{n}", f"2024-0{n}-20T00:00:00Z") for n in (1, 2, 3)]


def test_ingest_resumes_partially_loaded_export(spark, lake, tmp_path):
    spark.range(0, 100, 1, 4).write.parquet(str(tmp_path / "export"))
    sources = (list_parquet_files(tmp_path / "export")[0], tmp_path / "export")
    bronze_dfs = [
        ingest.ingest_export(spark.read.parquet(str(s)), "L", lake, MARCH)
        for s in sources
    ]
    assert [df.count() for df in bronze_dfs] == [25, 100] and bronze_dfs[
        1
    ].distinct().count() == 100


def test_typed_export_is_loaded_once_per_extract(spark, lake, tmp_path):
    spark.range(2).selectExpr("id", "0 AS AREA").write.parquet(str(tmp_path / "export"))
    export_df = spark.read.parquet(str(tmp_path / "export"))
    bronze_dfs = [
        ingest.ingest_export(export_df, "L", lake, ts) for ts in (MARCH, MARCH, APRIL)
    ]
    assert [df.count() for df in bronze_dfs] == [2, 2, 4] and "AREA" not in bronze_dfs[
        0
    ].columns


def test_ingest_handles_special_characters_in_paths(spark, lake):
    paths = [
        "raw/_a",
        "raw/.b",
        "raw/6:3/c:d",
        "raw//e",
        "/f",
        "raw/./g",
        "raw/[h]*/{i}",
        "j",
        "",
    ]
    land_pages(
        create_df(
            spark,
            [(path, *make_page("a", MARCH, 1)[1:]) for path in paths],
            PAGES_SCHEMA,
        ),
        lake,
    )
    ingest.ingest_landed(lake, [COUNTS_SPEC])
    report_df = ingest.build_load_report(lake, [COUNTS_SPEC]).select(
        "file_path", "bronze_rows"
    )
    assert dict(collect_sorted(report_df)) == dict.fromkeys(paths, 1)


def test_land_pages_rejects_path_traversal(spark, lake):
    with pytest.raises(Exception, match="is not below"):
        land_pages(
            create_df(
                spark, [("../escaped", *make_page("a", MARCH, 1)[1:])], PAGES_SCHEMA
            ),
            lake,
        )


def test_reregistering_adds_column_without_rewriting_files(spark, lake):
    folder = lake.bronze_folder("Counts")
    create_bronze_df(spark, ("1", "5", "a", None)).drop("N").write.parquet(
        f"{folder}/old/deep/down"
    )
    append_bronze(create_bronze_df(spark, ("2", "6", "b", MARCH)), folder)
    files = list_parquet_files(folder)
    assert (
        register_bronze(
            lake, replace(COUNTS_SPEC, fields=COUNTS_SPEC.fields[:1])
        ).count()
        == 2
    )
    register_bronze(lake, COUNTS_SPEC)
    rows = collect_sorted(spark.table("bronze.B_GIS_COUNTS"))
    assert rows == [("1", None, "a", None), ("2", "6", "b", MARCH)]
    assert list_parquet_files(folder) == files

    append_bronze(create_bronze_df(spark, ("3", "7", "c", APRIL)), folder)
    assert register_bronze(lake, COUNTS_SPEC).count() == 3


def test_managed_table_is_never_replaced(spark, lake):
    spark.range(1).write.saveAsTable("default.B_GIS_COUNTS")
    with pytest.raises(ValueError, match="not external"):
        register_bronze(replace(lake, bronze_database="default"), COUNTS_SPEC)


def test_rebuild_overwrites_silver_unless_strict_cast_fails(spark, lake):
    strict = CastOptions(strict=True)
    rebuild_silver(
        create_bronze_df(spark, ("9", "1", "a", MARCH)), COUNTS_SPEC, lake, strict
    )
    superseded = [("1", "x", "a", MARCH), ("1", "y", "a", APRIL)]
    rebuild_silver(
        create_bronze_df(spark, *superseded, ("1", "2", "b", APRIL)),
        COUNTS_SPEC,
        lake,
        strict,
    )
    with pytest.raises(Exception, match="Cannot convert N: many"):
        rebuild_silver(
            create_bronze_df(spark, ("1", "many", "c", APRIL)),
            COUNTS_SPEC,
            lake,
            strict,
        )
    assert collect_sorted(spark.table("silver.S_GIS_COUNTS")) == [(1, 2, APRIL, "b")]
    assert collect_sorted(read_silver(lake, COUNTS_SPEC)) == [(1, 2, APRIL, "b")]
    for recursive in (False, True):
        reader = spark.read.option("recursiveFileLookup", recursive)
        assert collect_sorted(reader.parquet(f"{lake.root}/silver/gis-counts")) == [
            (1, 2, APRIL, "b")
        ]


def test_next_writer_recovers_interrupted_swap(spark, lake, monkeypatch):
    silver_files = lake.silver_files("Counts")
    original_move = StoragePath.move_to
    silver_files.write(spark.range(1))

    def fail_on_final_move(source, target):
        assert not target.qualified().endswith(
            "silver/gis-counts"
        ), "stopped by the test"
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="stopped by the test"
    ):
        patch.setattr(StoragePath, "move_to", fail_on_final_move)
        silver_files.write(spark.range(5, 6))
    assert collect_sorted(
        lake.silver_files("Counts").read_for_update(spark.range(1).schema)
    ) == [(5,)]


def test_expiry_resumes_after_failure_and_is_idempotent(spark, lake, monkeypatch):
    timestamps = [None, "2024-01-01T00:00:00Z", MARCH, APRIL]
    rows = [
        (key, "5", "a", ts)
        for n, ts in enumerate(timestamps)
        for key in ("9", "9", str(n))
    ]
    append_bronze(create_bronze_df(spark, *rows), lake.bronze_folder("Counts"))
    assert register_bronze(lake, COUNTS_SPEC).count() == 12
    original_move = StoragePath.move_to
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            StoragePath,
            "move_to",
            lambda source, target: original_move(source, target) or 1 / 0,
        )
        expire_extracts(lake, COUNTS_SPEC, recent=1)
    for _ in range(2):
        assert collect_sorted(expire_extracts(lake, COUNTS_SPEC, recent=1)) == [
            (timestamps[1], "archived", 0, 3, 1),
            (MARCH, "quarterly", 3, 0, 0),
            (APRIL, "recent", 3, 0, 0),
            (None, "archived", 0, 3, 1),
        ]
    archive_df = scan_bronze(spark, lake.archive_folder("Counts"), COUNTS_SPEC)
    assert collect_sorted(archive_df) == collect_sorted(
        create_bronze_df(spark, *rows[:6])
    )
    assert collect_sorted(spark.table("bronze.B_GIS_COUNTS")) == collect_sorted(
        create_bronze_df(spark, *rows[6:])
    )


def test_expiry_rejects_files_with_mixed_extracts(spark, lake):
    mixed_df = create_bronze_df(spark, ("1", "5", "a", None), ("1", "5", "b", MARCH))
    mixed_df.write.parquet(lake.bronze_folder("Counts"))
    with pytest.raises(ValueError, match="Compact it first"):
        expire_extracts(lake, COUNTS_SPEC, recent=1)


def test_each_current_row_is_published_or_quarantined(spark, lake):
    bronze_df = create_bronze_df(
        spark, ("1", None, "a", MARCH), ("2", "3e9", "a", MARCH)
    )
    quarantine_df = publish_or_quarantine(bronze_df, COUNTS_SPEC, lake)
    assert quarantine_df.collect() == [
        ("2", "3e9", "a", MARCH, [("n", "3e9", "out_of_range")])
    ]
    assert collect_sorted(spark.table("silver.S_GIS_COUNTS")) == [(1, None, MARCH, "a")]


def test_compaction_drops_only_exact_duplicates_and_allows_later_appends(spark, lake):
    rows = [("1", "5", "a", MARCH)] * 5 + [
        ("1", None, "b", MARCH),
        ("2", "5", "c", None),
    ] * 2
    append_bronze(
        create_bronze_df(spark, *rows).repartition(6), lake.bronze_folder("Counts")
    )
    report_df = maintenance.compact_bronze(lake, COUNTS_SPEC)
    assert collect_sorted(report_df) == [(MARCH, 7, 2, 1, 2), (None, 2, 1, 1, 1)]
    assert set(collect_sorted(spark.table("bronze.B_GIS_COUNTS"))) == set(rows)
    assert len(list_parquet_files(lake.bronze_folder("Counts"))) == 2
    ingest.append_pages(
        create_df(spark, [make_page("d", APRIL, 3)], PAGES_SCHEMA), [COUNTS_SPEC], lake
    )
    assert read_bronze_ids(lake) == [1, 1, 2, 3]


def test_compaction_aborts_on_row_loss(spark, lake, monkeypatch):
    bronze_df = create_bronze_df(spark, ("1", "5", "a", MARCH), ("2", "6", "a", MARCH))
    append_bronze(bronze_df, lake.bronze_folder("Counts"))
    register_bronze(lake, COUNTS_SPEC)
    monkeypatch.setattr(
        maintenance,
        "append_bronze",
        lambda df, folder: append_bronze(df.limit(1), folder),
    )
    with pytest.raises(RuntimeError, match="old files stay in use"):
        maintenance.compact_bronze(lake, COUNTS_SPEC)
    assert spark.table("bronze.B_GIS_COUNTS").count() == 2 and read_bronze_ids(
        lake
    ) == [1, 2]


def test_compaction_rejects_spec_with_missing_columns(spark, lake):
    append_bronze(
        create_bronze_df(spark, ("1", "5", "a", MARCH)), lake.bronze_folder("Counts")
    )
    with pytest.raises(ValueError, match="would lose its columns N"):
        maintenance.compact_bronze(
            lake, replace(COUNTS_SPEC, fields=COUNTS_SPEC.fields[:1])
        )


def test_discovery_is_idempotent_and_handles_empty_files_and_unusual_layer_names(lake):
    folder = Path(lake.root, "gis-raw/_Old layer/20240301T000000Z")
    folder.mkdir(parents=True)
    for name in ("empty.geojson", "unfinished.part", ".hidden.geojson"):
        (folder / name).touch()
    discover_files(lake)
    discover_files(lake)
    pending_df = ingest.read_pending_pages(lake).select("layer", "ingest_ts", "body")
    assert collect_sorted(pending_df) == [("_Old layer", MARCH, "")]


def test_backfill_updates_only_lookup_columns_and_can_add_zone_layer(
    spark, tiny, tmp_path
):
    bronze_df = inputs.read_asset_history(spark, tiny.folder)
    folder = str(tmp_path / "copy")
    full_extent_zones = [
        (layer, "all", box(9e5, 1e5, 11e5, 3e5)) for layer in ("COUNCIL2021", "WARD")
    ]
    zones_df = create_df(
        spark, full_extent_zones, "zone_layer string, code string, geometry string"
    )
    maintenance.backfill_lookups(
        bronze_df, zones_df, ["COUNCIL2021", "WARD"], IdentityProjection(), folder
    )
    backfilled_df = spark.read.option("recursiveFileLookup", True).parquet(folder)
    unchanged_cols = [
        name for name in bronze_df.columns if not name.startswith("council2021")
    ]
    assert backfilled_df.columns == [
        *bronze_df.columns,
        "WARD",
        "WARD_DOMINANT",
        "WARD_AREAS",
    ]
    assert collect_sorted(backfilled_df.select(unchanged_cols)) == collect_sorted(
        bronze_df.select(unchanged_cols)
    )
    for row in backfilled_df.filter("geomtype = 'Polygon'").collect():
        assert json.loads(row.council2021_areas) == {
            "all": pytest.approx(row.area, rel=1e-3)
        }
        assert row.WARD == row.council2021_dominant == "all"


def test_merge_is_incremental_and_ignores_older_extracts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "merged"))
    compare_cols = ["objectid", "N"]
    march_rows = [("1", "5", "a", MARCH), ("2", "5", "a", MARCH)]
    merge_new_extracts(create_bronze_df(spark, *march_rows), table, compare_cols)
    merged_df = merge_new_extracts(
        create_bronze_df(spark, *march_rows, ("1", None, "b", APRIL)),
        table,
        compare_cols,
    )
    assert collect_sorted(merged_df) == [("1", None, MARCH, APRIL, 1)]
    assert collect_sorted(
        merge_new_extracts(create_bronze_df(spark, *march_rows), table, compare_cols)
    ) == collect_sorted(merged_df)
    assert len(table.versions()) == 2


def test_upsert_ignores_replayed_stale_version(spark, tmp_path):
    schema = "code string, lastsaved int, input_file string, last_update_ts timestamp, v string"
    jan_ts = datetime(2024, 1, 20, tzinfo=UTC)
    feb_ts = datetime(2024, 2, 20, tzinfo=UTC)
    exports_df = create_df(
        spark, [("A", 2, "jan", jan_ts, None), ("A", 1, "feb", feb_ts, "old")], schema
    )
    table = VersionedTable(spark, str(tmp_path / "register"))
    upsert_new_loads(exports_df.filter("input_file = 'jan'"), table)
    records_df = upsert_new_loads(exports_df, table)
    assert collect_sorted(records_df) == [("A", 2, "jan", jan_ts, None, jan_ts)]
    assert collect_sorted(upsert_load(records_df, exports_df)) == collect_sorted(
        records_df
    )
    assert len(table.versions()) == 2
