import logging
from datetime import datetime

import pytest
from pyspark.sql.functions import col, desc, upper

from layerlake.operators import columns, snapshot
from layerlake.operators.register import prefixed_join
from layerlake.operators.silver import CastOptions, typed_projection
from layerlake.queries import inputs
from layerlake.sources.descriptors import Conventions, build_layer_spec, plan_refresh
from layerlake.spec import FieldSpec, LayerSpec
from tests.comparing import get_final_plan, create_df, collect_sorted
from tests.odd_tables import descriptor

LINEAGE_SCHEMA = "OBJECTID string, INGEST_TS string, INGEST_FILE string"
HISTORY_ROWS = [
    ("1", "T1", "a"),
    ("2", "T1", "a"),
    ("1", "T2", "b"),
    ("3", "T2", "b"),
    ("3", "T2", "c"),
    ("4", None, "d"),
]
SILVER_NAMES = {
    "OBJECTID": "OBJECTID",
    "SIZE_": "SIZE",
    "SIZE_CLASS": "SIZECLASS",
    "ASSET_SIZE": "ASSET_SIZE",
    "LAST_UPDATED_DATE": "LAST_EDITDATE",
    "CREATED_USER": "CREATOR",
    "UPDATED_USER": "EDITOR",
    "created_date": "CREATED_DATE",
    "Größe": "GRÖSSE",
}


def spec_from(spark, layer_type, fields, conventions=Conventions()):
    row = tuple(descriptor("Layer", layer_type, fields).values())
    descriptors_df = create_df(
        spark, [row], "layer string, url string, descriptor_json string"
    )
    return build_layer_spec(descriptors_df, "Layer", conventions)


def create_df_with_columns(spark, *names):
    return spark.range(1).selectExpr(*map(str, range(len(names)))).toDF(*names)


def test_ignored_columns_match_by_exact_name(spark):
    df = create_df_with_columns(
        spark, "AREA", "Area", "Shape__Area", "SHAPE__AREA", "ASSET_TYPE", "a.b"
    )
    assert columns.drop_ignored(df).first().asDict() == {
        "Area": 1,
        "SHAPE__AREA": 3,
        "a.b": 5,
    }


def test_columns_and_descriptors_get_the_same_silver_names(spark):
    spec = spec_from(
        spark, "Table", " ".join(f"{name}:Integer" for name in SILVER_NAMES)
    )
    renamed_df = columns.normalize_names(create_df_with_columns(spark, *SILVER_NAMES))
    assert (
        renamed_df.columns
        == [f.silver_name for f in spec.fields]
        == list(SILVER_NAMES.values())
    )


def test_typed_export_is_cast_to_strings_with_lineage_columns(spark, tmp_path):
    create_df_with_columns(spark, "OBJECTID", "SHAPE", "EXTRA").write.parquet(
        str(tmp_path / "export")
    )
    spec = spec_from(spark, "Table", "OBJECTID:OID SHAPE:Geometry ADDED:Double")
    lineage_df = columns.add_lineage_columns(
        spark.read.parquet(str(tmp_path / "export")), "T1"
    )
    bronze_df = columns.to_bronze_strings(lineage_df, spec.bronze_schema.names)
    row = bronze_df.first()
    assert bronze_df.schema.simpleString() == spec.bronze_schema.simpleString()
    assert row[:3] == ("0", "1", None) and "/export/part-" in row[3] and row[4] == "T1"
    assert "SHAPE" not in columns.drop_geometry_fields(bronze_df, spec.fields).columns


@pytest.mark.parametrize(("how", "count"), [("inner", 2), ("left", 3), ("full", 5)])
def test_prefixed_join_disambiguates_column_names(spark, how, count):
    schema = "id int, `DESC` string, `2040AREA` int"
    left_df = create_df(spark, [(1, "a", 0), (1, "b", 0), (None, "c", 0)], schema)
    right_df = create_df(spark, [(1, "x", 0), (2, "y", 0), (None, "z", 0)], schema)
    joined_df = prefixed_join(
        left_df, right_df, (col("id"), col("id")), ("Eam", "GIS"), how
    )
    assert joined_df.columns == [
        f"{p}_{name}" for p in ("Eam", "GIS") for name in left_df.columns
    ]
    assert joined_df.count() == count


def test_bronze_and_silver_column_order_with_custom_zone_layers(spark):
    conventions = Conventions(ignored_fields=("NOTE",), zone_layers=("WARD",))
    spec = spec_from(
        spark, "Feature Layer", "OBJECTID:OID NOTE:Blob SHAPE:Geometry", conventions
    )
    geometry_cols = "GEOMWKB GEOMWKT X Y LONGITUDE LATITUDE"
    bronze_cols = f"OBJECTID SHAPE INGEST_FILE INGEST_TS {geometry_cols} AREA LENGTH GEOMTYPE WARD".split()
    silver_cols = f"OBJECTID INGEST_TS INGEST_FILE {geometry_cols} LENGTH AREA GEOMTYPE WARD".split()
    typed_df = typed_projection(spark.createDataFrame([], spec.bronze_schema), spec)
    assert (
        spec.bronze_schema.names[:-8] == bronze_cols
        and typed_df.columns[:-8] == silver_cols
    )


def test_cast_options_override_lossy_defaults(spark):
    types = {
        "BIG": "BigInteger",
        "ID": "GUID",
        "DATA": "Blob",
        "AT": "Date",
        "N": "Integer",
    }
    spec = LayerSpec(
        "L", False, tuple(FieldSpec(n, t, None, n) for n, t in types.items())
    )
    row = ("9007199254740993", "{a}", "ab", "1730611800000", "x", "file", "T1")
    options = CastOptions(
        time_zone="Europe/Paris",
        keep_offset=True,
        exact_bigints=True,
        strip_braces=True,
        blob_width=None,
        converters={"Integer": upper},
    )
    typed_df = typed_projection(
        create_df(spark, [row], spec.bronze_schema.toDDL()), spec, options
    )
    paris_time = datetime(2024, 11, 3, 6, 30)
    assert collect_sorted(typed_df) == [
        (2**53 + 1, "a".ljust(36), b"ab", paris_time, 60, "X", "T1", "file")
    ]


def test_rejected_layer_warnings_list_invalid_fields(spark, odd, caplog):
    with caplog.at_level(logging.WARNING, "layerlake"):
        plan_refresh(inputs.descriptors(spark, odd.folder))
    messages = {message.split()[1]: message for message in caplog.messages}
    assert messages["Sundials"].endswith(": SIZE_, SIZE")
    assert messages["Orchards"].endswith(": Area")
    assert messages["Plaques"].endswith(": WORDING")
    assert "Wells" in messages and "Lawns" not in messages
    with pytest.raises(ValueError, match="Sundials"):
        inputs.load_layer_spec(spark, odd.folder, "Sundials")


def test_fields_that_differ_only_in_case_get_distinct_bronze_names(spark):
    spec = spec_from(spark, "Table", "OBJECTID:OID created_date:Date CREATED_DATE:Date")
    assert [
        (field.source_name, field.name, field.silver_name) for field in spec.fields[1:]
    ] == [
        ("created_date", "created_date", "CREATED_DATE"),
        ("CREATED_DATE", "CREATED_DATE_2", "CREATIONDATE"),
    ]


def test_deduplication_tiebreak_is_independent_of_row_order(spark):
    rows = [(None, "T1", "a", name) for name in "abcdef"]
    bronze_dfs = (
        create_df(spark, ordering, f"{LINEAGE_SCHEMA}, NAME string")
        for ordering in (rows, rows[::-1])
    )
    first_df, second_df = (
        snapshot.get_current_snapshot(df, then_by=["NAME"]) for df in bronze_dfs
    )
    assert (
        collect_sorted(first_df) == collect_sorted(second_df) and first_df.count() == 1
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        (HISTORY_ROWS * 2, [("1", "T2", "b"), ("3", "T2", "c")]),
        ([("1", None, "a"), ("1", None, "b")], [("1", None, "b")]),
        ([(None, "T1", "a"), (None, "T1", "b")], [(None, "T1", "b")]),
        ([], []),
    ],
)
def test_snapshot_returns_latest_extract_and_matches_rank_filter(spark, rows, kept):
    bronze_df = create_df(spark, rows, LINEAGE_SCHEMA)
    current_df = snapshot.get_current_snapshot(bronze_df)
    ranked_df = snapshot.filter_current_rows(snapshot.rank_versions(bronze_df)).select(
        *bronze_df.columns
    )
    assert (
        collect_sorted(current_df)
        == collect_sorted(snapshot.get_current_snapshot(current_df))
        == collect_sorted(ranked_df)
        == kept
    )


def test_ranks_tie_within_an_extract_and_have_gaps(spark):
    ranked_df = snapshot.rank_versions(create_df(spark, HISTORY_ROWS, LINEAGE_SCHEMA))
    ranks = {row[:3]: row[3:5] for row in collect_sorted(ranked_df)}
    assert [ranks[row] for row in HISTORY_ROWS] == [
        (2, 4),
        (1, 4),
        (1, 1),
        (2, 1),
        (1, 1),
        (1, 6),
    ]


def test_preview_applies_limit_and_sort_order(spark):
    bronze_df = create_df(spark, HISTORY_ROWS, LINEAGE_SCHEMA)
    assert snapshot.preview(bronze_df, 1).count() == 1
    assert collect_sorted(snapshot.preview(bronze_df, 1, [desc("OBJECTID")])) == [
        (1, "4", None, "d")
    ]


def test_snapshot_pushes_down_extract_filter_and_deduplicates_before_shuffle(
    spark, tiny
):
    plan = get_final_plan(
        inputs.read_current_assets(spark, tiny.folder).select("objectid", "status")
    )
    assert "PushedFilters: [EqualNullSafe(ingest_ts" in plan
    assert (
        "struct<objectid:string,status:string,ingest_file:string,ingest_ts:string>"
        in plan
    )
    assert "row_number(), 1, Partial" in plan
