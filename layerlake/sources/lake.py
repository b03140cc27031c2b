"""Folder layout and catalog table naming for the data lake."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerlake.functions.expressions import quoted, text_literal
from layerlake.sources.files import StoragePath
from layerlake.sources.versions import ReplacedTable, VersionedTable

RAW_PREFIX = "gis-raw/"
BRONZE_PREFIX = "bronze/gis-bronze/"
REWRITE_PREFIX = "bronze/rewritten/"
ARCHIVE_PREFIX = "archive/gis-bronze/"
SILVER_PREFIX = "silver/gis-"
SUPERSEDED_PREFIX = "superseded/gis-"
BRONZE_TABLE_PREFIX = "B_GIS_"
SILVER_TABLE_PREFIX = "S_GIS_"


@dataclass(frozen=True)
class Lake:
    """A data lake under one root path, on storage shared by all executors."""

    spark: SparkSession
    root: str
    bronze_database: str = "bronze"
    silver_database: str = "silver"

    def bronze_folder(self, layer: str) -> str:
        """Return the layer's current bronze folder: its latest rewrite, or else the original."""
        rewrite = self.bronze_rewrites(layer).latest()
        return (
            rewrite.folder
            if rewrite
            else f"{self.root}/{BRONZE_PREFIX}{encode_folder_name(layer)}"
        )

    def bronze_rewrites(self, layer: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{REWRITE_PREFIX}{encode_folder_name(layer)}"
        )

    def archive_folder(self, layer: str) -> str:
        return f"{self.root}/{ARCHIVE_PREFIX}{encode_folder_name(layer)}"

    def silver_folder(self, layer: str) -> str:
        return f"{self.root}/{SILVER_PREFIX}{encode_folder_name(layer).lower()}"

    def silver_files(self, layer: str) -> ReplacedTable:
        superseded_folder = (
            f"{self.root}/{SUPERSEDED_PREFIX}{encode_folder_name(layer).lower()}"
        )
        return ReplacedTable(self.spark, self.silver_folder(layer), superseded_folder)

    def quarantine_folder(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def log_folder(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def bronze_table(self, layer: str) -> str:
        return (
            f"{self.bronze_database}.{BRONZE_TABLE_PREFIX}{_encode_identifier(layer)}"
        )

    def silver_table(self, layer: str) -> str:
        return (
            f"{self.silver_database}.{SILVER_TABLE_PREFIX}{_encode_identifier(layer)}"
        )

    def recreate_table(self, table: str, folder: str, schema: StructType) -> DataFrame:
        """Drop and recreate ``database.table`` over all Parquet files under a folder, and read it.

        The table is external, so dropping the previous definition does not delete any data files.
        """
        database = table.rpartition(".")[0]
        if self._exists(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        else:
            location_clause = self._location(f"{self.root}/{database}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}"
            )
        columns_ddl = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet"
            f" OPTIONS (recursiveFileLookup 'true') {self._location(folder)}"
        )
        return self.spark.table(table)

    def refresh_table(self, table: str, folder: str, schema: StructType) -> DataFrame:
        """Like ``recreate_table``, but update the location in place if the schema is unchanged."""
        if self._exists(table):
            if self.spark.table(table).schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {table} SET {self._location(folder)}")
                return self.spark.table(table)
        return self.recreate_table(table, folder, schema)

    def _exists(self, table: str) -> bool:
        exists = self.spark.catalog.tableExists(table)
        if exists and self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not external; replacing it would delete its data."
            )
        return exists

    def _location(self, folder: str) -> str:
        return f"LOCATION {text_literal(StoragePath(self.spark, folder).qualified())}"


def encode_folder_name(layer: str) -> str:
    """Encode a layer name as a non-hidden path segment, escaping unsafe characters as ``~<hex>``."""
    return re.sub(
        r"^_|[^\w -]",
        lambda match: f"~{match[0].encode().hex()}",
        layer,
        flags=re.ASCII,
    )


def _encode_identifier(layer: str) -> str:
    """Encode a layer name for use in a table name, hex-escaping invalid characters."""
    return re.sub(
        r"\W", lambda match: f"_x{match[0].encode().hex()}_", layer, flags=re.ASCII
    ).upper()
