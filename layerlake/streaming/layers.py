"""Streaming versions of the two main pipeline stages: pages to bronze, and bronze to silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from layerlake.operators.silver import typed_projection
from layerlake.operators.snapshot import get_current_snapshot
from layerlake.plans.ingest import append_pages
from layerlake.plans.publish import publish_silver
from layerlake.sources.lake import Lake
from layerlake.spatial.lookups import PlaceIndex
from layerlake.spec import LayerSpec
from layerlake.streaming.sinks import start_stream


def stream_to_bronze(
    pages_df: DataFrame,
    specs: Sequence[LayerSpec],
    lake: Lake,
    places: PlaceIndex | None,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the given layers' pages to bronze as they arrive, skipping pages already ingested."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_pages(batch_df, specs, lake, places)

    layer_pages_df = pages_df.filter(col("layer").isin([spec.name for spec in specs]))
    return start_stream(layer_pages_df, append_batch, checkpoint_path, trigger_interval)


def stream_to_silver(
    bronze_df: DataFrame,
    spec: LayerSpec,
    lake: Lake,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update a layer's silver table so that it matches a full rebuild.

    The stored table is the only state: it is merged with each micro-batch using the standard
    snapshot rule. A newer extract therefore replaces all existing rows, and late or replayed rows
    are handled correctly. Casting is lenient because a row may still be superseded.
    """
    silver_files = lake.silver_files(spec.table_name)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        typed_df = typed_projection(batch_df, spec)
        merged_df = get_current_snapshot(
            typed_df.union(silver_files.read_for_update(typed_df.schema))
        )
        publish_silver(merged_df, spec, lake, silver_files)

    return start_stream(bronze_df, merge_batch, checkpoint_path, trigger_interval)
