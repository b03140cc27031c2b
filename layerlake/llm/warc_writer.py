"""Write pages to WARC files, deduplicating payloads with revisit records."""

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, make_valid_utf8, sha2

from layerlake.functions.expressions import column
from layerlake.llm import blocks
from layerlake.llm.batches import map_batches, slices
from layerlake.llm.grouping import materialize_lookup
from layerlake.llm.warc_records import format_record
from layerlake.operators.execution import scratch_table

PAGE_ID_FIELD = "WARC-Page-ID"
# Profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_URL_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_page_record(page: dict, date: str, compress: bool) -> bytes:
    is_revisit = page["original"] not in (None, page["id"])
    url = _UNSAFE_URL_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        PAGE_ID_FIELD: page["id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    return format_record(
        fields, http_header if is_revisit else http_header + page["payload"], compress
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one record per row to a new folder and return each ``file`` with its ``n_records``.

    Among rows with identical payloads of at least ``revisit_bytes`` bytes, the row with the
    smallest id is written as a response and the rest as revisits of it. Rows tied for that id are
    all written as responses with the same record id, and a null id never counts as the smallest.
    String payloads are stored as UTF-8 and null payloads as empty. A missing URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Each partition
    is written to one file.
    """
    output_folder = blocks.create_output_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    hashed_pages = pages.select(
        column(id_col).cast("long").alias("id"),
        make_valid_utf8(column(url_col).cast("string")).alias("url"),
        coalesce(column(payload_col).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    digest_groups = hashed_pages.filter(length("payload") >= revisit_bytes).groupBy(
        "digest"
    )
    digest_groups = digest_groups.agg(
        F.min("id").alias("original"), count("*").alias("rows")
    )
    originals = materialize_lookup(digest_groups.filter("rows > 1").drop("rows"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        if (first_batch := next(batches, None)) is None:
            return
        n_records = 0
        with blocks.part_file(output_folder, ".warc.gz" if compress else ".warc") as (
            path,
            stream,
        ):
            for batch in chain([first_batch], batches):
                for batch_slice in slices(batch["payload"]):
                    records = (
                        _format_page_record(page, date, compress)
                        for page in batch[batch_slice].to_pylist()
                    )
                    stream.write(b"".join(records))
                n_records += len(batch)
        yield [path], [n_records]

    pages_with_originals = originals.join(hashed_pages, ["digest"], "left")
    return scratch_table(
        map_batches(
            pages_with_originals, write_partition, "file string, n_records long"
        )
    )
