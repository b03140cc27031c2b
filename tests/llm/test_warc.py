"""Test WARC write/read round trips, including payloads that contain embedded fake records."""

import gzip
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerlake.llm import queries, sql
from layerlake.llm.warc_reader import read_warc
from layerlake.llm.warc_records import format_record
from layerlake.llm.warc_writer import write_warc
from tests.comparing import create_df, collect_sorted
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block, compress=False):
    return format_record({"WARC-Type": "resource"}, block, compress)


def read_payloads(spark, folder, **options):
    records_df = read_warc(spark, str(folder), **options).select(
        "file", "offset", "payload"
    )
    return [payload for *_, payload in collect_sorted(records_df)]


@pytest.mark.parametrize("block_bytes", [61, 2**20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, block_bytes):
    # The fake record in the second block ends at the same offset as its enclosing record,
    # so it links into the chain of real records.
    blocks = [record(b"false") * 9, record(b"false")[:-4], b"", b"WARC/1.1\r\n" * 30]
    blocks += [
        record(b"false", compress=True) * 5,
        random.Random(0).randbytes(900),
        b"last",
    ]
    (tmp_path / "a b%.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(b), 0) for b in blocks)
    )
    (tmp_path / "empty.warc").touch()
    assert read_payloads(spark, tmp_path, block_bytes=block_bytes) == blocks * 2


@pytest.mark.parametrize("compress", [False, True])
def test_truncated_file_raises_if_strict_else_returns_complete_records(
    spark, tmp_path, compress
):
    first, second = (
        record(block, compress) for block in (b"one", record(b"false") * 3)
    )
    (tmp_path / "cut.warc").write_bytes(first + second[:-9])
    with pytest.raises(ValueError, match=f"no whole record at byte {len(first)}"):
        read_warc(spark, str(tmp_path))
    assert read_payloads(spark, tmp_path, strict=False) == [b"one"]


def test_parses_headers_from_third_party_writer(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:warcinfo\r\nX-Note: two\r\n\tlines\r\ncontent-length: 2\r\n"
    (tmp_path / "other.warc").write_bytes(header + b"\r\nok\r\n\r\n")
    [row] = read_warc(spark, str(tmp_path)).collect()
    assert (row.record_type, row.fields["x-note"], row.payload) == (
        "warcinfo",
        "two lines",
        b"ok",
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, compress):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\n" + record(b"false").decode()]
    rows = [
        (n, f"http://example.org/é {n}\r\nX: y", html) for n, html in enumerate(texts)
    ]
    pages = corpus.with_conflicting_columns(
        create_df(spark, [*rows, (None, None, "p")], PAGES_SCHEMA), "payload"
    )
    files_df = write_warc(pages.repartition(2), str(tmp_path / "out"), compress)
    expected = [
        (f"http://example.org/é%20{n}%0D%0AX:%20y", (html or "").encode())
        for n, _, html in rows
    ]
    result_df = read_warc(spark, str(tmp_path / "out"), block_bytes=9000).select(
        "url", "payload"
    )
    assert to_multiset(result_df) == to_multiset([*expected, ("about:blank", b"p")])
    for file_uri, record_count in collect_sorted(files_df):
        data = Path(file_uri.removeprefix("file:")).read_bytes()
        assert (gzip.decompress(data) if compress else data).count(
            b"WARC-Date: 2"
        ) == record_count
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path / "out"))


def assert_job_output(spark, folder):
    expected = to_multiset(
        corpus.run_sql(sql.load_statement("warc_round_trip"), folder, "pages")
    )
    assert to_multiset(queries.warc_round_trip(spark, str(folder))) == expected
    return expected


def test_duplicate_payloads_become_revisit_records_of_lowest_id(
    spark, tmp_path, as_if_large
):
    rows = [(n, "é" * 50) for n in range(90, 10, -1)] + [
        (11, "é" * 50),
        (None, "é" * 50),
    ]
    rows += [
        (1, "x" * 99),
        (2, "x" * 99),
        (3, None),
        (4, ""),
        (None, "y" * 100),
        (None, "y" * 100),
    ]
    ids, texts = zip(*rows)
    pages = pa.table({"page_id": ids, "url": texts, "html": texts})
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert (
        sum(row[3:] == ("revisit", 11) for row in assert_job_output(spark, tmp_path))
        == 80
    )


def test_job_matches_reference_sql_on_sample_and_empty_input(spark, small, tmp_path):
    assert_job_output(spark, small.folder)
    pq.write_table(
        pq.read_table(f"{small.folder}/pages.parquet")[:0], tmp_path / "pages.parquet"
    )
    assert not assert_job_output(spark, tmp_path)
