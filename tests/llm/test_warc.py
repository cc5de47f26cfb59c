"""The pages, the header-injection URL and the corrupt archive in this module are synthetic test data."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, with_extra_columns
from tillscope.llm import queries, warc

SCHEMA = "page_id long, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_gzip_members(archive_dir):
    """Yield the decompressed content of each gzip member in the directory's archives."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def round_trip(spark, pages_df, archive_dir, **dedup_options):
    warc.write_archives(
        warc.deduplicate(pages_df, **dedup_options),
        str(archive_dir),
        records_per_file=3,
    )
    return warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))


def test_sample_pages_round_trip(spark, small_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_sample_rows(small_dir, "pages")
    }
    expected = [
        (page_id, len(payload), digest(payload), "response", None)
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(queries.archived_pages(spark, small_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_payloads_are_deduplicated_and_restored(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS[1:], "x\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"]
    rows = [
        (index + offset, None, text)
        for index, text in enumerate(texts)
        for offset in (0, 100)
    ]
    rows += [
        (50, "http://a.example/\r\nWARC-Type: x", None),
        (None, "u", "a"),
        (60, "u", "twin"),
        (60, "u", "twin"),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "payload", "record_id"
    )

    expected = []
    for page_id, _, text in rows:
        original_id = texts.index(text or "") + 100 if text != "twin" else 60
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                (text or "").encode(),
                digest((text or "").encode()),
                *type_and_reference,
            )
        )
    result_df = round_trip(spark, pages_df, tmp_path / "crawl")
    assert_same_rows(
        result_df.select(
            "page_id", "payload", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )


def test_small_payloads_skip_deduplication_and_large_payloads_are_not_truncated(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], SCHEMA
    )
    pages_df = pages_df.union(spark.sql(f"SELECT 5, 'u', repeat('x', {17 << 20})"))
    result_df = round_trip(spark, pages_df, tmp_path / "crawl", min_payload_bytes=3)
    expected = [
        (1, 2, None),
        (2, 2, None),
        (3, 3, 4),
        (4, 3, None),
        (5, 17 << 20, None),
    ]
    assert_same_rows(
        result_df.selectExpr("page_id", "length(payload)", "refers_to"), expected
    )


def test_archives_conform_to_warc_spec(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/1", "<p>"), (2, "http://a.example/2", "<p>")], SCHEMA
    )
    warc.write_archives(
        warc.deduplicate(pages_df).coalesce(1),
        str(tmp_path / "crawl"),
        datetime(2024, 5, 6, tzinfo=UTC),
    )

    headers_by_type = {}
    for member in read_gzip_members(tmp_path / "crawl"):
        raw_headers, block = re.fullmatch(
            rb"(?s)WARC/1\.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", member
        ).groups()
        headers = dict(
            line.split(": ", 1) for line in raw_headers.decode().split("\r\n")
        )
        assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
            len(block),
            f"sha1:{digest(block)}",
        )
        assert block.endswith(b"<p>") == (headers["WARC-Type"] == "response")
        headers_by_type[headers["WARC-Type"]] = headers
    revisit = headers_by_type["revisit"]
    response = headers_by_type["response"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.example/2"
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-05-06T00:00:00Z"
    )


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    )
    with pytest.raises(PythonException, match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(
        spark, spark.createDataFrame([], SCHEMA), tmp_path / "crawl"
    ).isEmpty()
