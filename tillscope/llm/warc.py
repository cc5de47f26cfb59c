"""Web archives (WARC 1.1) that store each payload once and record duplicate captures as revisits.

Deduplication and revisit resolution shuffle the headers by payload digest. Payloads are never
grouped, so even a page that makes up a third of the crawl does not cause a skewed task.
"""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillscope import filesystem
from tillscope.llm.columns import enrich_from_lookup, text_or_empty
from tillscope.operators.frames import aggregate, with_columns, alias_columns
from tillscope.operators.joins import (
    lookup_join,
    materialize_with_join_hint,
    salted_lookup_join,
)

# Constants defined by the WARC standard and RFC 4648.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def sha1_base32(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the format used in WARC files."""
    hex_chunks = regexp_extract_all(sha1(payload), lit("(.{10})"))
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(array_join(base32_chunks, ""), _BASE32_HEX, _BASE32)


def deduplicate(
    pages: DataFrame,
    min_payload_bytes: int = 0,
    payload: str = "html",
    url: str = "url",
    id_column: str = "page_id",
) -> DataFrame:
    """Deduplicate text or binary payloads, returning one record per page for `write_archives`.

    Among identical payloads of at least `min_payload_bytes`, the page with the largest id is the response
    and the others are revisits of it. Smaller payloads are all responses.

    A null payload is treated as empty, and payloads may be of any length. Null ids rank lowest, and ties
    go to the larger record id. Rows with the same id, URL and payload produce identical records. A null
    URL is written as `about:blank`. Other columns are ignored, and empty input gives empty output.
    """
    content = text_or_empty(col(payload).cast("string")).cast("binary")
    target_uri = coalesce(url, lit("about:blank"))
    captures = pages.select(
        *alias_columns(
            {"page_id": col(id_column), "url": target_uri, "payload": content}
        )
    )
    with_digest = captures.withColumn("payload_digest", sha1_base32("payload"))
    records = with_digest.withColumn(
        "record_id", _make_record_id("page_id", "url", "payload_digest")
    )

    headers = records.where(length("payload") >= min_payload_bytes).drop("payload")
    digest_groups = aggregate(
        headers,
        ["payload_digest"],
        n="count(*)",
        top="max(struct(page_id, record_id, url))",
    )
    originals = digest_groups.where("n > 1").selectExpr(
        "payload_digest", "n", "top.record_id AS original_id", "top.url AS original_url"
    )
    revisits = (
        salted_lookup_join(headers, originals, ["payload_digest"], "n")
        .where("record_id != original_id")
        .select("record_id", "original_id", "original_url")
        .distinct()
    )
    return with_columns(
        lookup_join(records, materialize_with_join_hint(revisits), ["record_id"]),
        record_type="if(original_id IS NULL, 'response', 'revisit')",
        payload_bytes="bigint(length(payload))",
        payload="if(original_id IS NULL, payload, NULL)",
    )


def _make_record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    records: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    records_per_file: int = 10_000,
) -> None:
    """Write the output of `deduplicate` to a new folder as `.warc.gz` files, one gzip member per record.

    Spark's writer commits the files, so executor loss leaves no partial or duplicate archives, and any
    file system that Spark supports works. Records are timestamped with `captured_at`, which defaults to now.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = records.mapInArrow(partial(_compress_records, date), "member binary")
    writer = members.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    fs, output_dir = filesystem.resolve(records.sparkSession, folder)
    for path in (status.getPath() for status in fs.listStatus(output_dir)):
        if path.getName().endswith(".txt"):
            _, archive_path = filesystem.resolve(
                records.sparkSession, f"{path.toString()[:-4]}.warc.gz"
            )
            if not fs.rename(path, archive_path):
                raise OSError(f"Cannot rename {path.toString()}")


def _compress_records(
    date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            records = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
            yield pa.record_batch(
                {
                    "member": [
                        _compress_unterminated_member(_serialize_record(record, date))
                        for record in records
                    ]
                }
            )


def _compress_unterminated_member(record: bytes) -> bytes:
    """Return a gzip member without its trailing zero byte, which the writer adds back as the line separator.

    That is the most significant byte of the record size. From 16 MiB it is non-zero, so an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _serialize_record(record: dict, date: str) -> bytes:
    """Serialize a record with newly generated headers. A revisit keeps the HTTP headers and omits the payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record["payload_bytes"],
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        record["payload"] or b""
    )
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"], safe=punctuation),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record["record_type"] == "revisit":
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record["original_id"],
            "WARC-Refers-To-Target-URI": quote(
                record["original_url"], safe=punctuation
            ),
            "WARC-Refers-To-Date": date,
        }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses and revisits from a folder's `.warc` and `.warc.gz` files. Revisits have no payload.

    A task holds one compressed file (under 2 GiB) in memory and decompresses it record by record. A response's
    `payload_digest` is computed from the bytes read. A corrupt file raises an error that includes its path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    records = files.select("path", "content").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn(
        "payload_digest", coalesce(sha1_base32("payload"), "payload_digest")
    )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            raw = io.BytesIO(content.as_py())
            stream = (
                io.BufferedReader(gzip.GzipFile(fileobj=raw))
                if path.endswith(".gz")
                else raw
            )
            try:
                for records in batched(_parse_records(stream), _RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            except Exception as error:
                error.add_note(f"Cannot read the archive {path}")
                raise


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    for first_line in filter(bytes.strip, stream):
        if not first_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a version line")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(content_length := int(fields["content-length"]))
        if len(block) < content_length:
            raise ValueError("a record is cut short")
        if fields["warc-type"] in ("response", "revisit"):
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(b"\r\n\r\n")[2] if is_http else block
            yield {
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "page_id": (
                    int(fields["warc-page-id"]) if "warc-page-id" in fields else None
                ),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[
                    2
                ]
                or None,
                "payload": payload if fields["warc-type"] == "response" else None,
            }


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its response on the payload digest, and copy the `inherited` columns.

    Every record is returned, with `refers_to` added or replaced: the response's page id, or null for
    responses and unmatched revisits. If several responses match, the one with the largest page id is
    used. `records` is scanned three times, so it should come from a materialized table.
    """
    revisit_digests = (
        records.where("record_type = 'revisit'").select("payload_digest").distinct()
    )
    responses = lookup_join(
        records.where("record_type = 'response'"),
        revisit_digests,
        ["payload_digest"],
        "left_semi",
    )
    originals = aggregate(
        responses, ["payload_digest"], top=F.max(struct("page_id", *inherited))
    )
    is_revisit = col("record_type") == "revisit"

    def resolve_columns(match: Column) -> dict[str, Column]:
        copied_columns = {
            name: when(is_revisit, match["top"][name]).otherwise(col(name))
            for name in inherited
        }
        return {
            **copied_columns,
            "refers_to": when(is_revisit, match["top"]["page_id"]),
        }

    return enrich_from_lookup(
        records, {"payload_digest": col("payload_digest")}, originals, resolve_columns
    )
