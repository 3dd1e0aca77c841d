"""Read and write web archives (WARC 1.1), deduplicating payloads with revisit records.

The original record is chosen from headers alone, grouped by payload digest. Deduplication only
shuffles payloads for duplicate rows, or when there are too many revisits to broadcast. Even then
they are partitioned by page, never by digest alone, so a heavily duplicated payload causes no skew.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha1, struct

from peerlens.llm import arrays
from peerlens.llm.storage import create_file, open_file, settle
from peerlens.operators.lookup import LookupTable
from peerlens.operators.ordering import first_per_key
from peerlens.runtime import ensure_min_partitions
from peerlens.sources.files import create_empty_dir

ARCHIVE_BYTES = 2**30
_DOUBLE_CRLF = b"\r\n\r\n"
_PAGE_KEY = ["page_id", "digest"]
_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new or empty directory and return the files.

    Among identical payloads of at least ``min_bytes``, the page with the smallest id is written as
    the response and the rest as revisit records. Each record is a separate gzip member. Null html
    becomes an empty payload, and a null or empty URL becomes ``urn:page:<id>``. Rows are
    deduplicated on id and payload, rows with a null id are dropped, and other columns are ignored.
    Empty input produces no files. Pages are never split, even if they exceed ``archive_bytes``.
    """
    folder = create_empty_dir(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = (
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(ifnull(html, '')) AS payload"
        )
        .filter("page_id IS NOT NULL")
        .withColumn("digest", sha1("payload"))
    )
    duplicates = LookupTable(
        _find_duplicates(pages, min_bytes), _PAGE_KEY, any_repeated="any(is_repeated)"
    )
    pages = duplicates.attach_to(ensure_min_partitions(pages, "page_id"))
    if duplicates.figures.any_repeated:
        duplicate_rows = pages.filter("is_repeated").withColumn(
            "key", struct(*_PAGE_KEY)
        )
        deduplicated = first_per_key(duplicate_rows, "key", "url").drop("key")
        pages = pages.filter("is_repeated IS NOT TRUE").union(deduplicated)
    write_partition = partial(_write_task, folder, date, archive_bytes)
    return settle(
        pages.sortWithinPartitions(*_PAGE_KEY)
        .select(*_PAGE_KEY, "url", "payload", "first_id", "first_url")
        .mapInArrow(write_partition, arrays.to_spark_schema(_ARCHIVE_SCHEMA))
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in a directory.

    Each file is streamed by a single task. Revisits have null ``payload`` and ``payload_bytes``,
    and records from other writers have a null ``page_id``. A truncated record or a payload digest
    mismatch raises an error that includes the file path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for (path,) in arrays.batches_to_rows(batches)
            for record in _read_file(path)
        )
        return arrays.rows_to_batches(records, _RECORD_SCHEMA)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(folder)
        .select("path")
        .mapInArrow(read_partition, arrays.to_spark_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, whose page id becomes ``refers_to``.

    A revisit is matched to the response with the same digest and the smallest page id. If there is
    no match, these columns stay null. Drop ``payload`` first if only headers are needed.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    records = settle(records.drop("refers_to").selectExpr("struct(*) AS record"))
    is_revisit = expr("record.record_type <=> 'revisit'")
    responses = records.filter(~is_revisit).selectExpr(
        "record.payload_digest AS digest",
        f"struct(record.page_id, {', '.join(f'record.{name}' for name in payload_columns)}) AS response",
    )
    responses = settle(first_per_key(responses, "digest", "response.page_id"))
    revisits = (
        records.filter(is_revisit)
        .join(responses, expr("record.payload_digest = digest"), "left")
        .selectExpr(
            f"record.* EXCEPT ({', '.join(payload_columns)})",
            *(f"response.{name}" for name in payload_columns),
            "response.page_id AS refers_to",
        )
    )
    non_revisits = records.filter(~is_revisit).select("record.*")
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _find_duplicates(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages with duplicate rows (``is_repeated``) or the same payload as page ``first_id``."""
    headers = settle(
        pages.selectExpr(*_PAGE_KEY, "url", "length(payload) AS n_bytes")
        .groupBy(*_PAGE_KEY, "n_bytes")
        .agg(expr("min(struct(url)).url AS url"), expr("count(*) > 1 AS is_repeated"))
    )
    originals = settle(
        headers.filter(col("n_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(expr("min(struct(page_id, url)) AS original"), expr("count(*) AS n_pages"))
        .filter("n_pages > 1")
    )
    # Both sides of this join are plain shuffles, so Spark can split partitions skewed by a digest.
    return (
        headers.join(originals, "digest", "left")
        .selectExpr(
            *_PAGE_KEY,
            "is_repeated",
            "nullif(original.page_id, page_id) AS first_id",
            "if(original.page_id = page_id, NULL, original.url) AS first_url",
        )
        .filter("is_repeated OR first_id IS NOT NULL")
    )


def _write_task(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted pages. File names and contents are deterministic, so retries are idempotent."""
    partition_id = TaskContext.get().partitionId()
    written_files = []
    records = (
        _build_page_record(date, *row) for row in arrays.batches_to_rows(batches)
    )
    for file_index, first_record in enumerate(records):
        filename = f"pages-{partition_id:07d}-{file_index:05d}.warc.gz"
        with create_file(f"{folder}/{filename}") as stream:
            stream.write(_build_info_record(date, filename))
            for n_records, record in zip(count(1), chain([first_record], records)):
                stream.write(record)
                if stream.tell() >= archive_bytes:
                    break
            written_files.append((f"{folder}/{filename}", n_records, stream.tell()))
    return arrays.rows_to_batches(written_files, _ARCHIVE_SCHEMA)


def _build_info_record(date: str, filename: str) -> bytes:
    fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    block = b"software: peerlens\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        "warcinfo", _make_record_id(date, filename), date, fields, block
    )


def _build_page_record(
    date: str,
    page_id: int,
    digest: str,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    fields = {
        "WARC-Target-URI": _make_target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + _DOUBLE_CRLF
    record_id = _make_record_id(date, page_id, digest)
    if original_id is None:
        return _serialize_record(
            "response", record_id, date, fields, http_header + payload
        )
    fields |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _make_record_id(date, original_id, digest),
        "WARC-Refers-To-Target-URI": _make_target_uri(original_id, original_url),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _serialize_record("revisit", record_id, date, fields, http_header)


def _serialize_record(
    kind: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    fields |= {
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF, compresslevel=3, mtime=0
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _make_target_uri(page_id: int, url: str | None) -> str:
    """Build the target URI, percent-encoding spaces and line breaks to prevent header injection."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else f"urn:page:{page_id}"


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_file(path: str) -> Iterator[tuple]:
    with open_file(path) as raw:
        decompressed = (
            pa.CompressedInputStream(raw, "gzip") if path.endswith(".gz") else raw
        )
        try:
            for fields, block in _split_records(io.BufferedReader(decompressed, 2**16)):
                if fields.get("warc-type") in ("response", "revisit"):
                    yield _parse_record(fields, block)
        except (ValueError, KeyError, OSError) as error:
            raise ValueError(f"Cannot read the archive {path}: {error!r}") from error


def _split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        fields = {}
        while line := stream.readline().decode().strip():
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError("a record is cut off")
        yield fields, block


def _parse_record(fields: dict[str, str], block: bytes) -> tuple:
    record_id = fields["warc-record-id"]
    record_type = fields["warc-type"]
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    payload = None
    if record_type == "response":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
        if algorithm == "SHA1" and digest != _digest(payload):
            raise ValueError(f"the payload of {record_id} does not match its digest")
        digest = digest or _digest(payload)
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    payload_bytes = None if payload is None else len(payload)
    target_uri = fields.get("warc-target-uri")
    date = fields.get("warc-date")
    return (
        record_id,
        record_type,
        page_id,
        target_uri,
        date,
        digest or None,
        payload_bytes,
        payload,
    )
