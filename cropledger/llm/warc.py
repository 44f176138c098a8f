"""Write web pages to WARC archives with revisit records, and read archives sequentially."""

import base64
import itertools
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, sha1, struct, unhex

from cropledger.llm.tasks import arrow_schema, utf8
from cropledger.llm.warc_records import (
    CorruptRecordError,
    Record,
    encode_record,
    parse_fields,
    read_records,
)
from cropledger.storage.scratch import materialize
from cropledger.storage.shared_files import create_file, create_empty_folder, open_file

NO_URL = "about:blank"
RECORD_COLUMNS = (
    "file string, offset bigint, length bigint, record_type string, record_id string, url string, "
    "captured_at string, page_id bigint, refers_to bigint, refers_to_record string, "
    "payload_bytes bigint, payload_digest string, payload binary, problem string"
)
SALTS = 1024
_BATCH_BYTES = 4 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation) or NO_URL


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {_target_uri(page)} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_capture(capture: dict, warc_date: str, level: int) -> bytes:
    page = capture["page"]
    original = capture["original"]
    digest = "sha1:" + base64.b32encode(capture["sha1"]).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    return encode_record(
        fields,
        _HTTP_HEAD % capture["payload_bytes"] + (capture["payload"] or b""),
        level,
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with either its ``payload`` or, for a duplicate, a reference to the ``original`` page.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks. The key is salted to
    avoid skew, so the window sees only one row per payload and salt. The table of duplicate payloads is
    materialized so that Spark knows its size and can broadcast it when small, instead of shuffling the pages.
    """
    page = struct(
        isnull("page_id").alias("lacks_id"), "page_id", utf8("url").alias("url")
    )
    hashed = pages.select(page.alias("page"), utf8("html").alias("payload")).selectExpr(
        "*",
        "octet_length(payload) AS payload_bytes",
        "unhex(sha2(payload, 256)) AS content",
        f"pmod(xxhash64(page), {SALTS}) AS salt",
    )
    hash_window = Window.partitionBy("content")
    originals = materialize(
        hashed.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content", "salt")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .withColumns(
            {
                "original": F.min("original").over(hash_window),
                "copies": F.sum("copies").over(hash_window),
            }
        )
        .filter("copies > 1")
        .drop("copies")
    )
    return (
        hashed.join(originals, ["content", "salt"], "left")
        .withColumns(
            {"original": expr("nullif(original, page)"), "sha1": unhex(sha1("payload"))}
        )
        .selectExpr(
            "page",
            "original",
            "sha1",
            "payload_bytes",
            "if(original IS NULL, payload, NULL) AS payload",
        )
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to the empty ``folder``, with one file per partition.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest ``page_id`` (nulls last,
    ties broken by URL) gets a response record and the rest get revisit records. Returns ``(file, n_records)``.

    A null ``html`` becomes an empty payload. A null or empty URL is written as ``about:blank``, and invalid
    URI characters are percent-encoded. Duplicate rows produce identical records. Other columns are
    ignored, and empty input produces no files.
    """
    folder = create_empty_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            capture.as_py() for batch in batches for capture in batch.to_struct_array()
        )
        if (first := next(captures, None)) is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        with create_file(path) as stream:
            for capture in itertools.chain([first], captures):
                stream.write(_encode_capture(capture, warc_date, level))
                n_records += 1
        yield pa.record_batch({"file": [path], "n_records": [n_records]})

    return materialize(
        _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
            write_partition, "file string, n_records bigint"
        )
    )


def _parse_int64(text: str | None) -> int | None:
    is_number = text and re.fullmatch("-?[0-9]{1,19}", text)
    return int(text) if is_number and -(1 << 63) <= int(text) < 1 << 63 else None


def _record_to_row(path: str, record: Record, with_payload: bool) -> dict:
    fields = record.fields
    if record.payload is None:
        payload_bytes = _parse_int64(
            parse_fields(record.http_head).get("content-length")
        )
    else:
        payload_bytes = len(record.payload)
    return {
        "file": path,
        "offset": record.offset,
        "length": record.length,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": payload_bytes,
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": record.payload if with_payload else None,
        "problem": record.problem,
    }


def read_warc(
    spark: SparkSession, folder: str, *, with_payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``folder``, from any WARC writer, as one ``RECORD_COLUMNS`` row per record.

    Each task streams one file at a time and validates each gzip member's CRC, framing and digests. Corrupt
    records fail the job; with ``strict=False`` they produce a row with ``problem`` set and reading continues.
    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records, which omit it.
    With ``with_payloads=False``, payloads are verified but not returned.
    """
    schema = arrow_schema(RECORD_COLUMNS)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, buffered_bytes = [], 0
            with open_file(path) as stream:
                for record in read_records(stream):
                    if strict and record.problem:
                        raise CorruptRecordError(
                            f"{path} at byte {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(path, record, with_payloads))
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .select("path")
    )
    return paths.mapInArrow(read_partition, RECORD_COLUMNS)
