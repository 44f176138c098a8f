"""Tests for reading and writing WARC archives, using synthetic pages and deliberately corrupted records."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from cropledger.llm.queries import archived_pages, reference_sql
from cropledger.llm.warc import read_warc, write_warc
from cropledger.llm.warc_records import encode_record, read_records
from tests.llm.support import with_clashing_columns
from tests.support.compare import DuckDbReference, assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def member(
    block: bytes, length: object = None, fields: str = "", end: bytes = b"\r\n\r\n"
) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\n{fields}content-length: {len(block) if length is None else length}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + end)


def test_sample_round_trip_matches_reference_sql(spark, sample_dir):
    pages = archived_pages(spark, sample_dir).collect()
    actual = [
        (*page[:2], base64.b32decode(page.payload_digest).hex(), *page[3:])
        for page in pages
    ]
    assert_same_rows(
        actual, DuckDbReference(sample_dir).rows(reference_sql("archived_pages"))
    )


def test_edge_case_pages_round_trip_and_duplicate_payloads_become_revisits(
    spark, tmp_path
):
    rows = [
        (5, "http://a.example/5", "same"),
        (2, "http://a.example/2", "same"),
        (None, "http://a.example/", "same"),
    ]
    rows += [
        (7, None, None),
        (6, "", ""),
        (8, "http://a.example/ä b\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
    ]
    rows += [
        (9, "http://a.example/" + "u" * 5000, random.Random(0).randbytes(3 << 20).hex())
    ]
    rows += [(10, "http://a.example/10", "twice")] * 2
    summary_df = write_warc(
        with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(tmp_path / "a b"),
    )
    assert sum(row.n_records for row in summary_df.collect()) == len(rows)

    records = read_warc(spark, str(tmp_path / "a b")).collect()
    revisits = {5: 2, None: 2, 7: 6}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert_same_rows(
        [
            (record.page_id, record.refers_to, record.payload_bytes, record.payload)
            for record in records
        ],
        [
            (page, revisits.get(page), len(body), None if page in revisits else body)
            for page, body in payloads
        ],
    )
    by_page = {record.page_id: record for record in records}
    assert by_page[5].refers_to_record == by_page[2].record_id != by_page[5].record_id
    assert (by_page[7].url, by_page[8].url) == (
        "about:blank",
        "http://a.example/%C3%A4%20b%0D%0AWARC-Type:%20x",
    )
    for record in records:
        content = (tmp_path / "a b" / record.file.rpartition("/")[2]).read_bytes()
        assert gzip.decompress(
            content[record.offset : record.offset + record.length]
        ).startswith(b"WARC/1.1\r\n")


def test_deduplicates_skewed_payload_but_not_small_payloads(spark, tmp_path):
    pages_df = spark.range(3000).selectExpr(
        "id AS page_id", "'u' AS url", "if(id < 10, 'no', 'hot') AS html"
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    counts_df = (
        read_warc(spark, str(tmp_path)).groupBy("record_type", "refers_to").count()
    )
    assert_same_rows(counts_df, [("response", None, 11), ("revisit", 10, 2989)])
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_input(spark, tmp_path):
    assert write_warc(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()


def test_third_party_records_of_any_size_are_framed_by_content_length():
    blocks = [
        random.Random(size).randbytes(size)
        for size in [0, *range(880, 1030, 7), 16_300, 16_384, 100_000]
    ]
    fields = [
        f"WARC-Block-Digest:\r\n\tSHA-256:{hashlib.sha256(block).hexdigest()}\r\n"
        for block in blocks
    ]
    content = b"".join(
        member(block, fields=field) for block, field in zip(blocks, fields)
    )
    assert [(r.payload, r.problem) for r in read_records(io.BytesIO(content))] == [
        (b, None) for b in blocks
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (member(b"abc", length=2), "Content-Length"),
        (member(b"abc", length=5000), "Content-Length"),
        (member(b"abc", length="-3"), "Content-Length"),
        (member(b"abc", end=b"\r\n\r\n" + bytes(1 << 20)), "Content-Length"),
        (member(b"abc", fields="WARC-Block-Digest: sha1:AAAA\r\n"), "block-digest"),
        (member(b"abc", fields="WARC-Payload-Digest: sha1:AAAA\r\n"), "payload-digest"),
        (member(b"abc")[:-8] + bytes(8), "data check"),
        (member(b"abc")[:30], ""),
        (gzip.compress(b"no record"), "version line"),
        (b"no gzip \x1f\x8b\x08 at all", "header check"),
    ],
    ids=range(10),
)
def test_reader_reports_corrupt_record_and_continues(damaged, problem):
    valid = encode_record({"WARC-Type": "resource"}, b"sound", level=6)
    before, corrupt, after = read_records(io.BytesIO(valid + damaged + valid))
    assert (before.payload, after.payload, before.problem, after.problem) == (
        b"sound",
        b"sound",
        None,
        None,
    )
    assert problem in corrupt.problem and (corrupt.offset, corrupt.length) == (
        len(valid),
        len(damaged),
    )


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"whole") + member(b"cut off")[:-12])
    records_df = read_warc(spark, str(tmp_path), strict=False).select(
        "payload", "problem"
    )
    assert records_df.collect() == [
        (b"whole", None),
        (None, "the file ends inside a gzip member"),
    ]
    with pytest.raises(PythonException, match="ends inside"):
        read_warc(spark, str(tmp_path)).collect()
