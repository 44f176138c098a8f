"""Encode and sequentially read WARC 1.1 (ISO 28500) records, stored as one gzip member each."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 << 20
MAX_BLOCK_BYTES = (1 << 31) - 1
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 16 << 10
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one well-formed record."""


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _digest_matches(labelled_digest: str, data: bytes) -> bool:
    """Return whether ``data`` matches a base32 or hexadecimal digest such as ``sha1:...``."""
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest and omitting ``None`` fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, level, mtime=0
    )


@dataclass
class Record:
    """A record parsed from ``length`` bytes at ``offset`` in a file, or only a ``problem`` if parsing failed."""

    offset: int
    length: int
    fields: dict[str, str] = field(default_factory=dict)
    http_head: bytes = b""
    payload: bytes | None = None
    problem: str | None = None


class _GzipMemberReader:
    """Reads gzip members from a stream, decompressing each one lazily."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._inflater = None

    @property
    def offset(self) -> int:
        return self._stream.tell() - len(self._pending)

    def open_next(self) -> bool:
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._pending = self._pending or self._stream.read(_CHUNK_BYTES)
        return bool(self._pending)

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer at the end of the member, where zlib verifies the CRC."""
        parts = []
        while size > 0 and not self._inflater.eof:
            data = self._pending or self._stream.read(_CHUNK_BYTES)
            parts.append(self._inflater.decompress(data, size))
            if not (data or parts[-1] or self._inflater.eof):
                raise CorruptRecordError("the file ends inside a gzip member")
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            size -= len(parts[-1])
        return b"".join(parts)

    def seek_member_after(self, offset: int) -> None:
        """Seek to the next gzip magic number after ``offset``, or to EOF if there is none."""
        self._stream.seek(offset + 1)
        buffer = b""
        while (magic_index := buffer.find(_GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(_CHUNK_BYTES)
        ):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._pending = buffer[magic_index:] if magic_index >= 0 else b""


def _read_frame(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """The fields and block of the open member. ``Content-Length`` alone says where the block ends."""
    buffer = reader.read(1024)
    if not buffer.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    while BLANK_LINE not in buffer:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := reader.read(len(buffer))):
            raise CorruptRecordError("the header doesn't end")
        buffer += chunk
    header, _, body = buffer.partition(BLANK_LINE)
    fields = parse_fields(header)
    content_length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,10}", content_length)
        or (length := int(content_length)) > MAX_BLOCK_BYTES
    ):
        raise CorruptRecordError("no usable Content-Length")
    body += reader.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise CorruptRecordError("the member doesn't end where Content-Length says")
    return fields, body[:length]


def _verify_record(
    offset: int, length: int, fields: dict[str, str], block: bytes
) -> Record:
    record = Record(offset, length, fields, payload=block)
    if fields.get("content-type", "").startswith("application/http"):
        record.http_head, _, record.payload = block.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        record.payload = None
    full_payload = None if "warc-truncated" in fields else record.payload
    for name, data in (
        ("warc-block-digest", block),
        ("warc-payload-digest", full_payload),
    ):
        if (
            name in fields
            and data is not None
            and not _digest_matches(fields[name], data)
        ):
            record.problem = f"{name} doesn't match"
    return record


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read a file sequentially, keeping one record in memory at a time.

    Each corrupt byte range yields a single record with ``problem`` set, and reading resumes at the next
    valid gzip member. The records' offsets and lengths therefore cover every byte of the file.
    """
    reader = _GzipMemberReader(stream)
    corrupt_record = None
    while reader.open_next():
        offset = reader.offset
        try:
            fields, block = _read_frame(reader)
        except (CorruptRecordError, zlib.error) as error:
            reader.seek_member_after(offset)
            corrupt_record = corrupt_record or Record(offset, 0, problem=str(error))
            corrupt_record.length = reader.offset - corrupt_record.offset
            continue
        if corrupt_record:
            yield corrupt_record
            corrupt_record = None
        yield _verify_record(offset, reader.offset - offset, fields, block)
    if corrupt_record:
        yield corrupt_record
