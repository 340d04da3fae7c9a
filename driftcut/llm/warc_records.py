"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"

SEGMENT_NUMBER = "WARC-Segment-Number"
SEGMENT_ORIGIN = "WARC-Segment-Origin-ID"
SEGMENT_TOTAL = "WARC-Segment-Total-Length"

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcFormatError(ValueError):
    """Raised when WARC data is malformed."""


class WarcRecord(NamedTuple):
    """A parsed WARC record. The header names in ``fields`` are lowercase."""

    fields: dict[str, str]
    block: bytes

    def field(self, name: str) -> str | None:
        return self.fields.get(name.lower())

    def number(self, name: str) -> int | None:
        value = self.field(name) or ""
        return (
            int(value)
            if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
            else None
        )


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    return encode_base32(hashlib.sha1(payload).digest())


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    return (
        _format_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + CRLF
        + CRLF
    )


HTTP_RESPONSE_HEADER = _format_header(
    "HTTP/1.1 200 OK",
    {"Content-Type": "text/html; charset=utf-8", "Transfer-Encoding": "chunked"},
)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding. Chunk extensions and trailers are skipped."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        end = chunk_header.end() + size
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[chunk_header.end() : end])
        position = end + len(CRLF)
    raise WarcFormatError("broken chunk framing")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the first blank line. An indented line continues the previous field."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an archive, raising ``WarcFormatError`` at the first corrupt one."""
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("no record where one should start")
            header = WarcRecord(_read_fields(stream), b"")
            length = header.number("Content-Length")
            block = stream.read(length) if length and 0 < length < 2**31 else b""
            if len(block) != length:
                raise WarcFormatError("record shorter than declared")
            yield WarcRecord(header.fields, block)
    except (EOFError, OSError, zlib.error) as exc:
        raise WarcFormatError("broken compression") from exc


def reassemble_segments(segments: list[WarcRecord]) -> bytes:
    """Validate and concatenate the segments of one record, which must be deduplicated and sorted by number."""
    segment_numbers = [segment.number(SEGMENT_NUMBER) for segment in segments]
    total_length = segments[-1].number(SEGMENT_TOTAL)
    if len(set(segment_numbers)) < len(segment_numbers):
        raise WarcFormatError("conflicting segments")
    if total_length is None or segment_numbers != list(
        range(1, len(segment_numbers) + 1)
    ):
        raise WarcFormatError("missing segment")
    block = b"".join(segment.block for segment in segments)
    if len(block) != total_length:
        raise WarcFormatError("wrong total length")
    return block


def extract_payload(record: WarcRecord) -> bytes:
    """Return the HTTP body with chunked framing removed, or the unchanged block for a non-HTTP record."""
    if not (record.field("Content-Type") or "").startswith("application/http"):
        return record.block
    message = io.BytesIO(record.block)
    message.readline()
    is_chunked = (
        _read_fields(message).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return decode_chunked(message.read()) if is_chunked else message.read()
