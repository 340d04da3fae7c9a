"""Write pages to WARC archives, and read archives while reassembling segmented records."""

import gzip
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length
from pyspark.sql.pandas.types import from_arrow_schema

from driftcut.llm import warc_records as formats
from driftcut.llm.batches import SLICE_BYTES, slice_batches
from driftcut.llm.warc_records import (
    SEGMENT_NUMBER,
    SEGMENT_ORIGIN,
    SEGMENT_TOTAL,
    WarcFormatError,
    WarcRecord,
)
from driftcut.operators.skew import find_hot_keys, salted_join, salted_join_by_counts
from driftcut.sources.folders import Folder
from driftcut.workspace import Scratch, store

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "segments": pa.int32(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for writing archives.

    A block larger than ``segment_bytes`` is split into continuation records, which may end up in the next file.
    Together with ``records_per_file``, this bounds the file size. Payloads smaller than
    ``min_revisit_bytes`` are always written in full rather than deduplicated.
    """

    segment_bytes: int = 2**14
    records_per_file: int = 4096
    chunk_bytes: int = 2**12
    min_revisit_bytes: int = 0
    compression_level: int = 1
    captured: datetime = field(default_factory=lambda: datetime.now(UTC))


def _rows(batches: Iterable[pa.RecordBatch], size_column: str) -> Iterator[dict]:
    for batch in slice_batches(batches, size_column):
        yield from batch.to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, size_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of bounded size, estimated from ``size_column`` plus a fixed per-row overhead."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row.get(size_column) or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _map_rows(
    df: DataFrame, func: Callable, schema: pa.Schema, size_column: str
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(batches), schema, size_column),
        from_arrow_schema(schema),
    )


def _make_record_id(page_id: int | None, digest: str, segment_number: int = 1) -> str:
    """Derive a deterministic id from the content, so revisits can reference their response and retries reuse the id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{segment_number}').urn}>"


def _build_page_records(page: dict, layout: ArchiveLayout) -> Iterator[bytes]:
    digest = formats.encode_base32(page["sha1"])
    origin_id = _make_record_id(page["page_id"], digest)
    common_fields = {
        "WARC-Date": f"{layout.captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
    }
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        PAGE_ID_HEADER: page["page_id"],
    }
    response_fields |= {
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["revisit"]:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["response_id"], digest),
        }
        yield formats.format_record(
            response_fields | {"WARC-Type": "revisit"} | revisit_fields,
            formats.HTTP_RESPONSE_HEADER,
        )
        return
    block = formats.HTTP_RESPONSE_HEADER + formats.encode_chunked(
        page["payload"], layout.chunk_bytes
    )
    segment_starts = range(0, len(block), layout.segment_bytes)
    response_fields[SEGMENT_NUMBER] = 1 if len(segment_starts) > 1 else None
    yield formats.format_record(response_fields, block[: layout.segment_bytes])
    for segment_number, start in enumerate(segment_starts[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(page["page_id"], digest, segment_number),
        }
        fields |= common_fields | {
            SEGMENT_ORIGIN: origin_id,
            SEGMENT_NUMBER: segment_number,
        }
        fields[SEGMENT_TOTAL] = (
            len(block) if segment_number == len(segment_starts) else None
        )
        yield formats.format_record(fields, block[start : start + layout.segment_bytes])


def _compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member minus its final zero byte, which the text writer adds as the line separator.

    That byte is the most significant byte of the uncompressed size. It can be nonzero for records of
    16 MiB or more, in which case an empty member is appended to supply the zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _build_gzip_members(
    batches: Iterable[pa.RecordBatch], layout: ArchiveLayout
) -> Iterator[dict]:
    for page in _rows(batches, "payload"):
        for record in _build_page_records(page, layout):
            yield {"member": _compress_record(record, layout.compression_level)}


def write_archives(
    pages: DataFrame, path: str, layout: ArchiveLayout | None = None
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.gz`` files to the new directory ``path``.

    Each record is a separate gzip member. Pages are deduplicated by payload: the one with the largest id
    is written as the response, and the others as revisit records that refer to it.

    Null html is treated as empty, a null URL becomes ``about:blank``, and a null id sorts lowest. Characters
    not allowed in a URI are percent-encoded. Rows with the same id and payload are each written, with the
    same record id. Other columns are ignored, and empty input produces an archive with no records.
    """
    layout = layout or ArchiveLayout()
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "unhex(sha1(payload)) AS sha1")
    with Scratch(pages.sparkSession, "archives") as scratch:
        duplicates = scratch.store(
            payloads.where(length("payload") >= layout.min_revisit_bytes)
            .groupBy("sha1")
            .agg(expr("count(1) AS copies"), expr("max(page_id) AS response_id"))
            .where("copies > 1")
        )
        is_revisit = expr("copies IS NOT NULL AND page_id IS DISTINCT FROM response_id")
        flagged_pages = salted_join_by_counts(
            payloads, duplicates, ["sha1"], "copies", "left"
        ).withColumn("revisit", is_revisit)
        members = _map_rows(
            flagged_pages,
            partial(_build_gzip_members, layout=layout),
            _GZIP_MEMBER_SCHEMA,
            "member",
        )
        writer = members.selectExpr("string(member)").write.option(
            "maxRecordsPerFile", layout.records_per_file
        )
        writer.text(path, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, path)
    for name in folder.names("part-*.txt"):
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")


def _parse_archive(archive: bytes) -> Iterator[WarcRecord]:
    stream = io.BytesIO(archive)
    return formats.parse_records(
        gzip.open(stream) if archive[:2] == b"\x1f\x8b" else stream
    )


def _build_record_row(file_path: str, segments: list[WarcRecord]) -> dict:
    first = segments[0]
    declared_digest = first.field("WARC-Payload-Digest") or ""
    row = {
        "file": file_path,
        "record_id": first.field(SEGMENT_ORIGIN) or first.field("WARC-Record-ID"),
        "record_type": first.field("WARC-Type"),
        "page_id": first.number(PAGE_ID_HEADER),
        "url": first.field("WARC-Target-URI"),
        "date": first.field("WARC-Date"),
        "refers_to_record": first.field("WARC-Refers-To"),
        "payload_digest": (
            declared_digest[5:].upper()
            if declared_digest.startswith("sha1:") and len(declared_digest) == 37
            else None
        ),
        "segments": len(segments),
    }
    if row["record_type"] == "revisit":
        return row
    try:
        block = (
            formats.reassemble_segments(segments)
            if first.field(SEGMENT_NUMBER)
            else first.block
        )
        payload = formats.extract_payload(WarcRecord(first.fields, block))
    except WarcFormatError as exc:
        return row | {"error": str(exc)}
    digest = formats.payload_digest(payload)
    error = None if row["payload_digest"] in (None, digest) else "wrong payload digest"
    return row | {"payload": payload, "payload_digest": digest, "error": error}


def _read_unsegmented_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for file in _rows(batches, "content"):
        try:
            for record in _parse_archive(file["content"]):
                if not record.field(SEGMENT_NUMBER):
                    yield _build_record_row(file["path"], [record])
        except WarcFormatError as exc:
            yield {"file": file["path"], "error": str(exc)}


def _read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for file in _rows(batches, "content"):
        # Parse errors are already reported by _read_unsegmented_records.
        with suppress(WarcFormatError):
            for record in _parse_archive(file["content"]):
                if record.field(SEGMENT_NUMBER):
                    yield {
                        "origin": record.field(SEGMENT_ORIGIN)
                        or record.field("WARC-Record-ID"),
                        "number": record.number(SEGMENT_NUMBER),
                        "file": file["path"],
                        "fields": record.fields,
                        "block": record.block,
                    }


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for _, group in groupby(_rows(batches, "block"), itemgetter("origin")):
        unique_segments = [
            next(duplicates)
            for _, duplicates in groupby(group, itemgetter("number", "block"))
        ]
        yield _build_record_row(
            unique_segments[0]["file"],
            [WarcRecord(dict(row["fields"]), row["block"]) for row in unique_segments],
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files in ``path``, returning one row per logical record.

    Segments are grouped by origin across all files, ordered by number, and validated against the total
    length. Only segments are shuffled; unsegmented records are read in a separate pass. ``payload`` is the
    HTTP body without chunked framing, and ``payload_digest`` is its base32 SHA-1, verified against the
    declared digest. Revisits have a ``refers_to_record`` instead of a payload. The other columns are ``file``,
    ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, the number of ``segments`` and ``error``.

    Nothing is dropped silently: a corrupt record has ``error`` set, and the unreadable remainder of a file
    produces one error row. Duplicate segments are removed, while duplicate unsegmented records are kept.
    A task holds one compressed file in memory, and Spark cannot read files larger than 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    segments = _map_rows(files, _read_segments, _SEGMENT_SCHEMA, "block")
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    unsegmented_records = _map_rows(
        files, _read_unsegmented_records, _RECORD_SCHEMA, "payload"
    )
    return unsegmented_records.unionByName(
        _map_rows(sorted_segments, _reassemble_records, _RECORD_SCHEMA, "payload")
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per distinct response or revisit in ``records``, the output of ``read_archives``.

    The columns are ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``, ``record_type``,
    and, for a revisit, the page that it ``refers_to``. The size is null if the payload is corrupt or missing.
    If even the record type is unreadable, the row has a null ``record_type``.
    """
    captures = store(
        records.where("record_type IN ('response', 'revisit') OR error IS NOT NULL")
        .selectExpr(
            "record_id",
            "page_id",
            "record_type",
            "payload_digest",
            "refers_to_record",
            "if(error IS NULL, bigint(length(payload)), NULL) AS payload_bytes",
        )
        .distinct(),
        "captures",
    )
    responses = captures.where("record_type IS DISTINCT FROM 'revisit'")
    revisits = captures.where("record_type = 'revisit'").drop("payload_bytes")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    hot_keys = find_hot_keys(
        revisits.groupBy("refers_to_record").count(), ["refers_to_record"], "count"
    )
    return (
        salted_join(revisits, targets, ["refers_to_record"], hot_keys, "left")
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )
