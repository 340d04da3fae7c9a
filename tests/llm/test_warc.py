"""All pages and corrupt archives in these tests are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from driftcut.llm import warc, warc_records
from tests.llm.corpus import in_order, make_table, text


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunked_encoding_round_trip(payload, chunk_size):
    assert (
        warc_records.decode_chunked(warc_records.encode_chunked(payload, chunk_size))
        == payload
    )


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"5\r\nabc\r\n0\r\n\r\n", b"-1\r\n\r\n0\r\n\r\n"]
)
def test_malformed_chunked_encoding_raises(body):
    with pytest.raises(warc_records.WarcFormatError):
        warc_records.decode_chunked(body)


def test_pages_round_trip_when_segments_span_files(spark, tmp_path, tight_limits):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\x00"
    html_rows = [(n, text(0, 90)) for n in range(30)] + [
        (None, text(0, 90)),
        (None, "no id"),
        (40, None),
        (41, ""),
    ]
    html_rows += [
        (42, warc_like_html * 30),
        (42, warc_like_html * 30),
        (43, text(1, 20_000)),
        (44, "tiny"),
        (45, "tiny"),
    ]
    pages = [
        (page_id, "http://a.test/é x\r\nWARC-Type: x" if page_id else None, html)
        for page_id, html in html_rows
    ]
    layout = warc.ArchiveLayout(
        segment_bytes=301, records_per_file=100, chunk_bytes=53, min_revisit_bytes=5
    )
    warc.write_archives(
        make_table(spark, "pages", pages), str(tmp_path / "out"), layout
    )

    files = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(files) > 7
    for data in filter(None, (file.read_bytes() for file in files)):
        first_member = zlib.decompressobj(31).decompress(data)
        assert (
            first_member.startswith(b"WARC/1.1\r\n")
            and first_member.count(b"WARC-Record-ID") == 1
        )
        assert gzip.decompress(data).endswith(b"\r\n\r\n")

    records_df = warc.read_archives(spark, str(tmp_path / "out"))
    records = records_df.collect()
    assert {(row.url, row.error) for row in records} == {
        ("http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20x", None),
        ("about:blank", None),
    }
    assert {row.payload for row in records} == {
        None,
        *((html or "").encode() for _, html in html_rows),
    }
    expected = set()
    for page_id, html in html_rows:
        payload = (html or "").encode()
        is_revisit = html == text(0, 90) and page_id != 29
        expected.add(
            (
                page_id,
                len(payload),
                digest(payload),
                *(("revisit", 29) if is_revisit else ("response", None)),
            )
        )
    assert in_order(warc.index_captures(records_df).collect()) == in_order(expected)


def make_segment_record(
    origin: str,
    number: int,
    block: bytes,
    total_length: int | None = None,
    **fields: str,
) -> bytes:
    response_headers = {
        "warc-type": "response",
        "WARC-Record-ID": origin,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin}{number}",
        "WARC-Segment-Origin-ID": origin,
    }
    segment_headers = {
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total_length,
    }
    return warc_records.format_record(
        (response_headers if number == 1 else continuation_headers)
        | segment_headers
        | fields,
        block,
    )


def test_corruption_is_reported_per_record(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    block += b"3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\nT: v\r\n\r\n"
    part1 = block[:55]
    part2 = block[55:70]
    part3 = block[70:]
    total_length = len(block)
    record_ids = ("sound", "gap", "open", "short", "torn", "conflict")
    first_segments = [
        make_segment_record(record_id, 1, part1) for record_id in record_ids
    ]
    first_segments.append(
        make_segment_record(
            "forged",
            1,
            block,
            total_length,
            **{"WARC-Payload-Digest": f"sha1:{digest(b'other')}"},
        )
    )
    continuations = [
        make_segment_record(record_id, 3, part3, total_length)
        for record_id in (*record_ids, "orphan")
        if record_id != "open"
    ]
    continuations += [
        make_segment_record(record_id, 2, part2)
        for record_id in ("sound", "sound", "open", "conflict", "orphan")
    ]
    continuations += [
        make_segment_record("short", 2, part2[1:]),
        make_segment_record("torn", 2, part2[::-1]),
        make_segment_record("conflict", 2, part2[::-1]),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(continuations) + first_segments[0][:-20])
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_segments))
        + gzip.compress(first_segments[0])[:30]
    )
    (tmp_path / "c.warc").write_bytes(b"no archive")
    records_df = warc.read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", "error"
    )
    assert in_order(records_df.collect()) == in_order(
        [
            ("sound", b"abc0123456789", None),
            ("forged", b"abc0123456789", "wrong payload digest"),
            *(
                (record_id, None, "missing segment")
                for record_id in ("gap", "open", "orphan")
            ),
            ("short", None, "wrong total length"),
            ("torn", None, "broken chunk framing"),
            ("conflict", None, "conflicting segments"),
            (None, None, "record shorter than declared"),
            (None, None, "broken compression"),
            (None, None, "no record where one should start"),
        ]
    )


def test_record_larger_than_16_mib_is_valid_gzip(spark, tmp_path):
    page_df = spark.range(1).selectExpr(
        "id AS page_id", "'a' AS url", f"repeat('x', {2**24} + int(id)) AS html"
    )
    warc.write_archives(
        page_df, str(tmp_path / "out"), warc.ArchiveLayout(segment_bytes=2**25)
    )
    archive_bytes = b"".join(
        file.read_bytes() for file in (tmp_path / "out").glob("*.warc.gz")
    )
    assert gzip.decompress(archive_bytes).endswith(b"x\r\n0\r\n\r\n\r\n\r\n")


def test_empty_input_writes_empty_archive_and_overwrite_raises(spark, tmp_path):
    path = str(tmp_path / "out")
    pages_df = make_table(spark, "pages", [])
    warc.write_archives(pages_df, path)
    assert warc.index_captures(warc.read_archives(spark, path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages_df, path)
