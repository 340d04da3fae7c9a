"""Tests for reading source files. All input lines, including the malformed ones, are synthetic."""

import gzip

import pytest
from driftcut.settings import configured
from driftcut.sources import event_logs
from driftcut.sources.lines import parse_items, read_line_stream
from driftcut.sources.tables import read_table
from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.helpers import at, collect_sorted_tuples


def test_lines_are_split_on_first_comma(spark, tight_limits):
    expected = {
        "1,2025-03-01 12:00:00": ("1", at(0)),
        " a ,\t2025-03-01T12:00:00.25Z\r": (" a ", at(0.25)),
        ",2025-03-01 12:00:00-18:00": ("", at(18 * 3600)),
        "2025-03-01 12:00:00": ("2025-03-01 12:00:00", None),
        "A,B,2025-03-01 12:00:00": ("A", None),
        **{f"x,{text}": ("x", None) for text in INVALID_TIMESTAMPS},
    }
    lines_df = spark.createDataFrame(
        [(line, line) for line in expected], "line string, raw_line string"
    )
    assert {
        line: (item, ts)
        for line, item, ts in collect_sorted_tuples(parse_items(lines_df))
    } == expected


def test_socket_source_is_planned_without_connecting(spark):
    stream_df = parse_items(read_line_stream(spark, "socket://localhost:9999"))
    assert stream_df.isStreaming and stream_df.dtypes == [
        ("item", "string"),
        ("ts", "timestamp"),
    ]


def test_each_log_is_parsed_using_its_own_header(spark, tmp_path_factory, folder):
    log_dir = tmp_path_factory.mktemp("logs")
    plain_csv = (
        b'timestamp,event\r\n2025-03-01 12:00:00,"A,""1"""\r\nsoon,B\r\n\r\nshort\r\n'
    )
    reordered_csv = b'note,"event",timestamp\n"x,y",,2025-03-01T12:00:01Z,more\n'
    (log_dir / "a.csv").write_bytes(plain_csv)
    (log_dir / "b.csv.gz").write_bytes(gzip.compress(reordered_csv))
    (log_dir / "c.csv").write_bytes(b"time,kind\n2025-03-01 12:00:00,C\n")
    events_df = event_logs.load_events(
        event_logs.read_log_lines(spark, str(log_dir)), folder
    )
    assert collect_sorted_tuples(events_df.drop("file_id")) == [
        ("", at(1)),
        ('A,"1"', at(0)),
    ]
    assert collect_sorted_tuples(
        read_table(folder / "rejected_lines").select("reason", "raw_line")
    ) == [
        ("bad_header", "2025-03-01 12:00:00,C"),
        ("bad_time", "soon,B"),
        ("missing_field", "short"),
    ]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, tight_limits):
    seconds = [*range(300), 5, *range(300, 400)]
    lines = ["event,timestamp", *(f"A,{at(second)}" for second in seconds)]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        report_df = event_logs.check_log_order(
            event_logs.read_log_lines(spark, str(tmp_path))
        )
    assert collect_sorted_tuples(report_df.drop("file_id")) == [
        (401, 0, at(0), at(399), 1, False)
    ]
