"""Small synthetic test tables with edge cases, malformed rows and skewed keys."""

import random
from datetime import UTC, datetime
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import at

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_EDGE_COLUMNS = {"src": _ID, "dst": _ID}
_LINE_COLUMNS = {"line_id": _ID, "batch_no": _INT, "raw_line": _TEXT}
_BUCKET_TYPE = pa.struct({"bucket_size": _INT, "end_timestamp": _INT})
_SCORE_TYPE = pa.struct({"item": _TEXT, "score": pa.float64()})

TABLE_COLUMNS = {
    "item_events": {
        "event_id": _ID,
        "batch_no": _INT,
        "feed_id": _ID,
        "item": _TEXT,
        "ts": _TIME,
    },
    "bit_readings": {
        "reading_id": _ID,
        "batch_no": _INT,
        "sensor_id": _ID,
        "item": _TEXT,
        "ts": _TIME,
    },
    "bit_lines": _LINE_COLUMNS,
    "event_lines": _LINE_COLUMNS,
    "event_log_lines": {"line_id": _ID, "file_id": _ID, "raw_line": _TEXT},
    "edge_lines": {"line_id": _ID, "file_name": _TEXT, "raw_line": _TEXT},
    "coauthor_edges": _EDGE_COLUMNS,
    "friend_edges": _EDGE_COLUMNS,
    "protein_edges": _EDGE_COLUMNS,
    "author_profiles": {"vertex_id": _ID, "institute": _TEXT, "funder": _TEXT},
    "bucket_snapshots": {
        "sensor_id": _ID,
        "processing_ts": _TIME,
        "computed_buckets": pa.list_(_BUCKET_TYPE),
    },
    "count_snapshots": {
        "feed_id": _ID,
        "processing_ts": _TIME,
        "computed_counts": pa.list_(_SCORE_TYPE),
    },
    "events": {"event_id": _ID, "ts": pa.timestamp("us"), "event_type": _TEXT},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
}

# The last two items sort differently by code point than by UTF-16 code unit.
ITEMS = [*"AAAAAAAABBBCDEFa", "", " A", "A ", "é", "x" * 300, "Ａ", "\U0001f600"]
BATCH_NUMBERS = [-3, 0, 2, 10]
INVALID_TIMESTAMPS = [
    "",
    "x",
    "2025",
    "2025-03-01",
    "12:00:00",
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 12:00:60",
    "2025-03-01 12:00:00.",
    "2025-03-01 12:00:00.1234567",
    "2025-3-1 12:00:00",
    "2025-03-01 12:00:00+18:01",
    "2025-03-01 12:00:00 UTC",
    "2025-03-01t12:00:00",
    "2025-03-01 12:00:00\u2028",
    "２０２５-03-01 12:00:00",
    "?" * 5000,
]
INVALID_EDGE_LINES = [
    "",
    "  ",
    "# 1|2",
    " #",
    "7",
    "7|",
    "|7",
    "1|2|3",
    "1||2",
    "+1|2",
    "1.0|2",
    "1.5",
    "1-2",
    "1e3",
    "1;2",
    "a|b",
    "-|1",
    "１|2",
    "9223372036854775808|1",
    "1|2\u2028",
    "1|2\n3|4",
    "1\r|2",
    "9" * 4000,
]
UNUSUAL_EDGE_LINES = [
    " 900|901\r",
    "\t0900|-0\n",
    "-9223372036854775808|9223372036854775807",
]


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    graphs = {
        name: _edges(rng, num_communities)
        for name, num_communities in [("coauthor", 17), ("friend", 7), ("protein", 12)]
    }
    return {
        "item_events": _generate_stream(
            rng, 900, lambda _: rng.choice([*ITEMS, None, f"R{rng.randrange(80)}"])
        ),
        "bit_readings": _generate_stream(
            rng, 6000, lambda index: _random_bit(rng, index)
        ),
        "bit_lines": _generate_raw_lines(
            rng,
            _generate_stream(rng, 4000, lambda index: _random_bit(rng, index) or ""),
        ),
        "event_lines": _generate_raw_lines(
            rng, _generate_stream(rng, 600, lambda _: rng.choice(ITEMS))
        ),
        "event_log_lines": _generate_log_lines(rng),
        "edge_lines": _generate_edge_lines(rng, graphs),
        **{f"{name}_edges": edges for name, edges in graphs.items()},
        "author_profiles": [
            (vertex, rng.choice([*ITEMS, None]), rng.choice(["p", "P", "", None]))
            for vertex in rng.sample(range(-20, 330), 300)
        ],
        "bucket_snapshots": _generate_snapshots(rng, _generate_buckets),
        "count_snapshots": _generate_snapshots(rng, _generate_scores),
        "events": [(5, at(0), "copy")] * 150
        + [_random_generic_event(rng) for _ in range(300)],
        "embeddings": list(enumerate(_generate_embeddings(rng), -5)),
    }


def _random_bit(rng: random.Random, index: int) -> str | None:
    one_probability = [0.5, 1.0, 0.02, 0.9, 0.0, 0.3][index // 700 % 6]
    return (
        "1"
        if rng.random() < one_probability
        else rng.choice(["0", "0", "0", " 1", "01", "true", "１", None])
    )


def _generate_stream(rng: random.Random, num_rows: int, make_item) -> list[tuple]:
    """Generate ``(id, batch, key, item, ts)`` rows with a hot key, a hot timestamp and late-arriving data."""
    records = []
    for index, row_id in enumerate(rng.sample(range(-num_rows, 2**40), num_rows)):
        ts = at(index * 20_000 // num_rows // 7 * 7)
        ts = rng.choices(
            [ts, None, at(9000), at(rng.uniform(-9000, 9000))], [65, 3, 25, 7]
        )[0]
        key = (
            1
            if rng.random() < 0.6
            else rng.choice([2, 2, 2, 2**40, -1, rng.randrange(3, 40)])
        )
        records.append(
            (
                row_id,
                BATCH_NUMBERS[index * len(BATCH_NUMBERS) // num_rows],
                key,
                make_item(index),
                ts,
            )
        )
    max_offset_seconds = (
        max(
            row[4] for row in records if row[4] and row[1] < BATCH_NUMBERS[-1]
        ).timestamp()
        - at(0).timestamp()
    )
    return records + [
        (2**41, BATCH_NUMBERS[-1], 1, "1", at(max_offset_seconds - 3600)),
        (2**41 + 1, BATCH_NUMBERS[-1], 1, "1", at(max_offset_seconds - 3600.000001)),
        (2**41 + 2, -9, 50, "1", None),
        (2**41 + 3, 5, 51, "1", datetime(1969, 12, 31, 23, 59, 58, tzinfo=UTC)),
    ]


def _format_timestamp(rng: random.Random, ts: datetime | None) -> str:
    if ts is None:
        return rng.choice(INVALID_TIMESTAMPS)
    naive_ts = ts.replace(tzinfo=None)
    local_ts = naive_ts + (at(5.5 * 3600) - at(0))
    variants = [
        f"{naive_ts}",
        f"{naive_ts.isoformat()}Z",
        f" {naive_ts}\r",
        f"{local_ts}+05:30",
        f"{naive_ts}-00:00",
    ]
    return rng.choice(variants)


def _random_generic_event(rng: random.Random) -> tuple:
    return (
        rng.randrange(40),
        rng.choice([None, *map(at, range(-4, 5))]),
        rng.choice([*ITEMS, None]),
    )


def _generate_raw_lines(rng: random.Random, stream: list[tuple]) -> list[tuple]:
    lines = [
        (row_id, batch, f"{item},{_format_timestamp(rng, ts)}")
        for row_id, batch, _, item, ts in stream
    ]
    malformed_lines = [
        "",
        "1",
        "2025-03-01 12:00:00",
        "1,1,2025-03-01 12:00:00",
        *(f"1,{text}" for text in INVALID_TIMESTAMPS),
    ]
    return lines + [
        (2**42 + index, BATCH_NUMBERS[1], line)
        for index, line in enumerate(malformed_lines)
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    file_specs = [
        ("timestamp,event", "{time},{item}", 200),
        ("event,timestamp", '{item},"{time}",extra', 60),
        ('"a,""event""","event",b,"timestamp"', '"x,""y""",{item},,{time}', 60),
        ("Event,timestamp", "{item},{time}", 5),
        ("", "{item},{time}", 3),
        ("event,timestamp", "", 0),
    ]
    field_values = [
        *ITEMS,
        '""',
        '"A"',
        '"A,B"',
        '""""',
        '"' + 'long ""remark"", ' * 3000 + '"',
    ]
    lines = []
    for file_id, (header, template, num_lines) in enumerate(file_specs):
        lines.append((file_id, header))
        for index in range(num_lines):
            ts = rng.choices([at(index * 3), at(40), None], [70, 25, 5])[0]
            line = template.format(
                item=rng.choice(field_values), time=_format_timestamp(rng, ts)
            )
            lines.append(
                (
                    file_id,
                    rng.choices([line, "", " ", header, "A"], [90, 3, 2, 2, 3])[0],
                )
            )
    lines += [(99, "event,timestamp"), (99, ""), *[(99, ",2025-03-01 12:00:00")] * 2]
    return [(3 * index - 100, *line) for index, line in enumerate(lines)][::-1]


def _edges(rng: random.Random, num_communities: int) -> list[tuple]:
    """Generate a ring of dense communities with a hub, plus a star, a long path, self-loops and null endpoints."""
    edges = []
    for community in range(num_communities):
        members = range(12 * community, 12 * community + 9 + community % 4)
        edges += [edge for edge in combinations(members, 2) if rng.random() < 0.95]
        edges.append((12 * community, 12 * ((community + 1) % num_communities) + 1))
    edges += [(5, leaf) for leaf in range(220, 260)]
    edges += [
        (260 + index, rng.randrange(60))
        for index in range(20)
        for _ in range(1 + index % 3)
    ]
    edges += [(-1, -leaf) for leaf in range(2, 12)]
    path_vertices = rng.sample(range(2**35, 2**35 + 1000), 25)
    edges += [
        *zip(path_vertices, path_vertices[1:]),
        (300, 300),
        (2, 2),
        (261, 261),
        (None, 3),
        (400, None),
        (None, None),
    ]
    return edges + [edge[::-1] for edge in rng.sample(edges, 150)] + [(0, 1)] * 300


def _generate_edge_lines(
    rng: random.Random, graphs: dict[str, list[tuple]]
) -> list[tuple]:
    files = [
        ("coauthor.txt.gz", "\t", graphs["coauthor"]),
        ("friend.txt.gz", " ", graphs["friend"]),
        ("protein.csv.gz", ",", graphs["protein"]),
        ("other files/50%=x", ",", [(1, 2)]),
    ]
    lines = [("notes.txt", "# nothing else")]
    for file_name, separator, edges in files:
        raw_lines = (
            [f"{src}|{dst}" for src, dst in edges]
            + INVALID_EDGE_LINES
            + UNUSUAL_EDGE_LINES
        )
        lines += [
            (file_name, raw_line.replace("|", separator))
            for raw_line in rng.sample(raw_lines, len(raw_lines))
        ]
    return [(index, *line) for index, line in enumerate(lines)]


def _generate_snapshots(rng: random.Random, make_entries) -> list[tuple]:
    snapshots = [
        (key, at(10 * step), make_entries(rng))
        for key in [1, 2, *range(3, 70, 2)]
        for step in range(60 if key == 1 else rng.randint(1, 3))
    ]
    return rng.sample(snapshots, len(snapshots)) + snapshots[::3]


def _generate_buckets(rng: random.Random) -> list:
    sizes = [
        1 << level
        for level in range(rng.choice([0, 1, 4, 9, 31]))
        for _ in range(rng.randint(1, 2))
    ]
    buckets = list(zip(sizes, sorted(rng.sample(range(1, 1001), len(sizes)))))
    invalid_buckets = [
        None,
        (None, 5),
        (1, None),
        (3, 900),
        (0, 7),
        (-3, 899),
        (1, 0),
        (2, 1001),
        (2**31 - 1, 900),
    ]
    invalid_buckets += buckets
    buckets += rng.sample(invalid_buckets, rng.choice([0, 0, 0, 1, 2]))
    return rng.sample(buckets, len(buckets))


def _generate_scores(rng: random.Random) -> list:
    scores = [
        0.5,
        0.5000001,
        0.4,
        2.0,
        2.0,
        0.0,
        -0.0,
        -1.0,
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    entries = (
        (rng.choice([*ITEMS, None]), rng.choice([*scores, rng.uniform(0, 9)]))
        for _ in range(rng.choice([0, 1, 6, 40]))
    )
    return [rng.choices([entry, None], [19, 1])[0] for entry in entries]


def _generate_embeddings(rng: random.Random) -> list:
    clustered_vectors = [
        [1000 + 5 * (index % 8) + rng.gauss(0, 1), rng.gauss(0, 1), index % 2]
        for index in range(120)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [float("nan"), 0, 0],
        [0, float("inf"), 0],
        [1.0, 2.0],
        [0.0] * 4,
    ]
    return [
        *invalid_vectors,
        *clustered_vectors,
        *[[1000.0, 0.0, 0.0]] * 80,
        [1500.0, 0.0, 0.0],
    ]
