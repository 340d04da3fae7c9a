"""End-to-end CLI tests, from input files to printed output. All input is synthetic."""

import gzip
import random
import re

import pytest

from driftcut.cli import main
from driftcut.operators.convergence import ConvergenceWarning
from driftcut.sources.lines import parse_items, read_line_stream
from driftcut.sources.tables import read_table
from driftcut.streaming.items import DecayedScores
from tests.helpers import BARBELL_EDGES, at, collect_sorted_tuples
from tests.models import dgim_estimate, dgim_step


@pytest.fixture
def inputs(tmp_path_factory):
    return tmp_path_factory.mktemp("inputs")


@pytest.fixture
def run(spark, folder, capsys):
    """Provide a function that runs a CLI command and returns the printed table rows as lists of cells."""

    def run_command(*args) -> list[list[str]]:
        main([*map(str, args), "--results", folder.path], spark)
        rows = re.findall(r"^\|(.*)\|$", capsys.readouterr().out, re.MULTILINE)
        return [[cell.strip() for cell in row.split("|")] for row in rows]

    return run_command


def write_lines(path, items: str, second: int = 0) -> None:
    path.write_text("".join(f"{item},{at(second)}\n" for item in items) + "broken\n")


def test_partition_and_eigengaps(run, inputs, folder):
    (inputs / "own.txt.gz").write_bytes(
        gzip.compress("".join(f"{a}\t{b}\n" for a, b in BARBELL_EDGES).encode())
    )
    options = [
        inputs,
        "own.txt.gz",
        "--preset",
        "coauthor",
        "--min-degree",
        0,
        "--clusters",
        2,
    ]
    cluster_sizes = run(
        "partition", inputs, "own.txt.gz", "--separator", "tab", "--clusters", 2
    )
    assert [row[1:] for row in cluster_sizes[1:]] == [["0", "4"], ["4", "4"]] * 3
    assert read_table(folder / "labels").count() == 24
    assert [
        row[0]
        for row in run("eigengaps", *options, "--components", 5)
        if row[-1] == "true"
    ] == ["2"]


def test_count_ones_resumes_from_checkpoint(run, inputs):
    options = [
        "count-ones",
        "--source",
        inputs,
        "--once",
        "--horizon",
        13,
        "--window",
        8,
    ]
    write_lines(inputs / "first.txt", "1011011")
    assert run(*options)[-1][1:] == ["8", "7", "5"]
    write_lines(inputs / "second.txt", "101101", second=5)
    write_lines(inputs / "late.txt", "1111", second=-4000)
    assert run(*options)[-1][1:] == ["8", "13", "7"]


def test_count_ones_streams_and_resumes_with_ten_million_row_horizon(run, inputs):
    windows, buckets, rng = [1000, 150_000, 10**7], [], random.Random(1)
    for part in (1, 2):
        bits = "".join(rng.choices("011", k=110_000))
        write_lines(inputs / f"part{part}.txt", bits, second=part)
        for bit in bits:
            buckets = dgim_step(buckets, bit == "1", 10**7)
        output_rows = run(
            "count-ones",
            "--source",
            inputs,
            "--once",
            "--horizon",
            10**7,
            "--window",
            *windows,
        )
        expected = [
            [window, 110_000 * part, dgim_estimate(buckets, window)]
            for window in windows
        ]
        assert [list(map(int, row[1:])) for row in output_rows[-3:]] == expected


def test_solver_warns_and_records_non_convergence_at_iteration_limit(
    run, inputs, folder
):
    (inputs / "path.csv").write_text(
        "".join(f"{vertex},{vertex + 1}\n" for vertex in range(150))
    )
    with pytest.warns(ConvergenceWarning, match="eigenpairs"):
        run("eigengaps", inputs, "path.csv", "--clusters", 3, "--eigen-iterations", 1)
    assert collect_sorted_tuples(read_table(folder / "convergence")) == [
        ("plain eigenpairs", 1, 1, False)
    ]


def test_top_items(run, inputs):
    write_lines(inputs / "lines.txt", "ABACA")
    output_rows = run("top-items", "--source", inputs, "--once", "--decay", 0.5)
    assert output_rows[-3:] == [
        ["1", "A", "1.3125"],
        ["2", "C", "0.5"],
        ["3", "B", "0.125"],
    ]


def test_top_items_ingests_csv_logs_incrementally(run, inputs):
    options = ["top-items", "--source", inputs, "--csv-logs", "--once", "--decay", 0.5]
    (inputs / "first.csv").write_text(f"event,timestamp\nB,{at(1)}\nA,{at(1)}\n")
    assert run(*options)[-2:] == [["1", "A", "1.0"], ["2", "B", "0.5"]]
    (inputs / "second.csv.gz").write_bytes(
        gzip.compress(f"timestamp,event\n{at(2)},C\n".encode())
    )
    assert run(*options)[-2:] == [["1", "C", "1.0"], ["2", "A", "0.5"]]


def test_running_job_can_be_queried(spark, inputs, folder):
    job = DecayedScores(folder, rate=0.5)
    assert job.current_top().isEmpty()
    write_lines(inputs / "lines.txt", "AB")
    query = job.start(
        parse_items(read_line_stream(spark, str(inputs))), trigger_seconds=0.2
    )
    try:
        query.processAllAvailable()
        assert query.isActive and collect_sorted_tuples(job.current_top()) == [
            (1, "B", 1.0),
            (2, "A", 0.5),
        ]
        assert job.history().filter("processing_ts <= now()").count() == 2
    finally:
        query.stop()


def test_load_logs_and_rank_logs(run, inputs):
    (inputs / "log.csv").write_text(f"event,timestamp\nA,{at(1)}\nB,{at(2)}\n")
    assert run("load-logs", inputs)[-1][-1] == "true"
    assert run("rank-logs", inputs)[-1][1:] == ["2", "[A, B]", "[B, A]", "2"]


def test_load_edges(run, inputs):
    (inputs / "pairs.csv").write_text("1,2\n2,3\n")
    assert run("load-edges", inputs)[-1] == ["pairs.csv", "2"]


def test_query_runs_builtin_queries_and_rejects_unknown_names(run, sample_dir, folder):
    assert run("query", "graphs.graph_build", sample_dir)[0] == ["src", "dst", "weight"]
    assert read_table(folder / "result").count() == read_table(folder / "edges").count()
    with pytest.raises(SystemExit):
        run("query", "graphs.no_such_query", sample_dir)
