"""Partition graphs and summarize streams with Spark."""

import argparse
import inspect
import signal
import threading
import time
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import asdict
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from driftcut import defaults
from driftcut.plans import datasets, logs
from driftcut.session import build_session
from driftcut.settings import EIGEN_ITERATIONS, KMEANS_ITERATIONS, configured
from driftcut.sources import event_logs
from driftcut.sources.lines import DEFAULT_SOURCE, parse_items, read_line_stream
from driftcut.sources.tables import write_table
from driftcut.streaming.bits import GlobalOnesEstimator
from driftcut.streaming.items import DecayedScores, LogDecayedScores
from driftcut.streaming.job import StreamJob
from driftcut.workspace import resolve_results_folder

SEPARATOR_NAMES = {"tab": "\t", "space": " ", "comma": ","}
PRESETS = {
    "coauthor": datasets.COAUTHOR,
    "friend": datasets.FRIEND,
    "protein": datasets.PROTEIN,
}
SCORE_TRIGGER_SECONDS = 1
POLL_SECONDS = 0.25
LIMITS = {"eigen_iterations": EIGEN_ITERATIONS, "kmeans_passes": KMEANS_ITERATIONS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = spark or build_session(
        f"driftcut {options.command}", {"spark.log.level": "WARN"}
    )
    options.results = resolve_results_folder(spark, options.results, options.command)
    print(f"Results folder: {options.results.path}")
    overrides = {
        limit.key: value
        for name, limit in LIMITS.items()
        if (value := vars(options).get(name)) is not None
    }
    with configured(spark, overrides):
        options.run(spark, options)


def _run_partition(spark: SparkSession, options: argparse.Namespace) -> None:
    """Partition the graph in an edge file by two spectral methods and by power iteration."""
    labels = datasets.partition_dataset(
        spark,
        options.data_folder,
        options.dataset,
        options.results.path,
        _resolve_dataset_settings(options),
    )
    cluster_sizes = labels.groupBy("method", "cluster_id").count()
    cluster_sizes.orderBy("method", "cluster_id").show(100, truncate=False)


def _run_eigengaps(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a graph's lowest Laplacian eigenvalues and suggest a number of clusters."""
    eigengaps = datasets.analyse_eigengaps(
        spark,
        options.data_folder,
        options.dataset,
        options.results.path,
        _resolve_dataset_settings(options),
    )
    write_table(eigengaps, options.results / "eigengaps").show(100)


def _run_load_edges(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of edge files into one typed table, quarantining malformed lines."""
    edges = datasets.load_edge_folder(spark, options.path, options.results.path)
    edges.groupBy("file_name").count().show(truncate=False)


def _run_load_logs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV event logs into one typed table, and check each for completeness and order."""
    lines = event_logs.read_log_lines(spark, options.path)
    event_logs.load_events(lines, options.results)
    write_table(
        event_logs.check_log_order(lines), options.results / "order_check"
    ).show(truncate=False)


def _run_rank_logs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the decayed and exact top five items of CSV event logs over time."""
    report = logs.compare_rankings(event_logs.read_log_lines(spark, options.path))
    saved_report = write_table(report, options.results / "rankings_over_time")
    saved_report.orderBy(saved_report.snapshot_ts.desc()).show(truncate=False)


def _run_count_ones(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume a stream of bits and show the estimated number of ones in a sliding window."""
    job = GlobalOnesEstimator(
        options.results,
        "line_id" if options.csv_logs else None,
        options.horizon,
        options.window,
    )

    def get_estimates() -> DataFrame:
        return job.estimates(job.current()).select(
            "processing_ts", "window_rows", "rows_seen", "total_ones"
        )

    _monitor_stream(spark, options, job, options.interval, get_estimates)


def _run_top_items(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume a stream of events and show the five most popular items."""
    job_class = LogDecayedScores if options.csv_logs else DecayedScores
    job = job_class(options.results, rate=options.decay, threshold=options.threshold)
    with event_logs.small_file_settings(spark) if options.csv_logs else nullcontext():
        _monitor_stream(spark, options, job, SCORE_TRIGGER_SECONDS, job.current_top)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of Parquet tables."""
    accepts_results_dir = "results_dir" in inspect.signature(options.name).parameters
    result = options.name(
        spark,
        options.data_dir,
        *([options.results.path] if accepts_results_dir else []),
    )
    write_table(result, options.results / "result").show()


def _monitor_stream(
    spark: SparkSession,
    options: argparse.Namespace,
    job: StreamJob,
    trigger_seconds: float,
    get_result: Callable[[], DataFrame],
) -> None:
    trigger = None if options.once else trigger_seconds
    if options.csv_logs:
        query = job.start(
            event_logs.read_log_stream(spark, options.source),
            trigger,
            event_logs.batch_events,
        )
    else:
        query = job.start(parse_items(read_line_stream(spark, options.source)), trigger)
    # SIGINT must not interrupt an in-flight JVM call, so the handler only sets a flag.
    interrupted = threading.Event()
    previous_handler = signal.signal(signal.SIGINT, lambda *_: interrupted.set())
    try:
        finished = False
        while not finished and not interrupted.is_set():
            deadline = time.monotonic() + options.interval
            while (
                not finished
                and not interrupted.is_set()
                and time.monotonic() < deadline
            ):
                finished = query.awaitTermination(POLL_SECONDS)
            get_result().show(truncate=False)
    finally:
        query.stop()
        signal.signal(signal.SIGINT, previous_handler)


def _resolve_dataset_settings(options: argparse.Namespace) -> datasets.Dataset:
    """Return the dataset's default settings, if any, overridden by command-line options."""
    if options.preset:
        base_settings = PRESETS[options.preset]
    elif options.dataset in datasets.DATASETS or options.clusters is None:
        base_settings = datasets.settings_for(options.dataset)
    else:
        base_settings = datasets.Dataset(",", 0, options.clusters, options.clusters)
    overrides = vars(options) | {"separator": SEPARATOR_NAMES.get(options.separator)}
    return datasets.Dataset(
        **{
            name: value if overrides[name] is None else overrides[name]
            for name, value in asdict(base_settings).items()
        }
    )


def _resolve_query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"driftcut.plans.{module_name}"), function_name)
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r} in driftcut.plans"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="driftcut", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument(
            "--results", help="folder for the published tables; a new one if omitted"
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    graph_arg_adders = add_command("partition", _run_partition), add_command(
        "eigengaps", _run_eigengaps
    )
    for add_arg in graph_arg_adders:
        add_arg("data_folder", help="folder that holds the edge file")
        add_arg(
            "dataset",
            help=f"its name; {', '.join(datasets.DATASETS)} have standard settings",
        )
        add_arg(
            "--preset",
            choices=PRESETS,
            help="use standard settings for a file of another name",
        )
        add_arg("--separator", choices=SEPARATOR_NAMES)
        add_arg("--min-degree", type=int, help="prune vertices of lower degree")
        add_arg(
            "--clusters",
            type=int,
            help="required for a dataset without standard settings",
        )
        add_arg("--components", type=int, help="eigenvectors of the plain Laplacian")

    for name, handler in (
        ("load-edges", _run_load_edges),
        ("load-logs", _run_load_logs),
        ("rank-logs", _run_rank_logs),
    ):
        add_command(name, handler)(
            "path", help="a file or a folder of files, plain or compressed"
        )

    add_ones_arg = add_command("count-ones", _run_count_ones)
    add_top_arg = add_command("top-items", _run_top_items)
    for add_arg in add_ones_arg, add_top_arg:
        add_arg(
            "--source",
            default=DEFAULT_SOURCE,
            help="socket://host:port or a folder of text files",
        )
        add_arg(
            "--csv-logs",
            action="store_true",
            help="the folder holds CSV event logs with headers",
        )
        add_arg(
            "--interval",
            type=float,
            default=defaults.DISPLAY_SECONDS,
            help="seconds between answers",
        )
        add_arg(
            "--once",
            action="store_true",
            help="stop when all available lines are processed",
        )
    add_ones_arg(
        "--horizon",
        type=int,
        default=defaults.HORIZON,
        help="rows that the summary covers",
    )
    add_ones_arg(
        "--window",
        type=int,
        nargs="+",
        default=[defaults.WINDOW],
        help="rows in which to count the ones",
    )
    add_top_arg(
        "--decay",
        type=float,
        default=defaults.DECAY_RATE,
        help="share of a score lost per row",
    )
    add_top_arg(
        "--threshold",
        type=float,
        default=defaults.THRESHOLD,
        help="forget lower scores",
    )

    add_query_arg = add_command("query", _run_query)
    add_query_arg(
        "name",
        type=_resolve_query,
        help="module and function, such as items.rising_items",
    )
    add_query_arg("data_dir", help="folder of Parquet tables")

    for add_arg in *graph_arg_adders, add_query_arg:
        for name, limit in LIMITS.items():
            add_arg(
                f"--{name.replace('_', '-')}",
                type=int,
                help=f"overrides {limit.key}, usually {limit.default}",
            )
    return parser
