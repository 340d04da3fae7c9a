"""Store intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
import warnings
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from itertools import count
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from driftcut.settings import configured
from driftcut.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are never read again.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_planning_lock = Lock()

_writer_count_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_active_settings: dict[SparkSession, ExitStack] = {}

# Temporary folders created so far by the current ``store_and_clean_up`` call.
_working_folders: ContextVar[list[Folder]] = ContextVar("working_folders")


class LocalFolderWarning(UserWarning):
    """A cluster is configured with a local path that may not be shared by all executors."""


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        if folder is None:
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        if Folder(spark, folder).file_system.getScheme() == "file":
            warnings.warn(
                f"{folder} is a local path; every executor must mount it",
                LocalFolderWarning,
            )
    folder = folder or tempfile.mkdtemp(prefix="driftcut-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def create_run_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a uniquely named subfolder of the shared folder for this run."""
    return Folder(spark, shared_folder(spark)) / f"{purpose}-{uuid.uuid4().hex[:12]}"


def resolve_results_folder(
    spark: SparkSession, path: str | None, purpose: str
) -> Folder:
    """Return the folder at ``path``, or a new run folder if no path is given."""
    return Folder(spark, path) if path else create_run_folder(spark, purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    df = df.checkpoint()
    if (temp_folders := _working_folders.get(None)) is not None:
        temp_folders.append(
            Folder(
                df.sparkSession, df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
        )
    return df


def materialize_keeping_partitioning(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that later joins and aggregations on its partitioning keys avoid a shuffle.

    A checkpoint preserves partitioning and sort order only if adaptive query execution is disabled.
    Upstream shuffle files are deleted.
    """
    spark = df.sparkSession
    with _planning_lock, configured(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), _shuffle_cleanup(spark):
        # A DataFrame captures the shuffle cleanup setting at creation, so create a new one.
        return materialize(df.select("*"))


def observe_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates that the next action on the returned DataFrame computes without an extra pass."""
    observation = Observation()
    metric_cols = [expr(sql).alias(name) for name, sql in aggregates.items()]
    return df.observe(observation, *metric_cols), observation


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute SQL aggregates over it in the same pass."""
    df, observation = observe_metrics(df, **aggregates)
    return materialize(df), observation.get


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently to improve cluster utilization."""
    shared_folder(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files when it completes.

    The setting is shared across threads, so it is reference-counted and the last writer restores it.
    """
    with _writer_count_lock:
        if not _active_writers[spark]:
            _active_settings[spark] = ExitStack()
            _active_settings[spark].enter_context(configured(spark, _RELEASE_SHUFFLES))
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _writer_count_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _active_settings.pop(spark).close()


def _write_table(df: DataFrame, target: Folder) -> DataFrame:
    with _shuffle_cleanup(df.sparkSession):
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            target.path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(target.path)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a compressed Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    return _write_table(df, create_run_folder(df.sparkSession, purpose))


def store_with_metrics(
    df: DataFrame, purpose: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Write ``df`` with ``store`` and compute SQL aggregates over it in the same pass."""
    df, observation = observe_metrics(df, **aggregates)
    return store(df, purpose), observation.get


def store_and_clean_up(job: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Write the result of ``job`` with ``store``, then delete the checkpoints and loop state the job created."""
    temp_folders = []
    token = _working_folders.set(temp_folders)
    try:
        return store(job(), purpose)
    finally:
        _working_folders.reset(token)
        for folder in temp_folders:
            folder.file_system.delete(folder.location, True)


class Scratch:
    """Context manager for temporary tables, whose folder is deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = create_run_folder(spark, purpose)
        self._numbers = count(1)

    def store(self, df: DataFrame) -> DataFrame:
        return _write_table(df, self._folder / str(next(self._numbers)))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._folder.file_system.delete(self._folder.location, True)


class LoopState:
    """A state table that an iterative algorithm replaces on every iteration.

    Each version is written under this instance's own folder. Its shuffle files and the previous version
    are then deleted, so storage use does not grow with the number of iterations. A written table also has
    accurate size statistics, whereas a checkpoint inherits an estimate that every join in the loop inflates.
    """

    def __init__(
        self,
        spark: SparkSession,
        purpose: str,
        parquet_options: dict[str, str] | None = None,
    ):
        self._folder = create_run_folder(spark, purpose)
        self._options = parquet_options or {}
        self._versions = count(1)
        self._written: Folder | None = None
        _working_folders.get([]).append(self._folder)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version. DataFrames returned by earlier calls can no longer be read."""
        target = self._folder / str(next(self._versions))
        with _shuffle_cleanup(df.sparkSession):
            df.write.options(**self._options).parquet(target.path)
        self.clear()
        self._written = target
        return df.sparkSession.read.schema(df.schema).parquet(target.path)

    def clear(self) -> None:
        """Delete the current version, if there is one."""
        if self._written:
            self._written.file_system.delete(self._written.location, True)
        self._written = None
