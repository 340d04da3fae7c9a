"""Report and record whether iterative solvers converged."""

import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import SparkSession

from driftcut.sources.folders import Folder
from driftcut.sources.tables import write_table
from driftcut.workspace import resolve_results_folder

_OUTCOME_SCHEMA = pa.schema(
    {
        "solver": pa.string(),
        "iterations": pa.int32(),
        "limit": pa.int32(),
        "converged": pa.bool_(),
    }
)

_outcomes: ContextVar[list[dict]] = ContextVar("outcomes")


class ConvergenceWarning(UserWarning):
    """A solver reached its iteration limit without converging."""


def report_convergence(
    solver: str, iterations: int, max_iterations: int, converged: bool
) -> None:
    """Warn if a solver did not converge, and record its outcome in the active ``recorded_results`` context, if any."""
    if not converged:
        warnings.warn(
            f"{solver} did not converge within {max_iterations} iterations",
            ConvergenceWarning,
            stacklevel=3,
        )
    _outcomes.get([]).append(
        dict(
            zip(_OUTCOME_SCHEMA.names, (solver, iterations, max_iterations, converged))
        )
    )


@contextmanager
def recorded_results(
    spark: SparkSession, path: str | None, purpose: str
) -> Iterator[Folder]:
    """Yield the results folder, then write a ``convergence`` table to it with one row per solver run in the context."""
    results_folder = resolve_results_folder(spark, path, purpose)
    outcomes = []
    token = _outcomes.set(outcomes)
    try:
        yield results_folder
    finally:
        _outcomes.reset(token)
    write_table(
        spark.createDataFrame(pa.Table.from_pylist(outcomes, _OUTCOME_SCHEMA)).coalesce(
            1
        ),
        results_folder / "convergence",
    )
