"""Helpers that prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(value: Column) -> Column:
    """Evaluate ``value`` once per row. Must be used as a top-level column and contain no Python UDFs.

    Predicate pushdown inlines a projected expression at every reference to it in the filter.
    Spark never inlines generator output, so ``explode`` acts as an optimization barrier.
    """
    return explode(array(value))
