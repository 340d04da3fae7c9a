"""Expressions over decayed scores. Arguments are column names or other SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_VALID_ENTRY_PREDICATE = "e -> e.item IS NOT NULL AND abs(e.score) < double('inf')"


def double_literal_sql(value: float) -> str:
    """A SQL literal of exactly this value; without its suffix it would be a decimal."""
    return f"{float(value)!r}D"


def decay_weight_sql(rate: float, age: str) -> str:
    """SQL for what is left of a weight of 1 after ``age`` more rows."""
    if not 0 <= rate < 1:
        raise ValueError(f"the decay rate must be at least 0 and below 1, not {rate}")
    return f"pow({double_literal_sql(1 - rate)}, {age})"


def filter_valid_entries(entries: str) -> Column:
    """The entries of a stored score list that have an item and a finite score."""
    return expr(f"filter({entries}, {_VALID_ENTRY_PREDICATE})")


def rank_entries(entries: str) -> Column:
    """The usable entries, best first, ties by item. Repeated items stay."""
    return expr(f"""
        transform(
            sort_array(transform(
                filter({entries}, {_VALID_ENTRY_PREDICATE}),
                e -> struct(0 - e.score AS negated, e.item AS item, e.score AS score))),
            e -> struct(e.item AS item, e.score AS score))
    """)


def top_k_entries(ranked: str, places: int) -> Column:
    """The first entry of each of the first ``places`` distinct items of a ranked list."""
    return expr(f"""
        transform(
            slice(array_distinct({ranked}.item), 1, {places}),
            item -> element_at({ranked}, int(array_position({ranked}.item, item))))
    """)
