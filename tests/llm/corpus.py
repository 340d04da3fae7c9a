"""Small synthetic corpora for the tests."""

import random
from itertools import product

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from driftcut.llm.tables import SCHEMAS

VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mé", "ni", "su", "ta", "vo", "ße"], repeat=4)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id variant row words spans start end length position age host content kept first count class score "
    "rule path label payload sha1 marked stretch mentions edits revealing term window _salt a.b"
).split()


def random_words(seed: int, num_words: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=num_words)


def text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_table(spark, name: str, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(3)
    )


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (doc_id, body, None, *(source or [None]), body and len(body) or None)
        for doc_id, body, *source in rows
    ]
    return make_table(spark, "documents", full_rows)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, blank and very long texts, an exact duplicate, and null and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r "),
        (903, text(903, 30_000)),
        (904, "x" * 200_000),
        (905, text(905, 80)),
        (905, text(905, 80)),
        (906, text(906, 80)),
        (906, text(907, 80)),
        (None, text(908, 80)),
        (None, None),
        (-909, "😀 İß\u00a0\x00\x1c " + text(909, 60)),
    ]


def in_order(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
        if node in plan
    ]


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()
