"""Document keys, and helpers for joining per-document findings back to the input rows.

Operators work on narrow rows that identify their document by the non-null join key ``DOC_KEY``. It
combines the id with a content hash, so rows with a null or non-unique id still match the findings
for their own text, and duplicate rows all match the same findings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, isnull, struct, when

from driftcut.settings import BROADCAST_ROWS

DOC_KEY = ["id", "variant"]
DOC_KEY_SCHEMA = "id bigint, variant int"


def keyed(
    docs: DataFrame, *columns: Column | str, told_by: tuple[str, ...] = ()
) -> DataFrame:
    """Select ``DOC_KEY``, ``text`` (empty if null) and ``columns``. ``told_by`` lists extra columns to hash."""
    text = expr("coalesce(string(text), '')")
    return docs.select(
        expr("coalesce(bigint(doc_id), 0) AS id"),
        F.hash(isnull("doc_id"), text, *told_by).alias("variant"),
        text.alias("text"),
        *columns,
    )


def hint_shuffle_hash(findings: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for findings that grow with the corpus, avoiding both broadcast and sort."""
    return findings.hint("shuffle_hash")


def broadcast_if_small(findings: DataFrame, values_per_row: str = "1") -> DataFrame:
    """Broadcast ``findings`` if a count shows they are small enough; otherwise hint a shuffle hash join.

    Intended for materialized findings that should affect few documents. Broadcasting avoids shuffling the text.
    """
    (n_values,) = findings.selectExpr(f"coalesce(sum({values_per_row}), 0)").first()
    return (
        broadcast(findings)
        if n_values <= BROADCAST_ROWS.get(findings.sparkSession)
        else hint_shuffle_hash(findings)
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    how: str = "left",
    told_by: tuple[str, ...] = (),
) -> DataFrame:
    """Join ``findings``, which must have one row per ``DOC_KEY``, to the ``keyed`` documents.

    The input columns are nested in the struct ``row`` to avoid name collisions. Its ``text`` field
    is replaced with a not-null flag so that the text is not shuffled twice.
    """
    row = struct("*").withField("text", isnotnull("text")).alias("row")
    return keyed(docs, row, told_by=told_by).join(findings, DOC_KEY, how)


def restore_input_rows(joined: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the input columns after ``join_findings``, optionally replacing ``text``. Null texts remain null."""
    row = col("row")
    text = when(row["text"], col("text") if text is None else text)
    column_names = joined.schema["row"].dataType.names
    return joined.select(
        [(text if name == "text" else row[name]).alias(name) for name in column_names]
    )
