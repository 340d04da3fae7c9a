"""Schemas and loading for the input tables of the built-in corpus queries."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet`` (a file or directory) and check for required columns."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    missing_columns = {column.split()[0] for column in SCHEMAS[table].split(",")} - set(
        df.columns
    )
    if missing_columns:
        raise ValueError(
            f"{table} lacks the columns {', '.join(sorted(missing_columns))}"
        )
    return df
