"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, pmod, xxhash64

from driftcut.settings import BROADCAST_ROWS, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from driftcut.workspace import materialize_with_metrics


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame | None:
    """Return the keys too large for one task and their salt counts (``_salts``), or None if there are none.

    ``key_counts`` has one row per key, with its row count in ``count_col``. At most four keys per
    shuffle partition are returned, so the result can always be broadcast. Any key cut off by this
    cap has less than a quarter of an average partition's rows and does not need salting.
    """
    spark = key_counts.sparkSession
    threshold = HOT_KEY_ROWS.get(spark)
    num_partitions = SHUFFLE_PARTITIONS.get(spark)
    hot_keys = (
        key_counts.filter(f"{count_col} > {threshold}")
        .orderBy(desc(count_col), *keys)
        .limit(4 * num_partitions)
        .selectExpr(
            *keys, f"least(4 * {count_col} div {threshold}, {num_partitions}) AS _salts"
        )
    )
    hot_keys, metrics = materialize_with_metrics(hot_keys, size="count(1)")
    return hot_keys if metrics["size"] else None


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows; the latter is None if no key is hot."""
    hot_keys = find_hot_keys(df.groupBy(*keys).count(), keys, "count")
    if hot_keys is None:
        return df, None
    hot_keys = broadcast(hot_keys)
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting ``hot_keys``.

    The salt is a hash of the whole row, so duplicate rows get the same salt and stay skewed.
    ``how`` must be an inner or a left join type.
    """
    keys = list(keys)
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    salt_counts = broadcast(hot_keys.toDF(*keys, "_salts"))
    salt = pmod(xxhash64(*df.columns), expr("coalesce(_salts, 1)"))
    all_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1L))")
    salted = df.join(salt_counts, keys, "left").withColumn("_salt", salt).drop("_salts")
    replicated = (
        lookup_df.join(salt_counts, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_join_by_counts(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``salted_join`` against a stored table whose ``count_col`` holds each key's row count in ``df``."""
    return salted_join(
        df, lookup_df, keys, find_hot_keys(lookup_df, keys, count_col), how
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow ``df`` if ``max_rows``, an upper bound on its row count, is within the threshold."""
    return broadcast(df) if max_rows <= BROADCAST_ROWS.get(df.sparkSession) else df


def materialize_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize ``keys_df`` and broadcast it if small, so it can filter a large table without a shuffle."""
    keys_df, metrics = materialize_with_metrics(keys_df, size="count(1)")
    return broadcast_if_small(keys_df, metrics["size"])
