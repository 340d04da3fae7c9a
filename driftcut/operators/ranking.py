"""Top-N rankings per key and over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from driftcut.defaults import TOP_K
from driftcut.functions.scores import decay_weight_sql
from driftcut.operators.scan import prefix_scan
from driftcut.workspace import materialize_with_metrics


def top_n_per_key(
    df: DataFrame, order_by: Sequence[Column | str], n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {n}")


def top_items(
    scores_df: DataFrame, n: int = TOP_K, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` items by ``score``, breaking ties by item in code point order."""
    ranked_df = top_n_per_key(scores_df, [desc("score"), "item"], n, keys)
    return ranked_df.select(*keys, "place", "item", "score")


def top_n_per_period(
    updates_df: DataFrame, periods_df: DataFrame, n: int = TOP_K, rate: float = 0.0
) -> DataFrame:
    """Return the top ``n`` items at the end of each period, without ranking every item in every period.

    ``periods_df`` has ``period`` and ``row_count``. ``updates_df`` has one row for each period and
    ``item`` that occurs in it, with the item's total ``score`` at the end of the period and a
    tiebreaker column ``tie``. Scores decay by ``rate`` per row.

    Items without an update keep their relative order, so a period's top N comes from merging its own
    top updates with the previous top N. The merge is associative and runs as a parallel prefix scan.

    The result has ``period``, ``rows_seen`` and ``leaders``, an array of (item, score) in rank order.
    """
    top_updates_df = (
        top_n_per_key(updates_df, [desc("score"), "tie"], n, ["period"])
        .groupBy("period")
        .agg(
            expr(
                "sort_array(collect_list(struct(-score AS negated, tie, item))) AS top"
            )
        )
    )
    steps_df, period_bounds = materialize_with_metrics(
        periods_df.join(top_updates_df, "period", "left"),
        first="coalesce(min(period), 0)",
        last="coalesce(max(period), 0)",
    )

    def merge_rankings(earlier: str, later: str) -> str:
        decay_sql = decay_weight_sql(rate, f"{later}.row_count") if rate else "1"
        carried_over_sql = f"""transform(
            filter({earlier}.top, e -> NOT array_contains({later}.top.item, e.item)),
            e -> struct(e.negated * {decay_sql} AS negated, e.tie AS tie, e.item AS item))"""
        return f"""struct(
            {earlier}.row_count + {later}.row_count AS row_count,
            slice(sort_array(concat({later}.top, {carried_over_sql})), 1, {n}) AS top)"""

    steps_df = steps_df.selectExpr(
        f"period - ({period_bounds['first']}) AS step",
        "struct(row_count, coalesce(top, array()) AS top) AS value",
    )
    return prefix_scan(
        steps_df, merge_rankings, period_bounds["last"] - period_bounds["first"]
    ).selectExpr(
        f"step + ({period_bounds['first']}) AS period",
        "through.row_count AS rows_seen",
        "transform(through.top, e -> struct(e.item AS item, -e.negated AS score)) AS leaders",
    )


def explode_rankings(history_df: DataFrame) -> DataFrame:
    """Explode the ``leaders`` of each ``snapshot_ts`` into rows of ``place``, ``item`` and ``score``."""
    return history_df.selectExpr(
        "snapshot_ts", "posexplode(leaders) AS (index, leader)"
    ).selectExpr("snapshot_ts", "index + 1 AS place", "leader.item", "leader.score")
