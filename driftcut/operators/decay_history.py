"""Historical snapshots of exponentially decayed scores, computed from recorded rows.

``numbered_df`` is the output of ``number_rows``, ordered by ``ts`` first. Each non-empty
epoch-aligned interval produces one snapshot, labeled with the interval's exclusive end.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftcut.defaults import DECAY_RATE, TOP_K, THRESHOLD
from driftcut.functions.scores import double_literal_sql, decay_weight_sql
from driftcut.functions.times import interval_end, interval_number
from driftcut.operators.ranking import top_n_per_period
from driftcut.operators.skew import find_hot_keys, salted_join
from driftcut.workspace import materialize

_INFINITE_ROWS = 2**61


def _rows_to_decay(factor: float, rate: float) -> int:
    """Return the number of rows needed for a weight to decay by at least ``factor``."""
    return (
        min(math.ceil(math.log(factor) / -math.log1p(-rate)), _INFINITE_ROWS)
        if rate
        else _INFINITE_ROWS
    )


def _rows_per_era(rate: float) -> int:
    return _rows_to_decay(1e40, rate)


def _aggregate_cells(
    numbered_df: DataFrame, interval_seconds: int, rate: float, keys: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key, item, period and era.

    Weights that grow with row position turn decayed scores into plain cumulative sums. To avoid
    overflow, they reset every era, the range of rows over which they grow by a factor of 1e40.
    """
    era_rows = _rows_per_era(rate)
    period = interval_number("ts", interval_seconds).alias("period")
    return materialize(
        numbered_df.groupBy(
            *keys, "item", period, expr(f"position div {era_rows} AS era")
        ).agg(
            expr(f"sum({decay_weight_sql(rate, f'-(position % {era_rows})')}) AS mass"),
            expr("max(position) AS newest"),
            expr("count(1) AS row_count"),
        )
    )


def _compute_running_scores(
    cells_df: DataFrame, rate: float, keys: Sequence[str]
) -> DataFrame:
    """Compute each item's ``score`` as of its latest row (``newest``) in each period where it occurs.

    The score is at least 1 at that row, so eras before the previous one contribute far less than
    floating-point precision and can be ignored.
    """
    era_rows = _rows_per_era(rate)
    item_partition = f"PARTITION BY {', '.join([*keys, 'item'])}"
    era_sum = f"sum(mass) OVER ({item_partition}, era ORDER BY period)"
    prev_era_sum = f"sum(mass) OVER ({item_partition} ORDER BY era RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return (
        cells_df.filter("item IS NOT NULL")
        .selectExpr(
            "*",
            f"coalesce({prev_era_sum}, 0) * {decay_weight_sql(rate, str(era_rows))} AS carried",
            f"lead(period) OVER ({item_partition} ORDER BY era, period) AS next_period",
        )
        .selectExpr(
            "*",
            f"(carried + {era_sum}) * {decay_weight_sql(rate, f'newest % {era_rows}')} AS score",
        )
        .filter("next_period IS DISTINCT FROM period")
        .select(*keys, "item", "period", "newest", "score")
    )


def _aggregate_periods(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cells_df.groupBy(*keys, "period").agg(
        expr("max(newest) AS rows_seen"),
        expr("sum(row_count) AS row_count"),
        expr("count(1) AS cell_count"),
    )


def top_k_history(
    numbered_df: DataFrame,
    interval_seconds: int,
    rate: float = DECAY_RATE,
    threshold: float = THRESHOLD,
    k: int = TOP_K,
) -> DataFrame:
    """Return the top ``k`` items per snapshot, with columns ``snapshot_ts``, ``rows_seen`` and ``leaders``."""
    cells_df = _aggregate_cells(numbered_df, interval_seconds, rate, [])
    periods_df = materialize(_aggregate_periods(cells_df, []))
    updates_df = salted_join(
        _compute_running_scores(cells_df, rate, []),
        periods_df.select("period", "rows_seen"),
        ["period"],
        find_hot_keys(periods_df, ["period"], "cell_count"),
    ).selectExpr(
        "period",
        "item",
        "item AS tie",
        f"score * {decay_weight_sql(rate, 'rows_seen - newest')} AS score",
    )
    return top_n_per_period(
        updates_df, periods_df.select("period", "row_count"), k, rate
    ).select(
        interval_end("period", interval_seconds).alias("snapshot_ts"),
        "rows_seen",
        expr(
            f"filter(leaders, e -> e.score >= {double_literal_sql(threshold)}) AS leaders"
        ),
    )


def score_history(
    numbered_df: DataFrame,
    interval_seconds: int,
    keys: Sequence[str],
    rate: float = DECAY_RATE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per stream and snapshot, with scores sorted by item in the ``computed_counts`` array.

    Scores sum to at most ``1 / rate``, so each array has at most ``1 / (rate * threshold)`` elements.
    """
    if rate <= 0 or threshold <= 0:
        raise ValueError(
            "packed snapshots are only bounded with a positive rate and threshold"
        )
    cells_df = _aggregate_cells(numbered_df, interval_seconds, rate, keys)
    stream_partition = f"PARTITION BY {', '.join(keys)}"
    snapshots_df = materialize(
        _aggregate_periods(cells_df, keys).selectExpr(
            "*",
            f"row_number() OVER ({stream_partition} ORDER BY period) AS serial",
            f"int(count(1) OVER ({stream_partition})) AS final_serial",
        )
    )
    updates_df = salted_join(
        _compute_running_scores(cells_df, rate, keys),
        snapshots_df.select(*keys, "period", "serial", "final_serial", "rows_seen"),
        [*keys, "period"],
        find_hot_keys(snapshots_df, [*keys, "period"], "cell_count"),
    )
    filled_df = _forward_fill_scores(updates_df, snapshots_df, rate, threshold, keys)
    # Map-side aggregation does not reduce the data for collect_list, so shuffle and sort the rows first.
    filled_df = filled_df.repartition(*keys, "serial").sortWithinPartitions(
        *keys, "serial", "item"
    )
    entries_df = filled_df.groupBy(*keys, "serial").agg(
        expr("sort_array(collect_list(struct(item, score, newest))) AS entries")
    )
    decayed_sql = f"struct(e.item AS item, e.score * {decay_weight_sql(rate, 'rows_seen - e.newest')} AS score)"
    scores_sql = f"filter(transform(entries, e -> {decayed_sql}), e -> e.score >= {double_literal_sql(threshold)})"
    return snapshots_df.join(entries_df, [*keys, "serial"], "left").select(
        *keys,
        interval_end("period", interval_seconds).alias("snapshot_ts"),
        "rows_seen",
        expr(f"coalesce({scores_sql}, array()) AS computed_counts"),
    )


def _forward_fill_scores(
    updates_df: DataFrame,
    snapshots_df: DataFrame,
    rate: float,
    threshold: float,
    keys: Sequence[str],
) -> DataFrame:
    """Forward-fill each score until the item's next update or until it decays below ``threshold``.

    The last snapshot to fill is looked up at half-life granularity, which keeps the exploded row
    count proportional to the output size regardless of the length of the history.
    """
    keys_sql = ", ".join(keys)
    half_life = _rows_to_decay(2, rate)
    next_rows_seen = f"lead(rows_seen) OVER (PARTITION BY {keys_sql} ORDER BY serial)"
    half_life_lookup_df = (
        snapshots_df.selectExpr(
            *keys,
            "serial AS last_serial",
            f"rows_seen div {half_life} AS own",
            f"coalesce({next_rows_seen} div {half_life} - 1, rows_seen div {half_life}) AS until",
        )
        .filter("own <= until")
        .selectExpr(*keys, "explode(sequence(own, until)) AS fades_in", "last_serial")
    )
    lifetime = f"ceil(ln(score / {double_literal_sql(threshold)}) / {double_literal_sql(-math.log1p(-rate))})"
    return (
        updates_df.selectExpr(
            "*",
            f"lead(serial) OVER (PARTITION BY {keys_sql}, item ORDER BY serial) - 1 AS valid_until",
            f"newest + {lifetime} AS fades_at",
        )
        .filter("fades_at >= rows_seen")
        .withColumn("fades_in", expr(f"fades_at div {half_life}"))
        .join(half_life_lookup_df, [*keys, "fades_in"], "left")
        .selectExpr(
            *keys,
            "item",
            "score",
            "newest",
            "explode(sequence(serial, least(valid_until, last_serial, final_serial))) AS serial",
        )
    )
