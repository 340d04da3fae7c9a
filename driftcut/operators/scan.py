"""Prefix scan (cumulative aggregation) for any associative operation, using tree aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftcut.workspace import materialize

FAN_IN = 128


def prefix_scan(
    df: DataFrame,
    combine: Callable[[str, str], str],
    max_step: int,
    keys: Sequence[str] = (),
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the cumulative aggregate of the ``value`` column per key, ordered by ``step``.

    Steps must be distinct numbers from 0 to ``max_step``; gaps are allowed. ``combine`` returns the
    SQL expression that merges an earlier and a later value. The result has the keys, ``step``,
    ``before`` (the exclusive prefix, null for the first step) and ``through`` (the inclusive prefix).

    Groups of ``fan_in`` steps are aggregated independently, their totals are scanned recursively,
    and each group is then seeded with its exclusive prefix. No task holds more than one group.
    """
    value_type = df.schema["value"].dataType.simpleString()
    null_sql = f"CAST(NULL AS {value_type})"

    def accumulate(acc: str, value: str) -> str:
        return f"if({acc} IS NULL, {value}, {combine(acc, value)})"

    sorted_members = expr("sort_array(collect_list(struct(step, value))) AS members")
    groups = df.groupBy(*keys, expr(f"step div {fan_in} AS parent")).agg(sorted_members)
    if max_step < fan_in:
        groups = groups.withColumn("before", expr(null_sql))
    else:
        # Each level reads its groups twice, so the plan would double per level unless materialized.
        groups = materialize(groups) if max_step >= fan_in**2 else groups
        total_sql = f"aggregate(members.value, {null_sql}, (total, v) -> {accumulate('total', 'v')})"
        group_totals = groups.selectExpr(
            *keys, "parent AS step", f"{total_sql} AS value"
        )
        parent_scan = prefix_scan(
            group_totals, combine, max_step // fan_in, keys, fan_in
        )
        groups = groups.join(
            parent_scan.selectExpr(*keys, "step AS parent", "before"), [*keys, "parent"]
        )

    last_total_sql = "element_at(totals, -1)"
    return groups.selectExpr(
        *keys,
        "members.step AS steps",
        f"""aggregate(members.value, CAST(array(before) AS array<{value_type}>),
                      (totals, v) -> concat(totals, array({accumulate(last_total_sql, 'v')}))) AS running""",
    ).selectExpr(
        *keys,
        """inline(transform(steps, (s, i) ->
               struct(s AS step, running[i] AS before, running[i + 1] AS through)))""",
    )
