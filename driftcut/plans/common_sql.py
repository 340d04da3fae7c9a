"""DuckDB SQL fragments shared by the reference query modules."""

WHITESPACE_SQL = "' ' || chr(9) || chr(13) || chr(10)"

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def parse_timestamp_sql(text_sql: str) -> str:
    trimmed = f"trim({text_sql}, {WHITESPACE_SQL})"
    return f"""CASE
        WHEN regexp_full_match({trimmed}, '{_LOCAL_TIME_PATTERN}') THEN try_cast({trimmed} || 'Z' AS timestamptz)
        WHEN regexp_full_match({trimmed}, '{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}') THEN try_cast({trimmed} AS timestamptz) END"""


def parse_lines_sql(table: str) -> str:
    timestamp_field = "CASE WHEN contains(raw_line, ',') THEN substr(raw_line, strpos(raw_line, ',') + 1) END"
    return f"""
        SELECT line_id, batch_no, split_part(raw_line, ',', 1) AS item, {parse_timestamp_sql("rest")} AS ts
        FROM (SELECT *, {timestamp_field} AS rest FROM {table})"""


def interval_end_sql(interval_seconds: int) -> str:
    return f"to_timestamp((floor(epoch_us(ts) / {interval_seconds * 1_000_000}) + 1) * {interval_seconds})"


def weight(decay_rate: float, age_sql: str) -> str:
    return f"pow(1 - {decay_rate}::double, {age_sql})"


def running_totals_ctes(interval_seconds: int) -> str:
    """Build CTEs that compute running totals from ``ordered`` (item, ts, position).

    The final CTE, ``totals``, has one row per item and snapshot, from the item's first appearance on.
    """
    return f"""
    stamped AS (SELECT *, {interval_end_sql(interval_seconds)} AS snapshot_ts FROM ordered),
    snapshots AS (SELECT snapshot_ts, max(position) AS rows_seen FROM stamped GROUP BY ALL),
    spans AS (
        SELECT item, snapshot_ts AS since,
               lead(snapshot_ts, 1, 'infinity') OVER history AS until,
               (sum(count(*)) OVER history)::bigint AS occurrences,
               min(min(position)) OVER history AS first_seen,
               sum(sum({weight(1e-6, "-position")})) OVER history AS mass
        FROM stamped WHERE item IS NOT NULL GROUP BY item, snapshot_ts
        WINDOW history AS (PARTITION BY item ORDER BY snapshot_ts)),
    totals AS (
        SELECT snapshot_ts, rows_seen, item, occurrences, first_seen,
               mass * {weight(1e-6, "rows_seen")} AS score
        FROM snapshots JOIN spans ON since <= snapshot_ts AND snapshot_ts < until)"""
