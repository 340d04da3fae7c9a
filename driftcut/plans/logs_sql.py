"""DuckDB SQL equivalents of the event log queries."""

from driftcut.plans.common_sql import parse_timestamp_sql, running_totals_ctes

_EVENT_CTES = f"""
    split AS (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header,
               [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM event_log_lines),
    picked AS (
        SELECT file_id, line.line_id,
               line.fields[list_position(header.fields, 'event')] AS item,
               line.fields[list_position(header.fields, 'timestamp')] AS time_text
        FROM split line JOIN split header USING (file_id)
        WHERE header.is_header AND NOT line.is_header AND line.raw_line != ''),
    lines AS (SELECT file_id, line_id, item, {parse_timestamp_sql("time_text")} AS ts FROM picked),
    logged AS (FROM lines WHERE item IS NOT NULL AND ts IS NOT NULL)"""

LOAD_EVENT_LOG = f"WITH {_EVENT_CTES} SELECT file_id, item, ts FROM logged"

EVENT_LOG_ORDER_CHECK = f"""
    WITH {_EVENT_CTES},
    marks AS (
        SELECT file_id, ts, ts < lag(ts) OVER (PARTITION BY file_id ORDER BY line_id) AS back FROM logged
        UNION ALL BY NAME SELECT file_id, true AS rejected FROM lines WHERE item IS NULL OR ts IS NULL
        UNION ALL BY NAME SELECT DISTINCT file_id FROM event_log_lines)
    SELECT file_id, count(ts) AS event_count, count(rejected) AS rejected_lines,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (back) AS steps_back,
           event_count > 0 AND rejected_lines = 0 AND steps_back = 0 AS replayable
    FROM marks GROUP BY file_id"""

TOP_ITEMS_ACCURACY_REPORT = f"""
    WITH {_EVENT_CTES},
    ordered AS (SELECT item, ts, row_number() OVER (ORDER BY ts, line_id) AS position FROM logged),
    {running_totals_ctes(5)},
    rankings AS (
        SELECT snapshot_ts, rows_seen, min_by(item, (-occurrences, first_seen), 5) AS exact_top,
               min_by(item, (-score, item), 5) FILTER (score >= 0.5) AS decayed_top
        FROM totals GROUP BY ALL)
    SELECT *, len(list_intersect(exact_top, decayed_top))::int AS overlap FROM rankings"""

TOP_ITEMS_OF_LOGS = f"""
    WITH {_EVENT_CTES},
    aged AS (
        SELECT item, row_number() OVER (ORDER BY file_id DESC, ts DESC, line_id DESC) - 1 AS age FROM logged),
    scores AS (SELECT item, sum(pow(1 - 1e-6, age)) AS score FROM aged GROUP BY item)
    SELECT (row_number() OVER (ORDER BY score DESC, item))::int AS place, item, score,
           (SELECT count(*) FROM logged) AS rows_seen
    FROM scores QUALIFY place <= 5"""
