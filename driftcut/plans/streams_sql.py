"""DuckDB SQL that computes the expected final results of the streaming queries."""

from driftcut.plans.common_sql import parse_lines_sql, weight
from driftcut.plans.graphs_sql import graph_ctes


def _watermark_ctes(source: str) -> str:
    return f"""
    source AS ({source}),
    batches AS (
        SELECT batch_no,
               max(max(ts)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 1 HOUR AS watermark_ts,
               row_number() OVER (ORDER BY batch_no) AS step
        FROM source GROUP BY batch_no),
    marked AS (
        SELECT *, coalesce(ts < watermark_ts, false) AS late FROM source JOIN batches USING (batch_no))"""


def _decayed_scores_ctes(source: str, rate: float, keep_late: bool) -> str:
    """Build CTEs that compute ``scores`` after each batch.

    ``source`` must have the columns ``stream``, ``row_id``, ``batch_no``, ``item`` and ``ts``.
    """
    return f"""{_watermark_ctes(source)},
    kept AS (
        SELECT *, row_number() OVER (PARTITION BY stream, step ORDER BY ts DESC, row_id DESC) - 1 AS age
        FROM marked WHERE ts IS NOT NULL AND ({keep_late} OR NOT late)),
    sizes AS (SELECT stream, step, count(*) AS n FROM kept GROUP BY ALL),
    gains AS (
        SELECT stream, step, item, sum({weight(rate, "age")}) AS gain
        FROM kept WHERE item IS NOT NULL GROUP BY ALL),
    scores(stream, item, step, forgotten, added, score) AS (
        SELECT DISTINCT stream, item, 0::bigint, false, false, NULL::double FROM gains
        UNION ALL
        SELECT stream, item, step, rest < 0.5, gain IS NOT NULL AND coalesce(rest < 0.5, true),
               if(rest >= 0.5, rest + coalesce(gain, 0), gain)
        FROM (SELECT stream, item, step, gain, score * {weight(rate, "coalesce(n, 0)")} AS rest
              FROM (SELECT stream, item, step + 1 AS step, score FROM scores) JOIN batches USING (step)
              LEFT JOIN sizes USING (stream, step) LEFT JOIN gains USING (stream, step, item)))"""


STREAM_PARSE_LINES = f"SELECT line_id, item, ts FROM ({parse_lines_sql('event_lines')})"

STREAM_LATE_ROWS = f"""
    WITH {_watermark_ctes("FROM item_events")}
    SELECT batch_no, watermark_ts, count(ts) FILTER (NOT late) AS accepted_rows,
           count(*) FILTER (late) AS late_rows, count(*) - count(ts) AS untimed_rows
    FROM marked GROUP BY ALL"""

STREAM_EXACT_ONES = f"""
    WITH {_watermark_ctes("FROM bit_readings")},
    running AS (
        SELECT sensor_id, batch_no, count(*) OVER sensor AS rows_seen,
               count(*) FILTER (item = '1') OVER sensor AS total_ones,
               count(*) FILTER (item = '1') OVER (sensor ROWS 899 PRECEDING) AS window_ones
        FROM marked WHERE ts IS NOT NULL AND NOT late
        WINDOW sensor AS (PARTITION BY sensor_id ORDER BY batch_no, ts, reading_id))
    FROM running QUALIFY rows_seen = max(rows_seen) OVER (PARTITION BY sensor_id, batch_no)"""

STREAM_ITEM_COUNTS = """
    SELECT feed_id, item, count(*) AS occurrences FROM item_events WHERE item IS NOT NULL GROUP BY ALL"""

_BY_FEED = "SELECT *, feed_id AS stream, event_id AS row_id FROM item_events"
_ALL_FEEDS = "SELECT *, 0 AS stream, event_id AS row_id FROM item_events"
_EVENT_LINES = (
    f"SELECT *, 0 AS stream, line_id AS row_id FROM ({parse_lines_sql('event_lines')})"
)
_AT_THE_END = "step = (SELECT max(step) FROM batches) AND score >= 0.5"

STREAM_DECAYED_BY_FEED = f"""
    WITH RECURSIVE {_decayed_scores_ctes(_BY_FEED, 1e-3, keep_late=True)}
    SELECT stream AS feed_id, item, score FROM scores WHERE {_AT_THE_END}"""

STREAM_FREQUENT_ITEMS = f"""
    WITH RECURSIVE {_decayed_scores_ctes(_ALL_FEEDS, 1e-4, keep_late=True)}
    SELECT item, score FROM scores WHERE {_AT_THE_END}"""

STREAM_TRACKED_ITEM_CHURN = f"""
    WITH RECURSIVE {_decayed_scores_ctes(_ALL_FEEDS, 1e-4, keep_late=False)}
    SELECT batch_no, coalesce(n, 0) AS batch_rows, count(*) FILTER (forgotten) AS forgotten_items,
           count(*) FILTER (added) AS added_items, count(score) AS tracked_items
    FROM batches LEFT JOIN sizes USING (step) LEFT JOIN scores USING (step) GROUP BY ALL"""

STREAM_VERTEX_DEGREES = f"""
    WITH {graph_ctes("protein")} SELECT vertex_id, degree, degree >= 7 AS kept FROM degrees"""

LIVE_TOP_ITEMS = f"""
    WITH RECURSIVE {_decayed_scores_ctes(_EVENT_LINES, 1e-6, keep_late=False)}
    SELECT batch_no, (row_number() OVER (PARTITION BY batch_no ORDER BY score DESC, item))::int AS place,
           item, score
    FROM scores JOIN batches USING (step) WHERE score IS NOT NULL QUALIFY place <= 5"""
