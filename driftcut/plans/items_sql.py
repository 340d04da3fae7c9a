"""DuckDB SQL equivalents of the item popularity queries."""

from driftcut.plans.common_sql import interval_end_sql, running_totals_ctes, weight

_AGED = """aged AS (
    SELECT *, row_number() OVER (ORDER BY ts DESC, event_id DESC) - 1 AS age,
           row_number() OVER (PARTITION BY feed_id ORDER BY ts DESC, event_id DESC) - 1 AS feed_age
    FROM item_events WHERE ts IS NOT NULL)"""

ROW_AGES = f"WITH {_AGED} SELECT event_id, feed_id, age, feed_age FROM aged"

EXACT_ITEM_COUNTS = """
    SELECT item, count(*) AS occurrences, min(ts) AS first_ts, max(ts) AS last_ts
    FROM item_events WHERE item IS NOT NULL GROUP BY item"""

EXACT_TOP_HISTORY = f"""
    WITH ordered AS (
        SELECT item, ts, row_number() OVER (ORDER BY ts, event_id) AS position
        FROM item_events WHERE ts IS NOT NULL AND item IS NOT NULL),
    {running_totals_ctes(5)},
    best AS (
        SELECT snapshot_ts,
               min_by({{item: item, occurrences: occurrences}}, (-occurrences, first_seen), 5) AS top
        FROM totals GROUP BY snapshot_ts)
    SELECT snapshot_ts, generate_subscripts(top, 1)::int AS place, unnest(top, recursive := true)
    FROM best"""

DECAYED_COUNTS = f"""
    WITH {_AGED}
    SELECT item, sum({weight(1e-6, "age")}) AS score
    FROM aged WHERE item IS NOT NULL GROUP BY item HAVING score >= 0.5"""

DECAYED_TOP_BY_FEED = f"""
    WITH {_AGED},
    scores AS (
        SELECT feed_id, item, sum({weight(1e-6, "feed_age")}) AS score
        FROM aged WHERE item IS NOT NULL GROUP BY ALL HAVING score >= 0.5)
    SELECT feed_id, (row_number() OVER (PARTITION BY feed_id ORDER BY score DESC, item))::int AS place,
           item, score
    FROM scores QUALIFY place <= 5"""

DECAYED_TOP_HISTORY = f"""
    WITH ordered AS (
        SELECT item, ts, row_number() OVER (ORDER BY ts, event_id) AS position
        FROM item_events WHERE ts IS NOT NULL),
    {running_totals_ctes(10)},
    best AS (
        SELECT snapshot_ts, min_by({{item: item, score: score}}, (-score, item), 5) AS top
        FROM totals WHERE score >= 0.5 GROUP BY snapshot_ts)
    SELECT snapshot_ts, generate_subscripts(top, 1)::int AS place, unnest(top, recursive := true)
    FROM best"""

DECAY_RATE_SWEEP = f"""
    WITH {_AGED},
    trials AS (SELECT item, age, unnest(range(2, 7)) AS e FROM aged WHERE item IS NOT NULL),
    scores AS (
        SELECT e, item, sum(pow(1 - 1 / 10 ** e, age)) AS score FROM trials GROUP BY ALL HAVING score >= 0.5),
    frequent AS (
        SELECT item FROM aged WHERE item IS NOT NULL
        GROUP BY item ORDER BY count(*) DESC, max(age) DESC LIMIT 5),
    sweep AS (
        SELECT e::int AS decay_exponent, count(item) AS tracked_items,
               coalesce(sum(score), 0) AS tracked_score,
               coalesce((list(item ORDER BY score DESC, item) FILTER (item IS NOT NULL))[:5], []) AS top_items
        FROM range(2, 7) AS exponents(e) LEFT JOIN scores USING (e) GROUP BY e)
    SELECT *, (SELECT count(*) FROM frequent WHERE list_contains(top_items, item))::int AS overlap
    FROM sweep"""

RISING_ITEMS = f"""
    WITH {_AGED}, weighted AS (SELECT item, {weight(1e-3, "age")} AS weight FROM aged)
    SELECT item, sum(weight) AS score, count(*) AS occurrences,
           (sum(weight) / (SELECT sum(weight) FROM weighted))
               / (count(*) / (SELECT count(*) FROM weighted)) AS lift
    FROM weighted WHERE item IS NOT NULL GROUP BY item HAVING score >= 0.5"""

TRENDING_EVENT_TYPES = f"""
    WITH aged AS (
        SELECT event_type,
               row_number() OVER (ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST) - 1 AS age
        FROM events WHERE ts IS NOT NULL),
    scores AS (
        SELECT event_type, sum({weight(1e-3, "age")}) AS score
        FROM aged WHERE event_type IS NOT NULL GROUP BY ALL HAVING score >= 0.5)
    SELECT (row_number() OVER (ORDER BY score DESC, event_type))::int AS place, event_type, score
    FROM scores QUALIFY place <= 5"""

COUNT_SNAPSHOT_BACKFILL = f"""
    WITH ordered AS (
        SELECT feed_id, item, {interval_end_sql(3600)} AS hour_end,
               row_number() OVER (PARTITION BY feed_id ORDER BY ts, event_id) AS position
        FROM item_events WHERE ts IS NOT NULL),
    snapshots AS (
        SELECT feed_id, hour_end AS snapshot_ts, max(position) AS rows_seen FROM ordered GROUP BY ALL),
    scores AS (
        SELECT feed_id, snapshot_ts, item, sum({weight(1e-6, "rows_seen - position")}) AS score
        FROM snapshots JOIN ordered USING (feed_id)
        WHERE position <= rows_seen AND item IS NOT NULL GROUP BY ALL HAVING score >= 0.5)
    SELECT feed_id, snapshot_ts, rows_seen,
           coalesce(list({{item: item, score: score}} ORDER BY item) FILTER (item IS NOT NULL), [])
               AS computed_counts
    FROM snapshots LEFT JOIN scores USING (feed_id, snapshot_ts) GROUP BY ALL"""

DECAYED_COUNTS_UPSERT = f"""
    WITH {_AGED},
    newest AS (
        FROM count_snapshots
        QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY processing_ts DESC) = 1),
    stored AS (
        SELECT feed_id, e.item AS item, max(e.score) AS old_score
        FROM (SELECT feed_id, unnest(computed_counts) AS e FROM newest)
        WHERE e.item IS NOT NULL AND isfinite(e.score) GROUP BY ALL),
    sizes AS (SELECT feed_id, count(*) AS n FROM aged GROUP BY ALL),
    faded AS (
        SELECT feed_id, item, old_score, old_score * {weight(1e-6, "coalesce(n, 0)")} AS rest
        FROM stored LEFT JOIN sizes USING (feed_id)),
    gains AS (
        SELECT feed_id, item, sum({weight(1e-6, "feed_age")}) AS gain
        FROM aged WHERE item IS NOT NULL GROUP BY ALL)
    SELECT feed_id, item, old_score, if(rest >= 0.5, rest + coalesce(gain, 0), gain) AS new_score,
           CASE WHEN old_score IS NULL THEN 'insert' WHEN new_score IS NULL THEN 'delete'
                ELSE 'update' END AS action
    FROM faded FULL JOIN gains USING (feed_id, item)"""
