"""DuckDB reference SQL for the queries over published history tables."""

_BUCKET_CTES = """
    snapshots AS (SELECT DISTINCT ON (sensor_id, processing_ts) * FROM bucket_snapshots),
    entries AS (SELECT sensor_id, processing_ts, unnest(computed_buckets) AS e FROM snapshots),
    buckets AS (
        SELECT sensor_id, processing_ts, e.bucket_size::bigint AS size, e.end_timestamp::bigint AS ends
        FROM entries WHERE e.bucket_size IS NOT NULL AND e.end_timestamp IS NOT NULL)"""


def _ones_estimates_sql(window: int) -> str:
    return f"""
    WITH {_BUCKET_CTES}
    SELECT sensor_id, processing_ts, count(size)::int AS bucket_count,
           coalesce(sum(size) - if(max(ends) + max_by(size, (ends, size)) > {window},
                                   floor(max_by(size, (ends, size)) / 2), 0), 0)::bigint AS total_ones
    FROM snapshots LEFT JOIN (FROM buckets WHERE ends <= {window}) USING (sensor_id, processing_ts)
    GROUP BY sensor_id, processing_ts"""


LATEST_ONES_ESTIMATE = f"""
    FROM ({_ones_estimates_sql(900)}) QUALIFY processing_ts = max(processing_ts) OVER (PARTITION BY sensor_id)"""

ONES_ESTIMATE_HISTORY = (
    f"SELECT * EXCLUDE (bucket_count) FROM ({_ones_estimates_sql(1000)})"
)

BUCKET_SNAPSHOT_AUDIT = f"""
    WITH {_BUCKET_CTES},
    compared AS (
        SELECT sensor_id, processing_ts, a.size, a.ends, a.size > 0 AND a.size & (a.size - 1) = 0 AS is_power,
               count(*) FILTER (b.size = a.size) AS same_size, count(*) FILTER (b.ends = a.ends) AS same_end,
               bool_or(2 * b.size = a.size) AS has_half,
               bool_or(a.ends > b.ends AND a.size < b.size) AS out_of_order
        FROM (SELECT DISTINCT * FROM buckets) a JOIN buckets b USING (sensor_id, processing_ts) GROUP BY ALL),
    findings AS (
        SELECT sensor_id, processing_ts, false AS has_nulls, NOT is_power AS bad_size,
               same_size > 2 OR (is_power AND size > 1 AND NOT has_half) AS bad_count,
               ends NOT BETWEEN 1 AND 1000 OR same_end > 1 AS bad_end, out_of_order AS bad_order
        FROM compared
        UNION ALL
        SELECT sensor_id, processing_ts, true, false, false, false, false
        FROM entries WHERE e.bucket_size IS NULL OR e.end_timestamp IS NULL)
    SELECT sensor_id, processing_ts, bool_or(COLUMNS('has_nulls|bad_.*'))
    FROM findings WHERE has_nulls OR bad_size OR bad_count OR bad_end OR bad_order GROUP BY ALL"""

_RANKING_CTES = """
    snapshots AS (
        SELECT *, lead(processing_ts) OVER (PARTITION BY feed_id ORDER BY processing_ts) AS next_ts
        FROM (SELECT DISTINCT feed_id, processing_ts FROM count_snapshots)),
    scores AS (
        SELECT feed_id, processing_ts, e.item AS item, max(e.score) AS score
        FROM (SELECT feed_id, processing_ts, unnest(computed_counts) AS e FROM count_snapshots)
        WHERE e.item IS NOT NULL AND isfinite(e.score) GROUP BY ALL),
    places AS (
        SELECT *, (row_number() OVER best_first)::int AS place FROM scores
        WINDOW best_first AS (PARTITION BY feed_id, processing_ts ORDER BY score DESC, item)
        QUALIFY place <= 5)"""

LATEST_TOP_ITEMS = f"""
    WITH {_RANKING_CTES}
    SELECT feed_id, place, processing_ts, item, score
    FROM places JOIN snapshots USING (feed_id, processing_ts) WHERE next_ts IS NULL"""

TOP_ITEMS_HISTORY = f"""
    WITH {_RANKING_CTES}
    SELECT feed_id, processing_ts,
           coalesce(list(item ORDER BY place) FILTER (item IS NOT NULL), []) AS top_items
    FROM snapshots LEFT JOIN places USING (feed_id, processing_ts) GROUP BY ALL"""

ITEM_RANK_HISTORY = f"""
    WITH {_RANKING_CTES},
    earlier AS (
        SELECT feed_id, next_ts AS processing_ts, item, place AS previous_place
        FROM places JOIN snapshots USING (feed_id, processing_ts) WHERE next_ts IS NOT NULL)
    SELECT feed_id, processing_ts, item, place, previous_place
    FROM places FULL JOIN earlier USING (feed_id, processing_ts, item)"""

EVER_TOP_ITEMS = f"""
    WITH {_RANKING_CTES}
    SELECT item, count(*) AS snapshot_count, count(DISTINCT feed_id) AS feed_count,
           min(place) AS best_place, min(processing_ts) AS first_ts, max(processing_ts) AS last_ts
    FROM places GROUP BY item"""

FLATTEN_COUNT_HISTORY = f"""
    WITH {_RANKING_CTES}
    SELECT feed_id, processing_ts, item, score, next_ts IS NULL AS is_latest
    FROM scores JOIN snapshots USING (feed_id, processing_ts)"""
