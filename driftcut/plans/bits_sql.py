"""DuckDB reference SQL for the bit stream queries that need no row-by-row state."""

EXACT_ONES_TOTALS = """
    SELECT sensor_id, count(*) AS rows_seen, count(*) FILTER (item = '1') AS total_ones,
           count(*) FILTER (item = '1' AND recency <= 1000) AS recent_ones
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) AS recency
          FROM bit_readings WHERE ts IS NOT NULL)
    GROUP BY sensor_id"""

EXACT_SLIDING_ONES = """
    SELECT reading_id, ts,
           count(*) FILTER (item = '1') OVER (ORDER BY ts, reading_id ROWS 999 PRECEDING) AS window_ones
    FROM bit_readings WHERE ts IS NOT NULL"""

DGIM_LONG_WINDOWS = """
    WITH RECURSIVE
    stream AS (
        SELECT item, row_number() OVER (ORDER BY ts DESC, reading_id DESC) - 1 AS age
        FROM bit_readings WHERE ts IS NOT NULL),
    ones AS (SELECT age, row_number() OVER (ORDER BY age) - 1 AS newer FROM stream WHERE item = '1'),
    levels(size, made, newer) AS (
        SELECT 1::bigint, count(*), 0::bigint FROM ones
        UNION ALL
        SELECT 2 * size, (made - 1) // 2, newer + size * (2 - made % 2) FROM levels WHERE made > 2),
    layout AS (
        SELECT size, newer + size * unnest(range(2 - made % 2)) AS newer FROM levels WHERE made > 0),
    buckets AS (SELECT size, age FROM layout JOIN ones USING (newer)),
    windows AS (SELECT (10 ** range)::bigint AS k FROM range(1, 10))
    SELECT k AS window_rows, count(size)::int AS bucket_count,
           coalesce(sum(size) - if((SELECT count(*) FROM stream) > k, max(size) // 2, 0), 0)::bigint
               AS estimated_ones,
           (SELECT count(*) FROM ones WHERE age < k) AS exact_ones
    FROM windows LEFT JOIN buckets ON age < k GROUP BY k"""
