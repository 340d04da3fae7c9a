"""DuckDB reference SQL for the only clustering query with a uniquely determined result."""

from driftcut.plans.graphs_sql import graph_ctes

POWER_ITERATION_VECTOR = f"""
    WITH RECURSIVE {graph_ctes("friend")},
    links AS (FROM ends WHERE vertex_id != other),
    walk(step, vertex_id, value) AS (
        SELECT 0, vertex_id, count(*)::double FROM links GROUP BY vertex_id
        UNION ALL
        SELECT step + 1, other, avg(value) FROM walk JOIN links USING (vertex_id)
        WHERE step < 60 GROUP BY step, other)
    SELECT vertex_id, value / avg(value) OVER () AS coordinate FROM walk WHERE step = 60"""
