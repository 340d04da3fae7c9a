"""DuckDB reference SQL for parsing and auditing raw edge list files."""

from driftcut.plans.common_sql import WHITESPACE_SQL

PARSED_EDGE_LINES_CTES = f"""
    split AS (
        SELECT file_name, trim(raw_line, {WHITESPACE_SQL}) AS text,
               CASE file_name WHEN 'coauthor.txt.gz' THEN chr(9) WHEN 'friend.txt.gz' THEN ' '
                              ELSE ',' END AS sep
        FROM edge_lines),
    parsed AS (
        SELECT file_name, text = '' OR text LIKE '#%' AS skipped,
               try_cast(split_part(text, sep, 1) AS bigint) AS src,
               try_cast(split_part(text, sep, 2) AS bigint) AS dst,
               regexp_full_match(text, '-?[0-9]+' || sep || '-?[0-9]+')
                   AND src IS NOT NULL AND dst IS NOT NULL AS good
        FROM split)"""

EDGE_FILE_AUDIT = f"""
    WITH {PARSED_EDGE_LINES_CTES}
    SELECT file_name, count(*) FILTER (skipped) AS skipped_lines,
           count(*) FILTER (NOT skipped AND NOT good) AS bad_lines, count(*) FILTER (good) AS good_lines,
           count(DISTINCT (least(src, dst), greatest(src, dst))) FILTER (good) AS edges,
           count(DISTINCT src) FILTER (good AND src = dst) AS loops,
           coalesce(list_unique(flatten(list([src, dst]) FILTER (good))), 0)::bigint AS vertices
    FROM parsed GROUP BY file_name"""
