"""DuckDB reference SQL for the graph and partition queries."""


def graph_ctes(graph_name: str) -> str:
    """Build CTEs for the full graph (``edges``, ``ends``, ``degrees``) and pruned graph (``kept``, ``arcs``, ``pruned``)."""
    return f"""
    edges AS (
        SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
        FROM {graph_name}_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
    ends AS (SELECT src AS vertex_id, dst AS other FROM edges UNION ALL SELECT dst, src FROM edges),
    degrees AS (
        SELECT vertex_id, count(*) AS degree, bool_or(vertex_id = other) AS has_loop FROM ends GROUP BY ALL),
    kept AS (SELECT vertex_id FROM degrees WHERE degree >= 7),
    arcs AS (FROM ends WHERE vertex_id != other AND vertex_id IN (FROM kept) AND other IN (FROM kept)),
    pruned AS (
        SELECT vertex_id, count(other) AS neighbours
        FROM kept LEFT JOIN arcs USING (vertex_id) GROUP BY ALL)"""


GRAPH_BUILD = f"WITH {graph_ctes('coauthor')} SELECT *, 1::double AS weight FROM edges"

VERTEX_DEGREES = f"WITH {graph_ctes('protein')} FROM degrees"

DEGREE_DISTRIBUTION = " UNION ALL ".join(
    f"""(WITH {graph_ctes(name)}
    SELECT '{name}' AS graph_name, degree, count(*) AS vertices, max(share) AS cumulative_share
    FROM (SELECT degree, cume_dist() OVER (ORDER BY degree) AS share FROM degrees) GROUP BY degree)"""
    for name in ("coauthor", "friend", "protein")
)

GRAPH_PRUNE = f"""
    WITH {graph_ctes("coauthor")}
    SELECT vertex_id, degree AS degree_before, neighbours + if(has_loop, 2, 0) AS degree_after
    FROM pruned JOIN degrees USING (vertex_id)"""

PRUNE_THRESHOLD_SWEEP = f"""
    WITH {graph_ctes("protein")},
    survivors AS (SELECT k, vertex_id FROM range(1, 21) AS limits(k) JOIN degrees ON degree >= k),
    surviving_ends AS (
        SELECT a.k, ends.* FROM ends JOIN survivors a USING (vertex_id)
        JOIN survivors b ON b.vertex_id = other AND b.k = a.k),
    counts AS (
        SELECT k::int AS min_degree,
               (SELECT count(*) FROM survivors s WHERE s.k = limits.k) AS vertices,
               (SELECT count(*) // 2 FROM surviving_ends e WHERE e.k = limits.k) AS edges,
               (SELECT count(DISTINCT vertex_id) FROM surviving_ends e
                WHERE e.k = limits.k AND vertex_id != other) AS attached
        FROM range(1, 21) AS limits(k))
    SELECT min_degree, vertices, edges, vertices - attached AS isolated_vertices FROM counts"""

ADJACENCY_MATRIX = f"""
    WITH {graph_ctes("friend")}
    SELECT DISTINCT vertex_id AS row_id, other AS col_id, 1::double AS entry FROM ends"""

LAPLACIAN_MATRIX = f"""
    WITH {graph_ctes("coauthor")}
    SELECT vertex_id AS row_id, other AS col_id, -1::double AS entry FROM arcs
    UNION ALL SELECT vertex_id, vertex_id, neighbours FROM pruned"""

NORMALIZED_LAPLACIAN = f"""
    WITH {graph_ctes("protein")}
    SELECT arcs.vertex_id AS row_id, other AS col_id, -1 / sqrt(a.neighbours * b.neighbours) AS entry
    FROM arcs JOIN pruned a USING (vertex_id) JOIN pruned b ON b.vertex_id = other
    UNION ALL SELECT vertex_id, vertex_id, 1 FROM pruned"""

CONNECTED_COMPONENTS = f"""
    WITH RECURSIVE {graph_ctes("protein")},
    labels(vertex_id, component_id) USING KEY (vertex_id) AS (
        SELECT vertex_id, vertex_id FROM degrees
        UNION ALL
        SELECT other, min(changed.component_id)
        FROM labels changed JOIN ends USING (vertex_id)
        JOIN recurring.labels known ON known.vertex_id = other
        WHERE changed.component_id < known.component_id GROUP BY other)
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""

DEGREE_CORE = f"""
    WITH RECURSIVE {graph_ctes("coauthor")},
    passes(pass, vertex_id, other) AS (
        SELECT 0, vertex_id, other FROM ends
        UNION ALL
        SELECT pass + 1, vertex_id, other
        FROM (SELECT *, least(count(*) OVER (PARTITION BY vertex_id),
                              count(*) OVER (PARTITION BY other)) AS weaker
              FROM passes)
        QUALIFY weaker >= 7 AND min(weaker) OVER () < 7),
    final AS (
        SELECT vertex_id, count(*) AS degree FROM passes
        WHERE pass = (SELECT max(pass) FROM passes) GROUP BY ALL)
    FROM final QUALIFY min(degree) OVER () >= 7"""

ATTACH_VERTEX_LABELS = f"""
    WITH {graph_ctes("coauthor")}
    SELECT vertex_id, neighbours, institute FROM pruned LEFT JOIN author_profiles USING (vertex_id)"""


def _partition_ctes(label_col: str) -> str:
    return f"""{graph_ctes("coauthor")},
    members AS (
        SELECT vertex_id, {label_col} AS label FROM degrees JOIN author_profiles USING (vertex_id)
        WHERE {label_col} IS NOT NULL),
    links AS (
        SELECT a.label, b.label AS other_label FROM ends JOIN members a USING (vertex_id)
        JOIN members b ON b.vertex_id = other WHERE ends.vertex_id != other),
    sizes AS (SELECT label, count(*) AS vertices FROM members GROUP BY ALL),
    parts AS (
        SELECT label, vertices, count(*) FILTER (label = other_label) // 2 AS inner_edges,
               count(*) FILTER (label != other_label) AS cut, count(other_label) AS volume
        FROM sizes LEFT JOIN links USING (label) GROUP BY label, vertices)"""


PARTITION_CUT_REPORT = f"""
    WITH {_partition_ctes("institute")}
    SELECT label AS institute, vertices, inner_edges, cut AS cut_edges,
           cut / nullif(least(volume, sum(volume) OVER () - volume), 0) AS conductance
    FROM parts"""

PARTITION_SCORES = " UNION ALL ".join(
    f"""(WITH {_partition_ctes(label_col)}
    SELECT '{label_col}' AS labeling, count(*) AS label_count, coalesce(max(m), 0)::bigint AS edges,
           coalesce(sum(cut) // 2, 0)::bigint AS cut_edges,
           sum(inner_edges / m - (volume / (2 * m)) ** 2) AS modularity,
           sum(cut / vertices) FILTER (m > 0) AS ratio_cut, sum(cut / nullif(volume, 0)) AS normalized_cut
    FROM (SELECT *, nullif(sum(volume) OVER () / 2, 0) AS m FROM parts))"""
    for label_col in ("institute", "funder")
)

PARTITION_SUMMARY_GRAPH = f"""
    WITH {_partition_ctes("institute")}
    SELECT links.label AS institute_a, other_label AS institute_b,
           count(*) // if(links.label = other_label, 2, 1) AS edges,
           a.vertices AS vertices_a, b.vertices AS vertices_b
    FROM links JOIN sizes a USING (label) JOIN sizes b ON b.label = other_label
    WHERE links.label <= other_label GROUP BY links.label, other_label, a.vertices, b.vertices"""

LABELING_AGREEMENT = """
    WITH labelled AS (
        SELECT count(*) OVER (PARTITION BY institute) - 1 AS same_institute,
               count(*) OVER (PARTITION BY funder) - 1 AS same_funder,
               count(*) OVER (PARTITION BY institute, funder) - 1 AS same_both
        FROM author_profiles WHERE institute IS NOT NULL AND funder IS NOT NULL),
    pairs AS (
        SELECT count(*) AS n, nullif(n * (n - 1) / 2, 0) AS p, coalesce(sum(same_institute), 0) / 2 AS a,
               coalesce(sum(same_funder), 0) / 2 AS b, coalesce(sum(same_both), 0) / 2 AS s
        FROM labelled)
    SELECT n AS vertices, a::bigint AS institute_pairs, b::bigint AS funder_pairs, s::bigint AS shared_pairs,
           coalesce((s - a * b / p) / nullif((a + b) / 2 - a * b / p, 0), 1) AS adjusted_rand
    FROM pairs"""

LABEL_PRUNED_VERTICES = f"""
    WITH {graph_ctes("coauthor")},
    winners AS (
        SELECT ends.vertex_id, institute, count(*) AS votes
        FROM ends JOIN author_profiles p ON p.vertex_id = other
        WHERE other IN (FROM kept) AND institute IS NOT NULL GROUP BY ends.vertex_id, institute
        QUALIFY row_number() OVER (PARTITION BY ends.vertex_id ORDER BY votes DESC, institute) = 1)
    SELECT vertex_id, institute, coalesce(votes, 0) AS votes
    FROM degrees LEFT JOIN winners USING (vertex_id) WHERE degree < 7"""
