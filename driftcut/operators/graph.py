"""Undirected graphs stored as vertex and edge tables, and their sparse matrix representations."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from driftcut.defaults import MIN_DEGREE
from driftcut.operators.skew import find_hot_keys, salted_join
from driftcut.settings import HOT_KEY_ROWS
from driftcut.workspace import store_with_metrics


def to_undirected_edges(pairs_df: DataFrame) -> DataFrame:
    """Deduplicate non-null ``src``, ``dst`` pairs into edges with the smaller ID first. Self-loops are kept."""
    non_null_df = pairs_df.filter("src IS NOT NULL AND dst IS NOT NULL")
    return non_null_df.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def degrees(edges_df: DataFrame, vertices_df: DataFrame | None = None) -> DataFrame:
    """Compute ``degree``, ``neighbours`` and ``has_loop`` for each ``vertex_id``.

    A self-loop adds 2 to ``degree`` and is not counted in ``neighbours``. Vertices in ``vertices_df``
    are included even if they have no edges.
    """
    endpoints_df = edges_df.selectExpr(
        "explode(array(src, dst)) AS vertex_id", "src = dst AS loop"
    )
    if vertices_df is not None:
        endpoints_df = endpoints_df.unionByName(
            vertices_df.select("vertex_id"), allowMissingColumns=True
        )
    return endpoints_df.groupBy("vertex_id").agg(
        expr("count(loop) AS degree"),
        expr("count_if(NOT loop) AS neighbours"),
        expr("count_if(loop) > 0 AS has_loop"),
    )


@dataclass(frozen=True)
class Graph:
    """An undirected graph backed by the stored outputs of ``degrees`` and ``to_undirected_edges``.

    Joins on high-degree vertices (``hubs``) are salted. ``fewest_neighbours`` is the minimum
    neighbour count among vertices with at least one neighbour.
    """

    vertices: DataFrame
    edges: DataFrame
    vertex_count: int
    edge_count: int
    fewest_neighbours: int
    hubs: DataFrame | None

    @classmethod
    def from_pairs(cls, pairs_df: DataFrame) -> "Graph":
        """Build a graph from a raw edge list, which may contain duplicates, reversed pairs and nulls."""
        return cls._store(to_undirected_edges(pairs_df), None)

    @classmethod
    def _store(cls, edges_df: DataFrame, vertices_df: DataFrame | None) -> "Graph":
        edges_df, edge_metrics = store_with_metrics(edges_df, "edges", count="count(1)")
        vertices_df, vertex_metrics = store_with_metrics(
            degrees(edges_df, vertices_df),
            "vertices",
            count="count(1)",
            max_degree="coalesce(max(degree), 0)",
            fewest="coalesce(min(if(neighbours > 0, neighbours, NULL)), 1)",
        )
        has_hubs = vertex_metrics["max_degree"] > HOT_KEY_ROWS.get(
            edges_df.sparkSession
        )
        hubs_df = (
            find_hot_keys(vertices_df, ["vertex_id"], "degree") if has_hubs else None
        )
        return cls(
            vertices_df,
            edges_df,
            vertex_metrics["count"],
            edge_metrics["count"],
            vertex_metrics["fewest"],
            hubs_df,
        )

    def join_ends(self, vertex_attrs_df: DataFrame) -> DataFrame:
        """Inner-join the edges to ``vertex_attrs_df`` on both endpoints.

        ``vertex_attrs_df`` must have one row per ``vertex_id``. Each of its other columns ``c`` is
        added twice, as ``src_c`` and ``dst_c``.
        """
        edges_df = self.edges
        attr_cols = vertex_attrs_df.drop("vertex_id").columns
        for endpoint in ("src", "dst"):
            renamed_df = vertex_attrs_df.selectExpr(
                f"vertex_id AS {endpoint}",
                *(f"{c} AS {endpoint}_{c}" for c in attr_cols),
            )
            edges_df = salted_join(edges_df, renamed_df, [endpoint], self.hubs)
        return edges_df

    def subgraph(self, vertices_df: DataFrame) -> "Graph":
        """Return the subgraph induced by ``vertices_df``."""
        vertex_ids_df = vertices_df.select("vertex_id")
        return self._store(
            self.join_ends(vertex_ids_df).select("src", "dst"), vertex_ids_df
        )

    def prune(self, min_degree: int = MIN_DEGREE) -> "Graph":
        """Remove vertices with degree below ``min_degree`` in one pass. Remaining vertices may drop below it."""
        if min_degree <= 0:
            return self
        return self.subgraph(self.vertices.filter(f"degree >= {min_degree}"))


def adjacency(edges_df: DataFrame) -> DataFrame:
    """Return the non-zero entries of the adjacency matrix as ``row_id``, ``col_id`` and ``entry``."""
    return _symmetrize_edges(edges_df, "1.0D")


def laplacian(graph: Graph) -> DataFrame:
    """Return the entries of the Laplacian D - A, ignoring self-loops. Every vertex has a diagonal entry."""
    return _with_diagonal(
        _symmetrize_edges(graph.edges.filter("src != dst"), "-1.0D"),
        graph,
        "neighbours",
    )


def normalized_laplacian(graph: Graph) -> DataFrame:
    """Return the entries of the normalized Laplacian I - D^(-1/2) A D^(-1/2), ignoring self-loops."""
    edges_df = graph.join_ends(graph.vertices.select("vertex_id", "neighbours")).filter(
        "src != dst"
    )
    off_diagonal_df = _symmetrize_edges(
        edges_df, "-1 / sqrt(double(src_neighbours) * dst_neighbours)"
    )
    return _with_diagonal(off_diagonal_df, graph, "1")


def _symmetrize_edges(edges_df: DataFrame, entry_sql: str) -> DataFrame:
    return edges_df.selectExpr(
        "*", "explode(if(src = dst, array(src), array(src, dst))) AS row_id"
    ).selectExpr(
        "row_id", "if(row_id = src, dst, src) AS col_id", f"{entry_sql} AS entry"
    )


def _with_diagonal(
    off_diagonal_df: DataFrame, graph: Graph, entry_sql: str
) -> DataFrame:
    return off_diagonal_df.union(
        graph.vertices.selectExpr("vertex_id", "vertex_id", f"double({entry_sql})")
    )


def degree_distribution(edges_by_graph: dict[str, DataFrame]) -> DataFrame:
    """Return the vertex count and cumulative share of vertices per degree for each named edge table.

    A graph with m edges has at most 2 * sqrt(m) distinct degrees, so window partitions stay small.
    """
    count_dfs = (
        degrees(edges_df).groupBy("degree").count().withColumn("graph_name", lit(name))
        for name, edges_df in edges_by_graph.items()
    )
    return reduce(DataFrame.union, count_dfs).selectExpr(
        "graph_name",
        "degree",
        "count AS vertices",
        """sum(count) OVER (PARTITION BY graph_name ORDER BY degree)
           / sum(count) OVER (PARTITION BY graph_name) AS cumulative_share""",
    )


def prune_sweep(graph: Graph, max_threshold: int) -> DataFrame:
    """Compute the graph size after ``prune`` for each ``min_degree`` from 1 to ``max_threshold``, in one pass.

    A vertex is retained for thresholds up to its degree, and an edge up to the lower degree of its
    endpoints. A vertex is isolated once the threshold exceeds the highest degree of its neighbours.
    Only a histogram of these cutoffs is exploded across the thresholds.
    """
    levels_df = graph.vertices.selectExpr(
        "vertex_id", f"int(least(degree, {max_threshold})) AS level"
    )
    endpoints_df = graph.join_ends(levels_df).selectExpr(
        "src != dst AS link",
        """stack(2, src, src_level, dst_level, true, dst, dst_level, src_level, false)
           AS (vertex_id, level, other_level, is_src)""",
    )
    histogram_df = (
        endpoints_df.unionByName(levels_df, allowMissingColumns=True)
        .groupBy("vertex_id", "level")
        .agg(
            expr("max(if(link, other_level, 0)) AS attached_level"),
            expr(
                "count_if(level < other_level OR (level = other_level AND is_src)) AS edges"
            ),
        )
        .groupBy("level", "attached_level")
        .agg(expr("count(1) AS vertices"), expr("sum(edges) AS edges"))
    )
    zero_fill_df = graph.edges.sparkSession.range(1, numPartitions=1).selectExpr(
        str(max_threshold), "0", "0L", "0L"
    )
    return (
        histogram_df.filter("level > 0")
        .union(zero_fill_df)
        .selectExpr("*", "explode(sequence(1, level)) AS min_degree")
        .groupBy("min_degree")
        .agg(
            expr("sum(vertices) AS vertices"),
            expr("sum(edges) AS edges"),
            expr(
                "sum(if(attached_level < min_degree, vertices, 0)) AS isolated_vertices"
            ),
        )
    )
