"""Connected components and k-cores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from driftcut.defaults import MIN_DEGREE
from driftcut.operators.graph import Graph
from driftcut.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from driftcut.settings import HOT_KEY_ROWS
from driftcut.workspace import LoopState, materialize, observe_metrics


def component_labels(graph: Graph) -> DataFrame:
    """Return each ``vertex_id`` with its ``component_id``, the smallest vertex id reachable from it."""
    return graph.vertices.join(
        label_components_from_links(graph.edges.filter("src != dst")),
        "vertex_id",
        "left",
    ).selectExpr("vertex_id", "coalesce(component_id, vertex_id) AS component_id")


def label_components_from_links(links_df: DataFrame) -> DataFrame:
    """Compute ``component_labels`` for the endpoints of materialized, distinct edges with ``src < dst``.

    Each vertex takes its smallest lower-id neighbour as its parent. In each iteration, the edge to the
    parent is redirected to the grandparent, and every other edge is redirected to the parents of its
    endpoints (Liu and Tarjan, 2019). Path lengths halve each time, until every component is a star.
    """
    spark = links_df.sparkSession
    link_state = LoopState(spark, "links")
    parent_state = LoopState(spark, "parents")
    while True:
        endpoints_df = links_df.selectExpr(
            "stack(2, src, NULL, dst, src) AS (vertex_id, lower)"
        )
        parents_df, metrics = observe_metrics(
            endpoints_df.groupBy("vertex_id").agg(
                expr("min(lower) AS parent"), expr("count(1) AS degree")
            ),
            unsettled="count_if(parent IS NOT NULL AND degree > 1)",
            max_degree="coalesce(max(degree), 0)",
        )
        parents_df = parent_state.replace(parents_df)
        if not metrics.get["unsettled"]:
            return parents_df.selectExpr(
                "vertex_id", "coalesce(parent, vertex_id) AS component_id"
            )
        has_hot_keys = metrics.get["max_degree"] > HOT_KEY_ROWS.get(spark)
        hot_keys_df = (
            find_hot_keys(parents_df, ["vertex_id"], "degree") if has_hot_keys else None
        )
        links_df = link_state.replace(
            _contract_links(links_df, parents_df, hot_keys_df)
        )


def _contract_links(
    links_df: DataFrame, parents_df: DataFrame, hot_keys_df: DataFrame | None
) -> DataFrame:
    for join_key in ("src", "dst"):
        parent_lookup_df = parents_df.selectExpr(
            f"vertex_id AS {join_key}",
            f"coalesce(parent, vertex_id) AS above_{join_key}",
        )
        links_df = salted_join(links_df, parent_lookup_df, [join_key], hot_keys_df)
    return (
        links_df.selectExpr(
            "above_src AS one", "if(src = above_dst, dst, above_dst) AS other"
        )
        .filter("one != other")
        .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
        .distinct()
    )


def connected_components(graph: Graph) -> DataFrame:
    """Return every vertex with its ``component_id`` and ``component_size``."""
    labels_df = materialize(component_labels(graph))
    sizes_df = materialize(
        labels_df.groupBy("component_id").agg(expr("count(1) AS component_size"))
    )
    hot_keys_df = find_hot_keys(sizes_df, ["component_id"], "component_size")
    return salted_join(labels_df, sizes_df, ["component_id"], hot_keys_df).select(
        "vertex_id", "component_id", "component_size"
    )


def largest_component(graph: Graph) -> Graph:
    """Return the component with the most vertices, breaking ties by smallest component id."""
    labels_df = materialize(component_labels(graph))
    largest = (
        labels_df.groupBy("component_id")
        .count()
        .orderBy(desc("count"), "component_id")
        .first()
    )
    if largest is None or largest["count"] == graph.vertex_count:
        return graph
    return graph.subgraph(
        labels_df.filter(col("component_id") == largest["component_id"])
    )


def k_core(graph: Graph, min_degree: int = MIN_DEGREE) -> DataFrame:
    """Return the ``vertex_id`` and final ``degree`` of the vertices that remain once pruning converges.

    Each iteration removes the vertices that have just dropped below ``min_degree`` and decrements their
    neighbours' degrees. As long as the removed vertices have few edges, only the decrements are shuffled.
    """
    state = LoopState(graph.edges.sparkSession, "core")
    adjacency_df = graph.edges.filter("src != dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (vertex_id, neighbour)"
    )
    remaining_df = graph.vertices.drop("has_loop")
    below_min_degree = f"degree < {min_degree}"
    while True:
        remaining_df, metrics = observe_metrics(
            remaining_df,
            edges=f"sum(if({below_min_degree} AND degree > 0, neighbours, 0))",
        )
        remaining_df = state.replace(remaining_df)
        frontier_edge_count = metrics.get["edges"]
        retained_df = remaining_df.filter(f"NOT {below_min_degree}")
        if not frontier_edge_count:
            return retained_df.drop("neighbours")
        removed_df = broadcast_if_small(
            remaining_df.filter(
                f"{below_min_degree} AND degree > 0 AND neighbours > 0"
            ).select("vertex_id"),
            frontier_edge_count,
        )
        decrements_df = (
            adjacency_df.join(removed_df, "vertex_id", "left_semi")
            .groupBy(expr("neighbour AS vertex_id"))
            .agg(expr("count(1) AS lost"))
        )
        remaining_df = retained_df.join(
            broadcast_if_small(decrements_df, frontier_edge_count), "vertex_id", "left"
        ).selectExpr("vertex_id", "degree - coalesce(lost, 0) AS degree", "neighbours")
