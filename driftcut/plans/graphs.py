"""Queries for graph construction, pruning, statistics and partition evaluation."""

from pyspark.sql import DataFrame, SparkSession

from driftcut.defaults import MIN_DEGREE
from driftcut.operators import components, graph, partitions
from driftcut.operators.graph import Graph
from driftcut.sources.catalog import load
from driftcut.sources.tables import write_table
from driftcut.workspace import resolve_results_folder

GRAPH_NAMES = ("coauthor", "friend", "protein")


def load_graph(spark: SparkSession, data_dir: str, graph_name: str) -> Graph:
    """Load the unpruned graph from the ``<graph_name>_edges`` table."""
    return Graph.from_pairs(load(spark, data_dir, f"{graph_name}_edges"))


def _edges(spark: SparkSession, data_dir: str, graph_name: str) -> DataFrame:
    return graph.to_undirected_edges(load(spark, data_dir, f"{graph_name}_edges"))


def _load_coauthors(spark: SparkSession, data_dir: str) -> tuple[Graph, DataFrame]:
    return load_graph(spark, data_dir, "coauthor"), load(
        spark, data_dir, "author_profiles"
    )


def graph_build(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated coauthor edges with unit weights and write ``edges`` and ``vertices``."""
    output_dir = resolve_results_folder(spark, results_dir, "graph_build")
    weighted_edges = _edges(spark, data_dir, "coauthor").selectExpr(
        "*", "1.0D AS weight"
    )
    edges = write_table(weighted_edges, output_dir / "edges")
    write_table(graph.degrees(edges), output_dir / "vertices")
    return edges


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree and self-loop flag of each vertex in the protein graph."""
    return graph.degrees(_edges(spark, data_dir, "protein")).drop("neighbours")


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by degree in each of the three graphs."""
    return graph.degree_distribution(
        {name: _edges(spark, data_dir, name) for name in GRAPH_NAMES}
    )


def graph_prune(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the retained coauthors' degrees before and after pruning and write ``edges`` and ``vertices``."""
    output_dir = resolve_results_folder(spark, results_dir, "graph_prune")
    full_graph = load_graph(spark, data_dir, "coauthor")
    retained_vertices = full_graph.vertices.filter(
        f"degree >= {MIN_DEGREE}"
    ).selectExpr("vertex_id", "degree AS degree_before")
    edges = write_table(
        full_graph.join_ends(retained_vertices.select("vertex_id")).select(
            "src", "dst"
        ),
        output_dir / "edges",
    )
    degree_changes = retained_vertices.join(
        graph.degrees(edges), "vertex_id", "left"
    ).selectExpr("vertex_id", "degree_before", "coalesce(degree, 0) AS degree_after")
    return write_table(degree_changes, output_dir / "vertices")


def prune_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the pruned protein graph for each minimum degree from 1 to 20."""
    return graph.prune_sweep(load_graph(spark, data_dir, "protein"), 20)


def adjacency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendship graph's adjacency matrix in sparse (COO) format."""
    return graph.adjacency(_edges(spark, data_dir, "friend"))


def laplacian_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned coauthor graph's Laplacian in sparse (COO) format."""
    return graph.laplacian(load_graph(spark, data_dir, "coauthor").prune())


def normalized_laplacian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned protein graph's symmetric normalized Laplacian in sparse (COO) format."""
    return graph.normalized_laplacian(load_graph(spark, data_dir, "protein").prune())


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the protein graph's connected components. Each contributes one zero eigenvalue to the Laplacian."""
    return components.connected_components(load_graph(spark, data_dir, "protein"))


def degree_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coauthor graph's k-core by pruning low-degree vertices until convergence."""
    return components.k_core(load_graph(spark, data_dir, "coauthor"))


def attach_vertex_labels(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Join institutes to the pruned coauthor graph's vertices and write ``labelled_vertices``, sorted by ID."""
    output_dir = resolve_results_folder(spark, results_dir, "attach_vertex_labels")
    full_graph, profiles = _load_coauthors(spark, data_dir)
    labelled = partitions.attach_labels(
        full_graph.prune(), profiles.select("vertex_id", "institute")
    )
    return write_table(labelled.orderBy("vertex_id"), output_dir / "labelled_vertices")


def partition_cut_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each institute's vertex count, internal edges, cut edges and conductance."""
    report = partitions.cut_report(*_load_coauthors(spark, data_dir), "institute")
    return report.withColumnRenamed("label", "institute")


def partition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute modularity and cut objectives for the coauthor graph partitioned by institute and by funder."""
    return partitions.scores(*_load_coauthors(spark, data_dir), ["institute", "funder"])


def partition_summary_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the coauthor graph to one vertex per institute."""
    summary = partitions.summary_graph(*_load_coauthors(spark, data_dir), "institute")
    return summary.withColumnsRenamed(
        {"label_a": "institute_a", "label_b": "institute_b"}
    )


def labeling_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between the institute and funder labels."""
    profiles = load(spark, data_dir, "author_profiles")
    return partitions.agreement(profiles, [("institute", "funder")]).selectExpr(
        "vertices",
        "bigint(pairs_a) AS institute_pairs",
        "bigint(pairs_b) AS funder_pairs",
        "bigint(shared_pairs) AS shared_pairs",
        "adjusted_rand",
    )


def label_pruned_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each coauthor removed by pruning with the most frequent institute among its retained neighbours."""
    labelled = partitions.label_pruned(*_load_coauthors(spark, data_dir), "institute")
    return labelled.withColumnRenamed("label", "institute")
