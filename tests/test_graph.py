import random
from itertools import combinations

import pytest

from driftcut.operators import components, graph
from tests.helpers import (
    make_graph,
    list_shuffle_files,
    measure_shuffle_bytes,
    get_input_bytes,
    thorough,
    collect_sorted_tuples,
)


def test_edges_are_deduplicated_and_self_loops_count_twice(spark):
    built_graph = make_graph(spark, [(1, 2), (2, 1), (1, 2), (2, 3), (3, 3), (4, None)])
    assert collect_sorted_tuples(built_graph.edges) == [(1, 2), (2, 3), (3, 3)]
    assert collect_sorted_tuples(built_graph.vertices) == [
        (1, 1, 1, False),
        (2, 2, 2, False),
        (3, 3, 1, True),
    ]
    assert collect_sorted_tuples(
        graph.laplacian(built_graph).filter("row_id = col_id")
    ) == [(1, 1, 1), (2, 2, 2), (3, 3, 1)]


def test_prune_is_single_pass_and_k_core_is_iterative(spark):
    star = make_graph(spark, [(0, leaf) for leaf in range(1, 8)])
    assert collect_sorted_tuples(star.prune(7).vertices) == [(0, 0, 0, False)]
    assert components.k_core(star, 7).isEmpty()


def test_k_core_peels_long_tail(spark):
    edges = [(0, 2), *((vertex, vertex + 1) for vertex in range(30)), (99, 99)]
    assert collect_sorted_tuples(components.k_core(make_graph(spark, edges), 2)) == [
        (0, 2),
        (1, 2),
        (2, 2),
        (99, 2),
    ]


@pytest.mark.parametrize("length", [100, thorough(600)])
def test_k_core_peels_banded_graph_from_both_ends(spark, length):
    band_edges = [
        (vertex, vertex + step)
        for vertex in range(length)
        for step in range(1, 5)
        if vertex + step < length
    ]
    clique_edges = list(combinations(range(-8, 0), 2))
    assert collect_sorted_tuples(
        components.k_core(make_graph(spark, band_edges + clique_edges))
    ) == [(vertex, 7) for vertex in range(-8, 0)]


def test_k_core_iteration_shuffles_only_removed_rows(spark, tight_limits):
    clique_with_tail = make_graph(
        spark, [*combinations(range(300), 2), (0, 300), (300, 301), (301, 302)]
    )
    core = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: core.extend(
                collect_sorted_tuples(components.k_core(clique_with_tail, 2))
            ),
        )
        < 1000
    )
    assert core == [(vertex, 299) for vertex in range(300)]


@pytest.mark.parametrize("order", ["ascending", "shuffled", "zigzag"])
def test_long_path_is_single_component(spark, order):
    path = {
        "ascending": list(range(3000)),
        "shuffled": random.Random(1).sample(range(3000), 3000),
        "zigzag": [vertex for low in range(1500) for vertex in (low, 2999 - low)],
    }[order]
    labels = components.connected_components(
        make_graph(spark, [*zip(path, path[1:]), (-5, -5)])
    )
    assert collect_sorted_tuples(labels) == [
        (-5, -5, 1),
        *((vertex, 0, 3000) for vertex in range(3000)),
    ]


def test_largest_component_breaks_ties_by_smallest_id(spark):
    largest = components.largest_component(make_graph(spark, [(7, 8), (9, 2), (1, 1)]))
    assert collect_sorted_tuples(largest.edges) == [(2, 9)]


def test_full_and_pruned_graphs_are_stored_compactly(spark):
    files_before = list_shuffle_files(spark)
    full_graph = make_graph(
        spark, [(src, dst) for dst in range(300) for src in range(dst)] + [(0, 300)]
    )
    pruned_graph = full_graph.prune()
    assert (pruned_graph.vertex_count, pruned_graph.edge_count) == (
        300,
        full_graph.edge_count - 1,
    )
    assert list_shuffle_files(spark) <= files_before
    for stored_graph in (full_graph, pruned_graph):
        assert (
            0
            < get_input_bytes(stored_graph.edges)
            + get_input_bytes(stored_graph.vertices)
            < 8 * stored_graph.edge_count
        )
