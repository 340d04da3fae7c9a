from itertools import combinations, pairwise, product

import numpy as np
import pytest
from driftcut.operators.arrays import sum_partials
from driftcut.operators.blocks import BlockGraph, SizedStep
from driftcut.operators.compact import quantize
from driftcut.settings import BLOCK_CELLS, CHAIN_BYTES, CHAIN_CELLS, configured
from driftcut.workspace import LoopState
from tests.helpers import (
    BARBELL_EDGES,
    make_graph,
    collect_records,
    list_shuffle_files,
    measure_shuffle_bytes,
    thorough,
)
from tests.models import DenseGraph

GRAPH_CASES = {
    "single loop": [(9, 9)],
    "only loops": [(vertex, vertex) for vertex in range(30)],
    "barbell and loop": [*BARBELL_EDGES, (9, 9)],
    "many triangles": [
        (3 * t + a, 3 * t + b) for t in range(15) for a, b in combinations(range(3), 2)
    ],
    "star": [(0, leaf) for leaf in range(1, 400)],
    "path": [(vertex, vertex + 1) for vertex in range(150)],
    "complete": list(combinations(range(40), 2)),
    "complete bipartite": list(product(range(8), range(8, 400))),
    "tree beside a clique": [(v // 2, v) for v in range(2, 600)]
    + list(combinations(range(600, 700), 2)),
}


def test_hub_edges_are_balanced_across_blocks(spark, tight_limits):
    edges = [(500, leaf) for leaf in range(1000)]
    blocks = BlockGraph(make_graph(spark, edges), width=20)

    def store_product_and_report_load(block, product):
        block.state["product"] = product
        return np.eye(num_blocks)[block.number] * sum(
            table.size for table in block.ends_by_vertex[0]
        )

    num_blocks = blocks.count
    loads = blocks.advance(
        lambda block: block.ids[:, None] * 1.0, store_product_and_report_load
    )
    assert num_blocks >= 8 and loads.max() < 2 * loads.mean()
    dense = DenseGraph(edges)
    product = dense.column(
        collect_records(blocks.vectors(lambda block: block.state["product"])), "vector"
    )
    assert np.ravel(product).tolist() == (dense.adjacency @ dense.ids).tolist()


def test_single_vector_blocks_reserve_memory_for_edge_layout(spark):
    max_cells = 80_000
    with configured(spark, {BLOCK_CELLS.key: max_cells}):
        blocks = BlockGraph(
            make_graph(spark, list(combinations(range(300), 2))), width=1
        )
    assert 300 * 299 / blocks.count <= max_cells / 8


def test_products_shuffle_vectors_but_not_edges(spark):
    clique = make_graph(spark, list(combinations(range(300), 2)))
    blocks = BlockGraph(clique, width=1)
    steps = [
        lambda block: block.neighbours,
        *[lambda block, product: product] * 2,
        lambda _, product: product.sum(),
    ]
    plan = blocks.chain(*steps)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("FlatMapCoGroupsInArrow") == len(steps)
    totals = []
    assert (
        measure_shuffle_bytes(spark, lambda: totals.extend(blocks.advance(*steps)))
        < clique.edge_count / 2
    )
    assert totals == [300 * 299**4]


def test_products_of_quantized_vectors_are_exact_at_hub_vertex(spark):
    edges = [(leaf, 1000) for leaf in range(1000)]
    blocks = BlockGraph(make_graph(spark, edges), width=1)
    dense = DenseGraph(edges)
    total = blocks.advance(
        lambda block: quantize(block.ids[:, None] / 3, 0, np.ones(1)),
        lambda block, product: block.ids @ product,
    )
    assert total.tolist() == [
        dense.ids @ dense.adjacency @ np.rint(np.divide(dense.ids, 3))
    ]


def test_products_leave_no_shuffle_files(spark):
    blocks = BlockGraph(make_graph(spark, BARBELL_EDGES), width=1)
    files_before = list_shuffle_files(spark)
    blocks.advance(
        lambda block: block.neighbours,
        lambda _, product: product,
        lambda _, product: product.sum(),
    )
    assert list_shuffle_files(spark) <= files_before


def test_block_partitioning_leaves_no_shuffle_files(spark):
    graph = make_graph(spark, BARBELL_EDGES)
    files_before = list_shuffle_files(spark)
    blocks = BlockGraph(graph, width=1)
    assert list_shuffle_files(spark) <= files_before
    assert blocks.total(lambda block: block.neighbours.sum()).tolist() == [
        2 * len(BARBELL_EDGES)
    ]


def test_blocks_store_edges_compactly(spark, shared_files):
    graph = make_graph(
        spark, np.random.default_rng(0).integers(1000, size=(30_000, 2)).tolist()
    )
    files_before = shared_files()
    blocks = BlockGraph(graph, width=1)
    assert (
        0
        < sum(file.stat().st_size for file in shared_files() - files_before)
        < 5 * graph.edge_count
    )
    assert blocks.total(lambda block: np.float64(len(block.ids))).tolist() == [1000]


def test_long_chain_is_checkpointed_without_changing_result(spark, monkeypatch):
    with configured(spark, {CHAIN_CELLS.key: 1}):
        blocks = BlockGraph(make_graph(spark, BARBELL_EDGES), width=1)

    def init_state(block, product):
        block.state["factor"], block.kept["weights"] = 2, block.ids[:, None]
        return 0

    def compute_weighted_sum(block, product):
        return block.state["factor"] * (block.kept["weights"] * product).sum()

    def spy_replace(state, df):
        shuffle_counts.append(
            df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        return original_replace(state, df)

    blocks.advance(lambda block: block.neighbours, init_state)
    shuffle_counts = []
    original_replace = LoopState.replace
    monkeypatch.setattr(LoopState, "replace", spy_replace)
    total = blocks.advance(
        lambda block: block.neighbours,
        *[lambda _, product: product] * 4,
        compute_weighted_sum,
        with_kept=True,
    )
    dense = DenseGraph(BARBELL_EDGES)
    assert total.tolist() == [
        2 * (dense.ids @ np.linalg.matrix_power(dense.adjacency, 5) @ dense.degrees)
    ]
    assert shuffle_counts == [3, 3, 2]


def test_oversized_products_are_computed_in_chunks(spark):
    def compute_weighted_sum(block, product):
        return block.state["factor"] * block.ids @ product

    def init_vectors(block):
        block.state["factor"] = 2
        return block.ids[:, None] ** np.arange(5.0)

    with configured(spark, {CHAIN_BYTES.key: 1}):
        blocks = BlockGraph(make_graph(spark, BARBELL_EDGES), width=5)
        dense = DenseGraph(BARBELL_EDGES)
    total = blocks.advance(
        init_vectors,
        SizedStep(lambda _, product: product, 5, 64),
        SizedStep(compute_weighted_sum, 5, 64),
    )
    expected = (
        dense.ids
        @ dense.adjacency
        @ dense.adjacency
        @ np.vander(dense.ids, 5, increasing=True)
    )
    assert total.tolist() == (2 * expected).tolist()


def test_persisted_arrays_are_replaced_in_batches_of_blocks(
    spark, monkeypatch, shared_files
):
    def init_weights(block, product):
        block.kept["weights"] = np.ones((len(block.ids), 1000))
        return 0

    def update_weights(block, product):
        block.kept["weights"] = block.kept["weights"] * product
        return block.kept["weights"][:, 0].sum()

    def get_disk_usage() -> int:
        return sum(file.stat().st_size for file in shared_files() - files_before)

    def spy_clear(state):
        disk_usage_samples.append(get_disk_usage())
        original_clear(state)

    graph = make_graph(spark, list(pairwise([*range(1000), 0])))
    with configured(
        spark, {BLOCK_CELLS.key: 16_000 // spark.sparkContext.defaultParallelism + 1}
    ):
        blocks = BlockGraph(graph, width=1)
    files_before = shared_files()
    blocks.advance(lambda block: block.neighbours, init_weights)
    single_version_bytes = get_disk_usage()
    assert blocks.advance(
        lambda block: block.neighbours, update_weights, with_kept=True
    ).tolist() == [4 * 1000]
    disk_usage_samples = []
    original_clear = LoopState.clear
    monkeypatch.setattr(LoopState, "clear", spy_clear)
    assert blocks.advance(
        lambda block: block.neighbours, update_weights, with_kept=True
    ).tolist() == [16 * 1000]
    assert max(disk_usage_samples) < 1.5 * single_version_bytes
    blocks.reduce_to("weight", lambda block: block.kept["weights"][:, :1])
    assert get_disk_usage() < single_version_bytes / 10
    assert blocks.total(lambda block: block.state["weight"].sum()).tolist() == [
        16 * 1000
    ]


def test_partials_are_summed_by_tree_aggregation(spark):
    rows = [(part, np.array([part, 1.0]).tobytes()) for part in range(5000)]
    total = sum_partials(spark.createDataFrame(rows, "part int, partial binary"), 5000)
    assert total.tolist() == [sum(range(5000)), 5000]
