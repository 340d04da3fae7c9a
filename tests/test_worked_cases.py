"""Test queries on small synthetic tables against hand-computed results."""

import pytest

from driftcut.plans import graphs, histories
from driftcut.sources.tables import read_table
from tests import awkward_tables
from tests.helpers import at, read_column_in_file_order, collect_sorted_tuples

EARLY, LATE = at(0), at(10)

BUCKET_SNAPSHOTS = [
    (1, EARLY, [(1, 2), (2, 10), (4, 998)]),
    (1, LATE, [(8, 950), (1, 1), (4, 898), (2, 5)]),
    (1, LATE, [(8, 950), (1, 1), (4, 898), (2, 5)]),
    (2, EARLY, [(3, 4), (1, 1001), (None, 2)]),
    (3, EARLY, [(1, 1), (1, 2), (1, 3)]),
    (3, LATE, []),
]
COUNT_SNAPSHOTS = [
    (
        1,
        EARLY,
        [("F", 1.0), ("A", 6.0), ("C", 4.0), ("B", 4.0), ("D", 3.0), ("E", 2.0)],
    ),
    (1, LATE, [("F", 1.0), ("F", 9.0), ("A", 5.0), (None, 7.0), ("B", float("nan"))]),
    (2, EARLY, [("A", 0.1)]),
    (2, LATE, []),
]

# Vertices 1 and 2 are adjacent, and both connect to 3 through 8. Vertex 9 connects only to 8; 10 has only a self-loop.
EDGES = [
    (1, 2),
    *((hub, leaf) for hub in (1, 2) for leaf in range(3, 9)),
    (8, 9),
    (10, 10),
]
INSTITUTES = {
    1: "north",
    2: "east",
    3: "north",
    4: "north",
    5: "east",
    6: None,
    10: "west",
    99: "west",
}

EXPECTED_RESULTS = {
    histories.latest_ones_estimate: [
        (1, LATE, 3, 5),
        (2, EARLY, 1, 3),
        (3, LATE, 0, 0),
    ],
    histories.ones_estimate_history: [
        (1, EARLY, 5),
        (1, LATE, 15),
        (2, EARLY, 3),
        (3, EARLY, 3),
        (3, LATE, 0),
    ],
    histories.bucket_snapshot_audit: [
        (2, EARLY, True, True, False, True, True),
        (3, EARLY, False, False, True, False, False),
    ],
    histories.latest_top_items: [(1, 1, LATE, "F", 9.0), (1, 2, LATE, "A", 5.0)],
    histories.top_items_history: [
        (1, EARLY, [*"ABCDE"]),
        (1, LATE, [*"FA"]),
        (2, EARLY, ["A"]),
        (2, LATE, []),
    ],
    histories.item_rank_history: [
        *((1, EARLY, item, rank, None) for rank, item in enumerate("ABCDE", 1)),
        (1, LATE, "A", 2, 1),
        *((1, LATE, item, None, rank) for rank, item in enumerate("BCDE", 2)),
        (1, LATE, "F", 1, None),
        (2, EARLY, "A", 1, None),
        (2, LATE, "A", None, 1),
    ],
    histories.ever_top_items: [
        ("A", 3, 2, 1, EARLY, LATE),
        *((item, 1, 1, rank, EARLY, EARLY) for rank, item in enumerate("BCDE", 2)),
        ("F", 1, 1, 1, LATE, LATE),
    ],
    histories.flatten_count_history: [
        *(
            (1, EARLY, item, score, False)
            for item, score in zip("ABCDEF", [6, 4, 4, 3, 2, 1])
        ),
        (1, LATE, "A", 5, True),
        (1, LATE, "F", 9, True),
        (2, EARLY, "A", 0.1, False),
    ],
    graphs.partition_cut_report: [
        ("east", 2, 1, 4, 4 / 6),
        ("north", 3, 2, 4, 4 / 6),
        ("west", 1, 0, 0, None),
    ],
    graphs.partition_summary_graph: [
        ("east", "east", 1, 2, 2),
        ("east", "north", 4, 2, 3),
        ("north", "north", 2, 3, 3),
    ],
    graphs.label_pruned_vertices: [
        *((leaf, "east", 1) for leaf in range(3, 9)),
        (9, None, 0),
        (10, None, 0),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    tables = {
        "bucket_snapshots": BUCKET_SNAPSHOTS,
        "count_snapshots": COUNT_SNAPSHOTS,
        "coauthor_edges": [*EDGES, (2, 1), (None, 3)],
        "author_profiles": [
            (vertex, institute, None) for vertex, institute in INSTITUTES.items()
        ],
    }
    return awkward_tables.write(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, worked_dir, query):
    assert collect_sorted_tuples(query(spark, worked_dir)) == EXPECTED_RESULTS[query]


def test_graph_build_writes_edge_and_vertex_tables(spark, worked_dir, folder):
    graphs.graph_build(spark, worked_dir, folder.path)
    assert collect_sorted_tuples(read_table(folder / "edges")) == [
        (*edge, 1.0) for edge in EDGES
    ]
    degrees = [7, 7, 2, 2, 2, 2, 2, 3, 1, 2]
    assert collect_sorted_tuples(
        read_table(folder / "vertices").select("vertex_id", "degree")
    ) == list(enumerate(degrees, 1))


def test_graph_prune_writes_edge_and_vertex_tables(spark, worked_dir, folder):
    graphs.graph_prune(spark, worked_dir, folder.path)
    assert collect_sorted_tuples(read_table(folder / "edges")) == [(1, 2)]
    assert collect_sorted_tuples(read_table(folder / "vertices")) == [
        (1, 7, 1),
        (2, 7, 1),
    ]


def test_labelled_vertices_are_written_sorted_by_id(spark, sample_dir, tight_limits):
    labelled_df = graphs.attach_vertex_labels(spark, sample_dir)
    vertex_ids = read_column_in_file_order(labelled_df, "vertex_id")
    assert len(labelled_df.inputFiles()) > 1 and vertex_ids == sorted(set(vertex_ids))
