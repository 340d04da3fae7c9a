import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftcut.llm import near_duplicates
from driftcut.llm.alignment import is_within_edit_distance
from driftcut.llm.edit_bounds import EditDistanceBounds
from driftcut.llm.order_minhash import OrderMinHash
from driftcut.settings import configured
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    random_words,
    text,
)


def edit_distance(left: list[int], right: list[int]) -> int:
    positions = np.arange(len(right) + 1)
    right = np.array(right, int)
    row = positions
    for i, symbol in enumerate(left, 1):
        delete_or_substitute = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(delete_or_substitute - positions) + positions
    return int(row[-1])


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{seed}"] * rng.randint(0, 1)
    return " ".join(words)


symbol_lists = st.lists(st.integers(0, 2), max_size=25)


@settings(max_examples=400, deadline=None)
@given(symbol_lists, symbol_lists)
def test_banded_edit_distance_matches_full_dp_table(left, right):
    distance = edit_distance(left, right)
    for limit in {0, max(distance - 1, 0), distance, distance + 3}:
        assert is_within_edit_distance(np.array(left), np.array(right), limit) == (
            distance <= limit
        )


def test_banded_edit_distance_handles_large_shift():
    symbols = np.arange(5000)
    assert is_within_edit_distance(
        symbols, symbols + 400, 800
    ) and not is_within_edit_distance(symbols, symbols + 400, 799)


def test_sketch_is_sensitive_to_order_and_repetition():
    paragraphs = [text(n, 100) for n in range(10)]
    variants = [paragraphs, paragraphs[:9], paragraphs[::-1], paragraphs * 4]
    (sketch,) = OrderMinHash().sketch(
        [pa.record_batch({"text": [" ".join(parts) for parts in variants]})]
    )
    original_buckets, *variant_buckets = map(set, sketch["buckets"].to_pylist())
    truncated_overlap, reordered_overlap, repeated_overlap = (
        len(original_buckets & buckets) for buckets in variant_buckets
    )
    assert truncated_overlap > 15 and reordered_overlap < 3 and repeated_overlap < 3


def brute_force_clusters(texts: list[str]) -> list[int]:
    tokenized = [body.lower().split() for body in texts]
    shingles = [
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        for words in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingles), 2):
        if cluster_ids[a] != cluster_ids[b] and set(left) & set(right):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


@pytest.mark.parametrize("block_rows", [1, 16])
def test_clusters_match_brute_force_with_hot_buckets(spark, tight_limits, block_rows):
    texts = [f"{text(0, 100)} {text(100 + n, 26 + n % 9)}" for n in range(40)]
    texts += [f"{text(0, 100)} {text(200 + n, 24)}" for n in range(2)]
    texts += [apply_random_edits(random_words(1, 120), 2 + n % 8, n) for n in range(50)]
    texts += [" ".join(random_words(2, 400)[8 * n : 8 * n + 100]) for n in range(20)]
    texts += [
        apply_random_edits(random_words(3 + n // 2, 700), 8 + n, n) for n in range(24)
    ]
    texts += [text(30, 50)] * 20 + [
        text(30, 50).replace(" ", "\n").replace("k", "K"),
        "two words",
        "words two",
    ]
    with configured(spark, {near_duplicates.BLOCK_ROWS.key: block_rows}):
        actual = near_duplicates.duplicate_classes(
            documents(spark, list(enumerate(texts)))
        ).collect()
    cluster_ids = brute_force_clusters(texts)
    assert cluster_ids[40] == cluster_ids[41] != cluster_ids[39]
    assert sorted(map(tuple, actual)) == [
        (n, cluster_id, cluster_ids.count(cluster_id))
        for n, cluster_id in enumerate(cluster_ids)
    ]


@pytest.fixture
def screened(monkeypatch) -> list[int]:
    """Record the number of texts that reach pairwise comparison in each run."""
    counts = []
    original_remaining_pairs = near_duplicates._remaining_pairs

    def spy_remaining_pairs(members, method):
        counts.append(members.select("vertex_id").distinct().count())
        return original_remaining_pairs(members, method)

    monkeypatch.setattr(near_duplicates, "_remaining_pairs", spy_remaining_pairs)
    return counts


def test_templated_pages_skip_pairwise_comparison(spark, screened):
    texts = [f"{text(0, 100)} {text(100 + n, 30)}" for n in range(300)]
    texts += [f"{text(0, 100)} {text(900 + n, 24)}" for n in range(6)]
    docs_df = documents(spark, list(enumerate(texts)))
    with configured(spark, {near_duplicates.BLOCK_ROWS.key: 1}):
        actual = near_duplicates.duplicate_classes(
            docs_df, OrderMinHash(picks=1, hashes=8)
        ).collect()
    assert sorted((row.doc_id, row.class_id) for row in actual) == [
        (n, min(n, 300)) for n in range(306)
    ]
    assert 6 <= screened[0] < 30


def test_merges_near_duplicates_with_identical_buckets_across_blocks(spark, screened):
    parts = [text(n, 1500) for n in range(6)]
    texts = [
        " ".join(map(" ".join, zip(parts, choices)))
        for choices in product(["on", "off"], repeat=6)
    ]
    minhash = OrderMinHash(picks=1, hashes=2)
    sketches = pa.Table.from_batches(minhash.sketch([pa.record_batch({"text": texts})]))
    assert len(set(map(tuple, sketches["buckets"].to_pylist()))) == 1
    with configured(spark, {near_duplicates.BLOCK_ROWS.key: 16}):
        actual = near_duplicates.duplicate_classes(
            documents(spark, list(enumerate(texts))), minhash
        ).collect()
    assert [row.class_id for row in actual] == [0] * 64 and screened == [0]


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_rows()
    docs_df = documents(
        spark,
        [
            *rows,
            (1000, apply_random_edits(random_words(903, 30_000), 100, 0)),
            (None, text(906, 79)),
        ],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = set(rows) - {(901, ""), rows[2], (None, None)}
    assert in_order(deduplicated_df.select("doc_id", "text").collect()) == in_order(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.duplicate_classes(documents(spark, [])).collect() == []


def test_edit_distance_lower_bounds_are_valid_and_tight():
    minhash, gaps = OrderMinHash(), []
    for size in range(10, 300, 7):
        words = random_words(size, size)
        texts = pa.array(
            [
                *(
                    apply_random_edits(words, num_edits, num_edits)
                    for num_edits in range(5)
                ),
                text(size, size // 3),
                "a b " * size,
            ]
        )
        (profile_batch,) = minhash.profile([pa.record_batch({"text": texts})])
        first, *others = (
            shingles.view(np.int64) for shingles in minhash.shingles(texts[1:])
        )
        normalized_distances = [
            edit_distance(first, other) / max(len(first), len(other))
            for other in [first, *others]
        ]
        gaps.append(
            normalized_distances
            - EditDistanceBounds(profile_batch["profile"][1:]).least_shares(0)
        )
    assert np.min(gaps) >= -1e-12 and np.median(np.array(gaps)[:, 1:4]) < 0.02
