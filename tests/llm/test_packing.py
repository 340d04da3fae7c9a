import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftcut.llm import packing, patterns, queries, tokens
from tests.llm.corpus import documents, in_order, make_edge_case_rows, run_sql, text

EDGE_CASE_TEXTS = [
    "It's ΟΔΟΣ e\u0301 \u0301x",
    "a<|endoftext|>b 12.5",
    "\u2003wide\u00a0gap\x85",
    "",
    " a  b\n",
]


def count_sequences(plan: list[patterns.PackingPattern], histogram: np.ndarray) -> int:
    packed_counts = Counter()
    for runs, repeats in plan:
        assert repeats > 0 and sum(length * count for length, count in runs) < len(
            histogram
        )
        packed_counts.update({length: count * repeats for length, count in runs})
    assert [
        packed_counts[length] for length in range(len(histogram))
    ] == histogram.tolist()
    return sum(pattern.repeats for pattern in plan)


def count_sequences_naive(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 24), max_size=60), st.sampled_from([2, 3]))
def test_patterns_cover_histogram_exactly(lengths, depth):
    histogram = np.bincount(np.array(lengths, int), minlength=25)
    assert count_sequences(
        patterns.best_fit_decreasing(histogram.tolist()), histogram
    ) == count_sequences_naive(lengths, 24)
    assert count_sequences(patterns.plan_patterns(histogram, depth), histogram) <= len(
        lengths
    )


def test_least_squares_beats_best_fit_when_exact_packing_exists():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 22, 38, 31]] = np.array([1, 1, 1, 1, 2]) * 10**9
    assert (
        count_sequences(patterns.plan_patterns(histogram), histogram) <= 2.0001 * 10**9
    )
    assert (
        count_sequences(patterns.best_fit_decreasing(histogram.tolist()), histogram)
        > 2.1 * 10**9
    )


def test_skewed_lengths_pack_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(4.5, 1, 200_000).astype(int) % 512 + 1
    histogram = np.bincount(lengths, minlength=513)
    assert (
        count_sequences(patterns.plan_patterns(histogram), histogram)
        <= 1.001 * lengths.sum() / 512
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [*EDGE_CASE_TEXTS, "a \x01 b\x01"], [""], [text(1, 900)]]
)
def test_per_word_encoding_matches_tokenizer_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(name))
    ((_, ids, counts),) = tokens.Encoder(tokenizer.to_str()).encode(
        pa.record_batch({"text": texts})
    )
    expected = [tokenizer.encode(body, add_special_tokens=False).ids for body in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def assert_packed(packed_rows: list, doc_rows: list[tuple]) -> int:
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, body in doc_rows:
        ids = np.array(
            [*tokenizer.encode(body or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    assert in_order(
        (r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed_rows
    ) == in_order(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 4096
    )
    return len(sequence_lengths)


def test_sample_data_packing_is_near_optimal(spark, sample_dir):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    doc_rows = [
        (row["doc_id"], row["text"]) for row in run_sql(sample_dir, "FROM documents")
    ]
    assert (
        assert_packed(packed_rows, doc_rows)
        <= sum(row.length for row in packed_rows) // 4096 + 2
    )


def test_assembles_sequences_with_edge_cases_and_skewed_lengths(spark, tight_limits):
    doc_rows = make_edge_case_rows() + [(n, text(0, 150)) for n in range(60)]
    packed_df = packing.pack_pieces(
        queries.checksummed_pieces(documents(spark, doc_rows))
    )
    pieces = packed_df.collect()
    assert_packed(pieces, doc_rows)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)] == p.ids
        for p in pieces
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_pieces(queries.checksummed_pieces(documents(spark, []))).collect()
        == []
    )


def test_raises_on_oversized_or_null_piece_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, explode(array(9, 8, NULL)) AS length"
            ),
            capacity=8,
        )
