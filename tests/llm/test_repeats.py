import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftcut.llm import repeats
from driftcut.llm.batches import Words, sizes_to_offsets, concat_ranges
from driftcut.llm.suffix_trees import find_maximal_repeats, sample_suffixes
from driftcut.settings import configured
from tests.llm.corpus import documents, in_order, make_edge_case_rows, text


def find_repeated_positions(texts: list[str | None], window: int) -> list[set[int]]:
    words_by_doc = [(body or "").encode().split() for body in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=7, max_size=25), min_size=1, max_size=4),
    st.integers(1, 7),
    st.data(),
)
def test_sampled_suffixes_find_every_repeat(letter_sequences, window, data):
    texts = [" ".join(letters) for letters in letter_sequences]
    words = Words.of(pa.array(texts))
    doc_indices, _, suffix_starts, passage_starts, passage_ends = sample_suffixes(
        words, window, data.draw(st.integers(1, window))
    )
    passages = Words(
        words.vocabulary,
        words.ids[concat_ranges(passage_starts, passage_ends - passage_starts)],
        sizes_to_offsets(passage_ends - passage_starts),
    )
    repeated_positions = [set() for _ in texts]
    spans = (
        np.array(find_maximal_repeats(passages, suffix_starts - passage_starts, window))
        + passage_starts
        - words.bounds[doc_indices]
    )
    for doc_index, start, end in zip(doc_indices, *spans):
        repeated_positions[doc_index].update(range(start, end))
    assert repeated_positions == find_repeated_positions(texts, window)


def corpus() -> list[tuple]:
    passage = text(1, 60).split()
    rng = random.Random(2)
    rows = [
        (
            n,
            f"{text(10 + n, n)}\n{' '.join(passage[n % 7 : 60 - n % 5])}\t{text(50 + n, 9)}",
        )
        for n in range(30)
    ]
    rows += [
        (40 + n, f"{text(90 + n, 5)} {text(2 + n // 2, 34 + n // 2)} {text(95 + n, 5)}")
        for n in range(4)
    ]
    rows += [
        (50, "again " * 300),
        (51, f"{text(4, 40)} between {text(4, 40)}"),
        (52, text(4, 40).upper()),
    ]
    return (
        rows
        + [(53, " ".join(rng.choices("ab", [9, 1], k=3000)))]
        + make_edge_case_rows()
    )


@pytest.mark.parametrize("leaves", [repeats.SUBTREE_LEAVES, 5])
def test_repeats_match_brute_force_regardless_of_prefix_partitioning(
    spark, tight_limits, leaves
):
    rows, expected = corpus(), []
    for (doc_id, body), removed_positions in zip(
        rows, find_repeated_positions([body for _, body in rows], 35)
    ):
        words = (body or "").encode().split()
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [w for pos, w in enumerate(words) if pos not in removed_positions],
            )
        )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        results = repeats.find_repeats(
            documents(spark, rows), subtree_leaves=leaves
        ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.remainder.encode().split())
        for row in results
    ]
    assert in_order(actual) == in_order(expected)


def test_remove_repeats_preserves_schema_and_whitespace(spark):
    docs_df = documents(
        spark,
        [(1, " one\n\ntwo a b c three\t"), (2, "a  b\nc"), (3, None), (4, "a b  d ")],
    )
    cleaned_df = repeats.remove_repeats(docs_df, window=3)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: " one\n\ntwo three\t",
        2: "",
        3: None,
        4: "a b  d ",
    }


def test_empty_input_returns_no_rows(spark):
    assert repeats.find_repeats(documents(spark, [])).collect() == []
