import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from driftcut.llm.batches import Words, segment_sums, slice_batches
from driftcut.llm.expressions import (
    total_span_length,
    remove_word_spans,
    merge_spans,
    prefix_scan,
)


def test_prefix_scan_matches_cumulative_sum(spark):
    arrays = [(list(range(3, 3 + size)),) for size in range(20)]
    for values, sums in (
        spark.createDataFrame(arrays, "v array<int>")
        .select("v", prefix_scan(col("v")))
        .collect()
    ):
        assert sums == list(accumulate(values))


def test_merged_spans_cover_and_remove_same_words_as_input_spans(spark):
    rng = random.Random(1)
    start_lists = (rng.choices(range(20), k=size) for size in range(12))
    cases = [
        ([(start, start + rng.randint(1, 5)) for start in starts],)
        for starts in start_lists
    ]
    merged_col = merge_spans(col("spans"))
    text_col = lit("  " + "".join(f"{word} " for word in range(25)))
    spans_df = spark.createDataFrame(cases, "spans array<struct<start: int, end: int>>")
    result_df = spans_df.select(
        "spans",
        merged_col,
        total_span_length(merged_col),
        remove_word_spans(text_col, " ", merged_col),
    )
    for spans, merged_spans, total_length, remaining_text in result_df.collect():
        covered_words = {word for start, end in spans for word in range(start, end)}
        assert [
            word for start, end in merged_spans for word in range(start, end)
        ] == sorted(covered_words)
        assert all(
            left.end < right.start
            for left, right in zip(merged_spans, merged_spans[1:])
        )
        assert total_length == len(covered_words)
        assert remaining_text == "  " + "".join(
            f"{word} " for word in range(25) if word not in covered_words
        )


@given(
    st.lists(st.text(" \t\n\v\f\r\x1c\x85aé😀", max_size=8), min_size=1),
    st.integers(1, 12),
)
def test_batch_slicing_and_tokenization_preserve_all_words(texts, max_bytes):
    actual = []
    for batch in slice_batches([pa.record_batch({"text": texts})], max_bytes=max_bytes):
        words = Words.of(batch["text"])
        assert (
            segment_sums(np.ones(len(words.ids), int), words.bounds).tolist()
            == words.counts.tolist()
        )
        actual += [
            words.vocabulary.take(ids).to_pylist()
            for ids in np.split(words.ids, words.bounds[1:-1])
        ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]
