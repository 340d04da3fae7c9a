"""Substring deduplication with prefix-partitioned suffix trees.

The suffixes of the corpus are counted by their leading words. A prefix that occurs once is a leaf and
needs no further work. A prefix whose suffixes fit in memory roots a subtree, whose deep internal nodes
are the repeats. A prefix that is too frequent is split again at twice the prefix length. If it is still too
frequent at the full window length, it is itself a deep internal node, so no task needs to load its leaves.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct

from driftcut.llm.batches import (
    Words,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    slice_batches,
    rebatch_by_key,
)
from driftcut.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    hint_shuffle_hash,
    keyed,
    restore_input_rows,
    join_findings,
)
from driftcut.llm.expressions import (
    total_span_length,
    remove_word_spans,
    merge_spans,
    spans_or_empty,
    word_count,
)
from driftcut.llm.suffix_trees import find_maximal_repeats, sample_suffixes
from driftcut.operators.skew import salted_join_by_counts
from driftcut.workspace import Scratch, store

WINDOW_WORDS = 35
SUBTREE_LEAVES = 20_000

# ASCII whitespace, for use inside a regex character class.
SEPARATORS = r"\x20\x09-\x0D"

# A passage is a contiguous range of a document's words, keyed by the index of its first word.
_PASSAGE_KEY = [*DOC_KEY, "start"]
_PASSAGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start int"


def _extract_prefixes(
    batches: Iterable[pa.RecordBatch], window: int, prefix_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``prefix`` hash of each sampled suffix and its offset (``head``) within the passage."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        suffixes = sample_suffixes(words, window, prefix_words)
        heads = (suffixes.head - words.bounds[suffixes.owner]).astype(np.int32)
        key_columns = {name: batch[name].take(suffixes.owner) for name in _PASSAGE_KEY}
        yield pa.record_batch(key_columns | {"head": heads, "prefix": suffixes.prefix})


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], window: int, prefix_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sampled suffix as a new passage, skipping those with a unique prefix (listed in ``lone``)."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        suffixes = sample_suffixes(words, window, prefix_words)
        unique_heads = (
            words.bounds[pc.list_parent_indices(batch["lone"]).to_numpy()]
            + batch["lone"].flatten().to_numpy()
        )
        is_shared = ~np.isin(suffixes.head, unique_heads)
        row_indices, prefixes, heads, starts, ends = (
            column[is_shared] for column in suffixes
        )
        passages = to_list_array(
            words.vocabulary.take(words.ids[concat_ranges(starts, ends - starts)]),
            sizes_to_offsets(ends - starts),
        )
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in DOC_KEY}
            | {
                "start": (
                    batch["start"].to_numpy()[row_indices]
                    + starts
                    - words.bounds[row_indices]
                ).astype(np.int32),
                "head": (heads - starts).astype(np.int32),
                "prefix": prefixes,
                "text": pc.binary_join(passages, " "),
            }
        )


def _find_subtree_repeats(
    batches: Iterable[pa.RecordBatch], window: int, leaves: int
) -> Iterator[pa.RecordBatch]:
    for group in rebatch_by_key(batches, "prefix", leaves):
        starts, ends = find_maximal_repeats(
            Words.of(group["text"]), group["head"].to_numpy(), window
        )
        offsets = group["start"].to_numpy()
        spans = {name: group[name] for name in DOC_KEY} | {
            "start": offsets + starts,
            "end": offsets + ends,
        }
        yield pa.record_batch(spans).filter(ends > starts)


def _partition_suffixes(
    passages: DataFrame, window: int, prefix_words: int, leaves: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Split the suffixes into those that fit in a subtree and those whose prefix is too frequent (None if none are)."""
    sampling_kwargs = {"window": window, "prefix_words": prefix_words}
    prefix_schema = f"{_PASSAGE_SCHEMA}, head int, prefix bigint"
    unique_or_hot_prefixes = scratch.store(
        passages.mapInArrow(
            partial(_extract_prefixes, **sampling_kwargs), prefix_schema
        )
        .groupBy("prefix")
        .agg(
            expr("count(1) AS leaves"),
            *(F.min(name).alias(name) for name in [*_PASSAGE_KEY, "head"]),
        )
        .filter(f"leaves = 1 OR leaves > {leaves}")
        .withColumn("prefix", expr("if(leaves > 1, prefix, NULL)"))
    )
    unique_heads = (
        unique_or_hot_prefixes.filter("leaves = 1")
        .groupBy(*_PASSAGE_KEY)
        .agg(expr("collect_list(head) AS lone"))
    )
    annotated_passages = passages.join(
        hint_shuffle_hash(unique_heads), _PASSAGE_KEY, "left"
    )
    suffixes = annotated_passages.mapInArrow(
        partial(_extract_suffixes, **sampling_kwargs), f"{prefix_schema}, text string"
    )
    hot_prefixes = scratch.store(
        unique_or_hot_prefixes.filter("leaves > 1").select("prefix", "leaves")
    )
    if hot_prefixes.isEmpty():
        return suffixes, None
    with_counts = scratch.store(
        salted_join_by_counts(suffixes, hot_prefixes, ["prefix"], "leaves", "left")
    )
    return with_counts.filter("leaves IS NULL"), with_counts.filter(
        "leaves IS NOT NULL"
    ).select(*_PASSAGE_KEY, "text")


def _find_repeated_spans(docs: DataFrame, window: int, leaves: int) -> DataFrame:
    """Return ``DOC_KEY`` and ``spans`` for each document that contains repeats."""
    if window < 1 or leaves < 1:
        raise ValueError("a window needs a word, and a subtree a leaf")
    passages = keyed(docs, lit(0).alias("start"))
    prefix_words = -(-window // 4)
    span_dfs = []
    with Scratch(docs.sparkSession, "suffixes") as scratch:
        while passages is not None:
            subtree_suffixes, passages = _partition_suffixes(
                passages, window, prefix_words, leaves, scratch
            )
            subtrees = subtree_suffixes.repartition("prefix").sortWithinPartitions(
                "prefix"
            )
            search_subtrees = partial(
                _find_subtree_repeats, window=window, leaves=leaves
            )
            span_dfs.append(
                scratch.store(
                    subtrees.mapInArrow(search_subtrees, f"{_PASSAGE_SCHEMA}, end int")
                )
            )
            if passages is not None and prefix_words == window:
                span_dfs.append(
                    passages.selectExpr(*_PASSAGE_KEY, f"start + {window} AS end")
                )
                break
            prefix_words = min(2 * prefix_words, window)
        spans = merge_spans(collect_set(struct("start", "end"))).alias("spans")
        return hint_shuffle_hash(
            store(
                reduce(DataFrame.unionByName, span_dfs).groupBy(*DOC_KEY).agg(spans),
                "repeats",
            )
        )


def find_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, subtree_leaves: int = SUBTREE_LEAVES
) -> DataFrame:
    """Find all words of ``docs`` (``doc_id``, ``text``) covered by a duplicated sequence of ``window`` words.

    Words are split on ASCII whitespace and compared exactly. Every occurrence counts, including the first
    and those within the same document. Each input row yields ``doc_id``, ``n_words``, the repeated word
    ``spans``, their word count ``n_removed``, and the ``remainder`` of the text with its original spacing.
    ``subtree_leaves`` limits the suffixes per prefix that a task loads; it does not affect the result.

    Null text is treated as empty, text shorter than the window has no repeats, and long text is never
    truncated. Duplicate rows count as repeats of each other. Rows with null or duplicate ids are evaluated
    individually. Other columns are ignored, and empty input produces empty output.
    """
    with_spans = join_findings(
        docs.select("doc_id", "text"),
        _find_repeated_spans(docs, window, subtree_leaves),
    )
    text = col("text")
    spans = spans_or_empty(col("spans"))
    return with_spans.select(
        "row.doc_id",
        word_count(text, SEPARATORS).alias("n_words"),
        spans.alias("spans"),
        total_span_length(spans).alias("n_removed"),
        remove_word_spans(text, SEPARATORS, spans).alias("remainder"),
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, subtree_leaves: int = SUBTREE_LEAVES
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, keeping all rows and columns. Null text stays null."""
    with_spans = join_findings(docs, _find_repeated_spans(docs, window, subtree_leaves))
    return restore_input_rows(
        with_spans, remove_word_spans(col("text"), SEPARATORS, col("spans"))
    )
