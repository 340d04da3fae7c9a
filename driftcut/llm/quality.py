"""Quality filtering: remove per-host boilerplate lines and reject documents with too little content left."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    split,
    try_divide,
    when,
    xxhash64,
)

from driftcut.llm.batches import (
    Words,
    sizes_to_offsets,
    hash_strings,
    to_list_array,
    concat_ranges,
    segment_sums,
    slice_batches,
    window_hashes,
)
from driftcut.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    hint_shuffle_hash,
    keyed,
    restore_input_rows,
    join_findings,
)
from driftcut.llm.expressions import spans_or_empty, span, remove_array_spans
from driftcut.operators.skew import salted_join_by_counts
from driftcut.workspace import Scratch, store

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WORDS = 3
SHINGLE_WORDS = 5

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Applied to each line in order: strip punctuation, replace numbers with 0, collapse whitespace to one space.
_NORMALISATION_RULES = (
    (r"\pP+", ""),
    (r"\p{Nd}+", "0"),
    (r"[\t-\r ]{2,}|[\t-\r]", " "),
)

_SKETCH_BINS = 128

_METRICS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, doc_id bigint, host bigint, content bigint, {' bigint, '.join(METRIC_COLUMNS)} bigint, "
    "line_hashes array<bigint>, line_words array<bigint>, sketch array<smallint>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base quality checks, boilerplate detection and minimum remaining content.

    A document fails if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated n-grams. A line is removed as boilerplate if it occurs in more than ``line_documents``
    documents of the same host, regardless of the host's size. Near duplicates, whose shingles have a Jaccard
    similarity of at least ``copy_similarity``, count as one document. A document with removed lines is marked
    ``depleted`` if fewer than ``min_words_left`` words or less than ``min_share_left`` of its words remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_documents: int = 5
    min_words_left: int = 20
    min_share_left: float = 0.25
    copy_similarity: float = 2 / 3


def _normalise_lines(lines: pa.Array) -> pa.Array:
    lines = pc.utf8_lower(lines)
    for pattern, replacement in _NORMALISATION_RULES:
        lines = pc.replace_substring_regex(lines, pattern, replacement)
    return pc.ascii_trim_whitespace(lines)


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of length ``REPEAT_WORDS`` that repeats in the same text."""
    ngram_counts = np.maximum(words.counts - REPEAT_WORDS + 1, 0)
    starts = concat_ranges(words.bounds[:-1], ngram_counts)
    ngram_ids = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
    for offset in range(REPEAT_WORDS):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words.ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return mask


def _compute_sketches(words: Words) -> pa.Array:
    """Compute a one-permutation hashing sketch of each text (Li, Owen and Zhang, 2012).

    Each of the ``_SKETCH_BINS`` bins holds its maximum shingle hash, or 0 if it is empty.
    """
    shingle_counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
    hashes = window_hashes(words.hashes(), SHINGLE_WORDS)[
        concat_ranges(words.bounds[:-1], shingle_counts)
    ]
    offsets = np.arange(len(shingle_counts) + 1) * _SKETCH_BINS
    bins = np.repeat(offsets[:-1], shingle_counts) + (hashes % _SKETCH_BINS).astype(
        np.intp
    )
    max_hashes = np.zeros(offsets[-1], np.int16)
    np.maximum.at(max_hashes, bins, (hashes >> 49).astype(np.int16))
    return to_list_array(max_hashes, offsets)


def _compute_metrics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = doc_lines.flatten()
        line_offsets = sizes_to_offsets(pc.list_value_length(doc_lines).to_numpy())
        line_words = Words.of(lines)
        words = Words(
            line_words.vocabulary, line_words.ids, line_words.bounds[line_offsets]
        )
        doc_indices = pc.list_parent_indices(doc_lines).to_numpy()
        is_duplicate = pd.Series(
            doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
        ).duplicated()
        columns = {
            "n_words": words.counts,
            "word_chars": segment_sums(
                pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.bounds
            ),
            "n_symbols": pc.count_substring_regex(batch["text"], SYMBOL_PATTERN).cast(
                pa.int64()
            ),
            "n_dup_lines": segment_sums(
                is_duplicate.to_numpy() & (line_words.counts > 0), line_offsets
            ),
            "n_repeat_words": segment_sums(_flag_repeated_words(words), words.bounds),
            "line_hashes": to_list_array(
                hash_strings(_normalise_lines(lines)).view(np.int64), line_offsets
            ),
            "line_words": to_list_array(line_words.counts, line_offsets),
            "sketch": _compute_sketches(words),
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.column_names if name != "text"}
            | columns
        )


def _find_frequent_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return each ``host`` and ``line`` that occurs in more than ``line_documents`` distinct texts.

    ``uses`` is the number of occurrences, and ``first`` is the smallest content hash among those texts.
    """
    return (
        lines.groupBy("host", "line")
        .agg(
            expr("count(DISTINCT content) AS documents"),
            expr("count(1) AS uses"),
            expr("min(content) AS first"),
        )
        .where(col("documents") > thresholds.line_documents)
        .drop("documents")
    )


def _find_near_duplicates(
    metrics: DataFrame,
    shared_lines: DataFrame,
    thresholds: QualityThresholds,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``DOC_KEY`` of each near-duplicate document and the content hash of its ``original``.

    Each document is compared only with the one that is ``first`` for the most words in its ``shared_lines``,
    so a cluster of any size costs one comparison per member.
    """
    best_candidates = (
        shared_lines.groupBy(*DOC_KEY, "first")
        .agg(expr("sum(words) AS words"))
        .groupBy(*DOC_KEY)
        .agg(expr("max(struct(words, first)).first AS original"))
    )
    sketches = scratch.store(
        metrics.select(*DOC_KEY, "content", "sketch").join(
            hint_shuffle_hash(best_candidates), DOC_KEY
        )
    )
    original_counts = sketches.groupBy("original").agg(expr("count(1) AS uses"))
    originals = sketches.selectExpr("content AS original", "sketch AS other").distinct()
    sketch_pairs = salted_join_by_counts(
        sketches,
        scratch.store(originals.join(original_counts, "original")),
        ["original"],
        "uses",
    )
    n_matching_bins, n_nonempty_bins = (
        expr(
            f"size(array_remove(zip_with(sketch, other, (a, b) -> {predicate}), false))"
        )
        for predicate in ("a = b AND a > 0", "a > 0 OR b > 0")
    )
    return (
        sketch_pairs.where(
            try_divide(n_matching_bins, n_nonempty_bins) >= thresholds.copy_similarity
        )
        .select(*DOC_KEY, "original")
        .distinct()
    )


def _find_boilerplate(
    metrics: DataFrame, thresholds: QualityThresholds, scratch: Scratch
) -> DataFrame:
    """Return ``DOC_KEY``, ``removed_lines`` and ``n_removed_words`` for documents with boilerplate lines."""
    lines = (
        metrics.selectExpr(
            *DOC_KEY,
            "host",
            "content",
            "posexplode(arrays_zip(line_hashes, line_words))",
        )
        .selectExpr(
            *DOC_KEY,
            "host",
            "content",
            "pos",
            "col.line_hashes AS line",
            "col.line_words AS words",
        )
        .where("words > 0")
    )
    candidates = scratch.store(_find_frequent_lines(lines, thresholds))
    shared_lines = scratch.store(
        salted_join_by_counts(lines, candidates, ["host", "line"], "uses").drop("uses")
    )
    clustered_lines = shared_lines.join(
        _find_near_duplicates(metrics, shared_lines, thresholds, scratch),
        DOC_KEY,
        "left",
    )
    frequent_lines = scratch.store(
        _find_frequent_lines(
            clustered_lines.withColumn("content", coalesce("original", "content")),
            thresholds,
        )
    )
    boilerplate_lines = salted_join_by_counts(
        shared_lines.drop("content", "first"), frequent_lines, ["host", "line"], "uses"
    )
    return (
        boilerplate_lines.select(*DOC_KEY, "pos", "words")
        .distinct()
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(span(col("pos"), col("pos") + 1))).alias(
                "removed_lines"
            ),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _compute_verdicts(
    docs: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    keyed_docs = keyed(
        docs,
        expr("bigint(doc_id) AS doc_id"),
        xxhash64(host_col).alias("host"),
        xxhash64("text").alias("content"),
        told_by=(host_col,),
    )
    n_words = col("n_words")
    n_removed = expr("coalesce(n_removed_words, 0)")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    min_remaining = greatest(
        lit(thresholds.min_words_left), thresholds.min_share_left * n_words
    )
    is_depleted = (n_removed > 0) & (n_words - n_removed < min_remaining)
    with Scratch(docs.sparkSession, "quality") as scratch:
        metrics = scratch.store(
            keyed_docs.mapInArrow(_compute_metrics, _METRICS_SCHEMA)
        )
        verdicts = metrics.join(
            _find_boilerplate(metrics, thresholds, scratch), DOC_KEY, "left"
        ).select(
            *DOC_KEY,
            "doc_id",
            *METRIC_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & ~is_depleted).alias("kept"),
            is_depleted.alias("depleted"),
            n_removed.alias("n_removed_words"),
            spans_or_empty(col("removed_lines")).alias("removed_lines"),
        )
        return store(verdicts, "quality-verdicts")


def assess_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Compute quality metrics and a verdict for each row of ``docs`` (``doc_id``, ``text`` and ``host_col``).

    Words are split on ASCII whitespace and lines on line feeds. Besides ``doc_id``, the result contains:

    - ``n_words``, ``word_chars`` (their total length) and ``n_symbols`` (matches of ``SYMBOL_PATTERN``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur more than once in the text;
    - ``base_failed``, ``depleted`` and ``kept`` (true if both are false); see ``QualityThresholds``;
    - ``removed_lines``, as spans of zero-based line numbers, and their word count ``n_removed_words``.

    Lines are compared across documents ignoring case, punctuation, spacing and numeric values. Identical
    texts count as one document in that comparison, as do near duplicates, whose similarity is estimated from
    a sketch of the whole text. Duplicates therefore do not turn each other's lines into boilerplate and are
    left for deduplication.

    Null text is treated as empty and fails; long text is measured without truncation. Null hosts are grouped
    as one separate host. Rows with null or duplicate ids are evaluated individually. Other columns are
    ignored, and empty input gives an empty result.
    """
    return _compute_verdicts(docs, thresholds, host_col).drop(*DOC_KEY)


def clean_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns preserved and boilerplate lines removed."""
    passing_docs = (
        _compute_verdicts(docs, thresholds, host_col)
        .where("kept")
        .select(*DOC_KEY, "removed_lines")
        .distinct()
    )
    cleaned_text = array_join(
        remove_array_spans(split("text", "\n"), col("removed_lines")), "\n"
    )
    text = when(size("removed_lines") > 0, cleaned_text).otherwise(col("text"))
    return restore_input_rows(
        join_findings(
            docs, hint_shuffle_hash(passing_docs), "inner", told_by=(host_col,)
        ),
        text,
    )
