"""Benchmark decontamination: finding and removing the word n-grams of test items in training text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    isnotnull,
    size,
    sort_array,
    when,
)

from driftcut.functions.evaluation import once
from driftcut.llm.documents import (
    DOC_KEY,
    keyed,
    broadcast_if_small,
    restore_input_rows,
    join_findings,
)
from driftcut.llm.expressions import (
    ascii_lower,
    total_span_length,
    remove_word_spans,
    merge_spans,
    spans_or_empty,
    span,
    split_words,
    word_count,
)
from driftcut.workspace import store, store_with_metrics

WINDOW_WORDS = 10

# Use a shuffle join instead of a broadcast join when the benchmark windows need more memory than this.
MAX_BROADCAST_BYTES = 2**27

# All non-alphanumeric ASCII characters, as the body of a regex character class.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATOR_CHARACTERS = "".join(
    char for char in map(chr, range(128)) if not char.isalnum()
)

# Shorter probes would match common phrases, and longer strides would inflate the probe count of short items.
_MIN_PROBE_WORDS = 6
_MAX_STRIDE = 5


def _normalise_text(text: Column) -> Column:
    return ascii_lower(text, blank=_SEPARATOR_CHARACTERS)


def _words(text: Column) -> Column:
    return split_words(_normalise_text(text), " ")


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct benchmark n-gram as the word array ``window``, with the ``item_ids`` containing it."""
    return (
        benchmark.select("item_id", once(_words(col("text"))).alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
        )
        .groupBy(expr(f"slice(words, start, {window_words}) AS window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _build_probes(windows: DataFrame, probe_words: int, stride: int) -> DataFrame:
    """Build a lookup table from ``probe`` hash to the ``lengths`` of the windows that produce it.

    Each window yields a hash of ``probe_words`` words at each of its first ``stride`` positions.
    """
    return (
        windows.selectExpr("window", f"explode(sequence(1, {stride})) AS place")
        .groupBy(expr(f"xxhash64(slice(window, place, {probe_words})) AS probe"))
        .agg(expr("collect_set(size(window)) AS lengths"))
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return the ``span`` and ``item_ids`` of each window match, with ``DOC_KEY``, ``doc_id`` and ``n_words``.

    Every input row also produces one row flagged ``first``, whose span is null unless a window matches there.

    A single scan handles all window lengths by looking up a short n-gram hash (a probe) at every
    ``stride``-th position. Even the shortest window contains a probe regardless of alignment, so there
    are no false negatives. A probe hit gives the window lengths to try at each position since the
    previous lookup, and those candidates are then verified by exact word comparison.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = store(benchmark_windows(benchmark, window_words), "benchmark-windows")
    n_windows, min_window_words, window_bytes = windows.selectExpr(
        "count(1)",
        f"coalesce(min(size(window)), {window_words})",
        "coalesce(sum(octet_length(array_join(window, '')) + 16 * (size(window) + size(item_ids))), 0)",
    ).first()
    stride = max(min(min_window_words - _MIN_PROBE_WORDS + 1, _MAX_STRIDE), 1)
    probe_words = min_window_words - stride + 1
    probes, metrics = store_with_metrics(
        _build_probes(windows, probe_words, stride), "benchmark-probes", size="count(1)"
    )
    if window_bytes + 64 * max(n_windows, metrics["size"]) <= max_broadcast_bytes:
        probes = broadcast(probes)
        windows = broadcast(windows)

    text = col("text")
    doc_probes = (
        keyed(docs, "doc_id")
        .select(
            *DOC_KEY,
            "doc_id",
            _words(text).alias("words"),
            word_count(_normalise_text(text), " ").alias("n_words"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {probe_words}, 0), {stride})) AS place",
        )
        .selectExpr("*", f"greatest(place - {stride} + 1, 0) AS earliest")
        .selectExpr(
            "*", f"slice(words, earliest + 1, {window_words + stride - 1}) AS nearby"
        )
        .selectExpr("*", f"xxhash64(slice(words, place + 1, {probe_words})) AS probe")
        .drop("words")
    )
    candidates = (
        doc_probes.join(probes, "probe", "left")
        .filter("lengths IS NOT NULL OR place = 0")
        .selectExpr(
            "*",
            f"posexplode(coalesce(lengths, array({min_window_words}))) AS (attempt, length)",
        )
        .selectExpr("*", "explode(sequence(earliest, place)) AS start")
        .selectExpr(
            "*",
            "place = 0 AND attempt = 0 AS first",
            "slice(nearby, start - earliest + 1, length) AS window",
        )
    )
    is_match = isnotnull("item_ids")
    match_span = when(is_match, span(col("start"), expr("start + size(window)"))).alias(
        "span"
    )
    verified = candidates.join(windows, "window", "left").filter(
        is_match | col("first")
    )
    return verified.select(
        *DOC_KEY, "doc_id", "n_words", "first", match_span, "item_ids"
    )


def _aggregate_matches(occurrences: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate by ``DOC_KEY`` and ``group_cols`` into merged ``spans``, distinct ``item_ids`` and ``copies``.

    ``copies`` is the number of rows flagged ``first``.
    """
    spans = collect_set("span")
    return occurrences.groupBy(*DOC_KEY, *group_cols).agg(
        when(size(spans) > 0, merge_spans(spans)).alias("spans"),
        expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
        expr("count_if(first) AS copies"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Report n-gram overlap between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns one row
    per input row: ``doc_id``, ``n_words``, the word ``spans`` covered by window matches, the number of
    covered words ``n_hit``, and the distinct matching ``item_ids``.

    Null and empty texts have no words in either input, and long texts are searched in full. An item with
    a null id still matches but is not listed; a duplicate item is listed once. Duplicate rows and rows with
    null or non-unique document ids are evaluated independently. Other columns are ignored. An empty
    benchmark matches nothing, and empty ``docs`` produces no rows.
    """
    matches = _aggregate_matches(
        _find_occurrences(docs, benchmark, window_words, max_broadcast_bytes),
        "doc_id",
        "n_words",
    )
    spans = spans_or_empty(col("spans"))
    return matches.selectExpr("*", "explode(sequence(1, copies))").select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        total_span_length(spans).alias("n_hit"),
        "item_ids",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the ``"documents"``, or only the ``"spans"``, that ``find_contamination`` reports.

    All columns are preserved. Uncontaminated rows are returned unchanged, including null texts and duplicates.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    occurrences = _find_occurrences(
        docs, benchmark, window_words, max_broadcast_bytes
    ).filter("item_ids IS NOT NULL")
    matches = store(
        _aggregate_matches(occurrences).select(*DOC_KEY, "spans"), "contamination"
    )
    if remove == "documents":
        return restore_input_rows(
            join_findings(
                docs, broadcast_if_small(matches.select(DOC_KEY)), "left_anti"
            )
        )
    joined = join_findings(docs, broadcast_if_small(matches, "size(spans)"))
    return restore_input_rows(
        joined, remove_word_spans(col("text"), SEPARATORS, col("spans"))
    )
