import re
from itertools import product

import pytest
from pyspark.sql import Row

from driftcut.llm import decontamination
from driftcut.workspace import store
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    in_order,
    make_edge_case_rows,
    random_words,
    make_table,
    text,
)

BENCHMARK_ITEMS = [
    (1, text(1, 30)),
    (1, text(1, 30)),
    (10, text(1, 12)),
    (2, "Short, ITEM-7"),
    (3, None),
    (4, "?!"),
]
BENCHMARK_ITEMS += [(None, text(5, 10)), (6, text(905, 11)), (7, text(907, 10))]


def tokenize(body: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (body or "").encode().lower()
    )


def brute_force_contamination(body: str | None) -> tuple:
    words = tokenize(body)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def corpus() -> list[tuple]:
    return [
        (1, f"{text(20, 5)} {text(1, 30)} {text(21, 5)}"),
        (
            2,
            "...\n".join(
                word.capitalize() if word.isascii() else word
                for word in random_words(1, 30)[15:25]
            ),
        ),
        (3, text(1, 9)),
        (4, "A short item 7; a SHORT_item_7, but no short item 8."),
        (5, text(5, 10)),
        (6, text(1, 30).upper()),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 0]
)
def test_matches_brute_force_with_and_without_broadcast(
    spark, tight_limits, max_broadcast_bytes
):
    result_df = decontamination.find_contamination(
        documents(spark, corpus()),
        make_table(spark, "benchmark", BENCHMARK_ITEMS),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_native_plan(result_df)
    expected = [(doc_id, *brute_force_contamination(body)) for doc_id, body in corpus()]
    assert in_order(result_df.drop("spans").collect()) == in_order(expected)


@pytest.mark.parametrize(
    "shortest, window_words", [(1, 10), (7, 10), (10, 10), (13, 13)]
)
def test_detects_contamination_at_any_offset(spark, shortest, window_words):
    items = {
        1: [f"a{n}" for n in range(shortest)],
        2: [f"b{n}" for n in range(window_words + 2)],
    }
    rows, expected = [], []
    for start, suffix_length, (item_id, item) in product(
        range(12), (0, 1, 7), items.items()
    ):
        for snippet, is_match in (
            (item, True),
            ([*item[: shortest - 1], "other"], False),
        ):
            spans, matched_ids = (
                ([Row(start=start, end=start + len(item))], [item_id])
                if is_match
                else ([], [])
            )
            expected.append(
                (
                    len(rows),
                    start + len(snippet) + suffix_length,
                    spans,
                    len(item) * is_match,
                    matched_ids,
                )
            )
            rows.append(
                (
                    len(rows),
                    ", ".join(["x"] * start + snippet + ["y"] * suffix_length).upper(),
                )
            )
    benchmark_df = make_table(
        spark,
        "benchmark",
        [(item_id, " ".join(item)) for item_id, item in items.items()],
    )
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark_df, window_words
    )
    assert in_order(result_df.collect()) == in_order(expected)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 0]
)
def test_edge_cases_match_brute_force_without_short_items(
    spark, tight_limits, max_broadcast_bytes
):
    rows = [row for row in corpus() if row[0] != 4] + [
        (0, text(1, 12)),
        (None, text(1, 12)),
        (None, None),
    ]
    rows += [
        (1000 + code_point, chr(code_point).join(["", *random_words(5, 10), ""]))
        for code_point in range(161)
    ]
    benchmark_df = make_table(
        spark, "benchmark", [item for item in BENCHMARK_ITEMS if item[0] != 2]
    )
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark_df, 10, max_broadcast_bytes
    )
    assert in_order(result_df.drop("spans").collect()) == in_order(
        (doc_id, *brute_force_contamination(body)) for doc_id, body in rows
    )


def test_report_scans_documents_once(spark):
    docs_df = store(documents(spark, [(1, text(1, 30))]), "corpus")
    result_df = decontamination.find_contamination(
        docs_df, make_table(spark, "benchmark", BENCHMARK_ITEMS)
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [doc_id") == 1 and "regexp_" not in plan


def test_decontaminate_removes_documents_or_spans(spark):
    docs_df = documents(spark, corpus())
    benchmark_df = make_table(spark, "benchmark", BENCHMARK_ITEMS)
    clean_rows = [row for row in corpus() if not brute_force_contamination(row[1])[1]]
    filtered_df = decontamination.decontaminate(docs_df, benchmark_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert in_order(filtered_df.select("doc_id", "text").collect()) == in_order(
        clean_rows
    )
    stripped_rows = in_order(
        decontamination.decontaminate(docs_df, benchmark_df, "spans")
        .select("doc_id", "text")
        .collect()
    )
    assert len(stripped_rows) == len(corpus())
    assert {
        *clean_rows,
        (1, f"{text(20, 5)} {text(21, 5)}"),
        (4, "A a but no short item 8."),
        (5, ""),
    } <= set(stripped_rows)


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, text(1, 30))], [])]
)
def test_empty_tables_produce_no_matches(spark, rows, items):
    result_df = decontamination.find_contamination(
        documents(spark, rows), make_table(spark, "benchmark", items)
    )
    assert in_order(result_df.collect()) == [(1, 30, [], 0, [])] * len(rows)
