import random
from collections import Counter

from driftcut.llm import quality, queries
from tests.llm.corpus import documents, in_order, make_edge_case_rows, run_sql, text


def statistics(body: str | None) -> tuple:
    data = (body or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(data.count(symbol) for symbol in b"#*$%&|<>")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "😀",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x85",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(400)
    ] + make_edge_case_rows()
    rows += [
        (500 + n, f"{text(1, 15)} {text(1, 15)} {text(2, 29 + n)}") for n in range(2)
    ]
    metrics_df = quality.assess_quality(documents(spark, rows)).select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed"
    )
    assert in_order(metrics_df.collect()) == in_order(
        (doc_id, *statistics(body)) for doc_id, body in rows
    )


def test_verdicts_match_reference_on_sample_data(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (row["doc_id"], *statistics(row["text"]))
        for row in run_sql(sample_dir, "FROM documents")
    ]
    assert in_order(row[:7] for row in verdicts) == in_order(expected)
    assert all(row.kept != row.base_failed for row in verdicts)


def test_strips_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, tight_limits
):
    def make_page(page_no: int, n_content_words: int = 60) -> str:
        banner = (
            f"Page {page_no}:  WELCOME!\r"
            if page_no % 2
            else f" page {page_no} welcome"
        )
        return f"{banner}\n{text(page_no, n_content_words)}\n\n{text(0, 50)}"

    stripped_rows = [
        (n, make_page(n), host) for n in range(1, 21) for host in ("busy", None)
    ]
    stripped_rows += [stripped_rows[0], (None, make_page(21), "busy")]
    low_content_rows = [(30, make_page(30, 19), "busy"), (31, text(0, 50), None)]
    unchanged_rows = [(n, make_page(n), "quiet") for n in range(1, 6)] + [
        (40 + n, text(40, 60), "busy") for n in range(15)
    ]
    failed_rows = [(60, None, "busy"), (61, "spam and eggs " * 30, "quiet")]
    docs_df = documents(
        spark, stripped_rows + low_content_rows + unchanged_rows + failed_rows
    )
    cleaned_df = quality.clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, body.split("\n")[1] + "\n", host)
        for doc_id, body, host in stripped_rows
    ] + unchanged_rows
    assert in_order(
        cleaned_df.select("doc_id", "text", "source").collect()
    ) == in_order(expected)


def test_boilerplate_detection_is_independent_of_host_size(spark):
    pages = [(n, f"{text(n, 60)}\n{text(100, 50)}") for n in range(5)] + [
        (5, f"{text(5, 10)}\n{text(100, 50)}")
    ]
    pages += [(n, f"{text(n, 60)}\n{text(101, 50)}") for n in range(6, 11)]
    rows = [(*page, host) for page in pages for host in ("small", "hot")]
    rows += [(n, text(n, 50), "hot") for n in range(1000, 5000)]
    result_df = (
        quality.assess_quality(documents(spark, rows))
        .filter("doc_id < 1000")
        .select("doc_id", "n_removed_words", "kept")
    )
    expected = [(n, 50 * (n <= 5), n != 5) for n in range(11)]
    assert in_order(result_df.collect()) == in_order(2 * expected)


def test_near_duplicates_count_as_one_document(spark, tight_limits):
    def make_near_duplicate(seed: int) -> str:
        return "\n".join(
            text(line_no, 30) + f" {text(seed, 1)}" * (line_no == seed % 8)
            for line_no in range(8)
        )

    bodies = [(n, make_near_duplicate(n)) for n in range(40)] + [
        (n, text(n, 60)) for n in range(40, 45)
    ]
    rows = [(n, f"{body}\nAll rights reserved", "host") for n, body in bodies]
    assert in_order(
        quality.clean_documents(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    ) == in_order(bodies)


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []
