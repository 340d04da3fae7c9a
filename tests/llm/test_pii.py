"""All addresses, numbers, names and diagnoses in these tests are synthetic."""

import math
import random
import re
from hashlib import sha256

import pytest

from driftcut.llm import pii, queries
from driftcut.llm.pii_patterns import DETECTORS, build_name_detector
from driftcut.settings import BROADCAST_ROWS, configured
from driftcut.workspace import store
from tests.helpers import measure_shuffle_bytes
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    in_order,
    make_edge_case_rows,
    run_sql,
    text,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(body: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, body)
        if is_valid(match[0])
    ]


def test_detectors_match_reference_regexes(spark):
    fragments = [
        "a@b.cd",
        "@",
        ".",
        "_",
        "x",
        "😀",
        "é",
        " ",
        "-",
        "+",
        "1",
        "00255",
        "256",
        "10.0.0.1",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0000",
        "99999999999",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    result_df = pii.find_personal_data(
        documents(spark, list(enumerate(texts))), pii.RedactionPolicy(max_disclosure=2)
    )
    assert_native_plan(result_df)
    for doc_id, spans, sanitised in result_df.collect():
        expected = find_reference_spans(texts[doc_id])
        assert sorted(span[:3] for span in spans) == sorted(expected), texts[doc_id]
        redacted_positions = {
            pos for _, start, end in expected for pos in range(start, end)
        }
        unredacted_text = "".join(
            char
            for pos, char in enumerate(texts[doc_id])
            if pos not in redacted_positions
        )
        assert re.sub(r"\[[A-Z]+]", "", sanitised) == unredacted_text


def make_sensitive_corpus() -> list[tuple]:
    rows = [(n, f"the quarter report {text(n, 30)}") for n in range(60)]
    rows += [
        (60 + n, f"the Zyxwell and quaggaville ann@example.org {text(n, 30)} zyxwell")
        for n in range(3)
    ]
    rows += [(63, "the onetimer bob@example.org"), (64, "the onetimer bob@example.org")]
    return rows + [
        (65 + n, f"takes florbamide for Blue Fever {text(n, 20)}") for n in range(2)
    ]


def test_disclosure_is_pmi_normalised_by_information_content(spark):
    rows = [*make_sensitive_corpus(), (70, "far from quaggaville")]
    scores = {
        (row.entity, row.term): row.disclosure
        for row in pii.disclosures(documents(spark, rows)).collect()
    }
    information_content = math.log(len(rows) / 3)
    assert scores["email:ann@example.org", "zyxwell"] == pytest.approx(1)
    assert scores["email:ann@example.org", "quaggaville"] == pytest.approx(
        1 + math.log(3 / 4) / information_content
    )
    assert scores["email:ann@example.org", "the"] == pytest.approx(
        1 + math.log(3 / 65) / information_content
    )
    assert scores["email:bob@example.org", "onetimer"] == pytest.approx(1)


def test_redacts_single_document_entity_and_keeps_incidental_terms(spark):
    rows = [(n, "the quarter report") for n in range(100)] + [
        (100, "the seldom report")
    ]
    docs_df = documents(spark, [*rows, (101, "the seldom Zyxwell ann@example.org")])
    expected = [*rows, (101, "the seldom [REMOVED] [EMAIL]")]
    assert in_order(
        pii.sanitise(docs_df).select("doc_id", "text").collect()
    ) == in_order(expected)


def test_quasi_identifiers_are_generalised_or_removed(spark, tight_limits):
    long_texts = {
        910: "7" * 100_000,
        911: "1 " * 50_000,
        912: "a" * 100_000 + " @",
        913: "é 10.0.0.1 " * 3000,
    }
    rows = [
        *make_sensitive_corpus(),
        *make_edge_case_rows(),
        *long_texts.items(),
        (None, "no id c@d.ef"),
    ]
    expected_redactions = {
        **{
            rows[60 + n][1]: f"the [REMOVED] and qua* [EMAIL] {text(n, 30)} [REMOVED]"
            for n in range(3)
        },
        **{
            rows[65 + n][1]: f"tak* [REMOVED] [REMOVED] [ILLNESS] {text(n, 20)}"
            for n in range(2)
        },
        rows[63][1]: "the [REMOVED] [EMAIL]",
        long_texts[913]: "[REMOVED] [IP] " * 3000,
        "no id c@d.ef": "[REMOVED] [REMOVED] [EMAIL]",
    }
    rows += [(100 + n, "this and that") for n in range(9)]
    docs_df = documents(spark, rows)
    sanitised_df = pii.sanitise(
        docs_df,
        pii.RedactionPolicy(
            (*DETECTORS, build_name_detector("illness", ["blue fever"]))
        ),
    )
    assert sanitised_df.dtypes == docs_df.dtypes
    expected = [(doc_id, expected_redactions.get(body, body)) for doc_id, body in rows]
    assert in_order(sanitised_df.select("doc_id", "text").collect()) == in_order(
        expected
    )


def test_quasi_identifiers_are_redacted_at_any_distance_from_entity(spark):
    filler, user_ids = text(1, 100), range(300)
    cases = {
        f"Zyxwell {filler} ann@example.org": f"[REMOVED] {filler} [EMAIL]",
        "Quagga, 42, card 4111 1111 1111 1111": "[REMOVED], 42, card [CARD]",
        "card 5555555555554444x": "card [REMOVED]",
        " ".join(f"name{n} u{n}@example.org" for n in user_ids): " ".join(
            "[REMOVED] [EMAIL]" for _ in user_ids
        ),
    }
    rows = list(enumerate([*cases, *[f"42 card 555 {filler}"] * 60]))
    expected = [(doc_id, cases.get(body, body)) for doc_id, body in rows]
    assert in_order(
        pii.sanitise(documents(spark, rows)).select("doc_id", "text").collect()
    ) == in_order(expected)


def test_high_frequency_terms_are_not_shuffled(spark):
    docs_df = documents(
        spark, [(n, f"{text(n, 600)} u{n}@example.org") for n in range(400)]
    )
    text_bytes = docs_df.selectExpr("sum(octet_length(text))").first()[0]
    assert (
        measure_shuffle_bytes(spark, lambda: pii.find_personal_data(docs_df).collect())
        < text_bytes
    )


@pytest.mark.parametrize(
    "max_disclosure, discount, broadcast_rows",
    [(0.8, 0.75, 10**6), (0.5, 0, 200), (0, 0.5, 50)],
)
def test_flagged_terms_match_full_disclosure_table(
    spark, tight_limits, max_disclosure, discount, broadcast_rows
):
    def make_body(n: int) -> str:
        nested_terms = [f"first{size}" for size in range(n + 1, 41)]
        entities = [f"top{size}@example.org" for size in (1, 3, 8, 20) if n < size]
        return " ".join(["all", *nested_terms, *entities])

    rows = [(n, make_body(n)) for n in range(90)]
    rows += [
        rows[2],
        (2, make_body(5)),
        (None, make_body(7)),
        (None, make_body(7)),
        (None, None),
        (90, None),
        (91, ""),
        (92, " \n"),
    ]
    docs_df = store(documents(spark, rows), "corpus")
    policy = pii.RedactionPolicy(max_disclosure=max_disclosure, discount=discount)
    risks = (
        pii.disclosures(docs_df, policy)
        .filter(f"smoothed > {max_disclosure}")
        .collect()
    )

    def find_expected_spans(body: str) -> list[tuple]:
        terms = {
            risk.term for risk in risks if risk.entity.removeprefix("email:") in body
        }
        return [word.span() for word in re.finditer(r"\S+", body) if word[0] in terms]

    with configured(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        results = pii.find_personal_data(docs_df, policy).collect()
    flagged = [
        (row.doc_id, [span[1:3] for span in row.spans if span.kind == pii.TERM_KIND])
        for row in results
    ]
    assert in_order(flagged) == in_order(
        (doc_id, find_expected_spans(body or "")) for doc_id, body in rows
    )
    assert any(spans for _, spans in flagged)


def test_span_report_matches_reference_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in run_sql(sample_dir, "FROM documents")
    }
    report = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = find_reference_spans(texts[row.doc_id] or "")
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(
            serialised_spans.encode()
        ).hexdigest() and row.spans.startswith(serialised_spans)


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []
