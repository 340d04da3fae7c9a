"""All URLs in these tests are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from driftcut.llm import queries, urls
from tests.llm.corpus import in_order, random_words, make_table

MATCHED_URL_CASES = [
    (
        "https://A.Example.ORG/es/1?x=/#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/en/27#/es/", "example.org", "/en/27", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("x://com/de/http://b.org/", "com", "/de/http://b.org/", "com/de/", "block"),
    ("http://İ😀.com/fr/\nx", "İ😀.com", "/fr/\nx", "com/fr/", "allow"),
]
UNMATCHED_URL_CASES = [
    ("http://example.org?q=/es/", "example.org", ""),
    ("http://example.org:80/es/", "example.org:80", "/es/"),
    ("http://a.net/" + "long" * 25_000, "a.net", "/" + "long" * 25_000),
    ("example.org/es/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def test_longest_matching_rule_applies_and_malformed_urls_are_classified(
    spark, tight_limits
):
    cases = MATCHED_URL_CASES + UNMATCHED_URL_CASES
    rows = [*enumerate(url for url, *_ in cases), *[(None, cases[0][0])] * 20]
    results = urls.classify_urls(
        make_table(spark, "pages", [(*row, None) for row in rows]), queries.URL_RULES
    ).collect()
    assert Counter(row.page_id for row in results) == Counter(
        page_id for page_id, _ in rows
    )
    for row in results:
        _, host, path, *expected_match = cases[row.page_id or 0]
        assert (row.host, row.path) == (host, path)
        assert [row.rule, row.verdict] in (
            [expected_match] if expected_match else [[None, "allow"], [None, "block"]]
        )


def test_scores_match_reference_witten_bell_model(spark):
    labelled_rows = [
        ("/".join(random_words(n, 2)) + "😀" * (n % 2), [*urls.VERDICTS, None][n % 3])
        for n in range(90)
    ]
    addresses_df = spark.createDataFrame(labelled_rows, "address string, label string")
    training_rows = addresses_df.filter(
        pmod(xxhash64("address"), lit(5)) != 0
    ).collect()

    def extract_ngrams(address):
        padded = f"\x02\x02\x02{address}\x03"
        return [(padded[pos - 3 : pos], padded[pos]) for pos in range(3, len(padded))]

    counts = defaultdict(Counter)
    for address, label in training_rows:
        for context, char in extract_ngrams(address):
            for start in range(4):
                counts[label, context[start:]][char] += 1

    def smoothed_prob(label, context, char):
        lower_order_prob = (
            smoothed_prob(label, context[1:], char) if context else 1 / 256
        )
        char_counts = counts[label, context]
        return (
            (char_counts[char] + len(char_counts) * lower_order_prob)
            / (char_counts.total() + len(char_counts))
            if char_counts.total() >= 2
            else lower_order_prob
        )

    for row in urls.score_addresses(
        addresses_df, urls.MarkovSettings(order=3)
    ).collect():
        log_ratios = [
            math.log(smoothed_prob("block", *ngram) / smoothed_prob("allow", *ngram))
            for ngram in extract_ngrams(row.address)
        ]
        assert row.score == pytest.approx(np.mean(log_ratios), abs=1e-5)


def test_models_generalise_rules_to_unseen_hosts(spark):
    topics = {"good": "library/science/history", "bad": "casino/bonus/jackpot"}
    hosts = [
        (f"{kind}.example" if n < 150 else f"site{n}.test", kind, n)
        for n in range(200)
        for kind in topics
    ]
    pages = [
        (
            int(kind == "bad"),
            f"https://{host}/{topics[kind]}/{random_words(n, 1)[0]}",
            None,
        )
        for host, kind, n in hosts
    ]
    rules = [
        urls.UrlRule("allow", "good.example"),
        urls.UrlRule("block", "bad.example"),
        urls.UrlRule("allow", "bad.example"),
    ]
    results = urls.classify_urls(make_table(spark, "pages", pages), rules).collect()
    assert sum(row.rule is None for row in results) == 100
    assert {(row.page_id, row.verdict) for row in results} == {
        (0, "allow"),
        (1, "block"),
    }


def test_calibration_recovers_sigmoid_parameters():
    scores = np.linspace(-2, 2, 41)
    blocked_counts = 10_000 / (1 + np.exp(-(3 * scores - 1)))
    assert urls.fit_sigmoid(
        scores, 10_000 - blocked_counts, blocked_counts
    ) == pytest.approx((3, -1), abs=0.01)


@pytest.mark.parametrize("rows", [[], [(1, "http://a.net/de/", None)]])
def test_allows_all_urls_without_training_data(spark, rows):
    classified_df = urls.classify_urls(make_table(spark, "pages", rows), [])
    assert in_order(classified_df.select("verdict", "block_probability").collect()) == [
        ("allow", None)
    ] * len(rows)
