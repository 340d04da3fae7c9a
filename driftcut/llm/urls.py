"""Rule-based URL filtering, with a fallback to character language models trained on the rule-labelled URLs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from driftcut.llm.expressions import ascii_lower
from driftcut.operators.skew import salted_join_by_counts
from driftcut.workspace import Scratch, store

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Control characters that mark the start and the end of an address.
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_STEPS = 2000


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class MarkovSettings:
    """Settings for the Markov models, which use contexts of up to ``order`` characters seen at least ``min_count`` times.

    One in ``calibration_folds`` labelled addresses is held out from training to calibrate the likelihood ratio.
    A URL is blocked if its calibrated block probability exceeds ``block_above``.
    """

    order: int = 4
    min_count: int = 2
    calibration_folds: int = 5
    block_above: float = 0.5


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the scheme-less ``address``, and the best matching ``rule`` and its ``label``."""
    url_pattern = r"(?s)://([^/?#]*)([^?#]*)(.*)"
    host, path, rest = (
        regexp_extract(expr("coalesce(url, '')"), url_pattern, group)
        for group in (1, 2, 3)
    )
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        rest.alias("rest"),
    )
    rule_matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW)
        )
    )
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed_urls.withColumn("best", best_match).selectExpr(
        "page_id",
        "host",
        "path",
        "concat(host, path, rest) AS address",
        "best[0] AS rule",
        "best[1] AS label",
    )


def _explode_ngrams(addresses: DataFrame, order: int) -> DataFrame:
    """Return one row per address character and end marker, with the n-gram ending there as ``gram``."""
    padded = concat(lit(_START * order), "address", lit(_END))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return addresses.select("number", "trains", explode(ngrams).alias("gram"))


def _join_lookup_table(
    exploded_df: DataFrame, lookup_df: DataFrame, join_key: str, count_column: str
) -> DataFrame:
    """Join with a shuffle hash hint: Spark estimates exploded rows from their small source and might broadcast them."""
    return salted_join_by_counts(
        exploded_df, lookup_df.hint("shuffle_hash"), [join_key], count_column
    )


def _compute_log_ratios(
    ngrams: DataFrame, settings: MarkovSettings, scratch: Scratch
) -> DataFrame:
    """Return each ``gram`` with its count (``uses``) and the block-to-allow ``log_ratio`` of its last character.

    Both models use Witten-Bell interpolation. Given a context seen n times and followed by t distinct
    characters, a character seen c times in that context has probability (c + t * p) / (n + t), where p is
    its probability in the next shorter context.
    """
    verdict_counts = (
        count_if(col("trains") == verdict).alias(verdict) for verdict in VERDICTS
    )
    ngram_counts = scratch.store(
        ngrams.groupBy("gram").agg(expr("count(1) AS uses"), *verdict_counts)
    )
    suffixes = ngram_counts.selectExpr(
        "*", f"explode(sequence(0, {settings.order})) AS depth"
    ).selectExpr("*", "right(gram, depth + 1) AS ending")
    suffix_counts = suffixes.groupBy("ending").agg(
        expr("count(1) AS grams"), *(F.sum(v).alias(v) for v in VERDICTS)
    )
    context_window = Window.partitionBy(expr("left(ending, length(ending) - 1)"))

    def interpolation_terms(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        distinct_chars = count_if(col(verdict) > 0).over(context_window)
        terms = array(
            col(verdict) / (total + distinct_chars),
            distinct_chars / (total + distinct_chars),
        )
        return (
            when(total >= max(settings.min_count, 1), terms)
            .otherwise(lit([0.0, 1.0]))
            .alias(verdict)
        )

    def probability(verdict: str) -> Column:
        return aggregate(
            col("steps")[verdict],
            lit(_UNSEEN_PROBABILITY),
            lambda acc, terms: terms[0] + terms[1] * acc,
        )

    suffix_terms = scratch.store(
        suffix_counts.select("ending", "grams", *map(interpolation_terms, VERDICTS))
    )
    return (
        _join_lookup_table(suffixes.drop(*VERDICTS), suffix_terms, "ending", "grams")
        .groupBy("gram", "uses")
        .agg(sort_array(collect_list(struct("depth", *VERDICTS))).alias("steps"))
        .select(
            "gram",
            "uses",
            log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio"),
        )
    )


def fit_sigmoid(
    scores: np.ndarray, allow_counts: np.ndarray, block_counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to the label counts per score and return the slope and intercept of the block log odds."""
    positives = block_counts.sum()
    negatives = allow_counts.sum()
    if not positives or not negatives:
        return 1.0, 0.0
    totals = allow_counts + block_counts
    targets = block_counts * (positives + 1) / (positives + 2) + allow_counts / (
        negatives + 2
    )
    design = np.column_stack([scores, np.ones_like(scores)])
    # A quarter of the weighted Gram matrix is an upper bound on the Hessian, so every step lowers the loss.
    inverse_hessian_bound = np.linalg.pinv(design.T @ (design * totals[:, None]) / 4)
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        coefficients += inverse_hessian_bound @ (
            design.T @ (targets - totals * (1 + np.tanh(design @ coefficients / 2)) / 2)
        )
    return float(coefficients[0]), float(coefficients[1])


def score_addresses(
    labelled_df: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> DataFrame:
    """Train on rows of ``address`` and ``label`` (a verdict or null), and score every distinct address.

    Returns ``address``, its row count ``rows``, its ``score`` (the per-character log-likelihood ratio
    of the block model to the allow model) and the calibrated ``block_probability``.
    Addresses are deduplicated, and labelled as blocked if any of their rows is. The probability is
    null unless the training data contains both verdicts.
    """
    is_held_out = pmod(xxhash64("address"), lit(settings.calibration_folds)) == 0
    with Scratch(labelled_df.sparkSession, "urls") as scratch:
        addresses = scratch.store(
            labelled_df.groupBy("address")
            .agg(expr("count(1) AS rows"), F.max("label").alias("label"))
            .withColumns(
                {
                    "number": monotonically_increasing_id(),
                    "trains": when(~is_held_out, col("label")),
                }
            )
        )
        ngrams = _explode_ngrams(addresses, settings.order)
        log_ratios = scratch.store(_compute_log_ratios(ngrams, settings, scratch))
        # Sum as decimal so the result does not depend on the order in which partial aggregates are merged.
        mean_log_ratio = expr(
            "double(sum(cast(log_ratio AS decimal(8, 5)))) / count(1) AS score"
        )
        scores = (
            _join_lookup_table(ngrams.drop("trains"), log_ratios, "gram", "uses")
            .groupBy("number")
            .agg(mean_log_ratio)
        )
        scored_df = scratch.store(addresses.join(scores, "number"))
        return store(
            scored_df.select("address", "rows", "score", _calibrated(scored_df)),
            "url-scores",
        )


def _calibrated(scored_df: DataFrame) -> Column:
    """Return the ``block_probability`` column, calibrated on the held-out addresses.

    Scores are logarithms of bounded ratios, so the collected histogram has at most a few thousand bins.
    """
    if scored_df.select(count_distinct("trains")).first()[0] < len(VERDICTS):
        return lit(None).cast("double").alias("block_probability")
    histogram = (
        scored_df.filter("label IS NOT NULL AND trains IS NULL")
        .groupBy(F.round("score", 2))
        .agg(*(count_if(col("label") == verdict) for verdict in VERDICTS))
    )
    slope, intercept = fit_sigmoid(
        *np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    return (1 / (1 + exp(-slope * col("score") - intercept))).alias("block_probability")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: MarkovSettings = MarkovSettings(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    Returns ``page_id``, ``host`` (ASCII-lowercased), ``path``, the longest matching ``rule`` or null,
    the ``verdict``, and the ``score`` and ``block_probability`` from ``score_addresses``. Rules label the
    training data and take precedence over the models; block rules win ties in length. The models classify
    unmatched URLs, and allow all of them unless the rules produced training examples of both verdicts.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated. Duplicate
    rows get the same verdict and count once in training. Ids are passed through, including nulls. Other
    columns are ignored, and empty input produces empty output.
    """
    labelled_df = apply_rules(pages, rules)
    scores = score_addresses(labelled_df, settings)
    predicted_verdict = when(
        col("block_probability") > settings.block_above, BLOCK
    ).otherwise(ALLOW)
    return salted_join_by_counts(labelled_df, scores, ["address"], "rows").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("label", predicted_verdict).alias("verdict"),
        "score",
        "block_probability",
    )
