"""Tests for language identification, using synthetic languages."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from driftcut.llm import language, queries
from driftcut.llm.language_model import TrainingConfig, subwords
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    run_sql,
    make_table,
)

SYLLABLES = {
    "aa": "ka lo mi ta ne so",
    "bb": "brü sch ung ta ne ach",
    "cc": "да ни ко ла ве ро",
}
SMALL_TRAINING_CONFIG = TrainingConfig(max_examples=150, steps=600, buckets=2**12)


def generate_text(lang: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(lang, n, 40), lang, None, None)
        for n in range(200)
        for lang in SYLLABLES
    ]
    rows += [
        (None, None, "dd", None, None),
        (1, "123 !", "ee", None, None),
        (2, "words", None, None, None),
        rows[0],
    ]
    return make_table(spark, "documents", rows)


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_model(labelled, SMALL_TRAINING_CONFIG)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in run_sql(sample_dir, "FROM documents")
    }
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )


def test_training_does_not_depend_on_partitioning(labelled, model):
    assert model.languages == tuple(SYLLABLES)
    assert np.array_equal(
        language.train_language_model(
            labelled.repartition(5), SMALL_TRAINING_CONFIG
        ).embeddings,
        model.embeddings,
    )


def test_subword_limit_per_example_can_be_set_or_disabled(spark):
    texts = {lang: generate_text(lang, 1, 2000) for lang in SYLLABLES}
    long_docs_df = make_table(
        spark,
        "documents",
        [(1, body, lang, None, None) for lang, body in texts.items()],
    )

    def get_trained_buckets(max_subwords: int | None) -> set[int]:
        embeddings = language.train_language_model(
            long_docs_df, replace(SMALL_TRAINING_CONFIG, example_subwords=max_subwords)
        ).embeddings
        return set(np.flatnonzero(embeddings.any(axis=1)))

    assert 0 < len(get_trained_buckets(20)) <= 20 * len(texts)
    assert get_trained_buckets(None) == set(
        subwords(
            pa.array(" ".join(texts.values()).split()), SMALL_TRAINING_CONFIG.buckets
        )[0]
    )


def test_prediction_is_softmax_of_mean_embedding(model):
    words = ["ta", "ne", "ta", "kata", "tasch"]
    features, _ = subwords(pa.array(words), SMALL_TRAINING_CONFIG.buckets)
    logits = model.embeddings[features].mean(axis=0) @ model.weights
    exp_logits = np.exp(logits * model.sharpness * len(features) ** model.growth)
    assert model.probabilities(pa.array(["Ta, ne 12 ta\nKATA tasch!"]))[
        0
    ] == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-4)


def test_short_text_scores_are_calibrated(model):
    langs = list(SYLLABLES) * 1000
    probabilities = model.probabilities(
        pa.array(
            [generate_text(lang, 1000 + n, 1 + n % 2) for n, lang in enumerate(langs)]
        )
    )
    is_correct = np.array(model.languages)[probabilities.argmax(axis=1)] == langs
    assert abs(probabilities.max(axis=1).mean() - is_correct.mean()) < 0.04


def test_classifies_full_text_and_rejects_low_confidence_predictions(spark, model):
    rows = [
        (1, f"{generate_text('aa', 1, 3000)} {generate_text('bb', 2, 30_000)}"),
        (2, "δεν ξέρω"),
        (3, "12 -- 😀"),
        *make_edge_case_rows(),
    ]
    predictions = language.identify_languages(documents(spark, rows), model).collect()
    assert in_order([row.doc_id] for row in predictions) == in_order(
        row[:1] for row in rows
    )
    by_id = {row.doc_id: row for row in predictions}
    assert (by_id[1].lang_pred, by_id[1].accepted) == ("bb", True)
    assert by_id[2].lang_pred in SYLLABLES and not by_id[2].accepted
    assert {by_id[doc_id][1:] for doc_id in (3, 900, 901, 902)} == {("und", 0.0, False)}


def test_handles_empty_tables(spark, model):
    assert language.identify_languages(documents(spark, []), model).collect() == []
    untrained_model = language.train_language_model(documents(spark, []))
    assert in_order(
        language.identify_languages(
            documents(spark, [(1, "text")]), untrained_model
        ).collect()
    ) == [(1, "und", 0.0, False)]


def test_raises_when_max_languages_is_exceeded(labelled):
    with pytest.raises(ValueError, match="3 languages"):
        language.train_language_model(labelled, TrainingConfig(max_languages=2))
