"""Language identification: train on a bounded sample of labelled texts, then run distributed inference."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, pmod, xxhash64

from driftcut.llm.batches import slice_batches
from driftcut.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    sample_examples,
    fit,
)
from driftcut.workspace import materialize_with_metrics

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SAMPLE_HASH_RANGE = 2**40
_SLICE_BYTES = 2**20


def _extract_examples(
    batches: Iterable[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        examples = sample_examples(
            batch["text"],
            batch["lot"].to_numpy(),
            training.buckets,
            training.example_subwords,
        )
        yield batch.select(["lang", "lot"]).append_column(
            "subwords", pa.array(examples, pa.list_(pa.int32()))
        )


def train_language_model(
    labelled_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel | None:
    """Train a model on ``text`` and ``lang``. Return None if no row has both a language and a letter.

    Rows are sampled by a hash of the text, so the model does not depend on ids, row order or
    partitioning. Duplicate texts count once per language.
    """
    valid_df = labelled_df.selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    ).filter(isnotnull("lang") & col("text").rlike(_LETTER_PATTERN))
    language_counts, metrics = materialize_with_metrics(
        valid_df.groupBy("lang").count(), languages="count(1)"
    )
    if metrics["languages"] > training.max_languages:
        raise ValueError(
            f"{metrics['languages']} languages are more than the {training.max_languages} expected"
        )
    examples_per_language = training.max_examples / max(metrics["languages"], 1)
    sample = (
        valid_df.join(broadcast(language_counts), "lang")
        .withColumn(
            "lot", pmod(xxhash64("text", lit(training.seed)), lit(_SAMPLE_HASH_RANGE))
        )
        .filter(
            col("lot") < lit(examples_per_language * _SAMPLE_HASH_RANGE) / col("count")
        )
        .mapInArrow(
            partial(_extract_examples, training=training),
            "lang string, lot bigint, subwords array<int>",
        )
        .filter("size(subwords) > 0")
        .distinct()
        .orderBy("lot", "lang")
        .limit(training.max_examples)
        .toArrow()
    )
    if not sample.num_rows:
        return None
    return fit(
        list(sample["subwords"].to_numpy()), sample["lang"].to_pylist(), training
    )


def _predict_batches(
    batches: Iterable[pa.RecordBatch], fields: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = LanguageModel(**fields.value)
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        probabilities = model.probabilities(batch["text"])
        has_letter = pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
        predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
                "score": pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
                "accepted": pc.and_(
                    has_letter, probabilities.max(axis=1) >= model.min_score
                ),
            }
        )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its calibrated ``score`` and an ``accepted`` flag for each row.

    Predictions use the full ``text`` and nothing else. A prediction below the model's threshold is
    returned but not accepted, and ties are broken by language name. Texts that are null or contain no
    letters get ``und`` with score 0, as do all texts when ``model`` is None. Null and duplicate ids are
    passed through. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    if model is None:
        return texts.selectExpr(
            "doc_id",
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            "false AS accepted",
        )
    # Broadcast only the fields: broadcasts pickle classes by reference, and executors may not have this package.
    predict = partial(
        _predict_batches, fields=docs.sparkSession.sparkContext.broadcast(vars(model))
    )
    return texts.mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, accepted boolean"
    )
