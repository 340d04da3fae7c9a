"""A fastText-style classifier: averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftcut.llm.batches import (
    Words,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
)

SUBWORD_BYTES = (2, 3, 4)

# Length-based logit scaling is capped at this many subwords.
_FULL_EVIDENCE_SUBWORDS = 512

_EXCERPT_SIZES = (8, 16, 32, 64, 128)
_BATCH_SIZE = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, split evenly across up to ``max_languages``
    languages. A ``calibration_share`` fraction is held out to calibrate the scores and to find the
    lowest score threshold at which accepted predictions still reach ``target_precision``.

    Each document contributes at most ``example_subwords`` subwords, from words sampled across its text.
    If None, all are used, and the subwords of the whole sample must fit in the memory of one process.
    """

    max_examples: int = 8000
    max_languages: int = 500
    calibration_share: float = 0.2
    target_precision: float = 0.99
    buckets: int = 2**16
    dimensions: int = 16
    steps: int = 3000
    learning_rate: float = 0.2
    seed: int = 0
    example_subwords: int | None = 512


def subwords(vocabulary: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket ids of each word's byte n-grams, and the per-word offsets into them.

    Words are first reduced to their letters and wrapped in boundary markers.
    """
    letters = pc.replace_substring_regex(vocabulary, r"[^\pL\pM]+", "")
    marked_words = pc.if_else(
        pc.equal(letters, ""), "", pc.binary_join_element_wise("<", letters, ">", "")
    )
    sizes = pc.binary_length(marked_words).to_numpy()
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(marked_words)], marked_words), ""
    )[0].as_py()
    data = np.frombuffer(joined.encode() + bytes(max(SUBWORD_BYTES)), np.uint8)
    remaining_bytes = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
    hashes = np.column_stack(
        [
            window_hashes(data, n)[: len(remaining_bytes)].astype(np.uint32)
            for n in SUBWORD_BYTES
        ]
    )
    counts = sum(np.maximum(sizes - n + 1, 0) for n in SUBWORD_BYTES)
    return (hashes[remaining_bytes[:, None] >= SUBWORD_BYTES] % num_buckets).astype(
        np.intp
    ), sizes_to_offsets(counts)


def sample_examples(
    texts: pa.Array, seeds: np.ndarray, num_buckets: int, max_subwords: int | None
) -> list[np.ndarray]:
    """Shuffle each text's words and return up to ``max_subwords`` of their subwords (all if None)."""
    words = Words.of(pc.utf8_lower(texts))
    features, offsets = subwords(words.vocabulary, num_buckets)
    sizes, examples = np.diff(offsets), []
    for word_ids, seed in zip(np.split(words.ids, words.bounds[1:-1]), seeds):
        sampled_ids = np.random.default_rng(seed).permutation(
            word_ids[sizes[word_ids] > 0]
        )[:max_subwords]
        examples.append(
            features[
                concat_ranges(offsets[sampled_ids], sizes[sampled_ids])[:max_subwords]
            ].astype(np.int32)
        )
    return examples


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with length-dependent temperature scaling.

    Logits are scaled by ``sharpness * subword_count ** growth``, since longer texts provide more evidence.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0

    def _calibrated(self, logits: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        scale = (
            self.sharpness
            * np.clip(subword_counts, 1, _FULL_EVIDENCE_SUBWORDS) ** self.growth
        )
        return _softmax(logits * scale[:, None])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) probability matrix, computed from each text's mean subword embedding."""
        words = Words.of(pc.utf8_lower(texts))
        features, offsets = subwords(words.vocabulary, len(self.embeddings))
        word_ids = words.ids.astype(np.intp)
        counts = segment_sums(np.diff(offsets)[word_ids], words.bounds)
        sums = [
            segment_sums(
                segment_sums(dimension.take(features), offsets).take(word_ids),
                words.bounds,
            )
            for dimension in np.ascontiguousarray(self.embeddings.T)
        ]
        return self._calibrated(
            np.column_stack(sums) / np.maximum(counts, 1)[:, None] @ self.weights,
            counts,
        )

    def descend(
        self, examples: np.ndarray, labels: np.ndarray, learning_rate: float
    ) -> None:
        """Run one in-place SGD step on the cross-entropy loss of a minibatch, given as rows of subword ids."""
        hidden = self.embeddings[examples].mean(axis=1)
        errors = _softmax(hidden @ self.weights)
        errors[np.arange(len(labels)), labels] -= 1
        updates = np.repeat(
            errors @ self.weights.T * (-learning_rate / examples.shape[1]),
            examples.shape[1],
            axis=0,
        )
        flat_indices = examples.reshape(-1, 1) * hidden.shape[1] + np.arange(
            hidden.shape[1]
        )
        np.add.at(self.embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        np.subtract(
            self.weights,
            learning_rate / len(labels) * hidden.T @ errors,
            out=self.weights,
        )

    def calibrate(
        self, examples: list[np.ndarray], labels: np.ndarray, target_precision: float
    ) -> "LanguageModel":
        """Fit the logit scaling and rejection threshold on held-out examples, truncated to each excerpt size."""
        excerpts = [example[:size] for example in examples for size in _EXCERPT_SIZES]
        y_true = np.repeat(labels, len(_EXCERPT_SIZES))
        counts = np.array([len(excerpt) for excerpt in excerpts])
        logits = (
            np.array([self.embeddings[excerpt].mean(axis=0) for excerpt in excerpts])
            @ self.weights
        )

        def log_loss(model: LanguageModel) -> float:
            return -np.log(
                model._calibrated(logits, counts)[np.arange(len(y_true)), y_true] + 1e-9
            ).mean()

        param_grid = product(
            2.0 ** np.arange(-6, 2.1, 0.5), (0.0, 0.25, 0.5, 0.75, 1.0)
        )
        best_model = min(
            (
                replace(self, sharpness=sharpness, growth=growth)
                for sharpness, growth in param_grid
            ),
            key=log_loss,
        )
        probabilities = best_model._calibrated(logits, counts)
        order = np.argsort(-probabilities.max(axis=1), kind="stable")
        cumulative_correct = np.cumsum((probabilities.argmax(axis=1) == y_true)[order])
        valid_cutoffs = order[
            cumulative_correct >= target_precision * np.arange(1, len(order) + 1)
        ]
        return replace(
            best_model,
            min_score=(
                float(probabilities[valid_cutoffs[-1]].max())
                if len(valid_cutoffs)
                else 1.0
            ),
        )


def fit(
    examples: list[np.ndarray], languages: list[str], training: TrainingConfig
) -> LanguageModel:
    """Train on ``sample_examples`` output labelled by ``languages``. Variable-size excerpts simulate short texts."""
    rng = np.random.default_rng(training.seed)
    language_names, labels = np.unique(np.array(languages, object), return_inverse=True)
    model = LanguageModel(
        tuple(language_names),
        np.zeros((training.buckets, training.dimensions), np.float32),
        rng.normal(size=(training.dimensions, len(language_names))).astype(np.float32),
    )
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(language_names)):
        label_rows = np.flatnonzero(labels == label)
        is_holdout[label_rows[: int(len(label_rows) * training.calibration_share)]] = (
            True
        )
    features = np.concatenate(examples)
    train_rows = np.flatnonzero(~is_holdout)
    lengths = np.array([len(example) for example in examples])
    offsets = sizes_to_offsets(lengths)
    for step in range(training.steps):
        batch = rng.choice(train_rows, _BATCH_SIZE)
        excerpt_size = rng.choice(_EXCERPT_SIZES)
        positions = (
            rng.integers(lengths[batch, None]) + np.arange(excerpt_size)
        ) % lengths[batch, None]
        learning_rate = training.learning_rate * (1 - step / training.steps)
        model.descend(
            features[offsets[batch, None] + positions], labels[batch], learning_rate
        )
    if not is_holdout.any():
        return model
    return model.calibrate(
        [examples[row] for row in np.flatnonzero(is_holdout)],
        labels[is_holdout],
        training.target_precision,
    )
