"""Tokenize documents and split them into chunks of token ids."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from driftcut.llm.batches import (
    Words,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    segment_sums,
    slice_batches,
)

SEQUENCE_TOKENS = 4096

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WORDS_PER_CALL = 128
_WORD_DELIMITER = "\x01"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer for Arrow batches. If it discards whitespace, each distinct word in a batch is encoded only once."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = f" It's  a\ttest,\n\n42 {_WORD_DELIMITER} \vZürich.\r\f"
        probe_ids, self._divider, *ids_per_word = self._encode(
            [probe, _WORD_DELIMITER, *probe.split()]
        ).to_pylist()
        self._drops_space = (
            probe_ids == list(chain(*ids_per_word)) and len(self._divider) == 1
        )

    def _encode(self, texts: Iterable[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings],
            pa.list_(pa.uint32()),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many delimiter-terminated words per call, or one per call if any word contains the delimiter."""
        if pc.any(pc.match_substring(words, _WORD_DELIMITER)).as_py():
            return self._encode(words.to_pylist())
        groups = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        delimited_texts = (
            f" {_WORD_DELIMITER} ".join([*group.to_numpy(zero_copy_only=False), ""])
            for group in groups
        )
        ids = self._encode(delimited_texts).flatten().to_numpy()
        is_delimiter = ids == self._divider[0]
        token_counts = np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        return to_list_array(ids[~is_delimiter], sizes_to_offsets(token_counts))

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each slice of ``batch`` with its flattened token ids and the token count per text."""
        if not self._drops_space:
            for batch_slice in slice_batches([batch]):
                encoded = self._encode(batch_slice["text"].to_pylist())
                yield batch_slice, encoded.flatten().to_numpy(), pc.list_value_length(
                    encoded
                ).to_numpy()
            return
        words = Words.of(batch["text"])
        ids_per_word = self._encode_words(words.vocabulary)
        row_offset = 0
        for batch_slice in slice_batches([batch]):
            bounds = words.bounds[row_offset : row_offset + batch_slice.num_rows + 1]
            encoded = ids_per_word.take(words.ids[bounds[0] : bounds[-1]])
            token_counts = segment_sums(
                pc.list_value_length(encoded).to_numpy(), bounds - bounds[0]
            )
            yield batch_slice, encoded.flatten().to_numpy(), token_counts
            row_offset += batch_slice.num_rows


def _encode_and_split(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    max_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    for batch_slice, ids, token_counts in chain.from_iterable(
        map(encoder.encode, batches)
    ):
        ids, token_counts = (
            np.insert(ids, np.cumsum(token_counts), end_id).astype(ID_TYPE),
            token_counts.astype(np.int64) + 1,
        )
        piece_counts = -(-token_counts // max_tokens)
        row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(token_counts), piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * max_tokens, max_tokens
        )
        yield pa.record_batch(
            {
                "doc_id": batch_slice["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": lengths,
                "ids": [
                    piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
                ],
            }
        )


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id``, and split into pieces of at most ``max_tokens``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    its ``length``, and its ``ids`` as ``ID_TYPE`` bytes. Only a document's last piece can be shorter than
    ``max_tokens``. The tokenizer file is read on the driver and broadcast to the executors.

    Null or empty text yields one piece containing only ``end_id``. Each row is treated as a separate
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return texts.mapInArrow(
        partial(
            _encode_and_split,
            definition=definition,
            end_id=end_id,
            max_tokens=max_tokens,
        ),
        _PIECE_SCHEMA,
    )
