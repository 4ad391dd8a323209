"""Tokenize documents with a given tokenizer and split them into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    rebatch_by_bytes,
    slice_by_text_bytes,
)
from gaugeloom.llm.documents import select_id_and_text

_BATCH_BYTES = 2**22
_ENCODE_BATCH_BYTES = 2**12
_MAX_CACHE_BYTES = 2**23
_EMPTY_TOKEN_IDS = pa.array([], pa.list_(pa.uint32()))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    longest: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the result into chunks of at most ``longest`` tokens.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only the driver needs to read. With ``by_word``, each distinct
    word is encoded once, which is several times faster; see :class:`CachedWordEncoder` for the tokenizers where this
    produces the same token IDs.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian uint32). Null or empty text yields one chunk containing only ``eos_id``. Duplicate rows yield
    duplicate chunks. Invalid UTF-8 bytes are decoded as the replacement character.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = (CachedWordEncoder if by_word else TextEncoder)(
            Tokenizer.from_str(tokenizer_broadcast.value)
        )
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // longest)
            doc_indices = lengths_to_parent_indices(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * longest
            lengths = np.minimum(doc_tokens[doc_indices] - starts, longest)
            position_columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
            }
            token_columns = {
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(position_columns | token_columns)

    sanitized_docs = select_id_and_text(docs).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return sanitized_docs.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        # Each task has one core, so extra threads would only add contention and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        encoded_batches = [_EMPTY_TOKEN_IDS]
        for batch_slice in slice_by_text_bytes(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            encoded_batches.append(
                pa.array(
                    [encoding.ids for encoding in encodings], _EMPTY_TOKEN_IDS.type
                )
            )
        return pa.concat_arrays(encoded_batches)


class CachedWordEncoder(TextEncoder):
    """Encodes each distinct word once and stores the result in a bounded cache.

    Intended for tokenizers that use an end-of-word suffix, drop whitespace, and split letters from punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                "This vocabulary does not mark the ends of words, so its texts must be encoded whole"
            )
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends_word[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.string())
        self._ids = _EMPTY_TOKEN_IDS

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # Splitting off punctuation greatly reduces the number of distinct words.
        spaced_texts = pc.replace_substring_regex(
            texts.cast(pa.string()), "([A-Za-z])([!#$%&*,.:;?])", r"\1 \2"
        )
        word_lists = pc.ascii_split_whitespace(spaced_texts)
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = self._words[:0], _EMPTY_TOKEN_IDS
        num_cached = len(self._words)
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[num_cached:])]
        )
        ids_per_word = self._ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words, non_alpha_ids = words.filter(is_alpha), super().encode(
            words.filter(~is_alpha)
        )
        encoded_batches = [
            self._encode_together(alpha_words[batch_slice])
            for batch_slice in slice_by_text_bytes(alpha_words, _ENCODE_BATCH_BYTES)
        ]
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays([*encoded_batches, non_alpha_ids]).take(indices)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one string to reduce overhead, then split the IDs at end-of-word tokens.

        Falls back to encoding words separately if any word produces multiple end-of-word tokens.
        """
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        (encoding,) = self._tokenizer.encode_batch_fast(
            joined.to_pylist(), add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.uint32)
        word_ends = np.flatnonzero(self._ends_word[token_ids]) + 1
        if len(word_ends) != len(words):
            return super().encode(words)
        return pa.ListArray.from_arrays(
            np.append(0, word_ends).astype(np.int32), token_ids
        )
