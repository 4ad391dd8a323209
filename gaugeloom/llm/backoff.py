"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007), implemented as a distributed join.

The model is never collected on a single node. N-grams of all orders are counted into a hash-partitioned table,
the documents' exploded n-grams are joined to it, and the word scores are summed per document.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.arrays import combine_hashes, concat_ranges
from gaugeloom.llm.blocks import partition_into_blocks, join_counts
from gaugeloom.llm.documents import select_id_and_text, repeat_rows
from gaugeloom.llm.words import NON_ALPHANUMERIC, WordHashes, split_words

_SCORE_SUMS_SCHEMA = "doc_id long, copies long, n_words long, n_backed_off long, n_unknown long, log10_score double"


class _NGrams(NamedTuple):
    """A block's n-grams, lowest order first. Each text adds its word count to the count of the empty n-gram."""

    block: pa.Table
    words: WordHashes
    keys: np.ndarray
    weights: np.ndarray


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    key_bits: int = 56,
) -> DataFrame:
    """Score each full text using n-gram counts from ``corpus``, or by default all *other* documents (leave-one-out).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word's score is the
    count of the longest known n-gram ending in it, divided by the count of that n-gram's context, multiplied by
    ``discount`` for each context word dropped. An unknown word backs off once more, to ``1 / (total words + 1)``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unknown``, ``log10_score`` (summed
    over the words) and ``perplexity``. Null texts and texts without words get zeros and a null perplexity. Duplicate
    rows are counted once and each receive the result. N-grams are keyed by ``key_bits`` bits of a hash: at the default,
    one in 70,000 of a trillion n-grams collides with another and shares its count.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "The order must be at least 1, and the discount above 0 and at most 1"
        )
    score_sums = join_counts(
        partition_into_blocks(select_id_and_text(docs)),
        partial(_extract_ngrams, order=order),
        partial(
            _sum_scores, order=order, discount=discount, without_own=corpus is None
        ),
        _SCORE_SUMS_SCHEMA,
        key_bits,
        None if corpus is None else partition_into_blocks(select_id_and_text(corpus)),
    )
    return repeat_rows(score_sums, "copies").withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _extract_ngrams(block: pa.Table, order: int) -> _NGrams:
    words = split_words(block["text"], NON_ALPHANUMERIC)
    grams = [
        words.grams_at(words.starts(length), length) for length in range(1, order + 1)
    ]
    keys = np.concatenate([np.zeros(len(block), np.uint64), *grams])
    weights = np.ones(len(keys), np.int32)
    weights[: len(block)] = words.counts
    return _NGrams(block, words, keys, weights)


def _sum_scores(
    grams: _NGrams, counts: np.ndarray, order: int, discount: float, without_own: bool
) -> pa.Table:
    words = grams.words
    doc_indices = grams.words.owners
    num_docs = len(grams.block)
    total_words = (counts[:num_docs] - without_own * words.counts)[doc_indices]

    # Higher-order matches overwrite lower-order ones. ``context_counts`` holds the (n-1)-gram count per start position.
    ratio = 1 / (total_words + 1)
    matched_order = np.zeros(len(doc_indices), np.int64)
    context_counts = total_words
    offset = num_docs
    for length in range(1, order + 1):
        starts = words.starts(length)
        ngram_slice = slice(offset, offset + len(starts))
        ngram_counts = counts[ngram_slice]
        offset = ngram_slice.stop
        if without_own:
            ngram_counts = ngram_counts - _count_within_texts(
                grams.keys[ngram_slice], doc_indices[starts]
            )
        is_match = (ngram_counts > 0) & (context_counts[starts] >= ngram_counts)
        last_positions = starts[is_match] + length - 1
        ratio[last_positions], matched_order[last_positions] = (
            ngram_counts[is_match] / context_counts[starts[is_match]],
            length,
        )
        context_counts[starts] = ngram_counts

    backoff_steps = np.minimum(concat_ranges(1, words.counts), order) - matched_order
    log_scores = np.log10(ratio) + backoff_steps * np.log10(discount)
    return pa.table(
        {
            "doc_id": grams.block["doc_id"],
            "copies": grams.block["copies"],
            "n_words": words.counts,
            "n_backed_off": np.bincount(
                doc_indices[backoff_steps > 0], minlength=num_docs
            ),
            "n_unknown": np.bincount(
                doc_indices[matched_order == 0], minlength=num_docs
            ),
            "log10_score": np.bincount(doc_indices, log_scores, num_docs).astype(float),
        }
    )


def _count_within_texts(keys: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(
        combine_hashes(keys, doc_indices.view(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse]
