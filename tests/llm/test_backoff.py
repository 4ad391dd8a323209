"""Test Stupid Backoff scores against an in-memory reference model."""

import math
from collections import Counter

import pytest

from gaugeloom.llm.backoff import compute_backoff_scores
from gaugeloom.llm.blocks import BLOCK_BYTES_SETTING, FAN_OUT_BITS_SETTING
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, session_settings, collect_tuples


def count_ngrams(text, order):
    words = split_words(text)
    return Counter(
        words[i : i + n]
        for n in range(order + 1)
        for i in range(len(words) - max(n, 1) + 1)
    )


def scored(doc_id, text, counts, order):
    words = split_words(text)
    log_score = 0.0
    backoff_count = 0
    oov_count = 0
    for end in range(1, len(words) + 1):
        ngram, steps = words[max(end - order, 0) : end], 0
        while ngram and not counts[ngram]:
            ngram, steps = ngram[1:], steps + 1
        log_score += math.log10(
            0.4**steps
            * (counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1))
        )
        backoff_count = backoff_count + (steps > 0)
        oov_count = oov_count + (not ngram)
    return (
        doc_id,
        len(words),
        backoff_count,
        oov_count,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


@pytest.mark.parametrize(
    ("order", "fan_out_bits"), [(1, "13"), (3, "13"), (3, "3"), (5, "2")]
)
def test_leave_one_out_scores_match_reference(spark, order, fan_out_bits):
    rows = make_edge_case_documents() + [
        (100 + seed, generate_text(seed, 5 * seed, vocabulary=8)) for seed in range(12)
    ]
    counts = Counter()
    for _, text in set(rows):
        counts.update(count_ngrams(text, order))
    expected = [
        scored(doc_id, text, counts - count_ngrams(text, order), order)
        for doc_id, text in rows
    ]
    with session_settings(
        spark, {BLOCK_BYTES_SETTING: "10000", FAN_OUT_BITS_SETTING: fan_out_bits}
    ):
        assert_same_rows(
            collect_tuples(compute_backoff_scores(documents(spark, rows), order=order)),
            expected,
        )


@pytest.mark.parametrize(
    "corpus", [[], [(1, generate_text(1, 400, vocabulary=9)), (2, None), (3, "w1x")]]
)
def test_scores_documents_against_separate_corpus(spark, corpus):
    rows = [(seed, generate_text(seed, 30, vocabulary=12)) for seed in range(8)]
    counts = sum((count_ngrams(text, 3) for _, text in corpus), Counter())
    with session_settings(spark, {FAN_OUT_BITS_SETTING: "2"}):
        scores_df = compute_backoff_scores(
            documents(spark, rows), documents(spark, corpus)
        )
    assert_same_rows(
        collect_tuples(scores_df), [scored(*row, counts, 3) for row in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_backoff_scores(documents(spark, [])).collect() == []
