"""Tests for external-memory suffix sorting and substring deduplication."""

import hashlib
import heapq
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeloom.llm.blocks import BLOCK_BYTES_SETTING
from gaugeloom.llm.induced_sort import sorted_suffixes
from gaugeloom.llm.queries import repeated_passages
from gaugeloom.llm.repeats import remove_duplicate_substrings, trim_duplicate_substrings
from gaugeloom.llm.spill import PriorityQueue
from tests.llm.support import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    find_consecutive_runs,
    stored,
)
from tests.support import session_settings


def brute_force_remove_repeats(rows, length):
    """Remove duplicate substrings by tracking every substring of ``length`` bytes in corpus order."""
    seen = set()
    for (doc_id, text), copies in sorted(
        Counter(rows).items(), key=lambda row: (row[0][0] is None, row[0][0] or 0)
    ):
        data, removed_offsets = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_offsets.update(range(start, start + length))
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        yield from [
            (doc_id, len(data), find_consecutive_runs(removed_offsets), kept_bytes)
        ] * copies


@settings(deadline=None)
@given(
    st.permutations(range(300)),
    st.lists(st.integers(-40, 60), max_size=30),
    st.sampled_from([1, 16, 200]),
)
def test_priority_queue_matches_heapq(keys, steps, memory_items):
    queue, heap = PriorityQueue.backed_by_disk(memory_items), []
    for step in [*steps, *[-50] * 300]:
        if step >= 0:
            pushed, keys = [[key, -key] for key in keys[:step]], keys[step:]
            queue.push(np.array(pushed, np.int64).reshape(-1, 2))
            heap = sorted(heap + pushed)
        else:
            popped = queue.pop(-step).tolist()
            assert bool(popped) == bool(heap)
            assert popped == [heapq.heappop(heap) for _ in popped]
    assert not queue


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40),
    st.integers(1, 4),
    st.integers(1, 200),
    st.sampled_from([1, 5, 64, 2**19]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    symbols, repetitions, depth, memory_items
):
    text = bytes(symbols) * repetitions
    runs = sorted_suffixes(np.frombuffer(text, np.uint8), depth, memory_items)
    actual = [pair for run in runs for pair in zip(run.positions, run.common)]
    prefixes = sorted(
        (text[start : start + depth] for start in range(len(text))), reverse=True
    )
    assert sorted(start for start, _ in actual) == list(range(len(text)))
    assert [text[start : start + depth] for start, _ in actual] == prefixes
    adjacent_pairs = zip(prefixes, [b"", *prefixes])
    assert [lcp for _, lcp in actual] == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_sort_peak_memory_is_well_below_suffix_array_size():
    text = generate_text(1, 30_000, vocabulary=300).encode()
    tracemalloc.start()
    count, last_prefix = 0, b"\xff"
    for positions, _ in sorted_suffixes(
        np.frombuffer(text, np.uint8), 100, memory_items=2**12
    ):
        assert text[positions[0] : positions[0] + 100] <= last_prefix
        count = count + len(positions)
        last_prefix = text[positions[-1] : positions[-1] + 100]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text)
    assert peak_bytes < 16 * len(text) / 2


@pytest.mark.parametrize("length", [8, 100])
def test_edge_cases_match_brute_force(spark, length):
    # For short substrings, exclude the rows that are ordered by hash, since their order affects the result.
    rows = [
        row
        for row in make_edge_case_documents()
        if length == 100 or row[0] not in (None, 11)
    ]
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, rows), length)
    ) == to_multiset(brute_force_remove_repeats(rows, length))


@pytest.mark.parametrize("options", [{}, {"hot_anchor": 3}, {"memory_items": 2**12}])
def test_near_duplicates_and_shared_passages_match_brute_force(spark, options):
    base_text = generate_text(7, 150)
    passage = generate_text(8, 40)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id, doc_id % 6))
        for doc_id in range(30)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, 9)}<{n}{passage[:n]}{n}>{generate_text(n + 50, 9)}",
        )
        for n in range(90, 130)
    ]
    rows += [
        (300, "ab" * 51),
        (301, "c" * 100),
        (302, "d" * 101),
        (303, passage[150:210]),
        (304, passage[210:]),
    ]
    with session_settings(spark, {BLOCK_BYTES_SETTING: "3000"}):
        assert to_multiset(
            remove_duplicate_substrings(documents(spark, rows), **options)
        ) == to_multiset(brute_force_remove_repeats(rows, 100))


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    passage = generate_text(1, 30)
    deduplicated_rows = remove_duplicate_substrings(
        documents(spark, [(1, f"A{passage}"), (1, f"B{passage}")])
    ).collect()
    assert sorted(len(row.kept) for row in deduplicated_rows) == [1, len(passage) + 1]


def test_trimming_respects_utf8_character_boundaries(spark):
    passage = generate_text(1, 30)
    long_text = generate_text(2, 30_000)
    # The characters before the passage share their last UTF-8 byte; those after it share their first three bytes.
    changed = [
        (2, f"ĩ{passage}𝄢", "ĩ𝄢"),
        *[(3, passage, "")] * 2,
        (None, f"<{passage}|{passage}>", "<|>"),
    ]
    unchanged = [(1, f"é{passage}𝄞"), (3, long_text), (4, None), (5, "")]
    cases = changed + [(doc_id, text, text) for doc_id, text in unchanged]
    docs_df = documents(spark, [case[:2] for case in cases]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    trimmed_df = trim_duplicate_substrings(docs_df)
    assert trimmed_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, _, text in cases
    ]
    assert to_multiset(
        trimmed_df, "doc_id", "text", "n_chars", "variant"
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    assert trim_duplicate_substrings(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, small_plant):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(
            stored(small_plant), 100
        )
    ]
    assert any(row[2] for row in expected)
    assert to_multiset(repeated_passages(spark, small_plant)) == to_multiset(expected)
