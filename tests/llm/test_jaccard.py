"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest

from gaugeloom.llm.components import find_connected_components
from gaugeloom.llm.jaccard import (
    TILE_SIDE_SETTING,
    drop_near_copies,
    jaccard_join,
    near_copy_groups,
)
from tests.llm.support import (
    to_multiset,
    documents,
    replace_random_words,
    count_size_estimate_digits,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import session_settings


def brute_force_groups(rows, length, threshold):
    tokenized_texts = [split_words(text, r"[^\x20\x09-\x0D]+") for _, text in rows]
    shingle_sets = [
        {words[i : i + length] for i in range(max(len(words) - length + 1, 1)) if words}
        for words in tokenized_texts
    ]
    groups, min_similarity = list(range(len(rows))), Fraction(str(threshold))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [
            other_id
            for (other_id, _), other_group in zip(rows, groups)
            if other_group == group and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def test_edge_case_groups_match_brute_force(spark):
    rows = make_edge_case_documents()
    assert to_multiset(near_copy_groups(documents(spark, rows))) == to_multiset(
        brute_force_groups(rows, 5, 0.8)
    )


@pytest.mark.parametrize(("length", "threshold"), [(1, 0.7), (4, 0.85), (2, 1.0)])
def test_chains_dense_clusters_and_threshold_ties_match_brute_force(
    spark, length, threshold
):
    words = generate_text(1, 400, vocabulary=10**6).split()
    rng = random.Random(2)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 120, 6)]
    texts += [
        " ".join(words[250 : 250 + size])
        for size in (2, 3, 7, 10, 20, 23, 37, 43, 88, 103, 122)
    ]
    texts += [
        replace_random_words(
            replace_random_words(generate_text(3, 120), seed % 5, 2), seed, seed % 4
        )
        for seed in range(5, 70)
    ]
    texts += [
        " ".join(sorted(rng.sample("abcdefghijklmnopq", rng.randint(5, 9))))
        for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    with session_settings(spark, {TILE_SIDE_SETTING: "7"}):
        groups_df = near_copy_groups(documents(spark, rows), length, threshold)
    assert to_multiset(groups_df) == to_multiset(
        brute_force_groups(rows, length, threshold)
    )


def test_jaccard_join_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = [
        replace_random_words(generate_text(3, 60, vocabulary=10**6), seed, seed % 5)
        for seed in range(40)
    ]
    with session_settings(spark, {TILE_SIDE_SETTING: "7"}):
        digests_df, edges_df = jaccard_join(
            documents(spark, [*enumerate(texts), (None, None)]), words=1, threshold=0.85
        )
    text_by_digest = {
        bytes(digest): texts[doc_id] for doc_id, digest in digests_df.dropna().collect()
    }
    actual = [
        (*sorted([text_by_digest[bytes(left)], text_by_digest[bytes(right)]]), score)
        for left, right, score in edges_df.collect()
    ]
    word_sets = {text: set(text.split()) for text in sorted(texts)}
    pairs = [
        (a, b, len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b]))
        for a, b in combinations(word_sets, 2)
    ]
    assert to_multiset(actual) == to_multiset(pair for pair in pairs if pair[2] >= 0.85)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        *[(2, replace_random_words(text, 1, 1))] * 2,
        (None, text),
        (None, "alone"),
        (5, ""),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [rows[1], *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_copy_groups(documents(spark, [])).collect() == []


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(10, 110), 100)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (3, 2),
        (3, 1),
        (3, 2),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert to_multiset(components_df) == to_multiset(
        [(2, 1), (3, 1), *((node, 10) for node in range(11, 110))]
    )


def test_size_estimate_does_not_grow_with_chain_length(spark):
    chains = (
        spark.range(length).selectExpr("id + 1 AS high", "id AS low")
        for length in (4, 32)
    )
    short_chain_digits, long_chain_digits = (
        count_size_estimate_digits(find_connected_components(chain_df))
        for chain_df in chains
    )
    assert short_chain_digits == long_chain_digits < 20


def test_size_estimate_is_bounded_for_near_duplicate_chain(spark):
    words = generate_text(1, 300, vocabulary=10**6).split()
    rows = [(start, " ".join(words[start : start + 100])) for start in range(0, 60, 6)]
    groups_df = near_copy_groups(documents(spark, rows), words=4, threshold=0.85)
    assert to_multiset(groups_df) == to_multiset((start, 97, 0) for start, _ in rows)
    assert count_size_estimate_digits(groups_df) < 200


@pytest.mark.parametrize(
    ("operator", "result_rows"), [(near_copy_groups, 10), (drop_near_copies, 1)]
)
def test_does_not_broadcast_tables_that_scale_with_corpus(spark, operator, result_rows):
    words = generate_text(1, 300, vocabulary=10**6).split()
    docs_df = documents(
        spark,
        [(start, " ".join(words[start : start + 100])) for start in range(0, 60, 6)],
    )
    with patch.object(
        type(docs_df), "checkpoint", autospec=True, side_effect=type(docs_df).checkpoint
    ) as checkpoint_spy:
        result_df = operator(docs_df, words=4, threshold=0.85)
    assert len(result_df.collect()) == result_rows
    checkpointed_dfs = [call.args[0] for call in checkpoint_spy.call_args_list]
    assert checkpointed_dfs
    assert (
        sum(
            "BroadcastExchange" in get_physical_plan(df)
            for df in [*checkpointed_dfs, result_df]
        )
        == 0
    )
