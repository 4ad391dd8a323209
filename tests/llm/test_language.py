"""Test cross-parsing against naive substring search, and language identification on held-out documents."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeloom.llm.language import (
    identify_languages,
    filter_identified_languages,
    train_language_model,
)
from gaugeloom.llm.queries import document_languages
from gaugeloom.llm.suffix_automaton import (
    count_phrases,
    parsing_table,
    build_suffix_automaton,
)
from tests.llm.support import to_multiset, documents, make_edge_case_documents, stored

# Synthetic training data.
LABELLED = [
    ("en", "the quick brown fox jumps over the lazy dog while the other dogs watch"),
    (
        "de",
        "der schnelle braune Fuchs springt über den faulen Hund während die anderen zusehen",
    ),
    (None, "no label"),
    ("fr", None),
    ("es", "1234"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(LABELLED, "lang string, text string")
    )


@given(
    st.lists(st.integers(1, 3), max_size=60).map(bytes),
    st.lists(st.integers(0, 4), max_size=60).map(bytes),
)
def test_suffix_automaton_finds_longest_matches(sample, text):
    remaining, phrase_count = text.replace(b"\0", b""), 0
    while remaining:
        match_length = max(
            size for size in range(len(remaining) + 1) if remaining[:size] in sample
        )
        remaining, phrase_count = remaining[max(match_length, 1) :], phrase_count + 1
    table = parsing_table(build_suffix_automaton(sample), symbols=5, skipped=0)
    assert count_phrases(table, np.frombuffer(text, np.uint8).reshape(-1, 1)) == [
        phrase_count
    ]


def test_prediction_uses_full_text(spark, model):
    rows = [
        (1, "THE LAZY FOX!"),
        (2, "über den Hund"),
        (3, "the lazy dog " * 500 + "den faulen Hund " * 20_000),
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert to_multiset(predictions_df, "doc_id", "lang_pred") == to_multiset(
        [(1, "en"), (2, "de"), (3, "de")]
    )
    assert all(0.9 < row.score <= 1 for row in predictions_df.collect())


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_documents(), (20, "12 + 3 = 15"), (21, "中文")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert to_multiset((row.doc_id, row.text) for row in predictions) == to_multiset(
        rows
    )
    for row in predictions:
        assert row.lang_pred in (
            ("de", "en") if any(map(str.isalpha, row.text or "")) else ("und",)
        )
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_filters_out_unknown_scripts_and_texts_without_letters(spark, model):
    docs_df = documents(
        spark,
        [(1, "the brown dog"), (2, "这是中文 " * 50 + "the dog"), (3, "42"), (4, None)],
    )
    filtered_df = filter_identified_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "score") == to_multiset([(1, "extra")])


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(
        documents(spark, []).withColumn("lang", F.lit("en"))
    )
    assert to_multiset(
        identify_languages(documents(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == to_multiset([("und", 0)])
    assert identify_languages(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_ignores_duplicates_and_row_order(spark, plant):
    docs_df = spark.read.parquet(f"{plant}/documents.parquet")
    baseline_model, model_with_duplicates = (
        train_language_model(df, 10, 50)
        for df in (docs_df, docs_df.union(docs_df).repartition(5))
    )
    assert [automaton.target.tolist() for automaton in baseline_model.automata] == [
        automaton.target.tolist() for automaton in model_with_duplicates.automata
    ]
    # Each excerpt is padded with two spaces, and an accented letter takes two bytes.
    assert max(2**baseline_model.phrase_bits) <= 10 * (2 * 50 + 2)


def test_held_out_accuracy(spark, plant):
    labels = dict(stored(plant, columns=["doc_id", "lang"]))
    predictions = document_languages(spark, plant).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
