"""End-to-end tests for the corpus pipeline with injected test cases. All texts and the secret are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeloom.llm.packing import assemble_sequences
from tests.llm.support import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)

LEAKED_TEXT = generate_text(50, 12)


def write_corpus(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumns(
        {
            "lang": F.when(F.col("doc_id") > 9, "en"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, [(1, LEAKED_TEXT), (None, None)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_changes_only_expected_documents(spark, tmp_path):
    injected_rows = [
        (100, generate_text(60, 200)),
        (101, replace_random_words(generate_text(60, 200), 1, 2)),
        (102, f"{generate_text(61, 50)} {LEAKED_TEXT}"),
    ]
    injected_rows += [
        (103, f"{generate_text(62, 50)} password=hunter22"),
        (104, "404 ... 404"),
    ]
    docs_df = write_corpus(spark, tmp_path, make_edge_case_documents() + injected_rows)
    expected_changed_ids = {
        "language_id": [5, 6, 7, None, 104],
        "near_duplicates": [None, 8, 9, 10, 2**63 - 1, 101],
        "decontamination": [102],
        "secret_scan": [103],
    }
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.schema == docs_df.schema
        assert to_multiset(
            row[:1]
            for row in (to_multiset(docs_df) - to_multiset(output_df)).elements()
        ) == to_multiset(zip(expected_changed_ids[name]))
        docs_df = output_df
    redacted_text = f"{generate_text(62, 50)} password=[REDACTED]"
    assert to_multiset(
        docs_df.filter("doc_id = 103"), "text", "n_chars"
    ) == to_multiset([(redacted_text, len(redacted_text))])
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert to_multiset(pieces_df.filter("start = 0"), "doc_id") == to_multiset(
        docs_df, "doc_id"
    )
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(
        pieces_df
    )
    sequences = dict(
        assemble_sequences(pieces_df, 2048).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[piece.sequence_id].startswith(piece.ids, 4 * piece.offset)
        for piece in pieces_df.collect()
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_null_input_returns_no_rows(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
