"""Tests for Karmarkar-Karp partitioning and the round trip between documents and packed sequences."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeloom.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    pack_windows,
    pack_documents,
    pack_pieces,
)
from gaugeloom.llm.queries import VOCABULARY, packed_documents, training_pieces
from gaugeloom.llm.tokens import (
    CachedWordEncoder,
    tokenize_and_chunk,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    stored,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return CachedWordEncoder(tokenizer)


def split_into_token_chunks(rows, tokenizer, longest):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield from (
            (doc_id, start, ids[start : start + longest], len(ids))
            for start in range(0, len(ids), longest)
        )


def get_contiguous_lengths(packed_rows):
    sequence_lengths = {}
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    return list(sequence_lengths.values())


def test_differencing_balances_partition_loads():
    # Greedily assigning the longest piece to the least loaded window would give 17 and 13.
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]


@given(st.lists(st.integers(0, 50), max_size=80))
def test_pack_windows_assigns_each_piece_once_within_capacity(lengths):
    windows = pack_windows(lengths, 50)
    assert sorted(piece for window in windows for piece in window) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[piece] for piece in window) <= 50 for window in windows)


def test_pack_windows_adds_windows_and_rejects_oversized_pieces():
    assert len(pack_windows([6] * 10, 10)) == 10
    with pytest.raises(ValueError, match="does not fit"):
        pack_windows([11], 10)


_EDGE_CASE_FRAGMENTS = [
    *"aZ9.,!#?' \n\t\x1c\xa0́İΣ中",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, word_encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_packed_sequences_round_trip(spark, as_if_huge, name):
    rows = make_edge_case_documents() + [(1, "again")] * 60
    tokenizer_path = resolve_tokenizer_path(name)
    pieces_df = tokenize_and_chunk(
        documents(spark, rows), tokenizer_path, 1, 100, by_word=name == VOCABULARY
    )
    unpacked = []
    for sequence in assemble_sequences(
        pack_pieces(pieces_df, 100, group_pieces=300), 100, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        ends = [p.offset for p in sequence.pieces[1:]]
        assert ids[sequence.length :] == (
            [] if sequence.length.bit_count() == 1 else [7] * (100 - sequence.length)
        )
        for piece, end in zip(sequence.pieces, [*ends, sequence.length]):
            unpacked.append((piece.doc_id, piece.start, ids[piece.offset : end]))
    assert to_multiset(unpacked) == to_multiset(
        piece[:3]
        for piece in split_into_token_chunks(
            rows, Tokenizer.from_file(tokenizer_path), 100
        )
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = documents(
        spark, [(None, None), *((n, "x") for n in range(200))]
    ).selectExpr("*", "doc_id % 17 AS length")
    single_partition, multi_partition = (
        to_multiset(
            pack_pieces(pieces_df.repartition(num_partitions), 32, group_pieces=50)
        )
        for num_partitions in (1, 5)
    )
    assert single_partition == multi_partition
    assert single_partition.total() == 201


@pytest.mark.parametrize("copies", [2, 60])
def test_materializes_before_packing_only_with_many_duplicates(
    spark, as_if_huge, tokenizer, copies
):
    rows = make_edge_case_documents() + [(1, "again")] * copies
    packed_df = pack_documents(
        documents(spark, rows), training_pieces, 2048, group_pieces=8
    )
    assert ("MapInArrow" in get_physical_plan(packed_df)) == (copies == 2)
    packed_rows = packed_df.collect()
    unpacked = (
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist(), row.doc_tokens)
        for row in packed_rows
    )
    assert to_multiset(unpacked) == to_multiset(
        split_into_token_chunks(rows, tokenizer, 2048)
    )
    assert max(get_contiguous_lengths(packed_rows)) <= 2048
    assert len({row.sequence_id for row in packed_rows if row.doc_id == 1}) > copies / 8


def test_packing_supports_map_and_variant_columns(spark):
    pieces_df = spark.range(4).selectExpr(
        "8 AS length", "map('number', id) AS tags", "parse_json('[1]') AS notes"
    )
    packed_df = pack_pieces(pieces_df, 16)
    assert to_multiset(packed_df, "tags.number") == to_multiset(zip(range(4)))
    assert to_multiset(packed_df, "offset") == to_multiset(zip([0, 0, 8, 8]))


@pytest.mark.parametrize("by_word", [False, True])
def test_invalid_utf8_is_tokenized_as_replacement_characters(spark, tokenizer, by_word):
    # The malformed text is synthetic test data.
    invalid_utf8 = b"caf\xe9 au lait \xff\xc3"
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", f"CAST(X'{invalid_utf8.hex()}' AS string) AS text"
    )
    (piece,) = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(VOCABULARY), 1, 100, by_word
    ).collect()
    ((_, _, expected, _),) = split_into_token_chunks(
        [(0, invalid_utf8.decode(errors="replace"))], tokenizer, 100
    )
    assert np.frombuffer(piece.ids, "<u4").tolist() == expected


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(
                documents(spark, []), resolve_tokenizer_path(VOCABULARY), 1, 8
            ),
            8,
        ).collect()
        == []
    )


def test_packed_documents_query_keeps_all_tokens_with_little_padding(
    spark, plant, tokenizer
):
    packed_rows = packed_documents(spark, plant).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), doc_tokens)
        for doc_id, start, ids, doc_tokens in split_into_token_chunks(
            stored(plant), tokenizer, 2048
        )
    )
    assert max(get_contiguous_lengths(packed_rows)) <= 2048
    assert np.mean(get_contiguous_lengths(packed_rows)) > 0.98 * 2048
