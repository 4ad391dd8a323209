"""Tests for jump consistent hashing, slot assignment within shards, and shard storage."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gaugeloom.llm.queries import document_shards
from gaugeloom.llm.sharding import (
    append_shards,
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    read_shards,
    write_shards,
)
from tests.llm.support import to_multiset, documents, make_edge_case_documents, stored


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in shard_sizes for n in range(shard_sizes[shard])
    }


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    def scalar_jump_hash(key):
        shard, next_shard = -1, 0
        while next_shard < num_shards:
            shard = next_shard
            key = (key * 2862933555777941757 + 1) % 2**64
            next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == list(
        map(scalar_jump_hash, keys)
    )


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**64, 250_000, np.uint64)
    before = jump_hash(keys, 24)
    after = jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert np.allclose(np.bincount(after), 10_000, rtol=0.04)


def test_edge_cases_get_contiguous_slots_regardless_of_row_order(spark):
    rows = make_edge_case_documents() + [(None, str(i)) for i in range(50)]
    sharded_rows = assign_shards(documents(spark, rows), 3).collect()
    assert to_multiset((row.doc_id, row.text) for row in sharded_rows) == to_multiset(
        rows
    )
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_contiguous_slots(sharded_rows)
    assert to_multiset(
        assign_shards(documents(spark, rows[::-1]).repartition(7), 3)
    ) == to_multiset(sharded_rows)


def test_empty_input(spark, tmp_path):
    path = str(tmp_path / "shards")
    assert assign_shards(documents(spark, []), 24).collect() == []
    write_shards(documents(spark, []), path, 24)
    append_shards(spark, path, 24)
    assert to_multiset(
        read_shards(spark, path, 25), "doc_id", "text", "shard"
    ) == to_multiset([])


def test_append_shards_writes_only_reassigned_rows(spark, tmp_path):
    docs_df = documents(
        spark,
        make_edge_case_documents()
        + [(doc_id, str(doc_id)) for doc_id in range(100, 300)],
    )
    path = str(tmp_path / "shards")
    columns = ("doc_id", "text", "slot")

    def get_file_mtimes():
        return {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}

    write_shards(docs_df, path, 3)
    original_mtimes = get_file_mtimes()
    append_shards(spark, path, 3)
    assert original_mtimes.items() <= get_file_mtimes().items()
    assert (
        spark.read.parquet(path).count()
        == docs_df.count() + find_rows_to_reshard(docs_df, 3).count()
    )

    for _ in range(2):
        append_shards(spark, path, 4, added=2)
    for num_shards in (3, 4, 6):
        loaded_df = read_shards(spark, path, num_shards)
        assert to_multiset(loaded_df, *columns) == to_multiset(docs_df, *columns)
        assert to_multiset(loaded_df, "doc_id", "shard") == to_multiset(
            assign_shards(docs_df, num_shards), "doc_id", "shard"
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, path, 3)


def test_document_shards_query_is_consistent_with_resharding(spark, plant):
    sharded_rows = document_shards(spark, plant).collect()
    expected = {
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in stored(plant)
    }
    assert {row[:4] for row in sharded_rows} == expected
    assert {row.shard for row in sharded_rows} == set(range(24))
    assert_contiguous_slots(sharded_rows)
    moves_df = find_rows_to_reshard(
        spark.read.parquet(f"{plant}/documents.parquet"), 24
    )
    expected_moves = [
        (row.doc_id, row.shard, 24)
        for row in sharded_rows
        if row.grown_shard != row.shard
    ]
    assert to_multiset(moves_df, "doc_id", "shard", "grown_shard") == to_multiset(
        expected_moves
    )
