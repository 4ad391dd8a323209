"""Bin packing of token chunks into training sequences by multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeloom.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from gaugeloom.llm.documents import nest_rows, row_hash, unnest_rows, text_or_empty
from gaugeloom.operators.skew import find_hot_keys
from gaugeloom.sources.workspace import materialise

# A rough estimate, used only to choose the number of groups.
_BYTES_PER_TOKEN = 4


def partition_by_differencing(
    lengths: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition chunks into at most ``num_bins`` bins of near-equal load; return each bin's load and chunk indices.

    Every chunk starts as its own partial partition. The two with the largest difference between their maximum and
    minimum load are merged, pairing the fullest bins of one with the emptiest of the other, until one partition is
    left. A partition is a heap of its non-empty bins, so the cost of a merge scales with the smaller of the two.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, left), (_, _, right_max_load, right) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        smaller, larger = sorted((left, right), key=len)
        smaller.sort(reverse=True)
        num_empty = num_bins - len(larger)
        merged = smaller[:num_empty]
        for load, indices in smaller[num_empty:]:
            min_load, min_bin_indices = heapq.heappop(larger)
            merged.append((min_load + load, min_bin_indices + indices))
        for merged_bin in merged:
            heapq.heappush(larger, merged_bin)
        max_load = max(max_load, right_max_load, max(merged)[0])
        min_load = larger[0][0] if len(larger) == num_bins else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, larger))
    return partitions[0][3] if partitions else []


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack chunks into bins of at most ``capacity`` each and return the chunk indices of each bin.

    Differencing starts with the fewest bins that the total length allows. Chunks from bins that exceed the capacity
    are then repacked into a larger number of bins.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} does not fit a window of {capacity}"
        )
    packed_bins: list[list[int]] = []
    pending, num_overfull = list(range(len(lengths))), 0
    while pending:
        pending_lengths = [lengths[index] for index in pending]
        num_bins = max(num_overfull + 1, math.ceil(sum(pending_lengths) / capacity))
        bins = [
            (load, [pending[pos] for pos in positions])
            for load, positions in partition_by_differencing(pending_lengths, num_bins)
        ]
        packed_bins += [indices for load, indices in bins if load <= capacity]
        pending = [
            index for load, indices in bins if load > capacity for index in indices
        ]
        num_overfull = sum(load > capacity for load, _ in bins)
    return packed_bins


def pack_pieces(
    chunks: DataFrame, capacity: int, group_pieces: int = 2048
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have a ``length`` of at most ``capacity``; null counts as 0.

    Chunks in a sequence are contiguous from offset 0. They are bucketed by a hash of the whole row into groups of about
    ``group_pieces``, which are packed in parallel, so the result does not depend on input order or partitioning.
    Duplicate rows are each packed. Sequence ids are unique but not consecutive.
    """
    hashed = materialise(_add_length_and_hash(chunks))
    bucket_key = F.col("draw")
    if hot_keys := find_hot_keys(hashed, ["draw"]):
        # Salt hot keys by position in the materialised table, the only thing that distinguishes duplicate rows.
        bucket_key = F.when(
            hot_keys.condition, F.xxhash64(F.monotonically_increasing_id())
        ).otherwise(bucket_key)
    return _pack_groups(
        hashed.withColumn(
            "group", F.pmod(bucket_key, hashed.count() // group_pieces + 1)
        ),
        capacity,
    )


def pack_documents(
    docs: DataFrame,
    chunk_fn: Callable[[DataFrame], DataFrame],
    capacity: int,
    group_pieces: int = 512,
) -> DataFrame:
    """Pack the output of ``chunk_fn(docs)`` like :func:`pack_pieces`, shuffling token ids without materialising them.

    A task holds the token ids of a whole group, so groups are small. The group count is estimated from the text size in
    bytes, treating null as empty. Chunks are materialised only if a ``doc_id`` is a hot key, since its rows may be
    duplicates that need salting.
    """
    if find_hot_keys(docs, ["doc_id"]):
        return pack_pieces(chunk_fn(docs), capacity, group_pieces)
    estimated_chunks = docs.agg(
        F.sum(
            F.floor(F.octet_length(text_or_empty()) / (_BYTES_PER_TOKEN * capacity)) + 1
        )
    ).first()[0]
    num_groups = (estimated_chunks or 0) // group_pieces + 1
    return _pack_groups(
        _add_length_and_hash(chunk_fn(docs)).withColumn(
            "group", F.pmod("draw", num_groups)
        ),
        capacity,
    )


def _add_length_and_hash(chunks: DataFrame) -> DataFrame:
    return nest_rows(
        chunks, length=F.coalesce("length", F.lit(0)).cast("long")
    ).withColumn("draw", row_hash())


def _pack_groups(grouped: DataFrame, capacity: int) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        bins = pack_windows(group["length"].to_pylist(), capacity)
        ordered = group.take(np.concatenate(bins))
        bin_sizes = np.array([len(indices) for indices in bins])
        group_offsets = lengths_to_offsets(ordered["length"].to_numpy())[:-1]
        bin_indices = lengths_to_parent_indices(bin_sizes)
        sequence_ids = (ordered["group"].to_numpy() << 24) + bin_indices
        offsets = (
            group_offsets - group_offsets[lengths_to_offsets(bin_sizes)[bin_indices]]
        )
        return pa.table(
            {"row": ordered["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([grouped.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = grouped.groupBy("group").applyInArrow(pack_group, schema)
    return unnest_rows(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Aggregate packed chunks into one row per sequence: ``sequence_id``, ``length``, ``pieces`` and padded ``ids``.

    ``pieces`` lists each chunk's ``offset``, ``doc_id`` and ``start``, which attention masks need. A sequence is padded
    to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("parts")
    )
    length = F.col("length")
    padded_bytes = 4 * F.when(F.bit_count(length) == 1, length).otherwise(
        capacity
    ).cast("int")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        F.rpad(token_ids, padded_bytes, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )
