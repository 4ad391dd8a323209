"""Exact substring deduplication of a corpus using one suffix array per shard (Lee et al., 2022).

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer: the substring of a third of that
length with the smallest hash. Consecutive windows that share an anchor form a *segment*. Identical windows have the
same anchor, so partitioning segments by anchor co-locates all occurrences of a window and makes shards independent.

Each shard concatenates its segments in corpus order and sorts the suffixes on disk. Adjacent suffixes whose common
prefix covers a full window are occurrences of the same substring, and all but the first occurrence are removed.

Three lossless optimizations reduce shard size and skew before the sort. Segments whose anchor is unique in the corpus
are skipped, as they cannot have a duplicate. Only the first of identical segments is sorted, since the others are
removed entirely. Hot anchors, too frequent for one shard, have their windows redistributed as individual segments.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.llm import arrays
from gaugeloom.llm.blocks import TextBlocks, partition_into_blocks, join_counts
from gaugeloom.llm.documents import select_id_and_text, repeat_rows, revise_texts
from gaugeloom.llm.induced_sort import sorted_suffixes
from gaugeloom.llm.spill import DiskArrayWriter
from gaugeloom.operators.skew import get_shuffle_partitions

HOT_ANCHOR_THRESHOLD = 2**14
MAX_IN_MEMORY_ITEMS = 2**19

_BLOCKS_PER_SHARD = 16
_WINDOWS_PER_BATCH = 2**15
_MAX_UTF8_CHAR_BYTES = 4

# Labels for what starts at each byte position of a shard's text.
_NO_WINDOW, _WINDOW, _REPEAT = range(3)

# Positions are byte offsets within a block. ``bytes`` is empty if all segments with that anchor are identical.
_SEGMENT_SCHEMA = "anchor long, content long, doc_id long, variant long, block long, start long, end long, bytes binary"
_SPAN_SCHEMA = "block long, start long, end long"
_RESULT_SCHEMA = "doc_id long, copies long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_TRIMMED_SCHEMA = "doc_id long, variant long, kept binary"


class _Segments(NamedTuple):
    """The segments of a block. ``keys`` holds their anchor hashes followed by their content hashes."""

    block: pa.Table
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    weights: None = None


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
    memory_items: int = MAX_IN_MEMORY_ITEMS,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by offset within the document. Matches are computed on the original input
    and may overlap, but never cross documents. Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans``
    (merged removed ranges, ``[start, end)``) and ``kept`` (the remaining bytes; a multi-byte character may be split).

    Null text is treated as empty. Null IDs sort last, and a hash of the text breaks ties between equal IDs. Duplicate
    rows count as one document and all get the same result. Anchors in more than ``hot_anchor`` segments have their
    windows redistributed, and the sort's queues spill to disk above ``memory_items``; neither affects the result.
    """
    blocks, spans = _find_duplicate_spans(docs, length, hot_anchor, memory_items)
    return repeat_rows(
        blocks.meet(spans, _remove_block_spans, _RESULT_SCHEMA), "copies"
    )


def trim_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
    memory_items: int = MAX_IN_MEMORY_ITEMS,
) -> DataFrame:
    """Remove the spans found by :func:`remove_duplicate_substrings` from ``text``, keeping all rows and columns.

    A character is removed only if all its bytes are, so the text remains valid UTF-8. An ``n_chars`` column is updated
    to match. Fully duplicated text becomes empty. Rows with no duplicate spans, including null text, are unchanged.
    """
    blocks, spans = _find_duplicate_spans(docs, length, hot_anchor, memory_items)
    trimmed = blocks.meet(spans, _trim_block, _TRIMMED_SCHEMA).select(
        F.struct("doc_id", "variant").alias("document"), "kept"
    )
    return revise_texts(docs, trimmed, lambda _: F.col("kept").cast("string"))


def _find_duplicate_spans(
    docs: DataFrame, length: int, hot_anchor: int, memory_items: int
) -> tuple[TextBlocks, DataFrame]:
    """Return the documents partitioned into blocks, and the possibly overlapping spans to remove from each block."""
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    blocks = partition_into_blocks(
        select_id_and_text(docs).select(
            "doc_id", F.xxhash64("text").alias("variant"), "text"
        )
    )
    select_candidates = partial(
        _select_candidate_segments, length=length, hot_anchor=hot_anchor
    )
    segments = join_counts(
        blocks,
        partial(_split_into_segments, length=length),
        select_candidates,
        _SEGMENT_SCHEMA,
    )

    corpus_order = F.asc_nulls_last("doc_id"), "variant", "start"
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("anchor", "content").orderBy(*corpus_order)
        )
        > 1
    )
    shards = segments.repartition(
        max(
            blocks.count // _BLOCKS_PER_SHARD, get_shuffle_partitions(docs.sparkSession)
        ),
        "anchor",
    )
    shards = shards.withColumn("removed", F.col("content").isNull() | is_duplicate)
    shards = shards.filter(
        F.col("removed") | (F.length("bytes") > 0)
    ).sortWithinPartitions(*corpus_order)
    find_duplicates = partial(
        _find_duplicates_in_shard, length=length, memory_items=memory_items
    )
    return blocks, shards.select(
        "block", "start", "end", "bytes", "removed"
    ).mapInArrow(find_duplicates, _SPAN_SCHEMA)


def _split_into_segments(block: pa.Table, length: int) -> _Segments:
    data, offsets = arrays.flatten_to_bytes(block["text"])
    uint64_view = arrays.sliding_uint64(data)
    change_positions, anchors = _find_anchor_changes(uint64_view, length)

    # Anchors were computed across document boundaries. Split at those too, and drop windows that cross one.
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_positions, offsets, start_limits]))
    boundaries = boundaries[arrays.run_start_mask(boundaries)]
    is_valid = (
        boundaries[:-1]
        < start_limits[offsets.searchsorted(boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][is_valid]
    ends = boundaries[1:][is_valid] + length - 1
    anchors = anchors[change_positions.searchsorted(starts, "right") - 1]
    return _Segments(
        block,
        starts,
        ends,
        np.concatenate(
            [arrays.mix64(anchors), _hash_segments(uint64_view, starts, ends)]
        ),
    )


def _find_anchor_changes(
    uint64_view: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the hashes of the new anchors."""
    anchor_bytes = 8 * max(length // 24, 1)
    change_positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    prev_anchor_position = -1
    for batch_start in range(0, len(uint64_view) - length + 1, _WINDOWS_PER_BATCH):
        chunk_hashes = arrays.mix64(
            uint64_view[
                batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1
            ].copy()
        )
        hashes = np.zeros(len(chunk_hashes) - anchor_bytes + 1, np.uint64)
        for offset in range(0, anchor_bytes, 8):
            hashes += chunk_hashes[offset : offset + len(hashes)]
            hashes *= arrays.GOLDEN_RATIO_64
        anchor_positions = arrays.sliding_argmin(hashes, length - anchor_bytes + 1)
        changed = np.flatnonzero(
            np.diff(anchor_positions, prepend=prev_anchor_position - batch_start) != 0
        )
        change_positions.append(batch_start + changed)
        anchors.append(hashes[anchor_positions[changed]])
        prev_anchor_position = batch_start + anchor_positions[-1]
    return np.concatenate(change_positions), np.concatenate(anchors)


def _hash_segments(
    uint64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a content hash for each segment that depends only on the segment's own bytes."""
    hashes = (ends - starts).view(np.uint64)
    active = np.arange(len(starts))
    for offset in range(0, (ends - starts).max(initial=0), 8):
        active = active[starts[active] + offset < ends[active]]
        hashes[active] = arrays.combine_hashes(
            hashes[active],
            uint64_view[np.minimum(starts[active] + offset, ends[active] - 8)],
        )
    return hashes


def _select_candidate_segments(
    segments: _Segments, counts: np.ndarray, length: int, hot_anchor: int
) -> pa.Table:
    """Select the segments that may contain duplicates, deduplicated within the block.

    Later copies of a segment are returned as merged spans with null ``content``.
    """
    block, (data, offsets) = segments.block, arrays.flatten_to_bytes(
        segments.block["text"]
    )
    (anchors, content_hashes), (anchor_counts, content_counts) = np.split(
        segments.keys, 2
    ), np.split(counts, 2)
    needs_sort = anchor_counts > content_counts
    is_hot = needs_sort & (anchor_counts > hot_anchor)
    is_regular = (anchor_counts > 1) & ~is_hot

    window_starts = arrays.concat_ranges(
        segments.starts[is_hot], (segments.ends - segments.starts)[is_hot] - length + 1
    )
    window_hashes = _hash_segments(
        arrays.sliding_uint64(data), window_starts, window_starts + length
    )
    starts, ends = np.append(segments.starts[is_regular], window_starts), np.append(
        segments.ends[is_regular], window_starts + length
    )
    anchors, content_hashes = np.append(anchors[is_regular], window_hashes), np.append(
        content_hashes[is_regular], window_hashes
    )
    needs_sort = np.append(needs_sort[is_regular], np.zeros(len(window_starts), bool))

    def build_table(
        starts: np.ndarray,
        ends: np.ndarray,
        anchors: np.ndarray,
        content_hashes: pa.Array,
        include_bytes,
    ) -> pa.Table:
        doc_keys = block.select(["doc_id", "variant", "block"]).take(
            offsets.searchsorted(starts, "right") - 1
        )
        sizes = (ends - starts) * include_bytes
        payload = arrays.to_binary_array(
            data[arrays.concat_ranges(starts, sizes)], arrays.lengths_to_offsets(sizes)
        )
        hash_columns = {"anchor": anchors.view(np.int64), "content": content_hashes}
        return pa.table(
            hash_columns
            | dict(
                zip(doc_keys.column_names, doc_keys.columns),
                start=starts,
                end=ends,
                bytes=payload,
            )
        )

    is_first = np.zeros(len(starts), bool)
    is_first[np.unique(content_hashes, return_index=True)[1]] = True
    unique_segments = build_table(
        starts[is_first],
        ends[is_first],
        anchors[is_first],
        pa.array(content_hashes[is_first].view(np.int64)),
        needs_sort[is_first],
    )
    starts, ends, _ = _merge_spans_per_document(
        starts[~is_first], ends[~is_first], offsets
    )
    synthetic_anchors = arrays.combine_hashes(
        starts.view(np.uint64), np.uint64(block["block"][0].as_py())
    )
    return pa.concat_tables(
        [
            unique_segments,
            build_table(
                starts,
                ends,
                synthetic_anchors,
                pa.nulls(len(starts), pa.int64()),
                False,
            ),
        ]
    )


def _find_duplicates_in_shard(
    batches: Iterator[pa.RecordBatch], length: int, memory_items: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans already marked as removed, then the duplicates in the other segments, concatenated on disk."""
    writers = (
        DiskArrayWriter(np.uint8),
        DiskArrayWriter(np.uint8),
        DiskArrayWriter(np.int64),
        DiskArrayWriter(np.int64),
        DiskArrayWriter(np.int64),
    )
    bytes_written = 0
    for batch in batches:
        is_removed = batch["removed"].to_numpy(zero_copy_only=False)
        yield batch.filter(is_removed).select(["block", "start", "end"])
        remaining = batch.filter(~is_removed)
        data, offsets = arrays.flatten_to_bytes(remaining["bytes"])
        labels = np.full(len(data), _NO_WINDOW, np.uint8)
        labels[arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = (
            _WINDOW
        )
        for writer, values in zip(
            writers,
            (
                data,
                labels,
                bytes_written + offsets[:-1],
                remaining["block"],
                remaining["start"],
            ),
        ):
            writer.append(values)
        bytes_written += len(data)

    text, labels, segment_offsets, block_ids, starts = (
        writer.finish() for writer in writers
    )
    _mark_duplicates(text, labels, length, memory_items)
    for batch_start in range(0, len(text), memory_items):
        duplicate_positions = batch_start + np.flatnonzero(
            labels[batch_start : batch_start + memory_items] == _REPEAT
        )
        run_starts, run_ends = arrays.merge_spans(
            duplicate_positions, duplicate_positions + 1
        )
        segment_indices = segment_offsets.searchsorted(run_starts, "right") - 1
        shift = starts[segment_indices] - segment_offsets[segment_indices]
        yield pa.record_batch(
            {
                "block": block_ids[segment_indices],
                "start": run_starts + shift,
                "end": run_ends + shift + length - 1,
            }
        )


def _mark_duplicates(
    text: np.ndarray, labels: np.ndarray, length: int, memory_items: int
) -> None:
    """Label all but the first occurrence of each window ``_REPEAT``. A group of matches may span suffix batches."""
    window_groups = first_positions = np.zeros(0, np.int64)
    last_group_id = 0
    for positions, lcp in sorted_suffixes(text, length, memory_items):
        group_ids = last_group_id + np.cumsum(lcp < length)
        is_window = labels[positions] != _NO_WINDOW
        window_groups = np.append(window_groups[-1:], group_ids[is_window])
        window_starts = np.append(first_positions[-1:], positions[is_window])
        is_group_start = arrays.run_start_mask(window_groups)
        first_positions = np.minimum.reduceat(
            window_starts, np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
        last_group_id = group_ids[-1]
        labels[window_starts[window_starts > first_positions]] = _REPEAT


def _remove_block_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = arrays.flatten_to_bytes(block["text"])
    starts, ends, doc_indices = _merge_spans_per_document(
        spans["start"].to_numpy(), spans["end"].to_numpy(), offsets
    )
    span_offsets = arrays.lengths_to_offsets(
        np.bincount(doc_indices, minlength=len(block))
    )
    relative_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "copies": block["copies"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), relative_spans
            ),
            "kept": _remove_byte_spans(data, offsets, starts, ends),
        }
    )


def _trim_block(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Return the block's documents that have spans, with the characters fully covered by those spans removed."""
    data, offsets = arrays.flatten_to_bytes(block["text"])
    starts, ends, doc_indices = _merge_spans_per_document(
        spans["start"].to_numpy(), spans["end"].to_numpy(), offsets
    )
    is_continuation_byte = np.append(data >> 6 == 0b10, False)
    is_continuation_byte[offsets] = False
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        starts = starts + is_continuation_byte[starts]
        ends = ends - is_continuation_byte[ends]
    trimmed = block.select(["doc_id", "variant"]).append_column(
        "kept", _remove_byte_spans(data, offsets, starts, ends)
    )
    return trimmed.take(np.unique(doc_indices))


def _remove_byte_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each text with the given spans removed. Spans must be sorted and disjoint."""
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return arrays.to_binary_array(
        retained_bytes,
        offsets
        - arrays.lengths_to_offsets(ends - starts)[starts.searchsorted(offsets)],
    )


def _merge_spans_per_document(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge a block's spans and return their starts, ends and document indices.

    Spans are temporarily shifted by their document index so they cannot merge across document boundaries.
    """
    doc_indices = offsets.searchsorted(starts, "right") - 1
    starts, ends = arrays.merge_spans(starts + doc_indices, ends + doc_indices)
    doc_indices = (offsets + np.arange(len(offsets))).searchsorted(starts, "right") - 1
    return starts - doc_indices, ends - doc_indices, doc_indices
