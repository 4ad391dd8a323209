"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Identical windows select the
same k-gram, so joining document and benchmark fingerprints finds every shared window. Each candidate match is then
extended word by word in both directions, and is accepted if it spans at least a full window.

Neither table has to be small. Only a bounded-size bitmap is broadcast, to filter out most fingerprints before the shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.arrays import run_start_mask, rebatch_by_bytes, sliding_argmin
from gaugeloom.llm.documents import bind_once, document_key, join_findings, repeat_rows
from gaugeloom.llm.words import NON_ALPHANUMERIC, WordHashes, split_words
from gaugeloom.sources.workspace import materialise

# Bitmap bits per benchmark fingerprint, capped at 8 MiB in total. A denser bitmap only sends more false positives to the join.
_BITS_PER_FINGERPRINT = 2**10
_MAX_BITMAP_BITS = 2**26

_BATCH_BYTES = 2**20
_FINGERPRINT_SCHEMA = (
    "window int, hash long, position long, before array<long>, after array<long>"
)

# Padding values for positions beyond either end of a text. They differ so that match extension stops at the boundary.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = 0, 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find the overlap between each document's text and the ``text`` of the benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is any ``window``
    consecutive words of an item. A shorter item counts as a single window, unless it has no words. The result has
    ``doc_id``, ``n_words``, ``spans`` (merged word ranges covered by matching windows, as ``start`` and exclusive
    ``end``), ``n_hit`` (the number of words in those spans) and ``items`` (the sorted, distinct matching ``item_id`` values).

    Null texts have no words. Items with a null id contribute to ``spans`` but not to ``items``. Duplicate input rows
    each produce an output row.
    """
    matches = repeat_rows(_find_matches_per_document(docs, benchmark, window), "copies")
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return matches.select(
        "document.doc_id", "n_words", "spans", n_hit.alias("n_hit"), "items"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, and return the rest unchanged."""
    contaminated = (
        _find_matches_per_document(docs, benchmark, window)
        .filter(F.size("spans") > 0)
        .select("document")
    )
    return join_findings(docs, contaminated, "left_anti").select("row.*")


def kgram_length(window: int | Column) -> float | Column:
    """Return the number of words per k-gram: half the window length, rounded up."""
    return (window + window % 2) / 2


def winnow(words: WordHashes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams with the minimum hash in any ``window`` consecutive words of a text."""
    k = int(kgram_length(window))
    kgram_hashes = words.grams(k)
    min_positions = sliding_argmin(kgram_hashes, window - k + 1)[words.starts(window)]
    positions = min_positions[run_start_mask(min_positions)]
    return positions, kgram_hashes[positions]


def _find_matches_per_document(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return one row per distinct ``document``, with ``copies``, ``n_words``, ``spans`` and ``items``."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    item_fingerprints = materialise(_fingerprint_benchmark(benchmark, window))
    counts = dict(item_fingerprints.groupBy("window").count().collect())
    doc_fingerprints = _fingerprint_documents(
        docs, sorted(counts), _build_bitmap(item_fingerprints, sum(counts.values()))
    )

    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = (
        F.col("position")
        + kgram_length(F.col("window")).cast("long")
        + _common_prefix_length("after", "item_after")
    )
    is_match = end - start >= F.col("window")
    return (
        doc_fingerprints.join(item_fingerprints, ["window", "hash"], "left")
        .groupBy("document")
        .agg(
            F.count("n_words").alias("copies"),
            F.max("n_words").alias("n_words"),
            _merge_spans(
                F.collect_set(
                    F.when(is_match, F.struct(start.alias("start"), end.alias("end")))
                )
            ).alias("spans"),
            F.sort_array(F.collect_set(F.when(is_match, F.col("item_id")))).alias(
                "items"
            ),
        )
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            window_sizes = np.minimum(words.counts, window)
            for window_size in set(window_sizes.tolist()) - {0}:
                positions, hashes = winnow(words, window_size)
                mask = window_sizes[words.owners[positions]] == window_size
                row_indices, columns = _add_context(
                    words, window_size, positions[mask], hashes[mask], _OUTSIDE_ITEM
                )
                yield pa.record_batch(
                    {"item_id": batch["item_id"].take(row_indices), **columns}
                )

    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_FINGERPRINT_SCHEMA}"
    fingerprints = benchmark.select("item_id", "text").mapInArrow(
        fingerprint_batches, schema
    )
    return (
        fingerprints.drop("position")
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .distinct()
    )


def _build_bitmap(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by the low bits of each fingerprint's hash."""
    size = (
        min(_MAX_BITMAP_BITS, _BITS_PER_FINGERPRINT << n_fingerprints.bit_length())
        // 64
    )
    bits = fingerprints.select(
        F.pmod(F.shiftright("hash", 6), size).alias("word"),
        F.expr("shiftleft(1L, hash & 63) AS bit"),
    )
    nonzero_words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(size, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _fingerprint_documents(
    docs: DataFrame, window_sizes: Sequence[int], bitmap: np.ndarray
) -> DataFrame:
    """Return the fingerprints that pass the bitmap filter, plus one placeholder per input row to carry ``n_words``."""
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bits = broadcast_bitmap.value
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            words = split_words(batch["text"], NON_ALPHANUMERIC)
            doc_keys = batch["document"]
            yield pa.record_batch(
                {
                    "document": doc_keys,
                    "n_words": words.counts,
                    **_build_placeholder_fingerprints(doc_keys),
                }
            )
            for window in window_sizes:
                positions, hashes = winnow(words, window)
                candidates = np.flatnonzero(
                    bits[(hashes >> 6) & (len(bits) - 1)] >> (hashes & 63) & 1
                )
                row_indices, columns = _add_context(
                    words,
                    window,
                    positions[candidates],
                    hashes[candidates],
                    _OUTSIDE_DOCUMENT,
                )
                doc_columns = {
                    "document": doc_keys.take(row_indices),
                    "n_words": pa.nulls(len(row_indices), pa.int64()),
                }
                yield pa.record_batch(doc_columns | columns)

    keyed = docs.select(document_key().alias("document"), F.col("text").alias("text"))
    return keyed.mapInArrow(
        fingerprint_batches,
        f"document struct<doc_id: long, variant: long>, n_words long, {_FINGERPRINT_SCHEMA}",
    )


def _add_context(
    words: WordHashes,
    window: int,
    positions: np.ndarray,
    hashes: np.ndarray,
    pad_value: int,
) -> tuple[np.ndarray, dict]:
    """Return the fingerprints' source row indices and columns, with enough context on each side to complete a window."""
    row_indices = np.searchsorted(words.offsets, positions, "right") - 1
    text_starts = words.offsets[row_indices]
    text_ends = words.offsets[row_indices + 1]
    k = int(kgram_length(window))
    steps = np.arange(window - k)

    def gather_context(indices: np.ndarray) -> pa.Array:
        in_bounds = (indices >= text_starts[:, None]) & (indices < text_ends[:, None])
        values = np.where(
            in_bounds, words.hashes.view(np.int64).take(indices, mode="clip"), pad_value
        )
        return pa.ListArray.from_arrays(
            np.arange(len(indices) + 1, dtype=np.int32) * len(steps), values.ravel()
        )

    return row_indices, {
        "window": np.full(len(row_indices), window, np.int32),
        "hash": hashes.view(np.int64),
        "position": positions - text_starts,
        "before": gather_context(positions[:, None] - 1 - steps),
        "after": gather_context(positions[:, None] + k + steps),
    }


def _build_placeholder_fingerprints(doc_keys: pa.StructArray) -> dict:
    """Build fingerprint columns that match no benchmark item. The hash varies by document to avoid join skew."""
    n_rows = len(doc_keys)
    return {
        "window": np.zeros(n_rows, np.int32),
        "hash": doc_keys.field("doc_id").fill_null(0).to_numpy()
        ^ doc_keys.field("variant").to_numpy(),
        "position": pa.nulls(n_rows, pa.int64()),
        **dict.fromkeys(("before", "after"), pa.nulls(n_rows, pa.list_(pa.int64()))),
    }


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length, in words, of the common prefix of two context arrays."""
    return (
        F.array_position(
            F.array_append(F.zip_with(left_col, right_col, lambda a, b: a == b), False),
            False,
        )
        - 1
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends sorted separately, an end before the next start marks a gap."""

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge_bounds
    )
