"""Partition whole texts into blocks and join their keys to corpus-wide counts.

A corpus has an n-gram for every few bytes, so one Spark row per n-gram would take ten times the size of the text.
The three relations of the join are therefore shuffled as packed binary columns:

1. Each block is exploded into keys, which are pre-aggregated and bucketed into *cells* by their leading bits.
2. The cells of each hash partition are aggregated into that partition of the count table. Each cell is joined to it,
   and only the counts are returned, in the cell's key order.
3. Each block is cogrouped with its counts and exploded again to apply them.

A key is sent to its partition at most once per block, so hot keys cause no skew. Rows are assigned to blocks by
content hash, so a retried task sees the same rows.

The partition count grows with the block count, so cells would shrink to single keys in a very large corpus. Beyond a
few thousand partitions, cells are therefore routed through intermediate aggregators called *relays*: each merges the
coarse cells of a group of blocks, and looks up their keys as if it were a block itself.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gaugeloom.llm.arrays import (
    lengths_to_offsets,
    release_idle_memory,
    run_start_mask,
    rebatch_by_bytes,
)
from gaugeloom.operators.skew import get_shuffle_partitions

# Bytes of text per block. A task needs about 40 times as much memory. Does not affect results.
BLOCK_BYTES_SETTING = "spark.gaugeloom.textBlockBytes"
DEFAULT_BLOCK_BYTES = 2**22

# A block or relay splits its keys into at most 2**fanOutBits cells. Does not affect results.
FAN_OUT_BITS_SETTING = "spark.gaugeloom.fanOutBits"
DEFAULT_FAN_OUT_BITS = 13

_ROW_BYTES = 64

# A cell's lookup result is routed to its ``block``, unless null. Cells with adjacent ``group`` values share a relay.
_LOOKUP_RESULT_SCHEMA = pa.schema(
    {"part": "int64", "block": "int64", "size": "int64", "counts": "binary"}
)
_CELL_SCHEMA = _LOOKUP_RESULT_SCHEMA.append(pa.field("keys", "binary")).append(
    pa.field("group", "int64")
)


class ExplodedBlock(Protocol):
    """A block's unsigned 64-bit hash keys and their count weights. If ``weights`` is ``None``, each weight is 1."""

    keys: np.ndarray
    weights: np.ndarray | None


Keys = TypeVar("Keys", bound=ExplodedBlock)


class TextBlocks(NamedTuple):
    """Deduplicated rows with compressed text, partitioned into ``count`` blocks, and the total text size in bytes."""

    rows: DataFrame
    count: int
    text_bytes: int

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other_df`` on the ``block`` column and apply ``func`` to each pair.

        Each block is passed sorted, with its original columns (``text`` as bytes) plus ``block`` and ``copies``.
        """
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, other_rows: func(_decompress_block(block), other_rows), schema
        )


def partition_into_blocks(df: DataFrame) -> TextBlocks:
    """Hash-partition flat rows with non-null ``text`` into blocks. Duplicates are merged, with a map-side pass first."""
    spark = df.sparkSession
    columns = [*df.columns, "block"]
    total_bytes = df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        total_bytes
        // int(spark.conf.get(BLOCK_BYTES_SETTING, None) or DEFAULT_BLOCK_BYTES),
        get_shuffle_partitions(spark),
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in rebatch_by_bytes(batches, 2 * DEFAULT_BLOCK_BYTES):
            deduplicated = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            texts = deduplicated["text"].cast(pa.binary())
            compressed = pa.array(
                [codec.compress(text, asbytes=True) for text in texts.to_pylist()]
            )
            derived_columns = {
                "text": compressed,
                "size": pc.binary_length(texts),
                "copies": deduplicated["count_all"],
            }
            yield from pa.table(
                {name: deduplicated[name] for name in columns} | derived_columns
            ).to_batches()

    with_block_id = df.withColumn("block", F.pmod(F.xxhash64("*"), num_blocks))
    column_types = dict(with_block_id.dtypes) | {
        "text": "binary",
        "size": "int",
        "copies": "long",
    }
    return TextBlocks(
        with_block_id.mapInArrow(
            compress_batches, ", ".join(map(" ".join, column_types.items()))
        ),
        num_blocks,
        total_bytes,
    )


def join_counts(
    blocks: TextBlocks,
    explode_fn: Callable[[pa.Table], Keys],
    result_fn: Callable[[Keys, np.ndarray], pa.Table],
    schema: StructType | str,
    key_bits: int = 64,
    corpus: TextBlocks | None = None,
) -> DataFrame:
    """Apply ``result_fn`` to each exploded block and its keys' counts across all blocks, or across ``corpus`` if given.

    Keys that share their leading ``key_bits`` bits are counted together, so collisions can only overestimate a count.
    """
    partition_bits = min(
        (blocks.count + (corpus.count if corpus else 0)).bit_length(), key_bits - 1
    )
    fan_out_bits = int(
        blocks.rows.sparkSession.conf.get(FAN_OUT_BITS_SETTING, None)
        or DEFAULT_FAN_OUT_BITS
    )
    num_hops = math.ceil(partition_bits / fan_out_bits)
    prefix_bits = [partition_bits * hop // num_hops for hop in range(1, num_hops + 1)]

    def explode_to_cells(
        source: TextBlocks, contributes_counts: bool, needs_results: bool
    ) -> DataFrame:
        def build_block_cells(block: pa.Table) -> pa.Table:
            exploded = explode_fn(_decompress_block(block))
            block_id = block["block"][0].as_py()
            keys, counts, _ = _count_keys(
                exploded.keys >> (64 - key_bits), exploded.weights
            )
            return _build_cells(
                keys,
                counts * contributes_counts,
                key_bits - prefix_bits[0],
                block_id if needs_results else None,
                block_id,
            )

        return source.rows.groupBy("block").applyInArrow(
            build_block_cells, from_arrow_schema(_CELL_SCHEMA)
        )

    def apply_counts(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        exploded = explode_fn(block)
        return result_fn(
            exploded, _lookup_counts(exploded.keys >> (64 - key_bits), lookup_results)
        )

    cells = explode_to_cells(
        blocks, contributes_counts=corpus is None, needs_results=True
    )
    if corpus:
        cells = cells.union(
            explode_to_cells(corpus, contributes_counts=True, needs_results=False)
        )
    return blocks.meet(
        _resolve_cell_counts(cells, key_bits, prefix_bits), apply_counts, schema
    )


def _resolve_cell_counts(
    cells: DataFrame, key_bits: int, prefix_bits: Sequence[int]
) -> DataFrame:
    """Look up counts for cells bucketed by ``prefix_bits[0]`` bits, adding a relay hop for each further entry."""
    if len(prefix_bits) == 1:
        return cells.groupBy("part").applyInArrow(
            _count_partition, from_arrow_schema(_LOOKUP_RESULT_SCHEMA)
        )
    coarse_bits, fine_bits, *_ = prefix_bits

    def build_next_hop_cells(relay_cells: pa.Table) -> pa.Table:
        keys, counts, _ = _count_keys(
            _decode_cell_keys(relay_cells), _decompress_integers(relay_cells, "counts")
        )
        return _build_cells(
            keys,
            counts,
            key_bits - fine_bits,
            relay_cells["relay"][0].as_py(),
            relay_cells["group"][0].as_py(),
        )

    def propagate_results(relay_cells: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _build_lookup_results(
            relay_cells, _lookup_counts(_decode_cell_keys(relay_cells), lookup_results)
        )

    regrouped = cells.withColumn(
        "group", F.shiftright("group", fine_bits - coarse_bits)
    )
    relays = regrouped.withColumn(
        "relay", F.shiftleft("group", coarse_bits) + F.col("part")
    ).groupBy("relay")
    lookup_results = _resolve_cell_counts(
        relays.applyInArrow(build_next_hop_cells, from_arrow_schema(_CELL_SCHEMA)),
        key_bits,
        prefix_bits[1:],
    )
    return relays.cogroup(lookup_results.groupBy("block")).applyInArrow(
        propagate_results, from_arrow_schema(_LOOKUP_RESULT_SCHEMA)
    )


def _count_partition(cells: pa.Table) -> pa.Table:
    """Build one partition of the count table, and join its cells to it."""
    _, count_table, inverse = _count_keys(
        _decode_cell_keys(cells), _decompress_integers(cells, "counts")
    )
    return _build_lookup_results(cells, count_table[inverse])


def _decompress_block(block: pa.Table) -> pa.Table:
    release_idle_memory()
    columns = [name for name in block.column_names if name != "copies"]
    deduplicated = block.group_by(columns, use_threads=False).aggregate(
        [("copies", "sum")]
    )
    deduplicated, codec = deduplicated.sort_by(
        [(name, "ascending") for name in columns]
    ), pa.Codec("zstd")
    compressed = zip(deduplicated["text"].to_pylist(), deduplicated["size"].to_pylist())
    texts = pa.array(
        [codec.decompress(text, size, asbytes=True) for text, size in compressed],
        pa.large_binary(),
    )
    return pa.table(
        {name: deduplicated[name] for name in columns}
        | {"text": texts, "copies": deduplicated["copies_sum"]}
    )


def _count_keys(
    keys: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, their weighted counts, and each input key's index into the unique keys."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, weights, len(unique_keys)), inverse


def _lookup_counts(keys: np.ndarray, lookup_results: pa.Table) -> np.ndarray:
    return _decompress_integers(lookup_results.sort_by("part"), "counts").view(
        np.int64
    )[np.unique(keys, return_inverse=True)[1]]


def _build_cells(
    keys: np.ndarray,
    counts: np.ndarray,
    low_bits: int,
    block_id: int | None,
    group_id: int,
) -> pa.Table:
    """Build one cell per partition present in the sorted ``keys``. Keys are delta-encoded to keep the values small."""
    is_cell_start = run_start_mask(keys >> low_bits)
    deltas = np.where(is_cell_start, keys, keys - np.roll(keys, 1))
    offsets = np.append(np.flatnonzero(is_cell_start), len(keys))
    partition_ids = keys[is_cell_start] >> low_bits
    compressed = (_compress_integers(values, offsets) for values in (counts, deltas))
    return pa.table(
        [
            partition_ids,
            [block_id] * len(partition_ids),
            np.diff(offsets),
            *compressed,
            [group_id] * len(partition_ids),
        ],
        schema=_CELL_SCHEMA,
    )


def _decode_cell_keys(cells: pa.Table) -> np.ndarray:
    sizes = cells["size"].to_numpy()
    prefix_sums = np.cumsum(_decompress_integers(cells, "keys"))
    return prefix_sums - np.repeat(
        np.append(np.uint64(0), prefix_sums[np.cumsum(sizes[:-1]) - 1]), sizes
    )


def _build_lookup_results(cells: pa.Table, counts: np.ndarray) -> pa.Table:
    compressed = _compress_integers(
        counts, lengths_to_offsets(cells["size"].to_numpy())
    )
    return (
        cells.select(["part", "block", "size"])
        .append_column("counts", compressed)
        .drop_null()
    )


def _compress_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each segment of integers with byte stream split encoding followed by zstd."""
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    codec = pa.Codec("zstd")
    segments = zip(offsets.tolist(), offsets[1:].tolist())
    return pa.array(
        [
            codec.compress(byte_planes[:, start:end].tobytes(), asbytes=True)
            for start, end in segments
        ],
        pa.binary(),
    )


def _decompress_integers(cells: pa.Table, column: str) -> np.ndarray:
    offsets = lengths_to_offsets(cells["size"].to_numpy()).tolist()
    codec = pa.Codec("zstd")
    value_bytes = np.empty((offsets[-1], 8), np.uint8)
    for compressed, start, end in zip(cells[column].to_pylist(), offsets, offsets[1:]):
        value_bytes[start:end] = (
            np.frombuffer(codec.decompress(compressed, 8 * (end - start)), np.uint8)
            .reshape(8, -1)
            .T
        )
    return value_bytes.view("<u8").ravel()
