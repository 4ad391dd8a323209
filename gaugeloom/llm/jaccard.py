"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles, using prefix and bitmap filters.

1. Identical texts are deduplicated into one shingle set, ordered by ascending document frequency. Two similar sets must
   share a prefix shingle (prefix filter), and their sizes must fall in the same or adjacent bands (length filter).
2. A *tile* is a blocking key made of one prefix shingle and one size band. Only sets that share a tile are compared.
3. Each set has a hashed bitmap signature. Every bit that differs between two signatures implies a shingle found in only
   one of the sets, so the Hamming distance gives an upper bound on their overlap (Sandes, Teodoro and Melo, 2020).
4. The remaining candidate pairs are verified by intersecting their sorted shingle arrays.

Clustering avoids enumerating all pairs within a group. Tile members are first compared only with the tile's leader (its
most representative set), then each with its best candidate from another component. A final pass checks all pairs that
are still unconnected, so no edge that could merge two groups is missed.

All tables here grow with the corpus, so every join is a sort-merge join. Spark would otherwise broadcast each table
below the broadcast threshold, and dozens of them would be collected and hashed on the driver.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugeloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from gaugeloom.llm.blocks import partition_into_blocks, join_counts
from gaugeloom.llm.components import find_connected_components
from gaugeloom.llm.documents import nest_rows, document_key, row_hash, text_or_empty
from gaugeloom.llm.words import WHITE_SPACE, split_words
from gaugeloom.sources.workspace import materialise

SIGNATURE_WORDS = 16

# Tiles with more members than this are salted into buckets of about this size. Each bucket pair can run in its own task.
TILE_SIDE_SETTING = "spark.gaugeloom.tileSide"
DEFAULT_TILE_SIDE = 512

_TILE_KEY = ["shingle", "band"]
_NODE_BITS, _ROW_BITS = 54, 24

# ``shared`` counts shingles that may occur in other sets. Only those are stored, and only if they can meet the threshold.
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "node": pa.int64(),
        "size": pa.int64(),
        "shared": pa.int64(),
        "rarest": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


class _Shingles(NamedTuple):
    """The sorted, distinct shingle hashes of each text in a block, and their count per text."""

    block: pa.Table
    sizes: np.ndarray
    keys: np.ndarray
    weights: None = None


def near_copy_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set holds its distinct n-grams of ``words``
    words, or a single shingle of all its words if it is shorter. Two documents match if their Jaccard similarity is at
    least ``threshold``. A null text, or one without words, has an empty set and matches nothing. Documents with a null
    id match like any other but never supply the component id. Duplicate input rows each get an output row.
    """
    grouped = _assign_duplicate_groups(docs, words, threshold).select(
        "document.doc_id", "size", "first.doc_id"
    )
    return grouped.toDF("doc_id", "n_shingles", "component_id")


def jaccard_join(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs as defined by :func:`near_copy_groups`, for callers that need more than the groups.

    Identical texts share one SHA-256 ``digest``. The first DataFrame maps each row's ``doc_id`` to its ``digest``. The
    second lists each matching pair of distinct texts once, as ``digest``, ``other_digest`` and ``jaccard``. Unlike the
    groups, it grows quadratically with the size of a cluster of distinct but similar texts.
    """
    least = _threshold_to_fraction(threshold, words)
    shingle_sets = materialise(
        _build_shingle_sets(docs, words, least).where(F.col("rarest").isNotNull())
    )
    members = materialise(_assign_tiles(shingle_sets, least)).withColumn(
        "root", F.col("node")
    )
    edges = _verify_pairs(
        _deduplicate_pairs(_find_unconnected_pairs(members, least)), shingle_sets, least
    ).drop("high", "low")
    return docs.select("doc_id", _text_digest().alias("digest")), edges


def drop_near_copies(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id, unchanged, from each of the :func:`near_copy_groups`.

    Ties on id are broken by row hash. Documents without words are all kept, but duplicate rows appear only once.
    """
    canonical_keys = (
        _assign_duplicate_groups(docs, words, threshold)
        .where(F.col("document") == F.col("first"))
        .select("document")
    )
    canonical_rows = nest_rows(docs, document=document_key()).join(
        canonical_keys.hint("merge"), "document", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(row_hash()))
    return (
        canonical_rows.withColumn("copy", row_number)
        .where(F.col("copy") == 1)
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Return each row's ``document`` key, its shingle set ``size`` and its group's canonical document (``first``)."""
    least = _threshold_to_fraction(threshold, words)
    shingle_sets = materialise(_build_shingle_sets(docs, words, least))
    candidate_sets = shingle_sets.where(F.col("rarest").isNotNull())

    members = materialise(_assign_tiles(candidate_sets, least))
    roots = find_connected_components(
        _verify_pairs(
            _deduplicate_pairs(_find_leader_pairs(members, least)),
            candidate_sets,
            least,
        )
    )
    for select_pairs in (_select_best_pair_per_member, _deduplicate_pairs):
        pairs = materialise(
            select_pairs(
                _find_unconnected_pairs(_add_component_root(members, roots), least)
            )
        )
        if pairs.isEmpty():
            break
        roots = find_connected_components(
            roots.union(
                _verify_pairs(pairs, candidate_sets, least).select("high", "low")
            )
        )

    keyed_docs = docs.select(
        document_key().alias("document"), _text_digest().alias("digest")
    )
    keyed_docs = materialise(
        keyed_docs.join(
            _add_component_root(shingle_sets, roots).hint("merge"), "digest"
        ).select("document", "size", "root")
    )
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
    canonical_keys = materialise(
        keyed_docs.where(F.col("size") > 0)
        .groupBy("root")
        .agg(F.min(sort_key)["document"].alias("first"))
    )
    return keyed_docs.join(canonical_keys.hint("merge"), "root", "left").withColumn(
        "first", F.coalesce("first", "document")
    )


def _threshold_to_fraction(threshold: float, words: int) -> Fraction:
    """Validate the arguments and return the threshold as a fraction, so comparisons use exact integer arithmetic."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _build_shingle_sets(docs: DataFrame, words: int, least: Fraction) -> DataFrame:
    blocks = partition_into_blocks(docs.select(text_or_empty().alias("text")))
    # Overcounting affects only performance, so truncated keys are safe: about one shingle in 200 collides.
    key_bits = min(blocks.text_bytes.bit_length() + 5, 64)
    describe = partial(_describe_sets, least=least)
    return join_counts(
        blocks,
        partial(_extract_shingles, length=words),
        describe,
        from_arrow_schema(_SHINGLE_SET_SCHEMA),
        key_bits,
    )


def _extract_shingles(block: pa.Table, length: int) -> _Shingles:
    words = split_words(block["text"], WHITE_SPACE)
    lengths = np.minimum(words.counts, length)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    text_indices = lengths_to_parent_indices(counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = np.empty(len(starts), np.int64)
    for shingle_length in set(lengths.tolist()) - {0}:
        length_mask = lengths[text_indices] == shingle_length
        hashes[length_mask] = words.grams_at(starts[length_mask], shingle_length).view(
            np.int64
        )
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    distinct_mask = run_start_mask(text_indices, hashes)
    return _Shingles(
        block,
        np.bincount(text_indices[distinct_mask], minlength=len(block)),
        hashes[distinct_mask].view(np.uint64),
    )


def _describe_sets(
    shingles: _Shingles, holders: np.ndarray, least: Fraction
) -> pa.Table:
    block = shingles.block
    sizes = shingles.sizes
    is_shared = holders > 1
    shared_counts = np.bincount(
        lengths_to_parent_indices(sizes)[is_shared], minlength=len(block)
    )
    hashes = shingles.keys.view(np.int64)[is_shared]
    holders = holders[is_shared]
    offsets = lengths_to_offsets(shared_counts)

    # Prefix filter: a match lacks at most ``max_missing`` shared shingles, so it contains one of any ``max_missing + 1``.
    max_missing = shared_counts + (-sizes * least.numerator) // least.denominator
    prefixes, signatures, shingle_arrays = ([None] * len(block) for _ in range(3))
    for row in np.flatnonzero((max_missing >= 0) & (sizes > 0)):
        row_slice = slice(offsets[row], offsets[row + 1])
        shingle_arrays[row] = hashes[row_slice]
        prefixes[row] = hashes[row_slice][
            np.argsort(holders[row_slice], kind="stable")[: max_missing[row] + 1]
        ]
        parity_bits = (
            np.bincount(
                hashes[row_slice] % (64 * SIGNATURE_WORDS),
                minlength=64 * SIGNATURE_WORDS,
            )
            & 1
        )
        signatures[row] = np.packbits(parity_bits).view(np.int64)

    # Sets with the lowest fraction of unshared shingles get the smallest node ids, making them their tiles' leaders.
    uniqueness = 511 * (sizes - shared_counts) // np.maximum(sizes, 1)
    node_ids = (
        (uniqueness << _NODE_BITS)
        + (block["block"].to_numpy() << _ROW_BITS)
        + np.arange(len(block))
    )
    digests = [hashlib.sha256(text).digest() for text in block["text"].to_pylist()]
    return pa.table(
        [digests, node_ids, sizes, shared_counts, prefixes, signatures, shingle_arrays],
        schema=_SHINGLE_SET_SCHEMA,
    )


def _assign_tiles(shingle_sets: DataFrame, least: Fraction) -> DataFrame:
    """Assign each set to the tiles of its prefix shingles, in its own size band (``home``) and in the band below.

    A pair only needs comparing at its first common shingle, where the ``previous`` shingles differ. Tiles with no such
    pair, or with no ``home`` member, are pruned. So are members with too few shingles ``remaining`` from this position
    on to match even the tile's smallest set.
    """
    size_band = F.floor(F.log("size") / (math.log(1 / least) + 1e-6))
    exploded = shingle_sets.select(
        "node",
        "size",
        "shared",
        "rarest",
        F.posexplode("rarest").alias("place", "shingle"),
    ).select(
        "node",
        "size",
        "shingle",
        F.inline(
            F.array(
                *(
                    F.struct((size_band - n).alias("band"), F.lit(n == 0).alias("home"))
                    for n in (0, 1)
                )
            )
        ),
        F.coalesce(F.get("rarest", F.col("place") - 1), "node").alias("previous"),
        (F.col("shared") - F.col("place")).alias("remaining"),
    )
    has_candidates = (F.min("previous") != F.max("previous")) & F.max("home")
    tiles = exploded.groupBy(_TILE_KEY).agg(
        F.min("size").alias("smallest"), has_candidates.alias("needed")
    )
    tiles = materialise(tiles.where("needed").drop("needed"))
    candidates = exploded.join(tiles.hint("merge"), _TILE_KEY).where(
        _meets_jaccard_threshold(F.col("remaining"), least, "size", "smallest")
    )
    return candidates.join(
        shingle_sets.select("node", "shared", "signature").hint("merge"), "node"
    )


def _find_leader_pairs(members: DataFrame, least: Fraction) -> DataFrame:
    leader_cols = (
        F.min_by(name, "node").alias(name)
        for name in ("node", "size", "shared", "remaining", "signature")
    )
    leaders = materialise(members.groupBy(_TILE_KEY).agg(*leader_cols))
    return _find_candidate_pairs(
        leaders, members, _TILE_KEY, F.col("one.node") != F.col("other.node"), least
    )


def _find_unconnected_pairs(members: DataFrame, least: Fraction) -> DataFrame:
    """Return candidate pairs whose members have a different component ``root``.

    A tile's largest component is never self-joined: only members outside it (``few``) are compared with ``all``.
    """
    bucket_size = int(
        members.sparkSession.conf.get(TILE_SIDE_SETTING, None) or DEFAULT_TILE_SIDE
    )
    component_sizes = members.groupBy(*_TILE_KEY, "root").count()
    tiles = component_sizes.groupBy(_TILE_KEY).agg(
        F.max_by("root", "count").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / bucket_size).alias("few"),
        F.ceil(F.sum("count") / bucket_size).alias("all"),
    )
    mixed_tile_members = materialise(
        members.join(
            materialise(tiles.where(F.col("few") > 0)).hint("merge"), _TILE_KEY
        )
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replicate_col: str
    ) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        return df.withColumn(
            salt_col, F.pmod(F.xxhash64("node"), F.col(salt_col))
        ).withColumn(replicate_col, all_salts)

    minority_members = salt_and_replicate(
        mixed_tile_members.where(F.col("root") != F.col("largest")), "few", "all"
    )
    is_canonical_order = (F.col("other.root") == F.col("other.largest")) | (
        F.col("one.root") < F.col("other.root")
    )
    should_compare = (F.col("one.previous") != F.col("other.previous")) & (
        F.col("one.home") | F.col("other.home")
    )
    return _find_candidate_pairs(
        minority_members,
        salt_and_replicate(mixed_tile_members, "all", "few"),
        [*_TILE_KEY, "few", "all"],
        is_canonical_order & should_compare,
        least,
    )


def _find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    predicate: Column,
    least: Fraction,
) -> DataFrame:
    """Join on ``join_keys`` and return the pairs that satisfy ``predicate`` and the positional and bitmap filters."""
    word_indices = range(SIGNATURE_WORDS)
    hamming_distance = sum(
        F.bit_count(F.col("one.signature")[n].bitwiseXOR(F.col("other.signature")[n]))
        for n in word_indices
    )
    overlap_bounds = (
        F.least("one.remaining", "other.remaining"),
        (F.col("one.shared") + F.col("other.shared") - hamming_distance) / 2,
    )
    conditions = [F.col(f"one.{key}") == F.col(f"other.{key}") for key in join_keys]
    conditions += [
        predicate,
        *(_meets_jaccard_threshold(bound, least) for bound in overlap_bounds),
    ]
    pairs = left.alias("one").join(right.alias("other").hint("merge"), conditions)
    candidate_score = overlap_bounds[1] / (F.col("one.size") + F.col("other.size"))
    return pairs.select(
        "one.node",
        F.col("other.node").alias("partner"),
        candidate_score.alias("promise"),
    )


def _select_best_pair_per_member(pairs: DataFrame) -> DataFrame:
    return _deduplicate_pairs(
        pairs.groupBy("node").agg(F.max_by("partner", "promise").alias("partner"))
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.greatest("node", "partner").alias("high"),
        F.least("node", "partner").alias("low"),
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, least: Fraction
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold, with that similarity and both digests."""

    @F.arrow_udf("long")
    def count_overlap(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        array_pairs = (
            (left.values.to_numpy(), right.values.to_numpy())
            for left, right in zip(left_sets, right_sets)
        )
        match_masks = (
            right.take(right.searchsorted(left), mode="clip") == left
            for left, right in array_pairs
        )
        return pa.array(map(np.count_nonzero, match_masks), pa.int64())

    joined = pairs.join(
        shingle_sets.alias("one").hint("merge"), F.col("high") == F.col("one.node")
    )
    joined = joined.join(
        shingle_sets.alias("other").hint("merge"), F.col("low") == F.col("other.node")
    )
    # Mark the UDF nondeterministic, or Spark would evaluate it once for the filter and again for the projection.
    joined = joined.withColumn(
        "common", count_overlap.asNondeterministic()("one.shingles", "other.shingles")
    )
    overlap = F.col("common")
    jaccard = (overlap / (F.col("one.size") + F.col("other.size") - overlap)).alias(
        "jaccard"
    )
    edges = joined.where(_meets_jaccard_threshold(overlap, least))
    return edges.select(
        "high",
        "low",
        "one.digest",
        F.col("other.digest").alias("other_digest"),
        jaccard,
    )


def _meets_jaccard_threshold(
    overlap: Column,
    least: Fraction,
    left_size_col: str = "one.size",
    right_size_col: str = "other.size",
) -> Column:
    return (
        overlap * least.denominator
        >= (F.col(left_size_col) + F.col(right_size_col) - overlap) * least.numerator
    )


def _add_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.toDF("node", "root").hint("merge")
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
