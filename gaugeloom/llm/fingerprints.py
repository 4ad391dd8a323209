"""Merkle tree document fingerprints, computed with built-in Spark functions and no shuffle.

Text is split into sections on empty lines, and sections into paragraphs on line breaks. The root hashes its sections, a
section its paragraphs, and a paragraph its sentences, all with SHA-256. Splitting is lossless, so equal roots imply equal
texts. When roots differ, only the sections with different hashes need to be traversed to find the edits.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.documents import bind_once, nest_rows, unnest_rows

_SECTION_BREAK = "\n\n"
_PARAGRAPH_BREAK = "\n"
_SENTENCE_BREAK = r"\. "


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text: a ``root`` hash and nested ``sections``, ``paragraphs`` and ``sentences``.

    Every node below the root has a ``hash`` and its text length in ``chars``. Null text is treated as empty.
    """

    def build_sentence(segment: Column) -> Column:
        return F.struct(
            _hash_node("sentence", segment).alias("hash"),
            F.length(segment).alias("chars"),
        )

    def make_builder(
        level: str,
        sep: str,
        children_field: str,
        build_child: Callable[[Column], Column],
    ) -> Callable[[Column], Column]:
        def build_node(segment: Column, nodes: Column) -> Column:
            digest = _hash_node(level, F.concat_ws("", nodes["hash"])).alias(
                "root" if level == "root" else "hash"
            )
            return F.struct(
                digest, F.length(segment).alias("chars"), nodes.alias(children_field)
            )

        return lambda segment: bind_once(
            F.transform(F.split(segment, sep), build_child),
            lambda nodes: build_node(segment, nodes),
        )

    build_paragraph = make_builder(
        "paragraph", _SENTENCE_BREAK, "sentences", build_sentence
    )
    build_section = make_builder(
        "section", _PARAGRAPH_BREAK, "paragraphs", build_paragraph
    )
    return make_builder("root", _SECTION_BREAK, "sections", build_section)(
        F.coalesce(text, F.lit(""))
    )


def find_new_paragraphs(tree: Column, baseline: Column) -> Column:
    """Return the paragraphs in ``tree`` but not in ``baseline``, in document order.

    Each has zero-based ``section`` and ``paragraph`` indices and its length in ``chars``. Sections whose hash appears in
    ``baseline`` are skipped. Moved text does not count as new, and duplicate new paragraphs are listed only once.
    """
    sections = tree["sections"]

    def expand_section(section_index: Column) -> Column:
        def with_location(node: Column, paragraph_index: Column) -> Column:
            location = F.struct(
                section_index.alias("section"),
                paragraph_index.alias("paragraph"),
                node["chars"].alias("chars"),
            )
            return F.struct(node["hash"].alias("hash"), location.alias("where"))

        return F.transform(sections[section_index]["paragraphs"], with_location)

    def locate_new(candidates: Column) -> Column:
        positions = _find_new_hash_positions(
            candidates["hash"], _flatten_paragraphs(baseline)["hash"]
        )
        return F.transform(positions, lambda position: candidates[position]["where"])

    return bind_once(
        F.flatten(
            F.transform(
                _find_new_hash_positions(
                    sections["hash"], baseline["sections"]["hash"]
                ),
                expand_section,
            )
        ),
        locate_new,
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct leaves, weighted by length plus one. Identical texts score 1."""

    def leaf_labels(tree: Column) -> Column:
        # Spark intersects arrays of strings by hashing, but arrays of structs by comparing all pairs.
        leaves = F.flatten(_flatten_paragraphs(tree)["sentences"])
        return F.array_distinct(
            F.transform(
                leaves, lambda leaf: F.concat_ws(" ", leaf["chars"] + 1, leaf["hash"])
            )
        )

    def sum_weights(labels: Column) -> Column:
        weights = F.transform(
            labels, lambda label: F.substring_index(label, " ", 1).cast("long")
        )
        return F.aggregate(
            weights, F.lit(0).cast("long"), lambda acc, weight: acc + weight
        )

    def dice_score(pair: Column) -> Column:
        return (
            2
            * sum_weights(F.array_intersect(pair[0], pair[1]))
            / sum_weights(F.flatten(pair))
        )

    return F.when(left["root"] == right["root"], 1.0).otherwise(
        bind_once(F.array(leaf_labels(left), leaf_labels(right)), dice_score)
    )


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the Merkle ``tree`` of each full text, and its root hash as ``fingerprint``. Duplicate rows get the same values."""
    return docs.withColumn("tree", build_merkle_tree(F.col(text_col))).withColumn(
        "fingerprint", F.col("tree.root")
    )


def compare_versions(df: DataFrame, text_col: str, *version_cols: str) -> DataFrame:
    """Compare ``text_col`` with each of ``version_cols`` in every row, treating null text as empty.

    Adds ``fingerprint`` and, for each version column ``v``: ``v_fingerprint``, ``near_v`` (the similarity score) and
    ``v_changes`` (the paragraphs that are new in that version).
    """
    trees = {
        f"{name}_tree": build_merkle_tree(F.col(name))
        for name in (text_col, *version_cols)
    }
    baseline = F.col(f"{text_col}_tree")
    new_columns = {"fingerprint": baseline["root"]}
    for name in version_cols:
        version_tree = F.col(f"{name}_tree")
        new_columns[f"{name}_fingerprint"] = version_tree["root"]
        new_columns[f"near_{name}"] = tree_similarity(baseline, version_tree)
        new_columns[f"{name}_changes"] = find_new_paragraphs(version_tree, baseline)
    return unnest_rows(nest_rows(df, **trees), **new_columns)


def _hash_node(level: str, content: Column) -> Column:
    """Hash ``content`` with a ``level`` prefix for domain separation, so a sentence cannot collide with an internal node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _flatten_paragraphs(tree: Column) -> Column:
    return F.flatten(tree["sections"]["paragraphs"])


def _find_new_hash_positions(hashes: Column, known_hashes: Column) -> Column:
    """Return the first position of each value in ``hashes`` that is not in ``known_hashes``, in ascending order.

    Individual lookups would take quadratic time. Instead, each new hash gets a sentinel that sorts just before its first
    occurrence.
    """

    def make_entry(value: Column, position: Column) -> Column:
        return F.struct(value.alias("hash"), position.alias("place"))

    def take_after_sentinels(positions: Column) -> Column:
        return F.filter(positions, lambda _, i: F.get(positions, i - 1) == -1)

    sentinels = F.transform(
        F.array_except(hashes, known_hashes), lambda value: make_entry(value, F.lit(-1))
    )
    return F.sort_array(
        bind_once(
            F.sort_array(F.concat(F.transform(hashes, make_entry), sentinels))["place"],
            take_after_sentinels,
        )
    )
