"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample text. Each phrase costs log2 of
the sample's length, the size of a pointer into it. The predicted language is the one that needs the fewest bits.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    release_idle_memory,
    slice_by_text_bytes,
)
from gaugeloom.llm.suffix_automaton import (
    Transitions,
    count_phrases,
    parsing_table,
    build_suffix_automaton,
)

UNDETERMINED = "und"

# The model is serialized with the tasks. With the default sample size it takes about 3 MB per language.
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_NON_LETTERS_PATTERN = r"[^\p{L}\p{M}]+"

# Texts are split into lanes of this many bytes for vectorized parsing. Each lane starts a new phrase in every language.
_LANE_LENGTH = 256
_BATCH_BYTES = 2**24

# Symbol for bytes that appear in no sample, and for lane padding. The parser skips it.
_UNKNOWN_SYMBOL = 0


class LanguageModel(NamedTuple):
    """A suffix automaton and phrase cost in bits for each language, plus the byte-to-symbol translation table."""

    languages: Sequence[str]
    automata: Sequence[Transitions]
    phrase_bits: np.ndarray
    symbols: bytes


def train_language_model(
    labelled_docs: DataFrame, sample_size: int = 256, excerpt_chars: int = 512
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and a ``text`` that contains a letter; nothing else is read.

    The sample is bounded: for each language, one excerpt of ``excerpt_chars`` characters from each of at most
    ``sample_size`` distinct texts. Both are selected by text hash, so duplicates and row order have no effect.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    valid_docs = valid_docs.select(
        F.col("lang").cast("string").alias("lang"),
        "text",
        F.xxhash64("text").alias("hash"),
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("hash"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return build_model({})

    # Downsample to about twice the sample size first, so ranking within a language stays cheap at any scale.
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, 2 * (sample_size + 16) / count)
        )
    )
    sample_key = F.shiftrightunsigned("hash", 11) / 2.0**53
    start = (
        F.pmod("hash", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpt = _normalize_text(F.substring("text", start, excerpt_chars))
    sampled = valid_docs.filter(sample_key < fractions[F.col("lang")]).select(
        "lang", sample_key.alias("draw"), excerpt.alias("excerpt")
    )
    ranked = sampled.distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    samples: dict[str, bytes] = {}
    for row in sorted(ranked.filter(F.col("rank") <= sample_size).collect()):
        samples[row.lang] = samples.get(row.lang, b"") + row.excerpt.encode()
    return build_model(samples)


def build_model(samples: dict[str, bytes]) -> LanguageModel:
    """Build a model from one sample of lowercase words per language."""
    alphabet = sorted(set().union(*samples.values()))
    symbols = bytes(
        alphabet.index(byte) + 1 if byte in alphabet else _UNKNOWN_SYMBOL
        for byte in range(256)
    )
    languages = sorted(samples)
    automata = [
        build_suffix_automaton(samples[lang].translate(symbols)) for lang in languages
    ]
    return LanguageModel(
        languages,
        automata,
        np.log2([len(samples[lang]) for lang in languages]),
        symbols,
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct column of ``lang_pred`` and ``score``; see :func:`identify_languages`."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        release_idle_memory()
        return pa.concat_arrays(
            [
                _predict(model, texts[batch_slice])
                for batch_slice in slice_by_text_bytes(texts, _BATCH_BYTES)
            ]
        )

    return predict(F.when(text.rlike(_LETTER_PATTERN), _normalize_text(text)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` to every row, using only the row's full text and without a shuffle.

    The score is the top language's normalized probability ``2 ** -bits``, times the fraction of the text's letter bytes
    seen in any sample, so text in an unknown script scores low. Ties are broken alphabetically by language. The result
    is ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    """
    prediction = predict_language(F.col("text"), model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, score_threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that match one of the model's languages with a score above ``score_threshold``."""
    return docs.filter(
        predict_language(F.col("text"), model)["score"] > score_threshold
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, pad it with spaces and collapse each run of non-letters into a single space."""
    return F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text), F.lit(" ")), _NON_LETTERS_PATTERN, " "
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    data, offsets = flatten_to_bytes(texts)
    label_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages and len(data):
        lanes, text_indices = _split_into_lanes(
            data.tobytes().translate(model.symbols), offsets
        )

        def sum_by_text(lane_counts: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, lane_counts, len(texts))

        # Build one parsing table at a time, so memory does not grow with the number of languages.
        build_table = partial(
            parsing_table, symbols=max(model.symbols) + 1, skipped=_UNKNOWN_SYMBOL
        )
        phrase_counts = [
            sum_by_text(count_phrases(build_table(automaton), lanes))
            for automaton in model.automata
        ]
        bits = np.column_stack(phrase_counts) * model.phrase_bits
        confidence = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        space_counts = sum_by_text((lanes == model.symbols[ord(" ")]).sum(axis=0))
        known_bytes = sum_by_text((lanes != _UNKNOWN_SYMBOL).sum(axis=0)) - space_counts
        letter_bytes = np.diff(offsets) - space_counts
        label_indices = np.where(letter_bytes > 0, bits.argmin(axis=1), label_indices)
        scores = confidence * known_bytes / np.maximum(letter_bytes, 1)
    labels = pa.array([*model.languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
    )


def _split_into_lanes(
    symbols: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded, fixed-length lanes. Return a matrix with one lane per column and each lane's text index."""
    lanes_per_text = -(-np.diff(offsets) // _LANE_LENGTH)
    padded_offsets = lengths_to_offsets(lanes_per_text * _LANE_LENGTH)
    padded = bytearray([_UNKNOWN_SYMBOL]) * padded_offsets[-1]
    for dest_start, src_start, src_end in zip(
        padded_offsets.tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        padded[dest_start : dest_start + src_end - src_start] = symbols[
            src_start:src_end
        ]
    return np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, _LANE_LENGTH).T
    ), lengths_to_parent_indices(lanes_per_text)
