"""URL filtering with a bit-parallel wildcard automaton (Shift-And with self-loops; Navarro and Raffinot, 2002).

Each rule character maps to one bit in a state vector of as many 64-bit words as needed. One shift and two masks per
URL byte advance all rules at once, and each step is vectorized across all URLs in a batch.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.arrays import flatten_to_bytes

ALLOW, BLOCK = "allow", "block"

# Maximum rule characters per automaton. The masks take 64 bytes per character and are serialized with the tasks.
MAX_STATES = 2**20

# Separates host and path in the automaton's input. Neither can contain it, and no wildcard matches it.
_SEPARATOR = "#"
_STATE_WORDS_PER_BATCH = 2**18
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_USERINFO_OR_PORT_PATTERN = r"(?s)^.*@|\.?(?::\d*+)?\z"

# A percent sign that does not escape a letter, a digit or one of ``-._~``, the unreserved characters of RFC 3986.
_PRESERVED_ESCAPE_PATTERN = r"(?i)%(?!2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``.

    In both host and path, ``*`` matches any sequence of characters and ``?`` matches one. The host is lowercased.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.net/en/``."""
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The glob pattern to match against a full canonical URL."""
        return f"*.{self.host.encode().lower().decode()}{_SEPARATOR}{self.path}*"


class WildcardAutomaton:
    """Finds the first glob that fully matches each text in a batch."""

    def __init__(self, globs: Sequence[str]):
        patterns = [list(_iter_glob_states(glob)) for glob in globs]
        states = [state for pattern in patterns for state in pattern]
        if len(states) > MAX_STATES:
            raise ValueError(
                f"The rules have {len(states)} characters; one automaton holds {MAX_STATES}"
            )
        sizes = np.array([len(pattern) for pattern in patterns], np.int64)
        self._last_bits = np.cumsum(sizes) - 1
        num_words = len(states) // 64 + 1
        self._enters, self._stays = np.zeros((2, 256, num_words), np.uint64)
        for bit, (entry_bytes, self_loop_bytes) in enumerate(states):
            self._enters[entry_bytes, bit // 64] |= np.uint64(1 << bit % 64)
            self._stays[self_loop_bytes, bit // 64] |= np.uint64(1 << bit % 64)
        self._initial = _bit_vector(self._last_bits - sizes + 1, num_words)
        self._accepting = _bit_vector(self._last_bits, num_words)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._initial))
        glob_indices = np.full(len(texts), -1, np.int32)
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._run(*flatten_to_bytes(texts[start : start + batch_size]))
                & self._accepting
            )
            matched_rows = np.flatnonzero(accepted.any(axis=1))
            word_indices = (accepted[matched_rows] != 0).argmax(axis=1)
            bits = accepted[matched_rows, word_indices]
            lowest_bit = 64 * word_indices + np.bitwise_count(~bits & (bits - 1))
            glob_indices[start + matched_rows] = np.searchsorted(
                self._last_bits, lowest_bit
            )
        return glob_indices

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's final state vector. Texts are sorted longest first so the active ones form a prefix."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        starts = offsets[order]
        states = np.tile(self._initial, (len(order), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            input_bytes = data[starts[:num_active] + position]
            active_states = states[:num_active]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            active_states &= self._stays[input_bytes]
            active_states |= shifted & self._enters[input_bytes]
        return states[np.argsort(order)]


def _iter_glob_states(glob: str) -> Iterator[tuple[list[int], list[int]]]:
    """For each glob state, yield the bytes that enter it from the previous state and the bytes on its self-loop."""
    wildcard_bytes = [byte for byte in range(256) if byte != ord(_SEPARATOR)]
    continuation_bytes = list(range(0x80, 0xC0))
    entry_bytes, self_loop_bytes = [], []
    for byte in glob.encode():
        if byte == ord("*"):
            self_loop_bytes = wildcard_bytes
            continue
        yield entry_bytes, self_loop_bytes
        entry_bytes, self_loop_bytes = (
            (sorted({*wildcard_bytes} - {*continuation_bytes}), continuation_bytes)
            if byte == ord("?")
            else ([byte], [])
        )
    yield entry_bytes, self_loop_bytes


def _bit_vector(bit_indices: np.ndarray, num_words: int) -> np.ndarray:
    flags = np.zeros(64 * num_words, bool)
    flags[bit_indices] = True
    return np.packbits(flags, bitorder="little").view("<u8")


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def canonical_host(url: Column) -> Column:
    """Normalize the result of :func:`extract_host` by stripping the userinfo, port and trailing dot."""
    return F.regexp_replace(extract_host(url), _USERINFO_OR_PORT_PATTERN, "")


def canonical_path(url: Column) -> Column:
    """Normalize the result of :func:`extract_path`.

    Decodes unreserved characters, collapses repeated slashes and resolves ``.`` and ``..``. Empty paths become ``/``.
    """
    escaped_path = F.replace(
        F.regexp_replace(extract_path(url), _PRESERVED_ESCAPE_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    path = F.url_decode(escaped_path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        directory = F.when(acc.endswith("/"), acc).otherwise(F.concat(acc, F.lit("/")))
        parent = F.regexp_replace(directory, r"/[^/]++/\z", "/")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", directory)
            .otherwise(F.concat(directory, segment))
        )

    return F.when(
        path.rlike(r"/[./]|^\z"),
        F.aggregate(F.split(path, "/"), F.lit("/"), resolve_segment),
    ).otherwise(path)


def apply_url_rules(
    df: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the matched rule's name) and ``verdict`` columns, without a shuffle.

    The longest matching rule takes precedence; ties go to block rules, then to the first listed. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path.
    URLs are never truncated, and duplicate rows get the same verdict.
    """
    decision = _evaluate_rules(F.col("host"), F.col("path"), rules, default)
    parsed_df = df.withColumns(
        {"host": extract_host(F.col(url)), "path": extract_path(F.col(url))}
    )
    return parsed_df.withColumns(
        {"rule": decision["rule"], "verdict": decision["verdict"]}
    )


def filter_allowed_urls(
    df: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Return the unmodified rows whose canonical host and path :func:`apply_url_rules` would allow.

    Matching on the canonical form prevents equivalent variants of a URL from bypassing a rule.
    """
    decision = _evaluate_rules(
        canonical_host(F.col(url)), canonical_path(F.col(url)), rules, default
    )
    return df.filter(decision["verdict"] == ALLOW)


def _evaluate_rules(
    host: Column, path: Column, rules: Sequence[UrlRule], default: str
) -> Column:
    """Match the host and path against the rules and return a struct column of ``rule`` and ``verdict``."""
    if unknown_verdicts := {default, *(rule.verdict for rule in rules)} - {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(f"Unknown verdicts: {sorted(unknown_verdicts)}")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    automaton = WildcardAutomaton([rule.glob for rule in ranked_rules])
    names = [*(rule.name for rule in ranked_rules), None]
    verdicts = [*(rule.verdict for rule in ranked_rules), default]

    @F.arrow_udf("rule string, verdict string")
    def match_rules_udf(urls: pa.Array) -> pa.Array:
        outcomes = pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(verdicts)], ["rule", "verdict"]
        )
        return outcomes.take(automaton.first_match(urls) % len(outcomes))

    return match_rules_udf(F.concat(F.lit("."), host, F.lit(_SEPARATOR), path))
