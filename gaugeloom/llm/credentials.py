"""Detect and redact credentials using built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates are always reported.
Weak candidates, such as a username or a bare key, are reported only if an interval join finds a complementary part
nearby in the same scope. A scope is a block of text delimited by blank lines.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.llm.documents import (
    bind_once,
    document_key,
    repeat_rows,
    revise_texts,
    text_or_empty,
)
from gaugeloom.sources.workspace import materialise

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialPattern(NamedTuple):
    """A detection rule. Candidates are the ``value`` parts of leftmost, non-overlapping matches of ``lead + value``.

    Both are Java regular expressions without capturing groups. Values shorter than ``shortest`` are dropped. With
    ``whole_match``, the reported span includes ``lead``, but lengths and distances are still measured on the value.
    """

    name: str
    role: str | None
    strong: bool
    lead: str
    value: str
    shortest: int = 1
    whole_match: bool = False


def _build_assignment_pattern(key_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?"""


_VALUE_PATTERN = r"[A-Za-z0-9+/_.=-]+"
_ANY_VALUE_PATTERN = r"""[^\s"',;\[]+"""
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64_CHAR_PATTERN}{{0,127}}{char_class})"
    for char_class in ("[0-9]", "[A-Z]", "[a-z]")
)

# This order breaks ties between candidates with the same start position.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        True,
        _build_assignment_pattern("password|passwd|secret|token|api_?key"),
        _VALUE_PATTERN,
        shortest=6,
    ),
    CredentialPattern("access", IDENTIFIER, True, "", "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", SECRET, True, "", "[0-9a-f]{24,}"),
    CredentialPattern(
        "key",
        SECRET,
        False,
        "",
        rf"""(?={_BASE64_CHAR_PATTERN}{{32}})(?<![^\s"':,]){_MIXED_CHARS_LOOKAHEAD}{_BASE64_CHAR_PATTERN}++={{0,2}}""",
    ),
    CredentialPattern(
        "pass",
        SECRET,
        False,
        _build_assignment_pattern("pwd|pass|passphrase|[_-]key|accountkey"),
        _ANY_VALUE_PATTERN,
        shortest=4,
    ),
    CredentialPattern("userinfo", SECRET, False, r"://[^\s/:@]*:", r"[^\s/@\[]+(?=@)"),
    CredentialPattern(
        "user",
        IDENTIFIER,
        False,
        _build_assignment_pattern(
            "user(?:name)?|login|(?:client|account|app|user)_?s?id"
        ),
        _ANY_VALUE_PATTERN,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        False,
        rf"(?:://(?:[^\s/@]*@)?|{_build_assignment_pattern('host|server')}(?!\w+://))",
        r"\w[\w.:-]*",
    ),
)

_SCOPE_BREAK = CredentialPattern("break", None, False, "", r"\n[ \t\r]*\n")


def find_credentials(
    docs: DataFrame,
    reach: int = 200,
    kinds: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row: the ``kind``, ``start`` and ``end`` of each finding, sorted by start.

    Positions are zero-based code point offsets with an exclusive end. A secret and an identifier or endpoint
    corroborate each other if they do not overlap and are at most ``reach`` characters apart. Null or empty texts have
    no spans, and each duplicate row gets its own result.
    """
    findings = repeat_rows(_find_spans_per_document(docs, reach, kinds), "copies")
    return findings.select("document.doc_id", "spans")


def redact_credentials(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    reach: int = 200,
    kinds: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Replace each contiguous run of detected spans in ``text`` with ``mask``, preserving all rows and columns.

    ``n_chars``, if present, is updated to match. Rows without spans, including those with null text, are unchanged.
    """
    findings = (
        _find_spans_per_document(docs, reach, kinds)
        .filter(F.size("spans") > 0)
        .select("document", "spans")
    )
    return revise_texts(
        docs, findings, lambda text: _mask_spans(text, F.col("spans"), mask)
    )


def _find_spans_per_document(
    docs: DataFrame, reach: int, kinds: Sequence[CredentialPattern]
) -> DataFrame:
    """Return ``copies`` and ``spans`` per distinct ``document``. Texts are read once and never shuffled."""
    kinds = [*kinds, _SCOPE_BREAK]
    scanned_docs = docs.select(
        document_key().alias("document"), _scan(text_or_empty(), kinds).alias("steps")
    )
    distinct_docs = materialise(
        scanned_docs.groupBy("document", "steps").agg(F.count("*").alias("copies"))
    )
    candidates = _explode_candidates(distinct_docs, kinds)
    findings = candidates.filter("strong").unionByName(
        _filter_corroborated(candidates.filter(~F.col("strong")), candidates, reach)
    )
    findings = findings.withColumn("start", F.col("end") - F.col("width"))

    def resolve_kind_name(span: Column) -> Column:
        kind_name = F.lit([kind.name for kind in kinds])[span["kind"]]
        return F.struct(
            kind_name.alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    sorted_spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "kind", "end"))), resolve_kind_name
    )
    spans_by_doc = findings.groupBy("document").agg(sorted_spans.alias("spans"))
    return (
        distinct_docs.drop("steps")
        .join(spans_by_doc, "document", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def _scan(text: Column, kinds: Sequence[CredentialPattern]) -> Column:
    """Extract all matches. Most texts contain no secret, so other patterns run only if a strong or secret one hits."""

    def extract_matches(is_primary: bool) -> Column:
        selected_kinds = [
            (kind_index, kind)
            for kind_index, kind in enumerate(kinds)
            if (kind.strong or kind.role == SECRET) == is_primary
        ]
        return F.concat(
            *(
                _extract_relative_matches(text, kind_index, kind)
                for kind_index, kind in selected_kinds
            )
        )

    return bind_once(
        extract_matches(True),
        lambda matches: F.when(
            F.size(matches) > 0, F.concat(matches, extract_matches(False))
        ),
    )


def _extract_relative_matches(
    text: Column, kind_index: int, kind: CredentialPattern
) -> Column:
    """Return each match's ``kind``, end offset relative to the previous match, value ``length`` and span ``width``.

    Spark cannot list the positions of all matches, but it can list the matches and the gaps between them.
    """
    pattern = f"{kind.lead}({kind.value})"

    def measure_segment(segment: Column) -> Column:
        advance = F.length(segment["gap"]) + F.length(segment["match"])
        length = F.length(segment["value"]).alias("length")
        width = F.length(segment["match" if kind.whole_match else "value"]).alias(
            "width"
        )
        return F.struct(
            F.lit(kind_index).alias("kind"), advance.alias("advance"), length, width
        )

    def measure_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segments = F.arrays_zip(
            gaps, matches, F.regexp_extract_all(text, F.lit(pattern), 1)
        )
        segments = segments.cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return F.when(
            F.size(matches) > 0, F.transform(segments, measure_segment)
        ).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), measure_matches)


def _explode_candidates(
    scanned_docs: DataFrame, kinds: Sequence[CredentialPattern]
) -> DataFrame:
    """Explode the matches into one row per candidate.

    The columns are ``document``, ``scope``, ``kind``, ``start``, ``end``, ``width``, ``strong`` and ``secret``.
    """

    def lookup_by_kind(values: list) -> Column:
        return F.lit(values)[F.col("kind")]

    matches = scanned_docs.select("document", F.posexplode("steps")).select(
        "document", "pos", "col.*"
    )
    with_end = matches.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("document", "kind").orderBy("pos")),
    )
    is_break = F.col("kind") == kinds.index(_SCOPE_BREAK)
    with_scope = with_end.withColumn(
        "scope",
        F.count_if(is_break).over(Window.partitionBy("document").orderBy("end")),
    )
    return with_scope.filter(
        ~is_break
        & (F.col("length") >= lookup_by_kind([kind.shortest for kind in kinds]))
    ).select(
        "document",
        "scope",
        "kind",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        "width",
        lookup_by_kind([kind.strong for kind in kinds]).alias("strong"),
        lookup_by_kind([kind.role == SECRET for kind in kinds]).alias("secret"),
    )


def _filter_corroborated(
    weak_candidates: DataFrame, candidates: DataFrame, reach: int
) -> DataFrame:
    """Return the weak candidates with a complementary part within ``reach`` characters. May contain duplicates.

    Both sides of the interval join are exploded into the position bins they overlap, so even a dense scope produces
    only a few pairs per candidate.
    """

    def explode_bins(margin: int) -> Column:
        start = F.col("start") - margin
        end = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(start / (reach + 1)), F.floor(end / (reach + 1)))
        )

    binned_weak = weak_candidates.withColumn("stretch", explode_bins(reach)).alias(
        "own"
    )
    binned_candidates = candidates.withColumn("stretch", explode_bins(0)).alias("other")
    gap = F.greatest(
        F.col("own.start") - F.col("other.end"), F.col("other.start") - F.col("own.end")
    )
    key_conditions = [
        F.col(f"own.{name}") == F.col(f"other.{name}")
        for name in ("document", "scope", "stretch")
    ]
    is_complementary = F.col("own.secret") != F.col("other.secret")
    return binned_weak.join(
        binned_candidates,
        [*key_conditions, is_complementary, gap.between(0, reach)],
        "left_semi",
    ).drop("stretch")


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the spans in ``text`` with ``mask``, merging overlapping or adjacent spans.

    With starts and ends sorted independently, the unmasked text lies between the n-th end and the next start.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("begin"), (end - start).alias("size")),
    )
    gaps = F.filter(
        gaps,
        lambda gap, index: (gap["size"] > 0) | (index == 0) | (index == F.size(spans)),
    )

    def extract_unmasked(characters: Column) -> Column:
        return F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap["begin"] + 1, gap["size"]), ""
            ),
        )

    # Slicing a character array takes linear time overall, whereas each substring call would rescan from the start.
    return F.array_join(bind_once(F.split(text, ""), extract_unmasked), mask)
