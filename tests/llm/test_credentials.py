"""Test credential detection and redaction. All keys, passwords, usernames and hosts here are fake."""

import hashlib
import random
import re

import pytest

from gaugeloom.llm.credentials import find_credentials, redact_credentials
from gaugeloom.llm.queries import credential_report
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    stored,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "Made/Up+0" * 4 + "Test"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

SECRET_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_secret_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_reference(spark):
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "𝄞é",
        "abc",
        "AKIA",
        FAKE_ACCESS_KEY_ID,
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:12],
    ]
    rng = random.Random(1)
    rows = make_edge_case_documents() + [
        (100 + i, "".join(rng.choices(fragments, k=30))) for i in range(300)
    ]
    rows += [
        (1, "token=token = abcdefgh"),
        (2, f"é {FAKE_HEX_TOKEN} " * 5000),
        (None, FAKE_HEX_TOKEN),
        (3, FAKE_HEX_TOKEN),
        (3, FAKE_HEX_TOKEN),
        (3, FAKE_ACCESS_KEY_ID),
    ]
    findings = find_credentials(documents(spark, rows)).collect()
    high_confidence = [
        (doc_id, [span for span in spans if span.kind in SECRET_RULES])
        for doc_id, spans in findings
    ]
    assert to_multiset(high_confidence) == to_multiset(
        (doc_id, find_secret_spans(text)) for doc_id, text in rows
    )


def test_low_confidence_spans_require_nearby_supporting_match(spark):
    cases = {
        f"a bare {FAKE_SECRET_KEY} here": [],
        "user=alice at https://db.example.test": [],
        f"{FAKE_SECRET_KEY} pwd=hunter2": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        f"{FAKE_SECRET_KEY}\n \n{FAKE_ACCESS_KEY_ID}": [("access", FAKE_ACCESS_KEY_ID)],
        "login: alice\npwd: hunter2\n\nuser=bob": [
            ("user", "alice"),
            ("pass", "hunter2"),
        ],
        "postgres://alice:hunter2@db.example.test:5432/x": [
            ("userinfo", "hunter2"),
            ("host", "db.example.test:5432"),
        ],
        "host=https://db.example.test secret=hunter22": [
            ("host", "db.example.test"),
            ("assign", "hunter22"),
        ],
    }
    texts = list(cases)
    findings = find_credentials(documents(spark, list(enumerate(texts)))).collect()
    assert {
        texts[i]: [(kind, texts[i][start:end]) for kind, start, end in spans]
        for i, spans in findings
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'𝄞 token = "{FAKE_HEX_TOKEN}" é {FAKE_ACCESS_KEY_ID}': '𝄞 token = "[REDACTED]" é [REDACTED]',
        FAKE_HEX_TOKEN + FAKE_ACCESS_KEY_ID: "[REDACTED]",
    }
    docs_df = documents(
        spark,
        make_edge_case_documents()
        + [(doc_id, text) for text in cases for doc_id in (8, 8, None)],
    )
    redacted_df = redact_credentials(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = make_edge_case_documents() + [
        (doc_id, text) for text in cases.values() for doc_id in (8, 8, None)
    ]
    assert to_multiset(redacted_df, "doc_id", "text") == to_multiset(expected)
    assert not any(row.spans for row in find_credentials(redacted_df).collect())


def test_recomputes_n_chars_only_for_redacted_rows(spark):
    docs_df = documents(
        spark, [(1, FAKE_HEX_TOKEN), (2, "clean"), (3, None)]
    ).selectExpr("*", "99L AS n_chars")
    assert to_multiset(
        redact_credentials(docs_df, mask="***"), "doc_id", "n_chars"
    ) == to_multiset([(1, 3), (2, 99), (3, 99)])


@pytest.mark.parametrize("operator", [find_credentials, redact_credentials])
def test_handles_empty_input_and_uses_no_python_udfs(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(operator(documents(spark, [(1, FAKE_HEX_TOKEN)]))),
    )


def test_credential_report_matches_reference(spark, plant):
    def build_expected_row(doc_id, text):
        spans = find_secret_spans(text, group=0)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in SECRET_RULES),
            digest,
        )

    assert to_multiset(credential_report(spark, plant).drop("spans")) == to_multiset(
        build_expected_row(*row) for row in stored(plant)
    )


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'𝄞 Token = "{FAKE_HEX_TOKEN}"': "assign:2:43,hex:11:43",
        "password=short": "",
        f"é {FAKE_ACCESS_KEY_ID}": "access:2:22",
    }
    documents(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (i, spans, hashlib.sha256(spans.encode()).hexdigest())
        for i, spans in enumerate(cases.values())
    ]
    assert to_multiset(
        credential_report(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == to_multiset(expected)
