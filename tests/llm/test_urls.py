"""Tests for wildcard matching (compared with ``fnmatch``) and URL filtering. All URLs are synthetic."""

import posixpath
from fnmatch import fnmatchcase
from itertools import product
from urllib.parse import quote

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeloom.llm.queries import URL_RULES
from gaugeloom.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    WildcardAutomaton,
    canonical_path,
    apply_url_rules,
    filter_allowed_urls,
)
from tests.llm.support import to_multiset, documents, get_physical_plan


@settings(deadline=None)
@given(
    st.lists(st.text("abé*?", max_size=9), max_size=60),
    st.lists(st.text("abé𝄞", max_size=10), max_size=20),
)
def test_automaton_returns_first_matching_glob(globs, texts):
    globs = ["x" * 61, *globs]
    expected = [
        next((n for n, glob in enumerate(globs) if fnmatchcase(text, glob)), -1)
        for text in texts
    ]
    assert (
        WildcardAutomaton(globs).first_match(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_url_edge_cases(spark):
    long_path = "/en/" + "x" * 20_000
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.net/en/", "", "", None, ALLOW),
        (
            "http://A.Example.NET/en/x?q=://y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://net/\n", "net", "/\n", "net/", BLOCK),
        ("http://É.network/a.net/", "É.network", "/a.net/", None, ALLOW),
        (
            f"://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
    ] * 2
    pages_df = documents(spark, [(None, case[0]) for case in cases])
    assert to_multiset(
        apply_url_rules(pages_df, URL_RULES, url="text"),
        "text",
        "host",
        "path",
        "rule",
        "verdict",
    ) == to_multiset(cases)


def test_wildcards_and_tie_breaking_in_large_rule_set(spark):
    rules = [UrlRule(BLOCK, f"host{number}.test") for number in range(3000)]
    rules += [
        UrlRule(ALLOW, "*bets*.test", "/?/"),
        UrlRule(ALLOW, "a.test", "/x*"),
        UrlRule(BLOCK, "a.test", "/*y"),
    ]
    cases = [
        ("http://www.host2999.test", "host2999.test", BLOCK),
        ("http://free-bets-now.test/é/1", "*bets*.test/?/", ALLOW),
        ("http://free.test/bets.test/a/", None, BLOCK),
        ("http://a.test/xy", "a.test/*y", BLOCK),
    ]
    pages_df = documents(spark, [(1, case[0]) for case in cases])
    assert to_multiset(
        apply_url_rules(pages_df, rules, default=BLOCK, url="text"),
        "text",
        "rule",
        "verdict",
    ) == to_multiset(cases)


def test_canonical_path_matches_standard_library(spark):
    expected = {
        f"/x%{code:02X}+%": f"/x{quote(bytes([code]), safe='')}+%"
        for code in range(256)
    }
    for segments in product(["é", "a.", "", ".", ".."], repeat=4):
        resolved = posixpath.normpath("/".join(["/.", *segments]))
        expected["/" + "/".join(segments)] = (
            resolved if segments[-1].strip(".") else f"{resolved.rstrip('/')}/"
        )
    pages_df = documents(spark, [(1, path) for path in expected])
    result_df = pages_df.select(
        "text", canonical_path(F.concat(F.lit("http://a.test"), "text"))
    )
    assert dict(result_df.collect()) == expected


def test_non_canonical_urls_cannot_bypass_rules(spark):
    blocked = [
        "a.net",
        "a.net.:8080/",
        "me:p@ss@A.NET/",
        "example.com@a.net",
        "example.com/%64%65/",
    ]
    blocked += [
        "example.com//de/",
        "example.net/en/%2E%2e/fr/",
        "example.net/en/" + "x/" * 2000 + "../" * 2001,
    ]
    allowed = [
        "example.net:443/fr/../en/.",
        "a.net@example.com/",
        "example.com/de%2F",
        "example.com/de%2F",
    ]
    allowed_rows = [
        (1, None),
        (None, ""),
        *((2, f"https://{address}") for address in allowed),
    ]
    pages_df = documents(
        spark, allowed_rows + [(3, f"https://{address}") for address in blocked]
    )
    assert to_multiset(
        filter_allowed_urls(pages_df, URL_RULES, url="text")
    ) == to_multiset(documents(spark, allowed_rows))


def test_empty_input_empty_rules_and_invalid_verdict(spark):
    assert apply_url_rules(documents(spark, []), URL_RULES, url="text").collect() == []
    assert to_multiset(
        apply_url_rules(documents(spark, [(1, "http://a.net/")]), [], url="text"),
        "verdict",
    ) == to_multiset([(ALLOW,)])
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(documents(spark, []), [UrlRule("deny", "net")])


def test_plan_reads_only_url_column_without_shuffle(spark, small_plant):
    plan = get_physical_plan(
        apply_url_rules(
            spark.read.parquet(f"{small_plant}/pages.parquet"), URL_RULES
        ).select("verdict")
    )
    assert "struct<url:string>" in plan
    assert "Exchange" not in plan
