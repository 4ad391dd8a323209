"""Test shared operator helpers: row replication, joining findings, and running without the package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gaugeloom.llm.documents import (
    document_key,
    join_findings,
    repeat_rows,
    revise_texts,
)
from gaugeloom.llm.induced_sort import sorted_suffixes
from gaugeloom.operators.skew import BROADCAST_BYTES_SETTING
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    get_physical_plan,
)
from tests.support import session_settings


def test_repeat_rows_produces_exact_counts(spark):
    counts = [(copies, copies) for copies in (1, 2, 2**16, 2**16 + 1, 200_000)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "name long, copies long"), "copies"
    )
    assert to_multiset(repeated_df.groupBy("name").count()) == to_multiset(counts)


def test_pickled_task_code_runs_without_package_installed():
    script = (
        "import pickle, sys, numpy; sys.modules['gaugeloom'] = None; sort = pickle.load(sys.stdin.buffer);"
        "print(*next(sort(numpy.frombuffer(b'banana', 'u1'), 9)).positions)"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(sorted_suffixes)
    )
    assert output.split() == b"2 4 0 1 3 5".split()


@pytest.mark.parametrize(
    ("limit", "strategy"), [("100000", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_broadcasts_findings_only_below_size_threshold(spark, limit, strategy):
    rows = make_edge_case_documents()
    docs_df = documents(spark, rows)
    findings_df = (
        docs_df.filter("doc_id IS NULL OR doc_id = 8")
        .select(document_key().alias("document"))
        .distinct()
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: limit}):
        revised_df = revise_texts(
            docs_df,
            findings_df.selectExpr("*", "'new' AS better"),
            lambda _: F.col("better"),
        )
        unmatched_df = join_findings(docs_df, findings_df, "left_anti")
    assert strategy in get_physical_plan(revised_df)
    assert to_multiset(revised_df, "doc_id", "text") == to_multiset(
        (doc_id, "new" if doc_id in (None, 8) else text) for doc_id, text in rows
    )
    assert to_multiset(unmatched_df, "row.doc_id", "row.text") == to_multiset(
        row for row in rows if row[0] not in (None, 8)
    )
