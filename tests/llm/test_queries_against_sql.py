"""Compare the corpus queries with their reference SQL."""

import duckdb
import pytest

from gaugeloom.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    "name",
    ["trigram_scores", "url_verdicts", "near_copy_components", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, plant, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{plant}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result_df = getattr(queries, name)(spark, plant)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_tuples(result_df), expected.fetchall())
