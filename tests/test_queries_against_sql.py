"""Test each query against its reference SQL, where one is defined."""

import importlib

import pytest

from gaugeloom.plans.catalogue import QUERIES
from tests.support import assert_matches_sql, write_plant


def _get_reference_sql(query_name: str) -> str | None:
    try:
        return getattr(
            importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
            query_name.upper(),
            None,
        )
    except ModuleNotFoundError:
        return None


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}


@pytest.fixture(scope="module")
def empty_plant(tmp_path_factory):
    return write_plant(tmp_path_factory.mktemp("empty-plant"), {})


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_plant_data(spark, plant, name):
    assert_matches_sql(QUERIES[name](spark, plant), REFERENCE_SQL[name], plant)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.usefixtures("as_if_huge")
def test_matches_sql_on_edge_case_data_with_hot_keys(spark, awkward_plant, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_plant), REFERENCE_SQL[name], awkward_plant
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, empty_plant, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_plant), REFERENCE_SQL[name], empty_plant
    )
