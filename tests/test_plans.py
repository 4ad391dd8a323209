"""Test the physical plan properties that matter at scale: shuffles, pushdown, join strategy and skew handling."""

import re
from unittest.mock import Mock

import pytest

from gaugeloom.domain import SERIES_KEY
from gaugeloom.operators import faults
from gaugeloom.operators.skew import find_hot_keys
from gaugeloom.plans.catalogue import QUERIES
from gaugeloom.sources.tables import plant_table


@pytest.fixture
def plan(spark, small_plant, capsys):
    def explain(name: str, transform=lambda df: df) -> str:
        transform(QUERIES[name](spark, small_plant)).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "history_minute_kpi",
        "inference_features",
        "lag_correlation",
        "m_of_n_alarm",
        "smoothed_readings",
        "spectral_features",
        "training_features",
    ],
)
def test_query_uses_single_shuffle(plan, name):
    assert count_plan_nodes(plan(name), "Exchange") == 1


def test_current_alert_avoids_global_sort_and_pushes_down_filter(plan):
    plan_text = plan("current_alert")
    assert (
        count_plan_nodes(plan_text, "TakeOrderedAndProject"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 0)
    assert "GreaterThanOrEqual(score_anomalie,0.7)" in plan_text


def test_alert_board_pushes_down_time_filter_and_prunes_columns(plan):
    plan_text = plan("alert_board")
    assert "GreaterThan(ts," in plan_text
    assert "valeur" not in plan_text


def test_top_risk_machines_applies_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_risk_machines"))


def test_small_reports_table_uses_broadcast_hash_join(plan):
    plan_text = plan("score_by_regime")
    assert count_plan_nodes(plan_text, "BroadcastHashJoin") == 1
    assert "NestedLoop" not in plan_text


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_filter_is_pushed_down(spark, small_plant, capsys):
    readings_df = plant_table(spark, small_plant, "reading_history")
    readings_df.filter(find_hot_keys(readings_df, SERIES_KEY).condition).explain(
        "formatted"
    )
    assert re.search(
        r"PushedFilters: .*In\(machine_id, .*pump-77", capsys.readouterr().out
    )


@pytest.mark.usefixtures("as_if_huge")
def test_rows_far_from_any_report_are_not_shuffled(spark, plant, monkeypatch):
    monkeypatch.setattr(faults, "as_of", Mock(wraps=faults.as_of))
    marked_df = faults.mark_faults(
        *(
            plant_table(spark, plant, name)
            for name in ("score_history", "fault_reports")
        )
    )
    assert (
        faults.as_of.call_args.args[0].count()
        < 2 * marked_df.filter("faulty").count()
        < marked_df.count() / 2
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    ["inference_features", "m_of_n_alarm", "score_by_regime", "trailing_minute_mean"],
)
def test_hot_key_windows_are_partitioned_by_slice(plan, name):
    plan_text = plan(name)
    assert "windowspecdefinition(_slice" in plan_text
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan_text)
