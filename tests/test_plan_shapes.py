"""Check the physical plan properties that keep queries fast on large tables."""

import re

import pytest

from smearlab.plans import archive, grading, runs


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query):
        query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_split_is_applied_without_shuffle(plan_of, small_ranges):
    assert not re.search("Exchange|Window|Sort", plan_of(archive.three_way_split))


def test_select_subset_uses_partition_pruning(plan_of):
    assert re.search(
        r"PartitionFilters: .*subset#\d+ = validation", plan_of(archive.select_subset)
    )


def test_binary_metrics_use_one_shuffle_with_column_pruning_and_predicate_pushdown(
    plan_of,
):
    plan = plan_of(grading.binary_metrics)
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "ReadSchema: struct<run_id:bigint,label:int,score:double>" in plan
    assert "LessThanOrEqual(score,1.0)" in plan


@pytest.mark.parametrize(
    "query",
    [
        grading.roc_curve,
        grading.roc_auc,
        grading.missed_infections,
        archive.epoch_order,
    ],
)
def test_all_windows_are_partitioned_or_ordered_by_range(plan_of, small_ranges, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(query)
    )
    assert windows and all("_range" in window for window in windows)


@pytest.mark.parametrize("query", [runs.replay_training_rules, grading.epoch_metrics])
def test_history_windows_share_one_shuffle_after_pre_aggregation(plan_of, query):
    assert len(re.findall(r"\) Exchange", plan_of(query))) == 2
