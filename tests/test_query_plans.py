"""Tests for physical plan properties that query results alone would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from tickloom.plans import labels, options, signals
from tickloom.sources import ticks


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_history_scan_pushes_down_filters(plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(ticks.tick_history_scan)
    )
    assert "GreaterThan(ts" in pushed_filters
    assert "EqualTo(trading_symbol" in pushed_filters


@pytest.mark.parametrize(
    "query",
    [options.volatility_surface, signals.tree_score],
    ids=lambda query: query.__name__,
)
def test_python_udf_is_evaluated_once_per_row(plan_of, query):
    assert parse_plan_operators(plan_of(query)).count("ArrowEvalPython") == 1


@pytest.mark.usefixtures("small_tasks", "no_broadcasts")
def test_global_row_numbering_is_distributed_across_partitions(spark, data_dir):
    numbered_pdf = (
        labels.chronological_split(spark, data_dir)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert numbered_pdf["task"].value_counts(normalize=True).max() < 0.5


def test_sequences_are_built_without_windowed_collect_list(plan_of):
    windows = re.findall(
        r"^Arguments: .*windowspecdefinition.*",
        plan_of(labels.scoring_sequences),
        re.MULTILINE,
    )
    assert windows and not any("collect_list" in window for window in windows)


@pytest.mark.parametrize("run_rows", [7, 100])
def test_sequences_are_independent_of_run_length(
    spark, data_dir, monkeypatch, run_rows
):
    expected = sorted(labels.scoring_sequences(spark, data_dir).collect())
    monkeypatch.setattr(labels, "_SEQUENCES_PER_RUN", run_rows)
    assert (
        expected
        and sorted(labels.scoring_sequences(spark, data_dir).collect()) == expected
    )
