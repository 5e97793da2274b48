"""Tests for in-task gradient boosting, compared with Spark ML by scoring the saved trees row by row."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests import brute_force
from tests.compare import collect_rows
from tests.market import seconds_after_open
from tickloom.plans.fitting import fit_trees
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.settings import Settings

SETTINGS = Settings(trees=12)


def make_synthetic_examples(spark, rows_per_scope: dict[str, int]) -> DataFrame:
    """Generate noisy labels driven by a two-feature interaction, plus constant, discrete and sparse features."""
    rows = []
    for seed, (scope, size) in enumerate(rows_per_scope.items()):
        rng = np.random.default_rng(seed)
        x = rng.normal(size=(size, len(FEATURE_COLUMNS)))
        x[:, 2], x[:, 3], x[:, 4] = 7.0, x[:, 3].round(), np.maximum(x[:, 4], 0)
        labels = x[:, 0] * x[:, 1] + x[:, 3] + x[:, 4] + rng.normal(size=size) > 1
        rows += [
            (
                scope,
                size,
                int(labels.sum()),
                seconds_after_open(n),
                scope,
                n,
                int(labels[n]),
                x[n].tolist(),
            )
            for n in range(size)
        ]
    scope_ddl = "scope string, train_rows long, train_up long"
    key_ddl = "ts timestamp, trading_symbol string, tick_id long"
    return spark.createDataFrame(
        rows, f"{scope_ddl}, {key_ddl}, label int, x array<double>"
    )


def test_in_task_boosting_matches_spark_ml(spark, tmp_path):
    examples_df = make_synthetic_examples(spark, {"large": 2503, "small": 2001})
    mixed_models, reference_models = (
        collect_rows(
            fit_trees(
                examples_df,
                replace(SETTINGS, task_boosting_rows=row_limit),
                f"{tmp_path}/{row_limit}",
                True,
            ),
            "scope",
        )
        for row_limit in (2001, 0)
    )
    assert [model["scope"] for model in mixed_models] == ["large", "small"]
    for model, reference in zip(mixed_models, reference_models, strict=True):
        assert list(map(len, model["trees"])) == list(map(len, reference["trees"]))
        assert model["importance"] == pytest.approx(reference["importance"])
        for x in np.random.default_rng(9).normal(size=(300, len(FEATURE_COLUMNS))):
            assert brute_force.predict_tree_probability(model, x) == pytest.approx(
                brute_force.predict_tree_probability(reference, x)
            )


def test_job_count_does_not_grow_with_models_or_trees(spark, tmp_path):
    sc, job_counts = spark.sparkContext, []
    for num_scopes, num_trees in ((2, 2), (32, 40)):
        examples_df = make_synthetic_examples(
            spark, {str(i): 100 for i in range(num_scopes)}
        )
        sc.setLocalProperty("spark.jobGroup.id", f"{num_scopes} small models")
        try:
            models = fit_trees(
                examples_df, Settings(trees=num_trees), f"{tmp_path}/{num_scopes}", True
            ).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert [len(model.trees) for model in models] == [num_trees] * num_scopes
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{num_scopes} small models"))
        )
    assert 0 < job_counts[1] <= job_counts[0]


def test_model_with_150k_rows_uses_in_task_boosting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickloom.plans.fitting._boost_one_by_one", None)
    num_rows = 150_000
    examples_df = spark.range(num_rows).selectExpr(
        "'busy' AS scope",
        f"{num_rows}L AS train_rows",
        f"{num_rows // 4}L AS train_up",
        "timestamp_seconds(id) AS ts",
        "'A' AS trading_symbol",
        "id AS tick_id",
        "int(id % 4 = 0) AS label",
        f"array_insert(array_repeat(7d, {len(FEATURE_COLUMNS) - 1}), 1, double(id % 4)) AS x",
    )
    (model,) = collect_rows(
        fit_trees(examples_df, Settings(trees=3), str(tmp_path), True)
    )
    assert model["importance"] == [1] + [0] * (len(FEATURE_COLUMNS) - 1)
    assert model["scaler_mean"][:2] + model["scaler_scale"][:2] == pytest.approx(
        [1.5, 7, 1.25**0.5, 1]
    )
    assert not list(tmp_path.iterdir())


def test_models_are_scheduled_largest_first_in_separate_tasks(spark, tmp_path):
    rows_per_scope = {f"period {i}": 60 + 7 * i % 12 for i in range(12)}
    models_df = fit_trees(
        make_synthetic_examples(spark, rows_per_scope),
        Settings(trees=1),
        str(tmp_path),
        True,
    )
    scopes_by_partition = models_df.rdd.map(lambda model: model.scope).glom().collect()
    assert list(filter(None, scopes_by_partition)) == [
        [scope]
        for scope in sorted(rows_per_scope, key=rows_per_scope.get, reverse=True)
    ]
