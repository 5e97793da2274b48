"""Check the results and shuffle record counts of transformations that minimise shuffling of wide rows."""

from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import SECOND
from tickloom.operators import timelines
from tickloom.operators.timelines import SliceConfig
from tickloom.plans import fitting, labels, signals
from tickloom.plans.registry import MODEL_SCHEMAS
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.settings import DEFAULT_SETTINGS

SMALL_SLICES = SliceConfig(5 * SECOND, 200, 4)


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by all shuffles whose output includes ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        output_columns = [
            node.output().apply(n).name() for n in range(node.output().size())
        ]
        is_matching_shuffle = node.nodeName() == "Exchange" and column in output_columns
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_shuffle
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[DataFrame]:
    """Capture every checkpointed DataFrame with its pre-checkpoint query plan."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        captured_dfs.append(df.select("*"))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return captured_dfs


def make_per_second_rows(spark, count: int) -> DataFrame:
    """Generate synthetic rows for two instruments, usable as both feature rows and ticks."""
    return spark.range(count, numPartitions=3).select(
        F.timestamp_seconds("id").alias("ts"),
        (F.col("id") % 2 + 1).alias("instrument_token"),
        (F.col("id") % 2).cast("string").alias("trading_symbol"),
        F.lit(None).cast("long").alias("tick_id"),
        *(
            (F.col("id") % 7 + 100.0).alias(name)
            for name in [*FEATURE_COLUMNS, "last_price"]
        ),
    )


@pytest.mark.parametrize("words", [1, 500_000], ids=["full bitmap", "sparse bitmap"])
def test_deduplication_keeps_one_row_per_key_despite_hash_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(timelines, "_BITMAP_WORDS", words)
    distinct_rows = [(n or None, None if n % 3 else "a", n) for n in range(300)] + [
        (None, None, -1)
    ]
    df = spark.createDataFrame(
        distinct_rows + distinct_rows[::6] + distinct_rows[:1] * 40,
        "a long, b string, value long",
    )
    assert Counter(
        map(tuple, timelines.deduplicate_by_key(df, ["a", "b"], SMALL_SLICES).collect())
    ) == Counter(distinct_rows)


def test_labelling_shuffles_unique_rows_only_once(spark):
    df = make_per_second_rows(spark, 1000)
    unsliced_config = SliceConfig(None, 10_000, 2)
    with_duplicates_df = df.union(make_per_second_rows(spark, 10))
    labelled_df = labels.training_set(
        with_duplicates_df, df, DEFAULT_SETTINGS, SliceConfig(SECOND, 10_000, 4)
    )
    assert count_shuffled_rows(labelled_df, "ts") == 1000 + 1000 + 2 * 10
    assert Counter(labelled_df.collect()) == Counter(
        labels.training_set(df, df, DEFAULT_SETTINGS, unsliced_config).collect()
    )


@pytest.mark.parametrize("packed", [False, True], ids=["lists", "packed"])
@pytest.mark.usefixtures("small_arrow_batches")
def test_sequence_model_fitting_does_not_shuffle_examples(spark, monkeypatch, packed):
    if packed:
        monkeypatch.setattr(fitting, "_MAX_HELD_SUMMARIES", 3)
    is_positive = np.arange(600) % 3 == 0
    x = (
        np.random.default_rng(5).normal(size=(600, len(FEATURE_COLUMNS)))
        + is_positive[:, None]
    )
    rows = [
        (str(n % 2), int(is_positive[n]), x[n].tobytes() if packed else x[n].tolist())
        for n in range(600)
    ]
    examples_df = spark.createDataFrame(
        rows, f"scope string, label int, x {'binary' if packed else 'array<double>'}"
    )
    models_df = fitting.fit_pooled_models(examples_df, [1])
    assert count_shuffled_rows(models_df, "x") == 0

    models = models_df.collect()
    assert len(models) == 2 * len(fitting.RIDGE_PENALTIES)
    for model in models:
        samples_by_class = (
            x[(np.arange(600) % 2 == int(model.scope)) & (is_positive == label)]
            for label in (0, 1)
        )
        moments = (
            fitting._Moments(
                len(samples),
                samples.mean(axis=0),
                np.cov(samples.T) * (len(samples) - 1),
            )
            for samples in samples_by_class
        )
        expected = list(fitting._fit_lda_models(*moments))[model.state]
        assert [*model.out_weight, model.out_bias] == pytest.approx(
            [*expected["out_weight"], expected["out_bias"]]
        )


def test_rows_before_retraining_are_shuffled_once_and_skip_joins(
    spark, data_dir, checkpointed
):
    instrument_models = {
        kind: spark.read.schema(schema)
        .parquet(f"{data_dir}/{kind}_models.parquet")
        .fillna("0", "trading_symbol")
        for kind, schema in MODEL_SCHEMAS.items()
    }
    df = make_per_second_rows(spark, 1000)
    retrained_at = datetime.fromtimestamp(980, UTC)
    scored_df = signals.with_instrument_or_general_scores(
        df,
        instrument_models,
        retrained_at,
        [data_dir],
        DEFAULT_SETTINGS,
        SliceConfig(SECOND, 1000, 4),
    )
    assert (
        sum(
            count_shuffled_rows(step_df, "ts") for step_df in [*checkpointed, scored_df]
        )
        <= 1000 + 3 * 20
    )
    sources = [row.tree_source for row in scored_df.orderBy("ts").collect()]
    assert sources == ["general"] * 980 + ["own", "general"] * 10
