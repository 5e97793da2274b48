"""Forward-looking labels and model input preparation for the stored feature rows.

A row's label indicates whether the first price of its symbol 60 to 90 seconds later was more than 0.3% above its mid
price. All train/test splits are chronological rather than random, to avoid look-ahead bias.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import (
    SECOND,
    all_features_finite,
    feature_vector,
    validate_feature_columns,
    utc_date,
)
from tickloom.operators.timelines import (
    SliceConfig,
    find_skewed_keys,
    plan_slices,
    deduplicate_by_key,
    partition_by_segment,
    with_time_split,
)
from tickloom.schemas import FEATURE_KEY, FEATURE_COLUMNS, TICK_SCHEMA
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.storage import (
    prepare_checkpoint_dir,
    replacing_days,
    create_scratch_dir,
)
from tickloom.sources.ticks import read_feature_table, read_tick_table

log = logging.getLogger(__name__)

# Number of consecutive sequences sliced from one collected array of steps.
_SEQUENCES_PER_RUN = 1_000


def with_future_tick(
    rows: DataFrame,
    ticks: DataFrame,
    key: str,
    horizon_seconds: Column,
    tolerance_seconds: int,
    slices: SliceConfig,
) -> DataFrame:
    """Add ``future_ts`` and ``future_price`` from the first tick with the same ``key`` at or after the horizon.

    Both are null if no tick falls within the tolerance. Timestamp ties are broken by the lowest instrument token.

    This forward as-of join uses a union and a window to avoid generating row-tick pairs. Rows (at their target time)
    and ticks are sorted together in descending time order, and each row takes the closest preceding tick in that order.
    """
    tolerance = tolerance_seconds * SECOND
    targets = rows.withColumn(
        "due", F.unix_micros("ts") + horizon_seconds.cast("long") * SECOND
    )
    candidates = ticks.select(
        key,
        F.unix_micros("ts").alias("due"),
        F.col("instrument_token").alias("offered_by"),
        F.col("ts").alias("future_ts"),
        F.col("last_price").alias("future_price"),
    )
    combined = targets.unionByName(candidates, allowMissingColumns=True)
    partition_cols = [key]
    skewed_keys = (
        None
        if slices.width is None
        else find_skewed_keys(combined, [key], slices.segment_rows)
    )
    if skewed_keys is not None:
        # Only skewed keys are split into time slices. A tick can match rows at most a few slices before its own, so
        # replicating each slice's first tick into those slices lets every slice be processed independently.
        partition_cols.append("slice")
        is_skewed = F.struct(key) == F.col("timeline")
        own_slice = F.floor(F.col("due") / slices.width)
        min_slice = F.floor((F.col("due") - tolerance) / slices.width)
        replicated_ticks = (
            candidates.join(skewed_keys, is_skewed, "left_semi")
            .withColumn("slice", own_slice)
            .filter(min_slice < F.col("slice"))
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy(partition_cols).orderBy("due", "offered_by")
                ),
            )
            .filter(F.col("place") == 1)
            .withColumn(
                "reach",
                F.greatest(
                    min_slice,
                    F.lag("slice").over(Window.partitionBy(key).orderBy("slice")),
                ),
            )
            .select(
                *candidates.columns,
                F.explode(F.sequence("reach", F.col("slice") - 1)).alias("slice"),
            )
        )
        combined = (
            combined.join(skewed_keys, is_skewed, "left")
            .select(*combined.columns, F.when(is_skewed, own_slice).alias("slice"))
            .unionByName(replicated_ticks, allowMissingColumns=True)
        )

    latest_first = Window.partitionBy(partition_cols).orderBy(
        F.desc("due"), F.desc_nulls_last("offered_by")
    )
    asof_window = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    future_cols = {
        name: F.last(name, ignorenulls=True).over(asof_window)
        for name in ("future_ts", "future_price")
    }
    within_tolerance = F.unix_micros("future_ts") - F.col("due") <= tolerance
    return (
        combined.repartition(slices.tasks, *partition_cols)
        .withColumns(future_cols)
        .filter(F.col("ts").isNotNull())
        .select(
            *rows.columns,
            *(
                F.when(within_tolerance, F.col(name)).alias(name)
                for name in future_cols
            ),
        )
    )


def with_labels(
    rows: DataFrame,
    ticks: DataFrame,
    settings: Settings,
    slices: SliceConfig,
    horizon_seconds: Column | None = None,
) -> DataFrame:
    """Add the future tick for each row's symbol, its ``future_return`` relative to the mid price, and the ``label``.

    The return and label are null if no tick matches, or if the mid price is not finite and positive.
    """
    horizon = (
        F.lit(settings.horizon_seconds) if horizon_seconds is None else horizon_seconds
    )
    matched = with_future_tick(
        rows, ticks, "trading_symbol", horizon, settings.horizon_slack_seconds, slices
    )
    mid = F.col("mid_price")
    future_return = F.when(
        (mid > 0) & (mid < math.inf), (F.col("future_price") - mid) / mid
    )
    return matched.withColumns(
        {
            "future_return": future_return,
            "label": (future_return > settings.rise_threshold).cast("int"),
        }
    )


def training_set(
    features: DataFrame, ticks: DataFrame, settings: Settings, slices: SliceConfig
) -> DataFrame:
    """Return the deduplicated feature rows that have a label, including ``tick_id`` if the table has that column.

    Feature values pass through unchanged, including non-finite ones.
    """
    validate_feature_columns(features)
    key_cols = [name for name in FEATURE_KEY if name in features.columns]
    return (
        with_labels(
            deduplicate_by_key(features, key_cols, slices), ticks, settings, slices
        )
        .filter(F.col("label").isNotNull())
        .select(
            *key_cols,
            "instrument_token",
            *FEATURE_COLUMNS,
            "future_ts",
            "future_price",
            "label",
        )
    )


def compute_feature_scalers(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the mean, population standard deviation and scale (1 if constant) of each feature in the vectors ``x``.

    The vector is exploded in the scan stage and partially aggregated before the shuffle. This keeps the generated code
    small; five separate aggregates per feature would exceed the JVM's size limit for compiling a method.
    """
    is_constant = F.min("value") == F.max("value")
    return (
        rows.select(*group_cols, F.posexplode("x").alias("feature_no", "value"))
        .groupBy(*group_cols, "feature_no")
        .agg(
            F.count("*").alias("row_count"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_pop("value")).alias("std"),
        )
        .withColumn("scale", F.when(F.col("std") > 0, F.col("std")).otherwise(1.0))
    )


def training_set_build(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    features_path: str | None = None,
    ticks_path: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Label the feature history, write the store's ``training_set`` table, log its class balance and return it."""
    table_path = f"{store_dir or create_scratch_dir(spark, 'store')}/training_set"
    features = read_feature_table(
        spark, features_path or f"{data_dir}/stored_features.parquet"
    )
    ticks = read_tick_table(spark, ticks_path or f"{data_dir}/stored_ticks.parquet")

    slices = plan_slices(features, ticks)
    labelled = training_set(features, ticks, settings, slices)
    with replacing_days(table_path, features.select(utc_date("ts"))):
        (
            labelled.withColumn("day", utc_date("ts"))
            .withColumn("span", F.floor(F.unix_micros("ts") / slices.file_span))
            .hint("rebalance", "span")
            .drop("span")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(table_path)
        )

    written = (
        spark.read.schema(labelled.schema).parquet(table_path).drop("tick_id", "day")
    )
    label_count, positive_rate = written.agg(F.count("label"), F.avg("label")).first()
    log.info(
        "The training set has %d labels, of which %.1f%% are rises",
        label_count,
        100 * (positive_rate or 0),
    )
    return written


def label_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report label coverage and class balance per symbol and day."""
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")

    rows = features.select("ts", "trading_symbol", "mid_price").distinct()
    up_pct = F.try_divide(100 * F.col("up"), "labelled")
    return (
        with_labels(rows, ticks, settings, plan_slices(features, ticks))
        .groupBy("trading_symbol", utc_date("ts").alias("trade_date"))
        .agg(
            F.count("*").alias("feature_rows"),
            F.count("label").alias("labelled"),
            F.count_if(F.col("label") == 1).alias("up"),
        )
        .withColumns({"up_pct": up_pct, "down_pct": 100 - up_pct})
    )


def label_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (15, 30, 60, 120, 300),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report label coverage, class balance and mean return per symbol and horizon (in seconds), using a single sort."""
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")

    rows = features.select("ts", "trading_symbol", "mid_price").distinct()
    horizon_rows = rows.withColumn("horizon_seconds", F.explode(F.lit(list(horizons))))
    return (
        with_labels(
            horizon_rows,
            ticks,
            settings,
            plan_slices(features, ticks),
            F.col("horizon_seconds"),
        )
        .groupBy("trading_symbol", "horizon_seconds")
        .agg(
            F.count("label").alias("labelled"),
            F.count_if(F.col("label") == 1).alias("up"),
            F.avg("future_return").alias("mean_return"),
        )
    )


def training_row_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report duplicate, null, NaN and infinite feature rows per symbol, and whether enough clean rows remain to train."""
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    validate_feature_columns(features)

    statuses = ["null_rows", "nan_rows", "infinite_rows", "clean_rows"]
    status = (
        F.when(all_features_finite(), "clean_rows")
        .when(reduce(or_, map(F.isnull, FEATURE_COLUMNS)), "null_rows")
        .when(reduce(or_, map(F.isnan, FEATURE_COLUMNS)), "nan_rows")
        .otherwise("infinite_rows")
    )
    return (
        features.groupBy("ts", "trading_symbol", status.alias("verdict"))
        .count()
        .groupBy("trading_symbol")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("distinct_rows"),
            *(F.count_if(F.col("verdict") == name).alias(name) for name in statuses),
        )
        .withColumn("enough_rows", F.col("clean_rows") >= settings.min_tree_rows)
    )


def chronological_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Number all clean feature rows chronologically and assign an exact 80/20 train/test split."""
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    keys = (
        features.filter(all_features_finite()).select("ts", "trading_symbol").distinct()
    )
    return with_time_split(keys, [], settings.train_pct, plan_slices(features)).select(
        "ts",
        "trading_symbol",
        "row_no",
        F.when(F.col("is_train"), "train").otherwise("test").alias("split"),
    )


def class_weight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the positive class weight that balances each symbol's training rows."""
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")
    slices = plan_slices(features, ticks)

    prepare_checkpoint_dir(spark)
    labels = training_set(
        features.filter(all_features_finite()), ticks, settings, slices
    )
    labels = labels.select("ts", "trading_symbol", "label").checkpoint()
    is_train = F.col("is_train")
    positive_rate = F.col("up_share")
    return (
        with_time_split(labels, ["trading_symbol"], settings.train_pct, slices)
        .groupBy("trading_symbol")
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(~is_train).alias("test_rows"),
            F.avg(F.when(is_train, F.col("label"))).alias("up_share"),
        )
        .withColumn(
            "up_weight",
            F.when(positive_rate > 0, (1 - positive_rate) / positive_rate).otherwise(
                1.0
            ),
        )
    )


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of every feature over each symbol's clean rows."""
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    clean_rows = features.filter(all_features_finite()).dropDuplicates(
        ["ts", "trading_symbol"]
    )
    return compute_feature_scalers(
        clean_rows.withColumn("x", F.array(FEATURE_COLUMNS)), "trading_symbol"
    ).select(
        "trading_symbol",
        F.get(F.lit(FEATURE_COLUMNS), "feature_no").alias("feature"),
        "feature_no",
        "row_count",
        "mean",
        "std",
        "scale",
    )


def training_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split clean labelled rows by time, then standardise and weight them using training statistics only."""
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")
    slices = plan_slices(features, ticks)

    prepare_checkpoint_dir(spark)
    examples = training_set(
        features.filter(all_features_finite()), ticks, settings, slices
    )
    examples = examples.select(
        "ts", "trading_symbol", "label", F.array(FEATURE_COLUMNS).alias("x")
    ).checkpoint()

    # Number only the keys. The wide rows are then compared with the last training key, which avoids shuffling them.
    sort_key = F.struct(F.unix_micros("ts").alias("micros"), "trading_symbol")
    numbered = with_time_split(examples.drop("x"), [], settings.train_pct, slices)
    last_train_key, positive_rate = (
        numbered.filter(F.col("is_train")).agg(F.max(sort_key), F.avg("label")).first()
    )

    is_train, scaled = F.lit(False), F.col("x")
    if last_train_key is not None:
        is_train = sort_key <= F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in last_train_key.asDict().items()
            )
        )
        scalers = sorted(compute_feature_scalers(examples.filter(is_train)).collect())
        scaled = F.array(
            *((F.col("x")[row.feature_no] - row.mean) / row.scale for row in scalers)
        )
    positive_weight = (1 - positive_rate) / positive_rate if positive_rate else 1.0
    return examples.select(
        "ts",
        "trading_symbol",
        F.when(is_train, "train").otherwise("test").alias("split"),
        "label",
        F.when(is_train & (F.col("label") == 1), positive_weight)
        .otherwise(1.0)
        .alias("weight"),
        scaled.alias("features"),
    )


def training_sequences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each labelled row, build a sequence of its symbol's previous 60 labelled feature rows, oldest first.

    A sequence is sixty times the size of its row, so sequences are built after the last shuffle.
    """
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")
    slices = plan_slices(features, ticks)
    steps = settings.sequence_steps

    labelled = training_set(features, ticks, settings, slices)
    rows = labelled.select("ts", "trading_symbol", "label", feature_vector().alias("x"))
    segment_window = Window.partitionBy("trading_symbol", "segment").orderBy("ts")
    sequence_cols = {
        "first_ts": F.lag("ts", steps).over(segment_window),
        "last_ts": F.lag("ts").over(segment_window),
        "sequence": F.collect_list("x").over(segment_window.rowsBetween(-steps, -1)),
    }
    return (
        partition_by_segment(rows, ["trading_symbol"], steps, slices)
        .withColumns(sequence_cols)
        .filter(F.col("first_ts").isNotNull() & ~F.col("borrowed"))
        .select("ts", "trading_symbol", "label", *sequence_cols)
    )


def scoring_sequences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a 60-step sequence ending at each feature row after its instrument's warm-up, left-padded with zeros.

    Consecutive sequences overlap in all but one step. Rows are therefore collected once, in short runs prefixed with
    their lookback rows, and each sequence is sliced from its run only in the final projection.
    """
    features = spark.read.parquet(f"{data_dir}/stored_features.parquet")
    steps = settings.sequence_steps

    rows = (
        features.filter(F.col("instrument_token") != 0)
        .dropDuplicates(["ts", "trading_symbol"])
        .select("ts", "trading_symbol", "instrument_token", feature_vector().alias("x"))
    )
    segment_window = Window.partitionBy("instrument_token", "segment").orderBy(
        "ts", "trading_symbol"
    )
    row_no = F.col("place")
    rows_per_run = _SEQUENCES_PER_RUN
    own_run = F.floor((row_no - 1) / rows_per_run)
    last_run = F.floor((row_no + steps - 2) / rows_per_run)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("place", "ts", "trading_symbol", "borrowed", "x"))
    )
    padding = F.array_repeat(
        F.array_repeat(F.lit(0.0), len(FEATURE_COLUMNS)), steps - 1
    )
    unpadded_steps = F.least(row_no, F.lit(steps))
    sequence = F.slice("padded", F.col("position") + 1, steps)
    return (
        partition_by_segment(
            rows, ["instrument_token"], steps - 1, plan_slices(features)
        )
        .withColumn("place", F.row_number().over(segment_window))
        .withColumn("run", F.explode(F.sequence(own_run, last_run)))
        .groupBy("instrument_token", "segment", "run")
        .agg(sorted_rows.alias("members"))
        .withColumn("padded", F.concat(padding, "members.x"))
        .select(
            "instrument_token",
            "run",
            "padded",
            F.posexplode("members").alias("position", "member"),
        )
        .select("*", "member.*")
        .filter(
            (own_run == F.col("run"))
            & (unpadded_steps >= settings.min_sequence_steps)
            & ~F.col("borrowed")
        )
        .select(
            "ts",
            "trading_symbol",
            "instrument_token",
            unpadded_steps.alias("real_steps"),
            sequence.alias("sequence"),
        )
    )
