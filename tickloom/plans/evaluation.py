"""Evaluate logged model scores and sent signals against stored prices, and compute paper trading PnL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import (
    BUY_CALL,
    BUY_PUT,
    HOLD,
    MINUTE,
    SECOND,
    ensemble_votes,
    utc_date,
)
from tickloom.operators.timelines import plan_slices, with_running_max
from tickloom.plans.labels import with_future_tick, with_labels
from tickloom.plans.signals import apply_cooldown
from tickloom.schemas import (
    INSTRUMENT_DUMP_SCHEMA,
    MODEL_SCORE_SCHEMA,
    PAPER_TRADE_SCHEMA,
    SIGNAL_SCHEMA,
    TICK_SCHEMA,
)
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.instruments import join_instrument_master
from tickloom.sources.storage import create_scratch_dir
from tickloom.sources.ticks import read_tick_table

_PROBABILITY_BUCKETS = 65_536


def compute_classifier_metrics(
    predictions: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and exact ROC AUC per group.

    Requires ``label`` and ``prob_up``; a probability above 0.5 is a positive prediction. AUC is the fraction of
    correctly ranked (positive, negative) pairs, with ties counting as half, and is null unless both classes are present.
    Pairs are counted among equal probabilities, then within narrow probability buckets, then across buckets, which
    avoids sorting an entire group.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    predicted_up = F.col("prob_up") > 0.5
    counts = (
        predictions.groupBy(*group_cols, "prob_up")
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - F.col("label")).alias("negatives"),
        )
        .withColumns(
            {
                "band": F.floor(F.col("prob_up") * _PROBABILITY_BUCKETS),
                "wins": positives * negatives / 2,
                "true_up": F.when(predicted_up, F.col("positives")).otherwise(0),
                "false_up": F.when(predicted_up, negatives).otherwise(0),
            }
        )
    )
    for partition_cols, order_col in (
        ([*group_cols, "band"], "prob_up"),
        (group_cols, "band"),
    ):
        cumulative_negatives = F.sum(negatives).over(
            Window.partitionBy(partition_cols).orderBy(order_col)
        )
        counts = (
            counts.withColumn(
                "wins", F.col("wins") + positives * (cumulative_negatives - negatives)
            )
            .groupBy(partition_cols)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in (
                        "positives",
                        "negatives",
                        "wins",
                        "true_up",
                        "false_up",
                    )
                )
            )
        )

    true_up = F.col("true_up")
    false_up = F.col("false_up")
    return counts.withColumns(
        {
            "true_down": negatives - false_up,
            "false_down": F.col("positives") - true_up,
            "accuracy": (true_up + negatives - false_up) / (positives + negatives),
            "precision_up": F.when(
                true_up > 0, true_up / (true_up + false_up)
            ).otherwise(0.0),
            "recall_up": F.when(true_up > 0, true_up / positives).otherwise(0.0),
            "f1_up": F.when(
                true_up > 0, 2 * true_up / (true_up + false_up + positives)
            ).otherwise(0.0),
            "auc": F.try_divide("wins", positives * negatives),
        }
    ).drop("wins")


def get_labelled_predictions(
    scores: DataFrame, ticks: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per logged tree or sequence model probability that has a known label."""
    model_structs = [
        F.struct(
            F.lit(kind).alias("model_kind"),
            F.col(f"{kind}_version").alias("model_version"),
            F.col(f"{kind}_prob").alias("prob_up"),
        )
        for kind in ("tree", "sequence")
    ]
    return (
        with_labels(scores.distinct(), ticks, settings, plan_slices(scores, ticks))
        .select("ts", "label", F.inline(F.array(model_structs)))
        .filter(F.col("label").isNotNull() & F.col("prob_up").isNotNull())
    )


def classification_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return confusion counts, accuracy, and positive-class precision, recall and F1 per tree model version."""
    scores = spark.read.schema(MODEL_SCORE_SCHEMA).parquet(
        f"{data_dir}/model_scores.parquet"
    )
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")

    predictions = get_labelled_predictions(scores, ticks, settings)
    tree_predictions = predictions.filter(
        (F.col("model_kind") == "tree") & F.col("model_version").isNotNull()
    )
    return compute_classifier_metrics(tree_predictions, ["model_version"]).select(
        F.col("model_version").alias("tree_version"),
        "true_up",
        "false_up",
        "true_down",
        "false_down",
        "accuracy",
        "precision_up",
        "recall_up",
        "f1_up",
    )


def roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the exact ROC AUC for each logged model version."""
    scores = spark.read.schema(MODEL_SCORE_SCHEMA).parquet(
        f"{data_dir}/model_scores.parquet"
    )
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")

    predictions = get_labelled_predictions(scores, ticks, settings).filter(
        F.col("model_version").isNotNull()
    )
    group_cols = ["model_kind", "model_version"]
    return compute_classifier_metrics(predictions, group_cols).select(
        *group_cols, "positives", "negatives", "auc"
    )


def hourly_roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the hourly ROC AUC per model kind, to detect degradation between retraining runs."""
    scores = spark.read.schema(MODEL_SCORE_SCHEMA).parquet(
        f"{data_dir}/model_scores.parquet"
    )
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")

    predictions = get_labelled_predictions(scores, ticks, settings).withColumn(
        "hour_start", F.window("ts", "1 hour").start
    )
    group_cols = ["model_kind", "hour_start"]
    return compute_classifier_metrics(predictions, group_cols).select(
        *group_cols, "positives", "negatives", "auc"
    )


def confidence_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds_pct: Sequence[int] = range(55, 95, 5),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the signal count and hit rate per confidence threshold, applying the cooldown separately for each."""
    scores = spark.read.schema(MODEL_SCORE_SCHEMA).parquet(
        f"{data_dir}/model_scores.parquet"
    )
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")
    slices = plan_slices(scores, ticks)

    thresholds = F.explode(F.lit(list(thresholds_pct))).alias("threshold_pct")
    cooldown_keys = ["instrument_token", "threshold_pct"]
    is_hit = (F.col("signal") == BUY_CALL) == (F.col("label") == 1)
    candidates = (
        with_labels(
            scores.filter(F.col("instrument_token") != 0).distinct(),
            ticks,
            settings,
            slices,
        )
        .select("*", thresholds)
        .withColumns(ensemble_votes(F.col("threshold_pct")))
        .filter(F.col("signal") != HOLD)
        .select(*cooldown_keys, "ts", "score_id", is_hit.alias("hit"))
    )
    # Placeholder rows keep thresholds with no signals in the output. Their null columns do not affect the counts.
    threshold_placeholders = spark.range(1, numPartitions=1).select(thresholds)
    return (
        apply_cooldown(
            candidates, cooldown_keys, ["score_id"], settings.cooldown_seconds, slices
        )
        .filter(F.col("passed"))
        .unionByName(threshold_placeholders, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            F.count("passed").alias("signals"),
            F.count("hit").alias("labelled"),
            F.count_if("hit").alias("hits"),
        )
        .withColumn("hit_rate", F.try_divide("hits", "labelled"))
    )


def signal_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the hit rate and mean one-minute forward return of sent signals by day, model and direction."""
    signals = spark.read.schema(SIGNAL_SCHEMA).parquet(
        f"{data_dir}/stored_signals.parquet"
    )
    ticks = spark.read.schema(TICK_SCHEMA).parquet(f"{data_dir}/stored_ticks.parquet")
    slices = plan_slices(signals, ticks)

    # As-of join each signal to the latest tick. Ticks have a null signal, so they sort first on equal timestamps.
    sent_signals = signals.select(
        "ts", "instrument_token", "model_name", "model_version", "signal", "confidence"
    ).distinct()
    events = sent_signals.unionByName(
        ticks.select("ts", "instrument_token", "last_price"), allowMissingColumns=True
    )
    tick = F.when(F.col("signal").isNull(), F.struct("ts", "last_price"))
    with_start_tick = with_running_max(
        events, "start", tick, ["instrument_token"], ["ts", "signal"], slices
    )
    with_start_tick = with_start_tick.filter(F.col("signal").isNotNull())

    horizon = F.lit(settings.horizon_seconds)
    start_price = F.col("start.last_price")
    forward_return = F.when(
        start_price > 0, (F.col("future_price") - start_price) / start_price
    )
    is_up = forward_return > settings.rise_threshold
    is_hit = ((F.col("signal") == BUY_CALL) & is_up) | (
        (F.col("signal") == BUY_PUT) & ~is_up
    )
    return (
        with_future_tick(
            with_start_tick,
            ticks,
            "instrument_token",
            horizon,
            settings.horizon_slack_seconds,
            slices,
        )
        .groupBy(
            utc_date("ts").alias("trade_date"), "model_name", "model_version", "signal"
        )
        .agg(
            F.count("*").alias("signals"),
            F.count(forward_return).alias("judged"),
            F.count_if(is_hit).alias("hits"),
            F.avg("confidence").alias("mean_confidence"),
            F.try_divide(F.count_if(is_hit), F.count(forward_return)).alias("hit_rate"),
            F.avg(forward_return).alias("mean_return"),
        )
    )


def paper_trade_book(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    signals_path: str | None = None,
    ticks_path: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Simulate a one-lot, one-minute trade for each sent signal, write ``paper_trades`` and return the table.

    Trades cross the spread on entry and exit. A trade is CANCELLED if no two-sided quote arrives within 30 seconds, and
    stays OPEN if none arrives on the same day after the holding period. Reruns overwrite the signals' day partitions.
    """
    table_path = f"{store_dir or create_scratch_dir(spark, 'store')}/paper_trades"
    signals = spark.read.schema(SIGNAL_SCHEMA).parquet(
        signals_path or f"{data_dir}/stored_signals.parquet"
    )
    ticks = read_tick_table(spark, ticks_path or f"{data_dir}/stored_ticks.parquet")
    instrument_dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    slices = plan_slices(signals, ticks)
    ts_micros = F.unix_micros("ts")

    # Each signal creates an entry and an exit order. A running max over negated timestamps finds each order's next quote.
    signal_cols = [
        "ts",
        "instrument_token",
        "trading_symbol",
        "predicted_direction",
        "confidence",
        "model_name",
    ]
    orders = (
        signals.select(*signal_cols, utc_date("ts").alias("day"))
        .distinct()
        .select(
            "*",
            F.posexplode(F.lit([0, settings.horizon_seconds * SECOND])).alias(
                "leg", "delay"
            ),
        )
        .withColumn("backward", F.timestamp_micros(-ts_micros - F.col("delay")))
    )
    quotes = ticks.filter((F.col("bid1_price") > 0) & (F.col("ask1_price") > 0)).select(
        "instrument_token",
        utc_date("ts").alias("day"),
        F.timestamp_micros(-ts_micros).alias("backward"),
        F.struct((-ts_micros).alias("earliness"), "bid1_price", "ask1_price").alias(
            "quote"
        ),
    )
    events = orders.unionByName(quotes, allowMissingColumns=True)
    fills = (
        with_running_max(
            events,
            "quote",
            F.col("quote"),
            ["instrument_token", "day"],
            ["backward", "leg"],
            slices,
        )
        .filter(F.col("leg").isNotNull())
        .groupBy(signal_cols)
        .agg(
            F.max(F.when(F.col("leg") == 0, F.col("quote"))).alias("entry"),
            F.max(F.when(F.col("leg") == 1, F.col("quote"))).alias("exit"),
        )
        .withColumn("received_at", F.col("ts"))
    )

    is_buy = F.col("predicted_direction") == "UP"
    status = F.col("status")
    is_entry_filled = (
        -F.col("entry.earliness") - ts_micros <= settings.horizon_slack_seconds * SECOND
    )
    entry_price = F.when(is_buy, F.col("entry.ask1_price")).otherwise(
        F.col("entry.bid1_price")
    )
    exit_price = F.when(is_buy, F.col("exit.bid1_price")).otherwise(
        F.col("exit.ask1_price")
    )
    unit_pnl = F.when(is_buy, exit_price - entry_price).otherwise(
        entry_price - exit_price
    )
    quantity = F.coalesce("lot_size", F.lit(1))
    signals_to_count = signals.withColumn("received_at", F.col("ts"))
    (
        join_instrument_master(
            fills.withColumn("sent_symbol", F.col("trading_symbol")),
            instrument_dump,
            slices,
            signals_to_count,
        )
        .withColumn(
            "status",
            F.when(
                is_entry_filled, F.nvl2("exit", F.lit("CLOSED"), F.lit("OPEN"))
            ).otherwise("CANCELLED"),
        )
        .select(
            "ts",
            F.concat_ws("-", "instrument_token", ts_micros).alias("trade_id"),
            "instrument_token",
            F.col("sent_symbol").alias("trading_symbol"),
            F.when(is_buy, "BUY").otherwise("SELL").alias("action"),
            quantity.alias("quantity"),
            F.when(status != "CANCELLED", entry_price)
            .otherwise(0.0)
            .alias("entry_price"),
            F.when(status == "CLOSED", exit_price).otherwise(0.0).alias("exit_price"),
            F.when(status == "CLOSED", unit_pnl * quantity).otherwise(0.0).alias("pnl"),
            "status",
            F.col("confidence").alias("signal_confidence"),
            "model_name",
            utc_date("ts").alias("day"),
        )
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )
    return (
        spark.read.schema(PAPER_TRADE_SCHEMA)
        .parquet(table_path)
        .select(PAPER_TRADE_SCHEMA.names)
    )


def paper_trade_pnl(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    signals_path: str | None = None,
    ticks_path: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the paper trades and return daily PnL, cumulative PnL and maximum drawdown per day and model.

    There are few models, so a window over all of a model's trades would create very large partitions. Instead, trades
    are pre-aggregated into per-minute PnL, high, low and drawdown, and the equity curve is built from those aggregates.
    """
    trades = paper_trade_book(
        spark, data_dir, store_dir, signals_path, ticks_path, settings
    )

    status = F.col("status")
    pnl = F.col("pnl")
    running_pnl = F.col("change")
    opening_equity = F.col("opening")
    count_conditions = {
        "closed_trades": status == "CLOSED",
        "open_trades": status == "OPEN",
        "cancelled_trades": status == "CANCELLED",
        "winners": pnl > 0,
    }
    count_totals = [F.sum(name).alias(name) for name in count_conditions]
    minute_window = Window.partitionBy("model_name", "minute").orderBy("ts")
    minute_stats = (
        trades.groupBy("model_name", "ts")
        .agg(
            F.sum(pnl).alias("pnl"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .withColumn("minute", F.floor(F.unix_micros("ts") / MINUTE))
        .withColumn("change", F.sum(pnl).over(minute_window))
        .withColumn("fall", F.max(running_pnl).over(minute_window) - running_pnl)
        .groupBy("model_name", "minute", utc_date("ts").alias("trade_date"))
        .agg(
            F.sum(pnl).alias("pnl"),
            F.max(running_pnl).alias("high"),
            F.min(running_pnl).alias("low"),
            F.max("fall").alias("fall"),
            *count_totals,
        )
    )
    preceding_window = (
        Window.partitionBy("model_name")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        minute_stats.withColumn(
            "opening", F.coalesce(F.sum(pnl).over(preceding_window), F.lit(0.0))
        )
        .withColumn(
            "peak",
            F.greatest(
                F.max(opening_equity + F.col("high")).over(preceding_window), F.lit(0.0)
            ),
        )
        .groupBy("trade_date", "model_name")
        .agg(
            *count_totals,
            F.sum(pnl).alias("day_pnl"),
            F.max_by(opening_equity + pnl, "minute").alias("cumulative_pnl"),
            F.max(
                F.greatest("fall", F.col("peak") - opening_equity - F.col("low"))
            ).alias("max_drawdown"),
        )
    )
