"""Generate trading signals from feature rows through model scoring, ensemble voting and a cooldown.

The active general models are few and small, so they are loaded once, serialized with the tasks and applied to Arrow
batches. There may be many per-symbol models, so each is cogrouped with the rows it scores. The latest model is the one
with the greatest ``saved_at``, with ties broken by ``version``.
"""

import math
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tickloom.functions.columns import (
    BUY_CALL,
    HOLD,
    SECOND,
    ensemble_votes,
    feature_vector,
    utc_date,
    probability_to_vote,
)
from tickloom.functions.matrices import as_matrix
from tickloom.operators.timelines import (
    MAX_BROADCAST_ROWS,
    SliceConfig,
    plan_slices,
    deduplicate_by_key,
    partition_by_segment,
    with_segments,
)
from tickloom.plans.registry import (
    MODEL_SCHEMAS,
    ModelRegistry,
    load_models,
    unpack_model,
)
from tickloom.schemas import (
    FEATURE_KEY,
    FEATURE_COLUMNS,
    MODEL_SCORE_SCHEMA,
    SIGNAL_SCHEMA,
)
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.storage import (
    list_paths,
    prepare_checkpoint_dir,
    replacing_days,
    create_scratch_dir,
)
from tickloom.sources.ticks import read_feature_table

ROWS_PER_SCORING_SHARD = 30_000

# Number of sequences per forward pass, sized to keep intermediate arrays in the CPU cache.
_SEQUENCES_PER_CHUNK = 600

# Maximum number of split results cached across a model's trees. Each costs one byte per row.
_MAX_SHARED_SPLITS = 1_024


def _most_common_splits(trees: list[np.ndarray]) -> list[tuple[float, float]]:
    """Return the (feature, threshold) pairs of the most frequently repeated splits in ``trees``."""
    nodes = np.vstack([np.empty((0, 5)), *trees])
    pairs = np.ascontiguousarray(nodes[np.isnan(nodes[:, -1]), :2])
    splits, counts = np.unique(pairs.view(complex), return_counts=True)
    top_indices = np.argsort(-counts)[:_MAX_SHARED_SPLITS]
    return [
        (split.real, split.imag)
        for split in splits[top_indices[counts[top_indices] > 1]].tolist()
    ]


def predict_tree_proba(model: dict, x: np.ndarray) -> np.ndarray:
    """Predict the probability of a price increase for each row of the matrix ``x`` with a tree model.

    Each split is evaluated on all rows and selects between its children's results with branchless byte arithmetic. For
    shallow trees, this is several times faster than per-row traversal. Boosted trees draw their thresholds from a few
    bin edges, so repeated splits are evaluated once and cached.
    """
    columns = np.ascontiguousarray(
        ((x - model["scaler_mean"]) / model["scaler_scale"]).T
    )

    def evaluate_split(feature: float, threshold: float) -> np.ndarray:
        return (columns[int(feature)] < threshold).view(np.uint8)

    split_cache = {
        split: evaluate_split(*split) for split in _most_common_splits(model["trees"])
    }

    def find_leaf_indices(nodes: list[list[float]], node_index: int) -> np.ndarray:
        feature, threshold, left, right, leaf_value = nodes[node_index]
        if not math.isnan(leaf_value):
            return np.min_scalar_type(len(nodes)).type(node_index)
        left_leaves = find_leaf_indices(nodes, int(left))
        right_leaves = find_leaf_indices(nodes, int(right))
        if (is_below := split_cache.get((feature, threshold))) is None:
            is_below = evaluate_split(feature, threshold)
        return right_leaves ^ (right_leaves ^ left_leaves) * is_below

    margin = np.zeros(len(x))
    for tree in model["trees"]:
        margin += tree[:, -1].take(find_leaf_indices(tree.tolist(), 0))
    # The recursive closure would otherwise keep the cached arrays alive until the next garbage collection.
    split_cache.clear()
    return 1 / (1 + np.exp(-margin))


def predict_sequence_proba(
    model: dict, steps: np.ndarray, sequences: np.ndarray
) -> np.ndarray:
    """Predict the probability of a price increase for each column of ``sequences`` with a sequence model.

    Sequences of consecutive rows overlap almost entirely, so ``steps`` stores each feature vector once and each
    sequence holds indices into it, oldest first.
    """
    scaled = (steps - model["scaler_mean"]) / model["scaler_scale"]
    if not model["layers"]:
        means = np.hstack(
            [
                sum(scaled[step] for step in sequences[-span:]) / span
                for span in model["spans"]
            ]
        )
        return 1 / (1 + np.exp(-(means @ model["out_weight"] + model["out_bias"])))

    # LSTM weight rows are ordered input gate, forget gate, candidate, output gate. Since sigmoid(x) = 1 / (1 + exp(-x))
    # and tanh(x) = 2 sigmoid(2x) - 1, pre-scaling the rows lets all four activations share one exp call.
    factors = np.repeat([-1.0, -1.0, -2.0, -1.0], len(model["out_weight"]))[:, None]
    first, *rest = model["layers"]
    projected_steps = factors * (
        first["w_input"] @ scaled.T + np.array(first["bias"])[:, None]
    )
    weights = [factors * first["w_hidden"]]
    weights += [
        factors * np.column_stack([layer["w_input"], layer["bias"], layer["w_hidden"]])
        for layer in rest
    ]
    logits = [np.empty(0)]
    for start in range(0, sequences.shape[1], _SEQUENCES_PER_CHUNK):
        outputs = _lstm_forward(
            weights, projected_steps, sequences[:, start : start + _SEQUENCES_PER_CHUNK]
        )
        logits.append(model["out_weight"] @ outputs + model["out_bias"])
    return 1 / (1 + np.exp(-np.concatenate(logits)))


def _lstm_forward(
    weights: list[np.ndarray], projected_steps: np.ndarray, sequences: np.ndarray
) -> np.ndarray:
    """Return the top layer's final hidden state for each sequence. All arithmetic is done in place.

    The layers' hidden states are stacked, each followed by a row of ones, so one matrix product covers a deeper layer's
    input, bias and recurrent terms. Cell states are scaled by -2 so that their tanh can also be computed with exp.
    """
    num_layers = len(weights)
    hidden_size = weights[0].shape[1]
    batch_size = sequences.shape[1]
    outputs = np.zeros((num_layers, hidden_size + 1, batch_size))
    cells = np.zeros((num_layers, hidden_size, batch_size))
    outputs[:, -1] = 1
    layer_inputs = [
        outputs[max(layer - 1, 0) : layer + 1].reshape(-1, batch_size)[:-1]
        for layer in range(num_layers)
    ]
    layers = list(zip(weights, layer_inputs, cells, outputs[:, :-1]))
    gates, input_buffer = np.empty((2, 4 * hidden_size, batch_size))
    input_gate, forget_gate, candidate, output_gate = gates.reshape(
        4, hidden_size, batch_size
    )
    for step in sequences:
        for layer, (weight, layer_input, cell, output) in enumerate(layers):
            np.matmul(weight, layer_input, out=gates)
            if layer == 0:
                gates += projected_steps.take(
                    step, axis=1, out=input_buffer, mode="clip"
                )
            np.exp(gates, out=gates)
            gates += 1
            np.divide(-4, candidate, out=candidate)
            candidate += 2
            candidate /= input_gate
            cell /= forget_gate
            cell += candidate
            np.exp(cell, out=output)
            output += 1
            np.divide(2, output, out=output)
            output -= 1
            output /= output_gate
    return outputs[-1, :-1]


def tree_probability(models: list[dict], model_index: Column) -> Column:
    """Return the probability of a price increase for ``x`` from the model at ``model_index``, or null if it is null."""

    @F.arrow_udf("double")
    def score(vectors: pa.Array, model_indices: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy().reshape(-1, len(FEATURE_COLUMNS))
        indices = model_indices.fill_null(-1).to_numpy()
        probability = np.zeros(len(x))
        for index in np.unique(indices[indices >= 0]):
            probability[indices == index] = predict_tree_proba(
                models[index], x[indices == index]
            )
        return pa.array(probability, mask=indices < 0)

    return score("x", model_index)


def with_sequence_probability(
    rows: DataFrame,
    should_score: Column,
    order: list[str],
    models: list[dict],
    model_index: Column,
    settings: Settings,
    slices: SliceConfig,
    should_pool: Column | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the rows matching ``should_score`` with a ``sequence_prob`` column.

    Each row is scored on its instrument's trailing ``x`` vectors, sorted by ``order``. All input rows count as time
    steps. ``real_steps`` is the unpadded sequence length; the probability is null during the instrument's warm-up and
    where ``model_index`` is null. Sequences are never materialized: sorted rows stream through each task, which buffers
    only the last few between Arrow batches.

    Warmed-up rows matching ``should_pool`` also get ``means``, the mean-pooled input of a trained sequence model. See
    ``with_segments`` for ``counted``.
    """
    seq_len = settings.sequence_steps
    spans = settings.sequence_spans

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = padding = np.zeros((1, len(FEATURE_COLUMNS)))
        lags = np.arange(seq_len)[::-1, None]
        for batch in batches:
            steps = np.vstack(
                [
                    padding,
                    steps[-seq_len:],
                    batch["x"].flatten().to_numpy().reshape(-1, len(FEATURE_COLUMNS)),
                ]
            )
            step_indices = (
                len(steps)
                - len(batch)
                + np.flatnonzero(batch["wanted"].to_numpy(zero_copy_only=False))
            )
            batch = batch.filter(batch["wanted"])
            sequences = np.where(
                lags < batch["real_steps"].to_numpy(), step_indices - lags, 0
            )
            model_indices = batch["sequence_no"].fill_null(-1).to_numpy()
            probability = np.zeros(len(batch))
            for index in np.unique(model_indices[model_indices >= 0]):
                row_mask = model_indices == index
                with np.errstate(over="ignore"):
                    probability[row_mask] = predict_sequence_proba(
                        models[index], steps, sequences[:, row_mask]
                    )

            is_pooled = batch["pooled"].to_numpy(zero_copy_only=False)
            means = [
                sum(steps[step] for step in sequences[-span:, is_pooled]) / span
                for span in spans
            ]
            offsets = (
                np.append(0, np.cumsum(is_pooled)) * len(spans) * len(FEATURE_COLUMNS)
            )
            means = pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                np.hstack(means).ravel(),
                mask=pa.array(~is_pooled),
            )
            probability = pa.array(
                probability, mask=(model_indices < 0) | np.isnan(probability)
            )
            yield batch.append_column("sequence_prob", probability).append_column(
                "means", means
            )

    row_number = F.row_number().over(
        Window.partitionBy("instrument_token", "segment").orderBy(order)
    )
    is_warmed_up = F.col("real_steps") >= settings.min_sequence_steps
    sorted_df = (
        partition_by_segment(rows, ["instrument_token"], seq_len - 1, slices, counted)
        .withColumn("real_steps", F.least(row_number, F.lit(seq_len)))
        .withColumn(
            "wanted", F.coalesce(should_score, F.lit(False)) & ~F.col("borrowed")
        )
        .withColumn("sequence_no", F.when(is_warmed_up, model_index))
        .withColumn(
            "pooled",
            F.lit(False) if should_pool is None else should_pool & is_warmed_up,
        )
        .sortWithinPartitions("instrument_token", "segment", *order)
    )
    score_fields = [
        StructField("sequence_prob", DoubleType()),
        StructField("means", ArrayType(DoubleType())),
    ]
    scored_df = sorted_df.mapInArrow(
        score, StructType([*sorted_df.schema, *score_fields])
    )
    return scored_df.select(*rows.columns, "sequence_prob", "means")


def score_by_scope(rows: DataFrame, kind: str, models: DataFrame) -> DataFrame:
    """Score each row with every model in its ``scope``, replacing ``x`` with ``version`` and ``prob_up``.

    Both are null for scopes without a model. There may be too many models to broadcast, so each is cogrouped with the
    rows it scores. The caller must provide a ``shard`` column that bounds the group size.
    """
    base_schema = rows.drop("x", "shard").schema
    schema = StructType(
        [
            *base_schema,
            StructField("version", StringType()),
            StructField("prob_up", DoubleType()),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def score(shard: pa.Table, shard_models: pa.Table) -> pa.Table:
        scores = {}
        for model in map(unpack_model, shard_models["model"]):
            x = as_matrix(shard["x"].combine_chunks())
            if kind == "tree":
                scores[model["version"]] = predict_tree_proba(model, x)
            else:
                mean, scale = (
                    np.resize(model[name], x.shape[1])
                    for name in ("scaler_mean", "scaler_scale")
                )
                scaled = (x - mean) / scale
                scores[model["version"]] = 1 / (
                    1 + np.exp(-(scaled @ model["out_weight"] + model["out_bias"]))
                )
        return pa.concat_tables(
            pa.table(
                [
                    *shard.select(base_schema.names).columns,
                    [version] * len(shard),
                    prob_up,
                ],
                schema=arrow_schema,
            )
            for version, prob_up in (scores or {None: [None] * len(shard)}).items()
        )

    replicated_models_df = (
        rows.select("scope", "shard")
        .distinct()
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .join(
            models.select("scope", F.struct(MODEL_SCHEMAS[kind].names).alias("model")),
            "scope",
        )
        .toDF("model_scope", "model_shard", "model")
    )
    cogrouped = rows.groupBy("scope", "shard").cogroup(
        replicated_models_df.groupBy("model_scope", "model_shard")
    )
    return cogrouped.applyInArrow(score, schema)


def model_metadata_columns(
    trees: list[dict],
    tree_index: Column,
    seq_models: list[dict],
    seq_index: Column,
    settings: Settings,
) -> dict[str, Column]:
    """Return columns for each row's general model versions and the indices of its tree model's top features."""
    rankings = [
        np.argsort(-np.array(model["importance"]), kind="stable") for model in trees
    ]
    top_indices = F.lit(
        [ranking[: settings.snapshot_features].tolist() for ranking in rankings]
    ).cast("array<array<int>>")
    return {
        "tree_version": F.get(
            F.lit([model["version"] for model in trees]), tree_index
        ).cast("string"),
        "sequence_version": F.get(
            F.lit([model["version"] for model in seq_models]), seq_index
        ).cast("string"),
        "top_positions": F.coalesce(F.get(top_indices, tree_index), F.array()),
    }


def feature_snapshot_columns() -> dict[str, Column]:
    """Return columns for the names and ``x`` values of the features at ``top_positions``, as arrays and as JSON."""
    names = F.transform("top_positions", lambda index: F.lit(FEATURE_COLUMNS)[index])
    values = F.transform("top_positions", lambda index: F.col("x")[index])
    snapshot_json = F.to_json(F.map_from_arrays(names, values))
    return {
        "top_features": names,
        "top_values": values,
        "features_snapshot": snapshot_json,
    }


def with_instrument_or_general_scores(
    features: DataFrame,
    own_models: dict[str, DataFrame],
    since: datetime | None,
    model_dirs: list[str],
    settings: Settings,
    slices: SliceConfig,
) -> DataFrame:
    """Score each instrument's deduplicated feature rows with both model kinds for ``build_signals_with_cooldown``.

    Rows at or after ``since`` (all rows if it is None) use their symbol's latest model of each kind in ``own_models``.
    All other rows fall back to the latest general model. ``tree_source`` and ``sequence_source`` record which was used.
    Rows before ``since`` are shuffled once and skip the joins. Scores are checkpointed, so reusing the result does not
    recompute them.
    """
    spark = features.sparkSession
    is_recent = (
        F.lit(True) if since is None else F.coalesce(F.col("ts") >= since, F.lit(False))
    )
    trees, tree_index = load_models(spark, "tree", model_dirs)
    seq_models, seq_index = load_models(spark, "sequence", model_dirs)
    deduped_df = deduplicate_by_key(
        features.where(F.col("instrument_token") != 0), FEATURE_KEY, slices
    )
    vectors_df = deduped_df.select(
        *FEATURE_KEY, "instrument_token", feature_vector().alias("x")
    )
    prepare_checkpoint_dir(spark)
    general_df = (
        with_sequence_probability(
            vectors_df,
            F.lit(True),
            FEATURE_KEY,
            seq_models,
            seq_index,
            settings,
            slices,
            is_recent,
            counted=deduped_df,
        )
        .withColumn("tree_prob", tree_probability(trees, tree_index))
        .checkpoint()
        .withColumns(
            model_metadata_columns(trees, tree_index, seq_models, seq_index, settings)
        )
    )
    for kind in ("tree", "sequence"):
        general_df = general_df.withColumn(
            f"{kind}_source", F.when(F.col(f"{kind}_version").isNotNull(), "general")
        )

    recent_df = (
        general_df.where(is_recent)
        .withColumn("row_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    scored_df = recent_df.drop("means")
    recency_window = Window.partitionBy("trading_symbol").orderBy(
        F.desc("saved_at"), F.desc("version")
    )
    ranking = F.sort_array(
        F.transform(
            "importance", lambda gain, i: F.struct((-gain).alias("less"), i.alias("no"))
        )
    )
    for kind, x in (("tree", F.col("x")), ("sequence", F.col("means"))):
        models = (
            own_models[kind]
            .where(F.col("trading_symbol").isNotNull())
            .where(
                F.lit(True)
                if kind == "tree"
                else F.col("spans") == F.lit(settings.sequence_spans)
            )
            .withColumns(
                {
                    "scope": F.col("trading_symbol"),
                    "age": F.row_number().over(recency_window),
                }
            )
            .where(F.col("age") == 1)
            .checkpoint()
        )
        top_indices = (
            F.slice(ranking["no"], 1, settings.snapshot_features)
            if kind == "tree"
            else F.lit(None)
        )
        model_lookup_df = (
            recent_df.groupBy("trading_symbol")
            .agg(F.ceil(F.count("*") / ROWS_PER_SCORING_SHARD).alias("shards"))
            .join(
                models.select(
                    "trading_symbol", "scope", "version", top_indices.alias("top")
                ),
                "trading_symbol",
            )
            .checkpoint()
        )
        if model_lookup_df.count() <= MAX_BROADCAST_ROWS:
            model_lookup_df = F.broadcast(model_lookup_df)
        shards_df = recent_df.where(x.isNotNull()).join(
            model_lookup_df, "trading_symbol"
        )
        shards_df = shards_df.select(
            "row_id",
            "scope",
            x.alias("x"),
            F.pmod(F.xxhash64("row_id"), "shards").alias("shard"),
        )
        has_own_model = F.col("version").isNotNull()
        overrides = {
            f"{kind}_source": F.when(has_own_model, "own").otherwise(
                F.col(f"{kind}_source")
            ),
            f"{kind}_version": F.when(has_own_model, F.col("version")).otherwise(
                F.col(f"{kind}_version")
            ),
            f"{kind}_prob": F.when(
                has_own_model, F.nanvl("prob_up", F.lit(None))
            ).otherwise(F.col(f"{kind}_prob")),
            "top_positions": F.coalesce(
                F.when(has_own_model, F.col("top")), "top_positions"
            ),
        }
        scored_df = (
            scored_df.join(model_lookup_df, "trading_symbol", "left")
            .join(
                score_by_scope(shards_df, kind, models).select("row_id", "prob_up"),
                "row_id",
                "left",
            )
            .withColumns(overrides)
            .drop("shards", "scope", "version", "top", "prob_up")
        )
    return (
        general_df.where(~is_recent)
        .drop("means")
        .unionByName(scored_df.drop("row_id").checkpoint())
    )


def apply_cooldown(
    candidates: DataFrame,
    keys: list[str],
    tiebreakers: list[str],
    seconds: int,
    slices: SliceConfig,
) -> DataFrame:
    """Accept each key's first candidate, then each candidate at least ``seconds`` after the last accepted one.

    Candidates are ordered by ``ts``, then ``tiebreakers``. Adds a ``passed`` flag and ``passed_at``, which is the
    candidate's own ``ts`` if accepted and otherwise the ``ts`` of the candidate that suppressed it.

    Each outcome depends on earlier outcomes, so a window function cannot express this. A binary search finds each
    candidate's successor, assuming the candidate is accepted, and the successor chain is traversed by pointer jumping.
    Only one number per row is sent to Python. Hot keys are split into segments of bounded size, since the only state a
    segment needs from earlier segments is their last accepted timestamp.
    """
    gap = max(seconds * SECOND, 1)
    partition_cols = list(keys)
    ts_micros = F.col("moment")

    @F.arrow_udf("long")
    def time_since_accepted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        elapsed = np.zeros(1, np.int64)
        for deltas in batches:
            # Time 0 is the last accepted candidate before this batch. The sentinel index len(times) ends the chain.
            times = np.append(0, elapsed[-1] + np.cumsum(deltas.to_numpy()))
            chain = np.zeros(1, np.int64)
            jumps = np.append(np.searchsorted(times, times + gap), len(times))
            while chain[-1] < len(times):
                chain = np.append(chain, jumps[chain])
                jumps = jumps[jumps]
            accepted_times = times[chain[chain < len(times)]]
            elapsed = (
                times
                - accepted_times[np.searchsorted(accepted_times, times, "right") - 1]
            )
            yield pa.array(elapsed[1:])

    rows = candidates.withColumn("moment", F.unix_micros("ts"))
    if slices.width is not None:
        partition_cols.append("segment")
        rows = with_segments(rows, keys, 0, slices).where(~F.col("borrowed"))
        rows = rows.unionByName(
            _build_cooldown_seed_rows(rows, keys, gap), allowMissingColumns=True
        )

    # Insert a full cooldown gap before each group's first row so that all groups in a task can share one timeline.
    previous_micros = F.lag(ts_micros).over(
        Window.partitionBy(partition_cols).orderBy(ts_micros, *tiebreakers)
    )
    return (
        rows.repartition(slices.tasks, *partition_cols)
        .withColumn("step", F.least(ts_micros - previous_micros, F.lit(gap)))
        .sortWithinPartitions(*partition_cols, ts_micros, *tiebreakers)
        .withColumn("elapsed", time_since_accepted.asNondeterministic()("step"))
        .where(F.col("ts").isNotNull())
        .select(
            *candidates.columns,
            ((F.col("elapsed") == 0) & (F.col("step") > 0)).alias("passed"),
            F.timestamp_micros(ts_micros - F.col("elapsed")).alias("passed_at"),
        )
    )


def _build_cooldown_seed_rows(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Build a seed candidate for each segment after a key's first, at the last accepted timestamp before it.

    An earlier cooldown can only suppress candidates within ``gap`` of a segment's start. For each of those and the next
    one, the segment precomputes a transition: which candidate is accepted last if this one is accepted first. These few
    transitions are then chained across segments.
    """

    @F.arrow_udf("entries array<long>, exits array<long>")
    def compute_transitions(segments: pa.Array) -> pa.Array:
        transitions = []
        for timestamps in (segment.values.to_numpy() for segment in segments):
            jumps = np.searchsorted(timestamps, timestamps + gap)
            num_entries = min(jumps[0] + 1, len(timestamps))
            jumps = np.where(jumps < len(timestamps), jumps, np.arange(len(timestamps)))
            while (jumps[jumps] != jumps).any():
                jumps = jumps[jumps]
            # Deduplicate consecutive entries that lead to the same last accepted candidate, keeping the latest.
            entry_indices = np.flatnonzero(np.diff(jumps[:num_entries], append=-1))
            transitions.append(
                (timestamps[entry_indices], timestamps[jumps[entry_indices]])
            )
        return pa.array(
            transitions,
            pa.struct({"entries": pa.list_(pa.int64()), "exits": pa.list_(pa.int64())}),
        )

    @F.arrow_udf("long")
    def compute_seed_times(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        last_accepted = None
        for batch in batches:
            seed_times = []
            for segment_rank, entries, exits in zip(*batch):
                seed_times.append(None if segment_rank.as_py() == 1 else last_accepted)
                index = (
                    0
                    if seed_times[-1] is None
                    else np.searchsorted(entries.values.to_numpy(), last_accepted + gap)
                )
                last_accepted = (
                    exits[index].as_py() if index < len(exits) else last_accepted
                )
            yield pa.array(seed_times, pa.int64())

    return (
        rows.groupBy(*keys, "segment")
        .agg(F.sort_array(F.collect_set("moment")).alias("moments"))
        .select(*keys, "segment", compute_transitions("moments").alias("ways"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(keys).orderBy("segment"))
        )
        .sortWithinPartitions(*keys, "segment")
        .withColumn(
            "moment",
            compute_seed_times.asNondeterministic()(
                "place", "ways.entries", "ways.exits"
            ),
        )
        .where(F.col("moment").isNotNull())
        .select(*keys, "segment", "moment")
    )


def build_signals_with_cooldown(
    scored_df: DataFrame,
    order: list[str],
    settings: Settings,
    slices: SliceConfig,
    last_signals: DataFrame | None = None,
) -> DataFrame:
    """Build signal rows, including the ``order`` columns, from scored vectors with ``model_metadata_columns``.

    Without a sequence model, only the tree model's vote is used; without a tree model, no signals are generated. Pass
    the ``ts`` of each instrument's earlier signals in ``last_signals`` to carry over their cooldown.
    """
    votes = ensemble_votes(settings.confidence_pct)
    candidates = scored_df.withColumns(
        {name: votes[name] for name in ("signal", "confidence")}
    )
    candidates = candidates.where(F.col("signal") != HOLD)
    if last_signals is not None:
        candidates = candidates.unionByName(last_signals, allowMissingColumns=True)

    signal_cols = {
        "model_name": F.when(F.col("sequence_version").isNull(), "tree").otherwise(
            "ensemble"
        ),
        "model_version": F.col("tree_version"),
        "predicted_direction": F.when(F.col("signal") == BUY_CALL, "UP").otherwise(
            "DOWN"
        ),
        "predicted_magnitude": F.lit(0.0),
        "features_snapshot": feature_snapshot_columns()["features_snapshot"],
    }
    return (
        apply_cooldown(
            candidates,
            ["instrument_token"],
            order[1:],
            settings.cooldown_seconds,
            slices,
        )
        .where(F.col("passed") & F.col("signal").isNotNull())
        .withColumns(signal_cols)
        .select(*dict.fromkeys([*SIGNAL_SCHEMA.names, *order]))
    )


def generate_signals(
    rows: DataFrame,
    order: list[str],
    registry: ModelRegistry,
    settings: Settings,
    slices: SliceConfig,
    time_range: tuple[datetime, datetime] | None = None,
    last_signals: DataFrame | None = None,
) -> DataFrame:
    """Generate signals from feature vectors ``x`` with the general models. ``order`` is ``ts``, then tiebreakers.

    To resume from an earlier run, include each instrument's trailing vectors with ``is_new`` set to false, and pass the
    ``ts`` of its last signal in ``last_signals``.
    """
    trees, tree_index = registry.in_force("tree", time_range)
    seq_models, seq_index = registry.in_force("sequence", time_range)

    # The sequence model is more expensive, so run it only where the tree model's vote is not HOLD.
    scored_df = rows.withColumn(
        "tree_prob", tree_probability(trees, F.when(F.col("is_new"), tree_index))
    )
    has_tree_signal = ensemble_votes(settings.confidence_pct)["tree_signal"] != HOLD
    scored_df = with_sequence_probability(
        scored_df, has_tree_signal, order, seq_models, seq_index, settings, slices
    )
    scored_df = scored_df.withColumns(
        model_metadata_columns(trees, tree_index, seq_models, seq_index, settings)
    )
    return build_signals_with_cooldown(scored_df, order, settings, slices, last_signals)


def tree_score(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    features_path: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each feature row's probability and vote from the latest tree model in the input data or the store."""
    features = read_feature_table(
        spark, features_path or f"{data_dir}/stored_features.parquet"
    )
    trees, tree_index = load_models(
        spark, "tree", [data_dir, store_dir] if store_dir else [data_dir]
    )

    signal, confidence = probability_to_vote(
        "tree", F.col("prob_up"), settings.confidence_pct
    )
    return (
        features.dropDuplicates(FEATURE_KEY)
        .withColumn("x", feature_vector())
        .select(
            "ts",
            "trading_symbol",
            "instrument_token",
            F.lit(trees[0]["version"] if trees else None)
            .cast("string")
            .alias("model_version"),
            tree_probability(trees, tree_index).alias("prob_up"),
        )
        .withColumns({"signal": signal, "confidence": confidence})
    )


def sequence_score(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    features_path: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each warmed-up row's probability and vote from the latest sequence model in the input data or store."""
    features = read_feature_table(
        spark, features_path or f"{data_dir}/stored_features.parquet"
    )
    seq_models, seq_index = load_models(
        spark, "sequence", [data_dir, store_dir] if store_dir else [data_dir]
    )

    rows = (
        features.where(F.col("instrument_token") != 0)
        .dropDuplicates(FEATURE_KEY)
        .select(*FEATURE_KEY, "instrument_token", feature_vector().alias("x"))
    )
    is_warmed_up = F.col("real_steps") >= settings.min_sequence_steps
    signal, confidence = probability_to_vote(
        "sequence", F.col("prob_up"), settings.confidence_pct
    )
    return (
        with_sequence_probability(
            rows,
            is_warmed_up,
            FEATURE_KEY,
            seq_models,
            seq_index,
            settings,
            plan_slices(features),
        )
        .select(
            "ts",
            "trading_symbol",
            "instrument_token",
            F.lit(seq_models[0]["version"] if seq_models else None)
            .cast("string")
            .alias("model_version"),
            F.col("sequence_prob").alias("prob_up"),
        )
        .withColumns({"signal": signal, "confidence": confidence})
    )


def signal_feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    features_path: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each feature row's values for the latest tree model's five most important features."""
    features = read_feature_table(
        spark, features_path or f"{data_dir}/stored_features.parquet"
    )
    trees, tree_index = load_models(
        spark, "tree", [data_dir, store_dir] if store_dir else [data_dir]
    )

    snapshot_cols = feature_snapshot_columns()
    return (
        features.dropDuplicates(FEATURE_KEY)
        .withColumn("x", feature_vector())
        .withColumns(
            model_metadata_columns(trees, tree_index, [], tree_index, settings)
        )
        .withColumns(snapshot_cols)
        .select("ts", "trading_symbol", *snapshot_cols)
    )


def signal_generation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    features_path: str | None = None,
    own_models: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Regenerate signals with the latest models and return the signals table.

    Overwrites the partition of every day in the feature history. Models are loaded from the input data and the store.
    With ``own_models``, a symbol uses its per-symbol model if the store has one. Both model kinds must agree, and each
    instrument has a 30-second cooldown after a signal.
    """
    store_dir = store_dir or create_scratch_dir(spark, "store")
    features = read_feature_table(
        spark, features_path or f"{data_dir}/stored_features.parquet"
    )
    model_dirs = [data_dir, store_dir]
    slices = plan_slices(features)

    if own_models:
        stored_models = {
            kind: spark.read.schema(schema).parquet(
                *list_paths(spark, f"{store_dir}/{kind}_models.parquet")
            )
            for kind, schema in MODEL_SCHEMAS.items()
        }
        scored_df = with_instrument_or_general_scores(
            features, stored_models, None, model_dirs, settings, slices
        )
        signals = build_signals_with_cooldown(scored_df, FEATURE_KEY, settings, slices)
    else:
        rows = (
            features.where(F.col("instrument_token") != 0)
            .dropDuplicates(FEATURE_KEY)
            .select(
                *FEATURE_KEY,
                "instrument_token",
                feature_vector().alias("x"),
                F.lit(True).alias("is_new"),
            )
        )
        signals = generate_signals(
            rows, FEATURE_KEY, ModelRegistry(spark, model_dirs), settings, slices
        )

    table_path = f"{store_dir}/signals"
    with replacing_days(table_path, features.select(utc_date("ts"))):
        (
            signals.select(*SIGNAL_SCHEMA.names, utc_date("ts").alias("day"))
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(table_path)
        )
    return (
        spark.read.schema(SIGNAL_SCHEMA).parquet(table_path).select(SIGNAL_SCHEMA.names)
    )


def ensemble_decision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both models' votes and the ensemble decision for each logged score."""
    scores = spark.read.schema(MODEL_SCORE_SCHEMA).parquet(
        f"{data_dir}/model_scores.parquet"
    )
    votes = ensemble_votes(settings.confidence_pct)
    deduped_df = scores.select(
        "score_id", "tree_prob", "sequence_prob", "sequence_version"
    ).distinct()
    return deduped_df.withColumns(votes).select("score_id", *votes)


def signal_cooldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the logged decisions emitted as signals, each with the count ``suppressed`` by its 30-second cooldown."""
    scores = spark.read.schema(MODEL_SCORE_SCHEMA).parquet(
        f"{data_dir}/model_scores.parquet"
    )

    detail_cols = ["score_id", "trading_symbol", "signal", "confidence"]
    candidates = (
        scores.withColumns(ensemble_votes(settings.confidence_pct))
        .where((F.col("instrument_token") != 0) & (F.col("signal") != HOLD))
        .select("instrument_token", "ts", *detail_cols)
        .distinct()
    )
    direction = F.when(F.col("sent.signal") == BUY_CALL, "UP").otherwise("DOWN")
    return (
        apply_cooldown(
            candidates,
            ["instrument_token"],
            ["score_id"],
            settings.cooldown_seconds,
            plan_slices(scores),
        )
        .groupBy("instrument_token", F.col("passed_at").alias("ts"))
        .agg(
            F.max_by(F.struct(detail_cols), "passed").alias("sent"),
            (F.count("*") - 1).alias("suppressed"),
        )
        .select(
            "instrument_token",
            "ts",
            "sent.*",
            direction.alias("predicted_direction"),
            "suppressed",
        )
    )
