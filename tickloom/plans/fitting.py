"""Train gradient-boosted tree (GBT) and sequence models, one per ``scope``, and return them as DataFrame rows.

GBT models are trained with Spark ML, concurrently up to the cluster's capacity. Only boosting runs per model: computing
the scalers beforehand and converting the trees afterwards each take one job for all models. Spark ML runs about a
thousand short jobs per model regardless of row count, so multi-model runs instead train the models that fit in a single
task together in one job, one task each. Each Spark ML job also scans all rows, so large models use ``boost_in_blocks``.
Sequence models are trained in a single pass regardless of their number.

Both algorithms take training examples with ``scope``, the ``FEATURE_KEY`` columns, ``label``, the feature vector ``x``,
and the per-scope counts ``train_rows`` and ``train_up``.
"""

import logging
import math
import os
import sys
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tickloom.functions.boosting import boost_columns
from tickloom.functions.matrices import as_matrix
from tickloom.plans.block_boosting import boost_in_blocks
from tickloom.plans.labels import compute_feature_scalers
from tickloom.schemas import (
    FEATURE_KEY,
    FEATURE_COLUMNS,
    SEQUENCE_MODEL_SCHEMA,
    TREE_MODEL_SCHEMA,
)
from tickloom.settings import Settings
from tickloom.sources.storage import list_paths, prepare_checkpoint_dir

log = logging.getLogger(__name__)

# Each fit returns either one or more numbered candidate models (``state``) per scope, or an error.
_FIT_RESULT_FIELDS = [
    StructField("state", IntegerType()),
    StructField("error", StringType()),
]
FITTED_TREE_MODEL_SCHEMA = StructType([*TREE_MODEL_SCHEMA, *_FIT_RESULT_FIELDS])
FITTED_SEQUENCE_MODEL_SCHEMA = StructType([*SEQUENCE_MODEL_SCHEMA, *_FIT_RESULT_FIELDS])

# Session config key for the number of concurrent tree model fits. Overrides the default in ``get_fit_parallelism``.
FIT_PARALLELISM_OPTION = "spark.tickloom.modelsAtATime"

# Each ridge penalty produces one candidate sequence model; the best is selected on the holdout set.
RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0)

# Maximum number of tasks that aggregate sequence model examples, and the soft limit on summaries buffered per task.
_MAX_SUMMARY_TASKS = 4_096
_MAX_HELD_SUMMARIES = 1_024


def get_fit_parallelism(spark: SparkSession) -> int:
    """Return the number of concurrent fits needed to keep the cluster busy.

    Boosting runs a short job for every level of every tree, and a fit spends much of its time on the driver. The default
    is therefore two fits per cluster core, capped at four per driver core.
    """
    default = min(2 * spark.sparkContext.defaultParallelism, 4 * (os.cpu_count() or 1))
    return int(spark.conf.get(FIT_PARALLELISM_OPTION, str(default)))


def fit_in_parallel(scopes: DataFrame, fit_fn: Callable[[Row], None]) -> None:
    """Call ``fit_fn`` on each row of ``scopes``, in order, using ``get_fit_parallelism`` threads. Stop on any failure.

    Rows are fetched to the driver one partition at a time. Each thread uses its own scheduler pool, so that with
    ``spark.scheduler.mode=FAIR`` large models do not block small ones and training does not block streaming queries.
    """
    spark = scopes.sparkSession
    pending_scopes = scopes.toLocalIterator()
    iterator_lock = threading.Lock()
    failed = threading.Event()

    def run_worker(pool_name: str) -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", pool_name)
        try:
            while not failed.is_set():
                with iterator_lock:
                    scope = next(pending_scopes, None)
                if scope is None:
                    return
                fit_fn(scope)
        except Exception:
            failed.set()
            raise

    num_threads = get_fit_parallelism(spark)
    with ThreadPoolExecutor(num_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_worker), f"boosting {n}")
            for n in range(num_threads)
        ]
    for future in futures:
        future.result()


def fit_trees(
    examples: DataFrame, settings: Settings, scratch_dir: str, multi_model: bool
) -> DataFrame:
    """Fit one GBT model per scope and return the models as rows backed by files in ``scratch_dir``.

    If ``multi_model`` is set, scopes with at most ``task_boosting_rows`` rows are each trained within a task, and a
    failed scope gets an ``error`` without stopping the others; otherwise failures are raised. All other scopes use
    Spark ML, or ``boost_in_blocks`` if they have more than ``spark_ml_rows`` rows.
    """
    spark = examples.sparkSession
    scope_cols = ["scope", "train_rows", "train_up"]
    examples = examples.select(*scope_cols, *FEATURE_KEY, "label", "x")
    is_small = F.col("train_rows") <= (
        settings.task_boosting_rows if multi_model else 0
    )
    prepare_checkpoint_dir(spark)
    scopes = examples.select(scope_cols).distinct().checkpoint()
    small_count, large_count = scopes.agg(
        F.count_if(is_small), F.count_if(~is_small)
    ).first()

    results = spark.createDataFrame([], FITTED_TREE_MODEL_SCHEMA).limit(0)
    if small_count:
        num_tasks = min(small_count, 16 * spark.sparkContext.defaultParallelism)
        results = results.union(
            _fit_gbt_batch(
                examples.where(is_small), scopes.where(is_small), settings, num_tasks
            )
        )
    if large_count:
        results = results.union(
            _boost_one_by_one(
                examples.where(~is_small), settings, scratch_dir, multi_model
            )
        )
    return results


def _boost_one_by_one(
    examples: DataFrame, settings: Settings, scratch_dir: str, multi_model: bool
) -> DataFrame:
    """Run a separate distributed GBT fit per scope. If ``multi_model`` is set, return failures as ``error`` rows."""
    spark = examples.sparkSession
    scope_cols = ["model", "scope", "train_rows", "train_up"]
    examples = examples.withColumn("model", F.sha2("scope", 256)).select(
        *scope_cols, *FEATURE_KEY, "label", "x"
    )
    if multi_model:
        # Partition by model so that each fit scans only its own rows. A single-model run reads the input directly.
        writer = examples.hint("rebalance", "model").write.option(
            "parquet.enable.dictionary", "false"
        )
        writer.partitionBy("model").parquet(f"{scratch_dir}/examples")
        examples = spark.read.schema(examples.schema).parquet(f"{scratch_dir}/examples")

    sorted_scalers = F.sort_array(
        F.collect_list(F.struct("feature_no", "mean", "scale", "std"))
    )
    scopes = (
        compute_feature_scalers(examples, *scope_cols[1:])
        .withColumn("model", F.sha2("scope", 256))
        .groupBy(scope_cols)
        .agg(
            *(
                sorted_scalers[name].alias(f"scaler_{name}")
                for name in ("mean", "scale", "std")
            )
        )
        .checkpoint()
    )

    # Concurrent fits share cores in proportion to row count. Partitioning each for all cores would multiply the tasks.
    total_rows = scopes.agg(F.sum("train_rows")).first()[0]
    total_cores = spark.sparkContext.defaultParallelism

    def write_result(scope: Row, result: dict) -> None:
        row = pa.Table.from_pylist(
            [{"scope": scope.scope} | result], to_arrow_schema(FITTED_TREE_MODEL_SCHEMA)
        )
        spark.createDataFrame(row, FITTED_TREE_MODEL_SCHEMA).write.mode(
            "overwrite"
        ).parquet(f"{scratch_dir}/recorded/{scope.model}")

    def fit_scope(scope: Row) -> None:
        rows = examples.where(F.col("model") == scope.model).drop(*scope_cols)
        if multi_model:
            rows = spark.read.schema(rows.schema).parquet(
                f"{scratch_dir}/examples/model={scope.model}"
            )
        try:
            if scope.train_rows <= settings.spark_ml_rows:
                _fit_and_save_gbt(
                    rows, scope, settings, f"{scratch_dir}/boosted/{scope.model}"
                )
            else:
                _validate_scalers(scope)
                cores = min(
                    math.ceil(2 * total_cores * scope.train_rows / total_rows),
                    total_cores,
                )
                write_result(
                    scope,
                    scope.asDict()
                    | boost_in_blocks(
                        rows,
                        scope,
                        _positive_class_weight(scope),
                        settings,
                        cores=cores,
                    ),
                )
        except Exception as exc:
            if not multi_model:
                raise
            log.exception("Boosting failed for %s", scope.scope)
            write_result(scope, {"error": f"Boosting failed: {exc}"})

    # Schedule the largest scopes first to avoid stragglers.
    fit_in_parallel(scopes.orderBy(F.desc("train_rows"), "model"), fit_scope)

    result_paths = list_paths(spark, f"{scratch_dir}/recorded")
    results = spark.read.schema(FITTED_TREE_MODEL_SCHEMA).parquet(
        *result_paths, recursiveFileLookup=True
    )
    if model_paths := list_paths(spark, f"{scratch_dir}/boosted/*/data/*.parquet"):
        models = (
            _parse_saved_trees(spark.read.parquet(*model_paths), settings)
            .join(scopes, "model")
            .join(results, "scope", "anti")
        )
        results = results.unionByName(models, allowMissingColumns=True)
    return results.select(FITTED_TREE_MODEL_SCHEMA.names)


def _fit_gbt_batch(
    examples: DataFrame, scopes: DataFrame, settings: Settings, num_tasks: int
) -> DataFrame:
    """Fit all ``scopes`` in one job, returning a model or an ``error`` for each. The caller must limit rows per scope."""

    def fit_scope(rows: pa.Table) -> pa.Table:
        (scope,) = (
            rows.select(["scope", "train_rows", "train_up"]).slice(0, 1).to_pylist()
        )
        try:
            result = scope | _fit_gbt_in_task(rows, Row(**scope), settings)
        except (ArithmeticError, MemoryError, ValueError) as exc:
            result = {"scope": scope["scope"], "error": f"Boosting failed: {exc}"}
        return pa.Table.from_pylist([result], to_arrow_schema(FITTED_TREE_MODEL_SCHEMA))

    # Hash partitioning could put several large scopes in one task. Assign by size so the largest start first, in
    # separate tasks. Only the top ``num_tasks`` scopes are ranked; the rest are hashed.
    largest_scopes = (
        scopes.orderBy(F.desc("train_rows"), "scope").limit(num_tasks).select("scope")
    )
    ranks = [(row.scope, rank) for rank, row in enumerate(largest_scopes.collect())]
    ranks = F.broadcast(
        examples.sparkSession.createDataFrame(ranks, "scope string, task int")
    )
    task_id = F.coalesce("task", F.pmod(F.hash("scope"), F.lit(num_tasks)))
    rows = (
        examples.join(ranks, "scope", "left")
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
    )
    return rows.groupBy("task", "scope").applyInArrow(
        fit_scope, FITTED_TREE_MODEL_SCHEMA
    )


def _validate_scalers(scope: Row) -> None:
    if not all(map(math.isfinite, scope.scaler_mean + scope.scaler_std)):
        raise FloatingPointError("a feature's variance overflows")


def _positive_class_weight(scope: Row) -> float:
    """Return the sample weight for positive rows that balances the two classes."""
    return (scope.train_rows - scope.train_up) / scope.train_up


def _fit_gbt_in_task(rows: pa.Table, scope: Row, settings: Settings) -> dict:
    """Fit a GBT model on standardised, class-weighted ``rows``, sorted to make floating-point sums deterministic."""
    sort_indices = (
        pc.sort_indices(rows, [(name, "ascending") for name in FEATURE_KEY])
        .to_numpy()
        .astype(np.intp)
    )
    chunks = [
        chunk.flatten().to_numpy().reshape(-1, len(FEATURE_COLUMNS))
        for chunk in rows["x"].chunks
    ]
    labels = rows["label"].to_numpy()[sort_indices]
    scalers = {"scaler_mean": [], "scaler_scale": [], "scaler_std": []}

    def standardise_feature(feature_idx: int) -> np.ndarray:
        values = np.concatenate([chunk[:, feature_idx] for chunk in chunks])[
            sort_indices
        ]
        with np.errstate(over="ignore", invalid="ignore"):
            mean, std = (
                (values[0], 0.0)
                if values.min() == values.max()
                else (values.mean(), values.std())
            )
        for column, value in zip(scalers.values(), (mean, std or 1.0, std)):
            column.append(value)
        _validate_scalers(Row(**scalers))
        return (values - mean) / (std or 1.0)

    weights = np.where(labels == 1, _positive_class_weight(scope), 1.0)
    return (
        boost_columns(
            map(standardise_feature, range(len(FEATURE_COLUMNS))),
            labels,
            weights,
            settings,
        )
        | scalers
    )


def _fit_and_save_gbt(
    rows: DataFrame, scope: Row, settings: Settings, model_dir: str
) -> None:
    """Fit a ``GBTClassifier`` on standardised, class-weighted ``rows`` and save it to ``model_dir``."""
    _validate_scalers(scope)
    # Spark samples each partition to compute its bins, so make the partitioning depend only on the data.
    num_partitions = math.ceil(
        max(math.sqrt(scope.train_rows / 10_000), scope.train_rows / 1_000_000)
    )
    rows = rows.repartition(num_partitions, *FEATURE_KEY).sortWithinPartitions(
        FEATURE_KEY
    )
    scalers = enumerate(zip(scope.scaler_mean, scope.scaler_scale))
    scaled_features = F.array(
        *((F.col("x")[i] - mean) / scale for i, (mean, scale) in scalers)
    )
    weight = F.when(F.col("label") == 1, _positive_class_weight(scope)).otherwise(1.0)
    # Checkpoint to truncate the lineage, which would otherwise be sent with each of the thousands of short tasks.
    train_df = rows.select(
        "label",
        array_to_vector(scaled_features).alias("features"),
        weight.alias("weight"),
    ).checkpoint()
    model = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.tree_depth,
        stepSize=settings.learning_rate,
        maxBins=settings.tree_bins,
        minWeightFractionPerNode=settings.min_leaf_share,
        weightCol="weight",
        seed=settings.seed,
    ).fit(train_df)
    model.write().session(rows.sparkSession).save(model_dir)


def _parse_saved_trees(saved_nodes: DataFrame, settings: Settings) -> DataFrame:
    """Parse Spark ML's saved node data into ``trees`` and feature ``importance`` for each ``model``."""
    model_id = F.regexp_extract("_metadata.file_path", "([^/]+)/data/[^/]+$", 1)
    nodes = saved_nodes.select(model_id.alias("model"), "treeID", "nodeData.*")

    # Spark routes values equal to the threshold to the left child and uses twice the sum of the trees as the log-odds.
    # The models table routes them to the right child (``above``) and uses the plain sum.
    is_split = F.col("leftChild") >= 0
    threshold = F.get("split.leftCategoriesOrThreshold", 0)
    exclusive_threshold = threshold + F.greatest(
        F.abs(threshold) * sys.float_info.epsilon, F.lit(sys.float_info.min)
    )
    tree_weight = F.when(F.col("treeID") == 0, 1.0).otherwise(settings.learning_rate)
    node = F.struct(
        F.when(is_split, F.col("split.featureIndex")).alias("feature"),
        F.when(is_split, exclusive_threshold).alias("threshold"),
        F.when(is_split, F.col("leftChild")).alias("below"),
        F.when(is_split, F.col("rightChild")).alias("above"),
        F.when(~is_split, 2 * tree_weight * F.col("prediction")).alias("leaf"),
    )
    trees = (
        nodes.groupBy("model", "treeID")
        .agg(
            F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))[
                "node"
            ].alias("tree")
        )
        .groupBy("model")
        .agg(
            F.sort_array(F.collect_list(F.struct("treeID", "tree")))["tree"].alias(
                "trees"
            )
        )
    )

    # Weight each split's gain by the node's total sample weight, the first element of ``impurityStats``.
    weighted_gain = F.when(is_split, F.col("gain") * F.get("impurityStats", 0))
    gain_by_feature = F.map_from_entries(
        F.collect_list(F.struct("featureIndex", "gain"))
    )
    normalised_gains = [
        F.try_divide(F.col("gains")[i], F.col("total"))
        for i in range(len(FEATURE_COLUMNS))
    ]
    importances = (
        nodes.groupBy("model", "split.featureIndex")
        .agg(F.sum(weighted_gain).alias("gain"))
        .groupBy("model")
        .agg(gain_by_feature.alias("gains"), F.sum("gain").alias("total"))
        .select(
            "model",
            F.array(*(F.coalesce(gain, F.lit(0.0)) for gain in normalised_gains)).alias(
                "importance"
            ),
        )
    )
    return trees.join(importances, "model")


class _Moments(NamedTuple):
    """Count, mean and scatter matrix of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def merge(self, other: "_Moments") -> "_Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return _Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )


def fit_pooled_models(examples: DataFrame, spans: list[int]) -> DataFrame:
    """Fit one linear model per scope and ridge penalty, returning an ``error`` row for any scope that fails.

    ``x`` holds the mean of every feature over each span. Uses regularised linear discriminant analysis (Friedman, 1989),
    which needs only each class's mean and scatter matrix. These merge exactly, so examples are aggregated map-side, only
    the partial aggregates are shuffled, and all penalties reuse the same statistics.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: dict[tuple[str, int], _Moments] = {}

        def flush_buffer() -> Iterator[pa.RecordBatch]:
            while buffer:
                (scope, label), (count, mean, scatter) = buffer.popitem()
                summary = {
                    "scope": scope,
                    "label": label,
                    "n": count,
                    "mean": mean,
                    "scatter": scatter.ravel(),
                }
                yield pa.RecordBatch.from_pylist([summary])

        for batch in filter(len, batches):
            vectors = as_matrix(batch["x"])
            scopes = batch["scope"].dictionary_encode()
            group_ids = 2 * scopes.indices.to_numpy() + batch["label"].to_numpy()
            for group_id in np.unique(group_ids).tolist():
                x = vectors[group_ids == group_id]
                key = (scopes.dictionary[group_id // 2].as_py(), group_id % 2)
                centred = x - x.mean(axis=0)
                moments = _Moments(len(x), x.mean(axis=0), centred.T @ centred)
                buffer[key] = buffer[key].merge(moments) if key in buffer else moments
            if len(buffer) >= _MAX_HELD_SUMMARIES:
                yield from flush_buffer()
        yield from flush_buffer()

    def fit_scope(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = {}
        for batch in batches:
            for label, count, mean, scatter in zip(
                *batch.select(["label", "n", "mean", "scatter"]).columns
            ):
                scatter_matrix = scatter.values.to_numpy().reshape(len(mean), -1)
                partial = _Moments(
                    count.as_py(), mean.values.to_numpy(), scatter_matrix
                )
                moments[label.as_py()] = (
                    moments[label.as_py()].merge(partial)
                    if label.as_py() in moments
                    else partial
                )
        common_fields = {
            "scope": key[0].as_py(),
            "spans": spans,
            "sequence_steps": max(spans),
        }
        try:
            results = [
                common_fields | model
                for model in _fit_lda_models(moments[0], moments[1])
            ]
        except (FloatingPointError, np.linalg.LinAlgError) as exc:
            results = [common_fields | {"error": f"Cannot fit these values: {exc}"}]
        yield pa.RecordBatch.from_pylist(
            results, to_arrow_schema(FITTED_SEQUENCE_MODEL_SCHEMA)
        )

    return (
        examples.select("scope", "label", "x")
        .coalesce(_MAX_SUMMARY_TASKS)
        .mapInArrow(
            compute_partial_moments,
            "scope string, label long, n long, mean array<double>, scatter array<double>",
        )
        .groupBy("scope")
        .applyInArrow(fit_scope, FITTED_SEQUENCE_MODEL_SCHEMA)
    )


def _fit_lda_models(negative: _Moments, positive: _Moments) -> Iterator[dict]:
    """Yield a calibrated LDA model per ridge penalty, standardising every span with the last time step's scaler."""
    combined = negative.merge(positive)
    num_features = len(FEATURE_COLUMNS)
    if not np.isfinite(combined.scatter).all():
        raise FloatingPointError("a feature's variance overflows")
    mean = combined.mean[:num_features]
    std = np.sqrt(combined.scatter.diagonal()[:num_features] / combined.count)
    scale = np.where(std > 1e-12 * np.abs(mean), std, 1.0)

    offsets = np.resize(mean, len(combined.mean))
    scales = np.resize(scale, len(combined.mean))
    within_cov = (
        (negative.scatter + positive.scatter)
        / combined.count
        / np.outer(scales, scales)
    )
    mean_diff = (positive.mean - negative.mean) / scales
    midpoint = ((positive.mean + negative.mean) / 2 - offsets) / scales
    for penalty_idx, penalty in enumerate(RIDGE_PENALTIES):
        direction = np.linalg.solve(
            within_cov + penalty * np.eye(len(within_cov)), mean_diff
        )
        weight = (
            direction
            * (direction @ mean_diff)
            / max(direction @ within_cov @ direction, 1e-12)
        )
        bias = np.log(positive.count / negative.count) - weight @ midpoint
        yield {
            "state": penalty_idx,
            "scaler_mean": mean,
            "scaler_scale": scale,
            "out_weight": weight,
            "out_bias": bias,
        }
