"""Model registry that resolves the active model and loads only that model's weights.

The latest model is the one with the greatest ``saved_at``, with ties broken by ``version``. Only general models are
selected here; models trained on a single symbol are excluded.
"""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.schemas import FEATURE_COLUMNS, SEQUENCE_MODEL_SCHEMA, TREE_MODEL_SCHEMA
from tickloom.sources.storage import get_table_fingerprint, list_paths

MODEL_SCHEMAS = {"tree": TREE_MODEL_SCHEMA, "sequence": SEQUENCE_MODEL_SCHEMA}


def unpack_model(saved: pa.StructScalar) -> dict:
    """Convert a model table row to a dict. Each tree becomes a matrix with one row per node and NaN for null."""
    model = {name: saved[name].as_py() for name in saved if name != "trees"}
    if model["feature_names"] not in (None, FEATURE_COLUMNS):
        raise ValueError(f"Model {model['version']} was trained on other features")
    if "trees" in saved:
        trees = saved["trees"].values
        nodes = np.column_stack(
            [
                field.to_numpy(zero_copy_only=False)
                for field in trees.flatten().flatten()
            ]
        )
        model["trees"] = np.split(nodes, np.cumsum(trees.value_lengths()))[:-1]
    return model


class ModelRegistry:
    """Registry of the ``tree`` and ``sequence`` models in directories that may receive new models at any time.

    Models are selected from version metadata, which is refreshed only when a file changes. Weights are read from the
    selected model's file and cached by version while that model is active, so a streaming micro-batch with no new
    model triggers no Spark job here.
    """

    def __init__(self, spark: SparkSession, model_dirs: list[str]) -> None:
        self._spark, self._folders = spark, model_dirs
        self._files: dict[str, dict] = {}
        self._since: dict[str, datetime | None] = {}
        self._successions: dict[str, list[dict]] = {}
        self._weights: dict[str, dict[tuple, dict]] = {
            kind: {} for kind in MODEL_SCHEMAS
        }

    def _tables(self, kind: str) -> list[str]:
        return [
            path
            for folder in self._folders
            for path in list_paths(self._spark, f"{folder}/{kind}_models.parquet")
        ]

    def versions(self, kind: str) -> DataFrame:
        """Return each model's ``version``, ``saved_at``, ``trading_symbol`` and ``file`` without reading weights."""
        models_df = self._spark.read.schema(MODEL_SCHEMAS[kind]).parquet(
            *self._tables(kind)
        )
        # Spark returns the path as a URI in which plus signs are literal, so escape them before decoding.
        file_path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        return models_df.select(
            "version", "saved_at", "trading_symbol", file_path.alias("file")
        )

    def _succession(self, kind: str, since: datetime | None) -> list[dict]:
        """Return the general versions active from ``since`` onward, oldest first, or the latest if it is None."""
        fingerprints = {
            table: get_table_fingerprint(self._spark, table)
            for table in self._tables(kind)
        }
        if not fingerprints:
            return []
        cached_since = self._since.get(kind)
        predates_cache = since is not None and (
            cached_since is None or since < cached_since
        )
        if fingerprints != self._files.get(kind) or predates_cache:
            general_df = self.versions(kind).filter(F.col("trading_symbol").isNull())
            is_later = F.lit(False) if since is None else F.col("saved_at") > since
            latest_df = (
                general_df.filter(~is_later)
                .orderBy(F.desc("saved_at"), F.desc("version"))
                .limit(1)
            )
            entries = latest_df.union(general_df.filter(is_later)).toArrow().to_pylist()
            self._successions[kind] = sorted(
                entries, key=lambda entry: (entry["saved_at"], entry["version"])
            )
            self._files[kind], self._since[kind] = fingerprints, since
        return self._successions[kind]

    def _read_weights(self, kind: str, version: str, path: str) -> dict:
        model_df = (
            self._spark.read.schema(MODEL_SCHEMAS[kind])
            .parquet(path)
            .filter(F.col("version") == version)
        )
        return unpack_model(model_df.toArrow().to_struct_array()[0])

    def in_force(
        self, kind: str, time_range: tuple[datetime, datetime] | None = None
    ) -> tuple[list[dict], Column]:
        """Return the active models and a column with each row's index into that list, or null if no model applies.

        By default, all rows use the latest model. Given a timezone-aware ``time_range``, the lookup is point-in-time:
        each row uses the latest model saved as of its ``ts``.
        """
        if time_range is None:
            entries = self._succession(kind, None)[-1:]
        else:
            start, end = time_range
            entries = [
                entry
                for entry in self._succession(kind, start)
                if entry["saved_at"] <= end
            ]
            entries = entries[
                max(sum(entry["saved_at"] <= start for entry in entries) - 1, 0) :
            ]

        cache = self._weights[kind]
        active_keys = [(entry["version"], entry["file"]) for entry in entries]
        self._weights[kind] = {
            key: cache.get(key) or self._read_weights(kind, *key) for key in active_keys
        }
        conditions = [
            F.lit(True) if time_range is None else F.col("ts") >= entry["saved_at"]
            for entry in entries
        ]
        cases = [F.when(condition, index) for index, condition in enumerate(conditions)]
        return [self._weights[kind][key] for key in active_keys], F.coalesce(
            *cases[::-1], F.lit(None).cast("int")
        )


def load_models(
    spark: SparkSession, kind: str, model_dirs: list[str]
) -> tuple[list[dict], Column]:
    """Load the latest model of the given kind with a one-off ``ModelRegistry.in_force`` lookup."""
    return ModelRegistry(spark, model_dirs).in_force(kind)
