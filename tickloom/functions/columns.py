"""Shared column expressions for UTC dates, feature vectors and ensemble voting."""

import math
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import FEATURE_ROW_SCHEMA, FEATURE_COLUMNS

# Durations in microseconds, the unit of F.unix_micros.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Trading signals: buy a call, buy a put, or take no action.
BUY_CALL = "BUY_CE"
BUY_PUT = "BUY_PE"
HOLD = "HOLD"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp.

    ``F.to_date`` would make results and table partitioning depend on the session time zone.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / DAY).cast("int"))


def validate_feature_columns(features_df: DataFrame) -> None:
    """Raise ``ValueError`` if any column of the feature schema is missing.

    Reading with an explicit schema would fill the column with nulls, which the models would score as zeros.
    """
    missing = [
        name for name in FEATURE_ROW_SCHEMA.names if name not in features_df.columns
    ]
    if missing:
        raise ValueError(f"The feature table lacks these columns: {', '.join(missing)}")


@cache
def all_features_finite() -> Column:
    """Return a filter for valid training rows: no feature is null, NaN (ordered above infinity in Spark) or infinite."""
    return reduce(and_, (F.abs(name) < math.inf for name in FEATURE_COLUMNS))


@cache
def feature_vector() -> Column:
    """Return the model input as an array of features in schema order, with null, NaN and infinity replaced by 0."""
    return F.array(
        *(
            F.when(F.abs(name) < math.inf, F.col(name)).otherwise(0.0)
            for name in FEATURE_COLUMNS
        )
    )


def probability_to_vote(
    model_type: str, probability: Column, confidence_pct: Column | int
) -> tuple[Column, Column]:
    """Convert a ``tree`` or ``sequence`` model's probability of a price rise to a signal and a confidence.

    A tree model's confidence is the probability of the more likely direction, even for ``HOLD``. A sequence model's
    confidence for ``HOLD`` is the probability of a rise. A null probability gives ``HOLD`` with confidence 0 for both.
    """
    is_up = probability >= confidence_pct / 100
    is_down = probability <= (100 - confidence_pct) / 100
    signal = F.when(is_up, BUY_CALL).when(is_down, BUY_PUT).otherwise(HOLD)
    if model_type == "tree":
        confidence = F.greatest(probability, 1 - probability)
    else:
        confidence = F.when(is_down, 1 - probability).otherwise(probability)
    return signal, F.coalesce(confidence, F.lit(0.0))


def ensemble_votes(confidence_pct: Column | int) -> dict[str, Column]:
    """Return the per-model and ensemble vote columns from ``tree_prob``, ``sequence_prob`` and ``sequence_version``.

    The ensemble emits a buy signal only when both models agree, using their mean confidence. If there is no sequence
    model, it falls back to the tree model's vote.
    """
    tree_signal, tree_confidence = probability_to_vote(
        "tree", F.col("tree_prob"), confidence_pct
    )
    sequence_signal, sequence_confidence = probability_to_vote(
        "sequence", F.col("sequence_prob"), confidence_pct
    )
    tree_only = F.col("sequence_version").isNull()
    models_agree = (tree_signal == sequence_signal) & (tree_signal != HOLD)
    mean_confidence = (tree_confidence + sequence_confidence) / 2
    return {
        "tree_signal": tree_signal,
        "tree_confidence": tree_confidence,
        "sequence_signal": sequence_signal,
        "sequence_confidence": sequence_confidence,
        "signal": F.when(tree_only | models_agree, tree_signal).otherwise(HOLD),
        "confidence": F.when(tree_only, tree_confidence)
        .when(models_agree, mean_confidence)
        .otherwise(0.0),
    }
