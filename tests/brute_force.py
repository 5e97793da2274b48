"""Row-by-row reference implementations of scoring and signal generation, sharing no code with the library."""

import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np

from tickloom.schemas import FEATURE_COLUMNS


def sigmoid(x):
    return (1 + np.tanh(x / 2)) / 2


def vector(row: dict) -> list[float]:
    return [
        row[name] if row[name] is not None and math.isfinite(row[name]) else 0.0
        for name in FEATURE_COLUMNS
    ]


def vote(probability: float) -> str:
    return (
        "BUY_CE" if probability >= 0.65 else "BUY_PE" if probability <= 0.35 else "HOLD"
    )


def newest(models: list[dict], as_of: datetime | None = None) -> dict | None:
    available = [
        model for model in models if as_of is None or model["saved_at"] <= as_of
    ]
    return max(
        available, key=lambda model: (model["saved_at"], model["version"]), default=None
    )


def predict_tree_probability(model: dict, features: list[float]) -> float:
    scaled = (np.array(features) - model["scaler_mean"]) / model["scaler_scale"]
    logit = 0.0
    for tree in model["trees"]:
        node = tree[0]
        while node.get("leaf") is None:
            node = tree[
                (
                    node["below"]
                    if scaled[node["feature"]] < node["threshold"]
                    else node["above"]
                )
            ]
        logit += node["leaf"]
    return sigmoid(logit)


def predict_sequence_probability(model: dict, sequence: list[list[float]]) -> float:
    padded = [[0.0] * len(FEATURE_COLUMNS)] * (60 - len(sequence)) + sequence
    inputs = (np.array(padded) - model["scaler_mean"]) / model["scaler_scale"]
    if model.get("spans"):
        means = np.concatenate([inputs[-span:].mean(axis=0) for span in model["spans"]])
        return sigmoid(means @ model["out_weight"] + model["out_bias"])
    for layer in model["layers"]:
        w_input, w_hidden, bias = (
            np.array(layer[name]) for name in ("w_input", "w_hidden", "bias")
        )
        hidden = cell = np.zeros(len(bias) // 4)
        outputs = []
        for x in inputs:
            i, f, g, o = (w_input @ x + w_hidden @ hidden + bias).reshape(4, -1)
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            hidden = sigmoid(o) * np.tanh(cell)
            outputs.append(hidden)
        inputs = outputs
    return sigmoid(inputs[-1] @ model["out_weight"] + model["out_bias"])


def build_feature_snapshot(model: dict, row: dict) -> dict[str, float]:
    ranked = sorted(
        range(len(FEATURE_COLUMNS)), key=lambda index: -model["importance"][index]
    )
    return {FEATURE_COLUMNS[index]: vector(row)[index] for index in ranked[:5]}


def iter_feature_sequences(
    features: list[dict], tie: str = "trading_symbol"
) -> Iterator[tuple[dict, list[list[float]]]]:
    """Yield each deduplicated row that has a token, in time order, with that token's last 60 feature vectors."""
    history = defaultdict(list)
    for _, row in sorted(
        {
            (row["ts"], row[tie]): row for row in features if row["instrument_token"]
        }.items()
    ):
        history[row["instrument_token"]].append(vector(row))
        yield row, history[row["instrument_token"]][-60:]


def compute_signals(
    features: list[dict],
    tree_models: list[dict],
    sequence_models: list[dict],
    swap: bool = False,
    tie: str = "trading_symbol",
) -> list[dict]:
    """Compute the expected signals using the latest models or, with ``swap``, the latest as of each row's timestamp."""
    signals, last_signal_ts = [], {}
    for row, sequence in iter_feature_sequences(features, tie):
        ts, token = row["ts"], row["instrument_token"]
        tree_model, sequence_model = (
            newest(models, ts if swap else None)
            for models in (tree_models, sequence_models)
        )
        if tree_model is None or (
            token in last_signal_ts
            and ts < last_signal_ts[token] + timedelta(seconds=30)
        ):
            continue
        probabilities = [predict_tree_probability(tree_model, sequence[-1])]
        if sequence_model is not None:
            probabilities.append(
                predict_sequence_probability(sequence_model, sequence)
                if len(sequence) >= 5
                else 0.5
            )
        signal, *conflicting_votes = set(map(vote, probabilities))
        if conflicting_votes or signal == "HOLD":
            continue
        last_signal_ts[token] = ts
        signals.append(
            {
                "ts": ts,
                "instrument_token": token,
                "trading_symbol": row["trading_symbol"],
                "model_name": "ensemble" if sequence_model else "tree",
                "model_version": tree_model["version"],
                "signal": signal,
                "confidence": np.mean([max(p, 1 - p) for p in probabilities]),
                "predicted_direction": "UP" if signal == "BUY_CE" else "DOWN",
                "predicted_magnitude": 0.0,
                "features_snapshot": build_feature_snapshot(tree_model, row),
            }
        )
    return signals
