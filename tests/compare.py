"""Helpers for comparing result tables regardless of row order."""

import json
from pathlib import Path
from unittest.mock import ANY

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    flat_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            flat_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
        return
    assert (
        actual.type.id == expected.type.id
    ), f"{name} is {actual.type}, not {expected.type}"
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    ]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(*values, rtol=1e-12, atol=tolerance, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def assert_same_signals(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that the signals match, comparing feature snapshots as ordered JSON objects rather than as text."""
    assert expected, "the test needs some signals"
    actual = collect_rows(actual, "ts", "instrument_token")
    expected = sorted(
        expected, key=lambda signal: (signal["ts"], signal["instrument_token"])
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(json.loads(actual_row["features_snapshot"]).items()) == list(
            expected_row["features_snapshot"].items()
        )
        assert actual_row == expected_row | {
            "confidence": pytest.approx(expected_row["confidence"], abs=1e-9),
            "features_snapshot": ANY,
        }


def pairwise_auc(rows: list[dict]) -> float:
    positive_scores, negative_scores = (
        [row["prob_up"] for row in rows if row["label"] == label] for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
