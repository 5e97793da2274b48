"""Tests that compare the approximate monitoring reports with exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_rows
from tickloom.plans import monitoring
from tickloom.schemas import FEATURE_COLUMNS


@pytest.fixture(params=["untidy", "recorded"])
def folder(request, data_dir, data_root) -> str:
    return data_dir if request.param == "untidy" else str(data_root / "sf0.01")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def assert_near_quantile(estimate, values, quantile):
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).mean() <= quantile + 0.002
    assert (values <= estimate).mean() >= quantile - 0.002


def test_delay_quantiles(spark, folder):
    delays_by_hour = defaultdict(list)
    for tick in table(folder, "feed_ticks"):
        if tick["exchange_timestamp"]:
            hour = tick["received_at"].replace(minute=0, second=0, microsecond=0)
            delays_by_hour[hour].append(
                (tick["received_at"] - tick["exchange_timestamp"])
                // timedelta(microseconds=1)
            )
    for row in collect_rows(monitoring.feed_delay_quantiles(spark, folder)):
        delays = delays_by_hour.pop(row["hour_start"])
        assert (row["ticks"], row["max_delay_us"]) == (len(delays), max(delays))
        for percentile in (50, 95, 99):
            assert_near_quantile(row[f"p{percentile}_us"], delays, percentile / 100)
    assert not delays_by_hour


def test_active_instruments(spark, folder):
    tokens_by_period = defaultdict(list)
    for tick in table(folder, "feed_ticks"):
        if tick["instrument_token"]:
            start = tick["received_at"].replace(
                minute=tick["received_at"].minute // 30 * 30, second=0, microsecond=0
            )
            tokens_by_period["half_hour", start].append(tick["instrument_token"])
            tokens_by_period["day", start.replace(hour=0, minute=0)].append(
                tick["instrument_token"]
            )
    for row in collect_rows(monitoring.active_instruments_approx(spark, folder)):
        tokens = tokens_by_period.pop((row["period"], row["period_start"]))
        assert (row["ticks"], row["instruments"]) == (
            len(tokens),
            pytest.approx(len(set(tokens)), rel=0.05),
        )
    assert not tokens_by_period


def test_feature_quantiles(spark, folder):
    values_by_day_and_feature = defaultdict(list)
    for row in table(folder, "stored_features"):
        for name in FEATURE_COLUMNS:
            if row[name] is not None and math.isfinite(row[name]):
                values_by_day_and_feature[row["ts"].date(), name].append(row[name])
    rows = collect_rows(monitoring.feature_quantiles(spark, folder))
    assert len(rows) == 7 * len(values_by_day_and_feature)
    for row in rows:
        finite_values = values_by_day_and_feature[row["trade_date"], row["feature"]]
        assert row["value_count"] == len(finite_values)
        assert_near_quantile(row["value"], finite_values, row["percent"] / 100)
