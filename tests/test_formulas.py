"""Unit tests for individual formulas, using cases small enough to verify by hand."""

import math
from datetime import UTC, datetime
from itertools import product
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.market import seconds_after_open, create_df, write_tables
from tickloom.plans.options import normal_cdf, with_implied_volatility
from tickloom.schemas import FEED_TICK_SCHEMA
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.instruments import nearest_strike_index
from tickloom.sources.ticks import (
    epoch_normalise,
    message_file_ingest,
    message_validation,
)


def create_feed_df(spark, *ticks):
    rows = [
        {"tick_id": n, "instrument_token": 1, "received_at": seconds_after_open(n)}
        | tick
        for n, tick in enumerate(ticks)
    ]
    return create_df(spark, rows, FEED_TICK_SCHEMA)


def test_normal_cdf_is_accurate_in_tails(spark):
    points_df = spark.range(-900, 901).select((F.col("id") / 20).alias("x"))
    for x, value in points_df.select("x", normal_cdf(F.col("x"))).collect():
        assert value == pytest.approx(NormalDist().cdf(x), abs=1e-15)


def black_scholes_price(spot, strike, years, volatility, is_call):
    sign = 1 if is_call else -1
    total_volatility = volatility * math.sqrt(years)
    discounted_strike = strike / math.exp(0.065 * years)
    d1 = math.log(spot / discounted_strike) / total_volatility + total_volatility / 2
    return sign * (
        spot * NormalDist().cdf(sign * d1)
        - discounted_strike * NormalDist().cdf(sign * (d1 - total_volatility))
    )


def solve_implied_volatilities(spark, options):
    schema = "last_price double, spot double, strike double, years_to_expiry double, instrument_type string"
    ticks_df = spark.createDataFrame(
        [(*values, "CE" if is_call else "PE") for *values, is_call in options], schema
    )
    return [
        row.iv_approx
        for row in with_implied_volatility(ticks_df, DEFAULT_SETTINGS).collect()
    ]


def test_implied_volatility_reproduces_option_prices(spark):
    grid = product(
        [2e4, 4.9e4, 5e4, 5.2e4, 1.5e5],
        [1 / 365, 0.1, 2.0],
        [0.001, 0.02, 0.3, 2.5, 5.0],
        [True, False],
    )
    options = [
        (black_scholes_price(5e4, k, t, v, call), 5e4, k, t, call)
        for k, t, v, call in grid
    ]
    options = [
        option
        for option in options
        if option[0] > max(0, (5e4 - option[2]) * (1 if option[4] else -1))
    ]
    for (price, spot, strike, years, is_call), volatility in zip(
        options, solve_implied_volatilities(spark, options), strict=True
    ):
        assert 0.001 <= volatility <= 5
        assert black_scholes_price(
            spot, strike, years, volatility, is_call
        ) == pytest.approx(price, abs=1e-6)


def test_implied_volatility_is_zero_when_unsolvable(spark):
    unsolvable_cases = {
        "no price": (0.0, 100.0, 100.0, 0.1, True),
        "no spot": (5.0, None, 100.0, 0.1, True),
        "zero spot": (5.0, 0.0, 100.0, 0.1, False),
        "no strike": (5.0, 100.0, 0.0, 0.1, True),
        "expired": (5.0, 100.0, 100.0, None, True),
        "below intrinsic value": (19.9, 80.0, 100.0, 0.1, False),
        "below the discounted intrinsic value": (20.1, 120.0, 100.0, 0.1, True),
        "dearer than the index": (101.0, 100.0, 100.0, 0.1, True),
    }
    assert dict(
        zip(
            unsolvable_cases,
            solve_implied_volatilities(spark, list(unsolvable_cases.values())),
        )
    ) == dict.fromkeys(unsolvable_cases, 0)


def test_nearest_strike_index_handles_varying_array_lengths(spark):
    strike_lists = [[10.0 * index for index in range(size)] for size in range(1, 10)]
    cases = [
        (strikes, 2.5 * step) for strikes in strike_lists for step in range(-2, 38)
    ]
    df = spark.createDataFrame(cases, "ladder array<double>, price double")
    for strikes, price, index in df.select(
        "*", nearest_strike_index(F.col("ladder"), F.col("price"))
    ).collect():
        assert (
            strikes[index]
            == min((abs(strike - price), strike) for strike in strikes)[1]
        )


def write_messages(data_dir, payloads):
    rows = [
        {"message_id": n, "received_at": seconds_after_open(0), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return write_tables(data_dir, feed_messages=rows)


def test_epochs_are_truncated_to_microseconds(spark, tmp_path):
    epochs = ["1741751100.9999999", "1741751100999999999", "1.741751100999999999e18"]
    ticks_df = epoch_normalise(
        spark,
        write_messages(tmp_path, [f'[{{"last_trade_time": {e}}}]' for e in epochs]),
    )
    assert [row["ts"] for row in collect_rows(ticks_df)] == [
        datetime(2025, 3, 12, 3, 45, 0, 999_999, UTC)
    ] * 3


def test_payload_is_unreadable_unless_valid_json_array(spark, tmp_path):
    # Intentionally invalid payloads.
    payloads = [
        "[{}] trailing",
        "[{}]]",
        "[{}][{}]",
        "[]}",
        "[{},]",
        "[{'oi': 1}]",
        '[{"change": NaN}]',
    ]
    payloads += [
        "{}",
        '"[]"',
        '""',
        "7",
        "null",
        "[{}],[{}]",
        '[{}],[{"trading_symbol":"x"}]] junk',
    ]
    payloads += [
        '[{"instrument_token":5,"last_price":1}],"x":1',
        '[{"instrument_token":5}],"complete":true} junk',
    ]
    validation_df = message_validation(spark, write_messages(tmp_path, payloads))
    statuses = [row["status"] for row in collect_rows(validation_df, "message_id")]
    assert dict(zip(payloads, statuses)) == dict.fromkeys(payloads, "unreadable")


def test_malformed_element_or_field_does_not_drop_other_ticks(spark, tmp_path):
    # These payloads intentionally contain malformed elements or fields.
    payloads = [
        "[1,2]",
        '[{"instrument_token":5,"last_price":1},7]',
        r'[null,[],"{\"instrument_token\":4}",true,{"instrument_token":6,"last_price":2}]',
        '[{"depth":{"buy":[1,2]},"ohlc":"x","instrument_token":7,"last_price":3}]',
        '[{"instrument_token":1,"instrument_token":8,"last_price":4},7]',
    ]
    data_dir = write_messages(tmp_path, payloads)
    validation_results = [
        row[2:] for row in sorted(message_validation(spark, data_dir).collect())
    ]
    assert validation_results == [
        ("ok", 2, 2, 2),
        ("ok", 2, 1, 1),
        ("ok", 5, 4, 4),
        ("ok", 1, 0, 0),
        ("ok", 2, 1, 1),
    ]
    ticks_df = message_file_ingest(spark, data_dir).select(
        "instrument_token", "last_price"
    )
    assert sorted(ticks_df.collect()) == [(0, 0), (5, 1), (6, 2), (7, 3), (8, 4)]


def test_settings_are_parsed_and_validated():
    assert DEFAULT_SETTINGS.overridden(trees="10", learning_rate="0.3") == Settings(
        trees=10, learning_rate=0.3
    )
    with pytest.raises(ValueError, match="forests"):
        DEFAULT_SETTINGS.overridden(forests="2")
    with pytest.raises(ValueError, match="history_ticks"):
        Settings(history_ticks=10)
